"""Byte-level context-tree weighting (Willems, Shtarkov and Tjalkens, 1995) on DataFrames.

Each byte is modelled as eight binary decisions. A tree node counts the outcomes of one decision,
conditioned on the byte's preceding bits and some context bytes; its children extend the context by
one byte. A node's weighted probability is the mean of its Krichevsky-Trofimov (KT) estimate and the
product of its children's weighted probabilities, giving a mixture over all prunings of the tree.

A *gram* is packed into a long, with the target byte in the lowest eight bits and its context in the
higher bits, most recent byte first. A *node* uses the same layout, but replaces the target byte
with a leading 1 followed by the preceding bits. Each node has at most 256 children or grams, which
prevents skew in the aggregations and joins.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbline.session import write_out

MAX_DEPTH = 6


def gram_scores(grams: DataFrame, depth: int) -> DataFrame:
    """Compute ``score`` for each gram ``key``: the log10 probability of its byte given its context.

    Probabilities come from a tree trained on ``n_train`` occurrences of each gram.
    ``n_all`` is passed through.
    """
    path = [_leaf_and_bit(bit_index) for bit_index in range(8)]
    decisions = F.array(
        *(F.struct(node.alias("node"), bit.alias("bit")) for node, bit in path)
    )
    leaves = (
        grams.select("n_train", F.inline(decisions))
        .groupBy("node")
        .agg(
            F.sum((1 - F.col("bit")) * F.col("n_train")).alias("zeros"),
            F.sum(F.col("bit") * F.col("n_train")).alias("ones"),
        )
    )
    # Collect each context's leaves into one row so that a gram is shuffled once, not once per bit.
    leaf_entry = F.struct("node", F.array(F.log10("p_zero"), F.log10("p_one")))
    contexts = (
        _predictions(_weighted_levels(leaves, depth))
        .groupBy(F.shiftright("node", 8).alias("context"))
        .agg(F.map_from_entries(F.collect_list(leaf_entry)).alias("leaves"))
    )
    score = sum(F.col("leaves")[node][bit] for node, bit in path)
    return (
        grams.withColumn("context", F.shiftright("key", 8))
        .join(contexts.hint("merge"), "context")
        .select("key", "n_all", score.alias("score"))
    )


def _leaf_and_bit(bit_index: int) -> tuple[Column, Column]:
    """Return the leaf that predicts bit ``bit_index`` (0 = least significant) and its value."""
    key = F.col("key")
    byte = key.bitwiseAND(255)
    return key - byte + F.shiftright(256 + byte, bit_index + 1), F.getbit(
        key, F.lit(bit_index)
    )


def _weighted_levels(leaves: DataFrame, depth: int) -> list[DataFrame]:
    """Return the nodes of each level, root first, with their KT estimate's weight as ``stop``."""
    log_kt, log_split = F.col("own"), F.col("split")
    levels = [
        write_out(leaves).withColumns(
            {"weighted": _log_kt_estimate(), "stop": F.lit(1.0)}
        )
    ]
    for level in reversed(range(depth)):
        nodes = (
            levels[0]
            .groupBy(_ancestor(level).alias("node"))
            .agg(
                F.sum("zeros").alias("zeros"),
                F.sum("ones").alias("ones"),
                F.sum("weighted").alias("split"),
            )
        )
        log_weighted = (
            F.greatest(log_kt, log_split)
            + F.log1p(F.exp(-F.abs(log_kt - log_split)))
            - math.log(2)
        )
        stop_prob = 1 / (1 + F.exp(log_split - log_kt))
        nodes = nodes.withColumn("own", _log_kt_estimate())
        nodes = nodes.withColumns({"weighted": log_weighted, "stop": stop_prob}).drop(
            "own", "split"
        )
        levels.insert(0, write_out(nodes))
    return levels


def _predictions(levels: list[DataFrame]) -> DataFrame:
    """Compute each leaf's ``p_zero`` and ``p_one`` as a mixture of the estimates along its path."""
    mixture = None
    for level, nodes in enumerate(levels):
        if mixture is None:
            nodes = nodes.withColumns(
                {"p_zero": F.lit(0), "p_one": F.lit(0), "left": F.lit(1)}
            )
        else:
            parents = mixture.withColumnRenamed("node", "parent")
            nodes = nodes.withColumn("parent", _ancestor(level - 1)).join(
                parents, "parent"
            )
        weight = F.col("left") * F.col("stop") / (F.col("zeros") + F.col("ones") + 1)
        mixture = nodes.select(
            "node",
            (F.col("p_zero") + weight * (F.col("zeros") + 0.5)).alias("p_zero"),
            (F.col("p_one") + weight * (F.col("ones") + 0.5)).alias("p_one"),
            (F.col("left") * (1 - F.col("stop"))).alias("left"),
        )
    return mixture


def _ancestor(level: int) -> Column:
    return F.col("node").bitwiseAND(256 ** (level + 1) - 1)


def _log_kt_estimate() -> Column:
    """Return the natural log of the order-independent KT probability of a node's outcomes."""
    zeros, ones = F.col("zeros"), F.col("ones")
    log_beta = (
        _log_gamma(zeros + 0.5)
        + _log_gamma(ones + 0.5)
        - _log_gamma(zeros + ones + 1.0)
    )
    return log_beta - math.log(math.pi)


def _log_gamma(x: Column) -> Column:
    """Approximate log-gamma with Stirling's series, evaluated at ``x + 8`` for 11-digit accuracy."""
    z = x + 8
    z_squared = z * z
    series = (
        1 / 12 - (1 / 360 - (1 / 1260 - 1 / 1680 / z_squared) / z_squared) / z_squared
    ) / z
    rising_factorial = math.prod((x + i for i in range(1, 8)), start=x)
    return (
        (z - 0.5) * F.log(z)
        - z
        + math.log(2 * math.pi) / 2
        + series
        - F.log(rising_factorial)
    )
