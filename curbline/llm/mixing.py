"""Interleave sources in target proportions by proportionate-fair scheduling (Baruah et al., 1996).

Each source is shuffled and split into blocks. For a source with normalized weight ``w``, block
``j`` (zero-based) is released at slot ``floor(j / w)`` and due before slot ``ceil((j + 1) / w)``.
Each slot is assigned to the released block with the earliest deadline. This keeps every source
less than one block from its target share after any number of slots.

Weights are integers, so the schedule repeats with a period equal to their sum. At most one period
is computed slot by slot, and each block's position is derived from it arithmetically.
"""

import math
from collections.abc import Mapping
from itertools import groupby

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curbline.llm.columns import literal_rows, unique_column_name, with_struct_fields
from curbline.llm.fair_schedule import Tier, fair_schedule
from curbline.operators.ordered import with_row_number
from curbline.operators.skew import broadcast_if_small
from curbline.session import TaskLimits, materialize, shuffle_partitions

# Scale for rounding shares to integer weights, increased if the smallest weight would be too low.
WEIGHT_PARTS = 10_000
MIN_WEIGHT_PARTS = 100

# Buckets are hash-partitioned, so a large source needs several per task to avoid skew.
BUCKETS_PER_TASK = 8

Weights = Mapping[str | None, int]


def tempered_weight_table(
    docs: DataFrame, exponent: float = 0.5, max_epochs: float = 2.0
) -> DataFrame:
    """Compute an integer ``weight`` per ``source``, proportional to ``size ** exponent``.

    An exponent below 1 downweights large sources. Weights are capped so that no source contributes
    more than about ``max_epochs`` times its size to a mix as long as the input. Null sources form
    one group. Only distinct sizes are collected to the driver, fewer than ``sqrt(2 n)`` for ``n``
    rows.
    """
    if max_epochs < 1:
        raise ValueError(f"max_epochs must be at least 1, got {max_epochs}")
    sources = materialize(docs.groupBy("source").agg(F.count("*").alias("size")))
    size_histogram = sorted(sources.groupBy("size").count().collect())
    sizes, counts = np.array(size_histogram, np.int64).reshape(-1, 2).T

    input_shares = sizes / (sizes @ counts)
    shares = input_shares**exponent
    max_shares = input_shares * max_epochs
    uncapped = np.ones(len(sizes), bool)
    while uncapped.any():
        shares[uncapped] *= (1 - shares[~uncapped] @ counts[~uncapped]) / (
            shares[uncapped] @ counts[uncapped]
        )
        exceeds_cap = shares > max_shares
        if not exceeds_cap.any():
            break
        shares[exceeds_cap], uncapped[exceeds_cap] = max_shares[exceeds_cap], False

    scale = max(WEIGHT_PARTS, MIN_WEIGHT_PARTS / shares.min(initial=1))
    rows = [
        dict(size=int(n), weight=round(share * scale))
        for n, share in zip(sizes, shares)
    ]
    weights = literal_rows(docs.sparkSession, rows, "size: long, weight: long")
    return sources.join(F.broadcast(weights), "size").select("source", "weight")


def tempered_weights(
    docs: DataFrame, exponent: float = 0.5, max_epochs: float = 2.0
) -> Weights:
    """Collect :func:`tempered_weight_table` into a dict ordered by descending weight."""
    weights_df = tempered_weight_table(docs, exponent, max_epochs)
    return dict(weights_df.orderBy(F.desc("weight"), "source").collect())


def mix_sources(
    docs: DataFrame,
    weights: Weights | DataFrame,
    block_docs: int = 4,
    length: int | None = None,
    seed: int = 0,
) -> DataFrame:
    """Interleave sources by weight into ``length`` rows, defaulting to the row count of ``docs``.

    ``weights`` maps each ``source`` to a non-negative integer. The key ``None`` covers null and
    unlisted sources as one group; without it they are excluded. A source with more rows than its
    share is randomly downsampled, and one with fewer is repeated in a new ``epoch``. The weight of
    an empty source is redistributed to the others, and deadline ties are broken in favor of the
    source listed first.

    ``weights`` may also be a DataFrame of ``source`` and ``weight``, which scales to any number of
    sources. These are ordered by descending weight, then by name; unlisted sources are excluded.

    The output keeps the input columns and adds the source's target ``share``, ``epoch``, the
    ``block`` number within the source, that block's ``release``, ``deadline`` and ``slot``, and the
    row's zero-based ``position`` in the mix. The output is not sorted. Order within a source is
    determined by a hash of ``doc_id`` and ``seed``, independent of the text. Duplicate rows and
    null ids count as separate documents, rows that share an id are ranked consecutively in
    arbitrary order, and empty input gives empty output.
    """
    if block_docs < 1:
        raise ValueError(f"block_docs must be positive, got {block_docs}")
    spark = docs.sparkSession
    source_key, weights_df = _resolve_source_weights(spark, weights)
    rows = docs.select(
        F.struct("*").alias("row"),
        source_key.alias("key"),
        F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 1).alias("draw"),
    )
    join_cond = F.col("key").eqNullSafe(F.col("source"))
    sizes = rows.groupBy("key").agg(F.count("*").alias("size"))
    sources = materialize(
        sizes.join(weights_df, join_cond, "left").drop("key").fillna(0, "weight")
    )
    aggs = (
        F.count("*").alias("members"),
        F.sum("size").alias("rows"),
        F.max("size").alias("most"),
    )
    groups = sources.groupBy("tier", "weight").agg(*aggs).collect()
    length = sum(group.rows for group in groups) if length is None else length
    n_slots = -(-length // block_docs)

    groups = sorted(group for group in groups if group.weight)
    weight_gcd = math.gcd(*(group.weight for group in groups))
    tiers, n_lanes = {}, 0
    for group in groups:
        tiers[group.tier] = Tier(n_lanes, group.members, group.weight // weight_gcd)
        n_lanes += group.members
    tiers = tiers or {None: Tier(0, 1, 1)}
    period = sum(tier.members * tier.quota for tier in tiers.values())

    # A source is never a full block ahead of its share, which bounds its output row count.
    quotas = [
        dict(
            tier=tier,
            first=first,
            quota=quota,
            places=-(-quota * n_slots // period) * block_docs,
        )
        for tier, (first, _, quota) in tiers.items()
    ]
    quotas = literal_rows(
        spark, quotas, "tier: long, first: long, quota: long, places: long"
    )
    lanes = with_row_number(
        sources.join(F.broadcast(quotas), "tier"), ["tier"], ["listed"], "member"
    )
    lanes = materialize(lanes.withColumn("lane", F.col("first") + F.col("member")))
    lanes = broadcast_if_small(lanes, n_lanes)
    n_scheduled_slots = min(period, n_slots)
    schedule_df = materialize(
        fair_schedule(spark, list(tiers.values()), n_scheduled_slots)
    )
    rows = rows.join(lanes, join_cond).select("row", "lane", "draw")
    mixed = (
        _ranked(rows, max((group.most for group in groups), default=0))
        .join(lanes.select("lane", "quota", "size", "places"), "lane")
        .filter("rank < places")
        .withColumn(
            "epoch", F.expr("explode(sequence(0, (places - rank - 1) div size))")
        )
        .withColumn("place", F.expr("epoch * size + rank"))
        .withColumn("block", F.expr(f"place div {block_docs}"))
        .withColumn("turn", F.expr("block % quota"))
        .join(broadcast_if_small(schedule_df, n_scheduled_slots), ["lane", "turn"])
        .withColumn("start", F.expr(f"block div quota * {period}"))
        .withColumn(
            "position", F.expr(f"(start + slot) * {block_docs} + place % {block_docs}")
        )
        .filter(F.col("position") < length)
    )
    times = [
        (F.col("start") + F.col(name)).alias(name)
        for name in ("release", "deadline", "slot")
    ]
    share = (F.col("quota") / period).alias("share")
    schedule = F.struct(share, "epoch", "block", *times, "position")
    name = unique_column_name(docs, "schedule")
    return with_struct_fields(
        mixed.select("row.*", schedule.alias(name)), F.col(name)
    ).drop(name)


def _resolve_source_weights(
    spark: SparkSession, weights: Weights | DataFrame
) -> tuple[Column, DataFrame]:
    """Return the source join key for documents and a DataFrame of weights with their precedence.

    Consecutive sources with equal weight share a ``tier`` and are ordered within it by ``listed``.
    """
    source = F.col("source")
    if isinstance(weights, DataFrame):
        weight = F.col("weight").cast("long")
        source_key = source
        has_negative = not weights.filter(weight < 0).isEmpty()
        order_cols = (-weight).alias("tier"), source.alias("listed")
        weights_df = weights.select("source", weight.alias("weight"), *order_cols)
    else:
        source_key = F.when(
            source.isin([name for name in weights if name is not None]), source
        )
        has_negative = any(weight < 0 for weight in weights.values())
        rows = [
            dict(source=name, weight=weight, tier=tier, listed=index)
            for tier, (weight, names) in enumerate(groupby(weights, weights.get))
            for index, name in enumerate(names)
        ]
        weights_df = literal_rows(
            spark, rows, "source string, weight long, tier long, listed long"
        )
    if has_negative:
        raise ValueError("no weight may be negative")
    return source_key, weights_df


def _ranked(df: DataFrame, max_source_rows: int) -> DataFrame:
    """Rank rows from 0 by ``draw`` within each ``lane``, without sending a whole lane to one task.

    ``draw`` is uniformly distributed, so equal-width ranges give evenly sized buckets. Rows are
    numbered within each bucket, then offset by the row count of the preceding buckets.
    """
    spark = df.sparkSession
    min_buckets = BUCKETS_PER_TASK * shuffle_partitions(spark)
    n_buckets = max(min_buckets, max_source_rows // TaskLimits.of(spark).key_rows)
    df = df.withColumn("bucket", F.expr(f"draw div {(2**63 - 1) // n_buckets}"))
    running_total = F.sum("count").over(Window.partitionBy("lane").orderBy("bucket"))
    counts = df.groupBy("lane", "bucket").count()
    offsets = counts.select(
        "lane", "bucket", (running_total - F.col("count")).alias("before")
    )
    rank_in_bucket = F.row_number().over(
        Window.partitionBy("lane", "bucket").orderBy("draw")
    )
    numbered = df.withColumn("within", rank_in_bucket).join(offsets, ["lane", "bucket"])
    return numbered.select("row", "lane", F.expr("before + within - 1").alias("rank"))
