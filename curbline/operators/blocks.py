"""Run a matching rule over scopes of any size.

Matching is inherently sequential, but a request only competes with nearby requests. A scope that
is too large for one task is therefore partitioned into spatial blocks. Each block is matched
independently and reports its claims. The best claim on each cab is propagated to all blocks that
list the cab, and outbid blocks are rematched until convergence.
"""

from collections.abc import Sequence
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from curbline.operators.arrow import (
    apply_to_groups,
    to_result_table,
    factorize,
    numbers,
)
from curbline.operators.ordered import with_row_number
from curbline.session import TaskLimits, materialize

BLOCK = "_block"
CLAIM_FIELDS = (
    "cab_id string, priority long, tie long, stake long, step long, spare long"
)


class Block:
    """One task's candidate lists, flattened into edges that each link a request to one hit.

    Attributes:
        request, cab: each edge's request and cab index; the cab is -1 if the hit has none.
        shared, ours, theirs: per cab, whether other blocks list it too, and whether this block or
            another holds the best claim.
        priority, tie: per cab, the best claim's priority and tie-breaker. The lowest pair wins.
        lost, step, spare: which of this block's previous claims were outbid, and the values it
            reported with them (see :class:`Claims`); ``spare`` is None before its first claims.
    """

    def __init__(self, lists: pa.Table, best_claims: pa.Table | None = None):
        hits = lists["hits"].combine_chunks()
        self.lists, self.hits = lists, hits.flatten()
        self.request = numbers(pc.list_parent_indices(hits))
        self.cab, self.cab_ids = factorize(self.hits.field("cab_id"))

        self.shared, self.ours, self.theirs, self.lost = np.zeros(
            (4, len(self.cab_ids)), bool
        )
        self.priority, self.tie, self.step = np.zeros((3, len(self.cab_ids)), np.int64)
        self.spare = best_claims["spare"][0].as_py() if best_claims else None
        if best_claims:
            cabs = numbers(pc.index_in(best_claims["cab_id"], self.cab_ids))
            self.shared[cabs] = True
            self.lost[cabs], self.step[cabs] = numbers(best_claims["lost"]), numbers(
                best_claims["step"]
            )
            claims = best_claims.drop_null()
            cabs = numbers(pc.index_in(claims["cab_id"], self.cab_ids))
            self.ours[cabs] = numbers(claims["ours"])
            self.theirs[cabs] = ~self.ours[cabs]
            self.priority[cabs] = numbers(claims["priority"])
            self.tie[cabs] = numbers(claims["tie"])

    def picks(self, chosen: np.ndarray, schema: StructType) -> pa.Table:
        """Return each request with the hit of its ``chosen`` edge; -1 means unmatched."""
        first_edge = np.searchsorted(self.request, np.arange(len(chosen)))
        hit_index = np.where(chosen >= 0, chosen - first_edge, -1)
        hit = self.hits.take(pa.array(chosen, mask=chosen < 0))
        return to_result_table(
            [*self.lists.select(schema.names[:-2]).columns, hit_index, hit], schema
        )

    def lists_of(self, edges: np.ndarray) -> pa.ListArray:
        """Return hit lists with ``cab_id`` null outside ``edges``; empty if none is in ``edges``."""
        indices = np.flatnonzero(np.isin(self.request, self.request[edges]))
        hits = dict(
            zip(
                (field.name for field in self.hits.type),
                self.hits.take(indices).flatten(),
            )
        )
        hits["cab_id"] = self.hits.field("cab_id").take(
            pa.array(indices, mask=~np.isin(indices, edges))
        )
        offsets = np.searchsorted(
            self.request[indices], np.arange(self.lists.num_rows + 1)
        )
        values = pa.StructArray.from_arrays(list(hits.values()), list(hits))
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


class Claims(NamedTuple):
    """Per cab, whether a block claims it and with what priority.

    A scope has converged once the total cost (``stake``) of its lost claims is within its blocks'
    total slack (``spare``). Auction rules store each cab's bid ``step`` here between iterations.
    """

    claimed: np.ndarray
    priority: np.ndarray
    tie: np.ndarray
    stake: np.ndarray | int = 1
    step: np.ndarray | int = 0
    spare: int = 0


class MatchingRule(Protocol):
    """Assigns cabs to requests within one block.

    Attributes:
        block_requests: the number of requests per block, or None if any size gives the same result.
        max_mm: the maximum distance of a hit that the rule can accept.
    """

    block_requests: int | None
    max_mm: int

    def choose(self, block: Block) -> np.ndarray:
        """Return each request's matched edge, or -1, once all claims are final."""

    def claim(self, block: Block) -> Claims:
        """Compute the block's claims, given the current best claims."""


def picks_schema(lists: StructType) -> StructType:
    """Return the candidate list schema with ``hits`` replaced by ``hit_index`` and ``hit``."""
    request_fields = [field for field in lists if field.name != "hits"]
    hit = StructField("hit", lists["hits"].dataType.elementType)
    return StructType(
        [*request_fields, StructField("hit_index", IntegerType()), hit]
    ).toNullable()


def partition_into_blocks(
    requests: DataFrame, block_size: int, scope: Sequence[str], locality: Column
) -> DataFrame:
    """Sort each scope's requests by ``locality`` and split them into blocks of ``block_size``.

    The request id breaks ties, so even a hotspot at a single location is split evenly.
    """
    with_locality = requests.withColumn("_locality", locality)
    ranked = with_row_number(
        with_locality, scope, ["_locality", "request_id"], BLOCK
    ).drop("_locality")
    return materialize(
        ranked.withColumn(BLOCK, F.expr(f"int({BLOCK} div {block_size})"))
    )


def partition_into_approx_blocks(
    requests: DataFrame, n_blocks: int, scope: Sequence[str], locality: Column
) -> DataFrame:
    """Like :func:`partition_into_blocks` without ranking, so block sizes are only roughly equal.

    Blocks are numbered across all scopes. Their bounds are sampled and may differ from run to run.
    """
    partitioned = requests.repartitionByRange(n_blocks, *scope, locality, "request_id")
    return materialize(partitioned.withColumn(BLOCK, F.spark_partition_id()))


def find_shared_cabs(blocks: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Return each cab listed by several blocks of a scope, once per block that may list it.

    A cab's blocks are aggregated into a min/max range and a bitmask of block ids modulo 64. This
    needs no sort and has no false negatives; a false-positive block ignores the unknown cab.
    """
    block_cabs = blocks.select(*scope, BLOCK, F.explode("hits.cab_id").alias("cab_id"))
    per_cab = block_cabs.groupBy(*scope, "cab_id").agg(
        F.min(BLOCK).alias("_first"),
        F.max(BLOCK).alias("_last"),
        F.expr(f"bit_or(shiftleft(1L, {BLOCK} % 64))").alias("_bits"),
    )
    block_ids = F.filter(
        F.sequence("_first", "_last"), lambda i: F.getbit("_bits", i % 64) == 1
    )
    shared = per_cab.filter("_first < _last AND cab_id IS NOT NULL")
    return shared.select(*scope, F.explode(block_ids).alias(BLOCK), "cab_id")


def settle_claims(
    blocks: DataFrame, scope: Sequence[str], rule: MatchingRule
) -> DataFrame:
    """Resolve conflicts, returning the winning claim and its ownership per block and shared cab.

    The best claim on a cab improves monotonically, which guarantees termination.
    """
    keys = [*scope, BLOCK]
    broadcast_limit = TaskLimits.of(blocks.sparkSession).broadcast_rows
    schema = StructType(
        [*blocks.select(*keys).schema, *StructType.fromDDL(CLAIM_FIELDS)]
    )
    schema, blocks = schema.toNullable(), _select_rule_inputs(blocks, keys)

    def compute_claims(lists: pa.Table, best_claims: pa.Table | None) -> pa.Table:
        block = Block(lists, best_claims)
        claimed, priority, tie, *metadata = rule.claim(block)
        key = lists.select(keys).take(np.zeros(len(claimed), np.int64))
        rank_cols = [pa.array(values, mask=~claimed) for values in (priority, tie)]
        metadata = [np.full(len(claimed), value) for value in metadata]
        return to_result_table(
            [*key.columns, block.cab_ids, *rank_cols, *metadata], schema
        )

    cab_window = Window.partitionBy(*scope, "cab_id")
    claimed = F.col("priority").isNotNull()
    is_winner = F.col(f"_best.{BLOCK}") == F.col(BLOCK)
    best_claim = F.min(F.when(claimed, F.struct("priority", "tie", BLOCK))).over(
        cab_window
    )
    window_cols = {"_best": best_claim, "_listers": F.count("*").over(cab_window)}
    outcome_cols = (
        is_winner.alias("ours"),
        (claimed & ~is_winner).alias("lost"),
        "stake",
        "step",
        "spare",
    )

    # Claims have one row per block and listed cab, so even a cab that every request lists is not
    # a hot key. Cabs listed by only one block are filtered out.
    claims = blocks.groupBy(*keys).applyInArrow(
        lambda lists: compute_claims(lists, None), schema
    )
    while True:
        shared_claims = materialize(
            claims.withColumns(window_cols).filter(F.col("_listers") > 1)
        )
        best_claims = shared_claims.select(
            *keys, "cab_id", "_best.priority", "_best.tie", *outcome_cols
        )
        outbid = _find_blocks_to_rematch(best_claims, scope)
        if not (collected_outbid := outbid.limit(broadcast_limit).toArrow()):
            return best_claims
        if len(collected_outbid) < broadcast_limit:
            outbid = F.broadcast(blocks.sparkSession.createDataFrame(collected_outbid))
        rematch_inputs = (
            df.join(outbid, keys, "left_semi") for df in (blocks, best_claims)
        )
        claims = apply_to_groups(
            *rematch_inputs, scope, [BLOCK], compute_claims, schema
        ).unionByName(
            shared_claims.join(outbid, keys, "left_anti").select(*schema.names)
        )


def _find_blocks_to_rematch(best_claims: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Return the outbid blocks in scopes whose total loss exceeds their total slack."""
    per_block = best_claims.groupBy(*scope, BLOCK).agg(
        F.sum(F.when(F.col("lost"), F.col("stake"))).alias("loss"),
        F.max("spare").alias("spare"),
    )
    outbid = F.collect_list(F.when(F.col("loss") > 0, F.col(BLOCK))).alias("losers")
    per_scope = per_block.groupBy(*scope).agg(
        outbid, F.expr("sum(loss) > sum(spare) AS open")
    )
    return per_scope.filter("open").select(*scope, F.explode("losers").alias(BLOCK))


def _select_rule_inputs(blocks: DataFrame, keys: list[str]) -> DataFrame:
    hit_fields = blocks.schema["hits"].dataType.elementType.names
    hits = F.arrays_zip(
        *(f"hits.{name}" for name in ("cab_id", "dist_mm") if name in hit_fields)
    )
    request_cols = [name for name in ("request_id", "ts") if name in blocks.columns]
    return blocks.select(*keys, *request_cols, hits.alias("hits"))
