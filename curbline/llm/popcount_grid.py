"""An exact Hamming range join of 64-bit fingerprints using per-segment popcounts.

Each fingerprint is split into 32 two-bit segments and embedded as the vector of their popcounts.
Flipping a bit changes one count by one, so the Manhattan distance between two points is a lower
bound on the Hamming distance between their fingerprints.

The 32 axes are partitioned across a few grids with unit cells. Points within the maximum distance
cannot be two or more apart in every grid, so they fall in the same or adjacent cells of at least
one. These candidate pairs are filtered by the full Manhattan bound and then verified by exact
Hamming distance.

Larger inputs need finer cells, or the number of false candidates would grow quadratically. If the
axes are split into ``d + m`` blocks, points within distance ``d`` match on at least ``m`` whole
blocks. Each combination of ``m`` *pinned* blocks therefore gets its own grids, which require an
exact match on those axes and partition the rest. Every ``m`` finds the same pairs, so the one with
the lowest estimated cost is used.

A point is packed into a long with each count in unary (00, 01, 11). The Manhattan distance between
two points is then the Hamming distance between their longs.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbline.llm import batches
from curbline.operators.arrow import numbers
from curbline.operators.components import EDGE_SCHEMA, contract_to_stars
from curbline.operators.skew import broadcast_if_small, explode_salts, row_salt
from curbline.session import TaskLimits, shuffle_partitions, write_out

SEGMENTS = 32
LOW_BITS = 0x5555_5555_5555_5555
MAX_PAIRS_PER_BATCH = 2**19
CELL_KEY = ["grid", "cell"]
# Probabilities that the counts of two random points on an axis are equal, or differ by one.
SAME_COUNT, ADJACENT_COUNT = 3 / 8, 1 / 2
# Shuffling a fingerprint takes about as long as comparing this many pairs.
PAIRS_PER_SHUFFLE = 50
MAX_BLOCK_COMBINATIONS = 500


class Grid(NamedTuple):
    """A grid with cells defined by ``axes``. Adjacent cells are probed along the ``steps`` axes."""

    axes: list[int]
    steps: list[int]

    def meeting_chance(self) -> float:
        """Return the probability that two random points are a candidate pair in this grid."""
        return SAME_COUNT ** len(self.axes) * (
            1 + len(self.steps) * ADJACENT_COUNT / SAME_COUNT
        )

    def cost(self, n_points: int) -> float:
        """Estimate the cost per point, in comparisons, for an input of ``n_points``."""
        return (
            3 + len(self.steps)
        ) * PAIRS_PER_SHUFFLE + n_points * self.meeting_chance() / 2


def covering_grids(max_distance: int, n_pinned: int) -> list[Grid]:
    """Build grids such that every pair within ``max_distance`` is a candidate in at least one.

    Consider the grids whose pinned blocks a pair matches on. To be missed by all of them, the pair
    would have to be at least ``radius + 1`` apart in each, which sums to ``max_distance + 1``.
    """
    radii = [1] * (max_distance // 2) + [max_distance % 2]
    n_blocks = max(1, max_distance + n_pinned)
    grids = []
    for blocks in combinations(range(n_blocks), n_pinned):
        pinned_axes = [axis for axis in range(SEGMENTS) if axis % n_blocks in blocks]
        free_axes = [axis for axis in range(SEGMENTS) if axis not in pinned_axes]
        for i, radius in enumerate(radii):
            assigned_axes = free_axes[i :: len(radii)]
            grids.append(
                Grid(pinned_axes + assigned_axes, assigned_axes if radius else [])
            )
    return grids


def optimal_pinned_blocks(max_distance: int, n_points: int) -> int:
    """Return the number of pinned blocks that minimises the cost for ``n_points`` random points."""

    def estimate_cost(n_pinned: int) -> float:
        return sum(
            grid.cost(n_points) for grid in covering_grids(max_distance, n_pinned)
        )

    choices = (
        m
        for m in range(SEGMENTS)
        if math.comb(max_distance + m, m) <= MAX_BLOCK_COMBINATIONS
    )
    return min(choices, key=estimate_cost)


def spanning_edges(
    points: DataFrame, max_distance: int, n_pinned: int | None = None
) -> DataFrame:
    """Return ``(node, other)`` edges spanning the components of pairs within ``max_distance`` bits.

    ``points`` must be unique on ``fingerprint``. Hot cells are salted into chunks, and each task
    reduces its verified pairs to one edge per fingerprint, so a large group of near-duplicates
    neither skews one task nor emits all of its pairs. ``n_pinned`` affects only performance, and
    by default is chosen from the number of points.
    """
    if not 0 <= max_distance < 2 * SEGMENTS:
        raise ValueError(f"max_distance must lie between 0 and 63, got {max_distance}")
    spark = points.sparkSession
    n_pinned = (
        optimal_pinned_blocks(max_distance, points.count())
        if n_pinned is None
        else n_pinned
    )
    grids = covering_grids(max_distance, n_pinned)
    masks = F.posexplode(F.array(*(_mask(grid.axes) for grid in grids))).alias(
        "grid", "mask"
    )
    cell = _embed_column(F.col("fingerprint")).bitwiseAND(F.col("mask")).alias("cell")
    point_cells = points.select("fingerprint", masks).select(
        "fingerprint", "grid", cell
    )

    n_chunks = F.ceil(F.count("*") / TaskLimits.of(spark).cell_rows).alias("n_chunks")
    hot_cells = write_out(
        point_cells.groupBy(*CELL_KEY).agg(n_chunks).filter("n_chunks > 1")
    )
    hot_cells = broadcast_if_small(hot_cells, hot_cells.count())
    n_chunks = F.expr("nvl(n_chunks, 1)")
    chunks = write_out(
        point_cells.join(hot_cells, CELL_KEY, "left")
        .groupBy(*CELL_KEY, row_salt("fingerprint", n_chunks).alias("chunk"))
        .agg(F.collect_list("fingerprint").alias("members"))
    )

    probes = (
        chunks.withColumn("raised", _increment_counts(grids))
        .select(
            "grid",
            F.posexplode(_reach()).alias("step", "cell"),
            F.col("chunk").alias("own_chunk"),
            F.col("members").alias("visitors"),
        )
        .join(hot_cells, CELL_KEY, "left")
        .withColumn("chunk", explode_salts(n_chunks))
        .filter("step > 0 OR own_chunk <= chunk")
    )
    # Verification is CPU-heavy for its input size, so AQE must not coalesce these partitions.
    n_partitions = shuffle_partitions(spark)
    join_keys = [*CELL_KEY, "chunk"]
    chunk_pairs = probes.repartition(n_partitions, *join_keys).join(
        chunks.repartition(n_partitions, *join_keys), join_keys
    )
    verify = partial(_verify_candidate_pairs, max_distance=max_distance)
    return chunk_pairs.select("visitors", "members").mapInArrow(verify, EDGE_SCHEMA)


def _mask(axes: Iterable[int]) -> Column:
    return F.lit(
        int(np.uint64(sum(3 << 2 * axis for axis in axes)).view(np.int64))
    ).cast("long")


def _embed_column(fingerprint: Column) -> Column:
    low = fingerprint.bitwiseAND(LOW_BITS)
    high = F.shiftright(fingerprint, 1).bitwiseAND(LOW_BITS)
    return low.bitwiseOR(high).bitwiseOR(F.shiftleft(low.bitwiseAND(high), 1))


def _embed_array(fingerprints: np.ndarray) -> np.ndarray:
    low = fingerprints & LOW_BITS
    high = fingerprints >> 1 & LOW_BITS
    return low | high | (low & high) << 1


def _increment_counts(grids: list[Grid]) -> Column:
    """Return a cell's counts on its grid's ``steps`` axes, each incremented and capped at two."""
    step_mask = F.array(*(_mask(grid.steps) for grid in grids))[F.col("grid")]
    return (
        F.shiftleft(F.col("cell").bitwiseAND(LOW_BITS), 1)
        .bitwiseOR(LOW_BITS)
        .bitwiseAND(step_mask)
    )


def _reach() -> Column:
    """Return a row's own cell, then its upper neighbours. Lower ones are covered by symmetry."""
    cell, incremented = F.col("cell"), F.col("raised")
    neighbours = (
        cell.bitwiseOR(incremented.bitwiseAND(_mask([axis])))
        for axis in range(SEGMENTS)
    )
    return F.array_distinct(F.array(cell, *neighbours))


def _verify_candidate_pairs(
    meetings: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Compare all fingerprints across each pair of chunks, and yield edges spanning the matches."""
    for batch in meetings:
        probes, members = (
            numbers(column.flatten()).view(np.uint64) for column in batch.columns
        )
        n_probes, n_members = (
            numbers(column.value_lengths()) for column in batch.columns
        )
        probe_points = _embed_array(probes)
        member_points = _embed_array(members)
        candidate_offsets = np.repeat(
            batches.sizes_to_offsets(n_members)[:-1], n_probes
        )
        n_candidates = np.repeat(n_members, n_probes)

        for probe_slice in batches.slice_by_size(n_candidates, MAX_PAIRS_PER_BATCH):
            left = batches.segment_ids(n_candidates[probe_slice]) + probe_slice.start
            right = batches.concat_ranges(
                candidate_offsets[probe_slice], n_candidates[probe_slice]
            )
            within_bound = (
                np.bitwise_count(probe_points[left] ^ member_points[right])
                <= max_distance
            )
            src = probes[left[within_bound]]
            dst = members[right[within_bound]]
            is_match = (np.bitwise_count(src ^ dst) <= max_distance) & (src != dst)
            if is_match.any():
                yield contract_to_stars(
                    src[is_match].view(np.int64), dst[is_match].view(np.int64)
                )
