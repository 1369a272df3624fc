"""First-come, first-served matching of requests to the nearest free cab, with no candidate limit.

A scope that fits in one task is matched sequentially there. Larger scopes are partitioned into
blocks of requests, each matched against its candidate pings (offers) found so far. A search of all
pings then validates every assignment against the cabs that were free at that request's turn, and
its hits become candidates for the block's next iteration. Once every assignment is valid, the
result equals the sequential matching, by induction over the turns.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from curbline.functions.geo import ANTIPODE_MM, EARTH_RADIUS_MM, map_cell, z_order
from curbline.operators.arrow import (
    apply_to_groups,
    to_result_table,
    factorize,
    numbers,
    deduplicate_by_id,
)
from curbline.operators.blocks import BLOCK, partition_into_blocks
from curbline.operators.box_tree import (
    BoxTree,
    build_kd_splits,
    haversine_mm,
    unit_vectors,
)
from curbline.operators.nearest import (
    PROBES_AT_ONCE,
    Search,
    TickWindow,
    measure_load,
    nearest_lists,
)
from curbline.operators.ordered import with_row_number
from curbline.operators.skew import (
    LargeScopes,
    broadcast_if_small,
    group_sizes,
    lookup_join,
)
from curbline.operators.tiling import Tiling
from curbline.session import (
    TaskLimits,
    materialize,
    materialize_with_aggregates,
    run_concurrently,
    write_out,
)

NEVER_TAKEN = np.iinfo(np.int64).max
SHORTLIST_SIZE = 16
MAX_COLOCATED_GROUPS = 16
OFFERS_PER_REQUEST = 8
CHOICE_FIELDS = "ping_id long, cab_id string, dist_mm long"

# Patches become sparse as cabs are assigned, so the index is rebuilt after this many searches.
SEARCHES_PER_CUT = 2_000
PATCH_PINGS = 192

# Cosines that differ by more than this correspond to distances at least two millimetres apart.
COSINE_TOLERANCE = 2 / EARTH_RADIUS_MM


def assign_nearest_free(
    requests: DataFrame, pings: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Assign each request the nearest ping of an unassigned cab, in ``(ts, request_id)`` order.

    Both sides need valid coordinates and are deduplicated by id; pings also need a ``cab_id``.
    Returns the scope columns, ``request_id``, ``ping_id``, ``cab_id`` and ``dist_mm``. The last
    three are null only when the scope has no free cab left.
    """
    limits = TaskLimits.of(requests.sparkSession)
    requests = requests.select(*scope, "request_id", "ts", "lat", "lon")
    pings = pings.select(*scope, "ping_id", "cab_id", "lat", "lon")
    is_large = F.col("n_left") + F.col("n_right") > limits.walk_rows
    large_scopes = LargeScopes(
        group_sizes(requests, pings, scope).filter(is_large), scope
    )
    (small_requests, large_requests), (small_pings, large_pings) = map(
        large_scopes.split, (requests, pings)
    )

    columns = [*scope, "request_id", "ping_id", "cab_id", "dist_mm"]
    assignments = _assign_within_blocks(
        small_requests.withColumns({BLOCK: F.lit(0), "_turn": F.unix_micros("ts")}),
        small_pings.withColumns({BLOCK: F.lit(0), "_free_until": F.lit(NEVER_TAKEN)}),
        scope,
    ).select(*columns)
    if not large_scopes.n_rows:
        return assignments

    numbered = materialize(
        with_row_number(large_requests.distinct(), scope, ["ts", "request_id"], "_turn")
    )
    blocks = partition_into_blocks(
        numbered.drop("ts"), _block_size(limits), scope, z_order()
    )
    verified = _iter_verified_choices(blocks, materialize(large_pings), scope)
    return reduce(
        DataFrame.union, (df.select(*columns) for df in verified), assignments
    )


def _block_size(limits: TaskLimits) -> int:
    """Return the number of requests that fit in one task along with their candidate pings."""
    return max(limits.block_requests, limits.walk_rows // (OFFERS_PER_REQUEST + 1))


def _iter_verified_choices(
    blocks: DataFrame, pings: DataFrame, scope: Sequence[str]
) -> Iterator[DataFrame]:
    """On each iteration, yield the assignments that precede the first invalid one in their scope.

    These are final, so later iterations exclude their requests and the pings of their cabs.
    """
    cab_keys = [*scope, "cab_id"]
    limits = TaskLimits.of(pings.sparkSession)
    load = measure_load(blocks, pings, scope)
    if load.targets > limits.tile_rows or load.probes > limits.probe_rows:
        load = load._replace(tiling=Tiling(pings, scope))
    max_depth = max(OFFERS_PER_REQUEST, 2 * _block_size(limits))
    free_at_turn = TickWindow("_free_until", "_turn", "_end")
    search = Search(
        max_depth, scope=scope, distinct="cab_id", window=free_at_turn, depth="_depth"
    )

    assignments = blocks.withColumns(
        {"ping_id": F.lit(None).cast("long"), "cab_id": F.lit(None).cast("string")}
    ).withColumn("_depth", F.lit(OFFERS_PER_REQUEST))
    candidates = pings.withColumn(BLOCK, F.lit(0)).limit(0)
    nearest = F.get("hits", 0)
    while True:
        assigned_cabs = (
            assignments.dropna(subset=["cab_id"])
            .groupBy(*cab_keys)
            .agg(
                F.min("_turn").alias("_taken_at"),
                F.min_by(BLOCK, "_turn").alias("_taken_by"),
            )
        )
        targets = lookup_join(pings, assigned_cabs, cab_keys, "ping_id").select(
            *pings.columns,
            F.coalesce("_taken_at", F.lit(NEVER_TAKEN)).alias("_free_until"),
        )
        probes = assignments.drop("cab_id", "dist_mm").withColumn(
            "_end", F.lit(NEVER_TAKEN)
        )
        hit_lists = nearest_lists(
            probes, write_out(targets) if load.tiling else targets, search, load
        )
        checked, stats = materialize_with_aggregates(
            hit_lists.withColumn(
                "_wrong", ~F.col("ping_id").eqNullSafe(nearest["ping_id"])
            ),
            wrong=F.count_if("_wrong"),
        )
        checked = checked.withColumns(
            {name: nearest[name] for name in ("cab_id", "dist_mm")}
        )
        if not stats.wrong:
            yield checked
            return

        verified, checked = _split_at_first_invalid(checked, scope, stats.wrong)
        yield verified
        new_candidates = checked.select(*scope, BLOCK, F.inline("hits")).select(
            *candidates.columns
        )
        remaining = (
            candidates.unionByName(new_candidates)
            .distinct()
            .join(verified, cab_keys, "left_anti")
        )
        pings, candidates = run_concurrently(
            pings.sparkSession,
            partial(
                write_out,
                lookup_join(
                    pings, verified.select(*cab_keys), cab_keys, "ping_id", "left_anti"
                ),
            ),
            partial(write_out, remaining),
        )
        # A block's own assignments are about to be recomputed, so only other blocks constrain it.
        taken_elsewhere_at = F.when(
            F.col("_taken_by") != F.col(BLOCK), F.col("_taken_at")
        )
        block_candidates = lookup_join(
            candidates, assigned_cabs, cab_keys, "ping_id"
        ).select(
            *candidates.columns,
            F.coalesce(taken_elsewhere_at, F.lit(NEVER_TAKEN)).alias("_free_until"),
        )
        # Fewer invalid assignments leave a larger search depth budget for each one.
        requests = _with_next_search_depth(
            checked, scope, max_depth, boost=max_depth // (8 * stats.wrong) + 1
        )
        requests = requests.select(*blocks.columns, "_depth")
        assignments = write_out(
            _assign_within_blocks(requests, block_candidates, scope)
        )


def _split_at_first_invalid(
    assignments: DataFrame, scope: Sequence[str], n_invalid: int
) -> tuple[DataFrame, DataFrame]:
    """Split assignments into those before the first invalid one in their scope, and the rest."""
    keys = [*scope, "_all"]
    keyed = assignments.withColumn("_all", F.col("_turn") >= 0)
    first_invalid = (
        keyed.filter("_wrong").groupBy(*keys).agg(F.min("_turn").alias("_first_wrong"))
    )
    joined = keyed.join(
        broadcast_if_small(first_invalid, n_invalid if scope else 1), keys, "left"
    )
    is_pending = F.coalesce(F.col("_turn") >= F.col("_first_wrong"), F.lit(False))
    return joined.filter(~is_pending), joined.filter(is_pending)


def _with_next_search_depth(
    assignments: DataFrame, scope: Sequence[str], max_depth: int, boost: int
) -> DataFrame:
    """Increase ``_depth`` for the first invalid assignment per block and nearest-cab cell.

    Requests in such a group compete for the same cabs, so one deep search fetches enough
    candidates for all of them without a long hit list per request.
    """
    nearest_cell = map_cell("get(hits, 0).lat", "get(hits, 0).lon")
    cell_window = Window.partitionBy(*scope, BLOCK, *nearest_cell)
    first_invalid_turn = F.min(F.when(F.col("_wrong"), F.col("_turn"))).over(
        cell_window
    )
    n_candidates = (
        4 * boost * F.count_if("_wrong").over(cell_window) + OFFERS_PER_REQUEST
    )
    depth = F.least(F.pow(2, F.ceil(F.log2(n_candidates))), F.lit(max_depth)).cast(
        "int"
    )
    return assignments.withColumn(
        "_depth",
        F.when(F.col("_turn") == first_invalid_turn, depth).otherwise(
            OFFERS_PER_REQUEST
        ),
    )


def _assign_within_blocks(
    requests: DataFrame, candidates: DataFrame, scope: Sequence[str]
) -> DataFrame:
    columns = requests.columns
    schema = StructType(
        [*requests.schema, *StructType.fromDDL(CHOICE_FIELDS)]
    ).toNullable()

    def assign_block(block: pa.Table, pings: pa.Table) -> pa.Table:
        block = deduplicate_by_id(block.select(columns), "request_id").sort_by("_turn")
        pings = deduplicate_by_id(pings, "ping_id")
        ping_indices = (
            _assign_sequentially(block, pings)
            if len(pings)
            else np.full(len(block), -1)
        )
        matched = pings.take(pa.array(ping_indices, mask=ping_indices < 0))
        coords = [
            side[axis].fill_null(0)
            for side in (block, matched)
            for axis in ("lat", "lon")
        ]
        distances = pa.array(haversine_mm(*map(numbers, coords)), mask=ping_indices < 0)
        return to_result_table(
            [*block.columns, matched["ping_id"], matched["cab_id"], distances], schema
        )

    return apply_to_groups(requests, candidates, scope, [BLOCK], assign_block, schema)


def _assign_sequentially(requests: pa.Table, pings: pa.Table) -> np.ndarray:
    """Greedily match requests in order. Return each one's index in ``pings``, or -1 if unmatched."""
    request_lat = numbers(requests["lat"])
    request_lon = numbers(requests["lon"])
    lat = numbers(pings["lat"])
    lon = numbers(pings["lon"])
    request_vectors = unit_vectors(request_lat, request_lon)
    ping_vectors = unit_vectors(lat, lon)
    cab_codes, cab_ids = factorize(pings["cab_id"])
    free_until = np.empty(len(cab_ids), np.int64)
    free_until[cab_codes] = numbers(pings["_free_until"])

    def compute_distances(request_idx, ping_idx):
        return haversine_mm(
            request_lat[request_idx],
            request_lon[request_idx],
            lat[ping_idx],
            lon[ping_idx],
        )

    shared_candidates = {}
    for group in _largest_colocated_groups(
        request_lat, request_lon, at_least=math.isqrt(len(ping_vectors))
    ):
        # Co-located requests share one iterator, so each resumes where the previous one stopped.
        sorted_pings = iter(
            np.argsort(compute_distances(group[0], slice(None)), kind="stable")
        )
        shared_candidates |= dict.fromkeys(group.tolist(), sorted_pings)

    free_index = None
    assignments = np.full(len(requests), -1)
    turns = zip(
        numbers(requests["_turn"]).tolist(),
        _iter_shortlists(request_vectors, ping_vectors, compute_distances),
    )
    for row, (turn, shortlist) in enumerate(turns):
        candidates = shared_candidates.get(row, shortlist)
        ping = next((i for i in candidates if free_until[cab_codes[i]] >= turn), None)
        if ping is None:
            if free_index is None or free_index.searches == SEARCHES_PER_CUT:
                free_pings = np.flatnonzero(free_until[cab_codes] >= turn)
                free_index = (
                    _FreePingIndex(free_pings, ping_vectors, cab_codes)
                    if free_pings.size
                    else None
                )
            nearest = (
                free_index.nearest_free(request_vectors[row], free_until, turn)
                if free_index
                else ()
            )
            if not len(nearest):
                break
            ping = (
                nearest[compute_distances(row, nearest).argmin()]
                if len(nearest) > 1
                else nearest[0]
            )
        assignments[row], free_until[cab_codes[ping]] = ping, turn - 1
    return assignments


def _iter_shortlists(
    request_vectors: np.ndarray, ping_vectors: np.ndarray, distance_fn: Callable
) -> Iterator[np.ndarray]:
    """Yield each request's nearest pings, searching in batches to bound working memory."""
    tree = BoxTree(ping_vectors, ping_vectors)

    def search_batch(offset: int) -> np.ndarray:
        batch = request_vectors[offset : offset + PROBES_AT_ONCE]
        max_mm = np.full(len(batch), ANTIPODE_MM)
        return tree.nearest(
            batch, SHORTLIST_SIZE, max_mm, lambda i, j: distance_fn(offset + i, j)
        )[0]

    for offset in range(0, len(request_vectors), PROBES_AT_ONCE):
        yield from search_batch(offset)


def _largest_colocated_groups(
    lat: np.ndarray, lon: np.ndarray, at_least: int
) -> list[np.ndarray]:
    _, group_ids, sizes = np.unique(
        lat + 1j * lon, return_inverse=True, return_counts=True
    )
    largest = np.argsort(-sizes)[:MAX_COLOCATED_GROUPS]
    return [np.flatnonzero(group_ids == i) for i in largest if sizes[i] >= at_least]


class _FreePingIndex:
    """Spatial index of free pings in compact patches, used when a shortlist is exhausted."""

    def __init__(
        self, pings: np.ndarray, ping_vectors: np.ndarray, cab_codes: np.ndarray
    ):
        leaf_indices, _, _ = build_kd_splits(
            ping_vectors[pings], (len(pings) // PATCH_PINGS).bit_length()
        )
        self._pings = pings.take(leaf_indices, mode="wrap")
        self._points, self._cabs = ping_vectors[self._pings], cab_codes[self._pings]
        self._low, self._high = (
            agg(self._points, axis=1).T.copy() for agg in (np.min, np.max)
        )
        self._open = np.ones(len(self._pings), bool)
        self.searches = 0

    def nearest_free(
        self, query_vector: np.ndarray, free_until: np.ndarray, turn: int
    ) -> np.ndarray:
        """Return the sorted indices of the free pings within cosine tolerance of the nearest."""
        self.searches += 1
        deltas = (
            np.minimum(np.maximum(query_vector[:, None], self._low), self._high)
            - query_vector[:, None]
        )
        upper_bounds = 1 - (deltas * deltas).sum(axis=0) / 2
        while self._open.any():
            best_patch = np.where(self._open, upper_bounds, -np.inf).argmax(
                keepdims=True
            )
            best_cosine = self._cosines(
                best_patch, query_vector, free_until, turn
            ).max()
            if best_cosine > -np.inf:
                patches = np.flatnonzero(
                    self._open & (upper_bounds > best_cosine - COSINE_TOLERANCE)
                )
                cosines = self._cosines(patches, query_vector, free_until, turn)
                return np.sort(
                    self._pings[patches][cosines > cosines.max() - COSINE_TOLERANCE]
                )
        return np.empty(0, np.int64)

    def _cosines(
        self,
        patches: np.ndarray,
        query_vector: np.ndarray,
        free_until: np.ndarray,
        turn: int,
    ) -> np.ndarray:
        is_free = free_until[self._cabs[patches]] >= turn
        self._open[patches] = is_free.any(axis=1)
        return np.where(is_free, self._points[patches] @ query_vector, -np.inf)
