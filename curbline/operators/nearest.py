"""Exact nearest-neighbour joins on the sphere, at any distance.

Stored points (targets) are partitioned into tiles of bounded size, and query points (probes) are
shuffled to tiles in rounds (waves). The first wave searches each probe's home tile, which resolves
nearly all probes and bounds the search radius of the rest. Each later wave searches more tiles,
nearest first and only within that shrinking radius. A probe far from every town therefore costs a
few tile searches and never a full table scan.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from curbline.functions.geo import ANTIPODE_MM, distance_mm
from curbline.operators.arrow import (
    TASK,
    apply_to_groups,
    to_result_table,
    factorize,
    numbers,
    deduplicate_by_id,
    to_list_array,
)
from curbline.operators.box_tree import BoxTree, haversine_mm, unit_vectors
from curbline.operators.ordered import with_row_number, top_rows
from curbline.operators.skew import (
    SALT,
    LargeScopes,
    SaltedTables,
    explode_salts,
    group_sizes,
    row_salt,
    repartition_for_replication,
    slice_groups,
)
from curbline.operators.tiling import LEVEL, TILE, Tiling
from curbline.session import TaskLimits, materialize, materialize_with_aggregates

# Default number of nearest neighbours per probe.
CANDIDATES = 10

WAVE_GROWTH = 8

# Up to this rank, Spark applies a limit per window before the shuffle.
RANK_LIMIT = "spark.sql.optimizer.windowGroupLimitThreshold"

# Replicating a tile is only worthwhile if each replica gets at least MIN_TASK_PROBES probes and
# at least one probe per TARGETS_PER_PROBE targets.
MIN_TASK_PROBES = 4_000
TARGETS_PER_PROBE = 8

# Probe batch size for querying a tile's index, which bounds a task's working memory.
PROBES_AT_ONCE = 10_000

# A task sorts its probes by latitude strip (each about 550 metres wide), then by longitude.
STRIPS_PER_DEGREE = 200


class TickWindow(NamedTuple):
    """Range filter: a target's long ``tick`` must be between the probe's ``start`` and ``end``."""

    tick: str
    start: str
    end: str


@dataclass(frozen=True)
class Search:
    """Parameters of a nearest-neighbour join.

    Attributes:
        k: number of hits per probe. Distance ties are broken by the lower target id.
        probe_id: the probes' long id column. Rows are deduplicated by this id.
        target_id: the targets' long id column, deduplicated in the same way.
        scope: non-null equi-join keys between probes and targets.
        distinct: a non-null target column. Only the nearest row for each value is returned.
        window: a range condition between each probe and its hits.
        depth: an int probe column that sets the number of hits per probe, from 1 to ``k``.
        max_mm: the maximum distance of a hit.
        carry: target columns to include in a hit besides its id and ``distinct``. Defaults to all.
    """

    k: int = CANDIDATES
    probe_id: str = "request_id"
    target_id: str = "ping_id"
    scope: Sequence[str] = ()
    distinct: str | None = None
    window: TickWindow | None = None
    depth: str | None = None
    max_mm: int = ANTIPODE_MM
    carry: Sequence[str] | None = None

    def __post_init__(self):
        if self.k < 1:
            raise ValueError(f"k must be positive, got {self.k}")


class ScopeLoad(NamedTuple):
    """Upper bounds on the probe and target counts per scope, with an optional precomputed tiling.

    Set ``unique_probes`` only if the probes are already deduplicated.
    """

    probes: int
    targets: int
    tiling: Tiling | None = None
    unique_probes: bool = False

    def useful_tasks(self) -> int:
        """Return the maximum useful parallelism, given that each task must index all targets."""
        return max(
            1, self.probes // max(MIN_TASK_PROBES, self.targets // TARGETS_PER_PROBE)
        )


def measure_load(
    probes: DataFrame, targets: DataFrame, scope: Sequence[str] = ()
) -> ScopeLoad:
    """Compute the maximum row count per scope for each side, in one job."""
    max_counts = (
        group_sizes(probes, targets, scope)
        .agg(F.max("n_left"), F.max("n_right"))
        .first()
    )
    return ScopeLoad(max_counts[0] or 0, max_counts[1] or 0)


def nearest_lists(
    probes: DataFrame,
    targets: DataFrame,
    search: Search = Search(),
    load: ScopeLoad | None = None,
    stored: bool = False,
) -> DataFrame:
    """Add a ``hits`` array with each probe's nearest targets, sorted by distance.

    Both sides need valid ``lat`` and ``lon`` columns. A hit is a struct of ``dist_mm`` and the
    target's non-scope columns. Pass ``load`` to skip the counting job. When searching the same
    targets repeatedly, use the load's tiling to partition them once in advance.

    Set ``stored`` to materialize the result for reuse. Unlike materializing the returned
    DataFrame, this writes no list twice.
    """
    limits = TaskLimits.of(probes.sparkSession)
    load = load or measure_load(probes, targets, search.scope)
    exceeds_probe_limit = load.probes > limits.probe_rows
    if exceeds_probe_limit and not load.unique_probes:
        # Duplicates of a probe go to the same task, so deduplicate before the shuffle to avoid skew.
        probes = probes.distinct()
    if (
        load.tiling
        or load.targets > limits.tile_rows
        or (search.scope and exceeds_probe_limit)
    ):
        return WaveSearch(probes, targets, search, load).run(stored)
    hit_lists = search_untiled(probes, targets, search, load)
    return materialize(hit_lists) if stored else hit_lists


def search_untiled(
    probes: DataFrame,
    targets: DataFrame,
    search: Search,
    load: ScopeLoad,
    index_factory: Callable | None = None,
) -> DataFrame:
    """Search scopes in parallel, one tile each. With no scope, replicate targets across tasks."""
    spark = probes.sparkSession
    limits = TaskLimits.of(spark)
    parallelism = min(spark.sparkContext.defaultParallelism, load.useful_tasks())
    n_salts = (
        1
        if search.scope
        else max(parallelism, math.ceil(load.probes / limits.probe_rows))
    )
    tile_search = TileSearch(probes, targets, search, index_factory)
    targets = repartition_for_replication(targets, search.target_id, n_salts)
    return apply_to_groups(
        probes.withColumn(SALT, row_salt(search.probe_id, F.lit(n_salts))),
        targets.withColumn(SALT, explode_salts(F.lit(n_salts))),
        search.scope,
        [SALT],
        tile_search.lists,
        tile_search.schema,
        n_salts,
    )


def nearest_join(
    probes: DataFrame, targets: DataFrame, search: Search = Search()
) -> DataFrame:
    """Run :func:`nearest_lists` and flatten the result with :func:`ranked_hits`."""
    return ranked_hits(nearest_lists(probes, targets, search), search.probe_id)


def ranked_hits(lists: DataFrame, probe_id: str = "request_id") -> DataFrame:
    """Explode ``hits`` into rows with the probe id, a 1-based ``rank`` and the hit's fields."""
    hits = lists.select(probe_id, F.posexplode("hits"))
    return hits.select(probe_id, (F.col("pos") + 1).alias("rank"), "col.*")


def nearest_to_point(
    targets: DataFrame,
    lat: float,
    lon: float,
    k: int = CANDIDATES,
    target_id: str = "ping_id",
) -> DataFrame:
    """Return the ``k`` targets nearest to a point, with ``rank`` and ``dist_mm``."""
    with_distance = targets.withColumn("dist_mm", distance_mm(lat, lon, "lat", "lon"))
    return top_rows(with_distance, k, "dist_mm", target_id)


class TileSearch:
    """Task-local nearest-neighbour search over the probes and targets of one tile.

    ``index_factory`` builds a custom index from the targets' unit vectors, replacing the box tree.
    """

    def __init__(
        self,
        probes: DataFrame,
        targets: DataFrame,
        search: Search,
        index_factory: Callable | None = None,
    ):
        self._search, self._index = search, index_factory
        key_cols = search.target_id, *search.scope, TILE, TASK
        self._target_columns = [
            search.target_id,
            *(c for c in targets.columns if c not in key_cols),
        ]
        carry_cols = targets.columns if search.carry is None else search.carry
        output_cols = search.target_id, search.distinct, *carry_cols
        self._hit_columns = [
            name for name in self._target_columns if name in output_cols
        ]
        # Distance and id are the first struct fields, so sorting hits puts them in rank order.
        fields = [targets.schema[name] for name in self._hit_columns]
        hit_type = StructType([StructField("dist_mm", LongType()), *fields])
        self.schema = StructType(
            [*probes.schema, StructField("hits", ArrayType(hit_type))]
        ).toNullable()

    def lists(self, probes: pa.Table, targets: pa.Table) -> pa.Table:
        """Return the probes with their hits. An optional ``_reach`` column caps the search radius."""
        search = self._search
        probes = _sort_by_locality(deduplicate_by_id(probes, search.probe_id))
        if search.depth:
            probes = probes.sort_by(search.depth)
        if "_reach" not in probes.column_names:
            probes = probes.append_column(
                "_reach", pa.array(np.full(len(probes), search.max_mm))
            )
        if probes.num_rows and targets.num_rows:
            targets = deduplicate_by_id(
                targets.select(self._target_columns), search.target_id
            )
            hits = self._find_hits(probes, targets)
        else:
            hits = pa.array([[]] * probes.num_rows, pa.list_(pa.null()))
        return to_result_table(
            [*probes.select(self.schema.names[:-1]).columns, hits], self.schema
        )

    def reach(self, lists: pa.RecordBatch) -> pa.Array:
        """Return the maximum distance at which a target could still improve each hit list."""
        search = self._search
        lengths = numbers(lists["hits"].value_lengths())
        is_full = lengths == (
            numbers(lists[search.depth]) if search.depth else search.k
        )
        distances = np.append(
            numbers(lists["hits"].flatten().field("dist_mm")), search.max_mm
        )
        return pa.array(distances[np.where(is_full, lengths.cumsum() - 1, -1)])

    def _find_hits(self, probes: pa.Table, targets: pa.Table) -> pa.ChunkedArray:
        """Return each probe's hit list. Probes must be sorted by depth and targets by id."""
        search = self._search
        lat = numbers(targets["lat"])
        lon = numbers(targets["lon"])
        vectors = unit_vectors(lat, lon)
        ticks = numbers(targets[search.window.tick]) if search.window else None
        labels = factorize(targets[search.distinct])[0] if search.distinct else None
        index = (
            self._index(vectors)
            if self._index
            else BoxTree(vectors, vectors, ticks, labels)
        )
        payload = targets.select(self._hit_columns)

        def search_batch(batch: pa.RecordBatch, k: int) -> pa.ListArray:
            probe_lat = numbers(batch["lat"])
            probe_lon = numbers(batch["lon"])
            window = (
                [[numbers(batch[bound]) for bound in search.window[1:]]]
                if search.window
                else []
            )
            indices, distances = index.nearest(
                unit_vectors(probe_lat, probe_lon),
                k,
                numbers(batch["_reach"]),
                lambda i, j: haversine_mm(probe_lat[i], probe_lon[i], lat[j], lon[j]),
                *window,
            )
            is_hit = indices >= 0
            hits = payload.take(indices[is_hit]).add_column(
                0, "dist_mm", pa.array(distances[is_hit])
            )
            fields = [column.combine_chunks() for column in hits.columns]
            return to_list_array(
                is_hit, pa.StructArray.from_arrays(fields, hits.column_names)
            )

        depths = (
            numbers(probes[search.depth])
            if search.depth
            else np.full(len(probes), search.k)
        )
        hit_lists = []
        for k, offset, size in zip(
            *np.unique(depths, return_index=True, return_counts=True)
        ):
            batches = (
                probes.slice(offset, size).combine_chunks().to_batches(PROBES_AT_ONCE)
            )
            hit_lists += [search_batch(batch, int(k)) for batch in batches]
        return pa.chunked_array(hit_lists)


def _sort_by_locality(probes: pa.Table) -> pa.Table:
    """Sort probes spatially. Nearby probes share hits, so the output compresses much better."""
    strip = np.floor(numbers(probes["lat"]) * STRIPS_PER_DEGREE)
    return probes.take(np.lexsort((numbers(probes["lon"]), strip)))


class WaveSearch:
    """Iterative nearest-neighbour search over targets partitioned into many tiles.

    With an ``index_factory`` (see :class:`TileSearch`), a tile's targets are never split, because
    the results of an approximate index would depend on the split.
    """

    def __init__(
        self,
        probes: DataFrame,
        targets: DataFrame,
        search: Search,
        load: ScopeLoad,
        index_factory: Callable | None = None,
    ):
        self._search = search
        self._limits = TaskLimits.of(probes.sparkSession)
        self._slice_targets = load.targets if index_factory else self._limits.tile_rows
        self._tiling = load.tiling or Tiling(targets, search.scope)
        self._tiles_fit = self._tiling.tiles_fit
        self._most_probes = load.probes
        self._probes = self._tiling.place(probes).withColumn("_home", F.col(TILE))
        self._search_tile = TileSearch(
            self._probes.drop(TILE), targets, search, index_factory
        )

        if (is_dense := self._tiling.may_be_crowded()) is not None:
            targets = prune_colocated_targets(
                targets.drop(TILE, TASK), is_dense, search
            )
        is_tiled = TILE in targets.columns
        self._tiles = targets if is_tiled else self._tiling.place(targets).drop(LEVEL)

        # A full list can only be improved by a target no farther than its last hit.
        self._wanted = F.col(search.depth) if search.depth else F.lit(search.k)
        self._reach = F.coalesce(
            F.get("hits", self._wanted - 1)["dist_mm"], F.lit(search.max_mm)
        )
        self._unvisited = F.array_remove("_tiles", F.col("_home"))

    def run(self, stored: bool = False) -> DataFrame:
        """Return the probes with their ``hits``. If ``stored``, also materialize the last wave."""
        hit_lists, has_split_tiles = self._visit(
            self._probes, self._most_probes, self._tiles, at_home=True
        )
        self._tiles_fit = not has_split_tiles
        if has_split_tiles:
            hit_lists = self._merge(hit_lists)

        resolved = []
        tile_offset = 0
        wave_size = WAVE_GROWTH
        is_unresolved = F.size(self._unvisited) > 0
        while tile_offset < self._tiling.n_tiles:
            if "_tiles" not in hit_lists.columns:
                next_tiles = self._tiling.nearest_tiles(
                    self._reach, tile_offset, wave_size
                )
                hit_lists = hit_lists.withColumn("_tiles", next_tiles)
            hit_lists, stats = materialize_with_aggregates(
                hit_lists,
                lists=F.count("*"),
                unproven=F.count_if(is_unresolved),
                widest=F.max(F.size("_tiles")),
            )
            if not stats.unproven:
                return self._result(*resolved, hit_lists)
            resolved.append(hit_lists.filter(~is_unresolved))
            hit_lists = self._look_further(
                hit_lists.filter(is_unresolved), stats.unproven, stats.widest
            )
            if stats.widest < wave_size:
                break
            tile_offset = tile_offset + wave_size
            wave_size = wave_size * WAVE_GROWTH
        return self._result(*resolved, materialize(hit_lists) if stored else hit_lists)

    @staticmethod
    def _result(*waves: DataFrame) -> DataFrame:
        return reduce(
            DataFrame.union, (wave.drop(LEVEL, "_home", "_tiles") for wave in waves)
        )

    def _look_further(
        self, lists: DataFrame, max_probes: int, max_tiles: int
    ) -> DataFrame:
        """Search each probe's ``_tiles`` and merge the results with its existing hits."""
        probe_tiles = lists.withColumns(
            {"_reach": self._reach, TILE: F.explode(self._unvisited)}
        )
        tiles = self._tiles
        keys = [*self._search.scope, TILE]
        max_keys = (
            max_probes * max_tiles if self._search.scope else self._tiling.n_tiles
        )
        if max_keys <= self._limits.broadcast_rows:
            tiles = tiles.join(
                F.broadcast(probe_tiles.select(*keys).distinct()), keys, "left_semi"
            )
        new_lists, _ = self._visit(
            probe_tiles.drop("hits", "_tiles"), max_probes, tiles
        )
        return self._merge(new_lists.unionByName(lists.drop("_tiles")))

    def _visit(
        self,
        probe_tiles: DataFrame,
        n_probes: int,
        tiles: DataFrame,
        at_home: bool = False,
    ) -> tuple[DataFrame, bool]:
        """Search each probe-tile pair. Return the hit lists and whether any tile was split."""
        salted_tables = self._share_out(probe_tiles, n_probes, tiles)
        has_split_tiles = any(salted.left_repeated for salted in salted_tables)
        func_and_schema = self._search_tile.lists, self._search_tile.schema
        if at_home and self._tiling.n_tiles and not has_split_tiles:
            func_and_schema = self._search_and_look_ahead()

        def search_tiles(salted: SaltedTables) -> DataFrame:
            tiles = salted.right.drop(TASK) if salted.extra_keys else salted.right
            keys = [TILE, *salted.extra_keys]
            n_groups = self._tiling.most_tiles * salted.most_slices
            return apply_to_groups(
                salted.left, tiles, self._search.scope, keys, *func_and_schema, n_groups
            )

        return (
            reduce(DataFrame.union, map(search_tiles, salted_tables)),
            has_split_tiles,
        )

    def _search_and_look_ahead(self) -> tuple[Callable, StructType]:
        """Return a tile search function that also adds each probe's next ``_tiles``, and its schema.

        Adding the column in a separate step would need a second Python worker for every task.
        """
        tile_search = self._search_tile
        find_tiles = self._tiling.tile_finder(0, WAVE_GROWTH)
        schema = StructType(
            [*tile_search.schema, StructField("_tiles", ArrayType(IntegerType()))]
        )

        def search_with_next_tiles(probes: pa.Table, targets: pa.Table) -> pa.Table:
            hit_lists = tile_search.lists(probes, targets)
            next_tiles = [
                find_tiles(
                    batch["lat"], batch["lon"], batch[LEVEL], tile_search.reach(batch)
                )
                for batch in hit_lists.to_batches(PROBES_AT_ONCE)
            ]
            next_tiles = pa.chunked_array(next_tiles, pa.list_(pa.int32()))
            return to_result_table([*hit_lists.columns, next_tiles], schema)

        return search_with_next_tiles, schema

    def _share_out(
        self, probe_tiles: DataFrame, n_probes: int, tiles: DataFrame
    ) -> list[SaltedTables]:
        """Salt groups too large for one task. If pre-partitioned, only hot tiles are reshuffled."""
        search = self._search
        max_probes = self._limits.probe_rows
        keys = [*search.scope, TILE]
        row_ids = (search.probe_id, search.target_id)
        if self._tiles_fit and n_probes <= max_probes:
            return [SaltedTables(probe_tiles, tiles)]

        unsalted = []
        if self._tiles_fit and TASK in tiles.columns:
            sizes = probe_tiles.groupBy(*keys).agg(F.count("*").alias("n_left"))
            hot_tiles = LargeScopes(sizes.filter(F.col("n_left") > max_probes), keys)
            unskewed_probes, probe_tiles = hot_tiles.split(probe_tiles)
            unsalted = [SaltedTables(unskewed_probes, tiles)]
            tiles = hot_tiles.split(tiles)[1]
            if not hot_tiles.n_scopes:
                return unsalted
        return [
            *unsalted,
            slice_groups(
                probe_tiles, tiles, keys, row_ids, (max_probes, self._slice_targets)
            ),
        ]

    def _merge(self, partial_hits: DataFrame) -> DataFrame:
        """Merge each probe's per-tile hit lists into a single top-k list."""
        probe_cols = [name for name in partial_hits.columns if name != "hits"]
        all_hits = F.flatten(F.collect_list("hits"))
        if distinct_col := self._search.distinct:
            hits = partial_hits.select(
                *probe_cols, F.explode_outer("hits").alias("hit")
            )
            partial_hits = hits.groupBy(
                *probe_cols, F.col("hit")[distinct_col].alias("_label")
            ).agg(F.min("hit").alias("hit"))
            all_hits = F.collect_list("hit")
        merged = partial_hits.groupBy(*probe_cols).agg(
            F.sort_array(all_hits).alias("hits")
        )
        return merged.withColumn("hits", F.slice("hits", 1, self._wanted))


def prune_colocated_targets(
    targets: DataFrame, is_dense: Column, search: Search
) -> DataFrame:
    """Among targets matching ``is_dense``, keep only the ``k`` lowest ids at each exact point.

    The rest can never be hits. Spatial partitioning cannot separate co-located rows, so they are
    pruned before the shuffle instead.
    """
    point_keys = [
        *search.scope,
        "lat",
        "lon",
        *([search.window.tick] if search.window else []),
    ]
    candidates = targets.filter(is_dense)
    if search.distinct:
        min_id_row = F.min_by(F.struct(*targets.columns), search.target_id).alias(
            "_target"
        )
        candidates = (
            candidates.groupBy(*point_keys, search.distinct)
            .agg(min_id_row)
            .select("_target.*")
        )
    else:
        candidates = candidates.distinct()
    if search.k <= int(targets.sparkSession.conf.get(RANK_LIMIT)):
        rank = F.row_number().over(
            Window.partitionBy(*point_keys).orderBy(search.target_id)
        )
        candidates = candidates.withColumn("_rank", rank).filter(
            F.col("_rank") <= search.k
        )
    else:
        candidates = with_row_number(
            candidates, point_keys, [search.target_id], "_rank"
        ).filter(f"_rank < {search.k}")
    return targets.filter(~is_dense).unionByName(materialize(candidates.drop("_rank")))
