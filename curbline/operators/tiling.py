"""Partition the globe into tiles with equal point counts, and find the tiles near a point.

Tiles come from k-d tree splits of a sample, so dense areas get many small tiles and sparse areas
get a few large ones. After ``level`` splits there are ``2 ** level`` tiles; a smaller scope uses
a coarser level of the same tree.
"""

from collections.abc import Callable, Sequence
from copy import copy

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbline.functions.barrier import pushdown_barrier
from curbline.functions.geo import unit_vector
from curbline.operators.arrow import repartition_by_group, numbers, to_list_array
from curbline.operators.box_tree import BoxTree, build_kd_splits, unit_vectors
from curbline.operators.skew import broadcast_if_small
from curbline.session import TaskLimits, materialize_with_aggregates

LEVEL, TILE = "_level", "_tile"

# These limits bound the data collected to the driver and shipped with tasks: about two million
# sampled points and 65,536 bounding boxes. The search salts tiles still oversized at MAX_LEVEL.
MAX_LEVEL = 16
SAMPLES_PER_TILE = 32
MIN_SAMPLE = 20_000

# Splits are approximate, so the target tile size is the row limit divided by this factor.
HEADROOM = 3


class Tiling:
    """A spatial partitioning fitted to a table of valid points, reusable for any subset of it.

    Tiles are deterministic for the same rows and ``tile_rows`` (the session limit by default).
    ``share`` is the largest fraction of rows that any search reads; tiles grow in inverse
    proportion to it.

    Attributes:
        n_tiles: the number of non-empty tiles at the finest level; 0 if no scope was split.
        most_tiles: the total number of tiles at the finest level, including empty ones.
        tiles_fit: whether every tile of every scope is known to fit in one task.
    """

    def __init__(
        self,
        points: DataFrame,
        scope: Sequence[str] = (),
        tile_rows: int | None = None,
        share: float = 1,
    ):
        tile_rows = tile_rows or TaskLimits.of(points.sparkSession).tile_rows
        level = _split_depth(F.col("count") * share, tile_rows)
        sizes, stats = materialize_with_aggregates(
            points.groupBy(*scope).count().withColumn(LEVEL, level),
            points=F.sum("count"),
            level=F.max(LEVEL),
            tiled=F.count_if(F.col(LEVEL) > 0),
        )
        self._scope = list(scope)
        self._level = stats.level or 0
        self._levels = broadcast_if_small(
            sizes.filter(F.col(LEVEL) > 0).drop("count"), stats.tiled
        )
        self._halvings = []
        self._crowded_latitudes = []
        self._tile_rows = tile_rows
        self.n_tiles, self.most_tiles, self.tiles_fit = 0, 1 << self._level, True
        if self._level:
            self._cut_sample(points, stats.points)
            self.tiles_fit = self._measure_tiles(points) <= tile_rows and not scope

    def place(self, df: DataFrame) -> DataFrame:
        """Add the level of each row's scope and the tile containing its point at that level."""
        if self._scope and self._level:
            df = df.join(self._levels, self._scope, "left").fillna(0, LEVEL)
        else:
            df = df.withColumn(LEVEL, F.lit(self._level))
        tile = F.expr(f"shiftright({TILE}, {self._level} - {LEVEL})")
        return self._with_finest_tile(df).withColumn(TILE, pushdown_barrier(tile))

    def distribute(self, df: DataFrame) -> DataFrame:
        """Repartition rows by tile so that a search can use them without another shuffle."""
        return repartition_by_group(
            self.place(df).drop(LEVEL), self._scope, [TILE], self.most_tiles
        )

    def may_be_crowded(self) -> Column | None:
        """Return a predicate for rows that may be at a hotspot, or None if there are no hotspots.

        A hotspot is an exact location shared by a significant fraction of a tile's rows.
        """
        return (
            F.col("lat").isin(self._crowded_latitudes)
            if self._crowded_latitudes
            else None
        )

    def without_crowds(
        self, tiled_df: DataFrame, subsets: Sequence[Column]
    ) -> "Tiling":
        """Return a copy of this tiling for ``tiled_df``, whose hotspots need no further pruning.

        Each search must be restricted to the rows matching one of the predicates in ``subsets``.
        """
        size = F.array_max(F.array(*map(F.count_if, subsets))).alias("most")
        max_size = (
            tiled_df.groupBy(*self._scope, TILE).agg(size).agg(F.max("most")).first()[0]
            or 0
        )
        tiling = copy(self)
        tiling._crowded_latitudes, tiling.tiles_fit = [], max_size <= self._tile_rows
        return tiling

    def nearest_tiles(self, radius_mm: Column, skip: int, count: int) -> Column:
        """Return up to ``count`` tiles within ``radius_mm``, after skipping the ``skip`` nearest.

        Rows must already have been assigned a tile by :meth:`place`.
        """
        nearest_udf = F.arrow_udf(self.tile_finder(skip, count), "array<int>")
        return nearest_udf("lat", "lon", LEVEL, radius_mm)

    def tile_finder(self, skip: int, count: int) -> Callable[..., pa.Array]:
        """Build an executor-side :meth:`nearest_tiles` over arrays of points, levels and radii."""
        finest_level, (tiles, low, high), tree_cache = self._level, self._boxes, {}

        def get_tree(level: int) -> tuple[np.ndarray, BoxTree]:
            if level not in tree_cache:
                tile_ids, starts = np.unique(
                    tiles >> (finest_level - level), return_index=True
                )
                corners = np.minimum.reduceat(low, starts), np.maximum.reduceat(
                    high, starts
                )
                tree_cache[level] = tile_ids, BoxTree(*corners)
            return tree_cache[level]

        def nearest_tiles(
            lat: pa.Array, lon: pa.Array, levels: pa.Array, radii: pa.Array
        ) -> pa.Array:
            points = unit_vectors(numbers(lat), numbers(lon))
            levels, radii = numbers(levels), numbers(radii)
            nearest = np.full(
                (len(points), min(skip + count, len(tiles))), -1, np.int32
            )
            for level in np.unique(levels):
                rows = np.flatnonzero(levels == level)
                tile_ids, tree = get_tree(int(level))
                indices, _ = tree.nearest(points[rows], skip + count, radii[rows])
                nearest[rows, : indices.shape[1]] = np.where(
                    indices >= 0, tile_ids[indices], -1
                )
            nearest = nearest[:, skip:]
            return to_list_array(nearest >= 0, pa.array(nearest[nearest >= 0]))

        return nearest_tiles

    def _cut_sample(self, points: DataFrame, row_count: int) -> None:
        sample_size = max(SAMPLES_PER_TILE << self._level, MIN_SAMPLE)
        sample = _sample_by_hash(points, sample_size, row_count)
        lat = numbers(sample["lat"])
        lon = numbers(sample["lon"])
        latitudes, counts = np.unique(lat, return_counts=True)
        points_per_tile = len(lat) >> self._level
        self._crowded_latitudes = latitudes[
            counts > max(1, points_per_tile // 8)
        ].tolist()

        _, axes, splits = build_kd_splits(unit_vectors(lat, lon), self._level)
        for level in range(self._level):
            nodes = slice(1 << level, 2 << level)
            axis, split = (
                f"{_array_sql(values[nodes])}[{TILE}]" for values in (axes, splits)
            )
            self._halvings.append(
                F.expr(f"2 * {TILE} + int(_xyz[int({axis})] >= {split})")
            )

    def _with_finest_tile(self, df: DataFrame) -> DataFrame:
        df = df.withColumns({"_xyz": F.array(*unit_vector()), TILE: F.lit(0)})
        for split_expr in self._halvings:
            df = df.withColumn(TILE, split_expr)
        return df.drop("_xyz")

    def _measure_tiles(self, points: DataFrame) -> int:
        """Store each non-empty tile's exact bounding box and return the largest row count."""
        axes = unit_vector()
        aggregates = [F.count("*").alias("n"), *map(F.min, axes), *map(F.max, axes)]
        tile_stats = self._with_finest_tile(points).groupBy(TILE).agg(*aggregates)
        tiles, sizes, *corners = map(
            numbers, tile_stats.toArrow().sort_by(TILE).columns
        )
        self._boxes = tiles, np.column_stack(corners[:3]), np.column_stack(corners[3:])
        self.n_tiles = len(tiles)
        return sizes.max()


def _sample_by_hash(points: DataFrame, sample_size: int, row_count: int) -> pa.Table:
    """Return a sorted sample of about ``sample_size`` points, independent of partitioning.

    Duplicate rows hash identically and count once, so the sample may be empty. If it is,
    sampling is retried with a larger fraction.
    """
    score = F.pmod(F.xxhash64(*points.columns), F.lit(2**52)) / 2**52
    fraction = sample_size / row_count
    while not (
        sample := points.filter(score < fraction)
        .distinct()
        .select("lat", "lon")
        .toArrow()
    ):
        fraction *= 16
    return sample.sort_by([("lat", "ascending"), ("lon", "ascending")])


def _split_depth(row_count: Column, tile_rows: int) -> Column:
    """Return the k-d tree depth to use for ``row_count`` points."""
    depth = F.least(F.ceil(F.log2(HEADROOM * row_count / tile_rows)), F.lit(MAX_LEVEL))
    return F.when(row_count > tile_rows, depth).otherwise(0).cast("int")


def _array_sql(values: np.ndarray) -> str:
    """Build a SQL array from one string, which parses much faster than a literal per value."""
    return (
        f"CAST(split('{' '.join(map(repr, values.tolist()))}', ' ') AS ARRAY<DOUBLE>)"
    )
