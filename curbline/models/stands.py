"""Place cab stands in each one-degree area by running k-means on its pickups.

Spark first aggregates pickups into a grid of 256 by 256 cells per area. All areas are then fitted
in parallel on those weighted cells, so the grid size bounds the cost of even the busiest area.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from curbline.functions.geo import distance_sql, map_area, map_cell
from curbline.operators.arrow import to_result_table, numbers
from curbline.session import shuffle_partitions

AREA = ["area_y", "area_x"]
STAND_SCHEMA = (
    "area_y int, area_x int, stand_no int, stand_lat double, stand_lon double"
)
STANDS_PER_AREA = 8
CELLS_PER_DEGREE = 256
RESTARTS = 4
# Stop once an iteration reduces the sum of squared distances by less than this fraction.
TOLERANCE = 1e-4


def place_stands(
    pickups: DataFrame, per_area: int = STANDS_PER_AREA, seed: int = 0
) -> DataFrame:
    """Return up to ``per_area`` stands per area: ``stand_no``, ``stand_lat`` and ``stand_lon``."""
    schema = StructType.fromDDL(STAND_SCHEMA)

    def fit_area(cells: pa.Table) -> pa.Table:
        cells = cells.sort_by([("cell_y", "ascending"), ("cell_x", "ascending")])
        points = np.column_stack([numbers(cells["lat"]), numbers(cells["lon"])])
        if len(points) > per_area:
            # A planar approximation is adequate within one degree once longitudes are scaled.
            scale = np.array(
                [1.0, np.cos(np.radians(min(cells["area_y"][0].as_py(), 89) + 0.5))]
            )
            centroids = (
                _k_means(points * scale, numbers(cells["weight"]), per_area, seed)
                / scale
            )
            points = np.clip(centroids, points.min(axis=0), points.max(axis=0))
        area = cells.select(AREA).slice(0, len(points))
        return to_result_table(
            [*area.columns, np.arange(len(points)), *points.T], schema
        )

    # Decimal means do not depend on the order of addition, so a retried task fits the same stands.
    means = [
        F.expr(f"double(avg({axis}::DECIMAL(10, 7))) AS {axis}")
        for axis in ("lat", "lon")
    ]
    return (
        pickups.groupBy(*map_area(), *map_cell(per_degree=CELLS_PER_DEGREE))
        .agg(*means, F.count("*").alias("weight"))
        .repartition(shuffle_partitions(pickups.sparkSession), *AREA)
        .groupBy(*AREA)
        .applyInArrow(fit_area, schema)
    )


def with_nearest_stand(pickups: DataFrame, stands: DataFrame) -> DataFrame:
    """Add each pickup's area, nearest stand in it and ``dist_mm``; lower ``stand_no`` wins ties."""
    stand = F.struct("stand_no", "stand_lat", "stand_lon")
    # The globe has 65,341 one-degree areas, which bounds the broadcast size.
    area_stands = F.broadcast(
        stands.groupBy(*AREA).agg(F.collect_list(stand).alias("stands"))
    )
    dist_mm = distance_sql("lat", "lon", "stand.stand_lat", "stand.stand_lon")
    candidates_sql = f"transform(stands, stand -> named_struct('dist_mm', {dist_mm}, 'stand', stand))"
    return (
        pickups.select("*", *map_area())
        .join(area_stands, AREA)
        .withColumn("nearest", F.array_min(F.expr(candidates_sql)))
        .select(*pickups.columns, *AREA, "nearest.stand.*", "nearest.dist_mm")
    )


def _k_means(points: np.ndarray, weights: np.ndarray, k: int, seed: int) -> np.ndarray:
    """Return the best centroids from several runs of Lloyd's algorithm with k-means++ seeding."""
    rng = np.random.default_rng(seed)
    inits = [_init_centroids(points, weights, k, rng) for _ in range(RESTARTS)]
    runs = [_run_lloyd_iterations(points, weights, init) for init in inits]
    return min(
        runs,
        key=lambda centroids: weights
        @ _squared_distances(points, centroids).min(axis=1),
    )


def _init_centroids(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    indices = []
    sampling_weights = weights.astype(float)
    while len(indices) < k and sampling_weights.sum() > 0:
        indices.append(
            rng.choice(len(points), p=sampling_weights / sampling_weights.sum())
        )
        sampling_weights = weights * _squared_distances(points, points[indices]).min(
            axis=1
        )
    return points[indices]


def _run_lloyd_iterations(
    points: np.ndarray, weights: np.ndarray, centroids: np.ndarray
) -> np.ndarray:
    cost = np.inf
    sq_distances = _squared_distances(points, centroids)
    while (new_cost := weights @ sq_distances.min(axis=1)) < (1 - TOLERANCE) * cost:
        nearest = sq_distances.argmin(axis=1)
        member_weights = (nearest == np.unique(nearest)[:, None]) * weights
        centroids = member_weights @ points / member_weights.sum(axis=1, keepdims=True)
        cost = new_cost
        sq_distances = _squared_distances(points, centroids)
    return centroids


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((points[:, None] - centroids) ** 2).sum(axis=2)
