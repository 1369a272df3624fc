"""Row counts per one-degree area, used to prune the pool to the areas that requests can reach.

There are only 65,341 areas worldwide, so the aggregate stays small regardless of pool size.
"""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from curbline.functions.geo import AREA_COLUMNS, AREA_ROWS
from curbline.operators.arrow import numbers
from curbline.operators.box_tree import unit_vectors

N_AREAS = AREA_ROWS * AREA_COLUMNS
# Upper bound on the angular distance from any point to the centre of its area.
AREA_RADIUS = np.radians(0.71)
MAX_PAIRS_PER_BATCH = 2**21


class AreaCounts:
    """Row counts grouped by ``round_id``, ``role`` and ``area``."""

    def __init__(self, rows: DataFrame):
        self._counts = (
            rows.groupBy("round_id", "role", "area").count().dropna().toArrow()
        )

    def of(self, round_ids: Iterable[int], *roles: str) -> np.ndarray:
        """Return the row count per area for the given rounds and roles."""
        round_filter = pc.field("round_id").isin(pa.array(round_ids, pa.int64()))
        rows = self._counts.filter(round_filter & pc.field("role").isin(roles))
        return np.bincount(
            numbers(rows["area"]), numbers(rows["count"]), N_AREAS
        ).astype(np.int64)


def estimate_requests_per_area(
    request_counts: np.ndarray, min_counts: np.ndarray, max_counts: np.ndarray, k: int
) -> np.ndarray:
    """Count, per area, the requests that may have one of their ``k`` nearest pool rows there.

    Each area has between ``min_counts`` and ``max_counts`` pool rows. An area is pruned if closer
    areas are guaranteed to contain ``k`` rows, wherever the points lie within their areas.
    """
    estimates = np.zeros_like(request_counts)
    pool_areas = np.flatnonzero(max_counts)
    request_areas = np.flatnonzero(request_counts)
    if not pool_areas.size:
        return estimates
    for batch in np.array_split(
        request_areas, len(request_areas) * len(pool_areas) // MAX_PAIRS_PER_BATCH + 1
    ):
        angles = np.arccos(
            (_area_centres(batch) @ _area_centres(pool_areas).T).clip(-1, 1)
        )
        order = np.argsort(angles, axis=1)
        has_k_rows = min_counts[pool_areas][order].cumsum(axis=1) >= k
        radius = np.take_along_axis(angles, order, 1).min(
            axis=1, where=has_k_rows, initial=np.pi
        )
        estimates[pool_areas] += request_counts[batch] @ (
            angles <= radius[:, None] + 4 * AREA_RADIUS
        )
    return estimates


def _area_centres(areas: np.ndarray) -> np.ndarray:
    row, column = np.divmod(areas, AREA_COLUMNS)
    return unit_vectors(row - 89.5, column - 179.5)
