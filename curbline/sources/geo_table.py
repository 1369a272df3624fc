"""A spatially partitioned point table that lets radius searches read only nearby files."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbline.functions.geo import NEARBY_MM, bounding_box, z_order
from curbline.operators.radius import within_radius
from curbline.sources.store import PartLog

# Ten-degree regions are under 1,600 km across, and about 700 of them cover the globe.
REGION_DEGREES = 10


class GeoTable:
    """A point table partitioned by region (``cell``) and Z-ordered within each partition.

    Partition pruning skips distant regions. Z-ordering gives every file and row group a narrow
    ``lat`` and ``lon`` range, so Parquet min/max statistics also skip most of a dense region.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self._loads = PartLog(spark, path, f"{schema}, cell string")

    def append(self, points: DataFrame, load_id: int = 0) -> None:
        """Append points, which must be valid. Dense regions are split across multiple files."""
        keyed_points = points.withColumns(
            {
                "cell": _region(),
                "_curve": z_order(),
                "_row": F.xxhash64(*points.columns),
            }
        )
        clustered_points = keyed_points.repartitionByRange(
            "cell", "_curve", "_row"
        ).sortWithinPartitions("cell", "_curve")
        self._loads.append(
            load_id, clustered_points.drop("_curve", "_row"), partition_by=["cell"]
        )

    def read(self) -> DataFrame:
        """Read all rows, including the ``cell`` partition column."""
        return self._loads.read().drop(self._loads.column)

    def search(self, lat: float, lon: float, radius_mm: int = NEARBY_MM) -> DataFrame:
        """Return rows at most ``radius_mm`` from a point, with the distance as ``dist_mm``."""
        lat_range, lon_ranges = bounding_box(lat, lon, radius_mm)
        cells = [
            f"y{lat_index}x{lon_index}"
            for lat_index in _region_range(*lat_range)
            for lon_range in lon_ranges
            for lon_index in _region_range(*lon_range)
        ]
        return within_radius(
            self.read().filter(F.col("cell").isin(cells)), lat, lon, radius_mm
        )


def _region() -> Column:
    lat_index, lon_index = (
        F.floor(F.col(axis) / REGION_DEGREES) for axis in ("lat", "lon")
    )
    return F.concat(F.lit("y"), lat_index, F.lit("x"), lon_index)


def _region_range(low: float, high: float) -> range:
    return range(
        math.floor(low / REGION_DEGREES), math.floor(high / REGION_DEGREES) + 1
    )
