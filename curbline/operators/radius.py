"""Fixed-radius searches around a single point or around every row of a table."""

import math
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbline.functions.geo import (
    NEARBY_MM,
    SearchGrid,
    bounding_box,
    distance_mm,
    padded_angle,
)
from curbline.operators.skew import salted_pair_join


def within_radius(
    df: DataFrame, lat: float, lon: float, radius_mm: int = NEARBY_MM
) -> DataFrame:
    """Return the rows at most ``radius_mm`` from a point, with their ``dist_mm``.

    The bounding box filter uses plain comparisons, which are pushed down to the file scan and also
    exclude all invalid coordinates.
    """
    lat_range, lon_ranges = bounding_box(lat, lon, radius_mm)
    in_box = F.col("lat").between(*lat_range) & reduce(
        or_, (F.col("lon").between(*lon_range) for lon_range in lon_ranges)
    )
    candidates = df.filter(in_box).withColumn(
        "dist_mm", distance_mm(lat, lon, "lat", "lon")
    )
    return candidates.filter(F.col("dist_mm") <= radius_mm)


def radius_join(
    probes: DataFrame,
    targets: DataFrame,
    radius_mm: int = NEARBY_MM,
    row_ids: tuple[str, str] = ("request_id", "ping_id"),
    scope: Sequence[str] = (),
) -> DataFrame:
    """Join each probe to every target in its scope that is at most ``radius_mm`` away.

    Both sides need valid ``lat`` and ``lon`` columns and must share no other non-scope column
    names. The result has the probe columns, the target columns (with coordinates renamed to
    ``target_lat`` and ``target_lon``) and ``dist_mm``. This is an equi-join on grid cells that runs
    entirely in the JVM.
    """
    grid = SearchGrid(radius_mm)
    probe_cells = probes.withColumn(
        "_lon_scale", _min_longitude_scale(radius_mm)
    ).withColumn("_cell", F.explode(grid.covering_cells()))
    target_cells = targets.withColumn("_cell", grid.cell()).withColumnsRenamed(
        {"lat": "target_lat", "lon": "target_lon"}
    )
    return (
        salted_pair_join(probe_cells, target_cells, [*scope, "_cell"], row_ids)
        .filter(_may_be_within(radius_mm))
        .withColumn("dist_mm", distance_mm("lat", "lon", "target_lat", "target_lon"))
        .filter(F.col("dist_mm") <= radius_mm)
        .drop("_cell", "_lon_scale")
    )


def _min_longitude_scale(radius_mm: int) -> Column:
    """Return the minimum length ratio of a longitude degree to a latitude degree in the circle."""
    max_abs_lat = F.radians(F.abs("lat")) + padded_angle(radius_mm)
    return F.cos(F.least(max_abs_lat, F.lit(math.pi / 2)))


def _may_be_within(radius_mm: int) -> Column:
    """Prefilter on a planar lower bound of the distance, so most distant pairs skip trigonometry."""
    delta_lat = F.col("target_lat") - F.col("lat")
    delta_lon = (180 - F.abs(180 - F.abs(F.col("target_lon") - F.col("lon")))) * F.col(
        "_lon_scale"
    )
    return (
        delta_lat * delta_lat + delta_lon * delta_lon
        <= math.degrees(padded_angle(radius_mm)) ** 2
    )
