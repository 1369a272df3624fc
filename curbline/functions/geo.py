"""Points, great-circle distances and spatial grids.

A coordinate can be a column name, a nested field name or a numeric literal.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius (6,371,008.8 m). Distances are integer millimetres so that ties and radius
# checks are deterministic across machines.
EARTH_RADIUS_MM = 6_371_008_800.0
ANTIPODE_MM = round(math.pi * EARTH_RADIUS_MM)

# The radius within which a cab counts as nearby.
NEARBY_MM = 400_000

# Dimensions of the global one-degree grid, including both endpoints of each axis.
AREA_ROWS, AREA_COLUMNS = 181, 361

Coordinate = str | float


def _coordinate_sql(value: Coordinate) -> str:
    return value if isinstance(value, str) else f"({float(value)!r}D)"


def point(lat: Coordinate = "lat", lon: Coordinate = "lon") -> Column:
    """Build a ``struct<lat, lon>`` from two coordinates."""
    return F.expr(
        f"named_struct('lat', {_coordinate_sql(lat)}, 'lon', {_coordinate_sql(lon)})"
    )


def is_valid_point(lat: Coordinate = "lat", lon: Coordinate = "lon") -> Column:
    """Check that ``lat`` is in [-90, 90] and ``lon`` in [-180, 180]. The result is never null."""
    lat = _coordinate_sql(lat)
    lon = _coordinate_sql(lon)
    # Spark sorts NaN above every number, so the upper bounds exclude it.
    return F.expr(
        f"{lat} IS NOT NULL AND {lat} >= -90 AND {lat} <= 90 "
        f"AND {lon} IS NOT NULL AND {lon} >= -180 AND {lon} <= 180"
    )


def distance_mm(
    lat1: Coordinate, lon1: Coordinate, lat2: Coordinate, lon2: Coordinate
) -> Column:
    """Return the haversine distance between two valid points, in millimetres rounded half up."""
    return F.expr(distance_sql(lat1, lon1, lat2, lon2))


def distance_sql(
    lat1: Coordinate, lon1: Coordinate, lat2: Coordinate, lon2: Coordinate
) -> str:
    """Return :func:`distance_mm` as Spark SQL, for use in a lambda or a statement."""
    lat1, lon1, lat2, lon2 = map(_coordinate_sql, (lat1, lon1, lat2, lon2))
    dlat = f"{lat2} - {lat1}"
    dlon = f"{lon2} - {lon1}"
    lat_sum = f"{lat1} + {lat2}"
    cos_lats = f"cos(radians({lat1})) * cos(radians({lat2}))"
    sin_half = f"sqrt(pow(sin(radians({dlat}) / 2), 2) + {cos_lats} * pow(sin(radians({dlon}) / 2), 2))"
    cos_half = f"sqrt(pow(sin(radians({lat_sum}) / 2), 2) + {cos_lats} * pow(cos(radians({dlon}) / 2), 2))"
    # asin loses precision for nearly antipodal points, so use atan2 with the chord to the antipode.
    half_angle = f"if(abs({dlat}) + abs({dlon}) < 160, asin({sin_half}), atan2({sin_half}, {cos_half}))"
    return f"floor({half_angle} * {_coordinate_sql(2 * EARTH_RADIUS_MM)} + 0.5D)"


def checked_distance_mm(
    lat1: Coordinate, lon1: Coordinate, lat2: Coordinate, lon2: Coordinate
) -> Column:
    """Return :func:`distance_mm`, or null if either point is invalid."""
    both_valid = is_valid_point(lat1, lon1) & is_valid_point(lat2, lon2)
    return F.when(both_valid, distance_mm(lat1, lon1, lat2, lon2))


def unit_vector(lat: Coordinate = "lat", lon: Coordinate = "lon") -> list[Column]:
    """Return unit-sphere x, y and z, which are continuous at the poles and the antimeridian."""
    lat = f"radians({_coordinate_sql(lat)})"
    lon = f"radians({_coordinate_sql(lon)})"
    axes = f"cos({lat}) * cos({lon})", f"cos({lat}) * sin({lon})", f"sin({lat})"
    return [F.expr(axis) for axis in axes]


def map_cell(
    lat: Coordinate = "lat",
    lon: Coordinate = "lon",
    per_degree: int = 100,
    name: str = "cell",
) -> list[Column]:
    """Return a valid point's row ``<name>_y`` and column ``<name>_x`` in a regular report grid."""
    return [
        F.expr(f"int(floor({_coordinate_sql(degrees)} * {per_degree}))").alias(
            f"{name}_{axis}"
        )
        for degrees, axis in ((lat, "y"), (lon, "x"))
    ]


def map_area(lat: Coordinate = "lat", lon: Coordinate = "lon") -> list[Column]:
    """Round a valid point down to whole degrees, as ``area_y`` and ``area_x``."""
    return map_cell(lat, lon, per_degree=1, name="area")


def area_number(lat: Coordinate = "lat", lon: Coordinate = "lon") -> Column:
    """Return a point's one-degree ``area`` ID, row-major from the south-west; null if invalid."""
    area_sql = f"int((floor({_coordinate_sql(lat)}) + 90) * {AREA_COLUMNS} + floor({_coordinate_sql(lon)}) + 180)"
    return F.when(is_valid_point(lat, lon), F.expr(area_sql)).alias("area")


def areas_around(lat: float, lon: float, radius_mm: int) -> list[int]:
    """Return the IDs of the one-degree areas that cover a circle."""
    (south, north), lon_ranges = bounding_box(lat, lon, radius_mm)
    return [
        (row + 90) * AREA_COLUMNS + column + 180
        for row in range(math.floor(south), math.floor(north) + 1)
        for west, east in lon_ranges
        for column in range(math.floor(west), math.floor(east) + 1)
    ]


def z_order(lat: Coordinate = "lat", lon: Coordinate = "lon") -> Column:
    """Return a valid point's Z-order (Morton) code, a sort key that preserves spatial locality."""

    def spread_bits(degrees: str) -> str:
        # Parsing binary digits as base 4 inserts a zero between adjacent bits.
        return f"bigint(conv(bin(floor(({degrees}) * {_coordinate_sql(2**20 / 360)})), 4, 10))"

    return F.expr(
        f"{spread_bits(f'{_coordinate_sql(lat)} + 90')} * 2 + {spread_bits(f'{_coordinate_sql(lon)} + 180')}"
    )


def padded_angle(radius_mm: int) -> float:
    """Return an angle in radians covering every distance that rounds to at most ``radius_mm``."""
    return min((radius_mm + 1) / EARTH_RADIUS_MM, math.pi)


def bounding_box(
    lat: float, lon: float, radius_mm: int
) -> tuple[tuple[float, float], list[tuple[float, float]]]:
    """Return a circle's latitude range and longitude ranges, split at the antimeridian."""
    angle = padded_angle(radius_mm)
    south = lat - math.degrees(angle)
    north = lat + math.degrees(angle)
    if south <= -90 or north >= 90:
        return (max(south, -90.0), min(north, 90.0)), [(-180.0, 180.0)]
    dlon = math.degrees(
        math.asin(min(1.0, math.sin(angle) / math.cos(math.radians(lat))))
    )
    west, east = lon - dlon, lon + dlon
    if west <= -180:
        return (south, north), [(-180.0, east), (west + 360, 180.0)]
    if east >= 180:
        return (south, north), [(-180.0, east - 360), (west, 180.0)]
    return (south, north), [(west, east)]


class SearchGrid:
    """A spatial grid in which a circle of the given radius overlaps at most 2 x 2 cells.

    The globe is divided into latitude bands one search diameter high. Each band is divided into
    as many columns as fit at its poleward edge, down to a single column at the poles.
    """

    def __init__(self, radius_mm: int):
        if radius_mm < 0:
            raise ValueError(f"the radius must not be negative, got {radius_mm}")
        # A minimum cell size of two metres keeps band and column indices within 32 bits.
        self._angle = padded_angle(max(radius_mm, 1_000))

    def cell(
        self,
        lat: Coordinate = "lat",
        lon: Coordinate = "lon",
        dy: float = 0,
        dx: float = 0,
    ) -> Column:
        """Return the cell ID of a valid point, offset by ``dy`` cells north and ``dx`` east."""
        band = f"floor({_coordinate_sql(lat)} / {_coordinate_sql(2 * math.degrees(self._angle))} + {_coordinate_sql(dy)})"
        n_columns = self._columns_in(band)
        column = f"pmod(floor(({_coordinate_sql(lon)} + 180) / 360 * {n_columns} + {_coordinate_sql(dx)}), {n_columns})"
        return F.expr(f"{band} * {2**32} + {column}")

    def covering_cells(
        self, lat: Coordinate = "lat", lon: Coordinate = "lon"
    ) -> Column:
        """Return an array of distinct cell IDs covering the search circle around a valid point."""
        offsets = (-0.5, 0.5)
        corners = [self.cell(lat, lon, dy, dx) for dy in offsets for dx in offsets]
        return F.array_distinct(F.array(*corners))

    def _columns_in(self, band: str) -> str:
        """Return SQL for the number of columns in a latitude band.

        Columns are sized one radius beyond the band's poleward edge, the highest latitude that a
        path within the search radius can reach.
        """
        max_lat = f"least((abs({band} + 0.5D) + 1) * {_coordinate_sql(2 * self._angle)}, {_coordinate_sql(math.pi / 2)})"
        return f"greatest(floor(cos({max_lat}) * {_coordinate_sql(math.pi / self._angle)}), 1)"
