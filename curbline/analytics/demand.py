"""Reports on rider demand: shared-ride candidates and booking conversion."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbline.dispatch import records
from curbline.dispatch.booking import split_by_point_validity
from curbline.dispatch.records import BOOKING, LOOKUP
from curbline.functions.clock import MICROS_PER_SECOND, round_id
from curbline.functions.geo import NEARBY_MM, SearchGrid, distance_mm, is_valid_point
from curbline.operators.nearest import Search, nearest_lists
from curbline.operators.ordered import as_of_join, with_row_number
from curbline.operators.skew import broadcast_if_small, salted_pair_join
from curbline.session import TaskLimits, materialize, materialize_with_aggregates

BAND_MM = 100_000
LAST_BAND = 4


def shared_ride_pairs(requests: DataFrame, radius_mm: int = NEARBY_MM) -> DataFrame:
    """Pair different riders in the same round whose pickups and drop-offs are both nearby.

    The join key includes the pickup and drop-off cells, so riders leaving one station in different
    directions are never compared. One side explodes over pickup cells and the other over drop-off
    cells. Each skewed rider id gets its own group, which is joined only to earlier groups.
    """
    grid = SearchGrid(radius_mm)
    dropoff_cols = ("dropoff_lat", "dropoff_lon")
    valid_requests = (
        records.filter_valid_points(requests)
        .filter(is_valid_point(*dropoff_cols))
        .dropna(subset=["cust_id"])
    )
    grouped, depth = _with_skew_groups(valid_requests)
    ride_cols = ["request_id", "cust_id", "lat", "lon", *dropoff_cols, "group"]
    rides = grouped.select(round_id(), *ride_cols).distinct()

    left = (
        rides.withColumn("to_cell", grid.cell(*dropoff_cols))
        .withColumn("from_cell", F.explode(grid.covering_cells()))
        .withColumn("branch", F.explode(_left_sibling_nodes(depth)))
    )
    right = (
        rides.withColumn("from_cell", grid.cell())
        .withColumn("to_cell", F.explode(grid.covering_cells(*dropoff_cols)))
        .withColumn("branch", F.explode(_left_path_nodes(depth)))
        .withColumnsRenamed({name: f"other_{name}" for name in ride_cols})
    )
    id_cols = "request_id", "other_request_id"
    return (
        salted_pair_join(
            left, right, ["round_id", "from_cell", "to_cell", "branch"], id_cols
        )
        .filter(
            "group > 0 OR request_id < other_request_id AND cust_id != other_cust_id"
        )
        .select(
            F.least(*id_cols).alias("request_id"),
            F.greatest(*id_cols).alias("other_request_id"),
            "round_id",
            distance_mm("lat", "lon", "other_lat", "other_lon").alias("pickup_mm"),
            distance_mm(*dropoff_cols, "other_dropoff_lat", "other_dropoff_lon").alias(
                "dropoff_mm"
            ),
        )
        .filter((F.col("pickup_mm") <= radius_mm) & (F.col("dropoff_mm") <= radius_mm))
    )


def _with_skew_groups(requests: DataFrame) -> tuple[DataFrame, int]:
    """Add a ``group`` column: a binary tree leaf for each skewed rider id, and 0 for the rest.

    Node ``n`` has children ``2n`` and ``2n + 1``. Also returns the depth of the tree.
    """
    skew_threshold = TaskLimits.of(requests.sparkSession).cell_rows
    hot_keys = (
        requests.groupBy("cust_id").count().filter(F.col("count") > skew_threshold)
    )
    hot_keys, stats = materialize_with_aggregates(hot_keys, ids=F.count("*"))
    if not stats.ids:
        return requests.withColumn("group", F.lit(0).cast("long")), 0
    depth = (stats.ids - 1).bit_length()
    ranked = with_row_number(hot_keys, [], ["cust_id"], "rank")
    leaves = materialize(
        ranked.select("cust_id", (F.col("rank") + 2**depth).alias("group"))
    )
    grouped = requests.join(broadcast_if_small(leaves, stats.ids), "cust_id", "left")
    return grouped.fillna(0, "group"), depth


def _path(depth: int) -> Column:
    return F.array_distinct(
        F.array(*(F.shiftright("group", level) for level in range(depth + 1)))
    )


def _left_sibling_nodes(depth: int) -> Column:
    """Return group 0 and the left siblings on a group's path, covering each earlier leaf once."""
    right_nodes = F.filter(_path(depth), lambda node: node % 2 == 1)
    return F.array_union(
        F.transform(right_nodes, lambda node: node - 1), F.array(F.lit(0))
    )


def _left_path_nodes(depth: int) -> Column:
    """Return the nodes on a group's path that are left children."""
    return F.filter(_path(depth), lambda node: node % 2 == 0)


def booking_conversion(
    calls: DataFrame, pool: DataFrame, within_seconds: int = 10
) -> DataFrame:
    """Count signed-in lookups and their conversions to bookings, by distance to the nearest cab.

    Bands are 100 metres wide and the last is open-ended. A lookup converts if the rider's latest
    booking as of its deadline is no earlier than the lookup itself, which avoids a range join.
    """
    ts_micros = F.unix_micros("ts")
    lookups, _ = split_by_point_validity(calls.dropna(subset=["cust_id"]), LOOKUP)
    nearest = nearest_lists(
        lookups.select("call_id", "cust_id", "lat", "lon", ts_micros.alias("asked")),
        records.pool_positions(pool),
        Search(1, "call_id", max_mm=LAST_BAND * BAND_MM),
    )
    band = F.coalesce(F.floor(F.get("hits", 0)["dist_mm"] / BAND_MM), F.lit(LAST_BAND))
    deadline = F.col("asked") + within_seconds * MICROS_PER_SECOND
    columns = (
        "call_id",
        "cust_id",
        "asked",
        deadline.alias("at"),
        band.cast("int").alias("band"),
    )
    banded = materialize(nearest.select(*columns))
    bookings = calls.filter(F.col("kind") == BOOKING).select(
        "cust_id", "call_id", ts_micros.alias("at")
    )
    return (
        as_of_join(
            banded, bookings, ["cust_id"], "at", ("call_id", "call_id"), "booking"
        )
        .groupBy("band")
        .agg(
            F.count("*").alias("n_lookups"),
            F.count_if(F.col("booking.at") >= F.col("asked")).alias("n_booked"),
        )
    )
