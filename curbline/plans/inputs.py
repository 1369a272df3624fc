"""Input table views shared by multiple jobs."""

from pyspark.sql import DataFrame, SparkSession

from curbline.dispatch import records
from curbline.functions.clock import round_id
from curbline.session import repartition_small_scan
from curbline.sources.tables import read_table
from curbline.sources.wire import union_with_roles

# The booking map's initial centre, and the reference point for radius searches and the geofence.
MAP_CENTRE = (40.730610, -73.935242)
WATCHED_POINT = (40.72, -73.99)


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of both raw topics with a ``role`` column."""
    return union_with_roles(
        read_table(spark, data_dir, "cab_messages"),
        read_table(spark, data_dir, "rider_messages"),
    )


def read_pickups(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read the request id, coordinates and ``columns`` of valid pickups, keeping duplicates."""
    requests = records.with_round_id(
        records.filter_valid_points(read_table(spark, data_dir, "ride_requests"))
    )
    return requests.select("request_id", "lat", "lon", *columns)


def read_pool_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the bookable positions in the initial cab pool."""
    return records.pool_positions(read_table(spark, data_dir, "cab_pool"))


def read_requests_and_pings(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read requests with valid pickups and bookable pings, with round ids, keeping duplicates."""
    pings = records.filter_bookable_pings(read_table(spark, data_dir, "cab_pings"))
    return (
        read_pickups(spark, data_dir, "ts", "round_id"),
        pings.select("ping_id", "cab_id", "lat", "lon", round_id()),
    )


def read_assignment_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the assignment log and add ``round_id``."""
    return records.with_round_id(read_table(spark, data_dir, "assignment_log"))


def read_search_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the search store's responses and add ``round_id``."""
    return records.with_round_id(
        repartition_small_scan(read_table(spark, data_dir, "search_responses"))
    )
