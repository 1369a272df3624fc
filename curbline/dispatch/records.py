"""Schemas and transformations for dispatch pings, requests and assignments."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbline.functions.clock import ROUND_SECONDS, round_id
from curbline.functions.geo import checked_distance_mm, is_valid_point, point
from curbline.sources.pool import flatten_location
from curbline.sources.tables import POINT
from curbline.sources.wire import RIDER, union_with_roles

# Map call types (also used as event roles) and the roles that request a cab.
LOOKUP, BOOKING = "nearby", "book"
REQUEST_ROLES = (RIDER, BOOKING)

# Dispatcher input schema, shared by pings and requests. Only map bookings set wire_line, which
# holds a payload that has not been published yet.
EVENT_SCHEMA = (
    "role string, record_id long, ts timestamp, sender_id string, lat double, lon double, "
    "dropoff_lat double, dropoff_lon double, wire_line string, round_id long"
)
REQUEST_SCHEMA = (
    "request_id long, ts timestamp, cust_id string, lat double, lon double, "
    "dropoff_lat double, dropoff_lon double"
)
UNMATCHED_SCHEMA = (
    f"request_id long, ts timestamp, cust_id string, cust_pickup_location {POINT}, "
    f"cust_dropoff_location {POINT}"
)
ASSIGNMENT_SCHEMA = f"{UNMATCHED_SCHEMA}, ping_id long, cab_id string, cab_location {POINT}, dist_mm long"

PING_COLUMNS = ("ping_id", "ts", "cab_id", "lat", "lon")
REQUEST_COLUMNS = (
    "request_id",
    "ts",
    "cust_id",
    "lat",
    "lon",
    "dropoff_lat",
    "dropoff_lon",
)
_EVENT_COLUMNS = (
    "record_id",
    "ts",
    "sender_id",
    "lat",
    "lon",
    "dropoff_lat",
    "dropoff_lon",
)
_RIDER_POINT = ("cust_pickup_location.lat", "cust_pickup_location.lon")
_CAB_POINT = ("cab_location.lat", "cab_location.lon")


def filter_valid_points(df: DataFrame) -> DataFrame:
    """Keep rows with valid ``lat`` and ``lon`` coordinates."""
    return df.filter(is_valid_point())


def filter_bookable_pings(pings: DataFrame) -> DataFrame:
    """Keep pings with valid coordinates and a non-null ``cab_id``."""
    return filter_valid_points(pings).filter(F.col("cab_id").isNotNull())


def filter_valid_pool(pool: DataFrame) -> DataFrame:
    """Keep pool rows with a valid cab location."""
    return pool.filter(is_valid_point(*_CAB_POINT))


def pool_positions(pool: DataFrame) -> DataFrame:
    """Return bookable pool rows as ``ping_id``, ``cab_id``, ``lat`` and ``lon``."""
    return filter_bookable_pings(flatten_location(pool)).drop("ts")


def new_pings(pings: DataFrame, pool: DataFrame) -> DataFrame:
    """Return distinct bookable pings that are not already in the pool."""
    return (
        filter_bookable_pings(pings)
        .select(*PING_COLUMNS)
        .distinct()
        .join(pool, "ping_id", "left_anti")
    )


def with_matched(requests: DataFrame, log: DataFrame) -> DataFrame:
    """Deduplicate requests and add ``matched``, true if the ``request_id`` is in the log."""
    matched_ids = log.select("request_id", F.lit(True).alias("matched")).distinct()
    return (
        requests.distinct()
        .join(matched_ids, "request_id", "left")
        .fillna(False, "matched")
    )


def with_round_id(df: DataFrame, seconds: int = ROUND_SECONDS) -> DataFrame:
    """Add a ``round_id`` column derived from ``ts``."""
    return df.withColumn("round_id", round_id(seconds=seconds))


def as_events(pings: DataFrame, requests: DataFrame) -> DataFrame:
    """Union pings and requests into one table or stream with a ``role`` column."""
    return union_with_roles(
        pings.select(*PING_COLUMNS).toDF(*_EVENT_COLUMNS[: len(PING_COLUMNS)]),
        requests.select(*REQUEST_COLUMNS).toDF(*_EVENT_COLUMNS),
    )


def message_events(messages: DataFrame) -> DataFrame:
    """Convert validated messages to events, using ``message_id`` as the ping or request ID."""
    renamed = messages.withColumnRenamed("message_id", "record_id")
    return renamed.drop("msg_key", "payload", "verdict")


def as_pings(events: DataFrame, *extra_cols: str) -> DataFrame:
    """Convert cab events to the ping schema, keeping ``extra_cols``."""
    return events.select(*_EVENT_COLUMNS[: len(PING_COLUMNS)], *extra_cols).toDF(
        *PING_COLUMNS, *extra_cols
    )


def as_requests(events: DataFrame) -> DataFrame:
    """Convert rider events to the request schema."""
    return events.select(*_EVENT_COLUMNS).toDF(*REQUEST_COLUMNS)


def as_retries(unmatched: DataFrame) -> DataFrame:
    """Convert unmatched log entries back to requests and increment ``attempts``."""
    point_cols = "cust_pickup_location.*", "cust_dropoff_location.*"
    requests = unmatched.select(
        "request_id", "ts", "cust_id", *point_cols, F.col("attempts") + 1
    )
    return requests.toDF(*REQUEST_COLUMNS, "attempts")


def as_assignments(matches: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Convert requests and their ``hit`` to log entries with pickup, dropoff and cab structs."""
    return matches.select(
        "request_id",
        "ts",
        "cust_id",
        point().alias("cust_pickup_location"),
        F.when(
            is_valid_point("dropoff_lat", "dropoff_lon"),
            point("dropoff_lat", "dropoff_lon"),
        ).alias("cust_dropoff_location"),
        "hit.ping_id",
        "hit.cab_id",
        point("hit.lat", "hit.lon").alias("cab_location"),
        "hit.dist_mm",
        *extra_cols,
    )


def flatten_points() -> list[Column]:
    """Flatten a log entry's three location structs into six coordinate columns."""
    point_cols = {
        "pickup": "cust_pickup_location",
        "dropoff": "cust_dropoff_location",
        "cab": "cab_location",
    }
    return [
        F.col(f"{column}.{axis}").alias(f"{prefix}_{axis}")
        for prefix, column in point_cols.items()
        for axis in ("lat", "lon")
    ]


def pickup_distance_mm() -> Column:
    """Return a log entry's cab-to-rider distance, or null if either point is invalid."""
    return checked_distance_mm(*_RIDER_POINT, *_CAB_POINT)


def entries_with_distance(log: DataFrame) -> DataFrame:
    """Keep log entries with valid rider and cab locations and add their distance as ``dist_mm``."""
    valid_entries = log.filter(
        is_valid_point(*_RIDER_POINT) & is_valid_point(*_CAB_POINT)
    )
    return valid_entries.withColumn("dist_mm", pickup_distance_mm())
