"""Handle calls from the booking map: nearest-cab lookups and ride bookings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbline.dispatch import records
from curbline.dispatch.dispatcher import Dispatcher
from curbline.dispatch.policy import DispatchPolicy
from curbline.dispatch.records import BOOKING, LOOKUP
from curbline.dispatch.reservations import confirm_requests
from curbline.functions.barrier import pushdown_barrier
from curbline.functions.geo import is_valid_point
from curbline.functions.text import DECIMAL_PATTERN, trimmed
from curbline.operators.nearest import CANDIDATES, Search, nearest_lists
from curbline.session import run_concurrently
from curbline.sources.loads import LoadLedger, compute_fingerprint
from curbline.sources.store import PartLog
from curbline.sources.tables import SCHEMAS
from curbline.sources.topics import RIDER_TOPIC, FolderTopics
from curbline.sources.wire import RIDER, WIRE_FIELDS, validate_messages

GUEST_CUST_ID = "web-guest"

# A booking supplies only the customer id, longitude and latitude. The other 17 payload
# fields are fixed placeholders.
BOOKING_LINE_TEMPLATE = (
    "%s,2,2016-01-01 00:00:00,2016-01-01 00:00:00,5,4.90,%s,%s, 1,N,"
    "-73.944473266601563,40.716678619384766,1,18,0.5,0.5,0,0,0.3,19.3"
)


def with_validated_point(calls: DataFrame) -> DataFrame:
    """Parse the browser's text coordinates into ``lat`` and ``lon``, with a validation ``status``.

    The status is the first of ``missing``, ``not_numeric``, ``out_of_range`` and ``ok`` that
    applies. Both coordinates are null unless it is ``ok``.
    """
    lat_text = trimmed("lat_text")
    lon_text = trimmed("lon_text")
    coords = {"lat": lat_text.try_cast("double"), "lon": lon_text.try_cast("double")}
    status = (
        F.when(lat_text.isNull() | lon_text.isNull(), "missing")
        .when(
            ~(lat_text.rlike(DECIMAL_PATTERN) & lon_text.rlike(DECIMAL_PATTERN)),
            "not_numeric",
        )
        .when(~is_valid_point(), "out_of_range")
        .otherwise("ok")
    )
    return (
        calls.withColumns(coords)
        .withColumn("status", pushdown_barrier(status))
        .withColumns(
            {axis: F.when(F.col("status") == "ok", F.col(axis)) for axis in coords}
        )
    )


def split_by_point_validity(calls: DataFrame, kind: str) -> tuple[DataFrame, DataFrame]:
    """Split calls of the given ``kind`` into those with valid and invalid coordinates."""
    validated = with_validated_point(calls.filter(F.col("kind") == kind))
    return validated.filter(F.col("status") == "ok"), validated.filter(
        F.col("status") != "ok"
    )


def hits_json() -> Column:
    """Serialize ``hits`` for the map as a JSON array of ``cab_id`` and ``cab_location``."""
    locations = F.arrays_zip("hits.lat", "hits.lon").alias("cab_location")
    return F.to_json(F.arrays_zip("hits.cab_id", locations))


def lookup_response_columns() -> list[Column]:
    """Derive ``n_hits``, comma-separated ``ping_ids`` and ``response_json`` from ``hits``."""
    return [
        F.size("hits").alias("n_hits"),
        F.array_join(F.col("hits.ping_id").cast("array<string>"), ",").alias(
            "ping_ids"
        ),
        hits_json().alias("response_json"),
    ]


def answer_lookups(calls: DataFrame, pool: DataFrame, k: int = CANDIDATES) -> DataFrame:
    """Return each lookup's nearest pool rows as a JSON array, or null for invalid coordinates."""
    valid_calls, invalid_calls = split_by_point_validity(calls, LOOKUP)
    neighbors = nearest_lists(
        valid_calls.select("call_id", "lat", "lon"),
        records.pool_positions(pool),
        Search(k, "call_id"),
    )
    responses = neighbors.select("call_id", *lookup_response_columns())
    return responses.unionByName(
        invalid_calls.select("call_id"), allowMissingColumns=True
    )


def booking_messages(calls: DataFrame) -> DataFrame:
    """Build a rider-topic message, identified by call id, for each booking with valid coordinates.

    A customer id that is missing or contains the field delimiter falls back to ``GUEST_CUST_ID``.
    """
    valid_calls, _ = split_by_point_validity(calls, BOOKING)
    return valid_calls.select(
        F.col("call_id").alias("message_id"),
        "ts",
        F.lit(RIDER_TOPIC).alias("topic"),
        _booking_line().alias("payload"),
    )


def validate_calls(calls: DataFrame) -> DataFrame:
    """Convert bookings and lookups to the validated message schema, with ``kind`` as ``role``.

    A booking's rider and drop-off match its payload, as if it had been read from the topic.
    """
    validated = with_validated_point(calls.filter(F.col("kind").isin(BOOKING, LOOKUP)))
    is_booking = F.col("kind") == BOOKING
    return validated.select(
        F.col("kind").alias("role"),
        F.col("call_id").alias("message_id"),
        "ts",
        _booking_line().alias("payload"),
        F.when(is_booking, _booking_line()).alias("wire_line"),
        F.when(is_booking, _booking_rider())
        .otherwise(trimmed("cust_id"))
        .alias("sender_id"),
        "lat",
        "lon",
        *(
            F.when(is_booking, F.lit(float(degrees))).alias(name)
            for name, degrees in zip(WIRE_FIELDS, BOOKING_LINE_TEMPLATE.split(","))
            if name in ("dropoff_lat", "dropoff_lon")
        ),
        F.when(F.col("status") == "ok", "ok").otherwise("bad_point").alias("verdict"),
    )


def book_rides(
    calls: DataFrame,
    pool: DataFrame,
    folder: str,
    policy: DispatchPolicy = DispatchPolicy(),
) -> DataFrame:
    """Publish the bookings in ``calls``, dispatch them against ``pool`` and confirm each one.

    Writes the dispatcher's tables, ``topics`` and a ``quarantine`` of bookings with invalid
    coordinates to ``folder``. Reruns are idempotent, and different inputs are rejected.
    """
    spark = calls.sparkSession
    fingerprint = compute_fingerprint(calls, pool, policy=policy)
    LoadLedger(spark, folder).admit(0, fingerprint)
    dispatcher = Dispatcher(spark, folder, policy)
    topics = FolderTopics(spark, f"{folder}/topics")
    quarantine = PartLog(
        spark, f"{folder}/quarantine", f"{SCHEMAS['map_calls']}, status string"
    )
    _, invalid_calls = split_by_point_validity(calls, BOOKING)
    run_concurrently(
        spark,
        lambda: dispatcher.start_from(records.filter_valid_pool(pool)),
        lambda: topics.publish(booking_messages(calls), identity=fingerprint),
        lambda: quarantine.append(0, invalid_calls.drop("lat", "lon")),
    )

    published = topics.read().filter(F.col("topic") == RIDER_TOPIC).drop("topic")
    events = records.message_events(validate_messages(published)).withColumn(
        "role", F.lit(RIDER)
    )
    dispatcher.receive(records.with_round_id(events, policy.round_seconds), load=0)
    dispatcher.finish()
    return confirm_requests(dispatcher.outcomes(), dispatcher.reservations()).select(
        F.col("request_id").alias("call_id"),
        "round_id",
        "cust_id",
        "cab_id",
        "reserved_cab_id",
        "confirmation",
    )


def _booking_rider() -> Column:
    cust_id = trimmed("cust_id")
    return F.when(~cust_id.contains(","), cust_id).otherwise(GUEST_CUST_ID)


def _booking_line() -> Column:
    return F.format_string(
        BOOKING_LINE_TEMPLATE,
        _booking_rider(),
        trimmed("lon_text"),
        trimmed("lat_text"),
    )
