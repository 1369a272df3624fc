"""Map lookups, bookings, reservations and confirmations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbline.analytics import demand
from curbline.dispatch import booking
from curbline.dispatch.reservations import (
    confirm_requests,
    latest_reservations,
    reservation_table,
    get_rider_reservations,
)
from curbline.functions.clock import round_id
from curbline.operators.nearest import nearest_lists
from curbline.plans import inputs, sql
from curbline.session import new_temp_path
from curbline.sources.tables import read_table
from curbline.sources.topics import FolderTopics
from curbline.streaming.replay import split_by_time


def cast_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each map call's text coordinates to numbers and add a validation status."""
    validated = booking.with_validated_point(read_table(spark, data_dir, "map_calls"))
    return validated.select("call_id", "lat", "lon", "status")


CAST_COORDINATES_SQL = f"""
SELECT call_id, if({sql.is_valid_point()}, lat, NULL) AS lat, if({sql.is_valid_point()}, lon, NULL) AS lon,
    CASE WHEN {sql.trim_to_null("lat_text")} IS NULL OR {sql.trim_to_null("lon_text")} IS NULL THEN 'missing'
        WHEN lat IS NULL OR lon IS NULL THEN 'not_numeric'
        WHEN NOT {sql.is_valid_point()} THEN 'out_of_range' ELSE 'ok' END AS status
FROM {sql.CALLS}"""


def nearby_cabs_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer every map lookup with its ten nearest pool rows as a JSON list."""
    return booking.answer_lookups(
        read_table(spark, data_dir, "map_calls"),
        read_table(spark, data_dir, "cab_pool"),
    )


def booking_requests(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish each map booking to the rider topic as a full 20-field request."""
    topics = FolderTopics(spark, output or new_temp_path(spark, "topics"))
    topics.publish(booking.booking_messages(read_table(spark, data_dir, "map_calls")))
    return topics.read().select(
        F.col("message_id").alias("call_id"), "topic", "payload"
    )


BOOKING_REQUESTS_SQL = f"""
SELECT call_id, 'customer-request' AS topic, printf(
    '{booking.BOOKING_LINE_TEMPLATE}',
    coalesce(if(contains(cust_id, ','), NULL, {sql.trim_to_null("cust_id")}), 'web-guest'),
    {sql.trim_to_null("lon_text")}, {sql.trim_to_null("lat_text")}) AS payload
FROM {sql.CALLS} WHERE kind = 'book' AND {sql.is_valid_point()}"""


def booking_flow(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Process map bookings end to end: publish to the rider topic, dispatch and confirm."""
    return booking.book_rides(
        read_table(spark, data_dir, "map_calls"),
        read_table(spark, data_dir, "cab_pool"),
        output or new_temp_path(spark, "bookings"),
    )


def booking_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report lookup-to-booking conversion by distance to the nearest cab."""
    return demand.booking_conversion(
        read_table(spark, data_dir, "map_calls"),
        read_table(spark, data_dir, "cab_pool"),
    )


BOOKING_CONVERSION_SQL = f"""
SELECT band, count(*) AS n_lookups, count(*) FILTER (booked) AS n_booked
FROM (
    SELECT least((SELECT min({sql.distance_mm("c.", "p.")}) FROM {sql.POOL} p) // 100000, 4)::INTEGER
            AS band,
        EXISTS (
            FROM map_calls b WHERE b.kind = 'book' AND b.cust_id = c.cust_id
            AND b.ts BETWEEN c.ts AND c.ts + INTERVAL 10 SECOND) AS booked
    FROM {sql.CALLS} c WHERE kind = 'nearby' AND cust_id IS NOT NULL AND {sql.is_valid_point()})
GROUP BY band"""


def reservations(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the assignment log in write order, keeping each rider's latest cab per round."""
    table = reservation_table(spark, output or new_temp_path(spark, "reservations"))
    log = inputs.read_assignment_log(spark, data_dir)
    for batch_id, entries in enumerate(split_by_time(log, "logged_at", 2)):
        table.upsert(entries, batch_id)
    return table.read().select("round_id", "cust_id", "cab_id", "request_id")


RESERVATIONS_SQL = f"SELECT * FROM {sql.RESERVATIONS}"


def reservation_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the cab reserved for the guest rider in each round."""
    reserved = get_rider_reservations(
        inputs.read_assignment_log(spark, data_dir), booking.GUEST_CUST_ID
    )
    return reserved.select("round_id", "cab_id", "request_id")


RESERVATION_LOOKUP_SQL = f"""
SELECT round_id, cab_id, request_id FROM {sql.RESERVATIONS} WHERE cust_id = 'web-guest'"""


def confirm_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each request's status and JSON confirmation from its rider's reservation."""
    requests = read_table(spark, data_dir, "ride_requests")
    confirmed = confirm_requests(
        requests.select("request_id", round_id(), "cust_id").distinct(),
        latest_reservations(inputs.read_assignment_log(spark, data_dir)),
    )
    cab_id = F.col("reserved_cab_id").alias("cab_id")
    return confirmed.select(
        "request_id", "round_id", "cust_id", "status", cab_id, "confirmation"
    )


CONFIRM_BOOKINGS_SQL = f"""
SELECT r.request_id, round_id, cust_id,
    if(cab_id IS NULL, 'unconfirmed', 'confirmed') AS status, cab_id,
    if(cab_id IS NULL, NULL, json_object('success', 'ok', 'cust', cust_id, 'cab', cab_id)::VARCHAR)
        AS confirmation
FROM {sql.ALL_REQUESTS} r LEFT JOIN {sql.RESERVATIONS} USING (round_id, cust_id)"""


def json_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the nearby-cabs and confirmation JSON for each request with a valid pickup."""
    pickups = inputs.read_pickups(spark, data_dir)
    positions = inputs.read_pool_positions(spark, data_dir)
    nearby_json = booking.hits_json().alias("nearby_json")
    nearby = nearest_lists(pickups, positions).select("request_id", nearby_json)
    confirmations = confirm_bookings(spark, data_dir).select(
        "request_id", "confirmation"
    )
    return nearby.join(confirmations, "request_id")
