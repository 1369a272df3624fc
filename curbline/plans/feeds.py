"""Parse, validate, assign ids to and publish the service's messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbline.analytics import feeds
from curbline.dispatch import records
from curbline.plans import inputs, sql
from curbline.session import new_temp_path, run_concurrently
from curbline.sources import wire
from curbline.sources.search_responses import explode_hits
from curbline.sources.store import PartLog
from curbline.sources.tables import SCHEMAS, read_table
from curbline.sources.topics import CAB_TOPIC, FolderTopics, topic_of_role
from curbline.sources.trip_files import publish_lines

_PUBLISHED_LINE = "file_id long, line_no long, sender_id string, payload string"


def message_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract message payloads from both topics, dropping keys and deduplicating redeliveries."""
    return (
        inputs.messages(spark, data_dir)
        .select("role", "message_id", "payload")
        .distinct()
    )


MESSAGE_VALUE_SQL = f"SELECT DISTINCT role, message_id, payload FROM {sql.DELIVERIES}"


def parse_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse both topics into 20 typed trip fields, with a status for every message."""
    return wire.parse_payloads(message_value(spark, data_dir))


PARSE_TRIPS_SQL = f"""
SELECT role, message_id, {", ".join(wire.WIRE_FIELDS)},
    CASE WHEN id IS NULL OR NOT {sql.is_valid_point("pickup_")} THEN 'rejected'
        WHEN malformed THEN 'flagged' ELSE 'ok' END AS status
FROM {sql.parse_lines(f"({MESSAGE_VALUE_SQL})", "payload", wire.WIRE_FIELDS)}"""


def project_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert archived cab messages to cab positions."""
    return records.as_pings(
        _usable_events(read_table(spark, data_dir, "cab_messages"))
    ).distinct()


PROJECT_PINGS_SQL = f"""
SELECT DISTINCT message_id AS ping_id, ts, id AS cab_id, lat, lon
FROM {sql.SCREENED} WHERE role = 'cab' AND id IS NOT NULL AND {sql.is_valid_point()}"""


def project_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert archived rider messages to ride requests."""
    messages = read_table(spark, data_dir, "rider_messages")
    return records.as_requests(_usable_events(messages)).distinct()


PROJECT_REQUESTS_SQL = f"""
SELECT DISTINCT message_id AS request_id, ts, id AS cust_id, lat, lon,
    if({sql.is_valid_point("to_")}, to_lat, NULL) AS dropoff_lat,
    if({sql.is_valid_point("to_")}, to_lon, NULL) AS dropoff_lon
FROM {sql.SCREENED} WHERE role = 'rider' AND id IS NOT NULL AND {sql.is_valid_point()}"""


def feed_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid, invalid and redelivered messages per topic and round."""
    return feeds.feed_quality(inputs.messages(spark, data_dir))


FEED_QUALITY_REPORT_SQL = f"""
SELECT role, round_id,
    CASE WHEN {sql.trim_to_null("payload")} IS NULL THEN 'empty' WHEN id IS NULL THEN 'no_id'
        WHEN NOT {sql.is_valid_point()} THEN 'bad_point' WHEN len(f) <> 20 THEN 'field_count'
        WHEN lat = 0 AND lon = 0 THEN 'zero_point' ELSE 'ok' END AS verdict,
    count(*) AS n_deliveries, count(DISTINCT message_id) AS n_messages
FROM {sql.SCREENED} GROUP BY ALL"""


def ping_delay_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count late and out-of-order pings per round."""
    return feeds.ping_delays(read_table(spark, data_dir, "cab_pings"))


PING_DELAY_REPORT_SQL = f"""
SELECT round_id, count(*) AS n_pings, count(*) FILTER (delay > 2000000) AS n_late,
    count(*) FILTER (delay < 0) AS n_early, count(*) FILTER (sent_at < newest) AS n_out_of_order,
    floor(max(delay) / 1000)::BIGINT AS max_delay_ms
FROM (
    SELECT *, epoch_us(ts) - epoch_us(sent_at) AS delay,
        max(sent_at) OVER (PARTITION BY cab_id ORDER BY ts, ping_id) AS newest
    FROM {sql.ALL_PINGS} WHERE cab_id IS NOT NULL AND sent_at IS NOT NULL)
GROUP BY round_id"""


def heavy_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the cab and rider ids that account for at least 0.1% of the rows for their role."""
    events = records.as_events(
        read_table(spark, data_dir, "cab_pings"),
        read_table(spark, data_dir, "ride_requests"),
    )
    return feeds.heavy_hitter_senders(events)


HEAVY_SENDERS_SQL = """
SELECT role, sender_id, count(*) AS n_rows,
    (sum(count(*)) OVER (PARTITION BY role))::BIGINT AS n_total
FROM (
    SELECT 'cab' AS role, cab_id AS sender_id FROM cab_pings
    UNION ALL SELECT 'rider', cust_id FROM ride_requests)
WHERE sender_id IS NOT NULL GROUP BY role, sender_id QUALIFY n_rows * 1000 >= n_total"""


def cyclic_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Renumber the senders of both topics with ids that wrap at 10,000 cabs and 100,000 riders."""
    return feeds.cyclic_sender_ids(inputs.messages(spark, data_dir))


CYCLIC_IDS_SQL = f"""
SELECT role, message_id,
    row_number() OVER (PARTITION BY role ORDER BY ts, message_id) - 1 AS seq_no,
    (seq_no % if(role = 'cab', 10000, 100000))::VARCHAR AS sender_id
FROM (SELECT DISTINCT role, message_id, ts FROM {sql.DELIVERIES})"""


def sequence_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign sequential document ids to each round's pings using a six-digit counter."""
    return feeds.document_ids(read_table(spark, data_dir, "cab_pings"))


SEQUENCE_IDS_SQL = f"""
SELECT ping_id, round_id, printf(
    '%d-%06d', round_id, row_number() OVER (PARTITION BY round_id ORDER BY ts, ping_id) - 1
) AS doc_id
FROM {sql.ALL_PINGS}"""


def flatten_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the search store's JSON responses into one row per hit."""
    return explode_hits(
        inputs.read_search_responses(spark, data_dir).select(
            "request_id", "response_json"
        )
    )


FLATTEN_HITS_SQL = f"""
SELECT request_id, hit_index, doc_id, cab_id,
    {sql.json_number("hit", "$._source.cab_location.lat")} AS lat,
    {sql.json_number("hit", "$._source.cab_location.lon")} AS lon
FROM {sql.HITS}"""


def publish_records(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Republish archived cab and rider messages to their topics without keys."""
    topics = FolderTopics(spark, output or new_temp_path(spark, "topics"))
    archived = inputs.messages(spark, data_dir)
    topics.publish(
        archived.select(topic_of_role(), "message_id", "ts", "payload").distinct()
    )
    return topics.read().select("topic", "message_id", "ts", "payload")


PUBLISH_RECORDS_SQL = f"""
SELECT DISTINCT if(role = 'cab', 'driver-request', 'customer-request') AS topic,
    message_id, ts, payload
FROM {sql.DELIVERIES}"""


def encode_trips(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish typed trips to the cab topic, and quarantine those that cannot be serialized."""
    folder = output or new_temp_path(spark, "encoded-trips")
    topics = FolderTopics(spark, f"{folder}/topics")
    quarantine = PartLog(spark, f"{folder}/quarantine", SCHEMAS["trips"])
    trips = read_table(spark, data_dir, "trips").distinct()
    encodable = wire.is_encodable("cab_id")
    messages = trips.filter(encodable).select(
        F.col("trip_id").alias("message_id"),
        F.lit(CAB_TOPIC).alias("topic"),
        wire.encode_payload("cab_id").alias("payload"),
    )
    run_concurrently(
        spark,
        lambda: topics.publish(messages),
        lambda: quarantine.append(0, trips.filter(~encodable)),
    )
    return topics.read().select(
        F.col("message_id").alias("trip_id"), "topic", "payload"
    )


def trip_file_publish(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish recorded trip files to the cab topic, prefixing each line with a cyclic cab id."""
    return _published_lines(spark, data_dir, output, rider_share=0.0)


TRIP_FILE_PUBLISH_SQL = """
SELECT file_id, line_no, 'driver-request' AS topic,
    ((row_number() OVER (ORDER BY file_id, line_no) - 1) % 10000)::VARCHAR AS sender_id,
    sender_id || ',' || line_text AS payload
FROM trip_lines WHERE line_no <> 1"""


def split_roles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish each recorded trip line to the rider or cab topic with equal probability."""
    published = _published_lines(spark, data_dir, output, rider_share=0.5)
    line_text = F.substr("payload", F.length("sender_id") + 2)
    return published.withColumn("line_text", line_text).drop("payload")


def _published_lines(
    spark: SparkSession, data_dir: str, output: str | None, rider_share: float
) -> DataFrame:
    topics = FolderTopics(spark, output or new_temp_path(spark, "topics"))
    publish_lines(
        read_table(spark, data_dir, "trip_lines"), topics, rider_share=rider_share
    )
    published = topics.read(_PUBLISHED_LINE)
    return published.select("file_id", "line_no", "topic", "sender_id", "payload")


def _usable_events(messages: DataFrame) -> DataFrame:
    return records.message_events(
        wire.validate_messages(messages).filter(wire.is_usable())
    )
