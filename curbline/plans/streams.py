"""Streaming jobs that run over archived tables until all available input is processed."""

from pyspark.sql import DataFrame, SparkSession

from curbline.dispatch import records
from curbline.plans import inputs, sql
from curbline.plans.feeds import PROJECT_PINGS_SQL, PROJECT_REQUESTS_SQL
from curbline.session import new_temp_path
from curbline.sources.pool import flatten_location
from curbline.sources.tables import read_table, stream_table
from curbline.streaming import fleet, ingest, load, riders
from curbline.streaming.replay import replay


def ping_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate and archive messages from the raw cab topic."""
    messages = stream_table(spark, data_dir, "cab_messages")
    return ingest.start_archive(
        messages, output or new_temp_path(spark, "cab-archive")
    ).drain()


PING_STREAM_SQL = "SELECT DISTINCT message_id, ts, payload FROM cab_messages"


def request_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate and archive messages from the raw rider topic."""
    messages = stream_table(spark, data_dir, "rider_messages")
    return ingest.start_archive(
        messages, output or new_temp_path(spark, "rider-archive")
    ).drain()


REQUEST_STREAM_SQL = "SELECT DISTINCT message_id, ts, payload FROM rider_messages"


def cab_ingest_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally ingest the raw cab topic into a pool of cab positions."""
    messages = stream_table(spark, data_dir, "cab_messages")
    job = ingest.start_cab_ingest(
        messages, output or new_temp_path(spark, "cab-ingest")
    )
    return flatten_location(job.drain())


CAB_INGEST_STREAM_SQL = PROJECT_PINGS_SQL


def request_ingest_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the raw rider topic into a table of ride requests with round IDs."""
    messages = stream_table(spark, data_dir, "rider_messages")
    job = ingest.start_request_ingest(
        messages, output or new_temp_path(spark, "request-ingest")
    )
    return job.drain().select(
        "request_id", "ts", "round_id", *records.REQUEST_COLUMNS[2:]
    )


REQUEST_INGEST_STREAM_SQL = f"""
SELECT request_id, ts, {sql.round_of()} AS round_id, * EXCLUDE (request_id, ts)
FROM ({PROJECT_REQUESTS_SQL})"""


def assignment_sink(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay assignments in ``logged_at`` order into a persistent log partitioned by round."""
    output_dir = output or new_temp_path(spark, "assignment-log")
    entries = read_table(spark, data_dir, "assignment_log")
    assignment_log = replay(
        entries, "logged_at", 2, lambda df: ingest.start_assignment_sink(df, output_dir)
    )
    return assignment_log.select(
        "entry_id",
        "round_id",
        "request_id",
        "cust_id",
        "ping_id",
        "cab_id",
        *records.flatten_points(),
    )


ASSIGNMENT_SINK_SQL = f"""
SELECT entry_id, round_id, request_id, cust_id, ping_id, cab_id, {sql.FLAT_POINTS} FROM {sql.LOG}"""


def tumbling_rounds(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count pings, requests, cabs and riders per round (a two-second tumbling window)."""
    return load.start_round_load(
        stream_table(spark, data_dir, "cab_pings"),
        stream_table(spark, data_dir, "ride_requests"),
        output or new_temp_path(spark, "round-load"),
    ).drain()


_EVENTS = f"""(
    SELECT 'cab' AS role, round_id, ts, ping_id AS record_id, cab_id AS sender_id, lat, lon
    FROM {sql.ALL_PINGS}
    UNION ALL
    SELECT 'rider', round_id, ts, request_id, cust_id, lat, lon FROM {sql.ALL_REQUESTS})"""
TUMBLING_ROUNDS_SQL = f"""
SELECT round_id, to_timestamp(round_id * 2) AS round_start,
    count(*) FILTER (role = 'cab') AS n_pings, count(*) FILTER (role = 'rider') AS n_requests,
    count(DISTINCT sender_id) FILTER (role = 'cab') AS n_cabs,
    count(DISTINCT sender_id) FILTER (role = 'rider') AS n_riders
FROM {_EVENTS} GROUP BY round_id"""


def round_preview(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the first ten records of each stream per round."""
    return load.start_round_preview(
        stream_table(spark, data_dir, "cab_pings"),
        stream_table(spark, data_dir, "ride_requests"),
        output or new_temp_path(spark, "round-preview"),
    ).drain()


ROUND_PREVIEW_SQL = f"""
SELECT role, round_id,
    row_number() OVER (PARTITION BY role, round_id ORDER BY ts, record_id)::INTEGER AS rank,
    record_id, sender_id, lat, lon
FROM {_EVENTS} QUALIFY rank <= 10"""


def demand_sliding_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count requests per grid cell over a ten-second window that slides every round."""
    requests = stream_table(spark, data_dir, "ride_requests")
    return load.start_sliding_demand(
        requests, output or new_temp_path(spark, "demand")
    ).drain()


DEMAND_SLIDING_STREAM_SQL = f"""
SELECT to_timestamp((round_id - back) * 2) AS period_start, floor(lat * 100)::INTEGER AS cell_y,
    floor(lon * 100)::INTEGER AS cell_x, count(*) AS n_requests
FROM {sql.REQUESTS}, range(5) AS periods(back) GROUP BY ALL"""


def cab_position_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track each cab's latest position, handling out-of-order pings."""
    pings = stream_table(spark, data_dir, "cab_pings")
    return fleet.start_cab_positions(
        pings, output or new_temp_path(spark, "positions")
    ).drain()


CAB_POSITION_STREAM_SQL = f"""
SELECT cab_id, ping_id, least(sent_at, ts) AS fix_at, lat, lon FROM {sql.PINGS}
QUALIFY row_number() OVER (PARTITION BY cab_id ORDER BY fix_at DESC, ping_id DESC) = 1"""


def cab_sessions_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Sessionise each cab's pings, ending a session after more than ten seconds of inactivity."""
    pings = stream_table(spark, data_dir, "cab_pings")
    return fleet.start_cab_sessions(
        pings, output or new_temp_path(spark, "sessions")
    ).drain()


CAB_SESSIONS_STREAM_SQL = f"""
SELECT cab_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS n_pings
FROM (
    SELECT *, count(*) FILTER (silence > 10000000) OVER (PARTITION BY cab_id ORDER BY ts) AS session
    FROM (
        SELECT *, epoch_us(ts) - lag(epoch_us(ts)) OVER (PARTITION BY cab_id ORDER BY ts) AS silence
        FROM {sql.ALL_PINGS} WHERE cab_id IS NOT NULL))
GROUP BY cab_id, session"""


def geofence_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Emit an event when a cab enters or leaves the 400-metre geofence around the watched point."""
    output_dir = output or new_temp_path(spark, "geofence")
    return replay(
        read_table(spark, data_dir, "cab_pings").select(*records.PING_COLUMNS),
        "ts",
        2,
        lambda pings: fleet.start_geofence(pings, output_dir, *inputs.WATCHED_POINT),
    )


GEOFENCE_STREAM_SQL = f"""
SELECT ping_id, cab_id, ts, if(dist_mm <= 400000, 'enter', 'leave') AS crossing, dist_mm
FROM (
    SELECT p.*, {sql.distance_mm("c.", "p.")} AS dist_mm
    FROM {sql.PINGS} p, {sql.single_point_table(*inputs.WATCHED_POINT)} c)
QUALIFY crossing <> lag(crossing, 1, 'leave') OVER (PARTITION BY cab_id ORDER BY ts, ping_id)"""


def nearby_supply_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count the cabs in the static pool within 400 metres of each incoming request."""
    return riders.start_nearby_supply(
        stream_table(spark, data_dir, "ride_requests"),
        read_table(spark, data_dir, "cab_pool"),
        output or new_temp_path(spark, "nearby-supply"),
    ).drain()


NEARBY_SUPPLY_STREAM_SQL = f"""
SELECT request_id, count(ping_id) AS n_pings, count(DISTINCT cab_id) AS n_cabs,
    min(dist_mm) AS nearest_mm
FROM {sql.REQUESTS}
LEFT JOIN (FROM {sql.ranked_pairs()} WHERE dist_mm <= 400000) USING (request_id)
GROUP BY request_id"""


def booking_timeout_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Join requests to assignments and time out requests not assigned within ten seconds."""
    return riders.start_booking_timeouts(
        stream_table(spark, data_dir, "ride_requests"),
        stream_table(spark, data_dir, "assignment_log"),
        output or new_temp_path(spark, "booking-timeouts"),
    ).finish()


BOOKING_TIMEOUT_STREAM_SQL = f"""
SELECT r.request_id, if(entry_id IS NULL, 'timed_out', 'confirmed') AS status, entry_id, cab_id,
    (epoch_us(logged_at) - epoch_us(r.ts)) // 1000 AS wait_ms
FROM {sql.ALL_REQUESTS} r LEFT JOIN assignment_log a
    ON a.request_id = r.request_id AND logged_at BETWEEN r.ts AND r.ts + INTERVAL 10 SECOND
QUALIFY row_number() OVER (PARTITION BY r.request_id ORDER BY logged_at, entry_id) = 1"""
