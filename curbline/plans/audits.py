"""Assignment log audits and service quality reports."""

from pyspark.sql import DataFrame, SparkSession

from curbline.analytics import audits, service
from curbline.plans import sql
from curbline.sources.tables import read_table, read_tables

_MEASURED_LOG = f"""(
    SELECT *, {sql.distance_mm("cust_pickup_location.", "cab_location.")} AS dist_mm FROM {sql.LOG})"""


def unmatched_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the requests that were never assigned a cab, with the reason for each."""
    requests, log = read_tables(spark, data_dir, "ride_requests", "assignment_log")
    return audits.unmatched_requests(requests, log)


UNMATCHED_REQUESTS_SQL = f"""
SELECT request_id, round_id, cust_id,
    if(cust_id IS NOT NULL AND {sql.is_valid_point()}, 'no_cab', 'unusable') AS reason
FROM {sql.ALL_REQUESTS} ANTI JOIN assignment_log USING (request_id)"""


def latest_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most recent assignments."""
    return service.latest_assignments(read_table(spark, data_dir, "assignment_log"))


LATEST_ASSIGNMENTS_SQL = f"""
SELECT row_number() OVER (ORDER BY ts DESC, request_id DESC, entry_id DESC)::INTEGER AS rank,
    entry_id, request_id, ts, cust_id, cab_id, {sql.FLAT_POINTS}
FROM assignment_log QUALIFY rank <= 5"""


def round_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each round's ping, request and match counts and its final pool size."""
    return audits.round_ledger(
        *read_tables(
            spark, data_dir, "cab_pool", "cab_pings", "ride_requests", "assignment_log"
        )
    )


ROUND_LEDGER_SQL = f"""
WITH added AS (SELECT ping_id, {sql.round_of()} AS round_id FROM {sql.NEW_PINGS}),
retired AS (
    SELECT min(round_id) AS round_id FROM {sql.LOG}
    WHERE ping_id IN (SELECT ping_id FROM added UNION SELECT ping_id FROM cab_pool)
    GROUP BY ping_id),
asked AS (
    SELECT round_id, request_id IN (SELECT request_id FROM assignment_log) AS matched
    FROM {sql.ALL_REQUESTS}),
counts AS (
    SELECT round_id,
        (SELECT count(*) FROM added WHERE round_id = r.round_id) AS n_added,
        (SELECT count(*) FROM asked WHERE round_id = r.round_id) AS n_requests,
        (SELECT count(*) FROM asked WHERE round_id = r.round_id AND matched) AS n_matched,
        (SELECT count(*) FROM retired WHERE round_id = r.round_id) AS n_retired
    FROM (
        SELECT round_id FROM added UNION SELECT round_id FROM asked
        UNION SELECT round_id FROM {sql.LOG}) r)
SELECT *, (SELECT count(*) FROM cab_pool)
    + (sum(n_added - n_retired) OVER (ORDER BY round_id))::BIGINT AS pool_size
FROM counts"""


def overbooking_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the cabs assigned to more than one request in a round."""
    return audits.overbooked_cabs(read_table(spark, data_dir, "assignment_log"))


OVERBOOKING_AUDIT_SQL = f"""
SELECT round_id, cab_id, count(*) AS n_entries, count(DISTINCT request_id) AS n_requests,
    count(DISTINCT ping_id) AS n_pings,
    first(request_id ORDER BY ts, request_id) AS first_request_id
FROM {sql.LOG} GROUP BY round_id, cab_id HAVING n_requests > 1"""


def overwritten_reservations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the assignments whose cab differs from the rider's reserved cab."""
    return audits.mismatched_reservations(read_table(spark, data_dir, "assignment_log"))


OVERWRITTEN_RESERVATIONS_SQL = f"""
SELECT entry_id, round_id, e.request_id, cust_id, e.cab_id, r.cab_id AS reserved_cab_id
FROM {sql.LOG} e JOIN {sql.RESERVATIONS} r USING (round_id, cust_id) WHERE e.cab_id <> r.cab_id"""


def assignment_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the assignment log with the requests and pings it references."""
    log, requests, pings, pool = read_tables(
        spark, data_dir, "assignment_log", "ride_requests", "cab_pings", "cab_pool"
    )
    all_pings = pings.unionByName(pool, allowMissingColumns=True)
    return audits.find_integrity_violations(log, requests, all_pings)


ASSIGNMENT_INTEGRITY_AUDIT_SQL = """
WITH pings AS (SELECT ping_id, cab_id FROM cab_pings UNION SELECT ping_id, cab_id FROM cab_pool),
checked AS (
    SELECT entry_id, request_id, ping_id,
        request_id NOT IN (SELECT request_id FROM ride_requests) AS unknown_request,
        EXISTS (
            FROM ride_requests r
            WHERE r.request_id = e.request_id AND r.cust_id IS DISTINCT FROM e.cust_id
        ) AS wrong_rider,
        ping_id NOT IN (SELECT ping_id FROM pings) AS unknown_ping,
        ping_id IN (SELECT ping_id FROM pings)
            AND NOT EXISTS (FROM pings p WHERE p.ping_id = e.ping_id AND p.cab_id = e.cab_id)
            AS wrong_cab,
        row_number() OVER (PARTITION BY request_id ORDER BY logged_at, entry_id) > 1
            AS repeated_request,
        first(request_id) OVER (PARTITION BY ping_id ORDER BY logged_at, entry_id) <> request_id
            AS reused_ping
    FROM assignment_log e)
SELECT entry_id, problem, request_id, ping_id
FROM checked UNPIVOT (found FOR problem IN (
    unknown_request, wrong_rider, unknown_ping, wrong_cab, repeated_request, reused_ping))
WHERE found"""


def assignment_regret(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much farther each assigned cab was than the nearest ping in its round."""
    return service.assignment_regret(
        *read_tables(spark, data_dir, "assignment_log", "cab_pings")
    )


ASSIGNMENT_REGRET_SQL = f"""
SELECT entry_id, round_id, dist_mm, p.ping_id AS best_ping_id,
    {sql.distance_mm("cust_pickup_location.", "p.")} AS best_mm, dist_mm - best_mm AS regret_mm
FROM {_MEASURED_LOG} e LEFT JOIN {sql.PINGS} p USING (round_id) WHERE dist_mm IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY entry_id ORDER BY best_mm, p.ping_id) = 1"""


def stale_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each cab's booked position with its last reported position at that time."""
    log, pings = read_tables(spark, data_dir, "assignment_log", "cab_pings")
    return service.assignment_staleness(log, pings)


STALE_ASSIGNMENTS_SQL = f"""
SELECT entry_id, p.ping_id AS last_ping_id, (epoch_us(e.ts) - epoch_us(p.ts)) // 1000 AS age_ms,
    {sql.distance_mm("cab_location.", "p.")} AS drift_mm
FROM assignment_log e LEFT JOIN {sql.PINGS} p ON p.cab_id = e.cab_id AND p.ts <= e.ts
QUALIFY row_number() OVER (PARTITION BY entry_id ORDER BY p.ts DESC, p.ping_id DESC) = 1"""


def pickup_distance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report exact percentiles of the cab-to-rider distance per round."""
    return service.pickup_distance_report(read_table(spark, data_dir, "assignment_log"))


PICKUP_DISTANCE_REPORT_SQL = f"""
SELECT round_id, count(*) AS n_entries, count(dist_mm) AS n_measured,
    count(*) FILTER (dist_mm <= 400000) AS n_within_400m,
    list(dist_mm ORDER BY dist_mm NULLS LAST)[(count(dist_mm) + 1) // 2] AS p50_mm,
    list(dist_mm ORDER BY dist_mm NULLS LAST)[(9 * count(dist_mm) + 9) // 10] AS p90_mm,
    max(dist_mm) AS max_mm
FROM {_MEASURED_LOG} GROUP BY round_id"""


def approx_pickup_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of the cab-to-rider distance per area."""
    return service.approx_pickup_quantiles(
        read_table(spark, data_dir, "assignment_log")
    )
