"""Request-to-cab matching jobs and contention reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbline.analytics import contention
from curbline.dispatch import claims, records
from curbline.functions.clock import round_id
from curbline.operators.matching import CLOSEST_FIRST, assign_nearest, match_lists
from curbline.operators.min_cost import LeastDistance
from curbline.operators.nearest_free import assign_nearest_free
from curbline.plans import inputs, sql
from curbline.sources.search_responses import explode_hits, with_hits
from curbline.sources.tables import read_table

_PER_ROUND = ["round_id"]
_CANDIDATE = ("request_id", "hit_index", "round_id", "doc_id", "cab_id")
_ROUND_PICK = ("request_id", "round_id", "hit.ping_id", "hit.cab_id", "hit.dist_mm")

_POOL_CANDIDATES = f"(FROM {sql.ranked_pairs()} WHERE rank <= 10)"
_ROUND_PAIRS = sql.ranked_pairs(sql.PINGS, "p.round_id = r.round_id")


def greedy_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedily match all requests to the cab pool in arrival order."""
    assignments = assign_nearest(
        inputs.read_pickups(spark, data_dir, "ts"),
        inputs.read_pool_positions(spark, data_dir),
    )
    rank = (F.col("hit_index") + 1).alias("rank")
    matched = assignments.filter(F.col("hit").isNotNull())
    return matched.select(
        "request_id", "hit.ping_id", "hit.cab_id", "hit.dist_mm", rank
    )


GREEDY_ASSIGN_SQL = f"""
SELECT request_id, ping_id, cab_id, dist_mm, rank FROM {sql.first_come_first_served(_POOL_CANDIDATES, "0")}"""


def assignment_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match all requests and return log entries with nested pickup, drop-off and cab locations."""
    requests = records.filter_valid_points(read_table(spark, data_dir, "ride_requests"))
    assignments = assign_nearest(requests, inputs.read_pool_positions(spark, data_dir))
    return records.as_assignments(assignments.filter(F.col("hit").isNotNull()))


ASSIGNMENT_RECORDS_SQL = f"""
SELECT request_id, r.ts, cust_id, struct_pack(r.lat, r.lon) AS cust_pickup_location,
    CASE WHEN {sql.is_valid_point("dropoff_")} THEN struct_pack(lat := dropoff_lat, lon := dropoff_lon) END
        AS cust_dropoff_location,
    ping_id, p.cab_id, cab_location, dist_mm
FROM ({GREEDY_ASSIGN_SQL}) JOIN {sql.REQUESTS} r USING (request_id) JOIN cab_pool p USING (ping_id)
"""


def round_scoped_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match requests to pings from the same round in arrival order."""
    assignments = assign_nearest(
        *inputs.read_requests_and_pings(spark, data_dir), scope=_PER_ROUND, carry=[]
    )
    return assignments.select(*_ROUND_PICK)


ROUND_SCOPED_ASSIGN_SQL = f"""
SELECT request_id, r.round_id, ping_id, cab_id, dist_mm
FROM {sql.REQUESTS} r
LEFT JOIN {sql.first_come_first_served(f"(FROM {_ROUND_PAIRS} WHERE rank <= 10)")} USING (request_id)"""


def closest_pair_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match the closest pairs first in each round, prioritising distance over arrival time."""
    requests, pings = inputs.read_requests_and_pings(spark, data_dir)
    assignments = assign_nearest(
        requests, pings, scope=_PER_ROUND, rule=CLOSEST_FIRST, carry=[]
    )
    return assignments.select(*_ROUND_PICK)


def nearest_free_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sequentially assign each request the nearest available cab in its round, at any distance."""
    assignments = assign_nearest_free(
        *inputs.read_requests_and_pings(spark, data_dir), scope=_PER_ROUND
    )
    return assignments.select("request_id", "round_id", "ping_id", "cab_id", "dist_mm")


NEAREST_FREE_ASSIGN_SQL = f"""
SELECT request_id, r.round_id, ping_id, cab_id, dist_mm
FROM {sql.REQUESTS} r LEFT JOIN {sql.first_come_first_served(_ROUND_PAIRS)} USING (request_id)"""


def min_distance_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each round so that its total pickup distance is within 1% of the minimum."""
    requests, pings = inputs.read_requests_and_pings(spark, data_dir)
    assignments = assign_nearest(
        requests, pings, scope=_PER_ROUND, rule=LeastDistance(), carry=[]
    )
    return assignments.select(*_ROUND_PICK)


def grouped_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each round in arrival order using the search store's precomputed candidate lists."""
    # The lists have no pickup location, so use the minimum cab ID as the locality key:
    # overlapping lists tend to share it.
    locality_key = F.array_min("hits.cab_id")
    assignments = match_lists(
        with_hits(inputs.read_search_responses(spark, data_dir)),
        _PER_ROUND,
        locality=locality_key,
    )
    return assignments.select(
        "request_id", "round_id", "hit_index", "hit.doc_id", "hit.cab_id"
    )


GROUPED_ASSIGN_SQL = f"""
SELECT request_id, r.round_id, coalesce(hit_index, -1) AS hit_index, doc_id, cab_id
FROM {sql.RESPONSES} r LEFT JOIN {sql.first_come_first_served(sql.HITS, rank="hit_index")} USING (request_id)"""


def claimed_cabs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct cabs claimed in each round."""
    return claims.claimed_cabs(inputs.read_assignment_log(spark, data_dir))


CLAIMED_CABS_SQL = f"SELECT DISTINCT round_id, cab_id FROM {sql.LOG}"


def free_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter out candidates whose cab is already claimed in the same round."""
    candidates = explode_hits(inputs.read_search_responses(spark, data_dir)).select(
        *_CANDIDATE
    )
    return claims.available_candidates(
        candidates, claimed_cabs(spark, data_dir)
    ).select(*_CANDIDATE)


FREE_CANDIDATES_SQL = f"""
SELECT request_id, hit_index, round_id, doc_id, cab_id
FROM {sql.HITS} ANTI JOIN {sql.LOG} USING (round_id, cab_id) WHERE cab_id IS NOT NULL"""


def first_free_candidate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's first candidate that has no logged claim in its round."""
    return claims.first_available_candidate(
        read_table(spark, data_dir, "search_responses").select(
            "request_id", round_id()
        ),
        explode_hits(inputs.read_search_responses(spark, data_dir)).select(*_CANDIDATE),
        claimed_cabs(spark, data_dir),
    )


FIRST_FREE_CANDIDATE_SQL = f"""
SELECT request_id, r.round_id, coalesce(f.hit_index, -1) AS hit_index, doc_id, cab_id
FROM {sql.RESPONSES} r LEFT JOIN ({FREE_CANDIDATES_SQL}) f USING (request_id)
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY f.hit_index) = 1"""


def candidate_depth_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report match counts and total pickup distance by candidate list length and round."""
    return contention.depth_sweep(*inputs.read_requests_and_pings(spark, data_dir))


_DEPTHS = "(SELECT unnest([1, 3, 5, 10, 20]) AS k)"
CANDIDATE_DEPTH_SWEEP_SQL = f"""
SELECT k, r.round_id, count(*) AS n_requests, count(dist_mm) AS n_matched,
    coalesce(sum(dist_mm), 0)::BIGINT AS total_mm
FROM (FROM {sql.REQUESTS}, {_DEPTHS}) r
LEFT JOIN {sql.first_come_first_served(f"(FROM {_ROUND_PAIRS} JOIN {_DEPTHS} ON rank <= k)", "[k, round_id]")}
    USING (k, request_id)
GROUP BY k, r.round_id"""


def cab_contention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the requests that list each cab as a candidate, and those that rank it first."""
    return contention.cab_contention(
        inputs.read_pickups(spark, data_dir),
        inputs.read_pool_positions(spark, data_dir),
    )


CAB_CONTENTION_SQL = f"""
SELECT cab_id, n_pings, count(DISTINCT request_id) AS n_listing,
    count(*) FILTER (rank = 1) AS n_first
FROM (SELECT cab_id, count(*) AS n_pings FROM {sql.POOL} GROUP BY cab_id)
LEFT JOIN {_POOL_CANDIDATES} USING (cab_id) GROUP BY cab_id, n_pings"""


def contention_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each round's connected components of requests competing for cabs within 400 metres."""
    return contention.contention_groups(
        *inputs.read_requests_and_pings(spark, data_dir)
    )


CONTENTION_COMPONENTS_SQL = f"""
WITH RECURSIVE reach AS MATERIALIZED (FROM {_ROUND_PAIRS} WHERE dist_mm <= 400000),
links AS MATERIALIZED (
    SELECT DISTINCT a.request_id AS member, b.request_id AS rival
    FROM reach a JOIN reach b USING (round_id, cab_id)),
closure AS (
    SELECT request_id, round_id, request_id AS member FROM {sql.REQUESTS}
    UNION SELECT request_id, round_id, rival FROM closure JOIN links USING (member))
SELECT request_id, round_id, min(member) AS group_id, count(*) AS group_size
FROM closure GROUP BY request_id, round_id"""
