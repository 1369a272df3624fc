"""Distance, radius and nearest-neighbour searches."""

from pyspark.sql import DataFrame, SparkSession

from curbline.analytics import demand, supply
from curbline.analytics.trips import trip_distance_mm
from curbline.operators import radius
from curbline.operators.curve_search import approx_nearest_lists
from curbline.operators.nearest import (
    Search,
    nearest_join,
    nearest_to_point,
    ranked_hits,
)
from curbline.plans import inputs, sql
from curbline.sources.tables import read_table, read_tables

_RANKED_HIT = ("request_id", "rank", "ping_id", "cab_id", "dist_mm")


def geo_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each trip's great-circle distance from pickup to drop-off."""
    trips = read_table(spark, data_dir, "trips")
    return trips.select("trip_id", trip_distance_mm().alias("dist_mm")).distinct()


GEO_DISTANCE_SQL = f"""
SELECT DISTINCT trip_id, {sql.distance_mm("pickup_", "dropoff_")} AS dist_mm FROM trips"""


def radius_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the requests made within 400 metres of the watched point."""
    nearby_requests = radius.within_radius(
        read_table(spark, data_dir, "ride_requests"), *inputs.WATCHED_POINT
    )
    return nearby_requests.select(
        "request_id", "cust_id", "lat", "lon", "dist_mm"
    ).distinct()


RADIUS_FILTER_SQL = f"""
SELECT request_id, cust_id, r.lat, r.lon, {sql.distance_mm("c.", "r.")} AS dist_mm
FROM {sql.REQUESTS} r, {sql.single_point_table(*inputs.WATCHED_POINT)} c WHERE dist_mm <= 400000"""


def nearest_cabs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten pool rows nearest to the map centre."""
    nearest = nearest_to_point(
        inputs.read_pool_positions(spark, data_dir), *inputs.MAP_CENTRE
    )
    return nearest.select("rank", "ping_id", "cab_id", "dist_mm")


NEAREST_CABS_SQL = f"""
SELECT row_number() OVER (ORDER BY dist_mm, ping_id)::INTEGER AS rank, *
FROM (
    SELECT ping_id, cab_id, {sql.distance_mm("c.", "p.")} AS dist_mm
    FROM {sql.POOL} p, {sql.single_point_table(*inputs.MAP_CENTRE)} c)
QUALIFY rank <= 10"""


def knn_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each request's ten nearest pool rows, exactly and at any distance."""
    return _search_pool(spark, data_dir, Search(carry=["cab_id"]))


KNN_JOIN_SQL = f"""
SELECT request_id, rank, ping_id, cab_id, dist_mm FROM {sql.ranked_pairs()} WHERE rank <= 10"""


def approx_knn_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each request's ten nearest pool rows using approximate kNN with at least 90% recall."""
    pickups = inputs.read_pickups(spark, data_dir)
    positions = inputs.read_pool_positions(spark, data_dir)
    return ranked_hits(approx_nearest_lists(pickups, positions)).select(*_RANKED_HIT)


def nearest_distinct_cabs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each request's ten nearest distinct cabs."""
    return _search_pool(spark, data_dir, Search(distinct="cab_id", carry=["cab_id"]))


NEAREST_DISTINCT_CABS_SQL = f"""
SELECT request_id,
    row_number() OVER (PARTITION BY request_id ORDER BY dist_mm, ping_id)::INTEGER AS rank,
    ping_id, cab_id, dist_mm
FROM (
    SELECT request_id, cab_id, arg_min(ping_id, rank) AS ping_id, min(dist_mm) AS dist_mm
    FROM {sql.ranked_pairs()} GROUP BY request_id, cab_id)
QUALIFY rank <= 10"""


def fresh_knn_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each request's ten nearest pings within a five-second lookback window."""
    requests, pings = read_tables(spark, data_dir, "ride_requests", "cab_pings")
    return supply.nearest_fresh_pings(requests, pings, carry=["cab_id"]).select(
        *_RANKED_HIT
    )


FRESH_KNN_JOIN_SQL = f"""
SELECT request_id, rank, ping_id, cab_id, dist_mm
FROM {sql.ranked_pairs(sql.PINGS, "p.ts BETWEEN r.ts - INTERVAL 5 SECOND AND r.ts")}
WHERE rank <= 10"""


def radius_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each request to all pool rows within 400 metres."""
    pairs = radius.radius_join(
        inputs.read_pickups(spark, data_dir).distinct(),
        inputs.read_pool_positions(spark, data_dir),
    )
    return pairs.select("request_id", "ping_id", "cab_id", "dist_mm")


RADIUS_JOIN_SQL = f"""
SELECT request_id, ping_id, cab_id, dist_mm FROM {sql.ranked_pairs()} WHERE dist_mm <= 400000"""


def neighbour_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the pool rows within 400 metres of each request into arrays sorted by distance."""
    return supply.neighbour_lists(
        inputs.read_pickups(spark, data_dir),
        inputs.read_pool_positions(spark, data_dir),
    )


NEIGHBOUR_LISTS_SQL = f"""
SELECT request_id, count(ping_id) AS n_hits,
    coalesce(list(ping_id ORDER BY dist_mm, ping_id) FILTER (dist_mm >= 0), []) AS ping_ids,
    coalesce(list(cab_id ORDER BY dist_mm, ping_id) FILTER (dist_mm >= 0), []) AS cab_ids
FROM {sql.REQUESTS} LEFT JOIN ({RADIUS_JOIN_SQL}) USING (request_id) GROUP BY request_id"""


def coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find requests with no cab within 400 metres and report the distance to the nearest cab."""
    return supply.coverage_gaps(
        inputs.read_pickups(spark, data_dir),
        inputs.read_pool_positions(spark, data_dir),
    )


COVERAGE_GAPS_SQL = f"""
SELECT request_id, ping_id, cab_id, dist_mm
FROM {sql.REQUESTS} LEFT JOIN (FROM {sql.ranked_pairs()} WHERE rank = 1) USING (request_id)
WHERE dist_mm IS NULL OR dist_mm > 400000"""


def all_pairs_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the rider-by-cab distance matrix for each round and grid cell."""
    return supply.distance_matrix(
        read_table(spark, data_dir, "ride_requests"),
        read_table(spark, data_dir, "cab_pings"),
    )


ALL_PAIRS_DISTANCE_SQL = f"""
SELECT request_id, ping_id, r.round_id, cab_id, {sql.distance_mm("r.", "p.")} AS dist_mm
FROM {sql.REQUESTS} r JOIN {sql.ALL_PINGS} p
    ON r.round_id = p.round_id AND floor(r.lat * 100) = floor(p.lat * 100)
    AND floor(r.lon * 100) = floor(p.lon * 100) AND {sql.is_valid_point("p.")}"""


def shared_ride_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair riders in the same round whose pickups and drop-offs are each at most 400 metres apart."""
    return demand.shared_ride_pairs(read_table(spark, data_dir, "ride_requests"))


SHARED_RIDE_PAIRS_SQL = f"""
SELECT a.request_id, b.request_id AS other_request_id, a.round_id,
    {sql.distance_mm("a.", "b.")} AS pickup_mm,
    {sql.distance_mm("a.dropoff_", "b.dropoff_")} AS dropoff_mm
FROM {sql.REQUESTS} a JOIN {sql.REQUESTS} b
    ON a.round_id = b.round_id AND a.request_id < b.request_id AND a.cust_id <> b.cust_id
WHERE pickup_mm <= 400000 AND dropoff_mm <= 400000"""


def _search_pool(spark: SparkSession, data_dir: str, search: Search) -> DataFrame:
    return nearest_join(
        inputs.read_pickups(spark, data_dir),
        inputs.read_pool_positions(spark, data_dir),
        search,
    ).select(*_RANKED_HIT)
