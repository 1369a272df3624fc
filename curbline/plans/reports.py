"""Supply, demand, fleet and trip reports."""

from pyspark.sql import DataFrame, SparkSession

from curbline.analytics import fleet, supply, trips
from curbline.operators.density import density_clusters
from curbline.plans import inputs, sql
from curbline.sources.tables import read_table, read_tables

_TRIPS = "(SELECT DISTINCT * FROM trips)"


def supply_demand_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report cabs, requests, unmatched requests and requests per cab for each grid cell."""
    return supply.supply_and_demand(
        *read_tables(spark, data_dir, "cab_pings", "ride_requests", "assignment_log")
    )


_CELL = "floor(lat * 100)::INTEGER AS cell_y, floor(lon * 100)::INTEGER AS cell_x"
SUPPLY_DEMAND_GRID_SQL = f"""
SELECT cell_y, cell_x, coalesce(cabs, 0) AS n_cabs, coalesce(asked, 0) AS n_requests,
    coalesce(missed, 0) AS n_unmatched, coalesce(asked, 0) / cabs AS requests_per_cab
FROM (SELECT {_CELL}, count(DISTINCT cab_id) AS cabs FROM {sql.PINGS} GROUP BY ALL)
FULL JOIN (
    SELECT {_CELL}, count(*) AS asked,
        count(*) FILTER (request_id NOT IN (SELECT request_id FROM assignment_log)) AS missed
    FROM {sql.REQUESTS} GROUP BY ALL
) USING (cell_y, cell_x)"""


def pickup_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster pickups by density, using a threshold of ten requests within 100 metres."""
    pickups = inputs.read_pickups(spark, data_dir)
    clusters = density_clusters(pickups, "request_id", radius_mm=100_000, min_points=10)
    return clusters.withColumnRenamed("cluster_id", "hotspot_id")


def cab_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cab's distance travelled and number of position jumps."""
    return fleet.cab_tracks(read_table(spark, data_dir, "cab_pings"))


CAB_TRACKS_SQL = f"""
SELECT cab_id, count(*) AS n_pings, count(*) FILTER (leg_mm * 20 > leg_us) AS n_jumps,
    coalesce(sum(leg_mm) FILTER (leg_mm * 20 <= leg_us), 0)::BIGINT AS path_mm
FROM (
    SELECT *, {sql.distance_mm("last_", "")} AS leg_mm
    FROM (
        SELECT *, lag(lat) OVER track AS last_lat, lag(lon) OVER track AS last_lon,
            epoch_us(sent_at) - lag(epoch_us(sent_at)) OVER track AS leg_us
        FROM {sql.PINGS} WHERE sent_at IS NOT NULL
        WINDOW track AS (PARTITION BY cab_id ORDER BY sent_at, ping_id)))
GROUP BY cab_id"""


def approx_active_cabs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-round and cumulative distinct counts of active cabs in each area."""
    return fleet.approx_active_cabs(read_table(spark, data_dir, "cab_pings"))


def trip_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips by origin and destination grid cell to show where dispatched cabs end up."""
    return trips.trip_flows(read_table(spark, data_dir, "trips"))


TRIP_FLOWS_SQL = f"""
SELECT *, n_trips / sum(n_trips) OVER (PARTITION BY from_y, from_x) AS share
FROM (
    SELECT floor(pickup_lat * 100)::INTEGER AS from_y, floor(pickup_lon * 100)::INTEGER AS from_x,
        floor(dropoff_lat * 100)::INTEGER AS to_y, floor(dropoff_lon * 100)::INTEGER AS to_x,
        count(*) AS n_trips
    FROM {_TRIPS} WHERE {sql.is_valid_point("pickup_")} AND {sql.is_valid_point("dropoff_")} GROUP BY ALL)"""


def cab_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionise each cab's trips into shifts and sum the distance driven empty between trips."""
    return trips.cab_shifts(read_table(spark, data_dir, "trips"))


CAB_SHIFTS_SQL = f"""
WITH marked AS (
    SELECT *, lag(dropoff_lat) OVER work AS last_lat, lag(dropoff_lon) OVER work AS last_lon,
        coalesce(
            pickup_ts - INTERVAL 4 HOUR
                > max(dropoff_ts) OVER (work ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
            true) AS opens
    FROM {_TRIPS} WHERE cab_id IS NOT NULL AND dropoff_ts >= pickup_ts
    WINDOW work AS (PARTITION BY cab_id ORDER BY pickup_ts, trip_id))
SELECT cab_id, min(pickup_ts) AS shift_start, max(dropoff_ts) AS shift_end, count(*) AS n_trips,
    coalesce(sum({sql.distance_mm("last_", "pickup_")}) FILTER (NOT opens), 0)::BIGINT AS empty_mm
FROM (
    SELECT *, sum(opens::INTEGER) OVER (PARTITION BY cab_id ORDER BY pickup_ts, trip_id) AS shift
    FROM marked)
GROUP BY cab_id, shift"""


def busy_cabs_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occupied cabs per area at 15-minute intervals."""
    return trips.active_trips_timeline(read_table(spark, data_dir, "trips"))


BUSY_CABS_TIMELINE_SQL = f"""
SELECT floor(pickup_lat)::INTEGER AS area_y, floor(pickup_lon)::INTEGER AS area_x, mark_ts,
    count(*) AS n_trips, count(DISTINCT cab_id) AS n_cabs
FROM (
    SELECT *,
        unnest(range(date_trunc('hour', pickup_ts), dropoff_ts, INTERVAL 15 MINUTE)) AS mark_ts
    FROM {_TRIPS}
    WHERE {sql.is_valid_point("pickup_")} AND dropoff_ts > pickup_ts
        AND dropoff_ts <= pickup_ts + INTERVAL 24 HOUR)
WHERE mark_ts >= pickup_ts GROUP BY ALL"""


def fare_totals_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up fares, tips and totals by day and vendor, and count totals that do not reconcile."""
    return trips.fare_totals(read_table(spark, data_dir, "trips"))


FARE_TOTALS_ROLLUP_SQL = f"""
SELECT CASE grouping(pickup_date, vendor_id) WHEN 0 THEN 'vendor' WHEN 1 THEN 'day' ELSE 'all' END
        AS grain,
    pickup_date, vendor_id, count(*) AS n_trips,
    coalesce(sum(fare), 0)::DECIMAL(20, 2) AS fare_sum,
    coalesce(sum(tip), 0)::DECIMAL(20, 2) AS tip_sum,
    coalesce(sum(total), 0)::DECIMAL(20, 2) AS total_sum,
    count(*) FILTER (total <> fare + extra + mta_tax + tip + tolls + surcharge) AS n_mismatched
FROM (SELECT *, pickup_ts::DATE AS pickup_date FROM {_TRIPS})
GROUP BY ROLLUP (pickup_date, vendor_id)"""
