"""Maintenance jobs for stored cab positions."""

from pyspark.sql import DataFrame, SparkSession

from curbline.analytics.fleet import latest_available_positions
from curbline.dispatch import records
from curbline.plans import inputs, sql
from curbline.session import new_temp_path
from curbline.sources.geo_table import GeoTable
from curbline.sources.pool import PoolTable, flatten_location, nest_location
from curbline.sources.store import PartLog
from curbline.sources.tables import POOL_SCHEMA, read_table, read_tables


def pool_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the full cab pool without validation."""
    return flatten_location(read_table(spark, data_dir, "cab_pool"))


POOL_SCAN_SQL = f"SELECT * FROM {sql.ALL_POOL}"


def pool_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert bookable pings to distinct pool rows with a nested location."""
    return nest_location(
        records.filter_bookable_pings(read_table(spark, data_dir, "cab_pings"))
    ).distinct()


POOL_RECORDS_SQL = f"""
SELECT ping_id, ts, cab_id, struct_pack(lat, lon) AS cab_location FROM {sql.PINGS}"""


def pool_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the cab pool with pings not already in it, without writing the result."""
    pool = pool_scan(spark, data_dir)
    return pool.unionByName(
        records.new_pings(read_table(spark, data_dir, "cab_pings"), pool)
    )


POOL_UNION_SQL = f"SELECT * FROM {sql.ALL_POOL} UNION ALL SELECT * FROM {sql.NEW_PINGS}"


def pool_append(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Idempotently append archived pings to the pool table."""
    pool = _stored_pool(spark, data_dir, output)
    pool.append(pool_records(spark, data_dir))
    return flatten_location(pool.read())


POOL_APPEND_SQL = POOL_UNION_SQL


def retire_pings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Delete assigned pings from the pool table."""
    pool = _stored_pool(spark, data_dir, output)
    pool.retire(read_table(spark, data_dir, "assignment_log"))
    return flatten_location(pool.read())


RETIRE_PINGS_SQL = (
    f"SELECT * FROM {sql.ALL_POOL} ANTI JOIN assignment_log USING (ping_id)"
)


def pool_compaction(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compact the pool to each cab's latest unassigned position and write the result."""
    output_dir = output or new_temp_path(spark, "compact-pool")
    compacted = PartLog(spark, output_dir, f"{POOL_SCHEMA}, n_superseded long")
    tables = read_tables(spark, data_dir, "cab_pool", "cab_pings", "assignment_log")
    compacted.append(0, latest_available_positions(*tables))
    return compacted.read().select(
        "cab_id", "ping_id", "ts", "cab_location.*", "n_superseded"
    )


POOL_COMPACTION_SQL = f"""
SELECT cab_id, ping_id, ts, lat, lon, count(*) OVER (PARTITION BY cab_id) - 1 AS n_superseded
FROM ({POOL_UNION_SQL}) ANTI JOIN assignment_log USING (ping_id) WHERE {sql.is_valid_point()}
QUALIFY row_number() OVER (PARTITION BY cab_id ORDER BY ts DESC, ping_id DESC) = 1"""


def geo_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write pings partitioned by grid cell so that searches read only nearby partitions."""
    return _stored_geo_table(spark, data_dir, output).read()


GEO_TABLE_SQL = f"""
SELECT ping_id, ts, cab_id, lat, lon,
    printf('y%dx%d', floor(lat / 10)::INTEGER, floor(lon / 10)::INTEGER) AS cell
FROM {sql.ALL_PINGS} WHERE {sql.is_valid_point()}"""


def geo_table_search(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write pings to a geo table, then find those within 400 metres of the watched point."""
    return (
        _stored_geo_table(spark, data_dir, output)
        .search(*inputs.WATCHED_POINT)
        .drop("cell")
    )


GEO_TABLE_SEARCH_SQL = f"""
SELECT ping_id, ts, cab_id, p.lat, p.lon, {sql.distance_mm("c.", "p.")} AS dist_mm
FROM {sql.ALL_PINGS} p, {sql.single_point_table(*inputs.WATCHED_POINT)} c WHERE dist_mm <= 400000"""


def _stored_pool(spark: SparkSession, data_dir: str, output: str | None) -> PoolTable:
    pool = PoolTable(spark, output or new_temp_path(spark, "pool"))
    pool.start_from(read_table(spark, data_dir, "cab_pool"))
    return pool


def _stored_geo_table(
    spark: SparkSession, data_dir: str, output: str | None
) -> GeoTable:
    pings = records.filter_valid_points(
        read_table(spark, data_dir, "cab_pings")
    ).select(*records.PING_COLUMNS)
    table = GeoTable(
        spark, output or new_temp_path(spark, "geo-table"), pings.schema.toDDL()
    )
    table.append(pings.distinct())
    return table
