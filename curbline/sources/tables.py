"""Input table schemas and readers. Each table is a file or directory ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

POINT = "struct<lat: double, lon: double>"
MONEY = "decimal(10,2)"

# Trip fields in the order used by trip files and messages. Longitude comes before latitude.
TRIP_FIELDS = {
    "vendor_id": "int",
    "pickup_ts": "timestamp_ntz",
    "dropoff_ts": "timestamp_ntz",
    "passenger_count": "int",
    "trip_distance": "double",
    "pickup_lon": "double",
    "pickup_lat": "double",
    "rate_code": "int",
    "store_and_fwd": "string",
    "dropoff_lon": "double",
    "dropoff_lat": "double",
    "payment_type": "int",
    "fare": MONEY,
    "extra": MONEY,
    "mta_tax": MONEY,
    "tip": MONEY,
    "tolls": MONEY,
    "surcharge": MONEY,
    "total": MONEY,
}

MESSAGE_SCHEMA = "message_id long, ts timestamp, msg_key string, payload string"
POOL_SCHEMA = f"ping_id long, ts timestamp, cab_id string, cab_location {POINT}"
TRIP_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in TRIP_FIELDS.items()
)

SCHEMAS = {
    "cab_messages": MESSAGE_SCHEMA,
    "rider_messages": MESSAGE_SCHEMA,
    "trip_lines": "file_id long, line_no long, line_text string",
    "trips": f"trip_id long, cab_id string, {TRIP_SCHEMA}",
    "cab_pings": (
        "ping_id long, ts timestamp, sent_at timestamp, cab_id string, lat double, lon double"
    ),
    "ride_requests": (
        "request_id long, ts timestamp, cust_id string, lat double, lon double, "
        "dropoff_lat double, dropoff_lon double"
    ),
    "cab_pool": POOL_SCHEMA,
    "assignment_log": (
        "entry_id long, request_id long, ts timestamp, logged_at timestamp, cust_id string, "
        f"cust_pickup_location {POINT}, cust_dropoff_location {POINT}, "
        f"ping_id long, cab_id string, cab_location {POINT}"
    ),
    "search_responses": "request_id long, ts timestamp, response_json string",
    "map_calls": (
        "call_id long, ts timestamp, kind string, cust_id string, lat_text string, lon_text string"
    ),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several input tables."""
    return [read_table(spark, data_dir, name) for name in names]


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    max_bytes_per_trigger: int = 64 * 2**30,
) -> DataFrame:
    """Read an input table as a file stream. File order is not guaranteed."""
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxBytesPerTrigger", max_bytes_per_trigger
    )
    # A file stream source needs a directory or a glob; the braces turn a file path into a glob.
    return reader.parquet(f"{data_dir}/{{{name}}}.parquet")
