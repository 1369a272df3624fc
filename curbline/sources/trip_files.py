"""Load historical trip files into a typed table, or publish their lines to the topics."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbline.functions.text import trimmed
from curbline.operators.ordered import with_row_number
from curbline.operators.skew import broadcast_if_small
from curbline.sources.loads import LoadLedger, compute_fingerprint
from curbline.sources.store import PartLog, empty_table
from curbline.sources.tables import TRIP_FIELDS
from curbline.sources.topics import CAB_TOPIC, RIDER_TOPIC, Topics
from curbline.sources.wire import split_fields

# Number of synthetic sender ids per role when replaying historical trips as live messages.
CAB_IDS = 10_000
RIDER_IDS = 100_000

HEADER_LINE = 1


def scan_trip_files(
    spark: SparkSession, path: str, partition_schema: str = ""
) -> DataFrame:
    """Read unquoted CSV trip files, each with a header, as typed rows with a ``malformed`` flag.

    Blank lines are skipped. Every other line yields a row with the fields that could be parsed,
    and is malformed unless it has exactly 19 fields that all match their types.
    ``partition_schema`` declares partition columns, such as ``file_id long`` for ``file_id=7``.
    """
    schema = ", ".join(filter(None, ["value string", partition_schema]))
    if n_files := len(spark.read.text(path).inputFiles()):
        lines = _drop_headers(
            spark.read.schema(schema).text(path, lineSep="\n"), n_files
        )
    else:
        lines = empty_table(spark, schema)
    parsed = split_fields(
        lines.filter(trimmed("value").isNotNull()), "value", TRIP_FIELDS
    )
    is_malformed = (F.col("n_fields") != len(TRIP_FIELDS)) | F.col("unfit")
    return parsed.select(
        *TRIP_FIELDS, *lines.columns[1:], is_malformed.alias("malformed")
    )


def _drop_headers(raw_lines: DataFrame, n_files: int) -> DataFrame:
    """Drop file headers. Spark's CSV reader would also drop lines of only control characters."""
    lines = raw_lines.select(
        "*", "_metadata", F.monotonically_increasing_id().alias("_position")
    )
    headers = (
        lines.filter(F.col("_metadata.file_block_start") == 0)
        .groupBy("_metadata.file_path")
        .agg(F.min("_position").alias("_position"))
        .select("_position")
    )
    data_lines = lines.join(
        broadcast_if_small(headers, n_files), "_position", "left_anti"
    )
    return data_lines.select(raw_lines.columns)


def load_trip_files(
    spark: SparkSession,
    path: str,
    table_path: str,
    load_id: int = 0,
    partition_schema: str = "",
) -> DataFrame:
    """Append trip files to the Parquet table at ``table_path`` as one load and return the table.

    Reruns are idempotent. Reusing a load id with different input raises an error.
    """
    LoadLedger(spark, table_path).admit(
        load_id, compute_fingerprint(spark.read.text(path))
    )
    trips = scan_trip_files(spark, path, partition_schema)
    table = PartLog(spark, table_path, trips.schema.toNullable().toDDL())
    table.append(load_id, trips)
    return table.read().drop(table.column)


def read_trip_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as rows of ``file_id`` (the path), one-based ``line_no`` and ``line_text``.

    Large files are read by multiple tasks, so their splits are ordered by start offset.
    """
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_id"),
        F.col("_metadata.file_block_start").alias("piece"),
        F.monotonically_increasing_id().alias("position"),
        F.col("value").alias("line_text"),
    )
    numbered_lines = with_row_number(
        lines, ["file_id"], ["piece", "position"], "before"
    )
    return numbered_lines.select(
        "file_id", (F.col("before") + 1).alias("line_no"), "line_text"
    )


def cycling_id(message_index: Column, is_rider: Column) -> Column:
    """Assign a round-robin sender id from a message's index within its role."""
    return (message_index % F.when(is_rider, RIDER_IDS).otherwise(CAB_IDS)).cast(
        "string"
    )


def route_lines(lines: DataFrame, rider_share: float = 0.0, seed: int = 0) -> DataFrame:
    """Drop headers and add ``topic``, ``sender_id`` and ``payload`` to the remaining lines.

    A line becomes a ride request with probability ``rider_share`` and a cab position otherwise.
    Sampling is deterministic because it hashes the seed, file id and line number. Within each
    topic, sender ids are assigned round-robin in ``(file_id, line_no)`` order.
    """
    if not 0 <= rider_share <= 1:
        raise ValueError(f"the riders' share must lie from 0 to 1, got {rider_share}")
    hash_fraction = (
        F.pmod(F.xxhash64(F.lit(seed), "file_id", "line_no"), F.lit(2**32)) / 2**32
    )
    routed = lines.filter(F.col("line_no") != HEADER_LINE).withColumn(
        "topic", F.when(hash_fraction < rider_share, RIDER_TOPIC).otherwise(CAB_TOPIC)
    )
    return (
        with_row_number(routed, ["topic"], ["file_id", "line_no"], "_number")
        .withColumn(
            "sender_id", cycling_id(F.col("_number"), F.col("topic") == RIDER_TOPIC)
        )
        .withColumn("payload", F.concat("sender_id", F.lit(","), "line_text"))
        .drop("_number")
    )


def publish_lines(
    lines: DataFrame,
    topics: Topics,
    load_id: int = 0,
    rider_share: float = 0.0,
    seed: int = 0,
) -> None:
    """Route trip lines with :func:`route_lines` and publish them as one load."""
    messages = route_lines(lines, rider_share, seed)
    messages = messages.select("topic", "payload", "file_id", "line_no", "sender_id")
    topics.publish(
        messages,
        load_id,
        compute_fingerprint(lines, rider_share=float(rider_share), seed=seed),
    )
