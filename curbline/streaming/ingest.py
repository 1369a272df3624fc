"""Ingest streams into tables with exactly-once semantics."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from curbline.dispatch import records
from curbline.functions.clock import ROUND_SECONDS
from curbline.session import materialize, run_concurrently
from curbline.sources.pool import PoolTable, nest_location
from curbline.sources.store import COMPACT_EVERY, KeyedTable, PartLog
from curbline.sources.wire import CAB, RIDER, is_usable, validate_messages
from curbline.streaming.jobs import Job, start_foreach_batch, deduplicate_stream

QUARANTINE_SCHEMA = (
    "role string, message_id long, ts timestamp, payload string, verdict string"
)
QUARANTINE_COLUMNS = ("role", "message_id", "ts", "payload", "verdict")


def quarantine_table(spark: SparkSession, folder: str) -> PartLog:
    """Return the table of messages rejected by the job in ``folder``, with payload and reason."""
    return PartLog(spark, f"{folder}/quarantine", QUARANTINE_SCHEMA)


def start_archive(messages: DataFrame, folder: str, lateness: str | None = None) -> Job:
    """Archive a topic's raw messages to ``<folder>/log`` for replay."""
    raw_messages = messages.select("message_id", "ts", "payload")
    return _append_to_log(
        deduplicate_stream(raw_messages, ["message_id"], lateness), folder
    )


def start_cab_ingest(
    messages: DataFrame, folder: str, lateness: str | None = None
) -> Job:
    """Append every valid cab message to a pool table without overwriting earlier positions."""
    pool = PoolTable(messages.sparkSession, f"{folder}/pool")

    def write_events(events: DataFrame, batch_id: int) -> None:
        pool.write_added(batch_id, nest_location(records.as_pings(events)))
        pool.compact_if_due(batch_id, changed_share=COMPACT_EVERY / (batch_id + 1))

    return Job(_ingest(messages, CAB, folder, lateness, write_events), pool.read)


def start_request_ingest(
    messages: DataFrame,
    folder: str,
    round_seconds: int = ROUND_SECONDS,
    lateness: str | None = None,
) -> Job:
    """Append every valid rider message to a requests table, tagged with its ``round_id``."""
    schema = f"{records.REQUEST_SCHEMA}, round_id long"
    requests = KeyedTable(
        messages.sparkSession, f"{folder}/requests", schema, lambda df: df
    )

    def write_events(events: DataFrame, batch_id: int) -> None:
        requests.upsert(
            records.with_round_id(records.as_requests(events), round_seconds), batch_id
        )

    return Job(_ingest(messages, RIDER, folder, lateness, write_events), requests.read)


def start_assignment_sink(
    entries: DataFrame, folder: str, round_seconds: int = ROUND_SECONDS
) -> Job:
    """Append log entries to ``<folder>/log/round_id=<n>``, regardless of how late they arrive."""
    return _append_to_log(
        records.with_round_id(entries, round_seconds), folder, "round_id"
    )


def _append_to_log(df: DataFrame, folder: str, *partition_by: str) -> Job:
    """Append to Parquet. Retries are idempotent because the file sink tracks each batch's files."""
    query = (
        df.writeStream.format("parquet")
        .partitionBy(*partition_by)
        .option("checkpointLocation", f"{folder}/checkpoint")
        .start(f"{folder}/log")
    )
    return Job(
        query, lambda: df.sparkSession.read.schema(df.schema).parquet(f"{folder}/log")
    )


def _ingest(
    messages: DataFrame,
    role: str,
    folder: str,
    lateness: str | None,
    write_events: Callable[[DataFrame, int], None],
) -> StreamingQuery:
    spark = messages.sparkSession
    quarantine = quarantine_table(spark, folder)
    deduped = deduplicate_stream(messages, ["message_id"], lateness).withColumn(
        "role", F.lit(role)
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        messages_df = materialize(batch_df)
        rejected_df = messages_df.filter(~is_usable()).select(*QUARANTINE_COLUMNS)
        run_concurrently(
            spark,
            lambda: quarantine.append(batch_id, rejected_df),
            lambda: write_events(
                records.message_events(messages_df.filter(is_usable())), batch_id
            ),
        )

    return start_foreach_batch(validate_messages(deduped), folder, process_batch)
