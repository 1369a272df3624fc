"""End-to-end dispatch, from raw messages or archives to the assignment log."""

from collections.abc import Callable
from functools import partial
from itertools import zip_longest

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbline.dispatch.backfill import BACKFILL_ROUND_SECONDS, backfill
from curbline.dispatch.dispatcher import Dispatcher
from curbline.dispatch.live import MapDispatcher
from curbline.dispatch.policy import DispatchPolicy
from curbline.dispatch.records import BOOKING, LOOKUP
from curbline.plans import inputs
from curbline.session import new_temp_path, run_concurrently
from curbline.sources.pool import flatten_location
from curbline.sources.store import PartLog
from curbline.sources.tables import SCHEMAS, read_table, read_tables
from curbline.sources.topics import CAB_TOPIC, RIDER_TOPIC, FolderTopics, topic_of_role
from curbline.streaming.dispatch import (
    start_dispatch,
    start_live_dispatch,
    start_map_dispatch,
)
from curbline.streaming.jobs import Job
from curbline.streaming.replay import split_by_time

_OUTCOME = ("request_id", "round_id", "cust_id", "ping_id", "cab_id", "dist_mm")


def dispatch_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream both topics in time order and assign the nearest available cab to each request."""
    folder = output or new_temp_path(spark, "dispatch")
    job = _stream_loads(spark, folder, start_dispatch, _topic_loads(spark, data_dir, 2))
    job.at_end()
    return job.read().select(*_OUTCOME)


def dispatch_restart(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stop the dispatcher halfway, restart it from its stored state, and return the final pool."""
    folder = output or new_temp_path(spark, "dispatch")
    batches = _topic_loads(spark, data_dir, 2)
    _stream_loads(spark, folder, start_dispatch, batches[:1])
    _stream_loads(spark, folder, start_dispatch, batches[1:]).at_end()
    return flatten_location(Dispatcher(spark, folder).pool())


def dispatch_live(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Dispatch from both topics as messages arrive, with a round every two seconds."""
    folder = output or new_temp_path(spark, "dispatch")
    job = _stream_loads(
        spark, folder, start_live_dispatch, _topic_loads(spark, data_dir, 3)
    )
    return job.read().select(*_OUTCOME)


def dispatch_replay(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill assignments from archives in five-second rounds, carrying pool state forward."""
    return _backfill(spark, data_dir, output).assignments().select(*_OUTCOME)


def dispatch_with_expiry(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill with pings that expire after ten seconds, so that no stale position is booked."""
    outcomes = _backfill(spark, data_dir, output, max_ping_age=10).outcomes()
    return outcomes.select(*_OUTCOME[:-1], "ping_ts", "dist_mm")


def dispatch_with_retry(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill, retrying unmatched requests for up to three rounds ahead of newer requests."""
    return (
        _backfill(spark, data_dir, output, retries=3)
        .outcomes()
        .withColumn("round_id", F.expr("round_id - attempts + 1"))
        .select(
            "request_id",
            "round_id",
            "cust_id",
            "attempts",
            "ping_id",
            "cab_id",
            "dist_mm",
        )
    )


def live_booking_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Dispatch map bookings in the same rounds as rider topic requests, and confirm each one."""
    confirmations = _run_map_dispatcher(
        spark, data_dir, output, BOOKING
    ).confirmations()
    return confirmations.select(
        "call_id", "round_id", "cust_id", "cab_id", "reserved_cab_id"
    )


def live_lookup_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Serve map lookups from the running dispatcher's pool and reservations."""
    responses = _run_map_dispatcher(spark, data_dir, output, LOOKUP).answers()
    return responses.select("call_id", "round_id", "ping_ids", "reserved_cab_id")


def _backfill(
    spark: SparkSession, data_dir: str, output: str | None, **choices: int
) -> Dispatcher:
    tables = read_tables(spark, data_dir, "cab_pool", "cab_pings", "ride_requests")
    policy = DispatchPolicy(BACKFILL_ROUND_SECONDS, **choices)
    return backfill(*tables, output or new_temp_path(spark, "backfill"), policy)


def _run_map_dispatcher(
    spark: SparkSession, data_dir: str, output: str | None, kind: str
) -> MapDispatcher:
    """Replay both topics and the map calls of the given ``kind`` through a dispatcher."""
    folder = output or new_temp_path(spark, "map-dispatch")
    topics = FolderTopics(spark, f"{folder}/incoming/topics")
    call_log = PartLog(spark, f"{folder}/incoming/calls", SCHEMAS["map_calls"])
    calls = read_table(spark, data_dir, "map_calls").filter(F.col("kind") == kind)
    streams = (
        topics.subscribe(CAB_TOPIC),
        topics.subscribe(RIDER_TOPIC),
        call_log.stream(),
    )
    writers_by_batch = zip_longest(
        [
            partial(topics.publish, df, batch_id)
            for batch_id, df in _topic_loads(spark, data_dir, 2)
        ],
        [
            partial(call_log.append, *batch)
            for batch in enumerate(split_by_time(calls, "ts", 2))
        ],
    )
    with start_map_dispatch(*streams, folder) as job:
        for writers in writers_by_batch:
            run_concurrently(spark, *filter(None, writers))
            job.query.processAllAvailable()
        job.finish()
    return MapDispatcher(spark, folder)


def _topic_loads(
    spark: SparkSession, data_dir: str, count: int
) -> list[tuple[int, DataFrame]]:
    """Split the archived messages into numbered batches by time, ignoring round boundaries."""
    archived = inputs.messages(spark, data_dir)
    messages = archived.select(topic_of_role(), "message_id", "ts", "payload")
    return list(enumerate(split_by_time(messages, "ts", count)))


def _stream_loads(
    spark: SparkSession,
    folder: str,
    start: Callable[[DataFrame, DataFrame, str], Job],
    loads: list[tuple[int, DataFrame]],
) -> Job:
    """Start a streaming job, publish and process each batch, and return the stopped job."""
    topics = FolderTopics(spark, f"{folder}/topics")
    with start(
        topics.subscribe(CAB_TOPIC), topics.subscribe(RIDER_TOPIC), folder
    ) as job:
        for batch_id, messages in loads:
            topics.publish(messages, batch_id)
            job.query.processAllAvailable()
    return job
