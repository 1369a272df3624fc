"""Streaming jobs that track nearby cab supply and booking timeouts for ride requests."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbline.analytics.supply import aggregate_stops, nearby_supply
from curbline.dispatch import records
from curbline.functions.clock import MICROS_PER_SECOND, millis_between
from curbline.functions.geo import NEARBY_MM
from curbline.operators.skew import lookup_join
from curbline.session import write_out
from curbline.sources.store import FileSystem, KeyedTable, write_once
from curbline.streaming.jobs import Job, start_foreach_batch


def start_nearby_supply(
    requests: DataFrame, pool: DataFrame, folder: str, radius_mm: int = NEARBY_MM
) -> Job:
    """Count the pings and cabs of a static pool within ``radius_mm`` of each incoming request."""
    supply = KeyedTable(
        requests.sparkSession,
        f"{folder}/supply",
        "request_id long, n_pings long, n_cabs long, nearest_mm long",
        lambda df: df.distinct(),
    )
    stops = write_out(aggregate_stops(records.pool_positions(pool), radius_mm))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        supply.upsert(nearby_supply(batch_df, stops, radius_mm), batch_id)

    pickups = records.filter_valid_points(requests).select("request_id", "lat", "lon")
    return Job(start_foreach_batch(pickups, folder, process_batch), supply.read)


def start_booking_timeouts(
    requests: DataFrame, entries: DataFrame, folder: str, timeout_seconds: int = 10
) -> Job:
    """Track each request until its first log entry within the timeout marks it ``confirmed``.

    An unassigned request is ``pending`` until the log's event time passes its deadline, and then
    ``timed_out``, though an on-time assignment delivered late still counts. :meth:`Job.finish`
    times out the rest and writes one final row per request to ``<folder>/outcomes``. Both streams
    are merged into one stored row per request, so the query itself is stateless.
    """
    spark = requests.sparkSession
    outcomes_path = f"{folder}/outcomes"
    bookings = KeyedTable(
        spark,
        f"{folder}/bookings",
        "request_id long, ts timestamp, "
        "answer struct<logged_at: timestamp, entry_id: long, cab_id: string>",
        lambda df: _match_first_assignments(df, timeout_seconds),
    )
    watermark = KeyedTable(
        spark,
        f"{folder}/clock",
        "now timestamp",
        lambda df: df.agg(F.max("now").alias("now")),
    )
    assignments = entries.selectExpr(
        "request_id", "struct(logged_at, entry_id, cab_id) AS answer"
    )
    events = requests.select("request_id", "ts").unionByName(
        assignments, allowMissingColumns=True
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Advance the watermark last, so readers see on-time assignments before the deadline passes.
        bookings.upsert(batch_df, batch_id)
        watermark.upsert(batch_df.selectExpr("answer.logged_at AS now"), batch_id)

    def with_status(is_overdue: Column) -> DataFrame:
        status = F.when(F.col("answer").isNotNull(), "confirmed").when(
            is_overdue, "timed_out"
        )
        return (
            bookings.read()
            .dropna(subset=["ts"])
            .withColumn("status", status.otherwise("pending"))
            .withColumn("wait_ms", millis_between("ts", "answer.logged_at"))
            .select(
                "request_id", "status", "answer.entry_id", "answer.cab_id", "wait_ms"
            )
        )

    def read_outcomes() -> DataFrame:
        if FileSystem(spark, folder).exists(outcomes_path):
            return spark.read.parquet(outcomes_path)
        now = watermark.read().agg(F.unix_micros(F.max("now"))).first()[0]
        return with_status(
            F.unix_micros("ts") + timeout_seconds * MICROS_PER_SECOND < F.lit(now)
        )

    query = start_foreach_batch(events, folder, process_batch)
    return Job(
        query,
        read_outcomes,
        lambda: write_once(with_status(F.lit(True)), outcomes_path),
    )


def _match_first_assignments(df: DataFrame, timeout_seconds: int) -> DataFrame:
    """Match requests to their first on-time assignment. Retain entries with no request yet."""
    requests = df.dropna(subset=["ts"]).select("request_id", "ts").distinct()
    assignments = df.dropna(subset=["answer"]).select("request_id", "answer")
    wait_micros = F.unix_micros("answer.logged_at") - F.unix_micros("ts")
    is_eligible = F.col("ts").isNull() | wait_micros.between(
        0, timeout_seconds * MICROS_PER_SECOND
    )
    return (
        lookup_join(assignments, requests, ["request_id"], "answer")
        .filter(is_eligible)
        .unionByName(requests, allowMissingColumns=True)
        .groupBy(
            "request_id", "ts", F.when(F.col("ts").isNull(), F.col("answer.entry_id"))
        )
        .agg(F.min("answer").alias("answer"))
        .select("request_id", "ts", "answer")
    )
