"""Streaming jobs that monitor service load per round."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbline.dispatch import records
from curbline.functions.clock import ROUND_SECONDS
from curbline.functions.geo import map_cell
from curbline.sources.store import KeyedTable
from curbline.sources.wire import CAB, RIDER
from curbline.streaming.jobs import Job, start_foreach_batch, deduplicate_stream


def start_round_load(
    pings: DataFrame,
    requests: DataFrame,
    folder: str,
    round_seconds: int = ROUND_SECONDS,
    lateness: str | None = None,
) -> Job:
    """Compute per-round ping and request counts, and exact distinct counts of cabs and riders.

    Counts are stored per sender, which avoids skew on busy rounds and makes batches additive.
    """
    keys = ["round_id", "role", "sender_id"]
    sender_counts = KeyedTable(
        pings.sparkSession,
        f"{folder}/senders",
        "round_id long, role string, sender_id string, n long",
        lambda df: df.groupBy(*keys).agg(F.sum("n").alias("n")),
    )
    events = deduplicate_stream(
        records.as_events(pings, requests), ["role", "record_id"], lateness
    )
    increments = records.with_round_id(events, round_seconds).select(
        *keys, F.lit(1).alias("n")
    )

    def read_round_load() -> DataFrame:
        is_cab = F.col("role") == CAB
        is_rider = F.col("role") == RIDER
        has_sender_id = F.col("sender_id").isNotNull()
        round_start = F.timestamp_seconds(F.col("round_id") * round_seconds).alias(
            "round_start"
        )
        per_round = sender_counts.read().groupBy("round_id", round_start)
        return per_round.agg(
            F.sum(F.when(is_cab, F.col("n")).otherwise(0)).alias("n_pings"),
            F.sum(F.when(is_rider, F.col("n")).otherwise(0)).alias("n_requests"),
            F.count_if(is_cab & has_sender_id).alias("n_cabs"),
            F.count_if(is_rider & has_sender_id).alias("n_riders"),
        )

    return Job(
        start_foreach_batch(increments, folder, sender_counts.upsert), read_round_load
    )


def start_round_preview(
    pings: DataFrame,
    requests: DataFrame,
    folder: str,
    count: int = 10,
    round_seconds: int = ROUND_SECONDS,
) -> Job:
    """Keep the first ``count`` records per stream and round as a preview of the input."""
    # Duplicates share a dense rank, so deduplication can run after the limit.
    rank = F.dense_rank().over(
        Window.partitionBy("role", "round_id").orderBy("ts", "record_id")
    )

    def rank_and_limit(df: DataFrame) -> DataFrame:
        # Spark also applies the rank limit before the shuffle, so no task receives a whole round.
        return df.withColumn("rank", rank).filter(F.col("rank") <= count)

    preview = KeyedTable(
        pings.sparkSession,
        f"{folder}/firsts",
        records.EVENT_SCHEMA,
        lambda df: rank_and_limit(df).drop("rank").distinct(),
    )
    events = records.with_round_id(records.as_events(pings, requests), round_seconds)
    output_columns = [
        "role",
        "round_id",
        "rank",
        "record_id",
        "sender_id",
        "lat",
        "lon",
    ]
    query = start_foreach_batch(events, folder, preview.upsert)
    return Job(query, lambda: rank_and_limit(preview.read()).select(output_columns))


def start_sliding_demand(
    requests: DataFrame,
    folder: str,
    period_seconds: int = 10,
    round_seconds: int = ROUND_SECONDS,
    lateness: str | None = None,
) -> Job:
    """Count requests per map cell over a window that slides by one round."""
    keys = ["period_start", "cell_y", "cell_x"]
    # The stream emits monotonically increasing totals, so the maximum is the latest value.
    demand = KeyedTable(
        requests.sparkSession,
        f"{folder}/demand",
        "period_start timestamp, cell_y int, cell_x int, n_requests long",
        lambda df: df.groupBy(*keys).agg(F.max("n_requests").alias("n_requests")),
    )
    sliding_window = F.window(
        "ts", f"{period_seconds} seconds", f"{round_seconds} seconds"
    )
    totals = (
        deduplicate_stream(
            records.filter_valid_points(requests), ["request_id"], lateness
        )
        .groupBy(sliding_window, *map_cell())
        .agg(F.count("*").alias("n_requests"))
        .withColumn("period_start", F.col("window.start"))
    )
    return Job(
        start_foreach_batch(totals, folder, demand.upsert, "update"), demand.read
    )
