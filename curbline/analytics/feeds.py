"""Data quality metrics and record id generation for the incoming feeds."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbline.functions.clock import MICROS_PER_SECOND, floor_div, round_id
from curbline.operators.ordered import (
    max_before,
    with_row_number,
    with_running_aggregates,
)
from curbline.sources.trip_files import cycling_id
from curbline.sources.wire import RIDER, validate_messages


def feed_quality(messages: DataFrame) -> DataFrame:
    """Count deliveries and distinct messages per ``role``, round and validation verdict."""
    return (
        validate_messages(messages)
        .groupBy("role", round_id(), "verdict")
        .agg(
            F.count("*").alias("n_deliveries"),
            F.count_distinct("message_id").alias("n_messages"),
        )
    )


def ping_delays(pings: DataFrame, late_after_seconds: int = 2) -> DataFrame:
    """Count late, early (received before ``sent_at``) and out-of-order pings per round."""
    ping_times = pings.select("cab_id", "ts", "ping_id", "sent_at").dropna().distinct()
    delay_micros = F.unix_micros("ts") - F.unix_micros("sent_at")
    return (
        with_running_aggregates(
            ping_times,
            ["cab_id"],
            ["ts", "ping_id"],
            newest=max_before(F.col("sent_at")),
        )
        .groupBy(round_id())
        .agg(
            F.count("*").alias("n_pings"),
            F.count_if(delay_micros > late_after_seconds * MICROS_PER_SECOND).alias(
                "n_late"
            ),
            F.count_if(delay_micros < 0).alias("n_early"),
            F.count_if(F.col("sent_at") < F.col("newest")).alias("n_out_of_order"),
            floor_div(F.max(delay_micros), 1_000).alias("max_delay_ms"),
        )
    )


def heavy_hitter_senders(events: DataFrame, one_in: int = 1_000) -> DataFrame:
    """Return senders with at least ``1 / one_in`` of the rows for their ``role``.

    Counts are exact and include duplicates. Each task partially aggregates its rows before the
    shuffle, so heavier senders cost less per row.
    """
    senders = events.select("role", "sender_id").dropna()
    role_totals = senders.groupBy("role").agg(F.count("*").alias("n_total"))
    return (
        senders.groupBy("role", "sender_id")
        .agg(F.count("*").alias("n_rows"))
        .join(F.broadcast(role_totals), "role")
        .filter(F.col("n_rows") * one_in >= F.col("n_total"))
    )


def cyclic_sender_ids(messages: DataFrame) -> DataFrame:
    """Number each role's messages in arrival order and assign sender ids round-robin."""
    deduplicated = messages.select("role", "message_id", "ts").distinct()
    sender_id = cycling_id(F.col("seq_no"), F.col("role") == RIDER).alias("sender_id")
    numbered = with_row_number(deduplicated, ["role"], ["ts", "message_id"], "seq_no")
    return numbered.select("role", "message_id", "seq_no", sender_id)


def document_ids(pings: DataFrame) -> DataFrame:
    """Assign each round's pings sequential document ids such as ``840272400-000017``."""
    deduplicated = pings.select("ping_id", round_id(), "ts").distinct()
    doc_id = F.format_string("%d-%06d", "round_id", "number").alias("doc_id")
    numbered = with_row_number(deduplicated, ["round_id"], ["ts", "ping_id"], "number")
    return numbered.select("ping_id", "round_id", doc_id)
