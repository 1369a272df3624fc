"""Continuous dispatch from the raw message streams.

All streams feed one query, so that they share round boundaries. Matching needs the pool of a whole
neighbourhood, which per-key streaming state cannot access, so each micro-batch is passed to the
:class:`~curbline.dispatch.dispatcher.Dispatcher`, which persists its state in tables.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from curbline.dispatch import records
from curbline.dispatch.booking import validate_calls
from curbline.dispatch.dispatcher import Dispatcher
from curbline.dispatch.inbox import Round
from curbline.dispatch.live import MapDispatcher
from curbline.dispatch.policy import DispatchPolicy
from curbline.dispatch.records import BOOKING, LOOKUP
from curbline.session import cached, materialize_with_aggregates, run_concurrently
from curbline.sources.wire import (
    CAB,
    RIDER,
    is_usable,
    validate_messages,
    union_with_roles,
)
from curbline.streaming.ingest import QUARANTINE_COLUMNS, quarantine_table
from curbline.streaming.jobs import Job, start_foreach_batch

# The roles used to track the event-time progress of each input stream.
TOPIC_STREAMS = ({CAB}, {RIDER})
MAP_STREAMS = (*TOPIC_STREAMS, {BOOKING, LOOKUP})


def start_dispatch(
    cab_messages: DataFrame,
    rider_messages: DataFrame,
    folder: str,
    policy: DispatchPolicy = DispatchPolicy(),
    patience_rounds: int | None = None,
) -> Job:
    """Dispatch in event-time rounds. The result is independent of micro-batch boundaries.

    Each stream must arrive in ``ts`` order. A round runs once both streams have advanced past it
    or, if ``patience_rounds`` is set, once either is more than that many rounds ahead; set it if a
    topic can go idle. Invalid messages, and any that arrive after their round has run, are
    quarantined. At the end of a bounded input, :meth:`Job.finish` runs the remaining open rounds.
    """
    dispatcher = Dispatcher(cab_messages.sparkSession, folder, policy)
    messages = validate_messages(union_with_roles(cab_messages, rider_messages))
    query = _start_event_time_dispatch(
        dispatcher, messages, TOPIC_STREAMS, patience_rounds
    )
    return Job(query, dispatcher.outcomes, dispatcher.run)


def start_map_dispatch(
    cab_messages: DataFrame,
    rider_messages: DataFrame,
    calls: DataFrame,
    folder: str,
    policy: DispatchPolicy = DispatchPolicy(),
    patience_rounds: int | None = None,
) -> Job:
    """Like :func:`start_dispatch`, with the booking map's ``calls`` as a third stream.

    Bookings join the rounds of the rider topic and lookups are served from the pool; see
    :class:`~curbline.dispatch.live.MapDispatcher`. Accepted bookings are also published in wire
    format to the topics in ``<folder>/topics``, which must not be the source of ``rider_messages``.
    """
    dispatcher = MapDispatcher(calls.sparkSession, folder, policy)
    messages = validate_messages(
        union_with_roles(cab_messages, rider_messages)
    ).unionByName(validate_calls(calls), allowMissingColumns=True)
    query = _start_event_time_dispatch(
        dispatcher, messages, MAP_STREAMS, patience_rounds
    )
    return Job(query, dispatcher.confirmations, dispatcher.run)


def start_live_dispatch(
    cab_messages: DataFrame,
    rider_messages: DataFrame,
    folder: str,
    policy: DispatchPolicy = DispatchPolicy(),
    redelivery_window: str = "10 minutes",
) -> Job:
    """Dispatch in processing-time rounds, one round per trigger.

    Messages are never late and an idle topic does not block dispatch. ``round_id`` is the
    micro-batch id. Messages redelivered within ``redelivery_window`` are deduplicated.
    """
    if policy.max_ping_age is not None:
        raise ValueError("pings can expire only in rounds of message time")
    dispatcher = Dispatcher(cab_messages.sparkSession, folder, policy)
    messages = validate_messages(
        union_with_roles(cab_messages, rider_messages)
        .withColumn("_read_at", F.current_timestamp())
        .withWatermark("_read_at", redelivery_window)
        .dropDuplicatesWithinWatermark(["role", "message_id"])
        .drop("_read_at")
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        messages_df, counts = materialize_with_aggregates(
            batch_df, messages=F.count("*")
        )
        if counts.messages:
            round_id = F.lit(batch_id).cast("long")
            _ingest_batch(
                dispatcher, messages_df.withColumn("round_id", round_id), batch_id
            )
        dispatcher.run(through=batch_id)

    query = start_foreach_batch(
        messages, folder, process_batch, every_seconds=policy.round_seconds
    )
    return Job(query, dispatcher.outcomes, dispatcher.run)


def last_closed_round(
    pending_rounds: list[Round],
    patience_rounds: int | None,
    streams: Sequence[set] = TOPIC_STREAMS,
) -> float:
    """Return the last round for which no more messages are expected."""
    latest_round_ids = [
        max((r.round_id for r in pending_rounds if r.roles & roles), default=-math.inf)
        for roles in streams
    ]
    if patience_rounds is None:
        return min(latest_round_ids) - 1
    return max(min(latest_round_ids), max(latest_round_ids) - patience_rounds) - 1


def _start_event_time_dispatch(
    dispatcher: Dispatcher,
    messages: DataFrame,
    streams: Sequence[set],
    patience_rounds: int | None,
) -> StreamingQuery:
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        _ingest_batch(
            dispatcher,
            records.with_round_id(batch_df, dispatcher.policy.round_seconds),
            batch_id,
        )
        dispatcher.run(
            last_closed_round(dispatcher.waiting_rounds(), patience_rounds, streams)
        )

    return start_foreach_batch(messages, dispatcher.folder, process_batch)


def _ingest_batch(dispatcher: Dispatcher, batch_df: DataFrame, batch_id: int) -> None:
    """Enqueue valid messages and quarantine invalid or late ones, parsing each only once."""
    quarantine = quarantine_table(dispatcher.spark, dispatcher.folder)
    with cached(batch_df) as cached_df:
        events = records.message_events(cached_df.filter(is_usable()))
        rejected_df = cached_df.filter(
            ~is_usable() | dispatcher.has_finished()
        ).withColumn("verdict", F.when(is_usable(), "late").otherwise(F.col("verdict")))
        run_concurrently(
            dispatcher.spark,
            lambda: quarantine.append(
                batch_id, rejected_df.select(*QUARANTINE_COLUMNS).distinct()
            ),
            lambda: dispatcher.receive(events, batch_id),
        )
