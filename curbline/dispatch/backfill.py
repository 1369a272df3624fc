"""Backfill dispatch results from archived pings and requests."""

from pyspark.sql import DataFrame

from curbline.dispatch import records
from curbline.dispatch.dispatcher import Dispatcher
from curbline.dispatch.policy import DispatchPolicy
from curbline.session import run_concurrently
from curbline.sources.loads import LoadLedger, compute_fingerprint

BACKFILL_ROUND_SECONDS = 5


def backfill(
    pool: DataFrame,
    pings: DataFrame,
    requests: DataFrame,
    folder: str,
    policy: DispatchPolicy = DispatchPolicy(BACKFILL_ROUND_SECONDS),
) -> Dispatcher:
    """Replay every archived round from an initial pool and write the results to ``folder``.

    Rows with invalid coordinates are dropped, as are pings without a cab or already in the pool.
    The backfill is idempotent: a rerun on the same folder resumes an interrupted run and is
    otherwise a no-op. A rerun with different inputs or a different policy is rejected.
    """
    dispatcher = Dispatcher(pool.sparkSession, folder, policy)
    LoadLedger(dispatcher.spark, folder).admit(
        0, compute_fingerprint(pool, pings, requests, policy=policy)
    )
    # The dispatcher deduplicates events, so avoid an extra shuffle here.
    new_pings = records.filter_bookable_pings(pings).join(pool, "ping_id", "left_anti")
    events = records.as_events(new_pings, records.filter_valid_points(requests))
    run_concurrently(
        dispatcher.spark,
        lambda: dispatcher.start_from(records.filter_valid_pool(pool)),
        lambda: dispatcher.receive(
            records.with_round_id(events, policy.round_seconds), load=0
        ),
    )
    dispatcher.finish()
    return dispatcher
