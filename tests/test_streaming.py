"""Test that streaming jobs match their batch results when restarted after each input batch."""

import random
from functools import partial

import pyarrow.parquet as pq
import pytest

from curbline.dispatch import records
from curbline.plans import inputs, streams
from curbline.sources.pool import flatten_location
from curbline.sources.store import PartLog
from curbline.sources.tables import SCHEMAS, read_table, stream_table
from curbline.streaming import fleet, ingest, load, riders
from tests import samples
from tests.comparing import assert_same_rows, run_sql
from tests.samples import at, make_ping


def feed_batches(spark, base_dir, start, batches_by_table):
    """Feed each table's batches in order, restarting the job for each; return the final result."""
    batches = list(zip(*batches_by_table.values()))
    for batch_index, batch in enumerate(batches):
        for name, arrow_table in zip(batches_by_table, batch):
            (base_dir / f"{name}.parquet").mkdir(exist_ok=True)
            pq.write_table(
                arrow_table, base_dir / f"{name}.parquet" / f"{batch_index}.parquet"
            )
        sources = [
            stream_table(spark, str(base_dir), name) for name in batches_by_table
        ]
        job = start(*sources, folder=str(base_dir / "job"))
        result_df = job.finish() if batch_index == len(batches) - 1 else job.drain()
        remove_last_commit(base_dir / "job")
    return result_df


def remove_last_commit(job_dir):
    """Simulate a crash between a batch's output and its checkpoint commit, forcing a replay."""
    commits_dir = job_dir / "checkpoint" / "commits"
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def shuffled_halves(data_dir, table_name):
    rows = pq.read_table(f"{data_dir}/{table_name}.parquet")
    indices = random.Random(table_name).sample(range(len(rows)), len(rows))
    return [rows.take(indices[::2]), rows.take(indices[1::2])]


def make_ping_batches(*batches):
    return {
        "cab_pings": [
            samples.arrow_table(rows, SCHEMAS["cab_pings"]) for rows in batches
        ]
    }


def assert_matches_query(actual_df, statement, data_dir):
    expected = run_sql(statement, data_dir)
    assert_same_rows(actual_df.select(*expected.column_names), expected)


@pytest.mark.parametrize(
    ("start", "tables", "statement"),
    [
        (ingest.start_archive, ["cab_messages"], "PING_STREAM_SQL"),
        (ingest.start_request_ingest, ["rider_messages"], "REQUEST_INGEST_STREAM_SQL"),
        (fleet.start_cab_positions, ["cab_pings"], "CAB_POSITION_STREAM_SQL"),
        (fleet.start_cab_sessions, ["cab_pings"], "CAB_SESSIONS_STREAM_SQL"),
        (load.start_round_load, ["cab_pings", "ride_requests"], "TUMBLING_ROUNDS_SQL"),
        (load.start_round_preview, ["cab_pings", "ride_requests"], "ROUND_PREVIEW_SQL"),
        (load.start_sliding_demand, ["ride_requests"], "DEMAND_SLIDING_STREAM_SQL"),
        (
            riders.start_booking_timeouts,
            ["ride_requests", "assignment_log"],
            "BOOKING_TIMEOUT_STREAM_SQL",
        ),
    ],
)
def test_result_is_independent_of_input_order_and_restarts(
    spark, odd_data, tmp_path, start, tables, statement
):
    batches = {name: shuffled_halves(odd_data, name) for name in tables}
    assert_matches_query(
        feed_batches(spark, tmp_path, start, batches),
        getattr(streams, statement),
        odd_data,
    )


def test_every_cab_message_is_ingested_or_quarantined(spark, odd_data, tmp_path):
    batches = {"cab_messages": shuffled_halves(odd_data, "cab_messages")}
    pool_df = feed_batches(spark, tmp_path, ingest.start_cab_ingest, batches)
    assert_matches_query(
        flatten_location(pool_df), streams.CAB_INGEST_STREAM_SQL, odd_data
    )
    rejected_sql = f"""
        SELECT DISTINCT message_id, payload FROM cab_messages
        ANTI JOIN ({streams.CAB_INGEST_STREAM_SQL}) ON ping_id = message_id"""
    assert_matches_query(
        ingest.quarantine_table(spark, f"{tmp_path}/job").read(), rejected_sql, odd_data
    )


def test_late_log_entries_are_written_to_their_round_partition(
    spark, odd_data, tmp_path
):
    batches = {"assignment_log": shuffled_halves(odd_data, "assignment_log")}
    log_df = feed_batches(spark, tmp_path, ingest.start_assignment_sink, batches)
    flattened_df = log_df.select("*", *records.flatten_points())
    assert_matches_query(flattened_df, streams.ASSIGNMENT_SINK_SQL, odd_data)
    assert len(list((tmp_path / "job" / "log").glob("round_id=*"))) > 1


def test_nearby_supply_deduplicates_redelivered_requests(spark, odd_data, tmp_path):
    start = partial(
        riders.start_nearby_supply, pool=read_table(spark, odd_data, "cab_pool")
    )
    batches = {"ride_requests": shuffled_halves(odd_data, "ride_requests")}
    supply_df = feed_batches(spark, tmp_path, start, batches)
    assert_matches_query(supply_df, streams.NEARBY_SUPPLY_STREAM_SQL, odd_data)


def test_late_ping_merges_two_sessions(spark, tmp_path):
    initial_pings = [
        make_ping(1, "A", 0, 0),
        make_ping(2, "A", 0, 20),
        make_ping(3, "A", 0, 30.001),
    ]
    batches = make_ping_batches(initial_pings, [make_ping(4, "A", 0, 10)])
    assert_same_rows(
        feed_batches(spark, tmp_path, fleet.start_cab_sessions, batches),
        [("A", at(0), at(20), 3), ("A", at(30.001), at(30.001), 1)],
    )


def test_pings_beyond_allowed_lateness_are_dropped(spark, tmp_path):
    on_time = make_ping(1, "A", 0, 100)
    late = make_ping(2, "A", 0, 95)
    too_late = make_ping(3, "A", 0, 0)
    batches = make_ping_batches([on_time], [on_time], [late, too_late])
    sessions_df = feed_batches(
        spark, tmp_path, partial(fleet.start_cab_sessions, lateness="1 minute"), batches
    )
    assert_same_rows(sessions_df, [("A", at(95), at(100), 2)])


def test_booking_confirmation_deadline_is_inclusive(spark, tmp_path):
    requests = [samples.request(request_id, 0) for request_id in (1, 1, 2, 3)]
    log_entries = [
        {
            "entry_id": request_id,
            "request_id": request_id,
            "logged_at": at(seconds),
            "cab_id": "A",
        }
        for request_id, seconds in ((1, 10), (2, 10.001), (3, -0.001))
    ]
    tables = {"ride_requests": [requests, []], "assignment_log": [[], log_entries]}
    batches = {
        name: [samples.arrow_table(rows, SCHEMAS[name]) for rows in row_batches]
        for name, row_batches in tables.items()
    }
    outcomes_df = feed_batches(spark, tmp_path, riders.start_booking_timeouts, batches)
    assert_same_rows(
        outcomes_df.select("request_id", "status", "wait_ms"),
        [(1, "confirmed", 10_000), (2, "timed_out", None), (3, "timed_out", None)],
    )


def test_request_is_pending_until_log_time_passes_deadline(spark, tmp_path):
    request_log, assignment_log = (
        PartLog(spark, f"{tmp_path}/{name}", SCHEMAS[name])
        for name in ("ride_requests", "assignment_log")
    )
    requests = [
        samples.request(1, 0),
        samples.request(2, 0),
        samples.request(3, 0, seconds=5),
    ]
    request_log.append(0, samples.table(spark, requests, request_log.schema))
    steps = [
        (1, 10, ["confirmed", "pending", "pending"]),
        (9, 11, ["confirmed", "timed_out", "pending"]),
        (2, 3, ["confirmed", "confirmed", "pending"]),
    ]
    with riders.start_booking_timeouts(
        request_log.stream(), assignment_log.stream(), f"{tmp_path}/job"
    ) as job:
        for load_id, (request_id, seconds, statuses) in enumerate(steps):
            entry = {
                "entry_id": load_id,
                "request_id": request_id,
                "logged_at": at(seconds),
            }
            assignment_log.append(
                load_id, samples.table(spark, [entry], assignment_log.schema)
            )
            job.query.processAllAvailable()
            assert_same_rows(
                job.read().select("request_id", "status"), [*enumerate(statuses, 1)]
            )
        assert not job.query.lastProgress["stateOperators"]
        job.finish()
    stored_df = spark.read.parquet(f"{tmp_path}/job/outcomes").select(
        "request_id", "status"
    )
    assert_same_rows(stored_df, [(1, "confirmed"), (2, "confirmed"), (3, "timed_out")])


def test_geofence_handles_timestamp_ties_across_batches(spark, tmp_path):
    lat, lon = inputs.WATCHED_POINT
    batches = make_ping_batches(
        [make_ping(1, "A", 0, 0), make_ping(3, "A", 0, 1)], [make_ping(2, "A", 9, 1)]
    )
    crossings_df = feed_batches(
        spark, tmp_path, partial(fleet.start_geofence, lat=lat, lon=lon), batches
    )
    expected = [(1, "enter"), (2, "leave"), (3, "enter")]
    assert_same_rows(crossings_df.select("ping_id", "crossing"), expected)


def test_geofence_state_persists_across_restarts(spark, tmp_path):
    lat, lon = inputs.WATCHED_POINT
    batches = make_ping_batches(
        [
            make_ping(1, "A", 9, 0),
            make_ping(2, "A", 1, 1),
            make_ping(3, "B", 1, 1),
            make_ping(4, "C", 9, 1),
        ],
        [
            make_ping(2, "A", 1, 1),
            make_ping(5, "A", 2, 2),
            make_ping(6, "B", 9, 2),
            make_ping(7, "B", 0, 2),
        ],
        [make_ping(8, "A", 9, 3), make_ping(9, "C", 8, 3)],
    )
    crossings_df = feed_batches(
        spark, tmp_path, partial(fleet.start_geofence, lat=lat, lon=lon), batches
    )
    assert_same_rows(
        crossings_df.select("ping_id", "crossing"),
        [(2, "enter"), (3, "enter"), (6, "leave"), (7, "enter"), (8, "leave")],
    )
