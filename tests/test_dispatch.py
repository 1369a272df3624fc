"""Tests for dispatch against a brute-force reference, covering restarts, crashes and late data."""

import json
import math

import pytest

from curbline.dispatch.backfill import backfill
from curbline.dispatch.dispatcher import Dispatcher
from curbline.dispatch.inbox import Round
from curbline.dispatch.offers import Offers
from curbline.dispatch.policy import DispatchPolicy
from curbline.plans import bookings, dispatch, feeds, search, sql
from curbline.sources.store import PartLog
from curbline.sources.tables import POOL_SCHEMA
from curbline.sources.topics import CAB_TOPIC, RIDER_TOPIC, TOPIC_SCHEMA, FolderTopics
from curbline.streaming.dispatch import (
    last_closed_round,
    start_dispatch,
    start_live_dispatch,
)
from curbline.streaming.ingest import quarantine_table
from tests import brute_force, samples
from tests.comparing import assert_same_rows, to_dicts, sql_rows
from tests.samples import PING_SCHEMA, REQUEST_SCHEMA, make_ping, request, table

MATCH_COLUMNS = ("request_id", "ping_id", "cab_id", "dist_mm")


def run_backfill(spark, output_dir, pool, pings, requests, **policy_options):
    return backfill(
        table(spark, samples.as_pool_rows(pool), POOL_SCHEMA),
        table(spark, pings, PING_SCHEMA),
        table(spark, requests, REQUEST_SCHEMA),
        str(output_dir),
        DispatchPolicy(round_seconds=2, **policy_options),
    )


def assert_dispatched(dispatcher, pool, pings, requests):
    matches, remaining_pool = brute_force.dispatch(pool, pings, requests)
    expected_outcomes = brute_force.outcomes(requests, matches)
    assert_same_rows(dispatcher.outcomes().select(*MATCH_COLUMNS), expected_outcomes)
    assert_same_rows(
        dispatcher.pool().select("ping_id"),
        [(row["ping_id"],) for row in remaining_pool],
    )
    reservations = {
        (row["round_id"], row["cust_id"]): matches[row["request_id"]]["cab_id"]
        for row in sorted(requests, key=lambda row: (row["ts"], row["request_id"]))
        if row["request_id"] in matches
    }
    assert_same_rows(
        dispatcher.reservations().select("round_id", "cust_id", "cab_id"),
        [(*key, cab_id) for key, cab_id in reservations.items()],
    )


def query_with_round_ids(query, data_dir, round_seconds=2):
    rows = sql_rows(query, data_dir)
    return [
        {**row, "round_id": int(row["ts"].timestamp() // round_seconds)} for row in rows
    ]


def load_archives(data_dir):
    views = sql.POOL, sql.NEW_PINGS, sql.REQUESTS
    return [query_with_round_ids(f"FROM {view}", data_dir, 5) for view in views]


def assert_final_pool(spark, output_dir, expected_pool):
    pool_df = spark.read.parquet(f"{output_dir}/final_pool")
    assert_same_rows(
        pool_df.select("ping_id"), [(row["ping_id"],) for row in expected_pool]
    )


def trim_sender_ids(rows, sender_column):
    return [{**row, sender_column: row[sender_column].strip()} for row in rows]


def publish(topics, spark, load, pings, requests):
    rows = [
        {**message, "topic": topic}
        for topic, events in ((CAB_TOPIC, pings), (RIDER_TOPIC, requests))
        for message in samples.as_messages(events)
    ]
    topics.publish(table(spark, rows, f"{TOPIC_SCHEMA}, topic string"), load)
    return topics.subscribe(CAB_TOPIC), topics.subscribe(RIDER_TOPIC)


def test_claims_expire_pings_carry_over_and_requests_are_not_retried(spark, tmp_path):
    pings = [
        make_ping(1, "A", 1, seconds=2),
        make_ping(2, "A", 2, seconds=2),
        make_ping(3, "B", 3, seconds=3.9),
    ]
    requests = [request(i, 0, seconds) for i, seconds in enumerate([0, 2, 2, 2, 4])]
    dispatcher = run_backfill(spark, tmp_path, [], pings, requests)
    expected_ping_ids = [None, 1, 3, None, 2]
    assert_same_rows(
        dispatcher.outcomes().select("request_id", "ping_id"),
        list(enumerate(expected_ping_ids)),
    )
    assert_same_rows(
        dispatcher.reservations().select("request_id", "cab_id"), [(2, "B"), (4, "A")]
    )
    assignment = to_dicts(dispatcher.assignments().filter("request_id = 1"))[0]
    assert assignment["cust_pickup_location"] == {"lat": 40.72, "lon": -73.99}
    assert assignment["cab_location"] == {"lat": pings[0]["lat"], "lon": -73.99}


def test_rounds_too_large_for_one_task(spark, tmp_path, split_tasks):
    pings = samples.random_pings(240, 7, rounds=3)
    requests = samples.random_requests(110, 7, 3)
    pool = [make_ping(10_000 + i, f"parked {i}", i) for i in range(20)]
    assert_dispatched(
        run_backfill(spark, tmp_path, pool, pings, requests), pool, pings, requests
    )


def test_uniform_pool_is_searched_in_cached_partitions(spark, tmp_path, split_tasks):
    pool = [make_ping(i, f"cab {i % 70}", i) for i in range(90)]
    pings = [make_ping(100 + n, f"cab {n}", 7.31 * n, n / 2) for n in range(1, 12)]
    requests = [request(i, 22.4 * (i % 5), i / 10) for i in range(60)]
    assert_dispatched(
        run_backfill(spark, tmp_path, pool, pings, requests), pool, pings, requests
    )


def test_compaction_preserves_pool(spark, tmp_path):
    pings = samples.random_pings(200, 8, rounds=20)
    requests = samples.random_requests(16, 8, 20)
    assert_dispatched(
        run_backfill(spark, tmp_path, [], pings, requests), [], pings, requests
    )
    assert list((tmp_path / "pool" / "snapshots").glob("version=*"))


@pytest.mark.parametrize("broken", ["added", "assignments", "progress", "reservations"])
def test_rerun_recovers_partially_written_round(spark, tmp_path, monkeypatch, broken):
    pings = samples.random_pings(60, seed=9)
    requests = samples.random_requests(40, seed=9)
    last_round = max(row["round_id"] for row in requests)
    original_adopt = PartLog.adopt

    def failing_adopt(log, number, staged=None):
        if log.path.endswith(broken) and number == last_round:
            raise ConnectionError("the disk went away")
        original_adopt(log, number, staged)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(PartLog, "adopt", failing_adopt)
        run_backfill(spark, tmp_path, [], pings, requests)
    assert_dispatched(
        run_backfill(spark, tmp_path, [], pings, requests), [], pings, requests
    )


def test_rerun_is_idempotent_and_rejects_changed_inputs(spark, tmp_path):
    inputs = [make_ping(1, "A", 1)], [make_ping(2, "B", 2)], [request(1, 0)]
    run_backfill(spark, tmp_path, *inputs)
    paths_before = set(tmp_path.rglob("*"))
    assert_dispatched(run_backfill(spark, tmp_path, *inputs), *inputs)
    assert set(tmp_path.rglob("*")) == paths_before
    with pytest.raises(ValueError, match="other rows or settings"):
        run_backfill(spark, tmp_path, *inputs[:2], [request(2, 0)])
    with pytest.raises(ValueError, match="other rows or settings"):
        run_backfill(spark, tmp_path, *inputs, retries=1)


@pytest.mark.parametrize(("n_near", "n_offered"), [(30, 30), (12, 52)])
def test_distant_cabs_are_pruned_unless_nearby_cabs_may_run_out(
    spark, tmp_path, monkeypatch, n_near, n_offered
):
    cab_offsets = [*range(n_near), *range(10_000, 10_040), *range(30_000, 30_500)]
    pool = [make_ping(i, f"cab {i}", north) for i, north in enumerate(cab_offsets)]
    requests = [request(i, 0, seconds=i // 5) for i in range(20)]
    offer_counts, original_during = [], Offers.during

    def spy_during(offers, round_id):
        offer_counts.append(original_during(offers, round_id).count())
        return original_during(offers, round_id)

    monkeypatch.setattr(Offers, "during", spy_during)
    assert_dispatched(
        run_backfill(spark, tmp_path, pool, [], requests), pool, [], requests
    )
    assert offer_counts == [n_offered, n_offered - 10]


def test_max_ping_age_is_inclusive(spark, tmp_path):
    pool = [
        make_ping(1, "A", 1, seconds=-1.001),
        make_ping(2, "B", 2, seconds=-1),
        make_ping(3, "C", 3),
    ]
    pings = [make_ping(4, "D", 4, seconds=6)]
    dispatcher = run_backfill(
        spark, tmp_path, pool, pings, [request(1, 0)], max_ping_age=3
    )
    assert_same_rows(
        dispatcher.outcomes().select("ping_id", "ping_ts"), [(2, samples.at(-1))]
    )
    assert_same_rows(Dispatcher(spark, str(tmp_path)).pool().select("ping_id"), [(4,)])


def test_retries_take_priority_and_continue_after_input_ends(spark, tmp_path):
    pings = [make_ping(1, "A", 1, seconds=4), make_ping(2, "A", 2, seconds=4)]
    requests = [
        request(1, 9),
        request(2, 9),
        request(3, 1, seconds=4),
        request(4, 1, seconds=5),
    ]
    outcomes_df = run_backfill(
        spark, tmp_path, [], pings, requests, retries=2
    ).outcomes()
    first_round = requests[0]["round_id"]
    assert_same_rows(
        outcomes_df.selectExpr(
            "request_id", f"round_id - {first_round}", "attempts", "ping_id"
        ),
        [(1, 2, 3, 2), (2, 2, 3, None), (3, 3, 2, 1), (4, 4, 3, None)],
    )


def test_streaming_handles_restarts_and_lagging_topics(spark, tmp_path):
    pings, requests = samples.random_pings(90, 10, rounds=4), samples.random_requests(
        60, 10, 4
    )
    pings, requests = (
        sorted(rows, key=lambda row: row["ts"]) for rows in (pings, requests)
    )
    topics = FolderTopics(spark, f"{tmp_path}/topics")
    output_dir = str(tmp_path)
    ping_batches = pings[:70], pings[69:75], pings[75:]
    request_batches = requests[:20], requests[20:50], requests[49:]
    for load, messages in enumerate(zip(ping_batches, request_batches)):
        start_dispatch(*publish(topics, spark, load, *messages), output_dir).drain()
    dispatcher = Dispatcher(spark, output_dir)
    assert len(dispatcher.waiting_rounds()) == 1
    dispatcher.run()
    assert_dispatched(
        dispatcher,
        [],
        trim_sender_ids(pings, "cab_id"),
        trim_sender_ids(requests, "cust_id"),
    )


def test_invalid_and_late_messages_are_quarantined(spark, tmp_path):
    topics = FolderTopics(spark, f"{tmp_path}/topics")
    output_dir = str(tmp_path)
    pings = [
        make_ping(1, "A", 1),
        make_ping(2, " ", 1),
        make_ping(3, "B", 99_000),
        make_ping(4, "C", 1, seconds=2),
    ]
    streams = publish(
        topics, spark, 0, pings, [request(1, 0), request(2, 0, seconds=2)]
    )
    with start_dispatch(*streams, output_dir) as job:
        job.query.processAllAvailable()
        publish(topics, spark, 1, [make_ping(5, "D", 0)], [])
        job.query.processAllAvailable()
    quarantined_df = (
        quarantine_table(spark, output_dir).read().select("message_id", "verdict")
    )
    assert_same_rows(quarantined_df, [(2, "no_id"), (3, "bad_point"), (5, "late")])
    assert_same_rows(job.read().select("request_id", "cab_id"), [(1, "A")])


def test_live_rounds_use_arrival_time_and_deduplicate_redeliveries(spark, tmp_path):
    topics = FolderTopics(spark, f"{tmp_path}/topics")
    output_dir = str(tmp_path)
    pings = [make_ping(1, "A", 1, seconds=500), make_ping(2, "A", 2)]
    first_request = request(1, 0, seconds=100)
    for load, requests in enumerate(
        [[first_request, request(2, 0, 200)], [first_request, request(3, 0)]]
    ):
        streams = publish(topics, spark, load, pings, requests)
        outcomes_df = start_live_dispatch(
            *streams, output_dir, DispatchPolicy(round_seconds=1)
        ).drain()
    assert_same_rows(
        outcomes_df.select("request_id", "ping_id"), [(1, 1), (2, None), (3, 2)]
    )


def test_idle_topic_blocks_rounds_only_until_timeout():
    both_topics = frozenset(["cab", "rider"])
    rider_only = frozenset(["rider"])
    pending_rounds = [
        Round(1, both_topics),
        Round(2, both_topics),
        Round(3, rider_only),
        Round(9, rider_only),
    ]
    assert last_closed_round(pending_rounds, patience_rounds=None) == 1
    assert last_closed_round(pending_rounds, patience_rounds=2) == 6
    assert last_closed_round([], patience_rounds=2) == -math.inf


def test_pending_events_are_stored_only_once(spark, tmp_path):
    topics = FolderTopics(spark, f"{tmp_path}/topics")
    for load in range(3):
        streams = publish(topics, spark, load, [], [request(load, 0, seconds=2 * load)])
        start_dispatch(*streams, str(tmp_path)).drain()
    assert spark.read.parquet(f"{tmp_path}/inbox").count() == 3


@pytest.mark.parametrize("job", [dispatch.dispatch_stream, dispatch.dispatch_restart])
def test_streaming_jobs_match_reference(spark, odd_data, tmp_path, job):
    job(spark, odd_data, str(tmp_path))
    pings = query_with_round_ids(feeds.PROJECT_PINGS_SQL, odd_data)
    requests = query_with_round_ids(feeds.PROJECT_REQUESTS_SQL, odd_data)
    assert_dispatched(Dispatcher(spark, str(tmp_path)), [], pings, requests)


def test_live_job_processes_each_request_once_without_double_booking(spark, odd_data):
    outcomes = to_dicts(dispatch.dispatch_live(spark, odd_data))
    request_ids = [
        row["request_id"] for row in sql_rows(feeds.PROJECT_REQUESTS_SQL, odd_data)
    ]
    assert sorted(row["request_id"] for row in outcomes) == sorted(request_ids)
    matched = [row for row in outcomes if row["ping_id"] is not None]
    assert len(brute_force.group_by(matched, "ping_id")) == len(matched) > 0
    assert len(brute_force.group_by(matched, "round_id", "cab_id")) == len(matched)


def test_replay_job_matches_reference(spark, odd_data, tmp_path):
    pool, pings, requests = load_archives(odd_data)
    matches, remaining_pool = brute_force.dispatch(pool, pings, requests)
    expected = [
        row for row in brute_force.outcomes(requests, matches) if row[0] in matches
    ]
    result_df = dispatch.dispatch_replay(spark, odd_data, str(tmp_path))
    assert_same_rows(result_df.select(*MATCH_COLUMNS), expected)
    assert_final_pool(spark, tmp_path, remaining_pool)


def test_expiry_job_matches_reference(spark, odd_data, tmp_path):
    def is_fresh(row, round_id):
        return row["ts"].timestamp() >= (round_id + 1) * 5 - 10

    pool, pings, requests = load_archives(odd_data)
    matches, remaining_pool = brute_force.dispatch(
        pool, pings, requests, is_fresh=is_fresh
    )
    result_df = dispatch.dispatch_with_expiry(spark, odd_data, str(tmp_path))
    assert_same_rows(
        result_df.select(*MATCH_COLUMNS), brute_force.outcomes(requests, matches)
    )
    assert_final_pool(spark, tmp_path, remaining_pool)


def test_retry_job_matches_reference(spark, odd_data, tmp_path):
    pool, pings, requests = load_archives(odd_data)
    matches, remaining_pool = brute_force.dispatch(pool, pings, requests, retries=3)
    expected = []
    for row in brute_force.deduplicate(requests, "request_id"):
        match = matches.get(row["request_id"], {"made_in": row["round_id"] + 3})
        attempts = match["made_in"] - row["round_id"] + 1
        expected.append(
            (row["request_id"], row["round_id"], attempts, match.get("ping_id"))
        )
    result_df = dispatch.dispatch_with_retry(spark, odd_data, str(tmp_path))
    assert_same_rows(
        result_df.select("request_id", "round_id", "attempts", "ping_id"), expected
    )
    assert_final_pool(spark, tmp_path, remaining_pool)


def test_booking_confirmations_use_latest_cab_per_rider_and_round(
    spark, odd_data, tmp_path
):
    bookings_sql = f"""
        SELECT call_id AS request_id, * FROM {sql.CALLS} WHERE kind = 'book' AND {sql.is_valid_point()}"""
    requests = sorted(
        query_with_round_ids(bookings_sql, odd_data),
        key=lambda row: (row["ts"], row["call_id"]),
    )
    matches, remaining_pool = brute_force.dispatch(
        sql_rows(f"FROM {sql.POOL}", odd_data), [], requests
    )
    reservations = {}
    for row in requests:
        rider_id = (row["cust_id"] or "").strip()
        row["rider"] = row["round_id"], (
            rider_id if rider_id and "," not in rider_id else "web-guest"
        )
        row["cab_id"] = matches.get(row["call_id"], {}).get("cab_id")
        reservations |= {} if row["cab_id"] is None else {row["rider"]: row["cab_id"]}

    result_df = bookings.booking_flow(spark, odd_data, str(tmp_path))
    assert_final_pool(spark, tmp_path, remaining_pool)
    expected_bookings = [
        (row["call_id"], *row["rider"], row["cab_id"], reservations.get(row["rider"]))
        for row in requests
    ]
    assert_same_rows(result_df.drop("confirmation"), expected_bookings)
    for row in to_dicts(result_df):
        expected = {
            "success": "ok",
            "cust": row["cust_id"],
            "cab": row["reserved_cab_id"],
        }
        confirmation = json.loads(row["confirmation"] or "null")
        assert confirmation == (None if expected["cab"] is None else expected)


def test_lookups_return_nearest_pool_rows(spark, odd_data):
    pool = sql_rows(f"FROM {sql.POOL}", odd_data)
    expected = {}
    lookups_sql = f"SELECT *, {sql.is_valid_point()} AS usable FROM {sql.CALLS} WHERE kind = 'nearby'"
    for call in sql_rows(lookups_sql, odd_data):
        hits = (
            samples.as_pool_rows(brute_force.nearest(call, pool, 10))
            if call["usable"]
            else []
        )
        payload = [
            {name: hit[name] for name in ("cab_id", "cab_location")} for hit in hits
        ]
        response = len(hits), ",".join(str(hit["ping_id"]) for hit in hits), payload
        expected[call["call_id"]] = response if call["usable"] else (None, None, None)
    assert expected == {
        row["call_id"]: (
            row["n_hits"],
            row["ping_ids"],
            json.loads(row["response_json"] or "null"),
        )
        for row in to_dicts(bookings.nearby_cabs_responses(spark, odd_data))
    }


def test_json_responses_include_nearby_cabs_and_confirmation(spark, odd_data):
    expected_sql = f"""
        SELECT request_id, list(struct_pack(p.cab_id, cab_location) ORDER BY rank), confirmation
        FROM ({search.KNN_JOIN_SQL}) JOIN cab_pool p USING (ping_id)
        JOIN ({bookings.CONFIRM_BOOKINGS_SQL}) USING (request_id) GROUP BY ALL"""
    responses = to_dicts(bookings.json_responses(spark, odd_data))
    assert_same_rows(
        [{**row, "nearby_json": json.loads(row["nearby_json"])} for row in responses],
        sql_rows(expected_sql, odd_data),
    )
