"""Test bookings and lookups against a running dispatcher."""

import json

from curbline.cli import main
from curbline.dispatch.live import LiveView, MapDispatcher
from curbline.operators import nearest
from curbline.plans import dispatch, feeds, sql
from curbline.sources.store import PartLog
from curbline.sources.tables import SCHEMAS
from curbline.sources.topics import RIDER_TOPIC, FolderTopics
from curbline.streaming.dispatch import start_map_dispatch
from curbline.streaming.ingest import quarantine_table
from tests import brute_force
from tests.comparing import assert_same_rows, to_dicts
from tests.samples import (
    as_messages,
    make_map_call,
    write_input_tables,
    make_ping,
    request,
    table,
)
from tests.test_dispatch import query_with_round_ids, publish
from tests.test_growth import COLLINEAR_PINGS, record_calls, override_limits


def load_valid_calls(kind, data_dir):
    calls = query_with_round_ids(
        f"FROM {sql.CALLS} WHERE kind = '{kind}' AND {sql.is_valid_point()}", data_dir
    )
    return [{**row, "cust_id": (row["cust_id"] or "").strip()} for row in calls]


def reference_rounds(data_dir, bookings):
    """Return the expected matches, each rider's last cab per round and the pool after each round."""
    messages = query_with_round_ids(feeds.PROJECT_REQUESTS_SQL, data_dir)
    requests = [{**row, "request_id": (row["request_id"], False)} for row in messages]
    requests += [{**row, "request_id": (row["call_id"], True)} for row in bookings]
    cust_ids = {row["request_id"]: row["cust_id"] for row in requests}
    matches, reservations, pools = {}, {}, {}
    pings = query_with_round_ids(feeds.PROJECT_PINGS_SQL, data_dir)
    for round_id, round_matches, pool in brute_force.rounds([], pings, requests):
        matches |= {key: hit["cab_id"] for key, hit in round_matches.items()}
        reservations |= {
            (round_id, cust_ids[key]): hit["cab_id"]
            for key, hit in round_matches.items()
        }
        pools[round_id] = pool
    return matches, reservations, pools


def test_booking_job_matches_brute_force(spark, odd_data):
    bookings = load_valid_calls("book", odd_data)
    for row in bookings:
        if not row["cust_id"] or "," in row["cust_id"]:
            row["cust_id"] = "web-guest"
    matches, reservations, _ = reference_rounds(odd_data, bookings)
    expected = [
        (
            row["call_id"],
            *key,
            matches.get((row["call_id"], True)),
            reservations.get(key),
        )
        for row in bookings
        for key in [(row["round_id"], row["cust_id"])]
    ]
    assert_same_rows(dispatch.live_booking_stream(spark, odd_data), expected)


def test_lookup_job_matches_brute_force(spark, odd_data):
    (_, reservations, pools), expected = reference_rounds(odd_data, []), []
    for row in load_valid_calls("nearby", odd_data):
        pool = pools.get(
            max(
                (round_id for round_id in pools if round_id < row["round_id"]),
                default=None,
            ),
            [],
        )
        ping_ids = ",".join(
            str(hit["ping_id"]) for hit in brute_force.nearest(row, pool, 10)
        )
        cab_id = reservations.get((row["round_id"] - 1, row["cust_id"]))
        expected.append((row["call_id"], row["round_id"], ping_ids, cab_id))
    assert_same_rows(dispatch.live_lookup_stream(spark, odd_data), expected)


def test_live_view_tracks_dispatcher_across_restart(spark, tmp_path, capsys):
    state_dir = f"{tmp_path}/state"
    topics = FolderTopics(spark, f"{tmp_path}/topics")
    call_log = PartLog(spark, f"{tmp_path}/calls", SCHEMAS["map_calls"])
    view = LiveView(spark, state_dir)

    def start_dispatch(batch_id, pings, requests, calls):
        call_log.append(batch_id, table(spark, calls, call_log.schema))
        streams = publish(topics, spark, batch_id, pings, requests)
        return start_map_dispatch(*streams, call_log.stream(), state_dir)

    def get_nearby_cab_ids():
        return [
            row.cab_id
            for row in view.nearest_cabs(40.72, -73.99).orderBy("rank").collect()
        ]

    assert get_nearby_cab_ids() == [] and view.reservation("ann").isEmpty()
    # The first booking ties with a rider message on timestamp and ID, so it is matched second.
    pings = [
        make_ping(1, "A", 1),
        make_ping(2, "B", 2),
        make_ping(3, "C", 3),
        make_ping(4, "D", 0, seconds=2),
    ]
    calls = [
        make_map_call(1, "book", " ann"),
        make_map_call(2, "book", "bob", north=99_000),
    ]
    calls += [
        make_map_call(3, "nearby", "ann", seconds=2),
        make_map_call(4, "book", None, seconds=3),
    ]
    start_dispatch(0, pings, [request(1, 0), request(2, 0, seconds=2)], calls).drain()
    assert (
        get_nearby_cab_ids() == ["C"] and view.reservation("ann").first().cab_id == "B"
    )

    confirmations = start_dispatch(
        1, [], [], [calls[-1], make_map_call(5, "book", "cy", seconds=3)]
    ).finish()
    assert get_nearby_cab_ids() == [] and view.reservation("ann").isEmpty()
    assert_same_rows(
        confirmations.select("call_id", "cab_id", "confirmation"),
        [
            (1, "B", '{"success":"ok","cust":"ann","cab":"B"}'),
            (4, "C", '{"success":"ok","cust":"web-guest","cab":"C"}'),
            (5, None, None),
        ],
    )
    [response] = to_dicts(MapDispatcher(spark, state_dir).answers())
    assert [hit["cab_id"] for hit in json.loads(response["response_json"])] == ["C"]
    assert response["reserved_cab_id"] == "B"
    published = FolderTopics(spark, f"{state_dir}/topics").read()
    assert_same_rows(
        published.selectExpr("message_id", "topic", "size(split(payload, ','))"),
        [(call_id, RIDER_TOPIC, 20) for call_id in (1, 4, 5)],
    )
    quarantined = quarantine_table(spark, state_dir).read().select("role", "message_id")
    assert_same_rows(quarantined, [("book", 2)])
    main(["lookup", "--state", state_dir, "--rider", "web-guest"])
    assert "|C " in capsys.readouterr().out


def test_lookup_prunes_unused_columns_before_search(spark, tmp_path, monkeypatch):
    search_calls = record_calls(monkeypatch, nearest, "TileSearch")
    calls = [make_map_call(1, "nearby", "ann", seconds=2)]
    data_dir = write_input_tables(
        tmp_path, cab_messages=as_messages(COLLINEAR_PINGS), map_calls=calls
    )
    with override_limits(spark, tile_rows=150):
        responses = dispatch.live_lookup_stream(spark, data_dir)
    assert_same_rows(
        responses.select("call_id", "ping_ids"), [(1, "0,1,2,3,4,5,6,7,8,9")]
    )
    [(probes, positions, *_)] = search_calls
    assert not {"round_id", "cust_id", "ts"} & {*probes.columns, *positions.columns}
