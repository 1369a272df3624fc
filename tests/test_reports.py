"""Test report and audit boundary conditions against hand-calculated results."""

from datetime import datetime, timedelta

from curbline.plans import audits, bookings, reports
from tests.comparing import assert_same_rows
from tests.samples import (
    at,
    make_map_call,
    write_input_tables,
    as_pool_rows,
    make_ping,
    request,
)

STEP_MM = 111_195


def make_log_entry(
    entry_id, request_id, ping_id, cab_id="A", cust_id="rider", seconds=0
):
    ids = {"entry_id": entry_id, "request_id": request_id, "ping_id": ping_id}
    timestamps = dict.fromkeys(("ts", "logged_at"), at(seconds))
    return {**ids, "cab_id": cab_id, "cust_id": cust_id, **timestamps}


def test_shifts_split_on_gap_over_four_hours_after_latest_dropoff(spark, tmp_path):
    def at_hour(hours):
        return datetime(2023, 3, 6) + timedelta(hours=hours)

    def make_trip(trip_id, start, end):
        coords = {
            "pickup_lat": 40.72,
            "dropoff_lat": 40.721,
            "pickup_lon": 0.0,
            "dropoff_lon": 0.0,
        }
        timestamps = {"pickup_ts": at_hour(start), "dropoff_ts": at_hour(end)}
        return {"trip_id": trip_id, "cab_id": "A", **coords, **timestamps}

    # The first trip ends after the second, and the fourth has a negative duration.
    intervals = [(0, 6), (1, 2), (10, 11), (13, 12), (15.001, 15.001)]
    trips = [
        make_trip(trip_id, *interval) for trip_id, interval in enumerate(intervals)
    ]
    assert_same_rows(
        reports.cab_shifts(
            spark, write_input_tables(tmp_path, trips=[*trips, trips[0]])
        ),
        [
            ("A", at_hour(0), at_hour(11), 3, 2 * STEP_MM),
            ("A", at_hour(15.001), at_hour(15.001), 1, 0),
        ],
    )


def test_tracks_count_jumps_above_fifty_metres_per_second(spark, tmp_path):
    # Segments: exactly at the speed threshold, one microsecond faster, stationary,
    # and movement with zero elapsed time.
    track = [(0, 0), (1, 2.2239), (0, 4.447799), (0, 4.447799), (1, 4.447799)]
    pings = [
        {**make_ping(i, "A", north), "sent_at": at(sent_s)}
        for i, (north, sent_s) in enumerate(track)
    ]
    data_dir = write_input_tables(
        tmp_path, cab_pings=[*pings, pings[1], make_ping(9, "A", 5)]
    )
    assert_same_rows(reports.cab_tracks(spark, data_dir), [("A", 5, 2, STEP_MM)])


def test_round_summary_counts_assigned_ping_once_in_earliest_round(spark, tmp_path):
    data_dir = write_input_tables(
        tmp_path,
        cab_pool=as_pool_rows([make_ping(1, "A", 0), make_ping(2, "B", 0)]),
        cab_pings=[
            make_ping(2, "B", 0),
            make_ping(3, "C", 0, 1.999),
            make_ping(4, None, 0),
            make_ping(5, "D", 0, 2),
        ],
        ride_requests=[request(1, 0), request(1, 0), request(2, 99_000, seconds=2)],
        assignment_log=[
            make_log_entry(1, 1, 1, seconds=6),
            make_log_entry(2, 7, 1, seconds=2),
            make_log_entry(3, 8, 4),
        ],
    )
    first_round = request(1, 0)["round_id"]
    assert_same_rows(
        audits.round_ledger(spark, data_dir),
        [
            (first_round, 1, 1, 1, 0, 3),
            (first_round + 1, 1, 1, 0, 1, 3),
            (first_round + 3, 0, 0, 0, 0, 3),
        ],
    )


def test_integrity_audit_reports_all_violations_per_log_entry(spark, tmp_path):
    log_entries = [
        make_log_entry(1, 1, 1, seconds=1),
        make_log_entry(2, 1, 1),
        make_log_entry(3, 2, 1, "B", seconds=2),
        make_log_entry(4, 3, 2, "a"),
        make_log_entry(5, 9, 9),
    ]
    data_dir = write_input_tables(
        tmp_path,
        cab_pool=as_pool_rows([make_ping(1, "B", 0)]),
        cab_pings=[make_ping(1, "A", 0), make_ping(2, "A", 0)],
        ride_requests=[request(1, 0), request(2, 0), request(3, 0, cust_id=None)],
        assignment_log=log_entries,
    )
    assert_same_rows(
        audits.assignment_integrity_audit(spark, data_dir).select(
            "entry_id", "problem"
        ),
        [
            (1, "repeated_request"),
            (3, "reused_ping"),
            (4, "wrong_rider"),
            (4, "wrong_cab"),
        ]
        + [(5, "unknown_request"), (5, "unknown_ping")],
    )


def test_conversion_window_is_zero_to_ten_seconds_after_lookup_inclusive(
    spark, tmp_path
):
    cases = {
        "now": (0, 0),
        "in time": (1, 10),
        "late": (2, 10.001),
        "early": (50, -0.001),
    }
    calls = [make_map_call(99, "nearby", None)]
    for i, (rider, (north, delay_s)) in enumerate(cases.items()):
        calls += [
            make_map_call(i, "nearby", rider, north),
            make_map_call(-1 - i, "book", rider, 1e5, delay_s),
        ]
    data_dir = write_input_tables(
        tmp_path, cab_pool=as_pool_rows([make_ping(1, "A", 0)]), map_calls=calls
    )
    expected = [(0, 1, 1), (1, 1, 1), (2, 1, 0), (4, 1, 0)]
    assert_same_rows(bookings.booking_conversion(spark, data_dir), expected)
