"""Check radius searches against a brute-force reference."""

from itertools import combinations

import pytest

from curbline.analytics.demand import shared_ride_pairs
from curbline.operators.radius import radius_join, within_radius
from tests import brute_force, samples
from tests.comparing import assert_same_rows
from tests.samples import table

REQUESTS = brute_force.deduplicate(samples.random_requests(120, seed=4), "request_id")
PINGS = brute_force.deduplicate(samples.random_pings(200, seed=4), "ping_id")


@pytest.fixture
def requests(spark):
    return table(
        spark, REQUESTS, "request_id long, round_id long, lat double, lon double"
    )


@pytest.fixture
def pings(spark):
    return table(spark, PINGS, "ping_id long, round_id long, lat double, lon double")


def pairs_within(radius_mm):
    return [
        (request["request_id"], ping["ping_id"], ping["dist_mm"])
        for request in REQUESTS
        for ping in brute_force.nearest(request, PINGS)
        if ping["dist_mm"] <= radius_mm and ping["round_id"] == request["round_id"]
    ]


@pytest.mark.parametrize("radius_mm", [0, 400_000, 3_000_000_000, 30_000_000_000])
def test_join_finds_every_pair_once(requests, pings, radius_mm):
    pairs = radius_join(requests, pings, radius_mm, scope=["round_id"])
    assert_same_rows(
        pairs.select("request_id", "ping_id", "dist_mm"), pairs_within(radius_mm)
    )


def test_splitting_skewed_cells_preserves_all_pairs(requests, pings, split_tasks):
    pairs = radius_join(requests, pings, 400_000, scope=["round_id"])
    assert_same_rows(
        pairs.select("request_id", "ping_id", "dist_mm"), pairs_within(400_000)
    )


@pytest.mark.parametrize(
    "centre", [(40.72, -73.99), (-21.3, -180), (-21.3, 179.999), (90, 0)]
)
def test_within_radius_matches_brute_force(pings, centre):
    hits = brute_force.nearest(dict(zip(("lat", "lon"), centre)), PINGS)
    expected = [
        (hit["ping_id"], hit["dist_mm"]) for hit in hits if hit["dist_mm"] <= 400_000
    ]
    assert expected
    assert_same_rows(
        within_radius(pings, *centre).select("ping_id", "dist_mm"), expected
    )


def test_radius_is_inclusive_and_invalid_points_are_excluded(spark):
    rows = [
        (1, 40.721, -73.99),
        (2, 40.7210001, -73.99),
        (3, None, -73.99),
        (4, float("nan"), 0.0),
    ]
    points = table(spark, rows, "id long, lat double, lon double")
    assert_same_rows(within_radius(points, 40.72, -73.99, 111_195).select("id"), [(1,)])


def test_shared_rides_pair_different_riders_only(spark, any_task_size):
    cust_ids = ["guest", "guest", "hotel", "hotel", "airline", None, "someone"]
    rides = [
        {
            **row,
            "cust_id": cust_ids[n % 7] if n < 100 else str(n % 9),
            "dropoff_lon": 180.0,
        }
        | {"dropoff_lat": n % 3 * 0.003}
        for n, row in enumerate(sorted(REQUESTS, key=lambda row: row["request_id"]))
    ]
    expected = [
        (left["request_id"], right["request_id"])
        for left, right in combinations([ride for ride in rides if ride["cust_id"]], 2)
        if left["round_id"] == right["round_id"] and left["cust_id"] != right["cust_id"]
        if brute_force.distance_mm(left, right) <= 400_000
        if abs(left["dropoff_lat"] - right["dropoff_lat"]) < 0.0035
    ]
    pairs = shared_ride_pairs(table(spark, rides, samples.REQUEST_SCHEMA))
    assert_same_rows(pairs.select("request_id", "other_request_id"), expected)
