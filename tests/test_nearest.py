"""Check nearest-neighbour joins against a brute-force reference."""

import pytest
from pyspark.sql import functions as F

from curbline.operators.curve_search import TILE_ROWS, approx_nearest_lists
from curbline.operators.nearest import (
    Search,
    TickWindow,
    nearest_lists,
    nearest_to_point,
    ranked_hits,
)
from curbline.session import LIMIT_PREFIX
from tests import brute_force, samples
from tests.comparing import assert_same_rows, to_dicts
from tests.conftest import TINY_LIMITS, session_settings
from tests.samples import PING_SCHEMA, REQUEST_SCHEMA, table

REQUESTS = samples.random_requests(150)
PINGS = samples.random_pings(400)


@pytest.fixture
def requests(spark):
    return table(spark, REQUESTS, REQUEST_SCHEMA)


@pytest.fixture
def pings(spark):
    return table(spark, PINGS, PING_SCHEMA)


def assert_hit_lists(hit_lists, get_expected_hits):
    expected = [
        (
            row["request_id"],
            [hit["ping_id"] for hit in hits],
            [hit["dist_mm"] for hit in hits],
        )
        for row in brute_force.deduplicate(REQUESTS, "request_id")
        for hits in [get_expected_hits(row)]
    ]
    assert_same_rows(
        hit_lists.select("request_id", "hits.ping_id", "hits.dist_mm"), expected
    )


@pytest.mark.parametrize("k", [1, 10, 500])
def test_finds_k_nearest_at_any_distance(requests, pings, k, any_task_size):
    hit_lists = nearest_lists(requests, pings, Search(k))
    assert_hit_lists(hit_lists, lambda request: brute_force.nearest(request, PINGS, k))


def test_search_returns_only_targets_in_same_scope(requests, pings, any_task_size):
    pings_by_round = brute_force.group_by(PINGS, "round_id")
    hit_lists = nearest_lists(requests, pings, Search(scope=["round_id"]))
    assert_hit_lists(
        hit_lists,
        lambda row: brute_force.nearest(row, pings_by_round[row["round_id"]], 10),
    )


def test_handles_skewed_scopes(spark, requests, split_tasks):
    first, second = sorted({row["round_id"] for row in REQUESTS})
    skewed_pings = [
        {**row, "round_id": first if row["ping_id"] % 50 else second} for row in PINGS
    ]
    pings_by_round = brute_force.group_by(skewed_pings, "round_id")
    hit_lists = nearest_lists(
        requests, table(spark, skewed_pings, PING_SCHEMA), Search(scope=["round_id"])
    )
    assert_hit_lists(
        hit_lists,
        lambda row: brute_force.nearest(row, pings_by_round[row["round_id"]], 10),
    )


def test_distinct_keeps_nearest_row_per_cab(requests, pings, any_task_size):
    def get_nearest_cabs(request):
        hits_by_cab = brute_force.group_by(
            brute_force.nearest(request, PINGS), "cab_id"
        )
        return [hits[0] for hits in hits_by_cab.values()][:10]

    assert_hit_lists(
        nearest_lists(requests, pings, Search(distinct="cab_id")), get_nearest_cabs
    )


def test_window_bounds_are_inclusive(requests, pings, any_task_size):
    def get_hits_in_window(request):
        recent = [
            row
            for row in PINGS
            if 0 <= (request["ts"] - row["ts"]).total_seconds() <= 0.5
        ]
        return brute_force.nearest(request, recent, 10)

    event_time_ms = F.unix_millis("ts")
    hit_lists = nearest_lists(
        requests.withColumns({"oldest": event_time_ms - 500, "newest": event_time_ms}),
        pings.withColumn("arrived", event_time_ms),
        Search(window=TickWindow("arrived", "oldest", "newest")),
    )
    assert_hit_lists(hit_lists, get_hits_in_window)


def test_max_distance_and_depth_truncate_hit_lists(requests, pings, any_task_size):
    def get_truncated_hits(request):
        hits = brute_force.nearest(request, PINGS, request["request_id"] % 7 + 1)
        return [hit for hit in hits if hit["dist_mm"] <= 90_000]

    probes = requests.withColumn("wanted", F.expr("int(pmod(request_id, 7) + 1)"))
    assert_hit_lists(
        nearest_lists(probes, pings, Search(depth="wanted", max_mm=90_000)),
        get_truncated_hits,
    )


def test_handles_colocated_targets(spark, requests, split_tasks):
    colocated_pings = [
        row for row in PINGS if (row["lat"], row["lon"]) == samples.STATION
    ]
    hit_lists = nearest_lists(requests, table(spark, colocated_pings, PING_SCHEMA))
    assert_hit_lists(
        hit_lists, lambda request: brute_force.nearest(request, colocated_pings, 10)
    )


def test_handles_empty_inputs(requests, pings, any_task_size):
    assert_hit_lists(nearest_lists(requests, pings.limit(0)), lambda request: [])
    assert nearest_lists(requests.limit(0), pings).count() == 0


@pytest.mark.parametrize("tile_rows", [TILE_ROWS, 300])
def test_approximate_search_returns_same_k_hits_at_any_task_size(
    spark, requests, pings, tile_rows
):
    def search(targets):
        return to_dicts(
            ranked_hits(approx_nearest_lists(requests, targets, tile_rows=tile_rows))
        )

    results = search(pings)
    assert {
        len(hits) for hits in brute_force.group_by(results, "request_id").values()
    } == {10}
    with session_settings(
        spark, {LIMIT_PREFIX + name: n for name, n in TINY_LIMITS.items()}
    ):
        assert_same_rows(search(pings.repartition(5)), results)


def test_approximate_search_meets_recall_threshold(requests, pings, any_task_size):
    results = to_dicts(ranked_hits(approx_nearest_lists(requests, pings)))
    hits_by_request = brute_force.group_by(
        sorted(results, key=lambda hit: hit["rank"]), "request_id"
    )
    true_positives = 0
    for request in brute_force.deduplicate(REQUESTS, "request_id"):
        hits = hits_by_request[request["request_id"]]
        assert hits == brute_force.nearest(request, hits) and len(hits) == 10
        kth_dist_mm = brute_force.nearest(request, PINGS, 10)[-1]["dist_mm"]
        true_positives += sum(hit["dist_mm"] <= kth_dist_mm for hit in hits)
    assert true_positives >= 0.9 * len(results)


def test_approximate_search_finds_colocated_pings_across_tile_boundary(spark):
    lons = [10.0] * 60 + [
        10 + side * (0.1 + i / 1_000) for side in (-1, 1) for i in range(100)
    ]
    pings = [{"ping_id": i, "lat": 0.0, "lon": lon} for i, lon in enumerate(lons)]
    probes = [
        {"request_id": side, "lat": 0.0, "lon": 10 + side * 0.049} for side in (-1, 1)
    ]
    # Add a ping at each request so that the colocated pings are not in its nearest tile.
    pings += [{**row, "ping_id": 1_000 + row["request_id"]} for row in probes]
    input_dfs = table(spark, probes, REQUEST_SCHEMA), table(spark, pings, PING_SCHEMA)
    assert_same_rows(
        approx_nearest_lists(*input_dfs, tile_rows=100).select(
            "request_id", "hits.dist_mm"
        ),
        [
            (
                row["request_id"],
                [hit["dist_mm"] for hit in brute_force.nearest(row, pings, 10)],
            )
            for row in probes
        ],
    )


def test_nearest_to_point_crosses_antimeridian(pings):
    hits = brute_force.nearest({"lat": -21.3, "lon": -180.0}, PINGS, 10)
    assert {hit["lon"] > 0 for hit in hits} == {True, False}
    assert_same_rows(
        nearest_to_point(pings.distinct(), -21.3, -180.0).select(
            "rank", "ping_id", "dist_mm"
        ),
        [(rank, hit["ping_id"], hit["dist_mm"]) for rank, hit in enumerate(hits, 1)],
    )


def test_search_rejects_zero_k():
    with pytest.raises(ValueError):
        Search(k=0)
