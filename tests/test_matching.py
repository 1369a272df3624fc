"""Check matching operators against a sequential reference at different task sizes."""

import pytest
from pyspark.sql import functions as F

from curbline.operators.matching import (
    CLOSEST_FIRST,
    FIRST_COME,
    assign_nearest,
    match_lists,
)
from curbline.operators.nearest_free import assign_nearest_free
from curbline.plans import matching, sql
from tests import brute_force, samples
from tests.comparing import assert_same_rows
from tests.samples import PING_SCHEMA, REQUEST_SCHEMA, table

MATCH_COLUMNS = ("request_id", "hit.ping_id", "hit.cab_id", "hit.dist_mm")
ROUND_KEYS = ["round_id"]


def tables(spark, requests, pings):
    return table(spark, requests, REQUEST_SCHEMA), table(spark, pings, PING_SCHEMA)


@pytest.mark.parametrize(
    ("cabs", "riders", "k", "expected"),
    [
        pytest.param([("A", 3), ("B", 1), ("C", 2)], [0], 10, ["B"], id="nearest wins"),
        pytest.param(
            [("A", 1), ("B", 3)], [0, 1], 10, ["A", "B"], id="earlier beats closer"
        ),
        pytest.param(
            [("A", 0), ("B", 2), ("C", 6)], [0, 0, 2], 10, [*"ABC"], id="displacement"
        ),
        pytest.param(
            [("A", 1), ("B", 2), ("C", 3)], [0] * 3, 2, [*"AB", None], id="no refill"
        ),
        pytest.param(
            [("A", 1), ("A", 2), ("B", 3)], [0, 0], 10, [*"AB"], id="claims are per cab"
        ),
        pytest.param(
            [("B", 1), ("A", 1)], [0], 10, ["B"], id="ties go to the lower ping"
        ),
        pytest.param([], [0], 10, [None], id="empty pool"),
        pytest.param([("A", 9000)], [0], 10, ["A"], id="no limit on distance"),
    ],
)
def test_first_come_first_served_examples(spark, cabs, riders, k, expected):
    pings = [samples.make_ping(ping_id, *cab) for ping_id, cab in enumerate(cabs)]
    requests = [
        samples.request(request_id, north) for request_id, north in enumerate(riders)
    ]
    assignments = assign_nearest(*tables(spark, requests, pings), k)
    assert_same_rows(
        assignments.select("request_id", "hit.cab_id"), list(enumerate(expected))
    )


@pytest.mark.parametrize(
    ("rule", "walk"),
    [(FIRST_COME, brute_force.first_come), (CLOSEST_FIRST, brute_force.closest_first)],
)
def test_per_round_matching_equals_sequential_reference(
    spark, rule, walk, any_task_size
):
    requests = samples.random_requests(200, seed=1)
    pings = samples.random_pings(300, seed=1)
    assignments = assign_nearest(
        *tables(spark, requests, pings), scope=ROUND_KEYS, rule=rule
    )
    matches = brute_force.match_per_round(walk, requests, pings)
    assert_same_rows(
        assignments.select(*MATCH_COLUMNS), brute_force.outcomes(requests, matches)
    )


def test_displacement_chain_propagates_across_all_blocks(spark, split_tasks):
    pings = [
        samples.make_ping(number, f"cab {number}", number) for number in range(100)
    ]
    requests = [samples.request(number, max(0, number - 0.6)) for number in range(100)]
    assignments = assign_nearest(*tables(spark, requests, pings), k=2)
    assert_same_rows(
        assignments.select("request_id", "hit.ping_id"), [(n, n) for n in range(100)]
    )


def test_skips_hits_with_null_cab_id(spark):
    hits = [{"cab_id": None}, {"cab_id": "A"}]
    rows = [(1, samples.at(0), hits), (2, samples.at(0), hits), (3, samples.at(0), [])]
    hit_lists = table(
        spark, rows, "request_id long, ts timestamp, hits array<struct<cab_id: string>>"
    )
    assignments = match_lists(hit_lists).select("request_id", "hit_index", "hit.cab_id")
    assert_same_rows(assignments, [(1, 1, "A"), (2, -1, None), (3, -1, None)])


@pytest.mark.parametrize("n_pings", [0, 60, 300])
def test_nearest_free_matches_every_request_while_cabs_remain(
    spark, n_pings, any_task_size
):
    requests = samples.random_requests(120, seed=2)
    pings = samples.random_pings(n_pings, seed=2)
    assignments = assign_nearest_free(*tables(spark, requests, pings), ROUND_KEYS)
    matches = brute_force.match_per_round(
        brute_force.first_come, requests, pings, k=None
    )
    assert_same_rows(
        assignments.drop("round_id"), brute_force.outcomes(requests, matches)
    )


def test_backlog_is_matched_across_multiple_partitions(spark, large_data):
    partition_ids = matching.greedy_assign(spark, large_data).select(
        F.spark_partition_id()
    )
    assert len(set(partition_ids.collect())) > 1
