"""Scaling tests for large groups (passes, tasks, shuffles, memory) on small synthetic data."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from curbline.dispatch.offers import Offers
from curbline.dispatch.policy import DispatchPolicy
from curbline.models.risk import with_neighbourhood_features
from curbline.operators import matching, nearest, nearest_free
from curbline.operators.blocks import Block
from curbline.operators.box_tree import BoxTree
from curbline.operators.tiling import Tiling
from curbline.plans import catalog
from curbline.session import LIMIT_PREFIX
from curbline.sources.tables import POOL_SCHEMA
from tests import samples
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.conftest import session_settings
from tests.samples import make_ping, request
from tests.test_dispatch import run_backfill
from tests.test_matching import tables

HIT_LIST_SCHEMA = (
    "request_id long, ts timestamp, hits array<struct<cab_id: string, dist_mm: long>>"
)
COLLINEAR_PINGS = [make_ping(number, f"cab {number}", number) for number in range(200)]


def override_limits(spark, **limits):
    return session_settings(
        spark, {LIMIT_PREFIX + name: limit for name, limit in limits.items()}
    )


def record_calls(monkeypatch, target, name) -> list[tuple]:
    """Spy on a function and return a list that collects each call's positional arguments."""
    calls, original = [], getattr(target, name)

    def spy(*args, **kwargs):
        calls.append(args)
        return original(*args, **kwargs)

    monkeypatch.setattr(target, name, spy)
    return calls


@pytest.mark.parametrize("rule", [matching.FIRST_COME, matching.CLOSEST_FIRST])
def test_blockwise_matching_equals_single_block_matching(spark, rule):
    rng = random.Random(0)

    def get_hit_indices(block, chosen_edges):
        offsets = np.searchsorted(block.request, np.arange(len(chosen_edges)))
        matches = zip(block.lists["request_id"].to_pylist(), chosen_edges, offsets)
        return {
            request_id: edge - start for request_id, edge, start in matches if edge >= 0
        }

    def make_random_hit(base_cab_id):
        cab_id = str(base_cab_id + rng.randrange(6)) if rng.random() < 0.9 else None
        return {"cab_id": cab_id, "dist_mm": rng.randrange(9)}

    for _ in range(30):
        rows = [
            (
                n,
                samples.at(rng.randrange(9)),
                [make_random_hit(n) for _ in range(rng.randrange(5))],
            )
            for n in range(60)
        ]
        hit_lists, resolved, pending_rows = (
            samples.arrow_table(rows, HIT_LIST_SCHEMA),
            {},
            [],
        )
        blocks = [Block(hit_lists.slice(offset, 20)) for offset in (0, 20, 40)]
        cab_ids = [cab_id for block in blocks for cab_id in block.cab_ids.to_pylist()]
        for block in blocks:
            is_shared = np.array(
                [cab_ids.count(cab_id) > 1 for cab_id in block.cab_ids.to_pylist()]
            )
            resolved_edges, pending_edges = rule.walk_alone(block, is_shared)
            resolved |= get_hit_indices(block, resolved_edges)
            pending_rows += block.lists.set_column(
                2, "hits", block.lists_of(pending_edges)
            ).to_pylist()
        boundary = Block(samples.arrow_table(pending_rows, HIT_LIST_SCHEMA))
        full = Block(hit_lists)
        assert resolved | get_hit_indices(
            boundary, rule.choose(boundary)
        ) == get_hit_indices(full, rule.choose(full))


def test_colocated_requests_across_blocks_need_no_resolution_passes(spark, monkeypatch):
    settle_calls = record_calls(monkeypatch, matching, "settle_claims")
    requests = [request(number, 0) for number in range(100)]
    with override_limits(spark, block_requests=25):
        assignments = matching.assign_nearest(
            *tables(spark, requests, COLLINEAR_PINGS), k=3
        )
    expected = [(number, number if number < 3 else None) for number in range(100)]
    assert_same_rows(assignments.select("request_id", "hit.ping_id"), expected)
    assert not settle_calls


def test_only_skewed_tile_is_split(spark, monkeypatch):
    slice_calls = record_calls(monkeypatch, nearest, "slice_groups")
    request_rows = [request(number, 0 if number else 150) for number in range(70)]
    requests, pings = tables(spark, request_rows, COLLINEAR_PINGS)
    with override_limits(spark, tile_rows=150, probe_rows=30):
        tiling = Tiling(pings)
        load = nearest.ScopeLoad(len(request_rows), len(COLLINEAR_PINGS), tiling)
        hit_lists = nearest.nearest_lists(
            requests, tiling.distribute(pings), nearest.Search(1), load
        )
    expected = [(number, [0 if number else 150]) for number in range(70)]
    assert_same_rows(hit_lists.select("request_id", "hits.ping_id"), expected)
    assert [
        targets.count() < len(COLLINEAR_PINGS) / 3 for _, targets, *_ in slice_calls
    ] == [True]


@pytest.fixture
def offered(monkeypatch) -> list[int]:
    """Record the number of cab positions searched in each dispatch round."""
    counts, original_during = [], Offers.during

    def count_offers(offers, round_id):
        counts.append(original_during(offers, round_id).count())
        return original_during(offers, round_id)

    monkeypatch.setattr(Offers, "during", count_offers)
    return counts


def test_colocated_pings_are_pruned_once_for_all_rounds(spark, tmp_path, offered):
    pings = [make_ping(number, f"cab {number}", 0) for number in range(200)]
    requests = [request(number, 0, seconds=number // 3 * 2) for number in range(6)]
    with override_limits(spark, tile_rows=150):
        dispatcher = run_backfill(spark, tmp_path, pings, [], requests, candidates=2)
    expected_ids = [0, 1, None, 2, 3, None]
    assert_same_rows(
        dispatcher.outcomes().select("request_id", "ping_id"),
        list(enumerate(expected_ids)),
    )
    assert offered == [4, 2]


def test_partition_count_depends_on_tiles_not_shuffle_partitions(spark):
    requests, pings = tables(spark, [request(1, 20)], COLLINEAR_PINGS)
    shuffle_settings = session_settings(spark, {"spark.sql.shuffle.partitions": 64})
    with shuffle_settings, override_limits(spark, tile_rows=150):
        hit_lists = nearest.nearest_lists(requests, pings, nearest.Search(1))
        assert hit_lists.rdd.getNumPartitions() == 4
    assert_same_rows(hit_lists.select("request_id", "hits.ping_id"), [(1, [20])])


@pytest.fixture
def street_data(spark, tmp_path) -> str:
    requests = [request(number, number * 37 % 180 + 0.3) for number in range(90)]
    pool = samples.as_pool_rows(COLLINEAR_PINGS)
    return samples.write_input_tables(
        tmp_path, ride_requests=requests, cab_pings=COLLINEAR_PINGS, cab_pool=pool
    )


@pytest.fixture
def stored(spark, monkeypatch) -> list[tuple]:
    """Record the DataFrames checkpointed during a test."""
    return record_calls(monkeypatch, type(spark.range(0)), "checkpoint")


def run_checked(spark, job_name, data_dir, **limits):
    job = catalog.jobs()[job_name]
    with override_limits(spark, **limits):
        result = job(spark, data_dir)
        assert_matches_sql(result, catalog.get_reference_sql(job), data_dir)
    return result


def test_depth_sweep_checkpoints_hit_lists_once_for_all_depths(
    spark, street_data, stored
):
    run_checked(spark, "candidate_depth_sweep", street_data, block_requests=60)
    hit_list_dfs = [
        df for (df,) in stored if "hits" in df.columns and "hit" not in df.columns
    ]
    assert [df.count() for df in hit_list_dfs] == [90]


def test_tiling_offers_scans_existing_pool_once(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    pool = samples.table(spark, samples.as_pool_rows(COLLINEAR_PINGS), POOL_SCHEMA)
    arrivals = samples.table(spark, [], f"{POOL_SCHEMA}, version long")
    offers = Offers(
        pool.mapInArrow(count_rows, POOL_SCHEMA),
        arrivals,
        200,
        None,
        0,
        [1],
        DispatchPolicy(),
    )
    with override_limits(spark, tile_rows=150), offers:
        assert offers.load(1).tiling
    assert rows_read.value == len(COLLINEAR_PINGS)


@pytest.mark.parametrize(
    "name",
    [
        "knn_join",
        "json_responses",
        "fresh_knn_join",
        "cab_contention",
    ],
)
def test_tile_search_uses_single_python_worker(
    spark, street_data, name, stored, capsys
):
    with override_limits(spark, tile_rows=150):
        catalog.jobs()[name](spark, street_data)
    next(df for (df,) in stored if "hits" in df.columns).explain()
    plan = capsys.readouterr().out
    assert "FlatMapCoGroupsInArrow" in plan and "ArrowEvalPython" not in plan


def test_free_cab_search_processes_requests_in_batches(monkeypatch):
    search_calls = record_calls(monkeypatch, BoxTree, "nearest")
    indices = np.arange(nearest.PROBES_AT_ONCE + 500)
    points = {"lat": indices / 1_000, "lon": np.zeros(len(indices))}
    free_cabs = {
        "cab_id": indices,
        "_free_until": np.full(len(indices), nearest_free.NEVER_TAKEN),
    }
    assigned = nearest_free._assign_sequentially(
        pa.table(points | {"_turn": indices}), pa.table(points | free_cabs)
    )
    assert assigned.tolist() == indices.tolist()
    assert [len(probes) for _, probes, *_ in search_calls] == [
        nearest.PROBES_AT_ONCE,
        500,
    ]


def test_pruning_keeps_enough_pings_to_replace_expired_ones(spark, tmp_path, offered):
    pings = [
        make_ping(n, f"cab {n}", 0, seconds=0 if n < 100 else 1) for n in range(200)
    ]
    requests = [request(number, 0, seconds=number // 3 * 2) for number in range(6)]
    with override_limits(spark, tile_rows=150):
        dispatcher = run_backfill(
            spark, tmp_path, pings, [], requests, candidates=2, max_ping_age=3
        )
    expected_ids = [0, 1, None, 100, 101, None]
    assert_same_rows(
        dispatcher.outcomes().select("request_id", "ping_id"),
        list(enumerate(expected_ids)),
    )
    assert offered == [8, 4]


@pytest.mark.parametrize(
    "name",
    [
        "round_scoped_assign",
        "closest_pair_assign",
    ],
)
def test_matching_checkpoints_only_output_hit_fields(spark, street_data, name, stored):
    with override_limits(spark, block_requests=60):
        catalog.jobs()[name](spark, street_data)
    hits_types = [
        df.schema["hits"].dataType for (df,) in stored if "hits" in df.columns
    ]
    assert {tuple(dtype.elementType.names) for dtype in hits_types} == {
        ("dist_mm", "ping_id", "cab_id")
    }


def test_min_distance_matching_excludes_hit_coordinates(
    spark, street_data, monkeypatch
):
    search_calls = record_calls(monkeypatch, matching, "TileSearch")
    catalog.jobs()["min_distance_assign"](spark, street_data)
    hits_type = nearest.TileSearch(*search_calls[0]).schema["hits"].dataType
    assert hits_type.elementType.names == ["dist_mm", "ping_id", "cab_id"]


def test_compaction_partitions_scale_with_ping_count(spark, street_data, plans_behind):
    plan = plans_behind(
        run_checked(spark, "pool_compaction", street_data, sort_rows=10)
    )
    n_partitions = max(
        2 * len(COLLINEAR_PINGS) // 10, spark.sparkContext.defaultParallelism
    )
    assert re.search(
        rf"hashpartitioning\(ping_id#\d+L, {n_partitions}\), REPARTITION_BY_NUM", plan
    )


def test_risk_feature_partitions_scale_with_row_count(spark, plans_behind):
    requests = [request(number, number) for number in range(100)]
    with override_limits(spark, sort_rows=10):
        plan = plans_behind(
            with_neighbourhood_features(
                *tables_without_round_id(spark, requests, COLLINEAR_PINGS)
            )
        )
    n_partitions = max(30, spark.sparkContext.defaultParallelism)
    assert re.search(
        rf"hashpartitioning\(round_id#.*, {n_partitions}\), REPARTITION_BY_NUM", plan
    )


def tables_without_round_id(spark, requests, pings):
    return [df.drop("round_id") for df in tables(spark, requests, pings)]


def test_tiles_are_sized_by_pings_per_round(spark, tmp_path, monkeypatch):
    search_calls = record_calls(monkeypatch, nearest, "WaveSearch")
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 2)
    pings = [make_ping(n, f"cab {n}", n % 50, seconds=n // 50 * 2) for n in range(400)]
    requests = [request(0, 7, seconds=0), request(1, 7, seconds=14)]
    with override_limits(spark, tile_rows=40):
        dispatcher = run_backfill(spark, tmp_path, [], pings, requests, max_ping_age=2)
    assert_same_rows(
        dispatcher.outcomes().select("request_id", "ping_id"), [(0, 7), (1, 357)]
    )
    tilings = [
        (load.tiling.most_tiles, load.tiling.tiles_fit) for *_, load in search_calls
    ]
    assert tilings == [(4, True)] * 2


def test_requests_are_deduplicated_only_once(spark, stored, capsys):
    requests = [request(number, number * 2) for number in range(90)]
    with override_limits(spark, block_requests=60, probe_rows=60):
        assignments = matching.assign_nearest(
            *tables(spark, requests * 2, COLLINEAR_PINGS), k=1
        )
    assert_same_rows(
        assignments.select("request_id", "hit.ping_id"), [(n, n * 2) for n in range(90)]
    )
    next(df for (df,) in stored if "hits" in df.columns).explain()
    assert "Aggregate" not in capsys.readouterr().out
