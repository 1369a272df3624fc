"""Tests for data skew: dense clusters of distinct points and rider ids shared by many requests."""

import random

import pytest

from curbline.operators.patches import PatchJoin
from curbline.plans import catalog
from tests.comparing import assert_matches_sql
from tests.samples import write_input_tables, as_pool_rows, make_ping, request, table


def jitter_coordinates(rows: list[dict], max_degrees: float) -> list[dict]:
    rng = random.Random(len(rows))
    return [
        {
            **row,
            **{
                axis: row[axis] + rng.uniform(0, max_degrees) for axis in ("lat", "lon")
            },
        }
        for row in rows
    ]


def test_dense_cluster_avoids_cartesian_product(spark):
    requests = jitter_coordinates([request(i, 0) for i in range(500)], 0.0001)
    pings = jitter_coordinates([make_ping(i, "A", 1) for i in range(400)], 0.0001)
    join = PatchJoin(
        table(spark, requests, "request_id long, lat double, lon double"),
        table(spark, pings, "ping_id long, lat double, lon double"),
        400_000,
    )
    assert join.around.filter("whole").count() <= 4 * len(pings)
    assert join.around.filter("NOT whole").isEmpty()


@pytest.mark.parametrize("name", ["contention_components", "nearby_supply_stream"])
def test_dense_clusters_at_radius_boundary_match_reference(spark, tmp_path, name):
    # Some cabs are about 400 m (3.6 `north` units) from the riders; others are well within range.
    requests = [request(i, (0, 20, 40)[i % 3]) for i in range(240)]
    cab_offsets = [3.7, 23.6, 21, 43.85, 36.1]
    pings = jitter_coordinates(
        [make_ping(n, f"cab {n % 47}", cab_offsets[n % 5]) for n in range(50)], 0.0002
    )
    data_dir = write_input_tables(
        tmp_path,
        ride_requests=jitter_coordinates(requests, 0.0004),
        cab_pings=pings,
        cab_pool=as_pool_rows(pings),
    )
    job = catalog.jobs()[name]
    assert_matches_sql(job(spark, data_dir), catalog.get_reference_sql(job), data_dir)


def test_ride_pairs_exclude_same_rider_with_many_hot_keys(spark, tmp_path, split_tasks):
    rider_ids = [f"shared {i % 11}" for i in range(132)] + ["ann", "ann", "bob"]
    dropoff = {"dropoff_lat": 40.8, "dropoff_lon": -73.9}
    requests = [
        {**request(n, 0, cust_id=rider_id), **dropoff}
        for n, rider_id in enumerate(rider_ids)
    ]
    data_dir = write_input_tables(tmp_path, ride_requests=requests)
    job = catalog.jobs()["shared_ride_pairs"]
    assert_matches_sql(job(spark, data_dir), catalog.get_reference_sql(job), data_dir)
