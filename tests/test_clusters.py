"""Tests for connected components and density clustering against pure-Python references."""

import random

import pytest

from curbline.operators.components import connected_components, linked_components
from curbline.operators.density import density_clusters
from curbline.plans import reports, sql
from tests import brute_force, samples
from tests.comparing import assert_same_rows, sql_rows
from tests.samples import REQUEST_SCHEMA, table


def make_graph_edges(shape):
    rng = random.Random(5)
    nodes = rng.sample(range(10_000), 400)
    return {
        "chain": rng.sample(list(zip(nodes, nodes[1:])), len(nodes) - 1),
        "star": [(nodes[0], node) for node in nodes],
        "sparse": [(rng.choice(nodes), rng.choice(nodes)) for _ in range(220)],
        "empty": [],
    }[shape]


@pytest.mark.parametrize("shape", ["chain", "star", "sparse", "empty"])
def test_connected_components_match_reference(spark, shape, any_task_size):
    edges = make_graph_edges(shape)
    labels = connected_components(
        table(spark, edges, "node long, other long")
    ).toArrow()
    components = brute_force.group_by(labels.to_pylist(), "component").values()
    expected = brute_force.components(edges)
    assert {frozenset(row["node"] for row in rows) for rows in components} == expected
    assert labels.num_rows == sum(map(len, expected))


def test_links_connect_nodes_only_within_same_scope(spark, any_task_size):
    rng = random.Random(6)
    links = [
        (node > 20, node, str(rng.randrange(90)))
        for node in rng.choices(range(200), k=250)
    ]
    links_df = table(spark, links, "late boolean, node long, cab_id string")
    labels = linked_components(links_df, "cab_id", ["late"]).toArrow().to_pylist()
    components = brute_force.group_by(labels, "component").values()
    edges = [
        (left[1], right[1])
        for left in links
        for right in links
        if left[::2] == right[::2]
    ]
    actual = {frozenset(row["node"] for row in members) for members in components}
    assert actual == brute_force.components(edges)


def reference_dbscan(points, radius_mm, min_points):
    neighbours_by_id = {
        point["request_id"]: sorted(
            (distance, other["request_id"])
            for other in points
            if (distance := brute_force.distance_mm(point, other)) <= radius_mm
        )
        for point in points
    }
    cores = {
        point_id
        for point_id, neighbours in neighbours_by_id.items()
        if len(neighbours) >= min_points
    }
    edges = [
        (core, other)
        for core in cores
        for _, other in neighbours_by_id[core]
        if other in cores
    ]
    cluster_by_core = {
        core: min(group) for group in brute_force.components(edges) for core in group
    }
    for point_id, neighbours in neighbours_by_id.items():
        core_neighbours = [other for _, other in neighbours if other in cores]
        membership = (
            "core" if point_id in cores else "border" if core_neighbours else "noise"
        )
        yield point_id, membership, (
            cluster_by_core[core_neighbours[0]] if core_neighbours else None
        )


def test_density_clusters_match_reference(spark, any_task_size):
    requests = samples.random_requests(500, seed=6)
    expected = list(
        reference_dbscan(brute_force.deduplicate(requests, "request_id"), 100_000, 6)
    )
    assert {row[1] for row in expected} == {"core", "border", "noise"}
    clusters_df = density_clusters(
        table(spark, requests, REQUEST_SCHEMA), "request_id", 100_000, 6
    )
    assert_same_rows(clusters_df, expected)


def test_hotspots_require_ten_requests_within_100_metres(spark, odd_data):
    expected = list(
        reference_dbscan(sql_rows(f"FROM {sql.REQUESTS}", odd_data), 100_000, 10)
    )
    assert {"core", "noise"} <= {row[1] for row in expected}
    assert_same_rows(reports.pickup_hotspots(spark, odd_data), expected)


def test_sparse_points_are_all_noise(spark):
    points_df = table(spark, [samples.request(n, n) for n in range(3)], REQUEST_SCHEMA)
    clusters_df = density_clusters(points_df, "request_id", 100_000, 2)
    assert_same_rows(clusters_df, [(n, "noise", None) for n in range(3)])
