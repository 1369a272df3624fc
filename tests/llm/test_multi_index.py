"""Test the multi-index against brute-force nearest-neighbour search."""

import math
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from curbline.llm import jobs
from curbline.llm.multi_index import MultiIndex, cells_by_distance
from tests.comparing import assert_same_rows, to_dicts
from tests.llm.samples import make_df, run_sql


def table(spark, rows):
    vectors = make_df(spark, rows, "vec_id long, embedding array<double>")
    return vectors.withColumns(
        {name: F.lit("mine") for name in ("cell", "shard", "score")}
    )


def compute_recall(hits: list[dict], vectors: dict[int, list[float]]) -> float:
    """Return the fraction of hits in the true top 5, asserting each score is the cosine similarity."""
    ids = np.array(list(vectors))
    normalized = np.array(list(vectors.values()), float)
    normalized /= np.linalg.norm(normalized, axis=1, keepdims=True)
    n_correct = 0
    for hit in hits:
        cosines = (normalized * normalized[ids == hit["query_id"]]).sum(axis=1)
        assert hit["score"] == pytest.approx(
            cosines[ids == hit["vec_id"]][0], abs=1e-12
        )
        nearest = ids[np.lexsort((ids, -cosines))]
        n_correct += hit["vec_id"] in nearest[nearest != hit["query_id"]][:5]
    return n_correct / len(hits)


def test_yields_all_cells_ordered_by_summed_distance():
    first_dists, second_dists = np.random.default_rng(0).normal(size=(2, 9))
    expected = np.argsort(np.add.outer(first_dists, second_dists).ravel()).tolist()
    assert list(cells_by_distance(first_dists, second_dists)) == expected


def test_clustered_vectors_need_few_candidates_and_skewed_cell_is_sharded(spark):
    rng = np.random.default_rng(4)
    points = rng.normal(size=(60, 16)).repeat(30, axis=0) + 0.1 * rng.normal(
        size=(1_800, 16)
    )
    vectors = dict(enumerate([*points.tolist(), *[[1.0] * 16] * 900]))
    df = table(spark, vectors.items())
    index = MultiIndex.build(df, sample_rows=1_000, shard_rows=200)
    assert index.candidates < 270 and index.recall >= 0.98
    assert index.entries.groupBy("shard").count().agg(F.max("count")).first()[0] < 300

    hits = to_dicts(index.search(df.filter("vec_id % 25 = 0"), block_queries=10))
    assert len(hits) == 108 * 5 and compute_recall(hits, vectors) >= 0.95
    duplicate_hits = sorted(
        (hit["rank"], hit["vec_id"]) for hit in hits if hit["query_id"] == 1_800
    )
    assert duplicate_hits == [(rank, 1_800 + rank) for rank in range(1, 6)]


def test_search_ranks_exactly_the_vectors_in_probed_cells(spark):
    points = np.random.default_rng(5).normal(size=(600, 8))
    df = table(spark, enumerate(points.tolist()))
    index = replace(MultiIndex.build(df, shard_rows=50), candidates=20)
    vectors = pa.array(points.tolist())
    normalized = points / np.linalg.norm(points, axis=1)[:, None]
    cell_ids, (first_dists, second_dists) = index.quantiser.cells(
        vectors
    ), index.quantiser.distances(vectors)

    expected = []
    for query_id in range(0, len(points), 7):
        candidates = []
        probe_order = cells_by_distance(first_dists[query_id], second_dists[query_id])
        while len(candidates) < index.candidates:
            candidates += np.flatnonzero(cell_ids == next(probe_order)).tolist()
        nearest = sorted(
            set(candidates) - {query_id}, key=(-normalized @ normalized[query_id]).item
        )[:5]
        expected += [(query_id, rank, vec_id) for rank, vec_id in enumerate(nearest, 1)]
    assert_same_rows(index.search(df.filter("vec_id % 7 = 0")).drop("score"), expected)


def test_handles_invalid_duplicate_short_and_extreme_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    valid_rows = [
        (7, [1e300, 0.0, 0.0]),
        (8, [1e-300]),
        (9, [0.0, 0.0, 2.0]),
        (9, [0.0, 0.0, 2.0]),
    ]
    df = table(spark, [*enumerate(invalid_vectors), *valid_rows, (None, [1.0])])
    assert sorted(map(tuple, MultiIndex.build(df).search(df).collect())) == [
        (7, 1, 8, 1.0),
        (7, 2, 9, 0.0),
        (8, 1, 7, 1.0),
        (8, 2, 9, 0.0),
        (9, 1, 7, 0.0),
        (9, 2, 8, 0.0),
    ]


def test_empty_and_single_vector_indexes_return_no_neighbours(spark):
    single_vector_df = table(spark, [(1, [1.0])])
    assert MultiIndex.build(table(spark, [])).search(single_vector_df).isEmpty()
    assert MultiIndex.build(single_vector_df).search(single_vector_df).isEmpty()


def test_recall_on_sample_data(spark, large_data):
    columns = run_sql(
        "SELECT vec_id, embedding FROM embeddings", large_data
    ).to_pydict()
    vectors = dict(zip(*columns.values()))
    hits = to_dicts(jobs.nearest_embeddings(spark, large_data))
    assert len(hits) == 5 * sum(vec_id % 50 == 0 for vec_id in vectors)
    assert compute_recall(hits, vectors) >= 0.9
