"""Test SimHash fingerprints and groups against per-bit majority voting and all-pairs comparison."""

import random

import numpy as np
import pytest
import xxhash

from curbline.llm import jobs
from curbline.llm.popcount_grid import (
    optimal_pinned_blocks,
    covering_grids,
    spanning_edges,
)
from curbline.llm.simhash import drop_near_duplicates, near_duplicate_groups
from tests.comparing import assert_same_rows, to_dicts
from tests.conftest import session_settings
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_df,
    random_text,
    run_sql,
    tokenize,
)


def plain_fingerprint(text: str | None) -> int:
    words = tokenize(text)
    shingles = [
        b" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def signed(value: int) -> int:
    return (value + 2**63) % 2**64 - 2**63


def find_hamming_pairs(fingerprints: list[int], max_distance: int) -> list[list[int]]:
    values = np.array(fingerprints, np.uint64)
    return np.argwhere(
        np.bitwise_count(values[:, None] ^ values) <= max_distance
    ).tolist()


def label_connected_components(n_nodes: int, edges: list) -> list[int]:
    labels, (src, dst) = np.arange(n_nodes), np.array(edges, int).reshape(-1, 2).T
    while (labels[src] != labels[dst]).any():
        np.minimum.at(labels, src, labels[dst])
        np.minimum.at(labels, dst, labels[src])
    return labels.tolist()


@pytest.mark.parametrize(
    ("distance", "pinned"), [(1, None), (4, None), (7, None), (1, 5), (4, 1), (4, 3)]
)
def test_grid_join_preserves_connectivity_with_skewed_cells(
    spark, split_tasks, distance, pinned
):
    rng, fingerprints = random.Random(distance), set()
    for base in [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(300))]:
        flipped_bits = rng.sample(
            range(64), rng.choice([distance, distance, distance + 1])
        )
        fingerprints |= {base, base ^ sum(1 << bit for bit in flipped_bits)}
    fingerprints = list(fingerprints | {rng.getrandbits(14) << 50 for _ in range(200)})
    node_ids = {signed(value): i for i, value in enumerate(fingerprints)}
    edges = spanning_edges(
        make_df(spark, zip(node_ids), "fingerprint long"), distance, pinned
    )
    pairs = [(node_ids[src], node_ids[dst]) for src, dst in edges.collect()]
    expected = label_connected_components(
        len(fingerprints), find_hamming_pairs(fingerprints, distance)
    )
    assert label_connected_components(len(fingerprints), pairs) == expected


@pytest.mark.parametrize("pinned", [0, 2])
def test_random_point_collision_rate_matches_cost_model(pinned):
    left, right = (
        np.random.default_rng(pinned)
        .binomial(2, 0.5, (2, 32, 3_000_000))
        .astype(np.int8)
    )
    deltas = np.abs(left - right)
    grids = covering_grids(4, pinned)
    n_collisions = 0
    for grid in grids:
        cell_distance, step_distance = (
            deltas[axes].sum(axis=0, dtype=np.int8) for axes in grid
        )
        n_collisions += np.count_nonzero(
            (cell_distance <= 1) & (cell_distance == step_distance)
        )
    expected = deltas.shape[1] * sum(grid.meeting_chance() for grid in grids)
    assert abs(n_collisions - expected) < 4 * expected**0.5


def test_grid_resolution_increases_with_point_count():
    def comparisons_per_point(n_points: int) -> float:
        grids = covering_grids(4, optimal_pinned_blocks(4, n_points))
        return n_points * sum(grid.meeting_chance() for grid in grids) / 2

    assert comparisons_per_point(10**10) < 5 * comparisons_per_point(10**7)


def test_groups_transitive_matches_exact_duplicates_and_edge_case_texts(spark):
    rng = random.Random(7)
    words = random_text(rng, 900).split()
    texts = [" ".join(words[3 * step : 600 + 3 * step]) for step in range(60)]
    texts += [*[texts[0].upper()] * 40, *EDGE_CASE_TEXTS, "a b", "a b c d e " * 250_000]
    rng.shuffle(texts)
    fingerprints = list(map(plain_fingerprint, texts))
    groups = label_connected_components(len(texts), find_hamming_pairs(fingerprints, 4))
    docs = make_documents(
        spark, [*enumerate(texts), (0, texts[0])], "key", "copy", "fingerprint"
    )
    expected = list(zip(range(len(texts)), map(signed, fingerprints), groups))
    assert_same_rows(near_duplicate_groups(docs), [*expected, expected[0]])
    canonical_rows = [(doc_id, texts[doc_id], *["mine"] * 3) for doc_id in set(groups)]
    assert_same_rows(drop_near_duplicates(docs), canonical_rows)


def test_null_ids_rank_last_and_empty_input_returns_no_rows(spark):
    rows = [(None, "one text"), (5, "one text"), (None, "another"), (None, "another")]
    assert_same_rows(drop_near_duplicates(make_documents(spark, rows)), rows[1:3])
    assert near_duplicate_groups(make_documents(spark, [])).isEmpty()


def test_texts_are_shuffled_once_after_map_side_dedup(spark, small_data, capsys):
    docs = spark.read.parquet(f"{small_data}/documents.parquet")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        drop_near_duplicates(docs).explain()
    _, texts_plan, canonical_plan = capsys.readouterr().out.split("Exchange")
    assert "WindowGroupLimit" in texts_plan and "text#" not in canonical_plan


def test_report_on_sample_data(spark, medium_data):
    columns = run_sql(
        "SELECT doc_id, text FROM documents ORDER BY doc_id", medium_data
    ).to_pydict()
    ids = columns["doc_id"]
    fingerprints = list(map(plain_fingerprint, columns["text"]))
    groups = label_connected_components(len(ids), find_hamming_pairs(fingerprints, 4))
    expected = [
        (i, f"{value:016x}", ids[group])
        for i, value, group in zip(ids, fingerprints, groups)
    ]
    assert_same_rows(to_dicts(jobs.near_duplicate_report(spark, medium_data)), expected)
