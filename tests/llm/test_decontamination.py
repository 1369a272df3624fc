"""Test benchmark decontamination against a brute-force sliding-window search."""

import random
import re

import pytest

from curbline.llm import jobs
from curbline.llm.decontamination import find_contamination
from tests.comparing import assert_same_rows, to_dicts
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_df,
    lower_ascii,
    random_text,
    run_sql,
)


def items(spark, rows):
    return make_df(spark, rows, "item_id long, text string")


def reference_search(text: str | None, benchmark: list[tuple], window: int) -> tuple:
    def split_words(value):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(value))

    words = split_words(text)
    hit_positions = set()
    matched_ids = set()
    longest_match = 0
    for item_id, item_text in benchmark:
        item_words, run_lengths = split_words(item_text), {}
        for end, word in enumerate(words):
            run_lengths = {
                i: run_lengths.get(i - 1, 0) + 1
                for i, w in enumerate(item_words)
                if w == word
            }
            length = max(run_lengths.values(), default=0)
            longest_match = max(longest_match, length)
            if length >= min(len(item_words), window) > 0:
                hit_positions |= set(range(end + 1 - length, end + 1))
                matched_ids.add(item_id)
    return len(words), len(hit_positions), longest_match, sorted(matched_ids - {None})


@pytest.mark.parametrize("pass_bytes", [10**6, 250])
def test_single_and_multi_pass_search_match_reference(spark, pass_bytes):
    rng = random.Random(2)
    benchmark = [(i % 17, random_text(rng, rng.randrange(3, 20), 4)) for i in range(20)]
    benchmark += [
        (None, "w0 w0 w0 w0"),
        (30, None),
        (31, "?!"),
        (32, "É"),
        benchmark[0],
    ]
    texts = [
        random_text(rng, rng.randrange(60), 5).replace("w1 ", "W1, ")
        for _ in range(150)
    ]
    texts += [*EDGE_CASE_TEXTS, random_text(rng, 3_000, 4)]
    rows = [*enumerate(texts), (0, texts[0]), (None, texts[1])]
    docs = make_documents(spark, rows, "n_hit", "hit_spans", "result")
    result = find_contamination(
        docs, items(spark, benchmark), window=6, pass_bytes=pass_bytes
    )
    assert_same_rows(
        result.select(
            "doc_id", "result", "n_words", "n_hit", "longest_match", "item_ids"
        ),
        [
            (doc_id, "mine", *reference_search(text, benchmark, 6))
            for doc_id, text in rows
        ],
    )


@pytest.mark.parametrize("pass_bytes", [10**6, 150])
def test_finds_shared_passage_with_different_item_prefixes(spark, pass_bytes):
    shared, repeated = (" ".join(f"{prefix}{i}" for i in range(40)) for prefix in "pq")
    benchmark = [
        (1, f"a {shared}"),
        (2, f"b {shared}"),
        (3, f"c {repeated} d {repeated}"),
    ]
    docs = make_documents(
        spark, enumerate([f"z {shared}", f"a {shared}", f"z {repeated}"])
    )
    result = find_contamination(docs, items(spark, benchmark), pass_bytes=pass_bytes)
    assert_same_rows(
        result.select("doc_id", "n_hit", "item_ids", "contaminated", "clean_text"),
        [
            (0, 40, [1, 2], True, "z "),
            (1, 41, [1, 2], True, ""),
            (2, 40, [3], True, "z "),
        ],
    )


def test_removes_matched_spans_and_applies_coverage_threshold(spark):
    texts = [
        "é: Two, words! and two words",
        "two words" + " x" * 38,
        "two words" + " x" * 39,
        None,
    ]
    result = find_contamination(
        make_documents(spark, enumerate(texts)), items(spark, [(1, "two words")])
    )
    rows = to_dicts(result.orderBy("doc_id"))
    assert [row["contaminated"] for row in rows] == [True, True, False, False]
    assert [row["clean_text"] for row in rows] == [
        "é: ! and ",
        " x" * 38,
        " x" * 39,
        None,
    ]
    assert rows[0]["hit_spans"] == [{"start": 1, "end": 3}, {"start": 4, "end": 6}]


def test_finds_match_at_end_of_text_exceeding_slice_size(spark):
    docs = make_documents(spark, [(1, "needle " * 400_000 + "in hay")])
    row = find_contamination(docs, items(spark, [(1, "needle in hay")])).first()
    assert (row.n_words, row.n_hit) == (400_002, 3)


def test_empty_tables(spark):
    assert find_contamination(
        make_documents(spark, []), items(spark, [(1, "a")])
    ).isEmpty()
    row = find_contamination(
        make_documents(spark, [(1, "a b")]), items(spark, [])
    ).first()
    assert (row.n_words, row.n_hit, row.item_ids, row.contaminated) == (2, 0, [], False)


def test_report_matches_reference_sql(spark, medium_data):
    expected = run_sql(jobs.CONTAMINATION_REPORT_SQL, medium_data)
    assert any(expected["contaminated"].to_pylist())
    assert_same_rows(jobs.contamination_report(spark, medium_data), expected)
