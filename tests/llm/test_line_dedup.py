"""Test line deduplication against an in-memory reference, and cuckoo filters in isolation."""

import random
from collections import defaultdict

from pyspark.sql import functions as F

from curbline.llm import jobs
from curbline.llm.cuckoo import SHARD_KEYS, CuckooFilters
from curbline.llm.line_dedup import LineIndex, drop_repeated_lines, restored_text
from tests.comparing import assert_same_rows
from tests.conftest import session_settings
from tests.llm.samples import EDGE_CASE_TEXTS, make_documents, lower_ascii, run_sql

LINES = [
    "ten chars.",
    " TEN chars.\r",
    "nine char",
    "ééééé ééé",
    "",
    "É differs!",
    "é differs!",
]


def sample_rows(count: int) -> list[tuple[int, str]]:
    rng = random.Random(10)
    lines = LINES + [f"the line number {n}" for n in range(60)]
    return [
        (i, "\n".join(rng.choices(lines, k=rng.randrange(8)))) for i in range(count)
    ]


def reference_dedup(rows: list[tuple], indexed_rows: list[tuple]) -> list[tuple]:
    def normalize(line: str) -> str:
        return lower_ascii(line).strip(" \t\n\v\f\r")

    doc_ids_by_line, result = defaultdict(set), []
    for doc_id, text in indexed_rows:
        for line in (text or "").split("\n"):
            if len(normalize(line)) >= 10 and doc_id is not None:
                doc_ids_by_line[normalize(line)].add(doc_id)
    owner_by_line = {
        line: min(ids) for line, ids in doc_ids_by_line.items() if len(ids) > 1
    }
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept_lines = [
            line
            for line in lines
            if owner_by_line.get(normalize(line), doc_id) == doc_id
        ]
        result.append(
            (
                doc_id,
                len(lines),
                len(lines) - len(kept_lines),
                "\n".join(kept_lines),
                text or "",
            )
        )
    return result


def select_dedup_result(deduplicated):
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", "kept_text", restored_text()
    )


def keys(spark, start: int, end: int):
    return spark.range(start, end).select(
        "id", F.unhex(F.md5(F.expr("string(id)"))).alias("key")
    )


def test_dedup_matches_reference_and_is_reversible(spark, any_task_size):
    rows = [*sample_rows(40), *enumerate(EDGE_CASE_TEXTS, 40), (None, "ten chars.")]
    rows += [
        *rows[:5],
        *[(98, "only in a repeated row")] * 2,
        (99, "ten chars.\nx\n" * 20_000),
    ]
    result = drop_repeated_lines(
        make_documents(spark, rows, "doc", "key", "line_nos", "n_lines")
    )
    assert_same_rows(select_dedup_result(result), reference_dedup(rows, rows))
    assert {"doc", "key", "line_nos"} < set(result.columns)


def test_incremental_inserts_and_deletes_match_full_rebuild(spark, tmp_path):
    rows = sample_rows(40)
    index = LineIndex.empty(spark).insert(make_documents(spark, rows[15:]))
    index.insert(make_documents(spark, rows[:20])).save(str(tmp_path))
    deleted_docs = make_documents(spark, [*rows[::3], (777, "")])
    remaining = [row for row in rows if row[0] % 3]
    updated_index = LineIndex.load(spark, str(tmp_path)).delete(deleted_docs)
    assert_same_rows(
        updated_index.counts,
        LineIndex.empty(spark).insert(make_documents(spark, remaining)).counts,
    )
    assert_same_rows(
        select_dedup_result(updated_index.deduplicate(make_documents(spark, rows))),
        reference_dedup(rows, remaining),
    )
    filter_matches = updated_index.repeated.screen(updated_index.counts, "key")
    assert_same_rows(filter_matches, updated_index.counts.filter("n_docs > 1"))


def test_admit_deduplicates_against_index_and_within_batch(spark, plans_behind):
    rows = sample_rows(40)
    index = LineIndex.empty(spark).insert(make_documents(spark, rows[:20]))
    _, deduplicated = index.admit(make_documents(spark, rows[20:]))
    assert_same_rows(
        select_dedup_result(deduplicated), reference_dedup(rows[20:], rows)
    )
    # Each of the two batches is hashed once, and one more pass drops the duplicate lines.
    assert plans_behind(deduplicated).count("ArrowEvalPython") == 3


def test_filters_are_resharded_when_over_capacity(spark):
    text = "\n".join(f"the line number {n}" for n in range(SHARD_KEYS + 1))
    docs = make_documents(spark, [(1, text), (2, text)])
    index = LineIndex.empty(spark).insert(docs)
    assert index.repeated.n_shards == 3
    assert_same_rows(
        index.deduplicate(docs).select("doc_id", "kept_text"), [(1, text), (2, "")]
    )


def test_overloaded_filter_has_no_false_negatives_and_supports_deletes(spark):
    inserted_keys = keys(spark, 0, 16_500)
    full_filter = CuckooFilters.empty(spark).updated(
        inserted_keys.withColumn("present", F.lit(True))
    )
    assert full_filter.screen(inserted_keys, "id").count() == 16_500
    even_filter = full_filter.updated(
        inserted_keys.filter("id % 2 = 1").withColumn("present", F.lit(False))
    )
    matches = even_filter.screen(keys(spark, 0, 50_000), "id")
    assert matches.filter("id < 16500 AND id % 2 = 0").count() == 8_250
    assert matches.count() < 8_270
    shuffle_conf = {
        "spark.curbline.broadcast_rows": 1,
        "spark.curbline.key_rows": 9_000,
    }
    with session_settings(spark, shuffle_conf):
        assert_same_rows(even_filter.screen(keys(spark, 0, 50_000), "id"), matches)


def test_empty_table(spark):
    assert drop_repeated_lines(make_documents(spark, [])).isEmpty()


def test_report_matches_reference_sql(spark, medium_data):
    expected = run_sql(jobs.REPEATED_LINES_REPORT_SQL, medium_data)
    assert_same_rows(jobs.repeated_lines_report(spark, medium_data), expected)
