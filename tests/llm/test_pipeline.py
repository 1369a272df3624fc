"""Test the corpus pipeline on a synthetic corpus with one targeted case per stage."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from curbline.llm.tables import SCHEMAS
from curbline.session import write_out
from tests.comparing import to_dicts
from tests.llm.samples import EDGE_CASE_TEXTS, make_df, random_text

BENCHMARK_ITEM = random_text(random.Random(0), 20)
CONFLICTING_COLUMNS = ("score", "key", "n_hit", "kept_text", "position", "doc")


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    corpus_dir = str(tmp_path_factory.mktemp("corpus"))
    make_df(spark, [(1, BENCHMARK_ITEM)], SCHEMAS["benchmark"]).write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    return corpus_dir


def test_pipeline_applies_every_stage(spark, data_dir):
    rng = random.Random(11)
    texts = {doc_id: random_text(rng, 2_000) for doc_id in range(6)}
    expected_texts = {**texts, 0: f"{texts[0]}\na shared footer", 3: f"{texts[3]} ."}
    texts |= {
        0: expected_texts[0],
        1: f"{texts[1]}\nA shared footer",
        3: f"{texts[3]} {BENCHMARK_ITEM}.",
        10: "12345 !!!",
        11: None,
        12: texts[2],
        13: f"{texts[2]} more",
        14: f"{random_text(rng, 30)} {BENCHMARK_ITEM}",
    }
    rows = [
        (i, text, "xx" if i else None, "web", len(text or ""))
        for i, text in texts.items()
    ]
    docs = make_df(spark, [*rows, rows[4]], SCHEMAS["documents"])
    docs.write.parquet(f"{data_dir}/documents.parquet")

    mix = to_dicts(corpus_pipeline.run(spark, data_dir))
    assert {row["doc_id"]: row["text"] for row in mix} == expected_texts
    assert sorted(row["position"] for row in mix) == list(range(len(expected_texts)))
    assert all((row["lang"], row["n_chars"]) == ("xx", len(row["text"])) for row in mix)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_handle_edge_case_rows_and_empty_tables(spark, data_dir, name, stage):
    rows = [(i, text, None, None, None) for i, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [(None,) * 5, *[(77, "a clean and ordinary text", "xx", "web", 25)] * 2]
    docs = make_df(spark, rows, SCHEMAS["documents"])
    docs = docs.withColumns({column: F.lit("mine") for column in CONFLICTING_COLUMNS})
    result = write_out(stage(spark, docs, data_dir))
    assert result.filter("doc_id = 77").first()[:5] == rows[-1]
    if name != corpus_pipeline.STAGES[-1][0]:
        assert result.dtypes == docs.dtypes[:5]
    assert stage(spark, docs.limit(0), data_dir).isEmpty()
