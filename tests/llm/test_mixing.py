"""Test source mixing against a sequential earliest-deadline-first scheduler."""

import math
import random
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from curbline.llm import jobs
from curbline.llm.fair_schedule import Tier, fair_schedule
from curbline.llm.mixing import mix_sources, tempered_weight_table, tempered_weights
from tests.comparing import assert_same_rows, to_dicts
from tests.llm.samples import make_df, uses_python_workers


def make_corpus(spark, sizes: dict):
    sources = [source for source, size in sizes.items() for _ in range(size)]
    docs = make_df(spark, enumerate(sources), "doc_id long, source string")
    return docs.withColumns(
        {name: F.lit("mine") for name in ("slot", "lane", "row", "schedule")}
    )


def earliest_deadline_first(shares: dict[str, Fraction], n_slots: int) -> list[tuple]:
    block_counts, schedule = Counter(), []
    for slot in range(n_slots):
        pending = [
            (
                source,
                math.floor(block_counts[source] / share),
                math.ceil((block_counts[source] + 1) / share),
            )
            for source, share in shares.items()
        ]
        schedule.append(
            min((block for block in pending if block[1] <= slot), key=lambda b: b[2])
        )
        block_counts[schedule[-1][0]] += 1
    return schedule


def test_matches_reference_scheduler_and_stays_within_one_block_of_target(
    spark, any_task_size
):
    weights = {"a": 11, "b": 3, "c": 2, "d": 1}
    sizes = {"a": 40, "b": 300, "c": 7, "d": 50}
    shares = {source: Fraction(weight, 17) for source, weight in weights.items()}
    rows = to_dicts(
        mix_sources(make_corpus(spark, sizes), weights, block_docs=3).orderBy(
            "position"
        )
    )
    assert [row["position"] for row in rows] == list(range(397))
    blocks = [(row["source"], row["release"], row["deadline"]) for row in rows]
    assert (
        blocks
        == [block for block in earliest_deadline_first(shares, 133) for _ in range(3)][
            :397
        ]
    )

    doc_counts = Counter()
    for length, row in enumerate(rows, 1):
        assert row["epoch"] == doc_counts[row["source"]] // sizes[row["source"]]
        assert row["release"] <= row["slot"] < row["deadline"] and row["lane"] == "mine"
        assert row["share"] == pytest.approx(float(shares[row["source"]]))
        doc_counts[row["source"]] += 1
        assert all(
            abs(doc_counts[source] - length * share) < 3
            for source, share in shares.items()
        )
    assert len({(row["doc_id"], row["epoch"]) for row in rows}) == len(rows)


def test_mix_is_independent_of_partitioning(spark):
    docs = make_corpus(spark, {"a": 50, "b": 9})
    weights = {"a": 1, "b": 1}
    assert_same_rows(
        mix_sources(docs, weights), mix_sources(docs.repartition(7), weights)
    )


def test_handles_null_unlisted_missing_and_zero_weight_sources(spark):
    docs = make_corpus(spark, {"a": 4, None: 2, "unlisted": 2, "unwanted": 9})
    mix = mix_sources(
        docs, {"a": 1, "absent": 5, "unwanted": 0, None: 1}, block_docs=1, length=8
    )
    assert Counter(row.source for row in mix.collect()) == {
        "a": 4,
        None: 2,
        "unlisted": 2,
    }
    assert mix_sources(docs, {"absent": 1}).isEmpty()


def test_preserves_duplicate_rows_and_null_ids(spark):
    rows = [(1, "a"), (1, "a"), (None, "a"), (None, "a")]
    mix = mix_sources(make_df(spark, rows, "doc_id long, source string"), {"a": 1})
    assert_same_rows(mix.select("doc_id", "source"), rows)


def test_tempered_weights_cap_epochs_for_small_sources(spark):
    assert tempered_weights(make_corpus(spark, {"a": 90, "b": 40})) == {
        "a": 6_000,
        "b": 4_000,
    }
    assert tempered_weights(make_corpus(spark, {"a": 99, None: 1})) == {
        "a": 9_800,
        None: 200,
    }
    empty_docs = make_corpus(spark, {})
    assert mix_sources(empty_docs, tempered_weights(empty_docs)).isEmpty()


def test_many_equal_sources_emit_each_document_once(spark):
    docs = make_corpus(spark, {f"s{i}": 4 for i in range(5_000)})
    rows = mix_sources(docs, tempered_weights(docs)).select("doc_id", "share").collect()
    assert sorted(row.doc_id for row in rows) == list(range(20_000))
    assert {row.share for row in rows} == {1 / 5_000}


def test_long_tail_sources_stay_within_one_block_of_target(spark):
    sizes = {None: 30, "huge": 15_000} | {
        f"s{i}": 1 + 600 // i for i in range(1, 1_500)
    }
    docs = make_corpus(spark, sizes)
    weights_df = tempered_weight_table(docs)
    weights = dict(weights_df.collect())
    assert weights.keys() == sizes.keys()
    rows = to_dicts(mix_sources(docs, weights_df).orderBy("position"))
    assert [row["position"] for row in rows] == list(range(sum(sizes.values())))
    total_weight = sum(weights.values())
    doc_counts = Counter()
    assert weights["s1499"] / total_weight == pytest.approx(2 / len(rows), rel=0.01)
    for row in rows:
        share = Fraction(weights[row["source"]], total_weight)
        block = doc_counts[row["source"]] // 4
        assert math.floor(block / share) == row["release"] <= row["slot"]
        assert math.ceil((block + 1) / share) == row["deadline"] > row["slot"]
        assert row["share"] == float(share)
        doc_counts[row["source"]] += 1
    assert all(
        abs(doc_counts[source] - len(rows) * w / total_weight) < 4
        for source, w in weights.items()
    )


@pytest.mark.parametrize("scale", [1, 7, 10**13])
def test_chunked_schedule_matches_reference(spark, scale):
    rng, tiers, quotas = random.Random(scale), [], []
    for _ in range(12):
        quota = rng.randint(1, scale * rng.choice([2, 20, 900]))
        tiers.append(Tier(len(quotas), rng.randint(1, 4), quota))
        quotas += [quota] * tiers[-1].members
    shares = {lane: Fraction(quota, sum(quotas)) for lane, quota in enumerate(quotas)}
    schedule = fair_schedule(spark, tiers, 1_500, stretch_slots=13)
    assert_same_rows(
        schedule.select("slot", "lane", "release", "deadline"),
        [
            (slot, *block)
            for slot, block in enumerate(earliest_deadline_first(shares, 1_500))
        ],
    )


def test_sample_mix_has_contiguous_positions_and_no_python_workers(
    spark, medium_data, plans_behind
):
    mix = jobs.source_mix(spark, medium_data)
    assert not uses_python_workers(plans_behind(mix))
    positions = sorted(row.position for row in mix.collect())
    assert positions == list(
        range(spark.read.parquet(f"{medium_data}/documents.parquet").count())
    )
