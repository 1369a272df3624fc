"""Test running aggregates and as-of joins with a hot key that spans most range partitions."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from curbline.operators.ordered import (
    RANGE,
    OrderedScan,
    as_of_join,
    max_before,
    with_row_number,
    sum_before,
    with_running_aggregates,
)
from curbline.operators.skew import MAX_SALTED_KEYS
from tests.comparing import assert_same_rows
from tests.conftest import session_settings
from tests.samples import table

SCHEMA = "key string, time long, id long, value long"


@pytest.fixture(autouse=True)
def many_ranges(spark, split_tasks):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


def random_rows(count, seed):
    rng = random.Random(seed)
    keys = ["hot"] * 12 + ["a", "b", "z", None, None]
    values = [None, *range(-9, 9)]
    return [
        (
            rng.choice([*keys, f"rare {row_id % 9}"]),
            rng.randrange(40),
            row_id,
            rng.choice(values),
        )
        for row_id in range(count)
    ]


@pytest.mark.parametrize("further_busy_keys", [0, MAX_SALTED_KEYS + 1])
def test_running_aggregates_match_window_functions(spark, further_busy_keys):
    extra_rows = [
        (f"busy {n // 12}", n % 5, 500 + n, n % 7)
        for n in range(12 * further_busy_keys)
    ]
    df = table(spark, random_rows(500, 0) + extra_rows, SCHEMA)
    value = F.col("value")
    window = Window.partitionBy("key").orderBy("time", "id")
    window = window.rowsBetween(Window.unboundedPreceding, -1)
    aggregates = {"total": sum_before(value), "peak": max_before(value)}
    assert_same_rows(
        with_running_aggregates(df, ["key"], ["time", "id"], **aggregates),
        df.select(
            "*", F.zeroifnull(F.sum(value).over(window)), F.max(value).over(window)
        ),
    )


def test_only_hot_keys_are_range_partitioned(spark):
    partitioned_df = OrderedScan(["key"], ["time", "id"]).cut(
        table(spark, random_rows(500, 0), SCHEMA)
    )
    n_ranges = dict(
        partitioned_df.groupBy("key").agg(F.count_distinct(RANGE)).collect()
    )
    assert n_ranges["hot"] > 3 and n_ranges[None] > 0
    assert {n for key, n in n_ranges.items() if str(key).startswith("rare")} == {0}


def test_uses_one_shuffle_and_no_join_without_hot_keys(spark, plans_behind):
    df = spark.range(100).withColumn("key", F.col("id") % 20)
    plan = plans_behind(with_row_number(df, ["key"], ["id"], "number"))
    assert plan.count("Exchange") == 1 and "Join" not in plan


@pytest.mark.parametrize("count", [0, 1, 300])
def test_global_row_numbers_are_consecutive(spark, count):
    rows = random_rows(count, 1)
    sorted_rows = sorted(rows, key=lambda row: row[1:3])
    assert_same_rows(
        with_row_number(table(spark, rows, SCHEMA), [], ["time", "id"], "number"),
        [(*row, number) for number, row in enumerate(sorted_rows)],
    )


def test_as_of_join_returns_latest_row_at_or_before_timestamp(spark):
    left = random_rows(200, 2)
    right = random_rows(100, 3)
    input_dfs = table(spark, left, SCHEMA), table(spark, right, SCHEMA)
    joined = as_of_join(*input_dfs, ["key"], "time", ("id", "id"), "last")

    def get_latest_id(key, time):
        candidates = [
            row[1:3] for row in right if key and row[0] == key and row[1] <= time
        ]
        return max(candidates)[1] if candidates else None

    assert_same_rows(
        joined.select("id", F.col("last.id").alias("last_id")),
        [(row_id, get_latest_id(key, time)) for key, time, row_id, _ in left],
    )
