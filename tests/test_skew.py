"""Test that salted and sliced joins match a plain join and bound the rows per join key."""

import pytest
from pyspark.sql import functions as F

from curbline.dispatch.reservations import confirm_requests
from curbline.operators.skew import lookup_join, salted_pair_join, slice_groups
from tests.comparing import assert_same_rows
from tests.samples import table


def make_keyed_df(spark, n_rows, id_col):
    keys = ["hot", "hot", "hot", None, "warm"]
    rows = [
        (keys[n % 7] if n % 7 < len(keys) else f"cold {n % 30}", n)
        for n in range(n_rows)
    ]
    return table(spark, rows, f"key string, {id_col} long")


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join(spark, how, any_task_size):
    facts_df = make_keyed_df(spark, 300, "id")
    lookup_rows = [("hot", 1), ("cold 5", 2), ("unused", 3), (None, 4)]
    lookup_df = table(spark, lookup_rows, "key string, value long")
    assert_same_rows(
        lookup_join(facts_df, lookup_df, ["key"], "id", how),
        facts_df.join(lookup_df, "key", how),
    )


def test_salted_pair_join_matches_plain_join(spark, any_task_size):
    left_df = make_keyed_df(spark, 150, "left_id")
    right_df = make_keyed_df(spark, 90, "right_id")
    assert_same_rows(
        salted_pair_join(left_df, right_df, ["key"], ("left_id", "right_id")),
        left_df.join(right_df, "key"),
    )


def test_salted_pair_join_handles_unbalanced_input_sizes(spark, split_tasks):
    left_df = make_keyed_df(spark, 1000, "left_id")
    right_df = make_keyed_df(spark, 10, "right_id")
    assert_same_rows(
        salted_pair_join(left_df, right_df, ["key"], ("left_id", "right_id")),
        left_df.join(right_df, "key"),
    )


def test_hot_key_slice_size_is_bounded(spark):
    left_df, right_df = (
        make_keyed_df(spark, 2000, id_col).dropna()
        for id_col in ("left_id", "right_id")
    )
    sliced = slice_groups(
        left_df, right_df, ["key"], ("left_id", "right_id"), (100, 100)
    )
    for df in (sliced.left, sliced.right):
        assert (
            df.groupBy("key", *sliced.extra_keys).count().agg(F.max("count")).first()[0]
            <= 130
        )


def test_reservations_are_never_broadcast(spark, plans_behind):
    bookings_df = spark.range(20).selectExpr(
        "id AS request_id", "1L AS round_id", "'r' || id cust_id"
    )
    reservations_df = bookings_df.filter("request_id < 10").selectExpr(
        "*", "'c' || request_id AS cab_id"
    )
    confirmed_df = confirm_requests(bookings_df, reservations_df).select(
        "request_id", "reserved_cab_id"
    )
    joins = [line for line in plans_behind(confirmed_df).splitlines() if "Join" in line]
    assert ["SortMergeJoin" in line for line in joins if "_salt" in line] == [True]
    assert_same_rows(
        confirmed_df, [(n, f"c{n}" if n < 10 else None) for n in range(20)]
    )
