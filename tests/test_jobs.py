"""Check built-in jobs against their reference SQL in DuckDB, where available."""

import inspect

import pytest

from curbline.plans import catalog
from tests.comparing import assert_matches_sql

JOBS = catalog.jobs()
JOBS_WITH_SQL = [name for name, job in JOBS.items() if catalog.get_reference_sql(job)]


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql_without_cross_joins(
    spark, odd_data, name, plans_behind
):
    result = JOBS[name](spark, odd_data)
    assert_matches_sql(result, catalog.get_reference_sql(JOBS[name]), odd_data)
    plan = plans_behind(result)
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert operator not in plan


@pytest.mark.parametrize(
    "name",
    ["contention_components", "fresh_knn_join", "greedy_assign", "grouped_assign"],
)
def test_splitting_large_groups_preserves_results(spark, odd_data, name, split_tasks):
    assert_matches_sql(
        JOBS[name](spark, odd_data), catalog.get_reference_sql(JOBS[name]), odd_data
    )


@pytest.mark.parametrize(
    "name",
    [
        "fare_totals_rollup",
        "round_ledger",
        "greedy_assign",
        "geofence_stream",
        "geo_table",
    ],
)
def test_empty_tables(spark, empty_data, name):
    assert_matches_sql(
        JOBS[name](spark, empty_data), catalog.get_reference_sql(JOBS[name]), empty_data
    )


def test_every_job_has_docstring():
    assert all(inspect.getdoc(job) for job in JOBS.values())


@pytest.mark.parametrize(
    ("name", "fragment"),
    [
        ("radius_filter", "GreaterThanOrEqual(lat,40.71"),
        ("reservation_lookup", "EqualTo(cust_id,web-guest)"),
        ("claimed_cabs", "ReadSchema: struct<ts:timestamp,cab_id:string>"),
        ("geo_table_search", "= y4x-8)]"),
        ("nearest_cabs", "TakeOrderedAndProject"),
        ("latest_assignments", "TakeOrderedAndProject"),
    ],
)
def test_filters_and_limits_are_pushed_down(spark, small_data, name, fragment, capsys):
    JOBS[name](spark, small_data).explain("formatted")
    assert fragment in capsys.readouterr().out
