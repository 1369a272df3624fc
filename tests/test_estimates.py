"""Tests that approximate reports stay within their documented error bounds."""

import pytest
from pyspark.sql import functions as F

from curbline.operators.curve_search import approx_nearest_lists
from curbline.operators.nearest import ranked_hits
from curbline.plans import audits, inputs, reports, search, sql
from tests import brute_force
from tests.comparing import to_dicts, sql_rows
from tests.conftest import session_settings


def test_active_cab_counts_are_within_five_percent(spark, large_data):
    exact_sql = f"""
        SELECT area_y, area_x, round_id, count(*) AS n_cabs,
            sum(count(*) FILTER (is_new)) OVER (PARTITION BY area_y, area_x ORDER BY round_id)::INT
                AS n_cabs_so_far
        FROM (
            SELECT DISTINCT floor(lat)::INT AS area_y, floor(lon)::INT AS area_x, round_id, cab_id,
                round_id = min(round_id) OVER (PARTITION BY area_y, area_x, cab_id) AS is_new
            FROM {sql.PINGS})
        GROUP BY area_y, area_x, round_id"""
    key_columns = "area_y", "area_x", "round_id"
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        estimates = brute_force.group_by(
            to_dicts(reports.approx_active_cabs(spark, large_data)), *key_columns
        )
    exact_counts = brute_force.group_by(sql_rows(exact_sql, large_data), *key_columns)
    assert estimates.keys() == exact_counts.keys()
    for key, [expected] in exact_counts.items():
        for column in ("n_cabs", "n_cabs_so_far"):
            assert estimates[key][0][column] == pytest.approx(
                expected[column], rel=0.05, abs=1
            )


def test_quantile_rank_error_is_within_one_percent(spark, large_data):
    distances_sql = f"""
        SELECT floor(cust_pickup_location.lat) AS area_y, floor(cust_pickup_location.lon) AS area_x,
            {sql.distance_mm("cust_pickup_location.", "cab_location.")} AS dist_mm
        FROM assignment_log WHERE dist_mm IS NOT NULL ORDER BY dist_mm"""
    rows_by_area = brute_force.group_by(
        sql_rows(distances_sql, large_data), "area_y", "area_x"
    )
    estimates = to_dicts(audits.approx_pickup_quantiles(spark, large_data))
    assert len(estimates) == 3 * len(rows_by_area)
    for row in estimates:
        distances = [
            entry["dist_mm"] for entry in rows_by_area[row["area_y"], row["area_x"]]
        ]
        ranks = [
            rank
            for rank, distance in enumerate(distances, 1)
            if distance == row["dist_mm"]
        ]
        n = row["n_entries"]
        assert n == len(distances)
        assert min(abs(rank - n * row["pct"] / 100) for rank in ranks) <= n / 100 + 1


def assert_high_but_imperfect_precision(approx_df, exact_df):
    n_hits = exact_df.count()
    assert approx_df.count() == n_hits
    max_distance_df = exact_df.groupBy("request_id").agg(
        F.max("dist_mm").alias("farthest")
    )
    n_true_positives = (
        approx_df.join(max_distance_df, "request_id")
        .filter("dist_mm <= farthest")
        .count()
    )
    assert 0.9 * n_hits <= n_true_positives < n_hits


def test_approx_knn_precision_is_at_least_90_percent(spark, medium_data):
    jobs = search.approx_knn_join, search.knn_join
    assert_high_but_imperfect_precision(*(job(spark, medium_data) for job in jobs))


def test_recall_stays_high_across_tile_boundaries(spark, large_data):
    input_dfs = inputs.read_pickups(spark, large_data), inputs.read_pool_positions(
        spark, large_data
    )
    approx_df = ranked_hits(approx_nearest_lists(*input_dfs, tile_rows=6_000))
    assert_high_but_imperfect_precision(approx_df, search.knn_join(spark, large_data))
