"""Check that models beat naive baselines on held-out data without data leakage."""

import math
from bisect import bisect_left, bisect_right
from datetime import date, timedelta
from decimal import Decimal
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from curbline.models import quotes, risk
from curbline.models.anomalies import TripProfile
from curbline.plans import models, sql
from curbline.sources.tables import SCHEMAS, read_table, read_tables
from tests import brute_force
from tests.comparing import assert_same_rows, to_dicts, sql_rows
from tests.samples import table

PLAUSIBLE_TRIPS = f"""(
    SELECT DISTINCT *, pickup_ts >= DATE '2023-03-27' AS held_out,
        floor(epoch(dropoff_ts - pickup_ts))::BIGINT AS actual_s
    FROM trips WHERE {sql.distance_mm("pickup_", "dropoff_")} BETWEEN 1 AND 100000000)"""
TRIP_MODELS = [
    (
        models.trip_duration_model,
        "actual_s",
        "predicted_s",
        "actual_s BETWEEN 1 AND 10800",
        0.5,
    ),
    (models.fare_quote_model, "fare", "quoted_fare", "fare > 0 AND fare <= 500", 0.35),
]


@pytest.mark.parametrize("data", ["odd_data", "medium_data", "large_data"])
@pytest.mark.parametrize(("job", "actual", "predicted", "used", "share"), TRIP_MODELS)
def test_trip_models_beat_median_baseline(
    spark, request, data, job, actual, predicted, used, share
):
    data_dir = request.getfixturevalue(data)
    trips_sql = f"FROM {PLAUSIBLE_TRIPS} WHERE {used}"
    rows = to_dicts(job(spark, data_dir))
    assert_same_rows(
        [(row["trip_id"], row[actual]) for row in rows],
        sql_rows(f"SELECT trip_id, {actual} {trips_sql} AND held_out", data_dir),
    )
    assert all(0 < row[predicted] < math.inf for row in rows)
    if len(rows) >= 500:
        median_sql = (
            f"SELECT median({actual}::DOUBLE) AS m {trips_sql} AND NOT held_out"
        )
        [baseline] = sql_rows(median_sql, data_dir)
        mae = fmean(abs(float(row[actual]) - row[predicted]) for row in rows)
        assert mae <= share * fmean(
            abs(float(row[actual]) - baseline["m"]) for row in rows
        )


def test_trips_are_quoted_even_without_history(spark, small_data):
    trips = read_table(spark, small_data, "trips")
    for backtest in (quotes.backtest_durations, quotes.backtest_fares):
        with pytest.warns(UserWarning, match="no past trips"):
            predictions = backtest(trips, date(1900, 1, 1))
        assert min(row[-1] for row in predictions.collect()) > 0


def test_quotes_do_not_depend_on_held_out_fares(spark, small_data):
    trips = read_table(spark, small_data, "trips").filter("fare BETWEEN 1 AND 100")
    is_training = F.col("pickup_ts").cast("date") < models.FIRST_HELD_OUT_DAY
    perturbed_trips = trips.withColumn(
        "fare", F.col("fare") * F.when(is_training, 1).otherwise(3)
    )
    before, after = (
        dict(
            quotes.backtest_fares(df, models.FIRST_HELD_OUT_DAY).drop("fare").collect()
        )
        for df in (trips, perturbed_trips)
    )
    assert after == pytest.approx(before)


@pytest.mark.parametrize("data", ["medium_data", "large_data"])
def test_forecast_beats_seasonal_naive_and_mean_baselines(spark, request, data):
    data_dir = request.getfixturevalue(data)
    baselines_sql = f"""
        WITH counts AS (
            SELECT floor(pickup_lat * 10)::INT AS cell_y, floor(pickup_lon * 10)::INT AS cell_x,
                date_trunc('hour', pickup_ts) AS hour, count(DISTINCT trip_id) AS n
            FROM trips WHERE {sql.is_valid_point("pickup_")} AND pickup_ts >= DATE '2023-03-06' GROUP BY ALL)
        SELECT cell_y, cell_x, hour_start, sum(if(hour = hour_start, n, 0))::INT AS n_actual,
            sum(if(hour = hour_start - INTERVAL 7 DAY, n, 0))::INT AS last_week,
            sum(if(hour < DATE '2023-03-27', n, 0)) / 504 AS mean
        FROM counts, range(DATE '2023-03-27', DATE '2023-04-03', INTERVAL 1 HOUR) t(hour_start)
        GROUP BY cell_y, cell_x, hour_start HAVING mean >= 50 / 504"""
    forecast = to_dicts(models.demand_forecast(spark, data_dir))
    baselines = sql_rows(baselines_sql, data_dir)
    assert_same_rows(
        *([list(row.values())[:4] for row in rows] for rows in (forecast, baselines))
    )

    def compute_mse(rows, prediction_col):
        return fmean((row[prediction_col] - row["n_actual"]) ** 2 for row in rows)

    assert all(0 <= row["n_forecast"] < math.inf for row in forecast)
    assert compute_mse(forecast, "n_forecast") < min(
        compute_mse(baselines, "last_week"), compute_mse(baselines, "mean")
    )


@pytest.mark.parametrize(
    ("data", "least_area"), [("medium_data", 0.6), ("large_data", 0.68)]
)
def test_risk_ranks_unmatched_requests_higher(spark, request, data, least_area):
    rows = to_dicts(models.unmatched_risk_model(spark, request.getfixturevalue(data)))
    assert len({row["round_id"] for row in rows}) == 10
    assert all(0 <= row["risk"] <= 1 for row in rows)
    matched_risks = sorted(row["risk"] for row in rows if not row["unmatched"])
    unmatched_ranks = [
        (
            bisect_left(matched_risks, row["risk"])
            + bisect_right(matched_risks, row["risk"])
        )
        / 2
        for row in rows
        if row["unmatched"]
    ]
    assert fmean(unmatched_ranks) / len(matched_risks) >= least_area


def test_risk_does_not_depend_on_held_out_log_entries(spark, odd_data):
    *feeds, log = read_tables(
        spark, odd_data, "ride_requests", "cab_pings", "assignment_log"
    )
    scores = risk.backtest_risk(*feeds, log).select("request_id", "risk")
    scores_without_labels = risk.backtest_risk(
        *feeds, log.join(scores, "request_id", "left_anti")
    )
    risks = dict(scores_without_labels.select("request_id", "risk").collect())
    assert risks == pytest.approx(dict(scores.collect()))


def test_cab_stands_are_near_assigned_pickups(spark, medium_data):
    pickups = {
        row["request_id"]: row for row in sql_rows(f"FROM {sql.REQUESTS}", medium_data)
    }
    rows = to_dicts(models.cab_stand_clusters(spark, medium_data))
    assert sorted(row["request_id"] for row in rows) == sorted(pickups)
    single_stand_sse = 0
    for area_rows in brute_force.group_by(rows, "area_y", "area_x").values():
        centroids = {
            (row["stand_no"], row["stand_lat"], row["stand_lon"]) for row in area_rows
        }
        stands = [
            dict(zip(("ping_id", "lat", "lon"), centroid)) for centroid in centroids
        ]
        assert len({stand["ping_id"] for stand in stands} & set(range(8))) == len(
            stands
        )
        points = [pickups[row["request_id"]] for row in area_rows]
        for row, pickup in zip(area_rows, points):
            [nearest] = brute_force.nearest(pickup, stands, 1)
            assert (row["stand_no"], row["dist_mm"]) == (
                nearest["ping_id"],
                nearest["dist_mm"],
            )
        mean = {axis: fmean(point[axis] for point in points) for axis in ("lat", "lon")}
        single_stand_sse += sum(
            brute_force.distance_mm(mean, point) ** 2 for point in points
        )
    assert sum(row["dist_mm"] ** 2 for row in rows) <= 0.25 * single_stand_sse


def test_injected_faults_are_detected_and_classified(spark, medium_data):
    trips = read_table(spark, medium_data, "trips").distinct()
    profile = TripProfile.fit(trips)
    scores = profile.score(trips)
    assert scores.filter("fault IS NOT NULL").count() < 0.1 * trips.count()

    candidates = trips.join(scores, "trip_id").filter("trip_distance > 2 AND fare > 0")
    [normal_trip] = to_dicts(candidates.orderBy("score", "trip_id").limit(1))
    cases = [
        (None, {}),
        ("position", {"dropoff_lat": normal_trip["dropoff_lat"] / 2}),
        ("position", {"pickup_lat": 0.0, "pickup_lon": 0.0}),
        ("clock", {"dropoff_ts": normal_trip["dropoff_ts"] + timedelta(hours=23)}),
        ("clock", {"dropoff_ts": normal_trip["pickup_ts"]}),
        ("meter", {"trip_distance": normal_trip["trip_distance"] * 100}),
        ("meter", {"total": normal_trip["total"] + Decimal(5)}),
    ]
    rows = [
        {**normal_trip, **overrides, "trip_id": i}
        for i, (_, overrides) in enumerate(cases)
    ]
    assert_same_rows(
        profile.score(table(spark, rows, SCHEMAS["trips"])).select("trip_id", "fault"),
        [(i, fault) for i, (fault, _) in enumerate(cases)],
    )


def test_edge_case_trips_all_get_finite_scores(spark, odd_data):
    rows = to_dicts(models.trip_anomaly_scores(spark, odd_data))
    assert len(rows) == len(sql_rows("SELECT DISTINCT trip_id FROM trips", odd_data))
    assert all(0 <= row["score"] < math.inf for row in rows)
