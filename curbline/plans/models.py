"""Jobs that train models on earlier records and apply them to the remaining data."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from curbline.models import forecast, quotes, risk, stands
from curbline.models.anomalies import TripProfile
from curbline.plans import inputs
from curbline.sources.tables import read_table, read_tables

FIRST_DAY = date(2023, 3, 6)
LEARNING_WEEKS = 3
FIRST_HELD_OUT_DAY = FIRST_DAY + timedelta(weeks=LEARNING_WEEKS)


def trip_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict trip durations so that dispatch can estimate when each cab becomes available."""
    return quotes.backtest_durations(
        read_table(spark, data_dir, "trips"), FIRST_HELD_OUT_DAY
    )


def fare_quote_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict fares from features available at booking time."""
    return quotes.backtest_fares(
        read_table(spark, data_dir, "trips"), FIRST_HELD_OUT_DAY
    )


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast next week's hourly pickups for each high-demand grid cell."""
    trips = read_table(spark, data_dir, "trips")
    return forecast.forecast_next_week(trips, FIRST_DAY, LEARNING_WEEKS)


def unmatched_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the latest requests by their risk of going unmatched."""
    return risk.backtest_risk(
        *read_tables(spark, data_dir, "ride_requests", "cab_pings", "assignment_log")
    )


def cab_stand_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster pickups into up to eight cab stands per area and find each request's nearest stand."""
    pickups = inputs.read_pickups(spark, data_dir).distinct()
    return stands.with_nearest_stand(pickups, stands.place_stands(pickups)).drop(
        "lat", "lon"
    )


def trip_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a baseline trip profile and score each trip for meter, clock and position anomalies."""
    trips = read_table(spark, data_dir, "trips").distinct()
    return TripProfile.fit(trips).score(trips)
