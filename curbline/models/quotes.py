"""Predict trip duration and fare from features available at booking time.

Time of day and tariff have multiplicative effects on duration and fare, so both use log-linear
models. These train in one pass over the history and are fairly robust to outlier meter readings.
"""

import warnings
from dataclasses import dataclass
from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbline.analytics.trips import duration_micros, trip_distance_mm
from curbline.functions.clock import MICROS_PER_SECOND, floor_div
from curbline.session import materialize

MAX_TRIP_MM = 100_000_000
MAX_TRIP_SECONDS = 10_800
MAX_FARE = 500

# Approximate urban rates, used only as a fallback when there is no training data.
SECONDS_PER_KM = 180
FARE_PER_KM = 2.5

# Large enough to limit collisions among about forty features, small enough for the one-pass solver.
NUM_HASH_FEATURES = 512


@dataclass(frozen=True)
class TripModel:
    """A fitted log-linear model of a positive target, such as trip duration or fare."""

    pipeline: PipelineModel
    log_range: tuple[float, float]

    @classmethod
    def fit(
        cls, trips: DataFrame, target: str, categorical_cols: tuple[str, ...] = ()
    ) -> "TripModel":
        """Regress log ``target`` on ``dist_mm``, ``pickup_ts`` and the categorical columns."""
        examples = _with_features(trips).withColumn(
            "label", F.log(F.col(target).cast("double"))
        )
        log_range = tuple(examples.agg(F.min("label"), F.max("label")).first())
        if log_range[0] is None:
            raise ValueError("there are no trips to learn from")
        categorical_cols = ["_hour", "_weekday", *categorical_cols]
        hasher = FeatureHasher(
            numFeatures=NUM_HASH_FEATURES,
            inputCols=["_log_km", "_root_km", *categorical_cols],
            categoricalCols=categorical_cols,
            outputCol="features",
        )
        regression = LinearRegression(solver="normal", regParam=1e-3)
        return cls(Pipeline(stages=[hasher, regression]).fit(examples), log_range)

    def predict(self, trips: DataFrame, output_col: str) -> DataFrame:
        """Add the prediction as ``output_col``, clipped to the target range seen in training."""
        log_min, log_max = map(F.lit, self.log_range)
        predicted = F.exp(F.least(F.greatest("prediction", log_min), log_max)).alias(
            output_col
        )
        return self.pipeline.transform(_with_features(trips)).select(
            *trips.columns, predicted
        )


def backtest_durations(trips: DataFrame, learn_before: date) -> DataFrame:
    """Train on plausible trips before ``learn_before`` and predict durations from that date on."""
    actual_s = floor_div(duration_micros(), MICROS_PER_SECOND).alias("actual_s")
    valid_trips = _filter_plausible_trips(trips, actual_s).filter(
        F.col("actual_s").between(1, MAX_TRIP_SECONDS)
    )
    train, test = _train_test_split(valid_trips, learn_before)
    if train.isEmpty():
        predicted = test.withColumn("predicted_s", _baseline_estimate(SECONDS_PER_KM))
    else:
        predicted = TripModel.fit(train, "actual_s").predict(test, "predicted_s")
    return predicted.select("trip_id", "actual_s", "predicted_s")


def backtest_fares(trips: DataFrame, learn_before: date) -> DataFrame:
    """Train on plausible trips before ``learn_before`` and predict fares from that date on."""
    has_valid_fare = (F.col("fare") > 0) & (F.col("fare") <= MAX_FARE)
    train, test = _train_test_split(
        _filter_plausible_trips(trips.filter(has_valid_fare), "fare", "rate_code"),
        learn_before,
    )
    if train.isEmpty():
        quoted = test.withColumn("quoted_fare", _baseline_estimate(FARE_PER_KM))
    else:
        quoted = TripModel.fit(train, "fare", ("rate_code",)).predict(
            test, "quoted_fare"
        )
    return quoted.select("trip_id", "fare", "quoted_fare")


def _baseline_estimate(per_km: float) -> Column:
    warnings.warn(
        f"no past trips to learn from; using a flat {per_km} per km", stacklevel=3
    )
    return (F.col("dist_mm") / 1e6 + 1) * per_km


def _filter_plausible_trips(trips: DataFrame, *columns: Column | str) -> DataFrame:
    dist_mm = trip_distance_mm().alias("dist_mm")
    with_distance = trips.select("trip_id", "pickup_ts", dist_mm, *columns)
    return with_distance.filter(F.col("dist_mm").between(1, MAX_TRIP_MM))


def _train_test_split(
    trips: DataFrame, cutoff_date: date
) -> tuple[DataFrame, DataFrame]:
    trips = materialize(trips.distinct())
    is_train = F.col("pickup_ts").cast("date") < cutoff_date
    return trips.filter(is_train), trips.filter(~is_train)


def _with_features(trips: DataFrame) -> DataFrame:
    km = F.col("dist_mm") / 1e6
    return trips.withColumns(
        {
            "_log_km": F.log1p(km),
            "_root_km": F.sqrt(km),
            "_hour": F.hour("pickup_ts"),
            "_weekday": F.weekday("pickup_ts"),
        }
    )
