"""Forecast hourly pickups per map cell from a few weeks of history.

Most cells see only a handful of pickups in an hour, so their own history is mostly noise. The
baseline is the weekly seasonality of all cells, scaled to the cell's volume. The cell's own count
for each hour of the week is shrunk towards that baseline, more strongly when counts are small.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbline.analytics.trips import MICROS_PER_HOUR, PICKUP
from curbline.functions.clock import ntz_to_micros, micros_to_ntz, floor_div
from curbline.functions.geo import is_valid_point, map_cell
from curbline.session import materialize

HOURS_PER_WEEK = 168

# Weight of the global seasonality, as a pseudo-count of pickups per cell and hour of the week.
SEASONALITY_WEIGHT = 100


def forecast_next_week(
    trips: DataFrame,
    first_day: date,
    weeks: int = 3,
    min_pickups: int = 50,
    cells_per_degree: int = 10,
) -> DataFrame:
    """Train on ``weeks`` weeks starting at ``first_day`` and forecast each hour of the next week.

    Covers the cells with at least ``min_pickups`` in the training period. ``n_actual`` is returned
    for comparison and does not affect ``n_forecast``.
    """
    cell_keys = ["cell_y", "cell_x"]
    first_hour = (first_day - date(1970, 1, 1)).days * 24
    train_hours = weeks * HOURS_PER_WEEK
    hour = floor_div(ntz_to_micros("pickup_ts"), MICROS_PER_HOUR) - first_hour
    is_train = F.col("hour") < train_hours
    counts = materialize(
        trips.filter(is_valid_point(*PICKUP))
        .select("trip_id", *map_cell(*PICKUP, cells_per_degree), hour.alias("hour"))
        .filter(F.col("hour").between(0, train_hours + HOURS_PER_WEEK - 1))
        .distinct()
        .groupBy(*cell_keys, (F.col("hour") % HOURS_PER_WEEK).alias("slot"))
        .agg(
            F.count_if(is_train).alias("n_past"),
            F.count_if(~is_train).alias("n_actual"),
        )
    )

    # One row for each of the 168 hours of the week.
    seasonality = (
        counts.groupBy("slot")
        .agg(F.sum("n_past").alias("n"))
        .selectExpr("slot", "try_divide(n, sum(n) OVER ()) AS share")
    )
    cell_hours = (
        counts.groupBy(*cell_keys)
        .agg(F.sum("n_past").alias("volume"))
        .filter(F.col("volume") >= min_pickups)
        .withColumn(
            "slot",
            F.explode(F.sequence(F.lit(0).cast("long"), F.lit(HOURS_PER_WEEK - 1))),
        )
        .join(F.broadcast(seasonality), "slot", "left")
        .join(counts, [*cell_keys, "slot"], "left")
        .fillna(0, ["share", "n_past", "n_actual"])
    )
    expected = F.col("volume") * F.col("share")
    cell_adjustment = (F.col("n_past") + SEASONALITY_WEIGHT) / (
        expected + SEASONALITY_WEIGHT
    )
    hour_start = micros_to_ntz(
        (F.col("slot") + first_hour + train_hours) * MICROS_PER_HOUR
    )
    return cell_hours.select(
        *cell_keys,
        hour_start.alias("hour_start"),
        "n_actual",
        (expected * cell_adjustment / weeks).alias("n_forecast"),
    )
