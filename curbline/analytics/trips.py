"""Reports on recorded trips."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbline.functions.clock import (
    MICROS_PER_SECOND,
    ntz_to_micros,
    micros_to_ntz,
    floor_div,
)
from curbline.functions.geo import (
    checked_distance_mm,
    is_valid_point,
    map_area,
    map_cell,
)
from curbline.operators.ordered import OrderedScan, max_before

PICKUP = ("pickup_lat", "pickup_lon")
DROPOFF = ("dropoff_lat", "dropoff_lon")
CHARGES = ("fare", "extra", "mta_tax", "tip", "tolls", "surcharge")

MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND


def trip_distance_mm() -> Column:
    """Return the straight-line pickup-to-drop-off distance, or null if either point is invalid."""
    return checked_distance_mm(*PICKUP, *DROPOFF)


def duration_micros() -> Column:
    """Return the trip duration in microseconds, based on the meter's wall-clock timestamps."""
    return ntz_to_micros("dropoff_ts") - ntz_to_micros("pickup_ts")


def fare_discrepancy() -> Column:
    """Return ``total`` minus the sum of its six component charges, which should be zero."""
    return F.col("total") - sum(map(F.col, CHARGES[1:]), F.col(CHARGES[0]))


def trip_flows(trips: DataFrame) -> DataFrame:
    """Count trips per origin-destination cell pair, with each pair's share of its origin total."""
    flows = (
        trips.filter(is_valid_point(*PICKUP) & is_valid_point(*DROPOFF))
        .select(
            "trip_id", *map_cell(*PICKUP, name="from"), *map_cell(*DROPOFF, name="to")
        )
        .distinct()
        .groupBy("from_y", "from_x", "to_y", "to_x")
        .agg(F.count("*").alias("n_trips"))
    )
    # Each window partition has just one row per destination cell, regardless of trip volume.
    origin_total = F.expr("sum(n_trips) OVER (PARTITION BY from_y, from_x)")
    return flows.withColumn("share", F.col("n_trips") / origin_total)


def cab_shifts(trips: DataFrame, rest_hours: int = 4) -> DataFrame:
    """Sessionize each cab's trips into shifts and sum the empty distance between a shift's trips.

    A gap longer than ``rest_hours`` starts a new shift.
    """
    valid_trips = (
        trips.filter(
            F.col("cab_id").isNotNull() & (F.col("dropoff_ts") >= F.col("pickup_ts"))
        )
        .select("cab_id", "trip_id", "pickup_ts", "dropoff_ts", *PICKUP, *DROPOFF)
        .distinct()
    )
    scan = OrderedScan(["cab_id"], ["pickup_ts", "trip_id"])
    trips_with_previous = scan.add(
        scan.cut(valid_trips),
        free_since=max_before(F.col("dropoff_ts")),
        last=max_before(F.struct("pickup_ts", "trip_id", *DROPOFF)),
    )
    gap_micros = ntz_to_micros("pickup_ts") - ntz_to_micros("free_since")
    starts_shift = F.col("free_since").isNull() | (
        gap_micros > rest_hours * MICROS_PER_HOUR
    )
    empty_leg_mm = checked_distance_mm("last.dropoff_lat", "last.dropoff_lon", *PICKUP)
    flagged = trips_with_previous.withColumns(
        {
            "opens": F.when(starts_shift, F.col("pickup_ts")),
            "empty_mm": F.when(~starts_shift, empty_leg_mm),
        }
    )
    return (
        scan.add(flagged, opened=max_before(F.col("opens")))
        .groupBy("cab_id", F.coalesce("opens", "opened").alias("shift_start"))
        .agg(
            F.max("dropoff_ts").alias("shift_end"),
            F.count("*").alias("n_trips"),
            F.zeroifnull(F.sum("empty_mm")).alias("empty_mm"),
        )
    )


def active_trips_timeline(
    trips: DataFrame, step_minutes: int = 15, max_trip_hours: int = 24
) -> DataFrame:
    """Count active trips and their distinct cabs by pickup area, every ``step_minutes``."""
    step_micros = step_minutes * 60 * MICROS_PER_SECOND
    spans = (
        trips.filter(is_valid_point(*PICKUP))
        .filter(duration_micros().between(1, max_trip_hours * MICROS_PER_HOUR))
        .select(
            "trip_id",
            "cab_id",
            *map_area(*PICKUP),
            (floor_div(ntz_to_micros("pickup_ts") - 1, step_micros) + 1).alias(
                "first_mark"
            ),
            floor_div(ntz_to_micros("dropoff_ts") - 1, step_micros).alias("last_mark"),
        )
        .filter(F.col("first_mark") <= F.col("last_mark"))
        .distinct()
    )
    return (
        spans.withColumn("mark_ts", F.explode(F.sequence("first_mark", "last_mark")))
        .groupBy("area_y", "area_x", "mark_ts")
        .agg(F.count("*").alias("n_trips"), F.count_distinct("cab_id").alias("n_cabs"))
        .withColumn("mark_ts", micros_to_ntz(F.col("mark_ts") * step_micros))
    )


def fare_totals(trips: DataFrame) -> DataFrame:
    """Roll up exact fare sums and mismatched-total counts by day and vendor, by day, and overall.

    ``grain`` distinguishes a subtotal from a group whose date or vendor is null.
    """
    amount_cols = ("fare", "tip", "total")
    deduplicated = trips.select(
        "trip_id",
        F.col("pickup_ts").cast("date").alias("pickup_date"),
        "vendor_id",
        *amount_cols,
        (fare_discrepancy() != 0).alias("mismatched"),
    ).distinct()
    grain = (
        F.when(F.grouping("pickup_date") == 1, "all")
        .when(F.grouping("vendor_id") == 1, "day")
        .otherwise("vendor")
    )
    # A rollup of empty input has no grand total, so add a dummy row that affects no aggregate.
    dummy_row = trips.sparkSession.sql("SELECT bigint(NULL) AS trip_id")
    groups = deduplicated.unionByName(dummy_row, allowMissingColumns=True).rollup(
        "pickup_date", "vendor_id"
    )
    totals = groups.agg(
        F.count("trip_id").alias("n_trips"),
        *(
            F.zeroifnull(F.sum(name)).cast("decimal(20,2)").alias(f"{name}_sum")
            for name in amount_cols
        ),
        F.count_if("mismatched").alias("n_mismatched"),
        grain.alias("grain"),
    )
    return totals.filter("n_trips > 0 OR grain = 'all'").select(
        "grain", *totals.columns[:-1]
    )
