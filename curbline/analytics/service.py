"""Rider service quality metrics, derived from the assignment log."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbline.dispatch import records
from curbline.functions.clock import millis_between, round_id
from curbline.functions.geo import NEARBY_MM, checked_distance_mm, map_area
from curbline.operators.nearest import Search, nearest_lists
from curbline.operators.ordered import (
    as_of_join,
    sum_before,
    top_rows,
    with_running_aggregates,
)
from curbline.operators.skew import lookup_join


def latest_assignments(log: DataFrame, count: int = 5) -> DataFrame:
    """Return the most recent log entries, ranked from 1, with their location structs flattened."""
    entries = log.select(
        "entry_id", "request_id", "ts", "cust_id", "cab_id", *records.flatten_points()
    )
    return top_rows(
        entries, count, F.desc("ts"), F.desc("request_id"), F.desc("entry_id")
    )


def assignment_regret(log: DataFrame, pings: DataFrame) -> DataFrame:
    """Compute how much farther each assigned cab was than the nearest ping in the same round.

    Entries without a valid pickup distance are excluded.
    """
    entries = records.entries_with_distance(log).select(
        "entry_id", round_id(), "dist_mm", "cust_pickup_location.*"
    )
    positions = records.filter_bookable_pings(pings).select(
        "ping_id", round_id(), "lat", "lon"
    )
    nearest = F.get("hits", 0)
    return nearest_lists(
        entries, positions, Search(1, "entry_id", scope=["round_id"])
    ).select(
        "entry_id",
        "round_id",
        "dist_mm",
        nearest["ping_id"].alias("best_ping_id"),
        nearest["dist_mm"].alias("best_mm"),
        (F.col("dist_mm") - nearest["dist_mm"]).alias("regret_mm"),
    )


def assignment_staleness(log: DataFrame, pings: DataFrame) -> DataFrame:
    """Return the cab's latest ping as of each log entry, with its age and position drift."""
    entries = log.select("entry_id", "ts", "cab_id", "cab_location")
    positions = records.filter_bookable_pings(pings).select(*records.PING_COLUMNS)
    drift = checked_distance_mm(
        "cab_location.lat", "cab_location.lon", "last.lat", "last.lon"
    )
    return as_of_join(
        entries, positions, ["cab_id"], "ts", ("entry_id", "ping_id"), "last"
    ).select(
        "entry_id",
        F.col("last.ping_id").alias("last_ping_id"),
        millis_between("last.ts", "ts").alias("age_ms"),
        drift.alias("drift_mm"),
    )


def pickup_distance_report(
    log: DataFrame, percents: Sequence[int] = (50, 90)
) -> DataFrame:
    """Compute exact nearest-rank percentiles of the cab-to-rider distance per round.

    Ranks come from a distributed running count, so no task has to hold all of a round's distances.
    """
    entries = log.select(round_id(), records.pickup_distance_mm().alias("dist_mm"))
    totals = entries.groupBy("round_id").agg(
        F.count("*").alias("n_entries"),
        F.count("dist_mm").alias("n_measured"),
        F.count_if(F.col("dist_mm") <= NEARBY_MM).alias("n_within_400m"),
        F.max("dist_mm").alias("max_mm"),
    )
    histogram = entries.groupBy("round_id", "dist_mm").agg(
        F.count("dist_mm").alias("n")
    )
    ranked = with_running_aggregates(
        histogram, ["round_id"], ["dist_mm"], n_nearer=sum_before(F.col("n"))
    )
    scaled_rank = (F.col("n_nearer") + F.col("n")) * 100
    percentiles = {
        f"p{percent}_mm": F.when(
            scaled_rank >= F.col("n_measured") * percent, F.col("dist_mm")
        )
        for percent in percents
    }
    return (
        lookup_join(ranked, totals, ["round_id"], "dist_mm")
        .groupBy(*totals.columns)
        .agg(*(F.min(value).alias(name) for name, value in percentiles.items()))
        .select(
            "round_id",
            "n_entries",
            "n_measured",
            "n_within_400m",
            *percentiles,
            "max_mm",
        )
    )


def approx_pickup_quantiles(
    log: DataFrame, percents: Sequence[int] = (50, 90, 99), accuracy: int = 1_000
) -> DataFrame:
    """Estimate pickup distance percentiles per area, with relative rank error ``<= 1/accuracy``."""
    fractions = [percent / 100 for percent in percents]
    percentile_map = F.map_from_arrays(F.lit(list(percents)), "values")
    return (
        records.entries_with_distance(log)
        .groupBy(*map_area("cust_pickup_location.lat", "cust_pickup_location.lon"))
        .agg(
            F.count("*").alias("n_entries"),
            F.percentile_approx("dist_mm", fractions, accuracy).alias("values"),
        )
        .select("*", F.explode(percentile_map).alias("pct", "dist_mm"))
        .select("area_y", "area_x", "pct", "n_entries", "dist_mm")
    )
