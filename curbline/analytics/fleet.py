"""Reports on fleet activity, derived from cab pings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbline.dispatch import records
from curbline.functions.clock import round_id
from curbline.functions.geo import distance_mm, map_area, point
from curbline.operators.ordered import (
    RunningAggregate,
    max_before,
    with_running_aggregates,
)
from curbline.session import estimate_sort_partitions
from curbline.sources.pool import flatten_location

# 2**13 buckets give a standard error of about 1.1%.
SKETCH_BITS = 13


def cab_tracks(pings: DataFrame, top_speed_m_per_s: int = 50) -> DataFrame:
    """Count each cab's pings and implausibly fast legs, and sum the distance of the other legs."""
    position_cols = ["sent_at", "ping_id", "lat", "lon"]
    positions = (
        records.filter_bookable_pings(pings)
        .select("cab_id", *position_cols)
        .dropna(subset=["sent_at"])
        .distinct()
    )
    leg_mm = distance_mm("last.lat", "last.lon", "lat", "lon")
    legs = with_running_aggregates(
        positions,
        ["cab_id"],
        position_cols[:2],
        last=max_before(F.struct(*position_cols)),
    ).select(
        "cab_id",
        F.when(F.col("last").isNotNull(), leg_mm).alias("leg_mm"),
        (F.unix_micros("sent_at") - F.unix_micros("last.sent_at")).alias("leg_micros"),
    )
    # One metre per second equals one micrometre per microsecond.
    max_leg_micrometres = F.col("leg_micros").cast("decimal(20,0)") * top_speed_m_per_s
    is_jump = F.col("leg_mm") * 1_000 > max_leg_micrometres
    return legs.groupBy("cab_id").agg(
        F.count("*").alias("n_pings"),
        F.count_if(is_jump).alias("n_jumps"),
        F.sum(F.when(~is_jump, F.col("leg_mm")).otherwise(0)).alias("path_mm"),
    )


def latest_available_positions(
    pool: DataFrame, pings: DataFrame, log: DataFrame
) -> DataFrame:
    """Return a pool of each cab's latest unassigned position, with an ``n_superseded`` count."""
    # Reuse one shuffle on ping_id to drop duplicates, pings already in the pool and assigned pings.
    num_partitions, assigned_ids = (
        estimate_sort_partitions(pool, pings, log),
        log.select("ping_id").distinct(),
    )
    pool, pings, assigned_ids = (
        df.repartition(num_partitions, "ping_id") for df in (pool, pings, assigned_ids)
    )
    existing = records.filter_bookable_pings(flatten_location(pool))
    existing, incoming = (
        df.join(assigned_ids.hint("shuffle_hash"), "ping_id", "left_anti")
        for df in (existing, records.new_pings(pings, pool.hint("shuffle_hash")))
    )
    available = existing.unionByName(incoming)
    return (
        available.groupBy("cab_id")
        .agg(
            F.max(F.struct("ts", "ping_id", point().alias("cab_location"))).alias(
                "newest"
            ),
            (F.count("*") - 1).alias("n_superseded"),
        )
        .select(
            "newest.ping_id",
            "newest.ts",
            "cab_id",
            "newest.cab_location",
            "n_superseded",
        )
    )


def approx_active_cabs(pings: DataFrame) -> DataFrame:
    """Estimate each area's distinct cabs, per round and cumulatively, using HLL sketches."""
    # Hash the id because the sketch ignores empty strings.
    sketches = (
        records.filter_bookable_pings(pings)
        .groupBy(*map_area(), round_id())
        .agg(F.hll_sketch_agg(F.xxhash64("cab_id"), SKETCH_BITS).alias("cabs"))
    )
    preceding_union = RunningAggregate(F.col("cabs"), F.hll_union_agg, _merge_sketches)
    cumulative_sketch = _merge_sketches(F.col("cabs"), F.col("earlier"))
    return with_running_aggregates(
        sketches, ["area_y", "area_x"], ["round_id"], earlier=preceding_union
    ).select(
        "area_y",
        "area_x",
        "round_id",
        F.hll_sketch_estimate("cabs").alias("n_cabs"),
        F.hll_sketch_estimate(cumulative_sketch).alias("n_cabs_so_far"),
    )


def _merge_sketches(one: Column, other: Column) -> Column:
    """Merge two HLL sketches, skipping empty ones as a union over no rows has a different size."""
    one, other = (
        F.when(F.hll_sketch_estimate(sketch) > 0, sketch) for sketch in (one, other)
    )
    return F.coalesce(F.hll_union(one, other), one, other)
