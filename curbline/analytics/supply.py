"""Reports on cab supply and request coverage."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbline.dispatch import records
from curbline.functions.clock import MICROS_PER_SECOND, round_id
from curbline.functions.geo import NEARBY_MM, SearchGrid, distance_mm, map_cell
from curbline.operators.nearest import (
    CANDIDATES,
    Search,
    TickWindow,
    nearest_join,
    nearest_lists,
)
from curbline.operators.patches import PatchJoin
from curbline.operators.radius import radius_join
from curbline.operators.skew import lookup_join, salted_pair_join
from curbline.session import write_out


def neighbour_lists(
    pickups: DataFrame, positions: DataFrame, radius_mm: int = NEARBY_MM
) -> DataFrame:
    """Return all positions within the radius of each request as parallel arrays, nearest first."""
    pickups = pickups.select("request_id", "lat", "lon").distinct()
    neighbours = (
        radius_join(pickups, positions, radius_mm)
        .groupBy("request_id")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("dist_mm", "ping_id", "cab_id"))
            ).alias("hits")
        )
    )
    hits = F.coalesce("hits", F.array())
    return pickups.join(neighbours, "request_id", "left").select(
        "request_id",
        F.size(hits).cast("long").alias("n_hits"),
        hits["ping_id"].alias("ping_ids"),
        hits["cab_id"].alias("cab_ids"),
    )


def aggregate_stops(positions: DataFrame, radius_mm: int = NEARBY_MM) -> DataFrame:
    """Pre-aggregate positions by coordinates, for :func:`nearby_supply` with the same radius.

    ``cab_id`` is retained only where a single search could find the cab at multiple points. Other
    cabs are just counted in ``n_lone``, which reduces a station full of cabs to a few rows.
    """
    cells = SearchGrid(radius_mm).covering_cells()
    stops = positions.groupBy("lat", "lon", "cab_id").agg(
        F.min("ping_id").alias("ping_id"), F.count("*").alias("n_pings")
    )
    exclusive_cell_counts = (
        stops.withColumn("cell", F.explode(cells))
        .groupBy("cab_id", "cell")
        .agg(F.min("ping_id").alias("ping_id"), F.count("*").alias("n_stops"))
        .filter("n_stops = 1")
        .groupBy("ping_id")
        .agg(F.count("*").alias("n_cells"))
    )
    return (
        stops.join(exclusive_cell_counts, "ping_id", "left")
        .withColumn("lone", F.col("n_cells").eqNullSafe(F.size(cells)))
        .groupBy("lat", "lon", F.when(~F.col("lone"), F.col("cab_id")).alias("cab_id"))
        .agg(
            F.min("ping_id").alias("ping_id"),
            F.sum("n_pings").alias("n_pings"),
            F.count_if("lone").alias("n_lone"),
        )
    )


def nearby_supply(
    pickups: DataFrame, stops: DataFrame, radius_mm: int = NEARBY_MM
) -> DataFrame:
    """Return the ping count, distinct cab count and nearest distance within each request's radius.

    ``stops`` comes from :func:`aggregate_stops`. Stops in range of every request in a patch are
    counted once per patch; only stops near the radius boundary are counted per request.
    """
    pickups = pickups.select("request_id", "lat", "lon").distinct()
    patch_join = PatchJoin(pickups, stops, radius_mm)
    candidates = write_out(patch_join.around)
    interior = candidates.filter("whole")
    counted_cabs = (
        interior.select("patch", "cab_id", F.lit(True).alias("counted"))
        .dropna()
        .distinct()
    )
    boundary = lookup_join(
        candidates.filter("NOT whole"), counted_cabs, ["patch", "cab_id"], "ping_id"
    )
    boundary = write_out(
        boundary.withColumn(
            "cab_id", F.when(F.col("counted").isNull(), F.col("cab_id"))
        )
    )

    def count_supply(df: DataFrame, key: str, output_col: str) -> DataFrame:
        n_cabs = (F.sum("n_lone") + F.count_distinct("cab_id")).alias("n_cabs")
        n_pings = F.sum("n_pings").alias("n_pings")
        return df.groupBy(key).agg(F.struct(n_pings, n_cabs).alias(output_col))

    targets = candidates.selectExpr(
        "ping_id", "target_lat AS lat", "target_lon AS lon"
    ).distinct()
    nearest = nearest_lists(
        patch_join.members, write_out(targets), Search(k=1, max_mm=radius_mm)
    )
    return (
        lookup_join(
            patch_join.members,
            count_supply(interior, "patch", "shared"),
            ["patch"],
            "request_id",
        )
        .join(
            count_supply(patch_join.measured(boundary), "request_id", "own"),
            "request_id",
            "left",
        )
        .join(nearest.select("request_id", "hits"), "request_id")
        .selectExpr(
            "request_id",
            *(
                f"nvl(shared.{name}, 0) + nvl(own.{name}, 0) AS {name}"
                for name in ("n_pings", "n_cabs")
            ),
            "get(hits, 0).dist_mm AS nearest_mm",
        )
    )


def coverage_gaps(
    pickups: DataFrame, positions: DataFrame, radius_mm: int = NEARBY_MM
) -> DataFrame:
    """Return requests with no position within the radius, each with its nearest position if any."""
    nearest = nearest_lists(pickups, positions, Search(k=1)).withColumn(
        "hit", F.get("hits", 0)
    )
    gaps = nearest.filter(F.col("hit").isNull() | (F.col("hit.dist_mm") > radius_mm))
    return gaps.select("request_id", "hit.ping_id", "hit.cab_id", "hit.dist_mm")


def nearest_fresh_pings(
    requests: DataFrame,
    pings: DataFrame,
    max_age_seconds: int = 5,
    k: int = CANDIDATES,
    carry: Sequence[str] | None = None,
) -> DataFrame:
    """Rank each request's nearest pings among those received up to ``max_age_seconds`` before it.

    Time is bucketed into slots of ``max_age_seconds``. A ping can only be fresh in its own slot and
    the next, so it is replicated to just those two and the history can be of any length. See
    :class:`~curbline.operators.nearest.Search` for ``carry``.
    """
    slot = round_id(seconds=max_age_seconds)
    ts_micros = F.unix_micros("ts")
    probes = records.filter_valid_points(requests).select(
        "request_id",
        "lat",
        "lon",
        slot.alias("slot"),
        (ts_micros - max_age_seconds * MICROS_PER_SECOND).alias("oldest"),
        ts_micros.alias("newest"),
    )
    targets = (
        records.filter_bookable_pings(pings)
        .withColumn("slot", F.explode(F.array(slot, slot + 1)))
        .select("ping_id", "cab_id", "lat", "lon", "slot", ts_micros.alias("arrived"))
    )
    time_window = TickWindow("arrived", "oldest", "newest")
    return nearest_join(
        probes, targets, Search(k, scope=["slot"], window=time_window, carry=carry)
    )


def distance_matrix(requests: DataFrame, pings: DataFrame) -> DataFrame:
    """Compute the distance from every request to every ping in the same round and map cell.

    The result is a full matrix per cell. Skewed cells are salted into many small blocks.
    """
    key_exprs = [round_id(), *map_cell()]
    riders = records.filter_valid_points(requests).select(
        *key_exprs, "request_id", "lat", "lon"
    )
    cabs = records.filter_valid_points(pings).select(
        *key_exprs,
        "ping_id",
        "cab_id",
        F.col("lat").alias("cab_lat"),
        F.col("lon").alias("cab_lon"),
    )
    join_keys = ["round_id", "cell_y", "cell_x"]
    pairs = salted_pair_join(
        riders.distinct(), cabs.distinct(), join_keys, ("request_id", "ping_id")
    )
    dist_mm = distance_mm("lat", "lon", "cab_lat", "cab_lon").alias("dist_mm")
    return pairs.select("request_id", "ping_id", "round_id", "cab_id", dist_mm)


def supply_and_demand(
    pings: DataFrame, requests: DataFrame, log: DataFrame
) -> DataFrame:
    """Count distinct cabs, requests and unmatched requests per map cell."""
    cabs = records.filter_bookable_pings(pings).select(*map_cell(), "cab_id").distinct()
    riders = records.with_matched(
        records.filter_valid_points(requests).select(*map_cell(), "request_id"), log
    )
    return (
        cabs.unionByName(riders, allowMissingColumns=True)
        .groupBy("cell_y", "cell_x")
        .agg(
            F.count("cab_id").alias("n_cabs"),
            F.count("request_id").alias("n_requests"),
            F.count_if(~F.col("matched")).alias("n_unmatched"),
        )
        .withColumn("requests_per_cab", F.try_divide("n_requests", "n_cabs"))
    )
