"""Reports on contention between requests for the same cabs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbline.functions.geo import NEARBY_MM
from curbline.operators.blocks import BLOCK
from curbline.operators.components import linked_components
from curbline.operators.matching import match_lists, with_blocks
from curbline.operators.nearest import CANDIDATES, Search, measure_load, nearest_lists
from curbline.operators.patches import PatchJoin
from curbline.operators.skew import lookup_join
from curbline.session import materialize, materialize_all, write_out

SWEEP_DEPTHS = (1, 3, 5, 10, 20)


def cab_contention(
    pickups: DataFrame, positions: DataFrame, k: int = CANDIDATES
) -> DataFrame:
    """Count each cab's pings, the requests it is a candidate for, and those that rank it first."""
    candidates = nearest_lists(pickups, positions, Search(k, carry=["cab_id"]))
    ranks = candidates.select(
        F.posexplode(F.array_distinct("hits.cab_id")).alias("place", "cab_id")
    )
    return (
        positions.select("cab_id", "ping_id")
        .unionByName(ranks, allowMissingColumns=True)
        .groupBy("cab_id")
        .agg(
            F.count("ping_id").alias("n_pings"),
            F.count("place").alias("n_listing"),
            F.count_if(F.col("place") == 0).alias("n_first"),
        )
    )


def depth_sweep(
    requests: DataFrame, pings: DataFrame, depths: Sequence[int] = SWEEP_DEPTHS
) -> DataFrame:
    """Compute matches and total pickup distance per round for each candidate list length ``k``.

    A single search is reused for all lengths. Matching runs independently per length and round.
    """
    load = measure_load(requests, pings, ["round_id"])
    pickups = requests.select("request_id", "ts", "lat", "lon", "round_id")
    blocks = with_blocks(pickups, ["round_id"], load.probes)
    search = Search(max(depths), scope=["round_id"], carry=["cab_id"])
    candidates = nearest_lists(blocks, pings, search, load)
    candidates = candidates.withColumn(
        "hits", F.arrays_zip(F.col("hits.cab_id"), F.col("hits.dist_mm"))
    )
    if BLOCK in blocks.columns:
        candidates = materialize(candidates)
    candidates_by_depth = candidates.withColumn(
        "k", F.explode(F.lit(sorted(set(depths))))
    )
    top_k = candidates_by_depth.withColumn("hits", F.slice("hits", 1, F.col("k")))
    return (
        match_lists(top_k, ["k", "round_id"], most_requests=load.probes)
        .groupBy("k", "round_id")
        .agg(
            F.count("*").alias("n_requests"),
            F.count("hit").alias("n_matched"),
            F.zeroifnull(F.sum("hit.dist_mm")).alias("total_mm"),
        )
    )


def contention_groups(
    requests: DataFrame, pings: DataFrame, radius_mm: int = NEARBY_MM
) -> DataFrame:
    """Group each round's requests into connected components linked by shared cabs in range.

    A group is identified by its lowest ``request_id``. Requests are never self-joined: rows with
    the same round and coordinates collapse into one site, and dense sites are searched together.
    """
    site_keys = ["round_id", "lat", "lon"]
    requests = requests.select(*site_keys, "request_id").distinct()
    pickups, stops = materialize_all(
        requests.groupBy(*site_keys).agg(
            F.min("request_id").alias("node"), F.count("*").alias("n")
        ),
        pings.groupBy(*site_keys).agg(
            F.min("ping_id").alias("stop"),
            F.min("cab_id").alias("cab_id"),
            (F.min("cab_id") != F.max("cab_id")).alias("shared"),
        ),
    )
    pickups, edges = _reachable_stops(pickups, stops, radius_mm)
    # The remaining cabs at a shared stop only need an edge to one of the pickups in range of it.
    shared_stops = (
        edges.filter("shared")
        .groupBy("stop")
        .agg(F.min("node").alias("node"))
        .join(stops.filter("shared").select("stop", *site_keys), "stop")
    )
    edge_cols = ["round_id", "node", "cab_id"]
    shared_edges = materialize(
        lookup_join(pings, shared_stops, site_keys, "ping_id", "inner").select(
            *edge_cols
        )
    )
    components = linked_components(
        edges.select(*edge_cols).union(shared_edges), "cab_id", ["round_id"]
    )

    labelled = materialize(pickups.join(components, "node"))
    groups = labelled.groupBy("component").agg(
        F.min("node").alias("group_id"), F.sum("n").alias("group_size")
    )
    sites = lookup_join(labelled, groups, ["component"], "node")
    return lookup_join(requests, sites, site_keys, "request_id").select(
        "request_id",
        "round_id",
        F.coalesce("group_id", "request_id").alias("group_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
    )


def _reachable_stops(
    pickups: DataFrame, stops: DataFrame, radius_mm: int
) -> tuple[DataFrame, DataFrame]:
    """Return the pickups with merged node ids, and the stops in range of each ``node``.

    If all pickups in a patch are in range of one stop, they are connected and merge into one node.
    """
    patch_join = PatchJoin(pickups, stops, radius_mm, ("node", "stop"), ["round_id"])
    candidates = write_out(patch_join.around)
    interior = candidates.filter("whole").withColumn("node", F.col("patch"))
    merged_patches = interior.select("patch", F.col("patch").alias("merged")).distinct()

    def remap_nodes(df: DataFrame) -> DataFrame:
        return df.withColumn("node", F.coalesce("merged", "node"))

    boundary = write_out(
        lookup_join(candidates.filter("NOT whole"), merged_patches, ["patch"], "stop")
    )
    columns = "round_id", "node", "cab_id", "stop", "shared"
    nodes, boundary_edges = materialize_all(
        remap_nodes(
            lookup_join(patch_join.members, merged_patches, ["patch"], "node")
        ).select(pickups.columns),
        remap_nodes(patch_join.measured(boundary)).select(*columns).distinct(),
    )
    return nodes, interior.select(*columns).union(boundary_edges)
