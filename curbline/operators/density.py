"""Exact density clustering (DBSCAN) on the sphere, without enumerating neighbour pairs.

A dense group of n points has n^2 neighbour pairs, so every step uses a nearest-neighbour search
instead. Clusters are connected with the grid method of Gan and Tao ("DBSCAN Revisited", 2015):
points in a cube whose diagonal equals the radius are all neighbours, so only edges between nearby
cubes have to be found.
"""

import math
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbline.functions.geo import EARTH_RADIUS_MM, unit_vector
from curbline.operators.components import connected_components
from curbline.operators.nearest import Search, TickWindow, nearest_lists
from curbline.operators.skew import lookup_join
from curbline.session import materialize

# A cube's three coordinates are packed into one long, which sets the smallest usable radius.
CUBE_AXIS_BITS = 21
MIN_RADIUS_MM = 11_000
MAX_RADIUS_MM = 1_000_000_000


def density_clusters(
    points: DataFrame, id_col: str, radius_mm: int, min_points: int
) -> DataFrame:
    """Cluster valid points, returning ``id_col``, ``membership`` and ``cluster_id`` for each.

    A row is ``core`` if at least ``min_points`` rows, including itself, lie within the radius.
    Connected core rows form a cluster, identified by its lowest core id. Any other row within the
    radius of a core row is ``border`` and joins the nearest one's cluster. The rest are ``noise``.
    """
    if not MIN_RADIUS_MM <= radius_mm <= MAX_RADIUS_MM:
        raise ValueError(
            f"the radius must lie from {MIN_RADIUS_MM} to {MAX_RADIUS_MM} mm"
        )
    points = points.select(F.col(id_col).alias("id"), "lat", "lon")
    neighbour_search = Search(min_points, "id", "id", max_mm=radius_mm)
    with_counts = materialize(
        nearest_lists(points, points, neighbour_search).select(
            "id",
            "lat",
            "lon",
            _cube_id(radius_mm).alias("cube"),
            F.size("hits").alias("n_near"),
        )
    )
    is_core = F.col("n_near") >= min_points
    cores = with_counts.filter(is_core).drop("n_near")
    cores = materialize(
        lookup_join(cores, _cluster_cubes(cores, radius_mm), ["cube"], "id")
    )

    core_search = Search(1, "id", "id", max_mm=radius_mm)
    non_cores = nearest_lists(
        with_counts.filter(~is_core).select(*points.columns), cores, core_search
    )
    membership = F.when(F.size("hits") > 0, "border").otherwise("noise")
    return (
        cores.select("id", F.lit("core"), "cluster_id")
        .union(non_cores.select("id", membership, F.get("hits", 0)["cluster_id"]))
        .toDF(id_col, "membership", "cluster_id")
    )


def _pack_cube_id(x, y, z):
    return (x * 2**CUBE_AXIS_BITS + y) * 2**CUBE_AXIS_BITS + z


def _cube_id(radius_mm: int) -> Column:
    side = 2 * math.sin(radius_mm / EARTH_RADIUS_MM / 2) / math.sqrt(3)
    return _pack_cube_id(*(F.floor(axis / side) for axis in unit_vector()))


def _cluster_cubes(cores: DataFrame, radius_mm: int) -> DataFrame:
    """Assign a ``cluster_id`` to every ``cube`` that contains a core point."""
    locations = materialize(
        cores.groupBy("cube", "lat", "lon").agg(F.min("id").alias("id"))
    )
    cubes = locations.groupBy("cube").agg(F.min("id").alias("id"))
    components = connected_components(_find_cube_edges(locations, cubes, radius_mm))
    labelled = cubes.join(components.toDF("cube", "component"), "cube", "left")
    labelled = materialize(
        labelled.withColumn("component", F.coalesce("component", "cube"))
    )
    cluster_ids = labelled.groupBy("component").agg(F.min("id").alias("cluster_id"))
    return lookup_join(labelled, cluster_ids, ["component"], "id").select(
        "cube", "cluster_id"
    )


def _find_cube_edges(
    locations: DataFrame, cubes: DataFrame, radius_mm: int
) -> DataFrame:
    """Return cube pairs where a location in one is within the radius of a location in the other."""
    # The radius is under two cube sides. Using only positive offsets yields each pair once.
    offsets = [
        offset
        for shift in product(range(-2, 3), repeat=3)
        if (offset := _pack_cube_id(*shift)) > 0
    ]
    neighbour_cubes = (
        cubes.select("cube", F.explode(F.lit(offsets)).alias("step"))
        .select("cube", (F.col("cube") + F.col("step")).alias("other"))
        .join(cubes.select(F.col("cube").alias("other")), "other", "left_semi")
        .groupBy("cube")
        .agg(F.sort_array(F.collect_list("other")).alias("others"))
    )
    # Materialize the generated ids before use so that a task retry cannot change them.
    probes = materialize(
        lookup_join(locations, neighbour_cubes, ["cube"], "id", "inner")
        .select("cube", "lat", "lon", F.explode("others").alias("other"))
        .withColumn("probe_id", F.monotonically_increasing_id())
    )
    in_other_cube = TickWindow("cube", "other", "other")
    search = Search(1, "probe_id", "id", window=in_other_cube, max_mm=radius_mm)
    matched = nearest_lists(probes, locations, search).filter(F.size("hits") > 0)
    return matched.select(F.col("cube").alias("node"), "other").distinct()
