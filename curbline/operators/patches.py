"""A radius join that groups densely clustered probes to avoid most pairwise comparisons.

Probes are grouped into small spatial patches. A target well inside the radius of a patch's centre
is within the radius of all its probes, and is emitted once per patch. Only targets near the
boundary need a distance check against each probe.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbline.functions.geo import SearchGrid, distance_mm
from curbline.operators.radius import radius_join
from curbline.operators.skew import lookup_join, salted_pair_join
from curbline.session import materialize, materialize_with_aggregates

PATCHES_ACROSS = 16
# Rounding tolerance: the triangle inequality uses three distances, each rounded to a millimetre.
ROUNDING_MM = 2


class PatchJoin:
    """Patch-level radius join for deduplicated probes; see :func:`radius_join` for the arguments.

    Attributes:
        members: the probes with their ``patch`` id, which is the lowest probe id in the patch.
        around: the candidate targets of each ``patch``, with ``dist_mm`` from its centre, the
            patch's ``spread_mm``, and ``whole``, which is true if the target is guaranteed to be
            within the radius of every probe in the patch.
    """

    def __init__(
        self,
        probes: DataFrame,
        targets: DataFrame,
        radius_mm: int,
        row_ids: tuple[str, str] = ("request_id", "ping_id"),
        scope: Sequence[str] = (),
    ):
        self._radius_mm = radius_mm
        self._row_ids = row_ids
        self._scope = list(scope)
        # One cell can contain both longitudes 180 and -180, which must not share a bounding box.
        cell_cols = {
            "_cell": SearchGrid(radius_mm // PATCHES_ACROSS).cell(),
            "_east": F.col("lon") > 0,
        }
        probe_cells = probes.withColumns(cell_cols)
        keys = [*scope, *cell_cols]
        boxes = probe_cells.groupBy(*keys).agg(
            F.min(row_ids[0]).alias("patch"),
            *(F.min(axis).alias(f"min_{axis}") for axis in ("lat", "lon")),
            *(F.max(axis).alias(f"max_{axis}") for axis in ("lat", "lon")),
        )
        corner_distances = (
            distance_mm("lat", "lon", edge, "max_lon")
            for edge in ("min_lat", "max_lat")
        )
        is_single_point = F.expr("min_lat = max_lat AND min_lon = max_lon")
        spread = F.when(is_single_point, 0).otherwise(
            F.greatest(*corner_distances) + ROUNDING_MM
        )
        centre = {
            axis: F.expr(f"(min_{axis} + max_{axis}) / 2") for axis in ("lat", "lon")
        }
        patches, stats = materialize_with_aggregates(
            boxes.withColumns(centre).select(
                *keys, "patch", *centre, spread.alias("spread_mm")
            ),
            spread=F.max("spread_mm"),
        )
        members = lookup_join(
            probe_cells, patches.select(*keys, "patch"), keys, row_ids[0]
        )
        self.members = materialize(members.drop(*cell_cols))

        max_radius_mm = radius_mm + (stats.spread or 0)
        self.around = (
            radius_join(
                patches.drop(*cell_cols),
                targets,
                max_radius_mm,
                ("patch", row_ids[1]),
                scope,
            )
            .filter(F.col("dist_mm") - F.col("spread_mm") <= radius_mm)
            .withColumn("whole", F.col("dist_mm") + F.col("spread_mm") <= radius_mm)
            .drop("lat", "lon")
        )

    def measured(self, candidates: DataFrame) -> DataFrame:
        """Join a subset of ``around`` to the probes of each patch and filter by exact distance."""
        keys = [*self._scope, "patch"]
        pairs = salted_pair_join(
            self.members, candidates.drop("dist_mm"), keys, self._row_ids
        )
        dist_mm = distance_mm("lat", "lon", "target_lat", "target_lon")
        return pairs.withColumn("dist_mm", dist_mm).filter(
            F.col("dist_mm") <= self._radius_mm
        )
