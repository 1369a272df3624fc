"""Candidate cab positions for a batch of consecutive rounds."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbline.dispatch import records
from curbline.dispatch.policy import DispatchPolicy
from curbline.operators.arrow import TASK
from curbline.operators.nearest import ScopeLoad, Search, prune_colocated_targets
from curbline.operators.tiling import HEADROOM, TILE, Tiling
from curbline.session import TaskLimits, cached
from curbline.sources.store import PartLog


class Offers:
    """The ``base_pool`` as of ``base_round``, plus the ``new_pings`` of the next ``round_ids``.

    ``max_rows`` bounds their combined row count. If it exceeds the per-task limit, the rows are
    partitioned by tile once and cached for all rounds. The cache retains its lineage, so partitions
    on a lost executor are recomputed. Exiting the context unpersists it. If pings expire, tiles
    are sized for ``max_rows_per_round``, the most rows available in any single round.
    """

    def __init__(
        self,
        base_pool: DataFrame,
        new_pings: DataFrame,
        max_rows: int,
        assignments: PartLog,
        base_round: float,
        round_ids: Sequence[int],
        policy: DispatchPolicy,
        max_rows_per_round: int | None = None,
    ):
        all_pings = base_pool.unionByName(new_pings, allowMissingColumns=True)
        self._positions = records.filter_bookable_pings(
            all_pings.select("ping_id", "ts", "cab_id", "cab_location.*", "version")
        )
        self._standing = base_pool
        self._most_rows = max_rows
        self._policy = policy
        self._assignments = assignments
        self._since = base_round
        self._round_ids = round_ids
        self._moments = sorted(
            {round_id - lag for round_id in round_ids for lag in (0, 1)}
        )
        self._most_at_once = max_rows_per_round or max_rows
        self._cached = None

    def load(self, n_probes: int) -> ScopeLoad:
        """Return the row counts and tiling needed to plan a search with ``n_probes`` probes."""
        return ScopeLoad(int(n_probes), self._most_rows, self._tiling)

    def during(self, round_id: int) -> DataFrame:
        """Return the positions available to the given round's requests."""
        return self._as_of(arrived_by=round_id, taken_by=round_id - 1)

    def before(self, round_id: int) -> DataFrame:
        """Return the positions remaining at the end of the previous round."""
        return self._as_of(arrived_by=round_id - 1, taken_by=round_id - 1)

    @cached_property
    def _tiling(self) -> Tiling | None:
        if self._most_rows <= TaskLimits.of(self._positions.sparkSession).tile_rows:
            return None
        # Cache the pool: tiling takes several passes, and each would re-read all assigned ping ids.
        with cached(self._standing):
            return self._cache_in_tiles()

    def _cache_in_tiles(self) -> Tiling:
        spark = self._positions.sparkSession
        cluster_capacity = (
            spark.sparkContext.defaultParallelism * TaskLimits.of(spark).tile_rows
        )
        fraction = (
            max(self._most_at_once, cluster_capacity // HEADROOM - 1) / self._most_rows
        )
        tiling = Tiling(self._positions, share=min(fraction, 1))
        hotspot_filter = tiling.may_be_crowded()
        partitioned = tiling.distribute(
            self._positions if hotspot_filter is None else self._thinned(hotspot_filter)
        )
        # Sort by arrival so each round can skip whole cached batches of expired and future pings.
        self._cached = partitioned.sortWithinPartitions(
            TASK, TILE, "version", "ping_id"
        ).persist()
        peak_rounds = (
            self._moments[-1:] if self._policy.max_ping_age is None else self._moments
        )
        return tiling.without_crowds(
            self._cached, list(map(self._is_current, peak_rounds))
        )

    def _thinned(self, hotspot_filter: Column) -> DataFrame:
        """Prune positions matching ``hotspot_filter`` that cannot be candidates in this batch.

        A round considers only the k lowest ids at a point, so it assigns at most k pings there.
        Among pings that arrive and expire together, keeping k per round is therefore enough.
        """
        lifetime = sum(
            self._policy.is_fresh(round_id).cast("int") for round_id in self._moments
        )
        max_per_point = self._policy.candidates * len(self._round_ids)
        search = Search(max_per_point, scope=["version", "_lifetime"])
        positions = self._positions.withColumn("_lifetime", lifetime)
        return prune_colocated_targets(positions, hotspot_filter, search).drop(
            "_lifetime"
        )

    def _as_of(self, arrived_by: int, taken_by: int) -> DataFrame:
        positions = self._positions
        join_keys = ["ping_id"]
        assignments = self._assignments.read_parts(
            *self._assignments.numbers(self._since, taken_by)
        )
        assigned = assignments.select(
            "ping_id", F.col("ping_ts").alias("ts"), "cab_location.*"
        )
        assigned = assigned.filter(self._policy.is_fresh(arrived_by)).drop("ts")
        if self._tiling:
            # A ping's coordinates determine its tile, so only the assigned pings need a shuffle.
            positions = self._cached
            join_keys = [TASK, TILE, "ping_id"]
            assigned = self._tiling.distribute(assigned).hint("shuffle_hash")
        current_positions = positions.filter(self._is_current(arrived_by))
        return current_positions.drop("version").join(assigned, join_keys, "left_anti")

    def _is_current(self, round_id: int) -> Column:
        has_arrived = F.col("version").isNull() | (F.col("version") <= round_id)
        return has_arrived & self._policy.is_fresh(round_id)

    def __enter__(self) -> "Offers":
        return self

    def __exit__(self, *exc_info) -> None:
        if self._cached is not None:
            self._cached.unpersist()
