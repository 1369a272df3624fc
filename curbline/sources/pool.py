"""Storage for the pool of cab positions that have been reported but not yet consumed."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from curbline.functions.geo import area_number, point
from curbline.operators.skew import broadcast_if_small
from curbline.sources.store import COMPACT_EVERY, PartLog, append_parts
from curbline.sources.tables import POOL_SCHEMA

STORED_SCHEMA = f"{POOL_SCHEMA}, area int"

# Defer compaction until this fraction of the pool has changed, for at most MAX_VERSIONS versions.
COMPACTION_THRESHOLD = 0.25
MAX_VERSIONS = 16 * COMPACT_EVERY


def nest_location(pings: DataFrame, *extra_cols: str) -> DataFrame:
    """Convert pings to pool rows by nesting ``lat`` and ``lon`` in a ``cab_location`` struct."""
    return pings.select(
        "ping_id", "ts", "cab_id", point().alias("cab_location"), *extra_cols
    )


def flatten_location(pool: DataFrame) -> DataFrame:
    """Flatten ``cab_location`` into top-level ``lat`` and ``lon`` columns."""
    return pool.select(
        "ping_id", "ts", "cab_id", "cab_location.lat", "cab_location.lon"
    )


def pool_area() -> Column:
    """Return an expression for the ``area`` of a pool row."""
    return area_number("cab_location.lat", "cab_location.lon")


class PoolTable:
    """A versioned pool table keyed by ``ping_id``, so a cab may have multiple rows.

    Each version stores only added rows and retired ids (tombstones), so its cost scales with the
    delta rather than the pool size. Version numbers increase and each is written at most once. An
    assignment log with one partition per version can serve as the ``retired`` table. Rows are
    sorted by ``area`` to enable data skipping when reads filter on it.
    """

    def __init__(self, spark: SparkSession, path: str, retired: PartLog | None = None):
        self._initial = PartLog(spark, f"{path}/initial", STORED_SCHEMA)
        self._added = PartLog(spark, f"{path}/added", STORED_SCHEMA, "version")
        self._retired = retired or PartLog(
            spark, f"{path}/retired", "ping_id long", "version"
        )
        self._snapshots = PartLog(spark, f"{path}/snapshots", STORED_SCHEMA, "version")

    def start_from(self, df: DataFrame) -> None:
        """Write the initial rows that precede the first version. No-op if already written."""
        self._initial.append(0, _sort_by_area(df))

    def read(
        self, version: float = math.inf, areas: Sequence[int] | None = None
    ) -> DataFrame:
        """Read the pool as of ``version`` (default: latest), optionally filtered to ``areas``."""
        snapshot_version = self._snapshot_for(version)
        df = self._added.read_parts(*self._added.numbers(snapshot_version, version))
        if self._snapshots.has(snapshot_version):
            df = df.union(self._snapshots.read_parts(snapshot_version))
        elif self._initial.has(0):
            df = df.union(self._initial.read_parts(0))
        df = _filter_by_area(df, areas)
        if not (tombstone_versions := self._retired.numbers(snapshot_version, version)):
            return df
        # Ids compress so well that Spark's file size estimate would auto-broadcast millions.
        retired_ids = self._retired.read_parts(*tombstone_versions).select("ping_id")
        return df.join(
            broadcast_if_small(retired_ids, retired_ids.count()), "ping_id", "left_anti"
        )

    def added(
        self, versions: Sequence[int], areas: Sequence[int] | None = None
    ) -> DataFrame:
        """Read rows added in ``versions`` with their ``version``, optionally filtered by area."""
        return _filter_by_area(self._added.read(versions), areas)

    def append(self, df: DataFrame) -> None:
        """Append distinct rows with a previously unseen ``ping_id`` as a new version."""
        version = self._next_version()
        seen_ids = (
            self._initial.read()
            .select("ping_id")
            .union(self._added.read().select("ping_id"))
        )
        self.write_added(version, df.distinct().join(seen_ids, "ping_id", "left_anti"))
        self.compact_if_due(version)

    def retire(self, consumed: DataFrame) -> None:
        """Write a new version that deletes the rows whose ``ping_id`` is in ``consumed``."""
        version = self._next_version()
        consumed_ids = consumed.select("ping_id").distinct()
        self._retired.append(
            version, consumed_ids.join(self.read(), "ping_id", "left_semi")
        )
        self.compact_if_due(version)

    def write_added(self, version: int, df: DataFrame) -> None:
        """Write the rows added in ``version``. The caller must ensure their ids are new."""
        self._added.append(version, _sort_by_area(df))

    def write_all_added(
        self, versions: Sequence[int], df: DataFrame, version_col: str
    ) -> None:
        """Like :meth:`write_added` for several versions in one pass, split by ``version_col``."""
        targets = {version: (self._added, version) for version in versions}
        append_parts(_sort_by_area(df, version_col), version_col, targets)

    def write_snapshot(self, version: int, df: DataFrame) -> None:
        """Write a full snapshot as of ``version``, which later reads use as their base."""
        self._snapshots.append(version, _sort_by_area(df))

    def compact_if_due(self, version: int, changed_share: float = 1.0) -> bool:
        """Snapshot a fully written version if enough deltas have accumulated; return True if so."""
        snapshot_version = self._snapshot_for(version)
        uncompacted = {
            *self._added.numbers(snapshot_version, version),
            *self._retired.numbers(snapshot_version, version),
        }
        version_threshold = (
            MAX_VERSIONS if changed_share < COMPACTION_THRESHOLD else COMPACT_EVERY
        )
        if should_compact := len(uncompacted) >= version_threshold:
            self.write_snapshot(version, self.read(version))
        return should_compact

    def _next_version(self) -> int:
        return max([-1, *self._added.numbers(), *self._retired.numbers()]) + 1

    def _snapshot_for(self, version: float) -> float:
        return max(self._snapshots.numbers(through=version), default=-math.inf)


def _sort_by_area(df: DataFrame, *leading_cols: str) -> DataFrame:
    return df.withColumn("area", pool_area()).sortWithinPartitions(
        *leading_cols, "area"
    )


def _filter_by_area(df: DataFrame, areas: Sequence[int] | None) -> DataFrame:
    if areas is not None:
        df = df.filter(f"area IN ({', '.join(map(str, [-1, *areas]))})")
    return df.drop("area")
