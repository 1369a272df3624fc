"""Durable queue of pending events. Each is written once, regardless of when its round runs."""

from collections import defaultdict
from collections.abc import Sequence
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from curbline.dispatch.records import EVENT_SCHEMA
from curbline.sources.store import PartLog, empty_table


class Round(NamedTuple):
    """A non-empty round and the roles of its events."""

    round_id: int
    roles: frozenset[str]


class Inbox:
    """Event loads partitioned by round and role, so a directory listing finds pending rounds."""

    def __init__(self, spark: SparkSession, path: str):
        self._loads = PartLog(spark, path, EVENT_SCHEMA)

    def add(self, events: DataFrame, load: int) -> None:
        """Write a load of events. Reusing a load id is a no-op."""
        rebalanced = events.hint("rebalance", "round_id")
        self._loads.append(load, rebalanced, partition_by=["round_id", "role"])
        self._list_into(self._contents, load)

    def rounds(self, after: float) -> list[Round]:
        """Return the non-empty rounds later than ``after``, in order."""
        round_ids = sorted(round_id for round_id in self._contents if round_id > after)
        return [
            Round(r, frozenset(role for _, role in self._contents[r]))
            for r in round_ids
        ]

    def read(self, round_ids: Sequence[int]) -> DataFrame:
        """Read the events for the given rounds. Redelivered events are not deduplicated."""
        paths = {
            f"{self._loads.folder(load)}/round_id={round_id}"
            for round_id in round_ids
            for load, _ in self._contents.get(round_id, ())
        }
        if not paths:
            return empty_table(self._loads.spark, EVENT_SCHEMA)
        reader = self._loads.spark.read.schema(EVENT_SCHEMA).option(
            "basePath", self._loads.path
        )
        return reader.parquet(*paths).drop(self._loads.column)

    def forget(self, round_id: int) -> None:
        """Remove a completed round from the in-memory index without deleting its files."""
        self._contents.pop(round_id, None)

    @cached_property
    def _contents(self) -> dict[int, set[tuple[int, str]]]:
        """Partition index mapping each round id to the (load, role) pairs that have events."""
        return self._list_into(defaultdict(set), "*")

    def _list_into(self, index: dict, load_pattern: int | str) -> dict:
        for path in self._loads.folders.paths(
            f"{self._loads.folder(load_pattern)}/round_id=*/role=*"
        ):
            load, round_id, role = (
                segment.partition("=")[2] for segment in path.split("/")[-3:]
            )
            index[int(round_id)].add((int(load), role))
        return index
