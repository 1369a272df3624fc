"""Cuckoo filters (Fan et al., 2014) over digests, stored as one DataFrame row per shard.

A membership test can return false positives but never false negatives. Unlike a Bloom filter, a
cuckoo filter supports deletion. Keys are uniformly random digests of :data:`KEY_BYTES` bytes.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbline.llm.batches import byte_view
from curbline.operators.arrow import numbers
from curbline.operators.skew import lookup_join
from curbline.session import TaskLimits, write_out

KEY_BYTES = 16
BUCKETS, SLOTS = 2**12, 4
SHARD_KEYS = BUCKETS * SLOTS * 7 // 8
MAX_EVICTIONS = 200
# Number of two-byte slots equivalent in size to one row of a broadcast table.
SLOTS_PER_ROW = 32
SHARD_SCHEMA = "shard int, table binary"


@dataclass(frozen=True)
class CuckooFilters:
    """A set of keys, hash-partitioned across ``n_shards`` fixed-size cuckoo filters.

    Attributes:
        tables: each ``shard`` and its serialized ``table``: 16-bit fingerprints (tags) by bucket,
            with zero for an empty slot, followed by an overflow stash of (bucket, tag) pairs.
            The stash guarantees that no key is lost.
    """

    tables: DataFrame
    n_shards: int

    @classmethod
    def empty(cls, spark: SparkSession, capacity: int = 1) -> "CuckooFilters":
        """Create empty filters sized for at least ``capacity`` keys."""
        n_shards = max(1, math.ceil(capacity / SHARD_KEYS))
        empty_table = F.lit(bytes(2 * BUCKETS * SLOTS)).alias("table")
        return cls(
            spark.range(n_shards).select(F.expr("int(id) AS shard"), empty_table),
            n_shards,
        )

    @property
    def capacity(self) -> int:
        """The number of keys the filters can hold before inserts slow down."""
        return self.n_shards * SHARD_KEYS

    def updated(self, changes: DataFrame) -> "CuckooFilters":
        """Return new filters with each ``key`` inserted if ``present`` is true, else removed.

        A key must be absent before it is inserted and present before it is removed.
        """

        def update_shard(shard: pa.Table, shard_changes: pa.Table) -> pa.Table:
            table = _CuckooTable(shard["table"][0].as_py())
            buckets, tags = _bucket_and_tag(shard_changes["key"].combine_chunks())
            present = shard_changes["present"].to_pylist()
            for is_insert, bucket, tag in sorted(
                zip(present, buckets.tolist(), tags.tolist())
            ):
                (table.insert if is_insert else table.remove)(bucket, tag)
            return pa.table({"shard": shard["shard"], "table": [table.to_bytes()]})

        by_shard = changes.select(self._shard_of_key(), "key", "present").groupBy(
            "shard"
        )
        tables = (
            self.tables.groupBy("shard")
            .cogroup(by_shard)
            .applyInArrow(update_shard, SHARD_SCHEMA)
        )
        return CuckooFilters(write_out(tables), self.n_shards)

    def screen(self, df: DataFrame, row_id: str) -> DataFrame:
        """Keep rows whose ``key`` is in the set, with a false positive rate of about 1 in 10,000.

        Filters within the broadcast limit are probed map-side to avoid shuffling ``df``. Otherwise
        the distinct keys are shuffled to their shards. Both paths return the same rows, but the
        second reads ``df`` several times, so materialize it first if it is expensive to compute.
        """
        max_broadcast_slots = (
            TaskLimits.of(df.sparkSession).broadcast_rows * SLOTS_PER_ROW
        )
        if self.n_shards * BUCKETS * SLOTS <= max_broadcast_slots:
            return self._screen_in_place(df)

        def probe_shard(shard: pa.Table, keys: pa.Table) -> pa.Table:
            is_match = _contains(
                shard["table"][0].as_py(), keys["key"].combine_chunks()
            )
            return keys.select(["key"]).filter(is_match)

        keys = write_out(df.select(self._shard_of_key(), "key").distinct())
        n_salts = (
            keys.count() // (self.n_shards * TaskLimits.of(df.sparkSession).key_rows)
            + 1
        )
        tables = self.tables.withColumn(
            "copy", F.explode(F.sequence(F.lit(0), F.lit(n_salts - 1)))
        )
        keys = keys.withColumn("copy", F.pmod(F.hash("key"), F.lit(n_salts)))
        cogrouped = tables.groupBy("shard", "copy").cogroup(
            keys.groupBy("shard", "copy")
        )
        matched_keys = cogrouped.applyInArrow(probe_shard, "key binary")
        return lookup_join(df, matched_keys, ["key"], row_id, "left_semi").select(
            df.columns
        )

    def _screen_in_place(self, df: DataFrame) -> DataFrame:
        tables = {shard: bytes(table) for shard, table in self.tables.collect()}

        def probe_partition(
            partition: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in partition:
                batch = batch.sort_by("shard")
                shards, starts, sizes = np.unique(
                    numbers(batch["shard"]), return_index=True, return_counts=True
                )
                match_masks = [
                    _contains(tables[shard], batch["key"].slice(start, size))
                    for shard, start, size in zip(shards, starts, sizes)
                ]
                yield batch.drop_columns("shard").filter(np.concatenate(match_masks))

        return df.select("*", self._shard_of_key()).mapInArrow(
            probe_partition, df.schema
        )

    def _shard_of_key(self) -> Column:
        return (
            F.pmod(F.xxhash64("key"), F.lit(self.n_shards)).cast("int").alias("shard")
        )


class _CuckooTable:
    """A mutable, in-memory cuckoo filter for one shard."""

    def __init__(self, stored: bytes):
        slots, stash = _unpack(stored)
        self._slots = slots.tolist()
        self._stash = stash.tolist()

    def insert(self, bucket: int, tag: int) -> None:
        """Insert a tag into one of its two buckets, evicting others to their alternate buckets."""
        if self._replace(bucket, 0, tag):
            return
        for eviction in range(MAX_EVICTIONS):
            bucket = _alternate_bucket(bucket, tag)
            if self._replace(bucket, 0, tag):
                return
            slot = (tag + eviction) % SLOTS
            tag, self._slots[bucket][slot] = self._slots[bucket][slot], tag
        self._stash.append(_stash_entry(bucket, tag))

    def remove(self, bucket: int, tag: int) -> None:
        """Remove one occurrence of a tag."""
        if not (
            self._replace(bucket, tag, 0)
            or self._replace(_alternate_bucket(bucket, tag), tag, 0)
        ):
            self._stash.remove(_stash_entry(bucket, tag))

    def to_bytes(self) -> bytes:
        return (
            np.array(self._slots, "<u2").tobytes()
            + np.array(self._stash, "<u4").tobytes()
        )

    def _replace(self, bucket: int, old_tag: int, new_tag: int) -> bool:
        slots = self._slots[bucket]
        if found := old_tag in slots:
            slots[slots.index(old_tag)] = new_tag
        return found


def _unpack(stored: bytes) -> tuple[np.ndarray, np.ndarray]:
    slots = np.frombuffer(stored, "<u2", BUCKETS * SLOTS).reshape(BUCKETS, SLOTS)
    return slots, np.frombuffer(stored, "<u4", offset=slots.nbytes)


def _bucket_and_tag(keys: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the primary bucket and non-zero tag of each key."""
    parts = byte_view(keys)[0].view("<u4").reshape(-1, KEY_BYTES // 4).astype(np.int64)
    return parts[:, 0] % BUCKETS, parts[:, 1] % 0xFFFF + 1


def _alternate_bucket[Ints: (int, np.ndarray)](bucket: Ints, tag: Ints) -> Ints:
    """Return a tag's alternate bucket without needing its key, so stored tags can be relocated."""
    return bucket ^ (tag * 0x9E3779B1 >> 16) % BUCKETS


def _stash_entry[Ints: (int, np.ndarray)](bucket: Ints, tag: Ints) -> Ints:
    return np.minimum(bucket, _alternate_bucket(bucket, tag)) << 16 | tag


def _contains(stored: bytes, keys: pa.Array) -> np.ndarray:
    (slots, stash), (buckets, tags) = _unpack(stored), _bucket_and_tag(keys)
    candidates = np.hstack([slots[buckets], slots[_alternate_bucket(buckets, tags)]])
    return (candidates == tags[:, None]).any(axis=1) | np.isin(
        _stash_entry(buckets, tags), stash
    )
