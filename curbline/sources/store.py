"""Parquet tables with idempotent writes that are safe across retries and restarts.

A table is a directory of numbered partitions. Each is written to a hidden staging directory and
committed by an atomic rename. Writing an existing partition is a no-op, and partitions are never
overwritten or deleted. A table supports a single writer at a time and requires a file system with
atomic directory renames, such as HDFS.
"""

import math
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import cached_property
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

# Number of partitions to accumulate before compacting a table into a snapshot.
COMPACT_EVERY = 16


class FileSystem:
    """Wraps a path's Hadoop file system for operations that Spark's reader and writer lack."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._path(path).getFileSystem(hadoop_conf)

    def paths(self, pattern: str) -> list[str]:
        """List the paths matching a glob pattern."""
        statuses = self._files.globStatus(self._path(pattern)) or []
        return [status.getPath().toString() for status in statuses]

    def names(self, pattern: str) -> list[str]:
        """List the basenames of the paths matching a glob pattern."""
        return [path.rpartition("/")[2] for path in self.paths(pattern)]

    def exists(self, path: str) -> bool:
        """Return whether a path exists."""
        return self._files.exists(self._path(path))

    def size(self, uri: str) -> int:
        """Return the file size in bytes for a URI from ``DataFrame.inputFiles``."""
        return self._files.getFileStatus(self._path(unquote(uri))).getLen()

    def create(self, path: str) -> None:
        """Create a directory and any missing parents."""
        if not self._files.mkdirs(self._path(path)):
            raise OSError(f"could not create {path}")

    def rename(self, source: str, target: str) -> None:
        """Rename a directory, raising if the target already exists."""
        if self.exists(target) or not self._files.rename(
            self._path(source), self._path(target)
        ):
            raise OSError(
                f"could not rename {source} to {target}; is there a second writer?"
            )

    def remove_at_exit(self, path: str) -> None:
        """Mark a temporary directory created by this process for deletion on exit."""
        self._files.deleteOnExit(self._path(path))

    @contextmanager
    def staging(self, parent: str) -> Iterator[str]:
        """Yield a unique hidden staging path and delete anything left there afterwards."""
        staging_dir = f"{parent}/_staging-{uuid.uuid4().hex}"
        try:
            yield staging_dir
        finally:
            self._files.delete(self._path(staging_dir), True)


class PartLog:
    """An append-only table with partitions stored at ``<path>/<column>=<partition_id>``.

    The partition listing is cached. Create a new instance to see later writes by other processes.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, partition_col: str = "load"
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.column = partition_col

    def folder(self, partition_id: int | str) -> str:
        """Return the directory path of a partition."""
        return f"{self.path}/{self.column}={partition_id}"

    def numbers(self, after: float = -math.inf, through: float = math.inf) -> list[int]:
        """List the partition ids in ``(after, through]`` in ascending order."""
        return sorted(
            partition_id
            for partition_id in self._numbers
            if after < partition_id <= through
        )

    def has(self, partition_id: int) -> bool:
        """Return whether a partition has been committed."""
        return partition_id in self._numbers

    def has_rows(self, partition_id: float) -> bool:
        """Return whether a partition written by :func:`append_parts` exists and is non-empty."""
        return self.has(partition_id) and bool(
            self.folders.paths(f"{self.folder(partition_id)}/*.parquet")
        )

    def append(
        self, partition_id: int, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Write ``df`` as a partition. No-op if the partition already exists."""
        if not self.has(partition_id):
            with self.folders.staging(self.path) as staging_dir:
                df.write.partitionBy(*partition_by).parquet(staging_dir)
                self.adopt(partition_id, staging_dir)

    def adopt(self, partition_id: int, staging_dir: str | None = None) -> None:
        """Commit ``staging_dir`` as a partition, or create an empty partition if it is missing."""
        if staging_dir and self.folders.exists(staging_dir):
            self.folders.create(self.path)
            self.folders.rename(staging_dir, self.folder(partition_id))
        else:
            self.folders.create(self.folder(partition_id))
        self._numbers.add(partition_id)

    def read(self, partition_ids: Sequence[int] = ()) -> DataFrame:
        """Read partitions (default: all) with the partition column, skipping missing ones."""
        schema = f"{self.schema}, {self.column} long"
        paths = (
            list(map(self.folder, filter(self.has, partition_ids)))
            if partition_ids
            else [self.path]
        )
        if not paths or not self.folders.exists(self.path):
            return empty_table(self.spark, schema)
        return (
            self.spark.read.schema(schema).option("basePath", self.path).parquet(*paths)
        )

    def read_parts(self, *partition_ids: int) -> DataFrame:
        """Read the given partitions without adding the partition column."""
        if not partition_ids:
            return self._no_rows
        return self.spark.read.schema(self.schema).parquet(
            *map(self.folder, partition_ids)
        )

    def stream(self) -> DataFrame:
        """Read existing and future partitions as a stream."""
        return self.spark.readStream.schema(self.schema).parquet(self.folder("*"))

    @cached_property
    def folders(self) -> FileSystem:
        """The file system that stores the table."""
        return FileSystem(self.spark, self.path)

    @cached_property
    def _numbers(self) -> set[int]:
        return {
            int(name.partition("=")[2]) for name in self.folders.names(self.folder("*"))
        }

    @cached_property
    def _no_rows(self) -> DataFrame:
        return empty_table(self.spark, self.schema)


def write_once(df: DataFrame, path: str) -> None:
    """Atomically write ``df`` as an unpartitioned Parquet table. No-op if ``path`` exists."""
    fs = FileSystem(df.sparkSession, path)
    if not fs.exists(path):
        with fs.staging(path.rpartition("/")[0]) as staging_dir:
            df.write.parquet(staging_dir)
            fs.rename(staging_dir, path)


def append_parts(
    df: DataFrame, partition_col: str, targets: Mapping[object, tuple[PartLog, int]]
) -> None:
    """Write multiple partitions to one or more tables in a single pass over ``df``.

    ``targets`` maps each value of ``partition_col`` to its destination table and partition id.
    Existing partitions are left unchanged.
    """
    pending_values = [
        value
        for value, (table, partition_id) in targets.items()
        if not table.has(partition_id)
    ]
    if not pending_values:
        return
    first_table, _ = targets[pending_values[0]]
    with first_table.folders.staging(first_table.path) as staging_dir:
        df.write.partitionBy(partition_col).parquet(staging_dir)
        for value in pending_values:
            table, partition_id = targets[value]
            table.adopt(partition_id, f"{staging_dir}/{partition_col}={value}")


class KeyedTable:
    """A merge-on-read table that applies each load as an upsert.

    ``merge_fn`` reduces rows to one per key, such as the latest record or a sum. It must give the
    same result on partially merged rows as on all raw rows at once. An upsert writes only the
    affected keys; periodic compaction into a full snapshot limits read amplification.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge_fn: Callable[[DataFrame], DataFrame],
    ):
        self._changes = PartLog(spark, f"{path}/changes", schema)
        self._snapshots = PartLog(spark, f"{path}/snapshots", schema)
        self._merge = merge_fn

    def upsert(self, df: DataFrame, load_id: int) -> None:
        """Upsert a load. Load ids must increase; repeating an id leaves the data unchanged."""
        snapshot_id = max(self._snapshots.numbers(), default=-math.inf)
        if load_id < snapshot_id and not self._changes.has(load_id):
            raise ValueError(
                f"load {load_id} is older than the table's latest snapshot"
            )
        self._changes.append(load_id, self._merge(df))
        uncompacted = self._changes.numbers(after=snapshot_id)
        if len(uncompacted) >= COMPACT_EVERY:
            self._snapshots.append(uncompacted[-1], self.read())

    def read(self, through: float = math.inf) -> DataFrame:
        """Read the table as of load ``through`` (default: latest)."""
        snapshot_ids = self._snapshots.numbers(through=through)[-1:]
        change_ids = self._changes.numbers(
            max(snapshot_ids, default=-math.inf), through
        )
        df = self._changes.read_parts(*change_ids)
        if snapshot_ids:
            df = df.unionByName(self._snapshots.read_parts(*snapshot_ids))
        return (
            self._merge(df).select(*df.columns)
            if len(snapshot_ids + change_ids) > 1
            else df
        )


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame. ``limit(0)`` lets the optimizer prune it from query plans."""
    return spark.createDataFrame([], schema).limit(0)
