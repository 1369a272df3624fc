"""Spark session setup, per-task size limits and helpers for materializing intermediate results."""

import atexit
import math
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass, fields

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Row, SparkSession

from curbline.sources.store import FileSystem

CHECKPOINT_DIR = "spark.checkpoint.dir"
LIMIT_PREFIX = "spark.curbline."
# Default Parquet row group size.
ROW_GROUP_BYTES = 128 * 2**20

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Every round runs the same plans, so keep their generated code in the codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Streaming state grows with the input, so store it on disk instead of on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Capturing a call site for every column expression costs more than running a small round.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with ``SESSION_DEFAULTS``, overridden by ``settings``."""
    builder = SparkSession.builder.appName("curbline")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_DEFAULTS, **(settings or {})}).getOrCreate()


@dataclass(frozen=True)
class TaskLimits:
    """Per-task size limits. Larger groups are split without affecting exact results.

    Each field can be set in the session config as ``spark.curbline.<field>``.

    Attributes:
        tile_rows: Max points indexed per nearest-neighbour task.
        probe_rows: Max query points per nearest-neighbour task.
        block_requests: Max requests per task in an exact matcher.
        walk_rows: Max requests and pings in a scope that one task matches without candidate lists.
        cell_rows: Max rows per join key on either side of a pair join.
        graph_edges: Max edges that one connected-components task contracts at a time.
        key_rows: Max rows per key in a lookup join or running aggregate.
        sort_rows: Max rows per task in a chain of sorts or joins.
        broadcast_rows: Max rows of narrow metadata to broadcast.
    """

    tile_rows: int = 600_000
    probe_rows: int = 150_000
    block_requests: int = 32_000
    walk_rows: int = 1_000_000
    cell_rows: int = 2_000
    graph_edges: int = 1_000_000
    key_rows: int = 200_000
    sort_rows: int = 250_000
    broadcast_rows: int = 500_000

    @classmethod
    def of(cls, spark: SparkSession) -> "TaskLimits":
        """Read and validate the limits from the session config."""
        values = {
            field.name: int(
                spark.conf.get(LIMIT_PREFIX + field.name, str(field.default))
            )
            for field in fields(cls)
        }
        for name, value in values.items():
            if value < 1:
                raise ValueError(f"{LIMIT_PREFIX}{name} must be positive, got {value}")
        return cls(**values)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_sort_partitions(*dfs: DataFrame) -> int:
    """Count the rows in ``dfs`` and estimate the partitions needed for a chain of sorts.

    AQE sizes tasks by compressed input, regardless of how many times a task buffers that input.
    """
    spark = dfs[0].sparkSession
    n_rows = sum(df.count() for df in dfs)
    n_partitions = math.ceil(n_rows / TaskLimits.of(spark).sort_rows)
    return max(n_partitions, spark.sparkContext.defaultParallelism)


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan of a few small files ahead of expensive per-row work.

    Spark cannot split a row group, so such a scan would leave most cores idle. Any other input is
    returned unchanged.
    """
    spark, files = df.sparkSession, df.inputFiles()
    n_cores = spark.sparkContext.defaultParallelism
    if not 0 < len(files) <= n_cores // 2:
        return df
    fs = FileSystem(spark, files[0])
    n_row_groups = sum(math.ceil(fs.size(file) / ROW_GROUP_BYTES) for file in files)
    return df.repartition(n_cores) if n_row_groups <= n_cores // 2 else df


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors, configured by ``spark.checkpoint.dir``.

    In local mode it defaults to a temporary directory that is deleted on process exit. On a
    cluster the setting is required.
    """
    sc = spark.sparkContext
    active_checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get(CHECKPOINT_DIR, None) or active_checkpoint_dir
    if shared_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="curbline-")
        atexit.register(shutil.rmtree, shared_dir, ignore_errors=True)
    if active_checkpoint_dir is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_temp_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so they survive executor loss."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """:func:`materialize` several DataFrames concurrently."""
    shared_folder(dfs[0].sparkSession)
    return run_concurrently(dfs[0].sparkSession, *(df.checkpoint for df in dfs))


def materialize_with_aggregates(
    rows: DataFrame, /, **aggregates: Column
) -> tuple[DataFrame, Row]:
    """Like :func:`materialize`, but also return aggregates computed over the checkpoint."""
    checkpointed = materialize(rows)
    return (
        checkpointed,
        checkpointed.agg(
            *(expr.alias(name) for name, expr in aggregates.items())
        ).first(),
    )


def write_out(rows: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but write Parquet so the optimizer has accurate size statistics.

    A checkpoint inherits the size estimate of its plan. Use this in loops that join their own
    results, where those estimates multiply on each iteration until planning stalls. The files
    are deleted on process exit.
    """
    temp_path = new_temp_path(rows.sparkSession, "step")
    rows.write.parquet(temp_path)
    FileSystem(rows.sparkSession, temp_path).remove_at_exit(temp_path)
    return rows.sparkSession.read.schema(rows.schema).parquet(temp_path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(len(actions)) as thread_pool:
        futures = [
            thread_pool.submit(inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
