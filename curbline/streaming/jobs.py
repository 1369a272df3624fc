"""Shared building blocks for streaming jobs."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from curbline.session import materialize
from curbline.sources.store import FileSystem


@dataclass(frozen=True)
class Job:
    """A running streaming query and a reader for its output table.

    Restarting a job on the same folder resumes from its checkpoint. As a context manager, it stops
    the query on exit. ``at_end`` finalizes any state that is still waiting for more input.
    """

    query: StreamingQuery
    read: Callable[[], DataFrame]
    at_end: Callable[[], None] | None = None

    def drain(self) -> DataFrame:
        """Process all available input, stop the query, and return the output table."""
        with self:
            self.query.processAllAvailable()
        return self.read()

    def finish(self) -> DataFrame:
        """Like :meth:`drain`, but also finalize pending state. Use only at the end of the input."""
        with self:
            self.query.processAllAvailable()
        if self.at_end:
            self.at_end()
        return self.read()

    def __enter__(self) -> "Job":
        return self

    def __exit__(self, *exc_info) -> None:
        self.query.stop()


def start_foreach_batch(
    stream: DataFrame,
    folder: str,
    process_batch: Callable[[DataFrame, int], None],
    output_mode: str = "append",
    every_seconds: int = 0,
) -> StreamingQuery:
    """Pass each micro-batch and its id to ``process_batch``, which must be idempotent."""
    checkpoint_path = f"{folder}/checkpoint"
    may_be_replay = FileSystem(stream.sparkSession, folder).exists(checkpoint_path)

    def process_with_recovery(batch_df: DataFrame, batch_id: int) -> None:
        # The first batch after a restart may already be written, so ``process_batch`` may skip it.
        # Materialize it anyway, because Spark rebuilds its state only by computing the batch.
        nonlocal may_be_replay
        process_batch(materialize(batch_df) if may_be_replay else batch_df, batch_id)
        may_be_replay = False

    return (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(process_with_recovery)
        .trigger(processingTime=f"{every_seconds} seconds")
        .option("checkpointLocation", checkpoint_path)
        .start()
    )


def deduplicate_stream(
    stream: DataFrame, keys: Sequence[str], lateness: str | None
) -> DataFrame:
    """Deduplicate a stream on ``keys`` and ``ts``.

    A ``lateness`` such as ``"1 hour"`` sets a watermark on ``ts``, which evicts old state and drops
    late rows. Without it, late rows are accepted and state is retained indefinitely.
    """
    if lateness:
        stream = stream.withWatermark("ts", lateness)
    return stream.dropDuplicates([*keys, "ts"])
