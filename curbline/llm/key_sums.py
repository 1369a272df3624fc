"""Count keys extracted from texts, such as words, and sum lookup values over each text's keys.

There is no limit on key cardinality or on the frequency of any single key.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbline.llm import batches
from curbline.operators.arrow import factorize, numbers
from curbline.session import TaskLimits, write_out

# Above this size a task merges its buffered counts, and flushes if over half this many remain.
MAX_BUFFERED_COUNTS = 2**20
BROADCAST_ROW_BYTES = 32


class KeyExtractor(NamedTuple):
    """Extracts keys from texts: ``of(texts)`` returns all keys and the key count per text."""

    of: Callable[[pa.Array], tuple[pa.Array, np.ndarray]]
    data_type: str


def count_keys(docs: DataFrame, keys: KeyExtractor) -> DataFrame:
    """Count the occurrences of each ``key`` in the ``text`` column.

    ``n_all`` covers all rows, and ``n_train`` only those where ``held_out`` is false.
    """

    def count_by_slice(partition: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        for batch in partition:
            held_out = numbers(batch["held_out"])
            for chunk in batches.text_slices(batch["text"]):
                for is_train in (True, False):
                    texts = batch["text"][chunk].filter(held_out[chunk] != is_train)
                    key, n = keys.of(texts)[0].value_counts().flatten()
                    yield pa.table(
                        {"key": key, "n_all": n, "n_train": numbers(n) * is_train}
                    )

    def count_partition(
        partition: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for counts in count_by_slice(partition):
            buffer.append(counts)
            if sum(map(len, buffer)) > MAX_BUFFERED_COUNTS:
                buffer = [_merge_counts(buffer)]
                if len(buffer[0]) > MAX_BUFFERED_COUNTS // 2:
                    yield from buffer.pop().to_batches()
        if buffer:
            yield from _merge_counts(buffer).to_batches()
        # The Python worker is reused across tasks and would otherwise retain the freed memory.
        buffer.clear()
        pa.default_memory_pool().release_unused()

    schema = f"key {keys.data_type}, n_all long, n_train long"
    per_key = (
        docs.select("held_out", "text")
        .mapInArrow(count_partition, schema)
        .groupBy("key")
    )
    return write_out(
        per_key.agg(F.sum("n_all").alias("n_all"), F.sum("n_train").alias("n_train"))
    )


def sum_over_keys(
    docs: DataFrame, tables: Sequence[tuple[KeyExtractor, DataFrame]]
) -> DataFrame:
    """Replace ``text`` with the sums of each lookup table's values over the text's keys.

    Each table has ``key`` and ``n_all`` as returned by :func:`count_keys` for ``docs``, followed by
    double value columns. The most frequent keys, up to the broadcast limit, are summed map-side.
    Only occurrences of the remaining keys are shuffled and joined, so the join has no hot keys.
    """
    passthrough_cols = docs.drop("text").columns
    splits = [_split_by_frequency(table) for _, table in tables]
    partial_sums = []
    for table_idx, ((keys, _), (frequent, _)) in enumerate(zip(tables, splits)):
        sum_fields = "".join(f"{name} double, " for name in frequent.column_names[1:])
        kernel = partial(_sum_frequent, keys, frequent)
        sum_udf = batches.make_text_udf(
            kernel, f"{sum_fields}rare array<{keys.data_type}>"
        )
        partial_sums.append(sum_udf("text").alias(f"part{table_idx}"))
    # Materialize the generated row ids so they stay stable downstream.
    row_id = F.monotonically_increasing_id().alias("row")
    partials = write_out(docs.select(row_id, *passthrough_cols, *partial_sums))

    result, totals = partials, []
    for table_idx, (_, rare) in enumerate(splits):
        part, names = F.col(f"part{table_idx}"), rare.columns[1:]
        occurrences = partials.select("row", F.explode(part["rare"]).alias("key")).join(
            rare, "key"
        )
        rare_sums = occurrences.groupBy("row").agg(
            *(F.sum(name).alias(name) for name in names)
        )
        result = result.join(rare_sums, "row", "left")
        totals += [
            (part[name] + F.coalesce(name, F.lit(0.0))).alias(name) for name in names
        ]
    return result.select(*passthrough_cols, *totals)


def _merge_counts(counts: list[pa.Table]) -> pa.Table:
    per_key = pa.concat_tables(counts).group_by("key", use_threads=False)
    sums = per_key.aggregate([("n_all", "sum"), ("n_train", "sum")])
    return sums.rename_columns(counts[0].column_names)


def _split_by_frequency(table: DataFrame) -> tuple[pa.Table, DataFrame]:
    """Split a table into the most frequent keys that fit the broadcast budget and the rest."""
    budget_bytes = (
        TaskLimits.of(table.sparkSession).broadcast_rows * BROADCAST_ROW_BYTES
    )
    key_bytes = (
        F.octet_length("key") if dict(table.dtypes)["key"] == "binary" else F.lit(0)
    )
    bucket = F.floor(F.log2("n_all"))
    sizes = (
        table.groupBy(bucket)
        .agg(F.sum(key_bytes + 8 * (len(table.columns) - 1)))
        .collect()
    )
    cutoff = 64
    for bucket_id, size in sorted(sizes, reverse=True):
        if (budget_bytes := budget_bytes - size) < 0:
            break
        cutoff = bucket_id
    frequent, rare = (
        table.filter(cond).drop("n_all") for cond in (bucket >= cutoff, bucket < cutoff)
    )
    return frequent.toArrow().combine_chunks(), rare


def _sum_frequent(
    keys: KeyExtractor, frequent: pa.Table, texts: pa.Array
) -> pa.StructArray:
    text_keys, counts = keys.of(texts)
    # Build the hash table on the slice, which has far fewer distinct keys than the lookup table.
    key_idx, distinct_keys = factorize(text_keys)
    positions = pc.index_in(frequent["key"], distinct_keys)
    matched = frequent.filter(positions.is_valid())
    positions = numbers(positions.drop_null())
    sums, values = {}, np.zeros(len(distinct_keys))
    for name in frequent.column_names[1:]:
        values[positions] = numbers(matched[name])
        sums[name] = batches.reduce_segments(np.add, values[key_idx], counts)

    is_rare = np.ones(len(distinct_keys), bool)
    is_rare[positions] = False
    rare_idx = np.flatnonzero(is_rare[key_idx])
    n_rare = np.diff(np.searchsorted(rare_idx, batches.sizes_to_offsets(counts)))
    return batches.struct(**sums, rare=batches.lists(n_rare, text_keys.take(rare_idx)))
