"""Skew-tolerant row numbers, running aggregates and as-of joins.

A plain window sends all rows of a key to one task, and one shared cab id or one topic can hold
most of a table. Such hot keys are instead range-partitioned evenly on the full sort order. A window
runs within each range, and its result is combined with the key's aggregate over the preceding
ranges. All other keys cost one shuffle, as in a plain window.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbline.operators.skew import MAX_SALTED_KEYS, find_hot_keys, key_hash
from curbline.session import materialize, shuffle_partitions

RANGE = "_range"
LANE = "_lane"


class RunningAggregate(NamedTuple):
    """An aggregate of ``value`` whose partial results are merged with ``combine``."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def sum_before(value: Column) -> RunningAggregate:
    """Build a running sum over a key's preceding rows; 0 for its first row."""
    return RunningAggregate(
        value, F.sum, lambda a, b: F.zeroifnull(a) + F.zeroifnull(b)
    )


def max_before(value: Column) -> RunningAggregate:
    """Build a running maximum over a key's preceding rows; null for its first row.

    For a struct that starts with the sort columns, this gives the previous row, like ``lag``.
    """
    return RunningAggregate(value, F.max, F.greatest)


class OrderedScan:
    """Prefix scan of each key's rows in ascending ``order``, which should be unique within a key."""

    def __init__(self, keys: Sequence[str], order: Sequence[str]):
        self.keys = list(keys)
        self.order = list(order)

    def cut(self, rows: DataFrame) -> DataFrame:
        """Add a range partition id to the rows of hot keys, and null to all other rows.

        Range bounds are sampled, so the hot rows are materialized to keep their ids stable. If the
        number of hot keys reaches ``MAX_SALTED_KEYS``, every key is range-partitioned.
        """
        hot_keys = [
            row[0] for row in find_hot_keys(rows, self.keys, self.order).collect()
        ]
        with_null_range = rows.withColumn(RANGE, F.lit(None).cast("int"))
        if not hot_keys:
            return with_null_range
        is_hot = key_hash(self.keys).isin(hot_keys) | F.lit(
            len(hot_keys) == MAX_SALTED_KEYS
        )
        partitioned = rows.filter(is_hot).repartitionByRange(*self.keys, *self.order)
        hot_rows = materialize(partitioned.withColumn(RANGE, F.spark_partition_id()))
        return with_null_range.filter(~is_hot).unionByName(hot_rows)

    def add(self, partitioned: DataFrame, **aggregates: RunningAggregate) -> DataFrame:
        """Add running aggregate columns to the output of :meth:`cut`."""
        prefix_aggs = self._carried_into_ranges(partitioned, aggregates)
        join_condition = [
            F.col(name).eqNullSafe(F.col(f"_carried.{name}"))
            for name in (RANGE, *self.keys)
        ]
        n_partitions = shuffle_partitions(partitioned.sparkSession)
        partition_id = F.coalesce(
            RANGE, F.pmod(key_hash(self.keys), F.lit(n_partitions)).cast("int")
        )
        window = _preceding_rows(
            Window.partitionBy(LANE, RANGE, *self.keys).orderBy(*self.order)
        )
        totals = {
            name: agg.combine(
                agg.aggregate(agg.value).over(window), F.col(f"_carried.{name}")
            )
            for name, agg in aggregates.items()
        }
        # Only a range's first key can have rows in preceding ranges, so the broadcast has at most
        # one row per shuffle partition.
        return (
            partitioned.withColumn(LANE, partition_id)
            .repartitionById(n_partitions, LANE)
            .join(F.broadcast(prefix_aggs), join_condition, "left")
            .withColumns(totals)
            .drop("_carried", LANE)
        )

    def _carried_into_ranges(
        self, partitioned: DataFrame, aggregates: dict[str, RunningAggregate]
    ) -> DataFrame:
        hot_rows = partitioned.filter(F.col(RANGE).isNotNull())
        range_totals = hot_rows.groupBy(RANGE, *self.keys).agg(
            *(agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items())
        )
        preceding_ranges = _preceding_rows(
            Window.partitionBy(*self.keys).orderBy(RANGE)
        )
        prefix_aggs = [
            agg.aggregate(F.col(name)).over(preceding_ranges).alias(name)
            for name, agg in aggregates.items()
        ]
        return (
            range_totals.select(
                F.struct(RANGE, *self.keys, *prefix_aggs).alias("_carried"),
                F.count("*").over(preceding_ranges).alias("_ranges_before"),
            )
            .filter(F.col("_ranges_before") > 0)
            .select("_carried")
        )


def _preceding_rows(window):
    return window.rowsBetween(Window.unboundedPreceding, -1)


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add columns that aggregate the preceding rows of the same key, excluding the current row."""
    scan = OrderedScan(keys, order)
    return scan.add(scan.cut(rows), **aggregates).drop(RANGE)


def with_row_number(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], output_col: str
) -> DataFrame:
    """Add consecutive 0-based row numbers per key. With no keys, number the whole table."""
    return with_running_aggregates(
        rows, keys, order, **{output_col: sum_before(F.lit(1))}
    )


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    time_col: str,
    row_ids: tuple[str, str],
    output_col: str,
) -> DataFrame:
    """Join each left row to the latest right row with the same key at or before its ``time_col``.

    The match is returned as the struct ``output_col``, or null if there is none. Ties on time are
    broken by the highest id. Both sides are unioned and sorted, which avoids generating row pairs.
    """
    right_cols = [time_col, row_ids[1]]
    right_cols += [
        column for column in right.columns if column not in (*keys, *right_cols)
    ]
    tagged_right = right.dropna(subset=[*keys, time_col]).select(
        *keys,
        time_col,
        F.lit(False).alias("_asks"),
        F.col(row_ids[1]).alias("_row"),
        F.struct(*right_cols).alias("_offered"),
    )
    tagged_left = left.withColumns({"_asks": F.lit(True), "_row": F.col(row_ids[0])})
    combined = tagged_left.unionByName(tagged_right, allowMissingColumns=True)
    latest = {output_col: max_before(F.col("_offered"))}
    matched = with_running_aggregates(
        combined, keys, [time_col, "_asks", "_row"], **latest
    )
    return matched.filter("_asks").select(*left.columns, output_col)


def top_rows(rows: DataFrame, count: int, *order: Column | str) -> DataFrame:
    """Return the top ``count`` rows by ``order`` with their ``rank``, without a full sort."""
    rank = F.row_number().over(Window.orderBy(*order))
    return rows.orderBy(*order).limit(count).select(rank.alias("rank"), "*")
