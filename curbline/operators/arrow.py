"""Distribute bounded-size groups to tasks as Arrow tables, with helpers for those tables."""

import math
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StructType

from curbline.session import shuffle_partitions

TASK = "_task"


def repartition_by_group(
    df: DataFrame,
    scope: Sequence[str],
    subgroup_cols: Sequence[str],
    n_subgroups: float = math.inf,
) -> DataFrame:
    """Assign each group a partition id in the ``TASK`` column and repartition by it.

    ``subgroup_cols`` are integer columns that index a scope's subgroups. Subgroups are assigned
    round-robin, as are consecutive values of a ``LongType`` scope column such as the round id.
    Hash partitioning a few expensive groups would cause skew. With an empty ``scope``, partitions
    are capped at ``n_subgroups``, as even an empty task has scheduling overhead.
    """
    n_tasks = shuffle_partitions(df.sparkSession)
    if not scope:
        n_tasks = min(n_tasks, n_subgroups) if subgroup_cols else 1
    long_cols = [name for name in scope if df.schema[name].dataType == LongType()]
    hash_inputs = [
        f"{name} div {n_tasks}" if name in long_cols else name for name in scope
    ]
    offsets = [f"hash({', '.join(['0', *hash_inputs])})", *long_cols, *subgroup_cols]
    partition_id = F.expr(
        f"int(pmod({' + '.join(f'{offset} % {n_tasks}' for offset in offsets)}, {n_tasks}))"
    )
    return df.withColumn(TASK, partition_id).repartitionById(n_tasks, TASK)


def apply_to_groups(
    left: DataFrame,
    right: DataFrame,
    scope: Sequence[str],
    subgroup_cols: Sequence[str],
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType,
    n_subgroups: float = math.inf,
) -> DataFrame:
    """Cogroup both sides by ``scope`` and ``subgroup_cols`` and apply ``func`` to each group.

    A side already partitioned by :func:`repartition_by_group` with the same arguments is not
    shuffled again.
    """

    def group_by_keys(df: DataFrame) -> GroupedData:
        partitioned = (
            df
            if TASK in df.columns
            else repartition_by_group(df, scope, subgroup_cols, n_subgroups)
        )
        # Fresh attribute ids avoid ambiguity when both sides derive from the same DataFrame.
        return partitioned.toDF(*partitioned.columns).groupBy(
            TASK, *scope, *subgroup_cols
        )

    # Use a lambda: Spark would count a bound method's ``self`` as a parameter and pass the key too.
    groups = group_by_keys(left).cogroup(group_by_keys(right))
    return groups.applyInArrow(
        lambda left_table, right_table: func(left_table, right_table), schema
    )


def numbers(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a column without nulls to a NumPy array; timestamps become microseconds."""
    if pa.types.is_timestamp(column.type):
        column = column.cast(pa.int64())
    return column.to_numpy(zero_copy_only=False)


def factorize(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, pa.Array]:
    """Dictionary-encode a column into per-row codes (-1 for null) and its distinct values."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    encoded = column.dictionary_encode()
    return numbers(encoded.indices.fill_null(-1)), encoded.dictionary


def deduplicate_by_id(table: pa.Table, id_col: str) -> pa.Table:
    """Return the first row for each id, in ascending id order."""
    _, first_indices = np.unique(numbers(table[id_col]), return_index=True)
    return table.take(first_indices)


def to_list_array(mask: np.ndarray, values: pa.Array) -> pa.ListArray:
    """Build one list per row of a boolean matrix, taking the next value for each true cell."""
    offsets = np.concatenate([[0], np.cumsum(mask.sum(axis=1))])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_result_table(columns: Sequence, schema: StructType) -> pa.Table:
    """Build an Arrow table whose column names and types match the Spark output schema."""
    return pa.table(list(columns), names=schema.names).cast(to_arrow_schema(schema))
