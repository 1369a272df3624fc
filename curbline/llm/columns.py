"""Column helpers that avoid name collisions between temporary and input columns."""

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbline.functions.barrier import pushdown_barrier


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Prefix ``candidate`` with underscores until it does not collide with a column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while candidate in existing_names:
        candidate = f"_{candidate}"
    return candidate


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Evaluate a struct once per row and add its fields, overwriting columns of the same name."""
    temp_col = unique_column_name(df, "result")
    df = df.withColumn(temp_col, pushdown_barrier(struct_col))
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({name: F.col(temp_col)[name] for name in fields}).drop(
        temp_col
    )


def document_key() -> Column:
    """Return a non-null join key that distinguishes different texts with the same ``doc_id``."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash"))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, even if ``body`` uses it repeatedly inside array functions."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def literal_structs(rows: list[dict], fields: str) -> Column:
    """Build a constant array of structs from a small list of config rows."""
    return F.from_json(F.lit(json.dumps(rows)), f"array<struct<{fields}>>")


def literal_rows(spark: SparkSession, rows: list[dict], fields: str) -> DataFrame:
    """Build a DataFrame from a small list of config rows without using Python workers."""
    return spark.range(1, numPartitions=1).select(
        F.inline(literal_structs(rows, fields))
    )


def in_fold(n_folds: int, fold: int) -> Column:
    """Check whether ``crc32(string(doc_id)) % n_folds`` equals ``fold``; false for a null ID."""
    remainder = F.crc32(F.col("doc_id").cast("string")) % n_folds
    return remainder.eqNullSafe(fold)
