"""Compare Spark results with DuckDB query results for exact equality, ignoring row order."""

import math
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from curbline.sources.tables import SCHEMAS


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the tables in ``data_dir``."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')")
        return pa.table(conn.sql(query))


def sql_rows(query: str, data_dir: str) -> list[dict]:
    """Run a DuckDB query and return its rows as dicts."""
    return run_sql(query, data_dir).to_pylist()


def to_dicts(df: DataFrame) -> list[dict]:
    """Collect a DataFrame as a list of dicts."""
    return df.toArrow().to_pylist()


def to_multiset(rows: DataFrame | pa.Table | list) -> Counter:
    """Convert rows to a multiset of tuples, treating NaN values as equal."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = rows.to_pylist()
    return Counter(map(_to_hashable, rows))


def assert_same_rows(actual, expected) -> None:
    """Assert that both inputs contain the same rows, reporting sample differences on failure."""
    actual = to_multiset(actual)
    expected = to_multiset(expected)
    unexpected = list(actual - expected)
    missing = list(expected - actual)
    assert not unexpected and not missing, (
        f"{len(unexpected)} surplus rows, such as {unexpected[:3]}; "
        f"{len(missing)} missing rows, such as {missing[:3]}"
    )


def assert_matches_sql(result: DataFrame, query: str, data_dir: str) -> None:
    """Assert that ``result`` has the same columns and rows as the DuckDB query's result."""
    expected = run_sql(query, data_dir)
    assert result.columns == expected.column_names
    assert_same_rows(result, expected)


def _to_hashable(value):
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, (list, tuple)):
        return tuple(map(_to_hashable, value))
    return "NaN" if isinstance(value, float) and math.isnan(value) else value
