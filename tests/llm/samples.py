"""Small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from curbline.llm.tables import SCHEMAS

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "\n\n",
    "?!",
    "A",
    "É é \U0001f600  x\x00y",
    "x" * 5_000,
]


def make_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame with three partitions from ``rows``."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(table).repartition(3)


def make_documents(
    spark: SparkSession, rows: Iterable[tuple], *colliding_cols: str
) -> DataFrame:
    """Create documents from (id, text) pairs, plus columns that collide with an operator's own."""
    docs = make_df(spark, rows, "doc_id long, text string")
    return docs.withColumns({name: F.lit("mine") for name in colliding_cols})


def random_text(rng: random.Random, n_words: int, vocab_size: int = 5_000) -> str:
    """Generate a text of ``n_words`` random words."""
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(n_words))


def lower_ascii(text: str | None) -> str:
    """Lowercase ASCII letters only. Return an empty string for null."""
    return (text or "").encode().lower().decode()


def tokenize(text: str | None) -> list[bytes]:
    """Lowercase ASCII letters and split on ASCII whitespace."""
    return lower_ascii(text).encode().split()


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the corpus tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            conn.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
        return pa.table(conn.sql(query))


def uses_python_workers(plans: str) -> bool:
    """Return whether any of the query plans sends rows to Python workers."""
    return any(keyword in plans for keyword in ("Python", "Pandas", "Arrow"))
