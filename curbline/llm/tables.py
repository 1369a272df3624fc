"""Corpus table schemas and readers. Each table is ``<name>.parquet`` in one data directory."""

from pyspark.sql import DataFrame, SparkSession

from curbline.session import repartition_small_scan

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "benchmark": "item_id long, text string",
    "embeddings": "vec_id long, embedding array<float>",
    "conversations": "conv_id long, turn long, role string, text string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table with its declared schema; extra columns in the files are ignored."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``documents``, repartitioning small inputs so text processing runs in parallel."""
    return repartition_small_scan(read_table(spark, data_dir, "documents"))
