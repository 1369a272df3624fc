"""Shared fixtures for the Spark session and the sample data directories."""

import os
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrame, SparkSession

from curbline.session import CHECKPOINT_DIR, LIMIT_PREFIX, build_session
from tests.odd_tables import write_empty_tables, write_edge_case_tables

# Low enough that a few hundred rows exercise every code path for groups too large for one task.
TINY_LIMITS = {
    "tile_rows": 40,
    "probe_rows": 30,
    "block_requests": 25,
    "walk_rows": 50,
    "cell_rows": 10,
    "graph_edges": 50,
    "key_rows": 10,
    "broadcast_rows": 3,
}


@contextmanager
def session_settings(
    spark: SparkSession, settings: dict[str, object]
) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    settings = {
        "spark.driver.memory": "4g",
        # The optimizing JIT and concurrent GC aren't worth the overhead for thousands of tiny jobs.
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
        ),
        # Avoid writing a checksum file for every data file.
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        CHECKPOINT_DIR: str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def split_tasks(spark) -> Iterator[None]:
    with session_settings(
        spark, {LIMIT_PREFIX + name: n for name, n in TINY_LIMITS.items()}
    ):
        yield


@pytest.fixture(params=["whole", "split"])
def any_task_size(request) -> None:
    """Run a test twice: with groups that fit one task, and with groups that have to be split."""
    if request.param == "split":
        request.getfixturevalue("split_tasks")


@pytest.fixture
def plans_behind(spark, monkeypatch, capsys) -> Callable[[DataFrame], str]:
    """Capture the query plans of all checkpointed or written DataFrames, then the result's plan."""
    df_class = type(spark.range(0))
    checkpoint = df_class.checkpoint
    write = df_class.write.fget

    def print_plan(df: DataFrame) -> DataFrame:
        df.explain()
        return df

    def collect_plans(result: DataFrame) -> str:
        print_plan(result)
        return capsys.readouterr().out

    monkeypatch.setattr(df_class, "checkpoint", lambda df: checkpoint(print_plan(df)))
    monkeypatch.setattr(df_class, "write", property(lambda df: write(print_plan(df))))
    return collect_plans


def sample_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds {scale_factor}", pytrace=False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def small_data() -> str:
    return sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_data() -> str:
    return sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_data() -> str:
    return sample_data_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_data(small_data, tmp_path_factory) -> str:
    return write_edge_case_tables(small_data, tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_data(small_data, tmp_path_factory) -> str:
    return write_empty_tables(small_data, tmp_path_factory.mktemp("empty"))
