"""Test which scans are repartitioned across cores and which are returned unchanged."""

import pytest

from curbline import session
from curbline.session import repartition_small_scan
from tests.comparing import assert_same_rows


@pytest.fixture
def cores(spark) -> int:
    if spark.sparkContext.defaultParallelism < 2:
        pytest.skip("one core has nothing to spread to")
    return spark.sparkContext.defaultParallelism


def make_parquet_scan(spark, path, n_files: int):
    spark.range(1_000, numPartitions=n_files).write.parquet(str(path))
    return spark.read.parquet(str(path))


def test_repartitions_single_small_file_with_special_characters_in_path(
    spark, cores, tmp_path
):
    repartitioned_df = repartition_small_scan(
        make_parquet_scan(spark, tmp_path / "50% of a+b %20 é", 1)
    )
    assert (
        repartitioned_df.selectExpr("spark_partition_id()").distinct().count() == cores
    )
    assert_same_rows(repartitioned_df, list(zip(range(1_000))))


def test_skips_repartition_for_many_files_large_files_and_non_file_inputs(
    spark, cores, tmp_path, monkeypatch
):
    for df in (make_parquet_scan(spark, tmp_path / "many", cores), spark.range(5)):
        assert repartition_small_scan(df) is df
    monkeypatch.setattr(session, "ROW_GROUP_BYTES", 1)
    large_df = make_parquet_scan(spark, tmp_path / "large", 1)
    assert repartition_small_scan(large_df) is large_df
