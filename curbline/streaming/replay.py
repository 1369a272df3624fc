"""Replay an archived table into a streaming job in time order, regardless of storage order."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbline.session import new_temp_path
from curbline.sources.store import PartLog
from curbline.streaming.jobs import Job


def split_by_time(df: DataFrame, time_col: str, n_splits: int) -> list[DataFrame]:
    """Split ``df`` into ``n_splits`` consecutive, equal intervals of the non-null ``time_col``."""
    min_ts, max_ts = df.agg(
        F.unix_micros(F.min(time_col)), F.unix_micros(F.max(time_col))
    ).first()
    if min_ts is None:
        return []
    interval_micros = (max_ts - min_ts) // n_splits + 1
    bounds = [
        F.timestamp_micros(F.lit(min_ts + i * interval_micros))
        for i in range(n_splits + 1)
    ]
    return [
        df.filter((F.col(time_col) >= start) & (F.col(time_col) < end))
        for start, end in zip(bounds, bounds[1:])
    ]


def replay(
    df: DataFrame, time_col: str, n_batches: int, start_job: Callable[[DataFrame], Job]
) -> DataFrame:
    """Stream ``df`` through a job in time-ordered batches and return the job's output table."""
    spark = df.sparkSession
    source = PartLog(spark, new_temp_path(spark, "replay"), df.schema.toDDL())
    with start_job(source.stream()) as job:
        for batch_id, batch_df in enumerate(split_by_time(df, time_col, n_batches)):
            source.append(batch_id, batch_df)
            job.query.processAllAvailable()
    return job.read()
