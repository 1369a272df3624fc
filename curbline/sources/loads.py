"""Idempotency checks that distinguish a retried load from different input reusing its load id."""

import hashlib
from functools import reduce
from itertools import starmap

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbline.sources.store import FileSystem


def compute_fingerprint(*dfs: DataFrame, **settings: object) -> str:
    """Return a hash of the input rows and load settings that is independent of row order."""
    hashes = reduce(DataFrame.union, starmap(_row_hashes, enumerate(dfs)))
    hash_sum = hashes.selectExpr("sum(hash::DECIMAL(20))").first()[0]
    return hashlib.sha256(
        repr((hash_sum, sorted(settings.items()))).encode()
    ).hexdigest()[:32]


def _row_hashes(table_no: int, rows: DataFrame) -> DataFrame:
    # xxhash64 ignores nulls, so include a null flag for each column.
    null_flags = (F.isnull(name) for name in rows.columns)
    return rows.select(
        F.xxhash64(F.lit(table_no), *rows.columns, *null_flags).alias("hash")
    )


class LoadLedger:
    """Tracks a destination's load fingerprints as marker directories under ``_loads``."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = f"{path.rstrip('/')}/_loads"
        self._folders = FileSystem(spark, path)

    def admit(self, load_id: int, fingerprint: str) -> None:
        """Register a load before writing it. Raise if its id already has another fingerprint."""
        if set(self._folders.names(f"{self._path}/{load_id}/*")) - {fingerprint}:
            raise ValueError(
                f"load {load_id} in {self._path} had other rows or settings; "
                "use a new load number or a new destination"
            )
        self._folders.create(f"{self._path}/{load_id}/{fingerprint}")

    def mark_finished(self, load_id: int, fingerprint: str) -> None:
        """Write a completion marker, for sinks that cannot report whether a load finished."""
        self._folders.create(f"{self._path}/{load_id}/{fingerprint}/finished")

    def is_finished(self, load_id: int, fingerprint: str) -> bool:
        """Return whether :meth:`mark_finished` has been called for this load."""
        return self._folders.exists(f"{self._path}/{load_id}/{fingerprint}/finished")
