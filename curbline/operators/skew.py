"""Skew-resistant joins for keys that account for a large share of the rows."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbline.session import TaskLimits, materialize_with_aggregates, shuffle_partitions

# Any key outside the top 1,000 holds under 0.1% of the rows, which adaptive query execution (AQE)
# can handle. This limit also bounds the size of the broadcast list of hot keys.
MAX_SALTED_KEYS = 1_000
SAMPLES_PER_SALT = 100

SALT = "_slice"
HIGH_REPLICATION_FACTOR = 32


class SaltedTables(NamedTuple):
    """Salted join inputs. Each pair of rows sharing a key matches once on ``extra_keys``."""

    left: DataFrame
    right: DataFrame
    extra_keys: tuple[str, ...] = ()
    left_repeated: bool = False
    most_slices: int = 1


def row_salt(row_id: str, num_salts: Column) -> Column:
    """Derive a salt from the row id, so it is stable across retries and duplicate rows."""
    return F.pmod(F.xxhash64(row_id), num_salts).cast("int")


def explode_salts(num_salts: Column) -> Column:
    """Replicate a row once per salt value on the other side of the join."""
    return F.explode(F.sequence(F.lit(0), (num_salts - 1).cast("int")))


def repartition_for_replication(
    df: DataFrame, row_id: str, replication_factor: int
) -> DataFrame:
    """Repartition before heavy replication so that no single task produces all the copies."""
    if replication_factor <= HIGH_REPLICATION_FACTOR:
        return df
    return df.repartition(shuffle_partitions(df.sparkSession), row_id)


def group_sizes(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count the rows per key on each side, as ``n_left`` and ``n_right``."""
    combined = left.select(*keys, F.lit(True).alias("_left")).unionByName(
        right.select(*keys, F.lit(False).alias("_left"))
    )
    return combined.groupBy(*keys).agg(
        F.count_if("_left").alias("n_left"),
        F.count_if(~F.col("_left")).alias("n_right"),
    )


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Broadcast a narrow DataFrame if ``row_count`` allows it, else hint a sort-merge join."""
    if row_count <= TaskLimits.of(df.sparkSession).broadcast_rows:
        return F.broadcast(df)
    return df.hint("merge")


class LargeScopes:
    """Separates the oversized scopes listed in ``sizes`` from those that fit in one task.

    Attributes:
        n_scopes: the number of oversized scopes.
        n_rows: the sum of their ``n_left``.
    """

    def __init__(self, sizes: DataFrame, scope: Sequence[str]):
        sizes, stats = materialize_with_aggregates(
            sizes, scopes=F.count("*"), rows=F.sum("n_left")
        )
        self._scope = list(scope)
        self._sizes = broadcast_if_small(sizes, stats.scopes)
        self.n_scopes = stats.scopes
        self.n_rows = stats.rows or 0

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into the rows outside the oversized scopes and the rows inside them."""
        if not self.n_scopes:
            return df, df.limit(0)
        if not self._scope:
            return df.limit(0), df
        return tuple(
            df.join(self._sizes, self._scope, how) for how in ("left_anti", "left_semi")
        )


def slice_groups(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    row_ids: tuple[str, str],
    max_rows: tuple[int, int],
) -> SaltedTables:
    """Salt the oversized groups of a many-to-many join into a grid of bounded-size buckets.

    Each side of an oversized group is hashed into buckets of about ``max_rows`` rows, and each
    bucket is replicated once per bucket on the other side. Other groups are not split.
    """
    salt_counts = group_sizes(left, right, keys).select(
        *keys,
        F.ceil(F.col("n_left") / max_rows[0]).alias("_lefts"),
        F.ceil(F.col("n_right") / max_rows[1]).alias("_rights"),
    )
    oversized, stats = materialize_with_aggregates(
        salt_counts.filter("_lefts > 1 OR _rights > 1"),
        groups=F.count("*"),
        lefts=F.max("_lefts"),
        rights=F.max("_rights"),
    )
    if stats.groups == 0:
        return SaltedTables(left, right)

    oversized = broadcast_if_small(oversized, stats.groups)
    left_salts = F.greatest("_lefts", F.lit(1))
    right_salts = F.greatest("_rights", F.lit(1))

    def add_grid_salt(df: DataFrame, grid_row: Column, grid_col: Column) -> DataFrame:
        joined = df.join(oversized, list(keys), "left").withColumns(
            {"_i": grid_row, "_j": grid_col}
        )
        return joined.select(
            *df.columns, (F.col("_i") * right_salts + F.col("_j")).alias(SALT)
        )

    left = repartition_for_replication(left, row_ids[0], stats.rights)
    right = repartition_for_replication(right, row_ids[1], stats.lefts)
    return SaltedTables(
        add_grid_salt(
            left, row_salt(row_ids[0], left_salts), explode_salts(right_salts)
        ),
        add_grid_salt(
            right, explode_salts(left_salts), row_salt(row_ids[1], right_salts)
        ),
        extra_keys=(SALT,),
        left_repeated=stats.rights > 1,
        most_slices=max(stats.lefts, 1) * max(stats.rights, 1),
    )


def salted_pair_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], row_ids: tuple[str, str]
) -> DataFrame:
    """Run a many-to-many inner equi-join, salting hot keys to spread them across tasks."""
    spark = left.sparkSession
    max_rows = TaskLimits.of(spark).cell_rows
    salted = slice_groups(left, right, keys, row_ids, (max_rows, max_rows))
    # Pin the partition count because the output is far larger than the input: AQE would size
    # the join by its input and coalesce partitions.
    num_partitions = shuffle_partitions(spark)
    keys = [*keys, *salted.extra_keys]
    return (
        salted.left.repartition(num_partitions, *keys)
        .join(salted.right.repartition(num_partitions, *keys).hint("merge"), keys)
        .drop(SALT)
    )


def key_hash(keys: Sequence[str]) -> Column:
    """Return a non-null hash of zero or more key columns."""
    return F.xxhash64(F.lit(0), *keys)


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], row_ids: Sequence[str]
) -> DataFrame:
    """Sample by row id to find the top hot keys (``_key_hash``) and salt counts (``_slices``)."""
    max_rows = TaskLimits.of(df.sparkSession).key_rows
    stride = max(1, max_rows // SAMPLES_PER_SALT)
    return (
        df.filter(F.pmod(F.hash(*row_ids), F.lit(stride)) == 0)
        .groupBy(key_hash(keys).alias("_key_hash"))
        .agg(F.ceil(F.count("*") * stride / max_rows).alias("_slices"))
        .filter(F.col("_slices") > 1)
        .orderBy(F.desc("_slices"), "_key_hash")
        .limit(MAX_SALTED_KEYS)
    )


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    row_id: str,
    how: str = "left",
    may_broadcast: bool = True,
) -> DataFrame:
    """Join ``facts`` to a ``lookup`` table with one row per key, salting hot keys.

    Hot keys are detected by sampling on a hash of ``row_id``. This scans ``facts`` a second
    time, so materialize it first if it is expensive to compute. ``how`` is ``left``,
    ``inner``, ``left_semi`` or ``left_anti``. Disable ``may_broadcast`` for a lookup that grows
    with the fact table, so it stays on the executors regardless of its file size.
    """
    hot_keys = F.broadcast(find_hot_keys(facts, keys, [row_id]))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        # Joining on the hash lets null keys be salted too.
        joined = df.withColumn("_key_hash", key_hash(keys)).join(
            hot_keys, "_key_hash", "left"
        )
        return joined.select(*df.columns, salt.alias("_salt"))

    num_salts = F.coalesce("_slices", F.lit(1))
    replicated = add_salt(lookup, explode_salts(num_salts))
    return (
        add_salt(facts, row_salt(row_id, num_salts))
        .join(
            replicated if may_broadcast else replicated.hint("merge"),
            [*keys, "_salt"],
            how,
        )
        .drop("_salt")
    )
