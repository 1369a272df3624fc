"""Reservations: the latest cab assigned to each rider in each round."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbline.operators.skew import lookup_join
from curbline.sources.store import KeyedTable

RESERVATION_KEY = ("round_id", "cust_id")


def latest_reservations(assignments: DataFrame) -> DataFrame:
    """Return the latest assignment for each rider and round.

    Assignments are ordered by ``ts``, ``request_id`` and, if present, ``entry_id``. The result
    keeps these columns so it can be merged with more assignments later.
    """
    order_cols = [
        name for name in ("ts", "request_id", "entry_id") if name in assignments.columns
    ]
    return (
        assignments.dropna(subset=["cust_id"])
        .groupBy(*RESERVATION_KEY)
        .agg(F.max(F.struct(*order_cols, "cab_id")).alias("_last"))
        .select(*RESERVATION_KEY, "_last.*")
    )


def reservation_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the reservation table. Upserts of log entries are idempotent and order-independent."""
    schema = "round_id long, cust_id string, ts timestamp, request_id long, entry_id long, cab_id string"
    return KeyedTable(spark, path, schema, latest_reservations)


def get_rider_reservations(assignments: DataFrame, cust_id: str) -> DataFrame:
    """Return a rider's reservations, at most one per round."""
    return latest_reservations(assignments.filter(F.col("cust_id") == cust_id))


def with_reserved_cab(df: DataFrame, reservations: DataFrame, id_col: str) -> DataFrame:
    """Add ``reserved_cab_id`` for each row's rider and round; null if there is no reservation."""
    reserved_cabs = reservations.select(
        *RESERVATION_KEY, F.col("cab_id").alias("reserved_cab_id")
    )
    return lookup_join(df, reserved_cabs, RESERVATION_KEY, id_col, may_broadcast=False)


def confirm_requests(requests: DataFrame, reservations: DataFrame) -> DataFrame:
    """Add ``reserved_cab_id``, ``status`` and the JSON ``confirmation`` sent to the rider.

    A request is confirmed if its rider has a reservation in the same round, even one made for a
    different request.
    """
    has_reservation = F.col("reserved_cab_id").isNotNull()
    return with_reserved_cab(requests, reservations, "request_id").withColumns(
        {
            "status": F.when(has_reservation, "confirmed").otherwise("unconfirmed"),
            "confirmation": F.when(has_reservation, _confirmation_json()),
        }
    )


def _confirmation_json() -> Column:
    return F.to_json(
        F.struct(
            F.lit("ok").alias("success"),
            F.col("cust_id").alias("cust"),
            F.col("reserved_cab_id").alias("cab"),
        )
    )
