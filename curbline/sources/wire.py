"""Wire format for both topics: one unquoted CSV line with a sender id and 19 trip fields."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbline.functions.barrier import pushdown_barrier
from curbline.functions.geo import is_valid_point
from curbline.functions.text import format_value, parse_value, trimmed
from curbline.sources.tables import TRIP_FIELDS

WIRE_FIELDS = {"id": "string", **TRIP_FIELDS}

CAB, RIDER = "cab", "rider"
REJECTING_VERDICTS = ("empty", "no_id", "bad_point")


def union_with_roles(cab_df: DataFrame, rider_df: DataFrame) -> DataFrame:
    """Union cab and rider rows (batch or streaming), tagging each with its ``role``."""
    return cab_df.select(F.lit(CAB).alias("role"), "*").unionByName(
        rider_df.select(F.lit(RIDER).alias("role"), "*"), allowMissingColumns=True
    )


def cast_fields(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast trimmed string columns to ``types``, flagging rows with a failed cast as ``unfit``."""
    df = df.selectExpr("*", *(f"{name} AS _{name}" for name in types))
    typed_df = df.withColumns(
        {
            name: parse_value(F.col(f"_{name}"), data_type)
            for name, data_type in types.items()
        }
    )
    cast_failed_sql = " OR ".join(
        f"(_{name} IS NOT NULL AND {name} IS NULL)" for name in types
    )
    return typed_df.withColumn("unfit", F.expr(cast_failed_sql)).drop(
        *(f"_{name}" for name in types)
    )


def parse_payloads(messages: DataFrame) -> DataFrame:
    """Replace ``payload`` with its 20 typed fields and a ``status``.

    The status is ``rejected`` for a missing id or invalid pickup, ``flagged`` for a wrong field
    count or failed cast, and ``ok`` otherwise. Successfully parsed fields are always kept.
    """
    parsed = split_fields(messages, "payload", WIRE_FIELDS)
    status = (
        F.when(
            F.col("id").isNull() | ~is_valid_point("pickup_lat", "pickup_lon"),
            "rejected",
        )
        .when((F.col("n_fields") != len(WIRE_FIELDS)) | F.col("unfit"), "flagged")
        .otherwise("ok")
    )
    return parsed.withColumn("status", status).drop("payload", "n_fields", "unfit")


def validate_messages(messages: DataFrame) -> DataFrame:
    """Extract the dispatch fields from ``payload`` and add the validation result as ``verdict``.

    Adds ``sender_id``, ``lat``, ``lon``, ``dropoff_lat`` and ``dropoff_lon``; the drop-off is null
    unless it is a valid point. The verdict is the first of ``empty``, ``no_id``, ``bad_point``,
    ``field_count``, ``zero_point`` and ``ok`` that applies. The first three reject the message.
    """
    dispatch_fields = ("id", "pickup_lat", "pickup_lon", "dropoff_lat", "dropoff_lon")
    parsed = split_fields(messages, "payload", WIRE_FIELDS, dispatch_fields)
    verdict = (
        F.when(trimmed("payload").isNull(), "empty")
        .when(F.col("id").isNull(), "no_id")
        .when(~is_valid_point("pickup_lat", "pickup_lon"), "bad_point")
        .when(F.col("n_fields") != len(WIRE_FIELDS), "field_count")
        .when((F.col("pickup_lat") == 0) & (F.col("pickup_lon") == 0), "zero_point")
        .otherwise("ok")
    )
    has_dropoff = is_valid_point("dropoff_lat", "dropoff_lon")
    return parsed.select(
        *messages.columns,
        F.col("id").alias("sender_id"),
        F.col("pickup_lat").alias("lat"),
        F.col("pickup_lon").alias("lon"),
        F.when(has_dropoff, F.col("dropoff_lat")).alias("dropoff_lat"),
        F.when(has_dropoff, F.col("dropoff_lon")).alias("dropoff_lon"),
        pushdown_barrier(verdict).alias("verdict"),
    )


def is_usable() -> Column:
    """Return a predicate for validated messages that have an id and a valid pickup point."""
    return ~F.col("verdict").isin(*REJECTING_VERDICTS)


def is_encodable(id_col: str) -> Column:
    """Check that a trip's strings have no commas or line breaks, as the format has no quoting."""
    return ~F.concat_ws("", id_col, "store_and_fwd").rlike(r"[,\r\n]")


def encode_payload(id_col: str) -> Column:
    """Serialize a trip as a CSV line. Nulls become empty fields to preserve field positions."""
    fields = [
        format_value(F.col(name), data_type) for name, data_type in TRIP_FIELDS.items()
    ]
    return F.array_join(F.array(F.col(id_col), *fields), ",", "")


def split_fields(
    df: DataFrame,
    line_col: str,
    schema: Mapping[str, str],
    selected_fields: Sequence[str] = (),
) -> DataFrame:
    """Parse all or selected fields of ``line_col``, adding ``n_fields`` and the ``unfit`` flag."""
    types = {name: schema[name] for name in selected_fields or schema}
    # Trimming inside transform() keeps the generated code small enough for the JVM to compile.
    positions = F.lit([list(schema).index(name) for name in types])
    split_df = (
        df.withColumn("_fields", F.split(line_col, ","))
        .withColumn(
            "_texts", F.transform(positions, lambda pos: trimmed(F.get("_fields", pos)))
        )
        .withColumns(
            {name: F.expr(f"_texts[{index}]") for index, name in enumerate(types)}
        )
        .withColumn("n_fields", F.array_size("_fields"))
    )
    return cast_fields(split_df.drop("_fields", "_texts"), types)
