"""Parse candidate lists from the JSON responses of an external search store."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbline.functions.text import DECIMAL_PATTERN, finite


def with_hits(responses: DataFrame) -> DataFrame:
    """Replace ``response_json`` with ``hits``, an array of ``(doc_id, cab_id)`` structs.

    Hit order is preserved and missing fields are null. Malformed JSON or a missing hit list yields
    an empty array. Duplicate JSON keys resolve to the last value; to allow this, the function
    enables ``spark.sql.variant.allowDuplicateKeys`` on the session.
    """
    hits = F.transform("hits", lambda hit: F.struct(*_extract_ids(hit)))
    return _with_raw_hits(responses).withColumn("hits", hits)


def explode_hits(responses: DataFrame) -> DataFrame:
    """Return one row per hit with its zero-based ``hit_index``, ids, ``lat`` and ``lon``."""
    passthrough_cols = [name for name in responses.columns if name != "response_json"]
    # With a non-outer explode, Spark would infer an array size filter and parse the JSON twice.
    indexed_hits = F.posexplode_outer("hits").alias("hit_index", "_hit")
    hits = (
        _with_raw_hits(responses)
        .select(*passthrough_cols, indexed_hits)
        .dropna(subset=["hit_index"])
    )
    hit = F.col("_hit")
    return hits.select(
        *passthrough_cols,
        "hit_index",
        *_extract_ids(hit),
        _extract_coordinate(hit, "lat"),
        _extract_coordinate(hit, "lon"),
    )


def _with_raw_hits(responses: DataFrame) -> DataFrame:
    responses.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", True)
    # The parser ignores content after the first JSON value, so wrap the text in an array with a
    # sentinel it cannot contain. The sentinel is at index 1 only if the text is exactly one value.
    sentinel = F.xxhash64("response_json").cast("string")
    wrapped_json = F.concat(
        F.lit("["), "response_json", F.lit(',"'), sentinel, F.lit('"]')
    )
    hits = F.when(
        F.try_variant_get("_document", "$[1]", "string") == sentinel,
        F.try_variant_get("_document", "$[0].hits.hits", "array<variant>"),
    )
    return (
        responses.withColumn("_document", F.try_parse_json(wrapped_json))
        .withColumn("hits", F.coalesce(hits, F.array()))
        .drop("response_json", "_document")
    )


def _extract_ids(hit: Column) -> list[Column]:
    return [
        F.try_variant_get(hit, "$._id", "string").alias("doc_id"),
        F.try_variant_get(hit, "$._source.cab_id", "string").alias("cab_id"),
    ]


def _extract_coordinate(hit: Column, axis: str) -> Column:
    """Parse a coordinate from a JSON number or a plain decimal string."""
    value = F.try_variant_get(hit, f"$._source.cab_location.{axis}", "variant")
    text = value.try_cast("string")
    is_parseable = text.rlike(DECIMAL_PATTERN) | (
        F.schema_of_variant(value) != "STRING"
    )
    return F.when(is_parseable, finite(text.try_cast("double"))).alias(axis)
