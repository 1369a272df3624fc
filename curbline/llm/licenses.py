"""Detect license notices with MinHash LSH over sliding windows, using only Spark built-ins.

Each template is split into pieces of a few shingles. For each piece size ``s``, a document is
covered by windows of ``2 s`` shingles with stride ``s``, so every span of ``s`` shingles falls
within a window. If a passage contains a fraction ``c`` of a template, it contains that fraction of
some piece, and that piece has a Jaccard similarity of at least ``c / (3 - c)`` with some window.
The number of bands is chosen so that such a pair collides with high probability. Each candidate
template is then verified by counting its shingles in the document.

Shingles that appear in no template are filtered out of the windows. They cannot be part of an
intersection, so this only increases similarity and avoids computing signatures for ordinary text.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbline.functions.barrier import pushdown_barrier
from curbline.llm.columns import document_key, literal_rows
from curbline.llm.license_templates import CATEGORIES, Template, common_templates
from curbline.operators.skew import broadcast_if_small
from curbline.session import write_out

SHINGLE_WORDS = 3
PIECE_SHINGLES = 8
BAND_ROWS = 2


def min_bands_required(min_containment: float, miss_probability: float) -> int:
    """Return the fewest LSH bands that meet ``miss_probability`` at the containment threshold."""
    similarity = min_containment / (3 - min_containment)
    return math.ceil(math.log(miss_probability) / math.log1p(-(similarity**BAND_ROWS)))


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] | None = None,
    min_containment: float = 0.8,
    miss_probability: float = 1e-4,
) -> DataFrame:
    """Return ``doc_id``, ``licenses``, ``category`` and ``matches`` for each row of ``docs``.

    Words are lowercased runs of letters and digits. A shingle is three words, so shorter templates
    never match. A template matches if at least ``min_containment`` of its shingles occur in
    ``text``. Only the licenses with the highest containment in each family are kept, including
    ties. ``matches`` holds each license's ``containment`` and ``first_word``, the zero-based word
    offset of the match. ``category`` is that of the most restrictive matched license.

    Texts without a notice, including null and empty ones, get empty lists and a null category.
    Null ids and duplicate rows are preserved, empty input gives empty output, and other columns
    are ignored. Texts of any length are scanned in full and never shuffled.
    """
    if not (0 < min_containment <= 1 and 0 < miss_probability < 1):
        raise ValueError(
            "min_containment and miss_probability must lie between 0 and 1"
        )
    template_df = _template_shingles(
        docs, common_templates() if templates is None else templates
    )
    n_shingles = template_df.count()
    n_bands = min_bands_required(min_containment, miss_probability)

    strides = template_df.groupBy("shingle").agg(
        F.collect_set("stride").alias("strides")
    )
    shingles = _shingles(docs.select(document_key().alias("doc"), "text"))
    matched_shingles = write_out(
        shingles.join(broadcast_if_small(strides, n_shingles), "shingle")
    )

    pieces = template_df.groupBy("template", "piece", "stride").agg(_hashed_shingles())
    piece_bands = pieces.select("template", _bands(n_bands))
    candidates = (
        _windows(matched_shingles, min_containment)
        .select("doc", _bands(n_bands))
        .join(broadcast_if_small(piece_bands, n_shingles * n_bands), "band")
        .select("doc", "template")
        .distinct()
    )
    verified = (
        matched_shingles.groupBy("doc", "shingle")
        .agg(F.min("at").alias("first_word"))
        .join(broadcast_if_small(template_df, n_shingles), "shingle")
        .join(candidates, ["doc", "template"], "left_semi")
        .groupBy("doc", "template", "license", "category", "family")
        .agg(
            (F.count("*") / F.first("size")).alias("containment"),
            F.min("first_word").alias("at"),
        )
        .filter(F.col("containment") >= min_containment)
    )
    result = docs.select(document_key().alias("doc")).join(
        _aggregate_by_document(verified), "doc", "left"
    )
    matches = F.coalesce("matches", F.array())
    return result.select(
        "doc.doc_id",
        matches["license"].alias("licenses"),
        "category",
        matches.alias("matches"),
    )


def _shingles(df: DataFrame) -> DataFrame:
    """Explode ``text`` into one row per ``shingle``, with its starting word offset in ``at``."""
    words = F.array_remove(F.split(F.lower("text"), r"[^\p{L}\p{N}]+"), "")
    last_start = F.size("words") - SHINGLE_WORDS
    shingle = F.concat_ws(
        " ", *(F.col("words")[F.col("at") + i] for i in range(SHINGLE_WORDS))
    )
    return (
        df.withColumn("words", pushdown_barrier(words))
        .withColumn(
            "at", F.explode(F.when(last_start >= 0, F.sequence(F.lit(0), last_start)))
        )
        .select(*df.drop("text").columns, "at", shingle.alias("shingle"))
    )


def _template_shingles(docs: DataFrame, templates: Sequence[Template]) -> DataFrame:
    """Return each shingle with its ``template``, template ``size``, ``piece`` and ``stride``."""
    if unknown := {template.category for template in templates} - set(CATEGORIES):
        raise ValueError(
            f"unknown categories {sorted(unknown)}; use one of {CATEGORIES}"
        )
    rows = [
        template._asdict()
        | {"template": index, "family": template.family or template.license}
        for index, template in enumerate(templates)
    ]
    schema = (
        "template: int, license: string, category: string, family: string, text: string"
    )
    size = F.col("size")
    return write_out(
        _shingles(literal_rows(docs.sparkSession, rows, schema))
        .withColumn("size", F.count("*").over(Window.partitionBy("template")))
        .withColumn(
            "piece", F.floor(F.col("at") * F.ceil(size / PIECE_SHINGLES) / size)
        )
        .withColumn(
            "stride", F.count("*").over(Window.partitionBy("template", "piece"))
        )
    )


def _windows(matched_shingles: DataFrame, min_containment: float) -> DataFrame:
    """Return windows with enough template shingles to cover ``min_containment`` of a piece."""
    return (
        matched_shingles.withColumn("stride", F.explode("strides"))
        .withColumn(
            "window", F.expr("explode(array(at div stride, at div stride - 1))")
        )
        .groupBy("doc", "stride", "window")
        .agg(_hashed_shingles())
        .filter(F.size("hashes") / F.col("stride") >= min_containment)
    )


def _hashed_shingles() -> Column:
    """Collect one shingle hash per position, ignoring duplicate rows."""
    position_hashes = F.collect_set(F.struct("at", F.xxhash64("shingle").alias("hash")))
    return position_hashes["hash"].alias("hashes")


def _bands(n_bands: int) -> Column:
    """Explode the MinHash signature of ``hashes`` into one row per LSH ``band``."""

    def min_hash(seed: Column) -> Column:
        return F.array_min(F.transform("hashes", lambda value: F.xxhash64(value, seed)))

    def hash_band(idx: Column) -> Column:
        return F.xxhash64(
            "stride", *(min_hash(idx * BAND_ROWS + row) for row in range(BAND_ROWS))
        )

    return F.explode(
        F.transform(F.sequence(F.lit(1), F.lit(n_bands)), hash_band)
    ).alias("band")


def _aggregate_by_document(verified: DataFrame) -> DataFrame:
    """Return each document's best ``matches`` per family and its most restrictive ``category``.

    Matches are sorted by license.
    """
    max_containment = F.max("containment").over(Window.partitionBy("doc", "family"))
    restrictiveness = F.array_position(F.lit(CATEGORIES), F.col("category"))
    match = F.struct("license", "containment", "first_word")
    return (
        verified.repartition("doc")
        .withColumn("best", max_containment)
        .filter("containment = best")
        .groupBy("doc", "license", "category", "containment")
        .agg(F.min("at").alias("first_word"))
        .groupBy("doc")
        .agg(
            F.sort_array(F.collect_list(match)).alias("matches"),
            F.max_by("category", restrictiveness).alias("category"),
        )
    )
