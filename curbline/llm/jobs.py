"""Predefined jobs that run each corpus operator on the full tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbline.llm.columns import in_fold
from curbline.llm.decontamination import find_contamination
from curbline.llm.language_id import LanguageIdentifier, read_vocabulary
from curbline.llm.licenses import scan_licenses
from curbline.llm.line_dedup import drop_repeated_lines
from curbline.llm.lm_scoring import score_documents
from curbline.llm.mixing import mix_sources, tempered_weight_table
from curbline.llm.multi_index import MultiIndex
from curbline.llm.pii import find_personal_data
from curbline.llm.pii_labelers import BASE_PATTERNS
from curbline.llm.simhash import near_duplicate_groups
from curbline.llm.tables import read_documents, read_table


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII spans, plus per-kind counts and a digest of its base spans."""

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(entries, ",")

    def count_base_spans(kind: str) -> Column:
        return F.size(F.filter(base_spans, lambda span: span.kind == kind)).cast("long")

    base_spans = F.filter("spans", lambda span: span.base)
    return find_personal_data(read_documents(spark, data_dir)).select(
        "doc_id",
        *(count_base_spans(kind).alias(f"n_{kind}") for kind in BASE_PATTERNS),
        F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word overlap with the benchmark and a digest of matched item ids."""
    docs = read_documents(spark, data_dir)
    benchmark = read_table(spark, data_dir, "benchmark")
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return find_contamination(docs.select("doc_id", "text"), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


_LOWER_SQL = "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WORDS_SQL = rf"""regexp_extract_all({_LOWER_SQL.format("coalesce(text, '')")},
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

CONTAMINATION_REPORT_SQL = f"""
WITH docs AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
items AS (SELECT item_id, {_WORDS_SQL} AS words, least(len(words), 13) AS size FROM benchmark),
windows AS (
    SELECT item_id, size, unnest([
        array_to_string(words[i : i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)
    ]) AS passage
    FROM items WHERE size > 0),
passages AS (
    SELECT doc_id, unnest(range(1, len(words) - size + 2)) AS start, unnest([
        array_to_string(words[i : i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)
    ]) AS passage
    FROM docs JOIN (SELECT DISTINCT size FROM windows) ON size <= len(words)),
hit_words AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(start, start + size)) AS word
    FROM passages JOIN windows USING (passage))
SELECT doc_id, any_value(len(words)) AS n_words, count(DISTINCT word) AS n_hit,
    count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM docs LEFT JOIN hit_words USING (doc_id) GROUP BY doc_id
"""


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with language models trained on six of seven folds."""
    return score_documents(read_documents(spark, data_dir), held_out=in_fold(7, 2))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbors of every vector whose id is divisible by 50."""
    vectors = read_table(spark, data_dir, "embeddings")
    return MultiIndex.build(vectors, k=5).search(vectors.filter("vec_id % 50 = 0"), k=5)


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with a model trained on two of three folds."""
    docs = read_documents(spark, data_dir).withColumn("held_out", in_fold(3, 1))
    model = LanguageIdentifier.fit(docs.filter("NOT held_out"), read_vocabulary())
    return model.predict(docs).select("doc_id", "held_out", "lang_pred", "score")


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's hex fingerprint and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a corpus-length training order, weighting sources by the square root of their size."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source")
    return mix_sources(docs, tempered_weight_table(docs))


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licenses declared in each document."""
    return scan_licenses(read_documents(spark, data_dir))


def repeated_lines_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, count lines dropped as duplicates of earlier documents and hash the rest."""
    return drop_repeated_lines(read_documents(spark, data_dir)).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256")
    )


_LINE_KEY_SQL = _LOWER_SQL.format(
    r"regexp_replace(line, '^[ \t-\r]+|[ \t-\r]+$', '', 'g')"
)

REPEATED_LINES_REPORT_SQL = f"""
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents),
lines AS (SELECT doc_id, unnest(lines) AS line, unnest(range(len(lines))) AS line_no FROM split),
keyed AS (SELECT *, {_LINE_KEY_SQL} AS key FROM lines),
judged AS (
    SELECT *, length(key) >= 10 AND doc_id > min(doc_id) OVER (PARTITION BY key) AS dropped
    FROM keyed)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT dropped), ''))
        AS kept_sha256
FROM judged GROUP BY doc_id
"""
