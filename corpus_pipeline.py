"""Five-stage pipeline that filters, deduplicates and orders raw documents for training.

Each stage consumes the previous stage's output, and all but the last return exactly the
``documents`` schema. Every stage handles nulls in any column, duplicate rows and empty input; see
the operators in :mod:`curbline.llm` for details.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbline.llm.decontamination import find_contamination
from curbline.llm.language_id import UNDETERMINED, LanguageIdentifier, read_vocabulary
from curbline.llm.line_dedup import drop_repeated_lines
from curbline.llm.mixing import mix_sources, tempered_weight_table
from curbline.llm.simhash import drop_near_duplicates
from curbline.llm.tables import read_documents, read_table
from curbline.session import write_out

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or have a low-confidence language prediction.

    A null ``lang`` is filled with the prediction. If there are no labelled documents to train on,
    only documents without letters are dropped.
    """
    model = LanguageIdentifier.fit(docs, read_vocabulary())
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}")).select(DOCUMENT_COLUMNS)
    return (
        model.predict(docs)
        .filter(
            (F.col("lang_pred") != UNDETERMINED)
            & (F.col("score") >= MIN_LANGUAGE_SCORE)
        )
        .withColumn("lang", F.coalesce("lang", "lang_pred"))
        .select(DOCUMENT_COLUMNS)
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines across documents, keeping each line only in its first document.

    Documents left blank are dropped. Unaffected documents pass through, even if null or empty.
    """
    is_changed = F.col("n_dropped") > 0
    deduplicated = drop_repeated_lines(docs).filter(
        ~is_changed | F.col("kept_text").rlike(r"\S")
    )
    return _update_text(deduplicated, is_changed, F.col("kept_text"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id from each group of near duplicates."""
    return drop_near_duplicates(
        docs.select(DOCUMENT_COLUMNS), shingle_words=4, max_distance=4
    )


def remove_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop contaminated documents and remove benchmark passages from the rest.

    Documents with no benchmark passages pass through unchanged, even if null or empty.
    """
    scored = find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    return _update_text(
        scored.filter("NOT contaminated"), F.col("n_hit") > 0, F.col("clean_text")
    )


def mix_for_training(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign documents a training ``position``, weighting sources by the square root of their size.

    Large sources are downsampled and small ones upsampled to at most twice their size, to within
    one block of four rows. Null sources are treated as a single source.
    """
    return mix_sources(docs.select(DOCUMENT_COLUMNS), tempered_weight_table(docs))


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_text),
    ("source_mixing", mix_for_training),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``, storing each result as Parquet in the shared folder."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = write_out(stage(spark, docs, sf_dir))
    return docs


def _update_text(docs: DataFrame, is_changed: Column, text: Column) -> DataFrame:
    """Replace ``text`` and recompute ``n_chars`` for rows where ``is_changed`` is true."""
    updates = {"text": text, "n_chars": F.length(text).cast("long")}
    columns = {
        name: F.when(is_changed, value).otherwise(F.col(name))
        for name, value in updates.items()
    }
    return docs.withColumns(columns).select(DOCUMENT_COLUMNS)
