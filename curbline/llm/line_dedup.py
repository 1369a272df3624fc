"""Deduplicate lines across documents using an index with incremental inserts and deletes."""

import hashlib
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbline.llm import batches
from curbline.llm.columns import (
    document_key,
    let,
    unique_column_name,
    with_struct_fields,
)
from curbline.llm.cuckoo import KEY_BYTES, CuckooFilters
from curbline.operators.arrow import numbers
from curbline.operators.skew import lookup_join
from curbline.session import write_out

REFERENCE_SCHEMA = "key binary, doc_id long"
COUNT_SCHEMA = "key binary, n_docs long, owner long"
RESULT_SCHEMA = (
    "n_lines long, n_dropped long, kept_text string, "
    "dropped array<struct<line_no: long, line: string>>"
)


@dataclass(frozen=True)
class LineIndex:
    """Inverted index from lines to documents. Updates return a new index; the old one stays valid.

    Texts are split on ``\\n``; a null or empty text is one empty line. A line's key is its hash
    after trimming ASCII whitespace and lowercasing A-Z. Lines shorter than ``min_chars`` after
    normalization have no key and are never dropped.

    Attributes:
        references: one row per distinct ``key`` and ``doc_id`` pair.
        counts: the exact document count (``n_docs``) and smallest id (``owner``) for each ``key``.
        repeated: cuckoo filters of the keys found in two or more documents. They let almost all
            other lines skip the lookup in ``counts``, which is the source of truth.
    """

    references: DataFrame
    counts: DataFrame
    repeated: CuckooFilters
    min_chars: int

    @classmethod
    def empty(cls, spark: SparkSession, min_chars: int = 10) -> "LineIndex":
        """Create an empty index."""
        references = spark.createDataFrame([], REFERENCE_SCHEMA).limit(0)
        counts = spark.createDataFrame([], COUNT_SCHEMA).limit(0)
        return cls(references, counts, CuckooFilters.empty(spark), min_chars)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "LineIndex":
        """Load an index written by :meth:`save`."""
        settings, references, counts, filters = (
            spark.read.parquet(f"{folder}/{name}")
            for name in ("settings", "references", "counts", "filters")
        )
        n_shards, min_chars = settings.first()
        return cls(references, counts, CuckooFilters(filters, n_shards), min_chars)

    def save(self, folder: str) -> None:
        """Save to a new folder. Settings are written last so a partial write cannot be loaded."""
        self.references.write.parquet(f"{folder}/references")
        self.counts.write.parquet(f"{folder}/counts")
        self.repeated.tables.write.parquet(f"{folder}/filters")
        settings = self.counts.sparkSession.range(1, numPartitions=1).select(
            F.lit(self.repeated.n_shards).alias("n_shards"),
            F.lit(self.min_chars).alias("min_chars"),
        )
        settings.write.parquet(f"{folder}/settings")

    def insert(self, docs: DataFrame) -> "LineIndex":
        """Index the lines of each ``text`` under its ``doc_id``.

        A document counts once per key, regardless of duplicate lines, rows or inserts. Rows with
        a null id are not indexed. To replace a text, delete its id first.
        """
        return self._with_lines(self._lines(docs))

    def admit(self, docs: DataFrame) -> tuple["LineIndex", DataFrame]:
        """:meth:`insert` documents and then :meth:`deduplicate` them, hashing each line once."""
        lines = write_out(self._lines(docs))
        index = self._with_lines(lines)
        return index, index._without_repeats(docs, lines)

    def delete(self, doc_ids: DataFrame) -> "LineIndex":
        """Remove each ``doc_id`` as if it had never been inserted. Unknown ids are ignored.

        Lines owned by a deleted document are reassigned to the smallest id that still has them.
        """
        deleted_ids = doc_ids.select("doc_id").distinct()
        references = write_out(self.references.join(deleted_ids, "doc_id", "left_anti"))
        affected = (
            self.references.join(deleted_ids, "doc_id", "left_semi")
            .select("key")
            .distinct()
        )
        recounted = _count_references(
            lookup_join(references, affected, ["key"], "doc_id", "inner")
        )
        counts = self.counts.join(affected, "key", "left_anti").unionByName(recounted)
        return self._moved_to(references, counts)

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Drop lines whose key occurs in two or more indexed documents, except from the owner.

        Adds ``n_lines`` (before dropping), ``n_dropped``, ``kept_text`` and ``dropped``, which
        holds the removed lines and their zero-based line numbers for :func:`restored_text`. All
        rows are kept, including duplicates. A row with a null id is never an owner, and a null
        text gives an empty ``kept_text``. Texts of any length are processed in full, empty input
        gives empty output, and input columns with the same names as the added ones are replaced.
        """
        return self._without_repeats(docs, write_out(self._lines(docs)))

    def _with_lines(self, lines: DataFrame) -> "LineIndex":
        new_references = write_out(
            lines.select("key", "doc.doc_id")
            .dropna()
            .distinct()
            .join(self.references, ["key", "doc_id"], "left_anti")
        )
        counts = (
            self.counts.unionByName(_count_references(new_references))
            .groupBy("key")
            .agg(F.sum("n_docs").alias("n_docs"), F.min("owner").alias("owner"))
        )
        return self._moved_to(self.references.unionByName(new_references), counts)

    def _without_repeats(
        self, docs: DataFrame, materialized_lines: DataFrame
    ) -> DataFrame:
        candidates = write_out(self.repeated.screen(materialized_lines, "doc"))
        doc_col = unique_column_name(docs, "doc")
        line_nos = unique_column_name(docs, "line_nos")
        lines_to_drop = (
            lookup_join(
                candidates, _filter_repeated(self.counts), ["key"], "doc", "inner"
            )
            .filter(~F.col("doc.doc_id").eqNullSafe(F.col("owner")))
            .groupBy(F.col("doc").alias(doc_col))
            .agg(F.collect_set("line_no").alias(line_nos))
        )
        joined = docs.join(
            write_out(lines_to_drop), document_key() == F.col(doc_col), "left"
        )
        drop_lines_udf = batches.make_text_udf(_drop_lines, RESULT_SCHEMA)
        return with_struct_fields(joined, drop_lines_udf("text", line_nos)).drop(
            doc_col, line_nos
        )

    def _lines(self, docs: DataFrame) -> DataFrame:
        """Return ``doc``, ``line_no`` and ``key`` for every line with a non-null key."""
        keys = batches.make_text_udf(
            partial(_line_keys, min_chars=self.min_chars), "array<binary>"
        )
        lines = F.posexplode(keys("text")).alias("line_no", "key")
        return docs.select(document_key().alias("doc"), lines).filter(
            F.col("key").isNotNull()
        )

    def _moved_to(self, references: DataFrame, counts: DataFrame) -> "LineIndex":
        """Return an index with filters synced to ``counts``, rebuilding them if over capacity."""
        counts = write_out(counts)
        before, after = (
            _filter_repeated(df).select("key") for df in (self.counts, counts)
        )
        filters, n_keys = self.repeated, after.count()
        if n_keys > filters.capacity:
            filters = CuckooFilters.empty(counts.sparkSession, 2 * n_keys)
            before = before.limit(0)
        inserts = after.join(before, "key", "left_anti").withColumn(
            "present", F.lit(True)
        )
        deletes = before.join(after, "key", "left_anti").withColumn(
            "present", F.lit(False)
        )
        filters = filters.updated(inserts.unionByName(deletes))
        return replace(self, references=references, counts=counts, repeated=filters)


def drop_repeated_lines(docs: DataFrame, min_chars: int = 10) -> DataFrame:
    """Index ``docs`` and deduplicate them against each other; see :meth:`LineIndex.deduplicate`."""
    _, deduplicated = LineIndex.empty(docs.sparkSession, min_chars).admit(docs)
    return deduplicated


def restored_text() -> Column:
    """Reconstruct the text from before :meth:`LineIndex.deduplicate`; null texts become empty."""
    all_nos = F.sequence(F.lit(0), F.col("n_lines") - 1)
    kept_nos = F.array_except(all_nos, F.col("dropped.line_no"))
    kept_lines = let(
        F.split("kept_text", "\n"),
        lambda lines: F.transform(
            kept_nos,
            lambda line_no, i: F.struct(
                line_no.alias("line_no"), lines[i].alias("line")
            ),
        ),
    )
    return F.array_join(
        F.sort_array(F.concat(kept_lines, F.col("dropped")))["line"], "\n"
    )


def _count_references(references: DataFrame) -> DataFrame:
    per_key = references.groupBy("key")
    return per_key.agg(F.count("*").alias("n_docs"), F.min("doc_id").alias("owner"))


def _filter_repeated(counts: DataFrame) -> DataFrame:
    return counts.filter(F.col("n_docs") >= 2)


def _split_lines(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened lines and the line count of each text."""
    lines = pc.split_pattern(texts.fill_null(""), "\n")
    return lines.flatten(), numbers(lines.value_lengths()).astype(np.int64)


def _line_keys(texts: pa.Array, min_chars: int) -> pa.Array:
    lines, n_lines = _split_lines(texts)
    cleaned = pc.ascii_lower(pc.ascii_trim_whitespace(lines))
    cleaned = pc.if_else(
        pc.greater_equal(pc.utf8_length(cleaned), min_chars), cleaned, None
    )
    keys = [
        None if line is None else hashlib.sha256(line).digest()[:KEY_BYTES]
        for line in cleaned.cast(pa.binary()).to_pylist()
    ]
    return batches.lists(n_lines, pa.array(keys, pa.binary()))


def _drop_lines(texts: pa.Array, line_nos: pa.Array) -> pa.StructArray:
    lines, n_lines = _split_lines(texts)
    n_dropped = numbers(line_nos.value_lengths().fill_null(0)).astype(np.int64)
    offsets = np.repeat(batches.sizes_to_offsets(n_lines)[:-1], n_dropped)
    to_drop = np.zeros(len(lines), bool)
    to_drop[offsets + numbers(line_nos.flatten())] = True
    dropped = batches.struct(
        line_no=np.flatnonzero(to_drop) - offsets, line=lines.filter(to_drop)
    )
    return batches.struct(
        n_lines=n_lines,
        n_dropped=n_dropped,
        kept_text=pc.binary_join(
            batches.lists(n_lines - n_dropped, lines.filter(~to_drop)), "\n"
        ),
        dropped=batches.lists(n_dropped, dropped),
    )
