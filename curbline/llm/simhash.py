"""Group near-duplicate documents by the Hamming distance between their SimHash fingerprints."""

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbline.llm import batches
from curbline.llm.columns import document_key, unique_column_name
from curbline.llm.popcount_grid import spanning_edges
from curbline.llm.words import NON_WHITE_SPACE, Words
from curbline.operators.components import connected_components
from curbline.operators.skew import lookup_join
from curbline.session import write_out

HASH_SEED = 42


def simhash(text: Column | str, shingle_words: int = 4) -> Column:
    """Return the 64-bit SimHash fingerprint of a text as a long.

    The text is tokenised on ASCII whitespace, with A-Z lower-cased. A bit is set if it is set in
    the XXH64 of more than half of the shingles, including duplicates. A text shorter than
    ``shingle_words`` words counts as one shingle, and a null text or one without words hashes to 0.
    """
    if shingle_words < 1:
        raise ValueError(f"shingle_words must be positive, got {shingle_words}")
    return batches.make_text_udf(
        partial(_compute_fingerprints, shingle_words=shingle_words), "long"
    )(text)


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row of ``docs``.

    Fingerprints are connected if they differ in at most ``max_distance`` bits, and ``component_id``
    is the smallest ``doc_id`` in the connected component. No matching pair is missed. Texts without
    words all share a fingerprint, and therefore a group. Duplicate rows are preserved, and
    ``component_id`` is null only if every id in the group is null. Columns other than ``doc_id``
    and ``text`` are ignored. Texts are never truncated, and empty input gives empty output.
    """
    fingerprints = _materialise_fingerprints(docs, shingle_words)
    grouped = lookup_join(
        fingerprints,
        _group_representatives(fingerprints, max_distance),
        ["fingerprint"],
        "key",
    )
    return grouped.select(
        "key.doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each of the :func:`near_duplicate_groups`.

    All columns are preserved. Null ids sort last, different texts with the same id are ordered by
    hash, and duplicate rows are reduced to one. Texts are shuffled once, after map-side
    deduplication, so even a heavily duplicated row does not become a hot key.
    """
    key_col = unique_column_name(docs, "key")
    rank_col = unique_column_name(docs, "copy")
    representatives = _group_representatives(
        _materialise_fingerprints(docs, shingle_words), max_distance
    )
    representative_keys = write_out(
        representatives.select(F.col("leader").alias(key_col)).distinct()
    )
    # The key types must match exactly for the join to reuse the window's shuffle. Use an inner
    # join because the optimizer would push a semi join below the window.
    return (
        docs.withColumn(
            key_col, document_key().cast(representative_keys.schema[key_col].dataType)
        )
        .withColumn(
            rank_col, F.row_number().over(Window.partitionBy(key_col).orderBy(key_col))
        )
        .filter(F.col(rank_col) == 1)
        .join(representative_keys, key_col)
        .drop(key_col, rank_col)
    )


def _materialise_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    fingerprint = simhash("text", shingle_words)
    return write_out(
        docs.select(document_key().alias("key"), fingerprint.alias("fingerprint"))
    )


def _group_representatives(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Map each distinct ``fingerprint`` to ``leader``, the key of its group's representative."""
    sort_key = F.struct(F.col("key.doc_id").isNull().alias("nameless"), "key")
    nodes = write_out(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    # Materialise so that no task needs separate Python workers for verification and contraction.
    edges = write_out(spanning_edges(nodes.select("fingerprint"), max_distance))
    components = connected_components(edges).withColumnRenamed("node", "fingerprint")
    connected_nodes = write_out(components.join(nodes, "fingerprint"))
    component_min_keys = connected_nodes.groupBy("component").agg(
        F.min("first").alias("best")
    )
    representatives = lookup_join(
        connected_nodes.drop("first"), component_min_keys, ["component"], "fingerprint"
    )
    return nodes.join(representatives, "fingerprint", "left").select(
        "fingerprint", F.coalesce("best", "first")["key"].alias("leader")
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words = Words.of(texts, NON_WHITE_SPACE)
    shingle_sizes = np.minimum(words.counts, shingle_words)
    n_shingles = np.where(shingle_sizes, words.counts - shingle_sizes + 1, 0)
    first_words = batches.concat_ranges(
        batches.sizes_to_offsets(words.counts)[:-1], n_shingles
    )
    starts = words.bounds[first_words]
    ends = words.bounds[first_words + np.repeat(shingle_sizes, n_shingles)] - 1

    stream = words.stream.tobytes()
    digest = xxhash.xxh64_intdigest
    shingles = zip(memoryview(starts), memoryview(ends))
    hashes = np.fromiter(
        (digest(stream[a:b], HASH_SEED) for a, b in shingles), "<u8", len(first_words)
    )

    # Build a per-text histogram for each byte of the hash, then convert it to per-bit counts.
    bit_table = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
        float
    )
    row_offsets = batches.segment_ids(n_shingles) * 256
    bit_counts = [
        np.bincount(row_offsets + byte, minlength=len(texts) * 256).reshape(-1, 256)
        @ bit_table
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority = 2 * np.hstack(bit_counts) > n_shingles[:, None]
    return pa.array(np.packbits(majority, axis=1).view("<i8").ravel())
