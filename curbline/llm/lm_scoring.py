"""Score texts by code length under context-tree weighting (CTW), with a unigram baseline."""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbline.llm import batches
from curbline.llm.context_tree import MAX_DEPTH, gram_scores
from curbline.llm.key_sums import KeyExtractor, sum_over_keys, count_keys
from curbline.llm.words import NON_WHITE_SPACE, Words
from curbline.session import write_out

END_BYTE = ord("\n")


def score_documents(docs: DataFrame, held_out: Column, depth: int = 4) -> DataFrame:
    """Train on all rows that are not ``held_out`` and score the full ``text`` of every row.

    Texts are tokenized on ASCII whitespace, with A-Z lowercased and an end token appended. In the
    byte sequence, each word is followed by a space and the end token is a line feed. Each byte is
    predicted from up to ``depth`` preceding bytes. Returns one row per row of ``docs``, with:

    - ``doc_id`` and ``held_out``;
    - ``n_tokens``, ``n_known`` (in-vocabulary tokens) and ``train_tokens`` (total in training);
    - ``base_score``, the log10 probability under a unigram model with add-one smoothing;
    - ``score``, the log10 probability under the context tree, ``n_bytes`` and ``bits_per_byte``.

    A null or empty text has only the end token. Rows with a null ``held_out`` are used for
    training, and duplicate rows are each counted and scored. With no training rows every byte
    costs eight bits, and empty input gives empty output. Other columns are ignored. The models are
    stored as DataFrames and are not pruned.
    """
    if not 0 <= depth <= MAX_DEPTH:
        raise ValueError(f"depth must lie between 0 and {MAX_DEPTH}, got {depth}")
    docs = docs.select("doc_id", held_out.eqNullSafe(True).alias("held_out"), "text")
    words = KeyExtractor(_extract_words, "binary")
    ngrams = KeyExtractor(partial(_extract_byte_ngrams, depth=depth), "long")

    word_counts = count_keys(docs, words)
    in_vocab = F.col("n_train") > 0
    n_end_tokens = docs.filter(~F.col("held_out")).count()
    n_words, vocab_size = word_counts.agg(
        F.sum("n_train"), F.count_if(in_vocab)
    ).first()
    train_tokens = (n_words or 0) + n_end_tokens
    smoothed_total = train_tokens + vocab_size + (n_end_tokens > 0) + 1
    word_values = word_counts.select(
        "key",
        "n_all",
        F.lit(1.0).alias("n_words"),
        in_vocab.cast("double").alias("n_known"),
        F.log10((F.col("n_train") + 1) / smoothed_total).alias("base_score"),
    )
    scores = write_out(gram_scores(count_keys(docs, ngrams), depth))
    ngram_values = scores.withColumn("n_bytes", F.lit(1.0))

    return sum_over_keys(docs, [(words, word_values), (ngrams, ngram_values)]).select(
        "doc_id",
        "held_out",
        (F.col("n_words") + 1).cast("long").alias("n_tokens"),
        (F.col("n_known") + int(n_end_tokens > 0)).cast("long").alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (F.col("base_score") + math.log10((n_end_tokens + 1) / smoothed_total)).alias(
            "base_score"
        ),
        "score",
        F.col("n_bytes").cast("long"),
        (-F.col("score") * math.log2(10) / F.col("n_bytes")).alias("bits_per_byte"),
    )


def _extract_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    words = Words.of(texts, NON_WHITE_SPACE)
    return words.keys(), words.counts


def _extract_byte_ngrams(texts: pa.Array, depth: int) -> tuple[pa.Array, np.ndarray]:
    """Extract each byte with its context, left-padding every text with ``END_BYTE``."""
    words = Words.of(texts, NON_WHITE_SPACE)
    bounds = words.bounds[batches.sizes_to_offsets(words.counts)]
    stream = np.insert(words.stream, np.append(np.zeros(7, int), bounds[1:]), END_BYTE)
    sizes = np.diff(bounds) + 1
    # View the stream as overlapping big-endian longs, one ending at each byte.
    ngrams = (
        np.ndarray(len(stream) - 7, ">i8", stream, strides=1) & 256 ** (depth + 1) - 1
    )
    starts = batches.sizes_to_offsets(sizes)[:-1]
    padding = int.from_bytes([END_BYTE] * (depth + 1))
    for offset in range(depth):
        positions = starts[sizes > offset] + offset
        text_mask = 256 ** (offset + 1) - 1
        ngrams[positions] = ngrams[positions] & text_mask | padding & ~text_mask
    return pa.array(ngrams), sizes
