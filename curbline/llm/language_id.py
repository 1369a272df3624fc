"""Language identification using unigram models over a fixed, public subword vocabulary.

Each language has its own probability for each piece. A word's probability is the sum over all its
segmentations into pieces (Kudo, 2018), and a text's is the product over its words. Words are runs
of letters, lower-cased and prefixed with a space to match the vocabulary.
"""

import os
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbline.llm import batches
from curbline.llm.columns import with_struct_fields
from curbline.llm.lattice import Lattice, PieceTrie
from curbline.llm.words import LETTERS, Words
from curbline.operators.arrow import factorize, numbers
from curbline.session import write_out

UNDETERMINED = "und"
VOCABULARY_FILE = "piece_bpe_32k.model"
# Limits the size of the model sent to every task: eight bytes per (language, piece) pair.
MAX_LANGUAGES = 512
# Fraction of each language's probability mass that is spread uniformly over all pieces.
SMOOTHING = 1e-3
LATTICE_CELLS = 2**21


def read_vocabulary(path: str | None = None) -> list[str]:
    """Read the regular pieces of a SentencePiece model, by default from ``$TOKENIZER_DIR``."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    return [
        model.id_to_piece(piece_id).replace("\N{LOWER ONE EIGHTH BLOCK}", " ")
        for piece_id in range(model.get_piece_size())
        if not (
            model.is_control(piece_id)
            or model.is_unknown(piece_id)
            or model.is_byte(piece_id)
        )
    ]


@dataclass(frozen=True)
class LanguageIdentifier:
    """A fitted language identification model.

    Attributes:
        languages: the training labels, sorted ascending.
        priors: each language's fraction of the labelled documents.
        probabilities: one row per piece of the ``trie`` and one column per language.
    """

    trie: PieceTrie
    languages: list[str]
    priors: np.ndarray
    probabilities: np.ndarray

    @classmethod
    def fit(
        cls,
        train_docs: DataFrame,
        vocabulary: Sequence[str],
        sample_docs: int = 5_000,
        iterations: int = 3,
    ) -> "LanguageIdentifier":
        """Estimate piece probabilities from ``text`` and ``lang`` by expectation-maximization (EM).

        Each language is trained on up to roughly ``sample_docs`` distinct texts, sampled by
        hash. Rows with a null label or text are ignored; if no rows remain, the model has no
        languages.
        """
        train_docs = train_docs.select("lang", "text").dropna()
        counts = (
            train_docs.groupBy("lang").count().orderBy("lang").take(MAX_LANGUAGES + 1)
        )
        if len(counts) > MAX_LANGUAGES:
            raise ValueError(f"lang has more than {MAX_LANGUAGES} distinct values")
        languages = [row[0] for row in counts]
        n_docs = np.array([row[1] for row in counts])
        trie = PieceTrie([piece.lower().encode() for piece in vocabulary])
        probabilities = np.full(
            (len(trie.pieces), len(languages)), 1 / len(trie.pieces)
        )
        if languages:
            word_counts = _count_words(train_docs, languages, sample_docs / n_docs)
            for _ in range(iterations):
                probabilities = _run_em_step(word_counts, trie, probabilities)
        return cls(trie, languages, n_docs / n_docs.sum(), probabilities)

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred``, the most likely language per ``text``, and its posterior ``score``.

        Predictions depend only on the text, so duplicate rows get the same result. Ties go to the
        smaller label. A text that is null or has no letters gets ``und`` with a score of 0, as does
        every text if the model has no languages. Texts are never truncated, empty input gives empty
        output, and input columns with the same names as output columns are overwritten.
        """
        weights = self.trie.weights(self.probabilities)
        kernel = partial(_classify, self.trie, weights, self.languages, self.priors)
        classify_udf = batches.make_text_udf(kernel, "lang_pred string, score double")
        return with_struct_fields(docs, classify_udf("text"))


def _count_words(
    train_docs: DataFrame, languages: list[str], sample_rates: np.ndarray
) -> DataFrame:
    """Count each ``word`` in the sample for each ``language`` (an index into ``languages``)."""

    def count_partition(
        partition: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in partition:
            for chunk in batches.text_slices(batch["text"]):
                words = Words.of(batch["text"][chunk], LETTERS)
                lang_idx = np.repeat(numbers(batch["language"][chunk]), words.counts)
                pairs = pa.table({"language": lang_idx, "word": words.keys()})
                partial_counts = pairs.group_by(pairs.column_names).aggregate(
                    [([], "count_all")]
                )
                yield from partial_counts.rename_columns(
                    {"count_all": "n"}
                ).to_batches()

    lang_idx = F.array_position(F.lit(languages), F.col("lang")) - 1
    hash_fraction = F.pmod(F.xxhash64("text"), F.lit(2**52)) / 2**52
    sample = (
        train_docs.select(lang_idx.alias("language"), "text")
        .filter(hash_fraction < F.lit(sample_rates.tolist())[F.col("language")])
        .distinct()
    )
    counts = sample.mapInArrow(count_partition, "language long, word binary, n long")
    return write_out(counts.groupBy("language", "word").agg(F.sum("n").alias("n")))


def _run_em_step(
    word_counts: DataFrame, trie: PieceTrie, probabilities: np.ndarray
) -> np.ndarray:
    """Run one EM iteration, pre-aggregating expected piece counts within each partition."""
    weights = trie.weights(probabilities)

    def run_e_step(partition: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros_like(weights)
        for batch in partition:
            for lang_idx in pc.unique(batch["language"]).to_pylist():
                lang_rows = batch.filter(pc.equal(batch["language"], lang_idx))
                for chunk in batches.text_slices(lang_rows["word"]):
                    lattice = Lattice(
                        trie, _to_vocabulary_form(lang_rows["word"][chunk])
                    )
                    n = lang_rows["n"][chunk]
                    counts[:, lang_idx] += lattice.expected_counts(
                        weights[:, lang_idx], numbers(n)
                    )
        cells = np.flatnonzero(counts)
        yield pa.record_batch({"cell": cells, "n": counts.ravel()[cells]})

    totals = (
        word_counts.mapInArrow(run_e_step, "cell long, n double")
        .groupBy("cell")
        .sum("n")
        .toArrow()
    )
    counts = np.full(weights.shape, np.finfo(float).tiny)
    counts.flat[numbers(totals[0])] += numbers(totals[1])
    return (1 - SMOOTHING) * counts / counts.sum(axis=0) + SMOOTHING / len(counts)


def _to_vocabulary_form(keys: pa.Array) -> pa.Array:
    """Lower-case each word and move its trailing space to the front to match the vocabulary."""
    data, offsets = batches.byte_view(keys)
    return pc.utf8_lower(
        batches.byte_strings(np.roll(data, 1), offsets).view(pa.string())
    )


def _classify(
    trie: PieceTrie,
    weights: np.ndarray,
    languages: list[str],
    priors: np.ndarray,
    texts: pa.Array,
) -> pa.StructArray:
    best_idx = np.full(len(texts), len(languages))
    score = np.zeros(len(texts))
    if languages:
        log_joint = _log_likelihoods(trie, weights, texts) + np.log(priors)
        has_letter = numbers(pc.match_substring_regex(texts, r"\p{L}").fill_null(False))
        best_idx[has_letter] = log_joint.argmax(axis=1)[has_letter]
        score[has_letter] = (
            1
            / np.exp(log_joint - log_joint.max(axis=1)[:, None]).sum(axis=1)[has_letter]
        )
    return batches.struct(
        lang_pred=pa.array([*languages, UNDETERMINED]).take(best_idx), score=score
    )


def _log_likelihoods(
    trie: PieceTrie, weights: np.ndarray, texts: pa.Array
) -> np.ndarray:
    """Return log-likelihoods by text and language, scoring each distinct word only once."""
    words = Words.of(texts, LETTERS)
    word_idx, distinct_words = factorize(words.keys())
    distinct_words = _to_vocabulary_form(distinct_words)
    text_idx = batches.segment_ids(words.counts)
    totals = np.zeros((weights.shape[1], len(texts)))
    cells_per_word = (
        numbers(pc.binary_length(distinct_words)).astype(np.int64) * weights.shape[1]
    )
    for chunk in batches.slice_by_size(cells_per_word, LATTICE_CELLS):
        word_log_probs = Lattice(trie, distinct_words[chunk]).log_probabilities(weights)
        in_chunk = (word_idx >= chunk.start) & (word_idx < chunk.stop)
        chunk_text_idx = text_idx[in_chunk]
        chunk_word_idx = word_idx[in_chunk] - chunk.start
        for total, log_probs in zip(totals, word_log_probs.T):
            total += np.bincount(chunk_text_idx, log_probs[chunk_word_idx], len(texts))
    return totals.T
