"""Detect PII with weak supervision, using only Spark's built-in functions.

Patterns extract candidate spans, and regex, gazetteer and context labelers vote on each one. Each
labeler's accuracy is estimated from vote agreement across the corpus, and the weighted votes are
then used to train a span classifier.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbline.llm import pii_labelers, weak_supervision
from curbline.llm.columns import let, with_struct_fields
from curbline.llm.pii_labelers import BASE_PATTERNS, KINDS, LABELERS, PATTERNS
from curbline.session import write_out

CONTEXT_CHARS = 32
SUM_BLOCK = 256


@dataclass(frozen=True)
class SpanClassifier:
    """A logistic regression model over a span's votes, kind and shape features.

    Attributes:
        reliabilities: estimated accuracy, keyed by labeler name.
        weights: one coefficient per feature.
    """

    reliabilities: dict[str, float]
    weights: list[float]

    @classmethod
    def fit(cls, docs: DataFrame) -> "SpanClassifier":
        """Fit on all candidate spans in ``text``. If there are none, labelers get equal weights."""
        return cls.of_candidates(
            docs.select(candidate_spans(F.col("text")).alias("candidates"))
        )

    @classmethod
    def of_candidates(cls, candidates_df: DataFrame) -> "SpanClassifier":
        """Like :meth:`fit`, but for a DataFrame with a precomputed ``candidates`` column."""
        features = candidates_df.select(
            F.explode("candidates.features").alias("features")
        )
        feature_counts = sorted(features.groupBy("features").count().collect())
        n_features = len(LABELERS) + len(KINDS) + len(pii_labelers.shape(F.col("span")))
        feature_matrix = np.array([row[0] for row in feature_counts], float).reshape(
            -1, n_features
        )
        counts = np.array([row[1] for row in feature_counts], float)

        accuracy = weak_supervision.estimate_reliabilities(
            feature_matrix[:, : len(LABELERS)], counts
        )
        initial_weights = np.pad(
            weak_supervision.log_odds(accuracy), (0, n_features - len(LABELERS))
        )
        weights = weak_supervision.train_classifier(
            feature_matrix, counts, initial_weights
        )
        return cls(dict(zip(LABELERS, accuracy.tolist())), weights.tolist())

    def spans(self, candidates: Column) -> Column:
        """Return the candidates that are base spans or have a PII probability above 0.5."""

        def score_span(span: Column) -> Column:
            terms = F.zip_with(
                span["features"], F.lit(self.weights), lambda x, w: x * w
            )
            margin = F.aggregate(terms, F.lit(0.0), lambda total, term: total + term)
            return F.struct(
                F.lit(KINDS)[span["kind"]].alias("kind"),
                *(span[name].alias(name) for name in ("start", "end", "base")),
                (1 / (1 + F.exp(-margin))).alias("probability"),
            )

        scored_spans = F.transform(candidates, score_span)
        return F.filter(
            scored_spans, lambda span: span["base"] | (span["probability"] > 0.5)
        )


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and PII ``spans`` for each row, using a classifier fitted on ``docs``.

    A span has a ``kind``, a ``start`` and an exclusive ``end`` in code points, the classifier's
    ``probability``, and a ``base`` flag. Base spans are well-formed emails, IP addresses, card
    numbers and international phone numbers, and are always reported. Spans are sorted by start,
    then by kind, and spans of different kinds may overlap.

    A null or empty text has no spans. Each input row yields one output row, so null and duplicate
    ids are preserved and empty input gives empty output. Columns other than ``doc_id`` and ``text``
    are ignored. Texts are read once and are never truncated or shuffled.
    """
    candidates_df = write_out(
        docs.select("doc_id", candidate_spans(F.col("text")).alias("candidates"))
    )
    spans = SpanClassifier.of_candidates(candidates_df).spans(F.col("candidates"))
    return candidates_df.select("doc_id", spans.alias("spans"))


def redact(docs: DataFrame, classifier: SpanClassifier) -> DataFrame:
    """Add ``spans`` and ``redacted_text``, replacing each span with a tag such as ``[EMAIL]``.

    Overlapping spans are merged under the first span's tag, and a null text stays null.
    """
    text = F.col("text")

    def redact_span(acc: Column, span: Column) -> Column:
        gap = text.substr(acc["end"] + 1, span["start"] - acc["end"])
        tagged = F.concat(
            acc["text"], gap, F.lit("["), F.upper(span["kind"]), F.lit("]")
        )
        return F.struct(
            F.when(span["start"] < acc["end"], acc["text"])
            .otherwise(tagged)
            .alias("text"),
            F.greatest(acc["end"], span["end"]).alias("end"),
        )

    def append_remainder(acc: Column) -> Column:
        return F.concat(acc["text"], F.substr(text, acc["end"] + 1))

    def build_result(spans: Column) -> Column:
        initial = F.struct(F.lit("").alias("text"), F.lit(0).alias("end"))
        redacted = F.aggregate(spans, initial, redact_span, append_remainder)
        return F.struct(spans.alias("spans"), redacted.alias("redacted_text"))

    return with_struct_fields(
        docs, let(classifier.spans(candidate_spans(text)), build_result)
    )


def candidate_spans(text: Column) -> Column:
    """Return each kind's leftmost non-overlapping matches with ``features``, sorted by start."""

    def featurise(span: Column) -> Column:
        is_base = (span["kind"] < len(BASE_PATTERNS)) & pii_labelers.is_well_formed(
            span
        )
        return F.struct(
            *(span[name].alias(name) for name in ("start", "kind", "end")),
            is_base.alias("base"),
            F.array(*_span_features(span)).alias("features"),
        )

    def passes_length_check(span: Column) -> Column:
        is_long_enough = span["end"] - span["start"] >= pii_labelers.MIN_CARD_DIGITS
        return (span["kind"] != KINDS.index("card")) | is_long_enough

    matches = F.concat(
        *(_find_matches(F.coalesce(text, F.lit("")), kind) for kind in KINDS)
    )
    return F.sort_array(F.transform(F.filter(matches, passes_length_check), featurise))


def _span_features(span: Column) -> list[Column]:
    votes = [labeler(span) for labeler in LABELERS.values()]
    one_hot_kind = [span["kind"] == kind for kind in range(len(KINDS))]
    return [
        feature.cast("byte")
        for feature in (*votes, *one_hot_kind, *pii_labelers.shape(span))
    ]


def _find_matches(text: Column, kind: str) -> Column:
    """Find one kind's matches, deriving offsets and context from the gaps between them."""

    def build_spans(values: Column, gaps: Column) -> Column:
        strides = F.transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return F.transform(
            _running_sums(strides),
            lambda end, i: F.struct(
                F.lit(KINDS.index(kind)).alias("kind"),
                (end - F.length(values[i])).alias("start"),
                end.alias("end"),
                values[i].alias("value"),
                F.right(gaps[i], F.lit(CONTEXT_CHARS)).alias("before"),
                F.left(gaps[i + 1], F.lit(1)).alias("after"),
            ),
        )

    def build_spans_or_empty(values: Column) -> Column:
        spans = let(
            F.split(text, PATTERNS[kind]), lambda gaps: build_spans(values, gaps)
        )
        return F.when(F.size(values) > 0, spans).otherwise(F.array())

    return let(
        F.regexp_extract_all(text, F.lit(PATTERNS[kind]), 0), build_spans_or_empty
    )


def _running_sums(values: Column) -> Column:
    """Compute prefix sums of a non-empty array, in blocks because each append copies the array."""

    def append_sum(sums: Column, term: Column) -> Column:
        return F.concat(sums, F.array(F.element_at(sums, -1) + term))

    def accumulate(initial: Column, terms: Column) -> Column:
        return F.aggregate(terms, F.array(initial), append_sum)

    def accumulate_blocks(terms: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(terms), F.lit(SUM_BLOCK))
        return F.transform(
            starts, lambda start: accumulate(F.lit(0), F.slice(terms, start, SUM_BLOCK))
        )

    def apply_offsets(blocks: Column, offsets: Column) -> Column:
        def add_offset(block: Column, i: Column) -> Column:
            return F.transform(F.slice(block, 2, SUM_BLOCK), lambda x: x + offsets[i])

        return F.flatten(F.transform(blocks, add_offset))

    def merge_blocks(blocks: Column) -> Column:
        totals = F.transform(blocks, lambda block: F.element_at(block, -1))
        return let(
            accumulate(F.lit(0), totals), lambda offsets: apply_offsets(blocks, offsets)
        )

    return let(let(values, accumulate_blocks), merge_blocks)
