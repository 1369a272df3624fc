"""Test language model scores against sequential, bit-by-bit context-tree weighting (CTW)."""

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from curbline.llm import jobs
from curbline.llm.lm_scoring import score_documents
from tests.comparing import to_dicts
from tests.llm.samples import EDGE_CASE_TEXTS, make_documents, random_text, tokenize


class ReferenceContextTree:
    """Textbook CTW, where each node stores its bit counts and the log-odds of being a leaf."""

    def __init__(self, depth: int):
        self.depth = depth
        self.counts = defaultdict(lambda: [0, 0])
        self.odds = defaultdict(float)

    def code(self, text: str | None, learn: bool) -> float:
        data = (
            b"\n" * self.depth
            + b"".join(word + b" " for word in tokenize(text))
            + b"\n"
        )
        log_prob = 0.0
        for pos in range(self.depth, len(data)):
            bits = f"{data[pos]:08b}"
            for bit_pos, bit in enumerate(map(int, bits)):
                path = [
                    (data[pos - size : pos], bits[:bit_pos])
                    for size in range(self.depth, -1, -1)
                ]
                log_prob += math.log10(self._predict(path, bit, learn))
        return log_prob

    def _predict(self, path: list, bit: int, learn: bool) -> float:
        weighted_prob = None
        for node in path:
            node_prob = (self.counts[node][bit] + 0.5) / (sum(self.counts[node]) + 1)
            child_prob = weighted_prob or node_prob
            leaf_weight = (1 + math.tanh(self.odds[node] / 2)) / 2
            weighted_prob = leaf_weight * node_prob + (1 - leaf_weight) * child_prob
            if learn:
                self.counts[node][bit] += 1
                self.odds[node] += math.log(node_prob / child_prob)
        return weighted_prob


def test_scores_match_reference_ctw_and_unigram_counts(spark, any_task_size):
    rng = random.Random(3)
    texts = [
        random_text(rng, rng.randrange(30), 40).title() for _ in range(30)
    ] + EDGE_CASE_TEXTS
    rows = [*enumerate(texts), (1, texts[1]), (None, "no id"), (99, "Unseen 世界")]
    train_texts = [text for doc_id, text in rows if doc_id is None or doc_id % 3]
    tree = ReferenceContextTree(depth=2)
    for text in train_texts:
        tree.code(text, learn=True)
    unigrams = Counter(
        token for text in train_texts for token in [*tokenize(text), "end"]
    )

    docs = make_documents(spark, rows, "held_out", "score", "key", "row")
    scored = to_dicts(score_documents(docs, F.col("doc_id") % 3 == 0, depth=2))
    assert Counter(row["doc_id"] for row in scored) == Counter(
        doc_id for doc_id, _ in rows
    )
    for row in scored:
        text = dict(rows)[row["doc_id"]]
        counts = [unigrams[token] for token in [*tokenize(text), "end"]]
        base_score = sum(
            math.log10((count + 1) / (unigrams.total() + len(unigrams) + 1))
            for count in counts
        )
        assert (row["n_tokens"], row["n_known"]) == (
            len(counts),
            sum(map(bool, counts)),
        )
        assert (row["train_tokens"], row["base_score"]) == (
            unigrams.total(),
            pytest.approx(base_score),
        )
        assert row["score"] == pytest.approx(tree.code(text, learn=False), rel=1e-8)


def test_untrained_model_scores_long_text_at_eight_bits_per_byte(spark):
    row = score_documents(
        make_documents(spark, [(1, "ab " * 10**6)]), F.lit(True), depth=1
    ).first()
    assert (row.n_tokens, row.n_known, row.n_bytes) == (10**6 + 1, 0, 3 * 10**6 + 1)
    assert row.bits_per_byte == pytest.approx(8)


def test_empty_table(spark):
    assert score_documents(make_documents(spark, []), F.lit(False), depth=0).isEmpty()


def test_held_out_sample_documents_have_low_bits_per_byte(spark, small_data):
    rows = to_dicts(jobs.language_model_scores(spark, small_data))
    held_out_scores = sorted(row["bits_per_byte"] for row in rows if row["held_out"])
    assert 0.05 < len(held_out_scores) / len(rows) < 0.25
    assert held_out_scores[len(held_out_scores) // 2] < 3
    assert {row["train_tokens"] for row in rows} == {
        sum(row["n_tokens"] for row in rows if not row["held_out"])
    }
