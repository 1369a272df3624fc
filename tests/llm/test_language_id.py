"""Test lattice sums against brute-force segmentation, and language ID accuracy on held-out data."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pytest

from curbline.llm import jobs
from curbline.llm.language_id import LanguageIdentifier
from curbline.llm.lattice import FLOOR, Lattice, PieceTrie
from curbline.llm.tables import read_table
from tests.comparing import to_dicts
from tests.llm.samples import make_documents, make_df

TRIE = PieceTrie([b"ab", b"ba", b"aba", b"abbb", b" a", "é".encode()])
WORDS = [b"a", b" ababa", b"abbb", b"abb", "éaé".encode(), b"zab"]


def enumerate_segmentations(word: bytes) -> Iterator[list[int]]:
    if not word:
        yield []
    for piece_id, piece in enumerate(TRIE.pieces):
        if word.startswith(piece):
            yield from (
                [piece_id, *rest]
                for rest in enumerate_segmentations(word[len(piece) :])
            )


def test_forward_backward_matches_brute_force_enumeration():
    piece_probs = np.random.default_rng(6).dirichlet(np.ones(len(TRIE.pieces)), 2).T
    word_probs = []
    counts = np.zeros(len(TRIE.pieces))
    for frequency, word in enumerate(WORDS, 1):
        path_probs = [
            (path, piece_probs[path].prod(axis=0))
            for path in enumerate_segmentations(word)
        ]
        word_probs.append(sum(prob for _, prob in path_probs))
        for path, prob in path_probs:
            np.add.at(counts, path, frequency * prob[0] / word_probs[-1][0])

    lattice = Lattice(TRIE, pa.array(WORDS))
    weights = TRIE.weights(piece_probs)
    assert lattice.log_probabilities(weights) == pytest.approx(np.log(word_probs))
    assert lattice.expected_counts(weights[:, 0], np.arange(1, 7)) == pytest.approx(
        counts
    )


@pytest.mark.parametrize("chance", [FLOOR, 1.0])
def test_long_word_does_not_underflow_or_overflow(chance):
    weights = TRIE.weights(np.full((len(TRIE.pieces), 1), chance))
    score = Lattice(TRIE, pa.array([b"z" * 100_001])).log_probabilities(weights)
    assert score.item() == pytest.approx(100_001 * math.log(chance), abs=1e-4)


def test_handles_edge_case_texts_ties_and_duplicate_rows(spark):
    labelled = [
        ("x", "aaa aa"),
        ("twin", "aaa aa"),
        ("y", "ééé éé"),
        (None, "aa"),
        ("z", None),
    ]
    model = LanguageIdentifier.fit(
        make_df(spark, labelled, "lang string, text string"), ["aa", " é"]
    )
    assert model.languages == ["twin", "x", "y"]
    cases = {None: "und", "": "und", "12 €?": "und", "AA!": "twin", "ÉÉÉ": "y"}
    cases["aa " * 200_000 + "éé " * 500_000] = "y"
    docs = make_documents(spark, [(None, text) for text in cases] * 2, "score", "lang")
    rows = to_dicts(model.predict(docs))
    assert len(rows) == 12 and all(
        row["lang_pred"] == cases[row["text"]] for row in rows
    )
    scores = {row["lang_pred"]: row["score"] for row in rows}
    assert scores == pytest.approx({"und": 0, "twin": 0.5, "y": 1})
    assert model.predict(make_documents(spark, [])).isEmpty()


def test_predicts_undetermined_without_training_labels(spark):
    model = LanguageIdentifier.fit(
        make_df(spark, [], "lang string, text string"), ["aa"]
    )
    assert model.predict(make_documents(spark, [(1, "aa")])).first().lang_pred == "und"


def test_held_out_accuracy_on_sample_data(spark, medium_data):
    docs = read_table(spark, medium_data, "documents")
    rows = to_dicts(jobs.language_predictions(spark, medium_data).join(docs, "doc_id"))
    is_correct = [row["lang_pred"] == row["lang"] for row in rows if row["held_out"]]
    assert len(rows) == docs.count() and 0.25 < len(is_correct) / len(rows) < 0.4
    assert np.mean(is_correct) > 0.97
