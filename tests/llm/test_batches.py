"""Tests for batch slicing and tokenization that run without Spark."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from curbline.llm import batches
from curbline.llm.words import LETTERS_AND_DIGITS, Words


def test_slices_cover_all_rows_and_isolate_oversized_rows():
    slices = batches.slice_by_size(np.array([3, 0, 2, 9, 1, 4, 0]), 5)
    assert [(s.start, s.stop) for s in slices] == [(0, 3), (3, 4), (4, 7)]
    assert not list(batches.slice_by_size(np.zeros(0, int), 5))


def test_empty_segments_reduce_to_zero():
    sums = batches.reduce_segments(
        np.add, np.array([1, 2, 3]), np.array([0, 2, 0, 1, 0])
    )
    assert sums.tolist() == [0, 3, 0, 3, 0]


@settings(database=None, deadline=None)
@given(st.lists(st.none() | st.text("aZ9 _\né\U0001f600", max_size=12), max_size=6))
def test_tokenization_matches_regex(texts):
    words = Words.of(pa.array(["skipped", *texts], pa.string())[1:], LETTERS_AND_DIGITS)
    encoded_texts = [(text or "").encode().lower() for text in texts]
    expected = [re.findall(rb"[0-9a-z\x80-\xff]+", text) for text in encoded_texts]
    assert words.counts.tolist() == list(map(len, expected))
    assert words.keys().to_pylist() == [
        word + b" " for tokens in expected for word in tokens
    ]
    for offset, key in zip(words.origins, words.keys().to_pylist()):
        assert b"".join(encoded_texts).startswith(key[:-1], offset)
