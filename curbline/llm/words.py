"""Tokenise a batch of texts into lower-cased words without creating a Python object per word."""

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from curbline.llm.batches import byte_strings, byte_view, sizes_to_offsets

SPACE = ord(" ")


def word_alphabet(separator: bytes) -> bytes:
    """Build a translation table that lower-cases A-Z, then maps ``separator`` matches to spaces."""
    return re.sub(separator, b" ", bytes(range(256)).lower())


NON_WHITE_SPACE = word_alphabet(rb"[\x20\x09-\x0D]")
# Every non-ASCII character counts as a letter.
LETTERS_AND_DIGITS = word_alphabet(rb"[^0-9a-z\x80-\xFF]")
LETTERS = word_alphabet(rb"[^a-z\x80-\xFF]")


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, in order. A null text has no words.

    Attributes:
        stream: the bytes of all words, each followed by one space.
        bounds: word ``i`` and its space are ``stream[bounds[i]:bounds[i + 1]]``.
        counts: the number of words in each text.
        origins: each word's starting byte offset in the concatenated texts.
    """

    stream: np.ndarray
    bounds: np.ndarray
    counts: np.ndarray
    origins: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, alphabet: bytes) -> "Words":
        """Split ``texts`` on the separators defined by a :func:`word_alphabet` table."""
        data, offsets = byte_view(texts.fill_null(""))
        translated = np.frombuffer(data.tobytes().translate(alphabet), np.uint8)
        padded = np.insert(translated, offsets, SPACE)
        in_word = padded != SPACE
        starts, ends = np.flatnonzero(in_word[1:] != in_word[:-1]).reshape(-1, 2).T
        text_indices = np.arange(len(offsets))
        counts = np.diff(np.searchsorted(starts, offsets + text_indices))
        return cls(
            stream=padded[1:][in_word[1:] | in_word[:-1]],
            bounds=sizes_to_offsets(ends - starts + 1),
            counts=counts,
            origins=starts - np.repeat(text_indices[:-1], counts),
        )

    def keys(self) -> pa.BinaryArray:
        """Return each word with its trailing space, as a key for counting or lookups."""
        return byte_strings(self.stream, self.bounds)
