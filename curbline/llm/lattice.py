"""Forward-backward algorithm over all segmentations of words into vocabulary pieces."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from curbline.llm import batches

# Sums use doubles in linear space. Probabilities are scaled by GAIN per byte and clamped to at
# least FLOOR, so that sums over WORD_BYTES bytes neither overflow nor underflow.
WORD_BYTES = 64
GAIN = 2.0**15
FLOOR = 1e-9


class PieceTrie:
    """Byte-level trie of vocabulary pieces, always including all single-byte pieces."""

    def __init__(self, pieces: Sequence[bytes]):
        self.pieces = sorted(
            {*filter(None, pieces), *(bytes([value]) for value in range(256))}
        )
        self.sizes = np.array([len(piece) for piece in self.pieces])
        nodes = {b"": -1}
        for piece in self.pieces:
            for size in range(1, len(piece) + 1):
                nodes.setdefault(piece[:size], len(nodes) - 1)
        self._edges = pd.Index(
            [nodes[path[:-1]] * 256 + path[-1] for path in nodes if path]
        )
        self.piece_at = np.full(len(self._edges), -1)
        self.piece_at[[nodes[piece] for piece in self.pieces]] = np.arange(
            len(self.pieces)
        )

    def step(self, nodes: np.ndarray | None, values: np.ndarray) -> np.ndarray:
        """Return the child node for each byte, or -1. Start at the root if ``nodes`` is None."""
        return self._edges.get_indexer(
            (np.int64(-1) if nodes is None else nodes) * 256 + values
        )

    def weights(self, probabilities: np.ndarray) -> np.ndarray:
        """Convert probabilities, indexed by piece and model, to scaled :class:`Lattice` weights."""
        return (
            np.maximum(probabilities, FLOOR)
            * GAIN ** self.sizes.clip(max=WORD_BYTES)[:, None]
        )


class _Arcs(NamedTuple):
    """Lattice arcs for one byte span, as parallel arrays of word and piece indices."""

    start: int
    end: int
    words: np.ndarray
    pieces: np.ndarray


class Lattice:
    """Segmentation lattice of all piece matches in a batch of non-empty words.

    Words longer than :data:`WORD_BYTES` are split into chunks that are treated as separate words.
    Words are sorted by descending length, so those reaching a given byte position form a prefix.
    """

    def __init__(self, trie: PieceTrie, words: pa.Array):
        data, offsets = batches.byte_view(words)
        self._n_parts = -(-np.diff(offsets) // WORD_BYTES)
        word_ids = batches.segment_ids(self._n_parts)
        starts = (
            offsets[word_ids] + batches.concat_ranges(0, self._n_parts) * WORD_BYTES
        )
        sizes = np.minimum(offsets[word_ids + 1] - starts, WORD_BYTES)
        self._ranked = np.argsort(-sizes.astype(np.int8), kind="stable")
        self._sizes, self._whole = sizes[self._ranked], word_ids[self._ranked]
        self._reaching = np.bincount(sizes, minlength=1)[::-1].cumsum()[::-1]
        self._arcs = list(self._find_arcs(trie, data, starts[self._ranked]))

    def log_probabilities(self, weights: np.ndarray) -> np.ndarray:
        """Return the natural log of the sum over all segmentations, per word and model."""
        chunk_log_probs = np.empty((len(self._sizes), weights.shape[1]))
        totals = self._totals(self._forward(weights))
        chunk_log_probs[self._ranked] = np.log(totals) - self._sizes[:, None] * np.log(
            GAIN
        )
        return batches.reduce_segments(np.add, chunk_log_probs, self._n_parts)

    def expected_counts(
        self, weights: np.ndarray, frequencies: np.ndarray
    ) -> np.ndarray:
        """Return each piece's expected count under one model, weighted by word frequency."""
        forward = self._forward(weights)
        # Normalize by each word's total so that forward * backward is a posterior.
        scale = 1 / self._totals(forward)
        backward = [
            scale[:n] * (self._sizes[:n] == pos) for pos, n in enumerate(self._reaching)
        ]
        counts = np.zeros(len(weights))
        frequencies = frequencies[self._whole]
        for start, end, words, pieces in reversed(self._arcs):
            suffix_weights = weights[pieces] * backward[end][words]
            backward[start][words] += suffix_weights
            np.add.at(
                counts,
                pieces,
                forward[start][words] * suffix_weights * frequencies[words],
            )
        return counts

    def _find_arcs(
        self, trie: PieceTrie, data: np.ndarray, starts: np.ndarray
    ) -> Iterator[_Arcs]:
        columns = [data[starts[:n] + pos] for pos, n in enumerate(self._reaching[1:])]
        for start in range(len(columns)):
            words = np.arange(len(columns[start]))
            nodes = None
            for end, column in enumerate(columns[start:], start + 1):
                nodes = trie.step(nodes, column[words])
                words = words[nodes >= 0]
                nodes = nodes[nodes >= 0]
                pieces = trie.piece_at[nodes]
                yield _Arcs(start, end, words[pieces >= 0], pieces[pieces >= 0])
                has_more_bytes = self._sizes[words] > end
                words = words[has_more_bytes]
                nodes = nodes[has_more_bytes]
                if not words.size:
                    break

    def _forward(self, weights: np.ndarray) -> list[np.ndarray]:
        """Compute the sum over all prefix segmentations for each byte position and word."""
        forward = [np.zeros((n, *weights.shape[1:])) for n in self._reaching]
        forward[0][:] = 1
        for start, end, words, pieces in self._arcs:
            prefix_weights = forward[start].take(words, axis=0) * weights.take(
                pieces, axis=0
            )
            forward[end][words] = forward[end].take(words, axis=0) + prefix_weights
        return forward

    def _totals(self, forward: list[np.ndarray]) -> np.ndarray:
        totals = np.empty_like(forward[0])
        for position_sums in forward:
            totals[: len(position_sums)] = position_sums
        return totals
