"""Detect and remove benchmark contamination in training documents."""

import math
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbline.llm import batches
from curbline.llm.columns import with_struct_fields
from curbline.llm.suffix_automaton import SuffixAutomaton
from curbline.llm.words import LETTERS_AND_DIGITS, Words
from curbline.operators.arrow import factorize, numbers
from curbline.session import write_out

SPANS = "array<struct<start: long, end: long>>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    max_coverage: float = 0.05,
    pass_bytes: int = 4 * 2**20,
) -> DataFrame:
    """Find word n-gram overlap between each ``text`` and the benchmark using a suffix automaton.

    Words are runs of letters and digits with A-Z lower-cased. A match is a hit if it has at least
    ``window`` words or covers an entire shorter item. These columns are added to ``docs``:

    - ``n_words`` and ``n_hit``, the total word count and the number of words inside hits;
    - ``hit_spans``, the hits as zero-based word index ranges, end exclusive;
    - ``longest_match``, the length of the longest word run shared with any item, hit or not;
    - ``item_ids``, the ids of the items with hits, sorted ascending;
    - ``clean_text``, the text with the hit spans removed;
    - ``contaminated``, whether hits exist and cover at least ``max_coverage`` of the words.

    ``benchmark`` has ``item_id`` and ``text``. Documents are never shuffled. One automaton indexes
    about ``pass_bytes`` of items; a larger benchmark takes several passes with the same result.

    Null or empty documents have no words and are left unchanged, and duplicate rows each get their
    own result. An item without words matches nothing, duplicate item ids are listed once,
    and an item with a null id is matched but not listed. Texts are never truncated, either
    table may be empty, and input columns with the same names as output columns are overwritten.
    """
    if window < 1:
        raise ValueError(f"window must be positive, got {window}")
    items = benchmark.select("item_id", "text").filter(F.col("text") != "").distinct()
    item_ids_type = f"array<{items.schema['item_id'].dataType.simpleString()}>"
    item_bytes = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_passes = max(1, math.ceil(item_bytes / pass_bytes))

    result = docs.withColumns(
        {
            "hit_spans": F.array().cast(SPANS),
            "longest_match": F.lit(0).cast("long"),
            "item_ids": F.array().cast(item_ids_type),
        }
    )
    for pass_idx in range(n_passes):
        pass_items = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_passes)) == pass_idx
        )
        scan_udf = batches.make_text_udf(
            _Matcher(pass_items.toArrow(), window).scan,
            f"n_words long, n_hit long, hit_spans {SPANS}, longest_match long, "
            f"item_ids {item_ids_type}, clean_text string",
        )
        previous = write_out(result.drop("clean_text")) if pass_idx else result
        result = with_struct_fields(
            previous, scan_udf("text", "hit_spans", "longest_match", "item_ids")
        )

    threshold = Fraction(str(max_coverage))
    n_hit = F.col("n_hit")
    meets_threshold = (
        n_hit * threshold.denominator >= F.col("n_words") * threshold.numerator
    )
    return result.withColumns(
        {
            "item_ids": F.array_sort(F.array_distinct(F.array_compact("item_ids"))),
            "clean_text": F.coalesce("clean_text", "text"),
            "contaminated": (n_hit > 0) & meets_threshold,
        }
    )


class _Matcher:
    """A suffix automaton over benchmark items, marking each state that contains an item n-gram."""

    def __init__(self, items: pa.Table, window: int):
        words = Words.of(items["text"].combine_chunks(), LETTERS_AND_DIGITS)
        tokens, self._vocabulary = factorize(words.keys())
        offsets = batches.sizes_to_offsets(words.counts)
        self._automaton = automaton = SuffixAutomaton(
            (tokens[start:end].tolist() for start, end in pairwise(offsets)),
            len(self._vocabulary),
        )

        # A state contains at most one n-gram, so its items and length can be indexed by state.
        states, lengths = automaton.match(tokens, offsets[:-1], offsets[1:])
        item_idx = batches.segment_ids(words.counts)
        ngram_sizes = np.minimum(words.counts, window)[item_idx]
        is_ngram_end = lengths >= ngram_sizes
        self._shortest = int(ngram_sizes.min(initial=window))
        self._window_words = np.zeros(len(automaton.depth), np.int64)
        ngram_states = automaton.suffix_states(
            states[is_ngram_end], ngram_sizes[is_ngram_end]
        )
        self._window_words[ngram_states] = ngram_sizes[is_ngram_end]
        marked_states, item_idx = _distinct_pairs(ngram_states, item_idx[is_ngram_end])
        self._item_ids = items["item_id"].combine_chunks().take(item_idx)
        self._item_counts = np.bincount(marked_states, minlength=len(automaton.depth))
        self._item_starts = batches.sizes_to_offsets(self._item_counts)

        # Map each state to the nearest marked state along its suffix links, or the root if none.
        self._mark = np.where(
            self._window_words, np.arange(len(automaton.link)), automaton.link
        )
        self._mark[0] = 0
        while not np.array_equal(self._mark, next_mark := self._mark[self._mark]):
            self._mark = next_mark

    def scan(
        self,
        texts: pa.Array,
        spans: pa.Array,
        longest_match: pa.Array,
        item_ids: pa.Array,
    ) -> pa.StructArray:
        """Match a slice of texts and merge the results with those of previous passes."""
        words = Words.of(texts, LETTERS_AND_DIGITS)
        text_idx = batches.segment_ids(words.counts)
        word_offsets = batches.sizes_to_offsets(words.counts)
        tokens = numbers(pc.index_in(words.keys(), self._vocabulary).fill_null(-1))
        states, lengths = self._automaton.match(
            tokens, *_find_flagged_runs(tokens >= 0, text_idx)
        )
        last_word, marked_states = self._windows(states, lengths)

        previous = spans.flatten()
        shift = word_offsets[numbers(pc.list_parent_indices(spans))]
        hit_starts = np.append(
            last_word + 1 - self._window_words[marked_states], previous.field(0) + shift
        )
        hit_ends = np.append(last_word + 1, previous.field(1) + shift)
        size = len(tokens) + 1
        coverage = np.cumsum(
            np.bincount(hit_starts, minlength=size)
            - np.bincount(hit_ends, minlength=size)
        )
        starts, ends = _find_flagged_runs(coverage[:-1] > 0, text_idx)
        n_spans = np.bincount(text_idx[starts], minlength=len(texts))
        shift = word_offsets[text_idx[starts]]
        merged_spans = batches.struct(start=starts - shift, end=ends - shift)

        return batches.struct(
            n_words=words.counts,
            n_hit=batches.reduce_segments(np.add, ends - starts, n_spans),
            hit_spans=batches.lists(n_spans, merged_spans),
            longest_match=np.maximum(
                batches.reduce_segments(np.maximum, lengths, words.counts),
                numbers(longest_match),
            ),
            item_ids=self._add_items(item_ids, text_idx[last_word], marked_states),
            clean_text=_remove_spans(texts, words, starts, ends, n_spans),
        )

    def _windows(
        self, states: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the last word index and the marked state of every n-gram match."""
        positions = np.flatnonzero(lengths >= self._shortest)
        mark = self._mark[states[positions]]
        matches = [np.zeros((2, 0), np.int64)]
        while (positions := positions[mark > 0]).size:
            mark = mark[mark > 0]
            matches.append(
                np.stack([positions, mark])[
                    :, self._window_words[mark] <= lengths[positions]
                ]
            )
            mark = self._mark[self._automaton.link[mark]]
        return tuple(np.concatenate(matches, axis=1))

    def _add_items(
        self, item_ids: pa.Array, text_idx: np.ndarray, states: np.ndarray
    ) -> pa.Array:
        """Append to each text's ``item_ids`` the items that contain its matched n-grams."""
        text_idx, states = _distinct_pairs(text_idx, states)
        counts = self._item_counts[states]
        new_ids = self._item_ids.take(
            batches.concat_ranges(self._item_starts[states], counts)
        )
        text_idx = np.append(
            numbers(pc.list_parent_indices(item_ids)), np.repeat(text_idx, counts)
        )
        values = pa.concat_arrays([item_ids.flatten(), new_ids]).take(
            np.argsort(text_idx)
        )
        return batches.lists(np.bincount(text_idx, minlength=len(item_ids)), values)


def _distinct_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate pairs of non-negative integers and sort them in ascending order."""
    radix = second.max(initial=0) + 1
    return np.divmod(np.unique(first * radix + second), radix)


def _find_flagged_runs(
    flags: np.ndarray, text_idx: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end indices of the runs of flagged words within each text."""
    same_run = np.zeros(len(flags) + 1, bool)
    same_run[1:-1] = flags[1:] & flags[:-1] & (text_idx[1:] == text_idx[:-1])
    return (
        np.flatnonzero(flags & ~same_run[:-1]),
        np.flatnonzero(flags & ~same_run[1:]) + 1,
    )


def _remove_spans(
    texts: pa.Array,
    words: Words,
    starts: np.ndarray,
    ends: np.ndarray,
    n_spans: np.ndarray,
) -> pa.Array:
    """Remove word spans, returning null for unchanged texts to avoid serializing them again."""
    if not starts.size:
        return pa.nulls(len(texts), pa.string())
    data, offsets = batches.byte_view(texts.fill_null(""))
    last_word_sizes = words.bounds[ends] - words.bounds[ends - 1] - 1
    sizes = words.origins[ends - 1] + last_word_sizes - words.origins[starts]
    cleaned = np.delete(data, batches.concat_ranges(words.origins[starts], sizes))
    offsets = offsets - batches.sizes_to_offsets(
        batches.reduce_segments(np.add, sizes, n_spans)
    )
    return pc.if_else(n_spans > 0, batches.byte_strings(cleaned, offsets), None).view(
        pa.string()
    )
