"""A generalised suffix automaton (Blumer et al., 1985) with matching vectorised across streams."""

from collections.abc import Iterable

import numpy as np
import pandas as pd

from curbline.llm.batches import segment_ids, concat_ranges

LANE_TOKENS = 128


class SuffixAutomaton:
    """Recognises every substring of the given token sequences. State 0 is the root.

    Attributes:
        depth: for each state, the length of the longest substring that reaches it.
        link: for each state, its suffix link: the state of its longest suffix in another state.
    """

    def __init__(self, sequences: Iterable[list[int]], vocab_size: int):
        transitions, link, depth = _build(sequences)
        self.link = np.array(link)
        self.depth = np.array(depth)
        self._n_tokens = vocab_size
        edges = (
            state * vocab_size + token
            for state, out in enumerate(transitions)
            for token in out
        )
        self._edges = pd.Index(np.fromiter(edges, np.int64))
        self._targets = np.fromiter(
            (target for out in transitions for target in out.values()), np.int64
        )

    def match(
        self, tokens: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the state and length of the longest match ending at each token.

        Each range ``start .. end - 1`` is an independent stream whose tokens must all occur in the
        sequences. Tokens outside the ranges get zeros. Long streams are split into overlapping
        lanes, each of which starts early enough to cover the longest possible match.
        """
        states, lengths = np.zeros((2, len(tokens)), np.int64)
        max_depth = int(self.depth.max())
        stride = max(LANE_TOKENS, max_depth)
        lane_counts = -((starts - ends) // stride)
        stream_ids = segment_ids(lane_counts)
        lane_start = starts[stream_ids] + concat_ranges(0, lane_counts) * stride
        lane_end = np.minimum(lane_start + stride, ends[stream_ids])
        pos = np.maximum(lane_start - max_depth, starts[stream_ids])
        state, length = np.zeros((2, len(pos)), np.int64)

        while pos.size:
            edge = self._edges.get_indexer(state * self._n_tokens + tokens[pos])
            matched = edge >= 0
            state = np.where(matched, self._targets[edge], self.link[state])
            length = np.where(matched, length + 1, self.depth[state])
            emit = matched & (pos >= lane_start)
            states[pos[emit]], lengths[pos[emit]] = state[emit], length[emit]
            pos = pos + matched
            active = pos < lane_end
            pos = pos[active]
            lane_start = lane_start[active]
            lane_end = lane_end[active]
            state, length = state[active], length[active]
        return states, lengths

    def suffix_states(self, states: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """For each state, return the state of its suffix of ``lengths`` tokens (at least one).

        A suffix that also occurs after other tokens lies further along the suffix links. Link
        chains can be as long as a sequence, so they are traversed with binary lifting.
        """
        jumps = [np.maximum(self.link, 0)]
        while (self.depth[jumps[-1][states]] >= lengths).any():
            jumps.append(jumps[-1][jumps[-1]])
        for jump in reversed(jumps):
            states = np.where(self.depth[jump[states]] >= lengths, jump[states], states)
        return states


def _build(sequences: Iterable[list[int]]) -> tuple[list[dict], list[int], list[int]]:
    """Build the automaton token by token, restarting at the root for each sequence."""
    transitions, link, depth = [{}], [-1], [0]

    def add_state(out: dict[int, int], suffix_link: int, length: int) -> int:
        transitions.append(out)
        link.append(suffix_link)
        depth.append(length)
        return len(transitions) - 1

    def get_or_clone_target(state: int, token: int) -> int:
        """Follow a transition, first cloning its target if longer substrings also reach it."""
        target = transitions[state][token]
        if depth[target] == depth[state] + 1:
            return target
        link[target] = clone = add_state(
            dict(transitions[target]), link[target], depth[state] + 1
        )
        while state >= 0 and transitions[state].get(token) == target:
            transitions[state][token] = clone
            state = link[state]
        return clone

    def extend(state: int, token: int) -> int:
        if token in transitions[state]:
            return get_or_clone_target(state, token)
        new_state = add_state({}, 0, depth[state] + 1)
        while state >= 0 and token not in transitions[state]:
            transitions[state][token] = new_state
            state = link[state]
        if state >= 0:
            link[new_state] = get_or_clone_target(state, token)
        return new_state

    for sequence in sequences:
        last_state = 0
        for token in sequence:
            last_state = extend(last_state, token)
    return transitions, link, depth
