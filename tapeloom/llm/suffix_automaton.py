"""Suffix automaton over passages (Blumer et al., 1985) that tracks the earliest document containing each substring."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np

# Sentinel that prevents matches from crossing passage boundaries.
_SEPARATOR = None


class SuffixAutomaton(NamedTuple):
    """Parallel lists indexed by state. Each state represents the substrings that share a set of end positions."""

    moves: list[dict]
    suffix_links: list[int]
    longest: list[int]
    first_owners: list[int]

    @classmethod
    def build(cls, passages: Iterable[tuple[int, Sequence[int]]]) -> SuffixAutomaton:
        """Index ``(doc_id, symbols)`` passages in linear time and space. They must be sorted by ascending id."""
        transitions, links, max_lengths, first_doc_ids = automaton = cls(
            [{}], [-1], [0], [0]
        )
        last = 0
        for doc_id, symbols in passages:
            for symbol in (*symbols, _SEPARATOR):
                state, last = last, len(transitions)
                transitions.append({})
                links.append(0)
                max_lengths.append(max_lengths[state] + 1)
                first_doc_ids.append(doc_id)
                while (
                    state >= 0
                    and (target := transitions[state].setdefault(symbol, last)) == last
                ):
                    state = links[state]
                if state < 0:
                    continue
                if max_lengths[target] == max_lengths[state] + 1:
                    links[last] = target
                    continue
                clone = len(transitions)
                transitions.append(transitions[target].copy())
                links.append(links[target])
                max_lengths.append(max_lengths[state] + 1)
                first_doc_ids.append(first_doc_ids[target])
                links[target] = links[last] = clone
                while state >= 0 and transitions[state][symbol] == target:
                    transitions[state][symbol] = clone
                    state = links[state]
        return automaton

    def matching_statistics(self, symbols: Sequence[int], before_id: int) -> list[int]:
        """Return the length of the longest match ending at each position, using only ids below ``before_id``."""
        transitions, links, max_lengths, first_doc_ids = self
        state, length, lengths = 0, 0, []
        for symbol in symbols:
            while (target := transitions[state].get(symbol)) is None or first_doc_ids[
                target
            ] >= before_id:
                if not state:
                    break
                state = links[state]
                length = max_lengths[state]
            else:
                state, length = target, length + 1
            lengths.append(length)
        return lengths

    def maximal_spans(
        self, symbols: Sequence[int], before_id: int, min_length: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and stop offsets of maximal exact matches of at least ``min_length`` symbols."""
        lengths = np.array([*self.matching_statistics(symbols, before_id), 0])
        ends = np.flatnonzero(
            (lengths[:-1] >= min_length) & (lengths[1:] <= lengths[:-1])
        )
        return ends + 1 - lengths[ends], ends + 1
