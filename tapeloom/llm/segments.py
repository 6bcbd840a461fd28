"""Maximal scoring segments of a sequence and their statistical significance."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_DECAY_GRID = np.geomspace(0.02, 5, 400)


class Segment(NamedTuple):
    start: int
    stop: int
    score: float


def find_maximal_segments(scores: np.ndarray) -> list[Segment]:
    """Find all maximal scoring segments in linear time, ordered by position (Ruzzo and Tompa, 1999).

    Equivalent to taking the highest-scoring segment and recursing on both sides until no positive segment remains.
    """
    prefix_sums = np.concatenate([[0.0], scores.cumsum()])
    positive_idx = np.flatnonzero(scores > 0)
    # Per candidate segment: its bounds, their prefix sums, and the nearest earlier segment with a lower starting sum.
    starts, stops, lows, highs, predecessors = columns = [], [], [], [], []
    for start, low, high in zip(
        positive_idx.tolist(),
        prefix_sums[positive_idx].tolist(),
        prefix_sums[positive_idx + 1].tolist(),
        strict=True,
    ):
        stop, prev = start + 1, len(starts) - 1
        while True:
            while prev >= 0 and lows[prev] >= low:
                prev = predecessors[prev]
            if prev < 0 or highs[prev] >= high:
                break
            start, low, merge_from, prev = (
                starts[prev],
                lows[prev],
                prev,
                predecessors[prev],
            )
            for column in columns:
                del column[merge_from:]
        for column, value in zip(columns, (start, stop, low, high, prev), strict=True):
            column.append(value)
    return [
        Segment(start, stop, high - low)
        for start, stop, low, high, _ in zip(*columns, strict=True)
    ]


class ExtremeValueDistribution(NamedTuple):
    """Null distribution of segment scores (Karlin and Altschul, 1990).

    The expected number of segments scoring above ``s`` in ``n`` tokens is ``rate * n * exp(-decay * s)``.
    """

    rate: float
    decay: float

    @classmethod
    def fit(
        cls, best_scores: np.ndarray, lengths: np.ndarray
    ) -> ExtremeValueDistribution:
        """Fit a Gumbel distribution to the best segment scores of background texts by maximum likelihood.

        A score of 0 means the text has no segment. One pseudo-observation with a score of 1 is added so that the fit
        is defined even if no text has a segment.
        """
        scores, lengths = np.append(best_scores, 1.0), np.append(
            lengths, 1 + lengths.sum() / max(len(lengths), 1)
        )
        n_positive = np.count_nonzero(scores)
        rates = n_positive / np.array(
            [lengths @ np.exp(-decay * scores) for decay in _DECAY_GRID]
        )
        best_idx = np.argmax(
            n_positive * np.log(rates * _DECAY_GRID) - _DECAY_GRID * scores.sum()
        )
        return cls(float(rates[best_idx]), float(_DECAY_GRID[best_idx]))

    def surprise(self, scores: np.ndarray, length: int) -> np.ndarray:
        """Return the negative log p-value of each segment score for a background text of ``length`` tokens."""
        log_expected = np.log(self.rate * length) - self.decay * scores
        return np.where(
            log_expected < -30,
            -log_expected,
            -np.log(-np.expm1(-np.exp(log_expected.clip(-30, 30)))),
        )
