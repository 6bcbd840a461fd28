"""Word shingling, MinHash signatures and Bayesian early pruning of candidate pairs."""

from __future__ import annotations

import math
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa

from tapeloom.functions.batches import expand_ranges
from tapeloom.llm.tasks import bounded_slices, run_bounds
from tapeloom.llm.words import ngram_hashes, split_words

# Keep 16 bits of each MinHash value. Collisions can only add candidates to the exact check.
SIGNATURE_TYPE = np.dtype(np.uint16)

_VALUES_PER_PRUNING_ROUND = 25
_SHINGLES_IN_CACHE = 1 << 16
_MAX_BAND_WIDTH = 16

# Use the widest band in which a pair at the similarity threshold matches with at least this probability.
_BAND_AGREEMENT = 0.3


def build_shingle_sets(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct word n-gram hashes, with offsets. Texts of 1 to n words give one shingle."""
    words = split_words(texts)
    n_words = np.diff(words.offsets)
    padded = np.insert(words.hashes(), words.offsets[1:].repeat(n - 1), 0)
    starts = words.offsets[:-1] + np.arange(len(texts)) * (n - 1)
    doc_indices, positions = expand_ranges(
        starts, starts + np.maximum(n_words - n + 1, n_words > 0)
    )
    shingles = ngram_hashes(padded, n)[positions]
    for start, stop in pairwise(run_bounds(doc_indices).tolist()):
        shingles[start:stop].sort()
    distinct = run_bounds(doc_indices, shingles)[:-1]
    return shingles[distinct], np.searchsorted(
        doc_indices[distinct], np.arange(len(texts) + 1)
    )


class MinHashScheme:
    """LSH banding and pruning rules with a false negative rate on the order of ``tolerance`` at ``threshold``.

    The rate falls steeply for more similar pairs.
    """

    def __init__(self, threshold: float, tolerance: float, seed: int = 0) -> None:
        if not (0 < threshold <= 1 and 0 < tolerance < 1):
            raise ValueError("the threshold and the tolerance must lie between 0 and 1")
        widths = range(1, _MAX_BAND_WIDTH + 1)
        self.band_width = max(
            (width for width in widths if threshold**width >= _BAND_AGREEMENT),
            default=1,
        )
        miss_prob = 1 - threshold**self.band_width
        self.n_bands = math.ceil(math.log(tolerance, miss_prob)) if miss_prob else 1
        self.n_values = self.n_bands * self.band_width
        self.multipliers = (
            np.random.default_rng(seed).integers(
                2**32, size=self.n_values, dtype=np.uint32
            )
            | 1
        )
        sample_sizes = [
            *range(_VALUES_PER_PRUNING_ROUND, self.n_values, _VALUES_PER_PRUNING_ROUND),
            self.n_values,
        ]
        self.matches_needed = {
            size: min_required_matches(size, threshold, tolerance)
            for size in sample_sizes
        }

    def signatures(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute one row of MinHash values per shingle set. The sets must be non-empty."""
        minima = np.empty((self.n_values, len(offsets) - 1), dtype=np.uint32)
        for chunk in bounded_slices(np.diff(offsets), _SHINGLES_IN_CACHE):
            values = (
                shingles[offsets[chunk.start] : offsets[chunk.stop]] >> 32
            ).astype(np.uint32)
            starts = offsets[chunk] - offsets[chunk.start]
            for row, multiplier in zip(minima, self.multipliers, strict=True):
                row[chunk] = np.minimum.reduceat(values * multiplier, starts)
        return minima.T.astype(SIGNATURE_TYPE)

    def first_agree_in(
        self,
        signatures: np.ndarray,
        left: np.ndarray,
        right: np.ndarray,
        bands: np.ndarray,
    ) -> np.ndarray:
        """Check whether each pair first matches in the given band, to deduplicate pairs across buckets."""
        keys = signatures.view(f"V{self.band_width * SIGNATURE_TYPE.itemsize}")
        is_first = np.zeros(len(left), dtype=bool)
        pending = np.arange(len(left))
        for band in range(self.n_bands):
            is_match = keys[left[pending], band] == keys[right[pending], band]
            is_target_band = bands[pending] == band
            is_first[pending[is_match & is_target_band]] = True
            pending = pending[~(is_match | is_target_band)]
        return is_first

    def prune(
        self, signatures: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compare signatures incrementally, dropping each pair as soon as it is unlikely to reach the threshold."""
        matches = np.zeros(len(left), dtype=np.int64)
        for start, stop in pairwise([0, *self.matches_needed]):
            values = signatures[:, start:stop]
            matches += np.count_nonzero(values[left] == values[right], axis=1)
            keep_mask = matches >= self.matches_needed[stop]
            left = left[keep_mask]
            right = right[keep_mask]
            matches = matches[keep_mask]
        return left, right


def min_required_matches(n_values: int, threshold: float, tolerance: float) -> int:
    """Return the minimum matches out of ``n_values`` for which P(similarity >= threshold) is at least ``tolerance``.

    With a uniform prior, ``m`` matches give the posterior Beta(m + 1, n - m + 1) (Satuluri and Parthasarathy, 2012).
    Its mass above the threshold equals the binomial CDF at ``m`` for ``n + 1`` trials with success rate ``threshold``.
    """
    trials = n_values + 1
    pmf = (
        math.comb(trials, m) * threshold**m * (1 - threshold) ** (trials - m)
        for m in range(trials)
    )
    return next(
        (m for m, posterior in enumerate(accumulate(pmf)) if posterior >= tolerance),
        n_values,
    )
