"""Vectorized word splitting and n-gram hashing. A word is a run of characters other than ASCII whitespace."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tapeloom.llm.tasks import lengths_to_offsets

# 2^64 divided by the golden ratio: an odd multiplier that mixes bits well.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """Dictionary-encoded words. Text ``i`` has the words ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return the 64-bit hash of every word, in order."""
        return hash_strings(self.vocabulary)[self.codes]


def flat_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split non-null texts into a flat array of words and per-text offsets."""
    tokens = pc.ascii_split_whitespace(texts)
    flat = tokens.flatten()
    offsets = lengths_to_offsets(pc.list_value_length(tokens).to_numpy())
    is_word = pc.binary_length(flat).to_numpy() > 0
    if is_word.all():
        return flat, offsets
    return flat.filter(is_word), offsets - np.searchsorted(
        np.flatnonzero(~is_word), offsets
    )


def split_words(texts: pa.Array) -> Words:
    """Split non-null texts into dictionary-encoded words, so per-word work can run once per distinct word."""
    flat, offsets = flat_words(texts)
    encoded = flat.dictionary_encode()
    return Words(encoded.dictionary, encoded.indices.to_numpy(), offsets)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return the 64-bit hash of each string."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, np.asarray(strings.cast(pa.binary()))),
        np.uint64,
        len(strings),
    )


def extend_hashes(
    prefix_hashes: np.ndarray, next_word_hashes: np.ndarray
) -> np.ndarray:
    """Combine the hash of each word sequence with the hash of its next word."""
    mixed = prefix_hashes * _HASH_MULTIPLIER
    mixed ^= mixed >> 29
    mixed += next_word_hashes
    return mixed


def ngram_hashes(word_hashes: np.ndarray, n: int) -> np.ndarray:
    """Return the hash of every window of ``n`` consecutive words."""
    hashes = word_hashes[: max(len(word_hashes) - n + 1, 0)]
    for offset in range(1, n):
        hashes = extend_hashes(hashes, word_hashes[offset : offset + len(hashes)])
    return hashes


def word_bounds(utf8_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end byte offsets of each word in a UTF-8 encoded text."""
    in_word = np.zeros(len(utf8_bytes) + 2, dtype=bool)
    in_word[1:-1] = (utf8_bytes != 0x20) & ((utf8_bytes < 0x09) | (utf8_bytes > 0x0D))
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
    return boundaries[::2], boundaries[1::2]
