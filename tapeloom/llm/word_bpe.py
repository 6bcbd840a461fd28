"""Cached encoding with the tokenizers library, for vocabularies that encode each word independently."""

from __future__ import annotations

import os
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tapeloom.llm.tasks import (
    cache_per_worker,
    argsort_hashes,
    lengths_to_offsets,
    pack,
    unpack,
)
from tapeloom.llm.token_ids import ID_TYPE, Encoder, read_vocabulary
from tapeloom.llm.words import hash_strings, split_words

_WORDS_PER_CALL = 500
_PROBE_TEXT = "A  probe,\tof 12 words' ends.\n\nDone "


def word_encoder(
    spark: SparkSession, tokenizer_file: str, remembered_words: int = 1_000_000
) -> Encoder:
    """Return an encoder that matches ``Tokenizer.encode(text, add_special_tokens=False)`` but is several times faster.

    The tokenizer must drop whitespace and never merge across words, so that a word's ids do not depend on its context.
    Each worker caches its ``remembered_words`` most frequently seen words and encodes only the cache misses.
    """
    source = read_vocabulary(spark, tokenizer_file)
    tokenizer = _load_tokenizer(source)
    text_ids, *ids_by_word = (
        tokenizer.encode(text, add_special_tokens=False).ids
        for text in (_PROBE_TEXT, *_PROBE_TEXT.split())
    )
    if text_ids != list(chain.from_iterable(ids_by_word)):
        raise ValueError(
            f"{tokenizer_file} encodes white space, so its texts can't be encoded word by word"
        )
    get_cache = cache_per_worker(
        spark,
        source,
        lambda source: _WordCache(_load_tokenizer(source), remembered_words),
    )

    def encode(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = split_words(texts)
        ids, offsets = unpack(
            get_cache().packed_ids(words.vocabulary).take(words.codes), ID_TYPE
        )
        return ids, offsets[words.offsets]

    return encode


def _load_tokenizer(source: bytes) -> Tokenizer:
    # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(source)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class _WordCache:
    """An LFU cache of packed token ids per word, stored in arrays sorted by 64-bit word hash."""

    def __init__(self, tokenizer: Tokenizer, capacity: int) -> None:
        self._tokenizer = tokenizer
        self._capacity = capacity
        self._hashes = np.empty(0, np.uint64)
        self._uses = np.empty(0, np.int32)
        self._ids = pa.array([], pa.binary())

    def packed_ids(self, words: pa.Array) -> pa.Array:
        """Return each word's packed token ids, encoding and caching any misses. ``words`` must be distinct."""
        if len(self._hashes) > self._capacity:
            self._forget_rare_words()
        hashes = hash_strings(words)
        order = argsort_hashes(hashes)
        hashes = hashes[order]
        positions = np.searchsorted(self._hashes, hashes)
        is_miss = positions == np.searchsorted(self._hashes, hashes, side="right")

        n_cached = len(self._hashes)
        insert_positions = positions[is_miss]
        rows = np.insert(
            np.arange(n_cached),
            insert_positions,
            n_cached + np.arange(len(insert_positions)),
        )
        self._ids = pa.concat_arrays(
            [self._ids, *self._encode(words.take(order[is_miss]).to_pylist())]
        ).take(rows)
        self._hashes = np.insert(self._hashes, insert_positions, hashes[is_miss])
        self._uses = np.insert(self._uses, insert_positions, 0)

        cache_idx = np.empty(len(words), dtype=np.int64)
        cache_idx[order] = positions + lengths_to_offsets(is_miss)[:-1]
        self._uses[cache_idx] += 1
        return self._ids.take(cache_idx)

    def _forget_rare_words(self) -> None:
        n_retained = self._capacity * 3 // 4
        top_idx = np.sort(np.argpartition(-self._uses, n_retained)[:n_retained])
        self._hashes, self._uses, self._ids = (
            self._hashes[top_idx],
            self._uses[top_idx],
            self._ids.take(top_idx),
        )

    def _encode(self, words: list[str]) -> list[pa.Array]:
        packed_batches = []
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[start : start + _WORDS_PER_CALL]
            encoded = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            offsets = np.searchsorted(encoded.word_ids, np.arange(len(batch) + 1))
            packed_batches.append(pack(np.array(encoded.ids, ID_TYPE), offsets))
        return packed_batches
