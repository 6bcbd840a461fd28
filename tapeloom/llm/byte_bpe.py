"""Byte-level BPE encoding and decoding with tiktoken, using a local rank file."""

from __future__ import annotations

import base64
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tapeloom.llm.columns import map_texts
from tapeloom.llm.tasks import cache_per_worker, lengths_to_offsets, pack, unpack
from tapeloom.llm.token_ids import ID_TYPE, read_vocabulary

# Pre-tokenization pattern used to build the rank files. Tokens never span match boundaries.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Positions where a match always ends: before whitespace that follows non-whitespace, between letters and digits, and
# before punctuation that follows either. Splitting inside whitespace or after an apostrophe could change the matches.
_SAFE_BOUNDARY = r"(?<=\S)(?=\s)|(?<=\p{L})(?=[\p{N}\p{P}])|(?<=\p{N})(?=[\p{L}\p{P}])"

_IDS_PER_BATCH = 1 << 16


class BytePairCodec:
    """Encodes text to packed token ids and decodes them. Special token strings are treated as ordinary text.

    Text longer than ``chunk_chars`` characters is split at safe boundaries and encoded in chunks. This limits
    tiktoken's memory use and regex backtracking without changing the ids.
    """

    def __init__(
        self, spark: SparkSession, rank_file: str, chunk_chars: int = 16_384
    ) -> None:
        self._encodings = cache_per_worker(
            spark, read_vocabulary(spark, rank_file), _EncodingCache
        )
        self._chunk_chars = chunk_chars

    def encode(self, text: Column | str) -> Column:
        """Encode each text in full as packed token ids. Null or empty text produces no ids."""
        return map_texts(lambda texts: pack(*self(texts)), "binary", text)

    def decode(self, ids: Column | str) -> Column:
        """Decode packed token ids to raw bytes, since a token sequence may contain partial characters.

        Null input produces empty bytes. An out-of-vocabulary id fails the job.
        """
        return F.arrow_udf(
            lambda packed_ids: self._decode_all(*unpack(packed_ids, ID_TYPE)), "binary"
        )(ids)

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode each text, returning a struct of its token ``ids`` and ``decoded`` bytes.

        Uses one Python worker per task, whereas chaining :meth:`encode` and :meth:`decode` may use two.
        """

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            encoded = self(texts)
            return pa.StructArray.from_arrays(
                [pack(*encoded), self._decode_all(*encoded)], ["ids", "decoded"]
            )

        return map_texts(encode_and_decode, "ids binary, decoded binary", text)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts to flat token ids and offsets, implementing :data:`~tapeloom.llm.token_ids.Encoder`."""
        encoded = [
            np.concatenate([np.array(ids, ID_TYPE) for ids in self._encode(text)])
            for text in texts.to_pylist()
        ]
        return np.concatenate(encoded), lengths_to_offsets(
            [len(ids) for ids in encoded]
        )

    def _encode(self, text: str) -> Iterator[list[int]]:
        encodings = self._encodings()
        for chunk in split_at_safe_boundaries(text, self._chunk_chars):
            if len(chunk) <= 2 * self._chunk_chars:
                yield encodings[SPLIT_PATTERN].encode_ordinary(chunk)
            else:
                # Pre-tokenize here because a very long match overflows the stack in tiktoken's regex engine.
                for match in regex.finditer(SPLIT_PATTERN, chunk):
                    yield encodings[r"[\s\S]+"].encode_ordinary(match[0])

    def _decode_all(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        return pa.array(
            [
                self._decode(ids[start:stop])
                for start, stop in pairwise(offsets.tolist())
            ],
            pa.binary(),
        )

    def _decode(self, ids: np.ndarray) -> bytes:
        encoding = self._encodings()[SPLIT_PATTERN]
        starts = range(0, len(ids), _IDS_PER_BATCH)
        return b"".join(
            encoding.decode_bytes(ids[start : start + _IDS_PER_BATCH].tolist())
            for start in starts
        )


def split_at_safe_boundaries(text: str, chunk_chars: int) -> Iterator[str]:
    """Split text into chunks, ending each at the first safe boundary after ``chunk_chars`` characters."""
    start = 0
    while len(text) - start > chunk_chars and (
        boundary := regex.search(_SAFE_BOUNDARY, text, pos=start + chunk_chars)
    ):
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:]


class _EncodingCache(dict):
    """Lazily built tiktoken encodings for one rank file, keyed by split pattern."""

    def __init__(self, rank_file: bytes) -> None:
        lines = (line.split() for line in rank_file.splitlines() if line.strip())
        self._ranks = {base64.b64decode(token): int(rank) for token, rank in lines}

    def __missing__(self, pattern: str) -> tiktoken.Encoding:
        self[pattern] = tiktoken.Encoding(
            "local", pat_str=pattern, mergeable_ranks=self._ranks, special_tokens={}
        )
        return self[pattern]
