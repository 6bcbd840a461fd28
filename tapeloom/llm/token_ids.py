"""Packed token id format shared by operators: one binary value of little-endian unsigned 32-bit integers per text."""

from __future__ import annotations

import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tapeloom.llm.tasks import unpack
from tapeloom.workspace import resolve_hadoop_path

ID_TYPE = np.dtype("<u4")
MAX_VOCABULARY_BYTES = 64 << 20

# Runs on executors. Encodes non-null texts as a flat array of token ids and per-text offsets.
Encoder = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


def vocabulary_path(file_name: str, directory: str | None = None) -> str:
    """Return the path of a file in ``directory``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {file_name}")
    return os.path.join(directory, file_name)


def read_vocabulary(spark: SparkSession, path: str) -> bytes:
    """Read a vocabulary file after checking that it is small enough to broadcast. Paths without a scheme are local."""
    file_system, hadoop_path = resolve_hadoop_path(
        spark, path if "://" in path else f"file://{os.path.abspath(path)}"
    )
    if file_system.getFileStatus(hadoop_path).getLen() > MAX_VOCABULARY_BYTES:
        raise ValueError(
            f"expected a vocabulary of at most {MAX_VOCABULARY_BYTES:,} bytes: {path}"
        )
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def ids_as_array(ids: Column | str) -> Column:
    """Convert packed token ids to ``array<long>``. Nulls are preserved."""

    def unpack_ids(packed: pa.Array) -> pa.Array:
        values, offsets = unpack(packed, ID_TYPE)
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), values.astype(np.int64), mask=packed.is_null()
        )

    return F.arrow_udf(unpack_ids, "array<long>")(ids)
