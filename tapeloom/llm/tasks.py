"""Executor-side helpers for size-bounded batching, packing arrays into binary columns, and grouping sorted rows."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import TypeVar

import numpy as np
import numpy.typing as npt
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

# A task's working memory is tens of times this size or the size of its longest text, whichever is larger.
TEXT_BYTES_PER_BATCH = 4 << 20

Built = TypeVar("Built")


def bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split a sequence into slices whose total size, excluding the last item, is less than ``limit``."""
    for start, stop in pairwise(
        run_bounds(lengths_to_offsets(sizes)[:-1] // limit).tolist()
    ):
        yield slice(start, stop)


def text_slices(texts: pa.Array) -> Iterator[slice]:
    """Split a column of non-null texts into size-bounded slices.

    Unused Arrow memory is released after the last slice, since an idle worker would otherwise retain it.
    """
    yield from bounded_slices(pc.binary_length(texts).to_numpy(), TEXT_BYTES_PER_BATCH)
    pa.default_memory_pool().release_unused()


def iter_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split a partition into batches bounded by the byte size of the ``text`` column."""
    for batch in batches:
        for chunk in text_slices(batch["text"]):
            yield batch[chunk]


def lengths_to_offsets(lengths: npt.ArrayLike) -> np.ndarray:
    """Convert consecutive run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_bounds(*keys: np.ndarray) -> np.ndarray:
    """Return the boundary offsets of runs of consecutive rows with equal ``keys``."""
    is_boundary = np.ones(len(keys[0]) + 1, dtype=bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def reduce_over_runs(
    reduction: np.ufunc, values: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Aggregate each run with ``reduction`` and repeat the result for every element of the run."""
    return reduction.reduceat(values, bounds[:-1]).repeat(np.diff(bounds))


def argsort_hashes(hashes: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort an array of 64-bit hashes.

    ``np.sort`` is several times faster than ``np.argsort``, so the hashes are presorted with their indices packed into
    the low bits. The exact argsort then runs on nearly sorted input.
    """
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    approx_order = (
        np.sort(hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64))
        & index_mask
    ).view(np.int64)
    return approx_order[np.argsort(hashes[approx_order], kind="stable")]


def hash_buckets(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    """Map each 64-bit hash to a bucket id. The mapping is monotonically non-decreasing."""
    return ((hashes >> 32) * n_buckets >> 32).astype(np.min_scalar_type(n_buckets))


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack array slices into binary values, which Spark copies without per-element processing."""
    flat = np.ascontiguousarray(values).reshape(-1)
    byte_offsets = pa.array(offsets * flat.itemsize).cast(pa.int32())
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, byte_offsets.buffers()[1], pa.py_buffer(flat)],
    )


def unpack(
    packed: pa.Array | pa.ChunkedArray, dtype: npt.DTypeLike
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary column into values and offsets. Inverse of :func:`pack`."""
    packed = (
        packed.combine_chunks() if isinstance(packed, pa.ChunkedArray) else packed
    ).cast(pa.large_binary())
    _, byte_offsets, data = packed.buffers()
    byte_offsets = np.frombuffer(byte_offsets, np.int64)[
        packed.offset : packed.offset + len(packed) + 1
    ]
    return (
        np.frombuffer(data[int(byte_offsets[0]) : int(byte_offsets[-1])], dtype),
        (byte_offsets - byte_offsets[0]) // np.dtype(dtype).itemsize,
    )


def group_bounds(rows: pa.Table | pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Return :func:`run_bounds` for the given key columns."""
    return run_bounds(*[np.asarray(rows[key]) for key in keys])


def iter_group_slices(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Split a sorted partition at key boundaries and yield ``(key, slice)`` pairs, without buffering entire groups."""
    for batch in batches:
        for start, stop in pairwise(group_bounds(batch, keys).tolist()):
            yield tuple(batch[key][start].as_py() for key in keys), batch[start:stop]


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.Table]:
    """Rebatch a sorted partition into tables that never split a group. Groups must be of bounded size."""
    buffered = None
    for batch in batches:
        buffered = pa.Table.from_batches(
            [*(buffered.to_batches() if buffered else []), batch]
        )
        if buffered and (last_group_start := group_bounds(buffered, keys)[-2]):
            yield buffered.slice(0, last_group_start)
            buffered = buffered.slice(last_group_start)
    if buffered:
        yield buffered


def cache_per_worker(
    spark: SparkSession, source: bytes, build: Callable[[bytes], Built]
) -> Callable[[], Built]:
    """Broadcast ``source`` and return a function that tasks call to get the cached result of ``build(source)``.

    The result is cached in the broadcast value, which a Python worker reuses across tasks.
    """
    broadcast = spark.sparkContext.broadcast({"source": source})

    def get_or_build() -> Built:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = build(cache["source"])
        return cache["built"]

    return get_or_build
