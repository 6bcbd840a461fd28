"""Moving data between Arrow batches and NumPy arrays inside a task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A non-empty Arrow column of equally long lists as a matrix."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def to_arrow(values: np.ndarray) -> pa.Array:
    """A vector as an Arrow column, or a matrix as a column of lists. NaN becomes null."""
    flat = pa.array(values.ravel(), from_pandas=True)
    if values.ndim == 1:
        return flat
    return pa.ListArray.from_arrays(
        np.arange(len(values) + 1, dtype=np.int32) * values.shape[1], flat
    )


def to_list_array(
    owners: np.ndarray, values: pa.Array | np.ndarray, n_lists: int
) -> pa.Array:
    """A column of ``n_lists`` lists, from values sorted by the number of the list that owns them."""
    return pa.ListArray.from_arrays(
        np.searchsorted(owners, np.arange(n_lists + 1)).astype(np.int32), values
    )


def expand_ranges(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For every integer in each of some ranges: the number of its range, and the integer."""
    lengths = stops - starts
    owners = np.arange(len(starts)).repeat(lengths)
    return owners, np.arange(len(owners)) + (stops - lengths.cumsum())[owners]


def rebatch(batches: Iterable[pa.RecordBatch], rows: int) -> Iterator[pa.Table]:
    """Regroup a partition's batches into non-empty tables of at most ``rows`` rows."""
    held = None
    for batch in batches:
        held = pa.Table.from_batches([*(held.to_batches() if held else []), batch])
        while len(held) >= rows:
            yield held.slice(0, rows)
            held = held.slice(rows)
    if held:
        yield held
