"""Distributed aggregations over vector columns, used to fit models that MLlib lacks.

Each task aggregates its rows one batch at a time. Partial aggregates are merged on the executors until few remain, so
the data collected to the driver scales with the number of features, never with the number of rows or tasks.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeloom.functions.batches import rebatch, to_matrix
from tapeloom.functions.numeric import as_column
from tapeloom.ml.empty import count_training_rows
from tapeloom.workspace import spread

BLOCK_ROWS = 20_000
MAX_GROUPS = 1_000
_FAN_IN = 64

State = TypeVar("State")


def vector_of(columns: Iterable[Column | str]) -> Column:
    """Numeric columns as one ``array<double>``."""
    return F.array(*[as_column(column).cast("double") for column in columns])


def fold(
    df: DataFrame,
    aggregate_batch: Callable[[pa.Table], State],
    merge: Callable[[State, State], State],
    skip_shuffle: bool = False,
) -> State | None:
    """Aggregate each batch of rows and merge the partial results. Return None if the input is empty."""

    def merge_and_serialise(states: Iterator[State]) -> Iterator[pa.RecordBatch]:
        for first in states:
            payload = cloudpickle.dumps(reduce(merge, states, first))
            yield pa.record_batch(
                {
                    "lane": [TaskContext.get().partitionId() % _FAN_IN],
                    "state": [payload],
                }
            )

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return merge_and_serialise(map(aggregate_batch, rebatch(batches, BLOCK_ROWS)))

    def merge_partial_states(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return merge_and_serialise(
            cloudpickle.loads(state.as_py())
            for batch in batches
            for state in batch["state"]
        )

    states = df.mapInArrow(aggregate_partition, "lane bigint, state binary")
    if not skip_shuffle:
        states = states.repartition("lane").mapInArrow(
            merge_partial_states, states.schema
        )
    collected_states = [cloudpickle.loads(row.state) for row in states.collect()]
    return reduce(merge, collected_states) if collected_states else None


class CachedMatrix:
    """A vector column cached on the executors for repeated passes. Use it as a context manager."""

    def __init__(self, df: DataFrame, vector_col: Column | str):
        self.frame = df.select(as_column(vector_col).alias("vector"))

    def __enter__(self) -> CachedMatrix:
        self.n_rows = count_training_rows(self.frame)
        self.frame = spread(self.frame, self.n_rows).persist()
        self._few_tasks = self.frame.rdd.getNumPartitions() <= _FAN_IN
        return self

    def __exit__(self, *_: object) -> None:
        self.frame.unpersist()

    def sum(self, func: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """Return the sum of ``func(batch)`` over all batches of rows."""
        return fold(
            self.frame,
            lambda batch: func(to_matrix(batch["vector"])),
            operator.add,
            self._few_tasks,
        )

    def moments(self) -> Moments:
        """Compute the moments of all rows."""
        return self.sum(Moments.of)


@dataclass(frozen=True)
class Moments:
    """Count, mean, scatter matrix and range of a set of vectors. Addition performs a numerically stable merge."""

    count: int
    mean: np.ndarray
    scatter: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def of(cls, rows: np.ndarray) -> Moments:
        """Compute the moments of a non-empty matrix."""
        low, high = rows.min(axis=0), rows.max(axis=0)
        # Clipping makes the mean of a constant column exact, so that its scatter is exactly zero.
        mean = rows.mean(axis=0).clip(low, high)
        centred = rows - mean
        return cls(len(rows), mean, centred.T @ centred, low, high)

    def __add__(self, other: Moments) -> Moments:
        count = self.count + other.count
        delta = other.mean - self.mean
        scatter = (
            self.scatter
            + other.scatter
            + np.outer(delta, delta) * (self.count * other.count / count)
        )
        mean = self.mean + delta * (other.count / count)
        return Moments(
            count,
            mean,
            scatter,
            np.minimum(self.low, other.low),
            np.maximum(self.high, other.high),
        )

    def covariance(self, ddof: int = 0) -> np.ndarray:
        """Return the population covariance, or the sample covariance if ``ddof=1``."""
        return self.scatter / (self.count - ddof)

    def correlation(self) -> np.ndarray:
        """Return the correlation matrix, with zeros for constant columns."""
        norms = np.sqrt(np.diag(self.scatter))
        norms[norms == 0] = 1
        return self.scatter / np.outer(norms, norms)

    def select(self, columns: Sequence[int]) -> Moments:
        """Return the moments of the columns at the given indices."""
        idx = list(columns)
        return Moments(
            self.count,
            self.mean[idx],
            self.scatter[np.ix_(idx, idx)],
            self.low[idx],
            self.high[idx],
        )


def moments_by(
    df: DataFrame, vector_col: Column | str, group_col: Column | str
) -> dict[Any, Moments]:
    """Compute per-group moments in one pass, sorted by key. Keys must be non-null and low-cardinality, e.g. classes."""

    def aggregate_batch(batch: pa.Table) -> dict[Any, Moments]:
        groups = batch["group"].combine_chunks().dictionary_encode()
        rows = to_matrix(batch["vector"])
        codes = groups.indices.to_numpy()
        return merge(
            {},
            {
                key: Moments.of(rows[codes == i])
                for i, key in enumerate(groups.dictionary.to_pylist())
            },
        )

    def merge(
        left: dict[Any, Moments], other: dict[Any, Moments]
    ) -> dict[Any, Moments]:
        merged = (
            left
            | other
            | {key: left[key] + other[key] for key in left.keys() & other.keys()}
        )
        if len(merged) > MAX_GROUPS:
            raise ValueError(f"expected at most {MAX_GROUPS:,} groups")
        return merged

    keyed_df = df.select(
        as_column(group_col).alias("group"), as_column(vector_col).alias("vector")
    )
    return dict(sorted((fold(keyed_df, aggregate_batch, merge) or {}).items()))


def moments(df: DataFrame, vector_col: Column | str) -> Moments | None:
    """Compute the moments of a vector column in one pass. Return None if the input is empty."""
    return moments_by(df, vector_col, F.lit(0)).get(0)


def fit_whitening(covariance: np.ndarray) -> tuple[np.ndarray, float] | None:
    """Return the whitening matrix and log determinant of ``covariance``, or None if it is singular.

    The whitening matrix maps centred rows to unit covariance. Singularity is tested on the correlation matrix, so it
    doesn't depend on the columns' units.
    """
    if not (np.isfinite(covariance).all() and (np.diag(covariance) > 0).all()):
        return None
    stds = np.sqrt(np.diag(covariance))
    eigvals, eigvecs = np.linalg.eigh(covariance / np.outer(stds, stds))
    if eigvals[0] <= 1e-12 * eigvals[-1]:
        return None
    return (
        eigvecs / np.sqrt(eigvals) / stds[:, None],
        np.log(eigvals).sum() + 2 * np.log(stds).sum(),
    )


def squared_mahalanobis(
    rows: np.ndarray, mean: np.ndarray, whitening: np.ndarray
) -> np.ndarray:
    """Compute squared Mahalanobis distances using a whitening matrix from :func:`fit_whitening`.

    Unlike a BLAS product, ``einsum`` gives identical results for identical rows.
    """
    return np.square(np.einsum("ij,jk->ik", rows - mean, whitening)).sum(axis=1)
