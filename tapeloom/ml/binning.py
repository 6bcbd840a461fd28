"""Binning of numeric columns into zero-based indices. Equal values always share a bin; non-finite ones map to null."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeloom.functions.numeric import finite, is_finite
from tapeloom.functions.vectors import count_below
from tapeloom.ml.clustering import Codebook
from tapeloom.operators.quantiles import column_quantiles


def cut(
    column: str,
    edges: Sequence[float],
    upper_included: bool = True,
    outer_included: bool = False,
) -> Column:
    """Return the bin index, or null outside ``edges``. ``outer_included`` makes the open outermost edge inclusive."""
    x = finite(column)
    open_edge = edges[0] if upper_included else edges[-1]
    in_range = x.between(edges[0], edges[-1]) & ((x != open_edge) | outer_included)
    return F.when(in_range, count_below(edges[1:-1], x, inclusive=not upper_included))


@dataclass(frozen=True)
class Bins:
    """Fitted inner bin edges. Values outside the fitted range fall in the first or last bin."""

    inner_edges: Sequence[float]
    upper_included: bool

    @classmethod
    def by_quantiles(
        cls, df: DataFrame, column: str, n_bins: int, upper_included: bool = True
    ) -> Bins:
        """Fit edges at exact quantiles. Duplicate edges are dropped, so there may be fewer than ``n_bins`` bins."""
        edges = column_quantiles(
            df, [column], [i / n_bins for i in range(n_bins + 1)]
        ).get(column, [])
        return cls(sorted(set(edges))[1:-1], upper_included)

    @classmethod
    def by_width(
        cls, df: DataFrame, column: str, n_bins: int, upper_included: bool = False
    ) -> Bins:
        """Fit equal-width bins between the minimum and maximum."""
        low, high = df.agg(F.min(finite(column)), F.max(finite(column))).first()
        return cls(
            [] if low == high else np.linspace(low, high, n_bins + 1)[1:-1].tolist(),
            upper_included,
        )

    @classmethod
    def by_clusters(cls, df: DataFrame, column: str, n_bins: int) -> Bins:
        """Fit edges at the midpoints between one-dimensional k-means centroids."""
        points = df.filter(is_finite(column)).select(F.array(column).alias("point"))
        centroids = np.sort(Codebook.fit(points, n_bins).centres.ravel())
        return cls(
            ((centroids[1:] + centroids[:-1]) / 2).tolist(), upper_included=False
        )

    def column(self, column: str) -> Column:
        """Return the bin index. Left-closed bins also include values within rounding error below their lower edge."""
        x = finite(column)
        if self.upper_included:
            return count_below(self.inner_edges, x)
        return count_below(
            self.inner_edges, x + (1e-8 + 1e-5 * F.abs(x)), inclusive=True
        )
