"""Column scalers, quantile transforms and power transforms."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tapeloom.functions.aggregates import has_variation
from tapeloom.functions.distributions import normal_quantile, apply_to_columns
from tapeloom.functions.numeric import Operand, as_column, finite, safe_divide
from tapeloom.functions.vectors import literal_array
from tapeloom.operators.quantiles import mode, quantile, value_counts, with_ranks
from tapeloom.workspace import write_small_table, create_local_dataframe


class ColumnStatistics(NamedTuple):
    """Summary statistics of a column's finite values, used by scalers and imputers."""

    n_values: int
    low: float
    high: float
    mean: float
    deviation: float
    p25: float | None = None
    median: float | None = None
    p75: float | None = None
    mode: float | None = None


def column_statistics(
    df: DataFrame, columns: Sequence[str], ordered: bool = False
) -> dict[str, ColumnStatistics]:
    """Compute statistics for each column with finite values. ``deviation`` is the population standard deviation.

    Set ``ordered`` to also compute the exact quartiles and the mode, which requires a sort.
    """
    finite_df = df.select(
        *[finite(name).cast("double").alias(name) for name in columns]
    )
    aggregates = (F.count, F.min, F.max, F.avg, F.stddev_pop)
    moments = finite_df.agg(
        *[F.struct(*[agg(name) for agg in aggregates]).alias(name) for name in columns]
    ).first()
    order_stats = {}
    if ordered:
        counts = value_counts(
            finite_df.unpivot([], list(columns), "column", "cell"), "cell", ["column"]
        )
        order_stats = dict(
            counts.groupBy("column")
            .agg(F.array(*map(quantile, (0.25, 0.5, 0.75)), mode()))
            .collect()
        )
    return {
        name: ColumnStatistics(
            count,
            low,
            high,
            min(max(mean, low), high),
            stddev * (low < high),
            *order_stats.get(name, ()),
        )
        for name, (count, low, high, mean, stddev) in moments.asDict().items()
        if count
    }


def statistics_table(
    spark: SparkSession, statistics: Mapping[str, ColumnStatistics]
) -> DataFrame:
    """Convert fitted statistics to a DataFrame with one row per ``column``, for storage or joins."""
    schema = ", ".join(
        [
            "column string",
            "n_values bigint",
            *(f"{name} double" for name in ColumnStatistics._fields[1:]),
        ]
    )
    return create_local_dataframe(
        spark, [(name, *stats) for name, stats in statistics.items()], schema
    )


@dataclass(frozen=True)
class Scaler:
    """Scales each column to ``(x - offset) / unit``. A column with no values at fit time becomes null."""

    bounds: Mapping[str, tuple[float, float] | tuple[None, None]]

    SCHEMA = "column string, offset double, unit double"

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str], method: str) -> Scaler:
        """Fit ``min_max``, ``max_abs``, ``standard`` or ``robust`` scaling on the finite values."""
        return cls.from_statistics(
            column_statistics(df, columns, method == "robust"), columns, method
        )

    @classmethod
    def from_statistics(
        cls,
        statistics: Mapping[str, ColumnStatistics],
        columns: Sequence[str],
        method: str,
    ) -> Scaler:
        """Build a scaler from the output of :func:`column_statistics`. A ``unit`` of zero is replaced with 1."""
        get_params = {
            "min_max": lambda stats: (stats.low, stats.high - stats.low),
            "max_abs": lambda stats: (0.0, max(-stats.low, stats.high)),
            "standard": lambda stats: (stats.mean, stats.deviation),
            "robust": lambda stats: (stats.median, stats.p75 - stats.p25),
        }[method]
        params = {name: get_params(stats) for name, stats in statistics.items()}
        bounds = {
            name: (offset, unit or 1.0) for name, (offset, unit) in params.items()
        }
        return cls({name: bounds.get(name, (None, None)) for name in columns})

    def _sql(self, name: str) -> str:
        offset, unit = self.bounds[name]
        return (
            "CAST(NULL AS DOUBLE)"
            if unit is None
            else f"(`{name}` - ({offset!r}D)) / {unit!r}D"
        )

    def column(self, name: str) -> Column:
        """Return the scaling expression for a column."""
        return F.expr(self._sql(name))

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace the fitted columns with their scaled values."""
        return df.withColumns({name: self.column(name) for name in self.bounds})

    def as_stage(self, suffix: str) -> SQLTransformer:
        """Return a persistable MLlib pipeline stage that adds the scaled columns, named with ``suffix``."""
        select_exprs = ", ".join(
            f"{self._sql(name)} AS `{name}{suffix}`" for name in self.bounds
        )
        return SQLTransformer(statement=f"SELECT *, {select_exprs} FROM __THIS__")

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the scaling parameters to a new Parquet table."""
        rows = [(name, *bounds) for name, bounds in self.bounds.items()]
        write_small_table(create_local_dataframe(spark, rows, self.SCHEMA), path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Scaler:
        """Load a scaler written by :meth:`save`."""
        rows = spark.read.schema(cls.SCHEMA).parquet(path).collect()
        return cls({row.column: (row.offset, row.unit) for row in rows})


def with_quantile_transform(
    df: DataFrame, value: str, output_col: str, normal: bool = False
) -> DataFrame:
    """Add the value's average rank scaled to [0, 1], mapped to a standard normal quantile if ``normal`` is set."""
    is_constant = F.col("max_rank") - F.col("min_rank") + 1 == F.col("n_values")
    scaled_rank = F.when(is_constant, 0.0).otherwise(
        (F.col("average_rank") - 1) / (F.col("n_values") - 1)
    )
    transformed = (
        apply_to_columns(normal_quantile, scaled_rank) if normal else scaled_rank
    )
    return with_ranks(df, value).select(*df.columns, transformed.alias(output_col))


def _scaled_power(log_value: Column, exponent: Column) -> Column:
    return F.when(exponent == 0, log_value).otherwise(
        F.try_divide(F.expm1(exponent * log_value), exponent)
    )


def box_cox(value: Operand, exponent: Operand) -> Column:
    """Apply the Box-Cox transform to a positive value."""
    return _scaled_power(F.log(as_column(value)), as_column(exponent))


def yeo_johnson(value: Operand, exponent: Operand) -> Column:
    """Apply the Yeo-Johnson transform, which extends Box-Cox to all real numbers."""
    x, p = as_column(value), as_column(exponent)
    return F.when(x >= 0, _scaled_power(F.log1p(x), p)).otherwise(
        -_scaled_power(F.log1p(-x), 2 - p)
    )


@dataclass(frozen=True)
class PowerTransform:
    """A power transform with standardised output, fitted by maximising the Gaussian likelihood."""

    exponent: float
    mean: float
    deviation: float
    positive_only: bool = False

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        value: str,
        positive_only: bool = False,
        max_exponent: float = 5.0,
    ) -> PowerTransform:
        """Fit Yeo-Johnson, or Box-Cox if ``positive_only`` is set. Input values must be finite.

        The likelihood is unimodal, so each pass of the grid search refines the grid around the best exponent.
        """
        signed_log = (
            F.log(value) if positive_only else F.signum(value) * F.log1p(F.abs(value))
        )
        mean_signed_log, has_variance = df.agg(
            F.avg(signed_log), has_variation(value)
        ).first()
        if not has_variance:
            return cls(1.0, 0.0, 0.0, positive_only)

        def log_likelihood(row: Row) -> float:
            is_valid = row.deviation is not None and 0 < row.deviation < math.inf
            return (
                (row.exponent - 1) * mean_signed_log - math.log(row.deviation)
                if is_valid
                else -math.inf
            )

        transformed = (box_cox if positive_only else yeo_johnson)(value, "exponent")
        centre, radius = 0.0, max_exponent
        while radius > 1e-3:
            grid = np.unique(
                np.linspace(centre - radius, centre + radius, 25).clip(
                    -max_exponent, max_exponent
                )
            )
            grouped = df.select(
                value, F.explode(literal_array(grid)).alias("exponent")
            ).groupBy("exponent")
            fits = grouped.agg(
                F.avg(transformed).alias("mean"),
                F.stddev_pop(transformed).alias("deviation"),
            ).collect()
            best = max(fits, key=log_likelihood)
            centre, radius = best.exponent, radius / 12
        return cls(*best, positive_only)

    def column(self, value: str) -> Column:
        """Return the transformed column, with mean 0 and population standard deviation 1 on the training data."""
        transformed = (box_cox if self.positive_only else yeo_johnson)(
            value, self.exponent
        )
        return F.when(
            transformed.isNotNull(),
            safe_divide(transformed - self.mean, self.deviation),
        )
