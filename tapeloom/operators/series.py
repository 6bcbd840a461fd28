"""Ordered window operations on many short series, such as each symbol's daily closes.

Each series is processed by a single task, so its length must be bounded: at one row per day, forty years is ten
thousand rows regardless of table size. For tick data, which is unbounded, use :mod:`tapeloom.operators.ticks`.
For a single unbounded sequence, use :func:`apply_in_overlapping_chunks`.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tapeloom.functions import aggregates
from tapeloom.functions.batches import to_arrow
from tapeloom.functions.numeric import Operand, as_column, divide
from tapeloom.operators.ordering import number_sorted_rows, range_sorted
from tapeloom.workspace import (
    MIN_ROWS_PER_TASK,
    repartition_round_robin_by_key,
    repartition_by_keys,
    get_shuffle_partitions,
)

Aggregate = Callable[[Column], Column]


@dataclass(frozen=True)
class RollingWindow:
    """A rolling window whose statistics are null unless it contains at least ``min_periods`` non-null values."""

    window: WindowSpec
    min_periods: int

    def count(self, value: Operand) -> Column:
        """Count the non-null values in the window, ignoring ``min_periods``."""
        return F.count(value).over(self.window)

    def _gated(self, value: Operand, statistic: Column) -> Column:
        return F.when(self.count(value) >= self.min_periods, statistic)

    def agg(self, agg_func: Aggregate, value: Operand) -> Column:
        """Apply a built-in aggregate, such as ``F.avg`` or ``F.stddev_samp``, over the window."""
        return self._gated(value, agg_func(as_column(value)).over(self.window))

    def skewness(self, value: Operand) -> Column:
        """Return the bias-corrected skewness, or null if the values are all equal."""
        return self._gated(
            value, aggregates.sample_skewness(value, self.window, if_constant=None)
        )

    def kurtosis(self, value: Operand) -> Column:
        """Return the bias-corrected excess kurtosis, or null if the values are all equal."""
        return self._gated(
            value, aggregates.sample_kurtosis(value, self.window, if_constant=None)
        )

    def quantiles(self, value: Operand, probabilities: Sequence[float]) -> Column:
        """Return an array of exact, linearly interpolated quantiles."""

        def interpolate(sorted_values: Column, probability: Column) -> Column:
            position = probability * (F.size(sorted_values) - 1)
            lower, upper = (
                F.get(sorted_values, round_func(position).cast("int"))
                for round_func in (F.floor, F.ceil)
            )
            return lower + (upper - lower) * (position - F.floor(position))

        sorted_values = F.sort_array(F.collect_list(value).over(self.window))
        return self._gated(
            value,
            F.zip_with(
                F.array_repeat(sorted_values, len(probabilities)),
                F.lit(list(probabilities)),
                interpolate,
            ),
        )

    def covariance(self, x: Operand, y: Operand) -> Column:
        """Return the sample covariance over rows where both values are non-null."""
        return self._gated(
            as_column(x) + as_column(y), F.covar_samp(x, y).over(self.window)
        )

    def correlation(self, x: Operand, y: Operand) -> Column:
        """Return the correlation over rows where both values are non-null, or null if either input is constant."""
        return self._gated(
            as_column(x) + as_column(y), aggregates.correlation(x, y, self.window)
        )


@dataclass(frozen=True)
class SeriesSpec:
    """Series partitioning and ordering: ``by`` identifies a series, and ``order_by`` must order its rows uniquely."""

    by: Sequence[str]
    order_by: Sequence[str]

    @property
    def window(self) -> WindowSpec:
        """The window spec that partitions and orders rows by series."""
        return Window.partitionBy(*self.by).orderBy(*self.order_by)

    @property
    def whole(self) -> WindowSpec:
        """The unbounded window frame over a series. It reuses the sort of the other frames."""
        return self.window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )

    @property
    def earlier(self) -> WindowSpec:
        """The window frame of all rows preceding the current row."""
        return self.window.rowsBetween(Window.unboundedPreceding, -1)

    def row_number(self) -> Column:
        """Return the 1-based row number within the series."""
        return F.row_number().over(self.window)

    def position(self, from_end: bool = False) -> Column:
        """Return the 0-based row position from the start of the series, or from the end if ``from_end`` is set."""
        return (
            (F.count("*").over(self.whole) - self.row_number()).cast("int")
            if from_end
            else self.row_number() - 1
        )

    def nth(self, value: Operand, position: int) -> Column:
        """Return the value at ``position`` without skipping nulls. Negative positions count from the end."""
        is_target_row = self.position(from_end=position < 0) == max(position, ~position)
        return F.first(F.when(is_target_row, as_column(value)), ignorenulls=True).over(
            self.whole
        )

    def slice(
        self, df: DataFrame, start: int = 0, stop: int | None = None
    ) -> DataFrame:
        """Return the rows at positions ``[start, stop)`` of each series. Negative positions count from the end."""

        def is_at_or_after(position: int) -> Column:
            return (
                self.position(from_end=True) <= ~position
                if position < 0
                else self.position() >= position
            )

        in_range = (
            is_at_or_after(start)
            if stop is None
            else is_at_or_after(start) & ~is_at_or_after(stop)
        )
        return df.withColumn("_inside", in_range).where("_inside").drop("_inside")

    def shift(
        self, value: Operand, periods: int = 1, fill: float | None = None
    ) -> Column:
        """Lag the value by ``periods`` rows, or lead it if ``periods`` is negative."""
        return F.lag(value, periods, fill).over(self.window)

    def diff(self, value: Operand, periods: int = 1) -> Column:
        """Return the difference from the value ``periods`` rows earlier."""
        return as_column(value) - self.shift(value, periods)

    def relative_change(
        self, value: Operand, periods: int = 1, fill_limit: int | None = None
    ) -> Column:
        """Return the relative change after forward-filling nulls. A change from zero is infinite and 0/0 is null."""
        filled = self.forward_fill(value, fill_limit)
        return divide(filled, self.shift(filled, periods)) - 1

    def forward_fill(self, value: Operand, limit: int | None = None) -> Column:
        """Fill nulls with the last non-null value, at most ``limit`` rows back."""
        return F.last(value, ignorenulls=True).over(
            self.window.rowsBetween(_window_start(limit), 0)
        )

    def backward_fill(self, value: Operand, limit: int | None = None) -> Column:
        """Fill nulls with the next non-null value, at most ``limit`` rows ahead."""
        reversed_window = Window.partitionBy(*self.by).orderBy(
            *map(F.desc, self.order_by)
        )
        return F.last(value, ignorenulls=True).over(
            reversed_window.rowsBetween(_window_start(limit), 0)
        )

    def cumulative(self, agg_func: Aggregate, value: Operand) -> Column:
        """Return a running aggregate that is null wherever the input is null."""
        value = as_column(value)
        return F.when(value.isNotNull(), agg_func(value).over(self.expanding().window))

    def expanding(self, min_periods: int = 1) -> RollingWindow:
        """Return an expanding window from the first row through the current row."""
        return RollingWindow(
            self.window.rowsBetween(Window.unboundedPreceding, 0), min_periods
        )

    def rolling(
        self, window_size: int, min_periods: int | None = None, align: str = "trailing"
    ) -> RollingWindow:
        """Return a ``trailing``, ``centred`` or ``forward`` row window. ``min_periods`` defaults to ``window_size``."""
        end = {
            "trailing": 0,
            "centred": (window_size - 1) // 2,
            "forward": window_size - 1,
        }[align]
        return RollingWindow(
            self.window.rowsBetween(end + 1 - window_size, end),
            window_size if min_periods is None else min_periods,
        )

    def rolling_range(
        self,
        time_index: Column,
        length: int,
        min_periods: int = 1,
        closed: str = "right",
    ) -> RollingWindow:
        """Return a range window over the last ``length`` units of an integer index, such as calendar or business days.

        ``closed`` selects the inclusive bounds: ``right``, ``left``, ``both`` or ``neither``.
        """
        start = -length if closed in ("left", "both") else 1 - length
        end = 0 if closed in ("right", "both") else -1
        return RollingWindow(
            Window.partitionBy(*self.by).orderBy(time_index).rangeBetween(start, end),
            min_periods,
        )

    def apply(
        self,
        df: DataFrame,
        func: Callable[..., Mapping[str, np.ndarray | float] | None],
        input_cols: Sequence[str],
        schema: str,
    ) -> DataFrame:
        """Map each series to any number of rows with a NumPy function, for logic that window functions can't express.

        ``func`` receives ``input_cols`` as arrays in series order. It returns a mapping from ``schema`` column names to
        arrays (or scalars for a single row), or None for no rows. NaN becomes null, and the series keys are prepended.
        """
        by = list(self.by)
        sort_keys = [(name, "ascending") for name in self.order_by]
        result_schema = StructType(
            [*df.select(*by).schema, *StructType.fromDDL(schema)]
        ).toNullable()
        arrow_schema = to_arrow_schema(result_schema)

        def apply_to_group(table: pa.Table) -> pa.Table:
            table = table.sort_by(sort_keys)
            result = func(*[table[name].to_numpy() for name in input_cols])
            if result is None:
                return arrow_schema.empty_table()
            values = [
                to_arrow(np.atleast_1d(result[name]))
                for name in arrow_schema.names[len(by) :]
            ]
            keys = (
                table.select(by).take(np.zeros(len(values[0]), dtype=np.int32)).columns
            )
            return pa.table([*keys, *values], schema=arrow_schema)

        projected = df.select(*dict.fromkeys([*by, *self.order_by, *input_cols]))
        return (
            repartition_by_keys(projected, *by)
            .groupBy(*by)
            .applyInArrow(apply_to_group, result_schema)
        )


def _window_start(limit: int | None) -> int:
    return Window.unboundedPreceding if limit is None else -limit


DAILY = SeriesSpec(by=("symbol",), order_by=("trade_date",))

# For tables with one row per date.
CALENDAR = SeriesSpec(by=(), order_by=("trade_date",))


def apply_in_overlapping_chunks(
    df: DataFrame,
    order_by: Sequence[str],
    lookback: int | Callable[[DataFrame], int],
    transform: Callable[[DataFrame, SeriesSpec], DataFrame],
    chunk_rows: int = 250_000,
) -> DataFrame:
    """Apply a backward-looking transform to a globally ordered table without moving it into a single partition.

    Rows are split into chunks of up to ``chunk_rows`` (or ``lookback``, if larger), each prefixed with copies of the
    preceding ``lookback`` rows for warm-up. ``lookback`` is a row count or a function that derives one from the data.
    ``transform`` receives the chunks as series and must preserve their key columns. Each task processes consecutive
    chunks, so the result is in sequence order.
    """
    numbered, n_rows = number_sorted_rows(range_sorted(df, order_by), "_position")
    lookback = lookback(numbered) if callable(lookback) else lookback
    rows_per_task = max(
        math.ceil(n_rows / get_shuffle_partitions(df.sparkSession)), MIN_ROWS_PER_TASK
    )
    chunks_per_task = math.ceil(rows_per_task / chunk_rows)
    chunk_rows = max(math.ceil(rows_per_task / chunks_per_task), lookback)
    primary_chunk = F.floor(F.col("_position") / chunk_rows)
    last_overlap_chunk = F.floor(
        F.least(F.col("_position") + lookback, F.lit(n_rows - 1)) / chunk_rows
    )
    chunks = numbered.withColumn(
        "_chunk", F.explode(F.sequence(primary_chunk, last_overlap_chunk))
    )
    chunks = repartition_round_robin_by_key(
        chunks.withColumn(
            "_task", F.floor(F.col("_chunk") / chunks_per_task).cast("int")
        ),
        "_task",
    )
    result = transform(chunks, SeriesSpec(["_task", "_chunk"], ["_position"])).where(
        F.col("_chunk") == primary_chunk
    )
    return result.sortWithinPartitions("_task", "_chunk", "_position").drop(
        "_task", "_chunk", "_position"
    )
