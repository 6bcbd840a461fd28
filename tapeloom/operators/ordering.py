"""Row numbers, running aggregates and top-k rows for groups of any size.

A standard window sorts a whole group in one task. Here each group is split into consecutive slices that are processed
independently, and a summary table with one row per slice carries partial results between slices.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tapeloom.functions.vectors import literal_array
from tapeloom.operators.joins import join_summary
from tapeloom.workspace import materialize

GROUP_KEY = ["_group_hash", "_group"]
SLICE_KEY = [*GROUP_KEY, "_slice"]


class RunningAggregate(NamedTuple):
    """``F.sum``, ``F.min`` or ``F.max`` of a value over a window frame within each row's group.

    ``rows`` selects the frame: preceding rows (``before``), preceding and current rows (``through``), current and
    following rows (``from``), or the whole group (``all``).
    """

    function: Callable[[Column | str], Column]
    value: Column | str
    rows: Literal["before", "through", "from", "all"] = "through"

    def over(
        self,
        by: Sequence[str],
        order_by: Sequence[Column | str],
        with_peers: bool = False,
    ) -> Column:
        """Return the aggregate as a standard window expression, for groups known to fit in one task."""
        return self.function(self.value).over(
            _window_spec(by, order_by, self.rows, with_peers)
        )


def _slice_labels(by: Sequence[str], slice_id: Column) -> dict[str, Column]:
    """Build the ``SLICE_KEY`` columns.

    The struct makes joins on the group keys null-safe. Sorting by its hash first avoids most struct comparisons.
    """
    group_key = F.struct(*by) if by else F.lit(0)
    return {
        "_group_hash": F.xxhash64(group_key),
        "_group": group_key,
        "_slice": slice_id,
    }


def range_sorted(df: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
    """Sort a DataFrame globally by range partitioning it and sorting within partitions."""
    return df.repartitionByRange(*keys).sortWithinPartitions(*keys)


def range_slices(
    df: DataFrame, by: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Sort a DataFrame into evenly sized slices identified by ``SLICE_KEY``; ``_serial`` increments within a slice.

    Spark picks range boundaries from a random sample, so the result is materialized to keep them stable downstream.
    """
    slice_cols = _slice_labels(by, F.spark_partition_id()) | {
        "_serial": F.monotonically_increasing_id()
    }
    return materialize(range_sorted(df, [*by, *order_by]).withColumns(slice_cols))


def number_sorted_rows(df: DataFrame, name: str) -> tuple[DataFrame, int]:
    """Materialize a globally sorted DataFrame, add zero-based row numbers, and return it with its row count.

    Only one summary row per partition is collected to the driver, and no data rows are shuffled.
    """
    materialized = materialize(
        df.withColumns(
            {"_slice": F.spark_partition_id(), name: F.monotonically_increasing_id()}
        )
    )
    offsets, n_rows = {}, 0
    for slice_id, first_id, size in sorted(
        materialized.groupBy("_slice").agg(F.min(name), F.count("*")).collect()
    ):
        offsets[slice_id], n_rows = n_rows - first_id, n_rows + size
    offset_array = literal_array(
        [offsets.get(i, 0) for i in range(max(offsets, default=0) + 1)], "bigint"
    )
    return (
        materialized.withColumn(name, F.col(name) + F.get(offset_array, "_slice")).drop(
            "_slice"
        ),
        n_rows,
    )


def with_positions(
    df: DataFrame,
    order_by: Sequence[Column | str],
    by: Sequence[str] = (),
    name: str = "position",
    size: str | None = None,
) -> DataFrame:
    """Add zero-based row numbers, per group or globally. ``size`` names an optional column for the group size."""
    if not by:
        numbered, n_rows = number_sorted_rows(range_sorted(df, order_by), name)
        return (
            numbered.withColumn(size, F.lit(n_rows).cast("long")) if size else numbered
        )
    sliced = range_slices(df, by, order_by)
    slice_stats = sliced.groupBy(*SLICE_KEY).agg(
        F.max("_serial").alias("_last"), F.count("*").alias("_rows")
    )
    window = Window.partitionBy(*GROUP_KEY)
    offset = F.sum("_rows").over(window.orderBy("_slice")) - 1 - F.col("_last")
    offsets = slice_stats.select(
        *SLICE_KEY,
        offset.alias("_shift"),
        F.sum("_rows").over(window).alias(size or "_size"),
    )
    numbered = sliced.join(offsets, SLICE_KEY).withColumn(
        name, F.col("_serial") + F.col("_shift")
    )
    return numbered.drop(*SLICE_KEY, "_serial", "_shift", "_size")


def with_codes(
    df: DataFrame, keys: Sequence[str], name: str, levels: DataFrame | None = None
) -> DataFrame:
    """Add each key's zero-based index among the sorted distinct keys. ``levels`` is a cheaper source of those keys."""
    distinct_keys = (df if levels is None else levels).select(*keys).distinct()
    return join_summary(df, with_positions(distinct_keys, keys, name=name), keys)


def with_running(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column | str],
    aggregates: Mapping[str, RunningAggregate],
    slice_by: Column | None = None,
    with_peers: bool = False,
) -> DataFrame:
    """Add running aggregates in ascending order of ``order_by``.

    ``slice_by`` is a number that is non-decreasing in that order, such as a timestamp's hourly bucket. Providing it
    avoids the sort otherwise needed to assign slices. ``with_peers`` makes ``through`` and ``from`` include all rows
    that tie with the current row. A sum over an empty frame is 0.
    """
    if slice_by is None:
        sliced = range_slices(df, by, order_by)
    else:
        # A non-nullable slice id adds no null filter to the join below, so both sides reuse the input's shuffles.
        sliced = df.withColumns(
            _slice_labels(by, F.coalesce(slice_by, F.lit(-(2**63))))
        )
    partial_aggs = []
    carry_exprs = []
    result_exprs = []
    for name, (agg_fn, value, frame) in aggregates.items():
        carry_col = f"_carry_{name}"
        carry_frame = {"through": "before", "from": "after"}.get(frame, frame)
        partial_aggs.append(agg_fn(value).alias(carry_col))
        carry_exprs.append(
            agg_fn(carry_col)
            .over(_window_spec(GROUP_KEY, ["_slice"], carry_frame))
            .alias(carry_col)
        )
        if frame == "all":
            result_exprs.append(F.col(carry_col).alias(name))
        else:
            local_agg = aggregates[name].over(SLICE_KEY, order_by, with_peers)
            result_exprs.append(
                merge_partial_aggregates(agg_fn, local_agg, F.col(carry_col)).alias(
                    name
                )
            )
    summary = (
        sliced.groupBy(*SLICE_KEY).agg(*partial_aggs).select(*SLICE_KEY, *carry_exprs)
    )
    return sliced.join(summary, SLICE_KEY).select(*df.columns, *result_exprs)


def _window_spec(
    by: Sequence[str],
    order_by: Sequence[Column | str],
    frame: str,
    with_peers: bool = False,
) -> WindowSpec:
    """Build the window specification for ``frame``.

    Following frames are expressed as preceding frames in reverse order, which Spark evaluates in linear time.
    """
    window = Window.partitionBy(*by)
    if frame == "all":
        return window
    sort_keys = (
        [F.desc(key) for key in order_by] if frame in ("from", "after") else order_by
    )
    window = window.orderBy(*sort_keys)
    if frame in ("before", "after"):
        return window.rowsBetween(Window.unboundedPreceding, -1)
    return (window.rangeBetween if with_peers else window.rowsBetween)(
        Window.unboundedPreceding, Window.currentRow
    )


def merge_partial_aggregates(agg_fn: Callable, left: Column, right: Column) -> Column:
    """Combine two partial results of ``F.sum``, ``F.min`` or ``F.max``. Either may be null if it covers no rows."""
    if agg_fn is F.sum:
        return F.coalesce(left, F.lit(0)) + F.coalesce(right, F.lit(0))
    return {F.min: F.least, F.max: F.greatest}[agg_fn](left, right)


def top_rows(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str = "rank",
    keep_ties: bool = False,
) -> DataFrame:
    """Return the top ``k`` rows of each group, ranked from 1. Each task shuffles at most ``k`` rows per group."""
    ranking = (F.rank() if keep_ties else F.row_number()).over(
        Window.partitionBy(*by).orderBy(*order_by)
    )
    return df.withColumn(rank_col, ranking).filter(F.col(rank_col) <= k)


def slice_rows(
    df: DataFrame,
    order_by: Sequence[Column | str],
    start: int = 0,
    stop: int | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the rows at positions ``[start, stop)`` in each group. Negative positions count from the end."""

    def resolve_index(index: int) -> Column:
        return F.col("_rows") + index if index < 0 else F.lit(index)

    numbered = with_positions(df, order_by, by, "_position", "_rows")
    end = F.col("_rows") if stop is None else resolve_index(stop)
    return numbered.filter(
        (F.col("_position") >= resolve_index(start)) & (F.col("_position") < end)
    ).select(*df.columns)


def sort_rows(
    df: DataFrame, ascending: Mapping[str, bool], nulls_last: bool = True
) -> DataFrame:
    """Sort by multiple columns, with the same null ordering regardless of sort direction."""
    asc, desc = (
        (F.asc_nulls_last, F.desc_nulls_last)
        if nulls_last
        else (F.asc_nulls_first, F.desc_nulls_first)
    )
    return df.orderBy(
        *[
            (asc if is_ascending else desc)(name)
            for name, is_ascending in ascending.items()
        ]
    )
