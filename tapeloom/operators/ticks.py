"""Time-ordered operations on skewed tick data, where one symbol may account for a large share of all rows.

No operation sorts an entire symbol in one task. Rows are partitioned by key and time bucket, and one summary row per
bucket carries state between buckets. Results don't depend on the ``bucket`` width; :func:`bucket_width` picks a
suitable width for each key.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeloom.functions.numeric import as_column, integer_divide
from tapeloom.functions.temporal import epoch_micros, floor_time, to_micros
from tapeloom.functions.text import recode
from tapeloom.operators.exponential import HALF_LIVES_PER_BLOCK, with_decayed_sums
from tapeloom.operators.joins import stack
from tapeloom.operators.ordering import (
    RunningAggregate,
    merge_partial_aggregates,
    with_running,
)
from tapeloom.operators.series import SeriesSpec

WIDEST_BUCKET = timedelta(hours=6)
ROWS_PER_BUCKET = 100_000
MAX_HOT_KEYS = 256

# An as-of join replicates a row to at most this many buckets. For a larger tolerance it joins bucket summaries instead.
MAX_BUCKETS_IN_REACH = 250_000


class KeyWidths(NamedTuple):
    """A default bucket width (``usual``) and narrower overrides for hot keys (``busy``), indexed by key hash."""

    usual: timedelta
    busy: Mapping[int, timedelta]
    by: Sequence[str]


Width = timedelta | KeyWidths


def bucket_width(
    ticks: DataFrame,
    by: Sequence[str],
    time_col: str,
    rows_per_bucket: int = ROWS_PER_BUCKET,
) -> KeyWidths:
    """Estimate bucket widths that hold at most ``rows_per_bucket`` rows at each key's peak per-minute rate.

    Up to ``MAX_HOT_KEYS`` hot keys get their own width, so they don't force low-volume keys into single-row buckets.
    Buckets narrow as the data grows, keeping task size constant. A sample is sufficient to estimate the rates.
    """
    sample_fraction = min(1.0, 1_000 / rows_per_bucket)
    minute = timedelta(minutes=1)
    minute_counts = (
        ticks.sample(sample_fraction, seed=0)
        .groupBy(F.xxhash64(*by).alias("key"), floor_time(time_col, minute))
        .count()
    )
    hot_minutes = minute_counts.filter(
        F.col("count") > sample_fraction * rows_per_bucket * (minute / WIDEST_BUCKET)
    )
    peaks = (
        hot_minutes.groupBy("key")
        .agg(F.max("count").alias("peak"))
        .orderBy(F.desc("peak"))
        .take(MAX_HOT_KEYS + 1)
    )
    widths = {
        key: timedelta(minutes=sample_fraction * rows_per_bucket / peak, microseconds=1)
        for key, peak in peaks
    }
    return KeyWidths(
        widths.popitem()[1] if len(widths) > MAX_HOT_KEYS else WIDEST_BUCKET, widths, by
    )


def bucket_of(time_micros: Column | str, width: Width) -> Column:
    """Return the bucket index for a timestamp in epoch microseconds."""
    time_micros = as_column(time_micros)
    width_micros = _width_micros(width)
    return integer_divide(time_micros - F.pmod(time_micros, width_micros), width_micros)


def _width_micros(width: Width) -> Column:
    """Return each row's bucket width in microseconds."""
    if isinstance(width, timedelta):
        return F.lit(to_micros(width))
    overrides = {key: to_micros(key_width) for key, key_width in width.busy.items()}
    return (
        recode(F.xxhash64(*width.by), overrides, to_micros(width.usual))
        if overrides
        else _width_micros(width.usual)
    )


def _min_width(width: Width) -> timedelta:
    return (
        width
        if isinstance(width, timedelta)
        else min([width.usual, *width.busy.values()])
    )


def asof_join(
    left: DataFrame,
    right: DataFrame,
    by: Sequence[str],
    left_time_col: str,
    right_time_col: str,
    right_id_col: str,
    bucket: Width,
    tolerance: timedelta | None = None,
) -> DataFrame:
    """Match each left row to the right rows with the same join key that are closest in time.

    Adds three structs of right columns, each null if there is no match within ``tolerance``: ``previous`` is the
    latest row at or before the left timestamp (ties go to the highest ``right_id_col``), ``next`` is the earliest at
    or after it (ties go to the lowest), and ``nearest`` is the closer of the two (ties go to ``previous``). Spark
    prunes the computation for a direction that the caller doesn't select.

    No candidate pairs are generated: both sides are unioned, and a match is a running maximum or minimum. With a
    tolerance spanning at most ``MAX_BUCKETS_IN_REACH`` buckets, no join is needed and the left side is scanned once,
    because the right rows immediately before and after each bucket are replicated into it.
    """
    payload_cols = [
        name
        for name in right.columns
        if name not in (*by, right_time_col, right_id_col)
    ]
    right_struct = F.struct(right_time_col, right_id_col, *payload_cols)
    right_events = right.select(
        *by, F.col(right_time_col).alias(left_time_col), right_struct.alias("_row")
    )
    left_events, right_events = (
        side.withColumn("_bucket", bucket_of(epoch_micros(left_time_col), bucket))
        for side in (left, right_events)
    )
    match_aggs = {
        "previous": RunningAggregate(F.max, "_row", "through"),
        "next": RunningAggregate(F.min, "_row", "from"),
    }
    if tolerance is not None and tolerance / _min_width(bucket) <= MAX_BUCKETS_IN_REACH:
        boundary_rows = _propagate_boundary_rows(
            right_events, by, right_time_col, bucket, tolerance
        )
        events = stack(
            [
                left_events,
                right_events,
                boundary_rows.withColumn(left_time_col, F.col("_row")[right_time_col]),
            ]
        )
        matched = events.withColumns(
            {
                name: agg.over([*by, "_bucket"], [left_time_col], with_peers=True)
                for name, agg in match_aggs.items()
            }
        )
    else:
        matched = with_running(
            stack([left_events, right_events]),
            by,
            [left_time_col],
            match_aggs,
            F.col("_bucket"),
            with_peers=True,
        )

    lag = F.col(left_time_col) - F.col("previous")[right_time_col]
    lead = F.col("next")[right_time_col] - F.col(left_time_col)
    if tolerance is not None:
        matched = matched.withColumns(
            {
                "previous": F.when(lag <= tolerance, F.col("previous")),
                "next": F.when(lead <= tolerance, F.col("next")),
            }
        )
    nearest = F.when(lead < lag, F.col("next")).otherwise(
        F.coalesce("previous", "next")
    )
    return matched.filter(F.isnull("_row")).select(
        *left.columns, "previous", "next", nearest.alias("nearest")
    )


def _propagate_boundary_rows(
    right_events: DataFrame,
    by: Sequence[str],
    time_col: str,
    bucket: Width,
    reach: timedelta,
) -> DataFrame:
    """Replicate each bucket's last ``_row`` forwards and its first backwards, through the nearest non-empty bucket.

    Rows are replicated only to buckets within ``reach``, and each bucket receives at most two.
    """
    bucket_series = SeriesSpec(by, ["_bucket"])
    current_bucket = F.col("_bucket")

    def build_replication_range(
        boundary_row: Column, direction: int, clamp: Callable[..., Column]
    ) -> Column:
        farthest_bucket = bucket_of(
            epoch_micros(boundary_row[time_col]) + direction * to_micros(reach), bucket
        )
        return F.struct(
            boundary_row.alias("_row"),
            clamp(
                farthest_bucket, bucket_series.shift(current_bucket, -direction)
            ).alias("_until"),
        )

    boundaries = right_events.groupBy(*by, current_bucket).agg(
        F.min("_row").alias("_first"), F.max("_row").alias("_last")
    )
    ranges = F.array(
        build_replication_range(F.col("_last"), 1, F.least),
        build_replication_range(F.col("_first"), -1, F.greatest),
    )
    ranges_df = boundaries.withColumn("_both", ranges).select(
        *by, current_bucket, F.inline("_both")
    )
    return ranges_df.select(
        *by,
        "_row",
        F.explode(
            F.array_remove(F.sequence(current_bucket, "_until"), current_bucket)
        ).alias("_bucket"),
    )


def with_trailing_aggregates(
    df: DataFrame,
    by: Sequence[str],
    time_col: str,
    id_col: str,
    bucket: Width,
    window_duration: timedelta,
    aggregates: Mapping[str, tuple[Callable, Column | str]],
) -> DataFrame:
    """Add ``F.sum``, ``F.min`` or ``F.max`` over each row and the preceding rows less than ``window_duration`` older.

    Spark recomputes a sliding frame for every row, which is quadratic during bursts. Splitting time into panes of
    ``window_duration`` makes each window a prefix of the current pane plus a suffix of the previous one. Once every
    row is replicated to the next pane, both are running aggregates ordered by the offset within the pane.
    """
    time_micros = F.col("_clock")
    is_original = F.col("_is_own")
    replicated = df.withColumn("_clock", epoch_micros(time_col)).withColumn(
        "_is_own", F.explode(F.lit([True, False]))
    )
    with_panes = replicated.withColumns(
        {
            "_pane": bucket_of(time_micros, window_duration)
            + (~is_original).cast("int"),
            "_phase": F.pmod(time_micros, F.lit(to_micros(window_duration))),
        }
    )
    partial_aggs, result_cols = {}, []
    for name, (func, value) in aggregates.items():
        partial_aggs[f"_own_{name}"] = RunningAggregate(
            func, F.when(is_original, as_column(value)), "through"
        )
        partial_aggs[f"_shown_{name}"] = RunningAggregate(
            func, F.when(~is_original, as_column(value)), "from"
        )
        result_cols.append(
            merge_partial_aggregates(
                func, F.col(f"_own_{name}"), F.col(f"_shown_{name}")
            ).alias(name)
        )
    partition_cols = [*by, "_pane"]
    order_cols = ["_phase", "_is_own", id_col]
    if _min_width(bucket) >= window_duration:
        aggregated = with_panes.withColumns(
            {
                name: agg.over(partition_cols, order_cols)
                for name, agg in partial_aggs.items()
            }
        )
    else:
        aggregated = with_running(
            with_panes,
            partition_cols,
            order_cols,
            partial_aggs,
            bucket_of("_phase", bucket),
        )
    return aggregated.filter(is_original).select(*df.columns, *result_cols)


def with_time_decayed_mean(
    df: DataFrame,
    by: Sequence[str],
    time_col: str,
    id_col: str,
    bucket: Width,
    value_col: str,
    half_life: timedelta,
    name: str,
    history: DataFrame | None = None,
) -> DataFrame:
    """Add the exponentially weighted expanding mean of a non-null column, with weights that halve every ``half_life``.

    ``history`` is an optional, cheaper source of the same rows, used to compute the per-bucket totals.
    """
    width_micros = F.least(
        _width_micros(bucket), F.lit(HALF_LIVES_PER_BLOCK * to_micros(half_life))
    )

    def with_weights(source_df: DataFrame) -> DataFrame:
        time_micros = F.col("_clock")
        offset = F.pmod("_clock", width_micros)
        keyed = source_df.withColumns(
            {"_series": F.struct(*by), "_clock": epoch_micros(time_col)}
        )
        return keyed.withColumns(
            {
                "_bucket": time_micros - offset,
                "_weight": F.pow(2.0, offset / to_micros(half_life)),
            }
        )

    bucket_keys = ["_series", "_bucket"]
    total_weight = F.sum("_weight")
    weighted_sum = F.sum(F.col("_weight") * F.col(value_col))
    bucket_totals = (
        with_weights(df if history is None else history)
        .groupBy(*bucket_keys)
        .agg(total_weight.alias("w"), weighted_sum.alias("m"))
    )
    decay_specs = {
        "_past_weight": (F.col("w"), to_micros(half_life)),
        "_past_mass": (F.col("m"), to_micros(half_life)),
    }
    prior_totals = with_decayed_sums(
        bucket_totals,
        SeriesSpec(["_series"], ["_bucket"]),
        F.col("_bucket"),
        decay_specs,
    )
    expanding_window = SeriesSpec(bucket_keys, [time_col, id_col]).expanding().window
    mean = (F.col("_past_mass") + weighted_sum.over(expanding_window)) / (
        F.col("_past_weight") + total_weight.over(expanding_window)
    )
    return (
        with_weights(df)
        .join(prior_totals.select(*bucket_keys, *decay_specs), bucket_keys)
        .select(*df.columns, mean.alias(name))
    )


def trapezoid_areas(
    points: DataFrame, by: Sequence[str], time_col: str, value_col: str, bucket: Width
) -> DataFrame:
    """Integrate each group with the trapezoidal rule, returning ``area``, ``n_points`` and ``span_seconds``."""
    point = F.struct(
        epoch_micros(time_col).alias("clock"), F.col(value_col).alias("value")
    )

    def seconds_between(start: Column, end: Column) -> Column:
        return (end["clock"] - start["clock"]) / 1e6

    def segment_area(start: Column, end: Column) -> Column:
        return F.coalesce(
            seconds_between(start, end) * (start["value"] + end["value"]) / 2,
            F.lit(0.0),
        )

    bucketed = points.select(*by, point.alias("point")).withColumn(
        "bucket", bucket_of("point.clock", bucket)
    )
    point_series = SeriesSpec([*by, "bucket"], ["point"])
    bucket_series = SeriesSpec(by, ["bucket"])
    bucket_areas = bucketed.withColumn(
        "area", segment_area(point_series.shift("point"), F.col("point"))
    ).groupBy(*point_series.by)
    bucket_areas = bucket_areas.agg(
        F.count("*").alias("n_points"),
        F.sum("area").alias("area"),
        F.min("point").alias("first"),
        F.max("point").alias("last"),
    )
    with_boundary_areas = bucket_areas.withColumn(
        "area",
        F.col("area") + segment_area(bucket_series.shift("last"), F.col("first")),
    )
    return with_boundary_areas.groupBy(*by).agg(
        F.sum("n_points").alias("n_points"),
        seconds_between(F.min("first"), F.max("last")).alias("span_seconds"),
        F.sum("area").alias("area"),
    )
