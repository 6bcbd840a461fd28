"""Resampling to regular time grids: time spines, gap filling and feed frequency reports."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeloom.functions.aggregates import ohlcv_aggregates, weighted_mean
from tapeloom.functions.calendars import BusinessCalendar
from tapeloom.functions.temporal import floor_time, to_micros, time_of_day
from tapeloom.operators.joins import merge
from tapeloom.operators.series import SeriesSpec
from tapeloom.workspace import repartition_by_keys


def time_spine(
    df: DataFrame,
    by: Sequence[str],
    time_col: str,
    step: timedelta | Column,
    calendar: BusinessCalendar | None = None,
) -> DataFrame:
    """Generate one row per ``step`` over each key's time range, limited to business days if ``calendar`` is given."""
    bounds = repartition_by_keys(
        df.groupBy(*by).agg(
            F.min(time_col).alias("first"), F.max(time_col).alias("last")
        ),
        *by,
    )
    spine = bounds.select(
        *by, F.explode(F.sequence("first", "last", F.lit(step))).alias(time_col)
    )
    return (
        spine
        if calendar is None
        else spine.filter(calendar.is_business_day(F.col(time_col).cast("date")))
    )


def calendar_spine(
    df: DataFrame, by: Sequence[str], date_col: str, calendar_df: DataFrame
) -> DataFrame:
    """Return the calendar's dates within each key's date range. With one row per date, it is safe to broadcast."""
    return time_spine(df, by, date_col, timedelta(days=1)).join(
        F.broadcast(calendar_df.select(date_col)), date_col, "left_semi"
    )


def fill_empty_buckets(
    buckets: DataFrame,
    by: Sequence[str],
    time_col: str,
    step: timedelta | Column,
    defaults: Mapping[str, float],
) -> DataFrame:
    """Insert missing buckets within each key's time range, filling columns from ``defaults`` or with null."""
    step = F.lit(step)
    gap_end = (SeriesSpec(by, [time_col]).shift(time_col, -1) - step).cast(
        buckets.schema[time_col].dataType
    )
    ranges = buckets.withColumn("_until", F.coalesce(gap_end, time_col))
    exploded = ranges.withColumn(
        "_slot", F.explode(F.sequence(time_col, "_until", step))
    )
    value_exprs = {
        name: F.when(F.col("_slot") == F.col(time_col), F.col(name)).otherwise(
            defaults.get(name)
        )
        for name in buckets.columns
        if name not in (*by, time_col)
    }
    return exploded.withColumns({**value_exprs, time_col: F.col("_slot")}).select(
        *buckets.columns
    )


def trade_bars(
    trades: DataFrame, step: timedelta, offset: timedelta = timedelta(0)
) -> DataFrame:
    """Build OHLCV bars with ``vwap`` per symbol, filling gaps between the first and last trade of each day."""
    bars = trades.groupBy(
        "symbol", floor_time("traded_at", step, offset).alias("bar_start")
    ).agg(
        *ohlcv_aggregates("price", "quantity", ["traded_at", "trade_id"]),
        weighted_mean("price", "quantity").alias("vwap"),
    )
    dated_bars = bars.withColumn("_day", F.to_date("bar_start"))
    return fill_empty_buckets(
        dated_bars, ["symbol", "_day"], "bar_start", step, {"volume": 0, "n_trades": 0}
    ).drop("_day")


@dataclass(frozen=True)
class DailyIntervals:
    """An intraday grid of ``count`` intervals of ``length``, starting at the time of day ``origin``.

    ``closed`` selects the inclusive edge of each interval, and ``label`` selects the edge used as its label.
    """

    origin: timedelta
    length: timedelta
    count: int
    closed: Literal["left", "right"] = "left"
    label: Literal["left", "right"] = "left"

    def number(self, timestamp: Column) -> Column:
        """Return the 1-based number of the interval containing ``timestamp``, or 0 before the first interval."""
        offset_micros = ((time_of_day(timestamp) - self.origin) * 1_000_000).cast(
            "long"
        ) - int(self.closed == "right")
        return F.greatest(
            F.floor(offset_micros / to_micros(self.length)) + 1, F.lit(0)
        ).cast("int")

    def name(self, day: Column | str, interval_num: Column) -> Column:
        """Return the timestamp that labels an interval."""
        return (
            F.to_timestamp_ntz(day)
            + self.origin
            + F.lit(self.length) * (interval_num - int(self.label == "left"))
        )


def last_per_interval(
    ticks: DataFrame,
    by: Sequence[str],
    timestamp: Column,
    order_by: Sequence[str],
    value: Column,
    intervals: DailyIntervals,
) -> DataFrame:
    """Resample ticks to a full ``interval`` grid for each key and ``day`` with a tick before the last interval ends.

    Each row has ``n_ticks``, plus ``opening`` and ``closing``: the day's latest value as of the interval's start and end.
    """
    interval_num = F.col("number")
    last_value = F.max(F.struct(*order_by, value.alias("value")))["value"]
    bucketed_ticks = ticks.withColumns(
        {"day": F.to_date(timestamp), "number": intervals.number(timestamp)}
    )
    summary = F.struct(F.count("*").alias("n"), last_value.alias("last")).alias("seen")
    buckets = (
        bucketed_ticks.filter(interval_num <= intervals.count)
        .groupBy(*by, "day", interval_num)
        .agg(summary)
    )
    daily = buckets.groupBy(*by, "day").agg(
        F.map_from_entries(F.collect_list(F.struct(interval_num, "seen"))).alias("seen")
    )
    grid = daily.withColumn(
        "number", F.explode(F.sequence(F.lit(0), F.lit(intervals.count)))
    )
    series = SeriesSpec([*by, "day"], ["number"])
    bucket_stats = F.try_element_at("seen", interval_num)
    filled = grid.withColumn("closing", series.forward_fill(bucket_stats["last"]))
    filled = filled.withColumn("opening", series.shift("closing"))
    interval_cols = [
        intervals.name("day", interval_num).alias("interval"),
        F.coalesce(bucket_stats["n"], F.lit(0)).alias("n_ticks"),
    ]
    return filled.filter(interval_num > 0).select(
        *by, "day", *interval_cols, "opening", "closing"
    )


def merge_ordered(left: DataFrame, right: DataFrame, series: SeriesSpec) -> DataFrame:
    """Full outer join two time series, forward-filling whole rows from each side. ``source`` is the merge indicator."""
    join_keys = [*series.by, *series.order_by]

    def pack_values(df: DataFrame, struct_col: str) -> DataFrame:
        return df.select(
            *join_keys,
            F.struct(
                *[column for column in df.columns if column not in join_keys]
            ).alias(struct_col),
        )

    joined = merge(
        pack_values(left, "_left"),
        pack_values(right, "_right"),
        join_keys,
        "full",
        indicator="source",
    )
    filled = joined.withColumns(
        {side: series.forward_fill(side) for side in ("_left", "_right")}
    )
    return filled.select(*join_keys, "_left.*", "_right.*", "source")


def summarise_cadence(
    df: DataFrame, by: Sequence[str], date_col: str, calendar_df: DataFrame
) -> DataFrame:
    """Report each key's distinct date count, most common and longest gaps, and number of missing calendar dates."""
    dates = df.select(*by, date_col).distinct()
    gaps = dates.withColumn(
        "gap", F.datediff(date_col, SeriesSpec(by, [date_col]).shift(date_col))
    )
    covered_dates = F.explode(
        F.sequence(F.date_sub(date_col, F.coalesce("gap", F.lit(1)) - 1), date_col)
    )
    expected_dates = F.broadcast(
        calendar_df.select(
            F.col(date_col).alias("_covered"), F.lit(True).alias("_expected")
        )
    )
    joined = gaps.withColumn("_covered", covered_dates).join(
        expected_dates, "_covered", "left"
    )
    is_present = F.col("_covered") == F.col(date_col)
    return joined.groupBy(*by).agg(
        F.count_if(is_present).alias("n_days"),
        F.mode(F.when(is_present, F.col("gap")), deterministic=True).alias("usual_gap"),
        F.max("gap").alias("longest_gap"),
        F.count_if(~is_present & F.col("_expected")).alias("n_missing_days"),
    )
