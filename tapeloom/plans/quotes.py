"""Reports on quotes and trading halts, including their joins to trades."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeloom.functions.numeric import finite, is_positive, square
from tapeloom.functions.temporal import duration_parts, to_zone, total_seconds
from tapeloom.operators.cleaning import nans_to_nulls
from tapeloom.operators.intervals import (
    merge_periods,
    overlapping_periods,
    totals_in_periods,
)
from tapeloom.operators.resample import DailyIntervals, last_per_interval
from tapeloom.operators.reshape import to_long
from tapeloom.operators.series import SeriesSpec
from tapeloom.operators.ticks import asof_join, bucket_width, trapezoid_areas
from tapeloom.plans.tape import EXCHANGE_ZONE, compute_trade_bucket_widths
from tapeloom.sources.tables import load_distinct_trades, load

HALT_BOUNDS = ("starts_at", "ends_at")
QUOTE_TOLERANCE = timedelta(hours=1)

# The regular session, 09:30 to 16:00, split into six equal intervals.
SESSION_INTERVALS = DailyIntervals(
    timedelta(hours=9, minutes=30),
    timedelta(minutes=65),
    6,
    closed="right",
    label="right",
)


def _load_two_sided_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    quotes = load(spark, data_dir, "book_quotes").drop("bid_qty", "ask_qty")
    return quotes.filter(is_positive("bid_px") & is_positive("ask_px"))


def trade_quote_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each trade to its previous, next and nearest quote within an hour.

    The effective spread is computed against the previous quote.
    """
    trades = load_distinct_trades(spark, data_dir, "symbol", "traded_at", "price")
    quotes = _load_two_sided_quotes(spark, data_dir)
    times = (
        load(spark, data_dir, "trades")
        .select("symbol", "traded_at")
        .union(quotes.select("symbol", "quoted_at"))
    )
    bucket_widths = bucket_width(times, ["symbol"], "traded_at")
    joined = asof_join(
        trades,
        quotes,
        ["symbol"],
        "traded_at",
        "quoted_at",
        "quote_id",
        bucket_widths,
        QUOTE_TOLERANCE,
    )
    bid = F.col("previous.bid_px")
    ask = F.col("previous.ask_px")
    return joined.select(
        "trade_id",
        F.col("previous.quote_id").alias("prev_quote_id"),
        F.col("next.quote_id").alias("next_quote_id"),
        F.col("nearest.quote_id").alias("nearest_quote_id"),
        bid,
        ask,
        F.abs(2 * finite("price") - (bid + ask)).alias("effective_spread"),
    )


def time_weighted_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's daily bid-ask spread, weighted by time so that bursts of quotes don't bias the mean."""
    spread = F.max_by(F.col("ask_px") - F.col("bid_px"), "quote_id").alias("spread")
    quotes = _load_two_sided_quotes(spark, data_dir)
    spreads = (
        quotes.groupBy("symbol", "quoted_at")
        .agg(spread)
        .withColumn("quote_date", F.to_date("quoted_at"))
    )
    bucket_widths = bucket_width(quotes, ["symbol"], "quoted_at")
    daily_spreads = trapezoid_areas(
        spreads, ["symbol", "quote_date"], "quoted_at", "spread", bucket_widths
    )
    daily_spreads = daily_spreads.withColumn(
        "mean_spread", F.try_divide("area", "span_seconds")
    )
    return daily_spreads.withColumnsRenamed(
        {"n_points": "n_quotes", "area": "spread_area"}
    )


def quote_sides_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot quotes to one row per side, keeping sides that have a price or a size."""
    quotes = nans_to_nulls(load(spark, data_dir, "book_quotes"))
    column_templates = {"px": "{}_px", "qty": "{}_qty"}
    sides = to_long(
        quotes,
        ["quote_id", "symbol", "quoted_at"],
        "side",
        ["bid", "ask"],
        column_templates,
    )
    return sides.select("quote_id", "side", "symbol", "quoted_at", "px", "qty")


def trades_in_halts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the trades executed during each halt."""
    halts = load(spark, data_dir, "halt_periods").drop("reason")
    trades = load_distinct_trades(spark, data_dir, "symbol", "traded_at", "quantity")
    measures = {"n_trades": F.lit(1), "volume": F.greatest("quantity", F.lit(0))}
    bucket_widths = compute_trade_bucket_widths(spark, data_dir)
    totals = totals_in_periods(
        halts,
        trades,
        ["symbol"],
        HALT_BOUNDS,
        "traded_at",
        "trade_id",
        measures,
        bucket_widths,
    )
    return totals.select(
        "halt_id", "symbol", *measures, F.col("first_event").alias("first_trade_id")
    )


def overlapping_halts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of overlapping halts for the same security."""
    return overlapping_periods(
        load(spark, data_dir, "halt_periods"), ["symbol"], "halt_id", HALT_BOUNDS
    )


def halt_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each security's halts into continuous periods, with each period's duration and gap since the last."""
    start, end = map(F.col, HALT_BOUNDS)
    parts = duration_parts(end - start)
    return merge_periods(
        load(spark, data_dir, "halt_periods"), ["symbol"], HALT_BOUNDS
    ).select(
        "symbol",
        start.alias("spell_start"),
        end.alias("spell_end"),
        F.col("n_periods").alias("n_halts"),
        total_seconds(end - start).alias("total_seconds"),
        *[parts[unit].cast("int").alias(unit) for unit in ("days", "hours", "minutes")],
        parts["seconds"].cast("double").alias("seconds"),
        total_seconds(start - F.col("previous_end")).alias("gap_seconds"),
    )


def realised_volatility(
    spark: SparkSession, data_dir: str, intervals: DailyIntervals = SESSION_INTERVALS
) -> DataFrame:
    """Compute the mid-price log return and cumulative realised volatility per interval of the local trading day."""
    quotes = _load_two_sided_quotes(spark, data_dir)
    local_time = to_zone("quoted_at", EXCHANGE_ZONE)
    mid_price = F.col("bid_px") / 2 + F.col("ask_px") / 2
    resampled = last_per_interval(
        quotes, ["symbol"], local_time, ["quoted_at", "quote_id"], mid_price, intervals
    )
    log_return = F.log("closing") - F.log("opening")
    window = SeriesSpec(["symbol", "day"], ["interval"]).expanding().window
    measures = [log_return, F.sqrt(F.sum(square(log_return)).over(window))]
    result = resampled.select("symbol", "interval", "n_ticks", "closing", *measures)
    return result.toDF(
        "symbol", "interval_end", "n_quotes", "mid_px", "log_return", "realised_vol"
    )
