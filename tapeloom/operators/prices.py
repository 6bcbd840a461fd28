"""Parsing and deduplication of raw end-of-day price files into one bar and one return per symbol and day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeloom.functions.numeric import divide, is_finite, is_positive
from tapeloom.functions.temporal import parse_named_month_date
from tapeloom.functions.text import is_blank, parse_decimal, parse_integer
from tapeloom.operators.cleaning import latest_per_key
from tapeloom.operators.series import CALENDAR, DAILY
from tapeloom.workspace import (
    with_columns_no_pushdown,
    materialize,
    repartition_for_sorts,
)

BAR_KEY = ["symbol", "trade_date"]
BAR_PRICES = ["open_px", "high_px", "low_px", "close_px"]
BAR_VALUES = [*BAR_PRICES, "volume"]
LINE_KEY = ["file_name", "line_no"]
RAW_FIELDS = [
    "symbol",
    "date_text",
    "open_text",
    "high_text",
    "low_text",
    "close_text",
    "volume_text",
]


def is_header() -> Column:
    """Check whether a raw line is a header. Headers can appear anywhere in concatenated files."""
    return F.trim("close_text").eqNullSafe("Close")


def parse_lines(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Parse non-header lines into typed columns, preserving the original fields in ``raw``.

    ``reject_reason`` names the first invalid field among ``symbol``, ``date`` and ``close``, and is null for accepted
    lines. A missing close is valid and a malformed one is not; with ``strict`` the latter fails the job.
    """
    close_text = F.trim("close_text")
    validation_cols = {
        "symbol": F.nullif(F.trim("symbol"), F.lit("")),
        "trade_date": parse_named_month_date(F.trim("date_text")),
        "close_px": parse_decimal(close_text),
        "_no_close": is_blank(close_text),
    }
    optional_cols = {
        f"{field}_px": parse_decimal(F.trim(f"{field}_text"))
        for field in ("open", "high", "low")
    }
    optional_cols["volume"] = parse_integer(F.trim("volume_text"))
    data_lines = lines.filter(~is_header()).withColumn("raw", F.struct(*RAW_FIELDS))
    parsed = with_columns_no_pushdown(data_lines, validation_cols).withColumns(
        optional_cols
    )
    is_invalid_close = F.col("close_px").isNull() & ~F.col("_no_close")
    reason = (
        F.when(F.isnull("symbol"), "symbol")
        .when(F.isnull("trade_date"), "date")
        .when(is_invalid_close, "close")
    )
    if strict:
        error_message = F.format_string(
            "unreadable close '%s' in %s, line %d", "raw.close_text", *LINE_KEY
        )
        reason = F.when(is_invalid_close, F.raise_error(error_message)).otherwise(
            reason
        )
    return parsed.select(
        *LINE_KEY, *BAR_KEY, *BAR_VALUES, reason.alias("reject_reason"), "raw"
    )


def accepted(parsed: DataFrame) -> DataFrame:
    """Return the valid lines from :func:`parse_lines`."""
    return parsed.filter(F.isnull("reject_reason")).select(
        *LINE_KEY, *BAR_KEY, *BAR_VALUES
    )


def rejected(parsed: DataFrame) -> DataFrame:
    """Return the invalid lines with their raw fields and rejection reason."""
    return parsed.filter(F.isnotnull("reject_reason")).select(
        *LINE_KEY, "raw.*", "reject_reason"
    )


def latest_bars(lines: DataFrame) -> DataFrame:
    """Deduplicate accepted lines, keeping the entire last-delivered record per symbol and day.

    ``n_lines`` is the number of lines for that key before deduplication.
    """
    return latest_per_key(lines, BAR_KEY, LINE_KEY, count="n_lines")


def latest_closes(lines: DataFrame) -> DataFrame:
    """Deduplicate like :func:`latest_bars`, keeping only the close so other values are neither parsed nor shuffled."""
    return latest_per_key(
        lines.select(*BAR_KEY, *LINE_KEY, "close_px"), BAR_KEY, LINE_KEY
    ).drop(*LINE_KEY)


def latest_closes_and_rejected(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Compute :func:`latest_closes` and :func:`rejected` in one pass by giving each rejected line a unique key."""
    rejection = F.when(
        F.isnotnull("reject_reason"), F.struct(*LINE_KEY, "raw", "reject_reason")
    ).alias("refusal")
    lines = parsed.select(*BAR_KEY, rejection, *LINE_KEY, "close_px")
    deduplicated = materialize(
        latest_per_key(lines, [*BAR_KEY, "refusal"], LINE_KEY).drop(*LINE_KEY)
    )
    return deduplicated.filter(F.isnull("refusal")).drop("refusal"), rejected(
        deduplicated.select("refusal.*")
    )


def close_returns(bars: DataFrame, n_bars: int = 0) -> DataFrame:
    """Compute each bar's ``daily_return``. Missing closes are forward-filled, and a gain from zero is infinite.

    ``n_bars`` is the approximate row count, used to limit task size here and in downstream per-symbol operations.
    """
    previous_close = F.last("close_px", ignorenulls=True).over(DAILY.earlier)
    daily_return = divide(F.coalesce("close_px", "_before"), "_before") - 1
    closes = repartition_for_sorts(bars, "symbol", n_rows=n_bars).withColumn(
        "_before", previous_close
    )
    returns = closes.select(*BAR_KEY, daily_return.alias("daily_return"))
    return returns.filter(F.isnotnull("daily_return"))


def daily_breadth(returns: DataFrame, move_threshold: float) -> DataFrame:
    """Compute daily market breadth from finite returns: up, down, flat and above-threshold counts, and the mean.

    ``advance_line`` is the cumulative sum of advances minus declines. Its input is bounded at one row per date.
    """
    change = F.col("daily_return")
    conditions = {
        "n_up": change > 0,
        "n_down": change < 0,
        "n_flat": change == 0,
        "n_movers": change > move_threshold,
    }
    daily_stats = (
        returns.filter(is_finite(change))
        .groupBy("trade_date")
        .agg(
            F.count("*").alias("n_symbols"),
            *[
                F.count_if(condition).alias(name)
                for name, condition in conditions.items()
            ],
            F.avg(change).alias("mean_return"),
        )
    )
    return daily_stats.withColumn(
        "advance_line", CALENDAR.cumulative(F.sum, F.col("n_up") - F.col("n_down"))
    )


def with_index_close(bars: DataFrame, market_days: DataFrame) -> DataFrame:
    """Join bars to the day's ``index_close``, keeping rows where both closes are positive.

    The calendar has one row per date, so it is small enough to broadcast at any scale.
    """
    index_df = F.broadcast(market_days.filter(is_positive("index_close")))
    return (
        bars.filter(is_positive("close_px"))
        .join(index_df, "trade_date")
        .select(*BAR_KEY, "close_px", "index_close")
    )


def stock_and_index_returns(bars: DataFrame, market_days: DataFrame) -> DataFrame:
    """Compute ``stock_return`` and ``index_return`` over the same periods, between a symbol's successive valid bars."""
    close_cols = {"stock_return": "close_px", "index_return": "index_close"}
    return_exprs = [
        (F.col(close) / DAILY.shift(close) - 1).alias(name)
        for name, close in close_cols.items()
    ]
    return (
        with_index_close(bars, market_days)
        .select(*BAR_KEY, *return_exprs)
        .filter(F.isnotnull("stock_return"))
    )
