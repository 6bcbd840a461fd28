"""Market-wide reports: performance rankings, correlations and return distributions."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapeloom.functions.calendars import US_EXCHANGE_CALENDAR, BusinessCalendar
from tapeloom.functions.numeric import is_finite
from tapeloom.operators import quantiles
from tapeloom.operators.cleaning import latest_per_key
from tapeloom.operators.correlation import most_correlated
from tapeloom.operators.ordering import top_rows, with_positions
from tapeloom.operators.prices import BAR_KEY, LINE_KEY, latest_closes, with_index_close
from tapeloom.operators.resample import time_spine
from tapeloom.operators.reshape import pivot_table
from tapeloom.operators.series import DAILY
from tapeloom.operators.statistics import kernel_density, epps_singleton_test
from tapeloom.plans.listings import TIERS
from tapeloom.plans.prices import load_accepted_lines, daily_returns
from tapeloom.sources.store import read_table
from tapeloom.sources.tables import load
from tapeloom.workspace import materialize, new_scratch_path

CRASH_START = date(2020, 2, 24)


def _load_finite_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_returns(spark, data_dir).filter(is_finite("daily_return"))


def _month_start() -> Column:
    return F.trunc("trade_date", "month").alias("month_start")


def index_outperformers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank stocks by monthly excess return over the index, measuring both over the same days."""
    bars = with_index_close(
        latest_closes(load_accepted_lines(spark, data_dir)),
        load(spark, data_dir, "market_days"),
    )

    def period_return(close_col: str) -> Column:
        return F.max_by(close_col, "trade_date") / F.min_by(close_col, "trade_date") - 1

    excess_return = period_return("close_px") - period_return("index_close")
    monthly = bars.groupBy("symbol", _month_start()).agg(
        F.count("*").alias("n_days"),
        period_return("close_px").alias("stock_return"),
        period_return("index_close").alias("index_return"),
        excess_return.alias("excess_return"),
        (excess_return > 0).alias("outperformed"),
    )
    monthly = monthly.filter(F.col("n_days") > 1).drop("n_days")
    ranked = with_positions(
        monthly, [F.desc("excess_return"), "symbol"], ["month_start"], "month_rank"
    )
    return ranked.withColumn("month_rank", F.col("month_rank") + 1)


def daily_top_movers(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return each day's top gainers and losers, including ties, with min, dense, first and average ranks."""
    returns = _load_finite_returns(spark, data_dir)
    partition_cols = ["direction", "trade_date"]
    sort_key = (
        F.when(F.col("direction") == "up", -F.col("daily_return")).otherwise(
            F.col("daily_return")
        )
        + 0.0
    )
    candidates = returns.withColumn(
        "direction", F.explode(F.lit(["up", "down"]))
    ).withColumn("behind", sort_key)
    top_movers = top_rows(
        candidates, partition_cols, ["behind"], count, "min_rank", keep_ties=True
    )
    rank_window = Window.partitionBy(*partition_cols).orderBy("behind")
    ranked = top_movers.select(
        *partition_cols,
        "symbol",
        "daily_return",
        F.col("min_rank").cast("long"),
        F.dense_rank().over(rank_window).cast("long").alias("dense_rank"),
        F.row_number()
        .over(rank_window.orderBy("behind", "symbol"))
        .cast("long")
        .alias("first_rank"),
        ((F.col("min_rank") + F.count("*").over(rank_window)) / 2).alias(
            "average_rank"
        ),
    )
    # Safe to broadcast: one row per date, regardless of the number of symbols.
    daily_counts = F.broadcast(returns.groupBy("trade_date").count())
    rank_share = (F.col("average_rank") / F.col("count")).alias("rank_share")
    return ranked.join(daily_counts, "trade_date").select(*ranked.columns, rank_share)


def most_correlated_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each stock's five most correlated sector peers, requiring at least 20 overlapping days."""
    sectors = (
        load(spark, data_dir, "listings")
        .select("symbol", F.col("sector").alias("group"))
        .dropna()
    )
    peers = most_correlated(
        _load_finite_returns(spark, data_dir), sectors, k=5, min_days=20
    )
    return peers.select("symbol", "peer_rank", "peer_symbol", "n_days", "correlation")


def return_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a kernel density estimate of each month's daily returns, from -10% to 10% in steps of 0.2%."""
    returns = _load_finite_returns(spark, data_dir).select(
        _month_start(), "daily_return"
    )
    densities = kernel_density(
        returns, ["month_start"], "daily_return", step=0.002, first=-50, last=50
    )
    return densities.withColumnRenamed("n_values", "n_returns")


def typical_monthly_returns(
    spark: SparkSession, data_dir: str, trim: float = 0.2
) -> DataFrame:
    """Summarise daily returns by month with a trimmed mean, its standard error and quartiles, all robust to splits."""
    returns = _load_finite_returns(spark, data_dir).select(
        _month_start(), "daily_return"
    )
    by_month = quantiles.value_counts(returns, "daily_return", ["month_start"]).groupBy(
        "month_start"
    )
    return by_month.agg(
        F.sum("n_equal").alias("n_returns"),
        quantiles.trimmed_mean(trim).alias("trimmed_mean"),
        quantiles.trimmed_mean_error(trim).alias("standard_error"),
        quantiles.ideal_fourths().alias("fourths"),
    )


def regime_shift_test(
    spark: SparkSession, data_dir: str, since: date = CRASH_START
) -> DataFrame:
    """Run an Epps-Singleton test per symbol for a change in return distribution starting at ``since``."""
    results = epps_singleton_test(
        _load_finite_returns(spark, data_dir),
        DAILY,
        "daily_return",
        F.col("trade_date") >= since,
    )
    return results.withColumnsRenamed({"n_first": "n_before", "n_second": "n_after"})


def sector_volume_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot mean daily volume by sector and month into one column per listing tier. Null keys mark rollup rows."""
    bars = load(spark, data_dir, "price_archive").dropna(subset="volume")
    monthly = bars.groupBy("symbol", _month_start())
    monthly = monthly.agg(
        F.sum(F.col("volume").cast("double")).alias("volume"),
        F.count("*").alias("n_days"),
    )
    enriched = monthly.join(
        load(spark, data_dir, "listings").dropna(subset="sector"), "symbol"
    )
    pivoted = pivot_table(
        enriched,
        ["sector", "month_start"],
        "tier",
        TIERS,
        lambda cell: F.sum(cell("volume")) / F.sum(cell("n_days")),
        fill=0.0,
        margin="all",
    )
    return pivoted.withColumnsRenamed(
        {tier: f"{tier}_volume" for tier in (*TIERS, "all")}
    )


def latest_bars(
    spark: SparkSession, data_dir: str, n_bars: int = 5, month_bars: int = 20
) -> DataFrame:
    """Return each symbol's latest bars, with its first close and its close ``month_bars`` bars before the last."""
    lines = load_accepted_lines(spark, data_dir).select(
        *BAR_KEY, *LINE_KEY, "close_px", "volume"
    )
    bars = latest_per_key(lines, BAR_KEY, LINE_KEY).select(
        *BAR_KEY,
        DAILY.position().alias("bar_no"),
        DAILY.position(from_end=True).alias("bars_back"),
        "close_px",
        "volume",
        DAILY.nth("close_px", 0).alias("first_close"),
        DAILY.nth("close_px", -1 - month_bars).alias("month_ago_close"),
    )
    return DAILY.slice(bars, -n_bars)


def exchange_calendar_audit(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    calendar: BusinessCalendar = US_EXCHANGE_CALENDAR,
) -> DataFrame:
    """Reconcile the rule-based exchange calendar with the data and write the result to ``<output>/calendar``.

    A session with no index row is ``missing``; a non-trading day with an index row or bars is ``unexpected``.
    """
    date_col = "calendar_date"
    path = f"{output or new_scratch_path(spark, 'calendar')}/calendar"
    bar_counts = (
        load_accepted_lines(spark, data_dir)
        .groupBy("trade_date")
        .agg(F.count_distinct("symbol").alias("n_bars"))
    )
    index_dates = load(spark, data_dir, "market_days").select(
        "trade_date", F.lit(True).alias("has_index")
    )
    observed = materialize(
        bar_counts.join(index_dates, "trade_date", "full").withColumnRenamed(
            "trade_date", date_col
        )
    )
    days = time_spine(observed, [], date_col, timedelta(days=1)).join(
        observed, date_col, "left"
    )
    days = days.fillna({"n_bars": 0, "has_index": False})
    is_session = F.col("is_session")
    has_index = F.col("has_index")
    is_unexpected = ~is_session & (has_index | (F.col("n_bars") > 0))
    audit = days.withColumn("is_session", calendar.is_business_day(date_col)).select(
        date_col,
        calendar.holiday_name(date_col).alias("holiday"),
        is_session,
        calendar.add_business_days(date_col, 1).alias("next_session"),
        "n_bars",
        F.when(is_session & ~has_index, "missing")
        .when(is_unexpected, "unexpected")
        .alias("finding"),
    )
    audit.write.parquet(path)
    return read_table(spark, path, audit.schema)
