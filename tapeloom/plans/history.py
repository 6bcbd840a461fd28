"""Time series analytics on each symbol's stored daily bars."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeloom.functions import numeric
from tapeloom.functions.calendars import US_BANK_CALENDAR, BusinessCalendar
from tapeloom.functions.numeric import (
    divide,
    finite,
    is_positive,
    nan_to_null,
    positive_or_null,
)
from tapeloom.functions.temporal import period_end
from tapeloom.ml.chains import Ridge, fit_on_transformed_target
from tapeloom.ml.empty import empty_if_unfittable
from tapeloom.ml.estimators import Task
from tapeloom.operators import interpolation
from tapeloom.operators.correlation import series_correlations
from tapeloom.operators.exponential import (
    EwmStatistic,
    half_life_of,
    with_ewm_statistics,
)
from tapeloom.operators.joins import join_summary, derive_per_distinct_value, stack
from tapeloom.operators.prices import BAR_KEY, stock_and_index_returns
from tapeloom.operators.resample import calendar_spine
from tapeloom.operators.reshape import dummies
from tapeloom.operators.series import DAILY, SeriesSpec
from tapeloom.operators.smoothing import (
    every_nth,
    cumulative_trapezoid,
    simpson_areas,
    spectra,
    weighted_moving_mean,
    with_local_polynomial,
)
from tapeloom.operators.trends import (
    least_squares_trends,
    median_slope_trends,
    polynomial_trends,
)
from tapeloom.operators.user_functions import Rule, apply_rules, window_rule
from tapeloom.sources.store import read_table
from tapeloom.sources.tables import load
from tapeloom.workspace import (
    materialize,
    write_small_table,
    new_scratch_path,
    repartition_by_keys,
)

PRICE_STEP = 0.25
SETTLEMENT_DAYS = 2
VOLUME_TEST_START = date(2019, 5, 1)

# Variances below this threshold are floating-point noise and must not be used as divisors.
_MIN_VARIANCE = 1e-14


def _load_valid_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the bars that have a finite, positive close."""
    return load(spark, data_dir, "price_archive").filter(is_positive("close_px"))


def _load_nullable_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all bars, replacing non-finite or non-positive closes with null."""
    return load(spark, data_dir, "price_archive").withColumn(
        "close_px", positive_or_null("close_px")
    )


def _load_returns_with_index(spark: SparkSession, data_dir: str) -> DataFrame:
    bars = repartition_by_keys(load(spark, data_dir, "price_archive"), "symbol")
    return stock_and_index_returns(bars, load(spark, data_dir, "market_days"))


def _load_closes_with_elapsed_days(spark: SparkSession, data_dir: str) -> DataFrame:
    elapsed_days = F.datediff("trade_date", F.min("trade_date").over(DAILY.whole)).cast(
        "double"
    )
    return repartition_by_keys(
        _load_valid_closes(spark, data_dir), "symbol"
    ).withColumn("days", elapsed_days)


def calendar_gap_fill(spark: SparkSession, data_dir: str, limit: int = 3) -> DataFrame:
    """Fill missing trading-day closes by forward and backward fill (up to ``limit`` days) and by interpolation."""
    bars = _load_nullable_closes(spark, data_dir).select(*BAR_KEY, "close_px")
    spine = calendar_spine(
        bars, ["symbol"], "trade_date", load(spark, data_dir, "market_days")
    )
    axes = {"row": DAILY.row_number(), "day": F.unix_date("trade_date")}
    aligned = repartition_by_keys(
        spine.join(bars, BAR_KEY, "left"), "symbol"
    ).withColumns(axes)
    return interpolation.with_known_neighbours(
        aligned, DAILY, "close_px", *axes
    ).select(
        *bars.columns,
        interpolation.neighbour_value("close_px", "row", "before", limit).alias(
            "forward_px"
        ),
        interpolation.neighbour_value("close_px", "row", "after", limit).alias(
            "backward_px"
        ),
        interpolation.linear("close_px", "row").alias("linear_px"),
        interpolation.linear("close_px", "day").alias("time_px"),
    )


def spline_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate missing trading-day closes with PCHIP, which never overshoots, and with a cubic spline."""
    closes = _load_valid_closes(spark, data_dir).withColumn(
        "day", F.unix_date("trade_date").cast("double")
    )
    by_day = SeriesSpec(["symbol"], ["day"])
    knots = interpolation.with_spline_derivative(
        closes, ["symbol"], "close_px", "day", "spline"
    )
    knots = interpolation.with_pchip_derivative(
        knots, by_day, "close_px", "day", "pchip"
    )
    interpolated = interpolation.rows_between_knots(
        knots, by_day, "close_px", "day"
    ).select(
        "symbol",
        F.date_from_unix_date(F.col("day").cast("int")).alias("trade_date"),
        *[
            interpolation.hermite("close_px", "day", method).alias(f"{method}_px")
            for method in ("pchip", "spline")
        ],
    )
    # The calendar has one row per date, so it is small enough to broadcast.
    calendar = F.broadcast(load(spark, data_dir, "market_days"))
    return interpolated.join(calendar, "trade_date", "left_semi").select(
        *interpolated.columns
    )


def gap_fill_backtest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    holdout_every: int = 5,
) -> DataFrame:
    """Backtest linear, quadratic spline and Akima interpolation by holding out one in ``holdout_every`` valid closes.

    A symbol's last close is never held out. Writes each method's mean absolute relative error to ``<output>/errors``.
    """
    is_holdout = (DAILY.row_number() % holdout_every == 0) & (
        DAILY.position(from_end=True) > 0
    )
    day = F.unix_date("trade_date").cast("double").alias("day")
    by_day = SeriesSpec(["symbol"], ["day"])
    closes = repartition_by_keys(_load_valid_closes(spark, data_dir), "symbol")
    closes = closes.select(*BAR_KEY, day, "close_px", is_holdout.alias("hidden"))
    knots = interpolation.with_spline_derivative(
        closes.filter("not hidden"), ["symbol"], "close_px", "day", "spline", 2
    )
    knots = interpolation.with_akima_derivative(
        knots, by_day, "close_px", "day", "akima"
    )
    combined = stack(
        [knots, closes.filter("hidden").withColumnRenamed("close_px", "truth")]
    )
    estimates = {
        "linear_px": interpolation.linear("close_px", "day"),
        "quadratic_px": interpolation.piecewise_quadratic("close_px", "day", "spline"),
        "akima_px": interpolation.hermite("close_px", "day", "akima"),
    }
    holdout = interpolation.with_known_neighbours(
        combined, by_day, "close_px", "day", "spline", "akima"
    ).filter("hidden")
    holdout = materialize(
        holdout.withColumns(estimates).select(
            *BAR_KEY, F.col("truth").alias("close_px"), *estimates
        )
    )
    by_method = holdout.unpivot(
        "close_px", list(estimates), "method", "estimate"
    ).groupBy("method")
    errors = by_method.agg(
        F.avg(F.abs(F.col("estimate") / F.col("close_px") - 1)).alias(
            "mean_relative_error"
        )
    )
    write_small_table(errors, f"{output or new_scratch_path(spark, 'gap-fill')}/errors")
    return holdout


def relative_volume(
    spark: SparkSession, data_dir: str, half_life: float = 10.0
) -> DataFrame:
    """Compare daily volume with the symbol's prior-day recursive EWMA, whose weights also decay over missing days."""
    bars = load(spark, data_dir, "price_archive")
    spine = calendar_spine(
        bars, ["symbol"], "trade_date", load(spark, data_dir, "market_days")
    )
    valid_volumes = bars.filter(F.col("volume") >= 0).select(*BAR_KEY, "volume")
    volumes = repartition_by_keys(spine.join(valid_volumes, BAR_KEY, "left"), "symbol")
    with_ewma = with_ewm_statistics(
        volumes,
        DAILY,
        {"usual_volume": EwmStatistic("mean", half_life, "volume")},
        recursive=True,
    )
    return with_ewma.withColumn(
        "volume_ratio", F.try_divide("volume", DAILY.shift("usual_volume"))
    )


@empty_if_unfittable(
    "symbol string, trade_date date, volume bigint, log_prediction double, expected_volume double"
)
def expected_volume_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    there: str = "log1p({})",
    back: str = "expm1({})",
) -> DataFrame:
    """Predict test-period volume from price move, sector and tier, using ridge regression trained on earlier bars.

    ``there`` is the target transform and ``back`` is its inverse. Writes the model inputs to ``<output>/model_table``.
    """
    path = f"{output or new_scratch_path(spark, 'volume')}/model_table"
    is_train = F.col("trade_date") < VOLUME_TEST_START
    bars = _load_valid_closes(spark, data_dir).filter(
        is_positive("open_px") & (F.col("volume") >= 0)
    )
    bars = join_summary(
        bars,
        load(spark, data_dir, "listings").select("symbol", "sector", "tier"),
        ["symbol"],
        "left",
    )
    feature_exprs = {"move": F.abs(F.log("close_px") - F.log("open_px"))}
    for category_col in ("sector", "tier"):
        feature_exprs |= dummies(
            bars.filter(is_train), category_col, drop_first=True, mark_null=True
        )
    dataset = bars.withColumns(feature_exprs).select(*BAR_KEY, "volume", *feature_exprs)
    dataset.write.parquet(path)
    dataset = read_table(spark, path, dataset.schema)
    features = list(feature_exprs)
    task = Task(features, "volume", BAR_KEY)
    scored = fit_on_transformed_target(
        task, Ridge(features), dataset.filter(is_train), there, back
    ).transform(dataset)
    renames = {
        "transformed_prediction": "log_prediction",
        "prediction": "expected_volume",
    }
    return (
        scored.filter(~is_train)
        .select(*BAR_KEY, "volume", *renames)
        .withColumnsRenamed(renames)
    )


def settlement_calendar(
    spark: SparkSession, data_dir: str, calendar: BusinessCalendar = US_BANK_CALENDAR
) -> DataFrame:
    """Derive each bar's calendar attributes, including its bank holiday flag, settlement date and period ends."""
    date_col = "trade_date"
    review_date = F.add_months("trade_date", 3)
    date_exprs = {
        "is_holiday": calendar.is_holiday(date_col),
        "settle_date": calendar.add_business_days(date_col, SETTLEMENT_DAYS),
        "business_day_no": calendar.business_day_of_month(date_col),
        "business_month_end": calendar.business_month_end(date_col),
        "quarter_end": period_end(date_col, "quarter"),
        "review_date": review_date,
        "days_to_review": F.datediff(review_date, date_col),
    }
    return derive_per_distinct_value(
        load(spark, data_dir, "price_archive").select(*BAR_KEY), date_col, date_exprs
    )


def bar_arithmetic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-bar ratios, logarithms and rounded values. Zeros yield infinity or null instead of raising."""
    price_change = nan_to_null(F.col("close_px") - F.col("open_px"))
    return load(spark, data_dir, "price_archive").select(
        *BAR_KEY,
        divide(price_change, F.col("high_px") - F.col("low_px")).alias("body_share"),
        numeric.log(divide("close_px", "open_px")).alias("log_move"),
        F.tanh(price_change).alias("squashed_move"),
        numeric.log("volume").alias("log_volume"),
        numeric.floor_divide(price_change, PRICE_STEP).alias("move_steps"),
        numeric.modulo(price_change, PRICE_STEP).alias("move_rest"),
        nan_to_null(F.rint("close_px")).alias("whole_close"),
    )


def running_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price changes, running totals, peaks and drawdowns over each symbol's full history."""
    close_col = "close_px"
    expanding_window = DAILY.expanding()
    peak = DAILY.cumulative(F.max, close_col)
    return repartition_by_keys(_load_nullable_closes(spark, data_dir), "symbol").select(
        *BAR_KEY,
        DAILY.diff(close_col).alias("change_1"),
        DAILY.relative_change(close_col, 5).alias("return_5"),
        DAILY.cumulative(F.sum, "volume").alias("running_volume"),
        peak.alias("peak_px"),
        DAILY.cumulative(F.min, close_col).alias("trough_px"),
        (F.col(close_col) / peak - 1).alias("drawdown"),
        expanding_window.agg(F.avg, close_col).alias("mean_so_far"),
        expanding_window.agg(F.stddev_samp, close_col).alias("std_so_far"),
    )


def rolling_price_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate closes over a trailing 20-row window (at least 15 non-null) and centred and forward 5-row windows."""
    close_col = "close_px"
    window = DAILY.rolling(20, min_periods=15)
    quantiles = window.quantiles(close_col, [0.5, 0.9])
    return repartition_by_keys(_load_nullable_closes(spark, data_dir), "symbol").select(
        *BAR_KEY,
        window.count(close_col).cast("int").alias("n_known"),
        window.agg(F.min, close_col).alias("min_20"),
        window.agg(F.max, close_col).alias("max_20"),
        window.agg(F.stddev_samp, close_col).alias("std_20"),
        quantiles[0].alias("median_20"),
        quantiles[1].alias("p90_20"),
        window.skewness(close_col).alias("skew_20"),
        DAILY.rolling(5, align="centred").agg(F.avg, close_col).alias("centred_mean_5"),
        DAILY.rolling(5, min_periods=1, align="forward")
        .agg(F.max, close_col)
        .alias("forward_max_5"),
    )


def moving_average_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recursive EWMAs of non-null closes (spans 12 and 26), their MACD, and a 30-calendar-day mean."""
    mean_30_days = DAILY.rolling_range(F.unix_date("trade_date"), 30).agg(
        F.avg, "close_px"
    )
    closes = repartition_by_keys(
        _load_nullable_closes(spark, data_dir), "symbol"
    ).withColumn("mean_30_days", mean_30_days)
    ewm_stats = {
        f"mean_{span}": EwmStatistic("mean", half_life_of(span=span), "close_px")
        for span in (12, 26)
    }
    with_ewma = with_ewm_statistics(
        closes, DAILY, ewm_stats, DAILY.expanding().count("close_px"), recursive=True
    )
    return with_ewma.select(
        *BAR_KEY,
        *ewm_stats,
        (F.col("mean_12") - F.col("mean_26")).alias("gap"),
        "mean_30_days",
    )


def smoothed_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth closes with a triangular filter (also decimated by 5) and a 7-row quadratic Savitzky-Golay filter."""
    triangular = weighted_moving_mean(DAILY, "close_px", [1, 2, 3, 2, 1])
    filters = {
        "triangular_px": triangular,
        "decimated_px": every_nth(DAILY, triangular, 5),
    }
    closes = (
        repartition_by_keys(_load_valid_closes(spark, data_dir), "symbol")
        .select(*BAR_KEY, "close_px")
        .withColumns(filters)
    )
    return with_local_polynomial(
        closes, DAILY, "close_px", 7, 2, ["savgol_px", "savgol_slope"]
    ).drop("close_px")


def price_spectrum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Fourier, cosine and wavelet transforms of each return series with at least 40 rows."""
    closes = repartition_by_keys(_load_valid_closes(spark, data_dir), "symbol")
    returns = closes.withColumn(
        "change", F.col("close_px") / DAILY.shift("close_px") - 1
    ).dropna(subset="change")
    return spectra(returns, DAILY, "change", wavelet_widths=[4], min_rows=40)


def price_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the least-squares trend line and curvature of each symbol's closes against calendar days."""
    trends = least_squares_trends(
        _load_closes_with_elapsed_days(spark, data_dir), DAILY, "days", "close_px"
    )
    return trends.withColumnRenamed("n_rows", "n_days")


def robust_price_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit trend lines from median pairwise slopes, which are robust to stock splits and bad prints."""
    trends = median_slope_trends(
        _load_closes_with_elapsed_days(spark, data_dir), DAILY, "days", "close_px"
    )
    return trends.withColumnRenamed("n_rows", "n_days")


def price_curve_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's cubic trend and mean close over calendar days (trapezoidal and Simpson's rules)."""
    closes = _load_closes_with_elapsed_days(spark, data_dir)
    trapezoid = closes.withColumn(
        "so_far", cumulative_trapezoid(DAILY, "days", "close_px")
    ).groupBy("symbol")
    trapezoid = trapezoid.agg(
        F.max("days").alias("n_days"), F.max_by("so_far", "days").alias("under_lines")
    )
    cubic_trends = polynomial_trends(closes, DAILY, "days", "close_px", degree=3)
    joined = trapezoid.join(
        simpson_areas(closes, DAILY, "days", "close_px"), "symbol"
    ).join(cubic_trends, "symbol")
    means = [F.try_divide(area_col, "n_days") for area_col in ("under_lines", "area")]
    return joined.select("symbol", *means, "coefficients").toDF(
        "symbol", "trapezoid_px", "simpson_px", "cubic"
    )


def index_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the autocorrelation of each stock's returns and their correlation with index returns."""
    correlations = series_correlations(
        _load_returns_with_index(spark, data_dir), DAILY, "index_return", "stock_return"
    )
    return correlations.filter(F.col("n_pairs") >= 3)


def moving_index_comovement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute stock-index covariance and correlation (20-day rolling and EWM with half-life 10) and rolling beta."""
    x = "index_return"
    y = "stock_return"
    window = DAILY.rolling(20)
    rolling_stats = {
        "cov_20": window.covariance(x, y),
        "var_x": window.agg(F.var_samp, x),
        "var_y": window.agg(F.var_samp, y),
    }
    ewm_stats = {
        "ew_cov": EwmStatistic("cov", 10, x, y),
        "ew_xy": EwmStatistic("cov", 10, x, y, biased=True),
        "ew_xx": EwmStatistic("var", 10, x, biased=True),
        "ew_yy": EwmStatistic("var", 10, y, biased=True),
    }

    def safe_divisor(variance_col: str) -> Column:
        return F.when(F.col(variance_col) >= _MIN_VARIANCE, F.col(variance_col))

    return with_ewm_statistics(
        _load_returns_with_index(spark, data_dir).withColumns(rolling_stats),
        DAILY,
        ewm_stats,
    ).select(
        *BAR_KEY,
        "cov_20",
        (F.col("cov_20") / F.sqrt(safe_divisor("var_x") * safe_divisor("var_y"))).alias(
            "corr_20"
        ),
        (F.col("cov_20") / safe_divisor("var_x")).alias("beta_20"),
        "ew_cov",
        (F.col("ew_xy") / F.sqrt(safe_divisor("ew_xx") * safe_divisor("ew_yy"))).alias(
            "ew_corr"
        ),
    )


def typical_price(high: np.ndarray, low: np.ndarray, close: np.ndarray) -> np.ndarray:
    """Return the mean of each bar's high, low and close."""
    return (high + low + close) / 3


def mean_absolute_deviation(windows: np.ndarray) -> np.ndarray:
    """Return each window's mean absolute deviation from its mean."""
    return np.abs(windows - windows.mean(axis=1, keepdims=True)).mean(axis=1)


def anchor_prices(closes: np.ndarray, tolerance: float = 0.05) -> np.ndarray:
    """Return anchor prices that reset to the close only when its relative deviation exceeds ``tolerance``."""
    anchors = closes.tolist()
    for i in range(1, len(anchors)):
        if abs(anchors[i] / anchors[i - 1] - 1) <= tolerance:
            anchors[i] = anchors[i - 1]
    return np.array(anchors)


def longest_rise(closes: np.ndarray) -> int:
    """Return the length of the longest run of consecutive price increases."""
    run_boundaries = np.flatnonzero(np.r_[True, np.diff(closes) <= 0, True])
    return np.diff(run_boundaries).max() - 1


def user_function_series(
    spark: SparkSession,
    data_dir: str,
    per_row: Callable = typical_price,
    per_window: Callable = mean_absolute_deviation,
    per_series: Callable = anchor_prices,
    per_symbol: Callable = longest_rise,
) -> DataFrame:
    """Apply user-defined functions per bar, per trailing 10-close window, per series and as a per-symbol aggregate."""
    bars = _load_valid_closes(spark, data_dir).withColumns(
        {name: finite(name) for name in ("high_px", "low_px")}
    )
    rules = {
        "typical_px": Rule(per_row, ["high_px", "low_px", "close_px"]),
        "mean_abs_dev": window_rule(per_window, "close_px", 10),
        "anchor_px": Rule(per_series, ["close_px"]),
        "longest_rise": Rule(per_symbol, ["close_px"], "int"),
    }
    return apply_rules(bars, DAILY, rules)
