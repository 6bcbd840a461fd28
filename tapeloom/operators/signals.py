"""The three trading signals and the 17 features used for forecasting.

* Crossover: long while the fast exponentially weighted mean of returns is above the slow one.
* Volatility trend: long while the fast exponentially weighted standard deviation is below the slow one.
* Bollinger: long when the return is below the lower band, short when it is above the upper band.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tapeloom.functions.batches import to_arrow
from tapeloom.functions.numeric import all_finite, finite
from tapeloom.operators.exponential import (
    ArrayEwmStatistics,
    EwmStatistic,
    with_ewm_statistics,
)
from tapeloom.operators.prices import BAR_KEY
from tapeloom.operators.series import DAILY, SeriesSpec, apply_in_overlapping_chunks

STRATEGIES = ("crossover", "vol_trend", "bollinger")

# Model inputs, in feature vector order.
FEATURES = [
    "fast_close",
    "slow_close",
    "crossover_long",
    "crossover_short",
    "crossover_signal",
    "fast_vol",
    "slow_vol",
    "vol_trend_long",
    "vol_trend_short",
    "vol_trend_signal",
    "bollinger_mid_band",
    "bollinger_std",
    "bollinger_upper_band",
    "bollinger_lower_band",
    "bollinger_long",
    "bollinger_short",
    "bollinger_signal",
]
LEVELS = [
    name for name in FEATURES if not name.endswith(("_long", "_short", "_signal"))
]
SIGNAL_COLUMNS = [*BAR_KEY, "daily_return", *FEATURES, "target"]

# Treat values closer than this as equal, so floating-point error doesn't open positions in a flat market.
TIE_TOLERANCE = 1e-12


@dataclass(frozen=True)
class SignalSettings:
    """Signal parameters, with half-lives and windows in rows. Returns above ``move_threshold`` are labelled 1."""

    fast_half_life: float = 1.0
    slow_half_life: float = 10.0
    fast_vol_half_life: float = 1.0
    slow_vol_half_life: float = 10.0
    band_window: int = 20
    band_std_window: int = 20
    band_width: float = 1.0
    move_threshold: float = 0.02

    @property
    def exponential_levels(self) -> dict[str, tuple[str, float]]:
        """The statistic and half-life for each exponentially weighted feature."""
        return {
            "fast_close": ("mean", self.fast_half_life),
            "slow_close": ("mean", self.slow_half_life),
            "fast_vol": ("std", self.fast_vol_half_life),
            "slow_vol": ("std", self.slow_vol_half_life),
        }

    def memory(self, max_abs_return: float) -> int:
        """Return the lookback, in rows, for the largest return to decay below 2^-100 in every EWM mean and std."""
        max_half_life = max(
            half_life for _, half_life in self.exponential_levels.values()
        )
        n_half_lives = 2 * (100 + math.log2(max(max_abs_return, 1.0)))
        return (
            max(
                math.ceil(n_half_lives * max_half_life),
                self.band_window,
                self.band_std_window,
            )
            + 1
        )


DEFAULT_SETTINGS = SignalSettings()


def positions(get_column: Callable[[str], Column] = F.col) -> dict[str, Column]:
    """Build each strategy's ``_long`` (1 or 0) and ``_short`` (-1 or 0) column. ``get_column`` resolves input names."""
    rules = {
        "crossover_long": ("fast_close", "slow_close", 1.0),
        "crossover_short": ("slow_close", "fast_close", -1.0),
        "vol_trend_long": ("slow_vol", "fast_vol", 1.0),
        "vol_trend_short": ("fast_vol", "slow_vol", -1.0),
        "bollinger_long": ("bollinger_lower_band", "daily_return", 1.0),
        "bollinger_short": ("daily_return", "bollinger_upper_band", -1.0),
    }
    return {
        name: F.when(
            get_column(higher) - get_column(lower) >= TIE_TOLERANCE, position
        ).otherwise(0.0)
        for name, (higher, lower, position) in rules.items()
    }


def label(
    return_col: Column | str, settings: SignalSettings = DEFAULT_SETTINGS
) -> Column:
    """Label a return 1 if it exceeds the threshold and 0 otherwise. Missing or non-finite returns give null."""
    return (finite(return_col) > settings.move_threshold).cast("int")


def with_features(
    returns: DataFrame,
    series: SeriesSpec = DAILY,
    settings: SignalSettings = DEFAULT_SETTINGS,
    signal_lag: int = 1,
) -> DataFrame:
    """Add features computed from ``daily_return`` and drop rows where the return or any feature is missing.

    Infinite returns are treated as missing. Each ``_signal`` is the net position lagged by ``signal_lag`` rows.
    """
    mid = F.col("bollinger_mid_band")
    std = F.col("bollinger_std")
    rolling_df = returns.withColumn("daily_return", finite("daily_return")).withColumns(
        {
            "bollinger_mid_band": series.rolling(settings.band_window).agg(
                F.avg, "daily_return"
            ),
            "bollinger_std": series.rolling(settings.band_std_window).agg(
                F.stddev_samp, "daily_return"
            ),
            "_row": series.row_number(),
        }
    )
    ewm_stats = {
        name: EwmStatistic(*params, "daily_return")
        for name, params in settings.exponential_levels.items()
    }
    bands = {
        "bollinger_upper_band": mid + settings.band_width * std,
        "bollinger_lower_band": mid - settings.band_width * std,
    }
    signals = {
        f"{name}_signal": F.col(f"{name}_long") + F.col(f"{name}_short")
        for name in STRATEGIES
    }
    if signal_lag:
        signals = {
            name: series.shift(net_position, signal_lag)
            for name, net_position in signals.items()
        }
    indicators_df = with_ewm_statistics(
        rolling_df, series, ewm_stats, F.col("_row")
    ).withColumns(bands)
    features_df = indicators_df.withColumns(positions()).withColumns(signals)
    return features_df.filter(all_finite(["daily_return", *LEVELS, *signals])).select(
        *returns.columns, *FEATURES
    )


def with_features_in_memory(
    returns: DataFrame,
    series: SeriesSpec = DAILY,
    settings: SignalSettings = DEFAULT_SETTINGS,
    signal_lag: int = 1,
) -> DataFrame:
    """Compute results identical to :func:`with_features` for bounded series, such as chunks or daily data.

    Each task computes a series' indicators as NumPy arrays, which avoids copying rows through a chain of windows.
    """
    ewm_stats = ArrayEwmStatistics(returns.sparkSession, settings.exponential_levels)
    lagged_cols = {
        name: f"_lagged_{name}" for name in ["daily_return", *LEVELS] if signal_lag
    }
    new_fields = [
        StructField(name, DoubleType()) for name in [*LEVELS, *lagged_cols.values()]
    ]
    schema = StructType([*returns.schema, *new_fields]).toNullable()
    sort_keys = [(name, "ascending") for name in series.order_by]

    def add_indicators(table: pa.Table) -> pa.Table:
        table = table.sort_by(sort_keys)
        values = table["daily_return"].to_numpy()
        indicators = {
            "daily_return": values,
            **ewm_stats.of(values),
            **_bands(values, settings),
        }
        table = table[signal_lag:]
        columns = [indicators[name][signal_lag:] for name in LEVELS] + [
            indicators[name][: len(table)] for name in lagged_cols
        ]
        return pa.table([*table.columns, *map(to_arrow, columns)], names=schema.names)

    cleaned_df = returns.withColumn("daily_return", finite("daily_return"))
    lagged_positions = positions(lambda name: F.col(lagged_cols.get(name, name)))
    signals = {
        f"{name}_signal": lagged_positions[f"{name}_long"]
        + lagged_positions[f"{name}_short"]
        for name in STRATEGIES
    }
    features_df = (
        cleaned_df.groupBy(*series.by)
        .applyInArrow(add_indicators, schema)
        .withColumns(positions() | signals)
    )
    return features_df.filter(all_finite(["daily_return", *LEVELS])).select(
        *returns.columns, *FEATURES
    )


def _bands(values: np.ndarray, settings: SignalSettings) -> dict[str, np.ndarray]:
    """Compute Bollinger Bands for one series. Windows that are incomplete or contain NaN produce NaN."""

    def get_lagged_arrays(window_size: int) -> list[np.ndarray]:
        padded = np.concatenate([np.full(window_size - 1, np.nan), values])
        return [padded[offset : offset + len(values)] for offset in range(window_size)]

    with np.errstate(all="ignore"):
        mid, mean, sum_sq_dev = (
            sum(get_lagged_arrays(settings.band_window)) / settings.band_window,
            0.0,
            0.0,
        )
        for count, value in enumerate(get_lagged_arrays(settings.band_std_window), 1):
            delta = value - mean
            mean_update = delta / count
            mean, sum_sq_dev = mean + mean_update, sum_sq_dev + delta * (
                delta - mean_update
            )
        std = np.sqrt(sum_sq_dev / (settings.band_std_window - 1))
        return {
            "bollinger_mid_band": mid,
            "bollinger_std": std,
            "bollinger_upper_band": mid + settings.band_width * std,
            "bollinger_lower_band": mid - settings.band_width * std,
        }


def symbol_signals(
    returns: DataFrame, settings: SignalSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute features per symbol, with ``target`` labelled from the same day's return."""
    return with_features(returns, DAILY, settings).withColumn(
        "target", label("daily_return", settings)
    )


def pooled_signals(
    returns: DataFrame, settings: SignalSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute features over all rows as one sequence ordered by date and symbol, so that windows span symbols."""

    def get_lookback(df: DataFrame) -> int:
        return settings.memory(
            df.agg(F.max(F.abs(finite("daily_return")))).first()[0] or 0.0
        )

    add_features = partial(with_features_in_memory, settings=settings)
    features_df = apply_in_overlapping_chunks(
        returns, ["trade_date", "symbol"], get_lookback, add_features
    )
    return features_df.withColumn("target", label("daily_return", settings))


def backtest(signals: DataFrame) -> DataFrame:
    """Compute each strategy's daily performance with equal-weighted positions and no transaction costs."""
    positions_df = signals.withColumnsRenamed(
        {f"{name}_signal": name for name in STRATEGIES}
    )
    positions_df = positions_df.unpivot(
        ["trade_date", "daily_return"], list(STRATEGIES), "strategy", "position"
    )
    position_return = F.when(
        F.col("position") != 0, F.col("position") * F.col("daily_return")
    )
    daily_df = positions_df.groupBy("strategy", "trade_date").agg(
        F.count(position_return).alias("n_positions"),
        F.coalesce(F.avg(position_return), F.lit(0.0)).alias("day_return"),
        F.avg((position_return > 0).cast("double")).alias("hit_rate"),
    )
    return daily_df.withColumn(
        "growth",
        SeriesSpec(["strategy"], ["trade_date"]).cumulative(
            F.product, 1 + daily_df.day_return
        ),
    )
