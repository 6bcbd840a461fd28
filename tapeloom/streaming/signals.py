"""Incremental signal computation from daily files, using a few dozen state values per symbol instead of its history.

A line is counted only if it is dated after every earlier line of its symbol, so the output is append-only. Replays,
corrections and out-of-order lines are saved for a batch rebuild with :class:`tapeloom.sources.bar_store.SignalStore`.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import astuple, dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tapeloom.functions.batches import rebatch
from tapeloom.functions.numeric import all_finite, nan_to_null
from tapeloom.operators.prices import LINE_KEY, parse_lines
from tapeloom.operators.signals import (
    DEFAULT_SETTINGS,
    LEVELS,
    SIGNAL_COLUMNS,
    STRATEGIES,
    SignalSettings,
    label,
    positions,
)
from tapeloom.sources.bar_store import SIGNAL_SCHEMA
from tapeloom.sources.store import read_table, write_batch
from tapeloom.sources.tables import SCHEMAS
from tapeloom.streaming.inbox import Inbox
from tapeloom.workspace import cached

_MEASURES = ["daily_return", *LEVELS]
_OUTPUTS = [*_MEASURES, *(f"previous_{name}" for name in _MEASURES)]
_LINES_PER_BLOCK = 500_000
_STATE_SCHEMA = "day int, close double, moments array<double>, recent array<double>, previous array<double>"


@dataclass
class _SymbolState:
    """Streaming state for one symbol. NaN represents a missing value."""

    day: int = -(2**31)
    close: float = math.nan
    # Per exponentially weighted indicator: total weight, mean, sum of squared deviations, weight of distinct row pairs.
    moments: list[float] = field(default_factory=list)
    recent: list[float] = field(default_factory=list)
    previous: list[float] = field(default_factory=lambda: [math.nan] * len(_MEASURES))

    def extend(self, closes: np.ndarray, settings: SignalSettings) -> np.ndarray:
        """Update the state with new closes and return each close's measures, plus those of the previous return."""
        filled = np.r_[self.close, closes]
        filled = filled[
            np.maximum.accumulate(np.where(np.isnan(filled), 0, np.arange(len(filled))))
        ]
        self.close = float(filled[-1])
        with np.errstate(all="ignore"):
            returns = filled[1:] / filled[:-1] - 1
        has_return = ~np.isnan(returns)
        outputs = np.full((len(closes), len(_OUTPUTS)), np.nan)
        if has_return.any():
            cleaned = np.where(np.isinf(returns), np.nan, returns)[has_return]
            levels = (
                {"daily_return": cleaned}
                | self._exponential(cleaned, settings)
                | self._bands(cleaned, settings)
            )
            measures = np.vstack(
                [self.previous, np.transpose([levels[name] for name in _MEASURES])]
            )
            outputs[has_return], self.previous = (
                np.hstack([measures[1:], measures[:-1]]),
                measures[-1].tolist(),
            )
        return outputs

    def _exponential(
        self, returns: np.ndarray, settings: SignalSettings
    ) -> dict[str, np.ndarray]:
        """Update all exponentially weighted indicators, one per array row. Column 0 of each sum is the prior state."""
        specs = settings.exponential_levels
        is_valid = ~np.isnan(returns)
        values = np.nan_to_num(returns)
        decay = np.array([[0.5 ** (1 / half_life)] for _, half_life in specs.values()])
        weight, mean, sum_squares, pair_weight = np.reshape(
            self.moments or [0.0] * 4 * len(specs), (-1, 4)
        ).T
        sums = _decayed_sums(mean * weight, values, decay)
        weight = _decayed_sums(weight, is_valid, decay)
        mean = np.divide(sums, weight, out=np.zeros_like(sums), where=weight > 0)
        prior_weight = weight[:, :-1] * decay * is_valid
        sum_squares = _decayed_sums(
            sum_squares,
            (values - mean[:, :-1]) ** 2 * prior_weight / (prior_weight + 1),
            decay,
        )
        pair_weight = _decayed_sums(pair_weight, 2 * prior_weight, decay**2)
        self.moments = (
            np.transpose(
                [stat[:, -1] for stat in (weight, mean, sum_squares, pair_weight)]
            )
            .ravel()
            .tolist()
        )
        levels = {
            "mean": mean,
            "std": np.sqrt(
                sum_squares * weight / np.where(pair_weight > 0, pair_weight, np.nan)
            ),
        }
        return {
            name: levels[statistic][i, 1:]
            for i, (name, (statistic, _)) in enumerate(specs.items())
        }

    def _bands(
        self, returns: np.ndarray, settings: SignalSettings
    ) -> dict[str, np.ndarray]:
        max_window = max(settings.band_window, settings.band_std_window)
        values = np.r_[self.recent or [np.nan] * max_window, returns]
        windows, self.recent = (
            sliding_window_view(values[1:], max_window),
            values[-max_window:].tolist(),
        )
        mid = windows[:, -settings.band_window :].mean(axis=1)
        std = windows[:, -settings.band_std_window :].std(axis=1, ddof=1)
        return {
            "bollinger_mid_band": mid,
            "bollinger_std": std,
            "bollinger_upper_band": mid + settings.band_width * std,
            "bollinger_lower_band": mid - settings.band_width * std,
        }


def _decayed_sums(
    initial: np.ndarray, values: np.ndarray, decay: np.ndarray
) -> np.ndarray:
    """Compute ``sum = decay * sum + value`` along each row with a doubling prefix scan. Column 0 is ``initial``."""
    sums = np.column_stack(
        [initial, np.broadcast_to(values, (len(initial), values.shape[-1]))]
    )
    for stride in 2 ** np.arange(values.shape[-1].bit_length()):
        sums[:, stride:] += decay**stride * sums[:, :-stride]
    return sums


def _find_in_order_lines(lines: pd.DataFrame) -> pd.Index:
    """Return the index, in source order, of the lines dated after all earlier input lines of the same symbol."""
    ordered = lines.sort_values(LINE_KEY).drop_duplicates(["symbol", "day"])
    return ordered.index[ordered["day"] == ordered.groupby("symbol")["day"].cummax()]


def _with_routing_key(lines: DataFrame) -> DataFrame:
    """Add the ``owner`` and ``lane`` grouping keys for the stateful operator.

    A line that is already a duplicate or out of order within its task can't be counted. It gets a null ``owner`` and is
    salted with its partition ID as ``lane``, so a large number of duplicates doesn't skew one symbol's task.
    """

    def assign_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in rebatch(batches, _LINES_PER_BLOCK):
            is_in_order = np.isin(
                np.arange(len(block)), _find_in_order_lines(block.to_pandas())
            )
            salts = pa.array(np.where(is_in_order, 0, TaskContext.get().partitionId()))
            symbols = pc.if_else(is_in_order, block["symbol"], None)
            yield from block.append_column("owner", symbols).append_column(
                "lane", salts
            ).to_batches()

    return lines.mapInArrow(
        assign_keys, f"{lines.schema.toNullable().toDDL()}, owner string, lane bigint"
    )


def _with_measures(lines: DataFrame, settings: SignalSettings) -> DataFrame:
    """Add ``is_counted`` and an ``outputs`` array with the measures of each line's return and the previous return."""

    def update_state(
        key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        symbol, _ = key
        if symbol is None:
            yield from (
                chunk.assign(is_counted=False, outputs=None) for chunk in chunks
            )
            return
        symbol_state = _SymbolState(*state.get) if state.exists else _SymbolState()
        batch = pd.concat(chunks, ignore_index=True)
        order = np.lexsort(
            (batch["line_no"].to_numpy(), batch["file_name"].to_numpy(dtype=str))
        )
        running_max_day = np.maximum.accumulate(
            np.r_[symbol_state.day, batch["day"].to_numpy()[order]]
        )
        counted_indices = order[running_max_day[1:] > running_max_day[:-1]]
        outputs = np.full((len(batch), len(_OUTPUTS)), np.nan)
        outputs[counted_indices] = symbol_state.extend(
            batch["close_px"].to_numpy()[counted_indices], settings
        )
        symbol_state.day = int(running_max_day[-1])
        state.update(astuple(symbol_state))
        yield batch.assign(
            is_counted=np.isin(batch.index, counted_indices), outputs=list(outputs)
        )

    keyed = _with_routing_key(lines)
    schema = f"{keyed.schema.toDDL()}, is_counted boolean, outputs array<double>"
    measures_df = keyed.groupBy("owner", "lane").applyInPandasWithState(
        update_state, schema, _STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout
    )
    return measures_df.withColumn("trade_date", F.date_from_unix_date("day"))


def _build_signal_rows(lines: DataFrame, settings: SignalSettings) -> DataFrame:
    def get_previous_column(name: str) -> Column:
        return F.col(f"previous_{name}")

    prev_positions = positions(get_previous_column)
    signals = {
        f"{name}_signal": prev_positions[f"{name}_long"]
        + prev_positions[f"{name}_short"]
        for name in STRATEGIES
    }
    measures_df = lines.withColumns(
        {name: nan_to_null(F.col("outputs")[i]) for i, name in enumerate(_OUTPUTS)}
    )
    valid_df = measures_df.where(all_finite(_MEASURES))
    labelled = valid_df.withColumn("target", label("daily_return", settings))
    return labelled.withColumns(positions() | signals).select(SIGNAL_COLUMNS)


def start_signals(
    spark: SparkSession,
    inbox: Inbox,
    output: str,
    settings: SignalSettings = DEFAULT_SETTINGS,
) -> StreamingQuery:
    """Append signals to ``<output>/signals``, and valid duplicate or out-of-order lines to ``<output>/uncounted``."""
    valid_df = parse_lines(inbox.read(spark, SCHEMAS["price_lines"])).where(
        F.isnull("reject_reason")
    )
    lines = valid_df.select(
        *LINE_KEY, "symbol", F.unix_date("trade_date").alias("day"), "close_px"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            write_batch(
                _build_signal_rows(batch_df, settings), f"{output}/signals", batch_id
            )
            uncounted = batch_df.where(~F.col("is_counted")).select(
                *LINE_KEY, "symbol", "trade_date", "close_px"
            )
            write_batch(uncounted, f"{output}/uncounted", batch_id)

    return inbox.start(
        _with_measures(lines, settings).writeStream.foreachBatch(process_batch),
        output,
        "signals",
    )


def read_signals(spark: SparkSession, output: str) -> DataFrame:
    """Read the current signals table."""
    return read_table(spark, f"{output}/signals", SIGNAL_SCHEMA)
