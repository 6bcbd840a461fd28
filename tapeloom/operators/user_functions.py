"""Apply user-defined NumPy functions to rows, windows and whole series in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeloom.functions.vectors import map_vectors
from tapeloom.operators.series import SeriesSpec


@dataclass(frozen=True)
class Rule:
    """A function of a series' ordered ``inputs`` that returns one value per row, or a scalar applied to all rows.

    Null inputs are passed as NaN, and NaN results are converted to null.
    """

    function: Callable[..., np.ndarray | float]
    inputs: Sequence[str]
    returns: str = "double"


def window_rule(
    func: Callable[[np.ndarray], np.ndarray], value_col: str, window_size: int
) -> Rule:
    """Create a rule over a rolling window of ``window_size`` rows. Results are null until the window is full.

    ``func`` receives a matrix with one full window per row and returns one value per window.
    """

    def apply_rolling(values: np.ndarray) -> np.ndarray:
        result = np.full(len(values), np.nan)
        if len(values) >= window_size:
            result[window_size - 1 :] = func(sliding_window_view(values, window_size))
        return result

    return Rule(apply_rolling, [value_col])


def expanding_rule(func: Callable[[np.ndarray], float], value_col: str) -> Rule:
    """Create a rule that applies ``func`` to all values up to and including the current row."""
    return Rule(
        lambda values: np.array([func(values[: i + 1]) for i in range(len(values))]),
        [value_col],
    )


def apply_rules(
    df: DataFrame, series: SeriesSpec, rules: Mapping[str, Rule]
) -> DataFrame:
    """Return each row's keys with one column per rule. All rules share one shuffle and one Python round trip."""
    order_cols = list(series.order_by)
    input_cols = list(
        dict.fromkeys(
            [*order_cols, *(name for rule in rules.values() for name in rule.inputs)]
        )
    )

    def evaluate(*arrays: np.ndarray) -> dict[str, np.ndarray]:
        inputs = dict(zip(input_cols, arrays, strict=True))
        results = {
            name: rule.function(*[inputs[column] for column in rule.inputs])
            for name, rule in rules.items()
        }
        return inputs | {
            name: np.broadcast_to(result, len(arrays[0]))
            for name, result in results.items()
        }

    ddl_fields = [
        df.select(*order_cols).schema.toDDL(),
        *(f"{name} {rule.returns}" for name, rule in rules.items()),
    ]
    return series.apply(df, evaluate, input_cols, ", ".join(ddl_fields))


def row_function(
    func: Callable[..., np.ndarray], *input_cols: str, return_type: str = "double"
) -> Column:
    """Apply a vectorised row-wise function to numeric columns. It needs no ordering, so it causes no shuffle."""
    return map_vectors(
        F.array(*input_cols).cast("array<double>"),
        lambda batch: func(*batch.T),
        return_type,
    )
