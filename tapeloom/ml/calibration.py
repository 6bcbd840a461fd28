"""Isotonic and sigmoid calibration, which map predicted probabilities to observed positive rates.

Both calibrators are fitted per group on a table with one row per group and distinct predicted probability
(``chance``), holding the number of samples (``n_rows``) and of positives (``n_hits``).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeloom.functions.numeric import sigmoid
from tapeloom.ml.glm import Derivatives, fit_linear_models, log_loss
from tapeloom.ml.passes import MAX_GROUPS, CachedMatrix, vector_of
from tapeloom.operators.ordering import (
    GROUP_KEY,
    SLICE_KEY,
    RunningAggregate,
    range_slices,
    with_running,
)
from tapeloom.workspace import collect_bounded, create_local_dataframe


def aggregate_by_probability(
    df: DataFrame, group_column: str, probability_column: str, label_column: str
) -> DataFrame:
    """Count samples and positives per group and predicted probability, as input for the calibrators."""
    grouped = df.groupBy(group_column, F.col(probability_column).alias("chance"))
    return grouped.agg(
        F.count("*").alias("n_rows"), F.sum(label_column).alias("n_hits")
    )


def with_isotonic(
    counts: DataFrame, group_column: str, output_column: str
) -> DataFrame:
    """Add probabilities calibrated by isotonic regression, the non-decreasing fit with the least squared error.

    Adjacent violators can be pooled in any order, so they are first pooled within range slices of each group. Only the
    few remaining pools, each with a different positive rate, are then merged in a single task.
    """
    sliced = range_slices(counts, [group_column], ["chance"])
    pools = sliced.select(*SLICE_KEY, "chance", "n_rows", "n_hits")
    for keys in (SLICE_KEY, GROUP_KEY):
        pools = pools.groupBy(*keys).applyInArrow(_pool_violators, pools.schema)
    pool_rates = pools.select(
        *GROUP_KEY, "chance", (F.col("n_hits") / F.col("n_rows")).alias("_rate")
    )
    joined = sliced.join(pool_rates, [*GROUP_KEY, "chance"], "left")
    calibrated = with_running(
        joined,
        [group_column],
        ["chance"],
        {output_column: RunningAggregate(F.max, "_rate")},
        F.col("_slice"),
    )
    return calibrated.select(*counts.columns, output_column)


def _pool_violators(rows: pa.Table) -> pa.Table:
    """Pool adjacent violators until positive rates strictly increase. Each pool keeps the keys of its first row."""
    rows, pools = rows.sort_by("chance"), []
    for start, (size, n_pos) in enumerate(
        zip(rows["n_rows"].to_pylist(), rows["n_hits"].to_pylist(), strict=True)
    ):
        while pools and pools[-1][2] * size >= n_pos * pools[-1][1]:
            start, prev_size, prev_n_pos = pools.pop()
            size, n_pos = size + prev_size, n_pos + prev_n_pos
        pools.append((start, size, n_pos))
    starts, sizes, n_pos = map(pa.array, zip(*pools, strict=True))
    return (
        rows.drop(["n_rows", "n_hits"])
        .take(starts)
        .append_column("n_rows", sizes)
        .append_column("n_hits", n_pos)
    )


def with_sigmoid(counts: DataFrame, group_column: str, output_column: str) -> DataFrame:
    """Add probabilities calibrated by Platt scaling, a logistic fit to smoothed labels (Platt, 1999)."""
    totals = collect_bounded(
        counts.groupBy(group_column).sum("n_rows", "n_hits"), MAX_GROUPS, "forecasters"
    )
    if not totals:
        return counts.withColumn(output_column, F.lit(None).cast("double"))
    key_ddl = counts.select(group_column).schema.toNullable().toDDL()

    def join_parameters(rows: list[tuple], schema: str) -> DataFrame:
        return counts.join(
            F.broadcast(
                create_local_dataframe(
                    counts.sparkSession, rows, f"{key_ddl}, {schema}"
                )
            ),
            group_column,
        )

    smoothed_labels = [
        (group, i, (n_pos + 1) / (n_pos + 2), 1 / (size - n_pos + 2))
        for i, (group, size, n_pos) in enumerate(totals)
    ]
    target = F.col("low") + (F.col("high") - F.col("low")) * F.col("n_hits") / F.col(
        "n_rows"
    )

    def loss(rows: np.ndarray, margins: np.ndarray) -> Derivatives:
        targets, weights, model_ids = np.split(rows, 3, axis=1)
        return log_loss(
            targets, margins, weights * (model_ids == np.arange(margins.shape[1]))
        )

    train = join_parameters(smoothed_labels, "model int, high double, low double")
    with CachedMatrix(
        train, vector_of(["chance", target, "n_rows", "model"])
    ) as matrix:
        coefs = fit_linear_models(
            matrix, loss, np.zeros((len(totals), 2)), penalty=0.0
        ).tolist()
    fitted = join_parameters(
        [(row[0], *coef) for row, coef in zip(totals, coefs, strict=True)],
        "a double, b double",
    )
    return fitted.select(
        *counts.columns,
        sigmoid(F.col("a") + F.col("b") * F.col("chance")).alias(output_column),
    )
