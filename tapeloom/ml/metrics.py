"""Classification, ranking and regression metrics for groups of any size. Binary labels must be 0 or 1."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeloom.functions.aggregates import sum_or_zero, has_variation
from tapeloom.functions.numeric import Operand, as_column, holds, safe_divide, square
from tapeloom.functions.vectors import literal_array
from tapeloom.operators.joins import join_summary, stack
from tapeloom.operators.ordering import RunningAggregate, top_rows, with_running
from tapeloom.operators.quantiles import quantile, value_counts
from tapeloom.operators.series import SeriesSpec


def confusion_counts(
    df: DataFrame,
    label_col: str,
    prediction_col: str,
    by: Sequence[str] = (),
    weight: Operand = 1,
) -> DataFrame:
    """Compute the row count, or total weight, ``n`` for each pair of true and predicted class."""
    return df.groupBy(*by, label_col, prediction_col).agg(
        F.sum(as_column(weight)).alias("n")
    )


def class_report(
    df: DataFrame, label_col: str, prediction_col: str, labels: Sequence
) -> DataFrame:
    """Return one row per class in ``labels``, with its counts, its metrics and the overall ``accuracy``."""
    actual = F.col(label_col)
    predicted = F.col(prediction_col)
    counts = [
        F.struct(
            F.lit(label).alias("label"),
            F.count_if(actual == label).alias("support"),
            F.count_if((actual == label) & (predicted == label)).alias("n_correct"),
            F.count_if(predicted == label).alias("n_predicted"),
        )
        for label in labels
    ]
    accuracy = safe_divide(F.count_if(actual == predicted), F.count("*")).alias(
        "accuracy"
    )
    per_class_df = df.agg(F.array(*counts).alias("classes"), accuracy).select(
        F.inline("classes"), "accuracy"
    )
    return per_class_df.select(
        *per_class_df.columns[:-1],
        safe_divide("n_correct", "n_predicted").alias("precision"),
        safe_divide("n_correct", "support").alias("recall"),
        safe_divide(
            2 * F.col("n_correct"), F.col("support") + F.col("n_predicted")
        ).alias("f1"),
        "accuracy",
    )


def label_counts(
    confusion_df: DataFrame, label_col: str, prediction_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute one-vs-rest ``tp``, ``fp``, ``fn`` and ``tn`` for each ``label`` from :func:`confusion_counts`.

    ``label_col`` and ``prediction_col`` may each hold a single label or an array of labels. Each group reports the
    labels that appear in either column.
    """
    array_cols = {
        name: F.array(name)
        for name in (label_col, prediction_col)
        if confusion_df.schema[name].dataType.typeName() != "array"
    }
    cells_df = confusion_df.withColumns(array_cols).withColumn(
        "_group", F.struct(F.lit(0), *by)
    )
    labels_df = cells_df.select(
        "_group", F.explode(F.concat(label_col, prediction_col)).alias("label")
    )
    cells_df = join_summary(
        cells_df,
        labels_df.groupBy("_group").agg(F.collect_set("label").alias("_labels")),
        ["_group"],
    )
    is_true, is_pred = (
        holds(F.array_contains(name, F.col("label")))
        for name in (label_col, prediction_col)
    )
    cases = {
        "tp": is_true & is_pred,
        "fp": ~is_true & is_pred,
        "fn": is_true & ~is_pred,
        "tn": ~is_true & ~is_pred,
    }
    sums = [
        sum_or_zero(F.when(case, F.col("n"))).alias(name)
        for name, case in cases.items()
    ]
    return (
        cells_df.withColumn("label", F.explode("_labels"))
        .groupBy(*by, "label")
        .agg(*sums)
    )


def scorecard(counts_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add ``precision``, ``recall`` and ``f1`` to :func:`label_counts` for each ``scope``. Division by zero gives 0.

    The scopes are ``class`` (per class), ``micro`` (from the summed counts), ``macro`` (unweighted mean over classes)
    and ``weighted`` (mean weighted by support).
    """
    count_cols = ("tp", "fp", "fn", "tn")
    tp, fp, fn, _ = map(F.col, count_cols)
    metrics = {
        "precision": safe_divide(tp, tp + fp),
        "recall": safe_divide(tp, tp + fn),
        "f1": safe_divide(2 * tp, 2 * tp + fp + fn),
    }
    per_class_df = counts_df.withColumns(metrics)
    sums = [F.sum(name).alias(name) for name in count_cols]

    def average_metrics(weight: Column) -> DataFrame:
        means = [
            safe_divide(F.sum(F.col(name) * weight), F.sum(weight)).alias(name)
            for name in metrics
        ]
        return per_class_df.groupBy(*by).agg(*sums, *means)

    micro_df = counts_df.groupBy(*by).agg(*sums).withColumns(metrics)
    scopes = {
        "class": per_class_df,
        "micro": micro_df,
        "macro": average_metrics(F.lit(1)),
        "weighted": average_metrics(tp + fn),
    }
    return stack(scopes, "scope").select(*by, "scope", "label", *count_cols, *metrics)


def majority_class(train_df: DataFrame, label_col: str) -> int | str:
    """Return the most frequent class as a baseline prediction. Ties go to the lowest label."""
    return (
        train_df.groupBy(label_col)
        .count()
        .orderBy(F.desc("count"), label_col)
        .first()[label_col]
    )


def binary_scores(
    df: DataFrame,
    by: Sequence[str],
    label_col: str,
    predicted: Column,
    beta: float = 1.0,
) -> DataFrame:
    """Compute confusion counts and binary classification metrics per group. Division by zero gives 0.

    The positive class is 1. ``f_score`` weights recall ``beta`` times as much as precision.
    """
    is_positive = F.col(label_col) == 1
    cases = {
        "tp": predicted & is_positive,
        "fp": predicted & ~is_positive,
        "fn": ~predicted & is_positive,
        "tn": ~predicted & ~is_positive,
    }
    counts_df = df.groupBy(*by).agg(
        *[F.count_if(condition).alias(name) for name, condition in cases.items()]
    )
    tp, fp, fn, tn = (F.col(name).cast("double") for name in cases)
    n_pos = tp + fn
    n_neg = tn + fp
    n_pred_pos = tp + fp
    n_pred_neg = tn + fn
    determinant = tp * tn - fp * fn
    return counts_df.withColumns(
        {
            "accuracy": safe_divide(tp + tn, n_pos + n_neg),
            "precision": safe_divide(tp, n_pred_pos),
            "recall": safe_divide(tp, n_pos),
            "f_score": safe_divide((1 + beta**2) * tp, beta**2 * n_pos + n_pred_pos),
            "jaccard": safe_divide(tp, n_pos + fp),
            "balanced_accuracy": safe_divide(
                safe_divide(tp, n_pos) + safe_divide(tn, n_neg),
                F.signum(n_pos) + F.signum(n_neg),
            ),
            "kappa": safe_divide(
                2 * determinant, n_pred_pos * n_neg + n_pos * n_pred_neg
            ),
            "matthews": safe_divide(
                determinant, F.sqrt(n_pos * n_neg * n_pred_pos * n_pred_neg)
            ),
        }
    )


def threshold_curves(
    df: DataFrame, by: Sequence[str], score_col: str, label_col: str
) -> DataFrame:
    """Compute ROC and precision-recall curves per group, using each distinct score as a ``threshold``.

    Scores at or above the threshold are predicted positive. ``n_ones`` and ``n_zeros`` count the rows with exactly
    that score. A rate is null if the class it needs is absent.
    """
    counts_df = df.groupBy(*by, F.col(score_col).alias("threshold")).agg(
        F.count_if(F.col(label_col) == 1).alias("n_ones"),
        F.count_if(F.col(label_col) == 0).alias("n_zeros"),
    )
    running_sums = {
        "tp": RunningAggregate(F.sum, "n_ones", "from"),
        "fp": RunningAggregate(F.sum, "n_zeros", "from"),
        "all_ones": RunningAggregate(F.sum, "n_ones", "all"),
        "all_zeros": RunningAggregate(F.sum, "n_zeros", "all"),
    }
    return with_running(counts_df, by, ["threshold"], running_sums).withColumns(
        {
            "recall": F.try_divide("tp", "all_ones"),
            "false_rate": F.try_divide("fp", "all_zeros"),
            "precision": F.try_divide("tp", F.col("tp") + F.col("fp")),
        }
    )


def curve_areas() -> dict[str, Column]:
    """Return aggregate expressions for exact ``roc_auc`` and ``average_precision`` over :func:`threshold_curves`."""
    recall_delta = F.try_divide("n_ones", "all_ones")
    fpr_delta = F.try_divide("n_zeros", "all_zeros")
    return {
        "roc_auc": F.sum(fpr_delta * (F.col("recall") - recall_delta / 2)),
        "average_precision": F.sum(recall_delta * F.col("precision")),
    }


def roc_auc(df: DataFrame, score_col: str, label_col: str) -> float | None:
    """Return the area under the ROC curve over all rows, or None if either class is absent."""
    return (
        threshold_curves(df, [], score_col, label_col)
        .agg(curve_areas()["roc_auc"])
        .first()[0]
    )


def label_ranking(
    df: DataFrame, by: Sequence[str], score_col: str, label_col: str
) -> DataFrame:
    """Compute multilabel ranking metrics per sample, given one row per candidate label. Ties get the worst rank.

    ``coverage`` is the rank of the lowest-scored true label, and ``loss`` is the fraction of misordered pairs.
    """
    n_pos = F.col("n_ones")
    return (
        threshold_curves(df, by, score_col, label_col)
        .groupBy(*by)
        .agg(
            F.max(F.when(n_pos > 0, F.col("tp") + F.col("fp")).otherwise(0)).alias(
                "coverage"
            ),
            F.coalesce(curve_areas()["average_precision"], F.lit(1.0)).alias(
                "average_precision"
            ),
            safe_divide(F.sum(n_pos * F.col("false_rate")), F.sum(n_pos)).alias("loss"),
        )
    )


def ranking_quality(
    df: DataFrame, by: Sequence[str], score_col: str, label_col: str, k: int
) -> DataFrame:
    """Compute ``dcg``, ``ndcg`` and ``precision`` at ``k`` for each group.

    Tied rows share their mean relevance. Only the top ``k`` distinct scores in each group are sorted.
    """
    score_counts_df = df.groupBy(*by, score_col).agg(
        F.count("*").alias("n_rows"), F.sum(label_col).alias("n_ones")
    )
    totals_df = score_counts_df.groupBy(*by).agg(
        F.sum("n_rows").alias("n_rows"), F.sum("n_ones").alias("n_ones")
    )
    cumulative_discounts = literal_array(
        np.r_[0, np.cumsum(1 / np.log2(np.arange(2, k + 2)))]
    )

    def get_cumulative_discount(position: Column) -> Column:
        return F.get(cumulative_discounts, F.least(position, F.lit(k)).cast("int"))

    end = SeriesSpec(by, ["rank"]).cumulative(F.sum, "n_rows")
    top_k_df = top_rows(score_counts_df, by, [F.desc(score_col)], k).withColumns(
        {"end": end, "start": end - F.col("n_rows")}
    )
    gain = F.col("n_ones") / F.col("n_rows")
    start = F.col("start")
    end = F.col("end")
    gains_df = (
        top_k_df.filter(start < k)
        .groupBy(*by)
        .agg(
            F.sum(
                gain * (get_cumulative_discount(end) - get_cumulative_discount(start))
            ).alias("dcg"),
            F.sum(gain * (F.least(end, F.lit(k)) - start)).alias("found"),
        )
    )
    metrics = {
        "ndcg": safe_divide("dcg", get_cumulative_discount(F.col("n_ones"))),
        "precision": F.col("found") / F.least("n_rows", F.lit(k)),
    }
    return join_summary(totals_df, gains_df, by).withColumns(metrics).drop("found")


def brier_score(probability_col: str, label_col: str) -> Column:
    """Compute the mean squared error of the predicted probabilities."""
    return F.avg(square(F.col(probability_col) - F.col(label_col)))


def mean_log_loss(probability_col: str, label_col: str, eps: float = 1e-15) -> Column:
    """Compute the mean negative log probability of the true class, clipping that probability to at least ``eps``."""
    likelihood = F.when(F.col(label_col) == 1, F.col(probability_col)).otherwise(
        1 - F.col(probability_col)
    )
    return F.avg(-F.log(F.greatest(likelihood, F.lit(eps))))


def mean_hinge_loss(margin_col: str, label_col: str) -> Column:
    """Compute the mean hinge loss from signed margins."""
    return F.avg(
        F.greatest(1 - (2 * F.col(label_col) - 1) * F.col(margin_col), F.lit(0.0))
    )


def calibration_table(
    df: DataFrame,
    by: Sequence[str],
    probability_col: str,
    label_col: str,
    n_bins: int = 5,
) -> DataFrame:
    """Compare predicted probabilities with observed rates in equal-width, right-closed bins. Empty bins are omitted."""
    bin_idx = (
        F.floor(n_bins * F.col(probability_col) / (1 + 1e-8))
        .cast("int")
        .alias("bin_no")
    )
    return df.groupBy(*by, bin_idx).agg(
        F.count("*").alias("n_rows"),
        F.avg(probability_col).alias("mean_prob"),
        F.avg(label_col).alias("hit_rate"),
        brier_score(probability_col, label_col).alias("brier"),
        mean_log_loss(probability_col, label_col).alias("log_loss"),
    )


def mean_deviance(label_col: str, prediction_col: str, power: float) -> Column:
    """Compute the mean Tweedie deviance: power 0 is squared error, 1 is Poisson and 2 is gamma."""
    y, mu = F.col(label_col), F.col(prediction_col)
    if power == 1:
        half_deviance = F.when(y == 0, 0.0).otherwise(y * F.log(y / mu)) - (y - mu)
    elif power == 2:
        half_deviance = F.log(mu / y) + y / mu - 1
    else:
        low, high = 1.0 - power, 2.0 - power
        half_deviance = (
            F.pow(y, high) / (low * high)
            - y * F.pow(mu, low) / low
            + F.pow(mu, high) / high
        )
    return F.avg(2 * half_deviance)


def regression_errors(
    df: DataFrame, by: Sequence[str], label_col: str, prediction_col: str
) -> DataFrame:
    """Compute regression metrics per group for a positive target, including the exact median absolute error."""
    y = F.col(label_col)
    error = F.col(label_col) - F.col(prediction_col)

    def compute_explained_ratio(unexplained: Column, is_perfect: Column) -> Column:
        return F.when(
            has_variation(y), 1 - F.try_divide(unexplained, F.var_pop(y))
        ).otherwise(is_perfect.cast("double"))

    metrics_df = df.groupBy(*by).agg(
        F.count("*").alias("n_rows"),
        F.avg(F.abs(error)).alias("mae"),
        F.max(F.abs(error)).alias("max_error"),
        F.avg(square(error)).alias("mse"),
        F.avg(square(F.log1p(label_col) - F.log1p(prediction_col))).alias("msle"),
        compute_explained_ratio(F.avg(square(error)), F.max(F.abs(error)) == 0).alias(
            "r2"
        ),
        compute_explained_ratio(F.var_pop(error), ~has_variation(error)).alias(
            "explained_variance"
        ),
        mean_deviance(label_col, prediction_col, 1).alias("poisson_deviance"),
        mean_deviance(label_col, prediction_col, 2).alias("gamma_deviance"),
    )
    medians_df = (
        value_counts(df, F.abs(error), by)
        .groupBy(*by)
        .agg(quantile(0.5).alias("median_error"))
    )
    leading_cols = [*by, "n_rows", "mae"]
    return join_summary(metrics_df, medians_df, by).select(
        *leading_cols, "median_error", *metrics_df.columns[len(leading_cols) :]
    )
