"""Reports that clean and combine external analyst calls and evaluate each desk against realised prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeloom.functions.numeric import is_positive
from tapeloom.functions.text import fingerprint
from tapeloom.ml import metrics
from tapeloom.ml.calibration import (
    aggregate_by_probability,
    with_isotonic,
    with_sigmoid,
)
from tapeloom.ml.ensembles import vote
from tapeloom.operators.cleaning import (
    latest_per_key,
    nans_to_nulls,
    with_duplicate_flags,
)
from tapeloom.operators.joins import with_group_aggregates
from tapeloom.operators.prices import BAR_KEY
from tapeloom.operators.resample import merge_ordered
from tapeloom.operators.reshape import to_wide
from tapeloom.operators.series import DAILY
from tapeloom.operators.signals import DEFAULT_SETTINGS
from tapeloom.sources.tables import load
from tapeloom.workspace import materialize

DESKS = ("aspen", "basalt", "comet", "drift", "egret")
CALL_KEY = ["desk", *BAR_KEY]


def _latest_calls(calls: DataFrame) -> DataFrame:
    """Return the latest ``prob_up`` for each desk, symbol and day."""
    return calls.groupBy(*CALL_KEY).agg(F.max_by("prob_up", "call_id").alias("prob_up"))


def _load_probability_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "analyst_calls").filter(F.col("prob_up").between(0, 1))


def _with_truth(calls: DataFrame, data_dir: str) -> DataFrame:
    """Inner-join calls to valid daily bars and add a ``truth`` label: 1 if the close is more than 2% above the open."""
    bars = load(calls.sparkSession, data_dir, "price_archive").filter(
        is_positive("open_px") & is_positive("close_px")
    )
    is_up_move = (
        F.col("close_px") / F.col("open_px") - 1 > DEFAULT_SETTINGS.move_threshold
    )
    return calls.join(
        bars.select(*BAR_KEY, is_up_move.cast("int").alias("truth")), BAR_KEY
    )


def _load_labelled_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    return _with_truth(_load_probability_calls(spark, data_dir), data_dir)


def duplicate_call_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the first, last and only calls per key and exact duplicates of earlier calls, and add a content hash."""
    content_cols = [*CALL_KEY, "prob_up", "target_px"]
    calls = nans_to_nulls(load(spark, data_dir, "analyst_calls"))
    flagged_calls = with_duplicate_flags(calls, content_cols, "call_id")
    flagged_calls = flagged_calls.select(
        *calls.columns, (~F.col("is_first")).alias("is_resend")
    )
    return with_duplicate_flags(flagged_calls, CALL_KEY, "call_id").select(
        "call_id",
        F.col("is_first").alias("keep_first"),
        F.col("is_last").alias("keep_last"),
        (F.col("is_first") & F.col("is_last")).alias("keep_alone"),
        "is_resend",
        fingerprint(*content_cols).alias("fingerprint"),
    )


def desk_calls_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the latest predicted probabilities to one column per desk."""
    calls = nans_to_nulls(_latest_calls(load(spark, data_dir, "analyst_calls")))
    wide = to_wide(calls, BAR_KEY, "desk", DESKS, "prob_up")
    return wide.select(*BAR_KEY, *DESKS, F.col("n_cells").cast("int").alias("n_desks"))


def desk_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the desks' latest valid probabilities into an ensemble forecast by majority vote and by mean."""
    return vote(
        _latest_calls(_load_probability_calls(spark, data_dir)), BAR_KEY, "prob_up"
    ).withColumnRenamed("n_voters", "n_desks")


def ordered_target_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge closing prices and price targets into one time series per symbol, forward-filling both."""
    closes = (
        load(spark, data_dir, "price_archive")
        .filter(is_positive("close_px"))
        .select(*BAR_KEY, "close_px")
    )
    targets = load(spark, data_dir, "analyst_calls").filter(is_positive("target_px"))
    targets = latest_per_key(
        targets.select(*BAR_KEY, "call_id", "target_px", "desk"), BAR_KEY, ["call_id"]
    )
    return merge_ordered(closes, targets.drop("call_id"), DAILY)


def call_classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute binary classification metrics for each desk at a probability threshold of 0.5."""
    scores = metrics.binary_scores(
        _load_labelled_calls(spark, data_dir), ["desk"], "truth", F.col("prob_up") > 0.5
    )
    return scores.withColumnRenamed("f_score", "f1")


def call_threshold_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each desk's ROC and precision-recall curves, with the area under each curve on every row."""
    curves = metrics.threshold_curves(
        _load_labelled_calls(spark, data_dir), ["desk"], "prob_up", "truth"
    )
    with_areas = with_group_aggregates(curves, ["desk"], metrics.curve_areas())
    return with_areas.drop("n_ones", "n_zeros", "all_ones", "all_zeros")


def call_ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute DCG@10, NDCG@10 and precision@10 per desk and day, ranking calls by predicted probability."""
    calls = _with_truth(
        _latest_calls(_load_probability_calls(spark, data_dir)), data_dir
    )
    ranking_metrics = metrics.ranking_quality(
        calls, ["desk", "trade_date"], "prob_up", "truth", k=10
    )
    return ranking_metrics.toDF(
        "desk", "trade_date", "n_calls", "n_movers", "dcg_10", "ndcg_10", "precision_10"
    )


def call_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each desk's predicted probabilities with the observed frequency of up moves, in five bins."""
    table = metrics.calibration_table(
        _load_labelled_calls(spark, data_dir), ["desk"], "prob_up", "truth"
    )
    return table.withColumnRenamed("n_rows", "n_calls")


def calibrated_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate each desk's predicted probabilities with both isotonic regression and sigmoid scaling."""
    probability_counts = materialize(
        aggregate_by_probability(
            _load_labelled_calls(spark, data_dir), "desk", "prob_up", "truth"
        )
    )
    calibrated = with_isotonic(
        with_sigmoid(probability_counts, "desk", "sigmoid"), "desk", "isotonic"
    )
    return calibrated.select(
        "desk",
        F.col("chance").alias("prob_up"),
        F.col("n_rows").alias("n_calls"),
        "isotonic",
        "sigmoid",
    )


def target_price_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute regression error metrics for each desk's price targets against closing prices."""
    calls = load(spark, data_dir, "analyst_calls").filter(is_positive("target_px"))
    calls_with_prices = calls.join(
        load(spark, data_dir, "price_archive").filter(is_positive("close_px")), BAR_KEY
    )
    return metrics.regression_errors(
        calls_with_prices, ["desk"], "close_px", "target_px"
    ).withColumnRenamed("n_rows", "n_calls")
