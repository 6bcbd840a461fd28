"""Cross-validation, walk-forward validation and hyperparameter search for classifiers."""

from __future__ import annotations

import random
from bisect import bisect_left
from collections import ChainMap
from collections.abc import Hashable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate, product
from statistics import fmean

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeloom.ml.estimators import Task, with_score
from tapeloom.ml.metrics import roc_auc
from tapeloom.ml.training_sets import cut_dates
from tapeloom.ml.trees import with_forest_scores
from tapeloom.operators.joins import stack
from tapeloom.operators.ordering import with_positions
from tapeloom.workspace import get_fit_parallelism, map_concurrently, materialize

_BYTES_PER_BIN = 32


@dataclass(frozen=True)
class Split:
    """Filter conditions that select the training and validation sets."""

    fit: Column
    validate: Column


@dataclass(frozen=True)
class Trial:
    """Metrics for one estimator on one split. An AUC is None if the scored set or the training set lacks a class."""

    n_fit: int
    n_validate: int
    auc: float | None
    fit_auc: float | None


def fold_splits(fold_col: str, n_folds: int) -> dict[int, Split]:
    """Build k-fold cross-validation splits from a column of zero-based fold indices."""
    return {
        fold: Split(F.col(fold_col) != fold, F.col(fold_col) == fold)
        for fold in range(n_folds)
    }


def walk_forward_splits(df: DataFrame, n_folds: int) -> dict[int, Split]:
    """Build walk-forward splits, numbered from 1, over consecutive validation periods with equal row counts.

    Each fold trains only on labels known before its validation period starts.
    """
    start_dates = cut_dates(
        df, [Fraction(fold, n_folds + 1) for fold in range(1, n_folds + 1)]
    )
    trade_date, splits = F.col("trade_date"), {}
    for fold, start_date in enumerate(start_dates, 1):
        before_next_fold = (
            trade_date < start_dates[fold] if fold < n_folds else F.lit(True)
        )
        splits[fold] = Split(
            F.col("next_date") < start_date,
            (trade_date >= start_date) & before_next_fold,
        )
    return splits


def latest_percent_filters(df: DataFrame, percents: Sequence[int]) -> dict[int, Column]:
    """Build a filter for each percentage that selects that share of the most recent rows, rounded up.

    Rows are ordered by ``trade_date`` descending, then ``symbol``. Daily row counts locate each cutoff date, so only
    the symbols on those dates need sorting.
    """
    daily_counts = sorted(df.groupBy("trade_date").count().collect(), reverse=True)
    offsets = [0, *accumulate(count for _, count in daily_counts)]
    cutoffs = {}
    for percent in percents:
        if n_rows := -(-offsets[-1] * percent // 100):
            date_idx = bisect_left(offsets, n_rows) - 1
            cutoffs[percent] = (
                daily_counts[date_idx].trade_date,
                n_rows - offsets[date_idx] - 1,
            )
    date_col = F.col("trade_date")
    filters = dict.fromkeys(percents, F.lit(False))
    cutoff_df = df.filter(
        date_col.isin([cutoff for cutoff, _ in cutoffs.values()])
    ).select("trade_date", "symbol")
    ranked_df = with_positions(materialize(cutoff_df), ["symbol"], ["trade_date"])
    ranked_df = ranked_df.filter(
        F.col("position").isin([position for _, position in cutoffs.values()])
    )
    symbols = {
        (row.trade_date, row.position): row.symbol for row in ranked_df.collect()
    }
    for percent, (cutoff, position) in cutoffs.items():
        filters[percent] = (date_col > cutoff) | (
            (date_col == cutoff) & (F.col("symbol") <= symbols[cutoff, position])
        )
    return filters


def parameter_grid(
    estimator: Estimator,
    search_space: Mapping[str, Sequence],
    draws: int | None = None,
    seed: int = 0,
) -> dict[tuple, Estimator]:
    """Return a copy of the estimator for every hyperparameter combination, or for ``draws`` randomly sampled ones."""
    combinations = list(product(*search_space.values()))
    if draws is not None and draws < len(combinations):
        combinations = sorted(
            random.Random(seed).sample(combinations, draws), key=combinations.index
        )
    parameters = [estimator.getParam(name) for name in search_space]
    return {
        values: estimator.copy(dict(zip(parameters, values, strict=True)))
        for values in combinations
    }


def run_trials(
    task: Task,
    df: DataFrame,
    estimators: Mapping[Hashable, Estimator],
    splits: Mapping[Hashable, Split],
    score_fit: bool = False,
) -> dict[tuple, Trial]:
    """Fit and evaluate every estimator on every split. Results are keyed by ``(estimator name, split name)``.

    Random forests that differ only in ``maxDepth`` are trained once, at the largest depth. Small fits run concurrently.
    """
    target = F.col(task.target)
    count_exprs = [
        F.array(
            *[
                F.count_if(cond & (target == label))
                for cond in (split.fit, split.validate)
                for label in (0, 1)
            ]
        )
        for split in splits.values()
    ]
    class_counts = dict(zip(splits, df.agg(*count_exprs).first(), strict=True))
    spark = df.sparkSession
    fit_groups = _group_by_shared_fit(estimators, len(task.features))
    fit_keys = [
        (base_name, fold)
        for base_name, fold in product(fit_groups, splits)
        if all(class_counts[fold][:2])
    ]

    def fit_model(key: tuple) -> PipelineModel:
        return task.fit(estimators[key[0]].copy(), df.filter(splits[key[1]].fit))

    parallelism = get_fit_parallelism(
        spark, max(sum(counts[:2]) for counts in class_counts.values())
    )
    models = dict(
        zip(
            fit_keys,
            map_concurrently(spark, fit_model, fit_keys, parallelism),
            strict=True,
        )
    )

    def evaluate_model(job: tuple) -> dict[tuple, float | None]:
        (base_name, fold), subset = job
        model = models[base_name, fold]
        eval_df = df.filter(getattr(splits[fold], subset))
        if len(fit_groups[base_name]) == 1:
            return {
                (base_name, fold, subset): roc_auc(
                    with_score(model, eval_df, "score"), "score", task.target
                )
            }
        names_by_col = {
            f"score{i}": name for i, name in enumerate(fit_groups[base_name])
        }
        depths = {
            col: estimators[name].getMaxDepth() for col, name in names_by_col.items()
        }
        scored_df = materialize(
            with_forest_scores(model, eval_df, depths).select(
                task.target, *names_by_col
            )
        )
        return {
            (name, fold, subset): roc_auc(scored_df, col, task.target)
            for col, name in names_by_col.items()
        }

    eval_jobs = product(fit_keys, ("validate", "fit") if score_fit else ("validate",))
    aucs = ChainMap(*map_concurrently(spark, evaluate_model, eval_jobs))

    def build_trial(name: Hashable, fold: Hashable) -> Trial:
        auc, fit_auc = (
            aucs.get((name, fold, subset)) for subset in ("validate", "fit")
        )
        return Trial(
            sum(class_counts[fold][:2]), sum(class_counts[fold][2:]), auc, fit_auc
        )

    return {key: build_trial(*key) for key in product(estimators, splits)}


def _group_by_shared_fit(
    estimators: Mapping[Hashable, Estimator], n_features: int
) -> dict[Hashable, list[Hashable]]:
    """Map the name of each estimator that must be fitted to the names of all estimators that share its model.

    A forest trained level by level uses the same random samples and splits regardless of ``maxDepth``. When such
    forests differ only in depth, the shallower ones are truncations of the deepest.
    """
    forests = [
        name
        for name, estimator in estimators.items()
        if _grows_by_level(estimator, n_features)
    ]
    fit_groups = {name: [name] for name in estimators if name not in forests}
    deepest_by_params = {}
    for name in sorted(forests, key=lambda name: -estimators[name].getMaxDepth()):
        params = estimators[name].extractParamMap().items()
        shared_params = frozenset(
            (param.name, value) for param, value in params if param.name != "maxDepth"
        )
        fit_groups.setdefault(
            deepest_by_params.setdefault(shared_params, name), []
        ).append(name)
    return fit_groups


def _grows_by_level(estimator: Estimator, n_features: int) -> bool:
    """Return whether this is a random forest whose histograms for a full level fit in ``maxMemoryInMB``.

    If they do not fit, Spark finishes some trees before others instead of training level by level.
    """
    if not isinstance(estimator, RandomForestRegressor):
        return False
    n_bins = (
        estimator.getNumTrees()
        * 2 ** estimator.getMaxDepth()
        * n_features
        * estimator.getMaxBins()
    )
    return n_bins * _BYTES_PER_BIN <= estimator.getMaxMemoryInMB() * 2**20


def mean_validation_auc(trials: Mapping[tuple, Trial]) -> dict[Hashable, float]:
    """Return each estimator's mean validation AUC in trial order, skipping splits without an AUC."""
    aucs: dict[Hashable, list[float]] = {}
    for (name, _), trial in trials.items():
        if trial.auc is not None:
            aucs.setdefault(name, []).append(trial.auc)
    return {name: fmean(values) for name, values in aucs.items()}


def out_of_fold_scores(
    task: Task,
    df: DataFrame,
    estimators: Mapping[str, Estimator],
    splits: Mapping[Hashable, Split],
) -> DataFrame:
    """Return the union of all validation sets, with one out-of-fold score column per estimator."""
    fit_keys = list(product(estimators, splits))

    def fit_model(key: tuple) -> PipelineModel:
        return task.fit(estimators[key[0]].copy(), df.filter(splits[key[1]].fit))

    fold_dfs = {fold: df.filter(split.validate) for fold, split in splits.items()}
    for (name, fold), model in zip(
        fit_keys, map_concurrently(df.sparkSession, fit_model, fit_keys), strict=True
    ):
        fold_dfs[fold] = with_score(model, fold_dfs[fold], name)
    return stack(fold_dfs.values())
