"""Preprocessing of company factors: profiling, scaling, binning, imputation, fold assignment and feature selection."""

from __future__ import annotations

import math
from functools import reduce
from operator import add

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeloom.functions.aggregates import has_variation, weighted_mean
from tapeloom.functions.numeric import finite, is_positive
from tapeloom.ml import selection
from tapeloom.ml.binning import Bins, cut
from tapeloom.ml.imputation import impute_by_regression, impute_knn
from tapeloom.ml.passes import moments_by, vector_of
from tapeloom.ml.scaling import (
    PowerTransform,
    Scaler,
    column_statistics,
    statistics_table,
    with_quantile_transform,
)
from tapeloom.operators import sampling
from tapeloom.operators.joins import join_summary
from tapeloom.operators.quantiles import with_ranks
from tapeloom.operators.statistics import histogram, profile
from tapeloom.plans.snapshots import (
    FACTORS,
    STYLE_FACTORS,
    split_train_test,
    load_snapshots,
)
from tapeloom.sources.tables import load
from tapeloom.workspace import (
    run_concurrently,
    write_small_table,
    new_scratch_path,
    create_local_dataframe,
)

SCALING_METHODS = ("min_max", "max_abs", "standard", "robust")
LEVERAGE_EDGES = (0, 0.5, 1, 2, 4)
N_FOLDS = 5


def factor_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each factor's missing values, dispersion and exact quartiles."""
    return profile(load_snapshots(spark, data_dir), FACTORS, "factor")


def factor_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a 10x10 histogram of value against momentum, with density and next-return statistics per bin."""
    df = load_snapshots(spark, data_dir, ["f_value", "f_momentum", "next_return"])
    df = df.withColumnsRenamed({"f_value": "value_bin", "f_momentum": "momentum_bin"})
    return_aggs = [
        F.avg("next_return").alias("mean_return"),
        F.stddev_pop("next_return").alias("std_return"),
    ]
    bins = histogram(df, {"value_bin": 10, "momentum_bin": 10}, return_aggs).fillna(
        {"std_return": 0.0}
    )
    return bins.select(
        "value_bin", "momentum_bin", "n_rows", "density", "mean_return", "std_return"
    )


def sector_relative_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute momentum z-scores and percentiles by sector and month, for companies with at least two peers."""
    sectors = load(spark, data_dir, "listings").select("symbol", "sector").dropna()
    group_cols = ["sector", "as_of"]
    momentum = F.col("f_momentum")
    df = (
        load_snapshots(spark, data_dir, ["f_momentum"])
        .join(sectors, "symbol")
        .select("snapshot_id", *group_cols, momentum)
    )
    peer_stats = df.groupBy(*group_cols).agg(
        F.count("*").alias("n_peers"),
        F.avg(momentum).alias("peer_mean"),
        F.when(has_variation(momentum), F.stddev_samp(momentum)).alias("deviation"),
    )
    return join_summary(
        with_ranks(df, momentum, group_cols),
        peer_stats.filter(F.col("n_peers") >= 3),
        group_cols,
    ).select(
        "snapshot_id",
        *group_cols,
        "n_peers",
        "peer_mean",
        F.try_divide(momentum - F.col("peer_mean"), "deviation").alias("z_score"),
        (F.col("average_rank") / F.col("n_peers")).alias("peer_percentile"),
    )


def factor_scaling(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Scale each factor with four scalers fitted on the training set, saving statistics to ``<output>/statistics``."""
    df = load_snapshots(spark, data_dir).withColumns(
        {name: finite(name) for name in FACTORS}
    )
    statistics = column_statistics(split_train_test(df)[0], FACTORS, ordered=True)
    write_small_table(
        statistics_table(spark, statistics),
        f"{output or new_scratch_path(spark, 'scaling')}/statistics",
    )
    scalers = {
        method: Scaler.from_statistics(statistics, FACTORS, method)
        for method in SCALING_METHODS
    }

    def scale_factor(name: str) -> Column:
        return F.struct(
            F.lit(name).alias("factor"),
            *[scaler.column(name).alias(method) for method, scaler in scalers.items()],
        )

    return df.select("snapshot_id", F.inline(F.array(*map(scale_factor, FACTORS))))


def factor_shape_transforms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a quantile transform (uniform) and a power transform (near-normal) to the skewed size factor."""
    sizes = load_snapshots(spark, data_dir, ["f_size"]).select("snapshot_id", "f_size")
    ranked, power = run_concurrently(
        spark,
        lambda: with_quantile_transform(sizes, "f_size", "uniform_size"),
        lambda: PowerTransform.fit(sizes, "f_size"),
    )
    return ranked.withColumns(
        {"exponent": F.lit(power.exponent), "normal_size": power.column("f_size")}
    ).drop("f_size")


def factor_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin leverage using fixed edges, exact deciles and five equal-width intervals."""
    df = load_snapshots(spark, data_dir)
    value_col = "f_leverage"
    return df.select(
        "snapshot_id",
        cut(value_col, LEVERAGE_EDGES).alias("given_bin"),
        Bins.by_quantiles(df, value_col, 10).column(value_col).alias("decile_bin"),
        Bins.by_width(df, value_col, 5).column(value_col).alias("width_bin"),
    )


def simple_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all factor values, imputing missing ones with the training set's mean, median and mode."""
    df = load_snapshots(spark, data_dir)
    statistics = column_statistics(split_train_test(df)[0], FACTORS, ordered=True)
    long_df = df.unpivot("snapshot_id", FACTORS, "column", "value")
    return long_df.join(
        F.broadcast(statistics_table(spark, statistics)), "column"
    ).select(
        "snapshot_id",
        F.col("column").alias("factor"),
        finite("value").isNull().alias("was_missing"),
        *[
            F.coalesce(finite("value"), stat).alias(f"{stat}_filled")
            for stat in ("mean", "median", "mode")
        ],
    )


def neighbour_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing leverage from the five nearest neighbours in style factor space."""
    imputed = impute_knn(
        load_snapshots(spark, data_dir), "snapshot_id", "f_leverage", STYLE_FACTORS, k=5
    )
    return imputed.withColumnRenamed("filled", "filled_leverage")


def regression_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute each missing factor value by regression on the snapshot's other factors."""
    df = load_snapshots(spark, data_dir)
    incomplete = df.filter(
        F.array_contains(F.array(*[finite(name).isNull() for name in FACTORS]), True)
    )
    arrays = {
        "factor": F.lit(FACTORS),
        "given": F.array(*FACTORS),
        "filled_value": impute_by_regression(df, FACTORS),
    }
    long_df = incomplete.withColumns(arrays).select(
        "snapshot_id", F.inline(F.arrays_zip(*arrays))
    )
    return long_df.filter(finite("given").isNull() & F.isnotnull("filled_value")).drop(
        "given"
    )


def weighted_bootstrap(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Compute each month's size-weighted mean return and its standard error from 100 bootstrap resamples."""
    df = load_snapshots(spark, data_dir, ["next_return"]).filter(is_positive("f_size"))
    monthly_stats = df.groupBy("as_of").agg(
        F.count("*").alias("n_rows"),
        weighted_mean("next_return", "f_size").alias("weighted_mean"),
    )
    means = sampling.bootstrap_means(
        df, ["as_of"], "snapshot_id", "next_return", "f_size", 100, seed
    )
    boot_stats = means.groupBy("as_of").agg(
        F.avg("mean").alias("boot_mean"), F.stddev_samp("mean").alias("boot_std")
    )
    return monthly_stats.join(boot_stats, "as_of")


def validation_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each snapshot a fold for k-fold, stratified, grouped and time series cross-validation."""
    df = load_snapshots(spark, data_dir).select(
        "snapshot_id", "beat_index", "symbol", "as_of"
    )
    order_cols = ["snapshot_id"]

    def assign_row_folds() -> DataFrame:
        kfold_df = sampling.with_block_folds(df, order_cols, N_FOLDS, "plain_fold")
        return sampling.with_stratified_folds(
            kfold_df, "beat_index", order_cols, N_FOLDS, "stratified_fold"
        )

    fold_assignments = run_concurrently(
        spark,
        assign_row_folds,
        lambda: sampling.group_folds(df, "symbol", N_FOLDS, "group_fold"),
        lambda: sampling.time_folds(df, "as_of", N_FOLDS, "time_fold"),
    )
    return reduce(sampling.with_key_folds, fold_assignments).drop(
        "beat_index", "symbol", "as_of"
    )


def factor_selection_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute univariate feature scores against ``beat_index`` and ``next_return``, and flag the selected factors."""
    schema = (
        "factor string, variance double, anova_f double, anova_p double, regression_f double, chi_square double, "
        "mutual_info double, in_top_3 boolean, passes_fdr boolean"
    )
    df = load_snapshots(spark, data_dir, [*FACTORS, "next_return"]).filter(
        F.col("beat_index").isin(0, 1)
    )
    stats_by_class = moments_by(df, vector_of([*FACTORS, "next_return"]), "beat_index")
    if not stats_by_class:
        return create_local_dataframe(
            spark, [(name, *[None] * 6, False, False) for name in FACTORS], schema
        )
    overall_stats = reduce(add, stats_by_class.values())
    class_factor_stats = [
        stats.select(range(len(FACTORS))) for stats in stats_by_class.values()
    ]
    anova_f, anova_p = selection.anova(class_factor_stats)
    scores = [
        np.diag(overall_stats.covariance())[:-1],
        anova_f,
        anova_p,
        selection.regression_f(overall_stats)[0],
        selection.chi_square(class_factor_stats)[0],
        selection.mutual_information(df, FACTORS, "beat_index", list(stats_by_class)),
        selection.select_k_best(anova_f, 3),
        selection.select_significant(anova_p, 0.05, "discovery"),
    ]
    columns = [
        [None if math.isnan(value) else value for value in score.tolist()]
        for score in scores
    ]
    return create_local_dataframe(spark, zip(FACTORS, *columns, strict=True), schema)
