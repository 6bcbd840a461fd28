"""Test factor preparation against NumPy and pandas reference implementations."""

import numpy as np
import pandas as pd
import pytest

from tapeloom.functions.distributions import f_tail
from tapeloom.ml import selection
from tapeloom.ml.binning import Bins, cut
from tapeloom.ml.encoding import Encoder
from tapeloom.ml.imputation import fill_values
from tapeloom.ml.passes import Moments
from tapeloom.ml.scaling import PowerTransform, Scaler, with_quantile_transform
from tapeloom.operators import sampling
from tapeloom.plans import factor_preparation as preparation
from tapeloom.plans.snapshots import FACTORS
from tests.support import (
    assert_same_rows,
    column,
    to_sorted_pandas,
    settings,
    load_snapshot_rows,
    write_tables,
)


def test_factor_histogram(spark, data):
    rows = load_snapshot_rows(data, ["f_value", "f_momentum", "next_return"])
    n, total, sum_squares = (
        np.histogram2d(rows.f_value, rows.f_momentum, weights=rows.next_return**p)[0]
        for p in range(3)
    )
    with np.errstate(invalid="ignore"):
        bin_stats = {
            "value_bin": np.indices((10, 10))[0],
            "momentum_bin": np.indices((10, 10))[1],
            "n_rows": n.astype(int),
            "density": np.histogram2d(rows.f_value, rows.f_momentum, density=True)[0],
            "mean_return": total / n,
            "std_return": np.nan_to_num(np.sqrt(sum_squares / n - (total / n) ** 2)),
        }
    assert_same_rows(
        preparation.factor_histogram(spark, data),
        pd.DataFrame({k: v.ravel() for k, v in bin_stats.items()}),
        atol=1e-8,
    )


def test_factor_bins(spark, data):
    rows = load_snapshot_rows(data)
    x = rows.f_leverage.where(np.isfinite(rows.f_leverage))
    inner_edges = np.linspace(x.min(), x.max(), 6)[1:-1]
    expected = rows[["snapshot_id"]].assign(
        given_bin=pd.cut(x, [0, 0.5, 1, 2, 4], labels=False),
        decile_bin=pd.qcut(x, 10, labels=False, duplicates="drop"),
        width_bin=0 * x + np.digitize(x + 1e-8 + 1e-5 * x.abs(), inner_edges),
    )
    assert_same_rows(preparation.factor_bins(spark, data), expected)


def test_binning_strategies(table):
    df = table(list(enumerate([-1.0, -0.5, 0.5, 2.0])), "id int, x double")
    cases = {
        (0, 0, 1, 2): Bins.by_width(df, "x", 3).column("x"),
        (0, 1, 2, 2): Bins.by_quantiles(df, "x", 3, upper_included=False).column("x"),
        (0, 1, 2, 3): Bins.by_clusters(df, "x", 4).column("x"),
        (0, 0, 1, 1): cut("x", [-1, 0.5, 2], upper_included=False, outer_included=True),
    }
    for expected, expression in cases.items():
        assert column(df.withColumn("y", expression), "y") == list(expected)


def test_factor_shape_transforms(spark, data):
    x = load_snapshot_rows(data, ["f_size"]).f_size
    actual = to_sorted_pandas(preparation.factor_shape_transforms(spark, data))

    def yeo_johnson(p):
        power = np.where(x >= 0, p, 2 - p)
        return np.sign(x) * ((1 + x.abs()) ** power - 1) / power

    def log_likelihood(p):
        return (
            -len(x) / 2 * np.log(np.var(yeo_johnson(p)))
            + (p - 1) * (np.sign(x) * np.log1p(x.abs())).sum()
        )

    [exponent] = set(actual.exponent)
    assert log_likelihood(exponent) > max(
        log_likelihood(exponent - 0.001), log_likelihood(exponent + 0.001)
    )
    np.testing.assert_allclose(actual.uniform_size, (x.rank() - 1) / (len(x) - 1))
    np.testing.assert_allclose(
        actual.normal_size,
        (yeo_johnson(exponent) - yeo_johnson(exponent).mean())
        / np.std(yeo_johnson(exponent)),
    )


def test_box_cox_and_quantile_transforms_normalize_lognormal_data(table):
    normal_samples = np.sort(np.random.default_rng(8).normal(size=2000))
    df = table(list(enumerate(np.exp(normal_samples))), "id int, x double")
    assert PowerTransform.fit(df, "x", positive_only=True).exponent == pytest.approx(
        0, abs=0.05
    )
    transformed = column(with_quantile_transform(df, "x", "y", normal=True), "y")
    assert transformed[50:-50] == pytest.approx(normal_samples[50:-50], abs=0.15)


def test_constant_and_all_null_columns(spark, table, tmp_path):
    rows = [
        {
            "snapshot_id": i,
            "as_of": pd.Timestamp("2019-06-30").date(),
            "f_size": 0.1,
            "f_leverage": 0.1,
        }
        for i in range(7)
    ]
    data = write_tables(tmp_path, factor_snapshots=rows)
    assert_same_rows(
        preparation.factor_shape_transforms(spark, data),
        [(i, 0.0, 1.0, 0.0) for i in range(7)],
    )
    assert_same_rows(
        preparation.factor_bins(spark, data), [(i, 0, 0, 0) for i in range(7)]
    )
    assert preparation.regression_imputation(spark, data).isEmpty()
    df = table([(0, 0.1, None), (1, 0.1, None)], "id int, flat double, absent double")
    assert_same_rows(
        Scaler.fit(df, ["flat", "absent"], "robust").transform(df),
        [(0, 0.0, None), (1, 0.0, None)],
    )
    assert_same_rows(
        fill_values(df, {"absent": 9.0}, "_was_missing"),
        [(0, 0.1, 9.0, True), (1, 0.1, 9.0, True)],
    )


def test_regression_imputation(spark, data):
    rows = load_snapshot_rows(data)
    is_observed = np.isfinite(rows[FACTORS].to_numpy())
    values = np.where(
        is_observed,
        rows[FACTORS],
        np.nanmean(np.where(is_observed, rows[FACTORS], np.nan), axis=0),
    )
    for target in list(np.argsort((~is_observed).sum(axis=0), kind="stable")) * 10:
        x = np.c_[np.ones(len(rows)), np.delete(values, target, axis=1)]
        is_train = is_observed[:, target]
        gram = x[is_train].T @ x[is_train] + np.diag([0, 1, 1, 1, 1, 1])
        values[~is_train, target] = x[~is_train] @ np.linalg.solve(
            gram, x[is_train].T @ values[is_train, target]
        )
    expected = [
        (rows.snapshot_id[i], FACTORS[j], values[i, j])
        for i, j in np.argwhere(~is_observed)
    ]
    assert_same_rows(preparation.regression_imputation(spark, data), expected)


@pytest.mark.parametrize("shard_rows", [30, 20_000])
def test_bootstrap_matches_mean_and_standard_error_across_shard_sizes(
    spark, small, shard_rows
):
    rows = load_snapshot_rows(small, ["next_return", "f_size"])[
        ["as_of", "snapshot_id", "next_return", "f_size"]
    ]

    def run_bootstrap():
        df = spark.createDataFrame(rows.sample(frac=1))
        return sampling.bootstrap_means(
            df, ["as_of"], "snapshot_id", "next_return", "f_size", 100, 0, shard_rows
        )

    means = to_sorted_pandas(run_bootstrap())
    for as_of, group in rows.groupby("as_of"):
        weighted_mean = np.average(group.next_return, weights=group.f_size)
        std_error = np.sqrt(
            np.average((group.next_return - weighted_mean) ** 2, weights=group.f_size)
            / len(group)
        )
        assert means["mean"][means.as_of == as_of].mean() == pytest.approx(
            weighted_mean, abs=std_error / 2
        )
        assert means["mean"][means.as_of == as_of].std() == pytest.approx(
            std_error, rel=0.4
        )
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert_same_rows(run_bootstrap(), means)


def test_weighted_bootstrap(spark, data):
    monthly_groups = (
        load_snapshot_rows(data, ["next_return", "f_size"])
        .query("f_size > 0")
        .groupby("as_of")
    )
    actual = to_sorted_pandas(preparation.weighted_bootstrap(spark, data))
    assert list(actual.n_rows) == list(monthly_groups.size())
    np.testing.assert_allclose(
        actual.weighted_mean,
        [
            np.average(rows.next_return, weights=rows.f_size)
            for _, rows in monthly_groups
        ],
    )
    assert ((actual.boot_mean - actual.weighted_mean).abs() < actual.boot_std / 2).all()


def test_factor_selection_scores(spark, data):
    rows = load_snapshot_rows(data, [*FACTORS, "next_return", "beat_index"])
    x = rows[FACTORS]
    n = len(rows)
    classes = rows.groupby("beat_index")[FACTORS]
    anova_f, regression_f = (
        (n - 2) / (x.corrwith(rows[label]) ** -2 - 1)
        for label in ("beat_index", "next_return")
    )
    expected_sums = np.outer(classes.size() / n, x.sum())
    p = pd.Series(f_tail(anova_f.to_numpy(), 1, n - 2), FACTORS)

    def mutual_information(values):
        joint = pd.crosstab(
            10 * (values.rank(method="min") - 1) // n, rows.beat_index, normalize=True
        )
        return (
            (
                joint
                * np.log(joint[joint > 0] / np.outer(joint.sum(axis=1), joint.sum()))
            )
            .sum()
            .sum()
        )

    expected = {
        "variance": x.var(ddof=0),
        "anova_f": anova_f,
        "anova_p": p,
        "regression_f": regression_f,
        "chi_square": ((classes.sum() - expected_sums) ** 2 / expected_sums)
        .sum()
        .where(x.min() >= 0),
        "mutual_info": x.apply(mutual_information),
        "in_top_3": anova_f.rank() > 3,
        "passes_fdr": p <= p[p <= 0.05 * p.rank(method="first") / 6].max(),
    }
    assert_same_rows(
        preparation.factor_selection_scores(spark, data),
        pd.DataFrame(expected).reset_index(names="factor"),
    )


def test_selection_rules():
    scores = np.array([2, np.nan, 2, 1])
    p_values = np.array([0.01, 0.024, 0.04, np.nan])
    assert selection.select_top_fraction(scores, 0.25).tolist() == [
        False,
        False,
        True,
        False,
    ]
    assert selection.select_above_threshold(scores).tolist() == [
        True,
        False,
        True,
        False,
    ]
    selected_counts = [
        selection.select_significant(p_values, 0.05, method).sum()
        for method in ("family", "discovery", "per_test")
    ]
    assert selected_counts == [1, 2, 3]


def test_cross_validated_elimination_finds_informative_feature_count():
    x = np.random.default_rng(9).normal(size=(500, 7))
    rows = np.c_[x[:, :6], x[:, 1] - x[:, 4] + 0.3 * x[:, 6]]
    assert (
        selection.cross_validate_feature_count(
            {fold: Moments.of(rows[fold::5]) for fold in range(5)}, penalty=1.0
        )
        == 2
    )


def test_saved_encoder_rejects_or_ignores_unseen_categories(spark, table, tmp_path):
    schema = "id int, tier string, tags array<string>, counts map<string, double>"
    train_df = table(
        [(0, "b", ["y", None, "x"], [("k", 2.0)]), (1, "a", None, [("j", 1.0)])], schema
    )
    Encoder.fit(train_df, ["tier", "tags", "counts"]).save(
        spark, str(tmp_path / "levels")
    )
    strict, lenient = (
        Encoder.load(spark, str(tmp_path / "levels"), ignore)
        for ignore in (False, True)
    )
    assert column(train_df.withColumn("y", strict.map_values("counts")), "y") == [
        [0, 2],
        [1, 0],
    ]
    unseen_df = table([(0, "c", ["x", "z"], None)], schema)
    assert tuple(
        unseen_df.select(lenient.one_hot("tier"), lenient.multi_hot("tags")).first()
    ) == ([0, 0], [1, 0])
    for encoded, error_detail in (
        (strict.code("tier"), "tier: c"),
        (strict.multi_hot("tags"), "tags: z"),
    ):
        with pytest.raises(Exception, match=f"unseen level in column {error_detail}"):
            unseen_df.select(encoded).collect()
