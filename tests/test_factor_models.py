"""Test supervised models using optimality conditions where the solution is unique, and holdout metrics otherwise."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Observation
from pyspark.sql import functions as F

from tapeloom.ml import glm, validation
from tapeloom.ml.chains import fit_on_transformed_target
from tapeloom.ml.estimators import Task, with_score
from tapeloom.ml.metrics import roc_auc
from tapeloom.ml.multiclass import LogisticEnsemble, Discriminants
from tapeloom.plans import factor_models as models
from tapeloom.plans.snapshots import FACTORS
from tests.support import (
    area_under_roc,
    assert_same_rows,
    to_sorted_pandas,
    load_snapshot_rows,
    write_tables,
)

SLOPE_MASK = np.r_[0, np.ones(6)]


def load_design_and_target(data_dir, target="next_return"):
    rows = load_snapshot_rows(data_dir, [*FACTORS, target])
    return np.c_[np.ones(len(rows)), rows[FACTORS]], rows[target].to_numpy()


def coefficients(df):
    return {
        name: values.to_numpy()
        for name, values in to_sorted_pandas(df)
        .set_index("term")
        .loc[["intercept", *FACTORS]]
        .items()
    }


def test_linear_return_models(spark, data):
    (x, y), actual = load_design_and_target(data), coefficients(
        models.linear_return_models(spark, data)
    )
    np.testing.assert_allclose(actual["plain"], np.linalg.lstsq(x, y)[0], atol=1e-12)
    np.testing.assert_allclose(
        actual["ridge"],
        np.linalg.solve(x.T @ x + np.diag(SLOPE_MASK), x.T @ y),
        atol=1e-12,
    )
    for name, l1, l2 in (("lasso", 0.002, 0), ("elastic_net", 0.001, 0.0005)):
        neg_gradient = (
            x.T @ (y - x @ actual[name]) / len(y) - 2 * l2 * SLOPE_MASK * actual[name]
        )
        subgradient = np.where(
            actual[name] == 0, neg_gradient.clip(-l1, l1), l1 * np.sign(actual[name])
        )
        np.testing.assert_allclose(neg_gradient, subgradient * SLOPE_MASK, atol=1e-10)


def test_sparse_bayesian_return_models(spark, data):
    (x, y), actual = load_design_and_target(data), coefficients(
        models.sparse_bayesian_return_models(spark, data)
    )
    active, omp_coefs = [0], np.zeros(7)
    for _ in range(3):
        active.append(
            1 + np.abs(np.corrcoef(x[:, 1:].T, y - x @ omp_coefs)[-1, :-1]).argmax()
        )
        omp_coefs[active] = np.linalg.lstsq(x[:, active], y)[0]
    np.testing.assert_allclose(actual["pursuit"], omp_coefs, atol=1e-12)

    xc = x[:, 1:] - x[:, 1:].mean(axis=0)
    yc = y - y.mean()

    def fit_ridge(penalty):
        coefs = np.linalg.solve(xc.T @ xc + penalty * np.eye(6), xc.T @ yc)
        return (
            len(y) * np.log(yc @ (yc - xc @ coefs))
            + np.linalg.slogdet(np.eye(6) + xc.T @ xc / penalty)[1],
            coefs,
        )

    best_coefs = min(
        map(fit_ridge, np.geomspace(0.1, 1e4, 20_000)), key=lambda result: result[0]
    )[1]
    np.testing.assert_allclose(actual["bayesian"][1:], best_coefs, atol=1e-6)


def test_robust_return_models(spark, data):
    (x, y), actual = load_design_and_target(data), coefficients(
        models.robust_return_models(spark, data)
    )
    huber_coefs = np.linalg.lstsq(x, y)[0]
    scale = y.std()
    for _ in range(2000):
        weights = 1 / np.maximum(np.abs(y - x @ huber_coefs) / (1.35 * scale), 1)
        scale = np.sqrt(np.mean((weights * (y - x @ huber_coefs)) ** 2))
        huber_coefs = np.linalg.solve(
            x.T * weights @ x + 1e-4 * scale * np.diag(SLOPE_MASK), x.T * weights @ y
        )
    np.testing.assert_allclose(actual["huber"], huber_coefs, atol=1e-8)
    assert (
        np.abs(y - x @ actual["consensus"]) <= np.median(np.abs(y - np.median(y)))
    ).mean() > 0.5


def test_upgrade_count_model(spark, data):
    (x, y), actual = load_design_and_target(data, "upgrades"), coefficients(
        models.upgrade_count_model(spark, data)
    )
    for name, power in (("poisson", 1), ("tweedie", 1.5)):
        mean = np.exp(x @ actual[name])
        np.testing.assert_allclose(
            x.T @ ((y - mean) * mean ** (1 - power)) / len(y),
            SLOPE_MASK * actual[name],
            atol=1e-9,
        )


def test_fit_tweedie_handles_gamma_and_all_zero_counts(table):
    df = table(
        [(x, np.exp(1 + 2 * x), 0.0) for x in np.linspace(0, 1, 20)],
        "x double, y double, never double",
    )
    assert glm.fit_tweedie(df, ["x"], "y", [2], penalty=0)[0] == pytest.approx([1, 2])
    assert glm.fit_tweedie(df, ["x"], "never", [1]) is None


def test_tree_models_outperform_mean_baseline(spark, small):
    actual = to_sorted_pandas(models.tree_return_models(spark, small))
    rows = load_snapshot_rows(small, [*FACTORS, "next_return"])
    mse = (
        actual[["baseline", "tree", "forest", "boosted"]]
        .sub(actual.next_return, axis=0)
        .pow(2)
        .mean()
    )
    np.testing.assert_allclose(actual.baseline, rows.next_return[rows.is_past].mean())
    assert actual.tree.nunique() <= 8
    assert (mse[1:] <= 0.85 * mse.baseline).all(), mse / mse.baseline


def test_classifiers_meet_minimum_auc(spark, small):
    actual = to_sorted_pandas(models.classifier_comparison(spark, small))
    assert set(actual.model) == {"logistic", "svm", "network", "bayes"}
    for name, rows in actual.groupby("model"):
        assert area_under_roc(rows.score, rows.beat_index) >= 0.72
        assert (rows.predicted == (rows.score > (0 if name == "svm" else 0.5))).all()


def test_ensemble_classifiers_meet_minimum_auc(spark, small):
    actual = to_sorted_pandas(models.ensemble_classifiers(spark, small))
    for name in ("bagged", "boosted", "stacked"):
        assert actual[name].between(0, 1).all()
        assert area_under_roc(actual[name], actual.beat_index) >= 0.72


def test_saved_scoring_chain(spark, data):
    rows = load_snapshot_rows(data)
    is_train = rows.is_past & rows.beat_index.notna()
    x = rows[FACTORS].where(np.isfinite)
    imputed = x.fillna(x[is_train].mean())
    ratings = pd.get_dummies(rows.rating)[sorted(set(rows.rating[is_train].dropna()))]
    design = np.c_[
        np.ones(len(x)),
        (imputed - imputed[is_train].mean()) / imputed[is_train].std(ddof=0),
        ratings,
    ]
    coefs = np.zeros(design.shape[1])
    penalty = np.diag(np.arange(design.shape[1]) > 0)
    x_train = design[is_train]
    for _ in range(30):
        p = 1 / (1 + np.exp(-x_train @ coefs))
        gradient = x_train.T @ (p - rows.beat_index[is_train]) + penalty @ coefs
        coefs -= np.linalg.solve(
            x_train.T * (p * (1 - p)) @ x_train + penalty, gradient
        )
    expected = rows[["snapshot_id"]].assign(
        n_filled=x.isna().sum(axis=1), probability=1 / (1 + np.exp(-design @ coefs))
    )
    assert_same_rows(
        models.saved_scoring_chain(spark, data), expected[~rows.is_past], atol=1e-4
    )


def test_style_discriminants(spark, data):
    rows = load_snapshot_rows(data, FACTORS).dropna(subset="style")
    test = rows[~rows.is_past]
    classes = {
        style: group[FACTORS] for style, group in rows[rows.is_past].groupby("style")
    }
    scatter = sum(
        (len(group) - 1) * group.cov().fillna(0) for group in classes.values()
    )
    pooled_cov = scatter / (rows.is_past.sum() - len(classes))

    def predict_style(covariance_fn, use_priors):
        scores = {}
        for style, group in classes.items():
            covariance = np.nan_to_num(covariance_fn(group))
            deviations = (test[FACTORS] - group.mean()).to_numpy()
            if np.linalg.matrix_rank(covariance) == 6:
                sq_distances = (
                    deviations @ np.linalg.inv(covariance) * deviations
                ).sum(axis=1)
                scores[style] = (
                    use_priors * np.log(len(group))
                    - (sq_distances + np.linalg.slogdet(covariance)[1]) / 2
                )
        return pd.DataFrame(scores, test.index).idxmax(axis=1)

    expected = test[["snapshot_id", "style"]].assign(
        by_centroid=predict_style(lambda group: np.eye(6), use_priors=False),
        by_linear=predict_style(lambda group: pooled_cov, use_priors=True),
        by_quadratic=predict_style(pd.DataFrame.cov, use_priors=True),
    )
    assert_same_rows(models.style_discriminants(spark, data), expected)


def test_multiclass_style_models_meet_minimum_accuracy(spark, small):
    actual = to_sorted_pandas(models.multiclass_style_models(spark, small))
    assert (
        actual[["one_vs_rest", "one_vs_one", "by_code"]]
        .eq(actual["style"], axis=0)
        .mean()
        >= 0.8
    ).all()


def test_multiclass_classifiers_handle_single_training_row(table):
    df = table([(1.0, "only")], "x double, label string")
    gaussian = Discriminants.fit(df, ["x"], "label")
    ensemble = LogisticEnsemble.fit(df, ["x"], "label")
    actual = df.select(
        gaussian.nearest_centroid(),
        gaussian.linear(),
        gaussian.quadratic(),
        ensemble.predict("by_code"),
    )
    assert tuple(actual.first()) == ("only", None, None, "only")


@pytest.fixture(scope="module")
def curve(spark):
    return spark.range(200).selectExpr(
        "id",
        "id / 100 AS x",
        "pow(id / 100, 2) AS y",
        "1 - 3 * id / 100 AS line",
        "int(id > 80) AS up",
    )


def test_random_search_skips_single_class_training_splits(curve):
    grid = validation.parameter_grid(
        LogisticRegression(maxIter=5), {"regParam": [0.1, 1.0, 10.0]}, draws=2
    )
    splits = validation.fold_splits("fold", 2) | {
        "one class": validation.Split(curve.id < 50, curve.id >= 50)
    }
    trials = validation.run_trials(
        Task(["x"], "up", ["id"]), curve.withColumn("fold", curve.id % 2), grid, splits
    )
    assert [trial.auc for trial in trials.values()] == pytest.approx([1, 1, None] * 2)
    assert validation.mean_validation_auc(trials) == pytest.approx(
        dict.fromkeys(grid, 1)
    )


@pytest.mark.parametrize(
    ("report", "columns"),
    [
        (models.ensemble_return_models, ["bagged", "boosted"]),
        (models.kernel_return_model, ["predicted"]),
        (models.chained_outlook, ["next_return"]),
    ],
    ids=["ensembles", "kernel", "chain"],
)
def test_return_models_outperform_mean_baseline_on_holdout(
    spark, small, report, columns
):
    y_true = (
        load_snapshot_rows(small, [*FACTORS, "next_return"])
        .query("not is_past")
        .set_index("snapshot_id")
        .next_return
    )
    y_pred = (
        to_sorted_pandas(report(spark, small))
        .set_index("snapshot_id")
        .loc[y_true.index, columns]
    )
    assert (y_pred.sub(y_true, axis=0).pow(2).mean() < 0.9 * y_true.var()).all()


def test_grouped_tree_search_selects_params_with_highest_auc(spark, small):
    actual = to_sorted_pandas(models.grouped_tree_search(spark, small), "mean_auc")
    assert len(actual) == 3
    assert list(actual.mean_auc[actual.chosen]) == [actual.mean_auc.max()]
    assert actual.mean_auc.min() > 0.7


def test_model_trained_on_single_class_always_predicts_it(curve):
    model = Task(["x"], "up", ["id"]).fit(
        NaiveBayes(modelType="gaussian"), curve.where("up = 1")
    )
    assert_same_rows(
        with_score(model, curve, "score").select("score").distinct(), [(1.0,)]
    )


def test_transformed_target_is_predicted_on_original_scale(curve):
    model = fit_on_transformed_target(
        Task(["x"], "y", ["id"]), LinearRegression(), curve, "sqrt({})", "pow({}, 2)"
    )
    scored = to_sorted_pandas(with_score(model, curve, "predicted"))
    np.testing.assert_allclose(scored.predicted, scored.y, atol=1e-9)


def test_model_scoring_works_after_session_uses_observation(curve):
    curve.observe(Observation(), F.count("*")).collect()
    model = Task(["x"], "up", ["id"]).fit(LogisticRegression(regParam=0.1), curve)
    assert roc_auc(with_score(model, curve, "score"), "score", "up") == pytest.approx(1)


def test_output_code_is_exhaustive_or_requires_random_bits(table):
    def make_df(n_classes):
        return table(
            [(float(i % n_classes), f"c{i % n_classes:02}") for i in range(60)],
            "x double, label string",
        )

    assert (
        len(
            np.unique(
                LogisticEnsemble.fit(make_df(10), ["x"], "label").contests["by_code"],
                axis=0,
            )
        )
        == 511
    )
    with pytest.raises(ValueError, match="choose a number of random_bits"):
        LogisticEnsemble.fit(make_df(13), ["x"], "label")
    assert (
        len(
            LogisticEnsemble.fit(make_df(13), ["x"], "label", random_bits=20).contests[
                "by_code"
            ]
        )
        == 20
    )


def test_regressor_chain_first_stage_outperforms_mean_baseline_for_upgrades(
    spark, small
):
    rows = load_snapshot_rows(small, FACTORS)
    test = rows.query("not is_past")
    y_pred = to_sorted_pandas(models.chained_outlook(spark, small)).upgrades.to_numpy()
    has_label = test.upgrades.notna()
    assert (
        np.mean((y_pred - test.upgrades)[has_label] ** 2) < 0.95 * test.upgrades.var()
    )


def test_style_forest_classifies_all_five_styles(spark, small, tmp_path):
    actual = to_sorted_pandas(models.style_forest_job(spark, small, str(tmp_path)))
    assert list(actual.snapshot_id) == list(
        load_snapshot_rows(small, FACTORS).query("not is_past").snapshot_id
    )
    labelled = actual.dropna(subset="style")
    styles = sorted(actual["style"].dropna().unique())
    probs = np.stack(labelled.probabilities)
    np.testing.assert_allclose(probs.sum(axis=1), 1)
    assert list(labelled.forest_style) == [
        styles[class_idx] for class_idx in probs.argmax(axis=1)
    ]
    ranks = (
        probs
        >= probs[range(len(labelled)), [*map(styles.index, labelled["style"])]][:, None]
    ).sum(axis=1)
    assert list(labelled.style_rank) == list(
        ranks
    ) and actual.style_rank.count() == len(labelled)
    assert (labelled.forest_style == labelled["style"]).mean() >= 0.85
    assert (labelled.tree_style == labelled["style"]).mean() >= 0.75
    assert pd.read_parquet(tmp_path / "confusion").n.sum() == len(labelled)
    ranking_metrics = pd.read_parquet(tmp_path / "ranking").iloc[0]
    np.testing.assert_allclose(
        ranking_metrics, np.mean([ranks, 1 / ranks, (ranks - 1) / 4], axis=1)
    )


def test_single_style_has_probability_one_and_unseen_style_has_null_rank(
    spark, tmp_path
):
    base_row = {"symbol": "A", **dict.fromkeys(FACTORS, 1.0)}
    rows = [
        dict(base_row, snapshot_id=i, as_of=date(2019 + i, 1, 1), style=name)
        for i, name in enumerate("aab")
    ]
    actual = models.style_forest_job(
        spark, write_tables(tmp_path, factor_snapshots=rows)
    )
    assert_same_rows(
        actual, [(1, "a", "a", "a", [1.0], 1), (2, "b", "a", "a", [1.0], None)]
    )


def test_classification_report_has_unweighted_and_size_weighted_counts(spark, data):
    predictions = to_sorted_pandas(models.style_discriminants(spark, data)).merge(
        load_snapshot_rows(data)[["snapshot_id", "f_size"]]
    )
    expected = []
    for model in ("by_centroid", "by_linear", "by_quadratic"):
        rows = predictions.dropna(subset=model)
        for weighting, weight in {
            "rows": 1.0,
            "size": rows.f_size.clip(lower=0),
        }.items():
            for label in {*rows["style"], *rows[model]}:
                true, pred = rows["style"] == label, rows[model] == label
                counts = [
                    (weight * mask).sum()
                    for mask in (true & pred, ~true & pred, true & ~pred, ~true & ~pred)
                ]
                expected.append((model, weighting, label, *counts))
    actual = models.style_classification_report(spark, data)
    assert_same_rows(
        actual.where("scope = 'class'").drop("scope", "precision", "recall", "f1"),
        expected,
    )
    assert actual.count() == len(expected) + 3 * len({row[:2] for row in expected})
