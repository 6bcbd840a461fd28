"""Models that predict returns, upgrades and investment styles from company factors."""

from __future__ import annotations

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    LinearSVC,
    LogisticRegression,
    MultilayerPerceptronClassifier,
    NaiveBayes,
    RandomForestClassifier,
)
from pyspark.ml.regression import (
    DecisionTreeRegressor,
    GBTRegressor,
    RandomForestRegressor,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeloom.functions.numeric import all_finite
from tapeloom.functions.text import ordinal_encode
from tapeloom.functions.vectors import dot
from tapeloom.ml import glm, linear, metrics, validation
from tapeloom.ml.chains import fit_scoring_pipeline
from tapeloom.ml.empty import empty_if_unfittable
from tapeloom.ml.ensembles import (
    Bagging,
    BoostedRegressors,
    BoostedStumps,
    MultiOutput,
    Stacking,
)
from tapeloom.ml.estimators import (
    Task,
    decision_tree,
    fit_multiclass_classifier,
    random_forest,
    with_predicted_class,
    with_score,
)
from tapeloom.ml.multiclass import LogisticEnsemble, Discriminants
from tapeloom.ml.passes import Moments, moments, vector_of
from tapeloom.ml.projections import landmark_features
from tapeloom.ml.scaling import Scaler
from tapeloom.operators.joins import stack
from tapeloom.operators.sampling import group_folds, with_key_folds
from tapeloom.plans.snapshots import FACTORS, split_train_test, load_snapshots
from tapeloom.workspace import (
    map_concurrently,
    materialize,
    run_concurrently,
    write_small_table,
    new_scratch_path,
    create_local_dataframe,
)

RETURN_TASK = Task(FACTORS, "next_return", ["snapshot_id"])
BEAT_INDEX_TASK = Task(FACTORS, "beat_index", ["snapshot_id"])
STYLE_TASK = Task(FACTORS, "style", ["snapshot_id"])


def _load_return_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_snapshots(spark, data_dir, [*FACTORS, "next_return"])


def _return_moments(spark: SparkSession, data_dir: str) -> Moments | None:
    return moments(
        _load_return_snapshots(spark, data_dir), vector_of([*FACTORS, "next_return"])
    )


def _load_outcome_split(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return split_train_test(
        load_snapshots(spark, data_dir, FACTORS).filter(F.col("beat_index").isin(0, 1))
    )


def _load_style_split(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return split_train_test(
        load_snapshots(spark, data_dir, FACTORS).dropna(subset="style")
    )


def _coefficient_table(spark: SparkSession, **models: np.ndarray | None) -> DataFrame:
    """Build a coefficient table with one row per term and one column per model, null if the model has no solution."""
    terms = ["intercept", *FACTORS]
    columns = [
        [None] * len(terms) if coefs is None else coefs.tolist()
        for coefs in models.values()
    ]
    schema = ", ".join(["term string", *(f"{name} double" for name in models)])
    return create_local_dataframe(spark, zip(terms, *columns, strict=True), schema)


def linear_return_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit OLS, ridge, lasso and elastic net regressions of the next return on the factors in a single pass."""
    stats = _return_moments(spark, data_dir)
    if stats is None:
        return _coefficient_table(
            spark, plain=None, ridge=None, lasso=None, elastic_net=None
        )
    return _coefficient_table(
        spark,
        plain=linear.least_squares(stats) if linear.is_identified(stats) else None,
        ridge=linear.least_squares(stats, penalty=1.0),
        lasso=linear.elastic_net(stats, absolute=0.002),
        elastic_net=linear.elastic_net(stats, absolute=0.001, squared=0.0005),
    )


def sparse_bayesian_return_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a three-factor matching pursuit model and a Bayesian ridge model of the next return."""
    stats = _return_moments(spark, data_dir)
    if stats is None:
        return _coefficient_table(spark, pursuit=None, bayesian=None)
    return _coefficient_table(
        spark,
        pursuit=linear.matching_pursuit(stats, 3),
        bayesian=linear.bayesian_ridge(stats),
    )


def robust_return_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit Huber and RANSAC return regressions, which are robust to outliers such as takeover price jumps."""
    df = _load_return_snapshots(spark, data_dir)
    if df.isEmpty():
        return _coefficient_table(spark, huber=None, consensus=None)
    huber, ransac = run_concurrently(
        spark,
        lambda: glm.fit_huber(df, FACTORS, RETURN_TASK.target),
        lambda: glm.fit_ransac(df, FACTORS, RETURN_TASK.target, RETURN_TASK.key),
    )
    return _coefficient_table(spark, huber=huber, consensus=ransac)


def upgrade_count_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit Poisson and Tweedie regressions of next month's analyst upgrade count."""
    df = load_snapshots(spark, data_dir, FACTORS).filter(F.col("upgrades") >= 0)
    coefs = glm.fit_tweedie(df, FACTORS, "upgrades", powers=[1, 1.5])
    poisson, tweedie = (None, None) if coefs is None else coefs
    return _coefficient_table(spark, poisson=poisson, tweedie=tweedie)


@empty_if_unfittable(
    "snapshot_id bigint, next_return double, baseline double, tree double, forest double, boosted double"
)
def tree_return_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict test-set returns with a decision tree, a random forest and gradient-boosted trees.

    The baseline is the mean return of the training set.
    """
    train, test = split_train_test(_load_return_snapshots(spark, data_dir))
    estimators = {
        "tree": DecisionTreeRegressor(maxDepth=3, seed=0),
        "forest": RandomForestRegressor(
            numTrees=100, maxDepth=3, featureSubsetStrategy="all", seed=0
        ),
        "boosted": GBTRegressor(
            maxIter=100, maxDepth=3, stepSize=0.1, minInstancesPerNode=20, seed=0
        ),
    }
    models = map_concurrently(
        spark, lambda estimator: RETURN_TASK.fit(estimator, train), estimators.values()
    )
    test = test.withColumn(
        "baseline", F.lit(train.agg(F.avg("next_return")).first()[0])
    )
    for name, model in zip(estimators, models, strict=True):
        test = with_score(model, test, name)
    return test.select("snapshot_id", "next_return", "baseline", *estimators)


@empty_if_unfittable(
    "snapshot_id bigint, next_return double, bagged double, boosted double"
)
def ensemble_return_models(
    spark: SparkSession, data_dir: str, n_boosted: int = 50
) -> DataFrame:
    """Predict test-set returns with ten bagged trees and with an AdaBoost ensemble of up to ``n_boosted`` trees."""
    train, test = split_train_test(_load_return_snapshots(spark, data_dir))
    tree = DecisionTreeRegressor(maxDepth=3, minInstancesPerNode=20, seed=0)
    bagged, boosted = run_concurrently(
        spark,
        lambda: Bagging.fit(RETURN_TASK, tree, train),
        lambda: BoostedRegressors.fit(RETURN_TASK, tree, train, n_boosted),
    )
    scored = boosted.with_score(bagged.with_score(test, "bagged"), "boosted")
    return scored.select("snapshot_id", "next_return", "bagged", "boosted")


@empty_if_unfittable("snapshot_id bigint, upgrades double, next_return double")
def chained_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the test set with a regressor chain: predict upgrades, then returns from the factors and those upgrades."""
    raw_train, test = split_train_test(load_snapshots(spark, data_dir, FACTORS))
    forest = RandomForestRegressor(
        numTrees=30, maxDepth=4, featureSubsetStrategy="all", seed=0
    )
    train = raw_train.filter(all_finite(["upgrades", "next_return"]))
    chain = MultiOutput.fit(
        Task(FACTORS, "upgrades", RETURN_TASK.key),
        ["next_return"],
        forest,
        train,
        chained=True,
    )
    return chain.predict(test).select("snapshot_id", "upgrades", "next_return")


def grouped_tree_search(
    spark: SparkSession, data_dir: str, n_candidates: int = 3, n_folds: int = 3
) -> DataFrame:
    """Run a random search over decision tree hyperparameters, with cross-validation grouped by company."""
    train, _ = _load_outcome_split(spark, data_dir)
    df = materialize(
        with_key_folds(train.drop("exposures"), group_folds(train, "symbol", n_folds))
    )
    param_grid = {"maxDepth": [2, 4, 6], "minInstancesPerNode": [5, 50]}
    trees = validation.parameter_grid(decision_tree(), param_grid, n_candidates)
    mean_aucs = validation.mean_validation_auc(
        validation.run_trials(
            BEAT_INDEX_TASK, df, trees, validation.fold_splits("fold", n_folds)
        )
    )
    report = [
        (*params, auc, params == max(mean_aucs, key=mean_aucs.get))
        for params, auc in mean_aucs.items()
    ]
    return create_local_dataframe(
        spark,
        report,
        "max_depth int, min_leaf_rows int, mean_auc double, chosen boolean",
    )


@empty_if_unfittable("snapshot_id bigint, next_return double, predicted double")
def kernel_return_model(
    spark: SparkSession, data_dir: str, n_landmarks: int = 60
) -> DataFrame:
    """Predict test-set returns with approximate kernel ridge regression on similarities to landmark rows."""
    train, test = split_train_test(_load_return_snapshots(spark, data_dir))
    scaler = Scaler.fit(train, FACTORS, "standard")
    train, test = (
        scaler.transform(df).withColumn("point", vector_of(FACTORS))
        for df in (train, test)
    )
    similarities = landmark_features(train, "point", n_landmarks, gamma=0.05)
    stats = moments(train, F.array_append(similarities, F.col("next_return")))
    intercept, *slopes = linear.least_squares(stats, penalty=0.1).tolist()
    predicted = (dot("similarities", slopes) + intercept).alias("predicted")
    return test.withColumn("similarities", similarities).select(
        "snapshot_id", "next_return", predicted
    )


@empty_if_unfittable(
    "model string, snapshot_id bigint, beat_index int, score double, predicted int"
)
def classifier_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict ``beat_index`` with four standard classifiers on the same standardised test set."""
    train, test = _load_outcome_split(spark, data_dir)
    train, test = map(Scaler.fit(train, FACTORS, "standard").transform, (train, test))
    estimators = {
        "logistic": LogisticRegression(regParam=1e-4),
        "svm": LinearSVC(regParam=1e-2, maxIter=30, tol=1e-4),
        "network": MultilayerPerceptronClassifier(
            layers=[len(FACTORS), 8, 2], maxIter=40, seed=0
        ),
        "bayes": NaiveBayes(modelType="gaussian"),
    }

    def fit_and_predict(name: str) -> DataFrame:
        scored = with_score(BEAT_INDEX_TASK.fit(estimators[name], train), test, "score")
        predicted = (
            (F.col("score") > (0.0 if name == "svm" else 0.5))
            .cast("int")
            .alias("predicted")
        )
        return scored.select(
            F.lit(name).alias("model"), "snapshot_id", "beat_index", "score", predicted
        )

    return stack(map_concurrently(spark, fit_and_predict, estimators))


@empty_if_unfittable("snapshot_id bigint, n_filled int, probability double")
def saved_scoring_chain(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save a fitted pipeline to ``<output>/chain``, reload it and score raw test rows, including incomplete ones."""
    path = f"{output or new_scratch_path(spark, 'scoring')}/chain"
    train, test = split_train_test(load_snapshots(spark, data_dir))
    fit_scoring_pipeline(
        BEAT_INDEX_TASK, ["rating"], train.filter(F.col("beat_index").isin(0, 1))
    ).save(path)
    scored = with_score(PipelineModel.load(path), test, "probability", "n_filled")
    return scored.select("snapshot_id", "n_filled", "probability")


@empty_if_unfittable(
    "snapshot_id bigint, beat_index int, bagged double, boosted double, stacked double"
)
def ensemble_classifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score ``beat_index`` with bagged trees, boosted stumps and a stacked tree and logistic regression ensemble."""
    train, test = _load_outcome_split(spark, data_dir)
    # A random forest using all features at each split is equivalent to bagging, and its trees share training passes.
    bagged_trees = random_forest(n_trees=10, features="all")
    tree = decision_tree()
    logistic = LogisticRegression(regParam=1e-4, tol=1e-4)
    bagged, boosted, stacked = run_concurrently(
        spark,
        lambda: BEAT_INDEX_TASK.fit(bagged_trees, train),
        lambda: BoostedStumps.fit(BEAT_INDEX_TASK, train),
        lambda: Stacking.fit(BEAT_INDEX_TASK, [tree, logistic], logistic, train),
    )
    scored = stacked.with_score(with_score(bagged, test, "bagged"), "stacked")
    return scored.select(
        "snapshot_id",
        "beat_index",
        "bagged",
        boosted.vote_share().alias("boosted"),
        "stacked",
    )


def style_discriminants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict test-set styles with a nearest centroid classifier and linear and quadratic discriminant analysis."""
    train, test = _load_style_split(spark, data_dir)
    model = Discriminants.fit(train, FACTORS, "style")
    return test.select(
        "snapshot_id",
        "style",
        model.nearest_centroid().alias("by_centroid"),
        model.linear().alias("by_linear"),
        model.quadratic().alias("by_quadratic"),
    )


def multiclass_style_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict test-set styles with one-vs-rest, one-vs-one and output-code ensembles of binary classifiers."""
    train, test = _load_style_split(spark, data_dir)
    ensemble = LogisticEnsemble.fit(train, FACTORS, "style")
    strategies = ("one_vs_rest", "one_vs_one", "by_code")
    return test.select(
        "snapshot_id",
        "style",
        *[ensemble.predict(strategy).alias(strategy) for strategy in strategies],
    )


def style_classification_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report unweighted and size-weighted per-style metrics for each :func:`style_discriminants` model.

    The confusion matrices are saved to ``<output>/confusion``.
    """
    sizes = load_snapshots(spark, data_dir).select(
        "snapshot_id", F.greatest("f_size", F.lit(0.0)).alias("size")
    )
    predictions = (
        style_discriminants(spark, data_dir)
        .join(sizes, "snapshot_id")
        .drop("snapshot_id")
    )
    predictions = predictions.unpivot(
        ["style", "size"], None, "model", "predicted"
    ).withColumn("rows", F.lit(1.0))
    weighted = predictions.unpivot(
        ["style", "model", "predicted"], ["rows", "size"], "weighting", "weight"
    )
    group_cols = ["model", "weighting"]
    confusion = materialize(
        metrics.confusion_counts(weighted, "style", "predicted", group_cols, "weight")
    ).dropna()
    write_small_table(
        confusion, f"{output or new_scratch_path(spark, 'scorecard')}/confusion"
    )
    return metrics.scorecard(
        materialize(metrics.label_counts(confusion, "style", "predicted", group_cols)),
        group_cols,
    )


@empty_if_unfittable(
    "snapshot_id bigint, style string, tree_style string, forest_style string, probabilities array<double>, "
    "style_rank int"
)
def style_forest_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict test-set styles with a decision tree and a random forest.

    Class probabilities are in sorted label order and come from the model saved to ``<output>/forest``. Its
    ``confusion`` matrix and ``ranking`` metrics on the labelled rows are saved alongside it.
    """
    output = output or new_scratch_path(spark, "style-forest")
    df = load_snapshots(spark, data_dir, FACTORS).select(
        "snapshot_id", "as_of", "style", *FACTORS
    )
    train, test = split_train_test(df)
    classifiers = [
        DecisionTreeClassifier(maxDepth=3, seed=0),
        RandomForestClassifier(numTrees=100, maxDepth=3, seed=0),
    ]
    tree, forest = map_concurrently(
        spark,
        lambda clf: fit_multiclass_classifier(STYLE_TASK, clf, train.dropna()),
        classifiers,
    )
    forest.save(f"{output}/forest")
    forest = PipelineModel.load(f"{output}/forest")
    styles = forest.stages[-1].getLabels()

    scored = with_predicted_class(
        forest,
        with_predicted_class(tree, test, "tree_style"),
        "forest_style",
        "probabilities",
    )
    true_class_prob = F.get("probabilities", ordinal_encode("style", styles))
    rank = F.when(
        true_class_prob.isNotNull(),
        F.size(F.filter("probabilities", lambda prob: prob >= true_class_prob)),
    )
    scored = materialize(scored.drop("as_of", *FACTORS).withColumn("style_rank", rank))

    labelled = scored.dropna(subset="style")
    write_small_table(
        metrics.confusion_counts(labelled, "style", "forest_style"),
        f"{output}/confusion",
    )
    class_probs = labelled.dropna().select(
        "snapshot_id", "style", F.posexplode("probabilities").alias("no", "chance")
    )
    class_probs = class_probs.withColumn(
        "is_own", (F.col("no") == ordinal_encode("style", styles)).cast("int")
    )
    ranking = metrics.label_ranking(
        class_probs, ["snapshot_id"], "chance", "is_own"
    ).drop("snapshot_id")
    write_small_table(
        ranking.agg(*[F.avg(name).alias(name) for name in ranking.columns]),
        f"{output}/ranking",
    )
    return scored
