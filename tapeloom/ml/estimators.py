"""Fitting and scoring MLlib models on plain feature columns."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import nullcontext
from dataclasses import dataclass, replace

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.classification import Classifier, GBTClassifier
from pyspark.ml.feature import IndexToString, SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import (
    DecisionTreeRegressor,
    GBTRegressor,
    RandomForestRegressor,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeloom.functions.text import ordinal_encode
from tapeloom.ml.empty import TooFewRows
from tapeloom.operators.reshape import distinct_levels
from tapeloom.workspace import (
    cached,
    materialize,
    get_checkpoint_root,
    repartition_by_keys,
)


@dataclass(frozen=True)
class Task:
    """A supervised task predicting ``target`` from ``features``. ``key`` identifies rows; class indices start at 0."""

    features: Sequence[str]
    target: str
    key: Sequence[str]
    n_classes: int = 2

    def fit(
        self, estimator: Estimator, train_df: DataFrame, weight_col: str | None = None
    ) -> PipelineModel:
        """Fit a classifier or regressor. With no features or a constant target, the model predicts the target mean.

        MLlib's random sampling depends on partitioning and row order, so rows are first repartitioned and sorted by
        key. This makes the fit deterministic for a given seed, even when tasks are retried.
        """
        target_aggs = [agg(self.target) for agg in (F.min, F.max, F.avg)]
        n_rows, target_min, target_max, target_mean = train_df.agg(
            F.count("*"), *target_aggs
        ).first()
        if not n_rows:
            raise TooFewRows("there are no rows to fit on")
        if target_min == target_max or not self.features:
            constant = float(min(max(target_mean, target_min), target_max))
            return PipelineModel(
                [
                    SQLTransformer(
                        statement=f"SELECT *, {constant!r}D AS prediction FROM __THIS__"
                    )
                ]
            )
        get_checkpoint_root(train_df.sparkSession)
        assembler = VectorAssembler(inputCols=list(self.features), outputCol="features")
        # Declaring the class count in the label metadata saves MLlib a pass over the data.
        class_metadata = {"ml_attr": {"type": "nominal", "num_vals": self.n_classes}}
        metadata = class_metadata if isinstance(estimator, Classifier) else {}
        label = F.col(self.target).cast("double").alias("label", metadata=metadata)
        sorted_df = repartition_by_keys(
            train_df, *self.key, n_rows=n_rows
        ).sortWithinPartitions(*self.key)
        assembled = assembler.transform(sorted_df).select(
            "features", label, *filter(None, [weight_col])
        )
        # Boosting makes hundreds of passes, and in each one every task reports metrics for the whole upstream plan.
        # Caching retains that lineage, whereas checkpointing truncates it.
        is_boosting = isinstance(estimator, GBTClassifier | GBTRegressor)
        with (
            nullcontext(materialize(assembled)) if is_boosting else cached(assembled)
        ) as persisted:
            model = estimator.fit(
                persisted, {estimator.weightCol: weight_col} if weight_col else None
            )
        # The training summary references the session, which is not serialisable once an ``Observation`` has been used.
        if getattr(model, "hasSummary", False):
            model._java_obj.setSummary(train_df.sparkSession._jvm.scala.Option.empty())
        return PipelineModel([assembler, model])


def fit_multiclass_classifier(
    task: Task, classifier: Classifier, train_df: DataFrame
) -> PipelineModel:
    """Fit a classifier on any number of string class labels. The last pipeline stage stores the sorted labels."""
    classes = distinct_levels(train_df, task.target)
    encoded = train_df.withColumn(task.target, ordinal_encode(task.target, classes))
    model = replace(task, n_classes=len(classes)).fit(classifier, encoded)
    return PipelineModel(
        [
            *model.stages,
            IndexToString(inputCol="prediction", outputCol="class", labels=classes),
        ]
    )


def with_predicted_class(
    model: PipelineModel, rows: DataFrame, output_col: str, probs_col: str | None = None
) -> DataFrame:
    """Add the class predicted by a :func:`fit_multiclass_classifier` model and, optionally, all class probabilities."""
    scored = model.transform(rows)
    probs = (
        vector_to_array(F.col("probability"))
        if "probability" in scored.columns
        else F.array(F.lit(1.0))
    )
    return scored.select(
        *rows.columns,
        F.col("class").alias(output_col),
        *([probs.alias(probs_col)] if probs_col else []),
    )


def with_score(
    model: PipelineModel, rows: DataFrame, output_col: str, *extra_cols: str
) -> DataFrame:
    """Add the class 1 probability, falling back to the class 1 margin or, for a regressor, the prediction.

    Other columns produced by the pipeline are dropped unless listed in ``extra_cols``.
    """
    scored = model.transform(rows)
    vector_cols = [
        column
        for column in ("probability", "rawPrediction")
        if column in scored.columns
    ]
    score = (
        vector_to_array(F.col(vector_cols[0]))[1]
        if vector_cols
        else F.col("prediction")
    )
    return scored.select(*rows.columns, *extra_cols, score.alias(output_col))


def with_forecast(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Add the class 1 ``probability`` and a ``predicted`` label that is 1 where the probability exceeds 0.5."""
    return with_score(model, rows, "probability").withColumn(
        "predicted", (F.col("probability") > 0.5).cast("int")
    )


def random_forest(
    max_depth: int = 3, n_trees: int = 100, seed: int = 0, features: str = "sqrt"
) -> Estimator:
    """Create a random forest for binary classification that predicts the mean class 1 fraction across trees.

    MLlib's tree classifiers prune sibling leaves that predict the same class. With a label as rare as a 2% move,
    nearly every leaf predicts 0, so whole trees collapse to their roots and every row gets the same probability. On a
    0/1 target the variance is half the Gini impurity and a leaf's mean is its class 1 fraction, so regression trees
    make the same splits without pruning them.
    """
    return RandomForestRegressor(
        numTrees=n_trees, maxDepth=max_depth, seed=seed, featureSubsetStrategy=features
    )


def decision_tree(max_depth: int = 3, seed: int = 0) -> Estimator:
    """Create a regression tree for a numeric or binary target. See :func:`random_forest` for the rationale."""
    return DecisionTreeRegressor(maxDepth=max_depth, seed=seed)


def boosted_trees(
    n_trees: int = 50, max_depth: int = 3, learning_rate: float = 0.1, seed: int = 0
) -> GBTClassifier:
    """Create a gradient-boosted tree classifier for a binary target."""
    return GBTClassifier(
        maxIter=n_trees, maxDepth=max_depth, stepSize=learning_rate, seed=seed
    )
