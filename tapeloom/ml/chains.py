"""End-to-end preprocessing and scoring as one MLlib pipeline. Only built-in stages are used, so it loads anywhere."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeloom.ml.empty import count_training_rows
from tapeloom.ml.estimators import Task
from tapeloom.ml.linear import least_squares
from tapeloom.ml.passes import moments
from tapeloom.ml.scaling import Scaler, column_statistics
from tapeloom.operators.reshape import distinct_levels


def fit_scoring_pipeline(
    task: Task,
    categorical_columns: Sequence[str],
    train: DataFrame,
    penalty: float = 1.0,
) -> PipelineModel:
    """Fit a pipeline of mean imputation, standardization, one-hot encoding and logistic regression.

    The pipeline takes raw rows and adds ``n_filled`` and ``probability``. Null and unseen categories are encoded as all
    zeros. The fit minimizes the summed log loss plus ``penalty`` times half the sum of squared coefficients.
    """
    means = {
        name: stats.mean
        for name, stats in column_statistics(train, task.features).items()
    }
    is_finite = {name: f"abs(`{name}`) < double('inf')" for name in task.features}
    imputed = {
        f"{name}_filled": f"if({cond}, `{name}`, {means.get(name, 0.0)!r}D)"
        for name, cond in is_finite.items()
    }
    indicators = {
        f"{name}_is{i}": f"double(`{name}` <=> string(x'{level.encode().hex()}'))"
        for name in categorical_columns
        for i, level in enumerate(distinct_levels(train, name))
    }
    derived = (
        imputed
        | indicators
        | {"n_filled": " + ".join(f"if({cond}, 0, 1)" for cond in is_finite.values())}
    )
    select_list = ", ".join(
        f"{expression} AS `{name}`" for name, expression in derived.items()
    )
    preprocessor = SQLTransformer(statement=f"SELECT *, {select_list} FROM __THIS__")
    preprocessed = preprocessor.transform(train)
    scaler = Scaler.fit(preprocessed, list(imputed), "standard").as_stage("_scaled")

    classifier = LogisticRegression(
        regParam=penalty / count_training_rows(train),
        standardization=False,
        tol=1e-9,
        maxIter=500,
    )
    feature_columns = [*(f"{name}_scaled" for name in imputed), *indicators]
    model = Task(feature_columns, task.target, task.key).fit(
        classifier, scaler.transform(preprocessed)
    )
    return PipelineModel([preprocessor, scaler, *model.stages])


class Ridge(Estimator):
    """Single-pass ridge regression, minimizing the squared residuals plus ``penalty`` times the squared coefficients.

    Unlike in MLlib, the penalty does not depend on the target's variance, and constant features are handled safely.
    """

    def __init__(self, features: Sequence[str], penalty: float = 1.0):
        super().__init__()
        self.features, self.penalty = features, penalty

    def _fit(self, dataset: DataFrame) -> SQLTransformer:
        summary = moments(
            dataset, F.array_append(vector_to_array(F.col("features")), F.col("label"))
        )
        intercept, *coefs = least_squares(summary, self.penalty).tolist()
        terms = "".join(
            f" + {coef!r}D * `{name}`"
            for name, coef in zip(self.features, coefs, strict=True)
        )
        return SQLTransformer(
            statement=f"SELECT *, {intercept!r}D{terms} AS prediction FROM __THIS__"
        )


def fit_on_transformed_target(
    task: Task,
    regressor: Estimator,
    train: DataFrame,
    transform_sql: str,
    inverse_sql: str,
) -> PipelineModel:
    """Fit a regressor on a transformed target and return a pipeline that predicts on the original scale.

    ``transform_sql`` and ``inverse_sql`` are SQL templates with a ``{}`` placeholder for the value, such as
    ``log1p({})`` and ``expm1({})``. The regressor's raw output is kept as ``transformed_prediction``.
    """
    model = task.fit(
        regressor,
        train.withColumn(task.target, F.expr(transform_sql.format(f"`{task.target}`"))),
    )
    select_list = f"prediction AS transformed_prediction, {inverse_sql.format('prediction')} AS prediction"
    inverse_stage = SQLTransformer(
        statement=f"SELECT * EXCEPT (prediction), {select_list} FROM __THIS__"
    )
    return PipelineModel([*model.stages, inverse_stage])
