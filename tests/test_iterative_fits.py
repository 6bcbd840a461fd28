"""Test that the training data's query plan is truncated before an iterative estimator is fitted."""

import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.regression import GBTRegressor

from tapeloom.ml.estimators import Task


@pytest.mark.parametrize("kind", [GBTRegressor, GBTClassifier])
def test_gbt_fit_receives_all_rows_in_key_order_with_truncated_plan(
    spark, monkeypatch, kind
):
    df = spark.range(50).selectExpr("-id AS key", "id AS x", "int(id > 20) AS y")
    original_fit = kind._fit
    calls = []

    def spy_fit(estimator, train):
        calls.append(
            (
                train._jdf.queryExecution().analyzed().nodeName(),
                [row.features[0] for row in train.collect()],
            )
        )
        return original_fit(estimator, train)

    monkeypatch.setattr(kind, "_fit", spy_fit)
    Task(["x"], "y", ["key"]).fit(kind(maxIter=2, maxDepth=1), df)
    assert calls == [("LogicalRDD", list(range(49, -1, -1)))]
