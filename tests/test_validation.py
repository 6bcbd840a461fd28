"""Tests that hyperparameter trials reuse fitted models where possible and match independent fits."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tapeloom.ml.estimators import Task, random_forest, with_score
from tapeloom.ml.validation import Split, run_trials
from tests.support import area_under_roc, to_sorted_pandas

TASK = Task(["a", "b", "c", "d"], "y", ["id"])


@pytest.fixture(scope="module")
def rows(table):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(600, 4))
    y = x[:, 0] + x[:, 1] * x[:, 2] + rng.normal(size=600) > 1
    schema = "id int, a double, b double, c double, d double, y int"
    return table([(i, *x[i].tolist(), int(y[i])) for i in range(600)], schema)


def test_fit_is_reused_only_for_forests_differing_solely_in_depth(rows, monkeypatch):
    forests = {
        (depth, seed): random_forest(depth, seed=seed)
        for depth, seed in [(2, 0), (5, 0), (3, 0), (3, 1)]
    }
    split = Split(F.col("id") < 400, F.col("id") >= 400)
    original_fit = Task.fit
    fit_calls = []

    def fit_spy(task, forest, train_df):
        fit_calls.append((forest.getMaxDepth(), forest.getSeed()))
        return original_fit(task, forest, train_df)

    monkeypatch.setattr(Task, "fit", fit_spy)
    trials = run_trials(TASK, rows, forests, {"only": split}, score_fit=True)
    assert sorted(fit_calls) == [(3, 1), (5, 0)]
    assert list(trials) == [(name, "only") for name in forests]
    for forest, trial in zip(forests.values(), trials.values(), strict=True):
        scored = to_sorted_pandas(
            with_score(
                original_fit(TASK, forest, rows.where(split.fit)), rows, "score"
            ),
            "id",
        )
        expected = [
            area_under_roc(subset.score, subset.y)
            for subset in (scored[:400], scored[400:])
        ]
        assert [trial.fit_auc, trial.auc] == pytest.approx(expected, abs=1e-12)
