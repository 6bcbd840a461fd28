"""Model inspection for fitted classifiers: permutation importance and partial dependence."""

from __future__ import annotations

import operator
import re
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeloom.functions.batches import to_list_array, to_matrix
from tapeloom.functions.vectors import literal_array
from tapeloom.ml.estimators import Task, with_forecast, with_score
from tapeloom.ml.passes import fold, vector_of
from tapeloom.ml.trees import (
    Leaf,
    leaf_totals,
    leaves_behind,
    leaves_by_tree,
    meets_all,
    outcomes,
)
from tapeloom.operators.joins import stack
from tapeloom.operators.ordering import with_positions
from tapeloom.operators.sampling import shuffled
from tapeloom.workspace import materialize, repartition_by_keys, create_local_dataframe

IMPORTANCE_SCHEMA = "feature string, n_test bigint, baseline_accuracy double, importance_mean double, importance_std double"

# Upper bound on the floating-point error from summing the same leaf values in a different order.
_ROUNDING_TOLERANCE = 1e-9


def permutation_importance(
    model: PipelineModel, task: Task, rows: DataFrame, n_repeats: int = 5, seed: int = 0
) -> DataFrame:
    """Compute the drop in accuracy when each feature is permuted across all rows.

    Each repeat uses one random permutation to pair every row with a donor row, then substitutes the donor's values
    one feature at a time. This lets all features and repeats share a single join and a single scoring pass.
    """
    features = list(task.features)
    baseline_cols = [*task.key, task.target, "own", "was_right", "chance"]
    is_correct = (F.col("predicted") == F.col(task.target)).cast("int")
    baseline_df = with_forecast(model, rows).withColumnRenamed("probability", "chance")
    baseline_df = materialize(
        baseline_df.withColumns(
            {"own": F.array(*features), "was_right": is_correct}
        ).select(*baseline_cols)
    )
    indexed_df = with_positions(baseline_df, task.key)
    n_rows, accuracy = indexed_df.agg(F.count("*"), F.avg("was_right")).first()

    repeated_df = indexed_df.withColumn(
        "repeat", F.explode(F.sequence(F.lit(0), F.lit(n_repeats - 1)))
    )
    donors_df = repeated_df.select(
        "repeat", F.col("position").alias("donor"), F.col("own").alias("lent")
    )
    join_keys = ["repeat", "position"]
    paired_df = repartition_by_keys(repeated_df, *join_keys).join(
        shuffled(donors_df, ["donor"], seed, ["repeat"]).hint("merge"), join_keys
    )

    feature_indices = _feature_indices_to_score(model, task)
    permuted_cols = {
        name: F.expr(f"if(place = {i}, lent[{i}], own[{i}])")
        for i, name in enumerate(features)
    }
    scored_df = with_forecast(
        model,
        paired_df.withColumn("place", F.explode(feature_indices)).withColumns(
            permuted_cols
        ),
    )
    error_deltas_df = scored_df.groupBy("place", "repeat").agg(
        F.sum(F.col("was_right") - is_correct)
    )

    importances = np.zeros((len(features), n_repeats))
    for feature_idx, repeat, error_delta in error_deltas_df.collect():
        importances[feature_idx, repeat] = error_delta / n_rows
    report = [
        (name, n_rows, accuracy, drops.mean(), drops.std())
        for name, drops in zip(features, importances, strict=True)
    ]
    return create_local_dataframe(rows.sparkSession, report, IMPORTANCE_SCHEMA)


def _feature_indices_to_score(model: PipelineModel, task: Task) -> Column:
    """Return the indices of the features whose permuted value (``lent``) could change the row's prediction.

    Values equal to the original (``own``) are always skipped. For tree models, only the leaves below a split on the
    feature are evaluated, to check whether the predicted probability (``chance``) reaches or crosses 0.5.
    """
    feature_indices = list(range(len(task.features)))
    trees = leaves_by_tree(model, task)
    if not trees:
        return F.filter(
            F.lit(feature_indices), lambda i: F.get("own", i) != F.get("lent", i)
        )
    leaves_by_feature = [
        [leaves for tree in trees if (leaves := leaves_behind(i, tree))]
        for i in feature_indices
    ]
    max_deltas = [
        sum(np.ptp([leaf.value for leaf in leaves]) for leaves in groups)
        for groups in leaves_by_feature
    ]
    leaves_by_feature = [
        [leaf for leaves in groups for leaf in leaves] for groups in leaves_by_feature
    ]

    def find_candidates(
        original_values: pa.Array, permuted_values: pa.Array, probabilities: pa.Array
    ) -> pa.Array:
        original = to_matrix(original_values).astype(float)
        permuted = to_matrix(permuted_values)
        margin = probabilities.to_numpy() - 0.5
        may_flip = np.zeros(original.shape, dtype=bool)
        for i, leaves in enumerate(leaves_by_feature):
            rows = np.flatnonzero(
                (original[:, i] != permuted[:, i])
                & (np.abs(margin) <= max_deltas[i] + _ROUNDING_TOLERANCE)
            )
            if len(rows):
                before, after = original[rows], original[rows]
                after[:, i] = permuted[rows, i]
                old_sum, new_sum = leaf_totals(
                    leaves, np.vstack([before, after])
                ).reshape(2, -1)
                may_flip[rows, i] = (margin[rows] + new_sum - old_sum) * np.sign(
                    margin[rows]
                ) <= _ROUNDING_TOLERANCE
        rows, candidate_indices = np.nonzero(may_flip)
        return to_list_array(rows, candidate_indices.astype(np.int32), len(original))

    return F.arrow_udf(find_candidates, "array<int>")("own", "lent", "chance")


def partial_dependence(
    model: PipelineModel,
    task: Task,
    rows: DataFrame,
    grids: Mapping[str, Sequence[float]],
) -> DataFrame:
    """Compute the mean score over all rows with each feature fixed at each grid value. ``grid_no`` is 1-based."""
    trees = leaves_by_tree(model, task)
    means = (
        _means_by_leaf(trees, task, rows, grids)
        if trees
        else _means_by_scoring(model, task, rows, grids)
    )
    curves = [
        (name, i + 1, float(value), means.get((name, i)))
        for name, grid in grids.items()
        for i, value in enumerate(grid)
    ]
    return create_local_dataframe(
        rows.sparkSession,
        curves,
        "feature string, grid_no int, grid_value double, mean_score double",
    )


def _means_by_leaf(
    trees: list[list[Leaf]],
    task: Task,
    rows: DataFrame,
    grids: Mapping[str, Sequence[float]],
) -> dict[tuple[str, int], float]:
    """Compute partial dependence for a tree model from per-leaf row counts.

    A single pass counts the rows that satisfy each leaf's conditions on the other features. For a given grid value,
    either all or none of those rows reach the leaf.
    """
    leaves = [leaf for tree in trees for leaf in tree]
    feature_indices = [list(task.features).index(name) for name in grids]
    other_conditions = [
        [cond for cond in leaf.conditions if cond.feature != i]
        for i in feature_indices
        for leaf in leaves
    ]

    def count_leaf_rows(block: pa.Table) -> np.ndarray:
        masks = outcomes(leaves, to_matrix(block["vector"]))
        return np.array(
            [
                len(block),
                *(
                    np.count_nonzero(meets_all(conds, masks, len(block)))
                    for conds in other_conditions
                ),
            ]
        )

    counts = fold(
        rows.select(vector_of(task.features).alias("vector")),
        count_leaf_rows,
        operator.add,
    )
    means = {}
    if counts is None:
        return means
    for name, feature_idx, weights in zip(
        grids,
        feature_indices,
        counts[1:].reshape(-1, len(leaves)) / counts[0],
        strict=True,
    ):
        grid = np.asarray(grids[name])
        feature_conditions = [
            [cond for cond in leaf.conditions if cond.feature == feature_idx]
            for leaf in leaves
        ]
        masks = {
            cond: cond.holds(grid) for conds in feature_conditions for cond in conds
        }
        terms = zip(leaves, weights, feature_conditions, strict=True)
        curve = sum(
            leaf.value * weight * meets_all(conds, masks, len(grid))
            for leaf, weight, conds in terms
        )
        means |= {(name, i): mean for i, mean in enumerate(curve.tolist())}
    return means


def _means_by_scoring(
    model: PipelineModel,
    task: Task,
    rows: DataFrame,
    grids: Mapping[str, Sequence[float]],
) -> dict[tuple[str, int], float | None]:
    representatives = {
        name: _representative_grid_values(model, list(task.features).index(name), grid)
        for name, grid in grids.items()
    }
    features_df = repartition_by_keys(rows, *task.key).select(*task.features)
    grid_dfs = {
        name: features_df.withColumn(
            name, F.explode(literal_array(np.unique(values)))
        ).withColumn("value", F.col(name))
        for name, values in representatives.items()
    }
    mean_scores_df = (
        with_score(model, stack(grid_dfs, "feature"), "score")
        .groupBy("feature", "value")
        .avg("score")
    )
    means = {(name, value): mean for name, value, mean in mean_scores_df.collect()}
    return {
        (name, i): means.get((name, value))
        for name in grids
        for i, value in enumerate(representatives[name])
    }


def _representative_grid_values(
    model: PipelineModel, feature_idx: int, grid: Sequence[float]
) -> np.ndarray:
    """Map each grid value to the first grid value that the model treats as equivalent.

    Tree predictions are constant between split thresholds, so even a fine grid needs few evaluations.
    """
    debug_string = getattr(model.stages[-1], "toDebugString", None)
    if debug_string is None:
        return np.asarray(grid)
    thresholds = sorted(
        map(float, re.findall(rf"If \(feature {feature_idx} <= (\S+)\)", debug_string))
    )
    _, first_indices, inverse = np.unique(
        np.searchsorted(thresholds, grid), return_index=True, return_inverse=True
    )
    return np.asarray(grid)[first_indices][inverse]
