"""Test positions, running aggregates, ranks and quantiles with a null key and a hot key that spans many slices."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tapeloom.operators import ordering, quantiles
from tapeloom.operators.ordering import RunningAggregate
from tests.support import assert_same_rows, column


@pytest.fixture(scope="module")
def skewed():
    rng = np.random.default_rng(2)
    keys = rng.choice(
        np.array(["hot", None, "b", "c"], dtype=object), 500, p=[0.6, 0.3, 0.09, 0.01]
    )
    return pd.DataFrame(
        {"key": keys, "id": range(500), "x": rng.integers(1, 40, 500) / 4}
    )


def group_by_key(pdf):
    return pdf.groupby("key", dropna=False)


def test_positions_are_consecutive_within_each_group(spark, skewed):
    actual = ordering.with_positions(
        spark.createDataFrame(skewed), [F.desc("x"), "id"], ["key"], size="n"
    )
    ordered = skewed.sort_values(["x", "id"], ascending=[False, True])
    assert_same_rows(
        actual,
        ordered.assign(
            position=group_by_key(ordered).cumcount(),
            n=group_by_key(ordered).x.transform("size"),
        ),
    )


@pytest.mark.parametrize("natural_slices", [False, True])
def test_running_aggregates_accumulate_across_slices(spark, skewed, natural_slices):
    aggs = {
        "before": RunningAggregate(F.sum, "x", "before"),
        "peak": RunningAggregate(F.max, "x"),
        "floor": RunningAggregate(F.min, "x", "from"),
        "total": RunningAggregate(F.sum, "x", "all"),
    }
    slice_id = F.floor(F.col("id") / 7) if natural_slices else None
    expected = skewed.assign(
        before=group_by_key(skewed).x.cumsum() - skewed.x,
        peak=group_by_key(skewed).x.cummax(),
        floor=group_by_key(skewed[::-1]).x.cummin(),
        total=group_by_key(skewed).x.transform("sum"),
    )
    assert_same_rows(
        ordering.with_running(
            spark.createDataFrame(skewed), ["key"], ["id"], aggs, slice_id
        ),
        expected,
    )


def test_slice_rows_and_sort_rows(spark, table, skewed):
    df = spark.createDataFrame(skewed)
    assert_same_rows(
        ordering.slice_rows(df, ["id"], -7, by=["key"]), group_by_key(skewed).tail(7)
    )
    assert_same_rows(ordering.slice_rows(df, ["id"], 10, -480), skewed[10:20])
    unsorted_df = table([(1.0,), (None,), (2.0,)], "x double")
    assert [
        row.x for row in ordering.sort_rows(unsorted_df, {"x": False}).collect()
    ] == [2, 1, None]


def test_ranks_average_ties_and_skip_nulls(table):
    values = [1.0, 3.0, 4.0, 2.0, None, 2.0, 1.0, 5.0, None, 3.0]
    ranked = quantiles.with_ranks(
        table(list(enumerate(values)), "id int, x double"), "x"
    )
    assert column(ranked, "average_rank") == [
        1.5,
        5.5,
        7,
        3.5,
        None,
        3.5,
        1.5,
        8,
        None,
        5.5,
    ]
    assert column(ranked, "dense_rank") == [1, 3, 4, 2, None, 2, 1, 5, None, 3]


@pytest.mark.parametrize(
    "reading", ["linear", "lower", "higher", "midpoint", "nearest"]
)
def test_quantiles_match_numpy(spark, skewed, reading):
    probs = [0, 0.125, 0.5, 0.75, 1]
    pdf = skewed.assign(x=skewed.x + skewed.id % 3 / 7)
    counts = quantiles.value_counts(spark.createDataFrame(pdf), "x", ["key"]).groupBy(
        "key"
    )
    actual = counts.agg(
        F.array(*[quantiles.quantile(prob, reading) for prob in probs]).alias("x")
    )
    assert_same_rows(
        actual,
        group_by_key(pdf)
        .x.apply(lambda x: np.quantile(x, probs, method=reading))
        .reset_index(),
    )


def test_quantile_index_is_robust_to_floating_point_error(spark):
    counts = quantiles.value_counts(spark.range(91), "id")
    assert counts.agg(quantiles.quantile(0.7, "lower")).first()[0] == 63


def test_robust_summaries(spark, skewed):
    ordered = np.sort(skewed.x[:23].to_numpy())
    counts = quantiles.value_counts(spark.createDataFrame(skewed[:23]), "x")
    fourths, std_error = counts.agg(
        quantiles.ideal_fourths(), quantiles.trimmed_mean_error(0.2)
    ).first()
    assert fourths == pytest.approx(
        np.quantile(ordered, [0.25, 0.75], method="median_unbiased")
    )
    assert std_error == pytest.approx(
        ordered.clip(ordered[4], ordered[-5]).std(ddof=1) / (0.6 * np.sqrt(23))
    )
