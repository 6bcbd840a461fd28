"""Test time series operators against pandas and known values."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tapeloom.operators import interpolation, smoothing, trends, user_functions
from tapeloom.operators.exponential import (
    EwmStatistic,
    half_life_of,
    with_ewm_statistics,
)
from tapeloom.operators.series import SeriesSpec, apply_in_overlapping_chunks
from tapeloom.operators.signals import pooled_signals
from tests.support import assert_same_rows, column

SERIES = SeriesSpec(["key"], ["id"])
RETURN_SCHEMA = "symbol string, trade_date date, daily_return double"


@pytest.fixture(scope="module")
def noisy():
    """Return noisy series of 3,000, 40 and 1 rows, centred far from zero and with missing values."""
    rng = np.random.default_rng(1)
    pdf = pd.DataFrame(
        {"key": np.repeat(list("abc"), [3000, 40, 1]), "id": range(3041)}
    )
    for name in "xy":
        pdf[name] = np.where(
            rng.random(3041) < 0.1, np.nan, 100 + rng.normal(size=3041)
        )
    return pdf


@pytest.fixture
def series_of(table):
    return lambda values: table(
        [("a", i, value) for i, value in enumerate(values)],
        "key string, id int, x double",
    )


def assign_per_key(pdf, **columns):
    return pd.concat(group.assign(**columns) for _, group in pdf.groupby("key"))


@pytest.mark.parametrize("half_life", [0.7, 1, 10])
def test_ewm_statistics_match_pandas_on_long_series_without_overflow(
    spark, noisy, half_life
):
    stats = {
        "mean": EwmStatistic("mean", half_life, "x"),
        "std": EwmStatistic("std", half_life, "x"),
        "var": EwmStatistic("var", half_life, "x", biased=True),
        "cov": EwmStatistic("cov", half_life, "x", "y"),
        "corr": EwmStatistic("corr", half_life, "x", "y"),
    }
    expected = assign_per_key(
        noisy,
        mean=lambda pdf: pdf.x.ewm(halflife=half_life, min_periods=3).mean(),
        std=lambda pdf: pdf.x.ewm(halflife=half_life, min_periods=3).std(),
        var=lambda pdf: pdf.x.ewm(halflife=half_life, min_periods=3).var(bias=True),
        cov=lambda pdf: pdf.x.ewm(halflife=half_life, min_periods=3).cov(pdf.y),
        corr=lambda pdf: pdf.x.ewm(halflife=half_life, min_periods=3).corr(pdf.y),
    )
    assert_same_rows(
        with_ewm_statistics(spark.createDataFrame(noisy), SERIES, stats, min_periods=3),
        expected,
    )


@pytest.mark.parametrize("recursive", [False, True])
def test_ewm_mean_supports_ignoring_nulls_and_recursive_mode(spark, noisy, recursive):
    stats = {"mean": EwmStatistic("mean", half_life_of(span=5), "x")}
    actual = with_ewm_statistics(
        spark.createDataFrame(noisy),
        SERIES,
        stats,
        SERIES.expanding().count("x"),
        recursive,
    )
    assert_same_rows(
        actual,
        assign_per_key(
            noisy,
            mean=lambda pdf: pdf.x.ewm(
                span=5, adjust=not recursive, ignore_na=True
            ).mean(),
        ),
    )


def test_ewm_mean_decays_by_rows_or_elapsed_days(series_of):
    df = series_of([0.0, 1.0, 2.0, None, 4.0])
    by_rows = with_ewm_statistics(
        df, SERIES, {"y": EwmStatistic("mean", half_life_of(centre_of_mass=0.5), "x")}
    )
    by_days = with_ewm_statistics(
        df,
        SERIES,
        {"y": EwmStatistic("mean", 4, "x")},
        F.get(F.lit([1, 3, 10, 15, 17]), "id"),
    )
    assert column(by_rows, "y") == pytest.approx(
        [0, 0.75, 1.615385, 1.615385, 3.670213], abs=1e-6
    )
    assert column(by_days, "y") == pytest.approx(
        [0, 0.585786, 1.523889, 1.523889, 3.233686], abs=1e-6
    )


def test_ewm_std_is_zero_for_constant_series(series_of):
    actual = with_ewm_statistics(
        series_of([0.0123] * 600), SERIES, {"y": EwmStatistic("std", 10, "x")}
    )
    assert max(column(actual, "y")[1:]) < 1e-15


def test_shifts_fills_and_rolling_windows_match_pandas(spark, noisy):
    window = SERIES.rolling(6, min_periods=4)
    cases = {
        "lead": (
            SERIES.shift("x", -2, 0.0),
            lambda pdf: pdf.x.shift(-2, fill_value=0.0),
        ),
        "diff": (SERIES.diff("x", 3), lambda pdf: pdf.x.diff(3)),
        "forward": (SERIES.forward_fill("x", 1), lambda pdf: pdf.x.ffill(limit=1)),
        "backward": (SERIES.backward_fill("x"), lambda pdf: pdf.x.bfill()),
        "product": (
            SERIES.cumulative(F.product, F.col("x") / 100),
            lambda pdf: (pdf.x / 100).cumprod(),
        ),
        "centred": (
            SERIES.rolling(4, align="centred").agg(F.sum, "x"),
            lambda pdf: pdf.x.rolling(4, center=True).sum(),
        ),
        "median": (
            window.quantiles("x", [0.5])[0],
            lambda pdf: pdf.x.rolling(6, min_periods=4).median(),
        ),
        "kurtosis": (
            window.kurtosis("x"),
            lambda pdf: pdf.x.rolling(6, min_periods=4).apply(pd.Series.kurt),
        ),
        "corr": (
            window.correlation("x", "y"),
            lambda pdf: pdf.x.rolling(6, min_periods=4).corr(pdf.y),
        ),
    }
    actual = spark.createDataFrame(noisy).withColumns(
        {name: spark_expr for name, (spark_expr, _) in cases.items()}
    )
    assert_same_rows(
        actual,
        assign_per_key(
            noisy, **{name: pandas_fn for name, (_, pandas_fn) in cases.items()}
        ),
        atol=1e-8,
    )


def test_relative_change_forward_fills_nulls(series_of):
    df = series_of([0.0, 1.0, None, 3.0, 9.0])
    assert column(df.withColumn("y", SERIES.relative_change("x")), "y") == [
        None,
        np.inf,
        0,
        2,
        2,
    ]
    assert column(
        df.withColumn("y", SERIES.relative_change("x", fill_limit=0)), "y"
    ) == [None, np.inf, None, None, 2]


@pytest.mark.parametrize(
    ("closed", "expected"), [("right", [0, 1, 3, 3, 7]), ("left", [None, 0, 1, 2, 3])]
)
def test_range_windows_use_elapsed_time(series_of, closed, expected):
    df = series_of([0.0, 1.0, 2.0, 3.0, 4.0]).withColumn(
        "second", F.get(F.lit([0, 2, 3, 5, 6]), "id")
    )
    total = SERIES.rolling_range(F.col("second"), 2, closed=closed).agg(F.sum, "x")
    assert column(df.withColumn("y", total), "y") == expected


def test_overlapping_chunks_match_unchunked_result(spark, noisy):
    def add_rolling_sum(df, chunk_spec):
        return df.withColumn(
            "total", chunk_spec.rolling(8, min_periods=1).agg(F.sum, "x")
        )

    actual = apply_in_overlapping_chunks(
        spark.createDataFrame(noisy), ["id"], 7, add_rolling_sum, chunk_rows=50
    )
    assert_same_rows(
        actual, noisy.assign(total=noisy.x.rolling(8, min_periods=1).sum())
    )


def test_linear_and_nearest_interpolation_fill_interior_nulls(series_of):
    df = interpolation.with_known_neighbours(
        series_of([None, 1.0, None, None, None, 5.0, None]), SERIES, "x", "id"
    )
    linear_expr = interpolation.linear("x", "id", hold_last=False)
    assert column(df.withColumn("y", linear_expr), "y") == [None, 1, 2, 3, 4, 5, None]
    assert column(df.withColumn("y", interpolation.nearest("x", "id")), "y") == [
        None,
        1,
        1,
        1,
        5,
        5,
        None,
    ]


def test_integration_and_polynomial_fit_match_known_values_on_parabola(table):
    def make_parabola(xs):
        return table(
            [("a", i, x, 3 * x * x + 1) for i, x in enumerate(xs)],
            "key string, id int, x double, y double",
        )

    irregular = make_parabola([0.0, 0.5, 2.0, 2.25, 4.0])
    assert smoothing.simpson_areas(
        irregular, SERIES, "x", "y"
    ).first().area == pytest.approx(68)
    assert smoothing.simpson_areas(
        make_parabola([0.0, 1.0, 2.0, 3.0]), SERIES, "x", "y"
    ).first().area == pytest.approx(30.5)
    assert trends.polynomial_trends(
        irregular, SERIES, "x", "y", 2
    ).first().coefficients == pytest.approx([1, 0, 3])
    cumulative = make_parabola([0.0, 1.0, 2.0]).withColumn(
        "area", smoothing.cumulative_trapezoid(SERIES, "x", "y")
    )
    assert column(cumulative, "area") == [0, 2.5, 11]


def test_user_functions_receive_nulls_as_nan(series_of):
    df = series_of([1.0, None, 4.0])
    assert column(
        df.withColumn("y", user_functions.row_function(np.add, "x", "id")), "y"
    ) == [1, None, 6]
    rules = {"y": user_functions.expanding_rule(np.nansum, "x")}
    assert column(user_functions.apply_rules(df, SERIES, rules), "y") == [1, 1, 5]


def test_outlier_affects_akima_interpolation_only_locally(table):
    knots = table(
        [("a", 2 * i, 50.0 if i == 5 else 2.0 * i) for i in range(11)],
        "key string, id int, x double",
    )
    gaps = interpolation.rows_between_knots(
        interpolation.with_akima_derivative(knots, SERIES, "x", "id", "d"),
        SERIES,
        "x",
        "id",
    )
    interpolated = column(
        gaps.withColumn("y", interpolation.hermite("x", "id", "d")), "y"
    )
    assert interpolated == pytest.approx([1, 3, 5, 7, 29, 31, 13, 15, 17, 19])


def test_theil_sen_slope_is_exact_when_series_is_too_long_to_materialize_all_pairs(
    table,
):
    x = np.arange(1500.0)
    y = np.random.default_rng(18).normal(size=1500).cumsum()
    df = table(
        [("a", *point) for point in zip(x, y)], "key string, id double, y double"
    )
    i, j = np.triu_indices(1500, 1)
    actual = trends.median_slope_trends(df, SERIES, "id", "y").first()
    assert actual.theil_slope == np.median((y[j] - y[i]) / (x[j] - x[i]))


@pytest.mark.parametrize("recursive", [False, True])
def test_ewm_mean_carries_forward_across_long_null_runs(series_of, recursive):
    values = [None, 1.0, 2.0, None, 4.0, *[None] * 700, 3.0, 5.0, *[None] * 3000]
    actual = with_ewm_statistics(
        series_of(values),
        SERIES,
        {"mean": EwmStatistic("mean", 0.9, "x")},
        recursive=recursive,
    )
    expected = pd.Series(values).ewm(halflife=0.9, adjust=not recursive).mean()
    np.testing.assert_allclose(
        np.array(column(actual, "mean"), dtype=float), expected, rtol=1e-10
    )


def test_ewm_retains_extreme_value_until_fully_decayed(series_of):
    values = [1e100 if i == 250 else float(i % 3) for i in range(1100)]
    actual = with_ewm_statistics(
        series_of(values),
        SERIES,
        {name: EwmStatistic(name, 1, "x") for name in ("mean", "std")},
    )
    for name in ("mean", "std"):
        expected = pd.Series(values).ewm(halflife=1).agg(name)
        np.testing.assert_allclose(
            np.array(column(actual, name), dtype=float), expected, rtol=1e-9
        )


def test_pooled_signals_retain_extreme_return_across_chunks(table):
    returns = [1e60 if i == 14_000 else (i % 7 - 3) / 100 for i in range(17_000)]
    df = table(
        [(f"S{i:05}", date(2020, 1, 1), x) for i, x in enumerate(returns)],
        RETURN_SCHEMA,
    )
    actual = column(pooled_signals(df), "slow_vol", "symbol")
    np.testing.assert_allclose(
        actual, pd.Series(returns).ewm(halflife=10).std()[19:], rtol=1e-9
    )


@pytest.mark.parametrize(("start", "stop"), [(-2, None), (1, -1), (0, 2), (-9, 9)])
def test_slice_and_nth_support_positive_and_negative_indices(series_of, start, stop):
    values = [None, 1.0, 2.0, 3.0, None]
    df = series_of(values).withColumns(
        {f"at{i}": SERIES.nth("x", i - 6) for i in range(12)}
    )
    actual = SERIES.slice(df, start, stop).orderBy("id").collect()
    assert [row.x for row in actual] == values[start:stop]
    assert list(actual[0][3:]) == [None, *values, *values, None]


def test_chunking_yields_balanced_ordered_partitions_with_one_shuffle(spark):
    def add_lagged_id(df, chunk_spec):
        return df.withColumn("before", chunk_spec.shift("id", 7, fill=-1))

    actual = apply_in_overlapping_chunks(
        spark.range(96_000).repartition(3), ["id"], 7, add_lagged_id, chunk_rows=5_000
    )
    assert actual._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    rows = actual.withColumn("task", F.spark_partition_id()).toArrow()
    assert np.array_equal(rows["id"], np.arange(96_000))
    assert np.array_equal(rows["before"], np.maximum(np.arange(96_000) - 7, -1))
    assert np.bincount(rows["task"]).tolist() == [12_000] * 8
