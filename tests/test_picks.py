"""Test the daily jobs end to end, signal edge cases, and random forest inspection."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F
from tapeloom.ml import inspection
from tapeloom.ml.estimators import Task, random_forest, with_score
from tapeloom.ml.inspection import partial_dependence, permutation_importance
from tapeloom.ml.validation import latest_percent_filters
from tapeloom.operators.signals import (
    SignalSettings,
    label,
    with_features,
    with_features_in_memory,
)
from tapeloom.plans import picks, signals
from tapeloom.plans.prices import daily_returns
from tapeloom.plans.sql import load_sql
from tapeloom.sources.price_files import HEADER
from tapeloom.sources.tables import load
from tests.support import (
    assert_same_rows,
    to_sorted_pandas,
    price_lines,
    read,
    run_sql,
    write_tables,
)


@pytest.fixture(scope="module")
def same_day(small):
    return run_sql(small, load_sql("scaled_model_input")).to_pandas()


@pytest.mark.parametrize(
    "report",
    [signals.trading_signals, signals.pooled_trading_signals],
    ids=lambda f: f.__name__,
)
def test_signals_match_sql_on_edge_case_series(spark, tmp_path, report):
    oscillating = [10 + i * 7 % 5 for i in range(2500)]
    closes = {
        "ONE": [5],
        "TWENTY": oscillating[:20],
        "TWENTYONE": oscillating[:21],
        "FLAT": [3] * 30,
        "STEADY": [1.01**i for i in range(60)],
        "ZEROS": [None, *oscillating[:25], 0, 0, None, *oscillating[:45]],
        "SPIKE": [*oscillating[:30], 1e9, *oscillating[:700]],
        "LONG": oscillating,
    }
    data = write_tables(tmp_path, price_lines=price_lines(closes))
    assert_same_rows(report(spark, data), run_sql(data, load_sql(report.__name__)))


@pytest.mark.parametrize(
    ("settings", "lag"),
    [
        (SignalSettings(), 0),
        (SignalSettings(), 1),
        (SignalSettings(0.3, 4, 2, 7, 3, 2, 1.5), 4),
    ],
)
def test_in_memory_features_match_window_features_exactly(table, settings, lag):
    noise = (np.random.default_rng(2).normal(size=15_000) / 50).tolist()
    series = {
        "LONG": noise,
        "ONE": noise[:1],
        "UNKNOWN": [None] * 30,
        "FLAT": [0.0] * 30 + [0.01] * 300,
        "GAPS": [None, *noise[:30], np.inf, *noise[:30], *[None] * 2_000, *noise[:60]],
        "SPIKE": [*noise[:30], 1e200, *noise[:13_000]],
    }
    rows = [
        (symbol, day, value)
        for symbol, values in series.items()
        for day, value in enumerate(values)
    ]
    returns = table(rows[::-1], "symbol string, trade_date int, daily_return double")
    expected = with_features(returns, settings=settings, signal_lag=lag)
    assert_same_rows(
        with_features_in_memory(returns, settings=settings, signal_lag=lag),
        expected,
        atol=0,
        rtol=0,
    )


def test_pooled_signals_plan_has_no_window_operators(spark, tmp_path):
    pooled = signals.pooled_trading_signals(
        spark, write_tables(tmp_path, price_lines=price_lines({"A": [10] * 60}))
    )
    assert "Window" not in pooled._jdf.queryExecution().executedPlan().toString()
    assert pooled.count() == 40


def test_label_threshold_excludes_exactly_two_percent(table):
    returns = table([(0.02,), (0.0201,), (None,)], "x double")
    assert [row[0] for row in returns.select(label("x")).collect()] == [0, 1, None]


def test_daily_picks_from_csv_are_idempotent_and_tolerate_notifier_failure(
    spark, small, same_day, tmp_path
):
    source = str(tmp_path / "prices.csv")
    output = str(tmp_path / "out")
    read(small, "price_lines").sort_values(["file_name", "line_no"]).iloc[:, 2:].to_csv(
        source, header=HEADER, index=False
    )
    messages = []
    first_run = picks.run_daily_picks(
        spark, source, output, picks.JobOptions(notify=messages.append)
    )
    picks_pdf = to_sorted_pandas(first_run.picks)
    assert (first_run.run_date, first_run.n_train, first_run.n_test) == (
        date(2020, 7, 24),
        *same_day.split.value_counts()[["train", "test"]],
    )
    assert (
        len(picks_pdf.merge(same_day.query("split == 'test'")))
        == picks_pdf.symbol.nunique()
        == len(picks_pdf)
        > 0
    )
    assert picks_pdf.target.mean() >= 0.7
    assert (
        messages
        == [first_run.message]
        == [
            "These are today's buys: \n"
            + "".join(f"{symbol}: 1\n" for symbol in picks_pdf.symbol)
        ]
    )

    def failing_notifier(message):
        raise ConnectionError("no route")

    first_run.picks.limit(1).write.parquet(f"{output}/picks/run_date=2020-07-23")
    second_run = picks.run_daily_picks(
        spark, source, output, picks.JobOptions(notify=failing_notifier)
    )
    assert isinstance(second_run.publish_error, ConnectionError)
    assert_same_rows(
        spark.read.parquet(f"{output}/messages"),
        [(0, len(picks_pdf), messages[0], first_run.run_date)],
    )
    assert [second_run.message] == messages
    assert spark.read.parquet(f"{output}/picks").count() == len(picks_pdf) + 1
    assert spark.read.parquet(f"{output}/quarantine").count() == len(
        run_sql(small, load_sql("price_file_ingest"))["reject_reason"].drop_null()
    )


def test_dated_picks_fall_within_test_date_range(spark, small, same_day):
    picks_pdf = to_sorted_pandas(picks.dated_split_picks_job(spark, small))
    assert len(picks_pdf.merge(same_day)) == len(picks_pdf) > picks_pdf.symbol.nunique()
    assert picks_pdf.trade_date.between(*picks.DEFAULT_TEST_DATES).all()
    assert picks_pdf.target.mean() >= 0.7


def test_forest_scores_separate_rows_when_all_leaves_predict_negative(spark):
    df = spark.range(2000).selectExpr(
        "id", "id % 2 AS risky", "int(id % 2 = 1 AND id % 5 = 0) AS target"
    )
    scored = to_sorted_pandas(
        with_score(
            Task(["risky"], "target", ["id"]).fit(random_forest(), df), df, "chance"
        )
    )
    assert list(scored.groupby("risky").chance.mean()) == pytest.approx(
        [0, 0.2], abs=0.01
    )


def test_unused_feature_has_zero_importance(table):
    df = table(
        [(i, float(i), 1.0, int(i > 30)) for i in range(60)],
        "id int, used double, idle double, y int",
    )
    task = Task(["used", "idle"], "y", ["id"])
    importances = permutation_importance(task.fit(random_forest(), df), task, df)
    importances = dict(importances.select("feature", "importance_mean").collect())
    assert importances["used"] > 0.2 and importances["idle"] == 0


@pytest.fixture(scope="module")
def noisy_forest(table):
    rng = np.random.default_rng(9)
    x = rng.normal(size=(400, 3))
    y = x[:, 0] + x[:, 1] * x[:, 2] + rng.normal(size=400) / 2 > 0
    rows = [(i, *x[i].tolist(), int(y[i])) for i in range(400)]
    task = Task(["a", "b", "c"], "y", ["id"])
    rows = table(rows, "id int, a double, b double, c double, y int")
    return task.fit(random_forest(max_depth=4, n_trees=10), rows), task, rows


def test_forest_partial_dependence_avoids_rescoring_rows(noisy_forest, monkeypatch):
    (model, task, df), grids = noisy_forest, {"a": [-1.0, 0.1, 2.0], "c": [0.5]}
    expected = [
        (
            name,
            i,
            value,
            with_score(model, df.withColumn(name, F.lit(value)), "s")
            .agg(F.avg("s"))
            .first()[0],
        )
        for name, grid in grids.items()
        for i, value in enumerate(grid, 1)
    ]
    monkeypatch.setattr(
        model, "transform", lambda _: pytest.fail("the rows were scored")
    )
    assert_same_rows(
        partial_dependence(model, task, df, grids), expected, atol=1e-12, rtol=0
    )


def test_permutation_importance_with_partial_rescoring_matches_full_rescoring(
    noisy_forest, monkeypatch
):
    original_with_forecast = inspection.with_forecast
    n_scored = []

    def spy_with_forecast(model, df):
        n_scored.append(df.count())
        return original_with_forecast(model, df)

    monkeypatch.setattr(inspection, "with_forecast", spy_with_forecast)
    optimised = permutation_importance(*noisy_forest)
    monkeypatch.setattr(inspection, "leaves_by_tree", lambda *_: None)
    assert_same_rows(optimised, permutation_importance(*noisy_forest), atol=0, rtol=0)
    # In six cases the permutation maps a row to itself, so its values are unchanged and need no rescoring.
    assert 0 < 3 * n_scored[1] < n_scored[3] == (400 * 5 - 6) * 3


@pytest.mark.parametrize("n_rows", [0, 1, 23])
def test_latest_percent_filters_select_most_recent_rows(table, n_rows):
    latest_first = [("ABCDé"[i % 5], date(2020, 1, 20 - i // 5)) for i in range(n_rows)]
    df = table(latest_first[::-1], "symbol string, trade_date date")
    for percent, is_recent in latest_percent_filters(df, [0, 10, 21, 50, 100]).items():
        assert_same_rows(
            df.where(is_recent), latest_first[: -(-n_rows * percent // 100)]
        )
