"""Tests for trade and forecast reports with no SQL equivalent, checked against brute force or stated error bounds."""

import math

import numpy as np
import pandas as pd
import pytest

from tapeloom.ml import metrics
from tapeloom.operators import sampling
from tapeloom.operators.statistics import crosstab
from tapeloom.plans import calls, tape
from tapeloom.plans.sql import load_sql
from tapeloom.sources.tables import load
from tests.support import (
    assert_same_rows,
    filter_finite_rows,
    to_sorted_pandas,
    read,
    run_sql,
    settings,
)


def load_distinct_trades(data):
    return read(data, "trades").drop_duplicates("trade_id")


def test_price_quantiles(spark, data):
    nodes, weights = np.polynomial.legendre.leggauss(200)
    expected = []
    for symbol, group in (
        run_sql(data, load_sql("valid_trades")).to_pandas().groupby("symbol")
    ):
        x, n = np.sort(group.price), len(group)
        # With u = sin(angle / 2)^2 the beta density becomes sin(angle)^n, which is smooth enough to integrate.
        edges = 2 * np.arcsin(np.sqrt(np.arange(n + 1) / n))
        mass = (
            np.sin(edges[:-1, None] + np.diff(edges)[:, None] * (nodes + 1) / 2) ** n
            @ weights
            * np.diff(edges)
        )
        quantiles = [
            np.quantile(x, 0.75, method=name)
            for name in ("linear", "lower", "higher", "midpoint", "nearest")
        ]
        means = [
            x[n // 5 : n - n // 5].mean(),
            np.exp(np.log(x).mean()),
            1 / (1 / x).mean(),
        ]
        expected.append(
            (
                symbol,
                n,
                np.median(x),
                *quantiles,
                *means,
                x @ mass / mass.sum() if n > 1 else None,
            )
        )
    assert_same_rows(tape.price_quantiles(spark, data), expected)


def test_sketch_estimates_are_within_error_bounds(spark, medium):
    trades = filter_finite_rows(read(medium, "trades"), ["price"]).query("price > 0")
    groups = trades.groupby([trades.traded_at.dt.date, trades.venue.fillna("unknown")])
    actual = tape.approx_trade_profile(spark, medium).collect()
    assert len(actual) == groups.ngroups
    for row in actual:
        group = groups.get_group((row.trade_date, row.venue))
        assert row.n_rows == len(group)
        assert row.approx_symbols == pytest.approx(
            group.symbol.nunique(), rel=0.05, abs=2
        )
        assert row.approx_trades == pytest.approx(
            group.trade_id.nunique(), rel=0.05, abs=2
        )
        for quantile, price in ((0.5, row.price_p50), (0.99, row.price_p99)):
            ranks = np.flatnonzero(np.sort(group.price) == price) + 1
            assert np.abs(ranks - quantile * len(group)).min() <= 0.005 * len(group) + 1


def test_stratified_sample_is_exact_unbiased_and_deterministic(spark, small):
    trades = load_distinct_trades(small)
    sample = to_sorted_pandas(
        tape.stratified_trade_sample(spark, small), "symbol", "draw_no"
    )
    stratum_sizes = trades.groupby("symbol").size()
    assert (
        sample.groupby("symbol").size().to_dict() == (-(-stratum_sizes // 10)).to_dict()
    )
    assert (sample.draw_no == sample.groupby("symbol").cumcount() + 1).all()
    assert (sample.stratum_size == sample.symbol.map(stratum_sizes)).all()
    ranked = sample.merge(
        trades.assign(place=trades.groupby("symbol").trade_id.rank(pct=True)),
        validate="1:1",
    )
    assert len(ranked) == len(sample)
    large_strata = ranked[ranked.stratum_size >= 200]
    assert abs((large_strata.place <= 0.5).mean() - 0.5) <= 0.01 + 2 / math.sqrt(
        len(large_strata)
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert_same_rows(tape.stratified_trade_sample(spark, small), sample)


def test_weighted_sample_and_holdout_match_expected_proportions(spark):
    df = spark.range(4000).selectExpr(
        "id", "id div 2 AS pair", "1 + id % 2 * 2 AS weight"
    )
    sample_df = sampling.weighted_sample(df, ["pair"], ["id"], "weight", 1, seed=0)
    assert sample_df.where("weight = 3").count() / 2000 == pytest.approx(0.75, abs=0.03)
    holdout_df = (
        df.where(sampling.is_held_out(["pair"], 0.2, seed=0)).groupBy("pair").count()
    )
    assert (
        holdout_df.where("count = 2").count()
        == holdout_df.count()
        == pytest.approx(400, abs=60)
    )


def test_venue_side_crosstab(spark, data):
    trades = load_distinct_trades(data)
    contingency_table = pd.crosstab(trades.venue, trades.side, margins=True)
    f_obs = contingency_table.iloc[:-1, :-1]
    f_exp = pd.DataFrame(
        np.outer(f_obs.sum(axis=1), f_obs.sum()) / f_obs.sum().sum(),
        f_obs.index,
        f_obs.columns,
    )
    dof = (len(f_obs) - 1) * (f_obs.shape[1] - 1)
    chi_square = ((f_obs - f_exp) ** 2 / f_exp).sum().sum()
    p_value = math.exp(-chi_square / 2) * sum(
        (chi_square / 2) ** k / math.factorial(k) for k in range(dof // 2)
    )
    expected = [
        (
            *(None if key == "All" else key for key in keys),
            n,
            n / contingency_table.All[keys[0]],
            f_exp.stack().get(keys),
            dof,
            chi_square,
            p_value,
        )
        for keys, n in contingency_table.stack().items()
    ]
    assert_same_rows(tape.venue_side_crosstab(spark, data), expected)


def test_crosstab_applies_yates_correction_and_handles_degenerate_tables(table):
    def compute_chi_square(rows):
        return {
            (row.dof, row.chi_square, row.p_value)
            for row in crosstab(table(rows, "a string, b string"), "a", "b").collect()
        }

    [corrected] = compute_chi_square([("x", "p")] * 10 + [("y", "q")] * 10)
    assert corrected == pytest.approx((1, 16.2, math.erfc(math.sqrt(8.1))))
    assert compute_chi_square([("x", "p"), ("y", "p")]) == {(0, 0, 1)}
    assert compute_chi_square([]) == set()


def test_activity_patterns_outperform_best_rank_one_approximation(
    spark, small, tmp_path
):
    actual = to_sorted_pandas(
        tape.intraday_activity_patterns(spark, small, str(tmp_path))
    )
    trades = load_distinct_trades(small)
    shares = pd.crosstab(trades.symbol, trades.traded_at.dt.hour, normalize="index")
    shares = shares.reindex(columns=range(24), fill_value=0)
    patterns = np.stack(
        pd.read_parquet(tmp_path / "patterns").sort_values("pattern_no").shares
    )
    np.testing.assert_allclose(np.stack(actual.shares), shares)
    np.testing.assert_allclose(
        np.stack(actual.weights) @ patterns, np.stack(actual.fitted), atol=1e-12
    )
    assert min(patterns.min(), np.stack(actual.weights).min()) >= 0
    assert ((np.stack(actual.fitted) - shares) ** 2).sum().sum() < (
        np.linalg.svd(shares)[1][1:] ** 2
    ).sum()


def test_trade_screening_accepts_sql_expressions(spark, tiny):
    actual = tape.trade_screening(
        spark, tiny, ["quantity = 100"], {"lots": "quantity div 100"}
    )
    assert (
        actual.where("lots = 1").count()
        == actual.count()
        == (load_distinct_trades(tiny).quantity == 100).sum()
    )


def test_store_trades_overwrites_only_affected_date_partition(spark, tiny, tmp_path):
    trades_df = load(spark, tiny, "trades").distinct()
    tape.store_trades(trades_df, str(tmp_path), "orc")
    original_files = set(tmp_path.rglob("*.orc"))
    stored_df = tape.store_trades(
        trades_df.where("to_date(traded_at) = '2020-03-03'"), str(tmp_path), "orc"
    )
    assert {
        path.parts[-3] for path in original_files ^ set(tmp_path.rglob("*.orc"))
    } == {"trade_date=2020-03-03"}
    assert stored_df.count() == trades_df.count()


def test_duplicate_call_flags(spark, data):
    analyst_calls = read(data, "analyst_calls").sort_values(
        "call_id", ignore_index=True
    )
    actual = to_sorted_pandas(calls.duplicate_call_flags(spark, data))
    key_cols = ["desk", "symbol", "trade_date"]
    content_cols = list(analyst_calls.columns[1:])
    for flag, keep in {
        "keep_first": "first",
        "keep_last": "last",
        "keep_alone": False,
    }.items():
        assert (actual[flag] == ~analyst_calls.duplicated(key_cols, keep)).all()
    assert (actual.is_resend == analyst_calls.duplicated(content_cols)).all()
    assert (
        actual.fingerprint.factorize()[0]
        == analyst_calls.groupby(content_cols, dropna=False, sort=False).ngroup()
    ).all()


def test_calibrated_calls(spark, data):
    labeled_calls = run_sql(data, load_sql("judged_calls")).to_pandas()
    actual = to_sorted_pandas(calls.calibrated_calls(spark, data), "desk", "prob_up")
    for desk, group in labeled_calls.groupby("desk"):
        bins, fitted = (
            group.groupby("prob_up").truth.agg(["size", "sum"]),
            actual[actual.desk == desk],
        )
        assert list(fitted.n_calls) == list(bins["size"])
        n, positives = (np.r_[0, bins[name].cumsum()] for name in ("size", "sum"))
        expected_isotonic = [
            (
                (positives[k + 1 :] - positives[: k + 1, None])
                / (n[k + 1 :] - n[: k + 1, None])
            )
            .min(axis=1)
            .max()
            for k in range(len(bins))
        ]
        np.testing.assert_allclose(fitted.isotonic, expected_isotonic)
        n_pos = positives[-1]
        n_neg = n[-1] - positives[-1]
        smoothed_targets = bins["sum"] * (n_pos + 1) / (n_pos + 2) + (
            bins["size"] - bins["sum"]
        ) / (n_neg + 2)
        residuals = fitted.sigmoid.to_numpy() * bins["size"] - smoothed_targets
        assert [residuals.sum(), residuals @ bins.index] == pytest.approx(
            [0, 0], abs=1e-7
        )


def test_weighted_confusion_hinge_loss_and_deviance(table):
    df = table(
        [(1, 1, 2.0, 0.5), (1, 0, -0.5, 2.0), (0, 0, -0.25, 1.0)],
        "truth int, guess int, margin double, w double",
    )
    assert_same_rows(
        metrics.confusion_counts(df, "truth", "guess", weight="w"),
        [(1, 1, 0.5), (1, 0, 2.0), (0, 0, 1.0)],
    )
    actual = df.agg(
        metrics.mean_hinge_loss("margin", "truth"),
        metrics.mean_deviance("truth", "w", 0),
    ).first()
    assert list(actual) == pytest.approx([0.75, 0.75])


def test_label_ranking(table):
    rows = [
        (0, 0.75, 1),
        (0, 0.5, 0),
        (0, 1.0, 0),
        (1, 1.0, 0),
        (1, 0.2, 0),
        (1, 0.2, 1),
        (2, 0.3, 0),
    ]
    actual = metrics.label_ranking(
        table(rows, "id int, score double, truth int"), ["id"], "score", "truth"
    )
    assert_same_rows(actual, [(0, 2, 1 / 2, 0.5), (1, 3, 1 / 3, 1.0), (2, 0, 1.0, 0.0)])


def test_audit_sample_is_weighted_towards_large_trades(spark, data):
    trades = run_sql(data, load_sql("valid_trades")).to_pandas()
    sample = to_sorted_pandas(tape.trade_audit_sample(spark, data))
    expected_counts = trades.traded_at.dt.date.value_counts().clip(upper=25)
    assert (
        sample.groupby("trade_date").trade_id.nunique().to_dict()
        == expected_counts.to_dict()
    )
    assert sample.notional.mean() > 2 * (trades.price * trades.quantity).mean()


def test_scorecard_reports_micro_macro_and_weighted_averages(table):
    confusion_df = metrics.confusion_counts(
        table(zip("aaab", "aaaa"), "truth string, guess string"), "truth", "guess"
    )
    actual = metrics.scorecard(metrics.label_counts(confusion_df, "truth", "guess"))
    expected = [
        ("class", "a", 3, 1, 0, 0, 3 / 4, 1.0, 6 / 7),
        ("class", "b", 0, 0, 1, 3, 0.0, 0.0, 0.0),
    ]
    averages = {
        "micro": [3 / 4] * 3,
        "macro": [3 / 8, 1 / 2, 3 / 7],
        "weighted": [9 / 16, 3 / 4, 9 / 14],
    }
    assert_same_rows(
        actual,
        expected
        + [(scope, None, 3, 1, 1, 3, *scores) for scope, scores in averages.items()],
    )


def test_label_counts_support_weighted_multilabel_input(table):
    schema = "truth array<string>, guess array<string>, w double"
    df = table([(["a", "b"], ["a"], 1.0), ([], ["a", "c"], 0.5)], schema)
    actual = metrics.label_counts(
        metrics.confusion_counts(df, "truth", "guess", weight="w"), "truth", "guess"
    )
    assert_same_rows(
        actual,
        [
            ("a", 1.0, 0.5, 0.0, 0.0),
            ("b", 0.0, 0.0, 1.0, 0.5),
            ("c", 0.0, 0.5, 0.0, 1.0),
        ],
    )


def test_venue_mix_features_match_volume_shares_and_approximate_chi_square_kernel(
    spark, tiny
):
    trades = (
        read(tiny, "trades")
        .drop_duplicates("trade_id")
        .query("0 < price < inf and quantity > 0")
    )
    volumes = trades.pivot_table(
        "quantity", ["symbol", trades.traded_at.dt.date], "venue", "sum", fill_value=0
    )
    actual = to_sorted_pandas(
        tape.venue_mix_features(spark, tiny), "symbol", "trade_date"
    )
    shares = np.stack(actual.shares)
    features = np.stack(actual.additive)
    np.testing.assert_allclose(shares, volumes.div(volumes.sum(axis=1), axis=0))
    kernel = (2 * shares * shares[0] / np.maximum(shares + shares[0], 1e-300)).sum(
        axis=1
    )
    np.testing.assert_allclose(features @ features[0], kernel, atol=0.03)
