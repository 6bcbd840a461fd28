"""Test reports against hand-calculated results, using synthetic data that covers ties and boundary values."""

from datetime import date, datetime, timedelta
from math import log, log2, sqrt

import pytest

from tapeloom.operators.signals import STRATEGIES, backtest
from tapeloom.plans import (
    calls,
    factor_preparation,
    history,
    listings,
    market,
    peers,
    prices,
    quotes,
    tape,
)
from tests.support import assert_same_rows, price_lines, write_tables

NOON = datetime(2020, 3, 2, 12)
TICK = timedelta(microseconds=1)


def at(minutes):
    return NOON + timedelta(minutes=minutes)


def day(number):
    return date(2020, 1, 1) + timedelta(days=number)


def trade(trade_id, time, price=10.0, quantity=1):
    return trade_id, "A", time, time, price, quantity


def quote(quote_id, time, bid, ask):
    return quote_id, "A", time, bid, 1, ask, 1


def make_bar(symbol, number, close, volume=None):
    return symbol, day(number), 100.0, None, None, close, volume


def make_snapshot(snapshot_id, value, leverage=None):
    return snapshot_id, "A", day(0), value, 0.0, 0.0, None, None, leverage


@pytest.fixture
def run(spark, tmp_path):
    return lambda report, **tables: report(spark, write_tables(tmp_path, **tables))


@pytest.fixture
def judge(run):
    """Return a function that runs a report on one desk's analyst calls, given as (probability, label) pairs."""

    def evaluate_calls(report, *outcomes):
        call_rows = [
            (i, "d", f"S{i}", day(0), probability)
            for i, (probability, _) in enumerate(outcomes)
        ]
        bars = [
            make_bar(f"S{i}", 0, 102.5 if label else 101.5)
            for i, (_, label) in enumerate(outcomes)
        ]
        return run(report, analyst_calls=call_rows, price_archive=bars)

    return evaluate_calls


def test_trade_quote_asof(run):
    book = [quote(1, at(0), 9.0, 10.0), quote(2, at(0), 9.0, 12.0)]
    book += [quote(3, at(10), 1.0, 2.0), quote(4, at(5), 0.0, 2.0)]
    trades = [
        trade(1, at(0)),
        trade(2, at(5)),
        trade(3, at(5) + TICK),
        trade(4, at(70)),
        trade(5, at(70) + TICK),
    ]
    expected = [
        (1, 2, 1, 2, 9.0, 12.0, 1.0),
        (2, 2, 3, 2, 9.0, 12.0, 1.0),
        (3, 2, 3, 3, 9.0, 12.0, 1.0),
    ]
    expected += [(4, 3, None, 3, 1.0, 2.0, 17.0), (5, *[None] * 6)]
    assert_same_rows(
        run(quotes.trade_quote_asof, trades=trades, book_quotes=book), expected
    )


def test_trailing_trade_window(run):
    trades = [
        trade(1, at(0), 8.0, 1),
        trade(2, at(30), 2.0, 3),
        trade(3, at(30), 4.0, 1),
        trade(4, at(35), 4.0, 2),
    ]
    expected = [
        (1, 1, 1, 8.0, 8.0, 8.0),
        (2, 1, 3, 2.0, 2.0, 4.0),
        (3, 2, 4, 2.5, 4.0, 4.0),
        (4, 1, 2, 4.0, 4.0, 4.0),
    ]
    assert_same_rows(run(tape.trailing_trade_window, trades=trades), expected)


def test_trades_in_halts(run):
    halts = [
        (1, "A", at(0), at(10)),
        (2, "A", at(10), None),
        (3, "A", at(0), at(0)),
        (4, "B", at(0), None),
    ]
    trades = [
        trade(7, at(0), quantity=2),
        trade(6, at(0), quantity=-5),
        *[trade(5, at(10), quantity=4)] * 2,
    ]
    expected = [
        (1, "A", 2, 2, 6),
        (2, "A", 1, 4, 5),
        (3, "A", 0, 0, None),
        (4, "B", 0, 0, None),
    ]
    assert_same_rows(
        run(quotes.trades_in_halts, halt_periods=halts, trades=trades), expected
    )


def test_halt_spells(run):
    halt_end = at(1501) + timedelta(seconds=1.5)
    halts = [
        (1, "A", at(0), at(10)),
        (2, "A", at(2), at(3)),
        (3, "A", at(10), halt_end),
        (4, "A", halt_end + TICK, None),
    ]
    expected = [
        ("A", at(0), halt_end, 3, 90061.5, 1, 1, 1, 1.5, None),
        ("A", halt_end + TICK, None, 1, *[None] * 5, 1e-6),
    ]
    assert_same_rows(
        run(quotes.halt_spells, halt_periods=[*halts, (5, "A", at(-9), at(-9))]),
        expected,
    )


def test_time_weighted_spread(run):
    book = [
        quote(1, at(0), 1.0, 9.0),
        quote(2, at(0), 1.0, 2.0),
        quote(3, at(1), 1.0, 4.0),
        quote(4, at(3), 2.0, 1.0),
    ]
    assert_same_rows(
        run(quotes.time_weighted_spread, book_quotes=book),
        [("A", NOON.date(), 3, 180.0, 240.0, 4 / 3)],
    )


def test_realised_volatility(run):
    market_open, first_bucket_end = at(150), at(215)
    book = [
        quote(1, market_open, 1.0, 1.0),
        quote(2, first_bucket_end, 2.0, 2.0),
        quote(3, first_bucket_end + TICK, 7.0, 9.0),
    ]
    expected = [
        (1, 2.0, log(2), log(2)),
        (1, 8.0, log(4), sqrt(5) * log(2)),
        *[(0, 8.0, 0.0, sqrt(5) * log(2))] * 4,
    ]
    bucket_ends = [at(-85 + 65 * i) for i in range(6)]
    actual_df = run(quotes.realised_volatility, book_quotes=book)
    assert_same_rows(
        actual_df, [("A", end, *metrics) for end, metrics in zip(bucket_ends, expected)]
    )


def test_call_classification_report(judge):
    outcomes = [(1.0, 1), (0.6, 0), (0.5, 1), (0.0, 1), (0.1, 0), (0.2, 0), (1.1, 1)]
    actual_df = judge(calls.call_classification_report, *outcomes)
    assert_same_rows(
        actual_df,
        [("d", 1, 1, 2, 2, 1 / 2, 1 / 2, 1 / 3, 2 / 5, 1 / 4, 1 / 2, 0.0, 0.0)],
    )


def test_call_ranking_quality(judge):
    dcg = 1 + 0.5 / log2(3) + 0.5 / 2
    actual_df = judge(
        calls.call_ranking_quality, (0.9, 1), (0.5, 1), (0.5, 0), (0.1, 0)
    )
    assert_same_rows(
        actual_df, [("d", day(0), 4, 2, dcg, dcg / (1 + 1 / log2(3)), 0.5)]
    )


def test_call_calibration(judge):
    expected = [
        ("d", 0, 2, 0.1, 0.5, 0.32, log(5) / 2),
        ("d", 4, 1, 1.0, 0.0, 1.0, 15 * log(10)),
    ]
    assert_same_rows(
        judge(calls.call_calibration, (0.0, 0), (0.2, 1), (1.0, 0)), expected
    )


def test_target_price_errors(run):
    call_rows = [
        (1, "d", "A", day(0), None, 2.0),
        (2, "d", "B", day(0), None, 1.0),
        (3, "d", "B", day(0), None, 0.0),
    ]
    actual_df = run(
        calls.target_price_errors,
        analyst_calls=call_rows,
        price_archive=[make_bar("A", 0, 1.0), make_bar("B", 0, 3.0)],
    )
    msle = (log(2 / 3) ** 2 + log(2) ** 2) / 2
    poisson = log(27 / 2) - 1
    gamma = log(2 / 3) + 1.5
    assert_same_rows(
        actual_df, [("d", 2, 1.5, 1.5, 2.0, 2.5, msle, -1.5, -1.25, poisson, gamma)]
    )


def test_desk_vote(run):
    predictions = [
        ("x", "A", 0.1),
        ("x", "A", 1.0),
        ("y", "A", 0.5),
        ("y", "A", 1.5),
        ("x", "B", 0.75),
        ("y", "B", 0.25),
    ]
    actual_df = run(
        calls.desk_vote,
        analyst_calls=[
            (i, desk, s, day(0), p) for i, (desk, s, p) in enumerate(predictions)
        ],
    )
    assert_same_rows(
        actual_df, [("A", day(0), 2, 1, 0, 0.75, 1), ("B", day(0), 2, 1, 0, 0.5, 0)]
    )


def test_ordered_target_merge(run):
    call_rows = [
        (1, "x", "A", day(1), None, 5.0),
        (2, "y", "A", day(1), None, 6.0),
        (3, "z", "A", day(3), None, 7.0),
    ]
    bars = [
        make_bar("A", 0, 1.0),
        make_bar("A", 1, 0.0),
        make_bar("A", 2, 2.0),
        make_bar("A", 3, 3.0),
    ]
    expected = [
        (1.0, None, None, "left"),
        (1.0, 6.0, "y", "right"),
        (2.0, 6.0, "y", "left"),
        (3.0, 7.0, "z", "both"),
    ]
    actual_df = run(
        calls.ordered_target_merge, analyst_calls=call_rows, price_archive=bars
    )
    assert_same_rows(actual_df, [("A", day(i), *row) for i, row in enumerate(expected)])


def test_signal_backtest(table):
    signals = [
        (day(0), 0.5, 1.0, 0.0, 0.0),
        (day(0), 0.0, -1.0, 0.0, 0.0),
        (day(1), 0.2, -1.0, 0.0, 0.0),
    ]
    schema = "trade_date date, daily_return double, " + ", ".join(
        f"{name}_signal double" for name in STRATEGIES
    )
    expected = [
        ("crossover", day(0), 2, 0.25, 0.5, 1.25),
        ("crossover", day(1), 1, -0.2, 0.0, 1.0),
    ]
    expected += [
        (strategy, day(i), 0, 0.0, None, 1.0)
        for strategy in ("vol_trend", "bollinger")
        for i in (0, 1)
    ]
    assert_same_rows(backtest(table(signals, schema)), expected)


def test_index_correlations(run):
    """Daily returns are 0, 1 and 2 for the index, and 0, 0 and 3 for the stock."""
    bars = [make_bar("A", i, close) for i, close in enumerate([1.0, 1.0, 1.0, 4.0])]
    index = [1.0, 1.0, 2.0, 6.0]
    actual_df = run(
        history.index_correlations,
        price_archive=bars,
        market_days=list(zip(map(day, range(4)), index)),
    )
    assert_same_rows(
        actual_df, [("A", 3, 1.5, sqrt(3) / 2, sqrt(3) / 2, 2 / sqrt(6), None)]
    )


def test_index_outperformers(run):
    lines = price_lines(
        {"C": [1, 3, 9], "B": [2, 4, 9], "A": [4, 8, 9], "ONCE": [0, 5]}
    )
    index = [(day(0), 5.0), (day(1), 10.0), (day(2), None)]
    actual_df = run(market.index_outperformers, price_lines=lines, market_days=index)
    tied_values = (day(0), 1.0, 1.0, 0.0, False)
    assert_same_rows(
        actual_df,
        [
            ("C", day(0), 2.0, 1.0, 1.0, True, 1),
            ("A", *tied_values, 2),
            ("B", *tied_values, 3),
        ],
    )


def test_local_outlier_factors(run):
    """Points at 0, 1 and 3 have k-distances 3, 2 and 3, giving mean reachability distances 2.5, 3 and 2.5."""
    actual_df = run(
        peers.local_outlier_factors,
        factor_snapshots=[make_snapshot(i, float(i)) for i in (0, 1, 3)],
    )
    assert_same_rows(
        actual_df, [(0, -11 / 12, False), (1, -1.2, False), (3, -11 / 12, False)]
    )


def test_neighbour_imputation(run):
    donors = [
        make_snapshot(i, value, 2.0**i)
        for i, value in enumerate([0.0, 1.0, -1.0, 2.0, 3.0, -3.0])
    ]
    actual_df = run(
        factor_preparation.neighbour_imputation,
        factor_snapshots=[*donors, make_snapshot(8, 0.0), (9, "A", day(0))],
    )
    assert_same_rows(actual_df, [(8, 5, 31 / 5), (9, 0, 63 / 6)])


def test_ownership_laplacian(run):
    links = [
        ("A", "B", 0.25),
        ("A", "B", 0.25),
        ("B", "A", 0.75),
        ("B", "C", 3.0),
        ("D", "D", 1.0),
        ("A", "C", -1.0),
    ]
    off_diagonal = [("A", "B", -1.0, -0.5), ("B", "C", -3.0, -sqrt(3) / 2)]
    expected = [
        *off_diagonal,
        *((b, a, *entries) for a, b, *entries in off_diagonal),
        ("D", "D", 0.0, 0.0),
    ]
    expected += [("A", "A", 1.0, 1.0), ("B", "B", 4.0, 1.0), ("C", "C", 3.0, 1.0)]
    assert_same_rows(run(listings.ownership_laplacian, ownership_links=links), expected)


def test_feed_cadence(run):
    lines = [
        ("f", i, "A", f"{day(number):%Y-%b-%d}")
        for i, number in enumerate([0, 4, 4, 1])
    ]
    actual_df = run(
        prices.feed_cadence,
        price_lines=lines,
        market_days=[(day(number),) for number in (-1, 0, 2, 4, 5)],
    )
    assert_same_rows(actual_df, [("A", 3, 1, 3, 1, 1, False)])


def test_sector_volume_pivot(run):
    companies = [
        ("A", None, "oil", "entry"),
        ("B", None, "oil", "prime"),
        ("C", None, "oil", "Prime"),
    ]
    bars = [
        make_bar("A", 0, 1.0, 2),
        make_bar("A", 1, 1.0, 4),
        make_bar("A", 31, 1.0, 12),
        make_bar("B", 0, 1.0, 6),
        make_bar("C", 0, 1.0, 99),
    ]
    monthly_rows = [
        (day(0), 3.0, 0.0, 6.0, 4.0),
        (day(31), 12.0, 0.0, 0.0, 12.0),
        (None, 6.0, 0.0, 6.0, 6.0),
    ]
    actual_df = run(market.sector_volume_pivot, listings=companies, price_archive=bars)
    assert_same_rows(
        actual_df, [(sector, *row) for sector in ("oil", None) for row in monthly_rows]
    )
