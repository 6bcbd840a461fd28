"""Test the per-symbol time series reports against NumPy and pandas reference implementations."""

import tracemalloc
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from numpy.polynomial import Polynomial
from pandas.tseries import holiday
from pyspark.sql import functions as F

from tapeloom.functions import calendars
from tapeloom.operators import correlation
from tapeloom.operators.correlation import most_correlated
from tapeloom.plans import history, market
from tapeloom.plans.sql import load_sql
from tests.support import (
    assert_same_rows,
    filter_finite_rows,
    to_sorted_pandas,
    price_lines,
    read,
    run_sql,
    write_tables,
)


def iter_close_series(data_dir):
    bars = (
        filter_finite_rows(read(data_dir, "price_archive"), ["close_px"])
        .query("close_px > 0")
        .sort_values("trade_date")
    )
    for symbol, rows in bars.groupby("symbol"):
        day_offsets = np.array(
            [(day - rows.trade_date.iloc[0]).days for day in rows.trade_date],
            dtype=float,
        )
        yield symbol, rows, day_offsets, rows.close_px.to_numpy()


def spline_slopes(x, y):
    """Solve a dense linear system for the knot derivatives of a cubic spline with not-a-knot boundary conditions."""
    n = len(x)
    h = np.diff(x)
    m = np.diff(y) / np.diff(x)
    matrix, rhs = np.zeros((n, n)), np.zeros(n)
    for k in range(1, n - 1):
        matrix[k, k - 1 : k + 2] = h[k], 2 * (h[k - 1] + h[k]), h[k - 1]
        rhs[k] = 3 * (h[k] * m[k - 1] + h[k - 1] * m[k])
    for row, k in ((0, 0), (n - 1, n - 3)):
        matrix[row, k : k + 3] = (
            h[k] ** -2,
            h[k] ** -2 - h[k + 1] ** -2,
            -h[k + 1] ** -2,
        )
        rhs[row] = 2 * (m[k] / h[k] ** 2 - m[k + 1] / h[k + 1] ** 2)
    return np.linalg.solve(matrix, rhs)


def monotone_slopes(x, y):
    def compute_end_slope(h0, h1, m0, m1):
        d = ((2 * h0 + h1) * m0 - h0 * m1) / (h0 + h1)
        if np.sign(d) != np.sign(m0):
            return 0
        return 3 * m0 if np.sign(m0) != np.sign(m1) and abs(d) > 3 * abs(m0) else d

    h, m = np.diff(x), np.diff(y) / np.diff(x)
    interior_slopes = [
        3 * (h0 + h1) / ((2 * h1 + h0) / m0 + (h1 + 2 * h0) / m1) if m0 * m1 > 0 else 0
        for h0, h1, m0, m1 in zip(h, h[1:], m, m[1:])
    ]
    return [
        compute_end_slope(h[0], h[1], m[0], m[1]),
        *interior_slopes,
        compute_end_slope(h[-1], h[-2], m[-1], m[-2]),
    ]


def test_spline_gap_fill(spark, data):
    expected = []
    for symbol, rows, x, y in iter_close_series(data):
        if len(x) < 4:
            continue
        knot_slopes = monotone_slopes(x, y), spline_slopes(x, y)
        for day in set(read(data, "market_days").trade_date) - set(rows.trade_date):
            x_new = (day - rows.trade_date.iloc[0]).days
            if 0 < x_new < x[-1]:
                k = np.searchsorted(x, x_new) - 1
                h = x[k + 1] - x[k]
                t = (x_new - x[k]) / (x[k + 1] - x[k])
                basis = [
                    2 * t**3 - 3 * t**2 + 1,
                    3 * t**2 - 2 * t**3,
                    h * (t**3 - 2 * t**2 + t),
                    h * (t**3 - t**2),
                ]
                expected.append(
                    (
                        symbol,
                        day,
                        *(
                            np.dot(basis, [y[k], y[k + 1], d[k], d[k + 1]])
                            for d in knot_slopes
                        ),
                    )
                )
    assert_same_rows(history.spline_gap_fill(spark, data), expected)


def test_smoothed_closes(spark, data):
    expected = []
    for symbol, rows, _, y in iter_close_series(data):
        for i, day in enumerate(rows.trade_date):
            mean = np.dot(y[i - 4 : i + 1], [1, 2, 3, 2, 1]) / 9 if i >= 4 else None
            start = min(max(i - 3, 0), len(y) - 7)
            coeffs = (
                np.polyfit(np.arange(7) + start - i, y[start : start + 7], 2)[:0:-1]
                if start >= 0
                else [None] * 2
            )
            expected.append((symbol, day, mean, mean if i % 5 == 4 else None, *coeffs))
    assert_same_rows(history.smoothed_closes(spark, data), expected)


def test_price_spectrum(spark, data):
    expected = []
    for symbol, _, _, y in iter_close_series(data):
        r = y[1:] / y[:-1] - 1
        n, t = len(r), np.arange(len(r))
        for k in range(n if n >= 40 else 0):
            angle = 2 * np.pi * k * t / n
            u = (t - k + 0.5) / 4
            fourier = (
                [r @ np.cos(angle), -r @ np.sin(angle)] if k <= n / 2 else [None, None]
            )
            ricker = (
                (1 - u**2)
                * np.exp(-(u**2) / 2)
                * 2
                / (12**0.5 * np.pi**0.25)
                * ((t >= k - 20) & (t <= k + 19))
            )
            expected.append(
                (
                    symbol,
                    k,
                    *fourier,
                    2 * r @ np.cos(np.pi * k * (2 * t + 1) / (2 * n)),
                    r @ ricker,
                )
            )
    assert_same_rows(history.price_spectrum(spark, data), expected)


def test_price_trends(spark, data):
    expected = []
    for symbol, _, x, y in iter_close_series(data):
        if len(x) >= 3:
            slope, intercept = np.polyfit(x, y, 1)
            std_error = np.sqrt(
                ((y - intercept - slope * x) ** 2).sum()
                / (len(x) - 2)
                / (len(x) * x.var())
            )
            r = np.corrcoef(x, y)[0, 1] if np.ptp(y) else 0.0
            expected.append(
                (
                    symbol,
                    len(x),
                    slope,
                    intercept,
                    r,
                    std_error,
                    Polynomial.fit(x, y, 2).deriv(2)(0) / 2,
                )
            )
    assert_same_rows(history.price_trends(spark, data), expected)


def test_user_function_series(spark, data):
    expected = []
    for symbol, rows, _, y in iter_close_series(data):
        rise_flags = "".join(
            "r" if current > previous else " " for previous, current in zip(y, y[1:])
        )
        anchor = y[0]
        for i, bar in enumerate(rows.itertuples()):
            anchor = y[i] if abs(y[i] / anchor - 1) > 0.05 else anchor
            typical = (bar.high_px + bar.low_px + bar.close_px) / 3
            window = y[max(i - 9, 0) : i + 1]
            deviation = np.abs(window - window.mean()).mean() if i >= 9 else None
            longest_rise = max(map(len, rise_flags.split()), default=0)
            expected.append(
                (
                    symbol,
                    bar.trade_date,
                    typical if np.isfinite(typical) else None,
                    deviation,
                    anchor,
                    longest_rise,
                )
            )
    assert_same_rows(history.user_function_series(spark, data), expected)


def test_each_user_function_can_be_overridden(spark, tiny):
    funcs = {
        "per_row": lambda high, low, close: close,
        "per_window": lambda windows: windows[:, -1],
    }
    actual = history.user_function_series(
        spark, tiny, **funcs, per_series=np.negative, per_symbol=lambda closes: 7
    )
    assert actual.where(
        "typical_px <> mean_abs_dev OR typical_px <> -anchor_px OR longest_rise <> 7"
    ).isEmpty()


def test_settlement_calendar(spark, small):
    holidays = []
    for year in range(2017, 2022):
        for fixed_date in (
            date(year, 1, 1),
            date(year, 7, 4),
            date(year, 11, 11),
            date(year, 12, 25),
        ):
            holidays.append(
                np.datetime64(fixed_date) + {5: -1, 6: 1}.get(fixed_date.weekday(), 0)
            )
        for month, weekday, offset in [
            (1, "Mon", 2),
            (2, "Mon", 2),
            (6, "Mon", -1),
            (9, "Mon", 0),
            (10, "Mon", 1),
            (11, "Thu", 3),
        ]:
            holidays.append(
                np.busday_offset(date(year, month, 1), offset, "forward", weekday)
            )
    bars = read(small, "price_archive")[["symbol", "trade_date"]]
    days = bars.trade_date.to_numpy("datetime64[D]")
    calendar = np.busdaycalendar(holidays=holidays)
    months = days.astype("datetime64[M]")
    review_dates = pd.DatetimeIndex(days) + pd.DateOffset(months=3)
    expected = bars.assign(
        is_holiday=np.isin(days, holidays),
        settle_date=np.busday_offset(days, 2, "backward", busdaycal=calendar).tolist(),
        business_day_no=np.busday_count(months, days + 1, busdaycal=calendar),
        business_month_end=np.busday_offset(
            months + 1, -1, "forward", busdaycal=calendar
        ).tolist(),
        quarter_end=pd.DatetimeIndex(days).to_period("Q").end_time.date,
        review_date=review_dates.date,
        days_to_review=(review_dates - pd.DatetimeIndex(days)).days,
    )
    assert_same_rows(history.settlement_calendar(spark, small), expected)


def test_regime_shift_test(spark, data):
    expected = []
    returns = filter_finite_rows(
        run_sql(data, load_sql("daily_returns")).to_pandas(), ["daily_return"]
    )
    for symbol, rows in returns.groupby("symbol"):
        r, is_after = (
            rows.daily_return.to_numpy(),
            (rows.trade_date >= date(2020, 2, 24)).to_numpy(),
        )
        semi_iqr = np.diff(np.percentile(r, [25, 75]))[0] / 2
        if min(is_after.sum(), (~is_after).sum()) >= 25 and semi_iqr > 0:
            features = np.transpose(
                [f(t * r / semi_iqr) for f in (np.cos, np.sin) for t in (0.4, 0.8)]
            )
            mean_diff = features[is_after].mean(axis=0) - features[~is_after].mean(
                axis=0
            )
            cov = sum(
                np.cov(sample.T, bias=True) / len(sample)
                for sample in (features[is_after], features[~is_after])
            )
            w = mean_diff @ np.linalg.solve(cov, mean_diff)
            expected.append(
                (
                    symbol,
                    int((~is_after).sum()),
                    int(is_after.sum()),
                    w,
                    np.exp(-w / 2) * (1 + w / 2),
                )
            )
    assert_same_rows(market.regime_shift_test(spark, data), expected)


@pytest.mark.parametrize("block_size", [100, 10**6])
def test_most_correlated_is_independent_of_block_size_and_skips_constant_overlaps(
    table, block_size
):
    rng = np.random.default_rng(5)
    days = pd.date_range("2020-01-01", periods=30).date
    wide = pd.DataFrame(rng.normal(size=(30, 7)), days, list("ABCDEFG")).assign(
        B=lambda pdf: pdf.A, H=0.1
    )
    wide.iloc[:22, 2], wide.iloc[22:, 3], wide.iloc[:15, 4] = 0.3, np.nan, np.nan
    rows = [(symbol, day, value) for (day, symbol), value in wide.stack().items()]
    returns = table(rows, "symbol string, trade_date date, daily_return double")
    groups = [(name, 1) for name in wide]
    expected = []
    for symbol in wide:
        overlaps = {
            peer: wide[[symbol, peer]].dropna() for peer in wide if peer != symbol
        }
        scored = [
            (-round(overlap.corr().iloc[0, 1], 9), peer, len(overlap))
            for peer, overlap in overlaps.items()
            if len(overlap) >= 20 and overlap.nunique().min() > 1
        ]
        expected += [
            (symbol, peer, n, -score, rank)
            for rank, (score, peer, n) in enumerate(sorted(scored)[:3], 1)
        ]
    assert_same_rows(
        most_correlated(
            returns, table(groups, "symbol string, group int"), 3, 20, block_size
        ),
        expected,
    )


def test_moving_average_gap(spark, data):
    expected = []
    for _, rows in (
        read(data, "price_archive").sort_values("trade_date").groupby("symbol")
    ):
        close = rows.close_px.where(rows.close_px.between(0, np.inf, "neither"))
        fast, slow = (
            close.ewm(span=span, adjust=False, ignore_na=True).mean()
            for span in (12, 26)
        )
        mean_30d = (
            close.set_axis(pd.DatetimeIndex(rows.trade_date))
            .rolling("30D")
            .mean()
            .to_numpy()
        )
        expected.append(
            rows[["symbol", "trade_date"]].assign(
                mean_12=fast, mean_26=slow, gap=fast - slow, mean_30_days=mean_30d
            )
        )
    assert_same_rows(history.moving_average_gap(spark, data), pd.concat(expected))


def test_price_curve_summaries(spark, data):
    def simpson(x, y):
        return sum(
            Polynomial.fit(x[k : k + 3], y[k : k + 3], 2).integ(lbnd=x[k])(x[k + 2])
            for k in range(0, len(x) - 2, 2)
        )

    expected = []
    for symbol, _, x, y in iter_close_series(data):
        if len(x) > 3:
            end_areas = np.trapezoid(y[:2], x[:2]) + np.trapezoid(y[-2:], x[-2:])
            simpson_area = (
                simpson(x, y)
                if len(x) % 2
                else (simpson(x, y) + simpson(x[1:], y[1:]) + end_areas) / 2
            )
            expected.append(
                (
                    symbol,
                    np.trapezoid(y, x) / x[-1],
                    simpson_area / x[-1],
                    np.polyfit(x, y, 3)[::-1],
                )
            )
    assert_same_rows(history.price_curve_summaries(spark, data), expected)


def test_typical_monthly_returns(spark, small):
    returns = filter_finite_rows(
        run_sql(small, load_sql("daily_returns")).to_pandas(), ["daily_return"]
    )
    expected = []
    for month, rows in returns.groupby(
        [day.replace(day=1) for day in returns.trade_date]
    ):
        x = np.sort(rows.daily_return)
        n_trim = len(rows) // 5
        std_error = x.clip(x[n_trim], x[-n_trim - 1]).std(ddof=1) / (
            0.6 * np.sqrt(len(x))
        )
        expected.append(
            (
                month,
                len(x),
                x[n_trim:-n_trim].mean(),
                std_error,
                np.quantile(x, [0.25, 0.75], method="median_unbiased"),
            )
        )
    assert_same_rows(market.typical_monthly_returns(spark, small), expected)


def quadratic_spline(x, y, x_new):
    """Evaluate the interpolating quadratic spline at ``x_new`` using a truncated power basis."""
    knots = (x[1:-2] + x[2:-1]) / 2

    def build_basis(points):
        return np.c_[np.vander(points, 3), np.maximum(points[:, None] - knots, 0) ** 2]

    return build_basis(x_new) @ np.linalg.solve(build_basis(x), y)


def akima_curve(x, y, x_new):
    slopes = np.pad(np.diff(y) / np.diff(x), 1, "reflect", reflect_type="odd")
    a, b, c, d = np.lib.stride_tricks.sliding_window_view(
        np.pad(slopes, 1, "reflect", reflect_type="odd"), 4
    ).T
    weight = abs(d - c) + abs(b - a)
    weighted = (abs(d - c) * b + abs(b - a) * c) / np.maximum(weight, 1e-300)
    derivatives = np.where(weight > 1e-9 * weight.max(), weighted, (a + d) / 2)
    left = np.searchsorted(x, x_new) - 1
    width = x[left + 1] - x[left]
    d0 = derivatives[left]
    d1 = derivatives[left + 1]
    t, secant = (x_new - x[left]) / width, c[left]
    return y[left] + width * (
        d0 * t + (3 * secant - 2 * d0 - d1) * t**2 + (d0 + d1 - 2 * secant) * t**3
    )


def test_gap_fill_backtest_estimates_held_out_closes_without_leakage(spark, tmp_path):
    rng = np.random.default_rng(8)
    series = {
        "A": rng.uniform(5, 9, 40),
        "SIX": rng.uniform(5, 9, 6),
        "FIVE": np.ones(5),
    }
    series["KINK"] = np.maximum(np.arange(20.0), 5)
    bars, expected = [], []
    for symbol, closes in series.items():
        days = (
            np.arange(len(closes))
            if symbol == "KINK"
            else rng.integers(1, 4, len(closes)).cumsum()
        )
        dates = np.array([date(2019, 1, 1) + timedelta(days=int(day)) for day in days])
        bars += [
            (symbol, day, None, None, None, close) for day, close in zip(dates, closes)
        ]
        is_held_out = np.isin(np.arange(len(closes)), np.arange(4, len(closes) - 1, 5))
        x = days[~is_held_out].astype(float)
        y = closes[~is_held_out]
        x_new = days[is_held_out].astype(float)
        estimates = (
            np.interp(x_new, x, y),
            quadratic_spline(x, y, x_new),
            akima_curve(x, y, x_new),
        )
        expected += [
            (symbol, *row)
            for row in zip(dates[is_held_out], closes[is_held_out], *estimates)
        ]
    actual = history.gap_fill_backtest(
        spark, write_tables(tmp_path / "data", price_archive=bars), str(tmp_path)
    )
    assert_same_rows(actual, expected, atol=1e-7)
    errors = (
        pd.read_parquet(tmp_path / "errors").set_index("method").mean_relative_error
    )
    assert errors["linear_px"] == pytest.approx(
        np.mean([abs(row[3] / row[2] - 1) for row in expected])
    )


def test_relative_volume_matches_ewma_recurrence(spark, damaged):
    calendar = sorted(read(damaged, "market_days").trade_date)
    decay = 2 ** (-1 / 10)
    expected = []
    for symbol, bars in read(damaged, "price_archive").groupby("symbol"):
        volumes, ewma, gap = dict(zip(bars.trade_date, bars.volume)), None, 0
        for day in (day for day in calendar if min(volumes) <= day <= max(volumes)):
            volume = int(volumes[day]) if volumes.get(day, -1) >= 0 else None
            prev = ewma
            gap = gap + 1
            if volume is not None:
                prev_weight = 0 if ewma is None else decay**gap
                ewma = (prev_weight * (ewma or 0) + (1 - decay) * volume) / (
                    prev_weight + 1 - decay
                )
                gap = 0
            expected.append(
                (
                    symbol,
                    day,
                    volume,
                    ewma,
                    volume / prev if prev and volume is not None else None,
                )
            )
    assert_same_rows(history.relative_volume(spark, damaged), expected, rtol=1e-12)


def test_expected_volume_matches_ridge_regression_on_log_volume(spark, data, tmp_path):
    bars = filter_finite_rows(read(data, "price_archive"), ["open_px", "close_px"])
    bars = bars.query("open_px > 0 and close_px > 0 and volume >= 0")
    bars = bars.merge(read(data, "listings"), how="left")
    train = (bars.trade_date < date(2019, 5, 1)).to_numpy()
    features = [np.abs(np.log(bars.close_px / bars.open_px))]
    for levels in (bars.sector, bars.tier):
        features += [
            levels.isna(),
            *(levels == level for level in sorted(levels[train].dropna().unique())[1:]),
        ]
    x = np.array([np.ones(len(bars)), *features], dtype=float).T
    y = np.log1p(bars.volume.to_numpy())
    fitted = x @ np.linalg.solve(
        x[train].T @ x[train] + np.diag([0, *[1] * len(features)]),
        x[train].T @ y[train],
    )
    expected = bars[["symbol", "trade_date", "volume"]].assign(
        log_prediction=fitted, expected_volume=np.expm1(fitted)
    )
    assert_same_rows(
        history.expected_volume_model(spark, data, str(tmp_path)), expected[~train]
    )
    assert pd.read_parquet(tmp_path / "model_table").shape == (
        len(bars),
        3 + len(features),
    )


@pytest.mark.parametrize(
    ("rule", "same"),
    [
        (calendars.FixedHoliday(1, 1), {"observance": holiday.nearest_workday}),
        (
            calendars.FixedHoliday(1, 1, calendars.SUNDAY_TO_MONDAY),
            {"observance": holiday.sunday_to_monday},
        ),
        (
            calendars.FixedHoliday(1, 1, calendars.WEEKEND_TO_MONDAY),
            {"observance": holiday.next_monday},
        ),
        (
            calendars.FixedHoliday(1, 1, calendars.WEEKEND_TO_FRIDAY),
            {"observance": holiday.previous_friday},
        ),
        (
            calendars.FixedHoliday(1, 1, calendars.SECOND_OF_TWO_DAYS),
            {"observance": holiday.next_monday_or_tuesday},
        ),
        (
            calendars.EasterHoliday(-2),
            {"offset": [pd.offsets.Easter(), pd.offsets.Day(-2)]},
        ),
    ],
)
def test_holiday_rules_match_pandas_over_four_centuries(spark, rule, same):
    start, end = date(1800, 2, 1), date(2199, 11, 1)
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end))).alias("day")
    )
    expected = holiday.Holiday("day", month=1, day=1, **same).dates(start, end)
    assert_same_rows(days.where(rule.falls_on(F.col("day"))), list(zip(expected.date)))


def test_calendar_audit_finds_missing_and_unexpected_days(spark, tmp_path):
    days = [date(2020, 4, day) for day in range(9, 15)]
    lines = price_lines({"A": [1, 1], "B": [1]}, days[0]) * 2
    data_dir = write_tables(
        tmp_path / "data", price_lines=lines, market_days=[(days[3],), (days[4],)]
    )
    expected = [
        (None, True, days[4], 2, "missing"),
        ("good_friday", False, days[4], 1, "unexpected"),
    ]
    expected += [
        (None, False, days[4], 0, None),
        (None, False, days[4], 0, "unexpected"),
    ]
    expected += [(None, True, days[5], 0, None)]
    assert_same_rows(
        market.exchange_calendar_audit(spark, data_dir),
        [(day, *row) for day, row in zip(days, expected)],
    )


def test_exchange_calendar_has_nine_holidays_per_year(spark, tiny):
    audit = to_sorted_pandas(
        market.exchange_calendar_audit(spark, tiny).where("year(calendar_date) = 2017")
    )
    assert (audit.holiday.nunique(), audit.is_session.sum(), audit.holiday[1]) == (
        9,
        251,
        "new_year",
    )


def test_best_peers_does_not_densify_short_histories_over_full_calendar(monkeypatch):
    returns = np.random.default_rng(2).normal(size=(1200, 20))
    symbol_ids = np.arange(1200)
    days = symbol_ids[:, None] % 200 * 20 + np.arange(20)
    block_columns = dict.fromkeys(["block", "low", "high"], [0] * 1200)
    tile = pa.table(
        {
            "symbol": symbol_ids,
            "day": days.tolist(),
            "daily_return": returns.tolist(),
            **block_columns,
        }
    )
    monkeypatch.setattr(correlation, "_SYMBOLS_PER_STEP", 50)
    tracemalloc.start()
    try:
        actual = pa.concat_tables(correlation._best_peers(tile, 1, 20))
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak_bytes < 1200 * 4000 * 8 / 4
    is_pair = (days[:, :1] == days[:, 0]) & (symbol_ids[:, None] != symbol_ids)
    best_peers = (
        actual.to_pandas().sort_values("score").groupby("symbol").peer_symbol.last()
    )
    assert list(best_peers) == list(
        np.where(is_pair, np.corrcoef(returns), -2).argmax(axis=1)
    )
