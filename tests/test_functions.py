"""Test column expressions against known values, especially where the equivalent Spark built-in behaves differently."""

import math
from datetime import date, datetime, timedelta
from fractions import Fraction

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tapeloom.functions import (
    aggregates,
    distributions,
    finance,
    numeric,
    temporal,
    text,
    vectors,
)
from tapeloom.functions.calendars import US_BANK_CALENDAR
from tests.support import column

INF, NAN = math.inf, math.nan


@pytest.fixture
def evaluate(table):
    """Return a helper that evaluates an expression on column ``x`` for a list of input values."""

    def run(expression, values, data_type="double"):
        return column(
            table(list(enumerate(values)), f"id int, x {data_type}").withColumn(
                "y", expression
            ),
            "y",
        )

    return run


def test_arithmetic_follows_ieee_and_never_raises(table):
    values = [-7.0, -0.0, 0.0, 2.5, 3.0, INF, NAN, None]
    a, b = np.array([(a, b) for a in values for b in values], dtype=float).T
    df = table(
        [(i, *pair) for i, pair in enumerate((a, b) for a in values for b in values)],
        "id int, a double, b double",
    )
    with np.errstate(all="ignore"):
        cases = [
            (numeric.divide("a", "b"), a / b),
            (numeric.floor_divide("a", "b"), np.floor(a / b)),
            (numeric.modulo("a", "b"), a % b),
            (numeric.log("a"), np.log(a)),
            (numeric.log("a", 10), np.log10(a)),
            (numeric.sqrt("a"), np.sqrt(a)),
            (numeric.ceil("a"), np.ceil(a)),
            (numeric.power("a", 2.5), a**2.5),
            (numeric.nan_to_number("a"), np.nan_to_num(a)),
        ]
    for expression, expected in cases:
        actual = column(df.withColumn("y", expression), "y")
        assert actual == pytest.approx(
            [None if math.isnan(value) else value for value in expected]
        )


def test_clip_preserves_null_and_holds_treats_null_as_false(evaluate):
    assert evaluate(numeric.clip("x", 0.0, 1.0), [-1.0, 0.5, 2.0, None]) == [
        0.0,
        0.5,
        1.0,
        None,
    ]
    assert evaluate(~numeric.holds(F.col("x") == 1), [1.0, 2.0, None]) == [
        False,
        True,
        True,
    ]


def test_parse_decimal_is_strict(evaluate):
    valid = {"1": 1.0, "-1.": -1.0, "+.5": 0.5, "1e3": 1000.0, "1.5E-2": 0.015}
    # Synthetic invalid inputs.
    invalid = [
        "",
        ".",
        "7.5d",
        "1f",
        "0x1p3",
        "inf",
        "NaN",
        "1,2",
        "1e",
        "1e999",
        "9" * 400,
        "1\n",
        "\t1",
        "٣",
        None,
    ]
    assert evaluate(text.parse_decimal("x"), [*valid, *invalid], "string") == [
        *valid.values(),
        *[None] * len(invalid),
    ]


def test_parse_integer_is_exact_to_64_bits(evaluate):
    cases = {
        "1200": 1200,
        "1.2E+07": 12_000_000,
        "-100.00": -100,
        "1500e-2": 15,
        "0e999999999999": 0,
        "9223372036854775807": 2**63 - 1,
        "-9223372036854775808": -(2**63),
        "0" * 50 + "7": 7,
        "9223372036854775808": None,
        "1.5": None,
        "15e-1": None,
        "1e999999999": None,
        "1." + "0" * 60 + "1": None,
    }
    assert evaluate(text.parse_integer("x"), list(cases), "string") == list(
        cases.values()
    )


def test_parsing_random_numeric_strings_matches_exact_arithmetic(evaluate):
    rng = np.random.default_rng(19)
    tokens = ["0", "000", "1", "25", "9" * 18, ".", "e", "E-", "-", "+"]
    inputs = ["".join(rng.choice(tokens, rng.integers(1, 7))) for _ in range(5000)]

    def parse_expected(raw):
        try:
            value = float(raw)
        except ValueError:
            return None, None
        if not math.isfinite(value):
            return None, None
        is_zero = not raw.lower().partition("e")[0].strip("+-0.")
        exact = (
            Fraction(raw)
            if 1 <= abs(value) <= 1e19
            else Fraction(0 if is_zero else 0.5)
        )
        return value, (
            int(exact) if exact.denominator == 1 and -(2**63) <= exact < 2**63 else None
        )

    parsed = F.struct(text.parse_decimal("x"), text.parse_integer("x"))
    assert [tuple(row) for row in evaluate(parsed, inputs, "string")] == list(
        map(parse_expected, inputs)
    )


def test_parse_named_month_date_rejects_invalid_dates_and_formats(evaluate):
    invalid = [
        "2019-Feb-29",
        "2019-jun-01",
        "2019-JUN-01",
        "2019-Jun-1",
        "2019-June-01",
        "2019-Okt-07",
        "43831",
        None,
    ]
    actual = evaluate(
        temporal.parse_named_month_date("x"), ["2020-Feb-29", *invalid], "string"
    )
    assert actual == [date(2020, 2, 29), *[None] * len(invalid)]


def test_parse_time_uses_utc_even_in_local_dst_gap(evaluate):
    valid = [
        "2020-03-08 02:30:00",
        "2020-03-07T21:00:00-05:30",
        "2020-03-08T03:30:00+01:00",
        "03/08/2020 02:30",
        "1583634600",
    ]
    invalid = [
        "2020-02-30 10:00:00",
        "2020-03-08 24:00:00",
        "2020-03-08 10:00:60",
        "2020-03-08T02:30:00",
        "1" * 11,
        "now",
    ]
    actual = evaluate(temporal.parse_time("x"), valid + invalid, "string")
    assert actual == [datetime(2020, 3, 8, 2, 30)] * len(valid) + [None] * len(invalid)


def test_timestamp_rounding_matches_pandas(evaluate):
    starts = [datetime(1969, 12, 31, 22), datetime(2020, 3, 8, 1)]
    times = [
        start + timedelta(minutes=30 * n, microseconds=us)
        for start in starts
        for n in range(5)
        for us in (0, 1)
    ]
    hour = timedelta(hours=1)
    index = pd.DatetimeIndex(times)
    assert evaluate(temporal.floor_time("x", hour), times, "timestamp_ntz") == list(
        index.floor("h")
    )
    assert evaluate(temporal.ceil_time("x", hour), times, "timestamp_ntz") == list(
        index.ceil("h")
    )
    assert evaluate(temporal.round_time("x", hour), times, "timestamp_ntz") == list(
        index.round("h")
    )
    assert (
        evaluate(
            temporal.from_epoch(temporal.epoch_micros("x")), times, "timestamp_ntz"
        )
        == times
    )


def test_time_of_day_ranges_may_wrap_around_midnight(evaluate):
    times = [datetime(2020, 1, 1, hour) for hour in (1, 2, 12, 22)]
    is_overnight = temporal.between_times("x", timedelta(hours=22), timedelta(hours=1))
    assert evaluate(is_overnight, times, "timestamp_ntz") == [True, False, False, True]


def test_durations_and_periods(evaluate):
    inputs = ["2 days 03:04:05.5", "-00:00:01", "soon"]
    assert evaluate(
        temporal.total_seconds(temporal.parse_duration("x")), inputs, "string"
    ) == [183845.5, -1.0, None]
    parts = evaluate(
        temporal.duration_parts(temporal.parse_duration("x")), inputs, "string"
    )
    assert tuple(parts[0]) == (2, 3, 4, 5.5)
    assert evaluate(
        temporal.period_start("x", "quarter", 1), [date(2019, 11, 30)], "date"
    ) == [date(2020, 1, 1)]
    assert evaluate(
        temporal.period_end("x", "month", 3), [date(2019, 11, 30)], "date"
    ) == [date(2020, 2, 29)]


def test_weekend_holidays_are_observed_on_weekdays_across_year_boundary(evaluate):
    days = [
        date(2021, 12, 31),
        date(2022, 1, 1),
        date(2021, 7, 5),
        date(2021, 5, 31),
        date(2021, 5, 24),
    ]
    assert evaluate(US_BANK_CALENDAR.is_holiday("x"), days, "date") == [
        True,
        False,
        True,
        True,
        False,
    ]
    shifted = [
        evaluate(US_BANK_CALENDAR.add_business_days("x", n), days[1:2], "date")[0]
        for n in (-1, 0, 2)
    ]
    assert shifted == [date(2021, 12, 30), date(2022, 1, 3), date(2022, 1, 4)]


def test_recoding_and_fingerprints(evaluate, table):
    assert evaluate(
        text.recode("x", {"buy": 1}, 0), ["buy", "Buy", None], "string"
    ) == [1, 0, 0]
    assert evaluate(
        text.ordinal_encode("x", ["low", "high"]), ["high", "odd", None], "string"
    ) == [1, None, None]
    df = table(
        [(0, 1.0, None), (1, None, 1.0), (2, 1.0, None)], "id int, a double, b double"
    )
    original, swapped, duplicate = column(
        df.withColumn("y", text.fingerprint("a", "b")), "y"
    )
    assert original == duplicate != swapped


def test_vector_functions_are_numerically_stable(evaluate):
    def run(expression, *values):
        return evaluate(expression, values, "array<double>")

    assert run(vectors.log_sum_exp("x"), [1000.0, 1000.0]) == [
        pytest.approx(1000 + math.log(2))
    ]
    assert run(vectors.softmax("x"), [1000.0, 1000.0]) == [[0.5, 0.5]]
    assert run(vectors.log_softmax("x"), [1000.0, 0.0]) == [[0.0, -1000.0]]
    assert run(vectors.normalize("x"), [0.0, 0.0], [3e200, 4e200]) == [
        [0.0, 0.0],
        pytest.approx([0.6, 0.8]),
    ]
    assert run(vectors.norm("x", INF), [1.0, -2.0]) == [2.0]
    assert run(
        vectors.distance("x", F.array(F.lit(0.0), F.lit(0.0)), 3), [3.0, -4.0]
    ) == [pytest.approx(91 ** (1 / 3))]
    assert run(vectors.monomials("x", 2, (1, 2)), [2.0, 3.0]) == [[2, 3, 4, 6, 9]]
    is_valid = run(
        numeric.holds(vectors.is_nonempty_finite("x")),
        [1.0],
        [1.0, None],
        [NAN],
        [-INF, 1.0],
        [INF],
        [],
        None,
    )
    assert is_valid == [True] + [False] * 6


def test_aggregates_of_empty_and_constant_groups(table):
    df = table(
        [(i, 0.1, None) for i in range(7)], "id int, flat double, absent double"
    ).repartition(3)
    actual = df.agg(
        aggregates.sum_or_zero("absent"),
        aggregates.product_or_one("absent"),
        aggregates.sample_skewness("flat"),
        aggregates.sample_kurtosis("flat"),
        aggregates.correlation("id", "flat"),
    )
    assert tuple(actual.first()) == (0, 1, 0, 0, None)


def test_distribution_tails_match_tabulated_values():
    assert distributions.chi_square_tail(
        [3.841458821, 9.487729037, 124.3421134], [1, 4, 100]
    ) == pytest.approx(0.05)
    critical_values = np.array([4.964602744, 3.098391212])
    assert distributions.f_tail(
        critical_values, np.array([1, 3]), np.array([10, 20])
    ) == pytest.approx(0.05)
    assert distributions.beta_cdf([0, 0.5, 1], 5e5, 5e5) == pytest.approx([0, 0.5, 1])
    assert distributions.f_tail(np.array([3.841458821]), 1, 1e8) == pytest.approx(
        0.05, rel=1e-5
    )
    assert distributions.normal_quantile(np.array([0.975])) == pytest.approx(
        1.959963985
    )


def test_irr_is_the_root_nearest_zero(evaluate):
    cases = [
        ([-100.0, 100.0, 0.0, 7.0], 0.06206),
        ([-5.0, 10.5, 1.0, -8.0, 1.0], 0.0886),
        ([0.0, -100.0, 50.0, 0.0], -0.5),
        ([-1.0, 1000.0], 999.0),
        ([-100.0, 50.0, 50.0], 0.0),
        ([-100.0, 220.0, -121.0], 0.1),
        ([-1.0, 1.0, -1.0], None),
        ([1.0, 2.0], None),
        ([0.0, 0.0], None),
    ]
    actual = evaluate(
        finance.internal_rate_of_return("x"),
        [flows for flows, _ in cases],
        "array<double>",
    )
    assert actual == pytest.approx([rate for _, rate in cases], abs=1e-5)
