"""Tests for tick and interval operators on synthetic data with tied timestamps on bucket and window boundaries."""

from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tapeloom.operators import ticks
from tapeloom.operators.intervals import join_points_to_periods
from tapeloom.operators.joins import tile_for_join
from tapeloom.operators.resample import DailyIntervals, last_per_interval
from tapeloom.plans import quotes, tape
from tapeloom.plans.sql import load_sql
from tapeloom.sources.tables import load
from tests.support import assert_same_rows, run_sql, write_tables


@pytest.fixture(scope="module")
def coarse(spark, tmp_path_factory):
    rng = np.random.default_rng(3)

    def sample_tick():
        steps = rng.choice([0, 144, 576, 50_000]) + rng.choice([1, 12]) * rng.integers(
            -9, 9
        )
        symbol = str(rng.choice(["HOT", "HOT", "B"]))
        return symbol, datetime(2020, 3, 7, 18) + int(steps) * timedelta(minutes=2.5)

    trades = [
        (i, symbol, ts, ts, 10.0 + i % 7, 1 + i % 5, "v", "buy")
        for i in range(400)
        for symbol, ts in [sample_tick()]
    ]
    book_quotes = [
        (1000 - i, *sample_tick(), 9.0 + i % 3, 1, 11.0, 1) for i in range(90)
    ]
    durations = [None, 0, -5, 2.5, 5, 60, 3000, 500_000]
    halts = [
        (
            i,
            symbol,
            ts,
            (
                None
                if durations[i % 8] is None
                else ts + timedelta(minutes=durations[i % 8])
            ),
        )
        for i in range(64)
        for symbol, ts in [sample_tick()]
    ]
    return write_tables(
        tmp_path_factory.mktemp("coarse"),
        trades=trades,
        book_quotes=book_quotes,
        halt_periods=halts,
    )


@pytest.mark.parametrize(
    "report",
    [
        quotes.trade_quote_asof,
        quotes.time_weighted_spread,
        quotes.trades_in_halts,
        quotes.overlapping_halts,
        tape.trailing_trade_window,
        tape.session_activity,
        tape.hourly_bars,
        tape.market_event_tape,
    ],
    ids=lambda report: report.__name__,
)
@pytest.mark.parametrize(
    "bucket", [timedelta(seconds=70), timedelta(hours=6)], ids=["narrow", "wide"]
)
def test_reports_match_sql_for_tied_and_boundary_timestamps(
    spark, coarse, monkeypatch, report, bucket
):
    monkeypatch.setattr(ticks, "WIDEST_BUCKET", bucket)
    assert_same_rows(report(spark, coarse), run_sql(coarse, load_sql(report.__name__)))


def test_bucket_width_adapts_to_peak_rate_per_key_without_changing_results(table):
    start = datetime(2020, 3, 2, 9)
    events = [
        ("HOT" if i % 5 else "B", start + timedelta(seconds=i / 10), i)
        for i in range(500)
    ]
    events = table(events, "symbol string, at timestamp_ntz, id int")
    widths = ticks.bucket_width(events, ["symbol"], "at", rows_per_bucket=40)
    assert [width.total_seconds() for width in widths.busy.values()] == pytest.approx(
        [6, 24]
    )
    assert widths.usual == ticks.WIDEST_BUCKET

    def compute_aggregates(bucket_width):
        common_args = (["symbol"], "at", "id", bucket_width)
        duration = timedelta(seconds=15)
        summed_df = ticks.with_trailing_aggregates(
            events, *common_args, duration, {"total": (F.sum, "id")}
        )
        return ticks.with_time_decayed_mean(
            summed_df, *common_args, "id", duration, "mean"
        )

    assert_same_rows(
        compute_aggregates(widths), compute_aggregates(ticks.WIDEST_BUCKET)
    )


def test_asof_join_without_tolerance_matches_across_any_number_of_buckets(
    spark, coarse
):
    trades_df = load(spark, coarse, "trades")
    quotes_df = load(spark, coarse, "book_quotes")
    actual = ticks.asof_join(
        trades_df,
        quotes_df,
        ["symbol"],
        "traded_at",
        "quoted_at",
        "quote_id",
        timedelta(hours=1),
    )
    expected_sql = """
        SELECT trade_id, last(quote_id ORDER BY quoted_at, quote_id) AS quote_id
        FROM trades t LEFT JOIN book_quotes q ON t.symbol = q.symbol AND quoted_at <= traded_at GROUP BY trade_id
    """
    assert_same_rows(
        actual.select("trade_id", "previous.quote_id"), run_sql(coarse, expected_sql)
    )


@pytest.mark.parametrize("minutes", [0, 2.5, 60, 3000])
def test_asof_join_with_tolerance_replicates_boundary_rows_instead_of_joining(
    spark, coarse, monkeypatch, minutes
):
    trades_df = load(spark, coarse, "trades")
    quotes_df = load(spark, coarse, "book_quotes")
    widths = ticks.bucket_width(trades_df, ["symbol"], "traded_at", rows_per_bucket=40)

    def run_asof_join():
        columns = ["symbol"], "traded_at", "quoted_at", "quote_id"
        df = ticks.asof_join(
            trades_df, quotes_df, *columns, widths, timedelta(minutes=minutes)
        )
        return df.select(
            "trade_id",
            *[
                F.col(name).quote_id.alias(name)
                for name in ("previous", "next", "nearest")
            ],
        )

    actual = run_asof_join()
    plan = actual._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and plan.count("FileScan parquet [trade_id") == 1
    monkeypatch.setattr(ticks, "MAX_BUCKETS_IN_REACH", -1)
    assert_same_rows(actual, run_asof_join())


@pytest.mark.parametrize(
    ("closed", "after", "before"),
    [
        ("left", ">=", "<"),
        ("right", ">", "<="),
        ("both", ">=", "<="),
        ("neither", ">", "<"),
    ],
)
def test_range_join_matches_points_to_all_containing_periods(
    spark, coarse, closed, after, before
):
    trades_df = load(spark, coarse, "trades")
    halts_df = load(spark, coarse, "halt_periods")
    pairs_df = join_points_to_periods(
        trades_df, halts_df, ["symbol"], "traded_at", ("starts_at", "ends_at"), closed
    )
    expected_sql = f"""
        SELECT trade_id, halt_id FROM trades JOIN halt_periods USING (symbol)
        WHERE traded_at {after} starts_at AND traded_at {before} coalesce(ends_at, 'infinity')
    """
    assert_same_rows(
        pairs_df.select("trade_id", "halt_id"), run_sql(coarse, expected_sql)
    )


def test_skewed_join_key_is_split_and_each_pair_appears_once(spark):
    left, right = (
        spark.range(300).select(
            (F.col("id") < 290).alias("key"), F.col("id").alias(name)
        )
        for name in "ab"
    )
    left, right, join_keys = tile_for_join(left, right, ["key"], tile_rows=50)
    pairs_df = left.join(right, join_keys)
    assert (
        pairs_df.count()
        == pairs_df.select("a", "b").distinct().count()
        == 290**2 + 10**2
    )
    assert (
        pairs_df.groupBy(*join_keys).count().agg(F.max("count")).first()[0] < 2 * 50**2
    )


@pytest.mark.parametrize(("closed", "counts"), [("left", [1, 2]), ("right", [2, 4])])
@pytest.mark.parametrize(("label", "hours"), [("left", [9, 10]), ("right", [10, 11])])
def test_intervals_respect_closed_and_label_options(
    table, closed, counts, label, hours
):
    timestamps = [datetime(2020, 3, 8, hour) for hour in (9, 10, 10, 11, 11, 11, 11)]
    df = table([("A", ts) for ts in timestamps], "key string, at timestamp_ntz")
    intervals = DailyIntervals(timedelta(hours=9), timedelta(hours=1), 2, closed, label)
    actual = last_per_interval(
        df, ["key"], F.col("at"), ["at"], F.lit(1.0), intervals
    ).select("interval", "n_ticks")
    assert_same_rows(
        actual, [(datetime(2020, 3, 8, hour), n) for hour, n in zip(hours, counts)]
    )
