"""Tests that streaming results match batch results across micro-batch sizes, restarts and replays."""

from datetime import datetime, timedelta

import pyarrow.parquet as pq

from tapeloom.ml.estimators import with_score
from tapeloom.plans.prices import daily_returns
from tapeloom.plans.sql import load_sql
from tapeloom.sources.tables import load, table_path
from tapeloom.streaming import picks, prices, signals, tape
from tapeloom.streaming.inbox import Inbox, await_all
from tests.support import assert_same_rows, price_lines, run_sql, write_tables


def run_incrementally(
    base_dir, rows, split_fractions, start_queries, replay_query=None
):
    """Write the rows in batches and run the job after each. ``replay_query`` loses its first commit to force replay."""
    (base_dir / "inbox").mkdir()
    offsets = [
        0,
        *(round(fraction * len(rows)) for fraction in split_fractions),
        len(rows),
    ]
    for i, (start, end) in enumerate(zip(offsets, offsets[1:])):
        pq.write_table(rows.slice(start, end - start), base_dir / f"inbox/{i}.parquet")
        await_all(start_queries(Inbox(str(base_dir / "inbox")), str(base_dir / "out")))
        if replay_query and i == 0:
            for path in [
                *base_dir.glob(f"out/progress/{replay_query}/commits/*"),
                *base_dir.glob("out/watermarks/*"),
            ]:
                path.unlink()
    return str(base_dir / "out")


def test_price_upsert_is_independent_of_arrival_order(spark, damaged, tmp_path):
    lines = pq.read_table(table_path(damaged, "price_lines")).sort_by(
        [("file_name", "descending")]
    )
    output = run_incrementally(
        tmp_path,
        lines,
        [0.3, 0.4],
        lambda *args: prices.start_price_upsert(spark, *args),
        "bars",
    )
    expected = run_sql(damaged, load_sql("consolidated_bars")).drop("n_lines")
    assert_same_rows(
        prices.read_current_bars(spark, output).toDF(*expected.column_names), expected
    )
    reject_reasons = run_sql(damaged, load_sql("price_file_ingest"))[
        "reject_reason"
    ].drop_null()
    assert spark.read.parquet(f"{output}/quarantine").count() == len(reject_reasons)


def test_signals_persist_state_and_route_corrections_to_side_output(spark, tmp_path):
    closes = [10 + i * 7 % 5 for i in range(90)]
    original_lines = price_lines(
        {
            "A": closes,
            "FLAT": [3] * 40,
            "ZEROS": [None, *closes[:25], 0, 0, None, *closes[:45]],
            "ONE": [1],
        }
    )
    correction = (
        "prices_20200215_00.csv",
        99,
        "A",
        "2020-Jan-10",
        "1",
        "1",
        "1",
        "500",
        "1",
    )
    duplicate_key_line = (
        "prices_20200216_00.csv",
        99,
        "A",
        "2020-Feb-16",
        "1",
        "1",
        "1",
        "500",
        "1",
    )
    full_data = write_tables(
        tmp_path / "all", price_lines=[*original_lines, correction, duplicate_key_line]
    )
    lines = pq.read_table(table_path(full_data, "price_lines")).sort_by(
        [("file_name", "ascending"), ("line_no", "ascending")]
    )
    output = run_incrementally(
        tmp_path,
        lines,
        [0.02, 0.4, 0.41],
        lambda *args: signals.start_signals(spark, *args),
        "signals",
    )
    expected = run_sql(
        write_tables(tmp_path / "counted", price_lines=original_lines),
        load_sql("trading_signals"),
    )
    assert_same_rows(signals.read_signals(spark, output), expected)
    assert [
        row.line_no for row in spark.read.parquet(f"{output}/uncounted").collect()
    ] == [99, 99]


def load_trades_in_arrival_order(data):
    """Return trades ordered by arrival time, then trade ID."""
    return run_sql(data, "FROM trades ORDER BY received_at, trade_id")


def test_trade_at_allowed_lateness_boundary_is_included(spark, tmp_path):
    start = datetime(2020, 3, 8, 2)
    epsilon = timedelta(microseconds=1)
    cutoff = start + timedelta(minutes=5) - epsilon
    now = start + timedelta(minutes=15) - epsilon
    trades = [
        (1, "A", start, start, 1.0, 1),
        (2, "A", now, now, 2.0, 1),
        (2, "A", now, now, 2.0, 1),
    ]
    trades += [
        (3, "A", cutoff, now, 3.0, 1),
        (4, "A", cutoff - epsilon, now, 4.0, 1),
        (5, "A", now + timedelta(days=9), now, 5.0, 1),
    ]
    rows = load_trades_in_arrival_order(write_tables(tmp_path / "data", trades=trades))
    output = run_incrementally(
        tmp_path,
        rows,
        [2 / 6, 3 / 6],
        lambda *args: tape.start_trade_bars(spark, *args),
    )
    expected = [
        ("A", start, 1.0, 3.0, 1.0, 3.0, 2, 2),
        ("A", start + timedelta(minutes=10), 2.0, 2.0, 2.0, 2.0, 1, 1),
    ]
    assert_same_rows(tape.read_trade_bars(spark, output), expected)
    assert_same_rows(
        spark.read.parquet(f"{output}/untimely").select("trade_id"), [(4,), (5,)]
    )


def test_sliding_turnover_counts_each_trade_in_three_windows_and_evicts_state(
    spark, damaged, tmp_path
):
    def start_queries(inbox, output):
        return tape.start_sector_turnover(
            spark, inbox, load(spark, damaged, "listings"), output
        )

    output = run_incrementally(
        tmp_path,
        load_trades_in_arrival_order(damaged),
        [0.5, 0.501],
        start_queries,
        "turnover",
    )
    expected_sql = f"""
        SELECT coalesce(sector, 'unknown') AS sector, window_start, count(*) AS n_trades,
            sum(quantity)::BIGINT AS volume, sum(price * quantity) AS turnover
        FROM ({load_sql("punctual_trades")}) LEFT JOIN listings USING (symbol)
        JOIN range(TIMESTAMP '2020-03-01', TIMESTAMP '2020-03-15', INTERVAL 10 MINUTE) AS starts (window_start)
            ON traded_at >= window_start AND traded_at < window_start + INTERVAL 30 MINUTE
        GROUP BY 1, 2
    """
    assert_same_rows(
        tape.read_sector_turnover(spark, output), run_sql(damaged, expected_sql)
    )
    assert spark.read.parquet(f"{output}/open_trades/slot=0").count() <= 5


def test_open_bars_are_readable_and_preserved_across_trading_days(spark, tmp_path):
    market_close = datetime(2020, 3, 2, 20, 55)
    next_open = datetime(2020, 3, 3, 14, 30)
    arrivals = [
        (1, market_close),
        (2, next_open),
        (3, market_close),
        (None, next_open + timedelta(hours=1)),
    ]
    (tmp_path / "inbox").mkdir()
    inbox = Inbox(str(tmp_path / "inbox"), file_format="csv")
    output = str(tmp_path / "out")
    counts = []
    for i, (trade_id, time) in enumerate(arrivals):
        header = (
            "trade_id,symbol,traded_at,received_at,price,quantity,venue,side,conditions"
        )
        (tmp_path / f"inbox/{i}.csv").write_text(
            f'{header}\n{trade_id or ""},A,{time},{time},1.0,1,,,"[""odd""]"\n'
        )
        await_all(tape.start_trade_bars(spark, inbox, output))
        counts.append(
            [
                tape.read_trade_bars(spark, output, finished_only).count()
                for finished_only in (False, True)
            ]
        )
    assert counts == [[1, 0], [2, 1], [2, 1], [2, 2]]
    assert_same_rows(
        spark.read.parquet(f"{output}/untimely").select("trade_id", "conditions"),
        [(3, ["odd"])],
    )


def test_market_breadth_from_csv_handles_corrections_and_replay(spark, tmp_path):
    batches = [
        [
            ("A", "2020-Jan-30", "10"),
            ("A", "2020-Jan-31", "11"),
            ("B", "2019-Dec-02", "5"),
            ("B", "junk", "1"),
        ],
        [
            ("A", "2020-Mar-02", "11"),
            ("B", "2020-Mar-02", "4"),
            ("A", "2020-Mar-03", "NA"),
        ],
        [("A", "2020-Jan-31", "0"), ("B", "2020-Feb-03", "3.95")],
    ]
    (tmp_path / "in box").mkdir()
    inbox = Inbox(str(tmp_path / "in box"), file_format="csv")
    output = str(tmp_path / "out")
    lines = []
    for i, rows in enumerate(batches):
        body = "".join(
            f'{close},"one,\ntwo",{symbol},{day},,,,\n' for symbol, day, close in rows
        )
        (tmp_path / f"in box/{i}.csv").write_text(
            f"Close,Note,Symbol,Date,Open,High,Low,Volume\n{body}"
        )
        await_all(prices.start_market_breadth(spark, inbox, output))
        lines += [
            (f"{i}.csv", line_no, *row[:2], None, None, None, row[2])
            for line_no, row in enumerate(rows)
        ]
        expected = run_sql(
            write_tables(tmp_path / f"data{i}", price_lines=lines),
            load_sql("market_breadth"),
        )
        assert_same_rows(prices.read_market_breadth(spark, output), expected)
        for commit in tmp_path.glob("out/progress/bars/commits/*") if i == 0 else ():
            commit.unlink()
    assert_same_rows(
        spark.read.parquet(f"{output}/quarantine").select("file_name", "line_no"),
        [("0.csv", 5)],
    )
