"""Tests for readers, writers and stored tables. All file contents are synthetic."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from tapeloom import workspace
from tapeloom.operators.prices import accepted, parse_lines
from tapeloom.plans import prices
from tapeloom.plans.sql import load_sql
from tapeloom.sources import bar_store, text_files
from tapeloom.sources.bar_feed import read_bar_feed, write_bar_feed
from tapeloom.sources.bar_store import SignalStore
from tapeloom.sources.corpus import read_corpus, write_corpus
from tapeloom.sources.html_tables import extract_table_cells
from tapeloom.sources.price_files import (
    read_price_files,
    read_price_lines,
    write_price_files,
)
from tapeloom.sources.store import MonthlyTable
from tapeloom.sources.tables import SCHEMAS, load
from tapeloom.workspace import resolve_hadoop_path
from tests.support import (
    assert_same_rows,
    column,
    price_lines,
    run_sql,
    settings,
    write_tables,
)

HEADER = "Symbol,Date,Open,High,Low,Close,Volume\n"
BAR_SCHEMA = "symbol string, trade_date date, close_px double, volume bigint"
JANUARY = date(2020, 1, 1)
FEBRUARY = date(2020, 2, 1)
EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    "\t",
    '"',
    '""',
    "\\",
    '\\"',
    "\\N",
    "a\nb",
    "a\r\nb\r",
    "\n",
    "#x",
    " é\U0001f600 ",
    "null",
    "x" * 200_000,
]


def test_columns_are_resolved_from_each_file_header(spark, tmp_path):
    (tmp_path / "a +1.csv").write_text(
        HEADER + "Ä,2020-Jan-02,1,2,3,4,5\n", encoding="utf-8-sig"
    )
    (tmp_path / "b.csv").write_text(
        'Close,Note,Volume,Low,High,Open,Date, Symbol\r\n9,"x,y",8,7,6,5,2020-Jan-03,B\r\n'
    )
    expected = [
        ("a +1.csv", 2, "Ä", date(2020, 1, 2), 1.0, 2.0, 3.0, 4.0, 5),
        ("b.csv", 2, "B", date(2020, 1, 3), 5.0, 6.0, 7.0, 9.0, 8),
    ]
    assert_same_rows(
        accepted(parse_lines(read_price_files(spark, str(tmp_path)))), expected
    )


def test_price_reader_supports_custom_date_format(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        HEADER + "A,08/03/2020,,,,1,\nA,31/02/2020,,,,1,\nA,08/03/2020 junk,,,,1,\n"
    )
    parsed_df = parse_lines(read_price_lines(spark, str(tmp_path), "dd/MM/yyyy"))
    assert column(parsed_df, "trade_date", "line_no") == [date(2020, 3, 8), None, None]


def test_missing_column_error_names_file_and_column(spark, tmp_path):
    (tmp_path / "short.csv").write_text(
        "Symbol,Date,Open,High,Low,Volume\nA,2020-Jan-02,1,1,1,1\n"
    )
    with pytest.raises(ValueError, match="short.csv has no column Close"):
        read_price_files(spark, str(tmp_path))


def test_line_numbers_are_sequential_across_input_splits(spark, tmp_path):
    (tmp_path / "big.csv").write_text(
        HEADER + "".join(f"A,2020-Jan-02,1,1,1,1,{i}\n" for i in range(2, 2000))
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
        lines_df = accepted(parse_lines(read_price_files(spark, str(tmp_path))))
        assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 8
    assert_same_rows(
        lines_df.select("line_no", "volume"), [(i, i) for i in range(2, 2000)]
    )


def test_price_reader_ignores_extra_columns(spark, tmp_path):
    extra_columns = "".join(f"Extra{i}," for i in range(300))
    rows = [HEADER, "A,2020-Jan-02,,,,1,2\n", '"B,C",2020-Jan-02,,,,3,4\n']
    (tmp_path / "wide.csv").write_text("".join(extra_columns + row for row in rows))
    lines_df = accepted(parse_lines(read_price_lines(spark, str(tmp_path))))
    assert_same_rows(
        lines_df.select("symbol", "close_px", "volume"),
        [("A", 1.0, 2), ("B,C", 3.0, 4)],
    )


def test_multiline_parsing_applies_only_to_files_with_quoted_newlines(spark, tmp_path):
    multiline_csv = 'A,2020-Jan-01,1,1,1,10,1\nA,2020-Jan-02,"1,\n\n""2""",1,1,11,1\n\nA,2020-Jan-03,1,1,1,12,1\n'
    (tmp_path / "odd [name] 5%.csv").write_text("\ufeff" + HEADER + multiline_csv)
    (tmp_path / "stray.csv").write_text(
        HEADER + 'B,2020-Jan-01,"1,1,1,5,1\nB,2020-Jan-02,1,1,1,6,1\n'
    )
    (tmp_path / "empty.csv").touch()
    lines_df = read_price_lines(spark, str(tmp_path)).filter("line_no > 1")
    expected = [
        ("odd [name] 5%.csv", line_no, str(line_no + 8)) for line_no in (2, 3, 4)
    ]
    expected += [("stray.csv", 2, None), ("stray.csv", 3, "6")]
    assert_same_rows(lines_df.select("file_name", "line_no", "close_text"), expected)
    assert lines_df.filter("close_text = '11'").first().open_text == '1,\n\n"2"'


def test_ingest_counts_all_lines_and_rejects_invalid_rows(spark, tmp_path):
    source = tmp_path / "prices.csv"
    source.write_text(
        HEADER
        + " A ,2020-Jan-02,x,,,NA,1.5\n"
        + HEADER
        + ",bad,,,,,\nB,2020-02-01,,,,1,\nC,2020-Jan-02,,,, 7.5d,\n"
    )
    report = prices.ingest(read_price_files(spark, str(source)), str(tmp_path / "out"))
    assert (report.n_headers, report.n_accepted, report.n_rejected) == (2, 1, 3)
    assert spark.read.parquet(str(tmp_path / "out/outcome=accepted")).count() == 1
    quarantine_df = spark.read.parquet(str(tmp_path / "out/outcome=quarantined"))
    quarantine_df = quarantine_df.select("line_no", "raw.close_text", "reject_reason")
    assert_same_rows(
        quarantine_df, [(4, None, "symbol"), (5, "1", "date"), (6, " 7.5d", "close")]
    )
    with pytest.raises(
        Exception, match="unreadable close ' 7.5d' in prices.csv, line 6"
    ):
        prices.ingest(
            read_price_files(spark, str(source)), str(tmp_path / "strict"), strict=True
        )
    assert not list(tmp_path.glob("strict/outcome=*"))


def test_csv_consolidation_is_idempotent(spark, damaged, tmp_path):
    write_price_files(load(spark, damaged, "price_lines"), str(tmp_path / "files"))
    lines_df = read_price_files(spark, str(tmp_path / "files"))
    expected = run_sql(damaged, load_sql("consolidated_bars")).drop("line_no")
    expected = expected.rename_columns({"file_name": "source_file"})
    for _ in range(2):
        assert_same_rows(prices.consolidate(lines_df, str(tmp_path / "bars")), expected)


@pytest.fixture
def monthly(spark, table, tmp_path):
    monthly_table = MonthlyTable(spark, str(tmp_path), BAR_SCHEMA)
    monthly_table.write(
        table([("A", JANUARY, 1.0, 1), ("A", FEBRUARY, 2.0, 2)], BAR_SCHEMA)
    )
    return monthly_table


def test_rewrite_can_empty_a_partition_without_affecting_others(monthly, tmp_path):
    january_files = set((tmp_path / "month=2020-01-01").iterdir())
    monthly.rewrite([(FEBRUARY, 0)], lambda df: df.limit(0))
    assert_same_rows(monthly.read(), [("A", JANUARY, 1.0, 1)])
    assert set((tmp_path / "month=2020-01-01").iterdir()) == january_files
    assert not any((tmp_path / "_pending").iterdir())


def test_interrupted_rewrite_is_recovered_by_next_writer(
    monthly, tmp_path, monkeypatch
):
    def clear_partition_and_fail(self, df):
        df.limit(0).write.mode("overwrite").parquet(str(tmp_path / "month=2020-02-01"))
        raise OSError("stopped")

    with monkeypatch.context() as patched, pytest.raises(OSError):
        patched.setattr(MonthlyTable, "write", clear_partition_and_fail)
        monthly.rewrite(
            [(FEBRUARY, 0)], lambda df: df.withColumn("volume", F.col("volume") * 10)
        )
    paths_after_failure = set(tmp_path.rglob("*"))
    assert_same_rows(monthly.read(), [("A", JANUARY, 1.0, 1), ("A", FEBRUARY, 2.0, 20)])
    assert set(tmp_path.rglob("*")) == paths_after_failure, "a reader must not write"
    monthly.rewrite(
        [(FEBRUARY, 0)], lambda df: df.withColumn("volume", F.col("volume") + 1)
    )
    assert column(monthly.read(), "volume", "trade_date") == [1, 21]


def test_repeated_archive_merge_leaves_values_unchanged(spark, table, tmp_path):
    archive = prices.archive_table(spark, str(tmp_path))
    prices.merge_into_archive(
        archive,
        table([("A", JANUARY, 1.0, 2.0, None, 4.0, 5)], SCHEMAS["price_archive"]),
    )
    for action in ("updated", "kept"):
        prices.merge_into_archive(
            archive,
            table([("A", JANUARY, None, 2.0, 3.0, None, 5)], SCHEMAS["price_archive"]),
        )
        assert_same_rows(
            archive.read(), [("A", JANUARY, 1.0, 2.0, 3.0, 4.0, 5, action)]
        )


def test_correction_recomputes_affected_symbol_once_from_corrected_date(
    spark, table, tmp_path
):
    closes = [10 + i * 7 % 5 for i in range(40)]
    history = price_lines({"A": closes, "B": closes[:28]})
    correction = [
        ("prices_20200301_00.csv", 2, "A", "2020-Jan-25", "1", "1", "1", "0", "1")
    ]
    store = SignalStore(spark, str(tmp_path / "store"))
    for lines, delivery in (
        (history, "first"),
        (correction, "second"),
        (history + correction, "third"),
    ):
        store.apply(table(lines, SCHEMAS["price_lines"]), delivery)
    full_data = write_tables(tmp_path / "all", price_lines=history + correction)
    assert_same_rows(
        store.signals.read().drop("delivery"),
        run_sql(full_data, load_sql("trading_signals")),
    )
    recomputed_df = (
        store.signals.read()
        .filter("delivery <> 'first'")
        .select("symbol", "trade_date", "delivery")
    )
    assert_same_rows(recomputed_df, [("A", date(2020, 1, 25), "second")])
    assert store.applied_files().count() == 41


def test_delimited_text_and_json_lines_round_trip_edge_cases(spark, table, tmp_path):
    df = table(
        [(i, value, value) for i, value in enumerate(EDGE_CASE_STRINGS)],
        "id int, first string, last string",
    )
    text_files.write_delimited(df, str(tmp_path / "tsv"), "\t", "gzip")
    text_files.write_json_lines(df, str(tmp_path / "json"))
    assert_same_rows(
        text_files.read_delimited(
            spark, str(tmp_path / "tsv"), df.schema, "\t", multiLine=True, lineSep="\n"
        ),
        df,
    )
    assert_same_rows(
        text_files.read_json_lines(spark, str(tmp_path / "json"), df.schema), df
    )


def test_delimited_files_round_trip_random_text(spark, table, tmp_path):
    rng = np.random.default_rng(20)
    alphabet = [
        '"',
        "\\",
        "\t",
        "\n",
        "\r",
        " ",
        "#",
        ",",
        "a",
        "\0",
        "\ufeff",
        "\u2028",
    ]
    texts = [
        "".join(alphabet[i] for i in rng.integers(12, size=rng.integers(5)))
        for _ in range(4000)
    ]
    df = table(zip(texts[::2], texts[1::2]), "first string, last string")
    text_files.write_delimited(df, str(tmp_path / "tsv"), "\t")
    actual = text_files.read_delimited(
        spark, str(tmp_path / "tsv"), df.schema, "\t", multiLine=True, lineSep="\n"
    )
    assert_same_rows(actual, df)


def test_read_delimited_handles_comments_and_multiple_null_tokens(spark, tmp_path):
    (tmp_path / "a.csv").write_text("id,x\n# note\n1,NA\n2,-\n3,2.5\n4,\n")
    df = text_files.read_delimited(
        spark, str(tmp_path), "id int, x double", null_tokens=["NA", "-"], comment="#"
    )
    assert column(df, "x") == [None, None, 2.5, None]


def test_fixed_width_feed_drops_unrepresentable_rows(spark, table, tmp_path):
    valid_rows = [
        ("A.B-CDEFGHIJ", JANUARY, -0.03125, -5),
        ("B", JANUARY, float("nan"), None),
    ]
    invalid_rows = [
        ("X" * 13, JANUARY, 1.0, 1),
        ("A B", JANUARY, 1.0, 1),
        ("C", JANUARY, 1e300, 1),
        ("D", JANUARY, 1.0, 10**16),
    ]
    write_bar_feed(table(valid_rows + invalid_rows, BAR_SCHEMA), str(tmp_path / "feed"))
    assert {
        len(line)
        for path in tmp_path.glob("feed/*.txt")
        for line in path.read_text().splitlines()
    } == {52}
    expected = [("A.B-CDEFGHIJ", JANUARY, -0.0312, -5), ("B", JANUARY, None, None)]
    assert_same_rows(read_bar_feed(spark, str(tmp_path / "feed")), expected)


def test_sparse_rows_preserve_precision_and_duplicates(spark, table, tmp_path):
    rows = [(1, [0.1 + 0.2, 0.0, -1e-300]), (0, [0.0, 0.0, 0.0]), (0, [0.0, 0.0, 0.0])]
    text_files.write_sparse_rows(
        table(rows, "label int, x array<double>"), str(tmp_path / "rows"), "label", "x"
    )
    assert_same_rows(
        text_files.read_sparse_rows(spark, str(tmp_path / "rows"), 3),
        rows,
        atol=0,
        rtol=0,
    )


def test_corpus_round_trip_preserves_full_text(spark, table, tmp_path):
    rows = [
        (i, "zeta" if i % 2 else "alpha", body)
        for i, body in enumerate(EDGE_CASE_STRINGS)
    ]
    invalid_topic_rows = [(-1, "../up", "text"), (-2, None, "text")]
    posts_df = table(
        rows + invalid_topic_rows, "post_id bigint, topic string, body string"
    )
    assert write_corpus(posts_df, f"file:{tmp_path}/corpus") == 14
    assert_same_rows(
        read_corpus(spark, str(tmp_path / "corpus")),
        [(i, topic, i % 2, body) for i, topic, body in rows if body],
    )


def test_html_reader_tolerates_malformed_markup(table):
    rng = np.random.default_rng(21)
    tokens = [
        "<table>",
        "</table>",
        "<tr>",
        "</tr>",
        "<td>",
        "<th colspan=2>",
        "</td>",
        "<td/>",
        "<![",
        "<!--",
        "-->",
    ]
    tokens += [
        "<",
        ">",
        "&#",
        "&#xD800;",
        "&#99999999999;",
        "x",
        "]>",
        "<script>",
        "<?",
        "\0",
    ]
    pages_df = table(
        [(i, "".join(rng.choice(tokens, 14))) for i in range(3000)],
        "id int, html string",
    )
    cells = extract_table_cells(pages_df, ["id"], "html").toArrow()
    assert (
        len(cells)
        == len(cells.group_by(["id", "table_no", "row_no", "col_no"]).aggregate([]))
        > 0
    )


def test_extracts_html_table_cells(table):
    page = (
        "<td>outside</td><!-- <table><tr><td>old</td></tr></table> -->"
        '<TABLE><caption>c</caption><TR><TH colspan="2">R&amp;D\n&nbsp;<b>share</b></TH><TR></TR>'
        '<tr><td title="a>b" colspan=0>before<table><tr><td>inner</table> after<td colspan=x rowspan=2></tr></TABLE>'
    )
    df = extract_table_cells(
        table([(1, page), (2, None), (3, "<p>none</p>")], "id int, html string"),
        ["id"],
        "html",
    )
    expected = [
        (1, 1, 1, 1, True, "R&D share"),
        (1, 1, 1, 2, True, "R&D share"),
        (1, 1, 3, 1, False, "before after"),
        (1, 1, 3, 2, False, ""),
        (1, 2, 1, 1, False, "inner"),
    ]
    assert_same_rows(df, expected)


def test_late_correction_rewrites_only_affected_signal_bucket(spark, table, tmp_path):
    lines = price_lines(
        {f"S{i}": [10 + (day * 7 + i) % 5 for day in range(70)] for i in range(12)}
    )
    correction = (
        "prices_20200601_00.csv",
        2,
        "S3",
        "2020-Feb-10",
        "1",
        "1",
        "1",
        "50",
        "1",
    )
    store = SignalStore(spark, str(tmp_path / "store"), n_buckets=4)
    store.apply(table(lines, SCHEMAS["price_lines"]), "first")
    original_files = set((tmp_path / "store/signals").rglob("*.parquet"))
    store.apply(table([correction], SCHEMAS["price_lines"]), "second")
    replaced_files = original_files - set(
        (tmp_path / "store/signals").rglob("*.parquet")
    )
    assert (
        len({file.parent.name for file in replaced_files})
        == 1
        < len({file.parent.name for file in original_files})
    )
    assert {file.parent.parent.name for file in replaced_files} == {
        "month=2020-02-01",
        "month=2020-03-01",
    }
    expected = run_sql(
        write_tables(tmp_path / "data", price_lines=[*lines, correction]),
        load_sql("trading_signals"),
    )
    assert_same_rows(store.signals.read().drop("delivery"), expected)


def test_relative_corpus_path_resolves_against_hadoop_working_directory(
    spark, table, tmp_path
):
    file_system, hadoop_path = resolve_hadoop_path(spark, str(tmp_path))
    original_working_dir = file_system.getWorkingDirectory()
    file_system.setWorkingDirectory(hadoop_path)
    try:
        write_corpus(
            table([(1, "news", "text")], "post_id long, topic string, body string"),
            "a corpus",
        )
        assert_same_rows(read_corpus(spark, "a corpus"), [(1, "news", 0, "text")])
    finally:
        file_system.setWorkingDirectory(original_working_dir)


def test_large_colspan_expands_or_raises_above_limit(table):
    def extract_cells(span):
        return extract_table_cells(
            table([(1, f"<table><td colspan={span}>x")], "id int, page string"),
            ["id"],
            "page",
        )

    assert extract_cells(1_000_001).count() == 1_000_001
    with pytest.raises(Exception, match="makes its row wider than"):
        extract_cells(10**12).count()


def test_sort_partition_count_scales_with_price_history(
    spark, table, tmp_path, monkeypatch
):
    lines = price_lines(
        {f"S{i}": [10 + (day * 7 + i) % 5 for day in range(25)] for i in range(24)}
    )
    data = write_tables(tmp_path / "data", price_lines=lines)
    original = bar_store.symbol_signals
    partition_counts = []

    def symbol_signals_spy(returns_df, signal_settings):
        partition_counts.append(returns_df.rdd.getNumPartitions())
        return original(returns_df, signal_settings)

    monkeypatch.setattr(workspace, "MAX_SORTED_ROWS", 50)
    monkeypatch.setattr(bar_store, "symbol_signals", symbol_signals_spy)
    store = SignalStore(spark, str(tmp_path / "store"))
    store.apply(table(lines, SCHEMAS["price_lines"]), "first")
    assert (
        partition_counts
        == [prices.daily_returns(spark, data).rdd.getNumPartitions()]
        == [12]
    )
    assert_same_rows(
        store.signals.read().drop("delivery"),
        run_sql(data, load_sql("trading_signals")),
    )
