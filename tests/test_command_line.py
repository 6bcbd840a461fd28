"""Test the CLI commands using synthetic price data."""

import shutil

import pandas as pd
import pytest

from tapeloom.__main__ import main
from tapeloom.ml.empty import TooFewRows
from tapeloom.sources.price_files import HEADER
from tapeloom.sources.tables import table_path
from tests.support import price_lines


@pytest.fixture
def paths(spark, tmp_path):
    lines = price_lines({"UP": [10 + day % 3 for day in range(80)]})
    (tmp_path / "prices.csv").write_text(
        "\n".join(map(",".join, [HEADER, *(line[2:] for line in lines)]))
    )
    return [str(tmp_path / "prices.csv"), str(tmp_path / "out")]


@pytest.mark.parametrize(
    ("command", "printed"),
    [
        ("ingest", "1 headers, 80 accepted, 0 rejected\n"),
        ("consolidate", "80 bars\n"),
        ("daily-picks", "These are today's buys: \nUP: 1\n"),
    ],
    ids=["ingest", "consolidate", "daily-picks"],
)
def test_commands_print_summary(paths, capsys, command, printed):
    main([command, *paths])
    assert capsys.readouterr().out == printed


def test_job_raises_on_empty_training_set(paths):
    with pytest.raises(TooFewRows, match="no train rows"):
        main(["dated-picks", *paths, "--train", "2001-01-01", "2001-12-31"])


def test_report_is_resolved_by_name(spark, tiny, tmp_path):
    main(["report", tiny, str(tmp_path / "votes"), "--name", "calls.desk_vote"])
    assert "soft_vote" in pd.read_parquet(tmp_path / "votes")
    with pytest.raises(SystemExit):
        main(["report", tiny, str(tmp_path / "none"), "--name", "calls.absent"])


def test_stream_processes_available_files_and_terminates(spark, tiny, tmp_path):
    (tmp_path / "inbox").mkdir()
    shutil.copy(table_path(tiny, "price_lines"), tmp_path / "inbox")
    main(["stream", str(tmp_path / "inbox"), str(tmp_path / "out"), "--job", "signals"])
    assert spark.read.parquet(str(tmp_path / "out/signals")).count() > 1000
