"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from tapeloom.session import build_session
from tapeloom.sources.tables import SCHEMAS, table_path
from tapeloom.workspace import create_local_dataframe
from tests.support import write_tables

JVM_OPTIONS = "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m"

# Non-nullable columns. Values in any other column may be corrupted.
NON_NULL_COLUMNS = {
    "price_lines": {"file_name", "line_no"},
    "price_archive": {"symbol", "trade_date"},
    "market_days": {"trade_date"},
    "listings": {"symbol"},
    "trades": {"trade_id", "symbol", "traded_at", "received_at"},
    "book_quotes": {"quote_id", "symbol", "quoted_at"},
    "halt_periods": {"halt_id", "symbol", "starts_at"},
    "analyst_calls": {"call_id", "desk", "symbol", "trade_date"},
    "factor_snapshots": {"snapshot_id", "symbol", "as_of"},
    "board_posts": {"post_id"},
    "margin_loans": {"loan_id", "pay_early"},
    "ownership_links": {"holder_symbol"},
}

# Columns set to the same value in a third of a table's rows to simulate data skew.
SKEWED_COLUMNS = {
    "trades": ["symbol"],
    "book_quotes": ["symbol"],
    "halt_periods": ["symbol"],
    "analyst_calls": ["desk", "prob_up"],
    "factor_snapshots": ["f_value", "f_growth", "f_quality", "exposures"],
    "board_posts": ["body"],
    "ownership_links": ["holder_symbol"],
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a session where small tables span many partitions and the time zone is neither UTC nor the exchange's."""
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.checkpoint.dir": str(tmp_dir / "shared"),
            "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"{JVM_OPTIONS} -Dderby.system.home={tmp_dir}",
            "spark.buffer.pageSize": "2m",
            "spark.stage.maxConsecutiveAttempts": "20",
            "spark.sql.artifact.isolation.enabled": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def table(spark: SparkSession) -> Callable[[list, str], DataFrame]:
    """Return a factory that builds a DataFrame from rows and a schema."""
    return lambda rows, schema: create_local_dataframe(spark, rows, schema)


def _get_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def tiny() -> str:
    return _get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def small() -> str:
    return _get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def medium() -> str:
    return _get_data_dir("sf0.1")


@pytest.fixture(scope="session")
def empty(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a data directory in which every table is empty."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def damaged(
    spark: SparkSession, tiny: str, tmp_path_factory: pytest.TempPathFactory
) -> str:
    """Return a copy of the tiny dataset with injected hot keys, nulls, NaN, infinities, zeros and duplicates."""
    rng, tables = np.random.default_rng(7), {}
    for name in SCHEMAS:
        rows = pq.read_table(table_path(tiny, name)).to_pylist()
        if name == "trades":
            rows = list({row["trade_id"]: row for row in rows}.values())
        hot_values = {
            key: "QUZVOK" if key.endswith("symbol") else rows[0][key]
            for key in SKEWED_COLUMNS.get(name, [])
        }
        for row in rows:
            if rng.random() < 1 / 3:
                row.update(hot_values)
            for key in sorted(row.keys() - NON_NULL_COLUMNS[name]):
                if rng.random() < 0.02:
                    row[key] = None
                elif isinstance(row[key], float) and rng.random() < 0.02:
                    row[key] = float(
                        rng.choice([np.nan, np.inf, -np.inf, 0.0, -row[key]])
                    )
        tables[name] = (
            rows + rows[::9] if name in ("trades", "ownership_links") else rows
        )
    return write_tables(tmp_path_factory.mktemp("damaged"), **tables)


@pytest.fixture(params=["small", "damaged"])
def data(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the regular and corrupted datasets."""
    return request.getfixturevalue(request.param)
