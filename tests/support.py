"""Helpers for building small tables and comparing results."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import date, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tapeloom.sources.tables import SCHEMAS, table_path


def read(data_dir: str, name: str) -> pd.DataFrame:
    """Read an input table into a pandas DataFrame."""
    return pq.read_table(table_path(data_dir, name)).to_pandas()


def write_tables(data_dir: Path, **tables: Sequence[dict | tuple]) -> str:
    """Write the given rows as Parquet input tables and return the data directory.

    Tuples populate a table's leading columns. Tables that are not specified are written empty.
    """
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        rows = [
            row if isinstance(row, dict) else dict(zip(schema.names, row))
            for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), table_path(str(data_dir), name)
        )
    return str(data_dir)


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the tables in a data directory."""
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.execute(
                f"CREATE TABLE {name} AS SELECT * FROM '{table_path(data_dir, name)}'"
            )
        return conn.sql(query).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table | pd.DataFrame | list[tuple],
    key: Sequence[str] | None = None,
    atol: float = 1e-9,
    rtol: float = 1e-9,
) -> None:
    """Assert that two tables are equal, ignoring row order.

    Null and NaN are distinct, except that NaN in a pandas DataFrame is treated as null.
    """
    actual = actual.toArrow() if isinstance(actual, DataFrame) else actual
    if isinstance(expected, list):
        expected = pa.table(
            [list(column) for column in zip(*expected)] or actual.slice(0, 0).columns,
            actual.column_names,
        )
    elif isinstance(expected, pd.DataFrame):
        expected = pa.Table.from_pandas(expected, preserve_index=False)
    elif isinstance(expected, DataFrame):
        expected = expected.toArrow()
    assert sorted(actual.column_names) == sorted(expected.column_names)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    if not len(actual):
        return
    scalar_fields = [
        field for field in actual.schema if not pa.types.is_nested(field.type)
    ]
    key = key or [
        field.name
        for field in sorted(
            scalar_fields, key=lambda field: pa.types.is_floating(field.type)
        )
    ]
    actual, expected = (
        table.sort_by([(name, "ascending") for name in key])
        for table in (actual, expected)
    )
    for name in actual.column_names:
        _assert_same_column(
            actual[name].combine_chunks(),
            expected[name].combine_chunks(),
            name,
            atol,
            rtol,
        )


def _assert_same_column(
    actual: pa.Array, expected: pa.Array, name: str, atol: float, rtol: float
) -> None:
    np.testing.assert_array_equal(
        np.array(actual.is_null()), np.array(expected.is_null()), f"nulls in {name}"
    )
    actual, expected = actual.drop_null(), expected.drop_null()
    if pa.types.is_list(actual.type):
        assert (
            actual.value_lengths().to_pylist() == expected.value_lengths().to_pylist()
        ), name
        _assert_same_column(actual.flatten(), expected.flatten(), name, atol, rtol)
    elif pa.types.is_floating(actual.type):
        np.testing.assert_allclose(
            np.array(actual), np.array(expected, dtype=float), rtol, atol, err_msg=name
        )
    else:
        mismatches = [
            pair
            for pair in zip(actual.to_pylist(), expected.to_pylist())
            if pair[0] != pair[1]
        ]
        assert (
            not mismatches
        ), f"{name}: {len(mismatches)} values differ, such as {mismatches[:3]}"


def column(df: DataFrame, name: str, order_by: str = "id") -> list:
    """Collect a column's values into a list, sorted by ``order_by``."""
    return [row[name] for row in df.orderBy(order_by).collect()]


@contextmanager
def settings(spark: SparkSession, changes: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_conf = {name: spark.conf.get(name) for name in changes}
    for name, value in changes.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def count_shuffled_rows(df: DataFrame) -> list[int]:
    """Execute a DataFrame and return the number of rows written by each shuffle, from last to first.

    Shuffles inside cached plans are excluded.
    """
    df.collect()
    queue = [df._jdf.queryExecution().executedPlan().executedPlan()]
    counts = []
    for node in queue:
        if node.nodeName() == "Exchange":
            counts.append(node.metrics().apply("shuffleRecordsWritten").value())
        children = [node.children().apply(i) for i in range(node.children().size())]
        queue += [node.plan()] if node.nodeName().endswith("QueryStage") else children
    return counts


def filter_finite_rows(pdf: pd.DataFrame, columns: Sequence[str]) -> pd.DataFrame:
    """Return the rows where all of the given columns are finite."""
    return pdf[np.isfinite(pdf[list(columns)].astype(float)).all(axis=1)].reset_index(
        drop=True
    )


def load_snapshot_rows(
    data_dir: str, columns: Sequence[str] = (), exposures: bool = False
) -> pd.DataFrame:
    """Load the factor snapshots with finite ``columns``, sorted by snapshot ID.

    If ``exposures`` is true, also require a complete, finite exposure vector.
    """
    rows = filter_finite_rows(
        read(data_dir, "factor_snapshots").sort_values("snapshot_id"), columns
    )
    if exposures:
        rows = rows[
            [
                vec is not None and len(vec) == 16 and np.isfinite(vec).all()
                for vec in rows.exposures
            ]
        ]
    return rows.assign(is_past=[day.year < 2020 for day in rows.as_of]).reset_index(
        drop=True
    )


def to_sorted_pandas(df: DataFrame, *order_by: str) -> pd.DataFrame:
    """Convert a Spark DataFrame to pandas, sorted by ``order_by`` (the first column by default)."""
    return (
        df.toArrow()
        .to_pandas()
        .sort_values(list(order_by or df.columns[:1]), ignore_index=True)
    )


def area_under_roc(scores: pd.Series, labels: pd.Series) -> float:
    """Compute the area under the ROC curve using the Mann-Whitney U statistic."""
    is_positive = labels == 1
    return (scores.rank()[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


def pairwise_distances(
    points: np.ndarray, others: np.ndarray | None = None
) -> np.ndarray:
    """Compute the Euclidean distance matrix between ``points`` and ``others``, which defaults to ``points``."""
    return np.array(
        [
            np.linalg.norm((points if others is None else others) - point, axis=1)
            for point in points
        ]
    )


def price_lines(
    closes: dict[str, Sequence], start_date: date = date(2020, 1, 1)
) -> list[tuple]:
    """Generate synthetic raw price lines, one file per day, from each symbol's closes on consecutive days."""
    lines = []
    for line_no, (symbol, series) in enumerate(closes.items(), 2):
        for offset, close in enumerate(series):
            day = start_date + timedelta(days=offset)
            text = None if close is None else str(close)
            lines.append(
                (
                    f"prices_{day:%Y%m%d}_00.csv",
                    line_no,
                    symbol,
                    f"{day:%Y-%b-%d}",
                    "1",
                    "1",
                    "1",
                    text,
                    "1",
                )
            )
    return lines
