"""Extract table cells from a column of HTML pages."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

MAX_COLUMNS = 100_000_000

_CELLS_SCHEMA = "array<struct<table_no int, row_no int, first_col int, last_col int, is_header boolean, cell_text string>>"


@dataclass
class _OpenTable:
    number: int
    row_no: int = 0
    columns_used: int = 0
    in_row: bool = False
    cell: dict | None = None

    def start_row(self) -> None:
        self.row_no, self.columns_used, self.in_row, self.cell = (
            self.row_no + 1,
            0,
            True,
            None,
        )


class _CellCollector(HTMLParser):
    """HTML parser that collects table cells, appending text to the current cell of the innermost open table."""

    def __init__(self):
        super().__init__()
        self.cells: list[dict] = []
        self.open_tables: list[_OpenTable] = []
        self.n_tables = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "table":
            self.n_tables += 1
            self.open_tables.append(_OpenTable(self.n_tables))
        elif self.open_tables and tag in ("tr", "td", "th"):
            table = self.open_tables[-1]
            if tag == "tr" or not table.in_row:
                table.start_row()
            if tag != "tr":
                self._start_cell(table, tag == "th", dict(attrs).get("colspan") or "")

    def _start_cell(self, table: _OpenTable, is_header: bool, colspan: str) -> None:
        span = re.fullmatch(r"\s*0*([1-9][0-9]*)\s*", colspan)
        if span and table.columns_used + float(span[1]) > MAX_COLUMNS:
            raise ValueError(
                f"a cell with colspan {span[1][:20]} makes its row wider than {MAX_COLUMNS:,} columns"
            )
        first_col = table.columns_used + 1
        table.columns_used += int(span[1]) if span else 1
        table.cell = {
            "table_no": table.number,
            "row_no": table.row_no,
            "first_col": first_col,
            "last_col": table.columns_used,
            "is_header": is_header,
            "pieces": [],
        }
        self.cells.append(table.cell)

    def handle_endtag(self, tag: str) -> None:
        if not self.open_tables:
            return
        table = self.open_tables[-1]
        if tag == "table":
            self.open_tables.pop()
        elif tag in ("td", "th"):
            table.cell = None
        elif tag in ("tr", "thead", "tbody", "tfoot"):
            table.cell, table.in_row = None, False

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Skip ``<![...>`` as browsers do. The standard parser raises on most of them, which would fail the job."""
        return self.parse_bogus_comment(start)

    def handle_data(self, data: str) -> None:
        if self.open_tables and self.open_tables[-1].cell:
            self.open_tables[-1].cell["pieces"].append(data)


def _parse_page_cells(page: str) -> list[dict]:
    collector = _CellCollector()
    collector.feed(page)
    collector.close()
    return [
        cell | {"cell_text": " ".join("".join(cell["pieces"]).split())}
        for cell in collector.cells
    ]


def extract_table_cells(
    pages: DataFrame, key_cols: Sequence[str], html_col: str
) -> DataFrame:
    """Return one row per table cell, with 1-based ``table_no``, ``row_no`` and ``col_no`` in document order.

    A cell with a colspan is repeated for each column. Unclosed cells end at the next cell or row, and nested tables
    are treated as separate tables. ``cell_text`` has entities decoded and whitespace collapsed. A colspan that makes
    a row wider than ``MAX_COLUMNS`` fails the job.
    """
    cells_type = DataType.fromDDL(_CELLS_SCHEMA)
    arrow_type = to_arrow_type(cells_type)

    def parse_batch(batch: pa.Array) -> pa.Array:
        return pa.array(
            [_parse_page_cells(page or "") for page in batch.to_pylist()], arrow_type
        )

    cells = pages.where(F.col(html_col).rlike("(?i)<table")).select(
        *key_cols, F.inline(F.arrow_udf(parse_batch, cells_type)(html_col))
    )
    col_no = F.explode(F.sequence("first_col", "last_col")).alias("col_no")
    return cells.select(
        *key_cols, "table_no", "row_no", col_no, "is_header", "cell_text"
    )
