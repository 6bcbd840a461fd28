"""Small synthetic corpora for tests."""

from __future__ import annotations

import random
import re
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tapeloom.llm.queries import SQL_FOLDER
from tapeloom.plans.sql import load_sql
from tapeloom.sources.tables import table_path

TEXT_SCHEMA = "doc_id long, text string"
VECTOR_SCHEMA = "vec_id long, embedding array<float>, label int"
SCHEMAS = {
    "documents": f"{TEXT_SCHEMA}, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "embeddings": VECTOR_SCHEMA,
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "  Padded\x0band\x0csplit \r\n\r\n  oddly  ",
    "no\xa0break em\x85next\x1fseparator\x00nul",
    "İSTANBUL ΟΔΟΣ Straße é ́x",
    "日本語の文章、句読点。🙂👩‍👩‍👧",
    "it's 12,345.6% — they'll say 'so' <|endoftext|>",
]


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(rng: random.Random, n_words: int, vocabulary: int = 5000) -> str:
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def with_conflicting_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns."""
    names = (
        "id",
        "node",
        "group",
        "shard",
        "block",
        "count",
        "text_key",
        "start",
        "score",
        "kept",
        "a.b",
        *extra_names,
    )
    return df.withColumns({name: F.lit("clutter") for name in names})


def write_corpus(data_dir: Path, **tables: list[tuple]) -> str:
    """Write a corpus and return its directory. Rows fill each table's leading columns, and omitted tables are empty."""
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        rows = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), table_path(str(data_dir), name)
        )
    return str(data_dir)


def run_reference_sql(data_dir: str, name: str) -> pa.Table:
    """Run a report's reference SQL in DuckDB and return the result."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.execute(
                f"CREATE TABLE {table} AS SELECT * FROM '{table_path(data_dir, table)}'"
            )
        return connection.sql(load_sql(name, SQL_FOLDER)).to_arrow_table()
