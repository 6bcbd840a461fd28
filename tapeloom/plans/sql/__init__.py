"""Unoptimised DuckDB SQL reference implementations of the reports, used by the tests to validate the Spark jobs.

A query can reference ``{another_file}`` as if it were a table.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).parent


def load_sql(name: str, sql_dir: Path = SQL_DIR) -> str:
    """Load ``<sql_dir>/<name>.sql``, recursively inlining the files it references as subqueries."""
    statement = (sql_dir / f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"(?<=\s)\{([a-z_]+)\}", lambda match: f"(\n{load_sql(match[1])})", statement
    )
