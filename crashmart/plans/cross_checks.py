"""Reference DuckDB SQL for each query, run against the raw input tables to cross-check the Spark results.

The files in ``sql/`` prioritize readability over performance and share no code with the Spark jobs.
A ``$name`` placeholder expands to the query in ``name.sql``.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_FOLDER = Path(__file__).with_name("sql")


def read_cross_check_sql(query_name: str, sql_dir: Path = SQL_FOLDER) -> str:
    """Read a query's reference SQL, recursively expanding ``$name`` placeholders into subqueries."""
    sql = (sql_dir / f"{query_name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\$([a-z_]+)", lambda match: f"({read_cross_check_sql(match[1])})", sql
    )
