"""Split analyst-supplied SQL scripts into statements and translate them for Spark.

Statements use Spark SQL, plus three PostgreSQL constructs: double-quoted identifiers, ``::numeric`` without
a precision, and ``HAVING GROUPING(...)`` on a key that is not selected. Nothing else is translated.
"""

from __future__ import annotations

import re

POSTGRES_QUOTE_SETTINGS = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.ansi.doubleQuotedIdentifiers": "true",
}

_COMMENT = r"--[^\n]*|/\*.*?\*/"
_QUOTED = r"""'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|`[^`]*`"""
_FLAGS = re.DOTALL | re.IGNORECASE


def split_statements(script: str) -> list[str]:
    """Split a script on semicolons outside quotes and comments."""
    statements = re.findall(rf"(?:{_COMMENT}|{_QUOTED}|[^;])+", script, _FLAGS)
    return [
        statement.strip()
        for statement in statements
        if re.sub(_COMMENT, "", statement, flags=_FLAGS).strip()
    ]


def translate_to_spark_sql(statement: str) -> str:
    """Rewrite PostgreSQL ``::numeric`` casts and ``HAVING GROUPING`` clauses, leaving other SQL unchanged."""
    return _rewrite_having_grouping(_rewrite_numeric_casts(statement))


def _rewrite_numeric_casts(statement: str) -> str:
    """Give bare ``::numeric`` casts a scale, since Spark's default of 0 would silently round 10.43 to 10."""
    cast_pattern = rf"({_COMMENT}|{_QUOTED})|::\s*numeric\b(?!\s*\()"
    return re.sub(
        cast_pattern,
        lambda found: found[1] or "::decimal(38, 16)",
        statement,
        flags=_FLAGS,
    )


def _rewrite_having_grouping(statement: str) -> str:
    """Rewrite ``HAVING GROUPING(key)`` as a filter on a subquery column.

    Spark only resolves the original form if the key itself is in the select list.
    """
    masked_sql = re.sub(f"{_COMMENT}|{_QUOTED}", _mask_match, statement, flags=_FLAGS)
    while (
        next_masked_sql := re.sub(r"\([^()]*\)", _mask_match, masked_sql)
    ) != masked_sql:
        masked_sql = next_masked_sql
    clauses = re.search(
        r"\bFROM\b.*\b(HAVING)\b(.*?\bGROUPING\b.*?)(\bORDER\s+BY\b|\bLIMIT\b|\Z)",
        masked_sql,
        _FLAGS,
    )
    if (
        not clauses
        or len(re.findall(r"\b(?:SELECT|FROM|DISTINCT)\b", masked_sql, _FLAGS)) != 2
    ):
        return statement
    select_sql = statement[: clauses.start()]
    from_sql = statement[clauses.start() : clauses.start(1)]
    condition = statement[clauses.start(2) : clauses.end(2)]
    suffix = statement[clauses.end(2) :]
    return f"SELECT * EXCEPT (_kept) FROM ({select_sql}, ({condition}\n) AS _kept {from_sql}) WHERE _kept {suffix}"


def _mask_match(found: re.Match) -> str:
    return " " * len(found[0])
