"""Helpers for comparing a Spark result with the equivalent DuckDB query."""

from __future__ import annotations

import json
import math

import duckdb
from pyspark.sql import DataFrame

from crashmart.sources.inputs import INPUT_COLUMNS, input_path

_SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR[]": "array<string>",
    "BOOLEAN[]": "array<boolean>",
}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each raw input."""
    connection = duckdb.connect()
    for name in INPUT_COLUMNS:
        connection.sql(f"CREATE VIEW {name} AS FROM '{input_path(data_dir, name)}'")
    return connection


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the schema and rows match the SQL result, ignoring row order and floating-point rounding."""
    relation = connect(data_dir).sql(sql)
    types = [
        _SPARK_TYPES.get(str(data_type), str(data_type).lower())
        for data_type in relation.types
    ]
    assert result_df.dtypes == list(zip(relation.columns, types))
    actual, expected = (
        _sort_rows(rows, result_df.columns)
        for rows in (result_df.collect(), relation.fetchall())
    )
    assert len(actual) == len(expected)
    for got, wanted in zip(actual, expected):
        assert got == wanted or all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"


def _sort_rows(rows: list, columns: list[str]) -> list[tuple]:
    for index in [
        i for i, name in enumerate(columns) if name in ("geometry", "geometries")
    ]:
        rows = [
            (*row[:index], _normalize_geometry(row[index]), *row[index + 1 :])
            for row in rows
        ]
    return sorted(
        map(tuple, rows),
        key=lambda row: repr([value for value in row if not isinstance(value, float)]),
    )


def _normalize_geometry(geometry: str | list[str] | None) -> object:
    """Parse and sort GeoJSON so comparisons ignore formatting and the order of a state's geometries."""
    if isinstance(geometry, list):
        return sorted(map(_normalize_geometry, geometry), key=repr)
    return geometry and json.loads(geometry)


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-12)
    return got == wanted
