"""Run analyst-supplied SQL against the warehouse tables."""

from __future__ import annotations

import logging
import re
from collections.abc import Container, Mapping, Sequence
from pathlib import Path

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from crashmart.operators.frames import literal_frame, with_distinct_names
from crashmart.session import map_concurrently, temporary_settings
from crashmart.sources.filesystem import FileSystem
from crashmart.sources.sql_scripts import (
    POSTGRES_QUOTE_SETTINGS,
    translate_to_spark_sql,
    split_statements,
)
from crashmart.sources.store import open_output
from crashmart.warehouse.model import TABLES, Dimension, Table
from crashmart.warehouse.star import (
    Star,
    StarOrPath,
    Years,
    open_star,
    open_stored_star,
)

log = logging.getLogger(__name__)

EXAMPLE_REPORTS = f"file:{Path(__file__).parents[1] / 'example_reports'}"

SLICE_STATEMENT = """
    SELECT l.state, d.year, r.road_type, count(*), sum(f.number_fatalities), max(f.number_fatalities)
    FROM fact_fatal_crash f
    JOIN dim_vehicle v USING (vehicle_id)
    JOIN dim_date d USING (date_id)
    JOIN dim_road r USING (road_id)
    JOIN dim_location l USING (location_id)
    WHERE array_contains(:states, l.state)
      AND d.year BETWEEN :first_year AND :last_year
      AND r.speed_limit BETWEEN :lowest_speed AND :highest_speed
      AND v.articulated_truck_involvement = :articulated_truck
    GROUP BY l.state, d.year, r.road_type
"""

_STATUS_SCHEMA = "file_name string, statement_no int, status string, row_count bigint, saved_as string, error string"


def query_warehouse(
    spark: SparkSession,
    source: StarOrPath,
    statement: str,
    parameters: Mapping[str, object] | Sequence[object] | None = None,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Run a single query that references warehouse tables by name, e.g. ``FROM dim_road``.

    ``parameters`` are bound to ``:name`` or ``?`` placeholders, never interpolated as SQL. ``columns``
    renames the result columns.
    """
    register_views(open_star(spark, source), find_referenced_tables(statement))
    result_df = _run_query(spark, statement, parameters)
    return result_df.toDF(*columns) if columns else result_df


def warehouse_query_slice(
    spark: SparkSession,
    source: StarOrPath,
    states: Sequence[str] = ("NSW", "Vic", "Qld"),
    years: tuple[int, int] = (2019, 2023),
    speed_limits: tuple[int, int] = (80, 110),
    articulated_truck: str = "True",
    columns: Sequence[str] = (
        "state",
        "year",
        "road_type",
        "crashes",
        "deaths",
        "worst_toll",
    ),
) -> DataFrame:
    """Aggregate crashes and fatalities by state, year and road type for the given filters.

    Defaults to articulated truck crashes on high-speed roads. The views expose only the referenced
    columns and requested years, so no other data is scanned.
    """
    parameters = {
        "states": list(states),
        "first_year": years[0],
        "last_year": years[1],
        "lowest_speed": speed_limits[0],
        "highest_speed": speed_limits[1],
        "articulated_truck": articulated_truck,
    }
    register_views(
        open_star(spark, source),
        find_referenced_tables(SLICE_STATEMENT),
        _extract_tokens(SLICE_STATEMENT),
        tuple(years),
    )
    return _run_query(spark, SLICE_STATEMENT, parameters).toDF(*columns)


def run_user_reports(
    spark: SparkSession,
    source: StarOrPath,
    output: str | None = None,
    reports: str = EXAMPLE_REPORTS,
) -> DataFrame:
    """Run every query in the ``.sql`` files in the ``reports`` directory and save each result as a table.

    Failed or non-query statements are reported without stopping the others. Returns one row per
    statement with its status, row count and output table name.
    """
    fs = FileSystem(spark, reports)
    if not fs.exists(str(reports)):
        raise FileNotFoundError(reports)
    statements = {
        (file_name, statement_no): statement
        for file_name in fs.names_in(str(reports))
        if file_name.endswith(".sql")
        for statement_no, statement in enumerate(
            split_statements(fs.read_text(f"{reports}/{file_name}")), start=1
        )
    }
    tables = find_referenced_tables("\n".join(statements.values()))
    register_views(open_stored_star(spark, source, tables), tables)
    store = open_output(spark, output, "user-reports")

    with temporary_settings(spark, POSTGRES_QUOTE_SETTINGS), store.change(
        from_empty=True
    ) as txn:

        def run_statement(key: tuple[str, int]) -> tuple:
            file_name, statement_no = key
            table_name = f"{file_name.removesuffix('.sql')}-{statement_no}"
            try:
                txn.write(
                    table_name,
                    with_distinct_names(
                        _run_query(spark, translate_to_spark_sql(statements[key]))
                    ),
                )
            except (PySparkException, Py4JJavaError) as error:
                message = str(error).strip().partition("\n")[0]
                log.error(
                    "Statement %d of %s failed: %s", statement_no, file_name, message
                )
                return file_name, statement_no, "failed", None, None, message
            return (
                file_name,
                statement_no,
                "saved",
                txn.row_count(table_name),
                table_name,
                None,
            )

        status_rows = txn.marks["statements"] = map_concurrently(
            spark, run_statement, statements
        )
    return literal_frame(spark, status_rows, _STATUS_SCHEMA)


def register_views(
    star: Star,
    tables: Sequence[Table] = TABLES,
    include_columns: Container[str] | None = None,
    years: Years = None,
) -> None:
    """Register warehouse tables as temporary views, with broadcast hints on small dimensions.

    ``include_columns`` restricts the columns of each view, and ``years`` filters the fact rows.
    """
    star.prepare(
        [
            table
            for table in tables
            if include_columns is None or isinstance(table, Dimension)
        ]
    )
    for table in tables:
        columns = [
            column
            for column in table.columns
            if include_columns is None or column in include_columns
        ]
        is_dimension = isinstance(table, Dimension)
        df = (
            star.members(table, *columns).hinted()
            if is_dimension
            else star.fact_rows(table, columns, years)
        )
        df.createOrReplaceTempView(table.name)


def find_referenced_tables(sql: str) -> list[Table]:
    return [table for table in TABLES if table.name in _extract_tokens(sql)]


def _extract_tokens(sql: str) -> set[str]:
    return set(re.findall(r"\w+", sql.lower()))


def _run_query(
    spark: SparkSession, statement: str, parameters: Mapping | Sequence | None = None
) -> DataFrame:
    # Only queries parse inside parentheses, so a report cannot drop or modify a table.
    return spark.sql(f"({statement.strip().rstrip(';')}\n)", parameters)
