"""Ingest delivered files as tables: record workbooks, population and dwelling counts, and boundaries."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from crashmart.functions.numbers import parse_integer
from crashmart.operators.sizing import materialize
from crashmart.sources.boundaries import parse_boundary_features
from crashmart.sources.files import read_boundary_files, read_workbook_files
from crashmart.sources.inputs import CRASH_COLUMNS, PERSON_COLUMNS, read_input
from crashmart.sources.lookups import parse_dwelling_counts, parse_population_tables
from crashmart.sources.store import Store, open_output
from crashmart.sources.workbooks import (
    profile_columns,
    find_sheet_errors,
    parse_sheet_records,
    read_sheet_rows,
)
from crashmart.warehouse import cleaning

log = logging.getLogger(__name__)

CRASH_SHEET = "Fatal_Crash"
PERSON_SHEET = "Fatality"
SKIPPED_FILES = "skipped_files"


def ingest_crash_workbooks(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    sheet: str = CRASH_SHEET,
) -> DataFrame:
    """Stage the crash sheet of every workbook in a folder as raw strings, with source file and row number.

    Files that are unreadable or lack the sheet are listed in the ``skipped_files`` table.
    """
    sheet_rows = materialize(
        read_sheet_rows(read_workbook_files(spark, folder), [sheet])
    ).frame
    return _write_staging_table(
        parse_sheet_records(sheet_rows, list(CRASH_COLUMNS)),
        sheet_rows,
        output,
        "staged_crashes",
    )


def ingest_fatality_workbooks(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    sheet: str = PERSON_SHEET,
) -> DataFrame:
    """Cast and clean the person sheet of every workbook in a folder, with source file and row number.

    The available columns vary by region. A column that is missing or empty in a sheet is null, and its
    cleaning rules are skipped for that sheet, so a submission without ages keeps its rows.
    """
    sheet_rows = materialize(
        read_sheet_rows(read_workbook_files(spark, folder), [sheet])
    ).frame
    records = parse_sheet_records(sheet_rows, list(PERSON_COLUMNS))
    absent_columns = materialize(cleaning.find_absent_columns(records)).hinted()
    cleaned = cleaning.clean_records(
        cast_integer_columns(records, PERSON_COLUMNS).join(absent_columns, "file_name")
    )
    return _write_staging_table(
        cleaned.select(*records.columns), sheet_rows, output, "cleaned_fatalities"
    )


def workbook_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """List every header in the crash and person sheets, with its normalized name and whether its column is empty."""
    return profile_columns(
        read_sheet_rows(read_workbook_files(spark, folder), [CRASH_SHEET, PERSON_SHEET])
    )


def read_population_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read area names and their latest population from each sheet of the population workbook."""
    return parse_population_tables(read_input(spark, data_dir, "population_sheets"))


def read_dwelling_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read dwelling counts per local area from the dwelling report."""
    return parse_dwelling_counts(read_input(spark, data_dir, "dwelling_report"))


def read_state_boundaries(spark: SparkSession, folder: str) -> DataFrame:
    """Read the GeoJSON files in a folder into one row per feature, with its attributes and geometry."""
    return parse_boundary_features(read_boundary_files(spark, folder))


def cast_integer_columns(
    records: DataFrame, column_types: Mapping[str, str]
) -> DataFrame:
    """Cast string columns to their declared integer types. Values that are not valid for the type become null."""
    integer_types = {
        name: data_type
        for name, data_type in column_types.items()
        if data_type != "string"
    }
    return records.withColumns(
        {
            name: parse_integer(col(name), "-?[0-9]+", data_type)
            for name, data_type in integer_types.items()
        }
    )


def warn_on_skipped_files(store: Store) -> None:
    if skipped_count := store.row_count(SKIPPED_FILES):
        log.warning(
            "Skipped %d spreadsheets or sheets; see %s",
            skipped_count,
            store.paths(SKIPPED_FILES)[0],
        )


def _write_staging_table(
    records: DataFrame, sheet_rows: DataFrame, output: str | None, name: str
) -> DataFrame:
    store = open_output(records.sparkSession, output, name)
    with store.change() as transaction:
        transaction.write_all(
            {name: records, SKIPPED_FILES: find_sheet_errors(sheet_rows)}
        )
    warn_on_skipped_files(store)
    return store.read(name)
