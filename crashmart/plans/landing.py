"""Land source files in their published formats as raw input tables, and build the star schema from them."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from crashmart.operators.frames import literal_frame, union_tagged
from crashmart.operators.ordering import number_rows
from crashmart.operators.sizing import SizedFrame, materialize
from crashmart.plans.ingest import (
    CRASH_SHEET,
    PERSON_SHEET,
    SKIPPED_FILES,
    warn_on_skipped_files,
    cast_integer_columns,
)
from crashmart.plans.star import build_star_schema
from crashmart.session import new_work_dir
from crashmart.sources.files import read_files, read_lines, read_workbook_files
from crashmart.sources.inputs import (
    ABSENT_COLUMNS,
    CRASH_COLUMNS,
    PERSON_COLUMNS,
    input_schema,
    read_input,
)
from crashmart.sources.store import Store, open_output
from crashmart.sources.workbooks import (
    find_sheet_errors,
    parse_sheet_records,
    read_sheet_rows,
    restore_blank_rows,
)
from crashmart.warehouse.cleaning import find_absent_columns
from crashmart.warehouse.model import CRASHES, PEOPLE

POPULATION_SHEETS = ("Table 1", "Table 2", "Table 3", "Table 4")

_MAX_SHEET_ROWS = 2**20


def land_source_files(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    population_workbook: str | None = None,
    dwelling_report: str | None = None,
    crash_sheet: str = CRASH_SHEET,
    person_sheet: str = PERSON_SHEET,
) -> DataFrame:
    """Convert a folder of record workbooks, a population workbook and a dwelling CSV file into raw input tables.

    Records are ordered by file name and row number. Each lists the columns that are missing or empty in its sheet,
    so cleaning can skip the rules for those columns. An unspecified lookup file falls back to its input table
    in ``folder``. Returns each table's row count and the ``data_dir`` to pass to downstream jobs.
    """
    sheet_rows = materialize(
        read_sheet_rows(read_workbook_files(spark, folder), [crash_sheet, person_sheet])
    ).frame
    file_names = materialize(sheet_rows.select("file_name").distinct())
    file_numbers = file_names.reshaped(
        number_rows(file_names, ["file_name"], "file_no")
    )
    crashes, absent_crash_columns = _extract_records(
        sheet_rows, crash_sheet, CRASH_COLUMNS, file_numbers
    )
    people, absent_person_columns = _extract_records(
        sheet_rows, person_sheet, PERSON_COLUMNS, file_numbers
    )
    inputs = {CRASHES: crashes, PEOPLE: people}
    if population_workbook:
        inputs["population_sheets"] = _read_population_rows(spark, population_workbook)
    if dwelling_report:
        inputs["dwelling_report"] = read_lines(spark, dwelling_report)
    for name in {"population_sheets", "dwelling_report"} - inputs.keys():
        inputs[name] = read_input(spark, folder, name)

    conformed_inputs = {
        name: _conform_to_input_schema(name, df) for name, df in inputs.items()
    }
    absent_columns = union_tagged(
        {crash_sheet: absent_crash_columns, person_sheet: absent_person_columns},
        "sheet_name",
    )
    store = open_output(spark, output, "landed")
    with store.change(from_empty=True) as transaction:
        transaction.write_all(
            {
                **conformed_inputs,
                ABSENT_COLUMNS: absent_columns,
                SKIPPED_FILES: find_sheet_errors(sheet_rows),
            }
        )
    warn_on_skipped_files(store)
    counts = [(name, store.row_count(name), store.folder) for name in store.names]
    return literal_frame(
        spark, counts, "table_name string, row_count bigint, data_dir string"
    )


def build_star_from_workbooks(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    population_workbook: str | None = None,
    dwelling_report: str | None = None,
    crash_sheet: str = CRASH_SHEET,
    person_sheet: str = PERSON_SHEET,
) -> DataFrame:
    """Land the workbooks as raw input tables, then build the star schema from those tables.

    The output also includes ``skipped_files`` and the ``absent_columns`` of each sheet that was read.
    """
    output = output or new_work_dir(spark, "star")
    landing_dir = new_work_dir(spark, "landed")
    land_source_files(
        spark,
        folder,
        landing_dir,
        population_workbook,
        dwelling_report,
        crash_sheet,
        person_sheet,
    )
    landing_store = Store(spark, landing_dir)
    summary = build_star_schema(spark, landing_store.folder, output)
    with Store(spark, output).change() as transaction:
        transaction.write_all(
            {name: landing_store.read(name) for name in (SKIPPED_FILES, ABSENT_COLUMNS)}
        )
    return summary


def _extract_records(
    sheet_rows: DataFrame,
    sheet: str,
    column_types: Mapping[str, str],
    file_numbers: SizedFrame,
) -> tuple[DataFrame, DataFrame]:
    """Return the typed records of the named sheet, and its absent columns in each file."""
    raw_records = parse_sheet_records(
        sheet_rows.filter(col("sheet_name") == sheet), list(column_types)
    )
    absent_columns = materialize(find_absent_columns(raw_records))
    records = (
        cast_integer_columns(raw_records, column_types)
        .join(file_numbers.hinted(), "file_name")
        .join(absent_columns.hinted(), "file_name")
    )
    return (
        records.withColumn(
            "src_row", (col("file_no") - 1) * _MAX_SHEET_ROWS + col("row_no")
        ),
        absent_columns.frame,
    )


def _conform_to_input_schema(name: str, df: DataFrame) -> DataFrame:
    metadata_fields = [field for field in df.schema if field.name == ABSENT_COLUMNS]
    return df.to(
        StructType([*StructType.fromDDL(input_schema(name)), *metadata_fields])
    )


def _read_population_rows(spark: SparkSession, workbook: str) -> DataFrame:
    sheet_rows = materialize(
        restore_blank_rows(
            read_sheet_rows(read_files(spark, workbook), POPULATION_SHEETS)
        )
    )
    if not sheet_rows.rows:
        raise ValueError(
            f"{workbook} is unreadable or has none of the sheets {', '.join(POPULATION_SHEETS)}"
        )
    return sheet_rows.frame
