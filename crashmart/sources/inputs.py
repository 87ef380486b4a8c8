"""Raw input tables and their schemas. Each is stored as ``<name>.parquet`` in the data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crashmart.sources.filesystem import path_exists

# Name of both a column on ingested records and the sidecar table that lists the missing columns per sheet.
ABSENT_COLUMNS = "absent_columns"

# Crash attributes shared by crash, person and revision records.
CIRCUMSTANCE_COLUMNS = {
    "state": "string",
    "year": "int",
    "month": "int",
    "dayweek": "string",
    "day_of_week": "string",
    "time_of_day": "string",
    "crash_type": "string",
    "speed_limit": "string",
    "national_road_type": "string",
    "bus_involvement": "string",
    "heavy_rigid_truck_involvement": "string",
    "articulated_truck_involvement": "string",
    "christmas_period": "string",
    "easter_period": "string",
    "national_lga_name_2021": "string",
    "sa4_name_2021": "string",
    "national_remoteness_areas": "string",
}
CRASH_VALUE_COLUMNS = {**CIRCUMSTANCE_COLUMNS, "number_fatalities": "int"}
CRASH_COLUMNS = {"crash_id": "bigint", **CRASH_VALUE_COLUMNS}
PERSON_COLUMNS = {
    "crash_id": "bigint",
    **CIRCUMSTANCE_COLUMNS,
    "age": "int",
    "gender": "string",
    "road_user": "string",
}

_REPORT_METADATA_COLUMNS = {"reported_at": "timestamp_ntz", "notes": "string"}
_REVISION_COLUMNS = {
    "revision_id": "bigint",
    "crash_id": "bigint",
    "revised_at": "timestamp_ntz",
    "withdrawn": "boolean",
}
_CSV_LINE_COLUMNS = {"file_name": "string", "line_no": "bigint", "line_text": "string"}

INPUT_COLUMNS = {
    "crash_records": {"src_row": "bigint", **CRASH_COLUMNS, **_REPORT_METADATA_COLUMNS},
    "fatality_records": {
        "src_row": "bigint",
        **PERSON_COLUMNS,
        **_REPORT_METADATA_COLUMNS,
    },
    "crash_revisions": {**_REVISION_COLUMNS, **CRASH_VALUE_COLUMNS},
    "population_sheets": {
        "sheet_name": "string",
        "row_no": "bigint",
        "cells": "array<string>",
    },
    "dwelling_report": {"line_no": "bigint", "line_text": "string"},
    "workbook_files": {"file_name": "string", "content": "binary"},
    "boundary_files": {"file_name": "string", "content": "string"},
    "dimension_csv_lines": _CSV_LINE_COLUMNS,
    "fact_csv_lines": _CSV_LINE_COLUMNS,
}


def input_schema(name: str) -> str:
    return ", ".join(
        f"{column} {data_type}" for column, data_type in INPUT_COLUMNS[name].items()
    )


def input_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table. Records ingested from spreadsheets also list the columns missing from their sheet."""
    schema = input_schema(name)
    if "src_row" in INPUT_COLUMNS[name] and path_exists(
        spark, input_path(data_dir, ABSENT_COLUMNS)
    ):
        schema += f", {ABSENT_COLUMNS} array<string>"
    return spark.read.schema(schema).parquet(input_path(data_dir, name))
