"""The cleaning rules for crash and person records.

The order matters. Missing-value tokens become null and values are converted; then rows that lack a
required value go; only then do some columns get ``Unknown`` back. A rule applies to the columns that a
table has, and looks at one row at a time, so the same code cleans tables, spreadsheets and streams.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    coalesce,
    col,
    count,
    expr,
    lit,
    when,
)

from crashmart.functions.labels import day_type
from crashmart.functions.numbers import parse_integer
from crashmart.sources.inputs import ABSENT_COLUMNS

UNKNOWN = "Unknown"

# How the records spell a missing value: in any text column, in any number column, and in single columns.
TEXT_SENTINELS = ("Unknown", "nan", "-9")
NUMERIC_SENTINEL = -9
COLUMN_SENTINELS = {"road_user": "Other/-9"}

# The one speed limit that is not written as a number, and the number it stands for.
LOW_SPEED_TEXT, LOW_SPEED = "<40", 40
_SPEED_PATTERN = r" *[0-9]+(\.[0-9]+)? *"

VEHICLE_FLAGS = (
    "bus_involvement",
    "heavy_rigid_truck_involvement",
    "articulated_truck_involvement",
)
HOLIDAY_FLAGS = ("christmas_period", "easter_period")
# A row without one of these is dropped, and is reported under the first that it lacks.
REQUIRED_COLUMNS = ("speed_limit", "age", "time_of_day")
FILL_UNKNOWN_COLUMNS = (
    "national_lga_name_2021",
    "sa4_name_2021",
    "national_remoteness_areas",
    "gender",
    "road_user",
)
# These say where a record came from. They are not data, so -9 is an ordinary value in them.
LINEAGE_COLUMNS = ("src_row", "file_name", "row_no", "revision_id", ABSENT_COLUMNS)


def clean_records(records: DataFrame, untouched: Sequence[str] = ()) -> DataFrame:
    """Apply all rules to all columns but the ``untouched`` ones.

    Records from files with uneven columns list those that their file lacked in ``absent_columns``. Such a
    column drops no rows and stays null.
    """
    values = {
        name: value
        for name, value in conversion_expressions(records).items()
        if name not in untouched
    }
    usable = [
        ~is_value_missing(records, name, values[name])
        for name in REQUIRED_COLUMNS
        if name in values
    ]
    values.update(
        {
            name: coalesce(values[name], lit(UNKNOWN))
            for name in FILL_UNKNOWN_COLUMNS
            if name in values
        }
    )
    if ABSENT_COLUMNS in records.columns:
        defaulted = [
            name for name in (*FILL_UNKNOWN_COLUMNS, *VEHICLE_FLAGS) if name in values
        ]
        values.update(
            {
                name: when(~array_contains(ABSENT_COLUMNS, name), values[name])
                for name in defaulted
            }
        )
    return records.filter(reduce(and_, usable, lit(True))).withColumns(values)


def find_absent_columns(records: DataFrame) -> DataFrame:
    """For each ``file_name``, the columns that have a rule for missing values but no value in that file."""
    ruled = [
        name
        for name in (*REQUIRED_COLUMNS, *FILL_UNKNOWN_COLUMNS, *VEHICLE_FLAGS)
        if name in records.columns
    ]
    absent = array_compact(array(*[when(count(name) == 0, name) for name in ruled]))
    return records.groupBy("file_name").agg(absent.alias(ABSENT_COLUMNS))


def select_cleaning_inputs(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cut raw records down to some columns and those that the rules need to clean them."""
    needed = {
        *columns,
        *REQUIRED_COLUMNS,
        ABSENT_COLUMNS,
        *(["dayweek"] if "day_of_week" in columns else []),
    }
    return records.select(*[name for name in records.columns if name in needed])


def conversion_expressions(records: DataFrame) -> dict[str, Column]:
    """Each data column with missing-value tokens as null and flags, speed limit and day type converted."""
    values = {
        name: _convert_column(name, is_token)
        for name, is_token in _sentinel_sql_conditions(records, True).items()
    }
    if "dayweek" in values:
        values["day_of_week"] = day_type(col("dayweek"))
    return values


def sentinel_conditions(
    records: DataFrame, with_column_tokens: bool = False
) -> dict[str, Column]:
    """For each data column that can hold a missing-value token, whether a raw cell is one."""
    return {
        name: expr(test)
        for name, test in _sentinel_sql_conditions(records, with_column_tokens).items()
    }


def failed_column(records: DataFrame) -> Column:
    """For a raw row, the first required column that has no usable value; null if cleaning keeps the row."""
    values = conversion_expressions(select_cleaning_inputs(records, []))
    return coalesce(
        *[
            when(is_value_missing(records, name, values[name]), name)
            for name in REQUIRED_COLUMNS
            if name in values
        ]
    )


def rejects(records: DataFrame) -> DataFrame:
    """The raw rows that cleaning drops, with their ``failed_column`` and its ``raw_value``."""
    cause = col("failed_column")
    cells = [
        when(cause == name, col(name).cast("string"))
        for name in REQUIRED_COLUMNS
        if name in records.columns
    ]
    failed = records.withColumn("failed_column", failed_column(records)).filter(
        cause.isNotNull()
    )
    return failed.withColumn("raw_value", coalesce(*cells))


def is_value_missing(records: DataFrame, name: str, value: Column) -> Column:
    """Whether a row has no value in a column that its file does record."""
    if ABSENT_COLUMNS in records.columns:
        return value.isNull() & ~array_contains(ABSENT_COLUMNS, name)
    return value.isNull()


def _convert_column(name: str, is_token: str) -> Column:
    """Flags and speeds accept only listed forms, which leaves out the tokens without a test for them."""
    if name in VEHICLE_FLAGS:
        missing = f"IF({name} IS NULL OR {is_token}, '{UNKNOWN}', NULL)"
        return expr(
            f"CASE {name} WHEN 'No' THEN 'False' WHEN 'Yes' THEN 'True' ELSE {missing} END"
        )
    if name in HOLIDAY_FLAGS:
        return expr(f"CASE {name} WHEN 'No' THEN false WHEN 'Yes' THEN true END")
    if name == "speed_limit":
        text = col(name).cast("string")
        return when(text == LOW_SPEED_TEXT, LOW_SPEED).otherwise(
            parse_integer(text, _SPEED_PATTERN, "int")
        )
    return expr(f"IF({is_token}, NULL, {name})")


def _sentinel_sql_conditions(
    records: DataFrame, with_column_tokens: bool
) -> dict[str, str]:
    """For each data column, a SQL condition that holds where its cell is a missing-value token."""
    tests = {}
    for name, data_type in records.dtypes:
        own = (
            [COLUMN_SENTINELS[name]]
            if with_column_tokens and name in COLUMN_SENTINELS
            else []
        )
        if data_type == "string":
            tests[name] = f"{name} IN {(*TEXT_SENTINELS, *own)}"
        elif data_type in ("int", "bigint", "double"):
            tests[name] = f"{name} = {NUMERIC_SENTINEL}"
    return {name: test for name, test in tests.items() if name not in LINEAGE_COLUMNS}
