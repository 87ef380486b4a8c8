"""Validate CSV files against the type and key constraints a relational database would enforce on insert."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    count,
    count_if,
    expr,
    get,
    inline,
    isnull,
    length,
    lit,
    size,
    struct,
    transform,
    try_element_at,
    when,
)

from crashmart.functions.numbers import parse_integer
from crashmart.functions.text import csv_value
from crashmart.operators.frames import literal_value, union_all, union_tagged
from crashmart.operators.joins import join_broadcast_or_salted
from crashmart.operators.sizing import SizedFrame
from crashmart.sources.csv_lines import CsvFiles, header_index
from crashmart.warehouse.model import FACTS, Dimension, Fact, Table

_DECLARED_COLUMN = "struct<column_name string, sql_type string, is_key boolean>"
_INTEGERS = ("int", "bigint")


def cast_to_declared_type(raw_value: Column, sql_type: str) -> Column:
    """Cast a field to its declared type, returning null if it is invalid. ``12.0`` parses as the integer 12."""
    if sql_type == "boolean":
        return when(
            raw_value.rlike(r"(?i)\A(true|false)\z"), raw_value.try_cast("boolean")
        )
    if sql_type.startswith("varchar"):
        return when(
            length(raw_value)
            <= int(sql_type.removeprefix("varchar(").removesuffix(")")),
            raw_value,
        )
    return parse_integer(raw_value, r"-?[0-9]+(\.0)?", sql_type)


def validate_fields(
    files: CsvFiles,
    tables: Sequence[Table],
    get_columns: Callable[[Table], Iterable[str]] = lambda t: t.columns,
) -> DataFrame:
    """Return one row per record and declared column, with ``raw_value``, ``problem`` and integer ``key_value``.

    This long format lets a single query plan validate all tables in one pass over the lines.
    """
    schemas = {
        table.name: [
            {
                "column_name": name,
                "sql_type": table.types[name],
                "is_key": name == table.key,
            }
            for name in get_columns(table)
        ]
        for table in tables
    }
    schema_map = literal_value(schemas, f"map<string, array<{_DECLARED_COLUMN}>>")
    indexed_columns = transform(
        try_element_at(schema_map, "table_name"),
        lambda column: column.withField("index", header_index(column["column_name"])),
    )
    raw_value = col("raw_value")
    sql_type = col("sql_type")
    key_value = coalesce(
        *[
            when(sql_type == dtype, cast_to_declared_type(raw_value, dtype))
            for dtype in _INTEGERS
        ]
    )
    non_integer_types = {
        column["sql_type"] for columns in schemas.values() for column in columns
    } - set(_INTEGERS)
    cast_failures = [
        when(sql_type == dtype, cast_to_declared_type(raw_value, dtype).isNull())
        for dtype in sorted(non_integer_types)
    ]
    cast_failed = coalesce(*cast_failures, isnull("key_value"))
    problem = when(sql_type.startswith("varchar"), "too_long").otherwise("bad_type")
    fields_df = files.cells(indexed_columns, list(schemas)).withColumn(
        "key_value", key_value
    )
    return fields_df.withColumn(
        "problem", when(cast_failed & raw_value.isNotNull(), problem)
    )


def find_invalid_fields(files: CsvFiles, tables: Sequence[Table]) -> DataFrame:
    """Return the fields that fail validation as ``too_long`` or ``bad_type``."""
    invalid_df = validate_fields(files, tables).filter("problem IS NOT NULL")
    return invalid_df.select(
        "table_name", "file_name", "line_no", "column_name", "raw_value", "problem"
    )


def extract_primary_keys(files: CsvFiles, tables: Sequence[Table]) -> DataFrame:
    """Return each record's primary key as ``key_value``, which is null if the key is empty or invalid."""
    fields_df = validate_fields(files, tables, lambda table: [table.key])
    return fields_df.select("table_name", "file_name", "column_name", "key_value")


def extract_foreign_keys(files: CsvFiles) -> DataFrame:
    """Return the valid, non-null foreign keys of all fact records as ``key_value``."""
    fields_df = validate_fields(
        files, FACTS, lambda fact: [dimension.key for dimension in fact.dimensions]
    )
    return fields_df.select(
        "table_name", "file_name", "column_name", "key_value"
    ).filter("key_value IS NOT NULL")


def typed_records(files: CsvFiles, table: Table) -> DataFrame:
    """Cast a table's records to their declared types, with lineage columns and an ``is_valid`` flag."""
    records_df = files.records(array(*map(header_index, table.columns)), [table.name])
    raw_columns = [
        csv_value("fields", get("layout", index)).alias(name)
        for index, name in enumerate(table.columns)
    ]
    typed_columns = [
        cast_to_declared_type(col(name), sql_type).alias(name)
        for name, sql_type in table.types.items()
    ]
    non_null_count = " + ".join(f"int({name} IS NOT NULL)" for name in table.columns)
    # Projecting through generators stops the optimizer from duplicating the lookups and casts inside a filter.
    raw_df = records_df.select(
        "file_name", "line_no", inline(array(struct(*raw_columns)))
    )
    typed_df = raw_df.select(
        "file_name",
        "line_no",
        inline(array(struct(*typed_columns, expr(non_null_count).alias("_given")))),
    )
    return typed_df.selectExpr(
        "file_name", "line_no", *table.columns, f"{non_null_count} = _given AS is_valid"
    )


def valid_records(files: CsvFiles, table: Table) -> DataFrame:
    """Return the :func:`typed_records` that have no invalid fields."""
    return typed_records(files, table).filter("is_valid").drop("is_valid")


def validate_files(
    files: CsvFiles,
    records_by_table: Mapping[Table, DataFrame],
    members: Mapping[Dimension, SizedFrame] | None = None,
) -> DataFrame:
    """Return each file's ``record_count`` and the ``fault`` that prevents loading it (null if it is valid).

    ``records_by_table`` holds the materialized :func:`typed_records` of each table to validate, and
    ``members`` holds the dimension keys that facts may reference.
    """
    file_keys = ["table_name", "file_name"]
    flagged_df = union_tagged(
        {
            table.name: _flag_orphan_records(table, df, members)
            for table, df in records_by_table.items()
        },
        "table_name",
    )
    record_stats_df = flagged_df.groupBy(*file_keys).agg(
        count("*").alias("records"),
        count_if(~col("is_valid")).alias("invalid"),
        count_if("is_orphan").alias("orphans"),
    )

    # Count each primary key toward the first file that contains it. A file's keys are all non-null, unique and
    # new if and only if that count equals its record count, which avoids a join on the keys.
    keys_df = flagged_df.filter("key_value IS NOT NULL")
    first_seen_df = keys_df.groupBy("table_name", "key_value").agg(
        F.min("file_name").alias("file_name")
    )
    key_stats_df = first_seen_df.select(*file_keys, lit(1).alias("new_keys"))

    declared_columns = literal_value(
        {table.name: table.columns for table in records_by_table},
        "map<string, array<string>>",
    )
    undeclared_count = size(
        array_except("header", try_element_at(declared_columns, "table_name"))
    )
    headers_df = files.headers.filter(
        col("table_name").isin([table.name for table in records_by_table])
    )
    header_stats_df = headers_df.select(
        *file_keys, undeclared_count.alias("undeclared")
    )

    violation = (
        when(F.sum("undeclared") > 0, "undeclared_column")
        .when(F.sum("invalid") > 0, "invalid_field")
        .when(F.sum("new_keys") < F.sum("records"), "null_or_repeated_key")
        .when(F.sum("orphans") > 0, "unknown_foreign_key")
    )
    stats_df = union_all([header_stats_df, record_stats_df, key_stats_df]).fillna(0)
    return stats_df.groupBy(*file_keys).agg(
        F.sum("records").alias("record_count"), violation.alias("fault")
    )


def _flag_orphan_records(
    table: Table, df: DataFrame, members: Mapping[Dimension, SizedFrame] | None
) -> DataFrame:
    orphan_conditions = ["false"]
    for dimension in table.dimensions if isinstance(table, Fact) else ():
        keys = members[dimension].select(dimension.key)
        key_lookup = keys.reshaped(
            keys.frame.withColumn(f"has_{dimension.key}", lit(True))
        )
        df = join_broadcast_or_salted(df, key_lookup, [dimension.key], "left")
        orphan_conditions.append(
            f"{dimension.key} IS NOT NULL AND has_{dimension.key} IS NULL"
        )
    return df.selectExpr(
        "file_name",
        "is_valid",
        f"bigint({table.key}) AS key_value",
        f"{' OR '.join(orphan_conditions)} AS is_orphan",
    )
