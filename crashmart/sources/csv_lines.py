"""Parse CSV files with differing schemas from raw lines, assuming one record per line.

Spark's CSV reader applies one column order to a whole directory and does not track line numbers. This
module parses each file using its own header, so every value can be traced to its source file and line.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import groupby
from os.path import commonprefix

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    bit_and,
    col,
    count,
    get,
    inline,
    lit,
    struct,
    substring_index,
    transform,
    when,
)

from crashmart.functions.text import csv_fields, csv_value, quote_name
from crashmart.operators.frames import with_distinct_names
from crashmart.operators.joins import join_broadcast_or_salted
from crashmart.operators.sizing import materialize

# Candidate types for schema inference, narrowest first, mapped to their bits in the compatibility mask.
_TYPE_BITS = {"boolean": 1, "bigint": 2, "double": 4}

# Upper bound on the size of a layout (one small struct per column) as a multiple of its header size.
_LAYOUT_GROWTH = 32


class CsvFiles:
    """A batch of CSV files, grouped into tables by the part of the file name before the first dot."""

    def __init__(self, lines: DataFrame):
        self._lines = lines
        starts = materialize(
            lines.groupBy("file_name").agg(F.min("line_no").alias("line_no")),
            last=F.max("line_no"),
        )
        # This predicate is pushed down to the scan, which can then skip most of each file.
        candidates_df = lines.filter(col("line_no") <= lit(starts.observed["last"]))
        header_lines_df = candidates_df.join(
            starts.hinted(), ["file_name", "line_no"], "left_semi"
        )
        header_text = col("line_text")
        self._headers = materialize(
            header_lines_df.select(
                substring_index("file_name", ".", 1).alias("table_name"),
                "file_name",
                col("line_no").alias("header_no"),
                when(header_text == "", array())
                .otherwise(csv_fields(header_text))
                .alias("header"),
            )
        )

    @property
    def headers(self) -> DataFrame:
        """One row per file with ``table_name``, ``file_name`` and ``header``, an array of column names."""
        return self._headers.frame

    def records(self, layout: Column, tables: Sequence[str] | None = None) -> DataFrame:
        """Return the non-empty data lines, split into ``fields``.

        ``layout`` is evaluated once per file against :attr:`headers` and joined to each of its records.
        """
        headers_df = self.headers
        lines = self._lines.filter("line_text != ''")
        if tables is not None:
            headers_df = headers_df.filter(col("table_name").isin(*tables))
            # Redundant with the join, but the prefix filter is pushed down and skips other tables' files.
            lines = lines.filter(
                col("file_name").startswith(commonprefix(list(tables)))
            )
        layouts_df = headers_df.select(
            "table_name", "file_name", "header_no", layout.alias("layout")
        )
        parsed_df = lines.select(
            "file_name", "line_no", csv_fields(col("line_text")).alias("fields")
        )
        records_df = join_broadcast_or_salted(
            parsed_df,
            self._headers.grown(layouts_df, _LAYOUT_GROWTH),
            ["file_name"],
            "inner",
        )
        return records_df.filter("line_no > header_no")

    def cells(self, columns: Column, tables: Sequence[str] | None = None) -> DataFrame:
        """Unpivot to one row per record and column, with the field's text in ``raw_value``.

        ``columns`` must evaluate to an array of structs per file, each with an ``index`` field.
        The struct fields become output columns.
        """
        records_df = self.records(columns, tables)
        cells_df = records_df.select(
            "table_name", "file_name", "line_no", "fields", inline("layout")
        )
        return cells_df.withColumn(
            "raw_value", csv_value(col("fields"), col("index"))
        ).drop("fields")

    def inferred_schemas(self) -> DataFrame:
        """Return the narrowest type, non-empty value count and minimum ``position`` per table and column."""
        columns = transform(
            array_distinct("header"),
            lambda name: struct(
                name.alias("column_name"), header_index(name).alias("index")
            ),
        )
        group_keys = ["table_name", "column_name"]
        header_columns_df = self.headers.select("table_name", inline(columns))
        masks_df = self.cells(columns).select(
            *group_keys, "index", _compatible_type_mask(col("raw_value")).alias("fits")
        )
        grouped = masks_df.unionByName(
            header_columns_df, allowMissingColumns=True
        ).groupBy(*group_keys)
        inferred_type = when(count("fits") == 0, "empty")
        for data_type, bit in _TYPE_BITS.items():
            inferred_type = inferred_type.when(
                bit_and("fits").bitwiseAND(bit) > 0, data_type
            )
        return grouped.agg(
            inferred_type.otherwise("string").alias("inferred_type"),
            count("fits").alias("filled_count"),
            F.min("index").alias("position"),
        )

    def table(self, name: str, column_types: dict[str, str]) -> DataFrame:
        """Return the records from all of a table's files, with the given columns cast to their types."""
        records_df = self.records(array(*map(header_index, column_types)), [name])
        typed_columns = [
            csv_value(col("fields"), get("layout", index)).cast(data_type).alias(column)
            for index, (column, data_type) in enumerate(column_types.items())
        ]
        return records_df.select(*typed_columns)

    def register_tables(self, schemas_df: DataFrame) -> None:
        """Register each table from :meth:`inferred_schemas` as a temporary view, one table at a time."""
        schema_rows = schemas_df.orderBy(
            "table_name", "position", "column_name"
        ).toLocalIterator()
        for name, rows in groupby(schema_rows, key=lambda row: row.table_name):
            column_types = {
                row.column_name: (
                    "string" if row.inferred_type == "empty" else row.inferred_type
                )
                for row in rows
            }
            with_distinct_names(self.table(name, column_types)).createOrReplaceTempView(
                quote_name(name)
            )


def header_index(name: Column | str) -> Column:
    """Return the zero-based index of the first occurrence of ``name`` in the header, or -1 if missing."""
    return (array_position("header", name) - 1).cast("int")


def _compatible_type_mask(text: Column) -> Column:
    """Return a bitmask of the types a field can be parsed as, or null for an empty field."""
    is_integer = text.rlike(r"\A-?[0-9]+\z") & text.try_cast("bigint").isNotNull()
    return (
        when(is_integer, _TYPE_BITS["bigint"] | _TYPE_BITS["double"])
        .when(text.rlike(r"\A-?[0-9]+(\.[0-9]+)?\z"), _TYPE_BITS["double"])
        .when(text.rlike(r"(?i)\A(true|false)\z"), _TYPE_BITS["boolean"])
        .when(text.isNotNull(), 0)
    )
