"""Read and write tables as portable CSV that round-trips without data loss."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.types import StringType, StructType

from crashmart.functions.text import quote_name

_RFC_4180 = {
    "header": True,
    "quote": '"',
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV files to a new directory, with a header, nulls as empty fields and booleans as True/False."""
    bool_columns = {
        name: col(quote_name(name))
        for name, data_type in df.dtypes
        if data_type == "boolean"
    }
    formatted_columns = {
        name: when(column, "True").when(~column, "False")
        for name, column in bool_columns.items()
    }
    (df.withColumns(formatted_columns) if formatted_columns else df).write.csv(
        path,
        lineSep="\n",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        **_RFC_4180,
    )


def read_plain_csv(spark: SparkSession, path: str, multiline: bool = True) -> DataFrame:
    """Read CSV as string columns named by the header. ``multiline`` allows line breaks within fields."""
    return spark.read.csv(
        path,
        multiLine=multiline,
        lineSep="\n",
        enforceSchema=False,
        mode="FAILFAST",
        **_RFC_4180,
    )


def read_csv(spark: SparkSession, paths: list[str], schema: StructType) -> DataFrame:
    """Read the output of :func:`write_csv` with the given schema, failing on any mismatch."""
    # Only strings can contain line breaks. Tables without them, such as the fact tables, stay splittable.
    has_string_columns = any(isinstance(field.dataType, StringType) for field in schema)
    # Unquoted empty fields are always null. A null token that never occurs preserves "" as an empty string.
    return spark.read.csv(
        paths,
        schema,
        multiLine=has_string_columns,
        lineSep="\n",
        nullValue=uuid.uuid4().hex,
        enforceSchema=False,
        mode="FAILFAST",
        **_RFC_4180,
    )
