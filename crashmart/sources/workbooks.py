"""Read sheets from multiple workbooks into one DataFrame, matching columns by header name."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    lag,
    posexplode,
    transform,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from crashmart.functions.text import standard_name
from crashmart.operators.sizing import materialize
from crashmart.sources import xlsx

HEADER_ROW = 5

# Serialize the decoder with the task so executors do not need this package installed.
cloudpickle.register_pickle_by_value(xlsx)


def read_sheet_rows(files_df: DataFrame, sheets: Sequence[str]) -> DataFrame:
    """Read the non-empty rows of the given sheets as ``file_name``, ``sheet_name``, ``row_no`` and ``cells``.

    An unreadable file or a missing sheet produces a row with ``problem`` set instead of failing the job.
    """
    content_df = files_df.select("file_name", "content")
    parallelism = files_df.sparkSession.sparkContext.defaultParallelism
    # Decoding a file costs far more than shuffling it, so repartition if the scan would leave cores idle.
    if content_df.rdd.getNumPartitions() < parallelism:
        content_df = content_df.repartition(parallelism, "file_name")
    return content_df.mapInArrow(
        partial(xlsx.decode_files, sheets=tuple(sheets)),
        from_arrow_schema(xlsx.ROW_SCHEMA),
    )


def find_sheet_errors(rows_df: DataFrame) -> DataFrame:
    """Return the ``unreadable`` and ``missing_sheet`` errors by file and sheet."""
    return rows_df.where("problem IS NOT NULL").select(
        "file_name", "sheet_name", "problem"
    )


def parse_sheet_records(
    rows_df: DataFrame, columns: Sequence[str], header_row: int = HEADER_ROW
) -> DataFrame:
    """Parse the rows below the header into ``file_name``, ``row_no`` and string ``columns``.

    Expects one sheet per file. Duplicate headers resolve to the leftmost column, and missing columns are
    null. The input is scanned twice, so materialize it first.
    """
    layouts_df = (
        rows_df.where(col("row_no") == header_row)
        .select("file_name", transform("cells", standard_name).alias("names"))
        .select(
            "file_name",
            array(*[array_position("names", name) - 1 for name in columns]).alias(
                "indexes"
            ),
        )
    )
    # Join skew is bounded: the xlsx format limits a sheet to 2^20 rows.
    records_df = rows_df.where(col("row_no") > header_row).join(
        materialize(layouts_df).hinted(), "file_name", "left"
    )
    cell_exprs = [
        f"get(cells, int(indexes[{index}])) AS {name}"
        for index, name in enumerate(columns)
    ]
    return records_df.selectExpr("file_name", "row_no", *cell_exprs)


def restore_blank_rows(rows_df: DataFrame) -> DataFrame:
    """Restore the blank rows omitted from a file, for layouts that are parsed by position."""
    previous_row_no = lag("row_no", 1, 0).over(
        Window.partitionBy("file_name", "sheet_name").orderBy("row_no")
    )
    lagged_df = rows_df.where("problem IS NULL").withColumn("previous", previous_row_no)
    return lagged_df.selectExpr(
        "*", "explode(sequence(previous + 1, row_no)) AS position"
    ).selectExpr(
        "file_name",
        "sheet_name",
        "position AS row_no",
        "IF(position = row_no, cells, array()) AS cells",
    )


def profile_columns(rows_df: DataFrame, header_row: int = HEADER_ROW) -> DataFrame:
    """Return each header's standardized name, its non-null cell count, and whether the column is empty."""
    group_keys = ["file_name", "sheet_name", "index"]
    cells_df = rows_df.where(col("row_no") >= header_row).select(
        "*", posexplode("cells").alias("index", "text")
    )
    header = when(col("row_no") == header_row, col("text")).alias("header")
    counts_df = cells_df.where("text IS NOT NULL").groupBy(*group_keys, header).count()
    non_null_count = F.sum(when(col("header").isNull(), col("count")).otherwise(0))
    profile_df = counts_df.groupBy(*group_keys).agg(
        F.max("header").alias("header"), non_null_count.alias("filled_cells")
    )
    return profile_df.where("header IS NOT NULL").select(
        "file_name",
        "sheet_name",
        (col("index") + 1).alias("column_no"),
        "header",
        standard_name(col("header")).alias("column_name"),
        "filled_cells",
        (col("filled_cells") == 0).alias("dropped"),
    )
