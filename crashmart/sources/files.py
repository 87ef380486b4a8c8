"""Read directories of source files into DataFrames.

Source files arrive either individually or packed into a Parquet input table to avoid the small files
problem. The workbook, boundary and CSV readers accept a directory in either format.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    replace,
    url_decode,
)

from crashmart.operators.frames import union_all
from crashmart.operators.joins import join_broadcast_or_salted
from crashmart.operators.sizing import materialize
from crashmart.sources.filesystem import FileSystem, path_exists
from crashmart.sources.inputs import input_path, read_input
from crashmart.sources.store import Store

CSV_INPUTS = ("dimension_csv_lines", "fact_csv_lines")


def read_workbook_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``file_name`` and binary ``content`` of each workbook."""
    if path_exists(spark, input_path(data_dir, "workbook_files")):
        return read_input(spark, data_dir, "workbook_files")
    return read_files(spark, data_dir, "*.xlsx")


def read_boundary_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``file_name`` and string ``content`` of each GeoJSON document."""
    if path_exists(spark, input_path(data_dir, "boundary_files")):
        return read_input(spark, data_dir, "boundary_files")
    return read_files(spark, data_dir, "*.{geojson,json}").withColumn(
        "content", col("content").cast("string")
    )


def has_boundaries(spark: SparkSession, data_dir: str) -> bool:
    file_names = FileSystem(spark, data_dir).names_in(str(data_dir))
    return "boundary_files.parquet" in file_names or any(
        name.endswith((".geojson", ".json")) for name in file_names
    )


def read_csv_lines(
    spark: SparkSession, data_dir: str, input_names: Sequence[str] = CSV_INPUTS
) -> DataFrame:
    """Read CSV files as ``file_name``, ``line_no`` and ``line_text``. ``data_dir`` may also be a job's output."""
    parquet_inputs = [
        name for name in input_names if path_exists(spark, input_path(data_dir, name))
    ]
    if parquet_inputs:
        return union_all(read_input(spark, data_dir, name) for name in parquet_inputs)
    store = Store(spark, data_dir)
    committed_paths = [path for name in store.names for path in store.paths(name)]
    return read_lines(spark, *(committed_paths or [data_dir]), pattern="*.csv")


def read_files(spark: SparkSession, path: str, pattern: str = "*") -> DataFrame:
    """Return one row per file with its ``file_name`` and binary ``content``."""
    files_df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", pattern)
        .load(str(path))
    )
    return files_df.select(
        _decode_file_name(col("_metadata.file_name")).alias("file_name"), "content"
    )


def read_lines(spark: SparkSession, *paths: str, pattern: str = "*") -> DataFrame:
    """Return one row per line with its ``file_name``, one-based ``line_no`` and ``line_text``.

    Large files are read in parallel splits. Lines are numbered within each split, then offset by the line
    count of the preceding splits. Spark part file names include their directory, e.g. ``dim_time.csv/part-0.csv``.
    """
    split_keys = ["_file", "_offset"]
    lines_df = materialize(
        spark.read.text(
            list(map(str, paths)), pathGlobFilter=pattern, recursiveFileLookup=True
        ).select(
            col("_metadata.file_path").alias("_file"),
            col("_metadata.file_block_start").alias("_offset"),
            monotonically_increasing_id().alias("_serial"),
            col("value").alias("line_text"),
        )
    ).frame
    preceding_line_count = F.sum("_lines").over(
        Window.partitionBy("_file").orderBy("_offset")
    ) - col("_lines")
    splits_df = (
        lines_df.groupBy(*split_keys)
        .agg(count("*").alias("_lines"), F.min("_serial").alias("_first"))
        .select(
            *split_keys,
            _decode_file_name(
                regexp_extract("_file", r"([^/]+\.csv/part-)?[^/]+$", 0)
            ).alias("file_name"),
            (preceding_line_count + 1 - col("_first")).alias("_shift"),
        )
    )
    joined_df = join_broadcast_or_salted(
        lines_df, materialize(splits_df), split_keys, "inner"
    )
    return joined_df.selectExpr("file_name", "_serial + _shift AS line_no", "line_text")


def _decode_file_name(name: Column) -> Column:
    """Decode a percent-encoded file name reported by Spark, preserving literal plus signs."""
    return url_decode(replace(name, lit("+"), lit("%2B")))
