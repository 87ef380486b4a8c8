"""Extract population and dwelling counts from human-readable reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    get,
    lit,
    nth_value,
    row_number,
    size,
)

from crashmart.functions.numbers import parse_integer
from crashmart.functions.text import csv_fields, csv_value, standard_name, strip_label


def parse_population_tables(
    sheet_rows_df: DataFrame, preamble_rows: int = 6, footer_rows: int = 2
) -> DataFrame:
    """Extract area names and the population in the last year column from wide-format sheets.

    Drops the preamble, header, footer and rows whose name contains "total". Invalid counts become null.
    Windowing over a whole sheet is safe because a sheet cannot have more than 2^20 rows.
    """
    ordered_window = Window.partitionBy("sheet_name").orderBy("row_no")
    sheet_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    numbered_df = sheet_rows_df.withColumns(
        {
            "position": row_number().over(ordered_window),
            "last_position": count("*").over(sheet_window),
            "header": nth_value("cells", preamble_rows + 1).over(sheet_window),
            "area_name": get("cells", 1),
        }
    )
    is_data_row = col("position").between(
        preamble_rows + 2, col("last_position") - footer_rows
    )
    is_total = coalesce(col("area_name").rlike("(?i)total"), lit(False))
    latest_population = get("cells", size("header") - 1)
    return numbered_df.filter(is_data_row & ~is_total).select(
        "sheet_name",
        "row_no",
        standard_name(get("header", 1)).alias("area_kind"),
        "area_name",
        parse_integer(latest_population, r" *[0-9]+(\.0)? *", "bigint").alias(
            "population_2023"
        ),
    )


def parse_dwelling_counts(lines_df: DataFrame, preamble_lines: int = 11) -> DataFrame:
    """Parse the ``name,count`` lines of a CSV report, skipping the preamble, total and footnotes."""
    preamble_df = broadcast(
        lines_df.select("line_no").orderBy("line_no").limit(preamble_lines)
    )
    body_df = lines_df.withColumn("fields", csv_fields(col("line_text"))).join(
        preamble_df, "line_no", "left_anti"
    )
    fields = col("fields")
    counts_df = body_df.select(
        "line_no",
        strip_label(csv_value(fields, 0)).alias("lga_name"),
        parse_integer(csv_value(fields, 1), "[0-9]+", "bigint").alias(
            "dwelling_records"
        ),
    )
    return counts_df.filter(
        "lga_name NOT IN ('', 'Total') AND dwelling_records IS NOT NULL"
    )
