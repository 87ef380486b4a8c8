"""Read a star schema exported to CSV by another tool, matching columns by header and skipping invalid records."""

from __future__ import annotations

from functools import cache

from pyspark.sql import DataFrame, SparkSession

from crashmart.operators.frames import union_all, union_tagged
from crashmart.operators.ordering import top_k
from crashmart.operators.sizing import SizedFrame, materialize
from crashmart.sources.csv_lines import CsvFiles
from crashmart.sources.files import read_csv_lines
from crashmart.warehouse.constraints import find_invalid_fields, valid_records
from crashmart.warehouse.model import DIMENSIONS, TABLES, Dimension, Table

LINEAGE_COLUMNS = ["file_name", "line_no"]


class CsvFolder:
    """Reader for the ten typed tables in a CSV directory. Each row includes its source file and line number.

    Columns may be in any order or missing, and ``100.0`` parses as the integer 100. Records with an invalid
    field are dropped. Dimensions are deduplicated by key, keeping the first row, so joins cannot fan out facts.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._files = CsvFiles(read_csv_lines(spark, str(path)))
        self.sized = cache(self._first_members)

    def read(self, table: Table) -> DataFrame:
        return (
            self.sized(table).frame
            if isinstance(table, Dimension)
            else valid_records(self._files, table)
        )

    def left_out(self) -> DataFrame:
        """Return the invalid fields and duplicate dimension keys, each with its ``problem``."""
        duplicates_by_table = {
            dimension.name: valid_records(self._files, dimension)
            .join(self.sized(dimension).hinted(), LINEAGE_COLUMNS, "left_anti")
            .selectExpr(
                *LINEAGE_COLUMNS,
                f"'{dimension.key}' AS column_name",
                f"string({dimension.key}) AS raw_value",
            )
            for dimension in DIMENSIONS
        }
        duplicates_df = union_tagged(duplicates_by_table, "table_name").selectExpr(
            "*", "'repeated_key' AS problem"
        )
        return union_all([find_invalid_fields(self._files, TABLES), duplicates_df])

    def _first_members(self, dimension: Dimension) -> SizedFrame:
        valid_df = valid_records(self._files, dimension)
        return materialize(
            top_k(valid_df, 1, LINEAGE_COLUMNS, "_place", [dimension.key]).drop(
                "_place"
            )
        )
