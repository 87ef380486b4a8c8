"""Helpers for creating and unioning DataFrames."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import from_json, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def literal_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame, such as settings or job status. Uses Arrow to avoid starting a Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def literal_value(value: object, data_type: str) -> Column:
    """Convert nested lists and dicts to a literal column of the given Spark type."""
    return from_json(lit(json.dumps(value)), data_type)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_tagged(dfs: Mapping[str, DataFrame], tag_col: str) -> DataFrame:
    """Union named DataFrames, adding a leading ``tag_col`` column with each row's source name."""
    return union_all(
        df.select(lit(name).alias(tag_col), "*") for name, df in dfs.items()
    )


def with_distinct_names(df: DataFrame) -> DataFrame:
    """Suffix repeated column names (case-insensitive) with their 1-based position, as tables require unique names."""
    lower_names = [name.lower() for name in df.columns]
    return df.toDF(
        *[
            f"{name}_{index + 1}" if name.lower() in lower_names[:index] else name
            for index, name in enumerate(df.columns)
        ]
    )
