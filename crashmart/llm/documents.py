"""Shared helpers for keying documents, processing batches with NumPy, and joining results back to the input rows."""

from __future__ import annotations

import pickle
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, struct, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from crashmart.llm.arrays import batch_slices
from crashmart.operators.sizing import SizedFrame, materialize
from crashmart.session import temporary_settings

Value = TypeVar("Value")
# A batch function takes Arrow columns and returns columns as Arrow arrays, NumPy arrays or lists.
BatchFunction = Callable[..., Sequence]

NULL_ID = 2**63 - 1
DOCUMENT_KEY = ["doc_id", "text_hash"]

# Batch functions allocate several word-level arrays. This slice size keeps them small enough for the CPU cache.
SLICE_BYTES = 1 << 20
_ROW_BYTES = 64
_TASK_BYTES = 16 << 20


def document_id(name: str = "doc_id") -> Column:
    return coalesce(col(name).cast("bigint"), lit(NULL_ID))


def document_text() -> Column:
    return coalesce(col("text").cast("string"), lit(""))


def document_key() -> dict[str, Column]:
    """Return the composite document key. The hash distinguishes different texts with duplicate or null ids."""
    return {"doc_id": document_id(), "text_hash": xxhash64(document_text())}


def select_keyed_texts(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select ``doc_id``, ``text_hash`` and ``text`` with nulls filled, followed by any extra columns."""
    columns = {**document_key(), "text": document_text()}
    return docs.select(
        *[column.alias(name) for name, column in columns.items()], *extra_columns
    )


def temp_column_name() -> str:
    """Generate a unique column name that won't collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def join_results(
    df: DataFrame, results: DataFrame, join_key: Mapping[str, Column] | None = None
) -> tuple[DataFrame, str]:
    """Left join ``results`` (at most one row per key) as a struct column. Return the DataFrame and the column name."""
    result_column, join_key = temp_column_name(), join_key or document_key()
    left_keys, right_keys = (
        [f"{result_column}_{side}_{column}" for column in join_key]
        for side in ("own", "other")
    )
    result_struct = struct(
        *[column for column in results.columns if column not in join_key]
    )
    left_df = df.select(
        "*", *[value.alias(alias) for value, alias in zip(join_key.values(), left_keys)]
    )
    right_df = results.select(*join_key, result_struct).toDF(*right_keys, result_column)
    join_conditions = [
        col(left) == col(right) for left, right in zip(left_keys, right_keys)
    ]
    return (
        left_df.join(right_df, join_conditions, "left").drop(*left_keys, *right_keys),
        result_column,
    )


def checkpoint_and_release(df: DataFrame, **aggregates: Column) -> SizedFrame:
    """Checkpoint and measure a DataFrame, letting Spark clean up its upstream shuffle files immediately.

    Besides truncating lineage, this allows skew handling in a downstream join. Adaptive query execution does not
    split skewed partitions when the other side of the join comes directly from an aggregation.
    """
    with temporary_settings(
        df.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
    ):
        checkpointed = materialize(df, **aggregates)
    # Edge and key tables are far smaller than the corpus, so coalesce to avoid inheriting its partition count.
    num_partitions = max(
        2 * df.sparkSession.sparkContext.defaultParallelism,
        checkpointed.bytes // _TASK_BYTES,
    )
    return checkpointed.reshaped(checkpointed.frame.coalesce(num_partitions))


def with_struct_fields(
    df: DataFrame, struct_column: Column, field_names: Sequence[str]
) -> DataFrame:
    """Add a struct's fields as top-level columns, replacing existing columns with the same names."""
    temp_name = temp_column_name()
    return (
        df.select("*", struct_column.alias(temp_name))
        .drop(*field_names)
        .select("*", f"{temp_name}.*")
        .drop(temp_name)
    )


def with_result_columns(df: DataFrame, results: Mapping[str, Column]) -> DataFrame:
    return with_struct_fields(
        df,
        struct(*[column.alias(name) for name, column in results.items()]),
        list(results),
    )


def with_computed_columns(
    df: DataFrame,
    batch_fn: BatchFunction,
    schema: str,
    *inputs: Column,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns ``batch_fn`` computes from ``inputs``, one row per input row. Other columns stay in the JVM."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for columns in iter_slices(batch.flatten(), slice_bytes):
                yield _record_batch(batch_fn(*columns), arrow_schema).to_struct_array()

    return with_struct_fields(
        df,
        arrow_udf(process_batches, spark_schema)(struct(*inputs)),
        spark_schema.names,
    )


def map_slices(
    df: DataFrame, batch_fn: BatchFunction, schema: str, slice_bytes: int = SLICE_BYTES
) -> DataFrame:
    """Apply ``batch_fn`` to each bounded-size slice of rows, producing any number of output rows."""
    arrow_schema = ddl_to_arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for columns in iter_slices(batch.columns, slice_bytes):
                yield _record_batch(batch_fn(*columns), arrow_schema)

    return df.mapInArrow(process_batches, schema)


def map_groups(
    df: DataFrame, group_keys: Sequence[str], batch_fn: BatchFunction, schema: str
) -> DataFrame:
    """Apply ``batch_fn`` to the non-key columns of each group. The caller must ensure group sizes are bounded."""
    arrow_schema = ddl_to_arrow_schema(schema)

    def process_group(table: pa.Table) -> pa.Table:
        return arrow_table(
            batch_fn(
                *[
                    column.combine_chunks()
                    for column in table.drop_columns(group_keys).columns
                ]
            ),
            arrow_schema,
        )

    return df.groupBy(*group_keys).applyInArrow(process_group, schema)


def ddl_to_arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def arrow_table(columns: Sequence, arrow_schema: pa.Schema) -> pa.Table:
    return pa.Table.from_batches([_record_batch(columns, arrow_schema)])


def broadcast_with_code(spark: SparkSession, value: Value) -> Broadcast[Value]:
    """Broadcast a bounded-size object with its class definition. Each worker deserializes it once for all its tasks."""
    return spark.sparkContext.broadcast(_PickledWithCode(value))


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


class _PickledWithCode:
    def __init__(self, value: object):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


def iter_slices(
    columns: Sequence[pa.Array], slice_bytes: int
) -> Iterator[list[pa.Array]]:
    """Split columns on row boundaries into slices of about ``slice_bytes``, or a single row if it is larger."""
    row_sizes = np.full(len(columns[0]), _ROW_BYTES)
    for column in columns:
        if pa.types.is_list(column.type):
            value_bytes = column.values.nbytes // max(len(column.values), 1)
            row_sizes += value_bytes * column.value_lengths().fill_null(
                0
            ).to_numpy().astype(np.int64)
        elif column.type in (
            pa.string(),
            pa.large_string(),
            pa.binary(),
            pa.large_binary(),
        ):
            row_sizes += pc.binary_length(column).fill_null(0).to_numpy()
    for row_slice in batch_slices(row_sizes, slice_bytes):
        yield [column[row_slice] for column in columns]


def _record_batch(columns: Sequence, arrow_schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, arrow_schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)
