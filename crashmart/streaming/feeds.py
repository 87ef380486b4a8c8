"""Streaming file sources, and a sink that commits each micro-batch to a store exactly once."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from crashmart.session import temporary_settings
from crashmart.sources.inputs import input_schema
from crashmart.sources.store import Change, Store


@dataclass(frozen=True)
class Feed:
    """A landing directory for the Parquet files of one raw input, read recursively."""

    folder: str
    files_per_batch: int = 1000

    def read(self, spark: SparkSession, input_name: str) -> DataFrame:
        reader = spark.readStream.schema(input_schema(input_name)).option(
            "maxFilesPerTrigger", self.files_per_batch
        )
        return reader.parquet(str(self.folder), recursiveFileLookup=True)


def start_job(
    stream_df: DataFrame,
    output: str,
    apply_batch: Callable[[DataFrame, Change], None],
    poll_interval: str | None = None,
    output_mode: str = "append",
    settings: dict | None = None,
) -> StreamingQuery:
    """Start a query that applies each micro-batch to the store at ``output``, resuming from its checkpoint.

    Without a ``poll_interval`` such as ``"1 minute"``, the job processes the available data and stops.

    Spark may replay the last batch after a failure. The batch ID is committed atomically with the data,
    so a replay is detected and has no effect.
    """
    store = None

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The job is the store's only writer, so commits are listed once per run rather than once per batch.
        nonlocal store
        store = store or Store(batch_df.sparkSession, output)
        last_batch_id = store.marks.get("batch_id", -1)
        if batch_id < last_batch_id:
            raise RuntimeError(
                f"{output} holds later batches than its checkpoint knows of"
            )
        if batch_id == last_batch_id:
            # Stateful operators commit their state only when their output is consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        with store.change() as transaction:
            transaction.marks["batch_id"] = batch_id
            apply_batch(batch_df, transaction)

    trigger = (
        {"processingTime": poll_interval} if poll_interval else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.foreachBatch(commit_batch)
        .outputMode(output_mode)
        .trigger(**trigger)
    )
    # A query copies the session configuration when it starts.
    with temporary_settings(stream_df.sparkSession, settings or {}):
        return writer.option("checkpointLocation", f"{output}/_checkpoint").start()
