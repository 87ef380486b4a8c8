"""Report history for lookups by later micro-batches, bucketed by event time.

The history table is partitioned by time bucket. A batch reads only the buckets it covers, so its cost
depends on how late its reports are rather than on how long the feed has been running.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, collect_set, expr, lit, pmod

from crashmart.operators.sizing import SizedFrame, materialize
from crashmart.sources.store import Change, Snapshot

SECOND = 1_000_000
DAY = 86_400 * SECOND
TIME_BUCKET_MICROS = 31 * DAY

# Null timestamps get their own bucket. Real buckets start at multiples of the bucket size, so -1 cannot collide.
_UNDATED_BUCKET = -1
_PARTITION_COLUMN = "stretch"


def reported_at_micros() -> Column:
    """Return ``reported_at`` in epoch microseconds. TIMESTAMP_NTZ subtraction ignores the session time zone."""
    return expr(
        f"bigint(CAST(reported_at - TIMESTAMP_NTZ '1970-01-01' AS DECIMAL(20, 6)) * {SECOND})"
    )


def time_bucket_start(micros: Column) -> Column:
    """Return the start of the time bucket containing ``micros``."""
    return coalesce(
        micros - pmod(micros, lit(TIME_BUCKET_MICROS)), lit(_UNDATED_BUCKET)
    )


def materialize_batch(reports_df: DataFrame) -> tuple[SizedFrame, list[int]]:
    """Materialize a batch for reuse and collect the time buckets it covers (only about twelve per year)."""
    materialized = materialize(
        reports_df, stretches=collect_set(time_bucket_start(reported_at_micros()))
    )
    return materialized, materialized.observed["stretches"]


def append_history(transaction: Change, table: str, reports_df: DataFrame) -> None:
    """Append reports to a history table, partitioned by time bucket."""
    bucketed_df = reports_df.withColumn(
        _PARTITION_COLUMN, time_bucket_start(reported_at_micros())
    )
    transaction.append(
        table, bucketed_df.hint("rebalance", _PARTITION_COLUMN), _PARTITION_COLUMN
    )


def recall(
    snapshot: Snapshot, table: str, time_buckets: Iterable[int], like: DataFrame
) -> DataFrame:
    """Read the given time buckets. If the table does not exist, return no rows with the schema of ``like``."""
    return (
        snapshot.read_partitions(table, time_buckets)
        if table in snapshot
        else like.filter("false")
    )


def read_full_history(snapshot: Snapshot, table: str) -> DataFrame:
    return snapshot.read(table).drop(_PARTITION_COLUMN)
