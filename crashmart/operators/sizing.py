"""DataFrames with measured size statistics.

Broadcasts and single-task sorts are only safe for small tables, and the optimizer's estimates are unreliable
after an aggregation. Operators that choose a plan based on table size therefore take a
:class:`SizedFrame`, whose row count and byte size are collected while the table is written.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, count, expr, lit
from pyspark.sql.types import (
    BooleanType,
    DateType,
    NumericType,
    TimestampNTZType,
    TimestampType,
)

from crashmart.functions.text import quote_name
from crashmart.session import ensure_checkpoint_dir

SMALL_TABLE_SETTING = "spark.crashmart.smallTableBytes"
SMALL_TABLE_BYTES = 64 * 1024 * 1024

_FIXED_WIDTH_TYPES = (
    NumericType,
    BooleanType,
    DateType,
    TimestampType,
    TimestampNTZType,
)
_BYTES_PER_FIELD = 16


@dataclass(frozen=True)
class SizedFrame:
    """A DataFrame with its row count and uncompressed size in bytes."""

    frame: DataFrame
    rows: int
    bytes: int
    observed: Mapping[str, Any] | None = None

    @property
    def is_small(self) -> bool:
        """Whether the table is small enough to broadcast or to sort in a single task."""
        return self.bytes <= int(
            self.frame.sparkSession.conf.get(
                SMALL_TABLE_SETTING, str(SMALL_TABLE_BYTES)
            )
        )

    def hinted(self) -> DataFrame:
        """Return the DataFrame with a broadcast hint if it is small, otherwise unchanged."""
        return broadcast(self.frame) if self.is_small else self.frame

    def spread(self) -> DataFrame:
        """Repartition a small table of distinct rows across all cores before a step that multiplies its rows.

        AQE sizes partitions by input bytes and would run that step in one task. Large tables are left unchanged.
        """
        parallelism = self.frame.sparkSession.sparkContext.defaultParallelism
        return (
            self.frame.repartition(parallelism, *self.frame.columns)
            if self.is_small
            else self.frame
        )

    def select(self, *columns: str) -> SizedFrame:
        """Select columns. The size is recomputed if all are fixed-width, otherwise kept as an upper bound."""
        frame = self.frame.select(*columns)
        if all(
            isinstance(field.dataType, _FIXED_WIDTH_TYPES) for field in frame.schema
        ):
            return SizedFrame(
                frame, self.rows, self.rows * len(columns) * _BYTES_PER_FIELD
            )
        return self.reshaped(frame)

    def reshaped(self, frame: DataFrame) -> SizedFrame:
        """Reuse the size statistics for a DataFrame with the same rows and at most a few extra narrow columns."""
        return replace(self, frame=frame)

    def grown(self, frame: DataFrame, factor: int) -> SizedFrame:
        """Bound the size of ``frame`` at ``factor`` times this one, materializing it if that crosses the small-table limit."""
        upper_bound = SizedFrame(frame, self.rows * factor, self.bytes * factor)
        return (
            upper_bound
            if upper_bound.is_small or not self.is_small
            else materialize(frame)
        )


def estimate_row_bytes(
    frame: DataFrame, columns: Sequence[str] | None = None
) -> Column:
    """Estimate the in-memory size of each row in bytes, optionally counting only ``columns``."""
    fields = [
        field for field in frame.schema if columns is None or field.name in columns
    ]
    length_exprs = [
        f"coalesce(octet_length(CAST({quote_name(field.name)} AS STRING)), 0)"
        for field in fields
        if not isinstance(field.dataType, _FIXED_WIDTH_TYPES)
    ]
    return expr(" + ".join([f"{_BYTES_PER_FIELD * len(fields)}L", *length_exprs]))


def size_metrics(frame: DataFrame) -> list[Column]:
    """Return aggregate expressions for the row count (``rows``) and estimated size (``bytes``)."""
    return [
        count("*").alias("rows"),
        coalesce(F.sum(estimate_row_bytes(frame)), lit(0)).alias("bytes"),
    ]


def materialize(frame: DataFrame, **aggregates: Column) -> SizedFrame:
    """Write the DataFrame to a reliable checkpoint, which survives executor loss, and measure its size.

    Any global ``aggregates`` are computed in the same pass and returned in ``observed``.
    """
    ensure_checkpoint_dir(frame.sparkSession)
    observation = Observation()
    extra_metrics = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    checkpointed_df = frame.observe(
        observation, *size_metrics(frame), *extra_metrics
    ).checkpoint()
    observed = dict(observation.get)
    return SizedFrame(
        checkpointed_df, observed.pop("rows"), observed.pop("bytes"), observed
    )


def measure(frame: DataFrame) -> SizedFrame:
    """Measure the size of a DataFrame that is cheap to re-read, such as a stored table."""
    return SizedFrame(frame, **frame.agg(*size_metrics(frame)).first().asDict())
