"""Row numbering, ranking and top-k selection that avoid sending a large table or group to a single task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    desc_nulls_last,
    lead,
    lit,
    min_by,
    shiftright,
    spark_partition_id,
    struct,
    when,
)

from crashmart.operators.joins import find_hot_keys, join_broadcast_or_salted, key_hash
from crashmart.operators.sizing import SizedFrame, materialize

Order = Sequence[Column | str]

RANGE_COLUMN = "_range"

# Positions are unique, so a block of 2^14 consecutive positions holds at most that many rows.
_BLOCK_BITS = 14


def top_k(
    df: DataFrame, k: int, order: Order, rank_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``k`` rows per group, or overall, with a 1-based rank in ``rank_col``.

    Spark applies the limit within each task before the shuffle (a partial ``WindowGroupLimit``), so
    each task shuffles at most ``k`` rows per group regardless of group size.
    """
    if not group_cols:
        top_df = to_single_partition(df.orderBy(*order).limit(k))
        return top_df.withColumn(
            rank_col,
            F.row_number().over(Window.partitionBy(RANGE_COLUMN).orderBy(*order)),
        ).drop(RANGE_COLUMN)
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= k)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by ``order`` (descending, nulls last). Hot keys are reduced before the shuffle."""
    return top_k(
        df, 1, [desc_nulls_last(column) for column in order], "_recency", keys
    ).drop("_recency")


def running_total(
    table: SizedFrame, order: Order, weight: Column, output_col: str
) -> DataFrame:
    """Add the cumulative sum of ``weight``, including the current row. ``order`` must have no ties.

    A small table is summed in a single task. A large one is range-partitioned, and each partition is
    offset by the total of the preceding partitions.
    """
    cumulative_sum = F.sum(weight).over(
        Window.partitionBy(RANGE_COLUMN)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    if table.is_small:
        return (
            to_single_partition(table.frame)
            .withColumn(output_col, cumulative_sum)
            .drop(RANGE_COLUMN)
        )
    partitioned_df = _partition_by_range(table.frame, order)
    # One row per shuffle partition, regardless of table size.
    totals_df = partitioned_df.groupBy(RANGE_COLUMN).agg(F.sum(weight).alias("_total"))
    offset = F.sum("_total").over(Window.orderBy(RANGE_COLUMN)) - col("_total")
    offsets_df = broadcast(totals_df.select(RANGE_COLUMN, offset.alias("_before")))
    return (
        partitioned_df.join(offsets_df, RANGE_COLUMN)
        .withColumn(output_col, col("_before") + cumulative_sum)
        .drop(RANGE_COLUMN, "_before")
    )


def number_rows(table: SizedFrame, order: Order, output_col: str) -> DataFrame:
    """Add consecutive row numbers starting at 1. ``order`` must have no ties."""
    return running_total(table, order, lit(1), output_col)


def rank_members(
    cells: SizedFrame, measure_col: str, rank_cols: Mapping[str, str]
) -> DataFrame:
    """Rank the values of each key column in ``rank_cols`` from 1 by descending total, breaking ties by name."""
    ranked_df = cells.frame
    for key, rank_col in rank_cols.items():
        totals = cells.reshaped(
            cells.frame.groupBy(key).agg(F.sum(measure_col).alias("_sum"))
        )
        member_ranks_df = number_rows(totals, [desc("_sum"), key], rank_col).selectExpr(
            key, f"int({rank_col})"
        )
        ranked_df = join_broadcast_or_salted(
            ranked_df, totals.reshaped(member_ranks_df), [key], "inner", null_safe=True
        )
    return ranked_df


def position_block_id(position_col: str) -> Column:
    return shiftright(position_col, _BLOCK_BITS).alias("_block")


def block_offsets(df: DataFrame, position_col: str) -> SizedFrame:
    """Return each position block's offset: the number of rows in all preceding blocks."""
    return offsets_from_counts(
        materialize(df.groupBy(position_block_id(position_col)).count())
    )


def offsets_from_counts(block_counts: SizedFrame) -> SizedFrame:
    """Compute :func:`block_offsets` from a precomputed ``count`` per :func:`position_block_id`."""
    cumulative_df = running_total(block_counts, ["_block"], col("count"), "_end")
    return block_counts.reshaped(
        cumulative_df.selectExpr("_block", "_end - count AS _before")
    )


def number_by_position(
    df: DataFrame, position_col: str, output_col: str, offsets: SizedFrame
) -> DataFrame:
    """Add consecutive 1-based row numbers to a fact-sized table, ordered by a unique integer column with gaps.

    Rows are numbered within each block and shifted by :func:`block_offsets`, which may be computed from
    any DataFrame with the same positions. The table is shuffled once and never materialized.
    """
    row_number = col("_before") + F.row_number().over(
        Window.partitionBy("_block").orderBy(position_col)
    )
    with_offsets_df = df.withColumn(
        "_block", shiftright(position_col, _BLOCK_BITS)
    ).join(offsets.hinted(), "_block")
    return with_offsets_df.withColumn(output_col, row_number).drop("_block", "_before")


def with_row_number_and_lead(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    number: str,
    value: str,
    next_value: str,
    weighed: DataFrame | None = None,
) -> DataFrame:
    """Add a 1-based row ``number`` and the lead of ``value`` (``next_value``) within each non-null key.

    Hot keys are range-partitioned by ``order``. Each partition takes its row number offset from the
    preceding partitions and its last ``next_value`` from the next one. ``weighed`` is an optional,
    cheaper DataFrame with the same hot keys, used for skew detection.
    """

    def add_window_columns(input_df: DataFrame, *partition_cols: str) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy(*order)
        return input_df.withColumns(
            {
                number: F.row_number().over(window),
                next_value: lead(value).over(window),
                "_is_last": lead(key).over(window).isNull(),
            }
        )

    hashed_key = key_hash(df, [key])
    hot_keys = find_hot_keys(df if weighed is None else weighed, hashed_key)
    if not hot_keys.rows:
        return add_window_columns(df, key).drop("_is_last")

    is_hot = hashed_key == col("_key")
    non_skewed_df = add_window_columns(
        df.join(hot_keys.hinted(), is_hot, "left_anti"), key
    ).drop("_is_last")
    partitioned_df = _partition_by_range(
        df.join(hot_keys.hinted(), is_hot, "left_semi"), [key, *order]
    )
    range_window = Window.partitionBy(key).orderBy(RANGE_COLUMN)
    boundaries = materialize(
        partitioned_df.groupBy(key, RANGE_COLUMN)
        .agg(count("*").alias("_rows"), min_by(value, struct(*order)).alias("_first"))
        .select(
            key,
            RANGE_COLUMN,
            (F.sum("_rows").over(range_window) - col("_rows")).alias("_before"),
            lead("_first").over(range_window).alias("_after"),
        )
    )
    skewed_df = add_window_columns(partitioned_df, key, RANGE_COLUMN).join(
        boundaries.hinted(), [key, RANGE_COLUMN]
    )
    skewed_df = skewed_df.withColumns(
        {
            number: (col("_before") + col(number)).cast("int"),
            next_value: when(col("_is_last"), col("_after")).otherwise(col(next_value)),
        }
    )
    return non_skewed_df.unionByName(skewed_df.select(*non_skewed_df.columns))


def to_single_partition(small_df: DataFrame) -> DataFrame:
    """Coalesce a small DataFrame to one partition and add a ``_range`` column for windows to partition by.

    Spark logs a warning for every unpartitioned window, which would obscure more important warnings.
    """
    return small_df.coalesce(1).withColumn(RANGE_COLUMN, spark_partition_id())


def _partition_by_range(df: DataFrame, order: Order) -> DataFrame:
    """Range-partition by ``order`` and add the partition ID as ``_range``. Materializing fixes the bounds for all readers."""
    return materialize(
        df.repartitionByRange(*order).withColumn(RANGE_COLUMN, spark_partition_id())
    ).frame
