"""Skew-resistant equi-joins using broadcasting and key salting."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    desc,
    explode,
    expr,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from crashmart.functions.text import quote_name
from crashmart.operators.sizing import SizedFrame, materialize

HOT_KEY_SETTING = "spark.crashmart.hotKeyRows"
HOT_KEY_ROWS = 100_000

# Any key ranked below this cutoff by frequency holds less than 0.01% of the rows and needs no salting.
_MAX_HOT_KEYS = 10_000
_SAMPLES_PER_HOT_KEY = 200
# More salt buckets per task would increase replication without reducing skew any further.
_SALT_BUCKETS_PER_TASK = 8
# Join output is streamed, so a task can emit this many times the number of rows it may hold.
_PAIRS_PER_ROW = 10
_SALT_COLUMNS = ("_left_salt", "_right_salt")


def join_broadcast_or_salted(
    left: DataFrame,
    right: SizedFrame,
    on: Sequence[str],
    how: str,
    null_safe: bool = False,
) -> DataFrame:
    """Use a broadcast join if ``right`` is small, otherwise fall back to :func:`join_salted`.

    With ``null_safe``, null keys match each other, as required for dimension natural keys.
    """
    if right.is_small:
        return _join(left, right.hinted(), on, how, null_safe)
    return join_salted(left, right.frame, on, how, null_safe)


def join_salted(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str,
    null_safe: bool = False,
    many_to_many: bool = False,
) -> DataFrame:
    """Run a shuffle join, salting each hot key in proportion to its row count.

    Left rows with a hot key are distributed across salt buckets, and the matching right rows are
    replicated to every bucket. Other keys are not replicated, and the result equals the unsalted join.
    ``many_to_many`` also salts hot keys on the right and requires an inner join. Each pair of buckets
    then yields a cross product, so buckets are much smaller and are repartitioned even for tiny inputs.
    """
    if many_to_many and how != "inner":
        raise ValueError("Only an inner join can split the hot keys of both sides")
    hashed_key = key_hash(left, on)
    threshold = get_hot_key_threshold(left.sparkSession)
    threshold = math.isqrt(_PAIRS_PER_ROW * threshold) if many_to_many else threshold
    left_hot_keys = find_hot_keys(left, hashed_key, threshold)
    right_hot_keys = (
        find_hot_keys(right, hashed_key, threshold) if many_to_many else None
    )
    join_keys = list(on)
    if left_hot_keys.rows:
        left, right = _add_salt(
            left, right, hashed_key, left_hot_keys, _SALT_COLUMNS[0]
        )
        join_keys.append(_SALT_COLUMNS[0])
    if right_hot_keys and right_hot_keys.rows:
        right, left = _add_salt(
            right, left, hashed_key, right_hot_keys, _SALT_COLUMNS[1]
        )
        join_keys.append(_SALT_COLUMNS[1])
    if many_to_many and len(join_keys) > len(on):
        # AQE sizes partitions by input bytes and would otherwise coalesce the salt buckets.
        num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        left = left.repartition(num_partitions, *join_keys)
        right = right.repartition(num_partitions, *join_keys)
    return _join(left, right, join_keys, how, null_safe).drop(*_SALT_COLUMNS)


def anti_join_rows(incoming: SizedFrame, existing_df: DataFrame) -> DataFrame:
    """Return the ``incoming`` rows missing from the much larger ``existing_df``, using null-safe equality.

    Both inputs must be deduplicated. The join uses all columns, so it has no hot keys. If the incoming
    row hashes are small enough to broadcast, only existing rows with a matching hash are shuffled.
    """
    columns = incoming.frame.columns
    hashes = incoming.reshaped(
        incoming.frame.withColumn("_hash", xxhash64(*columns))
    ).select("_hash")
    if hashes.is_small:
        existing_df = existing_df.join(
            hashes.hinted(), xxhash64(*columns) == col("_hash"), "left_semi"
        )
    return _join(incoming.frame, existing_df, columns, "left_anti", null_safe=True)


def key_hash(df: DataFrame, keys: Sequence[str]) -> Column:
    """Return a fixed-width hash of the key columns. Collisions only cause keys to be salted the same way."""
    return xxhash64(*[col(key).try_cast(df.schema[key].dataType) for key in keys])


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the maximum number of rows per key or group that a single task should process."""
    return int(spark.conf.get(HOT_KEY_SETTING, str(HOT_KEY_ROWS)))


def find_hot_keys(
    df: DataFrame, key: Column, threshold: int | None = None
) -> SizedFrame:
    """Return the hot keys (``_key``) and the number of salt buckets each needs (``_shares``).

    Counts are estimated from a sample. They affect only partitioning, never the result.
    """
    threshold = threshold or get_hot_key_threshold(df.sparkSession)
    fraction = min(1.0, _SAMPLES_PER_HOT_KEY / threshold)
    sample_counts_df = (
        df.select(key.alias("_key")).sample(fraction, seed=0).groupBy("_key").count()
    )
    hot_keys_df = (
        sample_counts_df.filter(col("count") > threshold * fraction)
        .orderBy(desc("count"))
        .limit(_MAX_HOT_KEYS)
    )
    max_buckets = _SALT_BUCKETS_PER_TASK * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_buckets = least(ceil(col("count") / (threshold * fraction)), lit(max_buckets))
    return materialize(hot_keys_df.select("_key", num_buckets.alias("_shares")))


def _add_salt(
    skewed_df: DataFrame,
    replicated_df: DataFrame,
    key: Column,
    hot_keys: SizedFrame,
    salt_col: str,
) -> tuple[DataFrame, DataFrame]:
    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.join(hot_keys.hinted(), key == col("_key"), "left")
            .withColumn(salt_col, salt)
            .drop("_key", "_shares")
        )

    num_buckets = coalesce("_shares", lit(1))
    # The salt depends only on the partition ID and row values, so a retried task assigns the same buckets.
    row_salt = pmod(
        xxhash64(spark_partition_id(), *map(quote_name, skewed_df.columns)), num_buckets
    )
    all_salts = explode(sequence(lit(0), num_buckets - 1))
    return with_salt(skewed_df, row_salt), with_salt(replicated_df, all_salts)


def _join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str, null_safe: bool
) -> DataFrame:
    if not null_safe:
        return left.join(right, list(on), how)
    right_aliases = {key: f"_right_{key}" for key in on}
    # A null-safe comparison doubles the width of the join key, so use it only for nullable columns.
    condition = " AND ".join(
        f"{quote_name(key)} {'<=>' if left.schema[key].nullable else '='} {quote_name(right_key)}"
        for key, right_key in right_aliases.items()
    )
    return left.join(
        right.withColumnsRenamed(right_aliases), expr(condition), how
    ).drop(*right_aliases.values())
