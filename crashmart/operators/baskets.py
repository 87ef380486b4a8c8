"""Convert categorical rows to baskets of ``column=value`` items, and aggregate duplicates into weighted baskets."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    sequence,
    struct,
    to_json,
    transform,
    xxhash64,
)

from crashmart.operators.joins import join_broadcast_or_salted
from crashmart.operators.ordering import number_rows
from crashmart.operators.sizing import SizedFrame, materialize


def sort_item_columns(columns: Iterable[str]) -> list[str]:
    """Sort columns by their ``column=`` prefix, which determines the sort order of the items in every row."""
    return sorted(columns, key=lambda column: column + "=")


def item_sql(df: DataFrame, column: str) -> str:
    """Build the SQL expression for a column's item. Nulls produce no item, and booleans render as True or False."""
    if dict(df.dtypes)[column] == "boolean":
        return f"CASE {column} WHEN true THEN '{column}=True' WHEN false THEN '{column}=False' END"
    return f"concat('{column}=', {column})"


def basket_items(df: DataFrame, columns: Sequence[str]) -> Column:
    """Return each row's items as a sorted array column."""
    return expr(
        f"array_compact(array({', '.join(item_sql(df, name) for name in sort_item_columns(columns))}))"
    )


def count_distinct_baskets(df: DataFrame) -> DataFrame:
    """Deduplicate rows and add each row's number of occurrences as ``basket_count``."""
    return df.groupBy(*df.columns).agg(count("*").alias("basket_count"))


def build_item_vocabulary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each distinct ``item`` with its 1-based ``position`` in sort order."""
    items_df = count_distinct_baskets(df.select(*columns)).select(
        explode(basket_items(df, columns)).alias("item")
    )
    return number_rows(materialize(items_df.distinct()), ["item"], "position")


def with_one_hot(
    df: DataFrame, columns: Sequence[str], vocabulary: SizedFrame
) -> DataFrame:
    """One-hot encode each row's items as a boolean ``flags`` array, in :func:`build_item_vocabulary` order."""
    position_cols = [f"_position_{column}" for column in columns]
    for column, position_col in zip(columns, position_cols):
        keyed_df = df.withColumn("item", expr(item_sql(df, column)))
        df = (
            join_broadcast_or_salted(keyed_df, vocabulary, ["item"], "left")
            .withColumnRenamed("position", position_col)
            .drop("item")
        )
    positions = sequence(lit(1), lit(vocabulary.rows))
    flags = transform(
        positions,
        lambda position: coalesce(position.isin(*map(col, position_cols)), lit(False)),
    )
    return df.withColumn(
        "flags", flags if vocabulary.rows else array().cast("array<boolean>")
    ).drop(*position_cols)


def sample_weighted_baskets(weighted_df: DataFrame, sample_size: int) -> DataFrame:
    """Sample up to about ``sample_size`` weighted baskets, with unbiased counts (Duffield, Lund and Thorup, 2005).

    Uses threshold sampling: baskets above a threshold weight are always kept. The rest are kept with probability
    proportional to their weight, then reweighted to the threshold. This is at least as accurate as a uniform
    sample of ``sample_size`` baskets. Sampling is based on a row hash, so it is deterministic.
    """
    materialized = materialize(weighted_df, total=F.sum("basket_count"))
    threshold = lit(max(1, (materialized.observed["total"] or 0) // sample_size))
    sampled_df = materialized.frame.filter(
        pmod(xxhash64(to_json(struct("*"))), threshold) < col("basket_count")
    )
    return sampled_df.withColumn("basket_count", greatest("basket_count", threshold))


def required_sample_size(
    absolute_error: float, relative_error: float, failure_probability: float = 1e-9
) -> int:
    """Return the number of random baskets needed to estimate support within the larger of the two error bounds.

    ``failure_probability`` is per itemset. By Bernstein's inequality, the worst case is the support at which
    the two bounds are equal.
    """
    support = min(0.5, absolute_error / relative_error)
    variance_term = support * (1 - support) + absolute_error / 3
    return math.ceil(
        2 * variance_term * math.log(2 / failure_probability) / absolute_error**2
    )
