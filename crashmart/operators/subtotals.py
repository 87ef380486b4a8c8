"""Cubes and rollups that compute only the requested grouping sets from pre-aggregated data."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, grouping_id, when

from crashmart.operators.sizing import materialize

Level = tuple[str, ...]


def cube_levels(*keys: str) -> list[Level]:
    """Return the grouping sets of a cube, finest grain first, excluding the grand total."""
    return [
        level for size in range(len(keys), 0, -1) for level in combinations(keys, size)
    ]


def rollup_levels(*keys: str) -> list[Level]:
    """Return the grouping sets of a rollup, finest grain first, excluding the grand total."""
    return [keys[:depth] for depth in range(len(keys), 0, -1)]


def aggregate_subtotals(
    df: DataFrame,
    levels: Sequence[Level],
    measures: Mapping[str, Column],
    grouping_id_col: str | None = None,
) -> DataFrame:
    """Aggregate additive ``measures`` over the grouping sets in ``levels``. The first must contain all keys.

    Rows are pre-aggregated to the finest grain, so only those aggregates are replicated per level.
    Rolled-up keys are null. ``grouping_id_col`` names an optional bitmask column that distinguishes them
    from nulls in the data: one bit is set per rolled-up key, with the first key as the most significant bit.
    """
    keys = levels[0]
    preaggregated_df = df.groupBy(*keys).agg(
        *[measure.alias(name) for name, measure in measures.items()]
    )
    aggregates = [F.sum(name).alias(name) for name in measures]
    if grouping_id_col:
        aggregates.append(grouping_id().cast("int").alias(grouping_id_col))
    return preaggregated_df.groupingSets([list(level) for level in levels], *keys).agg(
        *aggregates
    )


def cube_with_distinct_count(
    df: DataFrame, keys: Sequence[str], entity_col: str
) -> DataFrame:
    """Build a cube over ``keys`` with ``row_count``, an exact distinct ``entity_count`` and ``level_code``.

    A standard cube with a distinct count shuffles each entity once per level. Entities that occur in
    only one finest-grain cell count once at every level, so they are summed as an additive measure.
    Only entities that span multiple cells need the distinct count.
    """
    entity_cells_df = df.groupBy(entity_col, *keys).count()
    # Each entity has one row per finest-grain cell, so its window partition is never larger than the result.
    spans_cells = count("*").over(Window.partitionBy(entity_col)) > 1
    preaggregated_df = (
        entity_cells_df.withColumn("_spanning", when(spans_cells, col(entity_col)))
        .groupBy(*keys, "_spanning")
        .agg(
            F.sum("count").alias("_rows"),
            (count(entity_col) - count("_spanning")).alias("_confined"),
        )
    )
    return (
        materialize(preaggregated_df)
        .spread()
        .cube(*keys)
        .agg(
            grouping_id().cast("int").alias("level_code"),
            F.sum("_rows").alias("row_count"),
            (F.sum("_confined") + count_distinct("_spanning")).alias("entity_count"),
        )
    )
