"""Exact two-pass frequent itemset mining over weighted baskets (SON; Savasere, Omiecinski and Navathe, 1995).

Baskets are partitioned into chunks of bounded size. A globally frequent itemset must be frequent in at least
one chunk, so the first pass collects each chunk's frequent itemsets as candidates, and the second counts every
candidate in every chunk and sums the counts. Both passes also split the itemsets into branches, with one branch
of one chunk as the unit of work, so the search scales with cores even when there are few chunks.

Duplicate baskets are pre-aggregated, so cost depends on the number of distinct baskets rather than the row count.
MLlib's FP-Growth supports neither weights nor groups, and would have to insert every basket into its FP-trees.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark import cloudpickle
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, explode, expr, lit, pmod

from crashmart.functions.numbers import fraction_at_least
from crashmart.operators import chunk_counts
from crashmart.operators.baskets import basket_items
from crashmart.operators.chunk_counts import (
    count_in_chunk,
    frequent_in_chunk,
    pack_chunk,
)
from crashmart.operators.joins import get_hot_key_threshold, join_broadcast_or_salted
from crashmart.operators.sizing import SizedFrame, materialize

# A basket whose weight would exceed this fraction of a chunk's total is split across chunks.
_MAX_PIECE_FRACTION = 0.0002

# Each chunk is replicated once per branch, which limits the useful number of branches.
_FEWEST_BRANCHES, _MOST_BRANCHES = 2, 64
# Groups are hash-partitioned, so extra tasks reduce the chance of several groups sharing one task.
_TASKS_PER_GROUP = 2

# Pickle the counting module by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(chunk_counts)


def frequent_itemsets(
    weighted_df: DataFrame,
    column_sets: Sequence[Sequence[str]],
    min_support: float,
    group_cols: Sequence[str] = (),
) -> SizedFrame:
    """Find itemsets with at least ``min_support`` in each group, from baskets weighted by ``basket_count``.

    All items in an itemset come from one of the ``column_sets``. Returns ``group_cols``, ``items``,
    ``basket_count`` and the group's ``total`` basket count.
    """
    if not 0 < min_support <= 1:
        raise ValueError("min_support must be above 0 and at most 1")
    columns = sorted(set().union(*column_sets))
    support = Fraction(str(min_support))
    materialized = materialize(
        weighted_df.select(*group_cols, *columns, "basket_count"),
        total=F.sum("basket_count"),
    )
    rows_per_chunk = get_hot_key_threshold(weighted_df.sparkSession)
    baskets_df, max_chunks = _with_group_sizes(materialized, group_cols, rows_per_chunk)
    num_cores = weighted_df.sparkSession.sparkContext.defaultParallelism
    num_branches = min(
        max(math.ceil(num_cores / max(max_chunks, 1)), _FEWEST_BRANCHES), _MOST_BRANCHES
    )
    chunked_df = _assign_chunks(baskets_df, columns)
    chunk_keys = [*group_cols, "_chunk"]
    schema = chunked_df.schema.toNullable()

    def group_by_chunk(df: DataFrame, *extra_keys: str) -> GroupedData:
        # Chunks are small but CPU-intensive, so set the partition count explicitly instead of relying on AQE.
        num_partitions = _TASKS_PER_GROUP * max(
            num_cores, num_branches * (materialized.rows // rows_per_chunk)
        )
        return df.repartition(num_partitions, *chunk_keys, *extra_keys).groupBy(
            *chunk_keys, *extra_keys
        )

    packed_schema = (
        chunked_df.select(*chunk_keys).schema.toNullable().add("content", "binary")
    )
    packed_df = group_by_chunk(chunked_df).applyInArrow(
        lambda chunk: pack_chunk(chunk, chunk_keys, columns), packed_schema
    )
    branch_groups = group_by_chunk(
        packed_df.withColumn(
            "_branch", explode(expr(f"sequence(0, {num_branches - 1})"))
        ),
        "_branch",
    )

    local_itemsets_df = branch_groups.applyInArrow(
        lambda packed: frequent_in_chunk(packed, column_sets, support, num_branches),
        schema,
    )
    candidates_df = local_itemsets_df.drop("_chunk", "basket_count").distinct()
    chunk_candidates_df = candidates_df.withColumns(
        {
            "_branch": pmod(F.hash(*columns), lit(num_branches)),
            "_chunk": explode(expr("sequence(0L, _chunks - 1)")),
        }
    )
    cogrouped = branch_groups.cogroup(group_by_chunk(chunk_candidates_df, "_branch"))
    partial_counts_df = cogrouped.applyInArrow(
        lambda packed, itemsets: count_in_chunk(packed, itemsets, columns), schema
    )
    itemsets_df = partial_counts_df.groupBy(*group_cols, "total", *columns).agg(
        F.sum("basket_count").alias("basket_count")
    )
    itemsets_df = itemsets_df.filter(
        fraction_at_least(col("basket_count"), col("total"), min_support)
    )
    return materialize(
        itemsets_df.select(
            *group_cols,
            basket_items(itemsets_df, columns).alias("items"),
            "basket_count",
            "total",
        )
    )


def maximal_itemsets(itemsets_df: DataFrame) -> DataFrame:
    """Return the frequent itemsets that have no frequent proper superset.

    Every subset of a frequent itemset is frequent, so only supersets with one extra item need to be checked.
    """
    subsets_df = itemsets_df.select("items", explode("items").alias("item")).selectExpr(
        "array_remove(items, item) AS items"
    )
    return itemsets_df.join(subsets_df.distinct(), "items", "left_anti")


def _with_group_sizes(
    baskets: SizedFrame, group_cols: Sequence[str], rows_per_chunk: int
) -> tuple[DataFrame, int]:
    """Return the baskets with their group's ``total`` and chunk count (``_chunks``), plus the maximum chunk count."""
    if not group_cols:
        num_chunks = math.ceil(baskets.rows / rows_per_chunk)
        sizes = {"total": baskets.observed["total"], "_chunks": num_chunks or None}
        return (
            baskets.frame.withColumns(
                {name: lit(size).cast("bigint") for name, size in sizes.items()}
            ),
            num_chunks,
        )
    sizes = baskets.frame.groupBy(*group_cols).agg(
        F.sum("basket_count").alias("total"),
        ceil(count("*") / rows_per_chunk).alias("_chunks"),
    )
    group_sizes = materialize(sizes, most=F.max("_chunks"))
    return (
        join_broadcast_or_salted(
            baskets.frame, group_sizes, group_cols, "inner", null_safe=True
        ),
        group_sizes.observed["most"] or 0,
    )


def _assign_chunks(baskets_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Assign each weighted basket to a ``_chunk`` by hash.

    A high-weight basket would make all its subsets locally frequent and cause a candidate explosion, so its
    weight is split evenly across several chunks.
    """
    num_splits = expr(
        f"least(_chunks, basket_count, ceil(basket_count / total * _chunks / {_MAX_PIECE_FRACTION}))"
    )
    return (
        baskets_df.withColumn("_pieces", num_splits)
        .withColumn("_piece", explode(expr("sequence(0L, _pieces - 1)")))
        .withColumn("_chunk", pmod(F.hash(*columns) + col("_piece"), col("_chunks")))
        .withColumn("basket_count", expr("(basket_count + _piece) div _pieces"))
        .drop("_piece", "_pieces")
    )
