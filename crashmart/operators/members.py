"""Extract the distinct members of multiple dimensions in a single pass."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, grouping_id, when

from crashmart.operators.sizing import SizedFrame, materialize, estimate_row_bytes


def distinct_members(
    df: DataFrame, natural_keys: Sequence[Sequence[str]], position_col: str
) -> list[SizedFrame]:
    """Return each natural key's distinct values with their minimum position (``first_seen``) and ``count``.

    Map-side aggregation emits one row per member per task, so frequent members do not skew the shuffle.
    """
    columns = list(dict.fromkeys(column for key in natural_keys for column in key))
    members_df = df.groupingSets([list(key) for key in natural_keys], *columns).agg(
        F.min(position_col).alias("first_seen"),
        count("*").alias("count"),
        grouping_id().alias("_level"),
    )

    def build_level_filter(key: Sequence[str]) -> str:
        return f"_level = {sum(1 << bit for bit, name in enumerate(reversed(columns)) if name not in key)}"

    size_aggregates = {}
    for index, key in enumerate(natural_keys):
        size_aggregates[f"rows_{index}"] = expr(f"count_if({build_level_filter(key)})")
        size_aggregates[f"bytes_{index}"] = F.sum(
            when(expr(build_level_filter(key)), estimate_row_bytes(members_df, key))
        )
    materialized = materialize(members_df, **size_aggregates)
    dimension_dfs = [
        materialized.frame.filter(build_level_filter(key)).select(
            *key, "first_seen", "count"
        )
        for key in natural_keys
    ]
    if not materialized.is_small:
        # Materialize each dimension separately so that reading a small one does not scan a large one.
        return [materialize(dimension_df) for dimension_df in dimension_dfs]
    return [
        SizedFrame(
            dimension_df,
            materialized.observed[f"rows_{index}"],
            materialized.observed[f"bytes_{index}"] or 0,
        )
        for index, dimension_df in enumerate(dimension_dfs)
    ]
