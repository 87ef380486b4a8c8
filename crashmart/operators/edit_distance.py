"""Exact edit-distance similarity join that avoids a cross join (Pass-Join; Li et al., 2011)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    length,
    levenshtein,
    lit,
    sequence,
    substring,
    xxhash64,
)

from crashmart.operators.joins import join_broadcast_or_salted
from crashmart.operators.sizing import materialize


def join_within_distance(
    left: DataFrame, left_col: str, right: DataFrame, right_col: str, max_distance: int
) -> DataFrame:
    """Join rows whose strings are at most ``max_distance`` edits apart, adding their Levenshtein ``distance``.

    Each right string is split into ``max_distance + 1`` segments. Any match leaves at least one segment intact
    and shifts it by at most ``max_distance`` positions, which reduces the search to an equi-join on segments.
    The number of join keys per string is independent of its length. The result may contain duplicate pairs.
    """
    join_keys = ["_length", "_segment", "_hash"]
    segment_indices = explode(sequence(lit(0), lit(max_distance)))
    offsets = explode(sequence(lit(-max_distance), lit(max_distance)))
    index_df = (
        right.withColumn("_length", length(right_col))
        .withColumn("_segment", segment_indices)
        .withColumn("_hash", _segment_hash(right_col, lit(0), max_distance + 1))
    )
    probe_df = (
        left.withColumn("_longer", offsets)
        .withColumn("_length", length(left_col) + col("_longer"))
        .withColumn("_segment", segment_indices)
        .withColumn("_shift", offsets)
        # Edits before the segment account for its shift, and edits after it for the remaining length difference.
        .filter(F.abs("_shift") + F.abs(col("_longer") + col("_shift")) <= max_distance)
        .withColumn("_hash", _segment_hash(left_col, col("_shift"), max_distance + 1))
    )
    candidates_df = join_broadcast_or_salted(
        probe_df, materialize(index_df), join_keys, "inner"
    ).drop(*join_keys, "_longer", "_shift")
    return candidates_df.withColumn(
        "distance", levenshtein(left_col, right_col, max_distance)
    ).filter("distance >= 0")


def _segment_hash(text_col: str, shift: Column, num_segments: int) -> Column:
    """Hash the substring at the position of segment ``_segment`` in a string of ``_length``, offset by ``shift``."""
    start = expr(f"int(_segment * _length div {num_segments})")
    end = expr(f"int((_segment + 1) * _length div {num_segments})")
    return xxhash64(substring(text_col, start + shift + 1, end - start))
