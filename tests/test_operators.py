"""Test join, row numbering and cube operators against reference implementations on skewed data."""

from __future__ import annotations

import random
from collections import Counter
from functools import cache

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import (
    count,
    count_distinct,
    expr,
    grouping_id,
    lead,
    row_number,
    spark_partition_id,
)

from crashmart.operators import ordering
from crashmart.operators.edit_distance import join_within_distance
from crashmart.operators.frames import literal_frame
from crashmart.operators.joins import join_salted, join_broadcast_or_salted
from crashmart.operators.members import distinct_members
from crashmart.operators.sizing import SMALL_TABLE_SETTING, materialize, measure
from crashmart.operators.subtotals import cube_with_distinct_count
from crashmart.session import temporary_settings


def make_skewed_df(
    spark, value_column: str, num_rows: int = 300, key_type: str = "int"
):
    """Build a DataFrame where a third of the rows have key 0 and a tenth of the rest have a null key."""
    rows = [
        (0 if row % 3 == 0 else None if row % 10 == 0 else row % 50, row)
        for row in range(num_rows)
    ]
    return literal_frame(spark, rows, f"key {key_type}, {value_column} int")


def collect_row_counts(df) -> Counter:
    return Counter(df.select(sorted(df.columns)).collect())


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("null_safe", [False, True])
def test_broadcast_or_salted_join_matches_builtin_join(any_spark, how, null_safe):
    left = make_skewed_df(any_spark, "a")
    right = make_skewed_df(any_spark, "b", 30, "bigint")
    condition = left.key.eqNullSafe(right.key) if null_safe else left.key == right.key
    expected_df = left.join(right, condition, how).select(
        left["*"], *(["b"] if how in ("inner", "left") else [])
    )
    assert collect_row_counts(
        join_broadcast_or_salted(left, materialize(right), ["key"], how, null_safe)
    ) == collect_row_counts(expected_df)


def test_many_to_many_salted_join_distributes_hot_key_across_tasks(large_spark):
    left = make_skewed_df(large_spark, "a")
    right = make_skewed_df(large_spark, "b")
    with temporary_settings(
        large_spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": 16},
    ):
        joined_df = join_salted(left, right, ["key"], "inner", many_to_many=True)
        rows_per_task = Counter(
            row[0] for row in joined_df.select(spark_partition_id()).collect()
        )
    assert max(rows_per_task.values()) < rows_per_task.total() / 4
    assert collect_row_counts(joined_df) == collect_row_counts(left.join(right, "key"))


def test_long_strings_count_toward_broadcast_threshold(spark):
    with temporary_settings(spark, {SMALL_TABLE_SETTING: 1000}):
        table = materialize(
            literal_frame(spark, [(1, ["x" * 2000])], "id int, notes array<string>")
        )
        assert (table.rows, table.is_small, table.select("id").is_small) == (
            1,
            False,
            True,
        )
        assert measure(table.frame).bytes == table.bytes


def test_row_numbers_are_contiguous_across_sparse_positions_and_partitions(any_spark):
    rng = random.Random(2)
    positions = [
        -(2**63),
        2**63 - 1,
        *range(-20_000, 20_000, 97),
        *rng.sample(range(10**5, 10**18), 100),
    ]
    df = literal_frame(
        any_spark, [[position] for position in positions], "position bigint"
    ).repartition(7)
    offsets = ordering.block_offsets(df, "position")
    numbered_df = ordering.number_by_position(df, "position", "id", offsets).select(
        "id", "position"
    )
    assert sorted(numbered_df.collect()) == list(enumerate(sorted(positions), start=1))


def test_row_number_and_lead_match_builtin_window_functions(any_spark):
    df = (
        make_skewed_df(any_spark, "step")
        .dropna()
        .withColumn("value", expr("nullif(step % 4, 0)"))
    )
    window = Window.partitionBy("key").orderBy("step")
    expected_df = df.withColumns(
        {"number": row_number().over(window), "next": lead("value").over(window)}
    )
    assert collect_row_counts(
        ordering.with_row_number_and_lead(
            df, "key", ["step"], "number", "value", "next"
        )
    ) == collect_row_counts(expected_df)


def test_distinct_members_handles_overlapping_keys_independently(spark):
    df = literal_frame(
        spark,
        [(5, "a", None), (3, "a", None), (9, None, 1)],
        "position int, x string, y int",
    )
    by_x, by_both = distinct_members(df, [["x"], ["x", "y"]], "position")
    assert (by_x.rows, set(by_x.frame.collect())) == (2, {("a", 3, 2), (None, 9, 1)})
    assert (by_both.rows, set(by_both.frame.collect())) == (
        2,
        {("a", None, 3, 2), (None, 1, 9, 1)},
    )


def test_cube_with_distinct_count_matches_builtin_cube(spark):
    df = make_skewed_df(spark, "n", 120).selectExpr(
        "key", "nullif(n % 4, 0) AS a", "n % 5 AS b"
    )
    expected_df = df.cube("a", "b").agg(
        grouping_id().alias("level_code"),
        count("*").alias("row_count"),
        count_distinct("key").alias("entity_count"),
    )
    assert collect_row_counts(
        cube_with_distinct_count(df, ["a", "b"], "key")
    ) == collect_row_counts(expected_df)


@cache
def edits(a: str, b: str) -> int:
    if not a or not b:
        return len(a + b)
    return min(
        edits(a[1:], b) + 1, edits(a, b[1:]) + 1, edits(a[1:], b[1:]) + (a[0] != b[0])
    )


@pytest.mark.parametrize("limit", [0, 2, 3])
def test_edit_distance_join_matches_brute_force(spark, limit):
    rng = random.Random(limit)
    words = sorted(
        {"".join(rng.choices("ab😀", k=rng.randrange(9))) for _ in range(150)}
    )
    left = literal_frame(spark, [[word] for word in words], "a string")
    matches_df = join_within_distance(left, "a", left.toDF("b"), "b", limit).select(
        "a", "b", "distance"
    )
    assert set(matches_df.collect()) == {
        (a, b, edits(a, b)) for a in words for b in words if edits(a, b) <= limit
    }
