"""Test the physical plan properties that determine performance at scale."""

from __future__ import annotations

import re

import pytest

from crashmart.plans import dashboard, records, reports, star, user_sql
from crashmart.session import temporary_settings
from crashmart.sources.inputs import read_input
from crashmart.warehouse.revisions import latest_crashes
from crashmart.warehouse.star import open_stored_star


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def extract_plan_operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_cleaning_uses_single_scan_without_shuffle_or_python_udfs(
    spark, tiny_data, plan_of
):
    plan = plan_of(records.clean_fatalities(spark, tiny_data))
    assert extract_plan_operators(plan) == [
        "Scan",
        "ColumnarToRow",
        "Filter",
        "Project",
    ]
    assert "notes" not in plan


def test_small_dimensions_are_broadcast_and_crashes_are_not_shuffled(
    spark, tiny_data, plan_of
):
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        operators = extract_plan_operators(
            plan_of(star.fact_fatal_crash(spark, tiny_data))
        )
    assert (operators.count("BroadcastHashJoin"), operators.count("Exchange")) == (6, 0)


def test_row_numbering_shuffles_once_and_avoids_single_partition(
    spark, tiny_data, plan_of
):
    plan = plan_of(star.fact_person_fatality(spark, tiny_data))
    assert extract_plan_operators(plan).count("Exchange") == 1
    assert "hashpartitioning(_block" in plan


def test_crashes_are_partially_deduplicated_before_shuffle(spark, tiny_data, plan_of):
    operators = extract_plan_operators(
        plan_of(latest_crashes(read_input(spark, tiny_data, "crash_records")))
    )
    assert operators.index("WindowGroupLimit") < operators.index("Exchange")


def test_large_dimensions_are_not_broadcast(large_spark, tiny_data, plan_of):
    plan = plan_of(dashboard.view_age_user(large_spark, tiny_data))
    assert "SortMergeJoin" in extract_plan_operators(plan) and "Broadcast" not in plan


def test_report_prunes_columns_and_pushes_down_year_filter(spark, tiny_data, plan_of):
    plan = plan_of(reports.report_month_time(spark, tiny_data))
    (schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert set(re.findall(r"(\w+):", schema)) == {
        "year",
        "month",
        "dayweek",
        "time_of_day",
        "speed_limit",
        "age",
    }
    assert re.search(r"PushedFilters: .*Equal\w*\(year,2024\)", plan)


def test_report_on_stored_star_prunes_year_partitions(spark, tiny_data, plan_of):
    plan = plan_of(reports.report_month_time(spark, open_stored_star(spark, tiny_data)))
    assert re.search(
        r"PartitionFilters: .*fact_year#\d+ >= 2024.*fact_year#\d+ <= 2024", plan
    )


def test_slice_pushes_down_year_range_and_skips_unused_dimensions(
    spark, tiny_data, plan_of
):
    plan = plan_of(user_sql.warehouse_query_slice(spark, tiny_data))
    (schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert "easter_period" not in schema and "crash_type" not in schema
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(year,2019\), LessThanOrEqual\(year,2023\)",
        plan,
    )
