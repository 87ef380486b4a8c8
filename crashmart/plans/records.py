"""Jobs that clean raw records and audit the effects of cleaning."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    bool_and,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    struct,
    when,
)

from crashmart.operators.frames import union_tagged
from crashmart.sources.inputs import CRASH_COLUMNS, PERSON_COLUMNS, read_input
from crashmart.sources.store import publish
from crashmart.warehouse import cleaning
from crashmart.warehouse.dimensions import stage_records
from crashmart.warehouse.model import CRASHES, PEOPLE


def clean_crashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid, cleaned crash records without deduplicating them."""
    return stage_records(
        read_input(spark, data_dir, CRASHES), "src_row", *CRASH_COLUMNS
    )


def clean_fatalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid, cleaned person records. Each record represents one death."""
    return stage_records(
        read_input(spark, data_dir, PEOPLE), "src_row", *PERSON_COLUMNS
    )


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values or rows affected by each cleaning step, per input and column.

    A dropped row is counted once, under its first failed column. Fill and reassignment counts exclude dropped rows.
    """
    return _summarize_inputs(spark, data_dir, _build_cleaning_audit)


def rejected_records(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write raw rows that fail cleaning to a quarantine table, and return them with their rejection reason."""
    quarantine_df = publish(
        _summarize_inputs(spark, data_dir, cleaning.rejects), output, "quarantine"
    )
    return quarantine_df.select(
        "source", "src_row", "crash_id", "failed_column", "raw_value"
    )


def missing_values_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls and sentinel values per raw column and year, and flag columns that are entirely null."""
    return _summarize_inputs(spark, data_dir, _profile_completeness)


def _summarize_inputs(
    spark: SparkSession, data_dir: str, summarize: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    return union_tagged(
        {
            name: summarize(read_input(spark, data_dir, name))
            for name in (CRASHES, PEOPLE)
        },
        "source",
    )


def _build_cleaning_audit(raw: DataFrame) -> DataFrame:
    conversions = cleaning.conversion_expressions(raw)
    failed_column = col("cause")
    is_valid = failed_column.isNull()
    conditions: dict[tuple[str, str], Column] = {}
    for name, is_sentinel in cleaning.sentinel_conditions(raw).items():
        conditions["sentinel", name] = is_sentinel
        if name in cleaning.COLUMN_SENTINELS:
            conditions["special_missing", name] = (
                col(name) == cleaning.COLUMN_SENTINELS[name]
            )
        if name in cleaning.REQUIRED_COLUMNS:
            conditions["dropped", name] = failed_column == name
        if name in cleaning.FILL_UNKNOWN_COLUMNS:
            conditions["filled", name] = is_valid & cleaning.is_value_missing(
                raw, name, conversions[name]
            )
    conditions["repaired", "speed_limit"] = (
        col("speed_limit") == cleaning.LOW_SPEED_TEXT
    )
    source_day_type = when(~conditions["sentinel", "day_of_week"], col("day_of_week"))
    conditions["reassigned", "day_of_week"] = is_valid & ~conversions[
        "day_of_week"
    ].eqNullSafe(source_day_type)

    counts_df = raw.withColumn("cause", cleaning.failed_column(raw)).agg(
        *[
            count_if(condition).alias(f"{step} {name}")
            for (step, name), condition in conditions.items()
        ]
    )
    unpivoted_df = counts_df.unpivot([], None, "event", "affected").filter(
        "affected > 0"
    )
    return unpivoted_df.selectExpr(
        "split_part(event, ' ', 1) AS step",
        "split_part(event, ' ', 2) AS column_name",
        "affected",
    )


def _profile_completeness(raw: DataFrame) -> DataFrame:
    is_sentinel = cleaning.sentinel_conditions(raw, with_column_tokens=True)
    column_stats = [
        struct(
            lit(name).alias("column_name"),
            expr(f"count(*) - count({name}) AS null_count"),
            count_if(is_sentinel.get(name, lit(False))).alias("sentinel_count"),
        )
        for name in raw.columns
        if name not in cleaning.LINEAGE_COLUMNS
    ]
    yearly_df = raw.groupBy(
        when(~is_sentinel["year"], col("year")).alias("known_year")
    ).agg(count("*").alias("row_count"), array(*column_stats).alias("columns"))
    is_all_null = bool_and(col("null_count") == col("row_count")).over(
        Window.partitionBy("column_name")
    )
    return yearly_df.select("known_year", "row_count", inline("columns")).select(
        col("known_year").alias("year"),
        "column_name",
        "row_count",
        "null_count",
        "sentinel_count",
        is_all_null.alias("empty_column"),
    )
