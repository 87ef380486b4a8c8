"""Data quality checks for issues that pass cleaning but distort warehouse results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    lower,
    max_by,
    regexp_replace,
    struct,
    trim,
    when,
)

from crashmart.operators.edit_distance import join_within_distance
from crashmart.operators.frames import union_all, union_tagged
from crashmart.operators.joins import join_salted, join_broadcast_or_salted
from crashmart.operators.sizing import materialize
from crashmart.plans.ingest import read_population_tables
from crashmart.sources.inputs import (
    CIRCUMSTANCE_COLUMNS,
    CRASH_VALUE_COLUMNS,
    read_input,
)
from crashmart.warehouse.dimensions import (
    LOCAL_AREA_SHEET,
    lookup_surrogate_keys,
    natural_keys,
    stage_records,
)
from crashmart.warehouse.model import (
    CRASH_DIMENSIONS,
    CRASHES,
    DIMENSIONS,
    FACTS,
    PEOPLE,
    TABLES,
)
from crashmart.warehouse.revisions import latest_crashes
from crashmart.warehouse.star import RecordStar, StarOrPath, open_stored_star


def repeated_crash_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate crash IDs and the number of deaths each causes the crash fact table to overcount.

    A ``version_count`` of 1 means exact duplicates; a higher count means the records conflict.
    """
    crashes_df = stage_records(
        read_input(spark, data_dir, CRASHES),
        "src_row",
        "crash_id",
        *CRASH_VALUE_COLUMNS,
    )
    # Duplicates are rare, so find them by ID before comparing full records.
    duplicate_ids = materialize(
        crashes_df.groupBy("crash_id")
        .count()
        .filter("crash_id IS NOT NULL AND count > 1")
    )
    versions_df = (
        join_broadcast_or_salted(crashes_df, duplicate_ids, ["crash_id"], "left_semi")
        .groupBy("crash_id", *CRASH_VALUE_COLUMNS)
        .agg(
            count("*").alias("copies"),
            F.min("src_row").alias("first_row"),
            F.max("src_row").alias("last_row"),
        )
    )
    death_count = coalesce("number_fatalities", lit(0))
    return (
        versions_df.groupBy("crash_id")
        .agg(
            F.sum("copies").alias("record_count"),
            count("*").alias("version_count"),
            F.min("first_row").alias("first_src_row"),
            F.max("last_row").alias("last_src_row"),
            (
                F.sum(death_count * col("copies")) - max_by(death_count, "last_row")
            ).alias("surplus_deaths"),
        )
        .filter("record_count > 1")
    )


def unmatched_fact_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count deaths silently excluded from reports by failed dimension lookups, per year and dimension.

    The year comes from the source record, so it is available even when the date lookup fails.
    """
    # The person dimension is built from these same records, so its lookup always matches.
    people_df = stage_records(
        read_input(spark, data_dir, PEOPLE), *natural_keys(CRASH_DIMENSIONS)
    )
    keyed_df = lookup_surrogate_keys(
        people_df, RecordStar(spark, data_dir).key_tables(CRASH_DIMENSIONS)
    )
    null_counts = [
        expr(f"count(*) - count({dimension.key}) AS {dimension.key}")
        for dimension in CRASH_DIMENSIONS
    ]
    yearly_df = keyed_df.groupBy("year").agg(
        count("*").alias("year_rows"), *null_counts
    )
    unmatched_df = yearly_df.unpivot(
        ["year", "year_rows"], None, "key_column", "unmatched_rows"
    ).filter("unmatched_rows > 0")
    return unmatched_df.selectExpr(
        "year",
        "key_column",
        "unmatched_rows",
        "year_rows",
        "unmatched_rows / year_rows AS unmatched_share",
    )


def unmatched_area_names(
    spark: SparkSession, data_dir: str, max_distance: int = 2
) -> DataFrame:
    """Find crash areas missing from the population table, which skew per-capita rates, and suggest the closest match.

    Fuzzy matching ignores leading and trailing spaces, case, and suffixes such as `` (NSW)``.
    """
    population_df = read_population_tables(spark, data_dir).filter(
        col("sheet_name") == LOCAL_AREA_SHEET
    )
    reference_df = population_df.select("area_name").dropna().distinct()
    areas_df = stage_records(read_input(spark, data_dir, CRASHES), "lga_name").filter(
        "lga_name != 'Unknown'"
    )
    counts_df = areas_df.groupBy("lga_name").agg(count("*").alias("crashes"))
    unmatched_df = materialize(
        counts_df.join(reference_df, col("lga_name") == col("area_name"), "left_anti")
    ).frame
    fuzzy_matches_df = join_within_distance(
        unmatched_df.withColumn("sought", _normalize_area_name("lga_name")),
        "sought",
        reference_df.withColumn("offered", _normalize_area_name("area_name")),
        "offered",
        max_distance,
    )
    candidates_df = fuzzy_matches_df.select(
        "lga_name", "crashes", struct("distance", "area_name").alias("offer")
    )
    best_match_df = (
        union_all([candidates_df, unmatched_df])
        .groupBy("lga_name", "crashes")
        .agg(F.min("offer").alias("offer"))
    )
    return best_match_df.selectExpr(
        "lga_name", "crashes", "offer.area_name AS suggested_name", "offer.distance"
    )


def reconcile_fatality_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find crashes whose latest reported fatality count differs from their number of person records."""
    crashes_df = stage_records(
        read_input(spark, data_dir, CRASHES), "crash_id", "src_row", "number_fatalities"
    )
    people_df = stage_records(
        read_input(spark, data_dir, PEOPLE), "crash_id"
    ).withColumn("death", lit(1))
    # Union and aggregate: this needs one shuffle, with partial aggregation, whereas a join would need two.
    counts_df = (
        union_all([crashes_df, people_df])
        .filter("crash_id IS NOT NULL")
        .groupBy("crash_id")
        .agg(
            max_by("number_fatalities", "src_row").alias("reported_deaths"),
            count("death").alias("listed_deaths"),
            count("src_row").alias("reports"),
        )
    )
    reported_count = col("reported_deaths")
    person_count = col("listed_deaths")
    status = (
        when(col("reports") == 0, "no_crash")
        .when(person_count == 0, "no_people")
        .when(reported_count.isNull(), "toll_missing")
        .when(person_count < reported_count, "too_few")
        .when(person_count > reported_count, "too_many")
    )
    return counts_df.select(
        "crash_id", reported_count, person_count, status.alias("status")
    ).filter("status IS NOT NULL")


def crash_person_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row for each attribute that differs between a person record and its latest crash record."""
    # Day type is derived from the day name, so comparing it would report the same conflict twice.
    columns = [name for name in CIRCUMSTANCE_COLUMNS if name != "day_of_week"]
    people_df = stage_records(
        read_input(spark, data_dir, PEOPLE), "src_row", "crash_id", *columns
    )
    crashes_df = latest_crashes(read_input(spark, data_dir, CRASHES), columns)
    crashes_df = crashes_df.withColumnsRenamed(
        {name: f"reported_{name}" for name in columns}
    )
    joined_df = join_salted(
        people_df.filter("crash_id IS NOT NULL"), crashes_df, ["crash_id"], "inner"
    )
    conflicts_df = joined_df.filter(
        " OR ".join(f"NOT {name} <=> reported_{name}" for name in columns)
    )
    stack_args = ", ".join(
        f"'{name}', string(reported_{name}), string({name})" for name in columns
    )
    return conflicts_df.selectExpr(
        "src_row",
        "crash_id",
        f"stack({len(columns)}, {stack_args}) AS (column_name, crash_value, person_value)",
    ).filter("NOT crash_value <=> person_value")


def check_star_keys(spark: SparkSession, source: StarOrPath) -> DataFrame:
    """Find null or duplicate primary keys and orphaned foreign keys in a stored star schema."""
    star = open_stored_star(spark, source)
    join_keys = ["column_name", "key_value"]

    def count_keys(columns_by_table: dict) -> DataFrame:
        unpivoted = {
            table.name: star.table(table)
            .selectExpr(*[f"bigint({name})" for name in names])
            .unpivot([], None, *join_keys)
            for table, names in columns_by_table.items()
        }
        return (
            union_tagged(unpivoted, "table_name")
            .groupBy("table_name", *join_keys)
            .agg(count("*").alias("row_count"))
        )

    primary_keys_df = count_keys({table: [table.key] for table in TABLES})
    foreign_keys_df = count_keys(
        {fact: [dimension.key for dimension in fact.dimensions] for fact in FACTS}
    )
    dimension_keys_df = count_keys(
        {dimension: [dimension.key] for dimension in DIMENSIONS}
    ).select(*join_keys)
    invalid_df = primary_keys_df.filter("key_value IS NULL OR row_count > 1")
    orphans_df = foreign_keys_df.filter("key_value IS NOT NULL").join(
        dimension_keys_df, join_keys, "left_anti"
    )
    return invalid_df.withColumn(
        "problem", expr("IF(key_value IS NULL, 'null_key', 'repeated_key')")
    ).unionByName(orphans_df.withColumn("problem", lit("unknown_key")))


def _normalize_area_name(name: str) -> Column:
    return lower(regexp_replace(trim(name), r" \(\p{L}+\)\z", ""))
