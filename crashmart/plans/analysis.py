"""Road-safety analyses beyond the standard reports: rates by area, drill-downs, trends and top-N rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    desc_nulls_last,
    explode,
    expr,
    lag,
    lit,
    sequence,
    sort_array,
    try_divide,
    when,
)

from crashmart.functions.numbers import rate_per
from crashmart.operators.frames import union_all
from crashmart.operators.joins import join_broadcast_or_salted
from crashmart.operators.ordering import top_k
from crashmart.operators.sizing import materialize
from crashmart.operators.subtotals import (
    cube_with_distinct_count,
    rollup_levels,
    aggregate_subtotals,
)
from crashmart.plans.dashboard import RECENT_YEARS
from crashmart.plans.reports import POPULATION_YEAR, deaths_in_year
from crashmart.sources.inputs import read_input
from crashmart.sources.store import publish
from crashmart.warehouse.dimensions import stage_records
from crashmart.warehouse.model import CRASHES, DIM_LOCATION, PEOPLE
from crashmart.warehouse.revisions import latest_crashes
from crashmart.warehouse.star import StarOrPath, open_star

CUBE_KEYS = ("year", "state", "road_user", "age_group", "speed_category")


def fatality_summary_cube(
    spark: SparkSession, source: StarOrPath, output: str | None = None
) -> DataFrame:
    """Publish a cube of death counts and exact distinct crash counts over five attributes.

    ``level_code`` is a bitmask of the rolled-up attributes, from 16 for ``year`` down to 1.
    """
    cube_df = cube_with_distinct_count(
        open_star(spark, source).fully_matched_people("crash_id", *CUBE_KEYS),
        CUBE_KEYS,
        "crash_id",
    )
    summary_df = cube_df.selectExpr(
        "level_code", *CUBE_KEYS, "row_count AS deaths", "entity_count AS crashes"
    )
    return publish(summary_df, output, "fatality_summary_cube")


def drill_across_facts(spark: SparkSession, source: StarOrPath) -> DataFrame:
    """Aggregate crash and person measures over five conformed dimensions.

    The fact tables are unioned rather than joined, so a crash with multiple victims is counted only once.
    """
    star = open_star(spark, source)
    keys = ("year", "state", "speed_category", "bus_involvement", "crash_type")
    crashes_df = star.crashes(
        *keys, "crash_count", "number_fatalities", keep_unmatched=True
    )
    people_df = star.people(*keys, "fatality_count", keep_unmatched=True)
    return (
        union_all([crashes_df, people_df])
        .groupBy(*keys)
        .agg(
            F.sum("crash_count").alias("crashes"),
            F.sum("number_fatalities").alias("reported_deaths"),
            F.sum("fatality_count").alias("listed_deaths"),
        )
    )


def lga_rate_ranking(
    spark: SparkSession, source: StarOrPath, years: tuple[int, int] = RECENT_YEARS
) -> DataFrame:
    """Rank each state's local government areas (LGAs) by recent deaths per capita, and add deaths per 10,000 dwellings."""
    star = open_star(spark, source)
    lga_keys = ["state", "lga_name"]
    demographics_df = star.members(
        DIM_LOCATION, *lga_keys, "population_2023_lga", "dwelling_records"
    ).frame
    fatalities_df = star.crashes(*lga_keys, "number_fatalities", years=years)
    lga_totals_df = (
        union_all([demographics_df, fatalities_df])
        .filter("state IS NOT NULL AND lga_name != 'Unknown'")
        .groupBy(*lga_keys)
        .agg(
            coalesce(F.sum("number_fatalities"), lit(0)).alias("deaths"),
            F.max("population_2023_lga").alias("population"),
            F.max("dwelling_records").alias("dwellings"),
        )
    )
    rates_df = lga_totals_df.withColumns(
        {
            "deaths_per_100k": rate_per(col("deaths"), col("population"), 100_000),
            "deaths_per_10k_dwellings": rate_per(
                col("deaths"), col("dwellings"), 10_000
            ),
        }
    )
    # The window processes one row per LGA, regardless of the number of crashes.
    rank = F.rank().over(
        Window.partitionBy("state").orderBy(desc_nulls_last("deaths_per_100k"))
    )
    return rates_df.withColumn(
        "state_rank", when(col("deaths_per_100k").isNotNull(), rank)
    )


def remoteness_death_rates(
    spark: SparkSession, source: StarOrPath, year: int = POPULATION_YEAR
) -> DataFrame:
    """Compute deaths per 100,000 residents by remoteness class and road user type, with each type's share of the class."""
    keys = ("remoteness_area", "road_user")
    totals_df = (
        deaths_in_year(
            open_star(spark, source), year, *keys, "population_2023_remoteness"
        )
        .groupBy(*keys)
        .agg(
            F.sum("fatality_count").alias("deaths"),
            F.max("population_2023_remoteness").alias("population"),
        )
    )
    return totals_df.withColumns(
        {
            "deaths_per_100k": rate_per(col("deaths"), col("population"), 100_000),
            "class_share": col("deaths")
            / F.sum("deaths").over(Window.partitionBy("remoteness_area")),
        }
    )


def geography_subtotals(spark: SparkSession, source: StarOrPath) -> DataFrame:
    """Roll up crashes and deaths from LGA to national level, with each area's share of its parent's deaths."""
    keys = ("state", "sa4_name", "lga_name")
    crashes_df = open_star(spark, source).crashes(*keys, "number_fatalities")
    measures = {
        "crashes": count("*"),
        "deaths": coalesce(F.sum("number_fatalities"), lit(0)),
    }
    subtotals_df = aggregate_subtotals(
        crashes_df, [*rollup_levels(*keys), ()], measures, "level"
    ).filter("crashes > 0")
    depth = len(keys) - bit_count("level")
    # Sibling rows sum to their parent's total, so no join to the parent row is needed.
    sibling_window = Window.partitionBy(
        "level", when(depth > 1, col("state")), when(depth > 2, col("sa4_name"))
    )
    parent_share = when(
        depth > 0, try_divide("deaths", F.sum("deaths").over(sibling_window))
    )
    return subtotals_df.select(
        depth.alias("depth"), *keys, *measures, parent_share.alias("parent_share")
    )


def rolling_annual_deaths(spark: SparkSession, source: StarOrPath) -> DataFrame:
    """Compute rolling 12-month deaths per state, with the year-over-year change.

    Each state has a row for every month from the first to the last crash overall. Missing months are filled with 0.
    """
    crashes_df = open_star(spark, source).crashes(
        "state", "year", "month", "number_fatalities"
    )
    valid_df = crashes_df.filter(
        "state IS NOT NULL AND year BETWEEN 1900 AND 2100 AND month BETWEEN 1 AND 12"
    )
    period = expr("year * 12 + month - 1 AS period")
    monthly_deaths_df = valid_df.groupBy("state", period).agg(
        F.sum("number_fatalities").alias("deaths")
    )
    monthly = materialize(
        monthly_deaths_df, first=F.min("period"), last=F.max("period")
    )
    period_range = sequence(
        lit(monthly.observed["first"] or 0), lit(monthly.observed["last"] or 0)
    )
    states_df = monthly.frame.select("state").distinct()
    month_spine_df = states_df.select(
        "state", explode(period_range).alias("period"), lit(0).alias("deaths")
    )
    filled_df = (
        monthly.frame.unionByName(month_spine_df)
        .groupBy("state", "period")
        .agg(F.sum("deaths").alias("deaths"))
    )

    state_window = Window.partitionBy("state").orderBy("period")
    rolling_window = state_window.rowsBetween(-11, 0)
    rolling_sum = when(
        count("*").over(rolling_window) == 12, F.sum("deaths").over(rolling_window)
    )
    totals_df = filled_df.withColumn("deaths_12m", rolling_sum).withColumn(
        "previous_12m", lag("deaths_12m", 12).over(state_window)
    )
    return totals_df.selectExpr(
        "state",
        "int(period div 12) AS year",
        "period % 12 + 1 AS month",
        "deaths",
        "deaths_12m",
        "previous_12m",
        "try_divide(deaths_12m - previous_12m, previous_12m) AS change_ratio",
    )


def deadliest_crashes(
    spark: SparkSession, data_dir: str, per_year: int = 10
) -> DataFrame:
    """Return each year's deadliest crashes with a victim summary, using the latest record for each crash."""
    crashes_df = latest_crashes(
        read_input(spark, data_dir, CRASHES), ["year", "state", "number_fatalities"]
    )
    valid_df = crashes_df.dropna(subset=["year", "number_fatalities"])
    top_crashes = materialize(
        top_k(
            valid_df,
            per_year,
            [desc("number_fatalities"), "crash_id"],
            "crash_rank",
            ["year"],
        )
    )
    people_df = stage_records(
        read_input(spark, data_dir, PEOPLE), "crash_id", "age", "road_user"
    )
    victims_df = join_broadcast_or_salted(people_df, top_crashes, ["crash_id"], "inner")
    # Union the crash rows back in so that crashes with no victim records are retained.
    combined_df = union_all([victims_df, top_crashes.frame])
    return combined_df.groupBy(
        "year", "crash_rank", "crash_id", "state", "number_fatalities"
    ).agg(
        count("age").alias("listed_deaths"),
        F.min("age").alias("youngest"),
        F.max("age").alias("oldest"),
        sort_array(collect_set("road_user")).alias("road_users"),
    )
