"""The six business reports.

A subtotal row shows a label such as ``All Times`` in the columns that it totals over. So does a group
whose value is missing, which is why two rows can bear the same labels.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, desc, desc_nulls_first, lit

from crashmart.functions.labels import is_holiday
from crashmart.functions.numbers import rate_per
from crashmart.operators.frames import literal_frame, union_all
from crashmart.operators.subtotals import (
    Level,
    cube_levels,
    rollup_levels,
    aggregate_subtotals,
)
from crashmart.session import map_concurrently
from crashmart.sources.store import Change, open_output
from crashmart.warehouse.cleaning import HOLIDAY_FLAGS
from crashmart.warehouse.model import DIM_LOCATION
from crashmart.warehouse.star import Star, StarOrPath, open_star, open_stored_star

log = logging.getLogger(__name__)

REPORT_YEAR = 2024
POPULATION_YEAR = 2023

# What a subtotal row shows in a column that it totals over.
SUBTOTAL_LABELS = {
    "time_of_day": "All Times",
    "road_type": "All Road Types",
    "age_group": "All Age Groups",
    "road_user": "All Road Users",
    "crash_type": "All Crash Types",
    "speed_category": "All Speed Zones",
}

_COMBINED_SCHEMA = """
    report string, year int, month int, holiday_id int, state string, time_of_day string, road_type string,
    age_group string, road_user string, crash_type string, speed_category string, total_fatalities bigint,
    total_population bigint, death_rate_per_100k_2023 decimal(24,2)
"""


def report_time_road(
    spark: SparkSession, source: StarOrPath, year: int = REPORT_YEAR
) -> DataFrame:
    """Deaths in one year by time of day and road type, with subtotals, most deaths first."""
    deaths = deaths_in_year(open_star(spark, source), year, "time_of_day", "road_type")
    return _labelled_subtotals(deaths, cube_levels("time_of_day", "road_type")).orderBy(
        desc("total_fatalities")
    )


def report_age_user(
    spark: SparkSession, source: StarOrPath, year: int = REPORT_YEAR
) -> DataFrame:
    """Deaths in one year by age group and road user, with subtotals, most deaths first."""
    deaths = deaths_in_year(open_star(spark, source), year, "age_group", "road_user")
    return _labelled_subtotals(deaths, cube_levels("age_group", "road_user")).orderBy(
        desc("total_fatalities")
    )


def report_month_time(
    spark: SparkSession, source: StarOrPath, year: int = REPORT_YEAR
) -> DataFrame:
    """Deaths in one year by month and time of day, with a subtotal per month, most deaths first."""
    deaths = deaths_in_year(open_star(spark, source), year, "month", "time_of_day")
    return _labelled_subtotals(deaths, rollup_levels("month", "time_of_day")).orderBy(
        desc("total_fatalities")
    )


def report_holiday(
    spark: SparkSession, source: StarOrPath, year: int = REPORT_YEAR
) -> DataFrame:
    """Christmas and Easter deaths in one year by holiday, road type and time of day, with all subtotals.

    Holidays are chosen by their flags, because their keys depend on the order of the records.
    """
    keys = ("holiday_id", "road_type", "time_of_day")
    deaths = deaths_in_year(
        open_star(spark, source), year, *keys, *HOLIDAY_FLAGS
    ).filter(is_holiday())
    return _labelled_subtotals(deaths, cube_levels(*keys)).orderBy(
        desc("total_fatalities")
    )


def report_state_rate(spark: SparkSession, source: StarOrPath) -> DataFrame:
    """Deaths per 100,000 residents by state in 2023, highest rate first."""
    return state_rates(open_star(spark, source)).orderBy(
        desc_nulls_first("death_rate_per_100k_2023")
    )


def report_yearly_trend(spark: SparkSession, source: StarOrPath) -> DataFrame:
    """Deaths by crash type and speed category with subtotals, for each year and then over all years."""
    keys = ("year", "crash_type", "speed_category")
    levels = [level for level in cube_levels(*keys) if level != ("year",)]
    totals = _labelled_subtotals(
        open_star(spark, source).people(*keys, "fatality_count"), levels
    )
    return totals.orderBy(asc_nulls_last("year"), desc("total_fatalities"))


REPORTS = (
    report_time_road,
    report_age_user,
    report_month_time,
    report_holiday,
    report_state_rate,
    report_yearly_trend,
)


def run_business_reports(
    spark: SparkSession, source: StarOrPath, output: str | None = None
) -> DataFrame:
    """Run the six reports on one stored state of the warehouse, save each, and return them tagged by report."""
    star = open_stored_star(spark, source)
    store = open_output(spark, output, "reports")
    with store.change() as change:
        save_reports(star, change)
    saved = [
        store.read(name)
        .withColumn("report", lit(name))
        .withColumnRenamed("total_deaths_2023", "total_fatalities")
        for name in (report.__name__ for report in REPORTS)
        if name in store
    ]
    return union_all([literal_frame(spark, [], _COMBINED_SCHEMA), *saved])


def save_reports(star: Star, change: Change) -> None:
    """Write each report as a sorted table. One that fails is noted in the mark ``failed_reports``."""
    failures = change.marks["failed_reports"] = {}

    def save(report: Callable[..., DataFrame]) -> None:
        try:
            change.write(report.__name__, report(star.spark, star))
        except (PySparkException, Py4JJavaError, LookupError) as error:
            log.error("%s failed: %s", report.__name__, error)
            failures[report.__name__] = str(error).partition("\n")[0]
            change.drop(report.__name__)

    map_concurrently(star.spark, save, REPORTS)


def deaths_in_year(star: Star, year: int, *columns: str) -> DataFrame:
    return star.people("fatality_count", *columns, years=(year, year))


def state_rates(star: Star) -> DataFrame:
    """Deaths, population and their ratio per state.

    A state's population is that of its local areas that ever had a crash. An area is repeated in the
    dimension for each region that it spans, so the areas are made distinct before they are summed.
    """
    areas = star.members(
        DIM_LOCATION, "state", "lga_name", "population_2023_lga"
    ).frame.distinct()
    population = areas.groupBy("state").agg(
        F.sum("population_2023_lga").alias("total_population")
    )
    crashes = star.crashes(
        "state", "number_fatalities", years=(POPULATION_YEAR, POPULATION_YEAR)
    )
    deaths = crashes.groupBy("state").agg(
        F.sum("number_fatalities").alias("total_deaths_2023")
    )
    rate = rate_per(col("total_deaths_2023"), col("total_population"), 100_000)
    return deaths.join(population, "state").withColumn("death_rate_per_100k_2023", rate)


def _labelled_subtotals(deaths: DataFrame, levels: Sequence[Level]) -> DataFrame:
    totals = aggregate_subtotals(
        deaths, levels, {"total_fatalities": F.sum("fatality_count")}
    )
    return totals.fillna(
        {key: SUBTOTAL_LABELS[key] for key in levels[0] if key in SUBTOTAL_LABELS}
    )
