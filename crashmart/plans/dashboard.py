"""The datasets behind the dashboard. Unlike the reports they have no subtotals, and nulls stay null."""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, sort_array, when

from crashmart.functions import labels
from crashmart.operators.frames import union_tagged
from crashmart.operators.ordering import rank_members
from crashmart.operators.sizing import materialize
from crashmart.plans.ingest import read_state_boundaries
from crashmart.plans.reports import (
    REPORT_YEAR,
    deaths_in_year,
    report_state_rate,
    state_rates,
)
from crashmart.session import map_concurrently
from crashmart.sources.files import has_boundaries
from crashmart.sources.inputs import read_input
from crashmart.sources.store import open_output
from crashmart.warehouse import model
from crashmart.warehouse.cleaning import HOLIDAY_FLAGS
from crashmart.warehouse.dimensions import stage_records
from crashmart.warehouse.star import Star, StarOrPath, open_star

# The road types that the dashboard knows, in the order of its columns.
ROAD_TYPES = (
    "Access road",
    "Arterial Road",
    "Busway",
    "Collector Road",
    "Local Road",
    "National or State Highway",
    "Pedestrian Thoroughfare",
    "Sub-arterial Road",
)
RECENT_YEARS = (2019, 2023)
STATE_RATES = "state_rates"

_ROAD_TYPE_PIVOT_COLUMNS = {
    re.sub(r"\W", "_", road.lower()): road for road in (*ROAD_TYPES, "Undetermined")
}
_OTHER_ROAD_COLUMN = "other_road"


def view_road_time(
    spark: SparkSession, source: StarOrPath, year: int = REPORT_YEAR
) -> DataFrame:
    """Deaths in one year by time of day and known road type, both ranked and ordered by their totals."""
    deaths = deaths_in_year(open_star(spark, source), year, "time_of_day", "road_type")
    cells = materialize(
        _deaths_by(
            deaths.filter(col("road_type").isin(*ROAD_TYPES)),
            "time_of_day",
            "road_type",
        )
    )
    ranked = rank_members(
        cells, "deaths", {"time_of_day": "time_rank", "road_type": "road_rank"}
    )
    return ranked.orderBy("time_rank", "road_rank")


def view_age_user(
    spark: SparkSession, source: StarOrPath, year: int = REPORT_YEAR
) -> DataFrame:
    """Deaths in one year by age group and road user."""
    keys = ("age_group", "road_user")
    return _deaths_by(deaths_in_year(open_star(spark, source), year, *keys), *keys)


def view_month_time(
    spark: SparkSession, source: StarOrPath, year: int = REPORT_YEAR
) -> DataFrame:
    """Deaths in one year by month name and time of day."""
    deaths = deaths_in_year(open_star(spark, source), year, "month", "time_of_day")
    return _deaths_by(
        deaths.withColumn("month_name", labels.month_name(col("month"))),
        "month_name",
        "time_of_day",
    )


def view_holiday_matrix(
    spark: SparkSession, source: StarOrPath, year: int = REPORT_YEAR
) -> DataFrame:
    """Christmas and Easter deaths in one year, with time of day down and road type across."""
    deaths = deaths_in_year(
        open_star(spark, source), year, "time_of_day", "road_type", *HOLIDAY_FLAGS
    )
    roads = list(_ROAD_TYPE_PIVOT_COLUMNS.values())
    road = when(col("road_type").isin(roads), col("road_type")).otherwise(
        _OTHER_ROAD_COLUMN
    )
    binned = deaths.filter(labels.is_holiday()).withColumn("road", road)
    matrix = (
        binned.groupBy("time_of_day")
        .pivot("road", [*roads, _OTHER_ROAD_COLUMN])
        .sum("fatality_count")
    )
    return matrix.toDF("time_of_day", *_ROAD_TYPE_PIVOT_COLUMNS, _OTHER_ROAD_COLUMN)


def view_state_map(
    spark: SparkSession, source: StarOrPath, boundaries: str | None = None
) -> DataFrame:
    """The outlines of each state with its 2023 death rate. ``boundaries`` defaults to the source folder."""
    return _build_state_map(
        _load_boundary_features(spark, boundaries or source),
        state_rates(open_star(spark, source)),
    )


def view_yearly_trend(spark: SparkSession, source: StarOrPath) -> DataFrame:
    """Deaths per year by crash type and speed category."""
    keys = ("year", "crash_type", "speed_category")
    return _deaths_by(open_star(spark, source).people(*keys, "fatality_count"), *keys)


def view_holiday_recent(
    spark: SparkSession, source: StarOrPath, years: tuple[int, int] = RECENT_YEARS
) -> DataFrame:
    """Holiday and non-holiday crashes and deaths per state, over all years and over the recent ones."""
    crashes = open_star(spark, source).crashes(
        "state", "year", "number_fatalities", *HOLIDAY_FLAGS
    )
    is_recent = col("year").between(*years)
    return crashes.groupBy(
        labels.state_name(col("state")).alias("state_full_name"),
        labels.holiday_flag().alias("holiday_flag"),
    ).agg(
        count("*").alias("crashes"),
        F.sum("number_fatalities").alias("deaths"),
        F.sum(when(is_recent, 1)).alias("recent_crashes"),
        F.sum(when(is_recent, col("number_fatalities"))).alias("recent_deaths"),
    )


def view_time_captions(spark: SparkSession, data_dir: str) -> DataFrame:
    """A caption such as ``Night: 1204`` for each year and time of day.

    The crash fact has no time of day, so the tolls come from the cleaned crash records.
    """
    crashes = stage_records(
        read_input(spark, data_dir, model.CRASHES),
        "year",
        "time_of_day",
        "number_fatalities",
    )
    tolls = crashes.groupBy("year", "time_of_day").agg(
        F.sum("number_fatalities").alias("deaths")
    )
    return tolls.withColumn(
        "time_label", labels.format_count_label(col("time_of_day"), col("deaths"))
    )


def publish_dashboard_datasets(
    spark: SparkSession,
    source: StarOrPath,
    output: str | None = None,
    boundaries: str | None = None,
) -> DataFrame:
    """Replace the six dashboard datasets and the CSV file of state rates, and count their rows and deaths."""
    star = open_star(spark, source)
    outlines = _load_boundary_features(spark, boundaries or source)
    star.prepare(
        [
            one
            for one in model.DIMENSIONS
            if one not in (model.DIM_PERSON, model.DIM_VEHICLE)
        ]
    )
    death_columns = {
        view_road_time: ["deaths"],
        view_age_user: ["deaths"],
        view_month_time: ["deaths"],
        view_holiday_matrix: [*_ROAD_TYPE_PIVOT_COLUMNS, _OTHER_ROAD_COLUMN],
        view_state_map: ["total_deaths_2023"],
        view_yearly_trend: ["deaths"],
    }
    store = open_output(spark, output, "dashboard")
    with store.change() as change:

        def write(view: Callable[..., DataFrame]) -> None:
            if view is view_state_map:
                change.write(STATE_RATES, _state_rates_with_names(star), "csv")
                rows = _build_state_map(outlines, change.read(STATE_RATES))
            else:
                rows = view(spark, star)
            change.write(view.__name__, rows)

        map_concurrently(spark, write, death_columns)

    measured = {}
    for view, columns in death_columns.items():
        deaths = " + ".join(f"coalesce(sum({column}), 0)" for column in columns)
        measured[view.__name__] = store.read(view.__name__).selectExpr(
            "count(*) AS row_count", f"{deaths} AS deaths"
        )
    return union_tagged(measured, "dataset")


def _load_boundary_features(spark: SparkSession, folder: StarOrPath) -> DataFrame:
    if isinstance(folder, Star) or not has_boundaries(spark, folder):
        raise FileNotFoundError(
            f"{folder} has no boundary files; name their folder as boundaries"
        )
    return read_state_boundaries(spark, folder)


def _deaths_by(deaths: DataFrame, *keys: str) -> DataFrame:
    return deaths.groupBy(*keys).agg(F.sum("fatality_count").alias("deaths"))


def _state_rates_with_names(star: Star) -> DataFrame:
    rates = report_state_rate(star.spark, star)
    return rates.select(
        "state",
        labels.state_name(col("state")).alias("state_full_name"),
        *rates.columns[1:],
    )


def _build_state_map(features: DataFrame, rates: DataFrame) -> DataFrame:
    outlines = (
        features.filter("ste_name21 IS NOT NULL")
        .groupBy("ste_name21")
        .agg(
            count("*").alias("feature_count"),
            F.sum("point_count").alias("point_count"),
            sort_array(collect_list("geometry")).alias("geometries"),
        )
        .withColumn("state", labels.state_code(col("ste_name21")))
    )
    return outlines.join(rates, "state", "left").select(
        col("ste_name21").alias("state_full_name"),
        "state",
        "total_deaths_2023",
        "total_population",
        "death_rate_per_100k_2023",
        "feature_count",
        "point_count",
        "geometries",
    )
