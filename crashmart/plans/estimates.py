"""Approximate queries for exploring very large datasets, using sketches, histograms and samples with known error."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    size,
    when,
)

from crashmart.functions.numbers import fraction_at_least
from crashmart.functions.text import format_itemset
from crashmart.operators.baskets import required_sample_size, sample_weighted_baskets
from crashmart.operators.itemsets import frequent_itemsets
from crashmart.operators.sizing import materialize
from crashmart.plans.mining import MIN_SUPPORT, FeatureSet, basket_profiles
from crashmart.sources.inputs import read_input
from crashmart.sources.store import publish
from crashmart.warehouse.dimensions import stage_records
from crashmart.warehouse.model import PEOPLE
from crashmart.warehouse.star import StarOrPath, open_star

# 2^14 registers give a standard error below 1%, at 8 KB per sketch.
_SKETCH_BITS = 14


def approx_distinct_crashes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate distinct crash counts by state and type of road user killed, per year and across all years.

    One HyperLogLog sketch is stored per state, road user and year. The all-years rows merge the stored
    sketches without rescanning the records, and any other rollup can do the same.
    """
    keys = ["state", "road_user"]
    people = stage_records(
        read_input(spark, data_dir, PEOPLE), *keys, "year", "crash_id"
    ).filter("crash_id IS NOT NULL")
    sketches = people.groupBy(*keys, "year").agg(
        count("*").alias("deaths"),
        hll_sketch_agg("crash_id", _SKETCH_BITS).alias("crashes"),
    )
    stored_sketches = publish(sketches, output, "crash_sketches")
    return stored_sketches.groupingSets([[*keys, "year"], keys], *keys, "year").agg(
        (grouping("year") == 1).alias("all_years"),
        F.sum("deaths").alias("deaths"),
        hll_sketch_estimate(hll_union_agg("crashes")).alias("crashes_estimate"),
    )


def approx_age_quantiles(
    spark: SparkSession, data_dir: str, percents: Sequence[int] = (10, 50, 90)
) -> DataFrame:
    """Compute percentiles of age at death by road user type and year.

    A 200-bin age histogram is smaller than a quantile sketch, equally mergeable, and exact.
    """
    keys = ["road_user", "year"]
    people = stage_records(read_input(spark, data_dir, PEOPLE), *keys, "age").filter(
        "age BETWEEN 0 AND 199"
    )
    window = Window.partitionBy(*keys)
    histogram = (
        people.groupBy(*keys, "age")
        .count()
        .withColumns(
            {
                "up_to_age": F.sum("count").over(window.orderBy("age")),
                "deaths": F.sum("count").over(window),
            }
        )
    )
    quantiles = [
        F.min(
            when(col("up_to_age") * 100 >= col("deaths") * percent, col("age"))
        ).alias(f"age_p{percent}")
        for percent in percents
    ]
    return histogram.groupBy(*keys, "deaths").agg(*quantiles)


def approx_hot_spots(
    spark: SparkSession, data_dir: str, min_share: float = 0.002
) -> DataFrame:
    """Find combinations of local area, road type and speed limit that account for at least ``min_share`` of deaths.

    Counts are partially aggregated before the shuffle, and there are far fewer groups than records. A heavy-hitter
    sketch would save very little, so the counts are exact.
    """
    keys = ["state", "lga_name", "road_type", "speed_limit"]
    people = stage_records(read_input(spark, data_dir, PEOPLE), *keys).filter(
        "lga_name != 'Unknown'"
    )
    counts = people.groupBy(*keys).agg(count("*").alias("deaths_estimate"))
    materialized = materialize(counts, deaths=F.sum("deaths_estimate"))
    return materialized.frame.filter(
        fraction_at_least(
            col("deaths_estimate"), lit(materialized.observed["deaths"]), min_share
        )
    )


def approx_frequent_itemsets(
    spark: SparkSession,
    source: StarOrPath,
    features: FeatureSet = FeatureSet(),
    min_support: float = MIN_SUPPORT,
    absolute_error: float = 0.005,
    relative_error: float = 0.05,
) -> DataFrame:
    """Mine frequent itemsets, estimating support to within the larger of the absolute and relative error bounds.

    Every death is counted. Rare baskets are then downsampled to a size that depends only on the error
    bounds, so mining time is independent of the data's volume and cardinality.
    """
    weighted_baskets = basket_profiles(open_star(spark, source), features.columns)
    sampled_baskets = sample_weighted_baskets(
        weighted_baskets, required_sample_size(absolute_error, relative_error)
    )
    return frequent_itemsets(
        sampled_baskets, [features.columns], min_support
    ).frame.select(
        format_itemset("items").alias("itemset"),
        size("items").alias("item_count"),
        expr("basket_count / total AS support_estimate"),
    )
