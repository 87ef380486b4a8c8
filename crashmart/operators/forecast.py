"""Trend and seasonality forecasting for related monthly count series, most of which may be low-volume and noisy."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    exp,
    expr,
    first,
    least,
    lit,
    log,
    median,
    posexplode,
    signum,
    struct,
)

from crashmart.operators.ordering import RANGE_COLUMN, to_single_partition

# Maximum lookback in years for growth rates, and the number of recent years used to estimate the level.
_GROWTH_SPAN = 4
_LEVEL_YEARS = 3
# Cap on the absolute annual log growth of the total. Larger changes reflect missing data, not a trend.
_MAX_TREND = 0.5
# Exponential decay per year applied to counts when estimating series and month shares.
_YEARLY_DECAY = 0.85
# Prior strength, as a pseudo-count, for shrinking each series' seasonality toward the pooled seasonality.
_SEASON_PRIOR = 5_000


def forecast_year(monthly_df: DataFrame, series_col: str, year: int) -> DataFrame:
    """Return a year's ``forecast`` per series and ``month``, from rows of ``year``, ``month`` and ``count``.

    Only earlier years are used. The forecast is top-down: the grand total is extrapolated from its trend, then
    allocated to series by recent volume and to months by seasonality shrunk toward the pooled estimate.
    """
    history_df = monthly_df.filter(col("year") < year)
    weighted_df = history_df.withColumn(
        "weight", col("count") * F.pow(lit(_YEARLY_DECAY), year - col("year"))
    )
    monthly_weights = array(
        *[expr(f"sum(IF(month = {month}, weight, 0))") for month in range(1, 13)]
    )
    pooled_stats = weighted_df.agg(
        struct(F.sum("weight").alias("size"), monthly_weights.alias("months"))
    ).scalar()
    series_stats_df = weighted_df.groupBy(series_col).agg(
        F.sum("weight").alias("size"), monthly_weights.alias("months")
    )
    series_months_df = series_stats_df.withColumns(
        {"common": pooled_stats, "grand_total": _projected_total(history_df, year)}
    ).select("*", posexplode("months").alias("index", "own"))
    seasonal_share = expr(
        f"(own + {_SEASON_PRIOR} * common.months[index] / common.size) / (size + {_SEASON_PRIOR})"
    )
    forecast = expr("grand_total * size / common.size") * seasonal_share
    return series_months_df.select(
        series_col, (col("index") + 1).alias("month"), forecast.alias("forecast")
    )


def _projected_total(history_df: DataFrame, year: int) -> Column:
    """Project the grand total for ``year``, using medians for robustness to outlier years and misdated records."""
    global_window = Window.partitionBy(RANGE_COLUMN)
    ordered_window = global_window.orderBy("year")
    lookback_window = ordered_window.rowsBetween(-_GROWTH_SPAN, -1)
    growth = log(col("total") / first("total").over(lookback_window)) / (
        col("year") - first("year").over(lookback_window)
    )
    yearly_df = to_single_partition(
        history_df.groupBy("year").agg(F.sum("count").alias("total"))
    ).withColumn("growth", growth)
    median_growth = coalesce(median("growth").over(global_window), lit(0.0))
    trend = signum(median_growth) * least(F.abs(median_growth), lit(_MAX_TREND))
    projections_df = yearly_df.select(
        "year", (col("total") * exp(trend * (year - col("year")))).alias("projected")
    )
    return (
        projections_df.orderBy(desc("year"))
        .limit(_LEVEL_YEARS)
        .agg(median("projected"))
        .scalar()
    )
