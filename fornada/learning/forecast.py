"""Multiplicative daily sales forecast per store: level * weekday factor * seasonal factor."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    date_add,
    datediff,
    explode,
    floor,
    greatest,
    lead,
    least,
    lit,
    percentile,
    sequence,
    size,
    try_divide,
    when,
)

from fornada.analytics.trend import YOY_OFFSET_DAYS, aggregate_daily_sales
from fornada.functions.money import cents_to_euros
from fornada.functions.parsing import finite_or_null
from fornada.storage.scratch import stage


def forecast_sales(
    facts: DataFrame,
    stores: DataFrame,
    start: date,
    horizon: int,
    *,
    season_radius: int = 7,
    outlier_quantile: float = 0.99,
) -> DataFrame:
    """Return forecast and actual sales for each store for `horizon` days from `start`.

    Training uses only dates before `start`. Stores with no history get a forecast of zero.
    Seasonality is estimated from dates within `season_radius` days of the same point in each year.
    Daily sales are capped at each store's `outlier_quantile`, computed over days with sales.
    """
    daily = stage(aggregate_daily_sales(facts), "daily")
    predictions = _forecast_from_history(
        _prepare_history(daily, start, outlier_quantile), horizon, season_radius
    )
    grid = stores.select(
        col("id").alias("store_id"), _explode_horizon(horizon).alias("ahead")
    )
    grid = grid.join(predictions, ["store_id", "ahead"], "left")
    grid = grid.withColumn("sale_date", date_add(lit(start), "ahead"))
    return grid.join(daily, ["store_id", "sale_date"], "left").select(
        "store_id",
        "sale_date",
        coalesce(cents_to_euros("cents"), lit(0.0)).alias("actual_sales"),
        coalesce(finite_or_null(cents_to_euros("expected")), lit(0.0)).alias(
            "forecast_sales"
        ),
    )


def _forecast_from_history(
    history: DataFrame, horizon: int, season_radius: int
) -> DataFrame:
    """Predict sales in cents (`expected`) per store and forecast day offset (`ahead`).

    The level is the mean of the last 52 weeks. Each day is normalized by the level of its own
    52-week period so that trend is not mistaken for seasonality. These ratios give the weekday
    factor; the seasonal factor is the residual at that time of year after weekday effects.
    """
    sales = col("weight") * col("cents")
    level = col("weight") * col("level")
    by_weekday = Window.partitionBy("store_id", col("ago") % 7)
    weekday_factor = try_divide(
        F.sum(sales).over(by_weekday), F.sum(level).over(by_weekday)
    )
    history = history.withColumn("usual", weekday_factor)

    lag_days = col("ago") + col("ahead")
    in_season = (lag_days + season_radius) % YOY_OFFSET_DAYS <= 2 * season_radius
    seasonal_factor = try_divide(
        F.sum(when(in_season, sales)), F.sum(when(in_season, level * col("usual")))
    )
    prediction = (
        F.max(when(col("years_ago") == 0, col("level")))
        * F.max(when(lag_days % 7 == 0, col("usual")))
        * coalesce(seasonal_factor, lit(1.0))
    )
    targets = history.withColumn("ahead", _explode_horizon(horizon))
    return targets.groupBy("store_id", "ahead").agg(prediction.alias("expected"))


def _prepare_history(
    daily: DataFrame, start: date, outlier_quantile: float
) -> DataFrame:
    """Build gap-filled daily history for each 52-week period in which a store had sales.

    `ago` counts days before `start`. Each period has a `level` (mean daily sales) and a `weight`
    (number of days with sales), so a sale with a mistyped year adds at most 52 weeks of rows with
    negligible weight.
    """
    days_ago = col("ago")
    years_ago = col("years_ago")
    store_window = Window.partitionBy("store_id")
    outlier_cap = percentile("cents", outlier_quantile).over(store_window)
    clipped = daily.filter(col("sale_date") < start).select(
        "store_id",
        datediff(lit(start), "sale_date").alias("ago"),
        greatest(least("cents", outlier_cap), lit(0.0)).alias("cents"),
    )
    years = clipped.groupBy(
        "store_id", floor((days_ago - 1) / YOY_OFFSET_DAYS).alias("years_ago")
    )
    years = years.agg(
        count("*").alias("weight"),
        F.sum("cents").alias("total"),
        F.max(days_ago).alias("oldest"),
    )
    # If the preceding period has no sales, start this one at its first week with sales.
    has_prior_year = (
        lead(years_ago).over(store_window.orderBy(years_ago)) == years_ago + 1
    )
    min_days_ago = years_ago * YOY_OFFSET_DAYS + 1
    max_days_ago = when(has_prior_year, min_days_ago + YOY_OFFSET_DAYS - 1)
    day_offsets = sequence(
        min_days_ago, max_days_ago.otherwise(ceil(col("oldest") / 7) * 7)
    )
    date_spine = years.withColumn("span", day_offsets).select(
        "store_id",
        years_ago,
        "weight",
        (col("total") / size("span")).alias("level"),
        explode("span").alias("ago"),
    )
    return date_spine.join(clipped, ["store_id", "ago"], "left").fillna({"cents": 0.0})


def _explode_horizon(horizon: int) -> Column:
    return explode(sequence(lit(0), lit(horizon - 1)))
