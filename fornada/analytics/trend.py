"""Gap-filled daily time series. One row per store and day keeps window partitions small."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    date_from_unix_date,
    explode,
    lag,
    lead,
    nvl2,
    sequence,
    unix_date,
    when,
    year,
)

from fornada.functions.money import cents_to_euros, sum_sales_cents, round_cents

# 52 weeks, so year-over-year comparisons fall on the same weekday.
YOY_OFFSET_DAYS = 364


def aggregate_daily_sales(facts: DataFrame) -> DataFrame:
    """Sum sales per store and day, rounded to whole `cents`. Days without facts are omitted."""
    daily = facts.groupBy("store_id", "sale_date").agg(sum_sales_cents())
    return daily.withColumn("cents", round_cents(col("cents")))


def fill_missing_dates(
    daily: DataFrame, start_date: Column, end_date: Column
) -> DataFrame:
    """Fill each store's missing dates from `start_date` through `end_date` with 0 `cents`.

    Each row is exploded to cover the preceding gap. A store's last row also covers the trailing gap.
    """
    store_window = Window.partitionBy("store_id").orderBy("sale_date")
    date_ranges = daily.withColumns(
        {
            "since": coalesce(lag("sale_date").over(store_window) + 1, start_date),
            "until": nvl2(lead("sale_date").over(store_window), "sale_date", end_date),
        }
    )
    epoch_days = sequence(unix_date("since"), unix_date("until"))
    days = date_ranges.withColumn("day", explode(epoch_days))
    is_sale_date = col("day") == unix_date("sale_date")
    return days.select(
        "store_id",
        date_from_unix_date("day").alias("sale_date"),
        when(is_sale_date, col("cents")).otherwise(0.0).alias("cents"),
    )


def compute_daily_trend(facts: DataFrame) -> DataFrame:
    """Compute sales, 7-day moving average, YTD and prior-year sales per store and calendar day."""
    global_window = Window.partitionBy()
    start = F.min("sale_date").over(global_window)
    end = F.max("sale_date").over(global_window)
    store_window = Window.partitionBy("store_id").orderBy("sale_date")
    ytd_window = Window.partitionBy("store_id", year("sale_date")).orderBy("sale_date")
    return fill_missing_dates(aggregate_daily_sales(facts), start, end).select(
        "store_id",
        "sale_date",
        cents_to_euros("cents").alias("total_sales"),
        (avg("cents").over(store_window.rowsBetween(-6, 0)) / 100).alias(
            "moving_avg_7"
        ),
        cents_to_euros(F.sum("cents").over(ytd_window)).alias("year_to_date"),
        cents_to_euros(lag("cents", YOY_OFFSET_DAYS).over(store_window)).alias(
            "last_year_sales"
        ),
    )
