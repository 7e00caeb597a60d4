"""Customer analytics: activity, RFM scores, cohort retention and sales by home city."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    datediff,
    last,
    lit,
    max_by,
    year,
)

from fornada.functions.money import cents_to_euros, sum_sales_cents
from fornada.functions.periods import month_index, period_start
from fornada.model import UNSPECIFIED
from fornada.operators.frames import union_all
from fornada.operators.order_statistics import value_at_rank, value_ranks
from fornada.plans.star import document_values
from fornada.storage.scratch import stage

_RFM_BUCKETS = 5


def compute_customer_activity(facts: DataFrame, today: date) -> DataFrame:
    """Compute days since last purchase, document count and total sales per purchasing customer."""
    return (
        document_values(facts)
        .groupBy("nif")
        .agg(
            datediff(lit(today), F.max("sale_date")).alias("recency_days"),
            count("*").alias("num_documents"),
            cents_to_euros(F.sum("cents")).alias("total_sales"),
        )
    )


def compute_rfm_scores(facts: DataFrame, today: date) -> DataFrame:
    """Score each customer's recency, frequency and monetary value from 1 to 5 by quintile.

    A score increases by one for each fifth of all customers with a strictly worse value, so ties
    get the same score. Comparing against four exact thresholds per metric avoids ranking
    individual customers.
    """
    customers = stage(compute_customer_activity(facts, today), "activity")
    metrics = {
        "r_score": -col("recency_days").cast("double"),
        "f_score": col("num_documents").cast("double"),
        "m_score": col("total_sales"),
    }
    unpivoted = customers.withColumns(metrics).unpivot(
        [], list(metrics), "score", "merit"
    )
    ranks = [
        ceil(col("group_size") * step / _RFM_BUCKETS) for step in range(1, _RFM_BUCKETS)
    ]
    quintiles = (
        value_ranks(unpivoted, ["score"], "merit")
        .groupBy("score")
        .agg(array(*(value_at_rank("merit", rank) for rank in ranks)))
    )
    cutoffs = dict(quintiles.collect())
    return customers.withColumns(
        {
            name: sum(
                ((metric > cutoff).cast("int") for cutoff in cutoffs.get(name, ())),
                lit(1),
            )
            for name, metric in metrics.items()
        }
    )


def compute_cohort_retention(facts: DataFrame) -> DataFrame:
    """Compute monthly retention and sales for cohorts defined by month of first purchase."""
    month = period_start(col("sale_date"), "month").alias("month")
    # One row per customer and month, so window partitions are bounded by the number of months.
    monthly = facts.groupBy("nif", month).agg(sum_sales_cents())
    monthly = monthly.withColumn(
        "cohort_month", F.min("month").over(Window.partitionBy("nif"))
    )
    offset = month_index(col("month")) - month_index(col("cohort_month"))
    activity = monthly.groupBy("cohort_month", offset.alias("month_offset")).agg(
        count("*").alias("active_customers"),
        cents_to_euros(F.sum("cents")).alias("total_sales"),
    )
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return activity.select(
        "cohort_month",
        "month_offset",
        cohort_size.alias("cohort_size"),
        "active_customers",
        (col("active_customers") / cohort_size).alias("retention"),
        "total_sales",
    )


def sales_by_home_city(facts: DataFrame, addresses: DataFrame) -> DataFrame:
    """Aggregate yearly sales by the customer's home city as of the sale date.

    Sales and address changes are each aggregated to one row per customer and day, then unioned so
    the city can be forward-filled. This avoids joining each sale to every address, and bounds
    window partitions by the number of days, even for a high-volume walk-in customer key.
    """
    sales = facts.groupBy("nif", "sale_date").agg(
        sum_sales_cents(), count("*").alias("num_lines")
    )
    changes = addresses.groupBy(
        "nif", col("created_at").cast("date").alias("sale_date")
    ).agg(coalesce(max_by("city", "history_no"), lit(UNSPECIFIED)).alias("city"))
    is_sale = col("num_lines").isNotNull()
    customer_window = Window.partitionBy("nif").orderBy("sale_date", is_sale)
    fill_window = customer_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    city = coalesce(last("city", ignorenulls=True).over(fill_window), lit(UNSPECIFIED))
    sales_with_city = (
        union_all([sales, changes]).withColumn("city", city).filter(is_sale)
    )
    return sales_with_city.groupBy("city", year("sale_date").alias("sale_year")).agg(
        cents_to_euros(F.sum("cents")).alias("total_sales"),
        F.sum("num_lines").alias("num_lines"),
        count_distinct("nif").alias("num_customers"),
    )
