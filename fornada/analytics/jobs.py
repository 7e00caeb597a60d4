"""Built-in analytics jobs that read from a directory of source tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fornada import model
from fornada.analytics import baskets, customers, products, trend
from fornada.defaults import TODAY
from fornada.plans.addresses import add_validity_periods
from fornada.plans.lines import accepted, source_lines
from fornada.plans.star import LiveStar
from fornada.sources.catalog import Sources


def address_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive validity periods from the address history and flag current addresses."""
    return add_validity_periods(
        LiveStar.in_folder(spark, data_dir).dimension(model.ADDRESSES)
    )


def sales_by_customer_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report yearly sales by the customer's home city as of the sale date."""
    star = LiveStar.in_folder(spark, data_dir)
    return customers.sales_by_home_city(star.sales(), star.dimension(model.ADDRESSES))


def customer_rfm(spark: SparkSession, data_dir: str, today: date = TODAY) -> DataFrame:
    """Score each purchasing customer on recency, frequency and monetary value (RFM)."""
    return customers.compute_rfm_scores(
        LiveStar.in_folder(spark, data_dir).sales(), today
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly retention for cohorts defined by month of first purchase."""
    return customers.compute_cohort_retention(
        LiveStar.in_folder(spark, data_dir).sales()
    )


def top_products_per_store_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top ten products by sales per store and month, with the previous month's rank."""
    star = LiveStar.in_folder(spark, data_dir)
    return products.rank_monthly_top_products(
        star.sales(), star.dimension(model.PRODUCTS)
    )


def product_abc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign ABC classes by cumulative sales share and flag products without positive sales."""
    star = LiveStar.in_folder(spark, data_dir)
    return products.classify_products_abc(star.sales(), star.dimension(model.PRODUCTS))


def price_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the prices that each store charged with each product's list price."""
    star = LiveStar.in_folder(spark, data_dir)
    return products.compute_price_deviations(
        star.sales(), star.dimension(model.PRODUCTS)
    )


def sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report gap-filled daily sales per store with moving average, YTD and prior-year sales."""
    return trend.compute_daily_trend(LiveStar.in_folder(spark, data_dir).sales())


def document_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sales document size and value metrics per store and month."""
    return baskets.compute_basket_metrics(LiveStar.in_folder(spark, data_dir).sales())


def product_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products frequently bought together in the two stores that record orders."""
    stores = (model.RELATIONAL_STORE, model.DOCUMENT_STORE)
    lines = accepted(source_lines(Sources.in_folder(spark, data_dir), stores))
    return baskets.find_product_pairs(lines)


def frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of any size in the relational source's orders."""
    return baskets.find_frequent_itemsets(
        Sources.in_folder(spark, data_dir)["shop_order_items"]
    )
