"""Predefined machine learning jobs that read a directory of source tables.

Jobs with a cutoff train only on data before that date, leaving later data for evaluation.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fornada.analytics.customers import compute_customer_activity
from fornada.defaults import SEED, TODAY
from fornada.learning.forecast import forecast_sales
from fornada.learning.materials import extract_labelled_products, predict_materials
from fornada.learning.recommendations import recommend
from fornada.learning.repeat_purchase import predict_repeat_probabilities
from fornada.learning.segments import segment_customers
from fornada.model import STORES_TABLE, DateRange
from fornada.plans.star import LiveStar
from fornada.sources.catalog import Sources


def predict_material(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on order documents and predict the material of unlabelled catalogue products."""
    sources = Sources.in_folder(spark, data_dir)
    examples = extract_labelled_products(sources["order_documents"])
    predictions = predict_materials(examples, sources["shop_products"])
    return predictions.select("id", "sku", "name", "predicted_material", "confidence")


def forecast_daily_sales(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = date(2025, 5, 4),
    horizon: int = 28,
) -> DataFrame:
    """Return forecast and actual daily sales for each store over `horizon` days."""
    star = LiveStar.in_folder(spark, data_dir)
    return forecast_sales(star.sales(), star.dimension(STORES_TABLE), cutoff, horizon)


def customer_segments(
    spark: SparkSession,
    data_dir: str,
    today: date = TODAY,
    count: int = 5,
    seed: int = SEED,
) -> DataFrame:
    """Segment customers with purchases by recency, frequency and monetary value (RFM)."""
    activity = compute_customer_activity(
        LiveStar.in_folder(spark, data_dir).sales(), today
    )
    return segment_customers(activity, count, seed)


def predict_repeat_purchase(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = date(2025, 3, 1),
    horizon: int = 92,
) -> DataFrame:
    """Estimate each customer's probability of a repeat purchase within `horizon` days."""
    return predict_repeat_probabilities(
        LiveStar.in_folder(spark, data_dir).sales(), cutoff, horizon
    )


def recommend_products(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = date(2025, 1, 1),
    count: int = 10,
    seed: int = SEED,
) -> DataFrame:
    """Recommend up to `count` products per customer, excluding those bought before `cutoff`."""
    training_sales = LiveStar.in_folder(spark, data_dir).sales(DateRange.before(cutoff))
    return recommend(training_sales, count, seed)
