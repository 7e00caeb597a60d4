"""Downstream outputs of a published mart: dashboard tables and a denormalized export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, nullif

from fornada import model
from fornada.functions.text import mask_email
from fornada.model import DateRange
from fornada.olap import reports
from fornada.olap.cube import LEVELS, Cube
from fornada.operators.frames import union_with_label
from fornada.operators.joins import HotKeySample, lookup_join
from fornada.plans.star import PublishedStar
from fornada.storage.warehouse import Release, Warehouse

DASHBOARD_FOLDER = "dashboard"

# Maps each dashboard report to its row label column.
_REPORT_LABELS = {
    "sales_by_store": "name",
    "sales_by_document_type": "name",
    "top_products": "sku",
    "top_customers": "email",
    "sales_by_day": "period",
}


def refresh_dashboard(
    spark: SparkSession, mart_dir: str, days: DateRange, n: int = reports.DEFAULT_TOP_N
) -> Release:
    """Write the five standard reports to the mart's `DASHBOARD_FOLDER`, replacing previous ones.

    All five read the same release, so they stay consistent even if a load publishes concurrently.
    """
    reports.validate_top_n(n)
    cube = Cube(PublishedStar(Warehouse(spark, mart_dir).current()), days)
    tables = {
        "sales_by_store": reports.by_store(cube),
        "sales_by_document_type": reports.by_document_type(cube),
        "top_products": reports.top_n_products(cube, n),
        "top_customers": reports.top_n_customers(cube, n),
        "sales_by_day": reports.by_period(cube, "day"),
    }
    return Warehouse(spark, f"{mart_dir}/{DASHBOARD_FOLDER}").replace_all(tables)


def dashboard_overview(dashboard: Release) -> DataFrame:
    """Union all dashboard reports into one table of report, sort_no, label and total_sales."""
    report_dfs = {
        name: dashboard.read(name).select(
            "sort_no", col(label_col).alias("label"), "total_sales"
        )
        for name, label_col in _REPORT_LABELS.items()
    }
    return union_with_label(report_dfs, "report")


def denormalize_facts(mart: Release) -> DataFrame:
    """Join every fact to its dimension attributes, omitting NIFs and masking emails."""
    attributes = {
        ("customer_id", model.CUSTOMERS): [
            col("name").alias("customer_name"),
            mask_email(col("email")).alias("masked_email"),
        ],
        ("product_id", model.PRODUCTS): [
            "sku",
            col("name").alias("product_name"),
            LEVELS["material"].member.alias("material"),
        ],
        ("store_id", model.STORES_TABLE): [col("name").alias("store_name"), "location"],
        ("document_type_id", model.DOCUMENT_TYPES_TABLE): [
            col("name").alias("document_type")
        ],
    }
    # To reduce shuffle size, drop the SKU and null out amounts that can be recomputed.
    computed_amount = col("quantity") * col("unit_price")
    facts = mart.read(model.SALES).drop("sku")
    facts = facts.withColumn("other_amount", nullif("total_amount", computed_amount))
    sample = HotKeySample(facts, *([join_key] for join_key, _ in attributes))
    for (join_key, table), columns in attributes.items():
        dimension = mart.read(table).select(col("id").alias(join_key), *columns)
        facts = lookup_join(
            facts, dimension, [join_key], spread_by=["id"], sample_from=sample
        )
    return facts.select(
        "id",
        "document_num",
        "sale_date",
        "store_name",
        "location",
        "document_type",
        "sku",
        "product_name",
        "material",
        "customer_name",
        "masked_email",
        "quantity",
        "unit_price",
        coalesce("other_amount", computed_amount).alias("total_amount"),
    )
