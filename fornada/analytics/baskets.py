"""Market basket analysis: basket metrics, product pairs and frequent itemsets."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    ceil,
    col,
    collect_list,
    floor,
    struct,
)

from fornada.functions.money import cents_to_euros
from fornada.functions.periods import period_start
from fornada.operators.co_occurrence import frequent_pairs
from fornada.operators.frames import sum_columns
from fornada.operators.itemsets import frequent_itemsets
from fornada.operators.joins import lookup_join
from fornada.operators.order_statistics import value_at_rank, value_ranks
from fornada.plans.star import document_values
from fornada.session import small_tasks, estimate_task_count
from fornada.storage.scratch import stage, stage_compressed


def compute_basket_metrics(facts: DataFrame) -> DataFrame:
    """Compute basket count, mean size, and mean, exact median and max value per store and month."""
    documents = document_values(facts).withColumns(
        {
            "month_start": period_start(col("sale_date"), "month"),
            "value": cents_to_euros("cents"),
        }
    )
    group_cols = ["store_id", "month_start"]
    ranks = value_ranks(
        documents, group_cols, "value", *sum_columns("cents", "num_lines")
    )
    middle = (col("group_size") + 1) / 2
    median = (
        value_at_rank("value", floor(middle)) + value_at_rank("value", ceil(middle))
    ) / 2
    num_documents = F.sum("copies")
    total_sales = cents_to_euros(F.sum("cents"))
    return ranks.groupBy(*group_cols).agg(
        num_documents.alias("num_documents"),
        total_sales.alias("total_sales"),
        (F.sum("num_lines") / num_documents).alias("avg_lines"),
        (total_sales / num_documents).alias("avg_value"),
        median.alias("median_value"),
        F.max("value").alias("max_value"),
    )


def find_product_pairs(lines: DataFrame, min_baskets: int = 5) -> DataFrame:
    """Find SKU pairs that co-occur in at least `min_baskets` orders, with confidence and lift.

    `lines` should come from stores that record orders, as point-of-sale documents are inferred.
    """
    basket = struct("store_id", "order_ref").alias("basket")
    items = stage_compressed(lines.select(basket, col("sku").alias("item")), "sold")
    with small_tasks(
        items.sparkSession, estimate_task_count(items.sparkSession, items.count())
    ):
        basket_items = stage(items.distinct(), "members")
        num_baskets = basket_items.select("basket").distinct().count()
    confidence = col("together") / col("count_a")
    return frequent_pairs(basket_items, min_baskets).select(
        col("item_a").alias("sku_a"),
        col("item_b").alias("sku_b"),
        col("together").alias("num_baskets"),
        col("count_a").alias("baskets_a"),
        col("count_b").alias("baskets_b"),
        confidence.alias("confidence"),
        (confidence * num_baskets / col("count_b")).alias("lift"),
    )


def find_frequent_itemsets(
    order_items: DataFrame,
    min_baskets: int = 20,
    min_support: Fraction = Fraction(1, 200),
) -> DataFrame:
    """Find all itemsets that meet both the `min_baskets` count and the `min_support` fraction.

    Infrequent products are pruned before baskets are built. At most (mean basket size / support)
    products are frequent, which bounds basket size regardless of an order's line count.
    """
    basket_items = stage(
        order_items.select("order_id", "product_id").distinct(), "members"
    )
    num_orders = basket_items.select("order_id").distinct().count()
    min_count = max(min_baskets, math.ceil(num_orders * min_support))
    frequent = (
        basket_items.groupBy("product_id").count().filter(col("count") >= min_count)
    )
    filtered = lookup_join(
        basket_items,
        stage(frequent),
        ["product_id"],
        spread_by=["order_id"],
        how="left_semi",
    )
    baskets = filtered.groupBy("order_id").agg(
        collect_list("product_id").alias("items")
    )
    return frequent_itemsets(baskets, min_count).select(
        array_join(col("items").cast("array<string>"), ",").alias("product_ids"),
        array_size("items").alias("set_size"),
        col("baskets").alias("num_baskets"),
        (col("baskets") / num_orders).alias("support"),
    )
