"""Product analytics: sales rankings, ABC classification and price variance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    desc,
    greatest,
    lit,
    when,
)

from fornada.functions.money import cents, cents_to_euros, sum_sales_cents, round_cents
from fornada.functions.periods import period_start
from fornada.operators.joins import lookup_join
from fornada.operators.numbering import number_within_groups, running_totals


def rank_monthly_top_products(
    facts: DataFrame, products: DataFrame, n: int = 10
) -> DataFrame:
    """Return the top `n` SKUs by sales per store and month, with their prior-month overall rank."""
    month = period_start(col("sale_date"), "month").alias("month_start")
    totals = facts.groupBy("store_id", month, "sku").agg(sum_sales_cents())
    totals = totals.withColumn("total_sales", cents_to_euros("cents")).drop("cents")
    group_cols = ["store_id", "month_start"]
    ranked = number_within_groups(
        totals, group_cols, [desc("total_sales"), "sku"], "sort_no"
    )
    previous_ranks = ranked.select(
        "store_id",
        add_months("month_start", 1).alias("month_start"),
        "sku",
        col("sort_no").alias("previous_sort_no"),
    )
    top_n = ranked.filter(col("sort_no") <= n).join(
        previous_ranks, [*group_cols, "sku"], "left"
    )
    return top_n.join(products.select("sku", "name"), "sku").select(
        *group_cols,
        col("sort_no").cast("int"),
        "sku",
        "name",
        "total_sales",
        "previous_sort_no",
    )


def classify_products_abc(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Rank all products by sales and classify each by the revenue share of those ranked above it.

    Class A is below 80%, B below 95%, and C the remainder. Class N has zero or negative sales.
    """
    sales = facts.groupBy("sku").agg(sum_sales_cents())
    amount = round_cents(coalesce("cents", lit(0.0)))
    totals = (
        products.select("sku").join(sales, "sku", "left").withColumn("cents", amount)
    )
    revenue = greatest("cents", lit(0.0))
    ranked = running_totals(
        totals, [desc("cents"), "sku"], sort_no=lit(1), through=revenue
    )

    total_revenue = lit(ranked.agg(F.sum(revenue)).first()[0])
    preceding_revenue = col("through") - col("cents")
    has_revenue = col("cents") > 0
    # Multiplying whole cents by small integers is exact, so boundary values classify correctly.
    abc_class = (
        when(~has_revenue, "N")
        .when(preceding_revenue * 5 < total_revenue * 4, "A")
        .when(preceding_revenue * 20 < total_revenue * 19, "B")
        .otherwise("C")
    )
    return ranked.select(
        "sort_no",
        "sku",
        cents_to_euros("cents").alias("total_sales"),
        when(has_revenue, col("through") / total_revenue).alias("cumulative_share"),
        abc_class.alias("abc_class"),
    )


def compute_price_deviations(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Compute the price range and revenue impact of list price deviations per SKU and store."""
    by_price = facts.groupBy("sku", "store_id", "unit_price").agg(
        sum_sales_cents(),
        count("*").alias("lines"),
        F.sum("quantity").alias("quantity"),
    )
    list_prices = products.select("sku", col("price").alias("list_price"))
    joined = lookup_join(
        by_price, list_prices, ["sku"], spread_by=["unit_price"], costly=True
    )
    unit_price = col("unit_price")
    list_price = col("list_price")
    price_effect = col("quantity") * (cents(unit_price) - cents(list_price))
    return joined.groupBy("sku", "store_id", "list_price").agg(
        F.sum("lines").alias("num_lines"),
        cents_to_euros(F.sum("cents")).alias("total_sales"),
        F.min(unit_price).alias("min_price"),
        F.max(unit_price).alias("max_price"),
        F.sum(col("lines") * (unit_price != list_price).cast("int")).alias(
            "off_price_lines"
        ),
        cents_to_euros(F.sum(price_effect)).alias("price_effect"),
    )
