"""Precomputed summaries: an exact cube of subtotals, and sketches that trade accuracy for size."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    when,
    year,
)

from fornada.functions.money import cents_to_euros, sum_sales_cents
from fornada.functions.periods import period_label, period_start
from fornada.operators.frames import sum_columns
from fornada.plans.star import document_values
from fornada.session import small_tasks, estimate_task_count
from fornada.storage.scratch import stage_compressed

CUBE_AXES = ("store_id", "document_type_id", "sale_year")
ALL_MEMBERS = 0

# 2^14 registers take 8 KB and have a standard error of 0.8%.
_HLL_BITS = 14
# A quantile's relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000
# Sketch counters per product that could qualify. Bounds the count error at 5% of the threshold.
_COUNTERS_PER_PRODUCT = 45
_MAX_COUNTERS = 1_000_000
_MERGE_GROUPS = 256


def subtotal_cube(facts: DataFrame) -> DataFrame:
    """Compute sales and exact distinct counts for every combination of `CUBE_AXES`; 0 means all.

    One pass pre-aggregates the facts by (cell, customer) and by (cell, product), and only those
    rows are expanded eightfold. Additive measures are summed from the customer rows: a document
    belongs to one customer and one cell, so document counts are additive like line counts. Both
    steps hold their groups in memory, so their task counts are derived from row counts.
    """
    document_keys = [*CUBE_AXES, "nif", "sale_date", "order_ref"]
    product_keys = [*CUBE_AXES, "sku"]
    spark = facts.sparkSession
    sales = facts.withColumn("sale_year", year("sale_date"))
    sales = stage_compressed(
        sales.select(*document_keys, "sku", "total_amount"), "facts"
    )
    partial_totals = sales.groupingSets(
        [document_keys, product_keys], *document_keys, "sku"
    ).agg(
        sum_sales_cents(), count("*").alias("num_lines"), lit(1).alias("num_documents")
    )
    sum_exprs = sum_columns("cents", "num_lines", "num_documents")
    with small_tasks(spark, estimate_task_count(spark, sales.count())):
        members = stage_compressed(
            partial_totals.groupBy(*CUBE_AXES, "nif", "sku").agg(*sum_exprs)
        )
    # Partition by customer and product so that aggregating the expanded rows needs no shuffle.
    # Aggregation merges about half of the eight copies, hence the factor of 4.
    expanded = members.repartition(
        estimate_task_count(spark, 4 * members.count()), "nif", "sku"
    )
    for axis in CUBE_AXES:
        expanded = expanded.withColumn(axis, explode(array(axis, lit(ALL_MEMBERS))))
    distinct_members = expanded.groupBy(*CUBE_AXES, "nif", "sku").agg(*sum_exprs)

    def sum_customer_rows(column: str) -> Column:
        return F.sum(when(col("nif").isNotNull(), col(column))).alias(column)

    return distinct_members.groupBy(*CUBE_AXES).agg(
        cents_to_euros(sum_customer_rows("cents")).alias("total_sales"),
        sum_customer_rows("num_lines"),
        sum_customer_rows("num_documents"),
        count("nif").alias("num_customers"),
        count("sku").alias("num_products"),
    )


def monthly_sketches(facts: DataFrame) -> DataFrame:
    """Compute line counts and HyperLogLog sketches of NIFs and SKUs per store and month."""
    return facts.groupBy(
        "store_id", period_start(col("sale_date"), "month").alias("month")
    ).agg(
        count("*").alias("num_lines"),
        hll_sketch_agg("nif", _HLL_BITS).alias("customers"),
        hll_sketch_agg("sku", _HLL_BITS).alias("products"),
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers and products per store by month, year and 'all' periods.

    Store 0 represents all stores.
    """
    month = col("month")
    periods = array(
        period_label(month, "month"), period_label(month, "year"), lit("all")
    )
    expanded = sketches.withColumn("period", explode(periods))
    expanded = expanded.withColumn(
        "store_id", explode(array("store_id", lit(ALL_MEMBERS)))
    )
    return expanded.groupBy("store_id", "period").agg(
        F.sum("num_lines").alias("num_lines"),
        hll_sketch_estimate(hll_union_agg("customers")).alias("approx_customers"),
        hll_sketch_estimate(hll_union_agg("products")).alias("approx_products"),
    )


def document_quantiles(facts: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of document value per store and year."""
    percentiles = (50, 90, 99)
    quantiles = percentile_approx(
        cents_to_euros("cents"), [p / 100 for p in percentiles], _QUANTILE_ACCURACY
    )
    grouped = document_values(facts).groupBy(
        "store_id", year("sale_date").alias("sale_year")
    )
    return grouped.agg(
        count("*").alias("num_documents"),
        *(
            quantiles[index].alias(f"p{percentile}")
            for index, percentile in enumerate(percentiles)
        ),
    )


def frequent_products(facts: DataFrame, min_share: float = 0.0045) -> DataFrame:
    """Find SKUs on roughly `min_share` or more of a store's lines, with estimated line counts.

    Each task shuffles one frequent-items sketch per store instead of a row per SKU. Sketches are
    merged in two stages, so no single task receives a sketch from every other task.
    """
    num_counters = math.ceil(_COUNTERS_PER_PRODUCT / min_share)
    if num_counters > _MAX_COUNTERS:
        raise ValueError(
            f"Spark's sketches cannot resolve a share of {min_share}; count exactly"
        )
    partial_sketches = facts.groupBy(
        "store_id", spark_partition_id() % _MERGE_GROUPS
    ).agg(
        expr(f"approx_top_k_accumulate(sku, {num_counters})").alias("sketch"),
        count("*").alias("lines"),
    )
    combine_sql = f"approx_top_k_combine(sketch, {num_counters})"
    top_k = math.ceil(2 / min_share)
    stores = partial_sketches.groupBy("store_id").agg(
        expr(f"approx_top_k_estimate({combine_sql}, {top_k})").alias("top"),
        F.sum("lines").alias("store_lines"),
    )
    candidates = stores.select(
        "store_id", inline("top").alias("sku", "approx_lines"), "store_lines"
    )
    return candidates.filter(col("approx_lines") >= col("store_lines") * min_share)
