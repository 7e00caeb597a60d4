"""The standard sales reports.

`total_sales` is in euros, rounded to the cent. A transaction is a sale line, not a document.
`sort_no` is a row's position in the report, so the order can be restored after a write. Members
and periods without sales are omitted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, try_divide

from fornada.functions.money import cents_to_euros, sum_sales_cents, round_cents
from fornada.functions.periods import period_label
from fornada.functions.text import mask_email
from fornada.model import PRODUCTS
from fornada.olap.cube import Cube, aggregate_totals
from fornada.operators.numbering import window_row_number

TOP_N_CHOICES = range(5, 51)
DEFAULT_TOP_N = 10


def by_store(cube: Cube) -> DataFrame:
    """Return sales and transaction counts per store, largest first."""
    return rank_report_rows(
        cube.per_row("store"),
        [total_sales().desc(), "store_id"],
        "name",
        "location",
        total_sales(),
        _transaction_count(),
    )


def by_document_type(cube: Cube) -> DataFrame:
    """Return sales, transaction counts and share of sales per document type, largest first."""
    amount = round_cents(col("cents"))
    share = try_divide(amount, F.sum(amount).over(Window.partitionBy()))
    return rank_report_rows(
        cube.per_row("document_type"),
        [total_sales().desc(), "document_type_id"],
        "name",
        total_sales(),
        _transaction_count(),
        share.alias("share"),
    )


def top_n_products(cube: Cube, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Return the top `n` SKUs by sales. `avg_price` is a per-line mean, unweighted by quantity."""
    validate_top_n(n)
    totals = (
        cube.facts()
        .groupBy("sku")
        .agg(
            sum_sales_cents(),
            F.sum("quantity").alias("total_quantity"),
            avg("unit_price").alias("avg_price"),
        )
    )
    order_by = [total_sales().desc(), "sku"]
    # Collect the top SKUs first so that only their product records need to be read.
    top_skus = totals.orderBy(*order_by).limit(n).toArrow()
    products = cube.star.dimension(PRODUCTS).filter(
        col("sku").isin(top_skus["sku"].to_pylist())
    )
    return rank_report_rows(
        products.join(broadcast(totals.sparkSession.createDataFrame(top_skus)), "sku"),
        order_by,
        "name",
        "sku",
        "material",
        total_sales(),
        "total_quantity",
        "avg_price",
    )


def top_n_customers(cube: Cube, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Return the top `n` customers by spend, grouped by name and email before masking emails."""
    validate_top_n(n)
    customers = aggregate_totals(
        cube.per_row("customer"), "name", col("email").alias("full_email")
    )
    order_by = [total_sales().desc(), "full_email", "name"]
    return rank_report_rows(
        customers.orderBy(*order_by).limit(n),
        order_by,
        "name",
        mask_email(col("full_email")).alias("email"),
        total_sales(),
        _transaction_count(),
        _average_transaction(),
    )


def by_period(cube: Cube, grain: str) -> DataFrame:
    """Return the sales series by day, month, quarter or year, in chronological order."""
    return rank_report_rows(
        cube.totals(grain),
        [grain],
        period_label(col(grain), grain).alias("period"),
        total_sales(),
        _transaction_count(),
        _average_transaction(),
    )


def validate_top_n(n: int) -> None:
    if n not in TOP_N_CHOICES:
        raise ValueError(
            f"n must lie between {TOP_N_CHOICES[0]} and {TOP_N_CHOICES[-1]}, not {n}"
        )


def total_sales() -> Column:
    return cents_to_euros("cents").alias("total_sales")


def rank_report_rows(
    df: DataFrame, order_by: list[Column | str], *columns: Column | str
) -> DataFrame:
    """Select the report columns, add a `sort_no` row number and sort by it.

    `df` must be small, with its row count bounded by a calendar, a fixed list or a limit.
    """
    return df.select(window_row_number(*order_by).alias("sort_no"), *columns).orderBy(
        "sort_no"
    )


def _transaction_count() -> Column:
    return col("num_lines").alias("num_transactions")


def _average_transaction() -> Column:
    return (cents_to_euros("cents") / col("num_lines")).alias("avg_transaction_value")
