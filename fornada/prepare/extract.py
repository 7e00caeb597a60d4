"""Extract the relational shop's orders in id ranges that succeed or fail independently."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from fornada.functions.money import cents, cents_to_euros
from fornada.functions.parsing import finite_or_null
from fornada.operators.frames import get_min_max, union_all
from fornada.operators.joins import lookup_join, anti_join
from fornada.session import run_concurrently
from fornada.sources.catalog import Sources
from fornada.storage.warehouse import Draft, Release, Table, Warehouse

ORDER_EXTRACT = "order_extract"
_ORDER_HEADER_COLUMNS = ("order_id", "created_at", "customer_nif", "document_type_id")


def extract_orders(sources: Sources, warehouse: Warehouse, num_ranges: int) -> Release:
    """Publish `ORDER_EXTRACT`: one row per order item, plus one per order with no items.

    Each id range runs as a separate Spark job and is checkpointed on completion. If one fails,
    this raises and publishes nothing, and the next call extracts only the missing ranges.
    """
    draft = Draft(warehouse, {"job": ORDER_EXTRACT, "sources": sources.fingerprint()})

    def extract_range(first: int, last: int) -> Table:
        return draft.step(
            f"orders_{first}_to_{last}",
            lambda: warehouse.write(
                ORDER_EXTRACT, orders_with_items(sources, first, last)
            ),
        )

    min_id, max_id = get_min_max(sources["shop_orders"], "id")
    ranges = split_id_range(min_id or 0, max_id or 0, num_ranges)
    parts = run_concurrently(
        sources.spark, *(partial(extract_range, *bounds) for bounds in ranges)
    )
    combined = replace(
        parts[0], folders=[folder for part in parts for folder in part.folders]
    )
    return draft.base.followed_by([combined]).publish()


def split_id_range(low: int, high: int, count: int) -> list[tuple[int, int]]:
    """Split `low` through `high` into at most `count` non-overlapping, inclusive ranges."""
    if count < 1:
        raise ValueError("an extract needs at least one range")
    width = (high - low) // count + 1
    return [
        (first, min(first + width - 1, high)) for first in range(low, high + 1, width)
    ]


def orders_with_items(sources: Sources, first: int, last: int) -> DataFrame:
    """Return the orders in an id range with their items' SKU, catalogue price and quantity."""
    in_range = col("order_id").between(first, last)
    orders = sources["shop_orders"].withColumnRenamed("id", "order_id").filter(in_range)
    items = (
        sources["shop_order_items"].withColumnRenamed("id", "item_id").filter(in_range)
    )
    products = sources["shop_products"].select(
        col("id").alias("product_id"), "sku", "price"
    )
    lines = lookup_join(items, orders, ["order_id"], spread_by=["item_id"], how="inner")
    lines = lookup_join(
        lines, products, ["product_id"], spread_by=["item_id"], sample_from=items
    )
    return union_all([lines, anti_join(orders, items, ["order_id"])]).select(
        *_ORDER_HEADER_COLUMNS, "item_id", "sku", "price", "quantity"
    )


def order_totals(order_extract: DataFrame) -> DataFrame:
    """Aggregate the extract by order. Items without a valid price add to the counts only."""
    total_cents = F.sum(cents(col("quantity") * finite_or_null(col("price"))))
    return order_extract.groupBy(*_ORDER_HEADER_COLUMNS).agg(
        F.count("item_id").alias("num_items"),
        coalesce(F.sum("quantity"), lit(0)).alias("total_quantity"),
        cents_to_euros(coalesce(total_cents, lit(0.0))).alias("order_total"),
    )
