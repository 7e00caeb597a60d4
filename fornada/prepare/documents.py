"""Convert between relational orders, nested order documents and flat rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    collect_list,
    lit,
    sort_array,
    struct,
    transform,
)

from fornada.functions.codes import document_type_code
from fornada.functions.money import cents, cents_to_euros
from fornada.functions.text import full_name
from fornada.operators.joins import lookup_join
from fornada.operators.survivors import first_per_key
from fornada.plans.conform import ITEM_FIELDS, explode_items
from fornada.sources.catalog import Sources
from fornada.sources.schemas import ADDRESS_FIELDS

# Each document is a single row and a single JSON line, about 100 MB at this item count.
MAX_ITEMS = 1_000_000


def build_order_documents(sources: Sources, max_items: int = MAX_ITEMS) -> DataFrame:
    """Convert relational orders of known customers to the `order_documents` schema.

    Each order becomes one document. It embeds the customer with their earliest address, and the
    items whose product is in the catalogue, with materials from the master list. Raises ValueError
    before anything is written if a document would have more than `max_items` items.
    """
    orders = sources["shop_orders"].withColumnRenamed("id", "order_id")
    customers = _embedded_customers(sources)
    headers = lookup_join(
        orders, customers, ["customer_nif"], spread_by=["order_id"], how="inner"
    )

    source_items = sources["shop_order_items"]
    products = _embedded_products(sources)
    items = lookup_join(
        source_items, products, ["product_id"], spread_by=["id"], how="inner"
    )
    items = items.withColumn("cents", cents(col("product.price") * col("quantity")))
    _validate_item_counts(source_items, items, headers, max_items)
    return _select_document_columns(
        headers.join(_collect_order_items(items), "order_id", "left")
    )


def flatten_documents(documents: DataFrame) -> DataFrame:
    """Flatten documents to one row per item. An empty document yields a row with `item_no` -1."""
    with_counts = documents.withColumn("num_items", array_size("items"))
    return explode_items(with_counts, *ITEM_FIELDS, keep_empty=True).select(
        "doc_seq",
        coalesce("item_no", lit(-1)).alias("item_no"),
        "num_items",
        col("date").alias("order_date"),
        "document_type",
        "total",
        "customer.nif",
        col("customer.name").alias("customer_name"),
        "customer.email",
        *(f"customer.{name}" for name in ADDRESS_FIELDS),
        "item.sku",
        col("item.name").alias("product_name"),
        "item.price",
        "item.material",
        "item.qty",
    )


def _embedded_customers(sources: Sources) -> DataFrame:
    earliest_addresses = first_per_key(
        sources["shop_addresses"], ["customer_nif"], ["created_at", "id"]
    )
    customers = sources["shop_customers"].withColumn("customer_nif", col("nif"))
    name = full_name(col("first_name"), col("last_name")).alias("name")
    return customers.join(earliest_addresses, "customer_nif", "left").select(
        "customer_nif", struct("nif", name, "email", *ADDRESS_FIELDS).alias("customer")
    )


def _embedded_products(sources: Sources) -> DataFrame:
    materials = sources["master_products"].select("id", "material")
    return (
        sources["shop_products"]
        .join(materials, "id", "left")
        .select(
            col("id").alias("product_id"),
            struct("sku", "name", "price", "material").alias("product"),
        )
    )


def _validate_item_counts(
    source_items: DataFrame, items: DataFrame, headers: DataFrame, limit: int
) -> None:
    """Raise ValueError if a document would have more than `limit` items.

    Source items are cheap to count, so the joined items are counted only if those exceed the limit.
    """

    def find_oversized_orders(df: DataFrame) -> DataFrame:
        return df.groupBy("order_id").count().filter(col("count") > limit)

    if find_oversized_orders(source_items).isEmpty():
        return
    if (
        order := find_oversized_orders(items)
        .join(headers, "order_id", "left_semi")
        .first()
    ):
        raise ValueError(
            f"order {order[0]} has {order[1]} items; a document holds at most {limit}"
        )


def _collect_order_items(items: DataFrame) -> DataFrame:
    sorted_items = sort_array(
        collect_list(struct("id", "product", col("quantity").alias("qty")))
    )
    return items.groupBy("order_id").agg(
        transform(sorted_items, lambda item: item.dropFields("id")).alias("items"),
        F.sum("cents").alias("cents"),
    )


def _select_document_columns(orders: DataFrame) -> DataFrame:
    return orders.select(
        col("order_id").alias("doc_seq"),
        "customer",
        coalesce("items", array()).alias("items"),
        cents_to_euros(coalesce("cents", lit(0.0))).alias("total"),
        col("created_at").cast("date").cast("string").alias("date"),
        document_type_code(col("document_type_id")).alias("document_type"),
    )
