"""The date, customer, product, store and document type dimensions.

Customers and products can appear in several shops, and are deduplicated by `PRIORITY_COLUMNS`.
The highest-priority record is kept as is: its nulls are never filled from other records.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, day, lit, month, when, year

from fornada.functions.parsing import finite_or_null, iso_day
from fornada.functions.text import full_name, tag_email
from fornada.model import (
    DOCUMENT_STORE,
    DOCUMENT_TYPES,
    RELATIONAL_STORE,
    STORE_IDS,
    STORES,
    TILL_STORE,
)
from fornada.operators.frames import (
    constant_table,
    select_with_pushdown_barrier,
    union_all,
)
from fornada.operators.joins import anti_join
from fornada.operators.numbering import number_rows, window_row_number
from fornada.operators.sieve import prefilter_by_keys
from fornada.operators.survivors import first_per_key
from fornada.plans.conform import explode_items, cast_till_rows
from fornada.sources.catalog import Sources

# Prefer the lowest store id, then the earliest row in that store, then the row's earliest item.
PRIORITY_COLUMNS = ("source_store", "source_seq", "item_no")

CUSTOMER_COLUMNS = (
    "id",
    "nif",
    "name",
    "email",
    "phone",
    "registered_at",
    "source_store",
)
PRODUCT_COLUMNS = (
    "id",
    "sku",
    "name",
    "description",
    "price",
    "material",
    "source_store",
)


def store_dimension(spark: SparkSession) -> DataFrame:
    return constant_table(spark, "id int, name string, location string", STORES)


def document_type_dimension(spark: SparkSession) -> DataFrame:
    return constant_table(
        spark, "id int, name string", [row[:2] for row in DOCUMENT_TYPES]
    )


def sale_days(sources: Sources) -> DataFrame:
    """Return the distinct sale dates across all sources, including those of rejected lines."""
    documents = sources["order_documents"]
    till_rows = sources["till_rows"]
    date_strings = documents.select("date").union(till_rows.select("sale_date"))
    parsed_dates = select_with_pushdown_barrier(
        date_strings.distinct(), iso_day(col("date")).alias("sale_date")
    )
    order_dates = sources["shop_orders"].select(
        col("created_at").cast("date").alias("sale_date")
    )
    return order_dates.unionByName(parsed_dates).dropna().distinct()


def date_dimension(days: DataFrame, first_id: int = 1) -> DataFrame:
    """Assign surrogate keys to distinct dates in calendar order and add year, month and day."""
    return days.select(
        (window_row_number("sale_date").cast("bigint") + (first_id - 1)).alias("id"),
        "sale_date",
        year("sale_date").alias("year"),
        month("sale_date").alias("month"),
        day("sale_date").alias("day"),
    )


def deduplicate_by_priority(records: DataFrame, key: str) -> DataFrame:
    """Keep the highest-priority record per key, for callers that need all keys and columns.

    Every sale repeats a record, so each task would shuffle its own copy of the string columns.
    The top priority per key is therefore computed first, from key and priority columns alone, and
    used to filter out most duplicates before the shuffle.
    """
    store = col("source_store")
    source_seq = col("source_seq")
    min_seq_per_store = [
        F.min(when(store == store_id, source_seq)) for store_id in STORE_IDS
    ]
    top_priority = records.groupBy(key).agg(
        F.min(store).alias("source_store"),
        coalesce(*min_seq_per_store).alias("source_seq"),
    )
    skip_prefilter = (store == RELATIONAL_STORE) | source_seq.isNull()
    prefiltered = prefilter_by_keys(
        records.filter(~skip_prefilter),
        top_priority.filter(~skip_prefilter),
        [key, "source_seq"],
    )
    return first_per_key(
        records.filter(skip_prefilter).union(prefiltered), [key], PRIORITY_COLUMNS
    )


def customer_records(sources: Sources) -> DataFrame:
    """Return all customer records that have a NIF."""
    return union_all([registered_customer_records(sources), buyer_records(sources)])


def registered_customer_records(sources: Sources) -> DataFrame:
    """Return the relational shop's customers, the only ones with a phone and registration time."""
    return sources["shop_customers"].select(
        "nif",
        full_name(col("first_name"), col("last_name")).alias("name"),
        "email",
        "phone",
        "registered_at",
        *_origin(RELATIONAL_STORE, "nif"),
    )


def buyer_records(sources: Sources) -> DataFrame:
    """Extract one customer record from each order document and till row that has a NIF."""
    document_records = sources["order_documents"].select(
        "customer.nif",
        "customer.name",
        "customer.email",
        *_origin(DOCUMENT_STORE, "doc_seq"),
    )
    till_records = cast_till_rows(sources["till_rows"]).select(
        "nif",
        col("customer_name").alias("name"),
        col("customer_email").alias("email"),
        *_origin(TILL_STORE, "line_no"),
    )
    return document_records.unionByName(till_records).filter(col("nif").isNotNull())


def master_customer_records(master: DataFrame) -> DataFrame:
    """Convert the master list, the till's only source of customers, into till customer records."""
    name = concat_ws(" ", "first_name", "last_name").alias("name")
    registered_at = lit(None).cast("timestamp_ntz").alias("registered_at")
    return master.select(
        "nif", name, "email", "phone", registered_at, *_origin(TILL_STORE, "nif")
    )


def deduplicate_customers(sources: Sources) -> DataFrame:
    return first_per_key(customer_records(sources), ["nif"], PRIORITY_COLUMNS)


def disambiguate_emails(
    customers: DataFrame, stored: DataFrame | None = None
) -> DataFrame:
    """Tag duplicate emails with the customer's NIF, except for the highest-priority customer.

    Emails are compared exactly; null and empty ones are unchanged. `stored` customers take
    priority over all of `customers`. The join is on email and NIF, so a placeholder email does not
    become a hot key. `customers` is read twice, so it should be staged.
    """
    with_email = customers.filter(col("email") != "").select(
        "email", "nif", *PRIORITY_COLUMNS
    )
    email_owners = first_per_key(with_email, ["email"], PRIORITY_COLUMNS)
    if stored is not None:
        email_owners = anti_join(email_owners, stored, ["email"])
    email_owners = email_owners.select("email", "nif", lit(True).alias("_keeps"))
    is_duplicate = (col("email") != "") & col("_keeps").isNull()
    email = when(is_duplicate, tag_email(col("email"), col("nif"))).otherwise(
        col("email")
    )
    joined = customers.join(email_owners, ["email", "nif"], "left")
    return joined.withColumn("email", email).select(*customers.columns)


def customer_dimension(
    deduplicated: DataFrame,
    load_time: datetime,
    first_id: int = 1,
    stored: DataFrame | None = None,
) -> DataFrame:
    """Assign customer surrogate keys by priority, defaulting `registered_at` to `load_time`."""
    customers = disambiguate_emails(
        number_rows(deduplicated, PRIORITY_COLUMNS, start=first_id), stored
    )
    registered_at = coalesce("registered_at", timestamp_ntz_literal(load_time))
    return customers.withColumn("registered_at", registered_at).select(
        *CUSTOMER_COLUMNS
    )


def product_records(sources: Sources) -> DataFrame:
    """Return all product records that have a SKU.

    Descriptions come only from the catalogue, and materials only from order documents.
    """
    shop_records = sources["shop_products"].select(
        "sku", "name", "description", "price", *_origin(RELATIONAL_STORE, "id")
    )
    till_records = cast_till_rows(sources["till_rows"]).select(
        "sku",
        col("product_name").alias("name"),
        col("unit_price").alias("price"),
        *_origin(TILL_STORE, "line_no"),
    )
    records = union_all(
        [shop_records, embedded_products(sources["order_documents"]), till_records]
    )
    return records.filter(col("sku") != "").withColumn(
        "price", finite_or_null(col("price"))
    )


def embedded_products(documents: DataFrame) -> DataFrame:
    """Extract a product record from each document item that has a SKU."""
    items = explode_items(documents, "sku", "name", "price", "material")
    records = items.select(
        "item.*", *_origin(DOCUMENT_STORE, "doc_seq", col("item_no"))
    )
    return records.filter(col("sku") != "")


def master_product_records(master: DataFrame) -> DataFrame:
    """Return the first master list row for each SKU as a till product record."""
    records = master.select("*", *_origin(TILL_STORE, "id")).drop("id")
    return first_per_key(
        records.withColumn("price", finite_or_null(col("price"))),
        ["sku"],
        PRIORITY_COLUMNS,
    )


def winning_products(sources: Sources) -> DataFrame:
    return deduplicate_by_priority(product_records(sources), "sku")


def products_in_one_pass(sources: Sources) -> DataFrame:
    """Compute `winning_products` in one pass, for callers that read only some SKUs or columns."""
    return first_per_key(product_records(sources), ["sku"], PRIORITY_COLUMNS)


def product_dimension(deduplicated: DataFrame, first_id: int = 1) -> DataFrame:
    """Assign product surrogate keys by priority."""
    return number_rows(deduplicated, PRIORITY_COLUMNS, start=first_id).select(
        *PRODUCT_COLUMNS
    )


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return a `timestamp_ntz` literal, unaffected by the session time zone."""
    return lit(timestamp.isoformat(sep=" ")).cast("timestamp_ntz")


def _origin(store: int, sequence_col: str, item_no: Column | int = 0) -> list[Column]:
    values = (lit(store), col(sequence_col), lit(item_no))
    return [value.alias(name) for value, name in zip(values, PRIORITY_COLUMNS)]
