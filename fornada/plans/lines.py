"""Sale lines: the three shops' sales in a common schema, and their validation rules.

A source line is an order item, an element of an order document's items, or a till row. It has the
columns in `LINE_COLUMNS`, with null for missing or unparseable values. `with_raw` adds the
original record as JSON, for the quarantine.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, to_json, when
from pyspark.sql.types import StructType

from fornada.functions.codes import document_type_id
from fornada.functions.parsing import is_finite, iso_day
from fornada.model import (
    DOCUMENT_KEY,
    DOCUMENT_STORE,
    DOCUMENT_TYPES,
    RECEIPT,
    RELATIONAL_STORE,
    STORE_IDS,
    TILL_STORE,
)
from fornada.operators.frames import all_of, select_with_pushdown_barrier, union_all
from fornada.operators.joins import HotKeySample, lookup_join
from fornada.plans.conform import ITEM_FIELDS, explode_items, cast_till_rows
from fornada.sources.catalog import Sources

LINE_COLUMNS = (
    "store_id",
    "order_ref",
    "line_ref",
    "sale_date",
    "nif",
    "sku",
    "document_type_id",
    "quantity",
    "unit_price",
)
# Identifies a line in its source, whether it is accepted or rejected.
SOURCE_KEY = ("store_id", "source_id", "item_no")

# The till has no order numbers. Its lines use this placeholder order_ref until they are grouped.
NO_ORDER = 0
_QUANTITY_RANGE = (-32768, 32767)


def relational_lines(sources: Sources, with_raw: bool = False) -> DataFrame:
    """Join order items to their order's date, customer and type and the current catalogue price."""
    customers = sources["shop_customers"].select(
        col("nif").alias("customer_nif"), "nif"
    )
    orders = sources["shop_orders"].withColumnRenamed("id", "order_id")
    orders = lookup_join(orders, customers, ["customer_nif"], spread_by=["order_id"])
    products = sources["shop_products"].select(
        col("id").alias("product_id"), "sku", "price"
    )
    items = sources["shop_order_items"]
    sample = HotKeySample(items, ["order_id"], ["product_id"])
    lines = lookup_join(
        items, orders, ["order_id"], spread_by=["id"], sample_from=sample
    )
    lines = lookup_join(
        lines, products, ["product_id"], spread_by=["id"], sample_from=sample
    )
    return item_lines(lines, items.columns, with_raw)


def item_lines(
    joined: DataFrame, own: Sequence[str], with_raw: bool, *keep: str
) -> DataFrame:
    """Project order items, already joined to orders and products, to the sale line schema.

    `own` lists the columns of the order item table itself.
    """
    raw = struct(*own, "created_at", "customer_nif", "document_type_id", "sku", "price")
    return joined.select(
        *keep,
        lit(RELATIONAL_STORE).alias("store_id"),
        col("order_id").alias("order_ref"),
        col("id").alias("line_ref"),
        col("created_at").cast("date").alias("sale_date"),
        "nif",
        "sku",
        "document_type_id",
        "quantity",
        col("price").alias("unit_price"),
        raw.alias("raw"),
    ).transform(_raw_if_rejected, with_raw, *keep)


def document_lines(sources: Sources, with_raw: bool = False) -> DataFrame:
    """Explode order documents into lines at the price charged; `line_ref` is the item position."""
    documents = sources["order_documents"].withColumns(
        {
            "sale_date": iso_day(col("date")),
            "document_type_id": document_type_id(col("document_type")),
        }
    )
    items = explode_items(
        documents, *(ITEM_FIELDS if with_raw else ("sku", "price", "qty"))
    )
    return items.select(
        lit(DOCUMENT_STORE).alias("store_id"),
        col("doc_seq").alias("order_ref"),
        col("item_no").cast("bigint").alias("line_ref"),
        "sale_date",
        "customer.nif",
        "item.sku",
        "document_type_id",
        col("item.qty").alias("quantity"),
        col("item.price").alias("unit_price"),
        struct("date", "document_type", "customer", "item").alias("raw"),
    ).transform(_raw_if_rejected, with_raw)


def till_lines(sources: Sources, with_raw: bool = False) -> DataFrame:
    """Parse till rows into receipt lines at their recorded price.

    See `headers_from_lines` for how they are grouped into receipts.
    """
    raw = struct("*") if with_raw else lit(None)
    rows = cast_till_rows(sources["till_rows"].withColumn("raw", raw), "raw")
    parsed = select_with_pushdown_barrier(
        rows, "line_no", "sale_date", "nif", "sku", "quantity", "unit_price", "raw"
    )
    return parsed.withColumns(
        {
            "store_id": lit(TILL_STORE),
            "order_ref": lit(NO_ORDER).cast("bigint"),
            "line_ref": col("line_no"),
            "document_type_id": lit(RECEIPT),
        }
    ).transform(_raw_if_rejected, with_raw)


_LINES_BY_STORE = {
    RELATIONAL_STORE: relational_lines,
    DOCUMENT_STORE: document_lines,
    TILL_STORE: till_lines,
}


def source_lines(
    sources: Sources, stores: Sequence[int] = STORE_IDS, with_raw: bool = False
) -> DataFrame:
    """Union the lines of the given stores, without deduplicating."""
    return union_all(
        _LINES_BY_STORE[store_id](sources, with_raw) for store_id in stores
    )


def accepted(lines: DataFrame, *keep: str) -> DataFrame:
    """Return the lines that pass validation, with `total_amount` and the columns in `keep`."""
    int_casts = {
        name: col(name).try_cast("int") for name in ("document_type_id", "quantity")
    }
    valid_lines = lines.filter(all_of(_validation_rules().values())).withColumns(
        int_casts
    )
    amount = col("quantity") * col("unit_price")
    return valid_lines.select(*keep, *LINE_COLUMNS, amount.alias("total_amount"))


def accepted_schema() -> StructType:
    """Return the schema of `accepted` lines."""
    return StructType.fromDDL(
        "store_id int, order_ref bigint, line_ref bigint, sale_date date, nif bigint, sku string, "
        "document_type_id int, quantity int, unit_price double, total_amount double"
    )


def rejected(lines: DataFrame) -> DataFrame:
    """Return quarantine rows (source key, reason, date, raw record) for lines read `with_raw`."""
    validated = with_source_key(lines).withColumn("reason", rejection_reason())
    return validated.filter(col("reason").isNotNull()).select(
        *SOURCE_KEY, "reason", "sale_date", "raw"
    )


def rejected_from_numbered(numbered: DataFrame) -> DataFrame:
    """Return quarantine rows from materialized lines in which rejected lines were sorted last.

    Only rejected lines have a non-null `raw`, so the filter lets Parquet skip the accepted pages.
    """
    return rejected(numbered.filter(col("raw").isNotNull()))


def rejection_reason() -> Column:
    """Return the name of the first validation rule a line fails, or null if it is accepted."""
    return coalesce(
        *(
            when(rule, None).otherwise(name)
            for name, rule in _validation_rules().items()
        )
    )


def with_source_key(lines: DataFrame) -> DataFrame:
    """Add `source_id` and `item_no` to lines or facts."""
    is_document_store = col("store_id") == DOCUMENT_STORE
    return lines.withColumns(
        {
            "source_id": when(is_document_store, col("order_ref")).otherwise(
                col("line_ref")
            ),
            "item_no": when(is_document_store, col("line_ref"))
            .otherwise(0)
            .cast("int"),
        }
    )


def headers_from_lines(lines: DataFrame) -> DataFrame:
    """Aggregate accepted lines to one row per document, with `DOCUMENT_KEY` and `document_ref`.

    `document_ref` becomes the `order_ref` of the document's facts. Till lines with the same customer
    and date form one document, even if not adjacent, identified by their lowest `line_ref`.
    """
    ref = when(col("store_id") == TILL_STORE, col("line_ref")).otherwise(
        col("order_ref")
    )
    return lines.groupBy(*DOCUMENT_KEY).agg(F.min(ref).alias("document_ref"))


def group_into_documents(lines: DataFrame) -> DataFrame:
    """Set each accepted line's `order_ref` to its document's `document_ref`."""
    joined = lookup_join(
        lines, headers_from_lines(lines), DOCUMENT_KEY, spread_by=["line_ref"]
    )
    return joined.withColumn("order_ref", col("document_ref")).select(*lines.columns)


def _validation_rules() -> dict[str, Column]:
    """Return the conditions a line must meet to become a fact, in failure reporting order."""
    return {
        "date": col("sale_date").isNotNull(),
        "customer": col("nif").isNotNull(),
        "product": col("sku") != "",
        "document_type": col("document_type_id").isin(
            [row[0] for row in DOCUMENT_TYPES]
        ),
        "quantity": col("quantity").between(*_QUANTITY_RANGE),
        "price": is_finite(col("unit_price")),
    }


def _raw_if_rejected(lines: DataFrame, with_raw: bool, *keep: str) -> DataFrame:
    """Keep `raw` on rejected lines only, so that accepted ones stay narrow."""
    if not with_raw:
        return lines.select(*keep, *LINE_COLUMNS)
    raw = when(rejection_reason().isNotNull(), to_json("raw"))
    return lines.select(*keep, *LINE_COLUMNS, raw.alias("raw"))
