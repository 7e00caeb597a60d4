"""Typed, flattened and date-filtered views of the sources."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_zip, col, posexplode, posexplode_outer

from fornada.functions.parsing import iso_day, leading_decimal, leading_integer
from fornada.functions.text import empty_to_null, null_to_empty
from fornada.model import DateRange
from fornada.sources.catalog import Sources

ITEM_FIELDS = ("sku", "name", "price", "material", "qty")


def filter_by_sale_date(sources: Sources, date_range: DateRange) -> Sources:
    """Filter orders, documents and till rows to those with a valid date in `date_range`."""
    conditions = {
        "shop_orders": date_range.holds(col("created_at").cast("date")),
        "order_documents": date_range.holds_text(col("date")),
        "till_rows": date_range.holds_text(col("sale_date")),
    }
    return sources.using(
        **{
            name: sources[name].filter(condition)
            for name, condition in conditions.items()
        }
    )


def cast_till_rows(till_rows: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Parse the till's string columns into typed values, keeping `passthrough_cols` unchanged.

    Unparseable numbers and dates become null, as do empty SKUs. CSV cannot distinguish null from
    an empty string, so null names and emails become empty strings.
    """
    text_cols = ("product_name", "customer_name", "customer_email")
    return till_rows.select(
        "line_no",
        iso_day(col("sale_date")).alias("sale_date"),
        leading_integer(col("customer_nif")).alias("nif"),
        empty_to_null(col("product_sku")).alias("sku"),
        leading_integer(col("product_qty")).alias("quantity"),
        leading_decimal(col("product_unit_price")).alias("unit_price"),
        *(null_to_empty(col(name)).alias(name) for name in text_cols),
        *passthrough_cols,
    )


def explode_items(
    documents: DataFrame, *fields: str, keep_empty: bool = False
) -> DataFrame:
    """Explode `items`, including null elements, into a 0-based `item_no` and an `item` struct.

    Only the requested `ITEM_FIELDS` are extracted. Spark cannot prune nested fields through an
    explode, so they are selected first. With `keep_empty`, a document without items yields one row
    with null item columns.
    """
    paths = {
        name: "items.qty" if name == "qty" else f"items.product.{name}"
        for name in fields
    }
    items = arrays_zip(*(col(path).alias(name) for name, path in paths.items()))
    explode = posexplode_outer if keep_empty else posexplode
    return documents.select("*", explode(items).alias("item_no", "item")).drop("items")
