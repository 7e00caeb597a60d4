"""Resolve customer and product keys for till sales that identify them only in free text."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from fornada.functions.text import match_key
from fornada.operators.joins import lookup_join
from fornada.operators.near_match import nearest_within_one_edit
from fornada.storage.scratch import stage


def match_keys(
    sales: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Look up each sale's NIF by unique customer email, and its SKU by nearest product name.

    Case and surrounding spaces are ignored. Names match within an edit distance of one, reported
    in `name_distance`. Unmatched keys are null. Each distinct name is matched once.
    """
    email = match_key(col("customer_email"))
    product_name = match_key(col("product_name"))
    sales = stage(
        sales.select("line_no", email.alias("email"), product_name.alias("text")),
        "sales",
    )

    by_email = customers.groupBy(match_key(col("email")).alias("email"))
    nif_lookup = by_email.agg(when(count("*") == 1, F.min("nif")).alias("nif"))
    product_names = products.select(match_key(col("name")).alias("text"), "id")
    sku_lookup = nearest_within_one_edit(sales, product_names).join(
        products.select("id", "sku"), "id"
    )

    matched = lookup_join(sales, nif_lookup, ["email"], spread_by=["line_no"])
    matched = lookup_join(
        matched, sku_lookup, ["text"], spread_by=["line_no"], sample_from=sales
    )
    return matched.select(
        "line_no", "nif", "sku", col("distance").alias("name_distance")
    )
