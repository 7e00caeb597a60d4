"""Enrich till exports that lack product and customer keys so that the mart can load them."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, explode, lit

from fornada.functions.money import two_decimals
from fornada.functions.parsing import leading_decimal
from fornada.operators.frames import select_with_pushdown_barrier
from fornada.operators.sampling import assign_random_values
from fornada.sources.catalog import Sources

# Exported prices are inflated by this factor.
PRICE_FACTOR = 10


def known_skus(sources: Sources) -> DataFrame:
    """Return each distinct SKU as `key`, with `in_relational` and `in_documents` flags."""
    document_skus = sources["order_documents"].select(explode("items.product.sku"))
    return _union_keys_with_source_flags(
        sources["shop_products"].select("sku"), document_skus
    ).filter(col("key") != "")


def known_nifs(sources: Sources) -> DataFrame:
    """Return each distinct NIF as `key`, with `in_relational` and `in_documents` flags."""
    document_nifs = sources["order_documents"].select("customer.nif")
    return _union_keys_with_source_flags(
        sources["shop_customers"].select("nif"), document_nifs
    ).dropna()


def correct_prices(sales: DataFrame) -> DataFrame:
    """Divide prices by `PRICE_FACTOR` and format as two-decimal strings; null if unparseable."""
    price = leading_decimal(col("product_unit_price")) / PRICE_FACTOR
    parsed = select_with_pushdown_barrier(sales, "*", price.alias("price"))
    return parsed.withColumn("product_unit_price", two_decimals(col("price"))).drop(
        "price"
    )


def enrich(sales: DataFrame, sources: Sources, seed: int) -> DataFrame:
    """Correct the prices of exported sales, and assign each a random known SKU and NIF.

    Keys are sampled uniformly, regardless of their frequency in the sources.
    """
    rescaled = correct_prices(sales)
    skus = known_skus(sources).select(col("key").alias("product_sku"))
    nifs = known_nifs(sources).select(col("key").cast("string").alias("customer_nif"))
    return assign_random_values(
        assign_random_values(rescaled, "line_no", skus, seed), "line_no", nifs, seed
    )


def _union_keys_with_source_flags(
    relational_keys: DataFrame, document_keys: DataFrame
) -> DataFrame:
    tagged_keys = relational_keys.select("*", lit(True)).union(
        document_keys.select("*", lit(False))
    )
    return (
        tagged_keys.toDF("key", "relational")
        .groupBy("key")
        .agg(
            bool_or("relational").alias("in_relational"),
            bool_or(~col("relational")).alias("in_documents"),
        )
    )
