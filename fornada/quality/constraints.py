"""Declarative unique key, foreign key and column constraints, validated with queries."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    inline,
    lit,
    struct,
    when,
)

from fornada import model
from fornada.operators.frames import union_with_label, union_all
from fornada.operators.joins import lookup_join

TableReader = Callable[[str], DataFrame]


@dataclass(frozen=True)
class ForeignKey:
    table: str
    column: str
    parent: str
    parent_key: str = "id"

    @property
    def name(self) -> str:
        return f"{self.table}.{self.column}"


@dataclass(frozen=True)
class Domain:
    """Length and nullability constraints for a column. Length is measured in code points."""

    column: str
    max_length: int | None = None
    required: bool = True


SHOP_FOREIGN_KEYS = (
    ForeignKey("shop_addresses", "customer_nif", "shop_customers", "nif"),
    ForeignKey("shop_orders", "customer_nif", "shop_customers", "nif"),
    ForeignKey("shop_orders", "document_type_id", "shop_document_types"),
    ForeignKey("shop_order_items", "order_id", "shop_orders"),
    ForeignKey("shop_order_items", "product_id", "shop_products"),
)

# The shop database's unique keys, checked on its extract and on the datasets loaded into it.
SHOP_UNIQUE_KEYS = {
    "shop_customers": ("email",),
    "master_customers": ("email",),
    "shop_products": ("sku",),
    "master_products": ("sku",),
    "shop_order_items": ("order_id", "product_id"),
    "incoming_order_items": ("order_id", "product_id"),
}

MART_FOREIGN_KEYS = (
    ForeignKey(model.SALES, "date_id", model.DATES),
    ForeignKey(model.SALES, "customer_id", model.CUSTOMERS),
    ForeignKey(model.SALES, "product_id", model.PRODUCTS),
    ForeignKey(model.SALES, "store_id", model.STORES_TABLE),
    ForeignKey(model.SALES, "document_type_id", model.DOCUMENT_TYPES_TABLE),
    ForeignKey(model.ADDRESSES, "customer_id", model.CUSTOMERS),
)

# Column constraints for the mart's dimension tables.
MART_DOMAINS = {
    model.CUSTOMERS: (
        Domain("name", 64),
        Domain("email", 320),
        Domain("phone", 32, required=False),
    ),
    model.ADDRESSES: (
        Domain("address", 128),
        Domain("city", 40),
        Domain("postal_code", 8),
    ),
    model.PRODUCTS: (
        Domain("sku", 64),
        Domain("name", 64),
        Domain("price"),
        Domain("material", 64, required=False),
    ),
}


def find_orphan_rows(
    read_table: TableReader, foreign_keys: Iterable[ForeignKey]
) -> DataFrame:
    """Return one row per foreign key violation: rule_name, row_id, missing_key."""

    def find_orphans(fk: ForeignKey) -> DataFrame:
        parents = read_table(fk.parent).select(col(fk.parent_key).alias("missing_key"))
        children = read_table(fk.table).select(
            col("id").alias("row_id"), col(fk.column).alias("missing_key")
        )
        orphans = lookup_join(
            children, parents, ["missing_key"], spread_by=["row_id"], how="left_anti"
        )
        return orphans.select("row_id", "missing_key")

    return union_with_label(
        {fk.name: find_orphans(fk) for fk in foreign_keys}, "rule_name"
    )


def find_duplicate_values(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return duplicate key values and their counts. Keys containing a null are ignored."""
    counts = (
        df.dropna(subset=list(key_cols))
        .groupBy(*key_cols)
        .agg(count("*").alias("occurrences"))
    )
    key_value = concat_ws("/", *(col(name).cast("string") for name in key_cols))
    return counts.filter(col("occurrences") > 1).select(
        key_value.alias("key_value"), "occurrences"
    )


def find_duplicate_keys(
    read_table: TableReader, unique_keys: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Run `find_duplicate_values` on each table and union the results, labeled by table_name."""
    duplicates = {
        table: find_duplicate_values(read_table(table), key)
        for table, key in unique_keys.items()
    }
    return union_with_label(duplicates, "table_name")


def find_domain_violations(
    read_table: TableReader, domains: Mapping[str, Sequence[Domain]]
) -> DataFrame:
    """Return one row per not-null or max-length violation, scanning each table once."""

    def find_violations(table: str) -> DataFrame:
        checks = array(*(_violation_struct(domain) for domain in domains[table]))
        results = read_table(table).select(
            lit(table).alias("table_name"), col("id").alias("row_id"), inline(checks)
        )
        return results.filter(col("violation").isNotNull())

    return union_all(find_violations(table) for table in domains)


def _violation_struct(domain: Domain) -> Column:
    value = col(domain.column)
    length = F.length(value) if domain.max_length else lit(None).cast("int")
    violation = when(value.isNull() & lit(domain.required), "null").when(
        length > lit(domain.max_length), "too_long"
    )
    return struct(
        lit(domain.column).alias("column_name"),
        violation.alias("violation"),
        length.alias("actual_length"),
    )
