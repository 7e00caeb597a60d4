"""Bulk inserts into stored shop tables, skipping rows whose unique key already exists.

Loads are append-only and idempotent. Rows that fail validation overwrite the quarantine table
`rejected_<table>` in the same release.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from fornada.operators.frames import highest
from fornada.operators.joins import lookup_join, anti_join
from fornada.operators.numbering import number_rows
from fornada.operators.survivors import first_per_key
from fornada.plans.dimensions import timestamp_ntz_literal
from fornada.session import run_concurrently
from fornada.sources.catalog import Sources
from fornada.sources.schemas import SCHEMAS
from fornada.storage.scratch import stage
from fornada.storage.warehouse import Release

DEFAULT_QUANTITY = 1
_ORDER_ITEM_KEY = ("order_id", "product_id")
_REQUIRED_CUSTOMER_COLUMNS = ("first_name", "last_name", "email", "phone")


@dataclass(frozen=True)
class InsertResult:
    """The release published by a load, and the rows it inserted."""

    release: Release
    rows: DataFrame


def insert_order_items(target: Release, sources: Sources) -> InsertResult:
    """Insert `incoming_order_items` with a new (order, product) key, keeping the first per key."""
    incoming = sources["incoming_order_items"]
    flagged = incoming.distinct()
    for parent in ("order", "product"):
        foreign_key = f"{parent}_id"
        parent_keys = sources[f"shop_{parent}s"].select(
            col("id").alias(foreign_key), lit(True).alias(parent)
        )
        flagged = lookup_join(
            flagged,
            parent_keys,
            [foreign_key],
            spread_by=["entry_no"],
            sample_from=incoming,
        )
    reason = when(col("order").isNull(), "order").when(
        col("product").isNull(), "product"
    )
    entries = stage(
        flagged.select(*incoming.columns, reason.alias("reason")), "entries"
    )

    existing = target.read("shop_order_items")
    valid = entries.filter(col("reason").isNull()).fillna(
        {"quantity": DEFAULT_QUANTITY}
    )
    new_items = anti_join(
        first_per_key(valid.drop("reason"), _ORDER_ITEM_KEY, ["entry_no"]),
        existing,
        _ORDER_ITEM_KEY,
    )
    numbered = number_rows(new_items, ["entry_no"], start=highest(existing, "id") + 1)
    rows = numbered.select("id", *_ORDER_ITEM_KEY, "quantity", "entry_no")
    rejected = entries.filter(col("reason").isNotNull())
    return _append(target, "shop_order_items", rows, rejected)


def insert_customers(
    target: Release, master: DataFrame, load_time: datetime
) -> InsertResult:
    """Insert complete master records with a new NIF and email, keeping the lowest NIF per email."""
    first_null_column = coalesce(
        *(when(col(name).isNull(), name) for name in _REQUIRED_CUSTOMER_COLUMNS)
    )
    existing = target.read("shop_customers")
    candidates = master.filter(first_null_column.isNull()).join(
        existing, "nif", "left_anti"
    )
    new_customers = anti_join(
        first_per_key(candidates, ["email"], ["nif"]), existing, ["email"]
    )
    rows = new_customers.select(
        "nif",
        *_REQUIRED_CUSTOMER_COLUMNS,
        timestamp_ntz_literal(load_time).alias("registered_at"),
    )
    rejected = master.filter(first_null_column.isNotNull()).withColumn(
        "reason", first_null_column
    )
    return _append(target, "shop_customers", rows, rejected)


def _append(
    target: Release, table: str, rows: DataFrame, rejected: DataFrame
) -> InsertResult:
    warehouse = target.warehouse
    inserted, quarantine = run_concurrently(
        warehouse.spark,
        partial(warehouse.write, table, rows.select(*SCHEMAS[table].names)),
        partial(warehouse.write, f"rejected_{table}", rejected),
    )
    return InsertResult(
        target.followed_by([target.extended(inserted), quarantine]).publish(), rows
    )
