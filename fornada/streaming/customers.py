"""Streaming queries for customers and addresses. Incoming tables in `sources` must be streams."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct
from pyspark.sql.streaming import StreamingQuery

from fornada.operators.frames import highest
from fornada.operators.joins import semi_join, anti_join
from fornada.operators.numbering import number_rows
from fornada.operators.survivors import first_per_key
from fornada.plans.addresses import ADDRESS_KEY, address_uses, combine_uses
from fornada.plans.dimensions import (
    PRIORITY_COLUMNS,
    buyer_records,
    registered_customer_records,
)
from fornada.sources.catalog import Sources
from fornada.storage.scratch import stage
from fornada.storage.warehouse import Release, Table, Warehouse
from fornada.streaming.runner import (
    AVAILABLE_NOW_TRIGGER,
    Trigger,
    append,
    start_publishing,
)

CURRENT_CUSTOMERS = "customers"
NEW_ADDRESSES = "new_addresses"


def start_customers(
    sources: Sources, warehouse: Warehouse, trigger: Trigger = AVAILABLE_NOW_TRIGGER
) -> StreamingQuery:
    """Upsert customers from incoming documents and till rows into `CURRENT_CUSTOMERS` by NIF.

    The table is seeded with the registered customers. A higher-priority record is appended with
    the existing record's id, and `read_customers` returns only the highest-priority one per NIF.
    """
    stream_df = buyer_records(sources)

    def create_initial_tables() -> list[Table]:
        registered_df = number_rows(
            registered_customer_records(sources), PRIORITY_COLUMNS
        )
        return [
            warehouse.write(
                CURRENT_CUSTOMERS, registered_df.select("id", *stream_df.columns)
            )
        ]

    def process_batch(batch: DataFrame, release: Release) -> Release:
        existing_df = release.read(CURRENT_CUSTOMERS)
        incoming_df = stage(_deduplicate_by_nif(batch), "arrived")
        matched_df = _deduplicate_by_nif(
            semi_join(existing_df, incoming_df.select("nif"), "nif")
        )
        matched_df = matched_df.select(
            "nif", "id", struct(*PRIORITY_COLUMNS).alias("held")
        )
        joined_df = stage(incoming_df.join(matched_df, "nif", "left"), "compared")
        updates_df = joined_df.filter(struct(*PRIORITY_COLUMNS) < col("held"))
        next_id = release.notes.get("next_id") or highest(existing_df, "id") + 1
        inserts_df = number_rows(
            joined_df.filter(col("id").isNull()).drop("id"),
            PRIORITY_COLUMNS,
            start=next_id,
        )
        upserts_df = updates_df.unionByName(inserts_df).select(*existing_df.columns)
        table = append(release, CURRENT_CUSTOMERS, upserts_df, _deduplicate_by_nif)
        return release.followed_by([table], next_id=next_id + inserts_df.count())

    return start_publishing(
        stream_df, warehouse, create_initial_tables, process_batch, trigger
    )


def read_customers(release: Release) -> DataFrame:
    customers_df = _deduplicate_by_nif(release.read(CURRENT_CUSTOMERS))
    return customers_df.select("id", "nif", "name", "email", "source_store")


def start_new_addresses(
    sources: Sources, warehouse: Warehouse, trigger: Trigger = AVAILABLE_NOW_TRIGGER
) -> StreamingQuery:
    """Append incoming order document addresses missing from `shop_addresses` to `NEW_ADDRESSES`."""
    address_uses_df = address_uses(sources["order_documents"])
    registered_df = sources["shop_addresses"].withColumnRenamed("customer_nif", "nif")

    def process_batch(batch: DataFrame, release: Release) -> Release:
        incoming_df = stage(combine_uses(batch), "arrived")
        new_df = anti_join(
            incoming_df,
            semi_join(registered_df, incoming_df.select("nif"), "nif"),
            ADDRESS_KEY,
        )
        return release.followed_by(
            [append(release, NEW_ADDRESSES, new_df, combine_uses)]
        )

    initial_tables = [Table.empty(NEW_ADDRESSES, combine_uses(address_uses_df).schema)]
    return start_publishing(
        address_uses_df, warehouse, lambda: initial_tables, process_batch, trigger
    )


def read_new_addresses(release: Release) -> DataFrame:
    return combine_uses(release.read(NEW_ADDRESSES))


def _deduplicate_by_nif(records: DataFrame) -> DataFrame:
    return first_per_key(records, ["nif"], PRIORITY_COLUMNS)
