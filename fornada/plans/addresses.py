"""Customer address history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, when

from fornada.functions.parsing import iso_day
from fornada.model import DOCUMENT_STORE, RELATIONAL_STORE
from fornada.operators.frames import highest, union_all
from fornada.operators.joins import lookup_join, anti_join
from fornada.operators.numbering import (
    number_overall_and_within,
    number_rows,
    number_within_groups,
)
from fornada.sources.catalog import Sources
from fornada.sources.schemas import ADDRESS_FIELDS
from fornada.storage.scratch import stage

ADDRESS_KEY = ("nif", *ADDRESS_FIELDS)
_TIME_ORDER = ("created_at", "source_store", "source_seq")


def address_uses(documents: DataFrame) -> DataFrame:
    """Extract one address usage row per order document that has a NIF and a valid date."""
    uses = documents.select(
        col("doc_seq").alias("first_doc_seq"),
        *(f"customer.{name}" for name in ADDRESS_KEY),
        iso_day(col("date")).alias("first_seen"),
        lit(1).cast("bigint").alias("num_documents"),
    )
    return uses.dropna(subset=["nif", "first_seen"])


def combine_uses(uses: DataFrame, **more: Column) -> DataFrame:
    """Aggregate to one row per address with its first use, usage count and `more` aggregates.

    The output can be re-aggregated by this function.
    """
    combined = uses.groupBy(*ADDRESS_KEY).agg(
        F.min("first_doc_seq").alias("first_doc_seq"),
        F.min("first_seen").alias("first_seen"),
        F.sum("num_documents").alias("num_documents"),
        *(aggregate.alias(name) for name, aggregate in more.items()),
    )
    return combined.select(
        "first_doc_seq", *ADDRESS_KEY, "first_seen", "num_documents", *more
    )


def addresses_not_on_file(documents: DataFrame, shop_addresses: DataFrame) -> DataFrame:
    """Return order document addresses that the relational shop does not have for that customer."""
    known_keys = shop_addresses.withColumnRenamed("customer_nif", "nif").select(
        *ADDRESS_KEY
    )
    occurrences = union_all([address_uses(documents), known_keys])
    combined = combine_uses(
        occurrences, is_known=bool_or(col("num_documents").isNull())
    )
    return combined.filter(~col("is_known")).drop("is_known")


def address_records(sources: Sources) -> DataFrame:
    """Union shop addresses, including duplicates, with document-only ones dated by first use."""
    shop_addresses = sources["shop_addresses"]
    shop_records = shop_addresses.select(
        col("customer_nif").alias("nif"),
        *ADDRESS_FIELDS,
        "created_at",
        lit(RELATIONAL_STORE).alias("source_store"),
        col("id").alias("source_seq"),
    )
    document_records = addresses_not_on_file(
        sources["order_documents"], shop_addresses
    ).select(
        *ADDRESS_KEY,
        col("first_seen").cast("timestamp_ntz").alias("created_at"),
        lit(DOCUMENT_STORE).alias("source_store"),
        col("first_doc_seq").alias("source_seq"),
    )
    return shop_records.unionByName(document_records)


def address_dimension(sources: Sources, customers: DataFrame) -> DataFrame:
    """Number the addresses of known customers chronologically, with shop addresses first on ties.

    `history_no` comes from a global sort instead of a per-customer window, because a walk-in
    customer can accumulate an unbounded number of addresses.
    """
    records = _records_with_customer_id(sources, customers)
    return _select_dimension_columns(
        number_overall_and_within(
            records, ["customer_id"], _TIME_ORDER, "id", "history_no"
        )
    )


def extend_address_dimension(
    stored: DataFrame, sources: Sources, customers: DataFrame
) -> DataFrame:
    """Merge an incremental batch into the `stored` dimension, matching a full load except for ids.

    Existing rows keep their ids and new rows get higher ones. A late-arriving address is inserted
    chronologically, which increments subsequent `history_no` values. A late-arriving document can
    backdate its address, and a document-sourced address is dropped once the relational shop has it.
    """
    records = union_all(
        [stored.drop("history_no"), _records_with_customer_id(sources, customers)]
    )
    is_shop_record = col("source_store") == RELATIONAL_STORE
    grouped = records.groupBy(
        *ADDRESS_KEY, "source_store", when(is_shop_record, col("source_seq"))
    )
    min_cols = ("id", "customer_id", "created_at", "source_seq")
    merged = grouped.agg(*(F.min(name).alias(name) for name in min_cols))
    merged = stage(merged.select(*records.columns), "addresses")
    shop_records = merged.filter(is_shop_record)
    current = shop_records.union(
        anti_join(merged.filter(~is_shop_record), shop_records, ADDRESS_KEY)
    )

    is_new = col("id").isNull()
    first_id = highest(stored, "id") + 1
    new_records = number_rows(
        current.filter(is_new).drop("id"), ["customer_id", *_TIME_ORDER], start=first_id
    )
    all_records = current.filter(~is_new).unionByName(new_records)
    return _select_dimension_columns(
        number_within_groups(all_records, ["customer_id"], _TIME_ORDER, "history_no")
    )


def ownerless_addresses(sources: Sources, customers: DataFrame) -> DataFrame:
    """Return shop addresses whose NIF matches no customer.

    Document addresses cannot be orphaned, because each document embeds its customer.
    """
    customer_nifs = customers.select(col("nif").alias("customer_nif"))
    shop_addresses = sources["shop_addresses"]
    orphans = lookup_join(
        shop_addresses,
        customer_nifs,
        ["customer_nif"],
        spread_by=["id"],
        how="left_anti",
    )
    return orphans.select(*shop_addresses.columns)


def add_validity_periods(addresses: DataFrame) -> DataFrame:
    """Add SCD Type 2 validity: each address ends when the next starts, and the last is current."""
    successors = addresses.select(
        "nif",
        (col("history_no") - 1).alias("history_no"),
        col("created_at").alias("valid_to"),
    )
    return addresses.join(successors, ["nif", "history_no"], "left").select(
        "nif",
        "history_no",
        *ADDRESS_FIELDS,
        col("created_at").alias("valid_from"),
        "valid_to",
        col("valid_to").isNull().alias("is_current"),
    )


def _records_with_customer_id(sources: Sources, customers: DataFrame) -> DataFrame:
    shop_nifs = sources["shop_addresses"].select(col("customer_nif").alias("nif"))
    return lookup_join(
        address_records(sources),
        customers.select("nif", col("id").alias("customer_id")),
        ["nif"],
        spread_by=["source_seq"],
        how="inner",
        sample_from=shop_nifs.union(sources["order_documents"].select("customer.nif")),
    )


def _select_dimension_columns(numbered: DataFrame) -> DataFrame:
    history_no = col("history_no").cast("int")
    return numbered.select(
        "id", "customer_id", "nif", history_no, *ADDRESS_FIELDS, *_TIME_ORDER
    )
