"""Built-in data quality jobs that run on a directory of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fornada import model
from fornada.mart.build import SALES_TABLES, MartBuild
from fornada.operators.frames import union_with_label
from fornada.plans.addresses import address_uses, combine_uses
from fornada.plans.dimensions import (
    customer_records,
    product_records,
    deduplicate_customers,
)
from fornada.plans.star import LiveStar
from fornada.quality import constraints, profiles, totals
from fornada.quality.integrity import integrity_report
from fornada.sources.catalog import Sources
from fornada.storage.scratch import stage


def check_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows of the relational extract whose customer, order, product or type is missing."""
    sources = Sources.in_folder(spark, data_dir)
    return constraints.find_orphan_rows(sources.read, constraints.SHOP_FOREIGN_KEYS)


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find emails, SKUs and (order, product) pairs that violate the shop database's unique keys."""
    sources = Sources.in_folder(spark, data_dir)
    return constraints.find_duplicate_keys(sources.read, constraints.SHOP_UNIQUE_KEYS)


def check_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer, address and product values that are missing or too long for the mart."""
    draft = MartBuild.from_folder(spark, data_dir).write(*constraints.MART_DOMAINS)
    return constraints.find_domain_violations(draft.read, constraints.MART_DOMAINS)


def check_mart_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run a load and count each table's rows, duplicate ids and missing referenced ids."""
    return integrity_report(
        MartBuild.from_folder(spark, data_dir).write(*model.STAR_TABLES)
    )


def check_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each order document's stored total with the sum of its items."""
    return totals.compare_order_totals(
        Sources.in_folder(spark, data_dir)["order_documents"]
    )


def reconcile_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the facts, then reconcile source, loaded and quarantined lines by store and month."""
    build = MartBuild.from_folder(spark, data_dir)
    return totals.reconcile(build.sources, build.write(*SALES_TABLES))


def distinct_embedded_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every spelling and address variant of the customers embedded in order documents."""
    documents = Sources.in_folder(spark, data_dir)["order_documents"]
    return profiles.embedded_customer_versions(documents)


def address_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each customer address found in order documents, with its first occurrence."""
    return combine_uses(
        address_uses(Sources.in_folder(spark, data_dir)["order_documents"])
    )


def resolve_email_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List customers whose email the load rewrites because an earlier customer already uses it."""
    return profiles.find_rewritten_emails(
        stage(deduplicate_customers(Sources.in_folder(spark, data_dir)))
    )


def email_case_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate emails that the load does not detect because they differ in case."""
    customers = LiveStar.in_folder(spark, data_dir).dimension(model.CUSTOMERS)
    return profiles.find_case_insensitive_email_duplicates(customers)


def source_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-store record counts and name conflicts for each customer and product."""
    sources = Sources.in_folder(spark, data_dir)
    conflicts = {
        "customer": profiles.find_name_conflicts(customer_records(sources), "nif"),
        "product": profiles.find_name_conflicts(product_records(sources), "sku"),
    }
    return union_with_label(conflicts, "entity")


def resent_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order documents that were sent more than once and are double-counted in the mart."""
    return profiles.find_duplicate_documents(
        Sources.in_folder(spark, data_dir)["order_documents"]
    )
