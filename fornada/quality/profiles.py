"""Profile duplicates and naming conflicts in customer and product data across shops."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    min_by,
    sha2,
    struct,
    to_json,
    unhex,
)

from fornada.functions.text import fold_case
from fornada.model import STORE_IDS
from fornada.plans.dimensions import PRIORITY_COLUMNS, disambiguate_emails


def embedded_customer_versions(documents: DataFrame) -> DataFrame:
    """Return each distinct embedded customer record with its first doc_seq and document count."""
    records = documents.filter(col("customer").isNotNull()).select(
        "customer.*", "doc_seq"
    )
    customer_cols = records.columns[:-1]
    versions = records.groupBy(*customer_cols).agg(
        F.min("doc_seq").alias("first_doc_seq"), count("*").alias("num_documents")
    )
    return versions.select("first_doc_seq", *customer_cols, "num_documents")


def find_duplicate_documents(documents: DataFrame) -> DataFrame:
    """Return the first and last doc_seq and the count for each group of duplicate documents.

    Documents are compared by SHA-256 digest to avoid shuffling their items.
    """
    content = to_json(struct(*documents.drop("doc_seq").columns))
    groups = documents.groupBy(unhex(sha2(content, 256)).alias("digest")).agg(
        F.min("doc_seq").alias("first_doc_seq"),
        F.max("doc_seq").alias("last_doc_seq"),
        count("*").alias("copies"),
    )
    return groups.filter(col("copies") > 1).drop("digest")


def find_rewritten_emails(deduplicated_customers: DataFrame) -> DataFrame:
    """Return customers whose email is rewritten on a collision, with the source and new emails."""
    disambiguated = disambiguate_emails(
        deduplicated_customers.withColumn("source_email", col("email"))
    )
    rewritten = disambiguated.filter(col("email") != col("source_email"))
    return rewritten.select("nif", "source_store", "source_email", "email")


def find_case_insensitive_email_duplicates(customers: DataFrame) -> DataFrame:
    """Return case-insensitive duplicate emails, each with the first customer's NIF.

    Accepts the customer dimension of either a published or a live star schema.
    """
    sort_key = struct(
        *(["id"] if "id" in customers.columns else PRIORITY_COLUMNS), "nif"
    )
    email_counts = (
        customers.filter(col("email") != "")
        .groupBy("email")
        .agg(count("*").alias("holders"), F.min(sort_key).alias("first"))
    )
    normalized_counts = email_counts.groupBy(
        fold_case(col("email")).alias("folded_email")
    ).agg(
        F.sum("holders").alias("num_customers"),
        count("*").alias("num_spellings"),
        F.min("first")["nif"].alias("first_nif"),
    )
    return normalized_counts.filter(col("num_customers") > 1)


def find_name_conflicts(records: DataFrame, key_col: str) -> DataFrame:
    """Count, per key, records by store, distinct names and records without the top-priority name."""
    store_count_cols = {store: f"store_{store}_records" for store in STORE_IDS}
    name_counts = records.groupBy(key_col, "name").agg(
        *(
            count_if(col("source_store") == s).alias(name)
            for s, name in store_count_cols.items()
        ),
        count("*").alias("records"),
        F.min(struct(*PRIORITY_COLUMNS)).alias("priority"),
    )
    conflicts = name_counts.groupBy(key_col).agg(
        *(F.sum(name).alias(name) for name in store_count_cols.values()),
        count("name").alias("num_names"),
        (F.sum("records") - min_by("records", "priority")).alias("other_name_records"),
    )
    return conflicts.select(
        col(key_col).cast("string").alias("key_value"), *conflicts.columns[1:]
    )
