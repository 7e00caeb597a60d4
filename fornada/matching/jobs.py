"""Entry points for matching jobs that read a folder of source tables."""

from pyspark.sql import DataFrame, SparkSession

from fornada.matching.duplicates import extract_contact_records, link_people
from fornada.matching.export_keys import match_keys
from fornada.matching.identities import cluster_by_email
from fornada.plans.dimensions import customer_records
from fornada.sources.catalog import Sources
from fornada.sources.till_exports import scan_exports
from fornada.storage.files import SharedPath


def match_export_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the NIF and SKU of keyless till sales in the master data, tolerating misspellings."""
    sources = Sources.in_folder(spark, data_dir)
    sales = scan_exports(sources["till_export_lines"]).sales
    return match_keys(sales, sources["master_customers"], sources["master_products"])


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster NIFs by shared email to identify households and duplicate customers."""
    return cluster_by_email(customer_records(Sources.in_folder(spark, data_dir)))


def link_duplicate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link NIFs of the same person, as opposed to relatives, using names and contact details.

    Loyalty cards are included if present in the folder.
    """
    sources = Sources.in_folder(spark, data_dir)
    if not SharedPath(spark, sources.locations["loyalty_cards"].path).exists():
        sources = sources.using(loyalty_cards=Sources.empty(spark)["loyalty_cards"])
    return link_people(extract_contact_records(sources))
