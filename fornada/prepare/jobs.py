"""Source preparation jobs that run on a folder of source tables.

Jobs that write take an `out_dir`. If it is omitted, they do a trial run in the scratch folder.
"""

from __future__ import annotations

from fractions import Fraction
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from fornada.defaults import LOAD_TIME, SEED
from fornada.operators.frames import union_with_label
from fornada.operators.sampling import sample_exactly
from fornada.prepare import documents, enrichment, extract, inserts, masters
from fornada.session import run_concurrently
from fornada.sources.catalog import Sources
from fornada.sources.files import JsonArrays, JsonLines
from fornada.sources.schemas import TILL_FIELDS
from fornada.sources.till_exports import scan_exports
from fornada.storage.scratch import new_scratch_path, stage
from fornada.storage.warehouse import Release, Warehouse

MALFORMED_LINES = "malformed_lines"


def scan_sales_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse raw till exports into string columns by header, and quarantine malformed lines."""
    scan = scan_exports(Sources.in_folder(spark, data_dir)["till_export_lines"])
    Warehouse.at_or_scratch(spark, out_dir).replace(MALFORMED_LINES, scan.malformed)
    return scan.sales


def malformed_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the malformed lines in raw till exports, with the reason each failed to parse."""
    return scan_exports(
        Sources.in_folder(spark, data_dir)["till_export_lines"]
    ).malformed


def enrich_till_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, seed: int = SEED
) -> DataFrame:
    """Correct till export prices, assign random SKUs and NIFs, and write loadable CSV."""
    sources = Sources.in_folder(spark, data_dir)
    scan = scan_exports(sources["till_export_lines"])
    enriched = stage(enrichment.enrich(scan.sales, sources, seed), "enriched")
    warehouse = Warehouse.at_or_scratch(spark, out_dir)
    tables = run_concurrently(
        spark,
        partial(
            warehouse.write,
            "till_rows",
            enriched.select(*TILL_FIELDS),
            file_format="csv",
        ),
        partial(warehouse.write, MALFORMED_LINES, scan.malformed),
    )
    warehouse.current().followed_by(tables).publish()
    return enriched


def key_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every distinct SKU and NIF, flagging which of the two databases contain it."""
    sources = Sources.in_folder(spark, data_dir)
    keys = {
        "sku": enrichment.known_skus(sources),
        "nif": enrichment.known_nifs(sources),
    }
    columns = [
        col("key").cast("string").alias("key_value"),
        "in_relational",
        "in_documents",
    ]
    return union_with_label(
        {key_type: df.select(*columns) for key_type, df in keys.items()}, "key_type"
    )


def nest_order_documents(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the relational orders as nested JSON documents, and return them flattened."""
    nested = documents.build_order_documents(Sources.in_folder(spark, data_dir))
    written = Warehouse.at_or_scratch(spark, out_dir).replace(
        "order_documents", nested, "json"
    )
    return documents.flatten_documents(written)


def scan_order_documents(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the order documents to a new folder as JSON Lines, then read back and flatten them."""
    folder = out_dir or new_scratch_path(spark, "order_documents")
    Sources.in_folder(spark, data_dir)["order_documents"].write.json(folder)
    return documents.flatten_documents(JsonLines(folder).read(spark, "order_documents"))


def scan_json_master(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export both master lists to a new folder as JSON arrays, then read them back."""
    sources = Sources.in_folder(spark, data_dir)
    folder = out_dir or new_scratch_path(spark, "master_lists")

    def round_trip(name: str) -> DataFrame:
        masters.write_json_arrays(sources[f"master_{name}"], f"{folder}/{name}")
        records = JsonArrays(f"{folder}/{name}").read(spark, f"master_{name}")
        return records.withColumnRenamed(records.columns[0], "record_id")

    names = ("customers", "products")
    master_lists = run_concurrently(
        spark, *(partial(round_trip, name) for name in names)
    )
    return union_with_label(dict(zip(names, master_lists)), "list_name")


def extract_relational_orders(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, num_ranges: int = 4
) -> DataFrame:
    """Extract all orders with their priced items in restartable ranges, and total each order."""
    sources = Sources.in_folder(spark, data_dir)
    release = extract.extract_orders(
        sources, Warehouse.at_or_scratch(spark, out_dir), num_ranges
    )
    return extract.order_totals(release.read(extract.ORDER_EXTRACT))


def insert_new_order_items(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load incoming order items into a stored copy of the item table, and return the new rows."""
    sources = Sources.in_folder(spark, data_dir)
    target = _get_or_create_table_copy(sources, "shop_order_items", out_dir)
    return inserts.insert_order_items(target, sources).rows


def insert_new_customers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the master list into a stored copy of the customer table, and flag the new rows."""
    sources = Sources.in_folder(spark, data_dir)
    base_release = _get_or_create_table_copy(sources, "shop_customers", out_dir)
    new_release = inserts.insert_customers(
        base_release, sources["master_customers"], LOAD_TIME
    ).release
    existing = base_release.read("shop_customers").select(
        "nif", lit(False).alias("inserted")
    )
    return (
        new_release.read("shop_customers")
        .join(existing, "nif", "left")
        .fillna({"inserted": True})
    )


def initial_addresses(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each registered customer's initial address, from the master list or a fallback."""
    sources = Sources.in_folder(spark, data_dir)
    addresses = masters.first_addresses(
        sources["shop_customers"], sources["master_customers"]
    )
    return Warehouse.at_or_scratch(spark, out_dir).replace(
        "initial_addresses", addresses
    )


def sample_master(
    spark: SparkSession,
    data_dir: str,
    fraction: Fraction = Fraction(7, 10),
    seed: int = SEED,
) -> DataFrame:
    """Draw a reproducible, exact-size sample from the customer master list."""
    customers = Sources.in_folder(spark, data_dir)["master_customers"]
    return sample_exactly(customers, "nif", fraction, seed)


def _get_or_create_table_copy(
    sources: Sources, table: str, out_dir: str | None
) -> Release:
    """Return a release containing `table`, copying the table from the sources if it is missing."""
    warehouse = Warehouse.at_or_scratch(sources.spark, out_dir)
    release = warehouse.current()
    return (
        release
        if table in release.tables
        else warehouse.replace_all({table: sources[table]})
    )
