"""Prepare the customer and product master data shared by the shops."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    lit,
    pmod,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)

from fornada.sources.files import JSON_FIELD_MAPPING
from fornada.sources.schemas import ADDRESS_FIELDS

# Default street, city and postal code for customers missing from the master data.
UNKNOWN_ADDRESS = ("Desconhecida", "Desconhecida", "0000-000")
RECORDS_PER_FILE = 5_000


def first_addresses(
    customers: DataFrame,
    master: DataFrame,
    fallback: tuple[str, str, str] = UNKNOWN_ADDRESS,
) -> DataFrame:
    """Return each customer's initial address: the full master address, or `fallback` if unmatched."""
    master_addresses = master.select(
        "nif", *ADDRESS_FIELDS, lit(True).alias("from_master")
    )
    address_cols = [
        when(col("from_master"), col(name)).otherwise(default).alias(name)
        for name, default in zip(ADDRESS_FIELDS, fallback, strict=True)
    ]
    return customers.join(master_addresses, "nif", "left").select(
        col("nif").alias("customer_nif"),
        *address_cols,
        col("registered_at").alias("created_at"),
        col("from_master").isNotNull().alias("from_master"),
    )


def write_json_arrays(
    df: DataFrame, output_dir: str, records_per_file: int = RECORDS_PER_FILE
) -> None:
    """Write master data to a new directory, with one JSON array per file.

    JSON arrays are not splittable, so records are hash-partitioned by key (the first column)
    into enough files to keep each close to `records_per_file` records.
    """
    num_files = math.ceil(df.count() / records_per_file)
    bucket_cols = (
        [pmod(xxhash64(df.columns[0]), lit(num_files))] if num_files > 1 else []
    )
    renamed = df.withColumnsRenamed(JSON_FIELD_MAPPING)
    json_array = to_json(
        sort_array(collect_list(struct("*"))), {"ignoreNullFields": "false"}
    )
    output = (
        renamed.groupBy(*bucket_cols).agg(json_array.alias("value")).select("value")
    )
    output.write.option("maxRecordsPerFile", 1).text(output_dir)
