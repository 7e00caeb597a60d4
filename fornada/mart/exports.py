"""Load raw till exports, which have no line numbers or business keys, into an existing mart."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit, struct, to_json

from fornada import model
from fornada.mart.deliveries import with_file_lineage
from fornada.mart.incremental import IncrementalLoad
from fornada.matching.export_keys import match_keys
from fornada.operators.numbering import number_rows
from fornada.operators.sieve import prefilter_by_keys
from fornada.plans import dimensions, lines
from fornada.prepare.enrichment import correct_prices
from fornada.session import run_concurrently
from fornada.sources.catalog import Sources
from fornada.sources.schemas import SCHEMAS
from fornada.sources.till_exports import scan_exports
from fornada.storage.scratch import scratch_scope, stage, stage_compressed
from fornada.storage.warehouse import Release, Warehouse


def load_exports(sources: Sources, mart_dir: str, load_time: datetime) -> Release:
    """Append the complete files in `till_export_lines` to the till facts, each line exactly once.

    For CSV files on disk, pass `TextLines` as that table. NIFs and SKUs are looked up in the master
    tables, which also supply any customers and products missing from the mart. Malformed and
    rejected lines are quarantined. Previously loaded files are skipped, or raise ValueError if
    their content has changed. All tables are published atomically.
    """
    current_release = Warehouse(sources.spark, mart_dir).current()
    with scratch_scope(sources.spark):
        increment = IncrementalLoad(current_release)
        numbered = number_rows(
            sources["till_export_lines"], ["file_name", "line_no"], "place"
        )
        delivery = increment.register("till_rows", numbered.drop("line_no"))
        if delivery.new_files.isEmpty():
            return current_release

        new_rows = delivery.new_rows.withColumnRenamed("place", "line_no")
        scan = scan_exports(stage_compressed(new_rows))
        till_sources = sources.using(
            till_rows=_as_till_rows(stage_compressed(scan.sales), sources)
        )
        new_lines = stage_compressed(
            lines.till_lines(till_sources, with_raw=True), "lines"
        )
        accepted = lines.accepted(new_lines)
        customers, products = run_concurrently(
            sources.spark,
            partial(
                _select_referenced_master_rows,
                accepted,
                sources["master_customers"],
                "nif",
            ),
            partial(
                _select_referenced_master_rows,
                accepted,
                sources["master_products"],
                "sku",
            ),
        )
        run_concurrently(
            sources.spark,
            partial(
                increment.add_days, new_lines.select("sale_date").dropna().distinct()
            ),
            partial(
                increment.add_customers,
                dimensions.master_customer_records(customers),
                load_time,
            ),
            partial(
                increment.add_products, dimensions.master_product_records(products)
            ),
        )
        increment.add_lines(new_lines)
        increment.add_rejected(_as_rejected(scan.malformed))
        return increment.publish(load_time=str(load_time))


def read_export_facts(release: Release) -> DataFrame:
    """Read till facts from files added after the full load, with `file_name` and `line_position`."""
    return _read_till_rows_with_lineage(release, model.SALES, "line_ref")


def read_rejected_exports(release: Release) -> DataFrame:
    """Read quarantined till lines from files added after the full load, with file lineage."""
    return _read_till_rows_with_lineage(release, model.REJECTED_LINES, "source_id")


def _read_till_rows_with_lineage(
    release: Release, table: str, id_column: str
) -> DataFrame:
    till_rows = release.read(table).filter(col("store_id") == model.TILL_STORE)
    return with_file_lineage(till_rows, id_column, release, "till_rows")


def _select_referenced_master_rows(
    sold: DataFrame, master: DataFrame, key: str
) -> DataFrame:
    """Return the master rows referenced by `sold`, staged because keys and values are both read."""
    return stage(
        prefilter_by_keys(master, sold, [key]).join(sold.select(key).distinct(), key),
        "named",
    )


def _as_till_rows(sales: DataFrame, sources: Sources) -> DataFrame:
    keys = match_keys(sales, sources["master_customers"], sources["master_products"])
    sales_with_keys = correct_prices(sales).join(keys, "line_no")
    key_columns = {"product_sku": col("sku"), "customer_nif": col("nif").cast("string")}
    return sales_with_keys.withColumns(key_columns).select(*SCHEMAS["till_rows"].names)


def _as_rejected(malformed: DataFrame) -> DataFrame:
    return malformed.select(
        lit(model.TILL_STORE).alias("store_id"),
        col("line_no").alias("source_id"),
        lit(0).alias("item_no"),
        concat(lit("malformed_"), "problem").alias("reason"),
        lit(None).cast("date").alias("sale_date"),
        to_json(struct("line_text")).alias("raw"),
    )
