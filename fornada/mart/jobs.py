"""Predefined load jobs that read from a folder of source tables.

Jobs that write take an `out_dir` and overwrite the tables from any previous run there. Without
`out_dir`, they do a trial run that writes to the scratch folder.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from fornada import model
from fornada.defaults import LOAD_TIME
from fornada.functions.money import cents_to_euros, sum_sales_cents
from fornada.functions.periods import period_start
from fornada.mart import exports, incremental, maintenance, replay
from fornada.mart.build import SALES_TABLES, MartBuild, load_mart
from fornada.mart.gate import validate_and_publish
from fornada.model import DateRange
from fornada.operators.frames import highest, union_all
from fornada.operators.joins import lookup_join
from fornada.operators.numbering import number_rows
from fornada.plans import facts, lines
from fornada.plans.conform import filter_by_sale_date, cast_till_rows
from fornada.quality.totals import yearly_summary
from fornada.sources.catalog import Sources
from fornada.sources.schemas import ADDRESS_FIELDS
from fornada.storage.scratch import stage
from fornada.storage.warehouse import Release, Warehouse

# ISO and Portuguese date formats, with an optional time.
LENIENT_DATE_FORMATS = (
    "yyyy-MM-dd[ HH:mm[:ss]]",
    "yyyy-MM-dd'T'HH:mm[:ss]",
    "dd/MM/yyyy[ HH:mm[:ss]]",
    "dd/MM/yyyy'T'HH:mm[:ss]",
)


def build_mart(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    load_time: datetime = LOAD_TIME,
) -> DataFrame:
    """Load and publish the full star schema, and return the row count of each table."""
    mart_dir = str(Warehouse.at_or_scratch(spark, out_dir).root)
    release = load_mart(Sources.in_folder(spark, data_dir), mart_dir, load_time)
    return release.row_counts([*model.STAR_TABLES, model.REJECTED_LINES])


def strict_load_gate(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the mart only if no row is rejected or violates a constraint; report each check."""
    return validate_and_publish(MartBuild.from_folder(spark, data_dir, out_dir))


def dim_date(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the date dimension: every date found in the sources, numbered chronologically."""
    return _load_tables(spark, data_dir, out_dir, model.DATES).read(model.DATES)


def dim_customer(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the customer dimension: one record per NIF, with duplicate emails disambiguated."""
    return _load_tables(spark, data_dir, out_dir, model.CUSTOMERS).read(model.CUSTOMERS)


def dim_customer_address(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each customer's address history, and quarantine addresses without a customer."""
    release = _load_tables(
        spark, data_dir, out_dir, model.ADDRESSES, model.ORPHAN_ADDRESSES
    )
    return release.read(model.ADDRESSES).drop("source_seq")


def dim_product(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the product dimension: one record per SKU, from the first shop that lists it."""
    return _load_tables(spark, data_dir, out_dir, model.PRODUCTS).read(model.PRODUCTS)


def type_till_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the till's string columns to dates and numbers; unparseable values become null."""
    return cast_till_rows(Sources.in_folder(spark, data_dir)["till_rows"])


def fact_relational(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the relational shop's accepted sale lines, priced from its catalogue."""
    return lines.accepted(lines.relational_lines(Sources.in_folder(spark, data_dir)))


def fact_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accepted sale lines from the document shop's nested orders."""
    return lines.accepted(lines.document_lines(Sources.in_folder(spark, data_dir)))


def fact_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the till's accepted sale lines, grouped into one document per customer and day."""
    accepted = lines.accepted(lines.till_lines(Sources.in_folder(spark, data_dir)))
    return lines.group_into_documents(stage(accepted))


def fact_sales(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the fact table and the dimensions it references, and quarantine invalid lines."""
    release = _load_tables(spark, data_dir, out_dir, *SALES_TABLES)
    return release.read(model.SALES).select(*facts.FACT_COLUMNS)


def number_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every sales document with its sequence number, including those without facts."""
    headers = facts.document_headers(Sources.in_folder(spark, data_dir))
    return facts.number_documents(headers).select(
        "document_num",
        "store_id",
        col("document_ref").alias("order_ref"),
        "sale_date",
        "nif",
    )


def rejected_lines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine invalid lines with their raw values, and return each line's rejection reason."""
    all_lines = lines.source_lines(Sources.in_folder(spark, data_dir), with_raw=True)
    warehouse = Warehouse.at_or_scratch(spark, out_dir)
    quarantine = warehouse.replace(model.REJECTED_LINES, lines.rejected(all_lines))
    return quarantine.select(*lines.SOURCE_KEY, "reason")


def resume_mart_build(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stop a build after the dimensions, resume it, and aggregate the facts by store and year.

    The resumed run relies only on state persisted to disk, as it would after a crash.
    """
    partial_build = MartBuild.from_folder(spark, data_dir, out_dir)
    partial_build.write(*model.DIMENSION_TABLES)
    release = load_mart(
        partial_build.sources,
        str(partial_build.warehouse.root),
        partial_build.load_time,
    )
    return yearly_summary(release.read(model.SALES))


def incremental_mart_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    backfill_until: date = date(2025, 1, 1),
) -> DataFrame:
    """Backfill a mart, incrementally load the full delivery twice, and audit the three loads.

    Returns, per table, how many rows each load added and how many backfilled rows later changed.
    """
    sources = Sources.in_folder(spark, data_dir)
    warehouse = Warehouse.at_or_scratch(spark, out_dir)
    first, second, third = (
        incremental.load_increment(delivery, warehouse, LOAD_TIME)
        for delivery in (
            filter_by_sale_date(sources, DateRange.before(backfill_until)),
            sources,
            sources,
        )
    )
    counts = _count_release_rows(
        incremental.INCREMENTAL_TABLES, first=first, second=second, third=third
    )
    audit = union_all([counts, incremental.changed_rows(first, third)])
    return audit.groupBy("table_name").agg(
        F.sum("first").alias("first_rows"),
        (F.sum("second") - F.sum("first")).alias("added_rows"),
        (F.sum("third") - F.sum("second")).alias("readded_rows"),
        F.sum("third").alias("final_rows"),
        F.sum("changed_rows").alias("changed_rows"),
    )


def incremental_address_history(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    backfill_until: date = date(2025, 1, 1),
    late_documents: DateRange = DateRange.calendar_year(2023),
) -> DataFrame:
    """Backfill address histories, load newer and late-arriving rows, and show any renumbering."""
    sources = Sources.in_folder(spark, data_dir)
    incremental_range = DateRange(backfill_until)
    date_col = col("date")
    is_deferred = {
        "shop_addresses": incremental_range.holds(col("created_at").cast("date")),
        "order_documents": incremental_range.holds_text(date_col)
        | late_documents.holds_text(date_col),
    }
    backfill = {
        name: sources[name].filter(~condition)
        for name, condition in is_deferred.items()
    }
    deferred = {
        name: sources[name].filter(condition) for name, condition in is_deferred.items()
    }

    warehouse = Warehouse.at_or_scratch(spark, out_dir)
    build = MartBuild(sources.using(**backfill), warehouse, LOAD_TIME)
    before = build.publish([model.ADDRESSES, model.ORPHAN_ADDRESSES])
    after = incremental.load_addresses(
        Sources.empty(spark).using(**deferred), warehouse, LOAD_TIME
    )

    previous = before.read(model.ADDRESSES).select("id", "history_no")
    previous = previous.toDF("previous_id", "previous_history_no")
    history = after.read(model.ADDRESSES).select(
        "id", "nif", "history_no", *ADDRESS_FIELDS, "created_at", "source_store"
    )
    return history.join(previous, col("id") == col("previous_id"), "left")


def load_till_exports(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, deliveries: int = 2
) -> DataFrame:
    """Load the mart, add raw till exports in batches, reload them all, and return their facts."""
    sources = Sources.in_folder(spark, data_dir)
    mart_dir = str(
        MartBuild.from_folder(spark, data_dir, out_dir).publish().warehouse.root
    )
    export_lines = sources["till_export_lines"]
    files = number_rows(export_lines.select("file_name").distinct(), ["file_name"])
    for batch_index in range(deliveries):
        batch_files = files.filter(col("id") % deliveries == batch_index)
        batch = lookup_join(
            export_lines,
            batch_files,
            ["file_name"],
            spread_by=["line_no"],
            how="left_semi",
        )
        exports.load_exports(
            sources.using(till_export_lines=batch), mart_dir, LOAD_TIME
        )
    release = exports.load_exports(sources, mart_dir, LOAD_TIME)
    value_cols = ("sale_date", "nif", "sku", "quantity", "unit_price", "total_amount")
    export_facts = exports.read_export_facts(release)
    return export_facts.select(
        "file_name", "line_position", "id", "document_num", *value_cols
    )


def replay_quarantine(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    date_formats: Sequence[str] = LENIENT_DATE_FORMATS,
) -> DataFrame:
    """Load the mart, retry quarantined lines with extra date formats, and return each outcome."""
    before = MartBuild.from_folder(spark, data_dir, out_dir).publish()
    max_id = highest(before.read(model.SALES), "id")
    after = replay.replay_quarantine(spark, str(before.warehouse.root), date_formats)
    still_rejected = after.read(model.REJECTED_LINES).select(
        *lines.SOURCE_KEY, "reason"
    )
    recovered = lines.with_source_key(
        after.read(model.SALES).filter(col("id") > max_id)
    )
    value_cols = ("id", "sale_date", "nif", "sku", "quantity", "total_amount")
    return union_all([still_rejected, recovered.select(*lines.SOURCE_KEY, *value_cols)])


def reload_store_period(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    days: DateRange = DateRange(date(2024, 1, 1), date(2025, 5, 31)),
) -> DataFrame:
    """Load the facts, deduplicate till facts in a date range, and compare by store and month."""
    before = _load_tables(spark, data_dir, out_dir, *SALES_TABLES)
    till_rows = Sources.in_folder(spark, data_dir)["till_rows"]
    after = maintenance.deduplicate_till_facts(before, till_rows, days)

    def aggregate_by_month(release: Release, count_alias: str) -> DataFrame:
        month = period_start(col("sale_date"), "month").alias("month_start")
        by_month = release.read(model.SALES).groupBy("store_id", month)
        return by_month.agg(F.count("*").alias(count_alias), sum_sales_cents())

    previous = aggregate_by_month(before, "earlier_lines").drop("cents")
    return (
        aggregate_by_month(after, "num_lines")
        .join(previous, ["store_id", "month_start"])
        .select(
            "store_id",
            "month_start",
            "num_lines",
            cents_to_euros("cents").alias("total_sales"),
            (col("earlier_lines") - col("num_lines")).alias("removed_lines"),
        )
    )


def cascade_delete(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    inactive_since: date = date(2023, 6, 1),
    material: str = "Trigo",
) -> DataFrame:
    """Load the mart, then cascade-delete inactive customers and products of the given material."""
    before = MartBuild.from_folder(spark, data_dir, out_dir).publish()
    to_delete = {
        model.CUSTOMERS: maintenance.find_inactive_customers(
            before, DateRange(inactive_since)
        ),
        model.PRODUCTS: before.read(model.PRODUCTS).filter(col("material") == material),
    }
    after = maintenance.delete_cascading(before, to_delete)
    counts = _count_release_rows(model.STAR_TABLES, before=before, after=after)
    return counts.groupBy("table_name").agg(
        F.sum("before").alias("rows_before"),
        (F.sum("before") - F.sum("after")).alias("rows_deleted"),
        F.sum("after").alias("rows_after"),
    )


def merge_product_catalogue(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the product dimension, upsert the master list into it, and show what changed."""
    loaded = _load_tables(spark, data_dir, out_dir, model.PRODUCTS)
    master = Sources.in_folder(spark, data_dir)["master_products"]
    merged = maintenance.upsert_products(loaded, master)
    changes = merged.read(maintenance.PRODUCT_CHANGES)
    products = (
        merged.read(model.PRODUCTS).drop("source_store").join(changes, "id", "left")
    )
    return products.fillna({"change_kind": "unchanged"})


def _load_tables(
    spark: SparkSession, data_dir: str, out_dir: str | None, *tables: str
) -> Release:
    return MartBuild.from_folder(spark, data_dir, out_dir).publish(tables)


def _count_release_rows(tables: Sequence[str], **releases: Release) -> DataFrame:
    """Return partial row counts, one column per release, for the caller to sum by table.

    Folders shared by several releases are scanned only once.
    """
    counts = []
    for table in tables:
        release_folders = {
            name: set(release.tables[table].folders)
            for name, release in releases.items()
        }
        # Always include the group of all releases, so a table without folders gets a count of 0.
        folder_groups = {tuple(releases): []}
        for folder in sorted(set().union(*release_folders.values())):
            names = tuple(
                name for name in release_folders if folder in release_folders[name]
            )
            folder_groups.setdefault(names, []).append(folder)
        for names, folders in folder_groups.items():
            count = releases[names[0]].with_folders(table, folders).row_counts([table])
            counts.append(
                count.select("table_name", *(col("row_count").alias(n) for n in names))
            )
    return union_all(counts)
