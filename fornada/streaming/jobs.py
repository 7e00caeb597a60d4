"""Backfill jobs that replay a folder of source tables through a streaming query.

`out_dir` must be new or empty to avoid double-counting rows. If it is omitted, the job performs a
dry run that writes to the scratch folder.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fornada.plans.lines import accepted_schema
from fornada.sources.catalog import Sources
from fornada.storage.files import SharedPath
from fornada.storage.scratch import new_scratch_path
from fornada.storage.warehouse import Release, Warehouse
from fornada.streaming import customers, sales
from fornada.streaming.backfill import backfill


def stream_document_facts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream order documents into a table of sale lines with exactly-once semantics."""
    output_path = _resolve_output_dir(spark, out_dir)
    backfill(
        Sources.in_folder(spark, data_dir),
        ["order_documents"],
        lambda stream_sources: sales.start_document_lines(stream_sources, output_path),
    )
    return spark.read.schema(accepted_schema()).parquet(
        f"{output_path}/{sales.SALE_LINES}"
    )


def stream_order_lines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Join the order and order item streams to produce sale lines."""
    tables = ("shop_orders", "shop_order_items")
    release = _run_backfill(spark, data_dir, out_dir, sales.start_order_lines, *tables)
    return release.read(sales.SALE_LINES)


def stream_till_documents(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Aggregate streamed till lines into documents, updating them with late-arriving lines."""
    release = _run_backfill(
        spark, data_dir, out_dir, sales.start_till_documents, "till_rows"
    )
    return sales.read_till_documents(release)


def stream_daily_store_sales(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally aggregate daily sales per store from all three shops' streams."""
    tables = ("shop_order_items", "order_documents", "till_rows")
    release = _run_backfill(spark, data_dir, out_dir, sales.start_daily_sales, *tables)
    return sales.read_daily_sales(release)


def stream_customer_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert each customer's highest-priority record from two streams, keeping ids stable."""
    tables = ("order_documents", "till_rows")
    release = _run_backfill(
        spark, data_dir, out_dir, customers.start_customers, *tables
    )
    return customers.read_customers(release)


def stream_new_addresses(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Record unregistered addresses found in streamed order documents."""
    start_query = customers.start_new_addresses
    release = _run_backfill(spark, data_dir, out_dir, start_query, "order_documents")
    return customers.read_new_addresses(release)


def _run_backfill(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    start_query: Callable[[Sources, Warehouse], StreamingQuery],
    *tables: str,
) -> Release:
    warehouse = Warehouse(spark, _resolve_output_dir(spark, out_dir))
    sources = Sources.in_folder(spark, data_dir)
    backfill(
        sources, tables, lambda stream_sources: [start_query(stream_sources, warehouse)]
    )
    return warehouse.current()


def _resolve_output_dir(spark: SparkSession, out_dir: str | None) -> str:
    if out_dir and SharedPath(spark, out_dir).glob("*"):
        raise ValueError(f"{out_dir} is not empty")
    return out_dir or new_scratch_path(spark, "output")
