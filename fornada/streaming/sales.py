"""Streaming queries for sales. Incoming tables in `sources` are streams; the rest are static."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from fornada.functions.money import cents, cents_to_euros
from fornada.model import DOCUMENT_STORE, REJECTED_LINES, TILL_STORE
from fornada.operators.frames import sum_columns
from fornada.operators.joins import lookup_join, semi_join
from fornada.plans import lines
from fornada.session import run_concurrently
from fornada.sources.catalog import Sources
from fornada.storage.scratch import stage, stage_compressed
from fornada.storage.warehouse import Release, Table, Warehouse
from fornada.streaming.runner import (
    AVAILABLE_NOW_TRIGGER,
    Trigger,
    append,
    multiplex_streams,
    start_publishing,
    demultiplex_batch,
)

SALE_LINES = "sale_lines"
SEEN_ORDERS = "seen_orders"
EARLY_ITEMS = "early_items"
TILL_DOCUMENTS = "till_documents"
DAILY_SALES = "daily_sales"


def start_document_lines(
    sources: Sources, out_dir: str, trigger: Trigger = AVAILABLE_NOW_TRIGGER
) -> list[StreamingQuery]:
    """Append the lines of incoming `order_documents` to `<out_dir>/sale_lines`.

    Invalid lines go to `<out_dir>/rejected_lines`. Both outputs are append-only, so Spark's
    built-in file sink provides exactly-once delivery.
    """
    tables = {
        SALE_LINES: lines.accepted(lines.document_lines(sources)),
        REJECTED_LINES: lines.rejected(lines.document_lines(sources, with_raw=True)),
    }
    return [
        df.writeStream.trigger(**trigger).start(
            f"{out_dir}/{name}",
            "parquet",
            checkpointLocation=f"{out_dir}/_checkpoint/{name}",
        )
        for name, df in tables.items()
    ]


def start_order_lines(
    sources: Sources, warehouse: Warehouse, trigger: Trigger = AVAILABLE_NOW_TRIGGER
) -> StreamingQuery:
    """Join `shop_orders` and `shop_order_items` into `SALE_LINES`, regardless of arrival order.

    Items that arrive before their order are buffered in `EARLY_ITEMS` and joined when it arrives.
    A stream-stream join would keep every item in state indefinitely and could not split a skewed
    order across partitions.
    """
    orders_df = sources["shop_orders"]
    items_df = sources["shop_order_items"]

    def create_initial_tables() -> list[Table]:
        return [
            Table.empty(SEEN_ORDERS, orders_df.schema),
            Table.empty(EARLY_ITEMS, items_df.schema),
            Table.empty(SALE_LINES, lines.accepted_schema()),
        ]

    def process_batch(batch: DataFrame, release: Release) -> Release:
        new_orders_df, new_items_df = demultiplex_batch(batch).values()
        buffered_items_df = semi_join(
            release.read(EARLY_ITEMS), new_orders_df.select("id"), "order_id"
        )
        updated_sources = sources.using(
            shop_orders=release.read(SEEN_ORDERS).unionByName(new_orders_df)
        )
        batch_sources = _filter_sources_for_items(
            stage_compressed(buffered_items_df.unionByName(new_items_df), "items"),
            updated_sources,
        )
        lines_df = lines.relational_lines(batch_sources, with_raw=True)
        matched_df = stage_compressed(
            lines_df.filter(col("sale_date").isNotNull()), "matched"
        )
        dated_orders_df = (
            batch_sources["shop_orders"]
            .dropna(subset="created_at")
            .select("id")
            .toDF("order_id")
        )
        unmatched_df = lookup_join(
            new_items_df,
            dated_orders_df,
            ["order_id"],
            spread_by=["id"],
            how="left_anti",
        )
        outputs = {
            EARLY_ITEMS: unmatched_df.select(*new_items_df.columns),
            SEEN_ORDERS: new_orders_df,
            SALE_LINES: lines.accepted(matched_df),
            REJECTED_LINES: lines.rejected(matched_df),
        }
        append_tasks = (partial(append, release, *output) for output in outputs.items())
        return release.followed_by(run_concurrently(warehouse.spark, *append_tasks))

    return start_publishing(
        multiplex_streams(orders=orders_df, items=items_df),
        warehouse,
        create_initial_tables,
        process_batch,
        trigger,
    )


def read_pending_items(release: Release) -> DataFrame:
    """Return the buffered items whose order has not arrived yet."""
    seen_orders_df = release.read(SEEN_ORDERS).select(col("id").alias("order_id"))
    return lookup_join(
        release.read(EARLY_ITEMS),
        seen_orders_df,
        ["order_id"],
        spread_by=["id"],
        how="left_anti",
    )


def start_till_documents(
    sources: Sources, warehouse: Warehouse, trigger: Trigger = AVAILABLE_NOW_TRIGGER
) -> StreamingQuery:
    """Aggregate incoming `till_rows` into `TILL_DOCUMENTS`, one document per customer and day.

    Late-arriving lines are appended as partial aggregates, which `read_till_documents` merges.
    """
    partials_df = lines.accepted(lines.till_lines(sources)).select(
        "sale_date",
        "nif",
        col("line_ref").alias("order_ref"),
        lit(1).alias("num_lines"),
        col("quantity").alias("total_quantity"),
        cents(col("total_amount")).alias("cents"),
    )

    def process_batch(batch: DataFrame, release: Release) -> Release:
        return release.followed_by(
            [
                append(
                    release,
                    TILL_DOCUMENTS,
                    _merge_partial_documents(batch),
                    _merge_partial_documents,
                )
            ]
        )

    initial_tables = [
        Table.empty(TILL_DOCUMENTS, _merge_partial_documents(partials_df).schema)
    ]
    return start_publishing(
        partials_df, warehouse, lambda: initial_tables, process_batch, trigger
    )


def read_till_documents(release: Release) -> DataFrame:
    documents_df = _merge_partial_documents(release.read(TILL_DOCUMENTS))
    return documents_df.withColumn("total_sales", cents_to_euros("cents")).drop("cents")


def start_daily_sales(
    sources: Sources, warehouse: Warehouse, trigger: Trigger = AVAILABLE_NOW_TRIGGER
) -> StreamingQuery:
    """Update `DAILY_SALES` from incoming order items, order documents and till rows.

    The table has one row per store and day, so it is small enough to rewrite on every batch.
    """

    def to_partial_aggregates(lines_df: DataFrame) -> DataFrame:
        return lines.accepted(lines_df).select(
            "store_id",
            "sale_date",
            cents(col("total_amount")).alias("cents"),
            lit(1).cast("bigint").alias("num_transactions"),
        )

    document_and_till_df = to_partial_aggregates(
        lines.source_lines(sources, (DOCUMENT_STORE, TILL_STORE))
    )

    def process_batch(batch: DataFrame, release: Release) -> Release:
        batch_dfs = demultiplex_batch(batch)
        item_sales_df = to_partial_aggregates(
            lines.relational_lines(
                _filter_sources_for_items(batch_dfs["items"], sources)
            )
        )
        combined_df = (
            release.read(DAILY_SALES)
            .unionByName(batch_dfs["lines"])
            .unionByName(item_sales_df)
        )
        daily_df = combined_df.groupBy("store_id", "sale_date").agg(
            *sum_columns("cents", "num_transactions")
        )
        return release.followed_by([warehouse.write(DAILY_SALES, daily_df)])

    return start_publishing(
        multiplex_streams(
            items=sources["shop_order_items"], lines=document_and_till_df
        ),
        warehouse,
        lambda: [Table.empty(DAILY_SALES, document_and_till_df.schema)],
        process_batch,
        trigger,
    )


def read_daily_sales(release: Release) -> DataFrame:
    return release.read(DAILY_SALES).select(
        "store_id",
        "sale_date",
        cents_to_euros("cents").alias("total_sales"),
        "num_transactions",
        (cents_to_euros("cents") / col("num_transactions")).alias(
            "avg_transaction_value"
        ),
    )


def _merge_partial_documents(pieces: DataFrame) -> DataFrame:
    return pieces.groupBy("sale_date", "nif").agg(
        F.min("order_ref").alias("order_ref"),
        *sum_columns("num_lines", "total_quantity", "cents"),
    )


def _filter_sources_for_items(items: DataFrame, sources: Sources) -> Sources:
    """Restrict `sources` to `items` and the orders, customers and products they reference."""

    def stage_referenced_rows(
        table: str, referencing_df: DataFrame, foreign_key: str
    ) -> DataFrame:
        df = sources[table]
        return stage(
            semi_join(df, referencing_df.select(foreign_key), df.columns[0]), table
        )

    orders_df, products_df = run_concurrently(
        sources.spark,
        partial(stage_referenced_rows, "shop_orders", items, "order_id"),
        partial(stage_referenced_rows, "shop_products", items, "product_id"),
    )
    customers_df = stage_referenced_rows("shop_customers", orders_df, "customer_nif")
    return sources.using(
        shop_order_items=items,
        shop_orders=orders_df,
        shop_products=products_df,
        shop_customers=customers_df,
    )
