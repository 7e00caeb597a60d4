"""Reprocess quarantined lines with additional date formats."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    from_json,
    inline,
    monotonically_increasing_id,
    struct,
)
from pyspark.sql.types import StructType

from fornada import model
from fornada.mart.incremental import IncrementalLoad
from fornada.plans import lines
from fornada.sources.catalog import Sources
from fornada.sources.schemas import SCHEMAS
from fornada.storage.scratch import scratch_scope, stage
from fornada.storage.warehouse import Release, Warehouse

_ITEM_SCHEMA = "sku string, name string, price double, material string, qty int"


def replay_quarantine(
    spark: SparkSession, mart_dir: str, date_formats: Sequence[str]
) -> Release:
    """Reprocess lines rejected for an invalid date, using their stored raw values.

    Lines that now pass validation become facts, under their existing document if there is one. The
    rest stay quarantined with the first reason that still applies. Both are published atomically,
    existing facts are unchanged, and the replay is idempotent. The original sources are not needed.
    """
    release = Warehouse(spark, mart_dir).current()
    with scratch_scope(spark):
        rejected = release.read(model.REJECTED_LINES).filter(col("reason") == "date")
        rejected = stage(
            rejected.withColumn("handle", monotonically_increasing_id()), "undated"
        )
        sources = Sources.empty(spark).reading_dates(date_formats)
        sources = sources.using(
            order_documents=_documents(rejected), till_rows=_restore_till_rows(rejected)
        )

        key_lookup = rejected.select(
            col("handle").alias("order_ref"), "source_id", "item_no"
        )
        items = lines.document_lines(sources, with_raw=True)
        source_refs = {
            "order_ref": col("source_id"),
            "line_ref": col("item_no").cast("bigint"),
        }
        items = (
            items.join(key_lookup, "order_ref")
            .withColumns(source_refs)
            .select(*items.columns)
        )

        increment = IncrementalLoad(release)
        increment.add_members(
            sources, datetime.fromisoformat(release.notes["load_time"])
        )
        increment.add_lines(items.unionByName(lines.till_lines(sources, with_raw=True)))
        return increment.publish()


def _documents(quarantine: DataFrame) -> DataFrame:
    """Rebuild each quarantined item as a single-item document, using `handle` as its `doc_seq`."""
    schema = StructType([*SCHEMAS["order_documents"]]).add(
        "item", StructType.fromDDL(_ITEM_SCHEMA)
    )
    parsed = _parse_raw_values(quarantine, model.DOCUMENT_STORE, schema)
    item = struct(col("item").dropFields("qty").alias("product"), "item.qty")
    documents = parsed.withColumns({"doc_seq": col("handle"), "items": array(item)})
    return documents.select(*SCHEMAS["order_documents"].names)


def _restore_till_rows(quarantine: DataFrame) -> DataFrame:
    return _parse_raw_values(quarantine, model.TILL_STORE, SCHEMAS["till_rows"]).drop(
        "handle"
    )


def _parse_raw_values(
    quarantine: DataFrame, store_id: int, schema: StructType
) -> DataFrame:
    store_rows = quarantine.filter(col("store_id") == store_id)
    return stage(
        store_rows.select("handle", inline(array(from_json("raw", schema)))), "raw"
    )
