"""Control totals that reconcile independently computed counts and amounts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    lit,
    when,
    zeroifnull,
)

from fornada.functions.bits import bitmap_bit_mask, bitmap_word_index
from fornada.functions.money import cents, cents_to_euros, sum_sales_cents
from fornada.functions.parsing import finite_or_null
from fornada.functions.periods import period_label, period_start
from fornada.model import REJECTED_LINES, SALES
from fornada.operators.frames import sum_columns, union_all
from fornada.plans.lines import source_lines
from fornada.sources.catalog import Sources
from fornada.storage.warehouse import Release


def reconcile(sources: Sources, release: Release) -> DataFrame:
    """Return line counts and amounts by store and month across sources, facts and quarantine.

    `source_lines` equals `loaded_lines` plus `rejected_lines` when no lines were dropped or
    duplicated. Lines without a date are assigned to the period 'unknown'.
    """
    source_amount = cents(col("quantity") * finite_or_null(col("unit_price")))
    monthly_totals = union_all(
        [
            _monthly_totals(source_lines(sources), "source", source_amount),
            _monthly_totals(release.read(SALES), "loaded", cents(col("total_amount"))),
            _monthly_totals(release.read(REJECTED_LINES), "rejected", lit(0.0)),
        ]
    )
    period = coalesce(period_label(col("month"), "month"), lit("unknown"))
    return (
        monthly_totals.fillna(0)
        .groupBy("store_id", period.alias("period"))
        .agg(
            *sum_columns("source_lines", "loaded_lines", "rejected_lines"),
            *(
                cents_to_euros(F.sum(name)).alias(name)
                for name in ("source_amount", "loaded_amount")
            ),
        )
    )


def yearly_summary(sales: DataFrame) -> DataFrame:
    """Summarize stored facts by store and year: line count, id range, document count and sales.

    Document numbers are dense, so the exact distinct count uses 64-bit bitmaps, one per row.
    """
    document_num = col("document_num")
    partial_totals = sales.groupBy(
        "store_id", "sale_year", bitmap_word_index(document_num)
    ).agg(
        count("*").alias("num_lines"),
        F.min("id").alias("min_id"),
        F.max("id").alias("max_id"),
        zeroifnull(bit_count(bit_or(bitmap_bit_mask(document_num)))).alias(
            "num_documents"
        ),
        sum_sales_cents(),
    )
    return partial_totals.groupBy("store_id", "sale_year").agg(
        F.sum("num_lines").alias("num_lines"),
        F.min("min_id").alias("min_id"),
        F.max("max_id").alias("max_id"),
        F.sum("num_documents").alias("num_documents"),
        cents_to_euros(F.sum("cents")).alias("total_sales"),
    )


def items_total(items: Column) -> Column:
    """Sum price times quantity over a document's items, in euros; null if any item lacks either."""

    def add_item_cents(acc: Column, item: Column) -> Column:
        return acc + cents(finite_or_null(item["product"]["price"]) * item["qty"])

    return aggregate(
        items, lit(0.0), add_item_cents, lambda total: cents_to_euros(total)
    )


def compare_order_totals(documents: DataFrame) -> DataFrame:
    """Compare each document's stored and computed totals, with status ok, mismatch or unknown."""
    totals = documents.select(
        "doc_seq",
        cents_to_euros(cents(finite_or_null(col("total")))).alias("stored_total"),
        items_total(col("items")).alias("computed_total"),
    )
    totals_match = col("stored_total") == col("computed_total")
    status = (
        when(totals_match, "ok").when(~totals_match, "mismatch").otherwise("unknown")
    )
    return totals.withColumn("status", status)


def _monthly_totals(lines: DataFrame, prefix: str, amount: Column) -> DataFrame:
    month = period_start(col("sale_date"), "month").alias("month")
    return lines.groupBy("store_id", month).agg(
        count("*").alias(f"{prefix}_lines"), F.sum(amount).alias(f"{prefix}_amount")
    )
