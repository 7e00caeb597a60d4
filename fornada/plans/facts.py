"""The sales fact table: accepted lines with fact ids, document numbers and dimension ids."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    greatest,
    lit,
    month,
    raise_error,
    spark_partition_id,
    struct,
    to_json,
    when,
    year,
)

from fornada.functions.parsing import iso_day
from fornada.model import (
    DOCUMENT_KEY,
    DOCUMENT_STORE,
    FIRST_DOCUMENT_NUMBER,
    RELATIONAL_STORE,
    TILL_STORE,
)
from fornada.operators.frames import union_all
from fornada.operators.joins import HotKeySample, lookup_join
from fornada.operators.numbering import number_rows
from fornada.plans.lines import (
    LINE_COLUMNS,
    NO_ORDER,
    accepted,
    headers_from_lines,
    rejection_reason,
    till_lines,
)
from fornada.session import ROWS_PER_TASK, small_tasks
from fornada.sources.catalog import Sources

FACT_COLUMNS = (
    "id",
    "document_num",
    "date_id",
    "customer_id",
    "product_id",
    *LINE_COLUMNS,
    "total_amount",
)
DOCUMENT_IDS = ("document_num", "date_id", "customer_id")
FACT_PARTITIONS = ("store_id", "sale_year", "sale_month")
# Above this many excess output files per task, a shuffle is worth its cost.
_FILES_PER_TASK = 32


class FactDistribution(NamedTuple):
    """The fact row count, and whether each task would write to many monthly partitions."""

    num_facts: int
    scattered: bool


def number_lines(lines: DataFrame, first_id: int = 1) -> DataFrame:
    """Assign sequential fact ids to source lines, in the order the shops recorded them.

    Rejected lines sort last, so the accepted ids have no gaps and a single pass over the sources
    produces both the facts and the quarantine.
    """
    sort_keys = [rejection_reason().isNotNull(), "store_id", "order_ref", "line_ref"]
    return number_rows(lines, sort_keys, start=first_id)


def document_headers(
    sources: Sources, parsed_till_lines: DataFrame | None = None
) -> DataFrame:
    """Return a header for every sales document, with the columns of `headers_from_lines`.

    Orders and order documents are included even without an accepted line, so they consume a
    document number. Orders also carry the `created_at` and `document_type_id` their items lack.
    Pass materialized `till_lines` as `parsed_till_lines` to avoid parsing them again.
    """
    parsed_till_lines = (
        till_lines(sources) if parsed_till_lines is None else parsed_till_lines
    )
    orders = sources["shop_orders"].select(
        lit(RELATIONAL_STORE).alias("store_id"),
        col("id").alias("order_ref"),
        col("created_at").cast("date").alias("sale_date"),
        col("customer_nif").alias("nif"),
        "created_at",
        "document_type_id",
    )
    documents = sources["order_documents"].select(
        lit(DOCUMENT_STORE).alias("store_id"),
        col("doc_seq").alias("order_ref"),
        iso_day(col("date")).alias("sale_date"),
        "customer.nif",
    )
    order_headers = union_all([orders, documents]).withColumn(
        "document_ref", col("order_ref")
    )
    return union_all([order_headers, headers_from_lines(accepted(parsed_till_lines))])


def headers_of_facts(facts: DataFrame) -> DataFrame:
    """Return the numbered document headers of stored facts, keyed like source lines."""
    source_ref = when(col("store_id") == TILL_STORE, NO_ORDER).otherwise(
        col("order_ref")
    )
    rekeyed = facts.withColumns(
        {"document_ref": col("order_ref"), "order_ref": source_ref}
    )
    return rekeyed.select(*DOCUMENT_KEY, "document_ref", "document_num").distinct()


def number_documents(
    headers: DataFrame, first_number: int = FIRST_DOCUMENT_NUMBER
) -> DataFrame:
    """Assign document numbers from one global sequence, ordered by store and `document_ref`."""
    return number_rows(
        headers, ["store_id", "document_ref"], "document_num", first_number
    )


def build_fact_rows(
    lines: DataFrame,
    documents: DataFrame,
    dates: DataFrame,
    customers: DataFrame,
    products: DataFrame,
) -> DataFrame:
    """Join document numbers and dimension ids to numbered, accepted lines.

    Date and customer are looked up once per document instead of once per line. A line with no
    matching date, customer or product fails the job; it is neither written nor dropped.
    """
    headers = with_date_and_customer(
        documents, dates, ids_by_key(customers, "nif", "customer_id")
    )
    headers = headers.select(*DOCUMENT_KEY, "document_ref", *DOCUMENT_IDS)
    product_ids = ids_by_key(products, "sku", "product_id")
    sample = HotKeySample(lines, ["sku"], DOCUMENT_KEY)
    facts = lookup_join(
        lines, product_ids, ["sku"], spread_by=["id"], sample_from=sample
    )
    facts = lookup_join(
        facts, headers, DOCUMENT_KEY, spread_by=["id"], sample_from=sample
    )
    return validate_facts(facts.withColumn("order_ref", col("document_ref")))


def ids_by_key(dimension: DataFrame, key: str, name: str) -> DataFrame:
    return dimension.select(key, col("id").alias(name))


def with_date_and_customer(
    documents: DataFrame, dates: DataFrame, customer_lookup: DataFrame
) -> DataFrame:
    """Add `date_id` and the `customer_lookup` columns (joined on NIF) to numbered documents."""
    date_ids = ids_by_key(dates, "sale_date", "date_id")
    salt_columns = ["document_num"]
    sample = HotKeySample(documents, ["nif"], ["sale_date"])
    joined = lookup_join(
        documents, customer_lookup, ["nif"], spread_by=salt_columns, sample_from=sample
    )
    return lookup_join(
        joined, date_ids, ["sale_date"], spread_by=salt_columns, sample_from=sample
    )


def validate_facts(facts: DataFrame) -> DataFrame:
    """Select `FACT_COLUMNS`, failing the job on a null date, customer or product id."""
    required_ids = {
        name: _require_id(name) for name in ("date_id", "customer_id", "product_id")
    }
    return facts.withColumns(required_ids).select(*FACT_COLUMNS)


def by_day(facts: DataFrame) -> DataFrame:
    """Range-partition facts by store, date and id, so a high-volume day can span many tasks."""
    return facts.repartitionByRange("store_id", "sale_date", "id")


def repartition_if_scattered(
    facts: DataFrame, spread: FactDistribution | None = None
) -> DataFrame:
    """Repartition facts only if tasks span many months. Pass `spread` if already measured."""
    return by_day(facts) if (spread or measure_distribution(facts)).scattered else facts


def measure_distribution(facts: DataFrame) -> FactDistribution:
    """Count the facts and check for excess output files in one pass.

    Uses tasks as small as the write tasks. A larger task reads many unrelated files, which would
    make any table with a long history look poorly clustered.
    """
    files = with_partition_columns(facts).select(*FACT_PARTITIONS, spark_partition_id())
    files = (
        files.toDF(*FACT_PARTITIONS, "task").groupBy(*FACT_PARTITIONS, "task").count()
    )
    excess_files = count("*") - 2 * count_distinct(*FACT_PARTITIONS)
    num_tasks = greatest(F.max("task") + 1, F.sum("count") / ROWS_PER_TASK)
    with small_tasks(facts.sparkSession):
        num_facts, scattered = files.agg(
            F.sum("count"), excess_files > _FILES_PER_TASK * num_tasks
        ).first()
    return FactDistribution(num_facts or 0, bool(scattered))


def laid_out(facts: DataFrame) -> DataFrame:
    """Add the `FACT_PARTITIONS` columns and sort within partitions so files are ordered by date.

    A task writes a file for every month it holds, so apply `by_day` first to poorly clustered facts.
    """
    return with_partition_columns(facts).sortWithinPartitions(
        *FACT_PARTITIONS, "sale_date", "id"
    )


def with_partition_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {"sale_year": year("sale_date"), "sale_month": month("sale_date")}
    )


def _require_id(id_column: str) -> Column:
    line_json = to_json(struct("store_id", "line_ref", "sale_date", "nif", "sku"))
    return coalesce(
        id_column, raise_error(concat(lit(f"no {id_column} for "), line_json))
    )
