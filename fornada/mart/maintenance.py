"""Corrections to a published mart. Each publishes a new release and leaves the old one intact."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when, xxhash64

from fornada import model
from fornada.functions.parsing import finite_or_null
from fornada.functions.text import null_to_empty
from fornada.mart.build import write_table
from fornada.model import DateRange
from fornada.operators.frames import any_of, highest
from fornada.operators.joins import lookup_join
from fornada.operators.numbering import number_rows
from fornada.operators.sieve import prefilter_by_keys
from fornada.operators.survivors import first_per_key
from fornada.plans.conform import cast_till_rows
from fornada.plans.dimensions import PRODUCT_COLUMNS
from fornada.plans.facts import (
    FACT_COLUMNS,
    FACT_PARTITIONS,
    by_day,
    repartition_if_scattered,
)
from fornada.plans.star import PublishedStar
from fornada.quality.constraints import MART_FOREIGN_KEYS
from fornada.quality.integrity import require_integrity
from fornada.session import run_concurrently
from fornada.sources.schemas import TILL_FIELDS
from fornada.storage.scratch import scratch_scope, stage
from fornada.storage.warehouse import (
    Release,
    Table,
    partition_filter,
    collect_partition_values,
)

PRODUCT_CHANGES = "product_changes"
_PRODUCT_VALUE_COLUMNS = ("name", "description", "price", "material")


def replace_period(
    release: Release, store_id: int, days: DateRange, facts: DataFrame
) -> Release:
    """Overwrite one store's facts in a date range with `facts`.

    Only the affected month partitions are rewritten and validated. Other files are unchanged, and
    are read only if `facts` contains new ids. Raises ValueError for facts of other stores or dates.
    """
    in_scope = (col("store_id") == store_id) & days.holds(col("sale_date"))
    old_facts = PublishedStar(release).sales(days).filter(in_scope)
    months = collect_partition_values(old_facts, FACT_PARTITIONS)
    retained = release.read(model.SALES).filter(
        partition_filter(FACT_PARTITIONS, months) & ~in_scope
    )
    with scratch_scope(release.warehouse.spark):
        facts = stage(facts.select(*FACT_COLUMNS), "replacement")
        if invalid_row := facts.filter(~in_scope.eqNullSafe(True)).first():
            raise ValueError(
                f"fact {invalid_row['id']} is not of store {store_id} within {days}"
            )
        no_new_ids = facts.join(old_facts, "id", "left_anti").isEmpty()
        partition_rows = retained.select(*FACT_COLUMNS).union(facts)
        patch = write_table(release.warehouse, model.SALES, by_day(partition_rows))
    new_release = release.followed_by([release.patched(patch, months)])
    require_integrity(release.followed_by([patch]) if no_new_ids else new_release)
    return new_release.publish()


def deduplicate_till_facts(
    release: Release, till_rows: DataFrame, days: DateRange
) -> Release:
    """Remove the facts in a date range that came from duplicate till rows.

    Rows that match on every field are duplicates, and the first is kept. A fact is removed only if
    it has a duplicate's line number and values, so `till_rows` may be any subset of the loaded rows.
    """
    source_rows = till_rows.filter(days.holds_text(col("sale_date")))
    existing = (
        PublishedStar(release).sales(days).filter(col("store_id") == model.TILL_STORE)
    )
    join_keys = ["line_ref", "sale_date", "nif", "sku", "quantity", "unit_price"]
    with scratch_scope(release.warehouse.spark):
        duplicates = cast_till_rows(
            _find_duplicate_till_rows(source_rows)
        ).withColumnRenamed("line_no", "line_ref")
        deduplicated = existing.join(
            stage(duplicates.select(*join_keys)), join_keys, "left_anti"
        )
        return replace_period(release, model.TILL_STORE, days, deduplicated)


def delete_cascading(release: Release, to_delete: Mapping[str, DataFrame]) -> Release:
    """Delete dimension rows, given as `id`s per table, and cascade to their facts and addresses.

    Remaining rows and their ids are unchanged. Only months with deleted facts are rewritten.
    """
    if invalid_tables := sorted(set(to_delete) - set(model.DIMENSION_TABLES)):
        raise ValueError(f"not dimension tables: {invalid_tables}")
    spark = release.warehouse.spark
    with scratch_scope(spark):
        stage_tasks = (
            partial(stage, df.select("id").distinct(), "ids")
            for df in to_delete.values()
        )
        ids_by_table = dict(zip(to_delete, run_concurrently(spark, *stage_tasks)))
        targets = {table: {"id": df} for table, df in ids_by_table.items()}
        for fk in MART_FOREIGN_KEYS:
            if fk.parent in ids_by_table and fk.table in release.tables:
                targets.setdefault(fk.table, {})[fk.column] = ids_by_table[fk.parent]
        delete_tasks = (
            partial(_delete_rows, release, *target) for target in targets.items()
        )
        tables = run_concurrently(spark, *delete_tasks)
    return require_integrity(release.followed_by(tables)).publish()


def find_inactive_customers(release: Release, days: DateRange) -> DataFrame:
    """Return customers with no sales in the date range, e.g. those past a retention period."""
    active_ids = (
        PublishedStar(release).sales(days).select(col("customer_id").alias("id"))
    )
    return release.read(model.CUSTOMERS).join(active_ids.distinct(), "id", "left_anti")


def upsert_products(release: Release, master: DataFrame) -> Release:
    """Upsert a product master list into the product dimension.

    Existing SKUs keep their ids and are updated with the non-null master values. New SKUs get the
    next ids, in master list order. For duplicate SKUs in the list, the first row is used. The
    `PRODUCT_CHANGES` table records which ids this merge 'inserted' or 'updated'.
    """
    existing = release.read(model.PRODUCTS)
    incoming = first_per_key(master.filter(col("sku") != ""), ["sku"], ["id"])
    incoming = incoming.withColumn("price", finite_or_null(col("price")))
    incoming = incoming.select(
        "sku", struct("id", *_PRODUCT_VALUE_COLUMNS).alias("listed")
    )

    updates = {
        name: coalesce(f"listed.{name}", name) for name in _PRODUCT_VALUE_COLUMNS
    }
    is_changed = any_of(~value.eqNullSafe(col(name)) for name, value in updates.items())
    is_new = col("id").isNull()
    change_kind = when(is_new, "inserted").when(is_changed, "updated")
    joined = existing.join(incoming, "sku", "full").withColumns(
        {**updates, "change_kind": change_kind}
    )

    warehouse = release.warehouse
    with scratch_scope(warehouse.spark):
        merged = stage(joined, "merged")
        new_rows = merged.filter(is_new).drop("id")
        inserted = number_rows(
            new_rows, ["listed.id"], start=highest(existing, "id") + 1
        )
        products = merged.filter(~is_new).unionByName(inserted)
        changes = products.select("id", "change_kind").dropna()
        tables = run_concurrently(
            warehouse.spark,
            partial(warehouse.write, model.PRODUCTS, products.select(*PRODUCT_COLUMNS)),
            partial(warehouse.write, PRODUCT_CHANGES, changes),
        )
    return release.followed_by(tables).publish()


def _find_duplicate_till_rows(till_rows: DataFrame) -> DataFrame:
    """Return duplicates of earlier till rows, comparing values only for rows that share a hash."""
    value_cols = [null_to_empty(col(name)) for name in TILL_FIELDS]
    hashed = till_rows.withColumn("digest", xxhash64(*value_cols))
    duplicate_hashes = hashed.groupBy("digest").count().filter(col("count") > 1)
    candidates = stage(
        prefilter_by_keys(hashed, duplicate_hashes, ["digest"]).drop("digest"),
        "suspects",
    )
    first_occurrences = candidates.groupBy(*value_cols).agg(
        F.min("line_no").alias("line_no")
    )
    return candidates.join(first_occurrences, "line_no", "left_anti")


def _delete_rows(
    release: Release, table: str, ids_by_column: Mapping[str, DataFrame]
) -> Table:
    """Rewrite a table, dropping rows where any column in `ids_by_column` matches one of its ids."""
    existing = flagged = release.read(table)
    for column, ids in ids_by_column.items():
        flags = ids.select(col("id").alias(column), lit(True).alias(f"_hit_{column}"))
        flagged = lookup_join(
            flagged, flags, [column], spread_by=["id"], sample_from=existing
        )
    should_delete = any_of(
        col(f"_hit_{column}").isNotNull() for column in ids_by_column
    )
    retained = flagged.filter(~should_delete).select(*existing.columns)
    if table != model.SALES:
        return release.warehouse.write(table, retained)
    months = collect_partition_values(flagged.filter(should_delete), FACT_PARTITIONS)
    rewritten = repartition_if_scattered(
        retained.filter(partition_filter(FACT_PARTITIONS, months))
    )
    return release.patched(write_table(release.warehouse, table, rewritten), months)
