"""Incrementally load a delivery into a mart, preserving existing rows."""

from __future__ import annotations

from datetime import datetime
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when, xxhash64

from fornada import model
from fornada.mart import deliveries
from fornada.mart.build import SALES_TABLES, MartBuild, write_table
from fornada.operators.differences import Differences
from fornada.operators.frames import (
    any_of,
    constant_table,
    get_min_max,
    highest,
    union_with_label,
    union_all,
)
from fornada.operators.joins import semi_join, anti_join
from fornada.operators.sieve import prefilter_by_keys
from fornada.plans import addresses, dimensions, facts, lines
from fornada.quality.integrity import require_integrity
from fornada.session import run_concurrently
from fornada.sources.catalog import Sources
from fornada.storage.scratch import scratch_scope, stage, stage_compressed
from fornada.storage.warehouse import (
    Release,
    Table,
    Warehouse,
    partition_filter,
    collect_partition_values,
)

INCREMENTAL_TABLES = (model.DATES, model.CUSTOMERS, model.PRODUCTS, model.SALES)

# Maps each source table of sale lines to its store id and its key column in the fact table.
_LINE_SOURCES = {
    "shop_order_items": (model.RELATIONAL_STORE, "line_ref"),
    "order_documents": (model.DOCUMENT_STORE, "order_ref"),
    "till_rows": (model.TILL_STORE, "line_ref"),
}
_LINE_VALUE_COLUMNS = ("sale_date", "nif", "sku", "quantity", "unit_price")
# Compare deliveries in blocks of about a dozen lines, as one rejected line makes its block differ.
_BLOCK_BITS = {"line_ref": 4, "order_ref": 1, "id": 10}


def load_increment(
    sources: Sources, warehouse: Warehouse, load_time: datetime
) -> Release:
    """Insert the dates, customers, products and lines in `sources` that are not yet in the mart.

    Existing rows keep their values and ids; new ids and document numbers continue from the current
    maximum. The load is idempotent, so deliveries may overlap. Rows from unnumbered files are
    identified by file name and position. Raises ValueError if a previously loaded line or file has
    different content. Address histories are also extended if the mart has them.

    A delivery must include the orders, customers and products referenced by its order items.
    """
    current_release = warehouse.current()
    with scratch_scope(sources.spark):
        if not current_release.tables:
            return MartBuild(sources, warehouse, load_time).publish(SALES_TABLES)
        increment, sources = IncrementalLoad(current_release), sources.landed()
        for table, df in deliveries.unnumbered_tables(sources).items():
            sources = sources.using(**{table: increment.register(table, df).rows})
        new_lines, _ = run_concurrently(
            sources.spark,
            partial(_find_new_lines, sources, increment.sales),
            partial(increment.add_members, sources, load_time),
        )
        run_concurrently(
            sources.spark,
            partial(increment.add_lines, new_lines),
            partial(increment.add_addresses, sources),
        )
        return increment.publish(load_time=str(load_time))


def load_addresses(
    sources: Sources, warehouse: Warehouse, load_time: datetime
) -> Release:
    """Like `load_increment`, but only for customers and their address histories."""
    with scratch_scope(sources.spark):
        increment, sources = IncrementalLoad(warehouse.current()), sources.landed()
        increment.add_customers(dimensions.deduplicate_customers(sources), load_time)
        increment.add_addresses(sources)
        return increment.publish(load_time=str(load_time))


def changed_rows(before: Release, after: Release) -> DataFrame:
    """Count the rows of `before` that were updated or deleted in `after`, per incremental table.

    Tables that only had folders appended are not scanned, since their existing files are unchanged.
    """
    spark = after.warehouse.spark

    def hash_rows(release: Release, table: str) -> DataFrame:
        return release.read(table).select("id", xxhash64("*").alias("digest"))

    def count_changes(table: str) -> DataFrame:
        if after.contains(before, table):
            return constant_table(spark, "changed_rows bigint", [(0,)])
        hashed_dfs = hash_rows(before, table), hash_rows(after, table)
        differences = Differences(*hashed_dfs, _BLOCK_BITS["id"])
        before_df, after_df = (differences.narrow(df, "id") for df in hashed_dfs)
        changed_df = before_df.join(after_df, ["id", "digest"], "left_anti")
        return changed_df.agg(count("*").alias("changed_rows"))

    counts = run_concurrently(
        spark, *(partial(count_changes, table) for table in INCREMENTAL_TABLES)
    )
    return union_with_label(dict(zip(INCREMENTAL_TABLES, counts)), "table_name")


class IncrementalLoad:
    """Writes new rows for an existing mart as additional files and publishes them atomically.

    Add dates, customers and products before the lines and addresses that reference them.
    """

    def __init__(self, stored: Release):
        self._stored = stored
        self._warehouse = stored.warehouse
        self._changed: dict[str, Table] = {}
        self._new_facts: list[Table] = []
        self._notes: dict[str, object] = {}

    @cached_property
    def sales(self) -> DataFrame:
        """The fact table as it was before this increment."""
        return self._stored.read(model.SALES)

    def register(self, table: str, df: DataFrame) -> deliveries.Delivery:
        """Assign source ids to rows from unnumbered files and record new files in the ledger."""
        store_id, key = _LINE_SOURCES[table]
        store_filter = col("store_id") == store_id
        rejected = (
            self._stored.read(model.REJECTED_LINES)
            .filter(store_filter)
            .select("source_id")
        )
        used_ids = self.sales.filter(store_filter).select(key).union(rejected)
        max_id = highest(
            used_ids.filter(col(key) >= deliveries.FILE_NUMBERING_START), key
        )
        delivery = deliveries.register(self._stored, table, df, max_id)
        self._append(model.DELIVERED_FILES, delivery.new_files)
        return delivery

    def add_members(self, sources: Sources, load_time: datetime) -> None:
        """Add new date, customer and product dimension members found in `sources`."""
        run_concurrently(
            sources.spark,
            partial(self.add_days, dimensions.sale_days(sources)),
            partial(
                self.add_customers, dimensions.deduplicate_customers(sources), load_time
            ),
            partial(self.add_products, dimensions.products_in_one_pass(sources)),
        )

    def add_days(self, days: DataFrame) -> None:
        existing = self._stored.read(model.DATES)
        new_dates = anti_join(days, existing, ["sale_date"])
        self._append(
            model.DATES, dimensions.date_dimension(new_dates, _next_id(existing))
        )

    def add_customers(self, customers: DataFrame, load_time: datetime) -> None:
        existing = self._stored.read(model.CUSTOMERS)
        new_rows = _filter_new_records(customers, existing, "nif")
        df = dimensions.customer_dimension(
            new_rows, load_time, _next_id(existing), stored=existing
        )
        self._append(model.CUSTOMERS, df)

    def add_products(self, products: DataFrame) -> None:
        existing = self._stored.read(model.PRODUCTS)
        new_rows = _filter_new_records(products, existing, "sku")
        self._append(
            model.PRODUCTS, dimensions.product_dimension(new_rows, _next_id(existing))
        )

    def add_addresses(self, sources: Sources) -> None:
        """Extend the address histories, if the mart has them, and retry orphan addresses."""
        if model.ADDRESSES not in self._stored.tables:
            return
        incoming = sources["shop_addresses"]
        customers = self._so_far().read(model.CUSTOMERS)
        orphans = self._stored.read(model.ORPHAN_ADDRESSES).join(
            incoming, "id", "left_anti"
        )
        sources = sources.using(shop_addresses=incoming.unionByName(orphans))
        existing = self._stored.read(model.ADDRESSES)
        self._replace(
            model.ADDRESSES,
            addresses.extend_address_dimension(existing, sources, customers),
        )
        self._replace(
            model.ORPHAN_ADDRESSES, addresses.ownerless_addresses(sources, customers)
        )

    def add_lines(self, new_lines: DataFrame) -> None:
        """Write accepted lines to the fact table and quarantine the rest.

        `new_lines` must be read using `with_raw` and exclude existing facts. Any that were
        previously quarantined are revalidated. Call only once per load.
        """
        watermarks = self._stored.notes.get("last_numbers") or _last_stored_numbers(
            self.sales
        )
        numbered = facts.number_lines(new_lines, watermarks[0] + 1)
        documents = self._documents(lines.accepted(numbered), watermarks[1] + 1)
        dimension_dfs = map(
            self._so_far().read, (model.DATES, model.CUSTOMERS, model.PRODUCTS)
        )
        fact_rows = facts.build_fact_rows(
            lines.accepted(numbered, "id"), documents, *dimension_dfs
        )

        rejected = self._stored.read(model.REJECTED_LINES)
        incoming = lines.with_source_key(numbered)
        join_keys = list(lines.SOURCE_KEY)
        retried = stage(
            rejected.select(*join_keys).join(incoming, join_keys, "left_semi"), "keys"
        )
        unchanged = rejected.join(retried, join_keys, "left_anti")
        quarantine = unchanged.unionByName(lines.rejected_from_numbered(numbered))
        new_facts, _ = run_concurrently(
            self._warehouse.spark,
            partial(write_table, self._warehouse, model.SALES, facts.by_day(fact_rows)),
            partial(self._replace, model.REJECTED_LINES, quarantine),
        )
        self._new_facts = [new_facts]
        self._notes["last_numbers"] = _last_numbers(
            self._warehouse.read(new_facts), watermarks
        )

    def add_rejected(self, df: DataFrame) -> None:
        """Quarantine rows that could not be parsed as lines. Must be called after `add_lines`."""
        self._append(model.REJECTED_LINES, df)

    def publish(self, **notes: object) -> Release:
        # Skip existing facts: they were validated on publish, and dimensions are append-only here.
        require_integrity(
            self._so_far().without(model.SALES).followed_by(self._new_facts)
        )
        tables = [*self._changed.values(), *map(self._stored.extended, self._new_facts)]
        return self._stored.followed_by(tables, **self._notes, **notes).publish()

    def _so_far(self) -> Release:
        return self._stored.followed_by(list(self._changed.values()))

    def _documents(self, accepted: DataFrame, next_number: int) -> DataFrame:
        """Assign document numbers, reusing the existing document's for late-arriving lines."""
        join_keys = list(model.DOCUMENT_KEY)
        months = collect_partition_values(
            facts.with_partition_columns(accepted), facts.FACT_PARTITIONS
        )
        candidates = self.sales.filter(partition_filter(facts.FACT_PARTITIONS, months))
        candidates = prefilter_by_keys(
            candidates, accepted, ["store_id", "sale_date", "nif"]
        )
        headers = lines.headers_from_lines(accepted).withColumnRenamed(
            "document_ref", "new_ref"
        )
        joined = stage(
            headers.join(facts.headers_of_facts(candidates), join_keys, "left"),
            "documents",
        )
        is_new = col("document_num").isNull()
        new_docs = joined.filter(is_new).select(
            *join_keys, col("new_ref").alias("document_ref")
        )
        existing_docs = joined.filter(~is_new).drop("new_ref")
        return facts.number_documents(new_docs, next_number).unionByName(existing_docs)

    def _append(self, name: str, df: DataFrame) -> None:
        self._changed[name] = self._so_far().extended(self._warehouse.write(name, df))

    def _replace(self, name: str, df: DataFrame) -> None:
        self._changed[name] = self._warehouse.write(name, df)


def _find_new_lines(sources: Sources, sales: DataFrame) -> DataFrame:
    """Return incoming lines not yet in `sales`. Only facts in the incoming key range are read."""
    tasks = (
        partial(_prune_matching_blocks, sources, sales, table)
        for table in _LINE_SOURCES
    )
    pruned_tables, candidates = zip(*run_concurrently(sources.spark, *tasks))
    sources = sources.using(**dict(zip(_LINE_SOURCES, pruned_tables)))
    orders = semi_join(
        sources["shop_orders"], sources["shop_order_items"].select("order_id"), "id"
    )

    fact_struct = struct(*_LINE_VALUE_COLUMNS).alias("fact")
    existing = lines.with_source_key(union_all(candidates)).select(
        *lines.SOURCE_KEY, fact_struct
    )
    incoming = lines.source_lines(sources.using(shop_orders=orders), with_raw=True)
    joined = lines.with_source_key(incoming).join(
        existing, list(lines.SOURCE_KEY), "left"
    )

    # Compare order items on quantity only; other values come from tables that may have changed.
    is_changed = when(
        col("store_id") == model.RELATIONAL_STORE,
        col("quantity") != col("fact.quantity"),
    ).otherwise(
        any_of(col(name) != col(f"fact.{name}") for name in _LINE_VALUE_COLUMNS)
    )
    changes = stage_compressed(
        joined.filter(col("fact").isNull() | is_changed), "delivered"
    )
    if (
        conflict := changes.filter(col("fact").isNotNull())
        .select(*lines.SOURCE_KEY)
        .first()
    ):
        raise ValueError(
            f"the line {conflict.asDict()} was loaded before with other content"
        )
    return changes.select(*incoming.columns)


def _prune_matching_blocks(
    sources: Sources, sales: DataFrame, table: str
) -> tuple[DataFrame, DataFrame]:
    """Return a table's incoming rows and its store's facts, excluding key blocks that match."""
    (store_id, key), df = _LINE_SOURCES[table], sources[table]
    source_key = df.columns[0]
    existing = sales.filter(
        (col("store_id") == store_id) & col(key).between(*get_min_max(df, source_key))
    )
    if store_id == model.RELATIONAL_STORE:
        incoming, value_cols = df.withColumnRenamed(source_key, key), ["quantity"]
        existing = existing.select("store_id", "order_ref", key, *value_cols)
    else:
        incoming, value_cols = lines.source_lines(sources, [store_id]), [
            "line_ref",
            *_LINE_VALUE_COLUMNS,
        ]
    compare_cols = dict.fromkeys([key, *value_cols])
    quantity = col("quantity").cast("bigint")
    sides = (
        t.withColumn("quantity", quantity).select(*compare_cols)
        for t in (incoming, existing)
    )
    differences = Differences(*sides, _BLOCK_BITS[key])
    return stage_compressed(differences.narrow(df, source_key)), differences.narrow(
        existing, key
    )


def _filter_new_records(
    incoming: DataFrame, existing: DataFrame, key: str
) -> DataFrame:
    """Return the incoming records whose key is not in `existing`.

    Keys are compared first so that, if few are new, Spark drops the rest before the shuffle.
    """
    new_keys = stage(incoming.select(key).join(existing, key, "left_anti"), "keys")
    return incoming.join(new_keys, key, "left_semi")


def _next_id(table: DataFrame) -> int:
    return highest(table, "id") + 1


def _last_stored_numbers(sales: DataFrame) -> tuple[int, int]:
    """Return the maximum fact id and document number across the whole mart.

    A full load numbers the till last, so the other stores are only queried for values above the
    till's maximum. This lets Spark skip files using Parquet statistics.
    """
    is_till = col("store_id") == model.TILL_STORE
    defaults = (0, model.FIRST_DOCUMENT_NUMBER - 1)
    max_id, max_document_num = _last_numbers(sales.filter(is_till), defaults)
    above_till_max = (col("id") > max_id) | (col("document_num") > max_document_num)
    return _last_numbers(
        sales.filter(~is_till & above_till_max), (max_id, max_document_num)
    )


def _last_numbers(sales: DataFrame, lower_bounds: tuple[int, int]) -> tuple[int, int]:
    """Return the maximum fact id and document number, each no less than its lower bound."""
    max_values = sales.agg(F.max("id"), F.max("document_num")).first()
    return tuple(
        max(value or 0, bound) for value, bound in zip(max_values, lower_bounds)
    )
