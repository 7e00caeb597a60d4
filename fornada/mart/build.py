"""Full load: build a validated release of the star schema from the three shops' sources."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from fornada import defaults, model
from fornada.mart import deliveries
from fornada.operators.frames import union_all
from fornada.plans import addresses, dimensions, facts, lines
from fornada.plans.full_load import FullLoad, LoadResult
from fornada.quality.integrity import require_integrity
from fornada.session import run_concurrently, once, small_tasks
from fornada.sources.catalog import Sources
from fornada.storage.scratch import scratch_scope
from fornada.storage.warehouse import Draft, Release, Table, Warehouse

MART_SOURCES = (
    "shop_customers",
    "shop_addresses",
    "shop_products",
    "shop_orders",
    "shop_order_items",
    "order_documents",
    "till_rows",
)
MART_TABLES = (
    *model.STAR_TABLES,
    model.REJECTED_LINES,
    model.ORPHAN_ADDRESSES,
    model.DELIVERED_FILES,
)
# These tables and their dependencies make up the mart without its address history.
SALES_TABLES = (model.SALES, model.REJECTED_LINES, model.DELIVERED_FILES)

# The tables that each table references, which are therefore written with it.
_PARENT_TABLES = {
    model.SALES: (model.DATES, model.CUSTOMERS, model.PRODUCTS, *model.STATIC_TABLES),
    model.ADDRESSES: (model.CUSTOMERS,),
    model.ORPHAN_ADDRESSES: (model.CUSTOMERS,),
}


def load_mart(sources: Sources, mart_dir: str, load_time: datetime) -> Release:
    """Build, validate and publish the whole mart, replacing any existing one in `mart_dir`.

    Invalid lines and orphan addresses go to quarantine tables. Any other failure raises and
    publishes nothing; retrying with the same arguments resumes where it stopped. A load from a
    database or a DataFrame restarts instead, since those sources may have changed undetected.
    """
    sources.require(*MART_SOURCES)
    with scratch_scope(sources.spark):
        return MartBuild(
            sources, Warehouse(sources.spark, mart_dir), load_time
        ).publish()


def write_table(warehouse: Warehouse, name: str, rows: DataFrame) -> Table:
    """Write rows using the mart table's storage layout; for facts, see `facts.laid_out`."""
    if name == model.SALES:
        with small_tasks(warehouse.spark):
            return warehouse.write(name, facts.laid_out(rows), facts.FACT_PARTITIONS)
    return warehouse.write(name, rows)


class MartBuild:
    """A load in progress. Completed tables are checkpointed to disk for crash recovery."""

    def __init__(self, sources: Sources, warehouse: Warehouse, load_time: datetime):
        if load_time is None:
            raise ValueError("a load needs a load time")
        self.sources = sources.landed()
        self.warehouse = warehouse
        self.load_time = load_time
        source_version = sources.fingerprint() if sources.show_changes() else uuid4()
        self.draft = Draft(
            warehouse, {"sources": source_version, "load_time": load_time}
        )

    @classmethod
    def from_folder(
        cls, spark: SparkSession, data_dir: str, mart_dir: str | None = None
    ) -> MartBuild:
        """Create a build from a folder of Parquet tables, using the default load time."""
        warehouse = Warehouse.at_or_scratch(spark, mart_dir)
        return cls(Sources.in_folder(spark, data_dir), warehouse, defaults.LOAD_TIME)

    def write(self, *names: str) -> Release:
        """Write the named tables and their dependencies.

        Returns an unpublished release of all tables written so far. A full load reassigns surrogate
        keys, so no table from an earlier mart carries over.
        """
        with scratch_scope(self.sources.spark):
            session = _BuildSession(self, with_facts=model.SALES in names)
            run_concurrently(
                self.sources.spark, *(partial(session.table, name) for name in names)
            )
        metadata = {"load_time": str(self.load_time)}
        return Release(
            self.warehouse,
            self.draft.base.number + 1,
            dict(self.draft.tables),
            metadata,
        )

    def publish(self, names: Sequence[str] = MART_TABLES) -> Release:
        """Write any missing tables, validate ids and foreign keys, and publish atomically."""
        planned = set(names).union(
            self.draft.tables, *(_PARENT_TABLES.get(name, ()) for name in names)
        )
        if dropped_tables := sorted(
            set(self.draft.base.tables) & set(MART_TABLES) - planned
        ):
            raise ValueError(
                f"this load would leave {self.warehouse.root} without {dropped_tables}"
            )
        return require_integrity(self.write(*names)).publish()


class _BuildSession:
    """A single run of a resumable load, with the scratch tables shared by its steps."""

    def __init__(self, build: MartBuild, with_facts: bool):
        self.build = build
        self.sources = build.sources
        self.with_facts = with_facts
        self.loaded = once(self._load_lines)

    def table(self, name: str) -> Table:
        """Return a mart table, writing it first unless it is already complete."""
        return self.build.draft.step(name, partial(self._write, name))

    def _write(self, name: str) -> Table:
        if name != model.DELIVERED_FILES:
            return write_table(self.build.warehouse, name, self._plan(name))
        unnumbered = deliveries.unnumbered_tables(self.sources)
        if not unnumbered:
            return deliveries.empty_ledger()
        entries = (
            deliveries.build_ledger_entries(*table) for table in unnumbered.items()
        )
        return self.build.warehouse.write(name, union_all(entries))

    def _read(self, name: str) -> DataFrame:
        return self.build.warehouse.read(self.table(name))

    def _plan(self, name: str) -> DataFrame:
        sources = self.sources
        match name:
            case model.DATES:
                return dimensions.date_dimension(dimensions.sale_days(sources))
            case model.CUSTOMERS:
                deduped = dimensions.deduplicate_by_priority(
                    dimensions.customer_records(sources), "nif"
                )
                return dimensions.customer_dimension(deduped, self.build.load_time)
            case model.ADDRESSES:
                return addresses.address_dimension(sources, self._read(model.CUSTOMERS))
            case model.ORPHAN_ADDRESSES:
                return addresses.ownerless_addresses(
                    sources, self._read(model.CUSTOMERS)
                )
            case model.PRODUCTS:
                return dimensions.product_dimension(
                    dimensions.winning_products(sources)
                )
            case model.STORES_TABLE:
                return dimensions.store_dimension(sources.spark)
            case model.DOCUMENT_TYPES_TABLE:
                return dimensions.document_type_dimension(sources.spark)
            case model.REJECTED_LINES if self.with_facts:
                return self.loaded().rejected
            case model.REJECTED_LINES:
                return lines.rejected(lines.source_lines(sources, with_raw=True))
            case model.SALES:
                return self.loaded().sales
        raise LookupError(f"the mart has no table called {name!r}")

    def _load_lines(self) -> LoadResult:
        """Write every dimension the facts reference, then build the facts and rejected lines."""
        (till_lines, documents), dates, customers, products, *_ = run_concurrently(
            self.sources.spark,
            self._documents,
            *(partial(self._read, name) for name in _PARENT_TABLES[model.SALES]),
        )
        return FullLoad(
            self.sources, till_lines, documents, dates, customers, products
        ).run()

    def _documents(self) -> tuple[DataFrame, DataFrame]:
        """Return the numbered till lines and all numbered documents. Receipts derive from the lines."""
        till_lines = facts.number_lines(lines.till_lines(self.sources, with_raw=True))
        return till_lines, facts.number_documents(
            facts.document_headers(self.sources, till_lines)
        )
