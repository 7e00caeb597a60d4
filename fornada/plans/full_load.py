"""Build the facts and the quarantine of a full load, with two shuffles for most lines.

For shops that record orders, fact ids follow the order sequence. Lines are joined to products while
still narrow, then range-partitioned by order, which serves both the header join and id assignment.
Till lines are numbered first, then joined to their receipts in date-range partitions. Tables with
duplicate keys fall back to the general path, `facts.build_fact_rows`.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct

from fornada.model import DOCUMENT_STORE, RELATIONAL_STORE, TILL_STORE
from fornada.operators.frames import union_all
from fornada.operators.joins import HotKeySample, lookup_join, range_partitioned_lookup
from fornada.operators.numbering import number_range_partitioned_rows
from fornada.plans import facts, lines
from fornada.plans.facts import DOCUMENT_IDS
from fornada.session import run_concurrently, estimate_task_count
from fornada.sources.catalog import Sources


class LoadResult(NamedTuple):
    """Write-ready facts with ids starting at 1, the last id assigned, and the rejected rows."""

    sales: DataFrame
    last_id: int
    rejected: DataFrame


@dataclass(frozen=True)
class FullLoad:
    """A full load from the sources, their numbered `till_lines` and `documents`, and dimensions."""

    sources: Sources
    till_lines: DataFrame
    documents: DataFrame
    dates: DataFrame
    customers: DataFrame
    products: DataFrame

    def run(self) -> LoadResult:
        """Build each store's facts concurrently, then offset their ids into one sequence."""
        results = run_concurrently(
            self.sources.spark, self._relational, self._embedded, self._till
        )
        sales, last_id = [], 0
        for result in results:
            sales.append(result.sales.withColumn("id", col("id") + last_id))
            last_id += result.last_id
        return LoadResult(
            union_all(sales), last_id, union_all(result.rejected for result in results)
        )

    def _relational(self) -> LoadResult:
        if not self._has_unique_keys("shop_orders", "shop_customers"):
            return self._by_document_key(RELATIONAL_STORE)
        registered = self.sources["shop_customers"].select(
            "nif", col("nif").alias("registered")
        )
        customers = self._customer_ids().join(registered, "nif", "left")
        orders = self._headers(RELATIONAL_STORE, customers).select(
            col("order_ref").alias("order_id"),
            col("nif").alias("customer_nif"),
            col("registered").alias("nif"),
            "created_at",
            "document_type_id",
            *DOCUMENT_IDS,
        )
        products = self.sources["shop_products"].withColumnRenamed("id", "product_id")
        products = products.select("product_id", "sku", "price")
        products = lookup_join(
            products, self._product_ids(), ["sku"], spread_by=["product_id"]
        )

        items = self.sources["shop_order_items"]
        num_ranges = estimate_task_count(self.sources.spark, items.count())
        sample = HotKeySample(items, ["product_id"], ["order_id"])
        joined = lookup_join(
            items, products, ["product_id"], spread_by=["id"], sample_from=sample
        )
        joined = range_partitioned_lookup(
            joined,
            orders,
            "order_id",
            "id",
            ranges=num_ranges,
            sample_from=items,
            sample=sample,
        )
        numbered = _number_accepted_lines(
            lines.item_lines(joined, items.columns, True, *DOCUMENT_IDS, "sku_id")
        )
        return _build_load_result(numbered, lines.rejected_from_numbered(numbered))

    def _embedded(self) -> LoadResult:
        if not self._has_unique_keys("order_documents"):
            return self._by_document_key(DOCUMENT_STORE)
        headers = self._headers(DOCUMENT_STORE, self._customer_ids())
        headers = headers.select("order_ref", "sale_date", "nif", *DOCUMENT_IDS)
        items = lines.document_lines(self.sources).drop("sale_date", "nif")
        num_ranges = estimate_task_count(self.sources.spark, items.count())
        sample = HotKeySample(items, ["sku"], ["order_ref"])
        line_key = ["order_ref", "line_ref"]
        joined = lookup_join(
            items, self._product_ids(), ["sku"], spread_by=line_key, sample_from=sample
        )
        joined = range_partitioned_lookup(
            joined,
            headers,
            "order_ref",
            "line_ref",
            ranges=num_ranges,
            sample_from=items,
            sample=sample,
        )
        rejected = lines.rejected(lines.document_lines(self.sources, with_raw=True))
        return _build_load_result(_number_accepted_lines(joined), rejected)

    def _till(self) -> LoadResult:
        """Build till facts. The join partitions by date range, so the write needs no shuffle."""
        items = lines.accepted(self.till_lines, "id")
        receipt_key = ["sale_date", "nif"]
        headers = self._headers(TILL_STORE, self._customer_ids())
        headers = headers.select(
            *receipt_key, col("document_ref").alias("order_ref"), *DOCUMENT_IDS
        )
        product_ids = facts.ids_by_key(self.products, "sku", "product_id")
        num_lines = items.count()
        num_ranges = estimate_task_count(self.sources.spark, num_lines)
        items, sample = items.drop("order_ref"), HotKeySample(
            items, ["sku"], receipt_key
        )
        joined = lookup_join(
            items, product_ids, ["sku"], spread_by=["id"], sample_from=sample
        )
        joined = range_partitioned_lookup(
            joined,
            headers,
            receipt_key,
            "id",
            ranges=num_ranges,
            sample_from=items,
            sample=sample,
        )
        sales = facts.validate_facts(
            lines.accepted(joined, "id", *DOCUMENT_IDS, "product_id")
        )
        return LoadResult(
            sales, num_lines, lines.rejected_from_numbered(self.till_lines)
        )

    def _by_document_key(self, store_id: int) -> LoadResult:
        numbered = facts.number_lines(
            lines.source_lines(self.sources, [store_id], with_raw=True)
        )
        valid_lines = lines.accepted(numbered, "id")
        documents = self.documents.filter(col("store_id") == store_id)
        sales = facts.build_fact_rows(
            valid_lines, documents, self.dates, self.customers, self.products
        )
        return LoadResult(
            facts.by_day(sales),
            valid_lines.count(),
            lines.rejected_from_numbered(numbered),
        )

    def _headers(self, store_id: int, customer_lookup: DataFrame) -> DataFrame:
        documents = self.documents.filter(col("store_id") == store_id)
        return facts.with_date_and_customer(documents, self.dates, customer_lookup)

    def _customer_ids(self) -> DataFrame:
        return facts.ids_by_key(self.customers, "nif", "customer_id")

    def _product_ids(self) -> DataFrame:
        """Map SKUs to dimension ids, aliased `sku_id` as order items already have `product_id`."""
        return facts.ids_by_key(self.products, "sku", "sku_id")

    def _has_unique_keys(self, *table_names: str) -> bool:
        tables = (self.sources[name] for name in table_names)
        checks = (
            t.agg((count("*") == count_distinct(t[0])).alias("unique")) for t in tables
        )
        return all(is_unique for (is_unique,) in union_all(checks).collect())


def _number_accepted_lines(partitioned_lines: DataFrame) -> DataFrame:
    return number_range_partitioned_rows(
        partitioned_lines, ["order_ref", "line_ref"], lines.rejection_reason().isNull()
    )


def _build_load_result(numbered: DataFrame, rejected: DataFrame) -> LoadResult:
    valid_lines = lines.accepted(numbered, "id", *DOCUMENT_IDS, "sku_id")
    sales = facts.validate_facts(valid_lines.withColumnRenamed("sku_id", "product_id"))
    distribution = facts.measure_distribution(sales)
    return LoadResult(
        facts.repartition_if_scattered(sales, distribution),
        distribution.num_facts,
        rejected,
    )
