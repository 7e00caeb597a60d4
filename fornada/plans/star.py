"""Star schema access for reports, backed by a published mart or directly by the sources."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, make_date

from fornada import model
from fornada.functions.money import sum_sales_cents
from fornada.model import ALL_TIME, STORE_IDS, DateRange
from fornada.plans import dimensions
from fornada.plans.addresses import address_dimension
from fornada.plans.conform import filter_by_sale_date
from fornada.plans.lines import accepted, source_lines
from fornada.sources.catalog import Sources
from fornada.storage.scratch import stage
from fornada.storage.warehouse import Release


class Star(ABC):
    """Star schema interface. Facts carry date, NIF and SKU, so joins need no surrogate keys."""

    @abstractmethod
    def sales(
        self, date_range: DateRange = ALL_TIME, stores: Sequence[int] = STORE_IDS
    ) -> DataFrame:
        """Return accepted lines for the dates and stores. `DOCUMENT_KEY` identifies a document."""

    @abstractmethod
    def dimension(self, table: str) -> DataFrame:
        """Return the named dimension, one of `model.DIMENSION_TABLES`."""


@dataclass(frozen=True)
class PublishedStar(Star):
    """A star schema over one mart release. Use it for repeated reporting: it prunes partitions."""

    release: Release

    def sales(
        self, date_range: DateRange = ALL_TIME, stores: Sequence[int] = STORE_IDS
    ) -> DataFrame:
        month_range = DateRange(
            date_range.start and date_range.start.replace(day=1), date_range.end
        )
        partition_filter = month_range.holds(
            make_date("sale_year", "sale_month", lit(1))
        )
        partition_filter &= col("store_id").isin(list(stores))
        return self._facts.filter(partition_filter & date_range.holds(col("sale_date")))

    def dimension(self, table: str) -> DataFrame:
        return self.release.read(table)

    @cached_property
    def _facts(self) -> DataFrame:
        """The fact table, shared across reports so that its files are listed only once."""
        return self.release.read(model.SALES)


@dataclass(frozen=True)
class LiveStar(Star):
    """The star schema a load would publish, computed without assigning ids or writing a mart."""

    sources: Sources

    @classmethod
    def in_folder(cls, spark: SparkSession, folder: str) -> LiveStar:
        return cls(Sources.in_folder(spark, folder))

    def sales(
        self, date_range: DateRange = ALL_TIME, stores: Sequence[int] = STORE_IDS
    ) -> DataFrame:
        sources = (
            self.sources
            if date_range == ALL_TIME
            else filter_by_sale_date(self.sources, date_range)
        )
        lines = accepted(source_lines(sources, stores or STORE_IDS))
        return lines if stores else lines.limit(0)

    def dimension(self, table: str) -> DataFrame:
        sources = self.sources
        match table:
            case model.DATES:
                return dimensions.date_dimension(dimensions.sale_days(sources))
            case model.CUSTOMERS:
                return dimensions.disambiguate_emails(
                    stage(dimensions.deduplicate_customers(sources))
                )
            case model.ADDRESSES:
                customers = dimensions.deduplicate_customers(sources).withColumn(
                    "id", col("nif")
                )
                return address_dimension(sources, customers).drop("id", "customer_id")
            case model.PRODUCTS:
                return dimensions.products_in_one_pass(sources)
            case model.STORES_TABLE:
                return dimensions.store_dimension(sources.spark)
            case model.DOCUMENT_TYPES_TABLE:
                return dimensions.document_type_dimension(sources.spark)
        raise LookupError(f"no dimension is called {table!r}")


def document_values(facts: DataFrame, *attributes: str) -> DataFrame:
    """Aggregate facts to one row per document with `cents`, `num_lines` and `attributes`."""
    by_document = facts.groupBy(*model.DOCUMENT_KEY, *attributes)
    return by_document.agg(sum_sales_cents(), count("*").alias("num_lines"))
