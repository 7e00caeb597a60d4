"""Shared definitions for the data mart: stores, document types, table names and date ranges."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column

from fornada.functions.parsing import iso_day

# Each store is a source system. When sources conflict, the lowest store id takes precedence.
RELATIONAL_STORE = 1
DOCUMENT_STORE = 2
TILL_STORE = 3

# Stores: id, name, location.
STORES = (
    (RELATIONAL_STORE, "Doce Norte", "Viseu"),
    (DOCUMENT_STORE, "Aroma da Sé", "Lisboa"),
    (TILL_STORE, "Pastel & Tradição", "Coimbra"),
)
STORE_IDS = tuple(store_id for store_id, _, _ in STORES)

# Sales document types: id, display name, code used in order documents.
DOCUMENT_TYPES = (
    (1, "Fatura", "fatura"),
    (2, "Recibo", "recibo"),
    (3, "Fatura Simplificada", "fatura_simplificada"),
)
RECEIPT = 2

FIRST_DOCUMENT_NUMBER = 100_000_000
UNSPECIFIED = "Não Especificado"

SALES = "sales"
DATES = "d_dates"
CUSTOMERS = "d_customers"
ADDRESSES = "d_customer_addresses"
PRODUCTS = "d_products"
STORES_TABLE = "d_stores"
DOCUMENT_TYPES_TABLE = "d_document_types"
DIMENSION_TABLES = (
    DATES,
    CUSTOMERS,
    ADDRESSES,
    PRODUCTS,
    STORES_TABLE,
    DOCUMENT_TYPES_TABLE,
)
STATIC_TABLES = (STORES_TABLE, DOCUMENT_TYPES_TABLE)
STAR_TABLES = (SALES, *DIMENSION_TABLES)

REJECTED_LINES = "rejected_lines"
ORPHAN_ADDRESSES = "ownerless_addresses"
DELIVERED_FILES = "delivered_files"

# Composite key shared by all lines of a sales document. Date and customer are included because
# they are the only way to group till lines into documents.
DOCUMENT_KEY = ("store_id", "order_ref", "sale_date", "nif")


@dataclass(frozen=True)
class DateRange:
    """An inclusive date range. A missing bound is open-ended; a reversed range is empty."""

    start: date | None = None
    end: date | None = None

    @classmethod
    def trailing_year(cls, as_of: date) -> DateRange:
        """Return the default reporting range: 365 days before `as_of` through `as_of`."""
        return cls(as_of - timedelta(days=365), as_of)

    @classmethod
    def calendar_year(cls, year: int) -> DateRange:
        return cls(date(year, 1, 1), date(year, 12, 31))

    @classmethod
    def before(cls, day: date) -> DateRange:
        return cls(end=day - timedelta(days=1))

    def __and__(self, other: DateRange) -> DateRange:
        """Return the intersection of the two ranges."""
        return DateRange(
            max(filter(None, (self.start, other.start)), default=None),
            min(filter(None, (self.end, other.end)), default=None),
        )

    def holds(self, day: Column) -> Column:
        """Return a predicate testing whether `day` is in the range."""
        return self._between(day, self.start, self.end)

    def holds_text(self, date_string: Column) -> Column:
        """Return a predicate testing whether the string is a valid yyyy-MM-dd date in the range.

        ISO date strings sort chronologically, so the bounds are compared as strings, which allows
        predicate pushdown.
        """
        bounds = (bound and bound.isoformat() for bound in (self.start, self.end))
        return self._between(date_string, *bounds) & iso_day(date_string).isNotNull()

    @staticmethod
    def _between(value: Column, low: object, high: object) -> Column:
        condition = value.isNotNull()
        if low is not None:
            condition &= value >= low
        if high is not None:
            condition &= value <= high
        return condition


ALL_TIME = DateRange()
