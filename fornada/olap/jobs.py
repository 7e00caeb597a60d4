"""Predefined report jobs over a directory of source tables.

Most read the sources directly through a `LiveStar`. To report on a loaded mart, pass a cube over
a `PublishedStar` to the underlying report functions. Jobs that write output take an `out_dir`; if
it is omitted, they write to the scratch directory as a trial run.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession

from fornada import model
from fornada.defaults import REPORT_RANGE
from fornada.mart.build import SALES_TABLES, MartBuild
from fornada.model import ALL_TIME, DateRange
from fornada.olap import navigation, pivot, publishing, reports, summaries
from fornada.olap.cube import Cube
from fornada.olap.reports import DEFAULT_TOP_N
from fornada.plans.star import LiveStar
from fornada.storage.scratch import stage
from fornada.storage.warehouse import Release, Warehouse

STANDARD_DICES = {
    "store_product": (("store", "Aroma da Sé"), ("product", "Pastel de Nata")),
    "store_document_type": (
        ("store", "Doce Norte"),
        ("document_type", "Fatura Simplificada"),
    ),
    "product_document_type": (("product", "Pão d'Água"), ("document_type", "Recibo")),
}
STANDARD_RANGES = {
    "trailing_year": REPORT_RANGE,
    "open_start": DateRange(end=date(2021, 12, 31)),
    "future": DateRange.calendar_year(2030),
    "reversed": DateRange(REPORT_RANGE.end, REPORT_RANGE.start),
}


def sales_by_store(
    spark: SparkSession, data_dir: str, days: DateRange = REPORT_RANGE
) -> DataFrame:
    """Report sales and line counts per store, largest first."""
    return reports.by_store(_build_cube(spark, data_dir, days))


def sales_by_document_type(
    spark: SparkSession, data_dir: str, days: DateRange = REPORT_RANGE
) -> DataFrame:
    """Report sales, line counts and share of sales per document type, largest first."""
    return reports.by_document_type(_build_cube(spark, data_dir, days))


def top_products(
    spark: SparkSession,
    data_dir: str,
    days: DateRange = REPORT_RANGE,
    n: int = DEFAULT_TOP_N,
) -> DataFrame:
    """Report the best-selling products with their quantity and average price."""
    return reports.top_n_products(_build_cube(spark, data_dir, days), n)


def top_customers(
    spark: SparkSession,
    data_dir: str,
    days: DateRange = REPORT_RANGE,
    n: int = DEFAULT_TOP_N,
) -> DataFrame:
    """Report the top customers by spend, with masked emails."""
    return reports.top_n_customers(_build_cube(spark, data_dir, days), n)


def sales_by_day(
    spark: SparkSession, data_dir: str, days: DateRange = REPORT_RANGE
) -> DataFrame:
    """Report the daily sales series."""
    return reports.by_period(_build_cube(spark, data_dir, days), "day")


def sales_by_month(
    spark: SparkSession, data_dir: str, days: DateRange = ALL_TIME
) -> DataFrame:
    """Report the monthly sales series."""
    return reports.by_period(_build_cube(spark, data_dir, days), "month")


def sales_by_year(
    spark: SparkSession, data_dir: str, days: DateRange = ALL_TIME
) -> DataFrame:
    """Report the yearly sales series."""
    return reports.by_period(_build_cube(spark, data_dir, days), "year")


def period_summary(
    spark: SparkSession, data_dir: str, days: DateRange = REPORT_RANGE
) -> DataFrame:
    """Report total, average and best-period sales by day, month and year for a date range."""
    return navigation.summarize_periods(_build_cube(spark, data_dir, days))


def dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    days: DateRange = REPORT_RANGE,
    n: int = DEFAULT_TOP_N,
) -> DataFrame:
    """Publish the five standard reports and return an overview, loading the mart if missing."""
    reports.validate_top_n(n)
    warehouse = Warehouse.at_or_scratch(spark, out_dir)
    mart_dir = str(warehouse.root)
    if model.SALES not in warehouse.current().tables:
        _load_mart(spark, data_dir, mart_dir)
    return publishing.dashboard_overview(
        publishing.refresh_dashboard(spark, mart_dir, days, n)
    )


def date_id_bounds(
    spark: SparkSession,
    data_dir: str,
    ranges: Mapping[str, DateRange] = STANDARD_RANGES,
) -> DataFrame:
    """Convert date ranges to date id ranges and count the facts in each."""
    return navigation.date_id_ranges(LiveStar.in_folder(spark, data_dir), ranges)


def dimension_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the dimension members available for slicing and dicing, with their sort order."""
    return navigation.list_members(LiveStar.in_folder(spark, data_dir))


def slice_store(
    spark: SparkSession, data_dir: str, name: str = "Pastel & Tradição"
) -> DataFrame:
    """Report monthly sales for one store."""
    return navigation.monthly_sales_for_members(
        _build_cube(spark, data_dir), ("store", name)
    )


def slice_product(
    spark: SparkSession, data_dir: str, name: str = "Pão d'Água"
) -> DataFrame:
    """Report monthly sales for all products with the given name."""
    return navigation.monthly_sales_for_members(
        _build_cube(spark, data_dir), ("product", name)
    )


def slice_customer(
    spark: SparkSession, data_dir: str, name: str = "Inês D'Orvalim"
) -> DataFrame:
    """Report monthly sales for all customers with the given name."""
    return navigation.monthly_sales_for_members(
        _build_cube(spark, data_dir), ("customer", name)
    )


def slice_document_type(
    spark: SparkSession, data_dir: str, name: str = "Recibo"
) -> DataFrame:
    """Report monthly sales for one document type."""
    return navigation.monthly_sales_for_members(
        _build_cube(spark, data_dir), ("document_type", name)
    )


def slice_year(spark: SparkSession, data_dir: str, year: int = 2023) -> DataFrame:
    """Report monthly sales for one year."""
    return navigation.monthly_sales_for_members(
        _build_cube(spark, data_dir), ("year", year)
    )


def dice(
    spark: SparkSession, data_dir: str, dices: Mapping = STANDARD_DICES
) -> DataFrame:
    """Report monthly sales for pairs of members, each pair from two different dimensions."""
    return navigation.monthly_sales_by_dice(_build_cube(spark, data_dir), dices)


def drill_down_time(
    spark: SparkSession, data_dir: str, days: DateRange = ALL_TIME
) -> DataFrame:
    """Report sales by year, quarter, month and day."""
    return navigation.drill_down(_build_cube(spark, data_dir, days))


def rollup_time(
    spark: SparkSession, data_dir: str, days: DateRange = REPORT_RANGE
) -> DataFrame:
    """Roll up daily sales to months and years, with the grand total for the date range."""
    return navigation.roll_up_time(_build_cube(spark, data_dir, days))


def first_periods(
    spark: SparkSession, data_dir: str, days: DateRange = REPORT_RANGE
) -> DataFrame:
    """Report the first page of days with sales in a date range, with the page total."""
    return navigation.earliest_periods(_build_cube(spark, data_dir, days))


def rollup_material(
    spark: SparkSession, data_dir: str, days: DateRange = ALL_TIME
) -> DataFrame:
    """Roll up sales from product to material."""
    return navigation.roll_up_to_material(_build_cube(spark, data_dir, days))


def rollup_location(
    spark: SparkSession, data_dir: str, days: DateRange = ALL_TIME
) -> DataFrame:
    """Roll up sales from store to location."""
    return navigation.roll_up_to_location(_build_cube(spark, data_dir, days))


def pivot_long(
    spark: SparkSession, data_dir: str, days: DateRange = ALL_TIME
) -> DataFrame:
    """Cross-tabulate sales by every pair of pivot levels, one row per cell, for heat maps."""
    return pivot.cells(
        _build_cube(spark, data_dir, days), *combinations(pivot.PIVOT_LEVELS, 2)
    )


def pivot_wide_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    days: DateRange = ALL_TIME,
) -> DataFrame:
    """Export the matrix of product names by stores as CSV; return it with store_<id> columns."""
    cells = pivot.cells(_build_cube(spark, data_dir, days), ("product", "store"))
    headers = {f"store_{store_id}": name for store_id, name, _ in model.STORES}
    wide_df = stage(
        pivot.matrix(cells, list(headers.values())).toDF("row_dim", *headers), "matrix"
    )
    warehouse = Warehouse.at_or_scratch(spark, out_dir)
    pivot.export_matrix(
        wide_df.withColumnsRenamed(headers), warehouse, "pivot_product_store"
    )
    return wide_df


def pivot_wide_any(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rows: str = "product",
    columns: str = "month",
    days: DateRange = ALL_TIME,
) -> DataFrame:
    """Export the zero-filled matrix of any two levels as CSV sheets; return its `pivot.strips`."""
    cells = stage(
        pivot.cells(_build_cube(spark, data_dir, days), (rows, columns)), "cells"
    )
    strips = stage(pivot.strips(cells), "strips")
    warehouse = Warehouse.at_or_scratch(spark, out_dir)
    pivot.export_sheets(
        pivot.build_sheet_lines(strips), warehouse, f"pivot_{rows}_{columns}"
    )
    return strips


def pivot_wide_sheets(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rows: str = "year",
    columns: str = "product",
    days: DateRange = ALL_TIME,
) -> DataFrame:
    """Export a matrix (year by product by default) as CSV sheets and return the CSV lines."""
    return pivot.build_sheet_lines(
        pivot_wide_any(spark, data_dir, out_dir, rows, columns, days)
    )


def sales_cube(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write sales and exact distinct counts by store, document type and year, with subtotals."""
    cube = summaries.subtotal_cube(_build_cube(spark, data_dir).facts())
    return Warehouse.at_or_scratch(spark, out_dir).replace("sales_cube", cube)


def star_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the denormalized fact table, omitting NIFs and masking emails."""
    denormalized = publishing.denormalize_facts(_load_mart(spark, data_dir))
    return Warehouse.at_or_scratch(spark, out_dir).replace("star_export", denormalized)


def approx_distinct_rollup(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write monthly sketches and estimate distinct customers and products from them alone."""
    sketches = summaries.monthly_sketches(_build_cube(spark, data_dir).facts())
    stored_sketches = Warehouse.at_or_scratch(spark, out_dir).replace(
        "monthly_sketches", sketches
    )
    return summaries.estimate_distinct_counts(stored_sketches)


def approx_document_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of document value per store and year."""
    return summaries.document_quantiles(_build_cube(spark, data_dir).facts())


def approx_frequent_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the products that appear on at least 0.5% of each store's sale lines."""
    return summaries.frequent_products(_build_cube(spark, data_dir).facts())


def _build_cube(spark: SparkSession, data_dir: str, days: DateRange = ALL_TIME) -> Cube:
    return Cube(LiveStar.in_folder(spark, data_dir), days)


def _load_mart(
    spark: SparkSession, data_dir: str, mart_dir: str | None = None
) -> Release:
    return MartBuild.from_folder(spark, data_dir, mart_dir).publish(SALES_TABLES)
