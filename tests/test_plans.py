"""Check the physical plans for optimizations that keep the jobs efficient on large data."""

import re
from datetime import date

from fornada.learning import jobs as learning
from fornada.mart import jobs as mart
from fornada.model import DateRange
from fornada.olap import jobs as olap
from fornada.olap import reports
from fornada.olap.cube import Cube
from fornada.operators.joins import semi_join
from fornada.plans.dimensions import sale_days
from fornada.plans.star import PublishedStar
from tests.support import get_query_plan


def get_plan_details(df, label):
    return re.findall(
        rf"^{label}: (.*)$", get_query_plan(df, "formatted"), re.MULTILINE
    )


def test_mart_report_prunes_partitions_and_columns(tidy_mart):
    cube = Cube(
        PublishedStar(tidy_mart), DateRange(date(2024, 1, 15), date(2024, 2, 29))
    )
    report_df = reports.by_period(
        cube.keep("store", "Doce Norte").keep("product", "Bolo"), "day"
    )
    (partition_filters,), (pushed_filters,) = get_plan_details(
        report_df, "PartitionFilters"
    ), get_plan_details(report_df, "PushedFilters")
    assert all(
        column in partition_filters
        for column in ("store_id", "sale_year", "sale_month")
    )
    assert (
        "EqualTo(sku,BBB222)" in pushed_filters
        and "LessThanOrEqual(sale_date,2024-02-29)" in pushed_filters
    )
    (read_schema,) = get_plan_details(report_df, "ReadSchema")
    assert read_schema == "struct<sale_date:date,sku:string,total_amount:double>"


def test_source_report_prunes_columns_and_pushes_down_date_filters(spark, tidy_dir):
    report_df = olap.sales_by_store(spark, tidy_dir)
    assert not re.search(
        "name|email|material|description",
        str(get_plan_details(report_df, "ReadSchema")),
    )
    filtered_columns = re.findall(
        r"GreaterThanOrEqual\((\w+),2024",
        str(get_plan_details(report_df, "PushedFilters")),
    )
    assert sorted(filtered_columns) == ["created_at", "date", "sale_date"]


def test_store_slice_scans_only_selected_store(spark, tidy_dir):
    (location,) = get_plan_details(olap.slice_store(spark, tidy_dir), "Location")
    assert "till_rows" in location
    assert not get_plan_details(
        olap.slice_store(spark, tidy_dir, "No Such Store"), "Location"
    )


def test_large_tables_are_not_broadcast(spark, as_if_large, tidy_dir):
    assert "Broadcast" not in get_query_plan(
        mart.fact_relational(spark, tidy_dir), "simple"
    )


def test_date_strings_are_parsed_after_deduplication(tidy):
    assert "RLIKE" not in str(
        re.findall("DataFilters: .*", get_query_plan(sale_days(tidy), "simple"))
    )


def test_dice_scans_facts_once(spark, as_if_large, tidy_dir):
    locations = get_plan_details(olap.dice(spark, tidy_dir), "Location")
    assert len(locations) == len(set(locations)) and "shop_order_items" in str(
        locations
    )


def test_top_products_pushes_down_sku_filter(spark, as_if_large, tidy_dir):
    report_df = olap.top_products(spark, tidy_dir, DateRange())
    assert "In(sku, [AAA111," in str(get_plan_details(report_df, "PushedFilters"))


def test_semi_join_with_small_batch_does_not_shuffle_stored_table(spark, tidy):
    matched_df = semi_join(tidy["shop_orders"], spark.range(2), "id")
    assert (
        "hashpartitioning" not in get_query_plan(matched_df, "simple")
        and matched_df.count() == 1
    )


def test_top_n_queries_apply_limit_per_partition(spark, tidy_dir):
    assert "TakeOrderedAndProject" in get_query_plan(
        olap.top_customers(spark, tidy_dir), "simple"
    )
    plan = get_query_plan(learning.recommend_products(spark, tidy_dir), "simple")
    assert re.search("WindowGroupLimit .* Partial", plan)
