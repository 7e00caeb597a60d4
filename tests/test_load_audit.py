"""Check that the load audit avoids redundant scans and still detects modified and deleted rows."""

from pyspark.sql.functions import col, when

from fornada import model
from fornada.mart import incremental, jobs
from tests.support import capture_input_rows, get_query_plan, collect_sorted_rows


def with_duplicate_products(mart):
    products_copy = mart.warehouse.write(model.PRODUCTS, mart.read(model.PRODUCTS))
    return mart.followed_by([mart.extended(products_copy)])


def test_folder_shared_by_releases_is_scanned_once(own_mart):
    extended_mart = with_duplicate_products(own_mart)
    counts_df = jobs._count_release_rows(
        [model.PRODUCTS], first=own_mart, second=extended_mart, third=extended_mart
    )
    assert get_query_plan(counts_df, "simple").count("FileScan") == 2
    assert collect_sorted_rows(counts_df.groupBy().sum("first", "second", "third")) == [
        (4, 8, 8)
    ]


def test_diff_skips_unchanged_files(own_mart, monkeypatch):
    diff_inputs = capture_input_rows(monkeypatch, incremental, "Differences")
    changes_df = incremental.changed_rows(own_mart, with_duplicate_products(own_mart))
    assert collect_sorted_rows(changes_df, "changed_rows") == [(0,)] * 4
    assert not diff_inputs


def test_overwritten_and_truncated_tables_are_compared_and_counted(own_mart):
    customers_df = own_mart.read(model.CUSTOMERS)
    modified_df = customers_df.withColumn("name", when(col("id") > 1, col("name")))
    updated_mart = own_mart.followed_by(
        [own_mart.warehouse.write(model.CUSTOMERS, modified_df)]
    )
    updated_mart = updated_mart.with_folders(model.SALES, [])
    expected = {model.DATES: 0, model.CUSTOMERS: 1, model.PRODUCTS: 0, model.SALES: 10}
    assert dict(incremental.changed_rows(own_mart, updated_mart).collect()) == expected
    counts_df = jobs._count_release_rows(
        [model.SALES], before=own_mart, after=updated_mart
    )
    assert collect_sorted_rows(counts_df.groupBy().sum("before", "after")) == [(10, 0)]
