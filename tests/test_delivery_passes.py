"""Tests for the mart scans and master data lookups performed when loading till exports."""

import pytest
from pyspark.sql.functions import lit

from fornada import model
from fornada.mart import exports, incremental
from fornada.mart.incremental import IncrementalLoad
from tests.support import create_df, get_query_plan, collect_sorted_rows
from tests.tidy_shops import ANA

FIRST_DOCUMENT_NUMBER = model.FIRST_DOCUMENT_NUMBER


def capture_input_plans(monkeypatch, function_name):
    plans = []
    original = getattr(incremental, function_name)

    def spy(df, *args):
        plans.append(get_query_plan(df, "formatted"))
        return original(df, *args)

    monkeypatch.setattr(incremental, function_name, spy)
    return plans


def test_till_high_water_marks_are_pushed_down_to_other_store_scans(
    tidy_mart, monkeypatch
):
    plans = capture_input_plans(monkeypatch, "_last_numbers")
    assert incremental._last_stored_numbers(tidy_mart.read(model.SALES)) == (
        10,
        FIRST_DOCUMENT_NUMBER + 7,
    )
    assert (
        f"Or(GreaterThan(id,10),GreaterThan(document_num,{FIRST_DOCUMENT_NUMBER + 7}))"
        in plans[-1]
    )


@pytest.mark.parametrize(
    "stored, expected",
    [
        ([], (0, FIRST_DOCUMENT_NUMBER - 1)),
        ([(1, 4, FIRST_DOCUMENT_NUMBER), (1, 4, None)], (4, FIRST_DOCUMENT_NUMBER)),
        (
            [
                (3, 5, FIRST_DOCUMENT_NUMBER + 5),
                (1, 9, None),
                (2, 1, FIRST_DOCUMENT_NUMBER + 8),
            ],
            (9, FIRST_DOCUMENT_NUMBER + 8),
        ),
    ],
)
def test_high_water_marks_cover_all_stores(spark, stored, expected):
    sales_df = create_df(spark, "store_id int, id bigint, document_num bigint", stored)
    assert incremental._last_stored_numbers(sales_df) == expected


@pytest.mark.parametrize("used, block", [(None, 1), (2**32 - 1, 1), (2**32, 2)])
def test_new_file_line_numbers_start_above_all_stored_lines(
    spark, own_mart, monkeypatch, used, block
):
    rejected_df = create_df(
        spark, "store_id int, source_id bigint", [(model.TILL_STORE, used)]
    )
    mart = own_mart.followed_by(
        [own_mart.warehouse.write(model.REJECTED_LINES, rejected_df)]
    )
    plans = capture_input_plans(monkeypatch, "highest")
    lines_df = create_df(
        spark,
        "line_no bigint, file_name string, line_text string",
        [(1, "a.csv", None)],
    )
    delivery = IncrementalLoad(mart).register("till_rows", lines_df)
    assert collect_sorted_rows(delivery.new_files, "first_no") == [(block * 2**32 + 1,)]
    assert f"GreaterThanOrEqual(line_ref,{2**32})" in plans[0]


def test_referenced_master_rows_are_looked_up_once(spark, tidy):
    sales_df = create_df(spark, "nif bigint", [(ANA,), (ANA,), (None,), (5,)])
    customers_df = tidy["shop_customers"]
    master_df = customers_df.union(customers_df).union(
        customers_df.withColumn("nif", lit(None))
    )
    referenced_df = exports._select_referenced_master_rows(sales_df, master_df, "nif")
    assert collect_sorted_rows(referenced_df, "nif", "first_name") == [(ANA, "Ana")] * 2
    assert "Join" not in get_query_plan(referenced_df, "simple")
