"""Tests for how a full load shuffles and writes the fact table."""

from datetime import date
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, count, expr, lit, pmod

from fornada import model
from fornada.defaults import LOAD_TIME
from fornada.mart.build import MartBuild
from fornada.plans import facts
from fornada.quality.integrity import IntegrityError
from fornada.session import settings, get_size_setting_bytes, small_tasks
from fornada.storage.warehouse import Warehouse
from tests.support import (
    capture_input_rows,
    get_query_plan,
    collect_sorted_rows,
    with_extra_rows,
)
from tests.tidy_shops import LIMA, make_till_row


def test_numbered_order_lines_are_written_without_extra_shuffle(
    spark, as_if_large, tidy, tidy_mart, tmp_path, monkeypatch
):
    plans, original = [], facts.laid_out

    def layout_spy(df):
        plans.append(get_query_plan(original(df), "simple"))
        return original(df)

    monkeypatch.setattr(facts, "laid_out", layout_spy)
    mart = MartBuild(tidy, Warehouse(spark, str(tmp_path)), LOAD_TIME).write(
        model.SALES
    )
    assert collect_sorted_rows(mart.read(model.SALES)) == collect_sorted_rows(
        tidy_mart.read(model.SALES)
    )
    assert plans[0].split("Exchange")[0].count("FileScan") == 2


def test_duplicate_order_raises_integrity_error(spark, tidy, tmp_path):
    sources = with_extra_rows(
        tidy, shop_orders=collect_sorted_rows(tidy["shop_orders"])[:1]
    )
    with pytest.raises(IntegrityError):
        MartBuild(sources, Warehouse(spark, str(tmp_path)), LOAD_TIME).publish(
            [model.SALES]
        )


@pytest.mark.parametrize("month, shuffled", [("id div 100", False), ("id % 100", True)])
def test_facts_are_repartitioned_only_to_avoid_many_output_files(
    spark, month, shuffled
):
    sale_date = add_months(lit(date(2010, 1, 1)), expr(month).cast("int"))
    df = spark.range(0, 10_000, 1, 8).withColumns(
        {"store_id": lit(1), "sale_date": sale_date}
    )
    assert (
        "Exchange" in get_query_plan(facts.repartition_if_scattered(df), "simple")
    ) == shuffled


def test_many_files_with_few_months_each_are_not_repartitioned(spark, tmp_path):
    sale_date = add_months(lit(date(2010, 1, 1)), pmod(F.hash("id"), lit(100)))
    df = spark.range(0, 1_000, 1, 40).withColumns(
        {"store_id": lit(1), "sale_date": sale_date}
    )
    stored_df = Warehouse(spark, str(tmp_path)).replace("lines", df)
    with settings(spark, {"spark.sql.files.openCostInBytes": "16m"}):
        assert "Exchange" not in get_query_plan(
            facts.repartition_if_scattered(stored_df), "simple"
        )


def test_sequential_ids_compress_well(spark, tmp_path):
    stored_df = Warehouse(spark, str(tmp_path)).replace(
        "ids", spark.range(100_000, numPartitions=1)
    )
    (file_uri,) = stored_df.inputFiles()
    column_chunk = pq.read_metadata(urlparse(file_uri).path).row_group(0).column(0)
    assert column_chunk.total_compressed_size < 10_000


def test_small_tasks_restores_session_config(spark):
    keys = ("spark.sql.files.maxPartitionBytes", "spark.sql.shuffle.partitions")
    before = [get_size_setting_bytes(spark, key) for key in keys]
    with small_tasks(spark, 500):
        assert [get_size_setting_bytes(spark, key) for key in keys] == [16 * 2**20, 500]
    assert [get_size_setting_bytes(spark, key) for key in keys] == before


def test_till_facts_are_not_repartitioned_after_receipt_join(
    spark, tidy, tmp_path, monkeypatch
):
    skewed_rows = [
        make_till_row(line_no, LIMA, "AAA111") for line_no in range(4, 10_004)
    ]
    sources = with_extra_rows(tidy, till_rows=skewed_rows)
    repartition_inputs = capture_input_rows(monkeypatch, facts, "by_day")
    mart = MartBuild(sources, Warehouse(spark, str(tmp_path)), LOAD_TIME).publish(
        [model.SALES]
    )
    till_sales_df = mart.read(model.SALES).filter(col("store_id") == model.TILL_STORE)
    receipts_df = till_sales_df.groupBy("document_num", "order_ref").agg(
        count("*"), F.max("id")
    )
    assert collect_sorted_rows(receipts_df) == [
        (100_000_006, 1, 10_002, 10_010),
        (100_000_007, 2, 1, 9),
    ]
    assert not repartition_inputs
