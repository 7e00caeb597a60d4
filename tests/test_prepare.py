import json
import math
import re
from decimal import ROUND_HALF_UP, Decimal

import pytest

from fornada.defaults import LOAD_TIME
from fornada.mart.build import load_mart
from fornada.prepare import documents, extract, jobs, masters
from fornada.sources.catalog import Sources
from fornada.sources.files import JsonArrays, JsonLines
from fornada.sources.schemas import SCHEMAS, TILL_FIELDS
from fornada.storage.warehouse import Warehouse
from tests.support import (
    assert_matches_definition,
    read_csv_rows,
    run_sql_definition,
    collect_sorted_rows,
)


def a_tenth_of(text):
    number_match = re.match(
        r"[ \t]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text or "", re.ASCII
    )
    if number_match and math.isfinite(price := float(number_match[0])):
        return str(Decimal(price / 10).quantize(Decimal("0.01"), ROUND_HALF_UP))
    return None


@pytest.mark.parametrize("tables", ["awkward_dir", "medium_dir"])
def test_enrich_till_export(spark, request, tables, tmp_path):
    source_dir = request.getfixturevalue(tables)
    first_run_rows = collect_sorted_rows(
        jobs.enrich_till_export(spark, source_dir, str(tmp_path))
    )
    second_run_df = jobs.enrich_till_export(spark, source_dir, str(tmp_path))
    assert collect_sorted_rows(second_run_df) == first_run_rows

    enriched_rows = [row.asDict() for row in second_run_df.sort("line_no").collect()]
    (output_path,) = Warehouse(spark, str(tmp_path)).current().paths("till_rows")
    assert sorted(
        tuple(record.values()) for record in read_csv_rows(output_path)
    ) == sorted(tuple(row[name] or "" for name in TILL_FIELDS) for row in enriched_rows)

    known_keys = {
        (key["key_type"], key["key_value"])
        for key in run_sql_definition(source_dir, "key_universe")
    }
    sales = sorted(
        run_sql_definition(source_dir, "scan_sales_csv"),
        key=lambda sale: sale["line_no"],
    )
    for row, sale in zip(enriched_rows, sales, strict=True):
        assert {
            ("sku", row.pop("product_sku")),
            ("nif", row.pop("customer_nif")),
        } <= known_keys
        assert row == sale | {
            "product_unit_price": a_tenth_of(sale["product_unit_price"])
        }


def test_nested_orders_match_order_documents_schema(tidy):
    actual_schema = documents.build_order_documents(tidy).schema.simpleString()
    assert actual_schema == SCHEMAS["order_documents"].simpleString()


def test_order_exceeding_max_items_raises(tidy):
    with pytest.raises(ValueError, match="order 1 has 2 items"):
        documents.build_order_documents(tidy, max_items=1)


def test_large_order_loads_into_mart_as_single_document(spark, tidy, tmp_path):
    items_df = spark.range(100_001).selectExpr(
        "id", "1 quantity", "1L product_id", "3L order_id"
    )
    documents.build_order_documents(tidy.using(shop_order_items=items_df)).write.json(
        f"{tmp_path}/orders"
    )
    sources = tidy.using(order_documents=JsonLines(f"{tmp_path}/orders"))
    assert collect_sorted_rows(sources["order_documents"], "doc_seq") == [
        (1,),
        (2,),
        (3,),
    ]
    sales_df = load_mart(sources, f"{tmp_path}/mart", LOAD_TIME).read("sales")
    assert sales_df.filter("store_id = 2").count() == 100_001


def test_each_master_file_is_one_json_array(spark, medium_dir, tmp_path):
    customers_df = Sources.in_folder(spark, medium_dir)["master_customers"]
    output_dir = tmp_path / "customers"
    masters.write_json_arrays(customers_df, str(output_dir), records_per_file=100)
    arrays = [json.loads(path.read_text("utf-8")) for path in output_dir.glob("part-*")]
    assert len(arrays) == 6 and all("firstName" in array[0] for array in arrays)
    assert collect_sorted_rows(
        JsonArrays(str(output_dir)).read(spark, "master_customers")
    ) == collect_sorted_rows(customers_df)


@pytest.mark.parametrize(
    ("low", "high", "count"), [(1, 10, 3), (5, 5, 4), (-9, 9, 100), (0, 7, 1)]
)
def test_id_ranges_cover_every_id_once(low, high, count):
    ranges = extract.split_id_range(low, high, count)
    assert len(ranges) <= count
    assert [
        n for first_id, last_id in ranges for n in range(first_id, last_id + 1)
    ] == [*range(low, high + 1)]


def test_extract_raises_on_failure_and_retries_only_failed_range(
    spark, awkward_dir, tmp_path, monkeypatch
):
    original_read = extract.orders_with_items
    attempts = []

    def fail_once(sources, first_id, last_id):
        attempts.append(first_id)
        if first_id == 1 and attempts.count(1) == 1:
            raise ConnectionError("lost the database")
        return original_read(sources, first_id, last_id)

    monkeypatch.setattr(extract, "orders_with_items", fail_once)
    with pytest.raises(ConnectionError):
        jobs.extract_relational_orders(spark, awkward_dir, str(tmp_path), num_ranges=3)
    assert not Warehouse(spark, str(tmp_path)).current().tables

    result_df = jobs.extract_relational_orders(
        spark, awkward_dir, str(tmp_path), num_ranges=3
    )
    assert len(attempts) == 4
    assert_matches_definition(
        result_df.toArrow(), awkward_dir, "extract_relational_orders"
    )


def test_insert_new_order_items_is_idempotent(spark, awkward_dir, tmp_path):
    inserted_count = jobs.insert_new_order_items(
        spark, awkward_dir, str(tmp_path)
    ).count()
    assert jobs.insert_new_order_items(spark, awkward_dir, str(tmp_path)).isEmpty()
    release = Warehouse(spark, str(tmp_path)).current()
    assert (
        release.read("shop_order_items").select("id").distinct().count()
        == 500 + inserted_count
    )
    reasons_df = release.read("rejected_shop_order_items").select("reason").distinct()
    assert collect_sorted_rows(reasons_df) == [("order",), ("product",)]


def test_insert_new_customers_is_idempotent(spark, awkward_dir, tmp_path):
    first_run_df = jobs.insert_new_customers(spark, awkward_dir, str(tmp_path))
    second_run_df = jobs.insert_new_customers(spark, awkward_dir, str(tmp_path))
    assert collect_sorted_rows(second_run_df) == [
        (*row[:-1], False) for row in collect_sorted_rows(first_run_df)
    ]
    rejected_rows = (
        Warehouse(spark, str(tmp_path))
        .current()
        .read("rejected_shop_customers")
        .collect()
    )
    assert rejected_rows and all(row[row["reason"]] is None for row in rejected_rows)


def test_sample_master_returns_70_percent_of_rows_unchanged(spark, medium_dir):
    master_rows = collect_sorted_rows(
        Sources.in_folder(spark, medium_dir)["master_customers"]
    )
    sample_rows = collect_sorted_rows(jobs.sample_master(spark, medium_dir))
    assert (
        len(sample_rows)
        == len(set(sample_rows) & set(master_rows))
        == len(master_rows) * 7 // 10
    )
