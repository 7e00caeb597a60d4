"""Test which records a full load shuffles when deduplicating products and customers."""

from fornada import model
from fornada.defaults import LOAD_TIME
from fornada.mart.build import MartBuild
from fornada.plans import dimensions
from fornada.storage.warehouse import Warehouse
from tests.support import capture_input_rows, create_df, collect_sorted_rows


def test_deduplication_prioritizes_store_then_sequence_then_item(spark):
    schema = "sku string, source_store int, source_seq bigint, item_no int"
    expected_rows = [("a", 1, 9, 0), ("b", 2, 5, 1), ("c", 2, None, 0), ("d", 3, -1, 0)]
    lower_priority_rows = [
        ("a", 2, 1, 0),
        ("b", 2, 5, 2),
        ("b", 2, 6, 0),
        ("b", 3, 5, 0),
        ("c", 2, 1, 0),
    ]
    records_df = create_df(spark, schema, [*lower_priority_rows, *expected_rows])
    assert (
        collect_sorted_rows(dimensions.deduplicate_by_priority(records_df, "sku"))
        == expected_rows
    )


def test_lower_priority_product_records_are_not_shuffled(
    spark, tidy, tmp_path, monkeypatch
):
    expected_df = dimensions.products_in_one_pass(tidy)
    dedup_inputs = capture_input_rows(monkeypatch, dimensions, "first_per_key")
    mart = MartBuild(tidy, Warehouse(spark, str(tmp_path)), LOAD_TIME).write(
        model.PRODUCTS
    )
    columns = dimensions.PRODUCT_COLUMNS[1:]
    assert collect_sorted_rows(
        mart.read(model.PRODUCTS), *columns
    ) == collect_sorted_rows(expected_df, *columns)
    shuffled_keys = {
        (row["sku"], row["source_store"], row["source_seq"]) for row in dedup_inputs[0]
    }
    assert sorted(shuffled_keys) == collect_sorted_rows(
        expected_df, "sku", "source_store", "source_seq"
    )


def test_lower_priority_customer_records_are_not_shuffled(
    spark, tidy, tmp_path, monkeypatch
):
    expected_df = dimensions.deduplicate_customers(tidy)
    dedup_inputs = capture_input_rows(monkeypatch, dimensions, "first_per_key")
    mart = MartBuild(tidy, Warehouse(spark, str(tmp_path)), LOAD_TIME).write(
        model.CUSTOMERS
    )
    columns = ("nif", "name", "phone", "source_store")
    assert collect_sorted_rows(
        mart.read(model.CUSTOMERS), *columns
    ) == collect_sorted_rows(expected_df, *columns)
    assert len(dedup_inputs[0]) == expected_df.count()
