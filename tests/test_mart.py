"""Tests for mart loading and maintenance, checked against hand-computed values."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, lit, raise_error

from fornada import model
from fornada.defaults import LOAD_TIME
from fornada.mart import maintenance
from fornada.mart.build import MART_TABLES, MartBuild, load_mart, write_table
from fornada.mart.gate import FINDINGS_FOLDER, validate_and_publish
from fornada.mart.incremental import INCREMENTAL_TABLES, changed_rows, load_increment
from fornada.model import DateRange
from fornada.olap.navigation import date_id_ranges
from fornada.plans import dimensions, facts, lines
from fornada.plans.star import PublishedStar
from fornada.quality.integrity import IntegrityError, integrity_report
from fornada.sources.catalog import Sources
from fornada.sources.database import DatabaseTable
from fornada.sources.files import HeaderCsv, JsonLines
from fornada.sources.formats import WRITE_OPTIONS
from fornada.sources.schemas import SCHEMAS
from fornada.storage.warehouse import Warehouse
from tests.support import create_df, collect_sorted_rows, with_extra_rows
from tests.tidy_shops import ANA, COSTA, LIMA, RUI, make_till_row

FIRST_DOCUMENT_NUMBER = model.FIRST_DOCUMENT_NUMBER


def collect_tables(release, tables=MART_TABLES):
    return {name: collect_sorted_rows(release.read(name)) for name in tables}


def test_dimensions(tidy_mart):
    dates = ["2023-12-31", "2024-01-10", "2024-01-15", "2024-02-29", "2024-04-02"]
    assert collect_sorted_rows(tidy_mart.read(model.DATES), "id", "sale_date") == list(
        enumerate(map(date.fromisoformat, dates), 1)
    )
    assert collect_sorted_rows(
        tidy_mart.read(model.CUSTOMERS).drop("phone", "source_store")
    ) == [
        (1, ANA, "Ana Silva", "ana@x.example", datetime(2023, 1, 1)),
        (2, RUI, "Rui D'Eça", "rui.eca@x.example", datetime(2023, 6, 1)),
        (3, COSTA, "Ana Costa", f"ana+{COSTA}@x.example", LOAD_TIME),
        (4, LIMA, "Zé Lima", "ze@y.example", LOAD_TIME),
    ]
    assert collect_sorted_rows(tidy_mart.read(model.PRODUCTS)) == [
        (1, "AAA111", "Pão", "Fresco", 2.0, None, 1),
        (2, "BBB222", "Bolo", "Doce", 5.5, None, 1),
        (3, "CCC333", "Tarte", None, 4.0, "Amêndoa", 2),
        (4, "DDD444", "Pão", None, 1.25, None, 3),
    ]
    assert collect_sorted_rows(
        tidy_mart.read(model.ADDRESSES), "customer_id", "address", "created_at"
    ) == [
        (1, "Rua A 1", datetime(2023, 1, 1)),
        (2, "Rua B 2", datetime(2023, 6, 1)),
        (3, "Rua C 3", datetime(2024, 2, 29)),
    ]


def test_facts(tidy_mart):
    foreign_keys = (
        "date_id",
        "customer_id",
        "product_id",
        "store_id",
        "document_type_id",
    )
    assert collect_sorted_rows(
        tidy_mart.read(model.SALES), "id", "document_num", *foreign_keys, "total_amount"
    ) == [
        (1, FIRST_DOCUMENT_NUMBER, 1, 1, 1, 1, 1, 6.0),
        (2, FIRST_DOCUMENT_NUMBER, 1, 1, 2, 1, 1, 5.5),
        (3, FIRST_DOCUMENT_NUMBER + 2, 3, 2, 2, 1, 3, 11.0),
        (4, FIRST_DOCUMENT_NUMBER + 3, 3, 1, 1, 2, 1, 5.0),
        (5, FIRST_DOCUMENT_NUMBER + 4, 5, 3, 3, 2, 3, 4.0),
        (6, FIRST_DOCUMENT_NUMBER + 4, 5, 3, 3, 2, 3, 8.0),
        (7, FIRST_DOCUMENT_NUMBER + 5, 4, 3, 3, 2, 2, 4.0),
        (8, FIRST_DOCUMENT_NUMBER + 6, 5, 4, 4, 3, 2, 5.0),
        (9, FIRST_DOCUMENT_NUMBER + 7, 5, 1, 1, 3, 2, 3.0),
        (10, FIRST_DOCUMENT_NUMBER + 6, 5, 4, 2, 3, 2, 6.0),
    ]


def test_reload_from_json_and_csv_produces_identical_mart(tidy, own_mart, tmp_path):
    documents_path = str(tmp_path / "documents")
    till_path = str(tmp_path / "till")
    tidy["order_documents"].repartition(3).write.json(documents_path)
    tidy["till_rows"].drop("line_no").write.options(**WRITE_OPTIONS["csv"]).csv(
        till_path
    )
    file_sources = tidy.using(
        order_documents=JsonLines(documents_path), till_rows=HeaderCsv(till_path)
    )
    reloaded = load_mart(file_sources, str(own_mart.warehouse.root), LOAD_TIME)
    assert reloaded.number == own_mart.number + 1
    data_tables = [name for name in MART_TABLES if name != model.DELIVERED_FILES]
    assert collect_tables(reloaded, data_tables) == collect_tables(
        own_mart, data_tables
    )
    assert collect_sorted_rows(
        reloaded.read(model.DELIVERED_FILES), "first_no", "num_rows"
    ) == [(1, 3)]


def test_load_rejects_missing_settings(spark, tidy, tmp_path):
    for args in (
        (Sources(spark, {}), str(tmp_path), LOAD_TIME),
        (tidy, "", LOAD_TIME),
        (tidy, str(tmp_path), None),
    ):
        with pytest.raises(ValueError):
            load_mart(*args)


def test_partial_load_cannot_replace_full_mart(tidy, own_mart):
    with pytest.raises(ValueError, match="sales"):
        MartBuild(tidy, own_mart.warehouse, LOAD_TIME).publish([model.DATES])
    assert own_mart.warehouse.current() == own_mart
    assert not own_mart.unused_folders()


def test_database_load_does_not_resume_with_stale_dimensions(spark, tidy, tmp_path):
    rows = [make_till_row(1, LIMA, "AAA111")]

    class StubDatabaseTable(DatabaseTable):
        def read(self, spark, table):
            return create_df(spark, SCHEMAS[table], rows)

    sources = tidy.using(till_rows=StubDatabaseTable("jdbc:none", "till"))
    MartBuild(sources, Warehouse(spark, str(tmp_path)), LOAD_TIME).write(
        model.CUSTOMERS
    )
    rows.append(make_till_row(2, 5, "AAA111"))
    assert (5,) in collect_sorted_rows(
        load_mart(sources, str(tmp_path), LOAD_TIME).read(model.SALES), "nif"
    )


def test_failed_load_publishes_nothing_and_can_resume(
    spark, tidy, tidy_mart, tmp_path, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(Exception, match="disk full"):
        error_col = raise_error("disk full").cast("bigint")
        original = facts.laid_out
        patch.setattr(
            facts, "laid_out", lambda df: original(df).withColumn("nif", error_col)
        )
        load_mart(tidy, str(tmp_path), LOAD_TIME)
    assert not Warehouse(spark, str(tmp_path)).current().tables

    resumed = load_mart(tidy, str(tmp_path), LOAD_TIME)
    assert collect_tables(resumed) == collect_tables(tidy_mart)
    assert all(
        len(list((tmp_path / name).iterdir())) == 1 for name in model.DIMENSION_TABLES
    )


def test_load_fails_on_missing_dimension_row(spark, tidy, tmp_path, monkeypatch):
    original = dimensions.winning_products
    monkeypatch.setattr(
        dimensions,
        "winning_products",
        lambda sources: original(sources).filter("sku < 'D'"),
    )
    with pytest.raises(Exception, match="no product_id for .*DDD444"):
        MartBuild(tidy, Warehouse(spark, str(tmp_path)), LOAD_TIME).write(model.SALES)


def test_quality_gate_publishes_valid_sources(spark, tidy, tidy_mart, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    report = validate_and_publish(MartBuild(tidy, warehouse, LOAD_TIME))
    assert collect_sorted_rows(report, "violations", "published") == [(0, True)] * 4
    assert collect_tables(warehouse.current()) == collect_tables(tidy_mart)


def test_quality_gate_failure_keeps_previous_release_and_stores_findings(
    spark, tidy, own_mart
):
    invalid_sources = with_extra_rows(
        tidy, till_rows=[make_till_row(4, 5, "", quantity="dois", name="n" * 65)]
    )
    report = validate_and_publish(
        MartBuild(invalid_sources, own_mart.warehouse, LOAD_TIME)
    )
    assert collect_sorted_rows(report) == [
        ("address_owners", 0, False),
        ("domains", 1, False),
        ("emails", 0, False),
        ("lines", 1, False),
    ]
    assert own_mart.warehouse.current() == own_mart
    findings = Warehouse(
        spark, f"{own_mart.warehouse.root}/{FINDINGS_FOLDER}"
    ).current()
    (line,) = findings.read("lines").collect()
    assert line["reason"] == "product" and '"product_qty":"dois"' in line["raw"]


def test_integrity_report_counts_duplicate_and_missing_ids(own_mart):
    sales_df = own_mart.read(model.SALES)
    invalid_df = sales_df.filter("id <= 2").withColumns(
        {"product_id": col("id") * -64, "date_id": lit(None).cast("bigint")}
    )
    table = write_table(
        own_mart.warehouse, model.SALES, sales_df.unionByName(invalid_df)
    )
    report = {
        row[0]: row[1:]
        for row in collect_sorted_rows(integrity_report(own_mart.followed_by([table])))
    }
    assert report[model.SALES] == (12, 2, 0)
    assert report[model.PRODUCTS] == (4, 0, 2)
    assert report[model.DATES] == (5, 0, 1)
    assert report[model.CUSTOMERS] == (4, 0, 0)


def test_incremental_load_appends_late_and_new_lines_and_preserves_existing_rows(
    tidy, own_mart
):
    batch = with_extra_rows(
        tidy,
        shop_order_items=[(4, 1, 1, 3), (5, 1, 1, 99)],
        till_rows=[
            make_till_row(0, LIMA, "AAA111", name="Another Name"),
            make_till_row(9, 5, "EEE555", day="2020-01-01", email="ana@x.example"),
        ],
    )
    updated = load_increment(batch, own_mart.warehouse, LOAD_TIME)
    columns = (
        "id",
        "document_num",
        "order_ref",
        "date_id",
        "customer_id",
        "product_id",
    )
    assert collect_sorted_rows(
        updated.read(model.SALES).filter("id > 10"), *columns
    ) == [
        (11, FIRST_DOCUMENT_NUMBER + 2, 3, 3, 2, 1),
        (12, FIRST_DOCUMENT_NUMBER + 6, 1, 5, 4, 1),
        (13, FIRST_DOCUMENT_NUMBER + 8, 9, 6, 5, 5),
    ]
    assert collect_sorted_rows(
        updated.read(model.CUSTOMERS).filter("id = 5"), "email"
    ) == [("ana+5@x.example",)]
    assert collect_sorted_rows(
        updated.read(model.REJECTED_LINES), "source_id", "reason"
    ) == [(5, "date")]
    assert (
        collect_sorted_rows(changed_rows(own_mart, updated), "changed_rows")
        == [(0,)] * 4
    )
    assert dict(changed_rows(updated, own_mart).collect())[model.SALES] == 3
    with pytest.raises(ValueError, match="out of order at 2020-01-01"):
        date_id_ranges(PublishedStar(updated), {"all": model.ALL_TIME})

    batch_with_order = with_extra_rows(
        batch, shop_orders=[(99, datetime(2024, 1, 10), ANA, 1)]
    )
    final = load_increment(batch_with_order, own_mart.warehouse, LOAD_TIME)
    appended_df = final.read(model.SALES).filter("id > 13")
    assert collect_sorted_rows(appended_df, *columns) == [
        (14, FIRST_DOCUMENT_NUMBER + 9, 99, 2, 1, 1)
    ]
    assert final.read(model.REJECTED_LINES).isEmpty()
    assert collect_tables(final, INCREMENTAL_TABLES[:3]) == collect_tables(
        updated, INCREMENTAL_TABLES[:3]
    )


def test_incremental_load_joins_only_items_near_new_ids(tidy, own_mart, monkeypatch):
    joined_ids, original = [], lines.source_lines

    def spy(sources, stores=model.STORE_IDS, with_raw=False):
        if model.RELATIONAL_STORE in stores:
            joined_ids.extend(collect_sorted_rows(sources["shop_order_items"], "id"))
        return original(sources, stores, with_raw)

    monkeypatch.setattr(lines, "source_lines", spy)
    batch = with_extra_rows(tidy, shop_order_items=[(1_000, 1, 1, 3)])
    updated = load_increment(batch, own_mart.warehouse, LOAD_TIME)
    assert (
        joined_ids
        == collect_sorted_rows(updated.read(model.SALES).filter("id > 10"), "line_ref")
        == [(1_000,)]
    )


def test_incremental_load_merges_late_arriving_addresses_into_history(tidy, own_mart):
    late_address = ("Rua Velha 5", "Viseu", "3500-000", datetime(2020, 1, 1))
    batch = with_extra_rows(
        tidy, shop_addresses=[(3, *late_address, ANA), (4, *late_address, 5)]
    )
    updated = load_increment(batch, own_mart.warehouse, LOAD_TIME)
    history = [(1, ANA, 2), (2, RUI, 1), (3, COSTA, 1), (4, ANA, 1)]
    assert (
        collect_sorted_rows(updated.read(model.ADDRESSES), "id", "nif", "history_no")
        == history
    )
    assert collect_sorted_rows(updated.read(model.ORPHAN_ADDRESSES), "id") == [(4,)]

    batch_with_customer = with_extra_rows(
        tidy, till_rows=[make_till_row(9, 5, "AAA111")]
    )
    final = load_increment(batch_with_customer, own_mart.warehouse, LOAD_TIME)
    assert collect_sorted_rows(
        final.read(model.ADDRESSES), "id", "nif", "history_no"
    ) == [*history, (5, 5, 1)]
    assert final.read(model.ORPHAN_ADDRESSES).isEmpty()


def test_replace_period_rewrites_and_validates_only_affected_partitions(
    own_mart, monkeypatch
):
    sales_df = own_mart.read(model.SALES)
    date_range = DateRange(date(2024, 2, 1), date(2024, 4, 30))
    with pytest.raises(ValueError, match="fact 1 is not of store 2"):
        maintenance.replace_period(
            own_mart, 2, date_range, sales_df.filter("id IN (1, 5)")
        )
    validated_releases = []
    with monkeypatch.context() as patch:
        patch.setattr(maintenance, "require_integrity", validated_releases.append)
        updated = maintenance.replace_period(
            own_mart, 2, date_range, sales_df.filter("id = 5")
        )
    assert [
        collect_sorted_rows(release.read(model.SALES), "id")
        for release in validated_releases
    ] == [[(5,)]]
    assert collect_sorted_rows(updated.read(model.SALES)) == collect_sorted_rows(
        sales_df.filter("id NOT IN (6, 7)")
    )
    new_files = set(updated.read(model.SALES).inputFiles()) - set(sales_df.inputFiles())
    assert all("store_id=2/sale_year=2024/sale_month=4" in path for path in new_files)

    rerun = maintenance.replace_period(
        updated, 2, date_range, sales_df.filter("id = 5")
    )
    assert collect_tables(rerun, [model.SALES]) == collect_tables(
        updated, [model.SALES]
    )
    duplicate_id_df = sales_df.filter("id = 5").withColumn("id", lit(1).cast("bigint"))
    with pytest.raises(IntegrityError):
        maintenance.replace_period(rerun, 2, date_range, duplicate_id_df)
    assert own_mart.warehouse.current().number == rerun.number


def test_deduplication_with_partial_till_file_removes_only_its_duplicates(
    spark, own_mart
):
    original_row = make_till_row(1, LIMA, "DDD444", "4", "1.25")
    partial_batch = with_extra_rows(
        Sources.empty(spark), till_rows=[original_row, (4, *original_row[1:])]
    )
    with_duplicates = load_increment(partial_batch, own_mart.warehouse, LOAD_TIME)
    deduplicated = maintenance.deduplicate_till_facts(
        with_duplicates, partial_batch["till_rows"], model.ALL_TIME
    )
    assert with_duplicates.read(model.SALES).count() == 11
    assert collect_tables(deduplicated, [model.SALES]) == collect_tables(
        own_mart, [model.SALES]
    )


def test_delete_cascades_and_is_idempotent(spark, own_mart):
    ids_to_delete = {
        model.CUSTOMERS: spark.range(1, 2),
        model.PRODUCTS: spark.range(2, 3),
    }
    updated = maintenance.delete_cascading(own_mart, ids_to_delete)
    assert collect_sorted_rows(updated.read(model.SALES), "id") == [
        (5,),
        (6,),
        (7,),
        (8,),
    ]
    assert collect_sorted_rows(updated.read(model.ADDRESSES), "customer_id") == [
        (2,),
        (3,),
    ]
    assert collect_sorted_rows(updated.read(model.CUSTOMERS), "id") == [
        (2,),
        (3,),
        (4,),
    ]
    assert collect_tables(
        maintenance.delete_cascading(updated, ids_to_delete)
    ) == collect_tables(updated)


def test_upsert_products_preserves_ids_and_is_idempotent(spark, own_mart):
    master_rows = [
        (9, "Novo", "NEW2", 1.0, None, None),
        (3, None, "NEW1", None, None, None),
        (4, None, "AAA111", float("nan"), None, "Trigo"),
        (5, "Loser", "AAA111", 9.0, None, None),
        (6, "Bolo", "BBB222", None, None, None),
    ]
    master_df = create_df(spark, SCHEMAS["master_products"], master_rows)
    upserted = maintenance.upsert_products(own_mart, master_df)
    changes_df = upserted.read(maintenance.PRODUCT_CHANGES).join(
        upserted.read(model.PRODUCTS), "id"
    )
    assert collect_sorted_rows(
        changes_df, "id", "change_kind", "sku", "name", "price", "material"
    ) == [
        (1, "updated", "AAA111", "Pão", 2.0, "Trigo"),
        (5, "inserted", "NEW1", None, None, None),
        (6, "inserted", "NEW2", "Novo", 1.0, None),
    ]
    rerun = maintenance.upsert_products(upserted, master_df)
    assert rerun.read(maintenance.PRODUCT_CHANGES).isEmpty()
    assert collect_tables(rerun, [model.PRODUCTS]) == collect_tables(
        upserted, [model.PRODUCTS]
    )
