"""Tests for incremental loads: unnumbered files, raw exports, addresses and quarantine replay."""

import json
import shutil
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from fornada import model
from fornada.cli import main
from fornada.defaults import LOAD_TIME
from fornada.definitions import sql_definition
from fornada.mart import jobs
from fornada.mart.exports import read_export_facts, load_exports, read_rejected_exports
from fornada.mart.incremental import changed_rows, load_addresses, load_increment
from fornada.mart.replay import replay_quarantine
from fornada.sources.catalog import Sources
from fornada.sources.files import TextLines
from fornada.sources.schemas import EXPORT_FIELDS, SCHEMAS, TILL_FIELDS
from fornada.storage.warehouse import Warehouse
from tests.support import (
    run_sql_definition,
    collect_sorted_rows,
    run_sql,
    with_extra_rows,
)
from tests.tidy_shops import ANA, COSTA, LIMA, make_till_row

FIRST_DOCUMENT_NUMBER = model.FIRST_DOCUMENT_NUMBER
CITY_AND_POSTAL_CODE = ("Viseu", "3500-000")


def write_daily_delivery(output_dir, day, num_lines):
    """Write a till CSV and an orders JSON file, each with `num_lines` unnumbered records."""
    output_dir.mkdir(exist_ok=True)
    rows = [
        ",".join(make_till_row(n, LIMA, "AAA111", day=day)[1:])
        for n in range(num_lines)
    ]
    (output_dir / "till.csv").write_text(
        "\n".join([",".join(TILL_FIELDS), *rows]), "utf-8"
    )
    item = {"product": {"sku": "AAA111", "price": 1.0}, "qty": 1}
    order = {
        "customer": {"nif": ANA},
        "items": [item],
        "date": day,
        "document_type": "recibo",
    }
    (output_dir / "orders.json").write_text(f"{json.dumps(order)}\n" * num_lines)
    return output_dir


def test_unnumbered_files_are_loaded_exactly_once(spark, tidy_dir, tmp_path, capsys):
    def load_and_count(delivery_dir):
        file_args = [
            "--till-csv",
            f"{delivery_dir}/till.csv",
            "--documents-json",
            f"{delivery_dir}/orders.json",
        ]
        options = ["--incremental", "--unnumbered", "--date-format", "yyyy-MM-dd HH:mm"]
        common_args = [
            "--data",
            tidy_dir,
            "--mart",
            f"{tmp_path}/mart",
            "--load-time",
            "2025-06-01",
        ]
        main(["load", *common_args, *file_args, *options])
        sales_df = Warehouse(spark, f"{tmp_path}/mart").current().read(model.SALES)
        return dict(sales_df.groupBy("store_id").count().collect())

    monday_dir = write_daily_delivery(tmp_path / "monday", "2024-06-03", 5)
    assert load_and_count(monday_dir) == {1: 3, 2: 5, 3: 5}
    assert load_and_count(
        write_daily_delivery(tmp_path / "tuesday", "2024-06-04 10:15", 7)
    ) == {1: 3, 2: 12, 3: 12}

    redelivery_dir = shutil.copytree(monday_dir, tmp_path / "again")
    shutil.copy(tmp_path / "tuesday" / "till.csv", redelivery_dir)
    assert load_and_count(redelivery_dir) == {1: 3, 2: 12, 3: 12}
    with pytest.raises(SystemExit):
        load_and_count(write_daily_delivery(monday_dir, "2024-06-05", 5))
    assert "orders.json was loaded before with other content" in capsys.readouterr().err


def test_existing_line_number_with_different_content_raises(spark, own_mart):
    delivery = with_extra_rows(
        Sources.empty(spark), till_rows=[make_till_row(1, LIMA, "DDD444", "5", "1.25")]
    )
    with pytest.raises(ValueError, match="'source_id': 1.*other content"):
        load_increment(delivery, own_mart.warehouse, LOAD_TIME)
    assert own_mart.warehouse.current() == own_mart


def test_export_load_adds_customers_and_quarantines_invalid_lines(
    spark, own_mart, tmp_path
):
    # Synthetic export with a deliberately malformed line.
    csv_lines = [
        "1,Pãu,2,12.5,2024-04-02,Zé,ZE@y.example",
        "",
        "2,Queque,1,10.25,2025-01-01,Eva,eva@x.example",
        '3,"cut off',
        "4,Pão,1,10,2025-01-02,Nobody,nobody@x.example",
    ]
    (tmp_path / "a.csv").write_text(
        "\n".join([",".join(EXPORT_FIELDS), *csv_lines]), "utf-8"
    )
    customers = [
        (LIMA, "Zé", "Lima", "ze@y.example"),
        (5, "Eva", None, "eva@x.example"),
    ]
    sources = with_extra_rows(
        Sources.empty(spark).using(
            till_export_lines=TextLines(str(tmp_path / "a.csv"))
        ),
        master_customers=[(*customer, *[None] * 4) for customer in customers],
        master_products=[
            (1, "Pão", "AAA111", 9.0, None, None),
            (7, "Queque", "Q", 1.0, "", "Ovo"),
        ],
    )
    mart = load_exports(sources, str(own_mart.warehouse.root), LOAD_TIME)
    columns = (
        "line_position",
        "id",
        "document_num",
        "customer_id",
        "product_id",
        "unit_price",
    )
    assert collect_sorted_rows(read_export_facts(mart), *columns) == [
        (2, 11, FIRST_DOCUMENT_NUMBER + 6, 4, 1, 1.25),
        (4, 12, FIRST_DOCUMENT_NUMBER + 8, 5, 5, 1.02),
    ]
    rejected = collect_sorted_rows(
        read_rejected_exports(mart), "line_position", "reason"
    )
    assert rejected == [(5, "malformed_quote"), (6, "customer")]
    assert collect_sorted_rows(
        mart.read(model.PRODUCTS).filter("id = 5"), "sku", "material"
    ) == [("Q", "Ovo")]
    assert (
        collect_sorted_rows(changed_rows(own_mart, mart), "changed_rows") == [(0,)] * 4
    )
    assert (
        load_exports(sources, str(own_mart.warehouse.root), LOAD_TIME).number
        == mart.number
    )


def test_replay_recovers_lines_rejected_only_for_date_format(spark, own_mart):
    items = [
        (("AAA111", "Pão", float("nan"), None), 1),
        None,
        (("AAA111", "Pão", 2.0, None), 3),
    ]
    delivery = with_extra_rows(
        Sources.empty(spark),
        order_documents=[
            (9, (ANA, *[None] * 5), items, 0.0, "2019-01-01T23:59:59", "recibo")
        ],
        till_rows=[
            make_till_row(4, LIMA, "AAA111", day="02/04/2024 08:30"),
            make_till_row(5, LIMA, "AAA111", day="31/04/2024"),
            make_till_row(6, LIMA, "AAA111", day="2024-04-02 24:00"),
        ],
    )
    mart_dir = str(
        load_increment(delivery, own_mart.warehouse, LOAD_TIME).warehouse.root
    )
    for _ in range(2):
        mart = replay_quarantine(spark, mart_dir, jobs.LENIENT_DATE_FORMATS)
        recovered_df = mart.read(model.SALES).filter("id > 10")
        assert collect_sorted_rows(
            recovered_df, "id", "document_num", "order_ref", "line_ref", "sale_date"
        ) == [
            (11, FIRST_DOCUMENT_NUMBER + 8, 9, 2, date(2019, 1, 1)),
            (12, FIRST_DOCUMENT_NUMBER + 6, 1, 4, date(2024, 4, 2)),
        ]
        assert collect_sorted_rows(
            mart.read(model.REJECTED_LINES), "source_id", "item_no", "reason"
        ) == [
            (5, 0, "date"),
            (6, 0, "date"),
            (9, 0, "price"),
            (9, 1, "product"),
        ]


def test_document_address_is_backdated_then_superseded_by_shop_address(spark, own_mart):
    def load_address_history(**tables):
        delivery = with_extra_rows(Sources.empty(spark), **tables)
        history_df = load_addresses(delivery, own_mart.warehouse, LOAD_TIME).read(
            model.ADDRESSES
        )
        return collect_sorted_rows(
            history_df.filter(f"nif = {COSTA}"), "id", "history_no", "created_at"
        )

    late_document = (
        9,
        (COSTA, None, None, "Rua C 3", *CITY_AND_POSTAL_CODE),
        [],
        0.0,
        "2020-05-05",
        None,
    )
    assert load_address_history(order_documents=[late_document]) == [
        (3, 1, datetime(2020, 5, 5))
    ]
    addresses = [
        (key, "Rua C 3", *CITY_AND_POSTAL_CODE, datetime(2025, 1, 1), COSTA)
        for key in (7, 8)
    ]
    expected = [(4, 1, datetime(2025, 1, 1)), (5, 2, datetime(2025, 1, 1))]
    assert load_address_history(shop_addresses=addresses) == expected
    assert (
        load_address_history(shop_addresses=addresses, order_documents=[late_document])
        == expected
    )


def get_expected_rows(data_dir, name, columns):
    table = run_sql(
        data_dir, f"SELECT {', '.join(columns)} FROM ({sql_definition(name)})"
    )
    return sorted((tuple(row.values()) for row in table.to_pylist()), key=repr)


DATASET_FIXTURES = [
    "awkward_dir",
    pytest.param("medium_dir", marks=pytest.mark.exhaustive),
]


@pytest.mark.parametrize("tables", DATASET_FIXTURES)
def test_incremental_address_history_matches_full_load(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    history_df = jobs.incremental_address_history(spark, data_dir)
    columns = history_df.columns[1:-2]
    expected = get_expected_rows(data_dir, "dim_customer_address", columns)
    assert sorted(collect_sorted_rows(history_df, *columns), key=repr) == expected
    ids = collect_sorted_rows(history_df, "id", "previous_id")
    assert ids == sorted(ids, key=lambda pair: pair[1] is None) and len(
        dict(ids)
    ) == len(ids)


@pytest.mark.parametrize("tables", DATASET_FIXTURES)
def test_each_valid_export_line_produces_one_fact(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    facts_df = jobs.load_till_exports(spark, data_dir)
    columns = ("file_name", "line_position", "sale_date", "nif", "sku", "quantity")
    expected = get_expected_rows(data_dir, "accepted_export_lines", columns)
    assert (
        expected
        and sorted(collect_sorted_rows(facts_df, *columns), key=repr) == expected
    )
    documents = set(collect_sorted_rows(facts_df, "document_num", "sale_date", "nif"))
    assert (
        len(documents)
        == len({d[0] for d in documents})
        == len({d[1:] for d in documents})
    )


def copy_with_iso_dates(source_dir, target_dir):
    """Copy the source tables, normalizing dates in the lenient formats to ISO dates."""
    time_pattern = "(?:[ T](?:[01][0-9]|2[0-3]):[0-5][0-9](?::[0-5][0-9])?)?"
    for table in SCHEMAS:
        columns = "*"
        if date_column := {"order_documents": "date", "till_rows": "sale_date"}.get(
            table
        ):
            date_expr = (
                rf"regexp_replace({date_column}, '^(.{{10}}){time_pattern}$', '\1')"
            )
            iso_date_expr = (
                rf"regexp_replace({date_expr}, '^(..)/(..)/(....)$', '\3-\2-\1')"
            )
            columns = f"* REPLACE ({iso_date_expr} AS {date_column})"
        arrow_table = run_sql(source_dir, f"SELECT {columns} FROM {table}")
        pq.write_table(arrow_table, target_dir / f"{table}.parquet")
    return str(target_dir)


def test_replay_matches_load_with_normalized_dates(spark, medium_dir, tmp_path):
    after = jobs.replay_quarantine(spark, medium_dir).collect()
    before, expected = (
        sorted(
            tuple(row.values())
            for row in run_sql_definition(data_dir, "rejected_lines")
        )
        for data_dir in (medium_dir, copy_with_iso_dates(medium_dir, tmp_path))
    )
    assert sorted(row[:3] for row in after) == [row[:3] for row in before]
    assert sorted(row[:4] for row in after if row["reason"]) == expected != before
    assert all(
        (value is None) == bool(row["reason"]) for row in after for value in row[4:]
    )
