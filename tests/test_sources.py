from datetime import datetime

import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter

from fornada.session import settings
from fornada.sources.catalog import Sources
from fornada.sources.database import DatabaseTable
from fornada.sources.files import HeaderCsv, JsonArrays, JsonLines, TextLines
from fornada.sources.schemas import SCHEMAS, TILL_FIELDS
from fornada.sources.till_exports import scan_exports
from tests.support import create_df, collect_sorted_rows


def test_missing_and_unknown_sources_raise(spark):
    with pytest.raises(ValueError, match="shop_orders"):
        Sources(spark, {})["shop_orders"]
    with pytest.raises(ValueError, match="shop_order"):
        Sources(spark, {}).using(shop_order=spark.range(1))


def test_csv_maps_columns_by_name_and_numbers_rows_across_splits_and_files(
    spark, tmp_path
):
    header = ",".join(TILL_FIELDS[::-1])
    for file_name, sale_ids in (
        ("b.csv", range(2_000, 2_010)),
        ("a.csv", range(2_000)),
    ):
        lines = [
            f'1,S,e,n,d,p,q,"Bolo ""Rei"", 1 kg",{sale_id}\n' for sale_id in sale_ids
        ]
        (tmp_path / file_name).write_text(f"{header}\n\n{''.join(lines)}")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "10000"}):
        df = HeaderCsv(str(tmp_path)).read(spark, "till_rows")
    declared_dtypes = [
        (f.name, f.dataType.simpleString()) for f in SCHEMAS["till_rows"]
    ]
    assert df.dtypes == [*declared_dtypes, ("file_name", "string")]
    assert collect_sorted_rows(df, "line_no", "sale_id", "product_name") == [
        (sale_id + 1, str(sale_id), 'Bolo "Rei", 1 kg') for sale_id in range(2_010)
    ]


def test_csv_supports_multiline_fields_and_rejects_missing_columns(spark, tmp_path):
    path = tmp_path / "till.csv"
    path.write_text(",".join(TILL_FIELDS) + '\n1,"two\nlines",,,,,,,\n')
    df = HeaderCsv(str(path), multi_line=True).read(spark, "till_rows")
    assert collect_sorted_rows(df, "product_name") == [("two\nlines",)]
    path.write_text("sale_id\n1\n")
    with pytest.raises(ValueError, match="product_name"):
        HeaderCsv(str(path)).read(spark, "till_rows")


def test_corrupt_json_raises_and_can_be_listed(spark, tmp_path):
    # The last two records are deliberately corrupted.
    corrupt_records = ['{"doc_seq": 2, "items": [', '{"doc_seq": 3, "total": {}}']
    (tmp_path / "orders.json").write_text(
        "\n".join(['{"doc_seq": 1}', *corrupt_records])
    )
    source = JsonLines(str(tmp_path))
    with pytest.raises(Exception, match="MALFORMED_RECORD_IN_PARSING"):
        source.read(spark, "order_documents").collect()
    corrupt_df = source.corrupt_records(spark, "order_documents")
    assert collect_sorted_rows(corrupt_df) == [
        ("orders.json", record) for record in corrupt_records
    ]


def test_missing_json_doc_seq_is_generated_only_when_requested(spark, tmp_path):
    (tmp_path / "orders.json").write_text('{"total": 2.5}\n{"total": 1.5}\n')
    numbered_df = JsonLines(str(tmp_path), unnumbered=True).read(
        spark, "order_documents"
    )
    assert collect_sorted_rows(numbered_df, "doc_seq", "total") == [(1, 2.5), (2, 1.5)]
    with pytest.raises(Exception, match="lacks a doc_seq"):
        JsonLines(str(tmp_path)).read(spark, "order_documents").collect()


def test_master_data_is_read_from_multiline_json_arrays(spark, tmp_path):
    (tmp_path / "list.json").write_text(
        '[\n {"nif": 1,\n  "firstName": "Inês"},\n {"nif": 2}\n]'
    )
    df = JsonArrays(str(tmp_path)).read(spark, "master_customers")
    assert collect_sorted_rows(df, "nif", "first_name") == [(1, "Inês"), (2, None)]


def test_scan_exports_uses_per_file_headers_and_captures_malformed_lines(
    spark, tmp_path
):
    # Synthetic exports with deliberately malformed lines.
    (tmp_path / "a.csv").write_text('sale_id,product_qty\n1,\n\n2\n3,"x\n')
    (tmp_path / "b.csv").write_text('\r\nproduct_qty,sale_id\r\n" ""7"",",4\r\n')
    (tmp_path / "c.csv").write_text('sale"id\n5\n')
    scan = scan_exports(TextLines(str(tmp_path)).read(spark))
    assert collect_sorted_rows(scan.sales, "sale_id", "product_qty", "sale_date") == [
        ("1", "", None),
        ("4", ' "7",', None),
    ]
    assert collect_sorted_rows(scan.malformed, "line_no", "problem", "line_text") == [
        (4, "field_count", "2"),
        (5, "quote", '3,"x'),
        (10, "header", "5"),
    ]


def test_long_quoted_field_is_not_truncated(spark):
    lines = [(1, "f", "sale_id"), (2, "f", '"' + 'a"",' * 200_000 + '"')]
    scan = scan_exports(create_df(spark, SCHEMAS["till_export_lines"], lines))
    assert collect_sorted_rows(scan.sales, "sale_id") == [('a",' * 200_000,)]


def test_jdbc_reads_are_partitioned_by_key_range(spark, monkeypatch):
    """Check the JDBC call arguments only; Spark's JDBC methods are mocked, so no database is used."""
    addresses_df = create_df(
        spark,
        "id int, customerNif int, address string, city string, postal_code string, "
        "created_at timestamp_ntz",
        [(5, 7, "Rua A", "Viseu", "3500-000", datetime(2024, 1, 1))],
    )
    jdbc_calls = []

    def mock_jdbc_read(reader, url, table, **options):
        jdbc_calls.append(options)
        return (
            addresses_df
            if table == "addresses"
            else create_df(spark, "low int, high int", [(5, 90)])
        )

    monkeypatch.setattr(DataFrameReader, "jdbc", mock_jdbc_read)
    monkeypatch.setattr(
        DataFrameWriter, "jdbc", lambda writer, *args: jdbc_calls.append(args)
    )
    table = DatabaseTable(
        "jdbc:none", "addresses", 4, spelling={"customer_nif": "customerNif"}
    )
    df = table.read(spark, "shop_addresses")
    assert df.schema == SCHEMAS["shop_addresses"] and df.first()["customer_nif"] == 7
    partition_options = {
        "column": "id",
        "lowerBound": 5,
        "upperBound": 90,
        "numPartitions": 4,
    }
    assert partition_options.items() <= jdbc_calls[-1].items()
    table.append(df)
    assert jdbc_calls[-1][:3] == ("jdbc:none", "addresses", "append")
