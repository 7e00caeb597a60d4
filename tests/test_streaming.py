"""Test streams with late data, restarts and replays. Full results are checked in test_definitions."""

from datetime import date, datetime
from operator import itemgetter
from threading import Lock

import pytest
from pyspark.errors import StreamingQueryException

from fornada.model import REJECTED_LINES
from fornada.sources.schemas import SCHEMAS
from fornada.storage.warehouse import Release, Warehouse
from fornada.streaming import customers, jobs, runner, sales
from fornada.streaming.runner import read_inbox
from tests.support import (
    run_sql_definition,
    create_df,
    get_query_plan,
    collect_sorted_rows,
)
from tests.tidy_shops import ANA, LIMA, RUI, make_till_row

STREAMING_TABLES = ("shop_orders", "shop_order_items", "order_documents", "till_rows")


@pytest.fixture
def deliver(spark, tidy, tmp_path):
    """Provide a function that appends rows to the input directories and returns streaming sources."""

    def append_input_rows(**tables):
        for name in STREAMING_TABLES:
            (tmp_path / name).mkdir(exist_ok=True)
        for name, rows in tables.items():
            create_df(spark, SCHEMAS[name], rows).write.parquet(
                str(tmp_path / name), mode="append"
            )
        streams = {
            name: read_inbox(spark, str(tmp_path / name), name)
            for name in STREAMING_TABLES
        }
        return tidy.using(**streams)

    return append_input_rows


@pytest.fixture
def run(spark, deliver, tmp_path):
    """Provide a function that adds rows, runs a stream from its checkpoint and returns the final release."""

    def run_stream(start_query, **tables):
        warehouse = Warehouse(spark, str(tmp_path / "out"))
        start_query(deliver(**tables), warehouse).awaitTermination()
        return warehouse.current()

    return run_stream


def get_input_files(release):
    return {path for name in release.tables for path in release.read(name).inputFiles()}


def make_document(doc_seq, nif, day, name="Doc", street="Rua Nova 9", items=()):
    return (
        doc_seq,
        (nif, name, None, street, "Viseu", "3500-000"),
        items,
        0.0,
        day,
        "recibo",
    )


def test_accepted_and_rejected_document_lines_persist_across_restart(
    spark, deliver, tmp_path
):
    items = [None, (("AAA111", "Pão", 2.0, None), 1)]
    for doc_seq in (1, 2):
        sources = deliver(
            order_documents=[make_document(doc_seq, ANA, "2024-01-01", items=items)]
        )
        for query in sales.start_document_lines(sources, str(tmp_path / "out")):
            query.awaitTermination()
    lines_df = spark.read.parquet(str(tmp_path / "out" / sales.SALE_LINES))
    assert collect_sorted_rows(lines_df, "order_ref", "line_ref") == [(1, 1), (2, 1)]
    rejected_df = spark.read.parquet(str(tmp_path / "out" / REJECTED_LINES))
    assert collect_sorted_rows(rejected_df, "source_id", "reason") == [
        (1, "product"),
        (2, "product"),
    ]


def test_orders_and_items_join_regardless_of_arrival_order(run):
    first_release = run(
        sales.start_order_lines, shop_order_items=[(1, 2, 1, 7), (2, 1, 1, 8)]
    )
    assert first_release.read(sales.SALE_LINES).isEmpty()
    run(sales.start_order_lines, shop_orders=[(7, datetime(2020, 1, 1), ANA, 1)])
    final_release = run(
        sales.start_order_lines, shop_order_items=[(3, 1, 2, 7), (4, 1, 99, 7)]
    )
    assert collect_sorted_rows(
        final_release.read(sales.SALE_LINES), "line_ref", "total_amount"
    ) == [(1, 4.0), (3, 5.5)]
    assert collect_sorted_rows(sales.read_pending_items(final_release), "id") == [(2,)]
    assert collect_sorted_rows(
        final_release.read(REJECTED_LINES), "source_id", "reason"
    ) == [(4, "product")]
    assert get_input_files(first_release) < get_input_files(final_release)


def test_pending_items_are_identified_from_orders_not_sale_lines(run, monkeypatch):
    plans, explain_lock = {}, Lock()

    def capture_plan(release, name, df):
        with explain_lock:
            plans[name] = get_query_plan(df, "simple")
        return runner.append(release, name, df)

    monkeypatch.setattr(sales, "append", capture_plan)
    release = run(
        sales.start_order_lines,
        shop_orders=[(7, datetime(2020, 1, 1), ANA, 1), (9, None, ANA, 1)],
        shop_order_items=[(1, 2, 1, 7), (2, 1, 1, 8), (3, 1, 1, 9), (4, 1, 1, None)],
    )
    assert collect_sorted_rows(release.read(sales.EARLY_ITEMS), "id") == [
        (2,),
        (3,),
        (4,),
    ]
    assert "line_ref" not in plans[sales.EARLY_ITEMS]


def test_append_compacts_accumulated_folders(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(runner, "FOLDERS_PER_MERGE", 2)
    release = Warehouse(spark, str(tmp_path)).current().followed_by([])
    folder_counts = []
    for batch_id in range(5):
        release = release.followed_by(
            [runner.append(release, "t", spark.range(batch_id, batch_id + 1))]
        )
        folder_counts.append(len(release.paths("t")))
    assert folder_counts == [1, 1, 2, 1, 2]
    assert collect_sorted_rows(release.read("t")) == collect_sorted_rows(spark.range(5))


def test_single_run_processes_backlog_in_multiple_micro_batches(
    spark, tidy, deliver, tmp_path
):
    for line_no in (3, 1, 2):
        deliver(till_rows=[make_till_row(line_no, LIMA, "A")])
    stream_df = read_inbox(
        spark, str(tmp_path / "till_rows"), "till_rows", max_files_per_batch=1
    )
    warehouse = Warehouse(spark, str(tmp_path / "out"))
    sales.start_till_documents(
        tidy.using(till_rows=stream_df), warehouse
    ).awaitTermination()
    release = warehouse.current()
    assert release.notes["batch"] == 2
    assert collect_sorted_rows(
        sales.read_till_documents(release), "order_ref", "num_lines"
    ) == [(1, 3)]


def test_late_till_line_updates_document_without_rewriting_files(run):
    first_release = run(
        sales.start_till_documents,
        till_rows=[
            make_till_row(5, LIMA, "A", day="2020-01-01"),
            make_till_row(6, LIMA, "A"),
        ],
    )
    late_line = make_till_row(2, LIMA, "B", "3", day="2020-01-01")
    final_release = run(sales.start_till_documents, till_rows=[late_line])
    assert collect_sorted_rows(sales.read_till_documents(final_release)) == [
        (date(2020, 1, 1), LIMA, 2, 2, 4, 4.0),
        (date(2024, 4, 2), LIMA, 6, 1, 1, 1.0),
    ]
    assert get_input_files(first_release) < get_input_files(final_release)


@pytest.mark.parametrize("crash_after_publishing", [False, True])
def test_crash_before_or_after_publish_preserves_exactly_once_output(
    run, monkeypatch, crash_after_publishing
):
    run(sales.start_till_documents, till_rows=[make_till_row(1, LIMA, "A")])
    original_publish = Release.publish

    def simulate_crash(release):
        if crash_after_publishing:
            original_publish(release)
        raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Release, "publish", simulate_crash)
        run(sales.start_till_documents, till_rows=[make_till_row(2, LIMA, "A")])
    recovered_release = run(sales.start_till_documents)
    assert collect_sorted_rows(
        sales.read_till_documents(recovered_release), "num_lines"
    ) == [(2,)]


def test_higher_priority_record_updates_customer_and_preserves_id(run):
    till_rows = [make_till_row(1, LIMA, "A"), make_till_row(2, ANA, "A")]
    first_release = run(customers.start_customers, till_rows=till_rows)
    run(
        customers.start_customers,
        order_documents=[make_document(9, LIMA, None), make_document(8, 5, "")],
    )
    final_release = run(
        customers.start_customers,
        order_documents=[
            make_document(7, LIMA, None, name=None),
            make_document(10, 5, "", name="Later"),
        ],
    )
    assert collect_sorted_rows(
        customers.read_customers(final_release).drop("email")
    ) == [
        (1, ANA, "Ana Silva", 1),
        (2, RUI, "Rui D'Eça", 1),
        (3, LIMA, None, 2),
        (4, 5, "Doc", 2),
    ]
    assert get_input_files(first_release) < get_input_files(final_release)


@pytest.mark.parametrize("tables", ["awkward_dir", "medium_dir"])
def test_streaming_customer_upsert_matches_full_load(spark, request, tables):
    source_dir = request.getfixturevalue(tables)
    records = run_sql_definition(source_dir, "customer_records")
    lowest_priority_first = sorted(
        records, key=itemgetter("source_store", "seq"), reverse=True
    )
    expected_by_nif = {
        row["nif"]: itemgetter("name", "email", "source_store")(row)
        for row in lowest_priority_first
    }
    streamed_rows = collect_sorted_rows(jobs.stream_customer_upsert(spark, source_dir))
    assert {row[1]: row[2:] for row in streamed_rows} == expected_by_nif
    assert [row[0] for row in streamed_rows] == list(range(1, len(expected_by_nif) + 1))


def test_late_document_backdates_address(run):
    known_address_document = make_document(1, ANA, "2020-01-01", street="Rua A 1")
    initial_documents = [known_address_document, make_document(2, ANA, "2024-05-05")]
    first_release = run(
        customers.start_new_addresses, order_documents=initial_documents
    )
    late_documents = [
        make_document(3, ANA, "2021-01-01"),
        make_document(4, ANA, "2019-02-30"),
    ]
    final_release = run(customers.start_new_addresses, order_documents=late_documents)
    assert collect_sorted_rows(customers.read_new_addresses(final_release)) == [
        (2, ANA, "Rua Nova 9", "Viseu", "3500-000", date(2021, 1, 1), 2)
    ]
    assert get_input_files(first_release) < get_input_files(final_release)


def test_backfill_requires_empty_output_dir(spark, tidy_dir, tmp_path):
    jobs.stream_till_documents(spark, tidy_dir, str(tmp_path))
    assert (
        sales.read_till_documents(Warehouse(spark, str(tmp_path)).current()).count()
        == 2
    )
    with pytest.raises(ValueError, match="not empty"):
        jobs.stream_till_documents(spark, tidy_dir, str(tmp_path))
