"""Tests for matching late-arriving lines against existing facts."""

from fornada import model
from fornada.mart.incremental import IncrementalLoad
from fornada.plans import facts, lines
from fornada.sources.catalog import Sources
from tests.support import capture_input_rows, collect_sorted_rows, with_extra_rows
from tests.tidy_shops import LIMA, make_till_row


def test_late_line_is_compared_only_to_facts_with_same_date_and_customer(
    spark, own_mart, monkeypatch
):
    compared_facts = capture_input_rows(monkeypatch, facts, "headers_of_facts")
    late_delivery = with_extra_rows(
        Sources.empty(spark), till_rows=[make_till_row(9, LIMA, "AAA111")]
    )
    incremental_load = IncrementalLoad(own_mart)
    incremental_load.add_lines(lines.till_lines(late_delivery, with_raw=True))
    receipt_df = incremental_load.publish().read(model.SALES).filter(f"nif = {LIMA}")
    document_num = model.FIRST_DOCUMENT_NUMBER + 6
    assert collect_sorted_rows(receipt_df, "line_ref", "document_num") == [
        (1, document_num),
        (3, document_num),
        (9, document_num),
    ]
    assert sorted(row["line_ref"] for row in compared_facts[0]) == [1, 3]
