"""Test that resent till rows are detected without shuffling unique rows."""

from fornada import model
from fornada.mart import maintenance
from fornada.sources.schemas import SCHEMAS
from tests.support import capture_input_rows, create_df, collect_sorted_rows
from tests.tidy_shops import CLEAN_TABLES

ORIGINAL_ROW = (0, *CLEAN_TABLES["till_rows"][1][1:])
ROWS_WITH_RESEND = [ORIGINAL_ROW, *CLEAN_TABLES["till_rows"]]


def test_only_duplicate_candidates_are_compared_by_text_fields(
    spark, own_mart, monkeypatch
):
    staged_inputs = capture_input_rows(monkeypatch, maintenance, "stage")
    till_df = create_df(spark, SCHEMAS["till_rows"], ROWS_WITH_RESEND)
    sales_df = maintenance.deduplicate_till_facts(
        own_mart, till_df, model.ALL_TIME
    ).read(model.SALES)
    assert collect_sorted_rows(
        sales_df.filter(sales_df.store_id == model.TILL_STORE), "line_ref"
    ) == [(1,), (3,)]
    assert sorted(map(tuple, staged_inputs[0])) == [
        ORIGINAL_ROW,
        CLEAN_TABLES["till_rows"][1],
    ]
