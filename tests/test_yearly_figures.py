"""Test that distinct documents are counted without shuffling one row per document."""

from fornada.mart.jobs import resume_mart_build
from fornada.quality import totals
from tests.support import create_df, get_query_plan, collect_sorted_rows


def test_yearly_summary_counts_distinct_documents_per_year(spark):
    document_nums = [*range(-70, 200), 63, 64, 2**63 - 1, -(2**63), None]
    rows = [
        (1, 2024, sale_id, document_num, 0.1)
        for sale_id, document_num in enumerate(document_nums, 1)
    ]
    schema = "store_id int, sale_year int, id bigint, document_num bigint, total_amount double"
    sales_df = create_df(
        spark, schema, [*rows, (1, 2025, 300, 63, 2.0), (2, 2025, 301, None, 1.0)]
    )
    assert collect_sorted_rows(totals.yearly_summary(sales_df)) == [
        (1, 2024, 275, 1, 275, 272, 27.5),
        (1, 2025, 1, 300, 300, 1, 2.0),
        (2, 2025, 1, 301, 301, 0, 1.0),
    ]


def test_resumed_build_summary_does_not_shuffle_by_document(spark, tidy_dir):
    plan = get_query_plan(resume_mart_build(spark, tidy_dir), "simple")
    shuffles = [node for node in plan.splitlines() if "Exchange" in node]
    assert shuffles and not any("document_num" in node for node in shuffles)
