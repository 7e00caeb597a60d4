"""Test that the exact subtotal cube keeps partitions small as the fact table grows."""

import re
from datetime import date

from fornada import session
from fornada.olap.summaries import subtotal_cube
from fornada.plans.lines import accepted_schema
from tests.support import create_df, get_query_plan, collect_sorted_rows


def test_subtotal_partition_count_scales_with_customer_and_product_cardinality(
    spark, monkeypatch
):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 100)
    sales = [
        (1, n, n, date(2024, 1, 1), n, f"P{n}", 2, 1, 1.5, 1.5) for n in range(300)
    ]
    cube_df = subtotal_cube(create_df(spark, accepted_schema(), sales))
    (num_partitions,) = re.findall(
        r"hashpartitioning\(nif#\w+, sku#\w+, (\d+)", get_query_plan(cube_df, "simple")
    )
    assert int(num_partitions) == 25
    assert [row[3:] for row in collect_sorted_rows(cube_df)] == [
        (450.0, 300, 300, 300, 300)
    ] * 8
