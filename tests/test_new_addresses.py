"""Tests for detecting addresses that are not already on file."""

from datetime import date

from fornada.plans.addresses import addresses_not_on_file
from tests.support import get_query_plan, collect_sorted_rows, with_extra_rows
from tests.tidy_shops import COSTA, RUI


def test_finds_new_addresses_with_single_shuffle(as_if_large, tidy):
    # Synthetic address with null fields, already on file with the same nulls.
    address_with_nulls = ("Rua D 4", None, None)
    sources = with_extra_rows(
        tidy,
        shop_addresses=[(3, *address_with_nulls, None, RUI)],
        order_documents=[
            (
                4,
                (RUI, "Rui", None, *address_with_nulls),
                [],
                0.0,
                "2024-05-01",
                "recibo",
            )
        ],
    )
    new_addresses_df = addresses_not_on_file(
        sources["order_documents"], sources["shop_addresses"]
    )
    assert get_query_plan(new_addresses_df, "simple").count("Exchange") == 1
    assert collect_sorted_rows(new_addresses_df) == [
        (2, COSTA, "Rua C 3", "Viseu", "3500-000", date(2024, 2, 29), 2)
    ]
