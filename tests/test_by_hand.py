"""Check job output against hand-computed values for the clean dataset and a dirty variant."""

from datetime import date, datetime

import pytest

from fornada.model import DateRange
from fornada.registry import all_jobs
from tests.support import collect_sorted_rows, write_tables
from tests.tidy_shops import ANA, COSTA, LIMA, RUI, CLEAN_TABLES, make_till_row

DECEMBER = date(2023, 12, 1)
JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)
APRIL = date(2024, 4, 1)
MOVED_AT = datetime(2024, 3, 1)

DIRTY_ROWS = {
    "shop_document_types": [(1, "Fatura"), (3, "Fatura Simplificada")],
    "shop_addresses": [
        (3, "Rua D 4", "Porto", "4000-000", MOVED_AT, ANA),
        (4, "", "", "", MOVED_AT, 7),
    ],
    "shop_order_items": [(4, 1, 1, 1), (5, 1, 8, 9)],
    "order_documents": [
        (4, *CLEAN_TABLES["order_documents"][2][1:]),
        (5, None, [], 0.01, None, None),
        (6, None, [None], 1.0, None, None),
    ],
    "till_rows": [make_till_row(4, 5, "AAA111", "40000", email="ANA@x.example")],
    "master_customers": [(RUI, *[None] * 3, "Rua M 1", None, None, None)],
}

# Job name -> (result filter, columns to compare or () for all, expected rows).
CLEAN_DATA_CASES = {
    "customer_rfm": (
        "true",
        (),
        [
            (ANA, 425, 3, 19.5, 2, 4, 4),
            (RUI, 503, 1, 11.0, 1, 1, 1),
            (COSTA, 425, 2, 16.0, 2, 3, 3),
            (LIMA, 425, 1, 11.0, 2, 1, 1),
        ],
    ),
    "cohort_retention": (
        "cohort_size = 1 AND retention = 1",
        ("cohort_month", "month_offset", "total_sales"),
        [
            (DECEMBER, 0, 11.5),
            (DECEMBER, 1, 5.0),
            (DECEMBER, 4, 3.0),
            (JANUARY, 0, 11.0),
            (FEBRUARY, 0, 4.0),
            (FEBRUARY, 2, 12.0),
            (APRIL, 0, 11.0),
        ],
    ),
    "sales_trend": (
        "store_id = 1 AND (sale_date <= '2024-01-01' OR sale_date >= '2024-04-02')",
        (),
        [
            (1, date(2023, 12, 31), 11.5, 11.5, 11.5, None),
            (1, JANUARY, 0.0, 5.75, 0.0, None),
            (1, date(2024, 4, 2), 0.0, 0.0, 11.0, None),
        ],
    ),
    "price_variance": (
        "sku < 'C'",
        (),
        [
            ("AAA111", 1, 2.0, 1, 6.0, 2.0, 2.0, 0, 0.0),
            ("AAA111", 2, 2.0, 1, 5.0, 2.5, 2.5, 1, 1.0),
            ("AAA111", 3, 2.0, 1, 3.0, 3.0, 3.0, 1, 1.0),
            ("BBB222", 1, 5.5, 2, 16.5, 5.5, 5.5, 0, 0.0),
            ("BBB222", 3, 5.5, 1, 6.0, 6.0, 6.0, 1, 0.5),
        ],
    ),
    "top_products_per_store_month": (
        "store_id = 1",
        ("month_start", "sort_no", "name", "total_sales", "previous_sort_no"),
        [
            (DECEMBER, 1, "Pão", 6.0, None),
            (DECEMBER, 2, "Bolo", 5.5, None),
            (JANUARY, 1, "Bolo", 11.0, 2),
        ],
    ),
    "sales_cube": (
        "store_id = 0 AND (document_type_id = 0 OR sale_year = 0)",
        (),
        [
            (0, 0, 0, 57.5, 10, 7, 4, 4),
            (0, 0, 2023, 11.5, 2, 1, 1, 2),
            (0, 0, 2024, 46.0, 8, 6, 4, 4),
            (0, 1, 0, 16.5, 3, 2, 1, 2),
            (0, 2, 0, 18.0, 4, 3, 3, 4),
            (0, 3, 0, 23.0, 3, 2, 2, 2),
        ],
    ),
    "star_export": (
        "id IN (3, 7)",
        ("location", "document_type", "product_name", "material", "masked_email"),
        [
            ("Lisboa", "Recibo", "Tarte", "Amêndoa", "ana***@x.example"),
            (
                "Viseu",
                "Fatura Simplificada",
                "Bolo",
                "Não Especificado",
                "rui***@x.example",
            ),
        ],
    ),
    "dimension_members": (
        "level_name IN ('product', 'year')",
        ("member", "sort_no"),
        [("2023", 1), ("2024", 2), ("Bolo", 1), ("Pão", 2), ("Tarte", 3)],
    ),
    "source_conflicts": (
        f"key_value IN ('{ANA}', '{LIMA}', 'BBB222')",
        (),
        [
            ("customer", str(ANA), 1, 1, 1, 3, 2),
            ("customer", str(LIMA), 0, 0, 2, 2, 1),
            ("product", "BBB222", 1, 0, 1, 2, 1),
        ],
    ),
    "stream_daily_store_sales": (
        "sale_date >= '2024-02-01'",
        (),
        [
            (2, date(2024, 2, 29), 4.0, 1, 4.0),
            (2, date(2024, 4, 2), 12.0, 2, 6.0),
            (3, date(2024, 4, 2), 14.0, 3, 14 / 3),
        ],
    ),
}
DIRTY_DATA_CASES = {
    "address_validity": (
        f"nif = {ANA}",
        ("history_no", "city", "valid_from", "valid_to", "is_current"),
        [
            (1, "Viseu", datetime(2023, 1, 1), MOVED_AT, False),
            (2, "Porto", MOVED_AT, None, True),
        ],
    ),
    "reconcile_mart": (
        "rejected_lines > 0 OR period = '12/2023'",
        (),
        [
            (1, "12/2023", 3, 3, 0, 13.5, 13.5),
            (1, "unknown", 1, 0, 1, 0.0, 0.0),
            (2, "unknown", 1, 0, 1, 0.0, 0.0),
            (3, "04/2024", 4, 3, 1, 40_014.0, 14.0),
        ],
    ),
    "check_references": (
        "true",
        (),
        [
            ("shop_addresses.customer_nif", 4, 7),
            ("shop_order_items.order_id", 5, 9),
            ("shop_order_items.product_id", 5, 8),
            ("shop_orders.document_type_id", 2, 2),
        ],
    ),
    "check_unique": ("true", (), [("shop_order_items", "1/1", 2)]),
    "check_order_totals": (
        "doc_seq IN (2, 5, 6)",
        (),
        [(2, 12.0, 12.0, "ok"), (5, 0.01, 0.0, "mismatch"), (6, 1.0, None, "unknown")],
    ),
    "email_case_collisions": ("true", (), [("ana@x.example", 2, 2, ANA)]),
    "resent_documents": ("true", (), [(3, 4, 2)]),
    "initial_addresses": (
        "true",
        (),
        [
            (
                ANA,
                "Desconhecida",
                "Desconhecida",
                "0000-000",
                datetime(2023, 1, 1),
                False,
            ),
            (RUI, "Rua M 1", None, None, datetime(2023, 6, 1), True),
        ],
    ),
}
CASES = {"tidy_dir": CLEAN_DATA_CASES, "flawed_dir": DIRTY_DATA_CASES}


@pytest.fixture(scope="module")
def flawed_dir(tmp_path_factory):
    tables = {
        name: CLEAN_TABLES.get(name, []) + DIRTY_ROWS.get(name, [])
        for name in CLEAN_TABLES | DIRTY_ROWS
    }
    return write_tables(tmp_path_factory.mktemp("flawed"), tables)


@pytest.mark.parametrize(
    "tables, name", [(t, name) for t, jobs in CASES.items() for name in jobs]
)
def test_job_returns_expected_rows(spark, request, tables, name):
    condition, columns, expected = CASES[tables][name]
    result_df = all_jobs()[name](spark, request.getfixturevalue(tables))
    assert collect_sorted_rows(result_df.filter(condition), *columns) == expected


def test_date_id_bounds_cover_facts_in_range(spark, tidy_dir):
    ranges = {"winter": DateRange(JANUARY, APRIL), "none": DateRange(APRIL, JANUARY)}
    bounds_df = all_jobs()["date_id_bounds"](spark, tidy_dir, ranges)
    assert collect_sorted_rows(bounds_df) == [
        ("none", None, None, 0),
        ("winter", 2, 4, 3),
    ]
