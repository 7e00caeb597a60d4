"""Tests for OLAP reports on the published tidy mart, checked against hand-computed values."""

from datetime import date
from itertools import permutations
from pathlib import Path

import pytest

from fornada.model import ALL_TIME, DateRange
from fornada.olap import cube as cube_module
from fornada.olap import jobs, navigation, pivot, publishing, reports
from fornada.olap.cube import Cube
from fornada.plans.star import PublishedStar
from fornada.storage.warehouse import Warehouse
from tests.support import (
    read_csv_rows,
    run_sql_definition,
    create_df,
    get_query_plan,
    collect_sorted_rows,
)


@pytest.fixture
def cube(tidy_mart):
    return Cube(PublishedStar(tidy_mart))


def test_standard_reports(cube):
    assert reports.by_store(cube).collect() == [
        (1, "Doce Norte", "Viseu", 22.5, 3),
        (2, "Aroma da Sé", "Lisboa", 21.0, 4),
        (3, "Pastel & Tradição", "Coimbra", 14.0, 3),
    ]
    assert reports.by_document_type(cube).first() == (
        1,
        "Fatura Simplificada",
        23.0,
        3,
        0.4,
    )
    assert reports.top_n_products(cube).first() == (
        1,
        "Bolo",
        "BBB222",
        None,
        22.5,
        4,
        17 / 3,
    )
    assert reports.top_n_customers(cube).select(
        "name", "email", "total_sales"
    ).collect() == [
        ("Ana Silva", "ana***@x.example", 19.5),
        ("Ana Costa", "ana***@x.example", 16.0),
        ("Rui D'Eça", "rui***@x.example", 11.0),
        ("Zé Lima", "ze***@y.example", 11.0),
    ]
    assert reports.by_period(cube, "quarter").select(
        "period", "total_sales"
    ).collect() == [
        ("2023-Q4", 11.5),
        ("2024-Q1", 20.0),
        ("2024-Q2", 26.0),
    ]


@pytest.mark.parametrize(
    ("days", "expected"),
    [
        (
            DateRange(date(2024, 1, 15), date(2024, 2, 29)),
            [("01/2024", 16.0), ("02/2024", 4.0)],
        ),
        (DateRange(date(2024, 1, 16), date(2024, 4, 1)), [("02/2024", 4.0)]),
        (DateRange(end=date(2023, 12, 31)), [("12/2023", 11.5)]),
        (DateRange(date(2024, 4, 2), date(2024, 1, 1)), []),
        (DateRange.calendar_year(2030), []),
    ],
)
def test_date_ranges(cube, days, expected):
    monthly_df = reports.by_period(Cube(cube.star, days), "month")
    assert collect_sorted_rows(monthly_df, "period", "total_sales") == expected


def test_date_range_without_data_falls_back_to_all_time(cube):
    populated_range = DateRange.calendar_year(2023)
    empty_range = DateRange.calendar_year(2030)
    assert navigation.resolve_date_range(cube.star, populated_range) == populated_range
    assert navigation.resolve_date_range(cube.star, empty_range) == ALL_TIME


@pytest.mark.parametrize("max_listed", [1_000, 1])
def test_slice_includes_members_with_same_name_via_filter_or_join(
    cube, monkeypatch, max_listed
):
    monkeypatch.setattr(cube_module, "MAX_LISTED_KEYS", max_listed)
    assert navigation.monthly_sales_for_members(cube, ("product", "Pão")).collect() == [
        (1, "12/2023", 6.0),
        (2, "01/2024", 5.0),
        (3, "04/2024", 8.0),
    ]


def test_dice_filters_by_dimension_members(cube):
    members = [("customer", "Rui D'Eça"), ("quarter", "2024-Q1")]
    for ordered_members in (members, members[::-1]):
        assert navigation.monthly_sales_for_members(
            cube, *ordered_members
        ).collect() == [(1, "01/2024", 11.0)]
    for unknown_member in (("store", "doce norte"), ("year", 0), ("product", "")):
        assert (
            navigation.monthly_sales_for_members(cube, unknown_member).collect() == []
        )


def test_rejects_invalid_arguments(cube):
    for invalid_call in (
        lambda: reports.top_n_products(cube, 4),
        lambda: reports.top_n_customers(cube, 51),
        lambda: navigation.monthly_sales_for_members(
            cube, ("store", "a"), ("store", "b")
        ),
        lambda: pivot.cells(cube, ("year", "year")),
        lambda: cube.totals("colour"),
    ):
        with pytest.raises(ValueError):
            invalid_call()


def test_summaries_and_roll_ups(cube):
    assert navigation.summarize_periods(cube, ["month"]).collect() == [
        ("month", 57.5, 4, 14.375, 26.0, "04/2024")
    ]
    assert navigation.earliest_periods(cube, limit=2).collect() == [
        (1, "31/12/2023", 11.5, 27.5),
        (2, "15/01/2024", 16.0, 27.5),
    ]
    assert collect_sorted_rows(navigation.roll_up_to_material(cube).drop("share")) == [
        (1, "Não Especificado", 41.5, 3),
        (2, "Amêndoa", 16.0, 1),
    ]


def test_all_pivots_sum_to_grand_total_and_match_their_transposes(cube):
    level_pairs = list(permutations(pivot.PIVOT_LEVELS, 2))
    cells = collect_sorted_rows(pivot.cells(cube, *level_pairs))
    assert sorted((b, a, y, x, total) for a, b, x, y, total in cells) == cells
    assert all(
        sum(cell[4] for cell in cells if cell[:2] == pair) == 57.5
        for pair in level_pairs
    )


def test_matrix_fills_empty_cells_with_zero(cube):
    wide_df = pivot.matrix(pivot.cells(cube, ("store", "year")), ["2023", "2024"])
    assert wide_df.columns == ["row_dim", "2023", "2024"]
    assert collect_sorted_rows(wide_df) == [
        ("Aroma da Sé", 0.0, 21.0),
        ("Doce Norte", 11.5, 11.0),
        ("Pastel & Tradição", 0.0, 14.0),
    ]


def test_sheet_export_handles_wide_matrix_and_special_column_names(
    spark, as_if_large, tmp_path
):
    names = ['a "b", c', "A.b", "a.b", "", " ", "two\nlines", *map(str, range(1_000))]
    cells = [("x", name, 1.5) for name in names] + [("", "7", -2.0), ("", "9", 3.0)]
    cells_df = create_df(
        spark, "row_dim string, col_dim string, total_sales double", cells
    )
    expected = {("", name): 0.0 for name in names} | {
        cell[:2]: cell[2] for cell in cells
    }
    strips_df = pivot.strips(cells_df, width=400)
    assert collect_strip_cells(strips_df) == expected

    lines_df = pivot.build_sheet_lines(strips_df, height=1)
    release = pivot.export_sheets(lines_df, Warehouse(spark, str(tmp_path)), "wide")
    sheets = sorted(Path(release.paths("wide")[0]).glob("across=*/down=*"))
    assert len(sheets) == 6
    assert (
        parse_pivot_cells(row for sheet in sheets for row in read_csv_rows(sheet))
        == expected
    )


def test_matrix_export_sorts_rows_and_uses_two_decimals(spark, as_if_large, tmp_path):
    names = (" ", "a.b`c", 'b "c", d')
    cells = [(row, name, 12_345_678.9) for row in "zebra" for name in names]
    cells_df = create_df(
        spark, "row_dim string, col_dim string, total_sales double", cells
    )
    warehouse = Warehouse(spark, str(tmp_path))
    pivot.export_matrix(pivot.matrix(cells_df, names), warehouse, "wide")
    assert read_csv_rows(*warehouse.current().paths("wide")) == [
        {pivot.ROW_HEADER: row, **dict.fromkeys(names, "12345678.90")}
        for row in sorted("zebra")
    ]


def collect_strip_cells(strips_df):
    return {
        (strip["row_dim"], column): total
        for strip in strips_df.collect()
        for column, total in zip(strip["col_dims"], strip["total_sales"], strict=True)
    }


def parse_pivot_cells(records):
    return {
        (record[pivot.ROW_HEADER], column): float(value)
        for record in records
        for column, value in record.items()
        if column != pivot.ROW_HEADER
    }


@pytest.mark.parametrize(
    ("job", "level"),
    [(jobs.pivot_wide_any, "month"), (jobs.pivot_wide_export, "store")],
)
def test_exported_matrices_match_long_format_pivot(
    spark, awkward_dir, tmp_path, job, level
):
    wide_df = job(spark, awkward_dir, str(tmp_path))
    (export_dir,) = (
        Warehouse(spark, str(tmp_path)).current().paths(f"pivot_product_{level}")
    )
    sales_by_cell = {
        (cell[f"{a}_dim"], cell[f"{b}_dim"]): cell["total_sales"]
        for cell in run_sql_definition(awkward_dir, "pivot_long")
        for a, b in permutations(("row", "col"))
        if (cell[f"{a}_level"], cell[f"{b}_level"]) == ("product", level)
    }
    expected = {
        (row, column): 0.0 for row, _ in sales_by_cell for _, column in sales_by_cell
    } | sales_by_cell
    assert parse_pivot_cells(read_csv_rows(export_dir)) == expected
    if job is jobs.pivot_wide_any:
        assert collect_strip_cells(wide_df) == expected
    else:
        assert sorted(v for row in wide_df.collect() for v in row[1:]) == sorted(
            expected.values()
        )


def test_pivot_sheets_include_all_products(spark, tidy_dir):
    assert collect_sorted_rows(jobs.pivot_wide_sheets(spark, tidy_dir)) == [
        (0, 0, 0, 'Linha,"Bolo","Pão","Tarte"'),
        (0, 0, 1, '"2023",5.50,6.00,0.00'),
        (0, 0, 2, '"2024",17.00,13.00,16.00'),
    ]


def test_dashboard_refresh_replaces_previous_release_and_masks_emails(spark, own_mart):
    mart_dir = str(own_mart.warehouse.root)
    first_release = publishing.refresh_dashboard(spark, mart_dir, ALL_TIME)
    assert all(
        "***@" in email
        for (email,) in collect_sorted_rows(
            first_release.read("top_customers"), "email"
        )
    )
    assert "full_email" not in first_release.read("top_customers").columns
    publishing.refresh_dashboard(spark, mart_dir, DateRange.calendar_year(2030))
    assert publishing.dashboard_overview(first_release.warehouse.current()).isEmpty()


def test_dashboard_job_reuses_existing_mart(spark, own_mart):
    mart_dir = str(own_mart.warehouse.root)
    assert not jobs.dashboard_refresh(
        spark, "/no/sources", mart_dir, ALL_TIME
    ).isEmpty()
    assert own_mart.warehouse.current() == own_mart


@pytest.mark.parametrize("listed_keys", [0, 1_000])
def test_monthly_sales_for_multiple_dice_filters(cube, monkeypatch, listed_keys):
    monkeypatch.setattr(cube_module, "MAX_LISTED_KEYS", listed_keys)
    dice_filters = {
        "bread": [("product", "Pão"), ("year", 2024)],
        "cake": [("product", "Bolo"), ("store", "Doce Norte")],
        "april": [("month", "04/2024"), ("document_type", "Recibo")],
    }
    assert collect_sorted_rows(
        navigation.monthly_sales_by_dice(cube, dice_filters)
    ) == [
        ("april", 1, "04/2024", 14.0),
        ("bread", 1, "01/2024", 5.0),
        ("bread", 2, "04/2024", 8.0),
        ("cake", 1, "12/2023", 5.5),
        ("cake", 2, "01/2024", 11.0),
    ]


def test_denormalize_facts_prunes_sku_from_fact_scan(tidy_mart, as_if_large):
    flat_df = publishing.denormalize_facts(tidy_mart)
    columns = ("id", "sku", "total_amount")
    schemas = [
        line
        for line in get_query_plan(flat_df, "formatted").splitlines()
        if "ReadSchema" in line
    ]
    assert ["sku" in schema for schema in schemas if "document_num" in schema] == [
        False
    ]
    assert collect_sorted_rows(flat_df, *columns) == collect_sorted_rows(
        tidy_mart.read("sales"), *columns
    )
