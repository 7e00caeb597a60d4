"""Tests for the number of passes a full load makes over the source lines."""

from datetime import date

import pytest
from pyspark.sql.functions import lit

from fornada import model
from fornada.defaults import LOAD_TIME
from fornada.mart.build import MartBuild
from fornada.operators.joins import HotKeySample
from fornada.plans import facts, lines
from fornada.storage.warehouse import Warehouse
from tests.support import get_query_plan, collect_sorted_rows, with_extra_rows
from tests.tidy_shops import LIMA, make_till_row


def load(sources, warehouse_dir):
    build = MartBuild(sources, Warehouse(sources.spark, str(warehouse_dir)), LOAD_TIME)
    return build.write(model.SALES, model.REJECTED_LINES)


def record_calls(monkeypatch, target, name, extract):
    calls, original = [], getattr(target, name)

    def spy(first_arg, *args):
        calls.append(extract(first_arg))
        return original(first_arg, *args)

    monkeypatch.setattr(target, name, spy)
    return calls


def test_load_steps_avoid_redundant_scans(as_if_large, tidy, tmp_path, monkeypatch):
    samples = record_calls(monkeypatch, HotKeySample, "slices", lambda sample: sample)
    header_files = record_calls(
        monkeypatch, facts, "number_documents", lambda df: df.inputFiles()
    )
    quarantine_plans = record_calls(
        monkeypatch, lines, "rejected", lambda df: get_query_plan(df, "formatted")
    )
    load(tidy, tmp_path)
    # Two hot-key samples per store (lines and documents), plus one for the catalogue.
    assert len(set(samples)) == 7
    assert not any("till_rows" in file for file in header_files[0])
    assert (
        sum("PushedFilters: [IsNotNull(raw)]" in plan for plan in quarantine_plans) == 2
    )


@pytest.mark.parametrize("count", [0, 1_000])
def test_measure_distribution_returns_fact_count(spark, count):
    values = {"store_id": lit(1), "sale_date": lit(date(2024, 1, 1))}
    assert facts.measure_distribution(spark.range(count).withColumns(values)) == (
        count,
        False,
    )


def test_null_and_duplicate_lines_cause_no_id_gaps_or_data_loss(tidy, tmp_path):
    # Synthetic rows: some are null except for their ID, and some are duplicates.
    sources = with_extra_rows(
        tidy,
        shop_order_items=[(4, None, None, None), (4, None, None, None), (3, 2, 2, 3)],
        order_documents=[(4, None, [None], None, None, None)],
        till_rows=[
            (4, *[None] * 9),
            make_till_row(5, LIMA, "AAA111"),
            make_till_row(5, LIMA, "AAA111"),
        ],
    )
    mart = load(sources, tmp_path)
    expected_store_ids = [1] * 4 + [2] * 4 + [3] * 5
    assert collect_sorted_rows(mart.read(model.SALES), "id", "store_id") == list(
        enumerate(expected_store_ids, 1)
    )
    rejected_df = mart.read(model.REJECTED_LINES)
    assert collect_sorted_rows(rejected_df, "store_id", "source_id") == [
        (1, 4),
        (1, 4),
        (2, 4),
        (3, 4),
    ]
