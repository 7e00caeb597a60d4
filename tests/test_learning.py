"""Evaluate the models on held-out data against simple baselines."""

import re
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import islice

import numpy as np
import pytest
from pyspark.sql.functions import col

from fornada.learning import jobs, recommendations
from fornada.learning.forecast import forecast_sales
from fornada.learning.materials import predict_materials
from fornada.learning.repeat_purchase import predict_repeat_probabilities
from fornada.learning.segments import segment_customers
from fornada.plans.dimensions import store_dimension
from fornada.plans.star import LiveStar
from fornada.sources.catalog import Sources
from fornada.storage.scratch import stage
from tests.support import (
    run_sql_definition,
    create_df,
    query_facts,
    get_query_plan,
    collect_sorted_rows,
)


@pytest.mark.parametrize(
    ("tables", "accuracy"), [("medium_dir", 0.65), ("large_dir", 0.8)]
)
def test_predicted_materials_match_master_data(spark, request, tables, accuracy):
    data_dir = request.getfixturevalue(tables)
    labels = dict(
        collect_sorted_rows(
            Sources.in_folder(spark, data_dir)["master_products"], "id", "material"
        )
    )
    predictions = jobs.predict_material(spark, data_dir).collect()
    assert all(0 <= row["confidence"] <= 1 for row in predictions)
    labelled = [row for row in predictions if labels.get(row["id"])]
    assert (
        np.mean([row["predicted_material"] == labels[row["id"]] for row in labelled])
        >= accuracy
    )


def test_material_prediction_handles_dirty_small_or_empty_training_data(spark):
    train_df = create_df(
        spark,
        "sku string, name string, price double, material string",
        [
            ("a", "PÃO de milho", float("nan"), "Milho"),
            ("b", None, None, "Milho"),
            ("c", "", -1.0, "milho"),
            ("d", "Bolo de mel", 3.0, "Mel"),
        ],
    )
    product_rows = [("a", "x", 1.0), ("x", "bolo MEL", 3.0), ("", "", float("inf"))]
    products_df = create_df(
        spark, "sku string, name string, price double", product_rows
    )

    def fit_predict(examples_df):
        return collect_sorted_rows(
            predict_materials(examples_df, products_df), "sku", "predicted_material"
        )

    assert fit_predict(train_df) == [("", "Milho"), ("x", "Mel")]
    assert fit_predict(train_df.filter("sku = 'a'")) == [("", "Milho"), ("x", "Milho")]
    assert fit_predict(train_df.limit(0)) == [("", None), ("a", None), ("x", None)]


def test_material_prediction_uses_all_classes_and_full_vocabulary(spark):
    names = [
        " ".join(f"m{material}w{word}" for word in range(100))
        for material in range(250)
    ]
    train_rows = [
        (f"{n}/{copy}", name, 1.0, str(n))
        for n, name in enumerate(names)
        for copy in (0, 1)
    ]
    train_rows.append(("once", "rarest", 1.0, "249"))
    train_df = create_df(
        spark, "sku string, name string, price double, material string", train_rows
    )
    product_rows = [(str(n), f"m{n}w{n % 100}", 1.0) for n in range(249)] + [
        ("249", "rarest", None)
    ]
    products_df = create_df(
        spark, "sku string, name string, price double", product_rows
    )
    predictions = predict_materials(train_df, products_df).collect()
    assert len(predictions) == 250
    assert all(row["predicted_material"] == row["sku"] for row in predictions)

    # There are 25,002 distinct features. Material 249 has 204 occurrences; the others have 202 each.
    target_score = 3 * 1.5 / (204 + 12_501)
    other_score = 2 * 0.5 / (202 + 12_501)
    confidence = {row["sku"]: row["confidence"] for row in predictions}["249"]
    assert confidence == pytest.approx(
        target_score / (target_score + 249 * other_score), abs=1e-6
    )


def test_forecast_is_robust_to_mistyped_sale_years(spark, medium_dir):
    sales_df = LiveStar.in_folder(spark, medium_dir).sales(stores=[3])
    facts_df = stage(sales_df.select("store_id", "sale_date", "total_amount"))

    def run_forecast(*outlier_dates):
        input_df = facts_df.union(
            create_df(spark, facts_df.schema, [(3, day, 50.0) for day in outlier_dates])
        )
        forecast_df = forecast_sales(
            input_df, store_dimension(spark), date(2025, 5, 4), 28
        )
        return [row[3] for row in collect_sorted_rows(forecast_df)]

    assert run_forecast(date(1900, 1, 1), date(1024, 5, 3)) == pytest.approx(
        run_forecast(), rel=0.01
    )


def test_forecast_outperforms_trailing_year_mean(spark, large_dir):
    daily_totals = query_facts(
        large_dir,
        "SELECT store_id, sale_date, round(sum(total_amount), 2) FROM facts GROUP BY ALL",
    )
    actual_sales = {(store, day): total for store, day, total in daily_totals}
    last_year = [date(2025, 5, 4) - timedelta(days) for days in range(1, 365)]
    baseline = {
        s: np.mean([actual_sales.get((s, day), 0) for day in last_year])
        for s in (1, 2, 3)
    }

    rows = collect_sorted_rows(jobs.forecast_daily_sales(spark, large_dir))
    assert len(rows) == 84
    assert all(
        actual == actual_sales.get((s, day), 0) and predicted >= 0
        for s, day, actual, predicted in rows
    )
    error = sum(abs(predicted - actual) for _, _, actual, predicted in rows)
    assert error <= 0.8 * sum(
        abs(baseline[store] - actual) for store, _, actual, _ in rows
    )


def test_forecast_learns_weekly_seasonality_and_ignores_outliers_and_future_data(spark):
    start = date(2025, 1, 6)
    days = [start - timedelta(days) for days in range(1, 729)]
    sales = [(1, day, 10.0 * day.weekday()) for day in days if day.weekday()]
    sales += [(1, days[0], 1e9), (1, start, 5e6), (2, start, 1.0), (3, days[3], -4.0)]
    facts_df = create_df(
        spark, "store_id int, sale_date date, total_amount double", sales
    )
    forecast_df = forecast_sales(facts_df, store_dimension(spark), start, 7).drop(
        "actual_sales"
    )
    assert [row[2] for row in collect_sorted_rows(forecast_df)] == [
        0,
        10,
        20,
        30,
        40,
        50,
        60,
    ] + [0] * 14


def test_segments_are_compact_and_converged(spark, medium_dir):
    rows = collect_sorted_rows(jobs.customer_segments(spark, medium_dir))
    expected_rfm = [
        tuple(row.values())[:4]
        for row in run_sql_definition(medium_dir, "customer_rfm")
    ]
    assert [row[:4] for row in rows] == sorted(expected_rfm)

    _, recency, documents, sales, segment = np.array(rows).T
    features = np.c_[recency, np.log1p(documents), np.log1p(np.maximum(sales, 0))]
    features = (features - features.mean(0)) / features.std(0)
    centroids = np.array(
        [features[segment == segment_id].mean(0) for segment_id in range(1, 6)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(2)
    assert np.mean(squared_distances.argmin(1) + 1 == segment) >= 0.95
    assert (
        squared_distances[np.arange(len(rows)), segment.astype(int) - 1].sum()
        <= 0.3 * (features**2).sum()
    )
    assert list(centroids[:, 2]) == sorted(centroids[:, 2], reverse=True)


@pytest.mark.parametrize("count", [0, 1, 3])
def test_identical_customers_share_a_segment(spark, count):
    schema = "nif bigint, recency_days int, num_documents bigint, total_sales double"
    rfm_df = create_df(spark, schema, [(nif, -3, 1, -5.0) for nif in range(count)])
    assert (
        collect_sorted_rows(segment_customers(rfm_df, 5, seed=1), "segment")
        == [(1,)] * count
    )


def test_repeat_purchase_model_ranks_well_and_is_calibrated_without_leakage(
    spark, medium_dir
):
    rows = collect_sorted_rows(jobs.predict_repeat_purchase(spark, medium_dir))
    assert [row[:2] for row in rows] == query_facts(
        medium_dir,
        """SELECT nif, bool_or(sale_date BETWEEN '2025-03-01' AND '2025-05-31') FROM facts
           GROUP BY nif HAVING min(sale_date) < '2025-03-01' ORDER BY nif""",
    )
    _, labels, probabilities = np.array(rows).T
    assert (
        np.mean(probabilities[labels == 1][:, None] > probabilities[labels == 0])
        >= 0.85
    )
    assert probabilities.mean() == pytest.approx(labels.mean(), abs=0.05)

    cutoff = date(2025, 3, 1)
    history_df = (
        LiveStar.in_folder(spark, medium_dir).sales().filter(col("sale_date") < cutoff)
    )
    history_only_predictions = collect_sorted_rows(
        predict_repeat_probabilities(history_df, cutoff, 92)
    )
    assert [row[2] for row in history_only_predictions] == pytest.approx(
        list(probabilities)
    )


@pytest.mark.parametrize(
    "visits", [[], [(1, 5)], [(1, 200), (1, 5), (2, 200), (3, -4)]]
)
def test_repeat_purchase_model_handles_sparse_history(spark, visits):
    cutoff = date(2025, 3, 1)
    sales = [(nif, cutoff - timedelta(days_ago)) for nif, days_ago in visits]
    rows = collect_sorted_rows(
        predict_repeat_probabilities(
            create_df(spark, "nif int, sale_date date", sales), cutoff, 92
        )
    )
    assert [row[0] for row in rows] == sorted(
        {nif for nif, days_ago in visits if days_ago > 0}
    )
    assert all(0 <= row[2] <= 1 for row in rows)


def purchases(data_dir, condition):
    skus_by_nif = defaultdict(set)
    for nif, sku in query_facts(
        data_dir, f"SELECT DISTINCT nif, sku FROM facts WHERE {condition}"
    ):
        skus_by_nif[nif].add(sku)
    return skus_by_nif


def get_validated_recommendations(spark, data_dir, train_purchases):
    """Validate the count, ranking and novelty of recommendations, then return their SKUs by NIF."""
    catalogue = set().union(*train_purchases.values())
    recs_by_nif = defaultdict(list)
    for nif, *rec in collect_sorted_rows(jobs.recommend_products(spark, data_dir)):
        recs_by_nif[nif].append(rec)
    assert recs_by_nif.keys() <= train_purchases.keys()
    for nif, purchased in train_purchases.items():
        expected_count = min(10, len(catalogue) - len(purchased))
        assert [rank for rank, _, _ in recs_by_nif[nif]] == list(
            range(1, expected_count + 1)
        )
        assert (
            len({sku for _, sku, _ in recs_by_nif[nif] if sku in catalogue} - purchased)
            == expected_count
        )
        assert recs_by_nif[nif] == sorted(recs_by_nif[nif], key=lambda rec: -rec[2])
    return {nif: {sku for _, sku, _ in recs} for nif, recs in recs_by_nif.items()}


def test_recommendations_for_customers_who_purchased_most_products(spark, awkward_dir):
    train_purchases = purchases(awkward_dir, "sale_date < '2025-01-01'")
    recommended = get_validated_recommendations(spark, awkward_dir, train_purchases)
    assert min(map(len, recommended.values())) < 10


@pytest.mark.parametrize("tables", ["medium_dir", "large_dir"])
def test_recommendations_meet_popularity_baseline_hit_rate_with_higher_coverage(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    train_purchases = purchases(data_dir, "sale_date < '2025-01-01'")
    holdout_purchases = purchases(data_dir, "sale_date >= '2025-01-01'")
    buyer_counts = Counter(
        sku for purchased in train_purchases.values() for sku in purchased
    )
    popular_skus = sorted(buyer_counts, key=lambda sku: (-buyer_counts[sku], sku))
    baseline = {
        nif: set(islice((sku for sku in popular_skus if sku not in purchased), 10))
        for nif, purchased in train_purchases.items()
    }

    def count_hits(skus_by_nif):
        return sum(
            bool(skus & holdout_purchases[nif]) for nif, skus in skus_by_nif.items()
        )

    recommended = get_validated_recommendations(spark, data_dir, train_purchases)
    assert count_hits(recommended) >= count_hits(baseline)
    assert len(set().union(*recommended.values())) >= 2 * len(
        set().union(*baseline.values())
    )


def test_recommendations_avoid_per_candidate_shuffle_and_are_complete_for_heavy_buyers(
    spark, monkeypatch
):
    monkeypatch.setattr(recommendations, "_MOST_OWNED_PER_TASK", 20)
    sales = [(nif, f"P{number:02d}") for nif in range(1, 41) for number in range(nif)]
    facts_df = create_df(spark, "nif bigint, sku string", sales)
    result_df = recommendations.recommend(facts_df, 3, seed=1, audiences=1)
    assert not re.search(
        r"hashpartitioning\(nif#\w+, sku", get_query_plan(result_df, "simple")
    )
    assert collect_sorted_rows(result_df, "nif", "sort_no", "sku") == [
        (nif, rank, f"P{number:02d}")
        for nif in range(1, 41)
        for rank, number in enumerate(range(nif, 40)[:3], 1)
    ]


def test_recommender_block_count_scales_with_input_size():
    sizes = (1_000, 300_000, 30_000_000, 1_000_000_000)
    assert [recommendations._blocks(size, 200) for size in sizes] == [1, 4, 8, 51]
