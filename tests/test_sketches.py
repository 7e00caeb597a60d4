"""Test that sketch estimates are within their error bounds of exact DuckDB results."""

from bisect import bisect_left, bisect_right

from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from fornada.olap import jobs, summaries
from tests.support import query_facts, collect_sorted_rows


def test_distinct_counts(spark, large_dir):
    exact = query_facts(
        large_dir,
        """SELECT store, period, count(*), count(DISTINCT nif), count(DISTINCT sku)
           FROM facts, unnest([store_id, 0]) s(store),
                unnest([strftime(sale_date, '%m/%Y'), year(sale_date)::VARCHAR, 'all']) p(period)
           GROUP BY ALL ORDER BY ALL""",
    )
    estimated = collect_sorted_rows(jobs.approx_distinct_rollup(spark, large_dir))
    for estimated_row, exact_row in zip(estimated, exact, strict=True):
        assert estimated_row[:3] == exact_row[:3]
        assert all(
            abs(a - b) <= max(0.05 * b, 2)
            for a, b in zip(estimated_row[3:], exact_row[3:])
        )


def test_document_quantiles(spark, large_dir):
    exact = query_facts(
        large_dir,
        """SELECT store_id, year, list(value ORDER BY value)
           FROM (SELECT store_id, order_ref, year(sale_date) AS year,
                        round(sum(total_amount), 2) AS value FROM facts GROUP BY ALL)
           GROUP BY ALL ORDER BY ALL""",
    )
    estimated = collect_sorted_rows(jobs.approx_document_quantiles(spark, large_dir))
    for (*group, n, p50, p90, p99), (*expected_group, values) in zip(
        estimated, exact, strict=True
    ):
        assert (group, n) == (expected_group, len(values)) and p50 <= p90 <= p99
        for quantile, value in ((0.5, p50), (0.9, p90), (0.99, p99)):
            assert value in values
            assert bisect_left(values, value) <= (quantile + 0.005) * n + 1
            assert bisect_right(values, value) >= (quantile - 0.005) * n - 1


def test_frequent_products(spark, large_dir):
    exact = query_facts(
        large_dir,
        """SELECT store_id, sku, count(*), (sum(count(*)) OVER (PARTITION BY store_id))::BIGINT
           FROM facts GROUP BY store_id, sku""",
    )
    estimates = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(jobs.approx_frequent_products(spark, large_dir))
    }
    for store_id, sku, line_count, store_total in exact:
        if (store_id, sku) in estimates:
            estimated_count, reported_total = estimates.pop((store_id, sku))
            assert line_count >= 0.004 * store_total and reported_total == store_total
            assert abs(estimated_count - line_count) <= max(0.001 * store_total, 1)
        else:
            assert line_count < 0.005 * store_total
    assert not estimates


def test_frequent_products_when_sketch_overflows(spark):
    row_id = col("id")
    sku = (
        when(row_id % 200 == 0, "in")
        .when(row_id % 251 == 1, "out")
        .otherwise(F.hex(row_id))
    )
    facts_df = spark.range(2_000_000).select(lit(1).alias("store_id"), sku.alias("sku"))
    ((_, frequent_sku, estimated_count, _),) = collect_sorted_rows(
        summaries.frequent_products(facts_df)
    )
    assert frequent_sku == "in" and abs(estimated_count - 10_000) <= 2_000
