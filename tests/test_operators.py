"""Tests for the generic operators against brute-force results on skewed, multi-partition inputs."""

import random
import statistics
from collections import Counter
from fractions import Fraction
from itertools import accumulate, combinations

import pytest
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    desc,
    floor,
    lit,
    spark_partition_id,
    when,
)

from fornada.operators.co_occurrence import frequent_pairs
from fornada.operators.components import connected_components
from fornada.operators.joins import lookup_join, range_partitioned_lookup, anti_join
from fornada.operators.near_match import nearest_within_one_edit
from fornada.operators.numbering import (
    number_range_partitioned_rows,
    number_rows,
    number_within_groups,
    running_totals,
)
from fornada.operators.order_statistics import value_at_rank, value_ranks
from fornada.operators.sampling import assign_random_values, sample_exactly
from fornada.operators.survivors import first_per_key
from fornada.storage.scratch import stage
from tests.support import create_df, get_query_plan, collect_sorted_rows


@pytest.fixture(scope="module")
def skewed(spark):
    """Return 30,000 rows, a third with hot key 0 and a sixth with a null key."""
    key = when(col("id") % 3 == 0, 0).when(col("id") % 6 != 1, col("id") % 997)
    return stage(spark.range(30_000, numPartitions=4).withColumn("key", key))


def largest_partition_share(df):
    partition_sizes = Counter(
        row[0] for row in df.select(spark_partition_id(), "*").collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(spark, as_if_large, skewed, how):
    lookup_df = spark.range(0, 997, 2).select(
        col("id").cast("int").alias("key"), lit("x")
    )
    salted_df = lookup_join(skewed, lookup_df, ["key"], spread_by=["id"], how=how)
    assert collect_sorted_rows(salted_df) == collect_sorted_rows(
        skewed.join(lookup_df, "key", how)
    )


def test_lookup_distributes_hot_key_across_partitions(spark, as_if_large, skewed):
    lookup_df = spark.range(997).select(col("id").alias("key"), lit("x"))
    assert largest_partition_share(skewed.join(lookup_df, "key", "left")) > 1 / 3
    assert (
        largest_partition_share(
            lookup_join(skewed, lookup_df, ["key"], spread_by=["id"])
        )
        < 1 / 5
    )


def test_lookup_broadcasts_only_tables_known_to_be_small(spark, skewed):
    small_df = stage(spark.range(997).toDF("key"))
    large_upstream_df = small_df.join(
        spark.range(10**10).toDF("key"), "key", "left_semi"
    )
    assert "strategy=broadcast" in get_query_plan(
        lookup_join(skewed, small_df, ["key"], spread_by=["id"])
    )
    assert "strategy=broadcast" not in get_query_plan(
        lookup_join(skewed, large_upstream_df, ["key"], spread_by=["id"])
    )


def test_anti_join_is_null_safe(spark):
    left_df = create_df(spark, "a int, b string", [(1, None), (1, ""), (None, None)])
    right_df = create_df(spark, "a int, b string", [(1, None), (1, None)])
    assert collect_sorted_rows(anti_join(left_df, right_df, ["a", "b"])) == [
        (None, None),
        (1, ""),
    ]


def test_first_per_key_keeps_entire_row_including_nulls(spark):
    df = create_df(
        spark, "key int, rank int, value string", [(1, 2, "later"), (1, 1, None)]
    )
    assert collect_sorted_rows(first_per_key(df, ["key"], ["rank"])) == [(1, 1, None)]


def test_row_numbers_are_consecutive_and_follow_sort_order(as_if_large, skewed):
    numbered_df = number_rows(skewed.fillna(-1), [desc("key"), "id"], "number", start=7)
    expected = sorted(
        collect_sorted_rows(skewed.fillna(-1)), key=lambda row: (-row[1], row[0])
    )
    assert collect_sorted_rows(numbered_df) == [
        (number, *row) for number, row in enumerate(expected, 7)
    ]


def test_row_numbers_restart_in_groups_that_span_partitions(as_if_large, skewed):
    numbered_df = number_within_groups(skewed.dropna(), ["key"], ["id"], "place")
    key_counts = Counter()
    for _, key, row_number in collect_sorted_rows(numbered_df):
        key_counts[key] += 1
        assert row_number == key_counts[key]
    assert key_counts[0] > 10_000


def test_running_totals(as_if_large, skewed):
    totals_df = running_totals(skewed, ["id"], through=col("id"))
    assert collect_sorted_rows(totals_df, "id", "through") == list(
        enumerate(accumulate(range(30_000)))
    )


def test_exact_medians(as_if_large, skewed):
    df = skewed.select(
        (col("id") % 4).alias("group"), coalesce("key", "id").alias("value")
    )
    lower_median = value_at_rank("value", ceil(col("group_size") / 2))
    medians_df = value_ranks(df, ["group"], "value").groupBy("group").agg(lower_median)
    rows = collect_sorted_rows(df)
    assert dict(medians_df.collect()) == {
        group: statistics.median_low(v for g, v in rows if g == group)
        for group in range(4)
    }


@pytest.mark.parametrize(
    "share", [Fraction(0), Fraction(1, 7), Fraction(7, 10), Fraction(1)]
)
def test_sample_has_exact_size(skewed, share):
    ids = collect_sorted_rows(sample_exactly(skewed, "id", share, seed=1), "id")
    assert len(ids) == len(set(ids)) == int(30_000 * share)


def test_sample_is_uniform_and_depends_only_on_seed(skewed):
    def collect_sample(df, seed):
        return collect_sorted_rows(sample_exactly(df, "id", Fraction(7, 10), seed))

    sampled_rows = collect_sample(skewed, 1)
    assert (
        sampled_rows
        == collect_sample(skewed.repartition(5), 1)
        != collect_sample(skewed, 2)
    )
    assert sum(row[0] < 10_000 for row in sampled_rows) == pytest.approx(7_000, abs=250)


def test_random_assignments_are_uniform_and_independent(spark, skewed):
    assigned_df = assign_random_values(skewed, "id", spark.range(3).toDF("a"), seed=1)
    assigned_df = assign_random_values(
        assigned_df, "id", spark.range(3).toDF("b"), seed=1
    )
    pair_counts = Counter(collect_sorted_rows(assigned_df, "a", "b"))
    assert len(pair_counts) == 9 and all(
        abs(count - 30_000 / 9) < 250 for count in pair_counts.values()
    )
    assert (
        assign_random_values(skewed, "id", spark.range(0).toDF("a"), seed=1).first()[
            "a"
        ]
        is None
    )


def test_connected_components_on_chain_star_and_random_edges(spark):
    rng = random.Random(0)
    chain = rng.sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((1500, n) for n in range(1000, 2000)),
        (7, 7),
        (-5, -5),
    ]
    edges += [
        (rng.randrange(3000, 3400), rng.randrange(3000, 3400)) for _ in range(200)
    ]

    components = {}
    for a, b in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components.update(dict.fromkeys(merged, merged))
    expected = sorted(
        (n, min(nodes), len(nodes)) for n, nodes in components.items() if len(nodes) > 1
    )
    assert (
        collect_sorted_rows(
            connected_components(create_df(spark, "a bigint, b bigint", edges))
        )
        == expected
    )


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (x != y)))
    return row[-1]


def test_near_matches_equal_brute_force(spark):
    rng = random.Random(0)
    words = ["".join(rng.choices("abé😀", k=rng.randint(1, 7))) for _ in range(700)]
    texts = words[:500]
    candidates = list(enumerate(words[500:]))
    nearest = {
        t: min((edit_distance(t, word), key) for key, word in candidates) for t in texts
    }
    matches_df = nearest_within_one_edit(
        create_df(spark, "text string", [(text,) for text in [*texts, None]]),
        create_df(spark, "id bigint, text string", [*candidates, (-1, None)]),
    )
    assert collect_sorted_rows(matches_df) == sorted(
        (t, key, d) for t, (d, key) in nearest.items() if d <= 1
    )


def test_near_matches_do_not_truncate_long_strings(spark):
    prefix = "pão de ló " * 20_000
    texts_df = create_df(
        spark, "text string", [(prefix + "a",), (prefix + "xy",), ("",)]
    )
    matches_df = nearest_within_one_edit(
        texts_df, create_df(spark, "id bigint, text string", [(1, prefix)])
    )
    assert collect_sorted_rows(matches_df) == [(prefix + "a", 1, 1)]


@pytest.mark.parametrize(("min_count", "tile_size"), [(1, 4), (3, 4), (5, 8), (5, 64)])
def test_pair_counts_equal_brute_force(spark, min_count, tile_size):
    rng = random.Random(min_count)
    baskets = [
        rng.sample(range(60), rng.choice([1, 2, 3, 5, 9, 30, 45])) for _ in range(40)
    ]
    item_counts = Counter(item for basket in baskets for item in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    basket_items = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    baskets_df = stage(create_df(spark, "basket int, item int", basket_items))
    assert collect_sorted_rows(
        frequent_pairs(baskets_df, min_count, tile_size)
    ) == sorted(
        (a, b, n, item_counts[a], item_counts[b])
        for (a, b), n in pair_counts.items()
        if n >= min_count
    )


def test_frequent_pairs_avoids_pair_explosion_for_large_basket(spark):
    items_df = spark.range(50_000).toDF("item")
    two_item_baskets_df = items_df.select(
        floor(col("item") / 2).alias("basket"), "item"
    )
    baskets_df = stage(
        two_item_baskets_df.unionByName(items_df.withColumn("basket", lit(-1)))
    )
    assert collect_sorted_rows(frequent_pairs(baskets_df, 2)) == [
        (a, a + 1, 2, 2, 2) for a in range(0, 50_000, 2)
    ]


def test_range_partitioned_lookup_distributes_hot_key_and_supports_row_numbering(
    spark, skewed
):
    lookup_df = spark.range(900).select(
        col("id").alias("key"), (col("id") * 2).alias("value")
    )
    df = skewed.withColumnRenamed("id", "row")
    joined_df = range_partitioned_lookup(
        df, lookup_df, "key", "row", ranges=8, sample_from=df
    )
    assert (
        max(
            size
            for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
        )
        < 8_000
    )

    numbered_df = number_range_partitioned_rows(
        joined_df, ["key", "row"], col("value").isNotNull()
    )
    matched_rows = sorted(
        (key, row)
        for row, key in collect_sorted_rows(skewed)
        if key is not None and key < 900
    )
    expected = [
        (number, row, key, key * 2) for number, (key, row) in enumerate(matched_rows, 1)
    ]
    assert (
        collect_sorted_rows(numbered_df.dropna()) == expected
        and numbered_df.count() == 30_000
    )
