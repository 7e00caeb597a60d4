from collections import Counter, defaultdict
from fractions import Fraction

from fornada import model
from fornada.analytics import baskets, customers, jobs, products
from fornada.defaults import TODAY
from fornada.plans.star import LiveStar, PublishedStar
from tests.support import create_df, collect_sorted_rows, run_sql


def brute_force_frequent_itemsets(items, min_support_count):
    """Find frequent itemsets by extending each with higher product IDs and intersecting order sets."""
    orders_by_product = defaultdict(set)
    for order, product in items:
        orders_by_product[product].add(order)
    frequent_products = sorted(
        product
        for product, orders in orders_by_product.items()
        if len(orders) >= min_support_count
    )
    itemsets = [
        ((product,), orders_by_product[product]) for product in frequent_products
    ]
    for itemset, orders in itemsets:
        candidates = [
            ((*itemset, p), orders & orders_by_product[p])
            for p in frequent_products
            if p > itemset[-1]
        ]
        itemsets += [
            candidate
            for candidate in candidates
            if len(candidate[1]) >= min_support_count
        ]
    n_orders = len({order for order, _ in items})
    return sorted(
        (",".join(map(str, itemset)), len(itemset), len(orders), len(orders) / n_orders)
        for itemset, orders in itemsets
    )


def test_frequent_itemsets_match_brute_force(spark, medium_dir):
    table = run_sql(medium_dir, "SELECT order_id, product_id FROM shop_order_items")
    items = [tuple(row.values()) for row in table.to_pylist()]
    min_support_count = max(20, len({order for order, _ in items}) / 200)
    actual = collect_sorted_rows(jobs.frequent_itemsets(spark, medium_dir))
    assert actual == brute_force_frequent_itemsets(items, min_support_count)


def test_frequent_itemsets_at_min_support_with_duplicates_and_large_order(spark):
    items = [(order, product) for order in range(3) for product in (-1, 2, 10, 10)]
    items += [(9, product) for product in range(-1, 5_000)] + [
        (0, 7),
        (1, 7),
        (50, 9_999),
    ]
    items_df = create_df(spark, "order_id bigint, product_id bigint", items)
    actual = collect_sorted_rows(
        baskets.find_frequent_itemsets(items_df, 2, Fraction(4, 5))
    )
    assert actual == brute_force_frequent_itemsets(items, 4)
    assert Counter(size for _, size, _, _ in actual) == {1: 3, 2: 3, 3: 1}


def test_abc_assigns_product_starting_at_threshold_to_next_class(spark):
    amounts = [("a", 0.7), ("a", 0.1), ("b", 0.15), ("c", 0.05), ("d", -3.0)]
    facts_df = create_df(spark, "sku string, total_amount double", amounts)
    products_df = create_df(spark, "sku string", [(sku,) for sku in "abcde"])
    assert collect_sorted_rows(
        products.classify_products_abc(facts_df, products_df)
    ) == [
        (1, "a", 0.8, 0.8, "A"),
        (2, "b", 0.15, 0.95, "B"),
        (3, "c", 0.05, 1.0, "C"),
        (4, "e", 0.0, None, "N"),
        (5, "d", -3.0, None, "N"),
    ]


def test_published_and_live_star_schemas_return_same_results(tidy, tidy_mart):
    def run_analytics(star):
        return [
            collect_sorted_rows(baskets.compute_basket_metrics(star.sales())),
            collect_sorted_rows(
                customers.compute_customer_activity(star.sales(), TODAY)
            ),
            collect_sorted_rows(
                customers.sales_by_home_city(
                    star.sales(), star.dimension(model.ADDRESSES)
                )
            ),
        ]

    assert run_analytics(PublishedStar(tidy_mart)) == run_analytics(LiveStar(tidy))
