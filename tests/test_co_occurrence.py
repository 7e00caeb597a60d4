"""Check that pair counting scales its shuffle partitions to keep tasks small as baskets grow."""

from itertools import combinations

from fornada.operators import co_occurrence
from fornada.session import shuffle_partitions
from fornada.storage.scratch import stage
from tests.support import create_df, collect_sorted_rows


def test_shuffle_partitions_scale_with_pair_count(spark, monkeypatch):
    partition_counts = {}

    def stage_spy(df, label):
        partition_counts[label] = shuffle_partitions(spark)
        return stage(df, label)

    monkeypatch.setattr(co_occurrence, "stage", stage_spy)
    monkeypatch.setattr(co_occurrence, "PAIRS_PER_TASK", 50)
    basket_items = [(basket, item) for basket in range(20) for item in range(10)]
    pairs_df = co_occurrence.frequent_pairs(
        create_df(spark, "basket int, item int", basket_items), 5
    )
    assert collect_sorted_rows(pairs_df) == [
        (a, b, 20, 20, 20) for a, b in combinations(range(10), 2)
    ]
    assert partition_counts["pairs"] == 20 > shuffle_partitions(spark)
