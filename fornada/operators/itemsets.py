"""Level-wise mining of frequent itemsets of any size, using joins and aggregates that can spill.

Each level holds the frequent itemsets of one size, paired with the suffixes of the sorted baskets
that contain them. Itemsets are extended only with suffix items, so every candidate occurs in the
data.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_intersect,
    col,
    collect_list,
    explode,
    lit,
    posexplode,
    size,
    sort_array,
)

from fornada.operators.frames import sum_columns, union_all
from fornada.operators.joins import lookup_join
from fornada.storage.scratch import RollingScratchTable, stage


def frequent_itemsets(baskets: DataFrame, min_count: int) -> DataFrame:
    """Return each sorted itemset found in at least `min_count` baskets, with its basket count.

    The input `items` arrays must not contain duplicates.
    """
    empty_itemset = array().cast(baskets.schema["items"].dataType).alias("items")
    suffixes = baskets.select(
        empty_itemset, sort_array("items").alias("rest"), lit(1).alias("baskets")
    )
    levels = []
    scratch_table = RollingScratchTable(baskets.sparkSession)
    while True:
        suffixes = scratch_table.stage(
            suffixes.groupBy("items", "rest").agg(*sum_columns("baskets"))
        )
        candidates = suffixes.withColumn("item", explode("rest")).groupBy(
            "items", "item"
        )
        frequent = stage(
            candidates.agg(*sum_columns("baskets")).filter(col("baskets") >= min_count),
            "sets",
        )
        levels.append(frequent.select(array_append("items", col("item")), "baskets"))
        if frequent.isEmpty():
            return union_all(levels).toDF("items", "baskets")
        suffixes = _extend_itemsets(suffixes, frequent)


def _extend_itemsets(suffixes: DataFrame, frequent: DataFrame) -> DataFrame:
    """Build the next level, pruning infrequent extensions as their supersets cannot be frequent."""
    allowed_items = frequent.groupBy("items").agg(collect_list("item").alias("allowed"))
    suffixes = lookup_join(
        suffixes, allowed_items, ["items"], spread_by=["rest"], how="inner"
    )
    suffixes = suffixes.select(
        "items", "baskets", array_intersect("rest", "allowed").alias("rest")
    )
    extended = suffixes.select("*", posexplode("rest").alias("at", "item")).select(
        array_append("items", col("item")).alias("items"),
        F.slice("rest", col("at") + 2, size("rest")).alias("rest"),
        "baskets",
    )
    return extended.filter(size("rest") > 0)
