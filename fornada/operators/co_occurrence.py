"""Exact co-occurrence counts for item pairs that meet a minimum support, for any basket size.

Infrequent items are pruned first. Small baskets then emit all their pairs, a bounded number each.
Large baskets are not fully expanded. With a threshold of t, each item defers its t - 1 largest
baskets (the `aside` column), and a basket skips any pair whose items both deferred it. Those
co-occurrences are added afterwards by intersecting the two items' deferred lists. No frequent pair
is missed, because a pair that shares t baskets is emitted by at least one of them. As a result, the
t - 1 largest baskets emit no pairs, and the other large baskets are split into tiles of bounded
work.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_intersect,
    array_size,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    struct,
    xxhash64,
    zeroifnull,
)

from fornada.operators.joins import lookup_join
from fornada.session import shuffle_partitions, small_tasks, estimate_task_count
from fornada.storage.scratch import stage, stage_compressed

TILE_SIZE = 64
PAIRS_PER_TASK = 2_000_000
# Only used for task sizing: the largest baskets emit few or none of their pairs.
_MAX_EXPECTED_PARTNERS = 1_000


def frequent_pairs(
    members: DataFrame, min_count: int, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Find item pairs that co-occur in at least `min_count` baskets.

    `members` must be materialized and contain distinct (basket, item) rows. The result has columns
    item_a, item_b, together, count_a and count_b, with item_a < item_b.
    """
    spark = members.sparkSession
    num_tasks = estimate_task_count(spark, members.count())
    with small_tasks(spark, num_tasks):
        sizes = stage_compressed(
            members.groupBy("basket").agg(count("*").alias("size")), "sizes"
        )
    capped_size = least("size", lit(_MAX_EXPECTED_PARTNERS))
    (estimated_pairs,) = sizes.agg(
        zeroifnull(F.sum(col("size") * capped_size / 2))
    ).first()
    # Each task holds its pairs in memory, so scale the task count with the number of pairs.
    with small_tasks(spark, max(num_tasks, int(estimated_pairs // PAIRS_PER_TASK))):
        return _count_pairs(members, sizes, min_count, tile_size)


def _count_pairs(
    members: DataFrame, sizes: DataFrame, min_count: int, tile_size: int
) -> DataFrame:
    large_baskets = stage(sizes.filter(col("size") > tile_size), "large_baskets")
    with_sizes = lookup_join(members, large_baskets, ["basket"], spread_by=["item"])
    items = stage(_frequent_items(members, with_sizes, min_count), "items")
    pruned = lookup_join(
        with_sizes,
        items,
        ["item"],
        spread_by=["basket"],
        how="inner",
        sample_from=members,
    )

    is_deferred = array_contains("aside", col("basket")).alias("set_aside")
    entry = struct("item", array_size("aside").alias("spare"), is_deferred)
    entries = pruned.select("basket", "size", entry.alias("entry"))
    emitted = _small_basket_pairs(entries).unionByName(
        _large_basket_pairs(entries, tile_size)
    )
    counts = emitted.groupBy(
        least("x.item", "y.item").alias("item_a"),
        greatest("x.item", "y.item").alias("item_b"),
    ).agg(count("*").alias("listed"), F.max(least("x.spare", "y.spare")).alias("spare"))

    candidates = pairs = stage(
        counts.filter(col("listed") + col("spare") >= min_count), "pairs"
    )
    for side, other_side in ("ab", "ba"):
        item_lookup = items.toDF(*(f"{name}_{side}" for name in items.columns))
        join_keys = [f"item_{side}"]
        salt_cols = [f"item_{other_side}"]
        pairs = lookup_join(
            pairs, item_lookup, join_keys, spread_by=salt_cols, sample_from=candidates
        )
    pair_count = col("listed") + array_size(array_intersect("aside_a", "aside_b"))
    return pairs.filter(pair_count >= min_count).select(
        "item_a", "item_b", pair_count.alias("together"), "count_a", "count_b"
    )


def _frequent_items(
    members: DataFrame, with_sizes: DataFrame, min_count: int
) -> DataFrame:
    """Return items that meet `min_count`, with their `count` and deferred baskets (`aside`)."""
    largest_first = Window.partitionBy("item").orderBy(desc("size"), "basket")
    deferred = (
        with_sizes.filter(col("size").isNotNull())
        .withColumn("place", row_number().over(largest_first))
        .filter(col("place") < min_count)
        .groupBy("item")
        .agg(collect_list("basket").alias("aside"))
    )
    frequent = members.groupBy("item").count().filter(col("count") >= min_count)
    return frequent.join(deferred, "item", "left").withColumn(
        "aside", coalesce("aside", array())
    )


def _small_basket_pairs(entries: DataFrame) -> DataFrame:
    small_basket_entries = entries.filter(col("size").isNull())
    baskets = small_basket_entries.groupBy("basket").agg(
        collect_list("entry").alias("entries")
    )
    exploded = baskets.select("entries", posexplode("entries").alias("before", "x"))
    return exploded.select(
        "x", explode(F.slice("entries", 1, col("before"))).alias("y")
    )


def _large_basket_pairs(entries: DataFrame, tile_size: int) -> DataFrame:
    num_tiles = ceil(col("size") / tile_size)
    tiled = entries.filter(col("size").isNotNull()).withColumns(
        {"tiles": num_tiles, "tile": pmod(xxhash64("entry.item"), num_tiles)}
    )
    y_tiles = tiled.groupBy("basket", "tiles", "tile").agg(
        collect_list("entry").alias("ys")
    )
    with_non_deferred = y_tiles.withColumn(
        "xs", F.filter("ys", lambda entry: ~entry["set_aside"])
    )
    x_tiles = with_non_deferred.filter(array_size("xs") > 0).select(
        "basket", "xs", explode(sequence(lit(0), col("tiles") - 1)).alias("tile")
    )
    # Tiles are small but CPU-heavy, so set the partition count explicitly instead of by data size.
    num_partitions = shuffle_partitions(entries.sparkSession)
    joined = x_tiles.repartition(num_partitions, "basket", "tile").join(
        y_tiles, ["basket", "tile"]
    )
    pairs = joined.select("ys", explode("xs").alias("x")).select(
        "x", explode("ys").alias("y")
    )
    return pairs.filter(col("y.set_aside") | (col("x.item") < col("y.item")))
