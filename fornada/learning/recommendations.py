"""Recommend products that a customer has not purchased yet.

Implicit-feedback ALS learns each customer's latent factors from all purchases, and k-means clusters
similar customers into audiences. A product's score is the fraction of the customer's audience that
purchased it. The catalogue is ranked once per audience, and each customer is joined to only as much
of that ranking as needed, which avoids a cross join of customers and products.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Normalizer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    every,
    explode,
    explode_outer,
    lit,
    log1p,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from fornada.operators.frames import union_all
from fornada.operators.joins import lookup_join
from fornada.operators.numbering import number_rows, number_within_groups
from fornada.session import shuffle_partitions, estimate_task_count
from fornada.storage.scratch import stage, stage_compressed

_PAGE_SIZE = 16
_PURCHASES_PER_BLOCK = 100_000
_MAX_PURCHASES_PER_BLOCK = 20_000_000
_BASE_NUM_BLOCKS = 8
# To limit skew, customers with more purchased products than this are split across tasks.
_MOST_OWNED_PER_TASK = 10_000


def recommend(
    sales: DataFrame,
    count: int,
    seed: int,
    *,
    n_factors: int = 16,
    audiences: int = 64,
    prior_customers: float = 20,
) -> DataFrame:
    """Return the top `count` unpurchased products per customer, or all of them if there are fewer.

    Scores are smoothed by adding `prior_customers` average customers to each audience. This
    regularises small audiences and gives a score to products that no member purchased.
    """
    purchase_counts = sales.groupBy("nif", "sku").agg(F.count("*").alias("lines"))
    purchase_counts = stage_compressed(purchase_counts, "bought")
    customers = number_rows(
        purchase_counts.groupBy("nif").agg(F.count("*").alias("owned")), ["nif"], "user"
    )
    n_customers = customers.count()
    popularity = (F.count("*") / n_customers).alias("reach")
    products = number_rows(
        purchase_counts.groupBy("sku").agg(popularity), [desc("reach"), "sku"], "rank"
    )
    purchases = lookup_join(purchase_counts, products, ["sku"], spread_by=["nif"])
    purchases = lookup_join(
        purchases, customers, ["nif"], spread_by=["rank"], sample_from=purchase_counts
    )
    purchases = stage_compressed(purchases.select("user", "rank", "lines"), "purchases")

    members = _assign_audiences(customers, purchases, n_factors, audiences, seed)
    prior_buyers = prior_customers * col("reach")
    rankings = lookup_join(purchases, members, ["user"], spread_by=["rank"])
    rankings = rankings.groupBy("audience", "rank").count().join(products, "rank")
    rankings = rankings.select(
        "audience", "sku", (col("count") + prior_buyers).alias("buyers")
    )
    rankings = number_within_groups(
        rankings, ["audience"], [desc("buyers"), "sku"], "rank"
    )
    pages = [
        _select_candidate_pages(members, rankings, ["audience"], count),
        _select_candidate_pages(
            members, products.withColumn("buyers", prior_buyers), [], count
        ),
    ]
    estimated_rows = (
        3 * purchase_counts.count() + 2 * (count + _PAGE_SIZE) * n_customers
    )
    n_partitions = max(
        shuffle_partitions(sales.sparkSession),
        estimate_task_count(sales.sparkSession, estimated_rows),
    )
    candidates = _union_candidates_with_purchases(
        union_all(pages), purchase_counts, customers, n_partitions
    )

    score = F.max(col("buyers") / (col("members") + prior_customers)).alias("score")
    is_new = every(col("buyers").isNotNull()).alias("is_new")
    scored = candidates.groupBy("nif", "part", "sku").agg(score, is_new)
    # Spark applies the top-N limit within each task before this shuffle.
    row_number = F.row_number().over(
        Window.partitionBy("nif").orderBy(desc("score"), "sku")
    )
    unpurchased = scored.filter("is_new").withColumn("sort_no", row_number)
    return unpurchased.filter(col("sort_no") <= count).select(
        "nif", "sort_no", "sku", "score"
    )


def _assign_audiences(
    customers: DataFrame,
    purchases: DataFrame,
    n_factors: int,
    audiences: int,
    seed: int,
) -> DataFrame:
    """Add each customer's cluster as `audience` and the cluster size as `members`."""
    if not (n_purchases := purchases.count()):
        return customers.withColumns({"audience": lit(0), "members": lit(0)})
    n_blocks = _blocks(n_purchases, shuffle_partitions(purchases.sparkSession))
    als = ALS(rank=n_factors, maxIter=5, implicitPrefs=True, itemCol="rank", seed=seed)
    ratings = purchases.select("user", "rank", log1p("lines").alias("rating"))
    user_factors = stage(als.setNumBlocks(n_blocks).fit(ratings).userFactors, "tastes")
    user_vectors = user_factors.select(
        col("id").alias("user"), array_to_vector("features").alias("taste")
    )
    unit_vectors = Normalizer(inputCol="taste", outputCol="features").transform(
        user_vectors
    )

    assignments = stage(
        _assign_clusters(unit_vectors, audiences, seed).select("user", "audience"),
        "audiences",
    )
    audience_sizes = assignments.groupBy("audience").agg(F.count("*").alias("members"))
    return stage(
        customers.join(assignments, "user").join(broadcast(audience_sizes), "audience"),
        "members",
    )


def _blocks(n_purchases: int, n_partitions: int) -> int:
    """Choose a low ALS block count, as each iteration sends vectors to all blocks that use them."""
    preferred_blocks = min(
        n_purchases // _PURCHASES_PER_BLOCK + 1, n_partitions, _BASE_NUM_BLOCKS
    )
    return max(preferred_blocks, n_purchases // _MAX_PURCHASES_PER_BLOCK + 1)


def _assign_clusters(points: DataFrame, n_clusters: int, seed: int) -> DataFrame:
    """Add an `audience` cluster id. Cap k, as Spark's k-means fails with fewer distinct points."""
    distinct_points = stage(points.select("features").distinct(), "points")
    if (n_clusters := min(n_clusters, distinct_points.count())) < 2:
        return points.withColumn("audience", lit(0))
    kmeans = KMeans(
        k=n_clusters, initMode="random", maxIter=10, predictionCol="audience", seed=seed
    )
    return kmeans.fit(distinct_points).transform(points)


def _select_candidate_pages(
    members: DataFrame, ranking: DataFrame, key: Sequence[str], count: int
) -> DataFrame:
    """Select enough top-ranked pages per customer to cover `count` unpurchased products."""
    pages = ranking.groupBy(*key, ceil(col("rank") / _PAGE_SIZE).alias("page")).agg(
        collect_list(struct("sku", "buyers")).alias("offers")
    )
    last_page = ceil((col("owned") + count) / _PAGE_SIZE)
    required_pages = members.withColumn("page", explode(sequence(lit(1), last_page)))
    candidate_pages = lookup_join(
        required_pages, pages, [*key, "page"], spread_by=["nif"], how="inner"
    )
    return candidate_pages.select("nif", "members", "owned", "offers")


def _union_candidates_with_purchases(
    pages: DataFrame, purchases: DataFrame, customers: DataFrame, n_partitions: int
) -> DataFrame:
    """Return a row per candidate and per purchase, partitioned by `nif` and a SKU salt, `part`.

    Pages are shuffled as arrays and exploded afterwards. Many customers share the same page, so
    the shuffle data compresses well.
    """
    is_skewed = col("owned") > _MOST_OWNED_PER_TASK
    candidates = col("offers")
    singleton_pages = when(
        is_skewed, transform(candidates, lambda candidate: array(candidate))
    )
    pages = pages.withColumn(
        "offers", explode(singleton_pages.otherwise(array(candidates)))
    )
    skewed_customers = stage(
        customers.filter(is_skewed).select("nif", "owned"), "large_buyers"
    )
    purchases = lookup_join(purchases, skewed_customers, ["nif"], spread_by=["sku"])
    salted = union_all(
        df.withColumn("part", when(is_skewed, xxhash64(sku)).otherwise(0)).drop(
            "owned", "lines"
        )
        for df, sku in ((pages, candidates[0]["sku"]), (purchases, col("sku")))
    )
    exploded = salted.repartition(n_partitions, "nif", "part").withColumn(
        "offer", explode_outer(candidates)
    )
    sku = coalesce("offer.sku", "sku").alias("sku")
    return exploded.select("nif", "part", sku, "members", "offer.buyers")
