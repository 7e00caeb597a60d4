"""Segment customers by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    count,
    greatest,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from fornada.functions.parsing import finite_or_null
from fornada.storage.scratch import stage


def segment_customers(activity: DataFrame, n_segments: int, seed: int) -> DataFrame:
    """Add a k-means `segment` to `compute_customer_activity` rows; segment 1 spends the most.

    Frequency and spend are log-transformed so that an outlier such as the walk-in customer does not
    form its own segment. All three features are standardised to give them equal weight.
    """
    customers = stage(activity, "activity")
    features = [
        col("recency_days"),
        log1p("num_documents"),
        log1p(greatest(finite_or_null(col("total_sales")), lit(0.0))),
    ]
    stat_exprs = [struct(avg(feature), stddev_pop(feature)) for feature in features]
    n_customers, *stats = customers.agg(count("*"), *stat_exprs).first()
    if n_customers == 0:
        return customers.withColumn("segment", lit(1))

    scaled_features = [
        (feature - mean) / (stddev or 1.0)
        for feature, (mean, stddev) in zip(features, stats)
    ]
    points = customers.withColumn("features", array_to_vector(array(*scaled_features)))
    model = KMeans(k=n_segments, seed=seed, maxIter=50, tol=0.01, solver="row").fit(
        points
    )
    spend = [centroid[-1] for centroid in model.clusterCenters()]
    clusters_by_spend = sorted(range(len(spend)), key=lambda cluster: -spend[cluster])
    segment = array_position(lit(clusters_by_spend), col("prediction")).cast("int")
    return model.transform(points).select(*customers.columns, segment.alias("segment"))
