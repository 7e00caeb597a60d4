"""Predict which customers will make a repeat purchase."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    datediff,
    lit,
    log1p,
    when,
)

from fornada.storage.scratch import stage


def predict_repeat_probabilities(
    sales: DataFrame, cutoff: date, horizon: int
) -> DataFrame:
    """Predict each existing customer's `probability` of buying in the `horizon` days from `cutoff`.

    A logistic regression is trained with the cutoff moved back by one horizon, so its labels are
    known by `cutoff`. The returned `bought_again` is the actual outcome, not used in training.
    """
    visits = stage(sales.select("nif", "sale_date").distinct(), "visits")
    training = stage(
        _build_features_and_labels(visits, cutoff - timedelta(days=horizon), horizon),
        "training",
    )
    customers = _build_features_and_labels(visits, cutoff, horizon)

    n_examples, n_positives = training.agg(count("*"), count_if("bought_again")).first()
    if 0 < n_positives < n_examples:
        # Iteratively reweighted least squares (IRLS) converges in a few passes over the data.
        regression = GeneralizedLinearRegression(
            family="binomial", predictionCol="probability", regParam=0.001, tol=1e-3
        )
        model = regression.fit(
            training.withColumn("label", col("bought_again").cast("double"))
        )
        scored = model.transform(customers)
    else:
        scored = customers.withColumn(
            "probability", lit((n_positives + 1) / (n_examples + 2))
        )
    return scored.select(
        "nif", "bought_again", F.round("probability", 6).alias("probability")
    )


def _build_features_and_labels(
    visits: DataFrame, cutoff: date, horizon: int
) -> DataFrame:
    """Build customer features from visits before `cutoff` and labels from the next `horizon` days."""
    days_ago = datediff(lit(cutoff), "sale_date")
    history = visits.groupBy("nif").agg(
        F.min(when(days_ago > 0, days_ago)).alias("recency"),
        F.max(days_ago).alias("tenure"),
        count_if(days_ago > 0).alias("visits"),
        count_if(days_ago.between(1, horizon)).alias("visits_lately"),
        count_if(days_ago.between(1, 365)).alias("visits_this_year"),
        bool_or(days_ago.between(1 - horizon, 0)).alias("bought_again"),
    )
    missed_visits = col("recency") * col("visits") / col("tenure")
    feature_cols = [
        "recency",
        "tenure",
        "visits",
        "visits_lately",
        "visits_this_year",
        missed_visits,
    ]
    features = array_to_vector(array(*map(log1p, feature_cols))).alias("features")
    return history.filter(col("tenure") > 0).select("nif", "bought_again", features)
