"""Predict the material of catalogue products, which is recorded only in order documents.

The model is naive Bayes, stored as a table of counts per token and material. Products are scored by
joining their tokens to that table, so it scales to any number of classes and any vocabulary size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    col,
    collect_set,
    concat_ws,
    count,
    exp,
    explode,
    floor,
    greatest,
    lit,
    log,
    log1p,
    log2,
    min_by,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from fornada.functions.parsing import finite_or_null
from fornada.functions.text import fold_case, plain_words
from fornada.operators.joins import lookup_join
from fornada.operators.survivors import first_per_key
from fornada.plans.dimensions import PRIORITY_COLUMNS, embedded_products
from fornada.storage.scratch import stage

_SMOOTHING = 0.5


def extract_labelled_products(documents: DataFrame) -> DataFrame:
    """Return the name, price and material of the first labelled document item for each SKU."""
    labelled = embedded_products(documents).filter(col("material") != "")
    return first_per_key(labelled, ["sku"], PRIORITY_COLUMNS).drop(*PRIORITY_COLUMNS)


def predict_materials(examples: DataFrame, products: DataFrame) -> DataFrame:
    """Return products whose SKU is not in `examples`, with `predicted_material` and `confidence`.

    The features are the words of the name and the price band. Training is count-based, so it needs
    no seed. Materials that differ only in case form one class, labelled with its most frequent
    spelling. Both columns are null if there are no training examples.
    """
    examples = examples.select(
        "sku",
        "material",
        fold_case(col("material")).alias("class"),
        _feature_tokens().alias("clues"),
    )
    examples = stage(examples, "examples")
    counts = examples.select("class", explode("clues").alias("clue")).groupBy(
        "clue", "class"
    )
    counts = stage(counts.count(), "counts")
    unlabelled = stage(
        products.join(examples, "sku", "left_anti").withColumn(
            "clues", _feature_tokens()
        )
    )

    predictions = _classify(
        unlabelled.select("clues").distinct(),
        counts,
        _compute_class_priors(examples, counts),
    )
    return lookup_join(unlabelled, predictions, ["clues"], spread_by=["sku"]).drop(
        "clues"
    )


def _feature_tokens() -> Column:
    """Return the distinct name tokens plus a price band token. Bands widen by a factor of 1.4."""
    price_band = concat_ws(
        " ", lit("price band"), floor(log2(finite_or_null(col("price"))) * 2)
    )
    return sort_array(
        array_distinct(array_append(plain_words(col("name")), price_band))
    )


def _compute_class_priors(examples: DataFrame, counts: DataFrame) -> DataFrame:
    """Compute each class's label, log `prior` and log likelihood of an `unseen` token."""
    spelling_counts = examples.groupBy("class", "material").agg(
        count("*").alias("examples"), F.sum(size("clues")).alias("clues")
    )
    vocab_size = counts.select("clue").distinct().count()
    classes = spelling_counts.groupBy("class").agg(
        min_by("material", struct(-col("examples"), "material")).alias("material"),
        log(F.sum("examples")).alias("prior"),
        log(_SMOOTHING / (F.sum("clues") + _SMOOTHING * vocab_size)).alias("unseen"),
    )
    return stage(classes, "classes")


def _classify(
    token_sets: DataFrame, counts: DataFrame, classes: DataFrame
) -> DataFrame:
    """Return the most likely material and its posterior probability for each distinct token set.

    A class that shares no token with a set gets a baseline score that depends only on the set's
    number of in-vocabulary tokens, so only classes that share a token need to be joined.
    """
    tokens = token_sets.select("clues", explode("clues").alias("clue"))
    matches = lookup_join(tokens, counts, ["clue"], spread_by=["clues"], costly=True)
    n_known_tokens = size(collect_set("seen").over(Window.partitionBy("clues"))).alias(
        "known"
    )
    matches = matches.withColumn("seen", when(col("count") > 0, col("clue"))).select(
        "*", n_known_tokens
    )
    gain = F.sum(log1p(col("count") / _SMOOTHING)).alias("gain")
    gains = stage(matches.groupBy("clues", "known", "class").agg(gain), "gains")

    baseline = col("prior") + col("known") * col("unseen")
    scored = lookup_join(gains, classes, ["class"], spread_by=["clues"])
    scored = lookup_join(
        scored,
        _compute_baseline_scores(gains, classes, baseline),
        ["known"],
        spread_by=["clues"],
    )
    # Round away floating-point noise, which depends on the order in which gains were summed.
    candidate = struct(F.round(baseline + col("gain"), 9).alias("score"), "material")
    best = F.max(greatest(candidate, "fallback")).over(Window.partitionBy("clues"))

    def to_relative_prob(score: Column) -> Column:
        return exp(score - col("best.score"))

    mass_above_baseline = zeroifnull(
        F.sum(to_relative_prob(candidate["score"]) - to_relative_prob(baseline))
    )
    confidence = F.round(
        1 / (F.max(to_relative_prob(col("all_bases"))) + mass_above_baseline), 6
    )
    by_token_set = scored.withColumn("best", best).groupBy("clues")
    return by_token_set.agg(
        F.max("best.material").alias("predicted_material"),
        confidence.alias("confidence"),
    )


def _compute_baseline_scores(
    gains: DataFrame, classes: DataFrame, baseline: Column
) -> DataFrame:
    """Compute the best baseline class and the log-sum-exp of baselines per `known` token count."""
    known_counts = gains.agg(collect_set("known")).scalar()
    baselines = classes.withColumn("numbers", known_counts).withColumn(
        "known", explode("numbers")
    )
    best = F.max(struct(F.round(baseline, 9).alias("score"), "material")).alias(
        "fallback"
    )
    fallbacks = stage(baselines.groupBy("known").agg(best), "tops")
    max_score = col("fallback.score")
    by_known_count = lookup_join(
        baselines, fallbacks, ["known"], spread_by=["class"]
    ).groupBy("known", "fallback")
    return stage(
        by_known_count.agg(
            (max_score + log(F.sum(exp(baseline - max_score)))).alias("all_bases")
        )
    )
