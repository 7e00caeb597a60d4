"""Mix sources to target weights by upsampling and downsampling documents, without UDFs.

Only one row per source is ever shuffled or sorted. Handles both high cardinality (as many sources
as documents) and skew (one source holding most documents).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    concat,
    explode,
    floor,
    least,
    lit,
    map_from_arrays,
    regexp_count,
    shiftrightunsigned,
    struct,
    try_divide,
    xxhash64,
)

from fornada.llm.corpus import WORD_PATTERN, row_key, unpack_doc, run_staged
from fornada.operators.joins import lookup_join
from fornada.operators.numbering import number_rows, running_totals

Weights = Mapping[str | None, float] | Sequence[float]


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    *,
    budget: float = 1.5,
    max_repeats: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """Add each row's `size` in words and `copies`, and its source's `source_size` and `target`.

    Allocates `budget` times the total word count across sources by weight. Each target is capped
    at `max_repeats` times the source's size, and the excess is redistributed to the other sources.
    `weights` is either a mapping, where missing sources have weight 0, or a list assigned
    round-robin to the sources in code point order.

    With rate = target / source_size, a row gets floor(rate) copies, plus one more with probability
    equal to the rate's fractional part. Sampling hashes the seed, id and text, so it is
    deterministic.

    Null is treated as its own source and sorts last. Null text has size 0. A source with no words
    has target 0 and no copies. Duplicate rows are each counted and get the same number of copies.
    Input columns with the same names as the added columns are overwritten.
    """
    plan = _assign_copy_counts(docs, weights, budget, max_repeats, seed)
    added_columns = ("size", "source_size", "target", "copies")
    return unpack_doc(plan, **{name: col(name) for name in added_columns})


def mix(
    docs: DataFrame,
    weights: Weights,
    *,
    budget: float = 1.5,
    max_repeats: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """Return each row of `docs` unchanged, repeated according to its `copies` from `plan_mix`."""
    plan = _assign_copy_counts(docs, weights, budget, max_repeats, seed)
    return unpack_doc(plan.select("doc", explode(array_repeat(lit(True), "copies"))))


def _assign_copy_counts(
    docs: DataFrame, weights: Weights, budget: float, max_repeats: float, seed: int
) -> DataFrame:
    word_count = coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0)).cast(
        "bigint"
    )
    df = docs.select(
        struct("*").alias("doc"),
        row_key(),
        word_count.alias("size"),
        _source_key(col("source")).alias("source_key"),
    )
    targets = run_staged(
        docs.sparkSession,
        lambda: _compute_source_targets(df, weights, budget, max_repeats),
    )
    rate = coalesce(try_divide("target", "source_size"), lit(0.0))
    random_value = shiftrightunsigned(xxhash64(lit(seed), "row_key"), 11) / 2.0**53
    copies = floor(rate) + (random_value < rate - floor(rate)).cast("int")
    df = lookup_join(df, targets, ["source_key"], spread_by=["row_key"])
    return df.withColumn("copies", copies.cast("int"))


def _compute_source_targets(
    df: DataFrame, weights: Weights, budget: float, max_repeats: float
) -> DataFrame:
    """Compute each source's target word count by weighted water-filling, subject to its cap.

    Sources saturate in order of cap / weight. For each source, assuming that exactly the preceding
    sources are saturated gives a lower bound on the words per unit weight. The largest of these
    bounds is the solution.
    """
    sizes = df.groupBy("source_key").agg(F.sum("size").alias("source_size"))
    sources = number_rows(sizes, ["source_key"], "place", start=0).withColumns(
        {
            "weight": _source_weight(weights),
            "cap": col("source_size") * float(max_repeats),
        }
    )
    total_words, total_weight = sources.agg(
        F.sum("source_size"), F.sum("weight")
    ).first()
    cap, weight = col("cap"), col("weight")
    cumulative = running_totals(
        sources.filter(weight > 0), [cap / weight, "place"], caps=cap, weights=weight
    )
    remaining_words = budget * (total_words or 0) - (col("caps") - cap)
    remaining_weight = lit(total_weight) - (col("weights") - weight)
    words_per_weight = (
        cumulative.agg(F.max(try_divide(remaining_words, remaining_weight))).first()[0]
        or 0.0
    )
    return sources.select(
        "source_key",
        "source_size",
        least(cap, words_per_weight * weight).alias("target"),
    )


def _source_key(source: Column) -> Column:
    """Build a non-null join key that preserves source order, with nulls last."""
    return coalesce(concat(lit("0"), source.cast("string")), lit("1"))


def _source_weight(weights: Weights) -> Column:
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or min(values) < 0:
        raise ValueError("give at least one weight, and no negative one")
    weight_array = lit([float(value) for value in values])
    if not isinstance(weights, Mapping):
        return weight_array[(col("place") % len(values)).cast("int")]
    keys = array(*(_source_key(lit(source)) for source in weights))
    return coalesce(map_from_arrays(keys, weight_array)[col("source_key")], lit(0.0))
