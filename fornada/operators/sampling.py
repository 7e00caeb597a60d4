"""Random sampling by seeded hashes, deterministic across retries and independent of row order."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, shiftright, xxhash64

from fornada.operators.numbering import number_rows

_BUCKET_BITS = 12


def sample_exactly(df: DataFrame, key: str, fraction: Fraction, seed: int) -> DataFrame:
    """Sample an exact `fraction` of rows, rounded down, without replacement. `key` must be unique.

    The rows with the lowest hashes are selected. A histogram of 4,096 hash buckets finds the
    cutoff bucket. Only that one is sorted; the rest are filtered, avoiding a full shuffle.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"share must lie between 0 and 1, not {fraction}")
    key_hash = xxhash64(lit(seed), key)
    bucket = shiftright(key_hash, 64 - _BUCKET_BITS)
    histogram = sorted(df.groupBy(bucket).count().collect())
    remaining = int(fraction * sum(count for _, count in histogram))
    for bucket_id, count in histogram:
        if remaining < count:
            ranked = number_rows(
                df.filter(bucket == bucket_id), [key_hash, key], "_rank"
            )
            sampled = ranked.filter(col("_rank") <= remaining).drop("_rank")
            return df.filter(bucket < bucket_id).unionByName(sampled)
        remaining -= count
    return df


def assign_random_values(
    df: DataFrame, key: str, pool: DataFrame, seed: int
) -> DataFrame:
    """Assign each row a uniformly random value from the single-column `pool`; null if it is empty.

    Draws are independent across rows and across pools. The pool is indexed and joined, so it may
    be as large as `df`.
    """
    (value_col,) = pool.columns
    indexed_pool = number_rows(pool, [value_col], "_slot", start=0)
    pool_index = pmod(
        xxhash64(lit(seed), lit(value_col), key), lit(max(indexed_pool.count(), 1))
    )
    return (
        df.withColumn("_slot", pool_index)
        .join(indexed_pool, "_slot", "left")
        .drop("_slot")
    )
