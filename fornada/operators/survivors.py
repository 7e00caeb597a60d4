"""Deduplicate records by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import min_by, struct


def first_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the entire first row by `order_by` for each key, including its null values.

    Rows with the same key that tie on `order_by` must be exact duplicates. Using an aggregate
    instead of a window means each task emits at most one row per key, regardless of skew, and
    unused columns are pruned.
    """
    sort_key = struct(*order_by)
    first_values = [
        min_by(name, sort_key).alias(name)
        for name in df.columns
        if name not in key_cols
    ]
    return df.groupBy(*key_cols).agg(*first_values).select(*df.columns)
