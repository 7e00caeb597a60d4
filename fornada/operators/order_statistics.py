"""Exact medians and quantiles without collecting a group's values in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from fornada.operators.numbering import running_total_within_groups


def value_ranks(
    df: DataFrame, group_cols: Sequence[str], value_col: str, *extra_aggs: Column
) -> DataFrame:
    """Build a cumulative histogram with one row per group and distinct non-null value.

    `copies` counts the rows with that value, `below` those with a lower one, and `group_size`
    all rows in the group. `extra_aggs` are additional aggregates over the rows with that value.
    """
    histogram = df.groupBy(*group_cols, value_col).agg(
        count("*").alias("copies"), *extra_aggs
    )
    ranked = running_total_within_groups(histogram, group_cols, [value_col], "copies")
    return ranked.withColumnsRenamed({"before": "below", "group_total": "group_size"})


def value_at_rank(value_col: str, rank: Column) -> Column:
    """Aggregate the output of `value_ranks` to the group's value at a 1-based ascending `rank`."""
    return F.max(when(col("below") < rank, col(value_col)))
