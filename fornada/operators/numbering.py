"""Gap-free row numbers and running totals for tables of any size.

An unpartitioned window sends every row through one task. Instead, rows are range partitioned,
sorted and staged once with their index in the partition. Adding one offset per partition then
gives the global result. Staging is required because Spark samples the range boundaries, so two
evaluations of the same sort may be partitioned differently.

`order_by` must uniquely order the rows, or ties are numbered arbitrarily. The `group_cols` must
not contain nulls.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    from_json,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    when,
)
from pyspark.sql.types import ArrayType

from fornada.storage.scratch import stage_compressed

Order = Sequence[Column | str]

# monotonically_increasing_id stores the row index within a partition in its lower 33 bits.
_ROW_INDEX_MASK = 2**33 - 1


def number_rows(
    df: DataFrame, order_by: Order, output_col: str = "id", start: int = 1
) -> DataFrame:
    """Prepend a bigint row number, ordered by `order_by` and beginning at `start`.

    The result is backed by a scratch table, so it is cheap to reuse.
    """
    staged = _stage_sorted_ranges(df, order_by)
    row_number = _range_offset(staged, count("*")) + col("_place") + start
    return staged.select(row_number.alias(output_col), *df.columns)


def number_range_partitioned_rows(
    df: DataFrame, order_by: Order, condition: Column
) -> DataFrame:
    """Like `number_rows` without the shuffle, for input already range partitioned by `order_by`.

    Rows that do not satisfy `condition` get a null `id` and leave no gap.
    """
    flagged = df.withColumn("_counted", condition)
    staged = _stage_with_row_indices(
        flagged.sortWithinPartitions(desc("_counted"), *order_by)
    )
    row_number = _range_offset(staged, count_if("_counted")) + col("_place") + 1
    return staged.select(when(col("_counted"), row_number).alias("id"), *df.columns)


def number_within_groups(
    df: DataFrame, group_cols: Sequence[str], order_by: Order, output_col: str
) -> DataFrame:
    """Add a 1-based bigint row number within each group. Groups may be of any size."""
    staged = _stage_sorted_ranges(df, [*group_cols, *order_by])
    return _add_group_row_number(staged, group_cols, output_col).select(
        *df.columns, output_col
    )


def number_overall_and_within(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Order,
    overall_col: str,
    within: str,
) -> DataFrame:
    """Add global and per-group row numbers from a single sort by `group_cols` and `order_by`."""
    staged = _stage_sorted_ranges(df, [*group_cols, *order_by])
    row_number = _range_offset(staged, count("*")) + col("_place") + 1
    numbered = _add_group_row_number(staged, group_cols, within)
    return numbered.select(row_number.alias(overall_col), *df.columns, within)


def running_totals(df: DataFrame, order_by: Order, **values: Column) -> DataFrame:
    """Add an inclusive running total of each non-null expression, named after its keyword."""
    staged = _stage_sorted_ranges(df, order_by)
    totals = [
        (_range_offset(staged, F.sum(value)) + F.sum(value).over(_so_far())).alias(name)
        for name, value in values.items()
    ]
    return staged.select(*df.columns, *totals)


def running_total_within_groups(
    df: DataFrame, group_cols: Sequence[str], order_by: Order, value_col: str
) -> DataFrame:
    """Add the per-group exclusive running total (`before`) and `group_total` of `value_col`."""
    with_sums = _with_group_sums(
        _stage_sorted_ranges(df, [*group_cols, *order_by]), group_cols, F.sum(value_col)
    )
    preceding_total = (
        col("_earlier") + F.sum(value_col).over(_so_far(*group_cols)) - col(value_col)
    )
    return with_sums.select(*df.columns, preceding_total.alias("before"), "group_total")


def window_row_number(*order_by: Column | str, within: Sequence[str] = ()) -> Column:
    """Return a 1-based window row number. Use only for data bounded by a calendar or a limit."""
    return F.row_number().over(Window.partitionBy(*within).orderBy(*order_by))


def _stage_sorted_ranges(df: DataFrame, order_by: Order) -> DataFrame:
    return _stage_with_row_indices(df.orderBy(*order_by))


def _stage_with_row_indices(sorted_df: DataFrame) -> DataFrame:
    row_index = monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK)
    indexed = sorted_df.withColumns(
        {"_range": spark_partition_id(), "_place": row_index}
    )
    return stage_compressed(indexed, "sorted")


def _range_offset(staged: DataFrame, aggregate: Column) -> Column:
    totals = staged.groupBy("_range").agg(aggregate)
    totals_by_range = dict(totals.collect())
    ordered_totals = (
        totals_by_range.get(index, 0)
        for index in range(max(totals_by_range, default=0))
    )
    # A JSON literal takes a single call to Spark, regardless of the number of partitions.
    offsets = lit(json.dumps(list(accumulate(ordered_totals, initial=0))))
    return from_json(offsets, ArrayType(totals.schema[1].dataType))[col("_range")]


def _with_group_sums(
    staged: DataFrame, group_cols: Sequence[str], aggregate: Column
) -> DataFrame:
    """Add each group's total, its subtotal over earlier partitions and its first index in this one.

    The join is on group and partition, so no join key has more rows than a single partition.
    """
    join_keys = [*group_cols, "_range"]
    group_window = Window.partitionBy(*group_cols)
    subtotals = staged.groupBy(*join_keys).agg(
        aggregate.alias("_own"), F.min("_place").alias("_start")
    )
    sums = subtotals.select(
        *join_keys,
        "_start",
        (F.sum("_own").over(group_window.orderBy("_range")) - col("_own")).alias(
            "_earlier"
        ),
        F.sum("_own").over(group_window).alias("group_total"),
    )
    return staged.join(sums, join_keys)


def _add_group_row_number(
    staged: DataFrame, group_cols: Sequence[str], output_col: str
) -> DataFrame:
    with_counts = _with_group_sums(staged, group_cols, count("*"))
    return with_counts.withColumn(
        output_col, col("_earlier") + col("_place") - col("_start") + 1
    )


def _so_far(*group_cols: str) -> WindowSpec:
    partition_window = Window.partitionBy(*group_cols, "_range").orderBy("_place")
    return partition_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
