"""General-purpose DataFrame and Column helpers."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, inline, lit, struct, transform
from pyspark.sql.types import StructType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_with_label(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union DataFrames, prepending a `label_col` column that holds the name of each input."""
    return union_all(
        df.select(lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def constant_table(
    spark: SparkSession, schema: str, rows: Sequence[Sequence[Any]]
) -> DataFrame:
    """Create a small DataFrame via Arrow, as a local relation that needs no task to read."""
    struct_type = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.table(dict(zip(struct_type.names, zip(*rows)))), struct_type
    )


def sum_columns(*columns: str) -> list[Column]:
    """Sum each column, keeping its name so that the result can be re-aggregated."""
    return [F.sum(name).alias(name) for name in columns]


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(lambda left, right: left & right, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(lambda left, right: left | right, conditions)


def select_with_pushdown_barrier(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Select expensive expressions while blocking predicate pushdown from later filters.

    Spark inlines an expression into every filter that it pushes below a projection. It cannot
    push a filter below a generator, so here each expression is evaluated once per row.
    """
    return df.select(*columns).select(inline(array(struct("*"))))


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once even if `func` uses it inside a lambda."""
    return transform(array(value), lambda x: func(x))[0]


def get_min_max(df: DataFrame, column: str) -> tuple[Any, Any]:
    """Return the minimum and maximum of a column, or (None, None) if `df` is empty."""
    return tuple(df.agg(F.min(column), F.max(column)).first())


def highest(df: DataFrame, column: str, default: int = 0) -> int:
    """Return the maximum of an integer column, or `default` if `df` is empty."""
    return df.agg(coalesce(F.max(column), lit(default))).first()[0]
