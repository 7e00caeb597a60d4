"""Shared Spark helpers for corpus operators: row keys, batch UDFs and result joins."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    octet_length,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from fornada.session import settings
from fornada.storage.scratch import RollingScratchTable, scratch_scope

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Bytes of text per batch function call. Intermediate arrays are a few dozen times as large.
_SLICE_BYTES = 1 << 20
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

# Each staged step writes to a scratch table, so its shuffle files can be deleted afterwards.
_STAGING_CONF = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def text_bytes(text_col: str = "text") -> Column:
    """Return the text column as UTF-8 bytes, treating null as empty."""
    return coalesce(col(text_col), lit("")).cast("binary")


def approx_word_count() -> Column:
    """Estimate the word count from the byte length, without splitting the text."""
    return octet_length("text") / 6


def row_key() -> Column:
    """Hash both `doc_id` and `text` to avoid skew from null ids or duplicate texts."""
    return xxhash64("doc_id", "text").alias("row_key")


def doc_join_key() -> Column:
    """Build a join key that matches only rows with the same id and text; null ids sort last."""
    is_null_id = col("doc_id").isNull().alias("no_id")
    return struct(is_null_id, col("doc_id").alias("doc_id"), row_key()).alias("row")


def join_doc_results(
    docs: DataFrame, results: DataFrame, how: str = "left"
) -> DataFrame:
    """Pack each document into a `doc` struct and join it to `results`.

    Packing avoids name collisions with the caller's columns. `results` must have a `row` or
    `row_key` column. It grows with the corpus and is never broadcast.
    """
    key_name, join_key = (
        ("row", doc_join_key()) if "row" in results.columns else ("row_key", row_key())
    )
    return docs.select(struct("*").alias("doc"), join_key).join(
        results.hint("merge"), key_name, how
    )


def unpack_doc(df: DataFrame, **columns: Column) -> DataFrame:
    """Flatten the `doc` struct into top-level columns, adding or replacing the given `columns`."""
    doc = col("doc")
    for name, value in columns.items():
        doc = doc.withField(name, value)
    return df.select(doc.alias("doc")).select("doc.*")


@contextmanager
def staged_work(spark: SparkSession) -> Iterator[None]:
    """Open a scope for staged steps that cleans up their scratch tables and shuffle files."""
    _limit_arrow_batch_size(spark)
    with settings(spark, _STAGING_CONF), scratch_scope(spark):
        yield


def run_staged(spark: SparkSession, pipeline: Callable[[], DataFrame]) -> DataFrame:
    """Run `pipeline` inside `staged_work` and retain only its result."""
    result_table = RollingScratchTable(spark)
    with staged_work(spark):
        return result_table.stage(pipeline())


def slices(texts: pa.Array, *other_columns: pa.Array) -> Iterator[tuple]:
    """Yield column slices holding about 1 MB of whole texts, with the texts as a list of bytes."""
    sizes = pc.binary_length(texts).to_numpy()
    slice_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // _SLICE_BYTES
    boundaries = [*np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist(), len(texts)]
    for start, stop in zip(boundaries, boundaries[1:]):
        yield texts[start:stop].to_pylist(), *(
            column[start:stop] for column in other_columns
        )


def make_text_udf(func: Callable[..., Sequence], schema: str) -> Callable[..., Column]:
    """Create an Arrow UDF that maps binary text and any other columns to a struct of `schema`.

    `func` is called on each slice from `slices` and returns one sequence of values per field.
    """
    _limit_arrow_batch_size(SparkSession.active())
    return_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(return_type))

    def process_slice(*columns: Sequence) -> pa.Array:
        values = [
            pa.array(column, field.type)
            for column, field in zip(func(*columns), fields)
        ]
        return pa.StructArray.from_arrays(values, fields=fields)

    def process_batch(*columns: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [process_slice(*batch_slice) for batch_slice in slices(*columns)]
        )

    return arrow_udf(process_batch, return_type)


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to a few slices instead of 64 MB, unless the session sets a size.

    Several copies of each batch and its result are held off-heap. The setting is not restored,
    because Spark reads it only at query execution time.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, str(4 * _SLICE_BYTES))
