"""Parse raw till exports: CSV files whose column order varies by file.

Spark's CSV reader applies one header to all files and silently repairs unescaped quotes. These
files are therefore read as text, and each line is validated and parsed using its file's header.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_size,
    col,
    concat,
    get,
    length,
    lit,
    min_by,
    regexp_extract_all,
    replace,
    reverse,
    split,
    substr,
    transform,
    when,
)

from fornada.operators.frames import select_with_pushdown_barrier
from fornada.operators.joins import lookup_join
from fornada.sources.schemas import EXPORT_FIELDS
from fornada.storage.scratch import stage

# Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_RECORD = rf"\A{_FIELD}(?:,{_FIELD})*+\z"


@dataclass(frozen=True)
class ExportScan:
    """The result of parsing till exports. Each data line is in exactly one of the two DataFrames."""

    sales: DataFrame
    malformed: DataFrame


def scan_exports(lines: DataFrame) -> ExportScan:
    """Split (line_no, file_name, line_text) rows into string-typed sales and malformed lines.

    Blank lines are skipped, and each file's first non-blank line is its header. Unknown columns
    are ignored and missing ones are null. A line is malformed if it has an unescaped or unclosed
    quote, if its field count differs from the header's, or if the header itself is malformed.
    """
    lines = lines.filter(col("line_text") != "")
    joined = lookup_join(
        lines, _headers(lines), ["file_name"], spread_by=["line_no"], how="inner"
    )
    data_lines = joined.filter(col("line_no") > col("header_line_no"))
    parsed = select_with_pushdown_barrier(
        data_lines, "*", _split_fields(col("line_text")).alias("fields")
    )
    parse_error = (
        when(col("width").isNull(), "header")
        .when(col("fields").isNull(), "quote")
        .when(array_size("fields") != col("width"), "field_count")
    )
    value_cols = [
        _unquote(get("fields", col(f"{name}_at"))).alias(name) for name in EXPORT_FIELDS
    ]
    return ExportScan(
        sales=parsed.filter(parse_error.isNull()).select(
            "line_no", "file_name", *value_cols
        ),
        malformed=parsed.filter(parse_error.isNotNull()).select(
            "line_no", "file_name", parse_error.alias("problem"), "line_text"
        ),
    )


def _headers(lines: DataFrame) -> DataFrame:
    """Return each file's header line number, field count and the index of each known column."""
    header_lines = lines.groupBy("file_name").agg(
        F.min("line_no").alias("header_line_no"),
        min_by("line_text", "line_no").alias("header"),
    )
    parsed = header_lines.withColumn(
        "names", transform(_split_fields(col("header")), _unquote)
    )
    field_count = array_size("names")
    # Search in reverse so that a duplicate column name resolves to its last occurrence and a
    # missing column gets an out-of-bounds index.
    index_cols = [
        (field_count - array_position(reverse("names"), name))
        .cast("int")
        .alias(f"{name}_at")
        for name in EXPORT_FIELDS
    ]
    headers = parsed.select(
        "file_name", "header_line_no", field_count.alias("width"), *index_cols
    )
    return stage(headers, "headers")


def _split_fields(line: Column) -> Column:
    """Split a CSV line into fields, preserving quotes. Return null if the quoting is invalid."""
    quoted_fields = regexp_extract_all(concat(line, lit(",")), lit(f"({_FIELD}),"), 1)
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(_RECORD), quoted_fields
    )


def _unquote(field: Column) -> Column:
    inner = substr(field, lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )
