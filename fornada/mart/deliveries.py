"""Ingestion ledger for delivered files that have no row numbers of their own.

The mart identifies a line by its source row number. Rows in these files are identified by file and
position instead, and the ledger assigns each file a unique range of row numbers.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    count,
    lit,
    shiftleft,
    shiftright,
    struct,
    substring_index,
    to_json,
    xxhash64,
)
from pyspark.sql.types import StructType

from fornada.model import DELIVERED_FILES
from fornada.operators.frames import highest
from fornada.operators.joins import lookup_join
from fornada.operators.numbering import number_rows
from fornada.sources.catalog import Sources
from fornada.storage.scratch import stage
from fornada.storage.warehouse import Release, Table

# The source tables whose row numbers identify facts.
NUMBERED_TABLES = ("order_documents", "till_rows")
_LEDGER_SCHEMA = "source_table string, file_name string, first_no bigint, num_rows bigint, digest bigint"
# Row numbers of later deliveries encode the position in the low bits and the file in the high bits.
_POSITION_BITS = 32
# `register` assigns row numbers above this value, so they never collide with lower ones.
FILE_NUMBERING_START = 1 << _POSITION_BITS


@dataclass(frozen=True)
class Delivery:
    """Delivered rows with stable row numbers, and the ledger entries for the new files."""

    rows: DataFrame
    new_rows: DataFrame
    new_files: DataFrame


def empty_ledger() -> Table:
    return Table.empty(DELIVERED_FILES, StructType.fromDDL(_LEDGER_SCHEMA))


def unnumbered_tables(sources: Sources) -> dict[str, DataFrame]:
    """Return the tables that were numbered on read and therefore have a `file_name` column."""
    tables = {name: sources.as_delivered(name) for name in NUMBERED_TABLES}
    return {name: df for name, df in tables.items() if "file_name" in df.columns}


def build_ledger_entries(table: str, df: DataFrame) -> DataFrame:
    """Build one entry per file. The first column of `df` must be a gapless sequence per file."""
    return _entries(table, _with_file_offsets(df))


def register(
    release: Release, table: str, df: DataFrame, high_watermark: int
) -> Delivery:
    """Assign row numbers, reusing those of known files and allocating new ones above `high_watermark`.

    A file is matched by path, or by name and content if it has moved. Raises ValueError if
    a known path is redelivered with different content.
    """
    ledger = _read_ledger(release, table)
    with_offsets = _with_file_offsets(df)
    files = stage(_entries(table, with_offsets).drop("first_no"), "files")
    path_matches = files.join(
        ledger.select("file_name", _file_identity().alias("known")), "file_name"
    )
    if changed := path_matches.filter(_file_identity() != col("known")).first():
        raise ValueError(f"{changed['file_name']} was loaded before with other content")

    identity_lookup = ledger.groupBy(_file_identity()).agg(
        F.min("first_no").alias("first_no")
    )
    path_lookup = ledger.select("file_name", col("first_no").alias("own_no"))
    files = files.select("*", _file_identity()).join(
        identity_lookup, "identity", "left"
    )
    files = files.join(path_lookup, "file_name", "left")
    files = files.withColumn("first_no", coalesce("own_no", "first_no")).select(
        *ledger.columns
    )

    first_block = (
        max(high_watermark, highest(ledger, "first_no")) >> _POSITION_BITS
    ) + 1
    is_new = col("first_no").isNull()
    new_files = number_rows(files.filter(is_new), ["file_name"], "block", first_block)
    new_files = new_files.withColumn(
        "first_no", shiftleft("block", _POSITION_BITS) + 1
    ).drop("block")

    def assign_row_numbers(entries: DataFrame) -> DataFrame:
        file_starts = entries.select("file_name", "first_no")
        rows = with_offsets.drop("first_no")
        rows = lookup_join(
            rows, file_starts, ["file_name"], spread_by=["skipped"], how="inner"
        )
        row_no = col("first_no") + col("skipped")
        return rows.withColumn(df.columns[0], row_no).select(*df.columns)

    redelivered = files.filter(~is_new).dropDuplicates(["first_no"])
    return Delivery(
        assign_row_numbers(stage(redelivered.unionByName(new_files))),
        assign_row_numbers(new_files),
        new_files,
    )


def with_file_lineage(
    df: DataFrame, row_no_col: str, release: Release, table: str
) -> DataFrame:
    """Return the rows numbered by `register`, adding their `file_name` and `line_position`."""
    ledger = _read_ledger(release, table)
    blocks = ledger.select(
        "file_name", shiftright("first_no", _POSITION_BITS).alias("block")
    )
    df = df.filter(col(row_no_col) >= FILE_NUMBERING_START).withColumns(
        {
            "block": shiftright(row_no_col, _POSITION_BITS),
            "line_position": col(row_no_col) % (1 << _POSITION_BITS),
        }
    )
    return lookup_join(df, blocks, ["block"], spread_by=[row_no_col], how="inner").drop(
        "block"
    )


def _read_ledger(release: Release, table: str) -> DataFrame:
    entries = release.warehouse.read(
        release.tables.get(DELIVERED_FILES, empty_ledger())
    )
    return entries.filter(col("source_table") == table)


def _with_file_offsets(df: DataFrame) -> DataFrame:
    """Add each file's first row number (`first_no`) and each row's offset from it (`skipped`)."""
    row_no_col = df.columns[0]
    file_starts = df.groupBy("file_name").agg(F.min(row_no_col).alias("first_no"))
    joined = lookup_join(df, stage(file_starts), ["file_name"], spread_by=[row_no_col])
    offset = (col(row_no_col) - col("first_no")).alias("skipped")
    return joined.select(*df.columns, "first_no", offset)


def _entries(table: str, with_offsets: DataFrame) -> DataFrame:
    content_cols = [
        name
        for name in with_offsets.columns[1:]
        if name not in ("file_name", "first_no")
    ]
    by_file = with_offsets.groupBy(
        lit(table).alias("source_table"), "file_name", "first_no"
    )
    digest = bit_xor(xxhash64(to_json(struct(*content_cols))))
    return by_file.agg(count("*").alias("num_rows"), digest.alias("digest"))


def _file_identity() -> Column:
    basename = substring_index("file_name", "/", -1).alias("name")
    return struct(basename, "num_rows", "digest").alias("identity")
