"""Primary key and referential integrity checks that a mart must pass before publishing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    bitwise_not,
    call_function,
    coalesce,
    col,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from fornada.model import STAR_TABLES
from fornada.operators.frames import union_all
from fornada.quality.constraints import MART_FOREIGN_KEYS
from fornada.storage.warehouse import Release

_IDS_PER_WORD = 64


class IntegrityError(RuntimeError):
    """Raised when a mart has duplicate ids or foreign key violations."""


def integrity_report(release: Release) -> DataFrame:
    """Return row_count, repeated_ids and missing_ids for each non-empty or referenced table.

    `missing_ids` counts the distinct ids that other tables reference but this one lacks. Ids are
    dense, so they are packed into 64-bit bitmaps before the shuffle. The check is exact, scans
    each table once, and shuffles far less data than joining or grouping by id would.
    """
    tables = [name for name in STAR_TABLES if name in release.tables]
    id_references = union_all(
        release.read(table).select(inline(_id_references(table, tables)))
        for table in tables
    )
    bit_position = col("id").bitwiseAND(_IDS_PER_WORD - 1)
    bit_mask = call_function(
        "shiftleft", lit(1).cast("bigint"), bit_position.cast("int")
    )
    is_primary_key = col("is_own")
    bitmaps = id_references.groupBy("table_no", col("id") - bit_position).agg(
        count_if(is_primary_key).alias("rows"),
        bit_or(when(is_primary_key, coalesce(bit_mask, lit(0))).otherwise(0)).alias(
            "held"
        ),
        # A null foreign key sets a bit that no primary key sets, so it counts as missing.
        bit_or(when(~is_primary_key, coalesce(bit_mask, lit(1))).otherwise(0)).alias(
            "wanted"
        ),
    )
    return bitmaps.groupBy(lit(tables)[col("table_no")].alias("table_name")).agg(
        F.sum("rows").alias("row_count"),
        F.sum(col("rows") - bit_count("held")).alias("repeated_ids"),
        F.sum(bit_count(col("wanted").bitwiseAND(bitwise_not("held")))).alias(
            "missing_ids"
        ),
    )


def require_integrity(release: Release) -> Release:
    """Return the release, or raise `IntegrityError` on duplicate ids or foreign key violations."""
    has_violations = (col("repeated_ids") > 0) | (col("missing_ids") > 0)
    if violations := integrity_report(release).filter(has_violations).collect():
        raise IntegrityError(
            f"the mart is inconsistent: {[row.asDict() for row in violations]}"
        )
    return release


def _id_references(table: str, tables: Sequence[str]) -> Column:
    """Build an array of a row's primary and foreign keys, each with its target's index in `tables`."""
    foreign_keys = [
        (fk.parent, fk.column) for fk in MART_FOREIGN_KEYS if fk.table == table
    ]
    return array(
        *(
            struct(
                lit(tables.index(target)).alias("table_no"),
                col(column).cast("bigint").alias("id"),
                lit(column == "id").alias("is_own"),
            )
            for target, column in [(table, "id"), *foreign_keys]
        )
    )
