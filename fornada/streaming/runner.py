"""Read file streams and commit each micro-batch to a warehouse exactly once."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from dataclasses import replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct
from pyspark.sql.streaming import StreamingQuery

from fornada.operators.frames import union_all
from fornada.sources.schemas import SCHEMAS
from fornada.storage.scratch import scratch_scope, stage_compressed
from fornada.storage.warehouse import Release, Table, Warehouse

Trigger = Mapping[str, Any]

# Process all available data, then stop. Use {"processingTime": "1 minute"} to keep running.
AVAILABLE_NOW_TRIGGER: Trigger = {"availableNow": True}
FOLDERS_PER_MERGE = 32


def read_inbox(
    spark: SparkSession, folder: str, table: str, max_files_per_batch: int = 1_000
) -> DataFrame:
    """Stream Parquet files from `folder` recursively, using the source table's schema."""
    reader = spark.readStream.schema(SCHEMAS[table])
    return reader.options(maxFilesPerTrigger=max_files_per_batch).parquet(
        folder, recursiveFileLookup=True
    )


def start_publishing(
    stream_df: DataFrame,
    warehouse: Warehouse,
    initial: Callable[[], Iterable[Table]],
    process_batch: Callable[[DataFrame, Release], Release],
    trigger: Trigger,
) -> StreamingQuery:
    """Publish the `initial` tables once, then the release `process_batch` returns for each batch.

    Each release records its batch id, so a batch that was published just before a crash is skipped
    if Spark replays it. The checkpoint is stored in the warehouse, and this query must be the
    warehouse's only writer.
    """
    release = warehouse.current()
    if not release.tables:
        release = release.followed_by(initial(), batch=-1).publish()

    def publish_batch(batch: DataFrame, batch_id: int) -> None:
        nonlocal release
        if batch_id > release.notes["batch"]:
            with scratch_scope(warehouse.spark):
                next_release = process_batch(batch, release)
                release = replace(
                    next_release, notes={**next_release.notes, "batch": batch_id}
                ).publish()

    writer = stream_df.writeStream.foreachBatch(publish_batch).trigger(**trigger)
    return writer.start(checkpointLocation=f"{warehouse.root}/_checkpoint")


def append(
    release: Release,
    name: str,
    rows: DataFrame,
    combine: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> Table:
    """Append a batch's rows to a table with tiered compaction. Every batch must append to it.

    Every `FOLDERS_PER_MERGE` folders in a tier are compacted into one folder in the next tier. This
    keeps both the folder count and write amplification low, however long the stream runs.
    If the rows are partial aggregates, `combine` merges them during compaction.
    """
    warehouse = release.warehouse
    table = release.extended(warehouse.write(name, rows))
    tier_count = release.number
    while tier_count and tier_count % FOLDERS_PER_MERGE == 0:
        retained = table.folders[:-FOLDERS_PER_MERGE]
        to_compact = table.folders[-FOLDERS_PER_MERGE:]
        compacted = warehouse.write(
            name, combine(warehouse.read(replace(table, folders=to_compact)))
        )
        table = replace(table, folders=[*retained, *compacted.folders])
        tier_count //= FOLDERS_PER_MERGE
    return table


def multiplex_streams(**streams: DataFrame) -> DataFrame:
    """Union streams with different schemas so that they share micro-batches and a checkpoint."""
    return union_all(df.select(struct("*").alias(name)) for name, df in streams.items())


def demultiplex_batch(batch: DataFrame) -> dict[str, DataFrame]:
    """Split a `multiplex_streams` batch into one DataFrame per stream, reading the source once."""
    staged_df = stage_compressed(batch, "batch")
    return {
        name: staged_df.filter(col(name).isNotNull()).select(f"{name}.*")
        for name in staged_df.columns
    }
