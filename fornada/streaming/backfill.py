"""Backfill a stream's output by replaying historical tables through it."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import partial

from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.streaming import StreamingQuery

from fornada.session import run_concurrently
from fornada.sources.catalog import Sources
from fornada.sources.formats import COMPACT_PARQUET
from fornada.storage.files import SharedPath
from fornada.storage.scratch import new_scratch_path, scratch_scope
from fornada.streaming.runner import read_inbox


def backfill(
    sources: Sources,
    tables: Sequence[str],
    start_queries: Callable[[Sources], Iterable[StreamingQuery]],
    num_chunks: int = 3,
) -> None:
    """Replay all rows of `tables`, unchanged, through a stream in chunks of roughly equal size.

    After each chunk, `start_queries` is called with those tables as streaming sources. The queries
    process all available data and stop, as in a scheduled job, so each run resumes from its
    checkpoint.
    """
    spark = sources.spark
    with scratch_scope(spark):
        staging_dir = SharedPath(spark, new_scratch_path(spark, "held"))
        inbox_dir = SharedPath(spark, new_scratch_path(spark, "inbox"))

        def stage_chunks(table: str) -> None:
            df = sources[table]
            chunk_col = pmod(xxhash64(lit(table), df.columns[0]), lit(num_chunks))
            writer = df.withColumn("delivery", chunk_col).write.partitionBy("delivery")
            writer.options(**COMPACT_PARQUET).parquet(f"{staging_dir}/{table}")
            (inbox_dir / table).make_folder()

        run_concurrently(spark, *(partial(stage_chunks, table) for table in tables))
        streams = {
            table: read_inbox(spark, f"{inbox_dir}/{table}", table) for table in tables
        }
        for chunk_id in range(num_chunks):
            for table in tables:
                chunk_dir = staging_dir / f"{table}/delivery={chunk_id}"
                if chunk_dir.exists():
                    chunk_dir.move_to(inbox_dir / f"{table}/{chunk_id}")
            for query in start_queries(sources.using(**streams)):
                query.awaitTermination()
