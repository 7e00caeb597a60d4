"""Shuffle large numbers of small records by packing them into columnar blocks.

Shuffling a 12-byte record as its own row would cost several times its size. Instead, each block is
a single row holding one batch's records for one bucket. When there are so many buckets that blocks
would be nearly empty, the shuffle runs in stages: first by bucket range, then within each range.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

Records = dict[str, np.ndarray]
Partitioner = Callable[[Iterator[pa.RecordBatch]], Iterator[tuple[np.ndarray, Records]]]

# Maximum number of blocks that one batch of records is split into.
MAX_FAN_OUT = 4096
_UNPACK_BATCH_BYTES = 1 << 24


def shuffle_records(
    source: DataFrame,
    deal: Partitioner,
    layout: Mapping[str, str],
    n_buckets: int,
    reducer: Callable[[Records], Records],
    schema: str,
) -> DataFrame:
    """Group records by bucket, apply `reducer` to each bucket and return rows matching `schema`.

    `deal` is the partitioner: it maps the Arrow batches of `source` to (bucket ids, records) pairs.
    `layout` maps each column to its NumPy dtype. A task holds one bucket in memory at a time.
    """
    n_stages = 1
    while MAX_FAN_OUT**n_stages < n_buckets:
        n_stages += 1
    fan_out = math.ceil(n_buckets ** (1 / n_stages))
    block_schema = ", ".join(
        ["bucket bigint", *(f"{name} binary" for name in ("further", *layout))]
    )

    blocks = source
    for remaining_stages in reversed(range(n_stages)):
        step = fan_out**remaining_stages
        block_layout = {"further": np.min_scalar_type(step - 1), **layout}
        blocks = blocks.mapInArrow(
            partial(_pack_records, deal, block_layout, step), block_schema
        )
        if remaining_stages:
            blocks = blocks.hint("rebalance", "bucket").sortWithinPartitions("bucket")
            deal = partial(_iter_unpacked_batches, block_layout)
    by_bucket = blocks.groupBy("bucket")
    return by_bucket.applyInArrow(
        lambda group: pa.table(reducer(_unpack_records(group, layout))), schema
    )


def _pack_records(
    deal: Partitioner, layout: Mapping, step: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pack each batch of records into one block per range of `step` buckets.

    The `further` column stores each record's bucket offset from the start of the range.
    """
    for bucket_ids, records in deal(batches):
        if not len(bucket_ids):
            continue
        block_ids, bucket_offsets = np.divmod(bucket_ids.astype(np.int64), step)
        # A stable sort keeps each text's records adjacent, and runs of equal values compress well.
        order = np.argsort(
            block_ids.astype(np.min_scalar_type(block_ids.max())), kind="stable"
        )
        block_ids = block_ids[order]
        starts = np.flatnonzero(np.diff(block_ids, prepend=-1))
        columns = {"bucket": block_ids[starts] * step}
        records = {"further": bucket_offsets, **records}
        for name, dtype in layout.items():
            values = records[name].astype(np.dtype(dtype).base)[order]
            byte_offsets = (
                np.append(starts, len(order)) * np.dtype(dtype).itemsize
            ).astype(np.int32)
            buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(values.tobytes())]
            columns[name] = pa.Array.from_buffers(pa.binary(), len(starts), buffers)
        yield pa.record_batch(columns)


def _iter_unpacked_batches(
    layout: Mapping, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple]:
    for batch in batches:
        chunk_size = max(len(batch) * _UNPACK_BATCH_BYTES // batch.nbytes, 1)
        for blocks in pa.Table.from_batches([batch]).to_batches(chunk_size):
            records = _unpack_records(blocks, layout)
            bucket_offsets = records.pop("further")
            counts = (
                pc.binary_length(blocks["further"]).to_numpy()
                // bucket_offsets.itemsize
            )
            yield np.repeat(
                blocks["bucket"].to_numpy(), counts
            ) + bucket_offsets, records


def _unpack_records(blocks: pa.Table | pa.RecordBatch, layout: Mapping) -> Records:
    return {
        name: np.frombuffer(b"".join(blocks[name].to_pylist()), dtype)
        for name, dtype in layout.items()
    }
