"""Write a corpus as token sequences in training order, and read it back from any step.

Documents, each followed by an end-of-text token, are concatenated into one stream and split into
fixed-length sequences. A keyed permutation assigns each sequence a slot (its position in training
order) without a sort or lookup table. Each shard file stores a range of slots at a fixed stride,
so a trainer can read sequentially and resume with a single seek.
"""

from __future__ import annotations

import hashlib
import json
import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from itertools import accumulate, groupby
from operator import itemgetter
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    from_json,
    lit,
    octet_length,
    spark_partition_id,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fornada.llm.bpe import Tokenizer
from fornada.llm.corpus import doc_join_key, slices, staged_work, text_bytes
from fornada.llm.words import run_offsets, chain, run_indices, ranges
from fornada.session import shuffle_partitions
from fornada.storage.files import SharedPath
from fornada.storage.scratch import stage

MANIFEST = "manifest.json"
_INDEX_SCHEMA = (
    "slot bigint, sequence_no bigint, shard bigint, byte_offset bigint, n_tokens bigint,"
    " doc_ids array<bigint>, sha256 string"
)
_SEGMENT_SCHEMA = (
    "slot bigint, sequence_no bigint, start bigint, doc_id bigint, ids binary"
)
_FEISTEL_ROUNDS = 6


@dataclass(frozen=True)
class ShardLayout:
    """Metadata needed to read the shards, stored alongside them as the manifest."""

    tokenizer: str
    id_type: str
    end_of_text: int
    sequence_length: int
    sequences_per_shard: int
    key: int
    n_tokens: int

    @property
    def n_sequences(self) -> int:
        return -(-self.n_tokens // self.sequence_length)

    @property
    def n_shards(self) -> int:
        return -(-self.n_sequences // self.sequences_per_shard)

    @property
    def stride(self) -> int:
        """Bytes per sequence."""
        return self.sequence_length * np.dtype(self.id_type).itemsize


def write_shards(
    docs: DataFrame,
    tokenizer: Tokenizer,
    folder: str,
    *,
    sequence_length: int = 2048,
    sequences_per_shard: int = 4096,
    key: int = 0,
    n_passes: int = 3,
) -> DataFrame:
    """Write the shards, an `index` table and finally the manifest to a new folder.

    Returns the index, with one row per `slot`: the sequence's number in the stream, its shard, byte
    offset, token count excluding padding, `doc_ids` and checksum. Token ids are little-endian
    uint16 if the vocabulary fits, otherwise uint32. The last sequence is padded with end-of-text.

    The stream is ordered by document id, so the output depends on the rows and `key` but not on
    partitioning. Each shard is committed with a single rename, and task retries write identical
    bytes. Shards are written in `n_passes` passes, so shuffle files hold only one pass's tokens at
    a time. Executors must be able to access `folder` through pyarrow.

    Null and empty texts are skipped. Rows are not deduplicated. Null ids sort last. An empty corpus
    produces a manifest and no shards. Other columns are ignored. Raises FileExistsError if the
    folder is not empty.
    """
    spark = docs.sparkSession
    target = SharedPath(spark, folder)
    if target.glob("*"):
        raise FileExistsError(f"{folder} is not empty")
    target.make_folder()
    end_of_text = tokenizer.first_free_id
    id_type = "<u2" if end_of_text < 1 << 16 else "<u4"

    with staged_work(spark):
        stream, n_tokens = _build_token_stream(docs, tokenizer, id_type)
        shape = (sequence_length, sequences_per_shard)
        layout = ShardLayout(
            tokenizer.name, id_type, end_of_text, *shape, key, n_tokens
        )
        shards_per_pass = max(1, math.ceil(layout.n_shards / n_passes))
        for first_shard in range(0, max(layout.n_shards, 1), shards_per_pass):
            index = _write_shard_range(
                stream, layout, target.qualified(), first_shard, shards_per_pass
            )
            index.write.parquet(f"{target}/index", mode="append")
    (target / MANIFEST).create_json(asdict(layout))
    return spark.read.schema(_INDEX_SCHEMA).parquet(f"{target}/index")


def read_sequences(folder: str, first_slot: int = 0) -> Iterator[np.ndarray]:
    """Yield sequences in training order, starting at `first_slot`. No Spark session is needed."""
    fs, root = FileSystem.from_uri(folder)
    with fs.open_input_stream(f"{root}/{MANIFEST}") as file:
        layout = ShardLayout(**json.loads(file.read()))
    first_shard, slot_offset = divmod(first_slot, layout.sequences_per_shard)
    for shard in range(first_shard, layout.n_shards):
        with fs.open_input_file(_shard_path(root, shard)) as file:
            file.seek(slot_offset * layout.stride if shard == first_shard else 0)
            while sequence := file.read(layout.stride):
                yield np.frombuffer(sequence, layout.id_type)


def permute(indices: np.ndarray, size: int, key: int) -> np.ndarray:
    """Map `indices` through a keyed permutation of range(size).

    A Feistel network permutes a domain rounded up to a power of four. Out-of-range results are
    permuted again until in range (cycle walking), taking fewer than four iterations on average.
    """
    half_bits = ((size - 1).bit_length() + 1) // 2
    mask = np.uint64((1 << half_bits) - 1)
    rounds = np.arange(1, _FEISTEL_ROUNDS + 1, dtype=np.uint64)
    round_keys = chain(np.full_like(rounds, key % 2**64), rounds)
    slots = indices.astype(np.uint64)
    pending = np.arange(len(indices))
    if len(slots) and slots.max() >= size:
        raise ValueError(f"numbers must lie in range({size})")
    while len(pending):
        left = slots[pending] >> half_bits
        right = slots[pending] & mask
        for round_key in round_keys:
            left, right = right, left ^ (chain(right, round_key) & mask)
        slots[pending] = left << half_bits | right
        pending = pending[slots[pending] >= size]
    return slots.view(np.int64)


def _build_token_stream(
    docs: DataFrame, tokenizer: Tokenizer, id_type: str
) -> tuple[DataFrame, int]:
    """Tokenize the documents and return the token stream and its total token count.

    Each row holds one document's packed `ids` and its `start` and `end` offsets in the stream.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token_count = 0
        for batch in batches:
            for texts, doc_ids in slices(*batch.columns):
                ids = [
                    np.append(tokenizer.encode(text), tokenizer.first_free_id)
                    for text in texts
                ]
                doc_offsets = token_count + run_offsets([len(row) for row in ids])
                token_count = doc_offsets[-1]
                packed = [row.astype(id_type).tobytes() for row in ids]
                columns = {
                    "doc_id": doc_ids,
                    "ids": packed,
                    "start": doc_offsets[:-1],
                    "end": doc_offsets[1:],
                }
                yield pa.record_batch(columns)

    texts = docs.where(octet_length("text") > 0).select(
        doc_join_key(), text_bytes().alias("text")
    )
    ordered = texts.orderBy("row").select(
        "text", col("row.doc_id").cast("bigint").alias("id")
    )
    tokenized = ordered.mapInArrow(
        encode, "doc_id bigint, ids binary, start bigint, end bigint"
    )
    tokenized = stage(
        tokenized.withColumn("range", spark_partition_id()), "tokens", "zstd"
    )

    partition_sizes = dict(tokenized.groupBy("range").agg(F.max("end")).collect())
    ordered_sizes = (
        partition_sizes.get(index, 0)
        for index in range(max(partition_sizes, default=0) + 1)
    )
    offsets = list(accumulate(ordered_sizes, initial=0))
    partition_offset = from_json(lit(json.dumps(offsets)), "array<bigint>")[
        col("range")
    ]
    stream = tokenized.withColumns(
        {name: col(name) + partition_offset for name in ("start", "end")}
    )
    return stream, offsets[-1]


def _split_into_segments(
    stream: DataFrame, layout: ShardLayout, first_shard: int, n_shards: int
) -> DataFrame:
    """Split documents at sequence boundaries and return the segments in the given shard range.

    Each segment is tagged with its sequence's `slot`.
    """
    seq_length = layout.sequence_length
    token_bytes = np.dtype(layout.id_type).itemsize

    def split_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = batch["start"].to_numpy()
            end = batch["end"].to_numpy()
            segment_counts = (end - 1) // seq_length - start // seq_length + 1
            sequence_nos = ranges(start // seq_length, segment_counts)
            slots = permute(sequence_nos, layout.n_sequences, layout.key)
            relative_shard = slots // layout.sequences_per_shard - first_shard
            in_range = (0 <= relative_shard) & (relative_shard < n_shards)
            rows, ids = run_indices(segment_counts)[in_range], batch["ids"].to_pylist()
            byte_offsets = (
                sequence_nos[in_range] * seq_length - start[rows]
            ) * token_bytes
            segments = [
                ids[row][max(offset, 0) : offset + layout.stride]
                for row, offset in zip(rows, byte_offsets)
            ]
            yield pa.record_batch(
                {
                    "slot": slots[in_range],
                    "sequence_no": sequence_nos[in_range],
                    "start": start[rows],
                    "doc_id": batch["doc_id"].take(rows),
                    "ids": pa.array(segments, pa.binary()),
                }
            )

    return stream.mapInArrow(split_documents, _SEGMENT_SCHEMA)


def _write_shard_range(
    stream: DataFrame, layout: ShardLayout, folder: str, first_shard: int, n_shards: int
) -> DataFrame:
    """Return the index for a range of shards.

    Evaluating the DataFrame writes the shards as a side effect, one contiguous range per task.
    """
    schema = to_arrow_schema(StructType.fromDDL(_INDEX_SCHEMA))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for shard, segments in groupby(
            rows, lambda row: row["slot"] // layout.sequences_per_shard
        ):
            yield pa.RecordBatch.from_pylist(
                _write_shard(segments, layout, folder, shard), schema
            )

    relative_shard = expr(f"slot div {layout.sequences_per_shard}") - first_shard
    n_partitions = min(n_shards, shuffle_partitions(stream.sparkSession))
    partition_id = (relative_shard * n_partitions / n_shards).cast("int")
    partitioned = _split_into_segments(
        stream, layout, first_shard, n_shards
    ).repartitionById(n_partitions, partition_id)
    return partitioned.sortWithinPartitions("slot", "start").mapInArrow(
        write_partition, _INDEX_SCHEMA
    )


def _write_shard(
    segments: Iterator[dict], layout: ShardLayout, folder: str, shard: int
) -> list[dict]:
    fs, root = FileSystem.from_uri(folder)
    temp_path = f"{root}/.{uuid4().hex}.tmp"
    padding = np.full(layout.sequence_length, layout.end_of_text, layout.id_type)
    index = []
    with fs.open_output_stream(temp_path, buffer_size=1 << 20) as file:
        for (slot, sequence_no), group in groupby(
            segments, itemgetter("slot", "sequence_no")
        ):
            doc_ids, chunks = zip(*map(itemgetter("doc_id", "ids"), group))
            n_tokens = sum(map(len, chunks)) // padding.itemsize
            sequence = b"".join([*chunks, padding[n_tokens:]])
            index.append(
                {
                    "slot": slot,
                    "sequence_no": sequence_no,
                    "shard": shard,
                    "byte_offset": len(index) * layout.stride,
                    "n_tokens": n_tokens,
                    "doc_ids": doc_ids,
                    "sha256": hashlib.sha256(sequence).hexdigest(),
                }
            )
            file.write(sequence)
    fs.move(temp_path, _shard_path(root, shard))
    return index


def _shard_path(root: str, shard: int) -> str:
    return f"{root}/shard-{shard:08d}.bin"
