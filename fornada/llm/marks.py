"""A cheap deduplication prefilter that finds fingerprints occurring more than once in a corpus.

Most shingles, bands and anchors are unique and cannot match. They are filtered out here using
packed records of about ten bytes each, so only the rest are ever shuffled as rows or with text.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fornada.llm.corpus import row_key, slices, text_bytes
from fornada.llm.parcels import Records, shuffle_records
from fornada.llm.words import is_duplicated

# Parallel arrays with one entry per occurrence: text index, uint64 fingerprint and int payload.
FingerprintBatch = tuple[np.ndarray, np.ndarray, np.ndarray]

# A task holds one bucket in memory. Within a bucket, fingerprints are compared on 32 bits.
_FINGERPRINTS_PER_BUCKET = 1 << 21
_MIN_BUCKETS = 128
_RECORD_LAYOUT = {
    "tag": "uint32",
    "row_key": "int64",
    "note": "int32",
    "settled": "bool",
}


def find_repeated_fingerprints(
    docs: DataFrame,
    fingerprint_fn: Callable[[list[bytes]], FingerprintBatch],
    estimated_count: Column,
) -> DataFrame:
    """Return `row_key` and payload (`note`) for each occurrence of a repeated fingerprint.

    Repeats may be within or across texts. There are no false negatives, and the false positive rate
    is below 0.1%. `estimated_count` estimates the fingerprints per row and only sizes the buckets.
    """
    texts = docs.select(text_bytes().alias("text"), row_key())
    estimated_total = docs.agg(F.sum(estimated_count)).first()[0] or 0
    n_buckets = max(_MIN_BUCKETS, math.ceil(estimated_total / _FINGERPRINTS_PER_BUCKET))

    def assign_buckets(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[np.ndarray, Records]]:
        for batch in batches:
            for text_batch, row_keys in slices(*batch.columns):
                text_indices, fingerprints, payloads = fingerprint_fn(text_batch)
                bucket_ids = (fingerprints >> 32) * np.uint64(n_buckets) >> 32
                # Two occurrences are enough for a bucket to detect a repeat. The rest are flagged
                # as repeats here and can go to any bucket, which avoids skew from hot fingerprints.
                is_excess = _excess_occurrence_mask(fingerprints)
                bucket_ids[is_excess] = row_keys[0].as_py() % n_buckets
                columns = (
                    fingerprints,
                    row_keys.to_numpy()[text_indices],
                    payloads,
                    is_excess,
                )
                yield bucket_ids, dict(zip(_RECORD_LAYOUT, columns))

    # The `settled` flags depend on slice boundaries, so sort to keep task retries deterministic.
    sorted_texts = texts.sortWithinPartitions("row_key")
    return shuffle_records(
        sorted_texts,
        assign_buckets,
        _RECORD_LAYOUT,
        n_buckets,
        _filter_repeated,
        "row_key bigint, note int",
    )


def _excess_occurrence_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask that is True for all but two occurrences of each value."""
    order = np.argsort(values)
    sorted_values = values[order]
    is_excess = np.zeros(len(values), bool)
    is_excess[order[2:]] = sorted_values[2:] == sorted_values[:-2]
    return is_excess


def _filter_repeated(marks: Records) -> Records:
    is_repeated = marks["settled"].copy()
    is_repeated[~is_repeated] = is_duplicated(marks["tag"][~is_repeated])
    return {name: marks[name][is_repeated] for name in ("row_key", "note")}
