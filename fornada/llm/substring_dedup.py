"""Exact substring deduplication using prefix-partitioned suffix trees.

The word-level suffix tree of a corpus is too large for one machine, but its subtrees are
independent. Prefixes are extended until few enough suffixes start with each, then hash-partitioned
into groups that fit in a task. Each task builds its subtrees from the sorted leaves and their
longest common prefix (LCP) lengths. Each leaf below an internal node of depth `min_words` starts a
duplicate span, and overlapping spans are merged into maximal ones. See Mansour et al., "ERA:
efficient serial and parallel suffix tree construction for very long strings" (2011).

Three optimisations keep the trees small. They are truncated at depth `min_words`, since deeper
branches do not affect the result. Their edges are 64-bit fingerprints of 1, 1, 2, 4, 8... words.
Suffixes are pruned if their anchor, a shorter n-gram inside them, occurs only once, since they
cannot be duplicates.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    any_value,
    bit_or,
    col,
    collect_list,
    collect_set,
    expr,
    lit,
    monotonically_increasing_id,
    shiftright,
    sort_array,
    struct,
    when,
)

from fornada.llm.corpus import (
    join_doc_results,
    make_text_udf,
    approx_word_count,
    doc_join_key,
    slices,
    text_bytes,
    unpack_doc,
    run_staged,
)
from fornada.llm.marks import FingerprintBatch, find_repeated_fingerprints
from fornada.llm.parcels import Records, shuffle_records
from fornada.llm.words import (
    Words,
    run_offsets,
    chain,
    merge_windows,
    reduce_windows,
    run_indices,
    ranges,
)
from fornada.operators.joins import lookup_join
from fornada.storage.scratch import stage

_MIN_GROUPS = 128
_SUFFIX_BATCH_SIZE = 1 << 18
_PASSAGES_SCHEMA = "digest binary, starts array<int>, counts array<int>, words binary"
_LEAF_LAYOUT = {"text_no": "int64", "position": "int32", "repeated": "bool"}
_DEDUP_RESULT_SCHEMA = "text binary, n_words bigint, n_removed bigint, removed array<struct<start:int,end:int>>"


def remove_duplicate_substrings(
    docs: DataFrame, *, min_words: int = 35, suffixes_per_task: int = 1 << 19
) -> DataFrame:
    """Remove duplicate spans from `text` and add `n_words`, `n_removed` and `removed` to every row.

    A word is removed if it lies in a window of `min_words` words that also occurs elsewhere in the
    input, in any text. Every occurrence is removed, including the first. `removed` lists the
    maximal spans by word index, with exclusive ends; surrounding whitespace is preserved.
    `suffixes_per_task` bounds memory, at about 200 bytes per suffix, and does not affect the result.

    A null text stays null and has no words. Identical rows count as duplicates of each other, and
    ids are ignored. Input columns with the same names as the added ones are overwritten.
    """
    duplicates = run_staged(
        docs.sparkSession,
        lambda: _find_duplicate_windows(docs, min_words, suffixes_per_task),
    )
    deduped = make_text_udf(partial(_cut, min_words), _DEDUP_RESULT_SCHEMA)(
        text_bytes("doc.text"), "windows"
    )
    return unpack_doc(
        join_doc_results(docs, duplicates),
        text=when(col("doc.text").isNotNull(), deduped["text"].cast("string")),
        **{name: deduped[name] for name in ("n_words", "n_removed", "removed")},
    )


def _find_duplicate_windows(
    docs: DataFrame, width: int, suffixes_per_task: int
) -> DataFrame:
    """Return each `row` with duplicates and its duplicate `windows` as 64-bit bitmaps of starts."""
    candidates = stage(_find_candidate_passages(docs, width), "candidates")
    passage_aggs = [
        any_value(name).alias(name) for name in ("words", "starts", "counts")
    ]
    texts = candidates.groupBy("digest").agg(
        *passage_aggs, (F.count("*") > 1).alias("copied")
    )
    texts = stage(
        texts.withColumn("text_no", monotonically_increasing_id()), "passages"
    )

    leaves = _find_deep_leaves(texts.drop("digest"), width, suffixes_per_task)
    blocks = leaves.groupBy("text_no", shiftright("position", 6).alias("block")).agg(
        bit_or(expr("shiftleft(1L, position & 63)")).alias("bits")
    )
    sorted_blocks = sort_array(collect_list(struct("block", "bits")))
    windows = blocks.groupBy("text_no").agg(sorted_blocks.alias("windows"))
    duplicates = stage(
        windows.join(texts.select("text_no", "digest"), "text_no"), "windows"
    )
    row_digests = candidates.select("row", "digest").distinct()
    return lookup_join(
        row_digests, duplicates, ["digest"], spread_by=["row"], how="inner"
    ).select("row", "windows")


def _find_candidate_passages(docs: DataFrame, width: int) -> DataFrame:
    """Return each `row`'s runs of windows with a repeated anchor, and their word fingerprints."""
    texts = docs.select("doc_id", "text", doc_join_key())
    repeated = find_repeated_fingerprints(
        texts,
        partial(_anchor_fingerprints, width),
        approx_word_count() / (1 + width / 5),
    )
    anchors = repeated.groupBy("row_key").agg(collect_set("note").alias("anchors"))
    candidates = join_doc_results(texts, stage(anchors, "anchors"), "inner")
    passages = make_text_udf(partial(_extract_passages, width), _PASSAGES_SCHEMA)(
        text_bytes("doc.text"), "anchors"
    )
    return candidates.select("doc.row", passages.alias("found")).select(
        "row", "found.*"
    )


def _find_deep_leaves(
    texts: DataFrame, width: int, suffixes_per_task: int
) -> DataFrame:
    """Return the `text_no` and `position` of each suffix below an internal node of depth `width`."""
    suffixes_per_text = aggregate(
        "counts", lit(0).cast("bigint"), lambda acc, count: acc + count
    )
    n_suffixes = texts.agg(F.sum(suffixes_per_text)).first()[0] or 0
    n_groups = max(_MIN_GROUPS, math.ceil(2 * n_suffixes / suffixes_per_task))
    skewed_prefixes = _find_skewed_prefixes(
        texts, width, max(suffixes_per_task // 8, 1)
    )

    def partition_suffixes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[np.ndarray, Records]]:
        return (
            batch.in_groups(skewed_prefixes, n_groups)
            for batch in _SuffixBatch.of(batches, width)
        )

    layout = {"path": f"({len(_edge_spans(width))},)uint64", **_LEAF_LAYOUT}
    return shuffle_records(
        texts,
        partition_suffixes,
        layout,
        n_groups,
        _search_subtrees,
        "text_no bigint, position int",
    )


def _find_skewed_prefixes(
    texts: DataFrame, width: int, threshold: int
) -> list[np.ndarray]:
    """Return the prefixes shared by more than `threshold` suffixes, one array per length in edges.

    Each array therefore has fewer than one entry per `threshold` suffixes.
    """
    skewed_prefixes: list[np.ndarray] = []

    def count_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _SuffixBatch.of(batches, width):
            prefixes, skewed_idx = batch.prefixes(skewed_prefixes)
            distinct, counts = np.unique(prefixes[skewed_idx], return_counts=True)
            yield pa.record_batch({"prefix": distinct.view(np.int64), "n": counts})

    for _ in _edge_spans(width):
        counts = texts.mapInArrow(count_prefixes, "prefix bigint, n bigint").groupBy(
            "prefix"
        )
        frequent = (
            counts.agg(F.sum("n").alias("n")).filter(col("n") > threshold).toArrow()
        )
        if not frequent.num_rows:
            break
        skewed_prefixes.append(np.sort(frequent["prefix"].to_numpy().view(np.uint64)))
    return skewed_prefixes


@dataclass(frozen=True)
class _SuffixBatch:
    """A bounded batch of suffixes. Each row of `paths` holds one suffix's edges from the root."""

    paths: np.ndarray
    texts: np.ndarray
    positions: np.ndarray
    copied: np.ndarray

    @classmethod
    def of(
        cls, batches: Iterator[pa.RecordBatch], width: int
    ) -> Iterator[_SuffixBatch]:
        columns = ["words", "starts", "counts", "text_no", "copied"]
        chunks = (
            chunk
            for batch in batches
            for chunk in slices(*batch.select(columns).columns)
        )
        for packed, starts, counts, *row_metadata in chunks:
            words = np.frombuffer(b"".join(packed), np.uint64)
            window_counts = counts.flatten().to_numpy()
            row_idx = np.repeat(
                run_indices(counts.value_lengths().to_numpy()), window_counts
            )
            texts, copied = (np.array(column)[row_idx] for column in row_metadata)
            positions = ranges(starts.flatten().to_numpy(), window_counts)
            word_offsets = ranges(
                run_offsets(window_counts + width - 1)[:-1], window_counts
            )
            for offset in range(0, len(row_idx), _SUFFIX_BATCH_SIZE):
                batch_slice = slice(offset, offset + _SUFFIX_BATCH_SIZE)
                paths = _build_suffix_paths(words, word_offsets[batch_slice], width)
                yield cls(
                    paths,
                    texts[batch_slice],
                    positions[batch_slice],
                    copied[batch_slice],
                )

    def prefixes(
        self, skewed_prefixes: list[np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each suffix's shortest prefix that is not known to be skewed.

        Also returns the indices of the suffixes that match every level of `skewed_prefixes`.
        """
        prefixes = self.paths[:, 0].copy()
        skewed_idx = np.arange(len(self.paths))
        for edge, hot_keys in enumerate(skewed_prefixes, start=1):
            nearest = hot_keys[np.searchsorted(hot_keys[:-1], prefixes[skewed_idx])]
            skewed_idx = skewed_idx[nearest == prefixes[skewed_idx]]
            if edge < self.paths.shape[1]:
                prefixes[skewed_idx] = chain(
                    prefixes[skewed_idx], self.paths[skewed_idx, edge]
                )
        return prefixes, skewed_idx

    def in_groups(
        self, skewed_prefixes: list[np.ndarray], n_groups: int
    ) -> tuple[np.ndarray, Records]:
        prefixes, skewed_idx = self.prefixes(skewed_prefixes)
        repeated = self.copied.copy()
        if len(skewed_prefixes) == self.paths.shape[1]:
            # A prefix skewed at full depth is a known duplicate, so its leaves need not be co-located.
            repeated[skewed_idx] = True
            leaf_hashes = chain(
                self.texts.view(np.uint64), self.positions.astype(np.uint64)
            )
            prefixes[skewed_idx] = leaf_hashes[skewed_idx]
        leaves = {
            "text_no": self.texts,
            "position": self.positions,
            "repeated": repeated,
        }
        return prefixes % np.uint64(n_groups), {"path": self.paths, **leaves}


def _search_subtrees(suffixes: Records) -> Records:
    """Build one group's subtrees and return the leaves below full-depth internal nodes."""
    order = np.lexsort(suffixes["path"].T[::-1])
    paths = suffixes["path"][order]
    lcp_lengths = np.logical_and.accumulate(paths[1:] == paths[:-1], axis=1).sum(axis=1)
    full_matches = np.flatnonzero(lcp_lengths == paths.shape[1])
    # A leaf from a text with multiple copies is a duplicate even without a matching neighbour.
    repeated = suffixes["repeated"].copy()
    repeated[order[full_matches]] = repeated[order[full_matches + 1]] = True
    return {name: suffixes[name][repeated] for name in ("text_no", "position")}


def _build_suffix_paths(
    words: np.ndarray, starts: np.ndarray, width: int
) -> np.ndarray:
    """Return the edge fingerprints of the suffixes at `starts`, which must be ascending."""
    words, starts = words[starts[0] : starts[-1] + width], starts - starts[0]
    edges = [
        reduce_windows(words, size)[starts + depth]
        for depth, size in _edge_spans(width)
    ]
    return np.stack(edges, axis=1)


def _edge_spans(width: int) -> list[tuple[int, int]]:
    """Return the start depth and length, in words, of each edge in a path."""
    depths = [0, *(1 << power for power in range((width - 1).bit_length())), width]
    return [
        (depth, next_depth - depth) for depth, next_depth in zip(depths, depths[1:])
    ]


def _select_anchors(
    fingerprints: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's anchor position and the fingerprints of all anchor-length n-grams.

    The anchor is the window's minimizer: its lowest-hash n-gram, with n over half the window width.
    Equal windows therefore have equal anchors, and adjacent windows usually share one.
    """
    ngram_size = width * 4 // 7 or 1
    ngram_hashes = reduce_windows(fingerprints, ngram_size)
    sort_keys = ngram_hashes << 32 | np.arange(len(ngram_hashes), dtype=np.uint64)
    minimizers = reduce_windows(sort_keys, width - ngram_size + 1, np.minimum)
    return (minimizers & 0xFFFFFFFF).view(np.int64), ngram_hashes


def _anchor_fingerprints(width: int, texts: list[bytes]) -> FingerprintBatch:
    words = Words(texts)
    anchors, ngram_hashes = _select_anchors(words.fingerprints(), width)
    anchors = anchors[words.window_starts(width)[0]]
    anchors = anchors[np.diff(anchors, prepend=-1) > 0]
    text_idx = np.searchsorted(words.first, anchors, side="right") - 1
    # Anchor hashes are biased low, so rehash them to get a uniform distribution.
    return (
        text_idx,
        chain(ngram_hashes[anchors], np.uint64(1)),
        anchors - words.first[text_idx],
    )


def _extract_passages(
    width: int, texts: list[bytes], repeated: pa.ListArray
) -> Sequence:
    words = Words(texts)
    fingerprints = words.fingerprints()
    anchors, _ = _select_anchors(fingerprints, width)
    rows = []
    for text, first, count, repeated_anchors in zip(
        texts, words.first, words.counts, repeated
    ):
        text_anchors = anchors[first : first + max(count - width + 1, 0)] - first
        starts, ends = merge_windows(
            np.flatnonzero(np.isin(text_anchors, repeated_anchors.values)), 1
        )
        passage_hashes = fingerprints[ranges(first + starts, ends - starts + width - 1)]
        digest = hashlib.sha256(text).digest()[:16]
        rows.append(
            (
                digest,
                starts.tolist(),
                (ends - starts).tolist(),
                passage_hashes.tobytes(),
            )
        )
    return list(zip(*rows))


def _cut(width: int, texts: list[bytes], windows: pa.ListArray) -> Sequence:
    words = Words(texts)
    rows = []
    for index, (text, blocks) in enumerate(zip(texts, windows)):
        starts, ends = merge_windows(_decode_bit_positions(blocks), width)
        first = words.first[index]
        offset = words.offsets[index]
        keep_starts = [0, *(words.ends[first + ends - 1] - offset)]
        keep_ends = [*(words.starts[first + starts] - offset), len(text)]
        deduped_text = b"".join(
            text[start:stop] for start, stop in zip(keep_starts, keep_ends)
        )
        spans = list(zip(starts.tolist(), ends.tolist()))
        rows.append(
            (
                deduped_text,
                words.counts[index],
                sum(end - start for start, end in spans),
                spans,
            )
        )
    return list(zip(*rows))


def _decode_bit_positions(blocks: pa.ListScalar) -> np.ndarray:
    if not blocks.is_valid:
        return np.empty(0, np.int64)
    block_ids, bits = (column.to_numpy() for column in blocks.values.flatten())
    set_bits = np.flatnonzero(
        np.unpackbits(bits.astype("<i8").view(np.uint8), bitorder="little")
    )
    return block_ids[set_bits >> 6] * 64 + (set_bits & 63)
