"""Vectorised word tokenisation with numpy, and 64-bit fingerprints of word sequences.

Equal sequences have equal fingerprints. Two different sequences collide with probability 2**-64.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)


class Words:
    """The whitespace-delimited words of a batch of UTF-8 texts, indexed across the whole batch.

    Word `i` is `data[starts[i]:ends[i]]`. Text `t` begins at `data[offsets[t]]` and has
    `counts[t]` words, starting at word index `first[t]`.
    """

    def __init__(self, texts: Sequence[bytes]):
        # Trailing padding lets every word be read in 8-byte chunks.
        self.data = np.frombuffer(b"\n".join([b"", *texts, b" " * 8]), np.uint8)
        self.offsets = 1 + run_offsets([len(text) + 1 for text in texts])
        in_word = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        self.starts = boundaries[0::2]
        self.ends = boundaries[1::2]
        self.first = np.searchsorted(self.starts, self.offsets)
        self.counts = np.diff(self.first)

    def fingerprints(self) -> np.ndarray:
        """Return a 64-bit fingerprint for each word."""
        chunk_counts = (self.ends - self.starts + 7) >> 3
        chunk_offsets = 8 * ranges(0, chunk_counts)
        positions = np.repeat(self.starts, chunk_counts) + chunk_offsets
        n_bytes = np.minimum(np.repeat(self.ends, chunk_counts) - positions, 8).astype(
            np.uint64
        )
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        chunk_hashes = chain(
            mix_hash64(uint64_view[positions] << (64 - 8 * n_bytes)),
            n_bytes + chunk_offsets.view(np.uint64),
        )
        return segment_sums(chunk_hashes, run_offsets(chunk_counts))

    def window_starts(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index of every `width`-word window within a text, and counts per text."""
        counts = np.maximum(self.counts - width + 1, 0)
        return ranges(self.first[:-1], counts), counts


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective uint64 mix in which every output bit depends on every input bit."""
    values = values ^ (values >> 30)
    values *= _MIX_MULTIPLIER_1
    values ^= values >> 27
    values *= _MIX_MULTIPLIER_2
    values ^= values >> 31
    return values


def chain(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine pairs of hashes into order-sensitive fingerprints."""
    return mix_hash64(left * _GOLDEN_GAMMA + right)


def reduce_windows(items: np.ndarray, width: int, combine=chain) -> np.ndarray:
    """Reduce each sliding window of `width` items with `combine`, by default to a fingerprint.

    `combine` must tolerate operands that cover overlapping items.
    """
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        items = combine(items[:-step], items[step:])
        covered += step
    return items


def shingle_sets(items: np.ndarray, counts: np.ndarray, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct int64 shingle fingerprints of each run, given the run lengths.

    A run shorter than `width` produces one shingle, and an empty run produces none.
    """
    offsets = run_offsets(counts)
    # Zero-pad each run so that a short run still produces one full-width shingle.
    padded = np.insert(items, np.repeat(offsets[1:], width - 1), 0)
    shingles = reduce_windows(padded, width).view(np.int64)
    starts = offsets[:-1] + np.arange(len(counts)) * (width - 1)
    stops = starts + np.maximum(counts - width + 1, np.minimum(counts, 1))
    runs = (
        np.sort(shingles[start:stop])
        for start, stop in zip(starts.tolist(), stops.tolist())
    )
    return [np.concatenate([run[:1], run[1:][run[1:] != run[:-1]]]) for run in runs]


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def run_offsets(counts: Sequence[int]) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def run_indices(counts: Sequence[int]) -> np.ndarray:
    """Return the run index of each item, given the run lengths."""
    return np.repeat(np.arange(len(counts)), counts)


def ranges(starts: np.ndarray | int, counts: Sequence[int]) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = run_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values between each pair of consecutive offsets."""
    prefix_sums = np.zeros(
        len(values) + 1, np.uint64 if values.dtype == np.uint64 else np.int64
    )
    np.cumsum(values, out=prefix_sums[1:])
    return np.diff(prefix_sums[offsets])


def is_duplicated(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the values that occur more than once."""
    order = np.argsort(values)
    sorted_values = values[order]
    matches = np.flatnonzero(sorted_values[1:] == sorted_values[:-1])
    mask = np.zeros(len(values), bool)
    mask[order[matches]] = mask[order[matches + 1]] = True
    return mask


def merge_windows(starts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent windows into span starts and ends. `starts` must be ascending."""
    if not len(starts):
        return starts, starts
    gaps = np.flatnonzero(np.diff(starts) > width)
    return starts[np.append(0, gaps + 1)], starts[np.append(gaps, -1)] + width
