"""MinHash LSH bands and exact Jaccard similarity over the character shingles of lines.

Signatures use one-permutation hashing, so each shingle is hashed once regardless of signature
length. Empty bins are densified by probing other bins in a fixed random order, which keeps the
per-bin collision probability equal to the Jaccard similarity. See Shrivastava, "Optimal
densification for fast and accurate minwise hashing" (2017).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from fornada.llm.words import (
    run_offsets,
    chain,
    code_points,
    run_indices,
    ranges,
    mix_hash64,
    shingle_sets,
)

_EMPTY_BIN = np.uint32(0xFFFFFFFF)
# The MurmurHash3 finaliser multipliers, and 2**32 divided by the golden ratio.
_MIX_MULTIPLIERS = (np.uint32(0x85EBCA6B), np.uint32(0xC2B2AE35))
_HASH_BASE = np.uint32(0x9E3779B1)
_LINE_BATCH_SIZE = 8192


@dataclass(frozen=True)
class LineSimilarity:
    """Match lines whose `chars`-character shingles have at least `percent`% Jaccard similarity.

    A line shorter than `chars` is a single shingle. With the defaults, two lines exactly at the
    threshold share a band with probability 99.8%. At 90% similarity or above, the false negative
    rate is below one in a million.
    """

    chars: int = 7
    percent: int = 80
    bands: int = 16
    rows: int = 5

    def shingles(self, lines: Sequence[str]) -> list[np.ndarray]:
        """Return the full shingle set of each line as 64-bit fingerprints."""
        char_hashes = mix_hash64(code_points("".join(lines)) + np.uint64(1))
        return shingle_sets(
            char_hashes, np.array([len(line) for line in lines]), self.chars
        )

    def holds(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Return whether two sets from `shingles` meet the similarity threshold."""
        intersection_size = np.count_nonzero(
            right[right[:-1].searchsorted(left)] == left
        )
        return self._enough(intersection_size, len(left) + len(right))

    def matches(
        self, sets: Sequence[np.ndarray], query_indices: Sequence[int]
    ) -> Iterator[np.ndarray]:
        """Yield the indices of all sets similar to each queried set.

        Sets that share a band overlap heavily, so each is encoded as a small delta from the
        majority set. The symmetric difference of two sets equals that of their deltas.
        """
        sizes = np.array([len(shingle_set) for shingle_set in sets])
        set_ids, shingle_ids = _differences_from_majority(np.concatenate(sets), sizes)
        delta_sizes = np.bincount(set_ids, minlength=len(sets))
        shingle_counts = np.bincount(shingle_ids)
        deltas = shingle_ids[np.argsort(set_ids, kind="stable")]
        delta_offsets = run_offsets(delta_sizes)
        postings = set_ids[np.argsort(shingle_ids)]
        posting_offsets = run_offsets(shingle_counts)
        for index in query_indices:
            delta = deltas[delta_offsets[index] : delta_offsets[index + 1]]
            overlapping_ids = postings[
                ranges(posting_offsets[delta], shingle_counts[delta])
            ]
            distances = (
                len(delta)
                + delta_sizes
                - 2 * np.bincount(overlapping_ids, minlength=len(sets))
            )
            total_sizes = sizes[index] + sizes
            yield np.flatnonzero(
                self._enough((total_sizes - distances) // 2, total_sizes)
            )

    def band_keys(self, lines: Sequence[str]) -> np.ndarray:
        """Return one row of uint64 LSH keys per line, salted so keys differ between bands."""
        keys = np.tile(
            mix_hash64(np.arange(1, self.bands + 1, dtype=np.uint64)), (len(lines), 1)
        )
        for start in range(0, len(lines), _LINE_BATCH_SIZE):
            batch = slice(start, start + _LINE_BATCH_SIZE)
            for row in np.split(self._signatures(lines[batch]), self.rows, axis=1):
                keys[batch] = chain(keys[batch], row)
        return keys

    def _enough(self, intersection_size, total_size):
        return intersection_size * (100 + self.percent) >= total_size * self.percent

    def _signatures(self, lines: Sequence[str]) -> np.ndarray:
        n_bins = self.bands * self.rows
        padding = self.chars - 1
        lengths = np.array([len(line) for line in lines])
        # Lines never contain newlines, so use them as separators and to pad short lines.
        hashes = _shingle_hashes(("\n" * padding).join([*lines, "", ""]), self.chars)
        bin_indices = np.repeat(np.arange(len(lines)) * n_bins, lengths + padding)
        bin_indices += (hashes >> 16) * np.uint32(n_bins) >> 16
        counts = np.maximum(lengths - padding, 1)
        hashes[
            ranges(
                run_offsets(lengths + padding)[:-1] + counts, lengths + padding - counts
            )
        ] = _EMPTY_BIN
        min_hashes = np.full(len(lines) * n_bins, _EMPTY_BIN)
        np.minimum.at(min_hashes, bin_indices, hashes)
        return _fill_empty_bins(min_hashes, n_bins).reshape(-1, n_bins)


def _differences_from_majority(
    flat_shingles: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return (set ids, shingle ids) where a set's membership differs from the majority's."""
    _, shingle_ids, shingle_counts = np.unique(
        flat_shingles, return_inverse=True, return_counts=True
    )
    set_ids = run_indices(sizes)
    majority_ids = np.flatnonzero(2 * shingle_counts > len(sizes))
    is_majority = 2 * shingle_counts[shingle_ids] > len(sizes)
    is_missing = np.ones((len(sizes), len(majority_ids)), bool)
    is_missing[
        set_ids[is_majority], majority_ids.searchsorted(shingle_ids[is_majority])
    ] = False
    missing_rows, missing_cols = is_missing.nonzero()
    return np.append(set_ids[~is_majority], missing_rows), np.append(
        shingle_ids[~is_majority], majority_ids[missing_cols]
    )


def _shingle_hashes(text: str, width: int) -> np.ndarray:
    char_hashes = _mix_hash32(code_points(text) + np.uint32(1))
    count = len(char_hashes) - width + 1
    hashes = char_hashes[:count].copy()
    for offset in range(1, width):
        hashes *= _HASH_BASE
        hashes += char_hashes[offset : offset + count]
    return _mix_hash32(hashes)


def _mix_hash32(values: np.ndarray) -> np.ndarray:
    for multiplier in _MIX_MULTIPLIERS:
        values *= multiplier
        values ^= values >> 15
    return values


def _fill_empty_bins(min_hashes: np.ndarray, n_bins: int) -> np.ndarray:
    probe_hashes = mix_hash64(
        np.arange(1, n_bins * n_bins + 1, dtype=np.uint64)
    ).reshape(n_bins, n_bins)
    filled = min_hashes.copy()
    empty_indices = np.flatnonzero(min_hashes == _EMPTY_BIN)
    bin_ids = empty_indices % n_bins
    for probe_offsets in np.argsort(probe_hashes, axis=0) - np.arange(n_bins):
        filled[empty_indices] = candidates = min_hashes[
            empty_indices + probe_offsets[bin_ids]
        ]
        still_empty = candidates == _EMPTY_BIN
        empty_indices = empty_indices[still_empty]
        bin_ids = bin_ids[still_empty]
    return filled
