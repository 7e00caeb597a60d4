"""Executor-side code that grades one tile of a high-frequency contact's name pairs as a matrix.

A pair's outcome is encoded in one byte: the lowest bit flags a surname match, the next two hold the
given-name grade, and the next three flag the kinds of contact shared. Zero marks an excluded pair.
"""

from __future__ import annotations

import sys
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value, so executors need its dependencies but not this library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Word match grades, from worst to best.
DIFFERENT, INITIAL, TYPO, EQUAL = range(4)
SURNAMES_BIT, GIVEN_BITS = 0b001, 0b110
KIND_BITS = {"address": 8, "email": 16, "phone": 32}
_NAME_BITS = GIVEN_BITS | SURNAMES_BIT


def summarise(entries: pa.Table, settled: pa.Table) -> pa.Table:
    """Return a row per outcome with its pair `count`, and a row per `nif` with its `outcomes` mask."""
    left, right, outcomes = _compare_tile_pairs(entries, settled)
    weights = left["copies"].to_numpy(), right["copies"].to_numpy()
    present_bits = int(np.bitwise_or.reduce(outcomes, axis=None, initial=0))
    outcome_masks = np.zeros(len(left) + len(right), np.int64)
    counts = {}
    for outcome in range(_NAME_BITS + 1, present_bits + 1):
        if (
            outcome & present_bits == outcome
            and (pair_mask := outcomes == outcome).any()
        ):
            bit = np.int64(1) << outcome
            counts[int(bit)] = _weighted_count(pair_mask, *weights)
            outcome_masks[
                np.concatenate([pair_mask.any(axis=1), pair_mask.any(axis=0)])
            ] |= bit
    nifs = [None] * len(counts) + left["nif"].to_pylist() + right["nif"].to_pylist()
    columns = {
        "nif": nifs,
        "outcomes": [*counts, *outcome_masks.tolist()],
        "count": [*counts.values(), *[None] * len(outcome_masks)],
    }
    result = entries.select(["crowd_id", "low", "high", "crowd"]).take(
        np.zeros(len(nifs), int)
    )
    for name, values in columns.items():
        result = result.append_column(name, pa.array(values, pa.int64()))
    return result


def connect(entries: pa.Table, settled: pa.Table) -> pa.Table:
    """Return edges spanning the tile's pairs with a `wanted` outcome, using fewer edges than NIFs."""
    nifs, other_nifs = [], []
    if len(entries):
        left, right, outcomes = _compare_tile_pairs(entries, settled)
        adjacency = np.isin(np.arange(64), entries["wanted"][0].as_py())[outcomes]
        row_nifs = left["nif"].to_numpy()
        column_nifs = right["nif"].to_numpy()
        components = np.arange(len(right))
        for row in np.flatnonzero(adjacency.any(axis=1)):
            neighbours = np.flatnonzero(adjacency[row])
            to_merge, first_indices = np.unique(
                components[neighbours], return_index=True
            )
            components[np.isin(components, to_merge)] = to_merge[0]
            nifs += [int(row_nifs[row])] * len(to_merge)
            other_nifs += column_nifs[neighbours[first_indices]].tolist()
    return pa.table(
        [pa.array(values, pa.int64()) for values in (nifs, other_nifs)],
        ["nif", "other_nif"],
    )


def _compare_tile_pairs(
    entries: pa.Table, settled: pa.Table
) -> tuple[pa.Table, pa.Table, np.ndarray]:
    """Return the members of the tile's two bands and their outcome matrix, zero for excluded pairs."""
    entries = entries.sort_by("nif")
    low, high = entries["low"][0], entries["high"][0]
    sides = [_filter_equal(entries, "band", band) for band in (low, high)]
    left, right = (
        _filter_equal(side, "held", entries["crowd_id"][0]) for side in sides
    )
    row_nifs = left["nif"].to_numpy()
    column_nifs = right["nif"].to_numpy()
    if not (len(row_nifs) and len(column_nifs)):
        return left, right, np.zeros((len(row_nifs), len(column_nifs)), np.uint8)

    outcomes = (
        _grade_name_matches(left["names"], right["names"])
        | KIND_BITS[left["kind"][0].as_py()]
    )
    shared_contacts = set.intersection(
        *(set(side["held"].unique().to_pylist()) for side in sides)
    )
    for contact_id in shared_contacts - {entries["crowd_id"][0].as_py()}:
        a, b = (_filter_equal(side, "held", contact_id) for side in sides)
        cells = np.ix_(
            row_nifs.searchsorted(a["nif"]), column_nifs.searchsorted(b["nif"])
        )
        if a["rarer"][0].as_py():
            outcomes[cells] = 0
            continue
        current = outcomes[cells]
        name_bits = np.maximum(
            current & _NAME_BITS, _grade_name_matches(a["names"], b["names"])
        )
        kind_bits = current & sum(KIND_BITS.values()) | KIND_BITS[a["kind"][0].as_py()]
        outcomes[cells] = (kind_bits | name_bits) * (current > 0)

    endpoints = settled["nif"].to_numpy(), settled["other_nif"].to_numpy()
    for a, b in (endpoints, endpoints[::-1]):
        in_tile = np.isin(a, row_nifs) & np.isin(b, column_nifs)
        outcomes[
            row_nifs.searchsorted(a[in_tile]), column_nifs.searchsorted(b[in_tile])
        ] = 0
    return left, right, np.triu(outcomes, 1) if low == high else outcomes


def _filter_equal(table: pa.Table, column: str, value: pa.Scalar | int) -> pa.Table:
    return table.filter(pc.equal(table[column], value))


def _weighted_count(
    mask: np.ndarray, row_weights: np.ndarray, column_weights: np.ndarray
) -> int:
    """Compute `row_weights @ mask @ column_weights`, optimised for weights that are mostly one."""
    rows = np.flatnonzero(row_weights > 1)
    columns = np.flatnonzero(column_weights > 1)
    row_correction = (row_weights[rows] - 1) @ mask[rows].sum(axis=1)
    column_correction = row_weights @ (mask[:, columns] @ (column_weights[columns] - 1))
    return int(np.count_nonzero(mask) + row_correction + column_correction)


class _EncodedNames:
    """Non-empty word lists, dictionary-encoded as indices into `vocabulary`."""

    def __init__(self, names: pa.ChunkedArray):
        words = names.combine_chunks().flatten().dictionary_encode()
        self.vocabulary = words.dictionary.to_pylist()
        self._words = words.indices.to_numpy()
        self._lengths = pc.list_value_length(names).to_numpy()
        self._starts = self._lengths.cumsum() - self._lengths

    def found_in(self, others: _EncodedNames, grades: np.ndarray) -> np.ndarray:
        """Grade each name against each name in `others`, whose words index the rows of `grades`."""
        best_grades = others._fold(np.maximum, np.ascontiguousarray(grades), 0).T.copy()
        given_bits = (best_grades << 1)[self._words[self._starts]]
        return given_bits | self._fold(
            np.minimum, (best_grades > DIFFERENT).view(np.uint8), 1
        )

    def _fold(self, reducer: np.ufunc, by_word: np.ndarray, start: int) -> np.ndarray:
        """Reduce each name's `by_word` rows from word position `start` on; zeros if there are none."""
        result = np.zeros((len(self._lengths), by_word.shape[1]), np.uint8)
        for position in range(start, self._lengths.max()):
            name_indices = np.flatnonzero(self._lengths > position)
            rows = by_word[self._words[self._starts[name_indices] + position]]
            result[name_indices] = (
                rows if position == start else reducer(result[name_indices], rows)
            )
        return result


def _grade_name_matches(
    left_names: pa.ChunkedArray, right_names: pa.ChunkedArray
) -> np.ndarray:
    left = _EncodedNames(left_names)
    right = _EncodedNames(right_names)
    grades = _word_match_scores(left.vocabulary, right.vocabulary)
    forward = left.found_in(right, grades.T)
    backward = right.found_in(left, grades).T.copy()
    return np.minimum(forward, backward) | (forward | backward) & SURNAMES_BIT


def _word_match_scores(left: list[str], right: list[str]) -> np.ndarray:
    first_letters = [[ord(word[0]) for word in words] for words in (left, right)]
    is_initial = [[len(word) == 1 for word in words] for words in (left, right)]
    grades = (
        np.equal.outer(*first_letters) & np.logical_or.outer(*is_initial)
    ) * np.uint8(INITIAL)
    by_pattern = defaultdict(list)
    for column, word in enumerate(right):
        for pattern in _wildcard_patterns(word):
            by_pattern[pattern].append(column)
    for row, word in enumerate(left):
        for column in {
            i
            for pattern in _wildcard_patterns(word)
            for i in by_pattern.get(pattern, ())
        }:
            grades[row, column] = EQUAL if word == right[column] else TYPO
    return grades


def _wildcard_patterns(word: str) -> list[int]:
    """Hash each single-wildcard substitution or insertion. Words within one edit share a hash."""
    positions = range(len(word) + 1) if len(word) > 1 else ()
    return [
        hash(f"{word[:i]} {word[i + skip :]}") for i in positions for skip in (0, 1)
    ]
