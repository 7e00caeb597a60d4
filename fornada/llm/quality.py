"""Quality filtering with two fixed heuristics and a threshold on each text's content share.

A linear-chain conditional random field (CRF) labels each line as content or boilerplate from
surface features: length, symbols, capitals, digits, repetition and terminal punctuation. Viterbi
decoding lets an ambiguous line, such as a short heading, take the label of neighbouring lines.

Labels are only available per document, so training sequences are built by concatenating short runs
of lines from good and bad documents. Each line inherits its document's label.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, posexplode, xxhash64
from pyspark.sql.types import StructType

from fornada.llm.chain_crf import ChainCrf, Sequences, sequence_starts
from fornada.llm.corpus import make_text_udf, row_key, text_bytes
from fornada.llm.words import (
    Words,
    chain,
    is_duplicated,
    reduce_windows,
    run_indices,
    segment_sums,
)

CONTENT, BOILERPLATE = 0, 1
MIN_WORDS = 10
REPEAT_WINDOW = 5
MAX_REPEATED_PERCENT = 20

_SYMBOLS = b"#*$%&|<>"
_CHAR_CLASSES = {
    "symbols": _SYMBOLS,
    "signs": b"!+/=@[\\]^_`{}~",
    "capitals": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
}
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
_SENTENCE_ENDS = list(b".?!:;\"')")

# Each threshold defines a binary feature that is set when the line's metric exceeds it.
_RATIO_THRESHOLDS = (0.02, 0.05, 0.1, 0.2, 0.4, 0.6)
_FEATURE_THRESHOLDS = {
    "words": (0, 1, 2, 4, 8, 16, 32, 64, 128),
    "word_length": (2, 3, 4, 6, 8, 10, 14, 24),
    "repeated": (0.1, 0.3, 0.6, 0.9),
    "echoes": (0.1, 0.2, 0.4, 0.7),
    "unfinished": (0,),
    **dict.fromkeys(_CHAR_CLASSES, _RATIO_THRESHOLDS),
}
_NUM_FEATURES = sum(map(len, _FEATURE_THRESHOLDS.values()))
_LINES_PER_RUN = 4
_RUNS_PER_SEQUENCE = 6
_QUALITY_SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint,"
    " n_repeat_words bigint, base_failed boolean, kept boolean, content_share double,"
    " boilerplate_lines array<int>"
)


def fit_line_labeller(
    docs: DataFrame, labels: DataFrame, *, max_labels: int = 4000, max_runs: int = 6000
) -> ChainCrf:
    """Fit the line CRF on documents whose `quality` in `labels` is 1 (good) or 0 (bad).

    Training uses a bounded, hash-based sample: at most `max_runs` four-line runs from the documents
    matching at most `max_labels` labels. Null labels, ids and texts are ignored. With no training
    examples, the model labels every line as content.
    """
    valid_labels = labels.filter(col("doc_id").isNotNull() & col("quality").isin(0, 1))
    sample = valid_labels.select("doc_id", "quality").orderBy(
        xxhash64("doc_id"), "quality"
    )
    labelled = docs.select("doc_id", "text").join(
        broadcast(sample.limit(max_labels)), "doc_id"
    )
    run_features = make_text_udf(_extract_run_features, "runs array<binary>")(
        text_bytes()
    )["runs"]
    runs = labelled.select(
        "quality", row_key(), posexplode(run_features).alias("number", "run")
    )
    sampled_runs = runs.orderBy(xxhash64("row_key", "number"), "quality").take(max_runs)

    features = np.frombuffer(
        b"".join(row["run"] for row in sampled_runs), bool
    ).reshape(-1, _NUM_FEATURES)
    run_lengths = np.array(
        [len(row["run"]) // _NUM_FEATURES for row in sampled_runs], np.int64
    )
    run_labels = np.array(
        [CONTENT if row["quality"] else BOILERPLATE for row in sampled_runs], np.int64
    )
    sequence_lengths = np.bincount(
        np.arange(len(sampled_runs)) // _RUNS_PER_SEQUENCE, run_lengths
    )
    return ChainCrf.fit(
        _build_sequences(features, sequence_lengths),
        np.repeat(run_labels, run_lengths),
        (2, _NUM_FEATURES),
    )


def assess_quality(
    docs: DataFrame, labeller: ChainCrf, *, min_content_share: float = 0.5
) -> DataFrame:
    """Add document-level quality metrics and a `kept` flag, without a shuffle.

    - `n_words`, `word_chars` (code points in words) and `n_symbols` (any of #*$%&|<>).
    - `n_dup_lines`: non-blank lines that duplicate an earlier line.
    - `n_repeat_words`: words covered by 5-grams that occur more than once in the text.
    - `base_failed`: fewer than 10 words, or more than 20% of words in repeated 5-grams.
    - `boilerplate_lines`: zero-based indices of the lines labelled as boilerplate.
    - `content_share`: fraction of words on content lines.
    - `kept`: not `base_failed`, and `content_share` is at least `min_content_share`.

    Null text is treated as empty: all its metrics are 0 and it is not kept. Rows are assessed
    independently, regardless of id. Input columns with the same names as the added columns are
    overwritten.
    """
    metrics = _quality_metrics(labeller, min_content_share)
    return docs.withColumns(
        {name: metrics[name] for name in StructType.fromDDL(_QUALITY_SCHEMA).names}
    )


def drop_low_quality(
    docs: DataFrame, labeller: ChainCrf, *, min_content_share: float = 0.5
) -> DataFrame:
    """Return the rows of `docs` that `assess_quality` flags as `kept`, unchanged."""
    return docs.filter(_quality_metrics(labeller, min_content_share)["kept"])


def _quality_metrics(labeller: ChainCrf, min_content_share: float) -> Column:
    def compute_metrics(texts: list[bytes]) -> Sequence:
        lines = _Lines(texts)
        words = lines.words
        n_repeated = segment_sums(lines.repeated, words.first)
        base_failed = (words.counts < MIN_WORDS) | (
            100 * n_repeated > MAX_REPEATED_PERCENT * words.counts
        )
        is_content = (
            labeller.best_labels(_build_sequences(lines.features(), lines.counts))
            == CONTENT
        )
        content_share = segment_sums(
            lines.sizes * is_content, lines.first
        ) / np.maximum(words.counts, 1)
        n_boilerplate = segment_sums(~is_content, lines.first)
        word_bytes = segment_sums(words.ends - words.starts, words.first)
        return (
            words.counts,
            word_bytes - lines.count_bytes(_CONTINUATION_BYTES, words.offsets),
            lines.count_bytes(_SYMBOLS, words.offsets),
            [_count_duplicate_lines(text) for text in texts],
            n_repeated,
            base_failed,
            ~base_failed & (content_share >= min_content_share),
            content_share,
            np.split(lines.numbers[~is_content], np.cumsum(n_boilerplate)[:-1]),
        )

    return make_text_udf(compute_metrics, _QUALITY_SCHEMA)(text_bytes())


def _extract_run_features(texts: list[bytes]) -> Sequence:
    """Split each text into runs of lines and return the serialised features of each run."""
    lines = _Lines(texts)
    runs = [
        [
            features[start : start + _LINES_PER_RUN].tobytes()
            for start in range(0, len(features), _LINES_PER_RUN)
        ]
        for features in np.split(lines.features(), lines.first[1:-1])
    ]
    return (runs,)


def _build_sequences(features: np.ndarray, lengths: np.ndarray) -> Sequences:
    return Sequences(
        sequence_starts(lengths), np.arange(len(features)), *features.nonzero()
    )


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


class _Lines:
    """The non-blank lines of a batch of texts, indexed consecutively across the batch.

    Text `t` has `counts[t]` lines, starting at index `first[t]`. Line `i` has `sizes[i]` words, and
    `numbers[i]` is its line number within its text, counting blank lines.
    """

    def __init__(self, texts: list[bytes]):
        self.words = words = Words(texts)
        newlines = np.flatnonzero(words.data == ord("\n"))
        next_word = np.searchsorted(words.starts, newlines)
        non_blank = np.flatnonzero(np.diff(next_word))
        self._byte_edges = np.append(newlines[non_blank], newlines[-1])
        self._word_edges = np.append(next_word[non_blank], next_word[-1])
        self.sizes = np.diff(self._word_edges)
        self.first = np.searchsorted(self._word_edges[:-1], words.first)
        self.counts = np.diff(self.first)
        leading_newline = np.searchsorted(newlines, words.offsets[:-1] - 1)
        self.numbers = (non_blank - np.repeat(leading_newline, self.counts)).astype(
            np.int32
        )
        self._fingerprints = words.fingerprints()
        self.repeated = self._in_repeated_windows()

    def count_bytes(self, byte_values: bytes, offsets: np.ndarray) -> np.ndarray:
        """Count the bytes matching any of `byte_values` between consecutive offsets."""
        table = bytes(byte in byte_values for byte in range(256))
        positions = np.flatnonzero(
            np.frombuffer(self.words.data.tobytes().translate(table), bool)
        )
        return np.diff(np.searchsorted(positions, offsets))

    def features(self) -> np.ndarray:
        """Return a boolean feature matrix with one row per line."""
        metrics = self._measures()
        return np.hstack(
            [
                metrics[name][:, None] > thresholds
                for name, thresholds in _FEATURE_THRESHOLDS.items()
            ]
        )

    def _measures(self) -> dict[str, np.ndarray]:
        words, offsets = self.words, self._word_edges
        word_bytes = segment_sums(words.ends - words.starts, offsets)
        repeats_previous = self._fingerprints == np.roll(self._fingerprints, 1)
        repeats_previous[offsets[:-1]] = False
        return {
            "words": self.sizes,
            "word_length": word_bytes / self.sizes,
            "repeated": segment_sums(self.repeated, offsets) / self.sizes,
            "echoes": segment_sums(repeats_previous, offsets) / self.sizes,
            "unfinished": ~np.isin(
                words.data[words.ends[offsets[1:] - 1] - 1], _SENTENCE_ENDS
            ),
            **{
                name: self.count_bytes(byte_values, self._byte_edges) / word_bytes
                for name, byte_values in _CHAR_CLASSES.items()
            },
        }

    def _in_repeated_windows(self) -> np.ndarray:
        starts, counts = self.words.window_starts(REPEAT_WINDOW)
        window_hashes = reduce_windows(self._fingerprints, REPEAT_WINDOW)[starts]
        duplicate_starts = starts[
            is_duplicated(chain(window_hashes, run_indices(counts).view(np.uint64)))
        ]
        covered = np.zeros(len(self._fingerprints), bool)
        for offset in range(REPEAT_WINDOW):
            covered[duplicate_starts + offset] = True
        return covered
