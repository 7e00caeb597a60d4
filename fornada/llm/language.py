"""Word-level language identification for texts that may switch language.

A linear-chain conditional random field (CRF) scores each word by its affixes, character n-grams and
lexicon membership. Learned transitions propagate context between words, and the forward-backward
algorithm gives every word a probability for each language.

Documents have one label each, so training sequences are built by concatenating short runs of words
from documents with different labels. This lets the model learn how often languages switch.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    map_from_arrays,
    pmod,
    regexp_extract_all,
    row_number,
    xxhash64,
)

from fornada.llm.chain_crf import ChainCrf, Sequences, sequence_starts
from fornada.llm.corpus import WORD_PATTERN, make_text_udf, row_key, text_bytes
from fornada.llm.words import (
    Words,
    run_offsets,
    chain,
    code_points,
    run_indices,
    ranges,
    segment_sums,
)

UNDETERMINED = "und"

_HASHED_FEATURES = 1 << 18
_NGRAM_SIZES = (1, 2, 3)
_AFFIX_SIZES = (1, 2, 3, 4)
_WORDS_PER_RUN = 16
_RUNS_PER_SEQUENCE = 8
_LEXICON_MIN_COUNT = 3
_NOT_LETTERS = regex.compile(r"[^\p{L}\n]+")
_PREDICTION_SCHEMA = "lang_pred string, score double, lang_spans array<struct<start:int,end:int,lang:string>>"


@dataclass(frozen=True)
class LanguageModel:
    """Language labels, their lexicons (sorted fingerprints of common words) and the fitted CRF."""

    languages: list[str]
    lexicons: list[np.ndarray]
    field: ChainCrf


def fit_language_model(
    docs: DataFrame, *, docs_per_language: int = 500, runs_per_language: int = 1000
) -> LanguageModel:
    """Fit a model on `text` and `lang`, ignoring rows with no label or no letters.

    Training uses a bounded, hash-based sample: for each language, at most `runs_per_language` runs
    of 16 words from about `docs_per_language` documents. Any number of languages is supported;
    each adds a megabyte to the model.
    """
    runs = _sample_runs(docs, docs_per_language, runs_per_language)
    languages = sorted({run["lang"] for run in runs})
    words = _AlphabeticWords([bytes(run["text"]) for run in runs])
    run_labels = np.array([languages.index(run["lang"]) for run in runs], np.int64)
    labels = np.repeat(run_labels, words.counts)
    lexicons = [words.common(labels == label) for label in range(len(languages))]
    sequence_lengths = np.bincount(
        np.arange(len(runs)) // _RUNS_PER_SEQUENCE, words.counts
    )
    shape = (len(languages), _HASHED_FEATURES + len(languages))
    crf = ChainCrf.fit(words.sequences(lexicons, sequence_lengths), labels, shape)
    return LanguageModel(languages, lexicons, crf)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred`, `score` and `lang_spans`, based only on the full text. Does not shuffle.

    The prediction is the language with the largest expected share of the words containing a
    letter, and the score is that share. Ties are broken by code point order. Spans are consecutive
    words with the same most probable language, given as word indices with exclusive ends.

    A text that is null or has no letters is labelled `und`, with score 0 and no spans, as is every
    text if the model had no training data. Rows are labelled independently, regardless of id.
    Existing columns with the same names as the output columns are replaced.
    """

    def predict_batch(texts: list[bytes]) -> Sequence:
        rows = [(UNDETERMINED, 0.0, [])] * len(texts)
        words = _AlphabeticWords(texts)
        if model.languages and len(words.item_at):
            posteriors = model.field.posteriors(
                words.sequences(model.lexicons, words.counts)
            )
            offsets = run_offsets(words.counts)
            for index in np.flatnonzero(words.counts):
                doc_slice = slice(offsets[index], offsets[index + 1])
                rows[index] = _build_prediction(
                    posteriors[:, doc_slice], words.numbers[doc_slice], model.languages
                )
        return list(zip(*rows))

    prediction = make_text_udf(predict_batch, _PREDICTION_SCHEMA)(text_bytes())
    return docs.withColumns(
        {name: prediction[name] for name in ("lang_pred", "score", "lang_spans")}
    )


def _build_prediction(
    posteriors: np.ndarray, word_indices: np.ndarray, languages: list[str]
) -> tuple:
    shares = posteriors.mean(axis=1)
    labels = posteriors.argmax(axis=0)
    boundaries = [0, *(np.flatnonzero(labels[1:] != labels[:-1]) + 1), len(labels)]
    spans = [
        (word_indices[start], word_indices[stop - 1] + 1, languages[labels[start]])
        for start, stop in zip(boundaries, boundaries[1:])
    ]
    # Round off floating-point noise, which depends on the text's position in its batch.
    shares = shares.round(9)
    return languages[shares.argmax()], shares.max(), spans


def _sample_runs(
    docs: DataFrame, docs_per_language: int, runs_per_language: int
) -> list:
    labelled = docs.filter(col("lang").isNotNull())
    counts_by_lang = dict(labelled.groupBy("lang").count().collect())
    if not counts_by_lang:
        return []
    doc_count = map_from_arrays(
        lit(list(counts_by_lang)), lit(list(counts_by_lang.values()))
    )[col("lang")]
    sample = labelled.filter(pmod(row_key(), doc_count) < docs_per_language)

    run_pattern = rf"{WORD_PATTERN}+(?:[\x20\x09-\x0D]++{WORD_PATTERN}+){{0,{_WORDS_PER_RUN - 1}}}"
    runs = sample.select(
        "lang", explode(regexp_extract_all("text", lit(run_pattern), 0))
    )
    runs = runs.filter(col("col").rlike(r"\p{L}")).select(
        xxhash64("col", "lang").alias("draw"), "lang", text_bytes("col").alias("text")
    )
    rank = row_number().over(Window.partitionBy("lang").orderBy("draw"))
    sampled_runs = (
        runs.distinct()
        .withColumn("place", rank)
        .filter(col("place") <= runs_per_language)
    )
    return sorted(sampled_runs.collect())


class _AlphabeticWords:
    """The words containing a letter in a batch of texts, lowercased and stripped of non-letters.

    Text `t` has `counts[t]` such words. The word at position `p` has index `numbers[p]` within its
    text and vocabulary index `item_at[p]`.
    """

    def __init__(self, texts: list[bytes]):
        words = Words(texts)
        vocab, vocab_ids = np.unique(words.fingerprints(), return_inverse=True)
        example_indices = np.empty(len(vocab), np.int64)
        example_indices[vocab_ids] = np.arange(len(vocab_ids))
        sizes = words.ends[example_indices] - words.starts[example_indices] + 1
        vocab_bytes = words.data[ranges(words.starts[example_indices], sizes)]
        vocab_bytes[np.cumsum(sizes) - 1] = ord("\n")
        vocab_text = vocab_bytes.tobytes().decode(errors="replace").lower()
        char_codes = code_points(_NOT_LETTERS.sub("", vocab_text))
        self._lengths = np.diff(np.flatnonzero(char_codes == ord("\n")), prepend=-1) - 1
        self._letters = char_codes[char_codes != ord("\n")].astype(np.uint64)

        has_letters = self._lengths[vocab_ids] > 0
        self.item_at = vocab_ids[has_letters]
        self.counts = segment_sums(has_letters, words.first)
        self.numbers = ranges(0, words.counts)[has_letters]

    def common(self, positions: np.ndarray) -> np.ndarray:
        """Return sorted fingerprints of words meeting `_LEXICON_MIN_COUNT` at these positions."""
        fingerprints, counts = np.unique(
            self._spellings()[self.item_at[positions]], return_counts=True
        )
        return fingerprints[counts >= _LEXICON_MIN_COUNT]

    def sequences(self, lexicons: list[np.ndarray], lengths: np.ndarray) -> Sequences:
        """Extract word features and split the words into sequences of the given lengths."""
        feature_pairs = self._grams_and_affixes()
        fingerprints = self._spellings()
        for feature, lexicon in enumerate(lexicons, start=_HASHED_FEATURES):
            in_lexicon = lexicon.searchsorted(
                fingerprints, "right"
            ) > lexicon.searchsorted(fingerprints)
            feature_pairs.append(
                (np.flatnonzero(in_lexicon), np.full(in_lexicon.sum(), feature))
            )
        vocab_ids, features = map(np.concatenate, zip(*feature_pairs))
        return Sequences(sequence_starts(lengths), self.item_at, vocab_ids, features)

    def _spellings(self) -> np.ndarray:
        positions = ranges(0, self._lengths).view(np.uint64)
        return segment_sums(chain(self._letters, positions), run_offsets(self._lengths))

    def _grams_and_affixes(self) -> list[tuple[np.ndarray, np.ndarray]]:
        vocab_ids = run_indices(self._lengths)
        positions = ranges(0, self._lengths)
        remaining = self._lengths[vocab_ids] - positions
        ngram_hashes = np.zeros_like(self._letters)
        feature_pairs = []
        for size in _AFFIX_SIZES:
            ngram_hashes = chain(ngram_hashes, np.roll(self._letters, 1 - size))
            is_prefix = (positions == 0) & (remaining >= size)
            is_suffix = remaining == size
            is_ngram = remaining >= size
            masks = (
                [is_prefix, is_suffix, is_ngram]
                if size in _NGRAM_SIZES
                else [is_prefix, is_suffix]
            )
            # Prefix, suffix and n-gram features take their indices from different bits of the hash.
            for shift, mask in zip((0, 20, 40), masks):
                features = (ngram_hashes[mask] >> shift) & (_HASHED_FEATURES - 1)
                feature_pairs.append((vocab_ids[mask], features.view(np.int64)))
        return feature_pairs
