"""Tests for the conditional random field (CRF) and its use in language ID and quality filtering."""

import random
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from fornada.llm import chain_crf, jobs
from fornada.llm.chain_crf import ChainCrf, Sequences, sequence_starts
from fornada.llm.corpus import read_table
from fornada.llm.language import fit_language_model, identify_languages
from fornada.llm.quality import fit_line_labeller, assess_quality
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_corpus_df,
    find_repeated_window_positions,
    preserves_conflicting_columns,
    generate_words,
    with_conflicting_columns,
    split_words,
)
from tests.support import create_df, collect_sorted_rows

# Syllables for two synthetic languages.
SYLLABLES = {
    "aa": ["ka", "lo", "mi", "tu", "na"],
    "bb": ["sch", "öz", "ber", "ung", "ßt"],
}
PARAGRAPHS = [
    "The ovens are lit before dawn, and the first loaves come out while the street is still dark.",
    "By seven there is a queue at the door. Most people know what they want before their turn.",
]


def generate_text(language, seed, n_words):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=3)) for _ in range(n_words)
    )


def test_crf_inference_matches_brute_force():
    rng = np.random.default_rng(0)
    lengths = [5, 1, 0, 6, 2, 4, 1, 1, 6]
    crf = ChainCrf(rng.normal(size=(3, sum(lengths))), rng.normal(size=(3, 3)))
    positions = np.arange(sum(lengths))
    sequences = Sequences(sequence_starts(lengths), positions, positions, positions)
    posteriors = crf.posteriors(sequences)
    best_labels = crf.best_labels(sequences)
    for seq_positions in filter(len, np.split(positions, np.cumsum(lengths))):
        paths = np.array(list(product(range(3), repeat=len(seq_positions))))
        transition_scores = crf.transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
        potentials = np.exp(
            crf.weights[paths, seq_positions].sum(axis=1) + transition_scores
        )
        expected = [
            potentials @ (paths == label) / potentials.sum() for label in range(3)
        ]
        assert posteriors[:, seq_positions] == pytest.approx(np.array(expected))
        assert (
            best_labels[seq_positions].tolist() == paths[potentials.argmax()].tolist()
        )


def test_detects_language_switches_at_word_level(spark):
    examples = [
        (n, generate_text(lang, n, 60), lang)
        for n, lang in enumerate(["aa", "bb"] * 20)
    ]
    examples += [(None, None, "aa"), (50, "123", "cc"), (51, "unlabelled", None)]
    model = fit_language_model(
        create_df(spark, "doc_id bigint, text string, lang string", examples)
    )
    mixed_text = (
        f"{generate_text('aa', 100, 30)} 42 {generate_text('bb', 101, 10).upper()}"
    )
    late_switch_text = (
        f"{generate_text('aa', 102, 30_000)} {generate_text('bb', 103, 50_000)}"
    )
    rows = [
        (-1, mixed_text),
        (-1, mixed_text),
        (-2, late_switch_text),
        (None, "12 - 3"),
        *enumerate(EDGE_CASE_TEXTS),
    ]
    actual = identify_languages(
        with_conflicting_columns(create_corpus_df(spark, rows), "score"), model
    ).collect()
    assert (
        model.languages == ["aa", "bb"]
        and len(actual) == len(rows)
        and preserves_conflicting_columns(actual)
    )

    predictions = {
        row["doc_id"]: (row["lang_pred"], row["score"], row["lang_spans"])
        for row in actual
    }
    assert predictions[-1] == (
        "aa",
        pytest.approx(0.75, abs=0.01),
        [(0, 30, "aa"), (31, 41, "bb")],
    )
    assert predictions[-2][:2] == ("bb", pytest.approx(0.625, abs=0.001))
    assert [predictions[doc_id] for doc_id in (None, 0, 1, 2)] == [("und", 0.0, [])] * 4
    assert all(
        predictions[doc_id][0] in SYLLABLES for doc_id in range(3, len(EDGE_CASE_TEXTS))
    )


def test_identifies_many_languages(spark):
    # 70 synthetic languages with disjoint three-letter alphabets.
    alphabets = {
        f"l{n}": [chr(0x4E00 + 3 * n + m) for m in range(3)] for n in range(70)
    }
    rows = [
        (n, " ".join(map("".join, product(alphabet, repeat=3))), lang)
        for n, (lang, alphabet) in enumerate(alphabets.items())
    ]
    docs_df = create_df(spark, "doc_id bigint, text string, lang string", rows)
    actual = collect_sorted_rows(
        identify_languages(docs_df, fit_language_model(docs_df)), "lang", "lang_pred"
    )
    assert actual == sorted((lang, lang) for lang in alphabets)


def test_batched_many_label_path_matches_default_posteriors(monkeypatch):
    rng = np.random.default_rng(1)
    lengths = [50, 1, 0, 60, 2, 40, 1, 1, 45]
    items = np.arange(90) // 3
    features = rng.integers(40, size=90)
    sequences = Sequences(
        sequence_starts(lengths), rng.integers(30, size=200), items, features
    )
    labels = rng.integers(5, size=200)
    expected = ChainCrf.fit(sequences, labels, (5, 40), iterations=200).posteriors(
        sequences
    )
    monkeypatch.setattr(chain_crf, "_FEW_LABELS", 0)
    monkeypatch.setattr(chain_crf, "_CELLS_AT_ONCE", 200)
    actual = ChainCrf.fit(sequences, labels, (5, 40), iterations=200).posteriors(
        sequences
    )
    assert actual == pytest.approx(expected, abs=1e-6)


def test_model_without_training_examples_predicts_undetermined(spark):
    docs_df = create_df(
        spark, "doc_id bigint, text string, lang string", [(1, "some words", None)]
    )
    assert collect_sorted_rows(
        identify_languages(docs_df, fit_language_model(docs_df)), "lang_pred"
    ) == [("und",)]


def test_language_id_accuracy_on_held_out_documents(spark, medium_dir):
    ground_truth_df = read_table(spark, medium_dir, "documents")
    predictions_df = (
        jobs.document_languages(spark, medium_dir)
        .filter("held_out")
        .join(ground_truth_df, "doc_id")
    )
    is_correct = [row["lang_pred"] == row["lang"] for row in predictions_df.collect()]
    assert len(is_correct) > 200 and np.mean(is_correct) > 0.97


@pytest.fixture(scope="module")
def labeller(spark, medium_dir):
    return fit_line_labeller(
        *(read_table(spark, medium_dir, t) for t in ("documents", "labels"))
    )


def test_quality_metrics_match_reference_counts(spark, labeller):
    rng = random.Random(0)
    fragments = ["a ", "b ", "é#", "😀<", "\n", "\n", " ", "\r", "a b a b a "]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(200)]
    texts += [
        " ".join(generate_words(1, 5) + generate_words(2, count) + generate_words(1, 5))
        for count in (39, 40)
    ]
    rows = [
        *enumerate([*texts, *EDGE_CASE_TEXTS, "\n".join(generate_words(3, 20_000, 9))]),
        (None, texts[9]),
    ]
    actual = assess_quality(
        with_conflicting_columns(create_corpus_df(spark, rows), "kept"), labeller
    ).collect()
    assert len(actual) == len(rows) and preserves_conflicting_columns(actual)
    for row in actual:
        text, words = row["text"] or "", split_words(row["text"])
        lines = [line for line in text.split("\n") if split_words(line)]
        n_repeated = len(find_repeated_window_positions([words], 5)[0])
        assert (row["n_words"], row["word_chars"]) == (len(words), len("".join(words)))
        assert row["n_symbols"] == sum(map(text.count, "#*$%&|<>"))
        assert (row["n_dup_lines"], row["n_repeat_words"]) == (
            len(lines) - len({*lines}),
            n_repeated,
        )
        assert row["base_failed"] == (
            len(words) < 10 or 100 * n_repeated > 20 * len(words)
        )
        assert row["kept"] == (not row["base_failed"] and row["content_share"] >= 0.5)


def test_rejects_documents_with_low_content_share(spark, labeller):
    menus = [" | ".join(f"section{n}{m}" for m in "abcdefgh") for n in range(4)]
    texts = [
        [menus[0], "", PARAGRAPHS[0], "Opening.", PARAGRAPHS[1]],
        [PARAGRAPHS[0], *menus],
    ]
    quality_df = assess_quality(
        create_corpus_df(spark, enumerate(map("\n".join, texts))), labeller
    )
    assert collect_sorted_rows(
        quality_df, "doc_id", "base_failed", "kept", "boilerplate_lines"
    ) == [
        (0, False, True, [0]),
        (1, False, False, [1, 2, 3, 4]),
    ]


def test_quality_filter_matches_labels_on_held_out_documents(spark, large_dir):
    docs_df, labels_df = (
        read_table(spark, large_dir, name) for name in ("documents", "labels")
    )
    is_train = col("doc_id") % 4 == 0
    quality_df = assess_quality(
        docs_df, fit_line_labeller(docs_df, labels_df.filter(is_train))
    )
    held_out_df = quality_df.filter(~col("base_failed")).join(
        labels_df.filter(~is_train), "doc_id"
    )
    pass_rates = dict(
        held_out_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert pass_rates[1] > 0.995 and pass_rates[0] < 0.1
