from collections import Counter

import pytest

from fornada.llm import parcels
from fornada.llm.substring_dedup import remove_duplicate_substrings
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_corpus_df,
    apply_random_edits,
    find_repeated_window_positions,
    preserves_conflicting_columns,
    generate_words,
    with_conflicting_columns,
    split_words,
)


def make_rows_with_repeated_passages():
    texts = [
        generate_words(n, 20)
        + generate_words(500 + n // 2, 28 + n // 2)
        + generate_words(-n - 90, 9)
        for n in range(24)
    ]
    texts += [generate_words(30 + n, n) + generate_words(1000, 60) for n in range(30)]
    texts += [
        generate_words(70, 40) + ["between"] + generate_words(70, 40),
        ["la"] * 36,
        ["lo"] * 35,
        [*"ab"] * 19,
    ]
    texts += [
        generate_words(71, 30_000),
        apply_random_edits(generate_words(71, 30_000), 1, 500),
        generate_words(72, 3000, vocabulary=2),
    ]
    # These two halves would match the full passage only if a window crossed document boundaries.
    texts += [
        generate_words(73, 40)[:20],
        generate_words(73, 40)[20:],
        generate_words(73, 40),
        generate_words(74, 50),
    ]
    rows = list(enumerate([*EDGE_CASE_TEXTS, *map(" ".join, texts)]))
    return [
        *rows,
        rows[-1],
        (None, "\n\t".join(generate_words(1000, 35))),
        (0, rows[-2][1].upper()),
    ]


@pytest.mark.parametrize(
    "min_words, suffixes_per_task, fan_out",
    [(35, 1 << 19, 4096), (35, 160, 11), (3, 4000, 4096)],
)
def test_removes_exactly_the_words_in_repeated_windows(
    spark, monkeypatch, min_words, suffixes_per_task, fan_out
):
    monkeypatch.setattr(parcels, "MAX_FAN_OUT", fan_out)
    rows = make_rows_with_repeated_passages()
    words_per_doc = [split_words(text) for _, text in rows]
    expected = Counter(
        (
            doc_id,
            len(words),
            len(removed_positions),
            tuple(w for pos, w in enumerate(words) if pos not in removed_positions),
        )
        for (doc_id, _), words, removed_positions in zip(
            rows,
            words_per_doc,
            find_repeated_window_positions(words_per_doc, min_words),
        )
    )
    docs_df = with_conflicting_columns(
        create_corpus_df(spark, rows), "windows", "n_words"
    )
    actual = remove_duplicate_substrings(
        docs_df, min_words=min_words, suffixes_per_task=suffixes_per_task
    ).collect()
    assert expected == Counter(
        (
            row["doc_id"],
            row["n_words"],
            row["n_removed"],
            tuple(split_words(row["text"])),
        )
        for row in actual
    )
    assert preserves_conflicting_columns(actual)


def test_removes_maximal_spans_and_preserves_surrounding_whitespace(spark, as_if_large):
    rows = [(1, "keep\ta b c d\nthis"), (2, "a b c x b c d"), (3, None)]
    actual = (
        remove_duplicate_substrings(create_corpus_df(spark, rows), min_words=3)
        .orderBy("doc_id")
        .collect()
    )
    assert [(row["text"], row["removed"]) for row in actual] == [
        ("keep\t\nthis", [(1, 5)]),
        (" x ", [(0, 3), (4, 7)]),
        (None, []),
    ]
