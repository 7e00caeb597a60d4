import random
from itertools import combinations

import numpy as np

from fornada.llm.line_dedup import (
    remove_duplicate_lines_with_stats,
    remove_duplicate_lines,
)
from fornada.llm.minhash import LineSimilarity
from fornada.llm.union_find import find_roots
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    components,
    create_corpus_df,
    apply_random_edits,
    preserves_conflicting_columns,
    generate_words,
    with_conflicting_columns,
)
from tests.support import create_df, collect_sorted_rows

WHITESPACE = " \t\n\r\x0b\x0c"


def shingles(line):
    return {line[start : start + 7] for start in range(max(len(line) - 6, 1))}


def jaccard(a, b):
    return len(a & b) / len(a | b)


def brute_force_removed_lines(rows):
    occurrences = [
        (doc_id, line_no, shingles(line.strip(WHITESPACE)))
        for doc_id, text in rows
        for line_no, line in enumerate((text or "").split("\n"))
        if line.strip(WHITESPACE)
    ]
    pairs = combinations(range(len(occurrences)), 2)
    edges = [
        (i, j) for i, j in pairs if jaccard(occurrences[i][2], occurrences[j][2]) >= 0.8
    ]
    labels = components(len(occurrences), edges)
    return {
        occurrence[:2]
        for index, occurrence in enumerate(occurrences)
        if labels[index] != index
    }


def test_keeps_first_line_per_component(spark, as_if_large):
    originals = [generate_words(seed, 12 + 4 * seed) for seed in range(8)]
    lines = [
        " ".join(apply_random_edits(originals[n % 8], n, n % 5)) for n in range(320)
    ]
    lines += [
        " ".join(generate_words(9, 90)[start : start + 40]) for start in range(0, 50, 3)
    ]
    lines += [" ".join(generate_words(100 + n, 10)) for n in range(50)] + [
        "",
        " ok\r",
        "ok",
        "\t",
    ] * 5
    random.Random(0).shuffle(lines)
    texts = ["\n".join(lines[start : start + 6]) for start in range(0, len(lines), 6)]
    rows = [*enumerate([*texts, *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]), (None, texts[0])]
    expected_removed = brute_force_removed_lines(rows)

    docs_df = with_conflicting_columns(
        create_corpus_df(spark, [*rows, rows[2]]), "removed", "n_lines"
    )
    actual = remove_duplicate_lines_with_stats(
        docs_df, LineSimilarity(bands=40), tile_bytes=1000
    ).collect()
    assert {
        (row["doc_id"], n) for row in actual for n in row["removed_lines"]
    } == expected_removed
    assert len(actual) == len(rows) + 1 and preserves_conflicting_columns(actual)
    for row in actual:
        text = dict(rows)[row["doc_id"]]
        input_lines = [] if text is None else text.split("\n")
        expected_lines = [
            line
            for n, line in enumerate(input_lines)
            if (row["doc_id"], n) not in expected_removed
        ]
        assert (row["text"], row["n_lines"]) == (
            text and "\n".join(expected_lines),
            len(input_lines),
        )


def test_drops_only_documents_emptied_by_deduplication(spark):
    rows = [
        (1, "a menu\nown words"),
        (2, "a menu\n\n"),
        (3, "a menu\n" * 50_000 + "end"),
        (4, " "),
    ]
    deduplicated_df = remove_duplicate_lines(
        create_corpus_df(spark, [*rows, (5, None)])
    )
    assert collect_sorted_rows(deduplicated_df) == [
        (1, "a menu\nown words"),
        (3, "end"),
        (4, " "),
        (5, None),
    ]


def test_lsh_bands_have_high_recall_at_threshold():
    originals = [generate_words(seed, 10 + seed % 60) for seed in range(6000)]
    pairs = [
        (
            " ".join(words),
            " ".join(apply_random_edits(words, seed, 1 + len(words) // 18)),
        )
        for seed, words in enumerate(originals)
    ]
    borderline_pairs = [
        pair for pair in pairs if 0.8 <= jaccard(*map(shingles, pair)) < 0.83
    ]
    left_keys, right_keys = (
        LineSimilarity().band_keys(lines) for lines in zip(*borderline_pairs)
    )
    assert len(borderline_pairs) > 500
    assert (left_keys == right_keys).any(axis=1).mean() > 0.99
    assert not (left_keys == np.roll(right_keys, 1, axis=0)).any()


def test_union_find_merges_forests_across_tasks(spark):
    rng = random.Random(1)
    edges = [(rng.randrange(200), rng.randrange(200)) for _ in range(130)]
    expected = [
        (node, root) for node, root in enumerate(components(200, edges)) if node != root
    ]
    for edges_per_task in (30, 1000):
        roots_df = find_roots(
            create_df(spark, "a bigint, b bigint", edges), edges_per_task
        )
        assert collect_sorted_rows(roots_df) == expected
