import random
from collections import Counter
from itertools import combinations

import pytest

from fornada.llm import jaccard_join
from fornada.llm.jaccard_join import (
    drop_near_duplicates,
    find_similar_pairs,
    find_similarity_components,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    components,
    create_corpus_df,
    apply_random_edits,
    preserves_conflicting_columns,
    generate_words,
    with_conflicting_columns,
    split_words,
)


def shingles(text, shingle_size):
    words = [word.encode().lower() for word in split_words(text)]
    starts = range(max(len(words) - shingle_size + 1, min(len(words), 1)))
    return frozenset(tuple(words[start : start + shingle_size]) for start in starts)


def links_among(shingle_sets, threshold_pct):
    return [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if a and 100 * len(a & b) >= threshold_pct * len(a | b)
    ]


def brute_force_components(rows, shingle_size=5, threshold_pct=75):
    shingle_sets = [shingles(text, shingle_size) for _, text in rows]
    edges = links_among(shingle_sets, threshold_pct)
    labels = components(len(rows), edges)
    degrees = Counter(node for edge in edges for node in edge)

    def get_min_doc_id(label):
        ids = [
            row[0]
            for row, row_label in zip(rows, labels)
            if row_label == label and row[0] is not None
        ]
        return min(ids, default=None)

    return Counter(
        (
            doc_id,
            len(shingle_set),
            get_min_doc_id(label),
            labels.count(label),
            degrees[index],
        )
        for index, ((doc_id, _), shingle_set, label) in enumerate(
            zip(rows, shingle_sets, labels)
        )
    )


def make_near_duplicate_rows():
    texts = []
    for seed in range(12):
        original = generate_words(seed, 30 + 15 * seed)
        texts += [
            apply_random_edits(original, 100 * seed + variant, variant % 4)
            for variant in range(1, 9)
        ]
    chain_words = generate_words(50, 200)
    texts += [chain_words[start : start + 60] for start in range(0, 140, 7)]
    texts += [generate_words(60, 70) + generate_words(61 + n, n) for n in range(40)]
    texts += [
        generate_words(99, 30_000),
        apply_random_edits(generate_words(99, 30_000), 1, 200),
    ]
    texts = [*map(" ".join, texts), *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    random.Random(0).shuffle(texts)
    rows = list(enumerate(texts, start=-5))
    return [
        *rows,
        *rows[:6],
        (None, texts[7]),
        (None, "without an id"),
        (3, "a second third"),
    ]


def test_components_match_brute_force(spark, as_if_large):
    rows = make_near_duplicate_rows()
    components_df = find_similarity_components(
        with_conflicting_columns(
            create_corpus_df(spark, rows), "n_shingles", "component_id"
        )
    )
    assert Counter(map(tuple, components_df.collect())) == brute_force_components(rows)


def test_counts_chain_and_clique_edges_across_tiles(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "_TILE_SETS", 3)
    rows = make_near_duplicate_rows()
    components_df = find_similarity_components(create_corpus_df(spark, rows))
    assert Counter(map(tuple, components_df.collect())) == brute_force_components(rows)


def test_finds_all_edges_when_all_shingles_are_frequent(spark):
    rows = [
        (n, " ".join(generate_words(n, 6 + n % 17, vocabulary=22))) for n in range(300)
    ]
    components_df = find_similarity_components(
        create_corpus_df(spark, rows), words=1, percent=72
    )
    assert Counter(map(tuple, components_df.collect())) == brute_force_components(
        rows, 1, 72
    )

    shingle_sets = [shingles(text, 1) for _, text in rows]
    representative_ids = {
        shingle_sets.index(shingle_set) for shingle_set in shingle_sets
    }
    pairs = find_similar_pairs(
        create_corpus_df(spark, rows), words=1, percent=72
    ).collect()
    assert sorted(row[:2] for row in pairs) == [
        p for p in links_among(shingle_sets, 72) if {*p} <= representative_ids
    ]


def test_keeps_one_row_per_component_with_inclusive_threshold(spark):
    words = generate_words(1, 8)
    rows = [
        (7, " ".join(words)),
        (4, "\n".join(words[:7]).upper()),  # Jaccard similarity to doc 7 is 3/4.
        (9, " ".join(words[:6])),  # Jaccard similarity to doc 4 is 2/3.
        *[(5, "the same row")] * 3,
        (1, None),
        (2, None),
    ]
    deduplicated = drop_near_duplicates(
        with_conflicting_columns(create_corpus_df(spark, rows), "repeated")
    ).collect()
    assert sorted(row["doc_id"] for row in deduplicated) == [1, 2, 4, 5, 9]
    assert preserves_conflicting_columns(deduplicated)


def test_rejects_zero_threshold(spark):
    with pytest.raises(ValueError, match="percent"):
        find_similarity_components(create_corpus_df(spark, []), percent=0)
