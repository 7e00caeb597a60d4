from collections import Counter

import pytest

from fornada.llm.mixing import mix, plan_mix
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    preserves_conflicting_columns,
    with_conflicting_columns,
    split_words,
)
from tests.support import create_df, collect_sorted_rows

SCHEMA = "doc_id bigint, text string, source string"
# Sorted by code point, which differs from UTF-16 sort order.
SOURCES = ["", "B", "a", "hot", "wordless", "\uffff", "😀", None]


def compute_expected_targets(sizes, weights):
    targets, budget = {}, 1.5 * sum(sizes.values())
    while True:
        uncapped = [source for source in sizes if source not in targets]
        scale = (budget - sum(targets.values())) / sum(
            weights[source] for source in uncapped
        )
        capped_targets = {
            s: 2 * sizes[s] for s in uncapped if scale * weights[s] > 2 * sizes[s]
        }
        if not capped_targets:
            return targets | {source: scale * weights[source] for source in uncapped}
        targets |= capped_targets


def test_sampled_source_sizes_approximate_capped_targets(spark, as_if_large):
    doc_counts = dict(zip(SOURCES, (600, 1500, 4000, 9000, 0, 1200, 300, 2500)))
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    rows = [(n, "word " * (1 + n % 9), source) for n, source in enumerate(sources)]
    rows += [(None, text, "a") for text in EDGE_CASE_TEXTS] + [
        (-1, None, "wordless"),
        rows[0],
    ]
    docs_df = with_conflicting_columns(
        create_df(spark, SCHEMA, rows), "size", "target", "copies"
    )

    plan_rows = plan_mix(docs_df, (5, 2, 1)).collect()
    source_sizes, sampled_sizes = Counter(), Counter()
    for row in plan_rows:
        assert row["size"] == len(split_words(row["text"])) and 0 <= row["copies"] <= 2
        source_sizes[row["source"]] += row["size"]
        sampled_sizes[row["source"]] += row["size"] * row["copies"]
    expected = compute_expected_targets(source_sizes, dict(zip(SOURCES, (5, 2, 1) * 3)))
    assert len(plan_rows) == len(rows)
    assert {row["source"]: row["source_size"] for row in plan_rows} == source_sizes
    assert {row["source"]: row["target"] for row in plan_rows} == pytest.approx(
        expected
    )
    assert dict(sampled_sizes) == pytest.approx(expected, rel=0.04)

    mixed_rows = mix(docs_df.repartition(5), (5, 2, 1)).collect()
    assert (
        preserves_conflicting_columns(mixed_rows)
        and mixed_rows[0]["copies"] == "copies"
    )
    expected_copies = Counter(
        row[:3] for row in plan_rows for _ in range(row["copies"])
    )
    assert Counter(row[:3] for row in mixed_rows) == expected_copies


def test_named_weights_exclude_unlisted_sources(spark):
    docs_df = create_df(
        spark, SCHEMA, [(1, "a b", "books"), (2, "c d", None), (3, "e f", "spam")]
    )
    mixed_df = mix(docs_df, {"books": 2, None: 1}, budget=3, max_repeats=10)
    assert collect_sorted_rows(mixed_df, "doc_id") == [(1,)] * 6 + [(2,)] * 3
