"""Small synthetic corpora, including edge cases that commonly break operators."""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
# The operators' internal column names, in lower and mixed case, plus a name that needs quoting.
CONFLICTING_COLUMNS = (
    "doc",
    "row",
    "Row_Key",
    "col",
    "pos",
    "_salt",
    "node",
    "root",
    "found",
    "a.b",
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE",
    "Été 中文 😀 x\u00a0y \x00 \u2028 \x1c",
    "\n\nlast line only\n",
    "x" * 70_000,
]


def generate_words(seed: int, count: int, vocabulary: int = 5000) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary):x}" for _ in range(count)]


def apply_random_edits(words: Sequence[str], seed: int, num_edits: int) -> list[str]:
    """Return a copy of `words` with random substitutions, deletions and insertions."""
    rng, words = random.Random(seed), list(words)
    for edit_index in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randrange(2)] = [f"e{seed}x{edit_index}"] * rng.choice(
            (0, 1, 1)
        )
    return words


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def create_corpus_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame of (doc_id, text) rows with multiple partitions."""
    return create_df(spark, "doc_id bigint, text string", list(rows)).repartition(
        3, "text"
    )


def with_conflicting_columns(docs_df: DataFrame, *extra_columns: str) -> DataFrame:
    return docs_df.select(
        "*", *(lit(name).alias(name) for name in (*CONFLICTING_COLUMNS, *extra_columns))
    )


def preserves_conflicting_columns(rows: Iterable) -> bool:
    return all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)


def write_corpus(spark: SparkSession, folder: Path, **tables: tuple[str, list]) -> str:
    for name, (schema, rows) in tables.items():
        create_df(spark, schema, rows).coalesce(2).write.parquet(
            str(folder / f"{name}.parquet")
        )
    return str(folder)


def components(num_nodes: int, edges: Iterable[tuple[int, int]]) -> list[int]:
    """Label each node with the lowest index in its connected component."""
    labels = list(range(num_nodes))
    for edge in edges:
        low, high = sorted(labels[node] for node in edge)
        if low != high:
            labels = [low if label == high else label for label in labels]
    return labels


def find_repeated_window_positions(
    tokenized_docs: Sequence[list[str]], window_size: int
) -> list[set[int]]:
    """Return each document's token positions covered by an n-gram that repeats in the corpus."""
    windows_by_doc = [
        [
            tuple(words[start : start + window_size])
            for start in range(len(words) - window_size + 1)
        ]
        for words in tokenized_docs
    ]
    window_counts = Counter(window for windows in windows_by_doc for window in windows)
    return [
        {
            start + offset
            for start, window in enumerate(windows)
            if window_counts[window] > 1
            for offset in range(window_size)
        }
        for windows in windows_by_doc
    ]
