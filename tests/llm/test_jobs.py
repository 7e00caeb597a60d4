"""End-to-end tests for the built-in jobs and the corpus pipeline, using on-disk tables."""

from collections import Counter

import duckdb
import pytest

import corpus_pipeline
from fornada.definitions import sql_definition
from fornada.llm import jobs
from fornada.storage.scratch import stage
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    preserves_conflicting_columns,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import create_df, collect_sorted_rows

JOBS_WITH_SQL = ["near_duplicate_components", "repeated_passages", "nearest_embeddings"]
JOBS_WITHOUT_SQL = [
    "token_round_trip",
    "document_languages",
    "secret_spans",
    "deduplicated_lines",
    "training_shards",
    "quality_verdicts",
    "source_mix",
]


@pytest.fixture(scope="module")
def no_rows(spark, tmp_path_factory):
    return write_corpus(
        spark,
        tmp_path_factory.mktemp("no_rows"),
        documents=(DOCUMENTS_SCHEMA, []),
        labels=("doc_id bigint, quality int, toxic int", []),
        embeddings=("vec_id bigint, embedding array<float>", []),
    )


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_sql_definition(spark, medium_dir, name):
    with duckdb.connect() as conn:
        for table in ("documents", "embeddings"):
            conn.execute(f"CREATE VIEW {table} AS FROM '{medium_dir}/{table}.parquet'")
        expected = conn.sql(sql_definition(name))
        actual_df = getattr(jobs, name)(spark, medium_dir)
        assert (actual_df.columns, collect_sorted_rows(actual_df)) == (
            expected.columns,
            sorted(expected.fetchall()),
        )


@pytest.mark.parametrize("name", [*JOBS_WITH_SQL, *JOBS_WITHOUT_SQL])
def test_job_returns_no_rows_for_empty_tables(spark, no_rows, name):
    assert getattr(jobs, name)(spark, no_rows).collect() == []


def test_pipeline_handles_empty_tables(spark, no_rows):
    assert corpus_pipeline.run(spark, no_rows).collect() == []


def test_each_pipeline_stage_produces_expected_output(spark, medium_dir):
    # Build synthetic sentences.
    nouns = (
        "baker oven street queue loaf window morning counter basket neighbour".split()
    )
    verbs = "warms passes follows reaches leaves watches finds opens".split()
    clauses = [
        f"{a} {verb} a {b}"
        for verb in verbs
        for a, b in zip(nouns, nouns[3:] + nouns[:3])
    ]
    first, second, third = (", and ".join(clauses[n::9]) + "." for n in (0, 4, 8))
    texts = {
        1: f"{first}\nShared at the foot of the page.",
        2: f"{second}\nShared at the foot of the page!",
        3: third,
        4: third.replace(", and ", ", and\n", 4),
        5: second,
        6: " ".join(f"{noun}### {verb}$$$" for noun, verb in zip(nouns, verbs)),
        **dict(enumerate(EDGE_CASE_TEXTS, start=10)),
    }
    rows = [(doc_id, text, None, None, 0) for doc_id, text in texts.items()]
    docs_df = with_conflicting_columns(
        create_df(spark, DOCUMENTS_SCHEMA, [*rows, rows[0]]),
        "kept",
        "copies",
        "removed",
    )
    input_columns, stage_outputs = docs_df.columns, []
    for _, transform in corpus_pipeline.STAGES:
        assert docs_df.columns == input_columns
        docs_df = stage(transform(spark, docs_df, medium_dir))
        stage_outputs.append(docs_df.collect())

    filtered_ids, trimmed_ids, deduplicated_ids, mixed_ids, encoded_ids = (
        [row["doc_id"] for row in rows] for rows in stage_outputs
    )
    assert sorted(filtered_ids) == [1, 1, 2, 3, 4, 5]
    assert sorted(trimmed_ids) == [1, 1, 2, 3, 4]
    assert (2, second, None, None, len(second)) in [row[:5] for row in stage_outputs[1]]
    assert sorted(deduplicated_ids) == [1, 2, 3]
    assert set(mixed_ids) == {1, 2, 3} and set(Counter(mixed_ids).values()) <= {1, 2}
    assert sorted(encoded_ids) == sorted(mixed_ids) and preserves_conflicting_columns(
        stage_outputs[-1]
    )
    assert all(row["lossless"] and row["n_tokens"] for row in stage_outputs[-1])
