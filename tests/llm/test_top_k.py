import math

import numpy as np
import pyarrow as pa
import pytest

from fornada.llm import top_k as search
from fornada.llm.top_k import quantise, top_k
from tests.llm.corpora import with_conflicting_columns
from tests.support import create_df, collect_sorted_rows

SCHEMA = "vec_id bigint, vector array<bigint>"


def make_clustered_vectors(count):
    rng = np.random.default_rng(0)
    centroids = rng.integers(-200, 200, (12, 8))
    vectors = centroids[np.arange(count) % 12] + rng.integers(-4, 5, (count, 8))
    return list(enumerate(vectors.tolist()))


def brute_force_top_k(queries, rows, k):
    neighbours = []
    for query_id, query in queries:
        candidates = ((i, vector) for i, vector in rows if i != query_id)
        ranked = sorted(
            (-sum(a * b for a, b in zip(query, vector)), i) for i, vector in candidates
        )
        neighbours += [
            (query_id, rank, i, -score)
            for rank, (score, i) in enumerate(ranked[:k], start=1)
        ]
    return sorted(neighbours)


@pytest.mark.parametrize("sizes", [{}, {"group_queries": 7, "block_rows": 150}])
def test_top_k_matches_brute_force(spark, as_if_large, sizes):
    rows = make_clustered_vectors(600)
    rows += [(1000 + n, rows[0][1]) for n in range(300)] + [rows[10], rows[11]]
    rows += [(-10, [0] * 8), (-20, []), (-30, [900]), (-40, [1] * 9 + [2**30 + 1])]
    rows += [(-41, [0] * 9 + [2**30 + 3])]
    invalid_rows = [(None, [1] * 8), (2000, None), (2010, [1, None]), (2020, [2**40])]
    vectors_df = with_conflicting_columns(
        create_df(spark, SCHEMA, rows + invalid_rows), "cell", "score"
    )
    actual_df = top_k(vectors_df.filter("vec_id % 10 = 0"), vectors_df, 5, **sizes)
    assert collect_sorted_rows(actual_df) == brute_force_top_k(
        [row for row in rows if row[0] % 10 == 0], rows, 5
    )


def test_returns_all_candidates_when_fewer_than_k(spark):
    vectors_df = create_df(spark, SCHEMA, [(1, [1, 2]), (2, [-3, 1])])
    assert collect_sorted_rows(top_k(vectors_df, vectors_df)) == [
        (1, 1, 2, -1),
        (2, 1, 1, -1),
    ]
    assert top_k(vectors_df.limit(0), vectors_df).isEmpty()


def test_index_prunes_most_rows_for_single_cluster_queries(spark):
    rows = make_clustered_vectors(2400)
    vectors_df = create_df(spark, SCHEMA, rows)
    pivots = search._sample_pivots(vectors_df, 1024)
    cell_index = search._CellIndex.summarise(
        search._assign_cells(vectors_df, pivots), pivots
    )
    query_ids, query_vectors = zip(*rows[:600:12])
    candidate_cells = cell_index.needs(
        pa.table({"group": [0] * 50, "vec_id": query_ids, "vector": query_vectors}),
        5,
        100,
    )
    assert cell_index.sizes[candidate_cells["cell"].to_numpy()].sum() < len(rows) / 3


def test_quantise_floors_components_and_returns_null_for_invalid_vectors(spark):
    embeddings = [
        [0.5, -0.001, 0.0039],
        [math.nan],
        [1.0, math.inf],
        [None, 1.0],
        None,
        [1e30],
        [],
    ]
    embeddings_df = create_df(
        spark, "vec_id bigint, embedding array<float>", list(enumerate(embeddings))
    )
    assert [row[1] for row in sorted(quantise(embeddings_df).collect())] == [
        [128, -1, 0],
        *[None] * 5,
        [],
    ]
