"""Exact top-k search by inner product, as a kNN join over Voronoi cells.

Pivots partition queries and data into cells, and queries in nearby cells form a group. Per-cell
summaries give a lower bound on each query's k-th best score, which is used to prune rows: for a row
x with pivot p, q.x <= q.p + |q| |x - p|. A row is replicated only to the groups that may need it,
each group is scored in blocks, and the per-block top-k results are merged. See Lu et al.,
"Efficient processing of k nearest neighbor joins using MapReduce" (2012).

Pruning effectiveness depends on the data. Clustered vectors are replicated to few groups. Uniformly
distributed high-dimensional vectors are replicated to all, and the search becomes a blocked scan.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    desc,
    explode,
    floor,
    forall,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    transform,
    when,
    xxhash64,
)

from fornada.llm.corpus import run_staged
from fornada.llm.words import run_offsets
from fornada.operators.joins import lookup_join
from fornada.storage.scratch import stage

_RESULT_SCHEMA = "query_id bigint, rank int, vec_id bigint, score bigint"
_HITS_SCHEMA = "query_no bigint, query_id bigint, vec_id bigint, score bigint"
_PROBE_SCHEMA = "group bigint, cell bigint, least_distance double, blocks bigint"
# Landmarks are the rows nearest to each pivot, stored in the cell's summary.
_LANDMARKS_PER_CELL = 8
_ROW_BATCH_SIZE = 256
# Below this squared norm, no inner product overflows 64 bits.
_MAX_SQUARED_NORM = 2.0**62
_NO_SCORE = np.iinfo(np.int64).min


def quantise(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Return `vec_id` and `vector`, quantising each component x of `embedding` to floor(scale * x).

    The vector is null if the embedding is null or has a null or non-finite component.
    """
    scaled = transform("embedding", lambda x: x.cast("double") * scale)
    is_finite = forall(scaled, lambda x: F.abs(x) < 2.0**63)
    vector = when(is_finite, transform(scaled, lambda x: floor(x)))
    return embeddings.select("vec_id", vector.alias("vector"))


def top_k(
    queries: DataFrame,
    data: DataFrame,
    k: int = 5,
    *,
    max_pivots: int = 1024,
    group_queries: int = 4096,
    block_rows: int = 8192,
) -> DataFrame:
    """Return each query's top `k` inner products: `query_id`, 1-based `rank`, `vec_id`, `score`.

    Both inputs have a `vec_id` and an integer `vector`. Every row whose id differs from the query's
    is a candidate, and ties go to the lower id. A task holds about `group_queries` queries and
    `block_rows` rows, regardless of cell skew. The summaries hold at most nine vectors per pivot.
    None of these sizes affects the result.

    Rows are skipped if the id or vector is null, a component is null, or the vector's norm is at
    least 2**31. Vectors with fewer dimensions are zero-padded. Duplicate rows are treated as
    separate candidates and separate queries. Other columns are ignored.
    """
    spark = data.sparkSession

    def search() -> DataFrame:
        vectors = stage(_select_valid_vectors(data), "vectors")
        pivots = _sample_pivots(vectors, max_pivots)
        if not len(pivots):
            return spark.createDataFrame([], _RESULT_SCHEMA)
        vectors = stage(_assign_cells(vectors, pivots), "cells")
        query_groups = _assign_query_groups(
            stage(_assign_cells(_select_valid_vectors(queries), pivots)),
            len(pivots),
            group_queries,
        )
        cell_index = _CellIndex.summarise(vectors, pivots)
        by_group = query_groups.groupBy("group")
        probes = by_group.applyInArrow(
            lambda group: cell_index.needs(group, k, block_rows), _PROBE_SCHEMA
        )
        return _search_cells(query_groups, vectors, stage(probes, "needs"), k)

    return run_staged(spark, search)


def _select_valid_vectors(df: DataFrame) -> DataFrame:
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    df = df.filter(col("vec_id").isNotNull() & (squared_norm < _MAX_SQUARED_NORM))
    return df.select(col("vec_id").cast("bigint"), col("vector").cast("array<bigint>"))


def _sampling_hash() -> Column:
    return xxhash64("vec_id", "vector")


def _sample_pivots(df: DataFrame, max_pivots: int) -> np.ndarray:
    """Sample random pivots and order them by a greedy nearest-neighbour tour."""
    n_rows = max(df.count(), 1)
    n_pivots = min(max_pivots, math.isqrt(n_rows))
    oversampled = df.sample(min(64 * n_pivots / n_rows, 1.0), seed=0)
    pivots = _to_matrix(
        oversampled.orderBy(_sampling_hash()).limit(n_pivots).toArrow()["vector"]
    )
    unvisited = list(np.unique(pivots, axis=0).astype(float))
    tour = unvisited[:1]
    del unvisited[:1]
    while unvisited:
        tour.append(
            unvisited.pop(
                np.linalg.norm(np.array(unvisited) - tour[-1], axis=1).argmin()
            )
        )
    return np.array(tour)


def _assign_cells(df: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Add the nearest pivot as `cell`, the `distance` from it, and a unique `row_no`."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in pa.Table.from_batches([batch]).to_batches(4 * _ROW_BATCH_SIZE):
                vectors, centres = _pad_to_same_width(
                    _to_matrix(chunk["vector"]).astype(float), pivots
                )
                cell = ((centres**2).sum(axis=1) - 2 * vectors @ centres.T).argmin(
                    axis=1
                )
                distance = np.linalg.norm(vectors - centres[cell], axis=1)
                yield chunk.append_column("cell", cell).append_column(
                    "distance", distance
                )

    schema = "vec_id bigint, vector array<bigint>, cell bigint, distance double"
    return df.mapInArrow(assign, schema).withColumn(
        "row_no", monotonically_increasing_id()
    )


def _assign_query_groups(
    queries: DataFrame, n_cells: int, group_queries: int
) -> DataFrame:
    """Group queries in cell order, about `group_queries` per `group`. Large cells span groups."""
    cell_counts = dict(queries.groupBy("cell").count().collect())
    offsets = lit(run_offsets([cell_counts.get(cell, 0) for cell in range(n_cells)]))
    cell = col("cell")
    position = offsets[cell] + pmod(_sampling_hash(), offsets[cell + 1] - offsets[cell])
    group = floor(position / group_queries).alias("group")
    return queries.select(group, "row_no", "vec_id", "vector")


@dataclass(frozen=True)
class _CellIndex:
    """The pivot, row count and radius of each data cell, plus the landmarks of all cells."""

    pivots: np.ndarray
    sizes: np.ndarray
    radii: np.ndarray
    landmark_ids: np.ndarray
    landmarks: np.ndarray

    @classmethod
    def summarise(cls, df: DataFrame, pivots: np.ndarray) -> _CellIndex:
        sizes = np.zeros(len(pivots), np.int64)
        radii = np.zeros(len(pivots))
        cell_stats = df.groupBy("cell").agg(count("*"), F.max("distance"))
        for cell, size, radius in cell_stats.collect():
            sizes[cell], radii[cell] = size, radius
        rank = row_number().over(
            Window.partitionBy("cell").orderBy("distance", "vec_id")
        )
        ranked = df.withColumn("place", rank)
        landmarks = ranked.filter(col("place") <= _LANDMARKS_PER_CELL).toArrow()
        return cls(
            pivots,
            sizes,
            radii,
            landmarks["vec_id"].to_numpy(),
            _to_matrix(landmarks["vector"]),
        )

    def needs(self, group: pa.Table, k: int, block_rows: int) -> pa.Table:
        """Return the cells a query group must probe, each with the minimum pivot distance to scan."""
        batch_bounds = (
            self._least_distances(batch, k)
            for batch in group.to_batches(_ROW_BATCH_SIZE)
        )
        min_distances = np.min(list(batch_bounds), axis=0)
        cells = np.flatnonzero((self.sizes > 0) & (self.radii >= min_distances))
        return pa.table(
            {
                "group": np.full(len(cells), group["group"][0].as_py()),
                "cell": cells,
                "least_distance": min_distances[cells],
                "blocks": np.full(
                    len(cells), math.ceil(self.sizes[cells].sum() / block_rows)
                ),
            }
        )

    def _least_distances(self, queries: pa.RecordBatch, k: int) -> np.ndarray:
        score_lower_bound = _kth_highest(
            _scores(queries, self.landmark_ids, self.landmarks), k
        )
        vectors, pivots = _pad_to_same_width(
            _to_matrix(queries["vector"]).astype(float), self.pivots
        )
        norms = np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
        min_distances = ((score_lower_bound - vectors @ pivots.T) / norms).min(axis=0)
        tolerance = 1e-9 * (1 + np.abs(min_distances) + np.linalg.norm(pivots, axis=1))
        return min_distances - tolerance


def _search_cells(
    query_groups: DataFrame, vectors: DataFrame, probes: DataFrame, k: int
) -> DataFrame:
    candidates = lookup_join(
        vectors, probes, ["cell"], spread_by=["row_no"], how="inner"
    )
    candidates = candidates.filter(col("distance") >= col("least_distance"))
    block = pmod(xxhash64("row_no"), "blocks")
    candidates = candidates.select("group", block.alias("block"), "vec_id", "vector")
    queries = query_groups.join(probes.select("group", "blocks").distinct(), "group")
    queries = queries.withColumn("block", explode(sequence(lit(0), col("blocks") - 1)))

    blocks = queries.groupBy("group", "block").cogroup(
        candidates.groupBy("group", "block")
    )
    hits = blocks.applyInArrow(
        lambda left, right: _top_k_in_block(left, right, k), _HITS_SCHEMA
    )
    rank = row_number().over(
        Window.partitionBy("query_no").orderBy(desc("score"), "vec_id")
    )
    ranked = hits.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.filter(col("rank") <= k)


def _top_k_in_block(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    candidates = candidates.sort_by("vec_id")
    ids = candidates["vec_id"].to_numpy()
    vectors = _to_matrix(candidates["vector"])
    hits = [np.empty((4, 0), np.int64)]
    for batch in queries.to_batches(_ROW_BATCH_SIZE):
        scores = _scores(batch, ids, vectors)
        query_idx, row_idx = np.nonzero(
            scores >= np.maximum(_kth_highest(scores, k), _NO_SCORE + 1)
        )
        row_idx = row_idx[np.lexsort((-scores[query_idx, row_idx], query_idx))]
        in_top_k = np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx) < k
        query_idx, row_idx = query_idx[in_top_k], row_idx[in_top_k]
        query_keys = [
            batch[name].to_numpy()[query_idx] for name in ("row_no", "vec_id")
        ]
        hits.append(np.array([*query_keys, ids[row_idx], scores[query_idx, row_idx]]))
    return pa.table(list(np.hstack(hits)), ["query_no", "query_id", "vec_id", "score"])


def _scores(
    queries: pa.RecordBatch, ids: np.ndarray, vectors: np.ndarray
) -> np.ndarray:
    """Return the exact [query, row] inner product matrix, with _NO_SCORE where the ids match."""
    query_vectors, vectors = _pad_to_same_width(_to_matrix(queries["vector"]), vectors)
    score_bound = int(np.abs(query_vectors).sum(axis=1).max(initial=0)) * int(
        np.abs(vectors).max(initial=0)
    )
    exact_dtype = float if score_bound < 2**53 else np.int64
    scores = (query_vectors.astype(exact_dtype) @ vectors.T.astype(exact_dtype)).astype(
        np.int64
    )
    scores[queries["vec_id"].to_numpy()[:, None] == ids] = _NO_SCORE
    return scores


def _kth_highest(scores: np.ndarray, k: int) -> np.ndarray:
    if scores.shape[1] < k:
        return np.full((len(scores), 1), _NO_SCORE)
    return np.partition(scores, -k, axis=1)[:, [-k]]


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=1)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix


def _pad_to_same_width(*matrices: np.ndarray) -> list[np.ndarray]:
    width = max(matrix.shape[1] for matrix in matrices)
    return [
        np.pad(matrix, ((0, 0), (0, width - matrix.shape[1]))) for matrix in matrices
    ]
