"""Distributed union-find: build a forest per bounded block of edges, then merge the forests."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from fornada.operators.components import connected_components
from fornada.operators.joins import lookup_join
from fornada.storage.scratch import stage


def find_roots(edges: DataFrame, edges_per_task: int = 1 << 20) -> DataFrame:
    """Map each non-root `node` to its `root`, the smallest node in its connected component.

    `edges` has bigint endpoint columns `a` and `b`. The per-block forests are fully
    path-compressed, so the star contraction that merges them has little work left.
    """

    def build_forests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches, edges_per_task):
            nodes, roots = union_links(block["a"].to_numpy(), block["b"].to_numpy())
            yield pa.record_batch({"node": nodes, "root": roots})

    edges = stage(edges.select("a", "b"), "links")
    n_tasks = max(1, math.ceil(edges.count() / edges_per_task))
    forests = edges.coalesce(n_tasks).mapInArrow(
        build_forests, "node bigint, root bigint"
    )
    if n_tasks > 1:
        merged = connected_components(forests).filter(col("node") != col("component"))
        forests = merged.select("node", col("component").alias("root"))
    return stage(forests, "roots")


def with_root(
    df: DataFrame,
    roots: DataFrame,
    node_col: str = "node",
    root_col: str = "root",
    salt_col: str = "",
) -> DataFrame:
    """Add each node's root, defaulting to the node itself.

    If the join key may be skewed, set `salt_col` to a column that varies among one node's rows.
    """
    roots = roots.toDF(node_col, root_col)
    if salt_col:
        df = lookup_join(df, roots, [node_col], spread_by=[salt_col])
    else:
        df = df.join(roots, node_col, "left")
    return df.withColumn(root_col, coalesce(root_col, node_col))


def union_links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Union edges `a[i]`-`b[i]` and return the non-root nodes and their roots (component minima)."""
    nodes, endpoints = np.unique(np.concatenate([a, b]), return_inverse=True)
    parent = np.arange(len(nodes))
    endpoints = endpoints.reshape(2, -1)
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_non_root = nodes[parent] != nodes
    return nodes[is_non_root], nodes[parent[is_non_root]]


def _blocks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= size:
            yield pa.Table.from_batches(buffer)
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)
