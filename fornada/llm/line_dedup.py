"""Corpus-wide removal of exact and near-duplicate lines.

Lines that share a MinHash band are candidates. They are verified by exact Jaccard similarity and
grouped into connected components with union-find. Only the first line of each component is kept.

Bands are neither capped nor expanded into all pairs. Identical lines collapse into one node. Each
node is compared with its band's leader, which connects the variants of a common line in linear
time. Nodes outside the leader's component are then compared with the whole band, in tiles of
bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from statistics import mode

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_remove,
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    floor,
    greatest,
    inline,
    least,
    length,
    lit,
    max_by,
    monotonically_increasing_id,
    octet_length,
    pmod,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from fornada.llm.corpus import (
    WORD_PATTERN,
    join_doc_results,
    make_text_udf,
    doc_join_key,
    text_bytes,
    unpack_doc,
    run_staged,
)
from fornada.llm.marks import FingerprintBatch, find_repeated_fingerprints
from fornada.llm.minhash import LineSimilarity
from fornada.llm.union_find import find_roots, with_root
from fornada.operators.frames import let, select_with_pushdown_barrier
from fornada.operators.joins import lookup_join
from fornada.storage.scratch import stage

# Per-line overhead added to the byte length when sizing tiles.
_LINE_OVERHEAD_BYTES = 128


def remove_duplicate_lines_with_stats(
    docs: DataFrame,
    similarity: LineSimilarity = LineSimilarity(),
    *,
    tile_bytes: int = 1 << 19,
) -> DataFrame:
    """Remove duplicate lines from `text` and add `n_lines` and `removed_lines`, keeping all rows.

    Lines are split on \\n and numbered from 0. Only surrounding whitespace is stripped before
    comparison. The line with the lowest document id (nulls last), then the lowest line number, is
    kept. `tile_bytes` limits how much text a task compares at once and does not affect the result.

    Blank lines are always kept. A null text stays null and has no lines; a text with all its lines
    removed becomes empty. Rows with the same id and text count as one document and get the same
    result. Existing columns with the same names as the output columns are replaced.
    """
    duplicates = run_staged(
        docs.sparkSession, lambda: _find_duplicate_lines(docs, similarity, tile_bytes)
    )
    return unpack_doc(
        join_doc_results(docs, duplicates),
        text=_deduplicated_text(),
        n_lines=_count_lines("doc.text"),
        removed_lines=coalesce("removed", array()),
    )


def remove_duplicate_lines(
    docs: DataFrame,
    similarity: LineSimilarity = LineSimilarity(),
    *,
    tile_bytes: int = 1 << 19,
) -> DataFrame:
    """Remove duplicate lines and drop rows that lose all their words, without adding columns.

    See `remove_duplicate_lines_with_stats` for the matching rules.
    """
    duplicates = run_staged(
        docs.sparkSession, lambda: _find_duplicate_lines(docs, similarity, tile_bytes)
    )
    rows = select_with_pushdown_barrier(
        join_doc_results(docs, duplicates),
        "doc",
        "removed",
        _deduplicated_text().alias("text"),
    )
    retained_rows = rows.filter(
        col("removed").isNull() | col("text").rlike(WORD_PATTERN)
    )
    return unpack_doc(retained_rows, text=col("text"))


def _count_lines(text_col: str) -> Column:
    n_newlines = octet_length(text_col) - octet_length(replace(text_col, lit("\n")))
    return zeroifnull(n_newlines + 1).cast("bigint")


def _deduplicated_text() -> Column:
    def join_retained_lines(lines: Column) -> Column:
        retained_indices = array_except(sequence(lit(0), size(lines) - 1), "removed")
        return array_join(transform(retained_indices, lambda index: lines[index]), "\n")

    deduplicated = let(split("doc.text", "\n"), join_retained_lines)
    return when(col("removed").isNull(), col("doc.text")).otherwise(deduplicated)


def _find_duplicate_lines(
    docs: DataFrame, similarity: LineSimilarity, tile_bytes: int
) -> DataFrame:
    """Return each `row` that has lines to remove, with their line numbers in `removed`."""
    candidates = stage(_find_candidate_lines(docs, similarity), "suspects")
    nodes = stage(_distinct_lines(candidates, similarity), "lines")
    followers = stage(_find_band_followers(nodes), "followers")
    pairs = stage(followers.select("node", "leader").distinct(), "pairs")
    roots = find_roots(_verified(pairs, nodes, similarity))
    tiles = _assign_tiles(followers, roots, tile_bytes)
    roots = find_roots(_find_links_in_tiles(tiles, nodes, similarity).union(roots))

    components = with_root(nodes.select("node", "first"), roots).groupBy("root")
    first_occurrences = components.agg(F.min("first").alias("first")).select("first.*")
    duplicates = candidates.join(first_occurrences, ["row", "line_no"], "left_anti")
    return duplicates.groupBy("row").agg(
        sort_array(collect_set("line_no")).alias("removed")
    )


def _find_candidate_lines(docs: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Return the `row`, `line_no` and `line` of every line that shares a band with another."""
    texts = docs.select("doc_id", "text", doc_join_key())
    estimated_count = _count_lines("text") * similarity.bands
    repeated_bands = find_repeated_fingerprints(
        texts, partial(_band_fingerprints, similarity), estimated_count
    )
    line_numbers = (
        repeated_bands.distinct()
        .groupBy("row_key")
        .agg(collect_list("note").alias("line_no"))
    )

    def extract_lines(text_batch: list[bytes], line_indices: pa.Array) -> Sequence:
        lines_and_indices = zip(
            (text.split(b"\n") for text in text_batch), line_indices.to_pylist()
        )
        return (
            [
                [lines[n].strip() for n in indices if n < len(lines)]
                for lines, indices in lines_and_indices
            ],
        )

    rows = join_doc_results(texts, stage(line_numbers, "numbers"), "inner")
    rows = rows.withColumn("line_no", sort_array("line_no"))
    extracted = make_text_udf(extract_lines, "line array<binary>")(
        text_bytes("doc.text"), "line_no"
    )
    rows = rows.select("doc.row", "line_no", extracted["line"].alias("line"))
    return rows.select("row", inline(arrays_zip("line_no", "line"))).filter(
        length("line") > 0
    )


def _distinct_lines(candidates: DataFrame, similarity: LineSimilarity) -> DataFrame:
    def compute_band_keys(lines: list[bytes]) -> Sequence:
        return (list(similarity.band_keys(_decode_lines(lines)).view(np.int64)),)

    lines = candidates.groupBy("line").agg(
        F.min(struct("row", "line_no")).alias("first"), count("*").alias("copies")
    )
    bands = make_text_udf(compute_band_keys, "bands array<bigint>")("line")["bands"]
    lines = lines.withColumns({"size": length("line"), "bands": bands})
    return lines.withColumn("node", monotonically_increasing_id())


def _find_band_followers(nodes: DataFrame) -> DataFrame:
    """Pair the `leader` (most frequent line) of each `band` with every other `node` in it."""
    # The hash fraction breaks ties consistently across bands.
    priority = (col("copies") + xxhash64("node") / 2.0**64).alias("standing")
    postings = nodes.select("node", "size", priority, explode("bands").alias("band"))
    bands = postings.groupBy("band").agg(
        max_by("node", "standing").alias("leader"), count("*").alias("members")
    )
    shared_bands = bands.filter(col("members") > 1)
    leader_pairs = lookup_join(
        postings.drop("standing"),
        shared_bands,
        ["band"],
        spread_by=["node"],
        how="inner",
    )
    return leader_pairs.filter(col("node") != col("leader"))


def _verified(
    pairs: DataFrame, nodes: DataFrame, similarity: LineSimilarity
) -> DataFrame:
    def compare_lines(lines: list[bytes], leader_lines: pa.Array) -> Sequence:
        sets = (
            similarity.shingles(_decode_lines(side))
            for side in (lines, leader_lines.to_pylist())
        )
        return (list(map(similarity.holds, *sets)),)

    lines = nodes.select("node", "line")
    leaders = lines.toDF("leader", "other")
    rows = pairs.join(lines, "node")
    rows = lookup_join(rows, leaders, ["leader"], spread_by=["node"], sample_from=pairs)
    is_similar = make_text_udf(compare_lines, "similar boolean")("line", "other")[
        "similar"
    ]
    return rows.filter(is_similar).select(
        col("node").alias("a"), col("leader").alias("b")
    )


def _assign_tiles(followers: DataFrame, roots: DataFrame, tile_bytes: int) -> DataFrame:
    """Assign a band's followers to tiles (`band`, `low`, `high`) if they span several components.

    A tile is a pair of blocks. Nodes outside the leader's component get the lowest block numbers.
    Blocks inside that component are already connected, so they are never paired with each other.
    Pairs within a block are compared in any tile that contains the block.
    """
    rows = with_root(
        followers.filter(col("members") > 2), roots, "leader", "centre", "node"
    )
    rows = with_root(rows, roots).withColumn("outside", col("root") != col("centre"))
    rows = stage(rows.select("band", "node", "size", "root", "outside"), "sides")
    is_outside = col("outside")
    weight = least((col("size") + _LINE_OVERHEAD_BYTES) / tile_bytes, lit(1))
    bands = rows.groupBy("band").agg(
        ceil(F.sum(when(is_outside, weight).otherwise(0))).alias("outer"),
        (floor(F.sum(when(~is_outside, weight).otherwise(0))) + 1).alias("inner"),
        (F.min("root") != F.max("root")).alias("unsettled"),
    )
    rows = lookup_join(
        rows, bands.filter("unsettled"), ["band"], spread_by=["node"], how="inner"
    )
    n_outer = col("outer")
    n_inner = col("inner")
    node_hash = xxhash64("node")
    block = when(is_outside, pmod(node_hash, n_outer)).otherwise(
        n_outer + pmod(node_hash, n_inner)
    )
    target_blocks = sequence(
        lit(0), when(is_outside, n_outer + n_inner).otherwise(n_outer) - 1
    )
    rows = rows.withColumn("block", block)
    rows = rows.withColumn("to", explode(array_remove(target_blocks, col("block"))))
    return rows.withColumns(
        {"low": least("block", "to"), "high": greatest("block", "to")}
    )


def _find_links_in_tiles(
    tiles: DataFrame, nodes: DataFrame, similarity: LineSimilarity
) -> DataFrame:
    """Return only the links between roots needed to connect the similar lines in each tile."""

    def find_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = [
                pair
                for tile in batch[0]
                for pair in _iter_spanning_links(tile.values, similarity)
            ]
            yield pa.record_batch(
                list(np.array(links, np.int64).reshape(-1, 2).T), ["a", "b"]
            )

    by_tile = tiles.join(nodes.select("node", "line"), "node").groupBy(
        "band", "low", "high"
    )
    members = collect_list(struct("root", "line")).alias("members")
    return (
        by_tile.agg(members)
        .select("members")
        .mapInArrow(find_links, "a bigint, b bigint")
    )


def _iter_spanning_links(
    members: pa.StructArray, similarity: LineSimilarity
) -> Iterator[tuple[int, int]]:
    roots, lines = (column.to_pylist() for column in members.flatten())
    roots = np.array(roots)
    # Every cross-component pair has a line outside the tile's largest component, so query only those.
    query_indices = np.flatnonzero(roots != mode(roots.tolist()))
    matches = similarity.matches(
        similarity.shingles(_decode_lines(lines)), query_indices
    )
    for index, similar in zip(query_indices, matches):
        root = roots[index]
        for other_root in set(roots[similar].tolist()) - {root}:
            roots[roots == other_root] = root
            yield root, other_root


def _band_fingerprints(
    similarity: LineSimilarity, texts: list[bytes]
) -> FingerprintBatch:
    text_indices, line_numbers, lines = [], [], []
    for index, text in enumerate(texts):
        for line_no, line in enumerate(map(bytes.strip, text.split(b"\n"))):
            if line:
                text_indices.append(index)
                line_numbers.append(line_no)
                lines.append(line)
    keys = similarity.band_keys(_decode_lines(lines)).ravel()
    text_indices, line_numbers = np.repeat(
        np.array([text_indices, line_numbers], np.int64), similarity.bands, axis=1
    )
    return text_indices, keys, line_numbers


def _decode_lines(lines: list[bytes]) -> list[str]:
    return [line.decode(errors="replace") for line in lines]
