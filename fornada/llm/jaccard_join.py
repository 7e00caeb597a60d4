"""Exact Jaccard similarity self-join on word shingles, using grouped prefix filtering.

With shingles sorted by ascending frequency, two similar sets must share a shingle in their
prefixes. Sets with the same size and prefix have identical filter results, so they are grouped.
Filters run on pairs of groups, and only the remaining pairs are expanded into member pairs and
verified. See Bouros, Ge and Mamoulis, "Spatio-textual similarity joins" (2012), and for the
positional filter Xiao et al., "Efficient similarity joins for near duplicate detection" (2008).

Shingles are compared by 64-bit fingerprints. Identical sets are deduplicated up front, so exact
duplicates never generate candidate pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_intersect,
    ceil,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    greatest,
    inline,
    least,
    lit,
    md5,
    min_by,
    monotonically_increasing_id,
    pmod,
    row_number,
    size,
    sort_array,
    struct,
    to_json,
    unhex,
    xxhash64,
    zeroifnull,
)

from fornada.llm.corpus import (
    join_doc_results,
    make_text_udf,
    approx_word_count,
    doc_join_key,
    text_bytes,
    unpack_doc,
    run_staged,
)
from fornada.llm.marks import FingerprintBatch, find_repeated_fingerprints
from fornada.llm.union_find import find_roots, with_root
from fornada.llm.words import Words, run_indices, shingle_sets
from fornada.operators.joins import lookup_join
from fornada.storage.scratch import stage

# Tile and batch sizes for link counting. None of these affects the result.
_TILE_SETS = 512
_SHINGLES_PER_TILE = 1 << 19
_SHINGLE_BATCH_SIZE = 1 << 12


def find_similarity_components(
    docs: DataFrame, *, words: int = 5, percent: int = 75
) -> DataFrame:
    """Group near-duplicate documents into connected components.

    Returns one row per input row: `doc_id`, `n_shingles`, `component_id`, `component_size` and
    `n_links`.

    A document's shingle set holds its distinct n-grams of `words` words, with A-Z lowercased. A
    shorter text is a single shingle. Two documents are linked if their Jaccard similarity is at
    least `percent` percent. `component_id` is the lowest id in the component. `n_links` counts the
    other rows directly linked to a row, including its exact duplicates.

    A text that is null or has no words has an empty set and no links. Repeated rows are treated
    like any other duplicates. `component_id` is null only if every id in the component is null.
    Other input columns are ignored.
    """
    rows = run_staged(
        docs.sparkSession, lambda: _PrefixJoin(docs, words, percent).linked_rows()
    )
    component_id = col("first.doc_id").alias("component_id")
    return rows.select(
        "row.doc_id", "n_shingles", component_id, "component_size", "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame, *, words: int = 5, percent: int = 75
) -> DataFrame:
    """Keep the row with the lowest id in each component, with all its columns.

    See `find_similarity_components`. If several rows have that id, one is kept deterministically.
    """
    rows = run_staged(
        docs.sparkSession, lambda: _PrefixJoin(docs, words, percent).components()
    )
    first_rows = rows.filter(col("row") == col("first")).groupBy("row")
    representatives = stage(
        first_rows.agg((count_if(col("n_shingles") > 0) > 1).alias("repeated")), "kept"
    )
    unique_keys = representatives.filter(~col("repeated"))
    duplicate_keys = representatives.filter("repeated")
    result = join_doc_results(docs, unique_keys, "inner").select("doc")
    if not duplicate_keys.isEmpty():
        canonical_doc = min_by("doc", to_json("doc")).alias("doc")
        duplicate_groups = join_doc_results(docs, duplicate_keys, "inner").groupBy(
            "row"
        )
        result = result.union(duplicate_groups.agg(canonical_doc).select("doc"))
    return unpack_doc(result)


def find_similar_pairs(
    docs: DataFrame, *, words: int = 5, percent: int = 75
) -> DataFrame:
    """Return `doc_id`, `other_id` and `jaccard` for every similar pair of distinct shingle sets.

    Each set is identified by its lowest id. A cluster of n near duplicates has up to n * n / 2
    pairs, so use `find_similarity_components` unless the pairs themselves are needed.
    """
    return run_staged(
        docs.sparkSession, lambda: _PrefixJoin(docs, words, percent).all_links()
    )


class _PrefixJoin:
    """A prefix-filtered self-join and its staged tables. Each `node` is a distinct shingle set."""

    def __init__(self, docs: DataFrame, words: int, percent: int):
        if words < 1 or not 0 < percent <= 100:
            raise ValueError("words must be positive and percent between 1 and 100")
        self._percent = percent
        self._rows = stage(_shingle_documents(docs, words, percent), "shingled")
        self._sets = stage(_deduplicate_sets(self._rows), "sets")
        self._prefixes = stage(_prefixes(self._sets, percent), "prefixes")

    def components(self) -> DataFrame:
        """Return each `row` with the `first` row of its component."""
        return self._placed(self._rooted_sets())

    def linked_rows(self) -> DataFrame:
        """Return the result of `components` with each row's `n_links` added."""
        sets = self._rooted_sets()
        n_links = zeroifnull("linked") + col("copies") - 1
        sets_with_counts = sets.join(
            self._link_counts(sets), "node", "left"
        ).withColumn("n_links", n_links)
        return self._placed(stage(sets_with_counts, "counted"), "n_links")

    def _rooted_sets(self) -> DataFrame:
        """Return each set with the `root` of its component.

        Each set is first compared with a few likely matches, which connects a cluster of near
        duplicates in linear time. The full join then skips pairs that are already connected.
        """
        roots = find_roots(self._verified(self._likely_pairs()))
        remaining_links = self._verified(
            self._open_pairs(with_root(self._prefixes, roots))
        )
        roots = find_roots(remaining_links.select("a", "b").union(roots))

        sets = with_root(self._sets.select("node", "set_key", "first", "copies"), roots)
        return stage(sets, "rooted")

    def _placed(self, sets: DataFrame, *count_cols: str) -> DataFrame:
        """Join each row to its component and its set's `count_cols` (0 if it cannot be linked)."""
        components = sets.groupBy("root").agg(
            F.min("first").alias("first"), F.sum("copies").alias("component_size")
        )
        sets = sets.select("set_key", "root", *count_cols)
        set_components = lookup_join(sets, components, ["root"], spread_by=["set_key"])
        rows = self._rows.select("row", "n_shingles", "set_key")
        is_candidate = col("set_key").isNotNull()
        assigned = lookup_join(
            rows.filter(is_candidate), set_components, ["set_key"], spread_by=["row"]
        )
        singletons = rows.filter(~is_candidate).select(
            "row", "n_shingles", "row", lit(1)
        )
        singletons = singletons.withColumns({name: lit(0) for name in count_cols})
        return assigned.select(
            "row", "n_shingles", "first", "component_size", *count_cols
        ).union(singletons)

    def _link_counts(self, sets: DataFrame) -> DataFrame:
        """Count the rows of other sets `linked` to each `node` in a multi-node component.

        Links never cross components, so each component is split into tiles that are compared
        pairwise. Besides its own tile, a set is only compared with tiles that share one of its
        prefix shingles. Pairs are counted within each task and never shuffled.
        """
        n_nodes = F.count("*")
        n_tiles = ceil(
            greatest(n_nodes / _TILE_SETS, F.sum("size") / _SHINGLES_PER_TILE)
        )
        sets = sets.select("node", "root").join(
            self._sets.select("node", "size"), "node"
        )
        tile_counts = sets.groupBy("root").agg(
            n_nodes.alias("nodes"), n_tiles.alias("tiles")
        )
        sets = lookup_join(
            sets,
            tile_counts.filter("nodes > 1"),
            ["root"],
            spread_by=["node"],
            how="inner",
        )
        tile = pmod(xxhash64("node"), "tiles").alias("tile")
        tiled = stage(sets.select("node", "root", "tiles", tile), "tiled")

        postings = _build_prefix_postings(
            stage(self._prefixes.join(tiled.filter("tiles > 1"), "node"))
        )
        join_keys = ["root", "shingle"]
        node_cols = ["node", "root", "tile"]
        shingle_tiles = postings.select(
            *join_keys, col("tile").alias("other_tile")
        ).distinct()
        assignments = lookup_join(
            postings, shingle_tiles, join_keys, spread_by=["node"], how="inner"
        )
        assignments = (
            assignments.select(*node_cols, "other_tile")
            .union(tiled.select(*node_cols, "tile"))
            .distinct()
        )
        tile_cols = ["tile", "other_tile"]
        assignments = assignments.withColumns(
            {"low": least(*tile_cols), "high": greatest(*tile_cols)}
        )
        assigned_sets = assignments.join(
            self._sets.select("node", "copies", "shingles"), "node"
        )
        percent = self._percent
        counts = assigned_sets.groupBy("root", "low", "high").applyInArrow(
            lambda tile_pair: _count_links(tile_pair, percent),
            "node bigint, linked bigint",
        )
        return counts.groupBy("node").agg(F.sum("linked").alias("linked"))

    def all_links(self) -> DataFrame:
        links = self._verified(
            self._open_pairs(self._prefixes.withColumn("root", col("node")))
        )
        return links.select(
            least("set_a.first", "set_b.first")["doc_id"].alias("doc_id"),
            greatest("set_a.first", "set_b.first")["doc_id"].alias("other_id"),
            (col("common") / col("either")).alias("jaccard"),
        )

    def _likely_pairs(self) -> DataFrame:
        """Pair each set with its group's `head`, and each head with its prefix shingles' leaders.

        A shingle's `leader` is the head with the fewest unique shingles, which is typically the
        original in a cluster of edited copies.
        """
        groups = stage(_group_members(self._prefixes, "group"), "groups")
        heads = groups.select("group", "head")
        members = lookup_join(self._prefixes, heads, ["group"], spread_by=["node"])

        postings = _build_prefix_postings(
            groups.withColumn("own", col("prefix")[0]["position"])
        )
        leaders = postings.groupBy("shingle").agg(
            F.min(struct("own", "head", "size", "room")).alias("leader"),
            F.count("*").alias("n"),
        )
        shared_shingles = leaders.filter(col("n") > 1)
        leader_pairs = lookup_join(
            postings, shared_shingles, ["shingle"], spread_by=["head"], how="inner"
        )
        leader_pairs = leader_pairs.filter(
            self._may_reach("leader.size", "leader.room")
        )
        pairs = members.select("node", "head").union(
            leader_pairs.select("head", "leader.head")
        )
        return pairs.toDF("a", "b").filter(col("a") != col("b")).distinct()

    def _open_pairs(self, members: DataFrame) -> DataFrame:
        """Return all set pairs with different roots that pass the prefix and positional filters.

        The smaller set of each pair is indexed, using a shorter prefix. Each posting is first
        joined to per-root summaries for its shingle, and then to the postings of the roots that
        pass. Postings with the same root are never joined.
        """
        members = stage(members, "members")
        postings = _build_prefix_postings(
            stage(_group_members(members, "group", "root"), "groups")
        )
        index = postings.filter(self._may_reach("size", "room")).withColumnsRenamed(
            {
                name: f"other_{name}"
                for name in ("group", "root", "head", "size", "room")
            }
        )
        summaries = index.groupBy("shingle", "other_root").agg(
            F.min("other_size").alias("least_size"),
            F.max("other_room").alias("most_room"),
        )
        probes = lookup_join(
            postings, summaries, ["shingle"], spread_by=["head"], how="inner"
        ).filter(
            (col("root") != col("other_root"))
            & (col("least_size") <= col("size"))
            & self._may_reach("least_size", "most_room")
        )
        join_keys = ["shingle", "other_root"]
        candidates = lookup_join(
            index, probes, join_keys, spread_by=["other_head"], how="inner"
        )
        is_smaller = array("other_size", "other_root") < array("size", "root")
        candidates = candidates.filter(
            is_smaller & self._may_reach("other_size", "other_room")
        )
        group_pairs = candidates.select(
            "group", "root", "other_group", "other_root"
        ).distinct()

        left = members.select("group", "root", col("node").alias("a"))
        right = left.toDF("other_group", "other_root", "b")
        left_expanded = lookup_join(
            left, group_pairs, ["group", "root"], spread_by=["a"], how="inner"
        )
        return left_expanded.join(right, ["other_group", "other_root"]).select("a", "b")

    def _may_reach(self, other_size_col: str, other_remaining_col: str) -> Column:
        """Check whether two sets can meet the threshold if this is their first shared shingle."""
        max_overlap = least("room", other_remaining_col)
        total_size = col("size") + col(other_size_col)
        return max_overlap * 100 >= (total_size - max_overlap) * self._percent

    def _verified(self, pairs: DataFrame) -> DataFrame:
        rows = pairs = stage(pairs, "pairs")
        for side, other_side in ("ab", "ba"):
            set_struct = struct("first", "size", "shingles").alias(f"set_{side}")
            sets = self._sets.select(col("node").alias(side), set_struct)
            rows = lookup_join(
                rows,
                sets,
                [side],
                spread_by=[other_side],
                how="inner",
                sample_from=pairs,
            )
        overlap = size(array_intersect("set_a.shingles", "set_b.shingles")).cast(
            "bigint"
        )
        total_size = col("set_a.size") + col("set_b.size")
        links = rows.filter(
            overlap * (100 + self._percent) >= total_size * self._percent
        )
        return links.withColumns({"common": overlap, "either": total_size - overlap})


def _shingle_documents(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Return each `row` with `n_shingles` and its set, or a null set if its prefix is unshared."""
    texts = docs.select("doc_id", "text", doc_join_key())
    repeated_shingles = find_repeated_fingerprints(
        texts, partial(_shingle_fingerprints, words), approx_word_count()
    )
    shared_counts = stage(
        repeated_shingles.groupBy("row_key").agg(F.count("*").alias("n_shared")),
        "shared",
    )

    def build_shingle_sets(text_batch: list[bytes], n_shared) -> Sequence:
        sets = _word_shingles(text_batch, words)
        candidate_sets = [
            shingles if 0 < len(shingles) * percent <= count * 100 else None
            for shingles, count in zip(sets, n_shared.to_pylist())
        ]
        keys = [
            None if shingles is None else hashlib.sha256(shingles).digest()[:16]
            for shingles in candidate_sets
        ]
        return [len(shingles) for shingles in sets], keys, candidate_sets

    shingle_udf = make_text_udf(
        build_shingle_sets, "n_shingles bigint, set_key binary, shingles array<bigint>"
    )
    shingle_info = shingle_udf(text_bytes("doc.text"), zeroifnull("n_shared")).alias(
        "found"
    )
    return (
        join_doc_results(texts, shared_counts)
        .select("doc.row", shingle_info)
        .select("row", "found.*")
    )


def _deduplicate_sets(rows: DataFrame) -> DataFrame:
    by_set = rows.filter(col("set_key").isNotNull()).groupBy("set_key")
    sets = by_set.agg(
        F.min("row").alias("first"),
        F.count("*").alias("copies"),
        any_value("n_shingles").alias("size"),
        any_value("shingles").alias("shingles"),
    )
    return sets.withColumn("node", monotonically_increasing_id())


def _prefixes(sets: DataFrame, percent: int) -> DataFrame:
    """Compute each set's `prefix` and `group`.

    Shingles unique to one set sort first and cannot match. They are dropped and only offset the
    positions of the rest, so sets that differ only in their values fall into the same group.
    """
    shingles = sets.select("node", "size", explode("shingles").alias("shingle"))
    counts = shingles.groupBy("shingle").count().filter(col("count") > 1)
    shared_shingles = lookup_join(
        shingles, counts, ["shingle"], spread_by=["node"], how="inner"
    )
    frequency_window = Window.partitionBy("node").orderBy(
        desc("count"), desc("shingle")
    )
    ranked = shared_shingles.withColumn(
        "room", row_number().over(frequency_window).cast("bigint")
    )
    prefix_shingles = ranked.filter(col("room") * 100 >= col("size") * percent)
    entry = struct((col("size") - col("room")).alias("position"), "shingle")
    by_set = prefix_shingles.groupBy("node", "size")
    prefixes = by_set.agg(sort_array(collect_list(entry)).alias("prefix"))
    return prefixes.withColumn(
        "group", unhex(md5(struct("size", "prefix").cast("string")))
    )


def _group_members(members: DataFrame, *key: str) -> DataFrame:
    shared_cols = [any_value(name).alias(name) for name in ("size", "prefix")]
    return members.groupBy(*key).agg(F.min("node").alias("head"), *shared_cols)


def _build_prefix_postings(groups: DataFrame) -> DataFrame:
    """Explode to one row per prefix shingle. `room` counts the set's shingles from this one on."""
    rows = groups.select("*", inline("prefix"))
    return rows.withColumn("room", col("size") - col("position")).drop(
        "prefix", "position"
    )


def _count_links(tile_pair: pa.Table, percent: int) -> pa.Table:
    """Count each set's links to the other tile (its own if `low == high`), weighted by `copies`."""
    nodes, copies, tile, low, high = (
        tile_pair[name].to_numpy() for name in ("node", "copies", "tile", "low", "high")
    )
    left = np.flatnonzero(tile == low)
    right = np.flatnonzero(tile == high)
    sets = tile_pair["shingles"].combine_chunks()
    sizes = sets.value_lengths().to_numpy().astype(np.int64)
    _, shingle_ids, counts = np.unique(
        sets.flatten().to_numpy(), return_inverse=True, return_counts=True
    )
    is_shared = counts[shingle_ids] > 1
    n_shared = np.count_nonzero(counts > 1)
    row_indices = run_indices(sizes)[is_shared]
    col_indices = (np.cumsum(counts > 1) - 1)[shingle_ids[is_shared]]

    overlap = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, n_shared, _SHINGLE_BATCH_SIZE):
        incidence = np.zeros(
            (len(nodes), min(_SHINGLE_BATCH_SIZE, n_shared - start)), np.float32
        )
        in_batch = (col_indices >= start) & (col_indices < start + _SHINGLE_BATCH_SIZE)
        incidence[row_indices[in_batch], col_indices[in_batch] - start] = 1
        overlap += (incidence[left] @ incidence[right].T).astype(np.int64)
    links = overlap * (100 + percent) >= (sizes[left, None] + sizes[right]) * percent
    links &= left[:, None] != right
    link_counts = np.zeros(len(nodes), np.int64)
    link_counts[left], link_counts[right] = links @ copies[right], copies[left] @ links
    return pa.table({"node": nodes, "linked": link_counts})


def _shingle_fingerprints(width: int, texts: list[bytes]) -> FingerprintBatch:
    sets = _word_shingles(texts, width)
    text_indices = run_indices([len(shingles) for shingles in sets])
    return (
        text_indices,
        np.concatenate(sets).view(np.uint64),
        np.zeros_like(text_indices),
    )


def _word_shingles(texts: list[bytes], width: int) -> list[np.ndarray]:
    words = Words([text.lower() for text in texts])
    return shingle_sets(words.fingerprints(), words.counts, width)
