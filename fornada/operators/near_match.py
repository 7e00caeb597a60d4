"""Fuzzy matching within edit distance 1, using equi-joins with no false negatives.

Two distinct strings are one edit apart if and only if deleting one code point from the longer
gives the shorter, or deleting the same position from both makes them equal. Each string therefore
gets signatures of the form (digest after deletion, deleted position), which serve as join keys.

A digest is the XOR of a 128-bit hash per (position, code point), following Zobrist (1970). Running
XORs then give the digests of all deletions in time linear in the string's length.

Signatures are many times larger than their string, so candidates are first filtered by blocking
keys. One edit leaves three of a candidate's four segments unchanged, so signatures are generated
only for candidates that share three segments with a query string.
"""

from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    concat,
    explode,
    floor,
    left,
    lit,
    monotonically_increasing_id,
    posexplode,
    right,
    split,
    struct,
    xxhash64,
)

from fornada.operators.joins import lookup_join
from fornada.session import shuffle_partitions
from fornada.storage.scratch import stage

_NOTHING_DELETED = -1
_PARTS = 4


def nearest_within_one_edit(texts: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return the nearest candidate's `id` and `distance` for each distinct `text` with a match.

    `texts` has a column `text`; `candidates` has `text` and a unique `id`. Ties are broken by
    lowest id. Null and empty strings never match.
    """
    is_non_empty = col("text") != ""
    unique_candidates = stage(
        candidates.filter(is_non_empty).groupBy("text").agg(F.min("id").alias("id")),
        "known",
    )
    queries = (
        texts.select("text")
        .filter(is_non_empty)
        .distinct()
        .join(unique_candidates, "text", "left")
    )
    queries = stage(
        queries.withColumn("handle", monotonically_increasing_id()), "asked"
    )
    exact_matches = queries.filter(col("id").isNotNull()).select(
        "text", "id", lit(0).alias("distance")
    )
    unmatched = queries.filter(col("id").isNull()).drop("id")

    pos = col("position")
    no_deletion = lit(_NOTHING_DELETED)
    similar = stage(_filter_by_blocking_keys(unique_candidates, unmatched), "similar")
    candidate_signatures = _signatures(
        similar, "id", each=[("shortened", pos)], once=("whole", no_deletion)
    )
    substitution = ("shortened", pos)
    insertion = ("shortened", no_deletion)
    deletion = ("whole", pos + 1)
    query_signatures = _signatures(
        unmatched,
        "handle",
        each=[substitution, insertion, deletion],
        once=("whole", pos),
    )

    min_ids = candidate_signatures.groupBy("signature").agg(F.min("id").alias("id"))
    near_matches = (
        query_signatures.join(min_ids, "signature")
        .groupBy("handle")
        .agg(F.min("id").alias("id"))
    )
    return exact_matches.union(
        near_matches.join(unmatched, "handle").select("text", "id", lit(1))
    )


def _filter_by_blocking_keys(candidates: DataFrame, queries: DataFrame) -> DataFrame:
    """Keep candidates that differ from some query string in at most one segment."""
    blocking_keys = concat(
        *(_blocking_keys(F.length("text") + delta) for delta in (-1, 0, 1))
    )
    query_keys = stage(
        queries.select(explode(blocking_keys).alias("outline")).distinct(), "outlines"
    )
    candidate_keys = candidates.select(
        "id", explode(_blocking_keys(F.length("text"))).alias("outline")
    )
    matched = lookup_join(
        candidate_keys, query_keys, ["outline"], spread_by=["id"], how="left_semi"
    )
    return candidates.join(matched, "id", "left_semi")


def _blocking_keys(length: Column) -> Column:
    """Hash the prefix and suffix around each segment, for a candidate of the given `length`."""
    bounds = [
        floor(length / _PARTS * segment).cast("int") for segment in range(_PARTS + 1)
    ]
    return array(
        *(
            xxhash64(length, left("text", start), right("text", length - end))
            for start, end in pairwise(bounds)
        )
    )


def _signatures(
    texts: DataFrame, key: str, each: list[tuple[str, Column]], once: tuple[str, Column]
) -> DataFrame:
    """Return one row per `signature`: `each` at every position, and `once` at the first only."""
    characters = texts.repartition(shuffle_partitions(texts.sparkSession), key).select(
        key, posexplode(split("text", "")).alias("position", "character")
    )
    full_digest, deletion_digest = zip(
        *(_digests(key, half) for half in ("low", "high"))
    )
    digests = characters.withColumns(
        {"whole": struct(*full_digest), "shortened": struct(*deletion_digest)}
    )
    signatures = [
        struct(f"{digest}.*", pos.alias("at")) for digest, pos in (*each, once)
    ]
    signature_array = F.slice(
        array(*signatures), 1, (col("position") == 0).cast("int") + len(each)
    )
    return digests.select(key, explode(signature_array).alias("signature"))


def _digests(key: str, half: str) -> tuple[Column, Column]:
    """Return one 64-bit half of the string's digest, with and without the current position."""
    char_hash = xxhash64(lit(half), "position", "character")
    shifted_hash = xxhash64(lit(half), col("position") - 1, "character")
    text_window = Window.partitionBy(key).orderBy("position")
    full_window = text_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    running_window = text_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    # Shift every code point left, undo the shift through the current one, then XOR that one out.
    prefix_correction = bit_xor(char_hash.bitwiseXOR(shifted_hash)).over(running_window)
    deletion_digest = (
        bit_xor(shifted_hash)
        .over(full_window)
        .bitwiseXOR(prefix_correction)
        .bitwiseXOR(char_hash)
    )
    return bit_xor(char_hash).over(full_window).alias(half), deletion_digest.alias(half)
