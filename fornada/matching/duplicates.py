"""Unsupervised record linkage of tax numbers (NIFs) that belong to the same person.

NIFs that share an email, phone or address are compared on their full names, word by word, so that
typos, initials and swapped or missing words still match. Pairs with the same shared contacts and
surname agreement form a stratum, which contains duplicates, relatives and unrelated people.

The given name distinguishes these. Pairs whose given names differ are different people, and random
pairs show how often given names match by chance. That gives the expected number of chance matches
in each stratum, and the excess matches are duplicates. As a result, a shared placeholder email is
no evidence, while a typo with three shared contacts is strong evidence, without hand-tuned weights.

Every pair that shares a contact is counted, but not every pair is materialised. NIFs with identical
names and shared contacts are deduplicated, with the lowest as their representative (`head`). Pairs
that share only high-frequency contacts are graded and counted in aggregate; see `crowds`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_size,
    bit_xor,
    broadcast,
    col,
    collect_list,
    collect_set,
    concat_ws,
    explode,
    greatest,
    least,
    length,
    levenshtein,
    lit,
    pmod,
    posexplode,
    regexp_extract,
    regexp_replace,
    shiftright,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from fornada.functions.text import full_name, match_key, plain_words
from fornada.matching.crowds import (
    CONTACT_KEY,
    OUTCOME_COLUMNS,
    ContactBlocks,
    contact_frequency_level,
)
from fornada.matching.identities import cluster_nifs
from fornada.matching.tiles import DIFFERENT, EQUAL, INITIAL, TYPO
from fornada.operators.frames import select_with_pushdown_barrier, union_all
from fornada.operators.joins import lookup_join
from fornada.plans.conform import cast_till_rows
from fornada.sources.catalog import Sources
from fornada.storage.scratch import stage

MIN_PROBABILITY = 0.9

_CONTACT_KINDS = ["email", "phone", "address"]
_STRATUM_COLUMNS = ["matched_on", "crowd", "surnames"]


def extract_contact_records(sources: Sources) -> DataFrame:
    """Union each NIF's name, email, phone, address and postal code, where known, from all sources."""
    name = full_name(col("first_name"), col("last_name")).alias("name")
    address_columns = ("address", "postal_code")
    shop_customers = sources["shop_customers"].select("nif", name, "email", "phone")
    addresses = sources["shop_addresses"].withColumnRenamed("customer_nif", "nif")
    addresses = lookup_join(
        addresses, shop_customers, ["nif"], spread_by=["id"], how="inner"
    )
    till_customers = cast_till_rows(sources["till_rows"]).select(
        "nif", "customer_name", "customer_email"
    )
    records = [
        shop_customers,
        addresses.select("nif", "name", *address_columns),
        sources["order_documents"].select("customer.*").drop("city"),
        till_customers.toDF("nif", "name", "email"),
        sources["master_customers"].select(
            "nif", name, "email", "phone", *address_columns
        ),
        sources["loyalty_cards"].select(
            "nif", "name", "email", "phone", *address_columns
        ),
    ]
    return union_all(records).filter(col("nif").isNotNull())


def link_people(
    records: DataFrame, min_probability: float = MIN_PROBABILITY, block_size: int = 40
) -> DataFrame:
    """Return each NIF with the person's lowest NIF, their NIF count, and this NIF's best match.

    `probability` and `matched_on` (the shared contacts) describe that match even if it was too weak
    to link, to support manual review. Both are null if the NIF has no candidate match.

    All NIFs that share a contact are compared. `block_size` only selects the strategy and does not
    affect the result: contacts shared by more NIFs are compared without materialising their pairs.
    """
    profiles = stage(
        _normalise_contacts(records.groupBy(*records.columns).count()), "profiles"
    )
    holders = stage(_get_contact_holders(profiles), "holders")
    members, representatives = _deduplicate_holders(holders)
    large_blocks = stage(members.filter(col("nifs") > block_size), "crowded")
    pairs = stage(
        _compare_candidate_pairs(
            members.filter(col("nifs") <= block_size), large_blocks
        ),
        "pairs",
    )
    contact_blocks = ContactBlocks(
        large_blocks, settled=pairs.select("nif", "other_nif")
    )
    counts = pairs.select(*OUTCOME_COLUMNS, "count").union(contact_blocks.counts())
    counts = counts.groupBy(*OUTCOME_COLUMNS).agg(F.sum("count").alias("count"))
    # At most a few thousand rows: seven contact combinations, a log-scale level and two name grades.
    probabilities = stage(
        _estimate_match_probabilities(counts, holders), "probabilities"
    )

    matches = pairs.select(
        explode(array("nif", "other_nif")).alias("head"), *OUTCOME_COLUMNS
    )
    matches = matches.union(contact_blocks.outcomes()).join(
        broadcast(probabilities), OUTCOME_COLUMNS
    )
    best = matches.groupBy("head").agg(
        F.max(struct("probability", "matched_on")).alias("best")
    )
    best = lookup_join(
        representatives,
        best.select("head", "best.*"),
        ["head"],
        spread_by=["nif"],
        how="inner",
    )
    best = stage(best, "best")
    # Deduplicated NIFs share all their representative's links, so one edge connects each of them.
    is_match = col("probability") >= min_probability
    accepted_outcomes = probabilities.filter(is_match)
    edges = pairs.join(broadcast(accepted_outcomes), OUTCOME_COLUMNS).select(
        "nif", "other_nif"
    )
    edges = edges.union(contact_blocks.links(accepted_outcomes)).union(
        best.filter(is_match).select("nif", "head")
    )
    people = cluster_nifs(profiles, edges).toDF("nif", "person_nif", "num_nifs")
    return people.join(best.drop("head"), "nif", "left")


def _normalise_contacts(records: DataFrame) -> DataFrame:
    """Normalise case, accents and spacing, and strip email tags, country codes and street types."""
    names = plain_words(col("name"))
    street = plain_words(col("address"))
    tokenised = select_with_pushdown_barrier(
        records, "*", names.alias("names"), street.alias("street")
    )
    email = regexp_replace(match_key(col("email")), r"\A([^+@]*+)\+[^@]*+", "$1")
    digits = regexp_replace(regexp_extract("phone", r"\d[\d .()-]*", 0), r"\D", "")
    postal_prefix = regexp_extract("postal_code", r"\d{4}", 0)
    address = concat_ws(" ", F.slice("street", 2, array_size("street")), postal_prefix)
    return tokenised.select(
        "nif",
        "names",
        "count",
        when(col("email").contains("@"), email).alias("email"),
        when(length(digits) >= 9, F.right(digits, lit(9))).alias("phone"),
        when(array_size("street") > 1, address).alias("address"),
    )


def _get_contact_holders(profiles: DataFrame) -> DataFrame:
    """Return one row per contact and NIF, with the name that NIF uses most with that contact."""
    named = profiles.filter(array_size("names") > 0)
    contacts = named.unpivot(
        ["nif", "names", "count"], _CONTACT_KINDS, *CONTACT_KEY
    ).dropna()
    name_counts = contacts.groupBy(*CONTACT_KEY, "nif", "names").agg(
        F.sum("count").alias("count")
    )
    most_frequent_name = F.max(struct("count", "names"))["names"]
    return name_counts.groupBy(*CONTACT_KEY, "nif").agg(
        most_frequent_name.alias("names")
    )


def _deduplicate_holders(holders: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the representatives for each shared contact, and a mapping from NIF to its `head`.

    Representative rows include their group size (`copies`) and the contact's NIF count (`nifs`).
    The mapping covers only NIFs with a shared contact.
    """
    sizes = (
        holders.groupBy(*CONTACT_KEY)
        .agg(F.count("*").alias("nifs"))
        .filter(col("nifs") > 1)
    )
    shared = stage(
        lookup_join(holders, sizes, CONTACT_KEY, spread_by=["nif"], how="inner"),
        "sharing",
    )
    hash_columns = ["low", "high"]
    hashes = [
        bit_xor(xxhash64(lit(c), *CONTACT_KEY, "names")).alias(c) for c in hash_columns
    ]
    digests = stage(shared.groupBy("nif").agg(*hashes), "digests")
    groups = digests.groupBy(*hash_columns).agg(
        F.min("nif").alias("head"), F.count("*").alias("copies")
    )
    mapping = lookup_join(
        digests, groups, hash_columns, spread_by=["nif"], how="inner"
    ).select("nif", "head")
    members = shared.join(groups.select(col("head").alias("nif"), "copies"), "nif")
    return stage(members, "members"), mapping


def _compare_candidate_pairs(
    small_blocks: DataFrame, large_blocks: DataFrame
) -> DataFrame:
    """Return pairs of representatives with their stratum, `given` grade and `count` of NIF pairs.

    A self-pair accounts for the pairs within a representative's own group. Pairs of distinct
    representatives that share only high-frequency contacts are excluded.
    """
    holder = struct("nif", "names", "copies")
    pair_key = [col("a.nif").alias("nif"), col("b.nif").alias("other_nif")]
    count = _count_pairs(col("a.copies"), col("b.copies"), col("a.nif") == col("b.nif"))
    blocks = small_blocks.groupBy(*CONTACT_KEY, "nifs").agg(
        sort_array(collect_list(holder)).alias("block")
    )
    exploded = blocks.select("*", posexplode("block").alias("before", "b"))
    prefix = F.slice("block", 1, col("before") + 1)
    small_block_pairs = stage(
        exploded.select("kind", "nifs", explode(prefix).alias("a"), "b").filter(
            count > 0
        )
    )

    self_pairs = large_blocks.filter(col("copies") > 1).select("nif", "nif")
    candidates = stage(
        small_block_pairs.select(*pair_key).union(self_pairs).distinct(), "wanted"
    )
    left = large_blocks.select("nif", *CONTACT_KEY, "nifs", holder.alias("a"))
    right = large_blocks.select(
        col("nif").alias("other_nif"), *CONTACT_KEY, holder.alias("b")
    )
    large_block_pairs = (
        candidates.join(left, "nif")
        .join(right, ["other_nif", *CONTACT_KEY])
        .filter(count > 0)
    )

    pairs = (
        small_block_pairs.union(large_block_pairs.select(*small_block_pairs.columns))
        .groupBy(*pair_key)
        .agg(
            _shared_contact_features(collect_set("kind"), F.min("nifs")).alias(
                "shared"
            ),
            F.max(struct(*_grade_name_match(col("a.names"), col("b.names")))).alias(
                "names"
            ),
            F.max(count).alias("count"),
        )
    )
    return pairs.select("nif", "other_nif", "shared.*", "names.*", "count")


def _shared_contact_features(kinds: Column, min_nif_count: Column) -> Column:
    matched_on = array_join(sort_array(array_distinct(kinds)), "+")
    return struct(
        matched_on.alias("matched_on"), contact_frequency_level(min_nif_count)
    )


def _count_pairs(size: Column, other_size: Column, same_group: Column) -> Column:
    return when(same_group, shiftright(size * (size - 1), 1)).otherwise(
        size * other_size
    )


def _grade_name_match(left: Column, right: Column) -> tuple[Column, Column]:
    """Return the given-name grade and whether all surnames of either name match in the other."""

    def best_word_grade(word: Column, names: Column) -> Column:
        return array_max(transform(names, lambda other: _grade_word_match(word, other)))

    def grade_surnames(names: Column, others: Column) -> Column:
        surnames = F.slice(names, 2, array_size(names))
        return zeroifnull(
            array_min(transform(surnames, lambda word: best_word_grade(word, others)))
        )

    given_grade = least(
        best_word_grade(left[0], right), best_word_grade(right[0], left)
    )
    surname_grade = greatest(grade_surnames(left, right), grade_surnames(right, left))
    return given_grade.alias("given"), (surname_grade > DIFFERENT).alias("surnames")


def _grade_word_match(word: Column, other: Column) -> Column:
    min_length = least(length(word), length(other))
    return (
        when(word == other, when(min_length > 1, EQUAL).otherwise(INITIAL))
        .when((min_length > 1) & (levenshtein(word, other, 1) == 1), TYPO)
        .when((min_length == 1) & (word.substr(1, 1) == other.substr(1, 1)), INITIAL)
        .otherwise(DIFFERENT)
    )


def _estimate_match_probabilities(counts: DataFrame, holders: DataFrame) -> DataFrame:
    """Estimate the fraction of pairs not explained by chance, per stratum and given-name grade."""
    chance_rates = lit(_estimate_random_match_rates(holders))
    given_grade = col("given")
    mismatches = F.sum(when(given_grade == DIFFERENT, col("count")).otherwise(0))
    non_duplicates = (
        mismatches.over(Window.partitionBy(*_STRATUM_COLUMNS)) + 1
    ) / chance_rates[DIFFERENT]
    # A margin of one standard deviation prevents overconfidence from a few chance matches.
    expected = non_duplicates * chance_rates[given_grade]
    excess = 1 - (expected + sqrt(expected)) / col("count")
    probabilities = counts.withColumn(
        "probability", F.round(greatest(excess, lit(0.0)), 6)
    )
    return probabilities.filter(given_grade != DIFFERENT).drop("count")


def _estimate_random_match_rates(holders: DataFrame) -> list[float]:
    """Estimate the fraction of random NIF pairs at each given-name grade."""
    nif_hash = xxhash64("nif")
    num_buckets = max(holders.count() // 8, 1)
    person = struct(nif_hash, xxhash64(*CONTACT_KEY), "nif", "names")
    buckets = holders.groupBy(pmod(nif_hash, lit(num_buckets)))
    pairs = buckets.agg(F.min(person).alias("a"), F.max(person).alias("b")).filter(
        "a.nif != b.nif"
    )
    given_grade, _ = _grade_name_match(col("a.names"), col("b.names"))
    observed_counts = dict(pairs.groupBy(given_grade).count().collect())
    smoothed_counts = [
        observed_counts.get(grade, 0) + 0.5 for grade in range(EQUAL + 1)
    ]
    return [count / sum(smoothed_counts) for count in smoothed_counts]
