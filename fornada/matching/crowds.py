"""Compare all NIFs sharing a high-frequency contact, such as a placeholder email, in aggregate.

Names repeat, so a fixed fraction of a block's pairs has a similar word, and materialising those
pairs would be quadratic in the block size. Instead, each block ("crowd" in column names) is hashed
into bands, and every pair of bands is compared in a tile of bounded size. A tile emits its counts
and one row per NIF, never one row per pair.

A pair that shares several high-frequency contacts is counted under the least frequent one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    broadcast,
    ceil,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
)

from fornada.matching import tiles
from fornada.operators.joins import lookup_join
from fornada.session import shuffle_partitions
from fornada.storage.scratch import stage

BAND_SIZE = 3_000
CONTACT_KEY = ["kind", "contact"]
OUTCOME_COLUMNS = ["matched_on", "crowd", "surnames", "given"]
_TILE_KEY = ["crowd_id", "low", "high"]


def contact_frequency_level(nif_count: Column) -> Column:
    """Bucket the number of NIFs sharing a contact on a base-5 log scale."""
    return floor(log(5.0, nif_count)).alias("crowd")


class ContactBlocks:
    """Comparison outcomes (`OUTCOME_COLUMNS`) for all pairs of distinct `members` sharing a contact.

    `members` has one row per contact and `nif`, with its `names` and `copies` and the contact's
    NIF count (`nifs`). The (`nif`, `other_nif`) pairs in `settled` are excluded.
    """

    def __init__(self, members: DataFrame, settled: DataFrame):
        band_counts = members.groupBy(*CONTACT_KEY).agg(
            ceil(count("*") / BAND_SIZE).alias("bands")
        )
        blocks = stage(
            band_counts.withColumn("crowd_id", monotonically_increasing_id()), "crowds"
        )
        banded = lookup_join(
            members, blocks, CONTACT_KEY, spread_by=["nif"]
        ).withColumns(
            {
                "band": pmod(xxhash64("nif"), "bands"),
                "rarity": struct("nifs", *CONTACT_KEY),
            }
        )
        assignments = banded.select(
            "nif", "copies", "crowd_id", "bands", "band", "rarity"
        )
        contacts = banded.select("nif", "crowd_id", "rarity", "kind", "names")
        entries = assignments.join(
            contacts.toDF("nif", "held", "held_rarity", "kind", "names"), "nif"
        )
        is_rarer = (col("held_rarity") < col("rarity")).alias("rarer")
        entries = entries.select(
            "*", is_rarer, contact_frequency_level(col("rarity.nifs"))
        )
        entries = stage(entries.drop("rarity", "held_rarity"), "entries")
        all_bands = explode(sequence(lit(0), col("bands") - 1))
        self._entries = _assign_tiles(entries.withColumn("other_band", all_bands))

        left = entries.filter(col("held") == col("crowd_id")).select(
            "crowd_id", "nif", "band"
        )
        right = left.toDF("crowd_id", "other_nif", "other_band")
        self._settled = _assign_tiles(
            settled.join(left, "nif").join(right, ["crowd_id", "other_nif"])
        )
        columns = [*_TILE_KEY, "crowd", "nif", "outcomes", "count"]
        self._summary = stage(
            self._per_tile(self._entries, tiles.summarise, columns), "tiles"
        )

    def counts(self) -> DataFrame:
        """Return partial counts of NIF pairs by outcome, weighted by `copies`."""
        return self._tile_counts().select(*OUTCOME_COLUMNS, "count")

    def outcomes(self) -> DataFrame:
        """Return one row per `nif` and distinct outcome among its pairs."""
        by_nif = self._summary.dropna(subset="nif").groupBy("nif", "crowd")
        outcome_masks = by_nif.agg(bit_or("outcomes").alias("outcomes"))
        return _explode_outcomes(outcome_masks).select("nif", *OUTCOME_COLUMNS)

    def links(self, accepted_outcomes: DataFrame) -> DataFrame:
        """Return (`nif`, `other_nif`) edges spanning the graph of pairs with an accepted outcome."""
        matched = self._tile_counts().join(
            broadcast(accepted_outcomes), OUTCOME_COLUMNS, "left_semi"
        )
        matched_tiles = stage(
            matched.groupBy(*_TILE_KEY).agg(collect_list("outcome").alias("wanted"))
        )
        entries = lookup_join(
            self._entries, matched_tiles, _TILE_KEY, spread_by=["nif"], how="inner"
        )
        return self._per_tile(entries, tiles.connect, ["nif", "other_nif"])

    def _tile_counts(self) -> DataFrame:
        return _explode_outcomes(self._summary.dropna(subset="count"))

    def _per_tile(
        self, entries: DataFrame, func: Callable, columns: list[str]
    ) -> DataFrame:
        # Tiles are small but CPU-heavy, so set the partition count explicitly, not by data size.
        num_partitions = shuffle_partitions(entries.sparkSession)
        grouped_entries, settled = (
            df.toDF(*df.columns)
            .repartition(num_partitions, *_TILE_KEY)
            .groupBy(*_TILE_KEY)
            for df in (entries, self._settled)
        )
        return grouped_entries.cogroup(settled).applyInArrow(
            func, ", ".join(f"{c} bigint" for c in columns)
        )


def _assign_tiles(df: DataFrame) -> DataFrame:
    bands = ["band", "other_band"]
    return df.withColumns({"low": least(*bands), "high": greatest(*bands)}).drop(
        "other_band"
    )


def _explode_outcomes(df: DataFrame) -> DataFrame:
    """Explode the `outcomes` bitmask into one row per `outcome` and decode its fields."""
    outcome = col("outcome")
    exploded = df.withColumn("outcome", explode(sequence(lit(0), lit(63))))
    kinds = (
        when(outcome.bitwiseAND(bit) > 0, kind) for kind, bit in tiles.KIND_BITS.items()
    )
    return exploded.filter(bit_get("outcomes", outcome) == 1).withColumns(
        {
            "matched_on": concat_ws("+", *kinds),
            "surnames": outcome.bitwiseAND(tiles.SURNAMES_BIT) > 0,
            "given": shiftright(outcome.bitwiseAND(tiles.GIVEN_BITS), 1),
        }
    )
