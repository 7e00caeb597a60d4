"""Restrict a comparison of two large tables to the key ranges whose checksums differ.

Row hashes are partially aggregated per block before the shuffle, so rows in matching blocks are
scanned but never shuffled.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, shiftright, xxhash64, zeroifnull

from fornada.operators.frames import any_of
from fornada.operators.joins import lookup_join
from fornada.storage.scratch import stage_compressed


class Differences:
    """Blocks of `2 ** block_bits` consecutive keys in which `left` differs from `right`.

    Blocks with no rows in `left` are excluded. Both tables must have the same column types and an
    integer key as their first column.
    """

    def __init__(self, left: DataFrame, right: DataFrame, block_bits: int):
        self._bits = block_bits
        signed_digests = self._digests(left, 1).union(self._digests(right, -1))
        digest_halves = shiftright("digest", 32), col("digest").bitwiseAND(2**32 - 1)
        has_mismatch = any_of(F.sum(half * col("sign")) != 0 for half in digest_halves)
        blocks = signed_digests.groupBy("_block").agg(
            (has_mismatch & (F.max("sign") > 0)).alias("differs")
        )
        self._blocks = stage_compressed(
            blocks.filter("differs").select("_block"), "blocks"
        )

    def narrow(self, df: DataFrame, key: str) -> DataFrame:
        """Filter `df` to the rows whose `key` falls in a differing block."""
        with_block = df.select("*", self._block(key))
        matched = lookup_join(
            with_block, self._blocks, ["_block"], spread_by=[key], how="left_semi"
        )
        return matched.select(*df.columns)

    def _digests(self, df: DataFrame, sign: int) -> DataFrame:
        digest = xxhash64(*df.columns).alias("digest")
        return df.select(self._block(df.columns[0]), digest, lit(sign).alias("sign"))

    def _block(self, key: str) -> Column:
        return zeroifnull(shiftright(key, self._bits)).alias("_block")
