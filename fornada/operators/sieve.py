"""Bloom-style prefiltering to reduce the rows shuffled by a join or aggregation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, xxhash64

from fornada.functions.bits import bitmap_bit_mask, bitmap_word_index

_WORDS = 2**20


def prefilter_by_keys(
    df: DataFrame, keys_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Keep all rows whose key has a null-safe match in `keys_df`, plus some false positives.

    `df` is not shuffled. Each key sets one of 67 million bits, so the broadcast size is bounded
    regardless of the number of keys. A million keys give a false positive rate of about 1.5%, so
    an exact step must follow.
    """
    key_hash = xxhash64(*(col(key).try_cast(df.schema[key].dataType) for key in on))
    word_index = bitmap_word_index(key_hash).bitwiseAND(_WORDS - 1)
    bit_mask = bitmap_bit_mask(key_hash)
    bitmap = keys_df.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    is_bit_set = (word_index == col("_word")) & (bit_mask.bitwiseAND(col("_bits")) != 0)
    return df.join(broadcast(bitmap), is_bit_set, "left_semi")
