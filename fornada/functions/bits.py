"""Bitmap helpers that represent integer sets as 64-bit words."""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, lit, shiftright


def bitmap_word_index(number: Column) -> Column:
    """Return the index of the word containing `number`. Each word covers 64 consecutive values."""
    return shiftright(number, 6)


def bitmap_bit_mask(number: Column) -> Column:
    """Return a 64-bit mask with only the bit for `number` set."""
    return call_function(
        "shiftleft", lit(1).cast("bigint"), number.bitwiseAND(63).cast("int")
    )
