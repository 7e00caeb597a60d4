"""Aggregation and formatting of monetary amounts.

Amounts are stored as doubles in euros. Floating-point sums depend on row order, so amounts are
summed in cents. Sums of whole cents are exact in a double up to 90 trillion euros, making totals
independent of partitioning. Unlike a decimal cast, this uses plain arithmetic, preserves fractional
cents and never raises on extreme prices; totals above 1e306 overflow to infinity.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    concat,
    floor,
    format_number,
    lit,
    log2,
    lpad,
    regexp_replace,
    reverse,
    rint,
    signum,
    split,
    substr,
    substring,
    when,
)

# Tolerance in cents. Smaller differences are treated as floating-point error.
_ROUNDING_EPSILON = 1e-6
_WORD_BASE = 2**62
_POWERS = ",".join(str(2 ** (32 * exponent)) for exponent in range(31))


def cents(euros: Column) -> Column:
    """Convert euros to cents, correcting floating-point error near whole cents."""
    scaled = euros * 100
    nearest = rint(scaled)
    return when(F.abs(scaled - nearest) < _ROUNDING_EPSILON, nearest).otherwise(scaled)


def round_cents(amount: Column) -> Column:
    """Round to whole cents, with ties away from zero. Never returns negative zero."""
    return rint(amount + signum(amount) * _ROUNDING_EPSILON) + 0.0


def cents_to_euros(amount: Column | str) -> Column:
    """Convert cents to euros, rounded to the nearest cent."""
    return round_cents(col(amount) if isinstance(amount, str) else amount) / 100


def sum_sales_cents() -> Column:
    """Sum `total_amount` in cents, aliased as `cents`. All reports share this aggregate."""
    return F.sum(cents(col("total_amount"))).alias("cents")


def two_decimals(number: Column) -> Column:
    """Format a double to two decimals, rounding its exact binary value with ties away from zero.

    For example, 1.025 is stored slightly below 1.025 and gives 1.02, while 0.125 gives 0.13.
    Spark's formatter is limited to 17 digits, so it is applied only to the fractional part.
    """
    abs_value = F.abs(number)
    fraction = abs_value % 1
    # format_number rounds half to even; exact ties only occur at odd multiples of 1/8.
    adjusted = when(fraction * 8 % 2 == 1, F.round(fraction, 2)).otherwise(fraction)
    exact = _exact_integer_part(abs_value) + format_number(adjusted, 2).cast(
        "decimal(3,2)"
    )
    large_text = concat(_format_large_double(abs_value), lit(".00"))
    text = when(abs_value < 1e35, exact.cast("string")).when(
        abs_value < math.inf, large_text
    )
    return concat(
        when(number < 0, "-").otherwise(""), text.otherwise(abs_value.cast("string"))
    )


def _exact_integer_part(value: Column) -> Column:
    """Return the exact integer part of a double from 0 to 1e35. A cast keeps only 17 digits."""
    high = (value / _WORD_BASE).cast("bigint")
    low = (value % _WORD_BASE).cast("bigint")
    return (high.cast("decimal(17,0)") * _WORD_BASE + low).cast("decimal(35,0)")


def _format_large_double(value: Column) -> Column:
    """Format a double too large for a decimal, using long multiplication on nine-digit chunks."""
    exponent = floor((log2(value) - 54) / 32).cast("int")
    factor = _exact_integer_part(value / F.pow(lit(2.0**32), exponent)).cast(
        "decimal(27,0)"
    )
    power = split(lit(_POWERS), ",")[exponent]

    def multiply_chunk(acc: Column, chunk: Column) -> Column:
        carry = substring(acc, 1, 28).cast("decimal(28,0)")
        total = (factor * chunk.cast("decimal(9,0)") + carry).cast("string")
        return concat(lpad(total, 37, "0"), substr(acc, lit(29)))

    chunks = reverse(split(power, r"(?<=.)(?=(.{9})+$)"))
    return regexp_replace(aggregate(chunks, lit("0"), multiply_chunk), "^0+", "")
