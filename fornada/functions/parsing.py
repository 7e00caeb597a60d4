"""Date and number parsing for raw text. Malformed values return null instead of raising."""

import math
import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, nanvl, regexp_replace, regexp_substr, when

_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_LEADING_INTEGER = r"\A[ \t]*+[+-]?[0-9]++"
_LEADING_DECIMAL = r"\A[ \t]*+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"

# Regex fragment for each date format token.
_FORMAT_PARTS = {
    "yyyy": "(?<year>[0-9]{4})",
    "MM": "(?<month>[0-9]{2})",
    "dd": "(?<day>[0-9]{2})",
    "HH": "(?:[01][0-9]|2[0-3])",
    "mm": "[0-5][0-9]",
    "ss": "[0-5][0-9]",
    "[": "(?:",
    "]": ")?",
}


def iso_day(text: Column) -> Column:
    """Parse a strict yyyy-MM-dd date, returning null if invalid."""
    return when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def parse_date_with_format(text: Column, date_format: str) -> Column:
    """Parse a date that fully matches `date_format`, discarding any time. Return null if invalid.

    The format requires yyyy, MM and dd, and supports HH, mm, ss, 'literals' and [optional parts].
    """

    def token_to_regex(token: str) -> str:
        if token.isalpha() and token not in _FORMAT_PARTS:
            raise ValueError(
                f"unknown part {token!r} in the date format {date_format!r}"
            )
        return _FORMAT_PARTS.get(token) or re.escape(token.strip("'"))

    tokens = [
        match[0] for match in re.finditer(r"'[^']*'|([A-Za-z])\1*|.", date_format)
    ]
    if any(tokens.count(required) != 1 for required in ("yyyy", "MM", "dd")):
        raise ValueError(
            f"the date format {date_format!r} needs yyyy, MM and dd, once each"
        )
    pattern = rf"\A{''.join(map(token_to_regex, tokens))}\z"
    iso_text = regexp_replace(text, pattern, "${year}-${month}-${day}")
    return when(text.rlike(pattern), iso_day(iso_text))


def leading_integer(text: Column) -> Column:
    """Parse the leading 64-bit integer: '3.7' gives 3 and '2 un' gives 2."""
    return regexp_substr(text, lit(_LEADING_INTEGER)).try_cast("bigint")


def leading_decimal(text: Column) -> Column:
    """Parse the leading number as a finite double: '2,50' gives 2 and '.5 EUR' gives 0.5."""
    return finite_or_null(regexp_substr(text, lit(_LEADING_DECIMAL)).try_cast("double"))


def is_finite(number: Column) -> Column:
    """Check that a number is neither infinite nor NaN. Spark orders NaN above infinity."""
    return F.abs(number) < math.inf


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    # Infinity times zero is NaN. Spark would evaluate `number` twice in a conditional.
    return nanvl(number + number * 0, lit(None))
