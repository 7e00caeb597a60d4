"""String normalization and formatting helpers for names and email addresses."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    collate,
    concat,
    get,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    split,
    substr,
    substring,
    substring_index,
    translate,
    trim,
    when,
)

# Lowercase accented characters and their ASCII equivalents.
_ACCENTED_CHARS = "áàâãäçéèêëíìîïñóòôõöúùûü"
_UNACCENTED_CHARS = "aaaaaceeeeiiiinooooouuuu"


def null_to_empty(text: Column) -> Column:
    return coalesce(text, lit(""))


def empty_to_null(text: Column) -> Column:
    return when(text != "", text)


def full_name(first_name: Column, last_name: Column) -> Column:
    return concat(first_name, lit(" "), last_name)


def fold_case(text: Column) -> Column:
    """Lowercase text using the Unicode root locale, regardless of the executor locale."""
    return collate(lower(collate(text, "UNICODE")), "UTF8_BINARY")


def match_key(text: Column) -> Column:
    """Trim and lowercase text for use as a match key. Return null if the result is empty."""
    return when(trim(text) != "", fold_case(trim(text)))


def plain_words(text: Column) -> Column:
    """Split text into lowercase alphanumeric tokens with accents removed."""
    unaccented = translate(
        regexp_replace(fold_case(text), r"\p{M}", ""),
        _ACCENTED_CHARS,
        _UNACCENTED_CHARS,
    )
    return regexp_extract_all(null_to_empty(unaccented), lit(r"[\p{L}\p{N}]+"), 0)


def tag_email(email: Column, tag: Column) -> Column:
    """Insert '+tag' before the first '@', or append it if there is none."""
    local = substring_index(email, "@", 1)
    return concat(local, lit("+"), tag.cast("string"), substr(email, length(local) + 1))


def mask_email(email: Column) -> Column:
    """Mask the local part after its first three characters. Return null if there is no '@'."""
    parts = split(email, "@", 3)
    return concat(substring(get(parts, 0), 1, 3), lit("***@"), get(parts, 1))
