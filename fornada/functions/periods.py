"""Calendar period helpers. Periods are represented by start date so they sort chronologically."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, day, lit, lpad, quarter, trunc

GRAINS = ("year", "quarter", "month", "day")


def period_start(date_col: Column, grain: str) -> Column:
    """Truncate a date to the start of its period at the given grain."""
    if grain not in GRAINS:
        raise ValueError(f"grain must be one of {GRAINS}, not {grain!r}")
    return date_col if grain == "day" else trunc(date_col, grain)


def period_label(date_col: Column, grain: str) -> Column:
    """Format a period label for reports: 2024, 2024-Q1, 02/2024 or 09/02/2024.

    Built from date parts because date_format depends on the session time zone.
    """
    year = F.year(date_col).cast("string")
    if grain == "year":
        return year
    if grain == "quarter":
        return concat(year, lit("-Q"), quarter(date_col).cast("string"))
    month = concat(_zero_pad(F.month(date_col), 2), lit("/"), _zero_pad(year, 4))
    return (
        month
        if grain == "month"
        else concat(_zero_pad(day(date_col), 2), lit("/"), month)
    )


def month_index(date_col: Column) -> Column:
    """Return the number of months since year 0, for computing calendar month differences."""
    return F.year(date_col) * 12 + F.month(date_col)


def _zero_pad(number: Column, width: int) -> Column:
    return lpad(number.cast("string"), width, "0")
