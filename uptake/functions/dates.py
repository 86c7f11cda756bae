"""Calendar arithmetic and parsers for the bank's two-digit-year dates."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Two-digit years at or above the pivot map to the 1900s; lower ones map to the 2000s.
CENTURY_PIVOT = 69


def parse_yymmdd(number: Column) -> Column:
    """Parse a YYMMDD integer without leading zeros, returning null for invalid dates.

    This runs on every transaction row, so it uses integer arithmetic instead of string parsing.
    """
    short_year = F.floor(number / 10_000)
    month = F.floor(number / 100) % 100
    day = number % 100
    year = short_year + F.when(short_year >= CENTURY_PIVOT, 1900).otherwise(2000)
    # From 1969 to 2068 every fourth year is a leap year.
    days_in_month = (
        F.when(month == 2, F.when(short_year % 4 == 0, 29).otherwise(28))
        .when(month.isin(4, 6, 9, 11), 30)
        .otherwise(31)
    )
    is_valid = (
        number.between(0, 999_999)
        & month.between(1, 12)
        & day.between(1, days_in_month)
    )
    return F.when(is_valid, F.make_date(year, month, day))


def parse_issued(text: Column) -> Column:
    """Parse the date from a `YYMMDD HH:MM:SS` string, ignoring spaces; null if it is invalid."""
    digits = F.regexp_extract(F.replace(text, F.lit(" ")), r"\A[0-9]{6}", 0)
    return parse_yymmdd(digits.try_cast("int"))


def days_between(start: Column, end: Column) -> Column:
    """Return the number of days from `start` to `end`, negative if `end` is earlier."""
    return F.datediff(end, start).cast("bigint")


def month_boundaries(start: Column, end: Column) -> Column:
    """Count the month boundaries from `start` to `end`, e.g. 1 for 31 January to 1 February."""
    return (12 * (F.year(end) - F.year(start)) + F.month(end) - F.month(start)).cast(
        "bigint"
    )


def quarter_number(date: Column) -> Column:
    """Return a calendar quarter index that is consecutive across years."""
    return 4 * F.year(date) + F.quarter(date) - 1


def quarter_end(number: Column) -> Column:
    """Return the last day of the quarter for an index from `quarter_number`."""
    return F.last_day(F.make_date(F.floor(number / 4), 3 * (number % 4 + 1), F.lit(1)))
