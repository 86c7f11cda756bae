"""Parse birth numbers: YYMMDD in the 1900s, with 50 added to the month for women."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Reference year for calculating client ages.
AGE_YEAR = 1998


def birth_gender(number: Column) -> Column:
    """Return `F` if the month is above 50, otherwise `M` (including null or negative input)."""
    return F.when(_extract_two_digits(number, 3) > 50, "F").otherwise("M")


def birth_age(number: Column, year: int = AGE_YEAR) -> Column:
    """Return the age reached in `year`, or null if the number is null or negative."""
    return year - 1900 - _extract_two_digits(number, 1)


def _extract_two_digits(number: Column, position: int) -> Column:
    digits = F.lpad(F.when(number >= 0, number).cast("string"), 6, "0")
    return F.substring(digits, position, 2).cast("int")
