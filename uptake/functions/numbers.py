"""Column expressions for parsing, summing, rounding and formatting numbers."""

import math
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

PUBLISHED_DECIMAL_PLACES = 4

_NUMBER_PATTERN = r"\A\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(number) < math.inf, number)


def lenient_number(text: Column, data_type: str = "double") -> Column:
    """Parse a string as a `double` or integer type; null for invalid input such as `?` or `4,7`.

    For integer types, fractions are rounded to the nearest integer, with ties away from zero.
    """
    number = finite_or_null(
        F.when(text.rlike(_NUMBER_PATTERN), text).try_cast("double")
    )
    return number if data_type == "double" else F.round(number).try_cast(data_type)


def long_array_literal(numbers: Iterable[int]) -> Column:
    """Build an `array<bigint>` literal from one string to avoid a JVM call per element."""
    return F.split(F.lit(",".join(map(str, numbers))), ",").cast("array<bigint>")


def cents(money: Column) -> Column:
    """Convert a monetary amount to cents, as a double.

    Integers sum exactly as doubles, so a sum of cents is independent of partitioning and much
    cheaper than a decimal sum. Fractional cents are preserved.
    """
    rounded_cents = F.rint(money * 100)
    return F.when(rounded_cents / 100 == money, rounded_cents).otherwise(money * 100)


def mean_money(total_cents: Column, count: Column) -> Column:
    """Return the mean, in currency units, of `count` values that sum to `total_cents`."""
    return F.try_divide(total_cents, count * 100.0)


def exact_sums(number: Column) -> tuple[Column, Column]:
    """Aggregate a `bigint` into its sum and sum of squares, as decimals, or null on overflow.

    Summing high-precision decimals allocates several objects per row. Instead, each value is split
    into limbs (large-base digits) that are summed as integers and cast to decimal once per group.
    """

    def sum_limbs(limbs: list[Column], bits: int) -> Column:
        weights = [
            F.lit(str(2 ** (bits * i))).cast("decimal(38,0)") for i in range(len(limbs))
        ]
        sums = [F.try_sum(limb).cast("decimal(38,0)") for limb in limbs]
        return reduce(F.try_add, map(F.try_multiply, sums, weights))

    def split_into_limbs(bits: int) -> list[Column]:
        *low_limbs, signed_limb = [
            F.shiftright(number, shift) for shift in range(0, 64, bits)
        ]
        return [*[limb.bitwiseAND(2**bits - 1) for limb in low_limbs], signed_limb]

    a, b, c, d = split_into_limbs(16)
    square_limbs = [a * a, 2 * a * b, 2 * a * c + b * b, 2 * (a * d + b * c)]
    square_limbs += [2 * b * d + c * c, 2 * c * d, d * d]
    return sum_limbs(split_into_limbs(32), 32), sum_limbs(square_limbs, 16)


def published(number: Column) -> Column:
    """Round a score, impact or metric for publication: four decimal places, half to even."""
    return F.bround(number, PUBLISHED_DECIMAL_PLACES)


def count_text(count: Column) -> Column:
    """Format a count with thousands separators, such as `12,345`."""
    return F.format_number(count, 0)


def metric_text(metric: Column) -> Column:
    """Format a metric with three decimal places, such as `0.870`."""
    return F.format_number(metric, 3)


def percent_text(part: Column, whole: Column) -> Column:
    """Format `part / whole` as a percentage, such as `87.5%`, or return null if `whole` is 0.

    Decimal division represents ties exactly, so they are correctly rounded half to even.
    """
    percent = F.try_divide(
        part.cast("decimal(19,0)") * 100, whole.cast("decimal(19,0)")
    )
    return F.concat(F.bround(percent, 1).cast("string"), F.lit("%"))
