"""Rounding and exact arithmetic.

Hours have two decimal places and are summed as integer hundredths, so totals do not depend on the
order in which partitions are merged.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from dueline.functions.dates import MICROS_PER_HOUR

_FRACTION_BASE = 10**18


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division without converting to floating point."""
    return F.call_function("div", dividend, F.lit(divisor))


def clamp(value: Column, low: Column | int, high: Column | int) -> Column:
    """Clamp ``value`` to the inclusive range ``[low, high]``. Return ``low`` for null."""
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))


def round2(value: Column) -> Column:
    """Round to two decimals by scaling, rounding half to even and scaling back."""
    return F.rint(value * 100) / 100


def micros_to_rounded_hours(micros: Column) -> Column:
    """Convert microseconds to hours, rounded half to even to two decimals."""
    return F.rint(micros / (MICROS_PER_HOUR // 100)) / 100


def hundredths(hours: Column) -> Column:
    """Convert two-decimal hours to integer hundredths of an hour."""
    return F.rint(hours * 100).cast("long")


def to_wide_integer(value: Column) -> Column:
    """Cast to ``decimal(38,0)`` to avoid 64-bit overflow in sums and products."""
    return value.cast("decimal(38,0)")


def mean_hours(total_hundredths: Column, count: Column) -> Column:
    """Compute the exact mean of two-decimal hours, rounded half to even to two decimals."""
    quotient = integer_divide(total_hundredths, count)
    rounds_up = 2 * (total_hundredths % count) + quotient % 2 > count
    return (quotient + rounds_up.cast("long")) / 100


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as an unrounded percentage of ``total``, or null if ``total`` is zero."""
    return F.try_divide(100.0 * part, total)


def rounded_percent(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, rounded to two decimals."""
    return round2(part / total * 100)


def fraction_sort_key(numerator: Column, denominator: Column) -> Column:
    """Build a sort key that orders non-negative fractions exactly.

    The key holds the integer part and 36 decimal places, enough to distinguish any two fractions
    with denominators up to 10**18. Doubles lack the precision once groups have millions of rows.
    """
    high_dividend = to_wide_integer(numerator % denominator) * _FRACTION_BASE
    low_dividend = to_wide_integer(high_dividend % denominator) * _FRACTION_BASE
    return F.struct(
        *(
            integer_divide(part, denominator)
            for part in (numerator, high_dividend, low_dividend)
        )
    )
