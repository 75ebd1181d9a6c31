"""Ratio and rounding expressions whose results do not depend on partitioning."""

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_DECIMAL_TYPE = "decimal(38,0)"
MONEY_TOTAL_TYPE = "decimal(25,2)"


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return the quotient as a double, or null if the denominator is zero."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is zero."""
    return ratio(part * 100, total)


def rounded_ratio(numerator: Column, denominator: Column, digits: int = 4) -> Column:
    """Return the exact quotient of two integers rounded half to even, or null if undefined.

    Floating-point division would turn an exact tie such as 1/160 into a value just above or
    below it, so ties are detected from the integer remainder. The denominator must not be
    negative.
    """
    scaled = F.abs(numerator).cast(INTEGER_DECIMAL_TYPE) * 10**digits
    divisor = F.when(denominator != 0, denominator.cast(INTEGER_DECIMAL_TYPE))
    quotient = F.call_function("div", scaled, divisor)
    round_up = (scaled % divisor) * 2 + quotient % 2 > divisor
    return (
        (quotient + round_up.cast("long"))
        * F.signum(numerator).cast("long")
        / float(10**digits)
    )


def to_hundredths(value: Column) -> Column:
    """Convert a double to an integer number of hundredths, rounding half to even."""
    return F.rint(value * 100).cast("long")


def round_two_decimals(value: Column) -> Column:
    """Round a double half to even at two decimal places."""
    return F.rint(value * 100) / 100


def or_zero(value: Column) -> Column:
    """Replace null with a zero of the same type."""
    return F.coalesce(value, F.lit(0))


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)


def constant_array(values: Sequence, element_type: str) -> Column:
    """Build an array of any length as one constant; ``lit`` creates an expression per element."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")
