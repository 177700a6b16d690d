"""Ratio expressions that return null when the denominator is zero."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, lit, nullif, try_divide, when


def percentage(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, without rounding."""
    return try_divide(part * 100.0, total)


def rounded_ratio(numerator: Column, denominator: Column, digits: int) -> Column:
    """Divide two integers and round the exact quotient half up.

    A double can't represent a tie such as 1.005 exactly, so rounding uses integer arithmetic.
    """
    scale = 10**digits
    dividend = F.abs(numerator).cast("decimal(30,0)") * (2 * scale) + denominator
    scaled_quotient = call_function("div", dividend, nullif(denominator * 2, lit(0)))
    return when(numerator < 0, -scaled_quotient).otherwise(scaled_quotient) / scale


def rounded_percentage(part: Column, total: Column) -> Column:
    """Return one count as a percentage of another, rounded half up to two decimal places."""
    return rounded_ratio(part * 100, total, 2)


def zero_if_negligible(value: Column, tolerance: float = 1e-9) -> Column:
    """Replace values within ``tolerance`` of zero with zero to remove floating-point error."""
    return when(F.abs(value) < tolerance, 0.0).otherwise(value)
