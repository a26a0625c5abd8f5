"""Exact arithmetic for money and counters. Division by zero returns null instead of raising."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    count,
    lit,
    trim,
    try_divide,
    try_mod,
    when,
)

from tallyglass.functions import ColumnOrName, to_column

MONEY_TYPE = "decimal(12,2)"
MONEY_TOTAL_TYPE = "decimal(22,2)"
PERCENT_TYPE = "decimal(5,2)"

_PLAIN_NUMBER_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"


def widen_to_decimal(counter: ColumnOrName) -> Column:
    """Cast a 64-bit counter to decimal so that adding or scaling it cannot overflow."""
    return to_column(counter).cast("decimal(19,0)")


def ratio(numerator: ColumnOrName, denominator: ColumnOrName | int) -> Column:
    """Return the unrounded quotient as a double."""
    return try_divide(
        to_column(numerator).cast("double"), to_column(denominator).cast("double")
    )


def truncated_ratio(numerator: ColumnOrName, denominator: ColumnOrName | int) -> Column:
    """Divide two integers, truncating toward zero."""
    divisor = to_column(denominator)
    return call_function("div", to_column(numerator), when(divisor != 0, divisor))


def rounded_ratio(
    numerator: ColumnOrName, denominator: ColumnOrName | int, places: int
) -> Column:
    """Divide an integer or two-decimal amount by an integer, rounding half away from zero.

    Decimal division already rounds its last digit, and double rounding can be off by one unit.
    To round only once, the quotient is first truncated one digit past `places`, which is exact.
    """
    scale_factor = 10 ** (places + 1)
    scaled = to_column(numerator).cast("decimal(30,2)") * scale_factor
    divisor = to_column(denominator).cast("decimal(20,0)")
    truncated = try_divide(scaled - try_mod(scaled, divisor), divisor)
    return F.round(truncated / scale_factor, places)


def rounded_percent(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return 100 * part / total, rounded to two decimal places."""
    return rounded_ratio(widen_to_decimal(part) * 100, total, 2)


def mean(value: ColumnOrName) -> Column:
    """Aggregate to the unrounded mean. Spark's built-in decimal mean keeps only six places."""
    return ratio(F.sum(value), count(value))


def truncated_mean(value: ColumnOrName) -> Column:
    """Aggregate a 32-bit integer column to its mean, truncated toward zero."""
    return truncated_ratio(F.sum(value), count(value)).cast("int")


def null_to_zero(value: ColumnOrName) -> Column:
    """Replace null with zero."""
    return coalesce(value, lit(0))


def parse_money(text: ColumnOrName) -> Column:
    """Parse a raw amount, rounded to cents. Return null if out of range or not a plain number."""
    trimmed = trim(text)
    return when(trimmed.rlike(_PLAIN_NUMBER_PATTERN), trimmed.try_cast(MONEY_TYPE))
