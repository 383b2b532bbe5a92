"""Exact arithmetic, and numeric parsers that never raise on untrusted input."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, count, lit, try_sum, when

from tallyhouse.schema import MONEY

INT_MAX = 2**31 - 1

INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
_DECIMAL_PATTERN = r"\A[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)?\z"
_INFINITY_PATTERN = r"\A[+-]?Infinity\z"
_POSITIVE_NUMBER_PATTERN = r"\A\+?(Infinity|[0.]*+[1-9])"


def coalesce_zero(value: Column | str) -> Column:
    return coalesce(value, lit(0))


def clip_at_zero(value: Column) -> Column:
    """Clip negative values to 0. Unlike ``greatest``, this preserves nulls."""
    return when(value < 0, 0).otherwise(value)


def sum_if(condition: Column, value: Column) -> Column:
    """Sum ``value`` over the rows that match ``condition``; null if there are none."""
    return F.sum(when(condition, value))


def strict_sum(value: Column | str) -> Column:
    """Sum ``value``, returning null if any input is null or the sum overflows."""
    return when(count(value) == count("*"), try_sum(value))


def cast_amount(value: Column) -> Column:
    """Cast a computed monetary amount to the decimal type used in all outputs."""
    return value.cast("decimal(38,2)")


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Integer-divide non-negative numbers, with exact results over the full 64-bit range."""
    return call_function("div", dividend, lit(divisor))


def ceil_div(dividend: Column, divisor: Column | int) -> Column:
    return floor_div(dividend + divisor - 1, divisor)


def parse_integer(text: Column) -> Column:
    """Parse optionally signed ASCII digits as a 64-bit integer; null for anything else."""
    return when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def parse_money(text: Column) -> Column:
    """Parse decimal or scientific notation as money, rounding half away from zero.

    Returns null on overflow. The magnitude is checked as a double first, because an exact cast
    would expand every digit of a value such as 1e-999999999.
    """
    magnitude = F.abs(when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double")))
    return when(magnitude < 0.001, lit(0).cast(MONEY)).when(
        magnitude < 1e11, text.try_cast(MONEY)
    )


def is_positive_number(text: Column) -> Column:
    """Check whether the text is a positive number, however small; null if it is not numeric."""
    return when(
        text.rlike(_DECIMAL_PATTERN) | text.rlike(_INFINITY_PATTERN),
        text.rlike(_POSITIVE_NUMBER_PATTERN),
    )
