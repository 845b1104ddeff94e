"""Numeric parsing of dirty text, and arithmetic helpers shared by the jobs.

These functions never raise on invalid input, regardless of ANSI mode.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, coalesce, lit, octet_length, when

from scoreframe.functions.text import as_column, trim

# Spark's cast alone would also accept "5d", "NaN" and "Infinity".
_NUMBER_PATTERN = (
    r"\A\p{IsWhite_Space}*+"
    r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
    r"\p{IsWhite_Space}*+\z"
)

# Fast path: nearly all values are short unsigned decimals that need no trimming or range check.
_PLAIN_NUMBER_PATTERN = r"\A[0-9.]+\z"
_MAX_PLAIN_NUMBER_LENGTH = 9

# No career statistic approaches this magnitude, so values at or above it are invalid.
NUMBER_LIMIT = 1e9

# Sum as decimals so that results do not depend on row order.
DECIMAL_TYPE = "decimal(37,18)"


def number(text: Column | str) -> Column:
    """Parse numeric text (``29.0``, ``+7``, ``1e3``) as a double, or return null if invalid."""
    text = as_column(text)
    value = trim(text).try_cast("double")
    is_plain = (octet_length(text) <= _MAX_PLAIN_NUMBER_LENGTH) & text.rlike(
        _PLAIN_NUMBER_PATTERN
    )
    fast_path = when(is_plain, text.try_cast("double"))
    return fast_path.when(
        text.rlike(_NUMBER_PATTERN) & (F.abs(value) < NUMBER_LIMIT), value
    )


def to_decimal(value: Column | str) -> Column:
    """Cast a number to decimal for exact summation."""
    value = as_column(value)
    # Casting a double to decimal goes through a string; integral values can skip that step.
    integer = value.cast("bigint")
    return when(value == integer, integer.cast(DECIMAL_TYPE)).otherwise(
        value.cast(DECIMAL_TYPE)
    )


def whole(text: Column | str) -> Column:
    """Parse numeric text as a bigint, truncating toward zero."""
    return number(text).cast("bigint")


def finite_or_null(value: Column | str) -> Column:
    """Cast a numeric column to double, replacing NaN and infinities with null."""
    value = as_column(value).cast("double")
    return when(F.abs(value) < float("inf"), value)


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def truncated_sum(value: Column | str) -> Column:
    """Aggregate to an exact sum truncated toward zero, or null if there are no non-null values."""
    return F.sum(to_decimal(value)).cast("bigint")


def total(values: Iterable[Column]) -> Column:
    """Add the columns from left to right."""
    return reduce(add, values)


def count_true(conditions: Iterable[Column]) -> Column:
    """Count the conditions that are true for each row, treating null as false."""
    return total(when(condition, 1).otherwise(0) for condition in conditions)


def rounded_rate(amount: Column | str, games: Column | str) -> Column:
    """Divide an integer ``amount`` by ``games``, rounding half to even to two decimal places.

    A null amount is treated as 0. The result is null unless ``games`` is positive.
    """
    games = as_column(games)
    quotient = zero_if_null(amount).cast("decimal(19,0)") / games.cast("decimal(19,0)")
    return when(games > 0, bround(quotient, 2).cast("double"))


def is_digits(text: Column | str) -> Column:
    """Check whether the text is non-empty and contains only digits."""
    return as_column(text).rlike(r"\A[0-9]+\z")


def is_year(text: Column | str) -> Column:
    """Check whether the text is exactly four digits, rejecting e.g. ``2017*`` and ``Career``."""
    return as_column(text).rlike(r"\A[0-9]{4}\z")
