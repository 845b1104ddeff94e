"""String helpers for trimming, pattern matching and missing-value detection."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    get,
    lit,
    regexp_count,
    regexp_extract_all,
    when,
)

# The characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Placeholders that earlier runs and other tools write for missing values.
MISSING_VALUE_MARKERS = ("", "N/A", "NaN")


def as_column(value: Column | str) -> Column:
    """Accept a column or its name, as Spark's own functions do."""
    return col(value) if isinstance(value, str) else value


def trim(text: Column | str) -> Column:
    """Strip all Unicode whitespace from both ends; Spark's ``trim`` strips only plain spaces."""
    return btrim(text, lit(WHITE_SPACE))


def empty_if_null(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def non_empty(text: Column) -> Column:
    """Replace an empty string with null."""
    return when(text != "", text)


def is_missing(text: Column | str) -> Column:
    """Check whether the text is null, blank or a marker such as ``N/A``. Never returns null."""
    return trim(empty_if_null(text)).isin(*MISSING_VALUE_MARKERS)


def present(text: Column | str) -> Column:
    """Replace missing values with null, leaving other text unchanged."""
    return when(~is_missing(text), as_column(text))


def extract_first_match(text: Column | str, pattern: str) -> Column:
    """Return group 1 of the first match, or null (not an empty string) if there is no match."""
    return get(regexp_extract_all(text, lit(pattern), 1), 0)


def count_occurrences(text: Column | str, token: str) -> Column:
    """Count non-overlapping occurrences of the literal ``token``. Return 0 for null text."""
    return regexp_count(empty_if_null(text), lit(rf"\Q{token}\E")).cast("bigint")


def parse_boolean(text: Column | str) -> Column:
    """Parse ``True`` or ``False`` as a boolean. Return null for any other text."""
    text = as_column(text)
    return when(text == "True", True).when(text == "False", False)
