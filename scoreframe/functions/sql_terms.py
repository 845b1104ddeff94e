"""SQL equivalents of the library's column expressions (DuckDB dialect).

The ``*_sql`` modules next to the jobs use these to build unoptimised reference queries. Tests
compare job output against those queries; the jobs themselves never run them.
"""

_WHITESPACE_PATTERN = r"[\t-\r\x{85}\pZ]"
_NUMBER_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"

ROSTER_ORDER = "draft_year, pick NULLS LAST, entry_id"


def trim(text: str) -> str:
    """Return SQL that strips leading and trailing Unicode whitespace."""
    return f"regexp_replace({text}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def is_missing(text: str) -> str:
    """Return SQL that checks whether the text is null, blank or a missing-value marker."""
    return f"({text} IS NULL OR {trim(text)} IN ('', 'N/A', 'NaN'))"


def null_if_missing(text: str) -> str:
    """Return SQL that replaces missing values with null."""
    return f"(CASE WHEN NOT {is_missing(text)} THEN {text} END)"


def number(text: str) -> str:
    """Return SQL that parses numeric text as a double."""
    value = f"TRY_CAST(regexp_extract({text}, '^{_WHITESPACE_PATTERN}*({_NUMBER_PATTERN}){_WHITESPACE_PATTERN}*$', 1) AS DOUBLE)"
    return f"(CASE WHEN abs({value}) < 1e9 THEN {value} END)"


def number_or_zero(text: str) -> str:
    """Return SQL that parses numeric text, defaulting to 0."""
    return f"coalesce({number(text)}, 0)"


def whole(text: str) -> str:
    """Return SQL that parses numeric text as a bigint, truncating toward zero."""
    return f"CAST(trunc({number(text)}) AS BIGINT)"


def truncated_sum(text: str, clause: str = "") -> str:
    """Return SQL for an exact sum truncated toward zero, with an optional FILTER or OVER clause."""
    return (
        f"CAST(trunc(sum({number(text)}::VARCHAR::DECIMAL(30, 18)) {clause}) AS BIGINT)"
    )


def count_occurrences(text: str, token: str) -> str:
    """Return SQL that counts occurrences of the token in the text."""
    return f"(len(string_split(coalesce({text}, ''), '{token}')) - 1)"


def rounded_rate(amount: str, games: str) -> str:
    """Return SQL that divides two integers, rounding half to even to two decimal places."""
    return f"(CASE WHEN {games} > 0 THEN round_even(100 * {amount} / {games}, 0) / 100 END)"
