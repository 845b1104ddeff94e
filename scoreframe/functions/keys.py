"""Build and parse player page URLs, and infer player ids from names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    get,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    substr,
    substring,
    transform,
    upper,
    when,
)

from scoreframe.functions.text import as_column, non_empty, trim

BASE_URL = "https://stats.example"

# An id is four letters of the last name, two of the first name, and a suffix that distinguishes
# players with the same name. The default suffix is that of the first such player.
LAST_NAME_PREFIX_LENGTH = 4
FIRST_NAME_PREFIX_LENGTH = 2
DEFAULT_ID_SUFFIX = "00"


def build_player_url(player_id: Column | str = "player_id") -> Column:
    """Return the URL of a player's page, or null if the id is null."""
    initial = substring(player_id, 1, 1)
    return concat(
        lit(f"{BASE_URL}/players/"), initial, lit("/"), player_id, lit(".htm")
    )


def extract_player_id(url: Column | str = "url") -> Column:
    """Extract the id from a player page URL. Return null for any other URL."""
    player_id = regexp_extract(url, r"/([^/]*)\.htm\z", 1)
    return when(build_player_url(player_id) == as_column(url), player_id)


def literal_id(name: Column | str) -> Column:
    """Build a title-cased player id from a ``Last,First`` name. Return null for other formats.

    Title casing lowercases the capital in the middle of an id, so the result rarely matches.
    """
    name_parts = split(name, ",")
    prefix = _title_case(_build_id_prefix(get(name_parts, 0), get(name_parts, 1)))
    player_id = concat(replace(prefix, lit(" ")), lit(DEFAULT_ID_SUFFIX))
    return when(as_column(name).rlike(r"\A[^,]+,[^,]+\z"), player_id)


def guessed_id(name: Column | str) -> Column:
    """Infer an id from the ASCII letters of ``Last,First`` or ``First Last``, preserving case.

    Return null if the name cannot be split or either part has no ASCII letters.
    """
    name_parts = split(name, ",")
    words = split(trim(name), " +")

    def extract_letters(part_index: int, word_index: int) -> Column:
        part = when(size(name_parts) == 2, get(name_parts, part_index))
        part = part.when(size(name_parts) == 1, get(words, word_index))
        return non_empty(regexp_replace(part, "[^A-Za-z]", ""))

    return concat(
        _build_id_prefix(last=extract_letters(0, 1), first=extract_letters(1, 0)),
        lit(DEFAULT_ID_SUFFIX),
    )


def _build_id_prefix(last: Column, first: Column) -> Column:
    return concat(
        substring(last, 1, LAST_NAME_PREFIX_LENGTH),
        substring(first, 1, FIRST_NAME_PREFIX_LENGTH),
    )


def _title_case(text: Column) -> Column:
    """Capitalise every run of letters; ``initcap`` would miss the one after an apostrophe."""
    tokens = regexp_extract_all(text, lit(r"\p{L}+|\P{L}+"), 0)

    def capitalise(token: Column) -> Column:
        word = concat(upper(substring(token, 1, 1)), lower(substr(token, lit(2))))
        return when(token.rlike(r"\p{L}"), word).otherwise(token)

    return array_join(transform(tokens, capitalise), "")
