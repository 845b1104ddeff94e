"""Column expressions for sanitising document text and splitting it into words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, make_valid_utf8, regexp_extract_all, size

from scoreframe.functions.text import empty_if_null

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """Return the words of a text in order, or an empty array for null."""
    return regexp_extract_all(empty_if_null(text), lit(WORD_PATTERN), 0)


def word_count(text: Column) -> Column:
    """Return the number of words in a text, or 0 for null."""
    return size(words(text)).cast("bigint")


def sanitize_utf8(text_col: str) -> Column:
    """Replace invalid UTF-8 with U+FFFD and null with an empty string, so Python can decode it."""
    return empty_if_null(make_valid_utf8(text_col))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and the sanitised ``text``, to avoid column name collisions."""
    return docs.select(
        col("doc_id").cast("bigint"), sanitize_utf8("text").alias("text")
    )
