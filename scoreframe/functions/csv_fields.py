"""Strict parsing of CSV lines stored one per row.

``from_csv`` requires one schema for all rows and silently repairs invalid quoting. Archived files
have different schemas, and malformed lines must be distinguishable from valid ones.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substr,
    when,
)

from scoreframe.functions.text import as_column

# Possessive quantifiers prevent a stack overflow in the regex engine on very long fields.
_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|(?!")[^,]*+'


def strip_bom(line: Column | str) -> Column:
    """Remove a leading byte order mark (BOM) from the line."""
    return regexp_replace(line, r"\A\ufeff", "")


def split_raw_fields(line: Column | str) -> Column:
    """Split a line into fields, preserving quotes. Return null if the quoting is malformed."""
    line = as_column(line)
    has_valid_quoting = line.rlike(
        rf"\A(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN}))*+\z"
    )
    fields = regexp_extract_all(concat(line, lit(",")), lit(f"({_FIELD_PATTERN}),"), 1)
    return when(~line.contains('"'), split(line, ",")).when(has_valid_quoting, fields)


def unquote(field: Column) -> Column:
    """If the field is quoted, strip the enclosing quotes and unescape doubled quotes."""
    inner = substr(field, lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )
