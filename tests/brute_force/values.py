"""Text and number parsing helpers that use fractions for exact arithmetic."""

import re
from fractions import Fraction

WHITESPACE = "".join(
    c for c in map(chr, range(0x3001)) if c.isspace() and c not in "\x1c\x1d\x1e\x1f"
)


def trim(text):
    return text.strip(WHITESPACE)


def is_missing(text):
    return text is None or trim(text) in ("", "N/A", "NaN")


def number(text):
    text = "" if text is None else trim(str(text))
    if re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text, re.ASCII):
        return Fraction(text) if abs(float(text)) < 1e9 else None
    return None


def parse_cell_number(text):
    return number(text and text.replace(",", ""))


def to_int(value):
    return None if value is None else int(value)


def to_float(value):
    return None if value is None else float(value)


def sum_or_default(values, default=None):
    values = [value for value in values if value is not None]
    return int(sum(values)) if values else default


def first(items):
    return next(iter(items), None)


def get_or_none(items, index):
    return items[index] if index is not None and index < len(items) else None


def extract_int(pattern, text, default=None):
    match = re.search(pattern, text)
    return to_int(number(match[1])) if match else default
