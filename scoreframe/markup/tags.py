"""Patterns for HTML tags and their attributes, shared by ``outline`` and ``grid``."""

from __future__ import annotations

import re
from html import unescape

FLAGS = re.IGNORECASE | re.DOTALL | re.ASCII

_AFTER_NAME = r"""(?![^\s/>])([^>=]*+(?:=\s*+(?:"[^"]*+"|'[^']*+')?[^>=]*+)*+)>?"""
_ATTRIBUTE = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", FLAGS
)


def tag_pattern(name: str) -> re.Pattern:
    """Compile a regex for start and end tags, capturing the name (with any slash) and attributes."""
    return re.compile(rf"<(/?+{name}){_AFTER_NAME}", FLAGS)


ANY_TAG = tag_pattern(r"[a-z!?][^\s/>]*+")


def attributes_of(markup: str) -> dict[str, str]:
    """Parse a tag's attributes, keeping the first value of any duplicate attribute."""
    matches = _ATTRIBUTE.findall(markup)
    return {
        name.lower(): unescape("".join(value_groups))
        for name, *value_groups in reversed(matches)
    }


def extract_text_fragments(markup: str) -> list[str]:
    """Return the text fragments between tags, with HTML entities decoded."""
    return [unescape(fragment) for fragment in ANY_TAG.split(markup)[::3] if fragment]
