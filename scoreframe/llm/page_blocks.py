"""Parse an HTML page into text blocks, each associated with its enclosing element."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

from scoreframe.markup.tags import ANY_TAG, FLAGS, attributes_of

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Block-level elements, which delimit text blocks.
_BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form header hgroup html legend li main menu nav ol p pre section "
    "summary table tbody td tfoot th thead tr ul".split()
)

# Void elements, and the subset that causes a line break.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_BREAK_TAGS = frozenset(("br", "hr"))

# Elements excluded from the page text. The content of raw text elements is not parsed as markup.
_IGNORED_TAGS = frozenset(
    "audio button canvas iframe noscript object select svg template video".split()
)
_RAW_TEXT_TAG_PATTERN = "script|style|textarea|title"

# Open elements that each start tag implicitly closes, in addition to ``p``.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_MARKUP_PATTERN = re.compile(
    rf"<!--(?:-?>|.*?(?:-->|\Z))|<({_RAW_TEXT_TAG_PATTERN})(?![^\s/>]).*?(?:</\1\s*>|\Z)|{ANY_TAG.pattern}",
    FLAGS,
)

# Eight digits already exceed the Unicode range, and Python rejects integers with thousands of digits.
_LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(eq=False)
class Element:
    """A block-level element. ``names`` holds its classes, role and id."""

    parent: Element | None
    tag: str
    names: str
    child_tags: set[str] = field(default_factory=set)


@dataclass(frozen=True)
class TextBlock:
    """The text between two block boundaries, with the number of characters inside links."""

    element: Element
    text: str
    link_chars: int


class PageBlocks:
    """A page's ``elements`` and ``blocks`` in document order. Unclosed elements close at end of input."""

    def __init__(self, html: str):
        self.elements = [Element(None, "", "")]
        self.blocks: list[TextBlock] = []
        # Stack of open tags: (tag name, enclosing block element, whether its text is ignored).
        self._open = [("", self.elements[0], False)]
        self._open_counts: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._link_chars = 0
        self._in_link = False
        parts = iter(
            [
                None,
                None,
                None,
                *_MARKUP_PATTERN.split(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", html)),
            ]
        )
        for _, name, attributes, text in zip(parts, parts, parts, parts):
            if name and name[0] == "/":
                self._end_tag(name[1:].lower())
            elif name and name[0] not in "!?":
                self._start_tag(name.lower(), attributes)
            if text and not self._open[-1][2]:
                self._pieces.append(unescape(text))
                self._link_chars += (
                    len(self._pieces[-1].strip()) if self._in_link else 0
                )
        self._end_block()

    def _start_tag(self, tag: str, raw_attributes: str) -> None:
        if tag in _VOID_TAGS or (tag in _IGNORED_TAGS and raw_attributes.endswith("/")):
            if tag in _BREAK_TAGS:
                self._end_block()
            return
        attributes = attributes_of(raw_attributes)
        if tag in _BLOCK_TAGS and not self._open[-1][2]:
            self._end_block()
            while (open_tag := self._open[-1][1].tag) in (
                "p",
                *_IMPLIED_END_TAGS.get(tag, ()),
            ):
                self._end_tag(open_tag)
        _, element, is_ignored = self._open[-1]
        is_ignored = is_ignored or tag in _IGNORED_TAGS or _is_hidden(attributes)
        if tag in _BLOCK_TAGS and not is_ignored:
            element.child_tags.add(tag)
            element = Element(element, tag, _get_element_names(attributes))
            self.elements.append(element)
        if tag == "a":
            self._in_link = "href" in attributes
        self._open.append((tag, element, is_ignored))
        self._open_counts[tag] += 1

    def _end_tag(self, tag: str) -> None:
        if not self._open_counts[tag]:
            return
        while True:
            open_tag, _, is_ignored = self._open[-1]
            if open_tag in _BLOCK_TAGS and not is_ignored:
                # An inline end tag never closes a block element that was opened inside it.
                if tag not in _BLOCK_TAGS:
                    self._in_link = self._in_link and tag != "a"
                    return
                self._end_block()
            self._open.pop()
            self._open_counts[open_tag] -= 1
            self._in_link = self._in_link and open_tag != "a"
            if open_tag == tag:
                return

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self.blocks.append(
                TextBlock(self._open[-1][1], text, min(self._link_chars, len(text)))
            )
        self._pieces, self._link_chars = [], 0


def _is_hidden(attributes: dict) -> bool:
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
    )


def _get_element_names(attributes: dict) -> str:
    """Join the class, role and id, stripping the id's digits since they only distinguish list items."""
    base_id = re.sub(r"\d+", "", attributes.get("id", ""))
    return " ".join(
        filter(None, (attributes.get("class"), attributes.get("role"), base_id))
    )
