"""Parse the nested structure of an HTML page, which Spark's regular expressions cannot do.

This module locates the tables and the meta box; Spark expressions interpret their content. As in a
browser, a new paragraph closes the previous one, unmatched end tags are ignored, and unclosed
elements extend to the end of the page.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from html import escape, unescape
from operator import itemgetter

from scoreframe.markup.tags import ANY_TAG, FLAGS, tag_pattern

# Void elements, which have no end tag according to the HTML standard.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)

_DIV = tag_pattern("div")
_TABLE = tag_pattern("table")
_COMMENT_OR_SCRIPT_PATTERN = re.compile(
    r"<(?:!--([^-]*+(?:-(?!->)[^-]*+)*+)-->|script[\s/>].*?(?:</script\s*>|\Z))", FLAGS
)
_COMMENT_PLACEHOLDER = "<!-- >"

# Cheap prechecks for a tag that may contain "<", either inside or outside a quoted value.
_INNER_BRACKET_HINT_PATTERNS = re.compile(
    r"""=\s*+(?:"[^"<]*+|'[^'<]*+)<"""
), re.compile(r"<[^<>]*+<")
_INNER_BRACKET_PATTERN = re.compile(r"(?<=.)<(?!!--)", FLAGS)


@dataclass(slots=True)
class Block:
    """A div or table, with its content offsets and directly nested blocks of the same tag."""

    id: str | None
    start: int
    end: int
    depth: int
    inner: list[Block]


class Outline:
    """The element structure of a page, or of a comment's text parsed as HTML.

    In ``markup``, scripts are emptied and each of the ``comments`` is replaced with a placeholder.
    Any ``<`` inside a tag is escaped, so every remaining one starts a tag or is plain text.
    """

    def __init__(self, html: str, parse_attributes: Callable[[str], dict]):
        self._attributes_of = parse_attributes
        self.comments: list[str] = []
        # Treat an unterminated "<!--" as plain text.
        unclosed_start = max(html.rfind("-->") - len("<!-"), 0)
        html = html[:unclosed_start] + html[unclosed_start:].replace("<!--", "&lt;!--")
        self.markup = _COMMENT_OR_SCRIPT_PATTERN.sub(self._mask, html)
        if any(pattern.search(self.markup) for pattern in _INNER_BRACKET_HINT_PATTERNS):
            self.markup = ANY_TAG.sub(
                lambda tag: _INNER_BRACKET_PATTERN.sub("&lt;", tag[0]), self.markup
            )

    def _mask(self, match: re.Match) -> str:
        if match[1] is None:
            return "<script></script>"
        self.comments.append(match[1])
        return _COMMENT_PLACEHOLDER

    def _blocks(self, pattern: re.Pattern) -> Iterator[Block]:
        """Yield a block per matching start tag. Its ``end`` is set once the end tag is reached."""
        stack = []
        for tag in pattern.finditer(self.markup):
            if tag[1][0] != "/":
                element_id = self._attributes_of(tag[2]).get("id")
                block = Block(element_id, tag.end(), len(self.markup), len(stack), [])
                if stack:
                    stack[-1].inner.append(block)
                stack.append(block)
                yield block
            elif stack:
                stack.pop().end = tag.start()

    def tables(self) -> list[Block]:
        """Return the tables in document order."""
        return list(self._blocks(_TABLE))

    def own_markup(
        self, table: Block, make_placeholder: Callable[[Outline, Block], str]
    ) -> str:
        """Return a table's inner HTML with each nested table's content replaced by a placeholder."""
        parts, offset = [], table.start
        for nested_table in table.inner:
            parts += self.markup[offset : nested_table.start], make_placeholder(
                self, nested_table
            )
            offset = nested_table.end
        return "".join([*parts, self.markup[offset : table.end]])

    def escaped_text(self, block: Block) -> str:
        """Return an element's HTML-escaped text with all tags removed."""
        text, text_offsets = self._text_and_places
        return text[text_offsets[block.start] : text_offsets[block.end]]

    @cached_property
    def _text_and_places(self) -> tuple[str, dict[int, int]]:
        """The page's escaped text and a map from each tag boundary to its offset in that text."""
        fragments, text_offsets, offset = [], {0: 0}, 0
        tag_spans = [tag.span() for tag in ANY_TAG.finditer(self.markup)]
        for start, end in [*tag_spans, (len(self.markup),) * 2]:
            fragments.append(escape(unescape(self.markup[offset:start]), quote=False))
            text_offsets[start] = text_offsets[end] = text_offsets[offset] + len(
                fragments[-1]
            )
            offset = end
        return "".join(fragments), text_offsets

    @cached_property
    def divs(self) -> list[Block]:
        """The divs in document order."""
        return list(self._blocks(_DIV))

    @cached_property
    def _container_changes(self) -> list[tuple[int, str | None]]:
        """Sorted ``(offset, id)`` pairs marking where the innermost div with an ID changes."""
        changes, id_stack = [(0, None)], [None]
        for div in self.divs:
            outer_id = id_stack[div.depth]
            id_stack[div.depth + 1 :] = [outer_id if div.id is None else div.id]
            changes += (div.start, id_stack[-1]), (div.end + 1, outer_id)
        return sorted(changes, key=itemgetter(0))

    @cached_property
    def comment_places(self) -> list[int]:
        """The offset of each comment placeholder in ``markup``."""
        return [
            match.start() for match in re.finditer(_COMMENT_PLACEHOLDER, self.markup)
        ]

    def container_id(self, offset: int) -> str | None:
        """Return the ID of the innermost div enclosing ``offset``, skipping divs without an ID."""
        changes = self._container_changes
        return changes[bisect_right(changes, offset, key=itemgetter(0)) - 1][1]

    def first_comment_no(self, div: Block) -> int | None:
        """Return the 1-based index of the first comment in a div, or None if it has no comments."""
        first, end = (
            bisect_left(self.comment_places, offset) for offset in (div.start, div.end)
        )
        return first + 1 if first < end else None

    def find_div(self, div_id: str) -> Block | None:
        """Return the first div with this ID, scanning only as much of the page as needed."""
        divs = self._blocks(_DIV)
        matched_div = next((div for div in divs if div.id == div_id), None)
        for next_div in divs:
            if next_div.depth <= matched_div.depth:
                break
        return matched_div

    def nodes(self, div: Block) -> list[dict]:
        """Return nodes for the div, its descendants and any text directly after it, in that order."""
        nodes = []
        stack = []
        open_tag_counts = defaultdict(int)

        def add_node(tag: str | None, text: str | None = None) -> dict:
            node_no = len(nodes)
            parent_no = stack[-1]["node_no"] if stack else -1
            nodes.append(
                dict(
                    node_no=node_no,
                    parent_no=parent_no,
                    last_no=node_no,
                    tag=tag,
                    text=text,
                )
            )
            return nodes[-1]

        def close_elements_through(tag: str | None) -> None:
            while stack:
                element = stack.pop()
                element["last_no"] = len(nodes) - 1
                open_tag_counts[element["tag"]] -= 1
                if element["tag"] == tag:
                    break

        tokens = iter(["div", "", *ANY_TAG.split(self.markup[div.start : div.end])])
        for name, _, text in zip(tokens, tokens, tokens):
            tag, is_end_tag = name.lower().removeprefix("/"), name[0] == "/"
            if (is_end_tag or tag == "p") and open_tag_counts[tag]:
                close_elements_through(tag)
            if not is_end_tag:
                element = add_node(tag)
                if tag not in _VOID_TAGS and tag[0] not in "!?":
                    stack.append(element)
                    open_tag_counts[tag] += 1
            if text:
                add_node(None, unescape(text))
        close_elements_through(None)
        for text in filter(
            None, ANY_TAG.split(self.markup[div.end :], maxsplit=2)[3:4]
        ):
            add_node(None, unescape(text))
        return nodes
