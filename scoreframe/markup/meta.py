"""Column expressions for extracting fields from a page's meta box.

The box is an array of nodes in document order. Node 0 is the box itself, text nodes have a null
``tag``, and an element's descendants are the nodes that follow it up to its ``last_no``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    array_remove,
    btrim,
    get,
    lit,
    replace,
    struct,
    transform,
    when,
)

from scoreframe.functions.arrays import bind_once, find_first
from scoreframe.functions.text import non_empty, trim


def get_text_nodes(nodes: Column, element: Column | None = None) -> Column:
    """Return all descendant text fragments of ``element``, which defaults to the whole box."""
    return array_compact(
        _get_descendants(nodes, nodes[0] if element is None else element)["text"]
    )


def get_element_text(nodes: Column, element: Column | None = None) -> Column:
    """Concatenate an element's text fragments and trim the result."""
    return trim(array_join(get_text_nodes(nodes, element), ""))


def join_trimmed_text(
    nodes: Column, separator: str, element: Column | None = None
) -> Column:
    """Trim an element's text fragments and join the non-empty ones with ``separator``."""
    fragments = transform(get_text_nodes(nodes, element), trim)
    return array_join(array_remove(fragments, ""), separator)


def extract_label_values(nodes: Column) -> Column:
    """Split each paragraph into its bold ``label`` and a ``value`` holding the remaining text.

    Both are null for a paragraph with no ``strong`` element.
    """

    def build_label_value(paragraph: Column, label: Column) -> Column:
        remaining_text = replace(join_trimmed_text(nodes, "", paragraph), label)
        value = bind_once(trim(btrim(remaining_text, lit(": "))), non_empty)
        return struct(label.alias("label"), value.alias("value"))

    def parse_paragraph(paragraph: Column) -> Column:
        strong = get(_filter_by_tag(_get_descendants(nodes, paragraph), "strong"), 0)
        label = bind_once(strong, lambda node: get_element_text(nodes, node))
        return bind_once(
            label, lambda label_text: build_label_value(paragraph, label_text)
        )

    return transform(_filter_by_tag(nodes, "p"), parse_paragraph)


def get_trailing_text(nodes: Column, label: str) -> Column:
    """Find the first bold ``label`` and return the trailing text of its parent element.

    Returns null if the parent ends with another element or with blank text.
    """

    def get_last_sibling_text(strong: Column) -> Column:
        last_node = nodes[nodes[strong["parent_no"]]["last_no"]]
        return when(
            last_node["parent_no"] == strong["parent_no"],
            non_empty(trim(last_node["text"])),
        )

    strong_nodes = _filter_by_tag(nodes, "strong")
    return bind_once(
        find_first(
            strong_nodes, lambda strong: get_element_text(nodes, strong) == label
        ),
        get_last_sibling_text,
    )


def get_text_after_line(nodes: Column, containing: str, but_not: str) -> Column:
    """Return the text that directly follows a bold label's parent element.

    Uses the first label that includes ``containing``, excludes ``but_not`` and whose parent has a
    next sibling. Returns null if that sibling is an element or blank text.
    """

    def get_parent_next_sibling(strong: Column) -> Column:
        label = get_element_text(nodes, strong)
        parent = nodes[strong["parent_no"]]
        next_node = get(nodes, parent["last_no"] + 1)
        is_sibling = next_node["parent_no"] == parent["parent_no"]
        return when(
            is_sibling & label.contains(containing) & ~label.contains(but_not),
            next_node,
        )

    siblings = array_compact(
        transform(_filter_by_tag(nodes, "strong"), get_parent_next_sibling)
    )
    return bind_once(trim(get(siblings, 0)["text"]), non_empty)


def _filter_by_tag(nodes: Column, tag: str) -> Column:
    return F.filter(nodes, lambda node: node["tag"] == tag)


def _get_descendants(nodes: Column, element: Column) -> Column:
    return F.slice(
        nodes, element["node_no"] + 2, element["last_no"] - element["node_no"]
    )
