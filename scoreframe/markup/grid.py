"""Parse a batch of HTML tables into rows and cells using vectorized operations.

The markup is split into chunks, each running from one section, row or cell start tag to the next.
Tables repeat the same few thousand chunks, so only the distinct ones are parsed in Python. As in a
browser, end tags are optional, as are the ``tbody`` and ``tr`` start tags.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Collection

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from scoreframe.functions.text import WHITE_SPACE
from scoreframe.markup.tags import ANY_TAG, FLAGS, attributes_of, extract_text_fragments

SECTIONS = ("thead", "tbody", "tfoot")

# Views of a row's cells: one struct per cell, text by column position, or text by tag and name.
CELLS = "cells"
BY_POSITION = "by_position"
BY_NAME = "by_name"

# A single view, a tuple of views, or None.
View = str | tuple[str, ...] | None

# The HTML attributes that hold a cell's stat name and player ID.
_STAT_ATTRIBUTE = "data-stat"
_KEY_ATTRIBUTE = "data-append-csv"

# Positions are 64-bit, so colspan defaults to 1 unless it is a positive integer of up to 15 digits.
_COLSPAN_PATTERN = re.compile(r"\s*0*([1-9][0-9]{0,14})\s*")

# Placeholder for the content of the n-th nested table. ``Outline`` markup never contains this tag.
PLACEHOLDER_TEMPLATE = "<!--{}>"
_PLACEHOLDER_PATTERN = re.compile(PLACEHOLDER_TEMPLATE.format("([0-9]+)"))

_TEXT, _TEXTS = pa.string(), pa.list_(pa.string())
_CELL_TYPE = pa.struct({"tag": _TEXT, "stat": _TEXT, "key": _TEXT, "text": _TEXT})
# ``ends`` holds each cell's exclusive end position. It is null if every cell spans one column.
_COLUMNS_TYPE = pa.struct({"texts": _TEXTS, "ends": pa.list_(pa.int64())})
_VIEW_TYPES = {
    CELLS: pa.list_(_CELL_TYPE),
    BY_POSITION: _COLUMNS_TYPE,
    BY_NAME: pa.map_(_TEXT, _TEXT),
}
ROW_TYPE = pa.struct({"section": _TEXT, "classes": _TEXTS, **_VIEW_TYPES})

_FLAG_NAMES = ("is_row", "is_cell", "in_row_after")
_CHUNK_TYPE = pa.struct(
    {
        **dict.fromkeys(_FLAG_NAMES, pa.bool_()),
        "section_after": pa.int8(),
        "span": pa.int64(),
        "classes": _TEXTS,
        "name": _TEXT,
        "cell": _CELL_TYPE,
    }
)
_SAME_SECTION = -1

_OTHER_T_TAG_PATTERN = re.compile(
    r"<t(?![dhr][\s/>])(?!(?:head|body|foot)[\s/>])", FLAGS
)
_END_TAG_PATTERN = re.compile(r"</(t(?:[dhr]|head|body|foot))[\s/>]", FLAGS)


def read_chunk(chunk: str) -> dict:
    """Parse a chunk into its element type, cell data and resulting row and section state."""
    markup = "<t" + chunk
    start_tag = ANY_TAG.match(markup)
    tag = start_tag[1].lower()
    attributes = attributes_of(start_tag[2])
    inner_html, *rest = _END_TAG_PATTERN.split(markup[start_tag.end() :])
    closed_tags = {name.lower() for name in rest[::2]}
    section = "tbody" if closed_tags.intersection(SECTIONS) else tag
    stat = attributes.get(_STAT_ATTRIBUTE)
    colspan = _COLSPAN_PATTERN.fullmatch(attributes.get("colspan", ""))
    text = "".join(extract_text_fragments(inner_html)).strip(WHITE_SPACE)
    return {
        "is_row": tag == "tr",
        "is_cell": tag in ("td", "th"),
        "in_row_after": section not in SECTIONS and "tr" not in closed_tags,
        "section_after": (
            SECTIONS.index(section) if section in SECTIONS else _SAME_SECTION
        ),
        "span": int(colspan[1]) if colspan else 1,
        "classes": attributes.get("class", "").split() if tag == "tr" else [],
        "name": f"{tag} {stat or ''}",
        "cell": (tag, stat, attributes.get(_KEY_ATTRIBUTE), text),
    }


def parse_table_rows(
    tables: list[str],
    sections: Collection[str],
    view: View,
    get_nested_text: Callable[[int], str],
    parse_chunk: Callable = read_chunk,
) -> pa.ListArray:
    """Parse the given sections of each table into ``ROW_TYPE`` records with ``view`` populated.

    A cell's text includes the text of its nested tables. ``get_nested_text`` is called only for
    cells in the result, so the cost of deep nesting is bounded by the size of the returned text.
    """
    normalized = [
        "<tbody>" + _OTHER_T_TAG_PATTERN.sub("<x", table.replace("<T", "<t"))
        for table in tables
    ]
    chunks = pc.split_pattern(pa.array(normalized, _TEXT), "<t")
    encoded = chunks.flatten().dictionary_encode()
    parsed_chunks = pa.array(
        map(parse_chunk, encoded.dictionary.to_pylist()), _CHUNK_TYPE
    )
    codes = encoded.indices.to_numpy()

    def decode_field(field_name: str) -> np.ndarray:
        return parsed_chunks.field(field_name).to_numpy(zero_copy_only=False)[codes]

    section_after = decode_field("section_after")
    is_cell = decode_field("is_cell")
    starts_section = section_after != _SAME_SECTION
    section_codes = section_after[starts_section][
        starts_section.cumsum() - starts_section - 1
    ]
    is_selected = np.isin(SECTIONS, list(sections))[section_codes]
    starts_row = decode_field("is_row") | (
        is_cell & ~np.roll(decode_field("in_row_after"), 1)
    )
    row_indices = np.flatnonzero(starts_row & is_selected)
    cell_indices = np.flatnonzero(is_cell & is_selected)

    def deduplicate_cells_by_name() -> np.ndarray:
        name_codes = (
            parsed_chunks.field("name")
            .dictionary_encode()
            .indices.to_numpy()[codes[cell_indices]]
        )
        _, first_indices = np.unique(
            starts_row.cumsum()[cell_indices] * len(parsed_chunks) + name_codes,
            return_index=True,
        )
        return cell_indices[np.sort(first_indices)]

    views = {
        name: pa.nulls(len(row_indices), data_type)
        for name, data_type in _VIEW_TYPES.items()
    }
    for name in [view] if isinstance(view, str) else view or ():
        view_indices = deduplicate_cells_by_name() if name == BY_NAME else cell_indices
        offsets = np.append(
            view_indices.searchsorted(row_indices), len(view_indices)
        ).astype(np.int32)
        resolved = _resolve_nested_text(
            encoded.dictionary, parsed_chunks, codes[view_indices], get_nested_text
        )
        views[name] = _build_view(name, offsets, *resolved)
    row_metadata = pa.array(SECTIONS).take(
        section_codes[row_indices]
    ), parsed_chunks.field("classes").take(codes[row_indices])
    records = pa.StructArray.from_arrays(
        [*row_metadata, *views.values()], fields=ROW_TYPE
    )
    return pa.ListArray.from_arrays(row_indices.searchsorted(chunks.offsets), records)


def _resolve_nested_text(
    chunks: pa.Array,
    parsed_chunks: pa.StructArray,
    codes: np.ndarray,
    get_nested_text: Callable[[int], str],
) -> tuple[pa.StructArray, np.ndarray]:
    """Expand nested-table placeholders in the chunks referenced by ``codes`` and reparse them."""
    has_placeholder = pc.match_substring_regex(
        chunks, _PLACEHOLDER_PATTERN.pattern
    ).to_numpy(zero_copy_only=False)
    placeholder_indices = np.flatnonzero(has_placeholder[codes])
    resolved_chunks = [
        read_chunk(
            _PLACEHOLDER_PATTERN.sub(
                lambda match: get_nested_text(int(match[1])), chunk
            )
        )
        for chunk in chunks.take(codes[placeholder_indices]).to_pylist()
    ]
    codes[placeholder_indices] = len(parsed_chunks) + np.arange(
        len(placeholder_indices)
    )
    return (
        pa.concat_arrays([parsed_chunks, pa.array(resolved_chunks, _CHUNK_TYPE)]),
        codes,
    )


def _build_view(
    view: str, offsets: np.ndarray, parsed_chunks: pa.StructArray, codes: np.ndarray
) -> pa.Array:
    cells = parsed_chunks.field("cell")
    if view == CELLS:
        return pa.ListArray.from_arrays(offsets, cells.take(codes))
    texts = cells.field("text").take(codes)
    if view == BY_NAME:
        return pa.MapArray.from_arrays(
            offsets, parsed_chunks.field("name").take(codes), texts
        )
    spans = parsed_chunks.field("span").to_numpy()[codes]
    cell_counts = np.diff(offsets)
    cumulative_spans = np.append(0, spans.cumsum())
    all_single_span = pa.array(np.diff(cumulative_spans[offsets]) == cell_counts)
    ends = pa.ListArray.from_arrays(
        offsets,
        cumulative_spans[1:] - cumulative_spans[offsets[:-1]].repeat(cell_counts),
    )
    arrays = pa.ListArray.from_arrays(offsets, texts), pc.if_else(
        all_single_span, None, ends
    )
    return pa.StructArray.from_arrays(arrays, fields=_COLUMNS_TYPE)
