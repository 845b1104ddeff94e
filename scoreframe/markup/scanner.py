"""Parse a batch of pages into an Arrow array of ``DOCUMENT_TYPE`` records inside a Spark task."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterator
from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc

from scoreframe.markup.grid import (
    ROW_TYPE,
    PLACEHOLDER_TEMPLATE,
    View,
    read_chunk,
    parse_table_rows,
)
from scoreframe.markup.outline import Block, Outline
from scoreframe.markup.tags import attributes_of, extract_text_fragments

META_BOX = "meta"

# Views of the meta box: text fragments only, or all nodes.
META_PIECES = "meta_pieces"
META_NODES = "meta_nodes"

# Maximum bytes of HTML to scan at once. Scanning uses about ten times the input size in memory.
_MAX_BATCH_BYTES = 2**21

# Maximum markup length for caching parse results across pages. Longer markup rarely repeats.
_MAX_CACHED_LENGTH = 512

_TEXT, _INT = pa.string(), pa.int32()
_TABLE_LOCATION_FIELDS = {
    "comment_no": _INT,
    "table_no": _INT,
    "table_id": _TEXT,
    "container_id": _TEXT,
}
_NODE_FIELDS = {
    "node_no": _INT,
    "parent_no": _INT,
    "last_no": _INT,
    "tag": _TEXT,
    "text": _TEXT,
}
_TABLE_TYPE = pa.struct({**_TABLE_LOCATION_FIELDS, "rows": pa.list_(ROW_TYPE)})
_PAGE_METADATA_FIELDS = {
    "divs": pa.list_(pa.struct({"div_id": _TEXT, "first_comment_no": _INT})),
    META_PIECES: pa.list_(_TEXT),
    META_NODES: pa.list_(pa.struct(_NODE_FIELDS)),
    "error": _TEXT,
}
DOCUMENT_TYPE = pa.struct({"tables": pa.list_(_TABLE_TYPE), **_PAGE_METADATA_FIELDS})


@dataclass
class PageScanner:
    """Extracts the requested content from pages. See ``markup.document.parse_document`` for options."""

    tables: Collection[str] | None
    origins: Collection[str]
    sections: Collection[str]
    view: View
    containers: bool
    meta: str | None

    def __post_init__(self):
        self._attributes_of = _cached_if_short(attributes_of, 2**12)
        self._read_chunk = _cached_if_short(read_chunk, 2**14)

    def scan_in_portions(self, batch: pa.Array) -> Iterator[pa.StructArray]:
        """Decode and scan a binary array in sub-batches, producing one record per page in order."""
        for sub_batch in _batch_pages(batch):
            pages = sub_batch.fill_null(b"").to_pylist()
            yield self.scan([page.decode("utf-8", "replace") for page in pages])

    def scan(self, pages: list[str]) -> pa.StructArray:
        """Return one record per page, bisecting a failed batch to isolate malformed pages.

        Only errors caused by page content are caught. Others, such as running out of memory, fail
        the task so that Spark retries it.
        """
        try:
            return self._scan(pages)
        except ValueError as error:
            if len(pages) <= 1:
                return self._scan([""], f"Unreadable page: {error}")
        midpoint = len(pages) // 2
        return pa.concat_arrays(
            [self.scan(pages[:midpoint]), self.scan(pages[midpoint:])]
        )

    def _scan(self, pages: list[str], error: str | None = None) -> pa.StructArray:
        matched_tables, offsets, page_metadata, nested_tables = [], [0], [], []

        def make_placeholder(outline: Outline, table: Block) -> str:
            nested_tables.append((outline, table))
            return PLACEHOLDER_TEMPLATE.format(len(nested_tables) - 1)

        def get_nested_text(index: int) -> str:
            return Outline.escaped_text(*nested_tables[index])

        for html in pages:
            page = Outline(html, self._attributes_of)
            matched_tables += self._tables(page, make_placeholder)
            offsets.append(len(matched_tables))
            page_metadata.append(self._facts(page) | {"error": error})
        locations = pa.array(
            [location for location, _ in matched_tables],
            pa.struct(_TABLE_LOCATION_FIELDS),
        )
        contents = [markup for _, markup in matched_tables]
        rows = parse_table_rows(
            contents, self.sections, self.view, get_nested_text, self._read_chunk
        )
        tables = pa.StructArray.from_arrays(
            [*locations.flatten(), rows], fields=_TABLE_TYPE
        )
        columns = [
            pa.ListArray.from_arrays(offsets, tables),
            *pa.array(page_metadata, pa.struct(_PAGE_METADATA_FIELDS)).flatten(),
        ]
        return pa.StructArray.from_arrays(columns, fields=DOCUMENT_TYPE)

    def _tables(
        self, page: Outline, make_placeholder: Callable
    ) -> Iterator[tuple[tuple, str]]:
        """Yield the location and markup of each requested table, visible tables first."""
        for comment_no, outline in self._parts(page):
            for table_no, table in enumerate(outline.tables(), 1):
                if self.tables is None or table.id in self.tables:
                    container_id = (
                        outline.container_id(table.start) if self.containers else None
                    )
                    if self.containers and comment_no and container_id is None:
                        container_id = page.container_id(
                            page.comment_places[comment_no - 1]
                        )
                    location = comment_no, table_no, table.id, container_id
                    yield location, outline.own_markup(table, make_placeholder)

    def _parts(self, page: Outline) -> Iterator[tuple[int, Outline]]:
        if "visible" in self.origins:
            yield 0, page
        if "hidden" in self.origins:
            for comment_no, comment in enumerate(page.comments, 1):
                if "<" in comment:
                    yield comment_no, Outline(comment, self._attributes_of)

    def _facts(self, page: Outline) -> dict:
        metadata = {}
        if self.containers:
            metadata["divs"] = [
                (div.id, page.first_comment_no(div)) for div in page.divs if div.id
            ]
        if self.meta and (meta_box := page.find_div(META_BOX)):
            content = page.markup[meta_box.start : meta_box.end]
            metadata[self.meta] = (
                page.nodes(meta_box)
                if self.meta == META_NODES
                else extract_text_fragments(content)
            )
        return metadata


def _batch_pages(pages: pa.Array) -> Iterator[pa.Array]:
    """Yield consecutive slices of up to ``_MAX_BATCH_BYTES``. A larger page gets its own slice."""
    start = batch_bytes = 0
    for index, page_bytes in enumerate(
        pc.binary_length(pages).fill_null(0).to_pylist()
    ):
        if index > start and batch_bytes + page_bytes > _MAX_BATCH_BYTES:
            yield pages[start:index]
            start, batch_bytes = index, 0
        batch_bytes += page_bytes
    yield pages[start:]


def _cached_if_short(
    parse: Callable[[str], dict], entries: int
) -> Callable[[str], dict]:
    """Wrap ``parse`` in an LRU cache. Long inputs bypass the cache to bound its memory use."""
    cached_parse = lru_cache(entries)(parse)
    return lambda markup: (
        cached_parse(markup) if len(markup) <= _MAX_CACHED_LENGTH else parse(markup)
    )
