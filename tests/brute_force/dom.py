"""A full DOM tree, built with the standard library's HTML parser."""

import re
from functools import cache
from html.parser import HTMLParser

from tests.brute_force.values import (
    sum_or_default,
    parse_cell_number,
    first,
    get_or_none,
    to_int,
    trim,
)

SEASON_TABLE = "receiving_and_rushing"
VOID_TAGS = {"br", "hr", "img", "input", "link", "meta", "wbr"}
SECTION_TAGS = {"thead", "tbody", "tfoot"}

# Open elements that each start tag implicitly closes, scoped to the nearest enclosing table.
IMPLIED_END_TAGS = {
    "p": {"p"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"tr", "td", "th"},
    **{name: SECTION_TAGS | {"tr", "td", "th"} for name in SECTION_TAGS},
}


class Node:
    def __init__(self, tag, parent, attributes=(), data=None):
        self.tag = tag
        self.parent = parent
        self.data = data
        self.children = []
        self.attributes = {
            name: value or "" for name, value in reversed(list(attributes))
        }
        if parent:
            parent.children.append(self)

    def walk(self):
        for child in self.children:
            yield child
            yield from child.walk()

    def outward(self):
        node = self.parent
        while node:
            yield node
            node = node.parent

    def all(self, tag, element_id=None):
        matches = (node for node in self.walk() if node.tag == tag)
        return [
            node for node in matches if element_id in (None, node.attributes.get("id"))
        ]

    def pieces(self):
        return [node.data for node in self.all("#text")]

    def text(self):
        return trim("".join(self.pieces()))

    def nearest(self, *tags):
        return first(node for node in self.outward() if node.tag in tags)

    def container_id(self):
        divs = (node for node in self.outward() if node.tag == "div")
        return first(div.attributes["id"] for div in divs if "id" in div.attributes)


class TreeBuilder(HTMLParser):
    def __init__(self, html):
        super().__init__()
        self.root = self.at = Node("#root", None)
        self.feed(html)
        self.close()

    def handle_starttag(self, tag, attrs):
        for node in [self.at, *self.at.outward()]:
            if node.tag == "table":
                break
            if node.tag in IMPLIED_END_TAGS.get(tag, ()):
                self.at = node.parent
        if tag in ("td", "th") and self.at.tag in SECTION_TAGS | {"table"}:
            self.at = Node("tr", self.at)
        node = Node(tag, self.at, attrs)
        if tag not in VOID_TAGS:
            self.at = node

    def handle_endtag(self, tag):
        node = self.at if self.at.tag == tag else self.at.nearest(tag)
        if node:
            self.at = node.parent

    def handle_data(self, data):
        if self.at.tag != "script":
            Node("#text", self.at, data=data)

    def handle_comment(self, data):
        Node("#comment", self.at, data=data)


class Row:
    def __init__(self, node):
        section = node.nearest("table", *SECTION_TAGS).tag
        self.section = "tbody" if section == "table" else section
        self.classes = node.attributes.get("class", "").split()
        cells = (cell for cell in node.walk() if cell.tag in ("td", "th"))
        self.cells = [cell for cell in cells if cell.nearest("tr") is node]

    def spread(self):
        texts = []
        for cell in self.cells:
            colspan = cell.attributes.get("colspan", "")
            texts += [cell.text()] * (max(int(colspan), 1) if colspan.isdigit() else 1)
        return texts

    def cell(self, stat, tags=("td",)):
        stat_cells = (
            cell for cell in self.cells if cell.attributes.get("data-stat") == stat
        )
        return first(cell for cell in stat_cells if cell.tag in tags)

    def text(self, stat, tags=("td",)):
        cell = self.cell(stat, tags)
        return (cell and cell.text()) or None

    def whole(self, stat, tags=("td",)):
        return to_int(parse_cell_number(self.text(stat, tags)))


class Table:
    def __init__(self, node, table_no, comment_no=0, comment=None):
        self.id = node.attributes.get("id")
        self.table_no = table_no
        self.comment_no = comment_no
        self.origin = "hidden" if comment else "visible"
        self.container_id = node.container_id()
        if comment and self.container_id is None:
            self.container_id = comment.container_id()
        self.rows = [Row(row) for row in node.all("tr") if row.nearest("table") is node]
        self.head, self.body, footer_rows = (
            [row for row in self.rows if row.section == section]
            for section in ("thead", "tbody", "tfoot")
        )
        self.footer = first(footer_rows)
        self.columns = self.head[-1].spread() if self.head else []
        self.data = [row.spread() for row in self.rows if row.section != "thead"]

    def position(self, column, normalize=str):
        if isinstance(column, int):
            return column if column < len(self.columns) else None
        return first(
            i
            for i, name in enumerate(self.columns)
            if normalize(name) == normalize(column)
        )

    def year_rows(self, normalize=str):
        season_idx = self.position("Season", normalize)
        return [
            row
            for row in self.data
            if re.fullmatch("[0-9]{4}", get_or_none(row, season_idx) or "")
        ]

    def total(self, column, default=None, normalize=str):
        column_idx = self.position(column, normalize)
        season_idx = self.position("Season", normalize)
        if column_idx is None or season_idx is None:
            return None
        row_by_season = {
            row[season_idx]: row for row in reversed(self.year_rows(normalize))
        }
        return sum_or_default(
            (
                parse_cell_number(get_or_none(row, column_idx))
                for row in row_by_season.values()
            ),
            default,
        )


class Page:
    def __init__(self, html):
        self.root = TreeBuilder(html).root
        self.comment_nodes = self.root.all("#comment")
        self.comments = [node.data for node in self.comment_nodes]
        self.meta = first(self.root.all("div", "meta"))
        self.tables = [
            Table(node, table_no)
            for table_no, node in enumerate(self.root.all("table"), 1)
        ]
        for comment_no, comment in enumerate(self.comment_nodes, 1):
            for table_no, node in enumerate(
                TreeBuilder(comment.data).root.all("table"), 1
            ):
                self.tables.append(Table(node, table_no, comment_no, comment))

    def table(self, origin=None, table_id=SEASON_TABLE):
        return first(
            t for t in self.tables if t.id == table_id and origin in (None, t.origin)
        )

    def container_table(self):
        div = first(self.root.all("div", "all_" + SEASON_TABLE))
        comment = div and first(div.all("#comment"))
        comment_no = comment and self.comment_nodes.index(comment) + 1
        return first(table for table in self.tables if table.comment_no == comment_no)

    def footer_whole(self, stat, origin="visible", table_id=SEASON_TABLE):
        table = self.table(origin, table_id)
        return table and table.footer and table.footer.whole(stat)

    def recognition(self):
        return first(text for text in self.comments if "Recognition" in text)


@cache
def parse(html):
    return Page(html or "")
