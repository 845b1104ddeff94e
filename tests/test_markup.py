"""Test the page scanner on random and malformed markup. All pages are synthetic."""

import time
import timeit
from unittest.mock import Mock

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from scoreframe.markup.comments import comments
from scoreframe.markup.document import ALL_ORIGINS, parse_document
from scoreframe.markup.grid import BY_POSITION, SECTIONS
from scoreframe.markup.outline import Outline
from scoreframe.markup.scanner import META_NODES, PageScanner
from scoreframe.operators.page_readers import av_and_games
from scoreframe.plans import page_tables
from tests.brute_force.dom import Page
from tests.odd_rows import VALID_PAGE, make_fetch, table
from tests.support import Tables, assert_same_rows


def make_scanner():
    return PageScanner(None, ALL_ORIGINS, SECTIONS, BY_POSITION, True, META_NODES)


def scan(html):
    return make_scanner().scan([html])[0].as_py()


def spread(texts, ends):
    widths = np.diff([0, *ends]) if ends else [1] * len(texts)
    return [text for text, width in zip(texts, widths) for _ in range(width)]


def elements(tags, content, attributes=("",), optional_end=False):
    def render(tag, uppercase, attribute, inner_html, has_end_tag):
        return (
            f"<{tag.upper() if uppercase else tag}{attribute}>{inner_html}"
            + f"</{tag}>" * has_end_tag
        )

    has_end_tag = st.booleans() if optional_end else st.just(True)
    element = st.builds(
        render,
        st.sampled_from(tags),
        st.booleans(),
        st.sampled_from(attributes),
        content,
        has_end_tag,
    )
    return st.lists(element, max_size=3).map("".join)


def blocks(content):
    tooltip_attrs = (
        ' data-tip="see <td> or </tr><tr>"',
        " title='<table id=x><div id=y>'",
    )
    block_attrs = (
        "",
        " id=a",
        ' ID="b"',
        " title='>' id='c'",
        ' id="</table></div>"',
        *tooltip_attrs,
    )
    cells = elements(
        ["td", "th"], content, ("", " colspan=2", *tooltip_attrs), optional_end=True
    )
    sections = elements(
        SECTIONS, elements(["tr"], cells, optional_end=True), optional_end=True
    )
    return elements(["table"], sections, block_attrs) | elements(
        ["div", "span"], content, block_attrs
    )


TEXT = st.sampled_from(
    [
        "",
        " 1,2 ",
        "&amp;&nbsp;",
        "a < b",
        "<br>é",
        "<Time>1</time>",
        "<script>'<td>'</script>",
    ]
)
MARKUP = st.recursive(TEXT, blocks, max_leaves=12)
PAGES = st.recursive(TEXT | MARKUP.map("<!-- {} -->".format), blocks, max_leaves=12)


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(PAGES)
def test_scanner_matches_reference_parser(html):
    actual = [
        (*location, [(row["section"], spread(**row[BY_POSITION])) for row in rows])
        for *location, rows in map(dict.values, scan(html)["tables"])
    ]
    assert actual == [
        (
            t.comment_no,
            t.table_no,
            t.id,
            t.container_id,
            [(r.section, r.spread()) for r in t.rows],
        )
        for t in Page(html).tables
    ]


def test_scanner_handles_truncation_at_any_offset():
    page = f'<div id="meta"><p title="a">x</div><script>1</script>{VALID_PAGE}<!--{VALID_PAGE}-->'
    results = [scan(page[:end]) for end in range(len(page) + 1)]
    assert not any(result["error"] for result in results)
    table_counts = [len(result["tables"]) for result in results]
    assert table_counts == sorted(table_counts)
    assert table_counts[-1] == 2


MALFORMED_FRAGMENTS = ["<!--", "<a ", '<td a="', "<script ", "<tr><td>", "<b></i>"]
MALFORMED_FRAGMENTS += ["<div id=a></div><!--<b>-->", "<div id=a><!--<table>-->"]


@pytest.mark.parametrize("piece", MALFORMED_FRAGMENTS)
def test_repeated_malformed_markup_scans_in_subquadratic_time(piece):
    def seconds_per_fragment(count):
        page = '<div id="meta"><table><tr><td>' + piece * count
        timings = timeit.repeat(
            lambda: make_scanner().scan([page]), timer=time.thread_time, number=1
        )
        return min(timings) / count

    assert seconds_per_fragment(10_000) < 5 * seconds_per_fragment(500)


def test_extracts_valid_table_alongside_many_unclosed_tables(spark, tmp_path):
    fetch = make_fetch(1, "a", VALID_PAGE + "<table><tr><td>x&amp;" * 1000)
    data_dir = Tables.write(tmp_path, player_fetches=[fetch]).dir
    assert page_tables.table_inventory(spark, data_dir).count() == 1001
    cells_df = page_tables.page_cells(spark, data_dir)
    assert cells_df.filter("table_no = 1 and text = '16'").count() == 1
    nested_df = cells_df.filter("table_no > 1").select("table_no", "text")
    assert_same_rows(
        nested_df, [(table_no, "x&" * (1002 - table_no)) for table_no in range(2, 1002)]
    )


@pytest.mark.parametrize(
    ("sections", "view"), [(SECTIONS, None), (["tfoot"], BY_POSITION)]
)
def test_nested_text_is_not_materialised_unless_requested(sections, view):
    scanner = PageScanner(None, ALL_ORIGINS, sections, view, True, None)
    result = scanner.scan([f"<table><tr><td>{'x' * 100}" * 50_000])
    assert len(result.field("tables")[0]) == 50_000


@pytest.mark.parametrize("width", [2, 1200, 10**12])
def test_supports_arbitrarily_large_colspan(spark, width):
    page = (
        f"<table id=receiving_and_rushing><thead><th>Season<th colspan={width - 1}>A<th>B<th>AV"
        f"<th>G<tbody><th colspan=٢>2015<td colspan={width}>Did not play<td>7<td>16"
    )
    totals_df = av_and_games(spark.createDataFrame([(page,)], "html string"))
    assert totals_df.first() == (7, 16, "Success")


def test_scanner_propagates_memory_error(monkeypatch):
    monkeypatch.setattr(Outline, "tables", Mock(side_effect=MemoryError))
    with pytest.raises(MemoryError):
        scan(VALID_PAGE)


def test_comment_numbering_matches_between_jvm_and_scanner(spark):
    commented_table = "<!--<table></table>-->"
    comments_by_prefix = {
        "<!---->": [""],
        "<!-->-->": [">"],
        "<!-- <!-- -- > --->": [" <!-- -- > -"],
        "<<!--a-->": ["a"],
        "<Script\n><!--a--></sCRIPT\n><scripts><!--b-->": ["b"],
        "<!--<script>--></script>": ["<script>"],
        "<b>-" * 100_000: [],
    }
    pages_df = spark.createDataFrame(
        [(prefix + commented_table + "<!-- x",) for prefix in comments_by_prefix],
        "html string",
    )
    rows = (
        pages_df.coalesce(1).select(comments(), parse_document(tables=None)).collect()
    )
    for prefix_comments, (texts, doc) in zip(comments_by_prefix.values(), rows):
        assert texts == [*prefix_comments, "<table></table>"]
        assert [parsed_table.comment_no for parsed_table in doc.tables] == [len(texts)]


def test_unreadable_page_affects_only_its_own_row(spark):
    oversized_entity_page = table((2015, "&#" + "9" * 5000 + ";", 1))
    raw_rows = [
        (1, VALID_PAGE.encode()),
        (2, oversized_entity_page.encode()),
        (3, b"\xff\xfe" + VALID_PAGE.encode()),
    ]
    pages_df = spark.createDataFrame(raw_rows, "id int, html binary").coalesce(1)
    pages_df = pages_df.withColumn("html", col("html").cast("string"))
    valid_row, unreadable_row, invalid_utf8_row = av_and_games(pages_df).collect()
    assert valid_row[1:] == invalid_utf8_row[1:] == (7, 16, "Success")
    assert unreadable_row.career_av is None
    assert unreadable_row.note.startswith("Unreadable page")
