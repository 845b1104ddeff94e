"""Tests for article extraction from generated pages and synthetic layouts."""

import html
import re
from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from scoreframe.llm.jobs import page_main_text
from scoreframe.llm.main_text import extract_main_text, extract_article_text
from tests.llm.corpus import (
    get_executed_plan,
    prose,
    random_sentence,
    with_conflicting_columns,
)

RANDOM = Random(16)
BLOCKS = [
    "The headline",
    prose(RANDOM, 4),
    "A heading",
    "Short.",
    "an item",
    prose(RANDOM, 3),
]
TITLE = f"<h1>{BLOCKS[0]}</h1>"
BODY = "<p>{1}<h2>{2}</h2><p>{3}</p><ul><li>{4}</ul><p>{5}".format(*BLOCKS)
MENU = "".join(
    f'<li><a href="/{i}">{random_sentence(RANDOM, 3)}</a>' for i in range(30)
)
COMMENTS = "".join(
    f"<div><b>Reader</b><p>{prose(RANDOM, 4)}</p></div>" for _ in range(12)
)
NOTE = f"<p>{prose(RANDOM, 3)}</p>"

LAYOUTS = {
    "semantic": (
        f"<header><h1>Site</h1><nav><ul>{MENU}</ul></nav></header><main><article>{TITLE}"
        f"<div class=ad>{NOTE}</div>{BODY}<form>{NOTE}</form></article><section id=comments>"
        f"{COMMENTS}</section></main><aside><article>{NOTE}</article></aside><footer>{NOTE}"
    ),
    "named": (
        f'<div class="cookieBanner">{NOTE}</div><div class="page with-sidebar">'
        f"<div class=post>{TITLE}{BODY}</div><div class=sidebar>{NOTE}</div></div>"
    ),
    "meaningless names": (
        f"<div class=a1><ul>{MENU}</ul></div><div class=a2>{NOTE}</div><div class=a3>{TITLE}"
        f"{BODY}</div><div class=a4>{COMMENTS}</div><div class=a5>{random_sentence(RANDOM)}</div>"
    ),
    "no names": (
        f"<div><ul>{MENU}</ul></div><div>{NOTE}</div><div>{TITLE}{BODY}</div><div>{COMMENTS}</div>"
    ),
    "sections": (
        "<div class=a><h1>{0}</h1><section><p>{1}</section><h2>{2}</h2><p>{3}<section><ul><li>{4}"
        "</ul><p>{5}</section></div><div class=b>Short notice.</div>"
    ).format(*BLOCKS),
    "divs as paragraphs": (
        f"<div class=a>{TITLE}<div>{'</div><div>'.join(BLOCKS[1:])}</div></div><div class=b>{NOTE}"
    ),
    "headline apart": f"<div class=x>{TITLE}<div class=y>{BODY}</div></div><div class=z>{NOTE}",
    "headline in a header": f"<article><header>{TITLE}<p>By us, today.</header>{BODY}</article>",
    "table": f"<table><tr><td class=l><ul>{MENU}</ul><td class=m>{TITLE}{BODY}<td class=r>{NOTE}",
    "all in a form": f"<form><div class=m>{TITLE}{BODY}</div><div class=r>{NOTE}</div></form>",
}

FRAGMENTS = "< > </ <! <![ <? <!-- --> p li td a b svg div & &# = ' x.".split()


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert (
        extract_article_text(f"<html><body>{LAYOUTS[layout]}</body></html>").split("\n")
        == BLOCKS
    )


def test_extracts_articles_from_generated_pages(spark, corpus_dir, corpus_rows):
    expected = []
    for page in corpus_rows("pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        parts = [
            re.sub("<[^>]*>", "", part) for part in re.split("</?(?:p|h1|br)>", article)
        ]
        text = "\n".join(
            filter(None, (" ".join(html.unescape(part).split()) for part in parts))
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert sorted(map(tuple, page_main_text(spark, corpus_dir).collect())) == sorted(
        expected
    )


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<P title='a > b'>Fish &amp;\n\t<b>ch</b>ips&#33; &lt;p&gt;",
            "Fish & chips! <p>",
        ),
        (
            "<title>T</title><script>'<p>x'</script><p>a<!-- <p>b -->c<br>d<p hidden>e",
            "ac\nd",
        ),
        ("<p><b>One.<p>Two.</b> Three.</p><a href='cut", "One.\nTwo. Three."),
        ("<![weird]><p>One. <!-- never closed <p>Two.", "One."),
        (f"&#{'0' * 5000}65;&#{'9' * 5000};", "A\ufffd"),
        ("no markup at all", "no markup at all"),
        (f"<nav><ul>{MENU}</ul></nav><article></article><footer>{NOTE}</footer>", ""),
    ],
    ids=lambda value: ascii(value[:20]),
)
def test_parses_html_like_a_browser(page, text):
    assert extract_article_text(page) == text


@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_arbitrary_markup_yields_trimmed_lines(fragments):
    assert all(
        line == line.strip()
        for line in extract_article_text("".join(fragments)).split("\n")
    )


def test_edge_case_rows(spark):
    nested_page = "<div>" * 50_000 + "Deep."
    long_page = "<article>" + "<p>Again, again." * 50_000
    rows = [(None, None), (1, ""), (2, nested_page), (2, nested_page), (3, long_page)]
    pages = spark.createDataFrame(rows, "page_id bigint, html string")
    actual = extract_main_text(with_conflicting_columns(pages, "text"))
    expected = ["", "", "Deep.", "Deep.", "\n".join(["Again, again."] * 50_000)]
    assert [
        row.text for row in actual.collect()
    ] == expected and "Exchange" not in get_executed_plan(actual)
    assert extract_main_text(pages.limit(0)).collect() == []
