"""Extract the main content of a web page using text and punctuation ratios per tag path.

Article paragraphs share a tag path from the root, and that path contains long, punctuated text;
menus and notices have other paths with little text. For each page, these features are aggregated
by path, combined into one score, smoothed over neighbouring paths and compared with a
threshold. See Wu et al., "Web News Extraction via Path Ratios", 2013.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from scoreframe.llm.page_blocks import HEADING_TAGS, TextBlock, Element, PageBlocks
from scoreframe.llm.texts import sanitize_utf8

# Tags, and keywords in class names, ids and roles, that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement advertising alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies dialog discussion footer header masthead "
    "menu modal nav navbar navigation newsletter notice pagination popup promo recommended related "
    "replies reply share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)

# Tags that structure body text rather than page layout.
_TEXT_TAGS = HEADING_TAGS | frozenset(
    "blockquote caption dd dl dt figcaption figure hgroup li ol p pre ul".split()
)

# Score multipliers for paths inside an ``article`` or ``main``, and in the headline's container.
_ARTICLE_BOOST = 4.0
_HEADLINE_BOOST = 4.0

# Decay factor applied each time a score propagates out of a layout element.
_DECAY = 0.4

_PUNCTUATION = ".,;:!?。，、；：！？"
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass(eq=False)
class TagPath:
    """A group of elements with the same sequence of tags and names from the root, and their text."""

    parent: TagPath | None
    tag: str
    is_furniture: bool = False
    article: TagPath | None = None
    n_elements: int = 0
    blocks: list[TextBlock] = field(default_factory=list)

    def __post_init__(self):
        # The innermost layout element, which is the visual container of this text.
        self.box: TagPath = self.parent.box if self.tag in _TEXT_TAGS else self

    def is_prose(self) -> bool:
        """Check whether the path has text that is neither boilerplate nor mostly links."""
        link_chars = sum(block.link_chars for block in self.blocks)
        is_mostly_links = 2 * link_chars > sum(len(block.text) for block in self.blocks)
        return (
            bool(self.blocks)
            and not self.is_furniture
            and (self.tag == "h1" or not is_mostly_links)
        )

    def fused_ratios(self) -> float:
        """Return the geometric mean of text length and punctuation count per containing element.

        An article's paragraphs share one container, whereas each comment or teaser has its own.
        """
        text_chars = sum(len(block.text) - block.link_chars for block in self.blocks)
        punctuation_chars = sum(
            map("".join(block.text for block in self.blocks).count, _PUNCTUATION)
        )
        elements = (block.element for block in self.blocks)
        containers = {
            element if element.child_tags else element.parent for element in elements
        }
        return (text_chars * (punctuation_chars + 1)) ** 0.5 / len(containers)


def extract_main_text(pages: DataFrame, *, threshold: float = 0.6) -> DataFrame:
    """Add a ``text`` column with the article from each page's full ``html``, one line per block.

    A path is content if its smoothed score is at least ``threshold`` times the page's maximum.
    Character references are decoded, and whitespace within a block is collapsed to one space.

    All rows, including duplicates, and all columns are preserved, except that an existing ``text``
    is replaced. Empty input returns no rows. A page that is null, empty or has no article yields
    empty text. Tied paths are kept or dropped together, and malformed HTML is parsed best-effort.
    Time and memory are linear in the page size, and no shuffle is required.
    """

    @arrow_udf("string")
    def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(
                [extract_article_text(html.as_py(), threshold) for html in batch],
                pa.string(),
            )

    return pages.withColumn("text", extract(sanitize_utf8("html")))


def extract_article_text(html: str, threshold: float = 0.6) -> str:
    """Extract the article text from a single HTML page."""
    page = PageBlocks(html)
    path_by_element = _build_tag_paths(page)
    paths = list(dict.fromkeys(path_by_element.values()))
    prose_paths = [path for path in paths if path.is_prose()]
    smoothed = _smooth_scores(paths, _score_paths(paths, prose_paths))
    cutoff = threshold * max((smoothed[path] for path in prose_paths), default=0)
    # Use a lower cutoff for headlines, which may be just outside the article's container.
    content_paths = {
        p
        for p in prose_paths
        if smoothed[p] >= (cutoff * _DECAY if p.tag == "h1" else cutoff)
    }
    return "\n".join(
        block.text
        for block in page.blocks
        if path_by_element[block.element] in content_paths
    )


def _build_tag_paths(page: PageBlocks) -> dict[Element, TagPath]:
    """Map each element to its tag path, parents first, and assign each text block to its path."""
    wrappers = _find_article_wrappers(page)
    path_by_element = {page.elements[0]: TagPath(None, "")}
    path_by_key: dict[tuple, TagPath] = {}
    for element in page.elements[1:]:
        parent = path_by_element[element.parent]
        key = (
            parent,
            element.tag,
            element.names or _structure_signature(element),
            element in wrappers,
        )
        if key not in path_by_key:
            # A headline is part of its article even when nested in a header.
            ancestor = parent.article or parent if element.tag == "h1" else parent
            is_boilerplate = ancestor.is_furniture or (
                element not in wrappers and _has_boilerplate_marker(element)
            )
            path = path_by_key[key] = TagPath(
                parent, element.tag, is_boilerplate, parent.article
            )
            if element.tag in ("article", "main"):
                path.article = path
        path_by_element[element] = path_by_key[key]
        path_by_key[key].n_elements += 1
    for block in page.blocks:
        path_by_element[block.element].blocks.append(block)
    return path_by_element


def _structure_signature(element: Element) -> frozenset[str] | None:
    """Return the child tags used to distinguish layout elements with no class, role or id."""
    return frozenset(element.child_tags) if element.tag in ("div", "td") else None


def _has_boilerplate_marker(element: Element) -> bool:
    words = map(str.lower, _NAME_WORD_PATTERN.findall(element.names))
    has_boilerplate_name = (
        element.tag not in HEADING_TAGS and not _BOILERPLATE_NAMES.isdisjoint(words)
    )
    return element.tag in _BOILERPLATE_TAGS or has_boilerplate_name


def _find_article_wrappers(page: PageBlocks) -> set[Element]:
    """Find the article's wrapper elements, where markers such as ``with-sidebar`` are ignored.

    A wrapper contains the page's ``body`` or ``main``, or a headline and most of the other text.
    """
    char_counts = dict.fromkeys(page.elements, 0)
    for block in page.blocks:
        if block.element.tag != "h1":
            char_counts[block.element] += len(block.text) - block.link_chars
    main_ancestors = {
        element for element in page.elements if element.tag in ("body", "main")
    }
    h1_ancestors = {element for element in page.elements if element.tag == "h1"}
    for element in reversed(page.elements[1:]):
        char_counts[element.parent] += char_counts[element]
        for ancestors in (main_ancestors, h1_ancestors):
            if element in ancestors:
                ancestors.add(element.parent)
    half_total = char_counts[page.elements[0]] / 2
    return main_ancestors | {
        el for el in h1_ancestors if char_counts[el] > half_total and el.tag != "header"
    }


def _score_paths(
    paths: list[TagPath], prose_paths: list[TagPath]
) -> dict[TagPath, float]:
    under_headline = {path.box for path in prose_paths if path.tag == "h1"}
    for path in paths:
        if path.parent in under_headline:
            under_headline.add(path)
    return {
        path: path.fused_ratios()
        * (_ARTICLE_BOOST if path.article else 1)
        * (_HEADLINE_BOOST if path in under_headline else 1)
        for path in prose_paths
    }


def _smooth_scores(
    paths: list[TagPath], scores: dict[TagPath, float]
) -> dict[TagPath, float]:
    """Propagate scores to neighbouring paths so that headings and short lines are retained.

    A score applies to everything in its container and propagates upwards with ``_DECAY`` per layout
    element. There is no decay within an ``article``, which counts as one container, or from
    repeated elements such as the sections of a text.
    """
    smoothed = dict.fromkeys(paths, 0.0)
    for path, score in scores.items():
        smoothed[path.box] = max(smoothed[path.box], score)
    for path in reversed(paths[1:]):
        is_in_article = (
            path.article not in (None, path) and path.article.tag == "article"
        )
        propagated = smoothed[path] * (
            1 if is_in_article or path.n_elements > 1 else _DECAY
        )
        smoothed[path.parent] = max(smoothed[path.parent], propagated)
    for path in paths[1:]:
        smoothed[path] = max(smoothed[path], smoothed[path.parent])
    return smoothed
