"""Main content extraction from web pages, based on line-block text density.

Stripping markup leaves one line per text block and empty lines in place of layout and boilerplate. Text lengths are
summed over a sliding window of lines. The article starts where the sum reaches a threshold and ends where it drops to
zero. If one container element holds enough of that text, the region expands to the container's bounds. The only content
then trimmed from the ends is text before the headline, text outside the page's article or main element, and bare labels
below the threshold. Pages are processed independently, so no shuffle is required.
"""

import itertools
import re
from collections import Counter
from collections.abc import Hashable, Iterator
from html import unescape
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from watchloom.llm.corpus import map_texts, prepare_text_rows

# HTML tags by effect on the text: void (no end tag), block (new line), layout (empty line) and boilerplate (dropped).
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_ITEM_TAGS = frozenset("dd dt li td th tr".split())
_BLOCK_TAGS = (
    _HEADING_TAGS
    | _ITEM_TAGS
    | set(
        "address blockquote caption dl figcaption figure hr ol p pre summary ul".split()
    )
)
_LAYOUT_TAGS = frozenset(
    "article aside body center details div fieldset footer form header main nav section table".split()
)
_BOILERPLATE_TAGS = frozenset(
    "aside audio button dialog footer form menu nav object select svg template video".split()
)

# Keywords in a class, id or role attribute that commonly indicate boilerplate.
_BOILERPLATE_NAME = re.compile(
    r"""(?<![a-z])(?<!has.)(?<!with.)(?<!no.)(?<!tag.)(?<!category.)
    (?:ad|advert|advertisement|advertising|alert|banner|breadcrumb|comment|complementary|consent|contentinfo|cookie
    |dialog|footer|masthead|menu|modal|nav|navbar|navigation|newsletter|notice|pagination|popup|promo|related|reply
    |share|sidebar|social|sponsor|sponsored|subscribe|toolbar|widget)s?(?![a-z])""",
    re.VERBOSE,
)
_HEADER_NAME = re.compile(r"(?<![a-z])(?<!has.)(?<!with.)header(?![a-z])")
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")

# Unclosed markup extends to the end of the page, as in a browser. This also keeps the scan linear.
_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
    |<(?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</(?P=raw)\s*>|\Z)
    |(?P<breaks>(?:<br\s*+/?>\s*+){2,}+)
    |<(?P<closing>/)?(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*"[^"]*"|=\s*'[^']*'|=)*+)(?:>|\Z)
    |<[!?/][^>]*+(?:>|\Z)""",
    re.VERBOSE | re.DOTALL | re.IGNORECASE,
)

# Lines at or above this link density are treated as menu entries, except for paragraphs and headings.
_MENU_LINK_DENSITY = 0.8

# Weight multiplier for text inside an article or main element.
_MARKED_WEIGHT = 4


class Line(NamedTuple):
    """A text block, or an empty line by default.

    ``holder`` identifies the enclosing layout container. ``is_loose`` flags bare text outside any paragraph, heading
    or list.
    """

    text: str = ""
    holder: Hashable = None
    is_marked: bool = False
    is_headline: bool = False
    in_article: bool = False
    is_loose: bool = False


class _Element(NamedTuple):
    """An open HTML element and the state inherited from its ancestors."""

    number: int = -1
    tag: str = ""
    block: str = ""
    holder: Hashable = None
    in_furniture: bool = False
    in_header: bool = False
    in_main: bool = False
    in_article: bool = False
    in_link: bool = False

    def child(self, tag: str, attribute_text: str, element_id: int) -> "_Element":
        attributes = {
            name: "".join(values)
            for name, *values in _ATTRIBUTE.findall(attribute_text.lower())
        }
        is_main = tag == "main" or attributes.get("role") == "main"
        # Ignore heading ids, which just repeat the heading text, and page-level classes, which don't describe sections.
        name_attrs = ("class",) if tag in _HEADING_TAGS else ("class", "id", "role")
        names = (
            ""
            if is_main or tag in ("html", "body")
            else " ".join(attributes.get(name, "") for name in name_attrs)
        )
        is_hidden = "hidden" in attributes or "display:none" in attributes.get(
            "style", ""
        ).replace(" ", "")
        is_boilerplate = (
            tag in _BOILERPLATE_TAGS
            or is_hidden
            or bool(_BOILERPLATE_NAME.search(names))
        )
        return _Element(
            element_id,
            tag,
            tag if tag in _BLOCK_TAGS or tag in _LAYOUT_TAGS else self.block,
            self._holder_of(tag, attributes.get("class"), element_id),
            is_boilerplate or (self.in_furniture and not is_main),
            tag == "header"
            or bool(_HEADER_NAME.search(names))
            or (self.in_header and not is_main),
            self.in_main or is_main or tag == "article",
            self.in_article or tag == "article",
            self.in_link or (tag == "a" and "href" in attributes),
        )

    @property
    def is_shown(self) -> bool:
        """Whether to extract this element's text. Excludes boilerplate and all header text but main-content headings."""
        return not self.in_furniture and (
            not self.in_header or (self.in_main and self.block in _HEADING_TAGS)
        )

    def _holder_of(self, tag: str, classes: str | None, element_id: int) -> Hashable:
        """Return a child's container key, shared within an article and among sibling sections or same-class siblings."""
        if tag == "article":
            return element_id
        if self.in_article or not (tag in _LAYOUT_TAGS or tag == "td"):
            return self.holder
        return (
            (self.number, tag, classes) if classes or tag == "section" else element_id
        )


class _MarkupStripper:
    """Builds lines from a stream of tags and text, tolerating malformed nesting."""

    def __init__(self) -> None:
        self.lines: list[Line] = []
        self._open = [_Element()]
        self._open_tags = Counter()
        self._numbers = itertools.count()
        self._parts: list[str] = []
        self._link_chars = 0

    def text(self, text: str) -> None:
        if text and self._open[-1].is_shown:
            self._parts.append(unescape(text))
            self._link_chars += (
                len(self._parts[-1].strip()) + 1 if self._open[-1].in_link else 0
            )

    def start(self, tag: str, attributes: str) -> None:
        self.end_line(tag)
        if tag in _BLOCK_TAGS or tag in _LAYOUT_TAGS:
            self._close("p")
        if tag == "a" or (tag in _ITEM_TAGS and self._open[-1].block == tag):
            self._close(tag)
        if tag == "br":
            self.text(" ")
        elif tag not in _VOID_TAGS and not (tag == "svg" and attributes.endswith("/")):
            self._open.append(
                self._open[-1].child(tag, attributes, next(self._numbers))
            )
            self._open_tags[tag] += 1

    def end(self, tag: str) -> None:
        self.end_line(tag)
        self._close(tag)

    def end_line(self, tag: str) -> None:
        """Flush the current line on a block or layout tag. Layout tags also add an empty line, except in articles."""
        if tag not in _BLOCK_TAGS and tag not in _LAYOUT_TAGS:
            return
        element = self._open[-1]
        text = " ".join("".join(self._parts).split())
        is_prose = (
            element.block == "p"
            or element.block in _HEADING_TAGS
            or self._link_chars < _MENU_LINK_DENSITY * len(text)
        )
        if text and is_prose:
            is_bare_text = element.block not in _BLOCK_TAGS or element.block == "td"
            self.lines.append(
                Line(
                    text,
                    element.holder,
                    element.in_main,
                    element.block == "h1",
                    element.in_article,
                    is_bare_text,
                )
            )
        if tag == "article" or (
            not element.in_article and (tag in _LAYOUT_TAGS or (text and not is_prose))
        ):
            self.lines.append(Line())
        self._parts, self._link_chars = [], 0

    def _close(self, tag: str) -> None:
        remaining = self._open_tags[tag] - 1
        while 0 <= remaining < self._open_tags[tag]:
            self._open_tags[self._open.pop().tag] -= 1


def strip_markup(html: str) -> list[Line]:
    stripper, position = _MarkupStripper(), 0
    for markup in _MARKUP.finditer(html):
        stripper.text(html[position : markup.start()])
        position = markup.end()
        if markup["breaks"]:
            stripper.end_line("p")
        elif markup["closing"]:
            stripper.end(markup["tag"].lower())
        elif markup["tag"]:
            stripper.start(markup["tag"].lower(), markup["attributes"])
    stripper.text(html[position:])
    stripper.end_line("body")
    return stripper.lines


def find_dense_regions(
    lengths: np.ndarray, window_size: int, threshold: int
) -> Iterator[slice]:
    """Yield a slice for each text-dense region, using a sliding-window sum of line lengths.

    A region starts where the sum reaches ``threshold`` (or its maximum on a sparse page) and ends where it drops to
    zero. Short lines at either end are included only if no empty line separates them from a dense window.
    """
    if not lengths.any():
        return
    window_sums = np.convolve(lengths, np.ones(window_size, int))[window_size - 1 :]
    dense_windows = np.flatnonzero(window_sums >= min(threshold, window_sums.max()))
    non_empty = np.flatnonzero(lengths)
    gaps = np.concatenate([[-1], np.flatnonzero(lengths == 0), [len(lengths)]])
    region_ids = np.cumsum(window_sums == 0)[dense_windows]
    for windows in np.split(dense_windows, np.flatnonzero(np.diff(region_ids)) + 1):
        first, last = non_empty[
            np.searchsorted(non_empty, [windows[0], windows[-1] + window_size]) - [0, 1]
        ]
        gap_before, gap_after = gaps[np.searchsorted(gaps, [first, last]) - [1, 0]]
        yield slice(gap_before + 1, gap_after)


def _find_continuation_lines(
    lines: list[Line], region: slice, seed_line: Line, threshold: int
) -> list[int]:
    """Return indices of lines in ``region`` that continue ``seed_line``'s content. Article elements are not extended."""
    if seed_line.in_article:
        return []
    container_lengths = Counter()
    for line in lines[region]:
        container_lengths[line.holder] += len(line.text)
    return [
        i
        for i, line in enumerate(lines[region], region.start)
        if line.text
        and line.is_marked >= seed_line.is_marked
        and (not line.is_loose or container_lengths[line.holder] >= threshold)
    ]


def _select_article_lines(
    lines: list[Line], window_size: int, threshold: int, min_fraction: float
) -> list[Line]:
    """Select the best region's lines, scored by text length with a boost for headlines and single-container text."""
    weights = np.array(
        [
            len(line.text) * _MARKED_WEIGHT**line.is_marked
            + threshold * line.is_headline
            for line in lines
        ]
    )
    if not (regions := list(find_dense_regions(weights, window_size, threshold))):
        return []

    def find_main_container(region: slice) -> tuple[Hashable, int]:
        container_weights = Counter()
        for line, weight in zip(lines[region], weights[region]):
            container_weights[line.holder] += weight
        return container_weights.most_common(1)[0]

    def score_region(region: slice) -> int:
        has_headline = any(line.is_headline for line in lines[region])
        return (weights[region].sum() + 2 * find_main_container(region)[1]) * (
            1 + has_headline
        )

    best_region = max(regions, key=score_region)
    (container, container_weight), total_weight = (
        find_main_container(best_region),
        weights[best_region].sum(),
    )
    container_indices = [
        i for i, line in enumerate(lines) if line.text and line.holder == container
    ]
    if len(container_indices) > 1 and container_weight >= min_fraction * total_weight:
        headline_indices = [
            i
            for i in range(best_region.start, container_indices[0] + 1)
            if lines[i].is_headline
        ]
        search_end = next(
            i
            for i in itertools.count(best_region.stop)
            if not weights[i : i + window_size].any()
        )
        article_indices = container_indices + _find_continuation_lines(
            lines,
            slice(best_region.start, search_end),
            lines[container_indices[0]],
            threshold,
        )
        return lines[
            max(headline_indices, default=min(article_indices)) : max(article_indices)
            + 1
        ]
    # Without a dominant container, the article may span several long regions.
    return [
        line
        for region in regions
        if weights[region].sum() >= min_fraction * total_weight
        for line in lines[region]
    ]


def main_text(
    html: str, window_size: int = 3, threshold: int = 120, min_fraction: float = 0.4
) -> str:
    """Return the article's text blocks in document order, separated by empty lines."""
    lines = _select_article_lines(
        strip_markup(html.removeprefix("\ufeff")), window_size, threshold, min_fraction
    )
    return "\n\n".join(line.text for line in lines if line.text)


def extract_main_text(
    pages_df: DataFrame, window_size: int = 3, threshold: int = 120
) -> DataFrame:
    """Extract the main text from the full HTML of each ``(page_id, url, html)`` row as ``(page_id, url, text)``.

    HTML entities are decoded, whitespace within a block is collapsed, and blocks are separated by an empty line. Null
    or boilerplate-only pages produce empty text. Null ids, null URLs and duplicate rows are preserved.
    """

    def extract_batch(htmls: pa.Array) -> list[list[str]]:
        return [[main_text(html, window_size, threshold) for html in htmls.to_pylist()]]

    return map_texts(
        prepare_text_rows(pages_df, ["page_id", "url"], "html"),
        extract_batch,
        "text STRING",
    )
