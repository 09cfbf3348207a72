"""Main content extraction from HTML using text-to-tag ratios (Weninger, Hsu and Han, WWW 2010).

A streaming parser splits each page into *lines*, one per text block, regardless of line breaks in
the source. A line's ratio is its number of prose characters per tag. The ratios are smoothed with
a Gaussian kernel and split into a low-density and a high-density cluster. Page regions that
contain high-density lines are treated as main content.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from offerloom.llm.texts import Columns, TextBatch, with_text_derived_columns

# The smoothing kernel has a standard deviation of one line.
SMOOTHING_KERNEL = np.exp(-0.5 * np.arange(-3, 4) ** 2)

# Lines above this link density are treated as navigation unless surrounded by content.
MAX_LINK_DENSITY = 0.6

# A boilerplate element is treated as a content wrapper if it holds the title and this much prose.
MIN_WRAPPER_SHARE = 0.8
MIN_WRAPPER_CHARS = 200

FEED_CHUNK_CHARS = 65_536

# HTML tag categories.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_TEXT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CONTAINER_TAGS = frozenset("article center div main section td".split())
BLOCK_TAGS = (BOILERPLATE_TAGS | HEADING_TAGS | CONTAINER_TAGS).union(
    "address blockquote body caption dd details dl dt fieldset figcaption figure hr li ol p pre "
    "summary table th tr ul".split()
)
IMPLICITLY_CLOSED_TAGS = frozenset("a dd dt li option td th tr".split())

# Keywords in a class, id or role attribute that mark an element as boilerplate.
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies footer header masthead menu modal nav navbar "
    "navigation newsletter notice popup promo related share sidebar social sponsor sponsored "
    "subscribe".split()
)

# Modifier classes like "has-sidebar" describe a layout or a topic, not the element itself.
_MODIFIER_CLASS_PATTERN = re.compile(r"\b(?:category|has|no|tag|with|without)[-_]\S*")
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# These character references are out of range, and int() raises on thousands of digits.
_OVERSIZED_CHARREF_PATTERN = re.compile(r"&#[0-9]{100,};?")


class Line(NamedTuple):
    """A text block with its page region and the number of tags since the previous line.

    ``heading`` is the heading tag, or empty if the line is not a heading. ``furniture`` is the ID
    of the innermost enclosing boilerplate element, or 0 if there is none.
    """

    text: str
    link_characters: int
    tags: int
    region: int
    in_article: bool
    heading: str
    furniture: int

    @property
    def prose(self) -> int:
        """Number of characters outside links and boilerplate."""
        return 0 if self.furniture else max(len(self.text) - self.link_characters, 0)

    @property
    def is_link(self) -> bool:
        return self.link_characters > MAX_LINK_DENSITY * len(self.text)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Extract the main content of ``html`` as plain text, adding or replacing ``text`` and ``n_chars``.

    Character references are decoded, whitespace within a block is collapsed, and blocks are
    separated by a blank line. Nested articles are treated as user comments, as the HTML standard
    suggests. Null, empty and boilerplate-only pages yield an empty string. Malformed markup is
    parsed on a best-effort basis. Each page is processed in full, row by row, without a shuffle.
    """

    def extract_batch(html_batch: TextBatch) -> Columns:
        texts = [html_to_main_text(html) for html in html_batch.strings.to_pylist()]
        return {"text": pa.array(texts), "n_chars": pa.array(map(len, texts))}

    return with_text_derived_columns(
        pages, "html", extract_batch, "text string, n_chars long"
    )


def html_to_main_text(html: str) -> str:
    """Return the content lines of one page, separated by blank lines."""
    parser = _LineParser()
    html = _OVERSIZED_CHARREF_PATTERN.sub("\N{REPLACEMENT CHARACTER}", html)
    for start in range(0, len(html), FEED_CHUNK_CHARS):
        parser.feed(html[start : start + FEED_CHUNK_CHARS])
    parser.close()
    content = select_content_lines(
        _unmark_content_wrappers(parser.lines), parser.outer_regions
    )
    return "\n\n".join(line.text for line in content)


def _unmark_content_wrappers(lines: list[Line]) -> list[Line]:
    """Clear the boilerplate flag of an element that wraps the article, such as a page-wide form."""
    if any(line.prose and (line.in_article or line.heading == "h1") for line in lines):
        return lines
    unmarked_lines = [line._replace(furniture=0) for line in lines]
    prose_chars: Counter[int] = Counter()
    for line, unmarked in zip(lines, unmarked_lines):
        prose_chars[line.furniture] += unmarked.prose
    candidate_ids = (line.furniture for line in lines if line.heading == "h1")
    wrapper_id = max(candidate_ids, key=prose_chars.get, default=0)
    if prose_chars[wrapper_id] < max(
        MIN_WRAPPER_SHARE * (prose_chars[wrapper_id] + prose_chars[0]),
        MIN_WRAPPER_CHARS,
    ):
        return lines
    return [
        unmarked if line.furniture == wrapper_id else line
        for line, unmarked in zip(lines, unmarked_lines)
    ]


def select_content_lines(lines: list[Line], parent_regions: list[int]) -> list[Line]:
    """Select the lines of every region that contains a dense line, plus short lines between them.

    ``parent_regions`` maps each region to its parent; region 0 is the page root.

    Lines inside ``<article>`` elements are weighted up to 2x, according to those elements' share
    of the prose. Articles may be only teasers, so lines outside them are clustered too.
    """
    ratios = np.array([line.prose / max(line.tags, 1) for line in lines])
    if not ratios.any():
        return []
    in_article = np.array([line.in_article for line in lines])
    article_share = np.average(in_article, weights=[line.prose for line in lines])
    is_dense = dense_line_mask(ratios * (1 + article_share * in_article))
    content_regions = {line.region for line, dense in zip(lines, is_dense) if dense}
    for region, parent in enumerate(parent_regions):
        if parent and parent in content_regions:
            content_regions.add(region)

    def is_content(line: Line) -> bool:
        return line.region in content_regions and (line.in_article or not line.is_link)

    candidate_lines = (line for line in lines if not line.furniture)
    runs = [
        (is_content_run, list(run))
        for is_content_run, run in groupby(candidate_lines, is_content)
    ]
    content: list[Line] = []
    for run_number, (is_content_run, run) in enumerate(runs, 1):
        has_next = run_number < len(runs)
        if is_content_run or (
            content and has_next and sum(line.is_link for line in run) <= 1
        ):
            content += run
        elif has_next and run[-1].heading:
            content.append(run[-1])
    return content


def dense_line_mask(ratios: np.ndarray) -> np.ndarray:
    """Flag lines whose raw and smoothed ratios both fall in the high-density cluster."""
    radius = len(SMOOTHING_KERNEL) // 2
    smoothed = np.convolve(ratios, SMOOTHING_KERNEL / SMOOTHING_KERNEL.sum())[
        radius:-radius
    ]
    density = np.minimum(smoothed, ratios)
    return density >= min(_two_means_threshold(smoothed), density.max())


def _two_means_threshold(values: np.ndarray) -> float:
    """Return the midpoint of the optimal 2-means centroids, with a 0 added to the lower cluster."""
    prefix_sums = np.cumsum(np.sort(np.append(values, 0.0)))
    n_low = np.arange(1, len(prefix_sums))
    low_means = prefix_sums[:-1] / n_low
    high_means = (prefix_sums[-1] - prefix_sums[:-1]) / n_low[::-1]
    best_split = np.argmax(n_low * n_low[::-1] * (high_means - low_means) ** 2)
    return (low_means[best_split] + high_means[best_split]) / 2


class _Element(NamedTuple):
    """Parser state for an open element, including state inherited from its ancestors."""

    tag: str = ""
    region: int = 0
    in_article: bool = False
    heading: str = ""
    furniture: int = 0
    is_link: bool = False
    is_unseen: bool = False


class _LineParser(HTMLParser):
    """Streaming parser that builds ``lines`` using a stack of open elements instead of a DOM."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.outer_regions = [0]
        self._open = [_Element()]
        self._open_counts: Counter[str] = Counter()
        self._parts: list[str] = []
        self._place: _Element | None = None
        self._tags = self._link_characters = self._n_marked = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            self._end_line()
            self._close("p")
        elif tag == "br":
            self._parts.append(" ")
        if tag in IMPLICITLY_CLOSED_TAGS and self._open[-1].tag == tag:
            self._close(tag)
        self._tags += 1
        if tag not in VOID_TAGS:
            self._open.append(self._enter(tag, dict(attrs)))
            self._open_counts[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        self._tags += 1
        if tag in BLOCK_TAGS:
            self._end_line()
        self._close(tag)

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if element.is_unseen:
            return
        self._parts.append(data)
        if self._place is None and not data.isspace():
            self._place = element
        if element.is_link:
            self._link_characters += len(data.strip())

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![`` as a comment, as browsers do; the base implementation may raise."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        # Don't emit a truncated tag or comment at the end of the input as text.
        if not self.rawdata.startswith("<"):
            super().close()
        self._end_line()

    def _enter(self, tag: str, attrs: dict[str, str | None]) -> _Element:
        parent = self._open[-1]
        # Ignore syntax-highlighting classes in code. Keep an article's header, which has its title.
        in_code = self._open_counts["pre"] or self._open_counts["code"]
        markers = (
            set()
            if in_code and tag not in BLOCK_TAGS
            else _boilerplate_markers(tag, attrs)
        )
        is_comment = parent.in_article and tag == "article"
        is_boilerplate = is_comment or bool(
            markers - {"header"} if parent.in_article else markers
        )
        self._n_marked += is_boilerplate
        boilerplate_id = self._n_marked if is_boilerplate else parent.furniture
        region = parent.region
        if (
            tag in CONTAINER_TAGS
            and not parent.in_article
            and (tag, parent.tag) != ("section", "main")
        ):
            self.outer_regions.append(region)
            region = len(self.outer_regions) - 1
        is_main = tag == "main" or attrs.get("role") == "main"
        style = (attrs.get("style") or "").replace(" ", "")
        is_hidden = "hidden" in attrs or "display:none" in style
        return _Element(
            tag,
            region,
            parent.in_article or tag == "article",
            tag if tag in HEADING_TAGS else parent.heading,
            0 if is_main else boilerplate_id,
            parent.is_link or (tag == "a" and "href" in attrs),
            parent.is_unseen
            or tag in NON_TEXT_TAGS
            or is_hidden
            or (is_boilerplate and tag not in BLOCK_TAGS),
        )

    def _close(self, tag: str) -> None:
        """Close the innermost open ``tag`` element, if any, and its unclosed descendants."""
        while self._open_counts[tag]:
            closed_tag = self._open.pop().tag
            self._open_counts[closed_tag] -= 1
            if closed_tag == tag:
                break

    def _end_line(self) -> None:
        if self._place is not None:
            text = " ".join("".join(self._parts).split())
            element = self._place
            context = (
                element.region,
                element.in_article,
                element.heading,
                element.furniture,
            )
            self.lines.append(Line(text, self._link_characters, self._tags, *context))
            self._place, self._tags, self._link_characters = None, 0, 0
        self._parts.clear()


def _boilerplate_markers(tag: str, attrs: dict[str, str | None]) -> set[str]:
    markers = {tag} if tag in BOILERPLATE_TAGS else set()
    # Skip heading IDs, which are anchor slugs generated from the heading text.
    for attribute in (
        ("class", "role") if tag in HEADING_TAGS else ("class", "id", "role")
    ):
        if (value := attrs.get(attribute)) and tag not in ("html", "body"):
            tokens = _NAME_TOKEN_PATTERN.findall(_MODIFIER_CLASS_PATTERN.sub("", value))
            markers |= BOILERPLATE_KEYWORDS.intersection(map(str.lower, tokens))
    return markers
