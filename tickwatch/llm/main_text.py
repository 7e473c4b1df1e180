"""Main text of web pages from text-to-tag ratios.

The standard library's parser streams events into lines of block text, each
with the number of tags met on the way.  Ratios of text to tags, smoothed with
a Gaussian, separate content lines from the rest by a threshold between two
clusters.  The smallest container of the content lines is the article, and
everything inside it stays, short paragraphs too.  Menus, adverts and the like are known by their
elements and class names and never count.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tickwatch.llm.common import with_fields

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s "
    "samp small span strike strong sub sup time tt u var wbr".split()
)
ASIDE = frozenset(
    "head title script style noscript template svg math iframe object canvas nav menu aside footer "
    "form button select textarea dialog".split()
)
ASIDE_ROLES = frozenset("navigation banner contentinfo complementary search dialog alert menu".split())
ASIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement ad-slot ad-container ad-banner ad-wrapper sponsor sponsored promo "
    "banner sidebar side-bar sidebar-left sidebar-right left-sidebar right-sidebar nav navbar navigation "
    "main-nav site-nav site-navigation main-navigation post-navigation menu main-menu breadcrumb breadcrumbs "
    "footer site-footer page-footer masthead site-header cookie cookies cookie-banner cookie-notice "
    "cookie-consent consent notice popup modal newsletter newsletter-signup subscribe share sharing "
    "share-buttons social social-share social-links social-media related related-posts related-articles "
    "recommended comment comments comment-list comments-area disqus disqus-thread respond".split()
)
# Parts of longer class names that only side matter has.
ASIDE_PARTS = frozenset("ads advert adverts advertisement comments disqus".split())
ARTICLES = frozenset(["article", "main"])
# Elements that an opening tag closes when their own end tag was left out.
ENDS = {
    "p": {"p"},
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "option": {"option"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"tr", "td", "th"},
}
NEVER_ASIDE = ARTICLES | {"html", "body"}
TEXT_PARTS = INLINE | frozenset(
    "p h1 h2 h3 h4 h5 h6 hgroup header section blockquote pre figure figcaption details summary address "
    "ul ol li dl dt dd table caption thead tbody tfoot tr th td".split()
)
SMOOTHING = np.exp(-0.5 * (np.arange(-3, 4) / 1.5) ** 2)
SHARE = 0.8


class Lines(HTMLParser):
    """Collects ``(text, tags, element)`` for each block outside side matter.

    Elements are numbered as they open; ``tags`` and ``parents`` have the tag and
    the parent of each, the page itself being number 0.
    """

    def __init__(self, spared: frozenset[int] = frozenset()) -> None:
        """``spared`` has the numbers of elements whose names don't count."""
        super().__init__(convert_charrefs=True)
        self.spared = spared
        self.named: dict[int, int] = {}
        self.size = 0
        self.lines: list[tuple[str, int, int]] = []
        self.tags = [""]
        self.parents = [0]
        self.open: list[tuple[str, int, bool]] = []
        self.parts: list[str] = []
        self.met = 0
        self.open_tags: Counter = Counter()
        self.asides: list[int] = []
        self.article_text = False

    def in_region(self) -> bool:
        return any(self.open_tags[tag] for tag in ARTICLES)

    def flush(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.lines.append((text, self.met, self.open[-1][1] if self.open else 0))
            self.article_text |= self.in_region()
            self.met = 0
        self.parts = []

    def handle_starttag(self, tag, attrs):
        self.met += 1
        if tag in INLINE:
            if tag == "br":
                self.parts.append(" ")
            if not any(k in ("class", "id", "role") for k, _ in attrs):
                return
        if tag in VOID:
            return
        if tag not in INLINE:
            self.flush()
        while self.open and self.open[-1][0] in ENDS.get(tag, ()):
            self.close_to(len(self.open) - 1)
        if tag in ARTICLES and self.asides and not self.in_region() and not self.article_text:
            self.close_to(0)  # an element before the article was never closed
        named = dict(attrs)
        aside = (
            tag in ASIDE
            or (tag == "header" and not self.in_region())
            or (named.get("role") or "").lower() in ASIDE_ROLES
        )
        number = len(self.tags)
        can_be_aside = tag not in NEVER_ASIDE or (tag == "article" and self.open_tags[tag])
        if not aside and can_be_aside and has_aside_name(named) and number not in self.spared:
            aside = True
            self.named[number] = 0
        self.tags.append(tag)
        self.parents.append(self.open[-1][1] if self.open else 0)
        self.open.append((tag, number, aside))
        self.open_tags[tag] += 1
        if aside:
            self.asides.append(number)

    def close_to(self, depth: int) -> None:
        for tag, _, aside in self.open[depth:]:
            self.open_tags[tag] -= 1
            if aside:
                self.asides.pop()
        del self.open[depth:]

    def handle_endtag(self, tag):
        self.met += 1
        if tag not in INLINE:
            self.flush()
        for depth in range(len(self.open) - 1, -1, -1) if self.open_tags[tag] else ():
            if self.open[depth][0] == tag:
                self.close_to(depth)
                return

    def handle_data(self, data):
        if not self.asides:
            self.parts.append(data)
            self.size += len(data.strip())
            return
        if all(number in self.named for number in self.asides):
            size = len(data.strip())
            self.size += size
            for number in self.asides:
                self.named[number] += size


def has_aside_name(attributes: dict[str, str | None]) -> bool:
    """Whether a class name or the id is one that side matter has."""
    names = f"{attributes.get('class') or ''} {attributes.get('id') or ''}".lower().replace("_", "-").split()
    parts = (name.split("-") for name in names if not name.startswith(("no-", "has-", "with-")))
    return not ASIDE_NAMES.isdisjoint(names) or any(not ASIDE_PARTS.isdisjoint(p) for p in parts)


def parsed(html: str) -> Lines:
    """The lines of a page outside side matter.

    On a page without text in an ``article`` or ``main``, an element that
    holds half of the text or more isn't side matter, whatever its name.
    """
    page = Lines()
    page.feed(html)
    page.close()
    page.flush()
    spared = frozenset(n for n, size in page.named.items() if size and 2 * size >= page.size)
    if spared and not page.article_text:
        page = Lines(spared)
        page.feed(html)
        page.close()
        page.flush()
    return page


def content_lines(ratios: np.ndarray) -> np.ndarray:
    """Which smoothed ratios belong to the higher of two clusters."""
    padded = np.pad(ratios, len(SMOOTHING) // 2, mode="edge")
    smooth = np.convolve(padded, SMOOTHING / SMOOTHING.sum(), mode="valid")
    limit = smooth.mean()
    for _ in range(20):
        low, high = smooth[smooth < limit], smooth[smooth >= limit]
        if not len(low) or (moved := (low.mean() + high.mean()) / 2) == limit:
            break
        limit = moved
    return smooth >= min(limit, smooth.max())


def _around(page: Lines, element: int) -> Iterator[int]:
    """An element and those around it, the page last."""
    while element:
        yield element
        element = page.parents[element]
    yield 0


def container(page: Lines, weights: np.ndarray, chosen: set[int]) -> int:
    """The smallest element around all content lines that isn't itself a part of a text.

    ``weights`` has the size of the content lines in each element, and ``chosen``
    the innermost elements of these lines.
    """
    region = next(e for e in _around(page, min(chosen)) if weights[e] == weights[0])
    while region and (page.tags[region] in TEXT_PARTS or chosen == {region}):
        region = page.parents[region]
    return region


def main_text(html: str | None) -> str:
    """The article's blocks, one a line; empty for a null, empty or textless page."""
    page = parsed(html or "")
    if not page.lines:
        return ""
    sizes = np.array([len(text) for text, _, _ in page.lines])
    content = content_lines(sizes / np.maximum(1, [tags for _, tags, _ in page.lines]))
    weights = np.zeros(len(page.tags), np.int64)
    depths = [0] * len(page.tags)
    for size, (_, _, element), is_content in zip(sizes, page.lines, content):
        weights[element] += size * is_content
    # An element has a larger number than the one around it.
    for element in range(len(page.tags) - 1, 0, -1):
        weights[page.parents[element]] += weights[element]
    for element in range(1, len(page.tags)):
        depths[element] = depths[page.parents[element]] + 1
    heavy = np.flatnonzero(weights >= SHARE * weights[0]).tolist()
    region = next(
        (e for e in _around(page, max(heavy, key=depths.__getitem__)) if page.tags[e] in ARTICLES), None
    )
    if region is None:
        chosen = {element for (_, _, element), is_content in zip(page.lines, content) if is_content}
        region = container(page, weights, chosen)
    # A page can have several articles; those that are side matter gave no lines.
    kept = [element == region for element in range(len(page.tags))]
    for element in range(1, len(page.tags)):
        kept[element] |= kept[page.parents[element]] or page.tags[element] == page.tags[region] == "article"
    return "\n".join(text for text, _, element in page.lines if kept[element])


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(html) for html in batch.column("html").to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("page_id"),
                batch.column("url"),
                pa.array(texts, pa.string()),
                pa.array(map(len, texts), pa.int64()),
            ],
            names=["page_id", "url", "text", "n_chars"],
        )


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every row of ``pages``.

    Null and empty pages give an empty text; repeated rows and rows with null
    ids or urls come back like others.
    """
    chosen = pages.select("page_id", "url", "html")
    schema = with_fields(chosen.select("page_id", "url"), "text string, n_chars long")
    return chosen.mapInArrow(_extract, schema)
