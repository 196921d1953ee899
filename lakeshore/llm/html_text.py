"""Main text of web pages by text density.

The parser's events stream into lines, one per block element. A line's density is its text
that is not in links against its number of tags. Densities are smoothed with a Gaussian over
neighbouring lines and split into two clusters; the regions of the page that reach the upper
cluster are content, and a region is kept with all its lines, short ones too. Elements that
seldom hold content (menus, footers, forms, adverts, comments and so on) are passed over, unless
the page's article or most of its text lies within.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark "
                    "q s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements without text to read.
_SKIPPED = frozenset("head title script style noscript template select button iframe svg object audio "
                     "video canvas".split())
#: Elements beside the content. A form can also be wrapped around the whole page.
_ASIDE = frozenset("nav footer header aside dialog menu form".split())
_REGIONS = frozenset("article main section div td body".split())
#: Elements whose start ends an open paragraph or list item that was never closed.
_CLOSED_BY_NEXT = frozenset("p li dt dd tr td th option".split())
_ASIDE_NAME = (
    r"(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|gdpr|notices?|alert|popup|"
    r"modal|newsletter|subscribe|sidebar|widget|menu|nav\w*|breadcrumbs?|header|masthead|footer|"
    r"comments?|replies|respond|disqus|related|share|social|toolbar|hidden)")
_SKIPPED_NAMES = re.compile(rf"(?:^|[\s_-]){_ASIDE_NAME}(?:$|[\s_-])", re.I)
#: In an article, names also come from its headings and words ("related-work"), so only those
#: count that say nothing else.
_SKIPPED_IN_ARTICLE = re.compile(
    rf"(?:^|\s){_ASIDE_NAME}(?:[_-](?:area|bar|block|box|buttons?|container|form|links?|list|posts?|section))?"
    r"(?:$|\s)", re.I)
#: Elements of an article that are text whatever their name.
_TEXT = frozenset("h1 h2 h3 h4 h5 h6 p".split())
_SKIPPED_ROLES = frozenset(("navigation", "banner", "contentinfo", "complementary", "search", "dialog",
                            "alert", "form", "menu", "menubar"))
_SPACE = re.compile(r"\s+")


@dataclass
class Wrapper:
    """A block that is passed over by its tag, role or name."""

    outer: Wrapper | None
    #: Whether it is one by its name only or a form, so that it may hold a whole page.
    loose: bool
    unlinked: int = 0
    opened: bool = False
    #: How many wrappers around its content are still passed over.
    closed: int = 0


@dataclass
class Line:
    text: str
    region: int
    wrapper: Wrapper | None
    tags: int
    linked: int

    @property
    def density(self) -> float:
        return (len(self.text) - self.linked) / (1 + self.tags)


class _Lines(HTMLParser):
    """Collects the lines of a page from its parse events."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        # Tag, skipped, region, wrapper, and "article" or "main" if within one.
        self._open: list[tuple[str, bool, int, Wrapper | None, str]] = [("", False, 0, None, "")]
        self._depth: Counter[str] = Counter()
        self._wrappers: list[Wrapper] = []
        self._articles: dict[str, list[Wrapper | None]] = {"article": [], "main": []}
        self._regions = self._tags = self._linked = 0
        self._parts: list[str] = []

    def _end_line(self) -> None:
        text = _SPACE.sub(" ", "".join(self._parts)).strip()
        if text:
            self.lines.append(Line(text, *self._open[-1][2:4], self._tags, min(self._linked, len(text))))
        self._parts, self._tags, self._linked = [], 0, 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in _INLINE:
            self._end_line()
            if tag in _CLOSED_BY_NEXT and self._open[-1][0] == tag:
                self._close_from(len(self._open) - 1)
        self._tags += 1
        if tag in _VOID:
            if tag == "br":
                self._parts.append("\n")
            return
        named = dict(attrs)
        _, skipped, region, wrapper, within = self._open[-1]
        skipped = skipped or tag in _SKIPPED or "hidden" in named
        names = _SKIPPED_IN_ARTICLE if within == "article" else _SKIPPED_NAMES
        by_name = (within != "article" or tag not in _TEXT) and any(
            names.search(named.get(n) or "") for n in ("class", "id"))
        by_role = (named.get("role") or "").lower() in _SKIPPED_ROLES
        if tag in self._articles and not skipped and not by_name:
            self._articles[tag].append(wrapper)
        if tag in _ASIDE or by_role or by_name and tag not in ("html", "body", "article", "main"):
            if tag in _INLINE:
                skipped = True
            else:
                wrapper = Wrapper(wrapper, tag == "form" or tag not in _ASIDE and not by_role)
                self._wrappers.append(wrapper)
        if tag in _REGIONS and not within:
            self._regions += 1
            region = self._regions
        if tag in self._articles and within != "article":
            within = tag
        self._depth[tag] += 1
        self._open.append((tag, skipped, region, wrapper, within))

    def _close_from(self, at: int) -> None:
        self._depth.subtract(tag for tag, *_ in self._open[at:])
        del self._open[at:]

    def handle_endtag(self, tag: str) -> None:
        if tag not in _INLINE:
            self._end_line()
        if not self._depth[tag]:
            return  # a stray end tag closes nothing
        at = len(self._open) - 1
        while self._open[at][0] != tag:
            if tag in _INLINE and self._open[at][0] not in _INLINE:
                return  # an inline one does not close the blocks around it
            at -= 1
        self._close_from(at)

    def handle_data(self, data: str) -> None:
        if not self._open[-1][1]:
            self._parts.append(data)
            self._linked += len(data) if self._depth["a"] else 0

    def _count_closed(self) -> None:
        for wrapper in self._wrappers:  # outer ones come first
            around = wrapper.outer.closed if wrapper.outer else 0
            wrapper.closed = around + (not wrapper.opened)

    def finish(self) -> list[Line]:
        """The lines outside wrappers, after opening those around the page's content."""
        self.close()
        self._end_line()
        # Articles deeper in wrappers than others are comments or teasers.
        for places in self._articles.values():
            self._count_closed()
            least = min((w.closed if w else 0 for w in places), default=0)
            for wrapper in [w for w in places if w and w.closed == least]:
                while wrapper and not wrapper.opened:
                    wrapper.opened, wrapper = True, wrapper.outer
        self._count_closed()
        if not any(w is None or not w.closed for w in self._articles["article"]):
            for line in self.lines:
                if line.wrapper:
                    line.wrapper.unlinked += len(line.text) - line.linked
            total = sum(len(line.text) - line.linked for line in self.lines)
            for wrapper in reversed(self._wrappers):
                if wrapper.outer:
                    wrapper.outer.unlinked += wrapper.unlinked
                wrapper.opened |= wrapper.loose and 2 * wrapper.unlinked > total
            self._count_closed()
        return [line for line in self.lines if not (line.wrapper and line.wrapper.closed)]


def smoothed(density: np.ndarray, sigma: float = 1.0) -> np.ndarray:
    """A Gaussian mean over neighbouring lines; at the ends, of the neighbours there are."""
    reach = int(3 * sigma)
    weights = np.exp(-0.5 * (np.arange(-reach, reach + 1) / sigma) ** 2)
    middle = slice(reach, reach + len(density))
    return (np.convolve(density, weights)[middle] / np.convolve(np.ones(len(density)), weights)[middle])


def split_point(values: np.ndarray) -> float:
    """The threshold between two clusters: midway between their means, by iteration."""
    at = float(values.mean())
    for _ in range(50):
        low, high = values[values < at], values[values >= at]
        if not len(low) or not len(high):
            return float(values.min())
        new = (low.mean() + high.mean()) / 2
        if abs(new - at) < 1e-9:
            break
        at = new
    return at


def main_text(html: str | None) -> str:
    """The page's main text: its blocks in order, white space within each made single, joined
    by an empty line. A page without content, and NULL, give an empty text."""
    parser = _Lines()
    parser.feed(html or "")
    lines = parser.finish()
    if not lines:
        return ""
    density = smoothed(np.array([line.density for line in lines]))
    best: dict[int, float] = {}
    for line, d in zip(lines, density, strict=True):
        best[line.region] = max(best.get(line.region, 0.0), d)
    least = split_point(np.array(list(best.values())))
    return "\n\n".join(line.text for line in lines if best[line.region] >= least)


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and ``text`` of every page; repeated rows give repeated results."""

    @F.pandas_udf("string")
    def text(html: pd.Series) -> pd.Series:
        return html.map(main_text, na_action=None)

    return pages.select("page_id", "url", text("html").alias("text"))
