"""Extract the main text of web pages.

Parser events are gathered into lines, one for each block of text, with the
number of tags and of linked characters beside it. Prose has much text for few
tags; menus and widgets have the reverse. The ratio is smoothed over
neighbouring lines with a Gaussian, and clustering it around two centres gives
a threshold between content and the rest. All content lines are returned, and
with them the short lines of the element that holds them.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
_CONTAINERS = frozenset("body div section article main aside nav header footer form ul ol dl table figure details dialog fieldset center menu".split())
_SILENT = frozenset("script style noscript template iframe svg math textarea select button title object canvas audio video".split())
_OUTSIDE = frozenset("nav footer aside form dialog menu".split())
_OUTSIDE_ROLES = frozenset("navigation banner contentinfo complementary search form dialog alert alertdialog menu menubar".split())
_OUTSIDE_NAMES = frozenset(
    "ad ads adv advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent gdpr "
    "notice notices alert warning popup modal overlay newsletter subscribe subscription signup login sidebar sidenav aside "
    "widget widgets related recommended recommendations trending share sharing social nav navbar navigation menu menus "
    "breadcrumb breadcrumbs pagination pager toolbar footer masthead topbar comment comments disqus discussion replies reply "
    "respond responses copyright".split()
)
_READERS = frozenset("comment comments disqus discussion replies reply respond responses".split())
# Words of a name that describe a state or belong to a title, as in "no-sidebar" or "comments-open".
_NO_PART = frozenset("no not has with without is open closed enabled disabled on off of the and for in to".split())
_HEADERS = frozenset({"header", "head"})
_ARTICLE_NAMES = frozenset("article post entry content story main body".split())


def _known_names(names: str) -> set[str]:
    """Words of class names and ids that name a part of a page: whole names, or words of short compound ones."""
    known: set[str] = set()
    for name in names.split():
        words = [w for w in re.split(r"[^a-z]+", name) if w]
        if len(words) <= 3 and not _NO_PART.intersection(words):
            known.update(words)
    return known


@dataclass
class _Line:
    text: str
    linked: int
    tags: int
    inside: tuple[int, ...]


class _Lines(HTMLParser):
    """Turns a page into lines of text with their surroundings."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[_Line] = []
        self.articles: dict[int, tuple[int, ...]] = {}  # number, and those of the elements around it
        self.outside: dict[int, bool] = {}  # elements that look like no content; whether they hold readers' words
        self._open: list[tuple[str, int]] = []  # tag and number
        self._parts: list[str] = []
        self._count = self._linked = self._tags = self._links = 0
        self._silent: list[str] = []

    def _end_line(self) -> None:
        text = " ".join("".join(self._parts).split())
        if text:
            self.lines.append(_Line(text, self._linked, self._tags, tuple(n for _, n in self._open)))
            self._tags = 0
        self._parts, self._linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _SILENT:
            self._silent.append(tag)
        if self._silent:
            return
        if tag not in _INLINE:
            self._end_line()
        self._tags += 1
        self._links += tag == "a"
        if tag in _CONTAINERS:
            self._count += 1
            around = tuple(n for _, n in self._open)
            named = {k: (v or "").lower() for k, v in attrs if k in ("class", "id", "role", "itemprop")}
            names = _known_names(f"{named.get('class', '')} {named.get('id', '')}")
            header = tag == "header" or (names & _HEADERS and not names & _ARTICLE_NAMES)
            if tag != "body" and (
                tag in _OUTSIDE
                or named.get("role") in _OUTSIDE_ROLES
                or names & _OUTSIDE_NAMES
                or (header and not any(n in self.articles for n in around))
            ):
                self.outside[self._count] = bool(names & _READERS)
            if tag in ("article", "main") or named.get("role") in ("main", "article") or named.get("itemprop") == "articlebody":
                self.articles[self._count] = around
            self._open.append((tag, self._count))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in _INLINE and not self._silent:
            self._end_line()

    def handle_endtag(self, tag: str) -> None:
        if self._silent:
            if tag in self._silent:
                del self._silent[self._silent.index(tag) :]
            return
        if tag not in _INLINE:
            self._end_line()
        self._links -= tag == "a" and self._links > 0
        if any(t == tag for t, _ in self._open):
            while self._open.pop()[0] != tag:
                pass

    def handle_data(self, data: str) -> None:
        if not self._silent:
            self._parts.append(data)
            self._linked += len(data.strip()) if self._links else 0

    def finish(self) -> list[_Line]:
        """All lines but those outside the content.

        Names can mislead, so an element stays if it holds the article with the most
        prose. On a page that marks no article, so does one with most of the page's
        prose, unless it holds readers' words.
        """
        self.close()
        self._end_line()
        prose: dict[int, int] = defaultdict(int)
        for line in self.lines:
            for number in line.inside:
                prose[number] += len(line.text) - line.linked
        total = sum(len(x.text) - x.linked for x in self.lines)
        articles = [n for n in self.articles if n not in self.outside]
        around = self.articles[max(articles, key=lambda n: prose[n])] if articles else ()
        outside = {n for n, readers in self.outside.items() if n not in around and (readers or articles or 2 * prose[n] <= total)}
        return [x for x in self.lines if outside.isdisjoint(x.inside)]


def _content_lines(lines: list[_Line], spread: float) -> np.ndarray:
    """Which lines have a smoothed text-to-tag ratio in the upper of two clusters."""
    ratio = np.array([max(0, len(x.text) - 2 * x.linked) / max(1, x.tags) for x in lines], float)
    reach = int(3 * spread) + 1
    bell = np.exp(-0.5 * (np.arange(-reach, reach + 1) / spread) ** 2)
    smooth = np.convolve(np.pad(ratio, reach, mode="edge"), bell / bell.sum(), "valid")
    value = np.log1p(smooth)
    low, high = value.min(), value.max()
    while True:
        upper = value >= (low + high) / 2
        if upper.all():
            return upper
        centres = value[~upper].mean(), value[upper].mean()
        if np.allclose(centres, (low, high)):
            return upper
        low, high = centres


def main_text(html: str | None, spread: float = 1.5) -> str:
    """The article of a page as one line of text, empty if it has none."""
    parser = _Lines()
    parser.feed((html or "").replace("\0", ""))
    lines = parser.finish()
    if not lines:
        return ""
    content = _content_lines(lines, spread)
    mass: dict[int, int] = defaultdict(int)
    for line, chosen in zip(lines, content, strict=True):
        for number in line.inside if chosen else ():
            mass[number] += len(line.text)
    total = sum(len(x.text) for x, chosen in zip(lines, content, strict=True) if chosen)
    # The innermost article with all of the content or else with half of it, or else the innermost element with all.
    whole = [n for n in mass if mass[n] == total]
    regions = [n for n in whole if n in parser.articles] or [n for n in parser.articles if 2 * mass[n] >= total] or whole
    region = max(regions, default=None)
    marked = region in parser.articles
    held = {x.inside[-1] for x, chosen in zip(lines, content, strict=True) if chosen and x.inside}
    kept = [
        x.text
        for x, chosen in zip(lines, content, strict=True)
        if chosen or ((region is None or region in x.inside) and (marked or (x.inside and x.inside[-1] in held and 2 * x.linked < len(x.text))))
    ]
    return " ".join(kept)


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """The id, URL and main `text` of every page.

    The text has no menus, page headers and footers, sidebars, notices,
    adverts, forms, scripts or reader comments. Character references are
    decoded and white space is single. Null and empty pages, and pages without
    prose, have an empty text. Each row is handled alone, whatever its id.
    Other columns are ignored.
    """

    def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch["html"] = [main_text(h) for h in batch["html"]]
            yield batch

    kind = pages.schema[id_col].dataType.simpleString()
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"))
    return rows.mapInPandas(each, f"id {kind}, url string, html string").toDF(id_col, url_col, "text")
