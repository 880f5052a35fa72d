"""The main text of web pages.

The standard library's parser reports tags and text as it reads a page.  Every
block of text becomes a line with its ratio of text to tags.  Article text stands
in runs of lines with a high ratio, so the ratios are smoothed with a Gaussian
kernel, and a threshold picks the regions of the page that hold content.  Below it,
regions made of links are menus and go; short ones with words of their own, such as a
title or a closing section, stay.  Regions are returned whole, short lines included.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Elements whose text is never part of an article.
SKIPPED = frozenset(
    "aside button dialog footer form head header iframe menu nav noscript object script select style svg template textarea title".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
# Names in class, id or role that mark what surrounds an article.
SURROUNDINGS = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer header masthead menu nav navbar navigation newsletter notice pagination popup promo promoted related respond share sharing sidebar social sponsor sponsored subscribe widget".split()
)
# Words that turn a class name into a remark on the page, as in ``has-sidebar`` or ``comments-open``.
STATES = frozenset("closed disabled enabled has hidden is no not off on open with without".split())
# What a new list item, cell or row ends; any other block ends an open paragraph.
ENDS = {"li": ("li", "p"), "dt": ("dt", "dd", "p"), "dd": ("dt", "dd", "p"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th")}
REGIONS = frozenset("article main".split())
# Parts of a running text; they belong to the region of the element around them.
FLOW = frozenset(
    "address blockquote caption center dd details dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 hgroup li ol p pre summary table tbody td tfoot th thead tr ul".split()
)
_CUT_OFF = re.compile(r"<[A-Za-z/!?][^<>]*\Z")  # a tag that the end of the page cuts off
_NAME = re.compile(r"[a-z]+")
_KERNEL = np.exp(-0.5 * np.arange(-2, 3) ** 2)


def _marks_surroundings(attrs: list[tuple[str, str | None]]) -> bool:
    """Whether a class, id or role names something that surrounds an article."""
    names = [name for key, value in attrs if key in ("class", "id", "role") and value for name in value.lower().split()]
    return any(not SURROUNDINGS.isdisjoint(words) and STATES.isdisjoint(words) for words in map(_NAME.findall, names))


class _Blocks(HTMLParser):
    """Collects text blocks with their number of tags, their region and their characters in links."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, int, int, int]] = []
        self._open: list[tuple[str, bool, int]] = []  # name, skipped, region
        self._text: list[str] = []
        self._tags = self._regions = self._linked = 0

    def _state(self) -> tuple[bool, int]:
        return self._open[-1][1:] if self._open else (False, 0)

    def _end_block(self) -> None:
        text = " ".join("".join(self._text).split())
        if text:
            self.blocks.append((text, self._tags, self._state()[1], self._linked))
            self._tags = 0
        self._text, self._linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self._tags += 1
        if tag == "br":
            self._text.append(" ")
        if tag not in INLINE and tag not in VOID or tag == "hr":
            self._end_block()
        if tag in VOID:
            return
        if tag not in INLINE:
            self._close_implied(ENDS.get(tag, ("p",)))
        skipped, region = self._state()
        skipped = skipped or tag in SKIPPED or tag not in ("html", "body", "main") and _marks_surroundings(attrs)
        if tag not in INLINE and tag not in FLOW and not any(item[0] in REGIONS for item in self._open):
            self._regions += 1
            region = self._regions
        self._open.append((tag, skipped, region))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        self._tags += 1
        if tag not in INLINE:
            self._end_block()
        self._close(tag)

    def _close(self, tag: str) -> None:
        for at in range(len(self._open) - 1, -1, -1):
            if self._open[at][0] == tag:
                del self._open[at:]
                return

    def _close_implied(self, names: tuple[str, ...]) -> None:
        at = end = len(self._open)
        while at and (self._open[at - 1][0] in names or self._open[at - 1][0] in INLINE):
            at -= 1
            if self._open[at][0] in names:
                end = at
        del self._open[end:]

    def handle_data(self, data: str) -> None:
        if not self._state()[0]:
            self._text.append(data)
            if self._in_link():
                self._linked += len(" ".join(data.split()))

    def _in_link(self) -> bool:
        """Whether a link is open; only inline elements can stand between it and its text."""
        for name, *_ in reversed(self._open):
            if name not in INLINE:
                return False
            if name == "a":
                return True
        return False

    def finish(self) -> list[tuple[str, int, int, int]]:
        self.close()
        self._end_block()
        return self.blocks


def extract(html: str | None) -> str:
    """Main text of one page, one line per block; empty for null or no text."""
    parser = _Blocks()
    parser.feed(_CUT_OFF.sub("", html or ""))
    blocks = parser.finish()
    if not blocks:
        return ""
    ratio = np.array([len(text) / (1 + tags) for text, tags, *_ in blocks])
    region = np.array([number for _, _, number, _ in blocks])
    # Edges count as repeated, so that first and last lines are not pulled down.
    smooth = np.convolve(np.pad(ratio, 2, mode="edge"), _KERNEL / _KERNEL.sum(), mode="valid")
    chosen = set(region[smooth >= min(smooth.std() + smooth.mean() / 2, smooth.max())].tolist())
    size = np.bincount(region, [len(text) for text, *_ in blocks])
    linked = np.bincount(region, [links for *_, links in blocks])
    return "\n".join(text for text, _, number, _ in blocks if number in chosen or 2 * linked[number] < size[number])


def main_text(html: str | Column) -> Column:
    """Main text of every page, as :func:`extract` finds it."""

    @F.pandas_udf("string")
    def texts(pages: pd.Series) -> pd.Series:
        return pages.map(extract)

    return texts(html)
