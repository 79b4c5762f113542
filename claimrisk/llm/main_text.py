"""Main text of web pages by the distribution of text over their line blocks."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable
from html.parser import HTMLParser
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimrisk.llm.storage import load, with_text_results

#: Elements that begin a new line of text.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer"
    " form h1 h2 h3 h4 h5 h6 head header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Elements whose content is never text of the page.
HIDDEN = frozenset("script style template noscript iframe object svg math canvas audio video head title".split())
#: Elements around an article, not of it.
FRAME = frozenset("nav footer aside form header menu dialog button select textarea".split())
#: Frames that may stand inside a line.
CONTROLS = tuple(sorted(FRAME - BLOCKS))
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Words in an element's class, id or role that mark menus, notices, adverts and readers' comments.
MARKED = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|nav\w*|menu|breadcrumbs?|sidebar|side|widget|footer|header|masthead|cookies?|consent|notice"
    r"|alert|popup|modal|newsletter|subscri\w*|comments?|disqus|replies|respond|related|share|sharing|social|login|search|copyright|complementary|contentinfo|navigation)(?=$|[\s_-])",
    re.I,
)


#: What a start tag closes where HTML lets end tags be left out, and the elements that it doesn't look beyond.
IMPLIED: dict[str, tuple[tuple[str, ...], tuple[str, ...]]] = {
    **dict.fromkeys(BLOCKS - {"body", "html", "head"}, (("p",), ("table", "td", "th", "caption", "button", "object", "template"))),
    "li": (("li",), ("ul", "ol", "menu")),
    **dict.fromkeys(("dt", "dd"), (("dt", "dd"), ("dl",))),
    "option": (("option",), ("select", "datalist", "optgroup")),
    "optgroup": (("option", "optgroup"), ("select",)),
    **dict.fromkeys(("td", "th"), (("td", "th", "caption"), ("table", "tr"))),
    "tr": (("tr", "caption"), ("table", "tbody", "thead", "tfoot")),
    **dict.fromkeys(("tbody", "thead", "tfoot"), (("tbody", "thead", "tfoot", "tr", "caption"), ("table",))),
    **dict.fromkeys(("rt", "rp"), (("rt", "rp"), ("ruby",))),
}
#: Elements that may stand in a page's head; any other ends it.
IN_HEAD = frozenset("base link meta title style script noscript template".split())
HEADINGS = ("h1", "h2", "h3", "h4", "h5", "h6")


#: Lines whose sum tells where text begins and ends, and the share of the root of the page's mean sum at which it does.
WINDOW, SURGE = 3, 1 / 10
#: Frames whatever they hold; other frames may turn out to stand around the article.
FIRM = FRAME - {"form", "header"}


class Line(NamedTuple):
    """A block's text. ``frames`` numbers the frames around it, ``article`` the outermost article or main element, ``parent`` the element around the block."""

    text: str
    linked: int
    frames: tuple[int, ...]
    heading: bool
    article: int
    parent: int


class _Element(NamedTuple):
    tag: str
    hidden: bool
    frames: tuple[int, ...]
    article: int
    number: int
    parent: int  # the element around the innermost block


class _Lines(HTMLParser):
    """Collects a page's lines. Elements are numbered from 1 in the order in which they begin."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.around_article: dict[int, tuple[int, ...]] = {}
        self.firm: set[int] = set()
        self._open = [_Element("", False, (), 0, 0, 0)]
        self._places: defaultdict[str, list[int]] = defaultdict(list)  # where each tag's open elements are
        self._begun = 0
        self._text: list[str] = []
        self._linked = 0

    def _last(self, tags: Iterable[str]) -> int:
        """The place of the innermost open element with one of the tags, or 0."""
        return max((self._places[t][-1] for t in tags if self._places[t]), default=0)

    def _close(self, place: int) -> None:
        """End the element at ``place`` and all inside it."""
        while len(self._open) > place:
            self._places[self._open.pop().tag].pop()

    def end_line(self) -> None:
        text = " ".join("".join(self._text).split())
        if text:
            own = self._open[-1]
            self.lines.append(Line(text, self._linked, own.frames, self._last(HEADINGS) > 0, own.article, own.parent))
        self._text, self._linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self.end_line()
        elif tag == "br":
            self._text.append(" ")
        if self._open[-1].tag == "head" and tag not in IN_HEAD:
            self._close(len(self._open) - 1)
        if tag in IMPLIED:
            for closed, bounds in (IMPLIED[tag], IMPLIED["p"]) if tag in BLOCKS else (IMPLIED[tag],):
                limit = self._last(bounds)
                if places := [self._places[t][-1] for t in closed if self._places[t] and self._places[t][-1] > limit]:
                    self._close(min(places))
        if tag in VOID:
            return
        around = self._open[-1]
        marks = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role"))
        given = any(k == "hidden" for k, _ in attrs)
        page = tag in ("html", "body", "article", "main", "h1")
        # an article's own headline is often inside a header element
        frames = self.around_article[around.article] if tag == "h1" and around.article else around.frames
        self._begun += 1
        article = around.article or (self._begun if tag in ("article", "main") else 0)
        self.around_article.setdefault(article, frames)
        if tag in FRAME or not page and MARKED.search(marks):
            frames = (*frames, self._begun)
            if tag in FIRM:
                self.firm.add(self._begun)
        self._places[tag].append(len(self._open))
        self._open.append(
            _Element(
                tag,
                around.hidden or given or tag in HIDDEN,
                frames,
                article,
                self._begun,
                around.number if tag in BLOCKS else around.parent,
            )
        )

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.end_line()
        if self._places[tag]:
            self._close(self._places[tag][-1])

    def handle_data(self, data: str) -> None:
        if self._open[-1].tag == "head" and data.strip():
            self._close(len(self._open) - 1)
        if self._open[-1].hidden or any(self._places[t] for t in CONTROLS):
            return
        self._text.append(data)
        if any(e.tag == "a" for e in self._open[-4:]):
            self._linked += len(data)


def _weights(page: _Lines) -> tuple[np.ndarray, np.ndarray]:
    """Each line's weight, its characters outside links, and whether it is in a menu, notice or other frame and so weighs nothing.

    What stands around the article is no frame, whatever it is called. The
    article is the article or main element with the most text; on a page without
    one, a wrapper that holds over three quarters of all text is no frame.
    """
    weight = np.array([max(0, len(line.text) - line.linked) for line in page.lines], np.int64)
    in_article: Counter[int] = Counter()
    in_frame: Counter[int] = Counter()
    for line, n in zip(page.lines, weight.tolist(), strict=True):
        if line.article and line.frames == page.around_article[line.article]:
            in_article[line.article] += n
        in_frame.update(dict.fromkeys(line.frames, n))
    if in_article:
        passed = set(page.around_article[max(in_article, key=in_article.__getitem__)])
    else:
        passed = {frame for frame, n in in_frame.items() if 4 * n > 3 * weight.sum()} - page.firm
    framed = np.array([not passed.issuperset(line.frames) for line in page.lines], bool)
    return np.where(framed, 0, weight), framed


def _stretches(lines: list[Line], weight: np.ndarray, framed: np.ndarray) -> list[range]:
    """The lines from each surge of the window sums to the next dive, cut where an article element begins or ends.

    Text surges where the sum around a line reaches :data:`SURGE` of the root of
    the page's mean sum, and dives where it falls below. The root keeps short lines
    on pages that also have very long ones. Lines next to a dive that are as short
    go with it; short ones at the end of an article element stay.
    """
    if not weight.any():
        return []
    sums = np.convolve(weight, np.ones(WINDOW))[WINDOW // 2 :][: len(lines)]
    least = SURGE * np.sqrt(sums[weight > 0].mean())
    dense = sums >= least
    article = np.array([line.article for line in lines])
    borders = np.flatnonzero(np.diff(dense) | (np.diff(article) != 0)) + 1
    found = []
    for a, b in pairwise([0, *borders.tolist(), len(lines)]):
        if not dense[a]:
            continue
        before = least / WINDOW if a and not dense[a - 1] else 1
        after = least / WINDOW if b < len(lines) and not dense[b] else 1
        text = np.flatnonzero(weight[a:b] >= 1) + a
        text = text[np.maximum.accumulate(weight[text] >= before) & np.maximum.accumulate(weight[text][::-1] >= after)[::-1]]
        if len(text):
            a, b = int(text[0]), int(text[-1]) + 1
            while a > 0 and lines[a - 1].heading and not framed[a - 1] and article[a - 1] == article[a]:
                a -= 1  # a headline that is a link
            found.append(range(a, b))
    return found


def main_text(html: str | None) -> str:
    """The page's article: its blocks, in page order, joined by an empty line.

    Markup is stripped to one line for each block. A line weighs its characters
    outside links, and nothing inside a menu, notice, form or other frame. The
    weights are summed over sliding windows; text lies between the points where
    these sums surge and dive, measured by the page's own mean. The heaviest of
    these stretches is the article's (an article element counts as a whole, four
    times). So are others in the same article element or, on a page without one,
    under the same parent or with at least a quarter of its weight for a line.
    Null and empty pages give an empty text.
    """
    parser = _Lines()
    parser.feed(html or "")
    parser.close()
    parser.end_line()
    lines = parser.lines
    weight, framed = _weights(parser)
    stretches = _stretches(lines, weight, framed)
    if not stretches:
        return ""
    sums = [int(weight[s.start : s.stop].sum()) for s in stretches]
    density = [n / np.count_nonzero(weight[s.start : s.stop]) for n, s in zip(sums, stretches, strict=True)]
    articles = [lines[s.start].article for s in stretches]
    whole: Counter[int] = Counter()
    for article, n in zip(articles, sums, strict=True):
        whole[article] += 4 * n
    best = max(range(len(sums)), key=lambda k: whole[articles[k]] if articles[k] else sums[k])
    parents = {lines[i].parent for i in stretches[best] if weight[i]}

    def belongs(k: int) -> bool:
        if articles[best]:
            return articles[k] == articles[best]
        return k == best or 4 * density[k] >= density[best] or any(lines[i].parent in parents for i in stretches[k] if weight[i])

    return "\n\n".join(lines[i].text for k, s in enumerate(stretches) if belongs(k) for i in s if not framed[i])


def extract_main_text(pages: DataFrame, into: str, html: str = "html") -> DataFrame:
    """``pages`` plus a struct ``into`` with the main ``text`` and its length in characters, ``n_chars``."""

    def compute(sources: pa.Array) -> dict:
        texts = [main_text(s) for s in sources.to_pylist()]
        return {"text": texts, "n_chars": [len(t) for t in texts]}

    return with_text_results(pages, html, into, "text string, n_chars long", compute)


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = load(spark, tables_dir, "pages").select("page_id", "url", F.col("html"))
    return extract_main_text(pages, "result").select("page_id", "url", "result.text", "result.n_chars")
