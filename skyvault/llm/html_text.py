"""The main text of web pages, from parser events and text-to-tag ratios.

The standard library's parser reports tags and text one after the other. Block-level tags cut the text into lines; each
line knows how much text stands outside links, how many tags it holds, and in which element it lies. The ratio of the
two, smoothed with a Gaussian over neighbouring lines, is high within running text and low in menus and link lists. Lines
above a threshold mark the content regions, and a region's other lines, short or full of links as they may be, belong to
the text as well. Elements that say by their tag, role or class that they are something else don't count. Some of these names
also occur around articles (a form around a whole page, a story about share prices); such an element counts after all if
it holds most of the page's text.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from skyvault.llm.shared import add_columns

# Elements without text of their own that a reader sees.
SILENT = {"script", "style", "noscript", "template", "head", "title", "svg", "iframe", "object", "select", "textarea",
          "button", "canvas", "audio", "video", "math"}
# Elements that are never part of an article.
AROUND = {"nav", "aside", "footer", "dialog", "menu"}
# Elements that begin a new line of text.
BLOCKS = {"address", "article", "aside", "blockquote", "body", "caption", "center", "dd", "details", "dialog", "div", "dl",
          "dt", "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr",
          "html", "li", "main", "menu", "nav", "ol", "p", "pre", "section", "summary", "table", "tbody", "tfoot", "thead",
          "tr", "ul"}
# Elements whose end matters; browsers close all others by themselves.
CONTAINERS = (BLOCKS - {"p", "li", "dt", "dd", "tr", "hr", "body", "html", "h1", "h2", "h3", "h4", "h5", "h6"}) | SILENT
# Elements that hold nothing and have no end.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
# Words of a class, id or role that name what surrounds an article.
AROUND_WORDS = {"ad", "ads", "advert", "advertisement", "adverts", "breadcrumb", "breadcrumbs", "comment", "comments", "complementary",
                "consent", "contentinfo", "cookie", "cookies", "dialog", "disqus", "footer", "gdpr", "masthead", "menu", "modal", "nav",
                "navbar", "navigation", "newsletter", "pagination", "popup", "replies", "respond", "sidebar", "signup", "sponsor",
                "sponsored", "subscribe", "toolbar"}
# Words that name it unless the element holds most of the page's text.
DOUBTFUL_WORDS = {"alert", "banner", "disclaimer", "form", "notice", "notification", "promo", "promotion", "recommended", "related",
                  "search", "share", "sharing", "social", "widget"}
# Characters for each tag from which a line is running text. More don't count, or one very long block would lift the
# threshold, a share of the ratios' spread, above ordinary paragraphs.
FULL_RATIO = 200.0
_NAMES, _SPLIT = re.compile(r"\S+"), re.compile(r"[-_]+|(?<=[a-z])(?=[A-Z])")


def _names(attrs: list[tuple[str, str | None]], inline: bool) -> tuple[bool, bool]:
    """Whether an element's names say that it surrounds an article, and whether they may say so.

    An inline element is part of a sentence: doubtful words count there only if a name has no others (share, but not share-price).
    """
    doubtful = False
    for key, value in attrs:
        if key in ("class", "id", "role") and value:
            for name in _NAMES.findall(value):
                words = [w.lower() for w in _SPLIT.split(name) if w]
                if words and words[0] not in ("has", "with", "no", "without"):
                    if not AROUND_WORDS.isdisjoint(words) or inline and DOUBTFUL_WORDS.issuperset(words):
                        return True, False
                    doubtful = doubtful or not inline and not DOUBTFUL_WORDS.isdisjoint(words)
        elif key == "hidden":
            return True, False
    return False, doubtful


class _Lines(HTMLParser):
    """Collects (text, characters outside links, tags, region, doubt) for each line of a page.

    A doubt is the number of the innermost element around the line that may not belong to the article; 0 is none.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, bool, int, int]] = []    # tag, shown, region, doubt
        self.n_open: Counter[str] = Counter()
        self.lines: list[tuple[str, int, int, int, int]] = []
        self.parts: list[str] = []
        self.free = self.tags = self.regions = 0
        self.in_link = self.in_heading = False
        self.articles: set[int] = set()
        self.doubts = [0]               # of each doubt the one around it

    def end_line(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.lines.append((text, self.free, self.tags, *(self.open[-1][2:] if self.open else (0, 0))))
        self.parts, self.free, self.tags = [], 0, 0

    def close_from(self, i: int) -> None:
        self.n_open.subtract(tag for tag, *_ in self.open[i:])
        del self.open[i:]

    def handle_starttag(self, tag, attrs):
        if tag in BLOCKS:
            self.end_line()
            self.in_link = False
            self.in_heading = tag[0] == "h" and tag[1:].isdigit()
            if self.open and (self.open[-1][0] == "p" or self.open[-1][0] == tag and tag not in CONTAINERS):
                self.close_from(len(self.open) - 1)      # these end where the next one begins
        elif tag in ("br", "td", "th"):
            self.parts.append(" ")
        elif tag == "a":
            self.in_link = True
        self.tags += 1
        if tag in VOID or tag in ("html", "body"):
            return
        around, doubtful = _names(attrs, tag not in BLOCKS) if attrs and tag not in ("main", "table") else (False, False)
        doubtful = doubtful or tag == "form"
        # Of paragraphs, list items and inline elements, only those that don't count matter, with what is inside them.
        if tag in CONTAINERS or around or doubtful or self.n_open[tag]:
            _, shown, region, doubt = self.open[-1] if self.open else ("", True, 0, 0)
            inside = region in self.articles
            if around or tag in SILENT or tag in AROUND or tag == "header" and not inside:
                shown = False
            if doubtful and shown:
                self.doubts.append(doubt)
                doubt = len(self.doubts) - 1
            if shown and not inside and tag in CONTAINERS:
                self.regions += 1
                region = self.regions
                if tag in ("article", "main"):
                    self.articles.add(region)
            self.open.append((tag, shown, region, doubt))
            self.n_open[tag] += 1

    def handle_startendtag(self, tag, attrs):
        if tag in BLOCKS:
            self.end_line()
        elif tag == "br":
            self.parts.append(" ")
        self.tags += 1

    def handle_endtag(self, tag):
        if tag in BLOCKS:
            self.end_line()
            self.in_heading = False
        elif tag == "a":
            self.in_link = False
        self.tags += 1
        if self.n_open[tag] > 0:
            i = next(i for i in range(len(self.open) - 1, -1, -1) if self.open[i][0] == tag)
            self.close_from(i)

    def handle_data(self, data):
        if self.open:
            tag, shown, *_ = self.open[-1]
            if not shown or tag == "header" and not self.in_heading:    # of an article's header, its headings
                return
        self.parts.append(data)
        if not self.in_link:
            self.free += len(data)

    def without_doubt(self) -> list[tuple[str, int, int, int]]:
        """The lines outside doubtful elements, and those inside one that holds most of the page's text outside links."""
        inside = [0] * len(self.doubts)
        for _, free, _, _, doubt in self.lines:
            inside[doubt] += free
        for i in range(len(inside) - 1, 0, -1):
            inside[self.doubts[i]] += inside[i]
        kept = [True] * len(inside)
        for i in range(1, len(inside)):
            kept[i] = kept[self.doubts[i]] and 2 * inside[i] > inside[0]
        return [line[:4] for line in self.lines if kept[line[4]]]


def smooth(ratio: np.ndarray, sigma: float = 1.0) -> np.ndarray:
    """Gaussian smoothing over neighbouring lines; beyond either end there is nothing."""
    reach = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-reach, reach + 1) / sigma) ** 2)
    return np.convolve(ratio, kernel / kernel.sum(), mode="full")[reach:reach + len(ratio)]


def main_text(html: str | None, spread: float = 0.5) -> str:
    """The page's article: its blocks in page order, with two line ends between them.

    ``spread`` is the threshold in standard deviations of the smoothed ratios. Character references are decoded and
    white space inside a block becomes one space.
    """
    page = _Lines()
    page.feed(html or "")
    page.close()
    page.end_line()
    lines = page.without_doubt()
    if any(region in page.articles for *_, region in lines):
        lines = [x for x in lines if x[3] in page.articles]
    if not lines:
        return ""
    smoothed = smooth(np.array([min(free / max(tags, 1), FULL_RATIO) for _, free, tags, _ in lines]))
    free = np.array([x[1] for x in lines])
    content = np.flatnonzero((smoothed >= spread * smoothed.std()) & (free > 0))    # links alone don't start a region
    regions = {lines[i][3] for i in content}
    first, last = (content[0], content[-1]) if len(content) else (0, len(lines) - 1)
    return "\n\n".join(text for i, (text, _, _, region) in enumerate(lines) if first <= i <= last or region in regions)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``pages`` (with html) and their main_text; a null or empty page has an empty one.

    A column of that name is replaced; all other columns and repeated rows stay as they are.
    """
    def run(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        return {"main_text": pa.array([main_text(x.as_py()) for x in batch["html"]], pa.string())}

    return add_columns(pages, run, "main_text string")
