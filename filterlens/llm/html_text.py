"""The main text of web pages, told from menus, notices and adverts by its density.

A streaming parser turns a page into lines, one per block element, each with its text
length, its share of links and the tags around it. Text-to-tag ratios, smoothed with a
Gaussian over neighbouring lines, are cut at their spread into content and the rest. The
article is the element marked as such, or else the smallest one, that holds nearly all
dense lines; its lines are returned in order, without those in elements that are never
part of it. Names such as "sidebar" mark an element as surroundings only while there is
dense text outside it: layouts give such names to what wraps the article, too.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filterlens.llm.common import own_name, read

#: Elements that begin a line of their own.
BLOCKS = frozenset("address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split())
#: Elements whose text is never part of an article.
OUTSIDE = frozenset("aside button canvas dialog footer form head header iframe menu nav noscript object script select style svg template textarea title".split())
#: Elements that can hold a whole article.
CONTAINERS = frozenset("article body center div main section table td".split())
#: Elements without an end tag.
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that an opening tag of the same group ends.
ENDED_BY = {"p": BLOCKS, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}}
#: Words in class, id or role that mark what surrounds an article.
SURROUNDINGS = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|alert|banner|breadcrumbs?|comments?|complementary|contentinfo|cookies?|copyright|disqus|footer|header|masthead|menu|modal|nav|navbar|navigation|newsletter|notices?|pagination|popup|promo\w*|related|replies|respond|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widgets?)(?=$|[\s_-])",
    re.IGNORECASE,
)
SPREAD = 1.0
HOLDS = 0.9
#: The least share of the dense text that lies outside all surroundings, if none of them wraps the article.
PLAIN = 0.1


@dataclass
class Line:
    """A block's text, how much of it is links, its tags, and the innermost elements around it.

    ``inside`` is one that can hold an article, ``named`` one named as surroundings; 0 is none.
    """

    inside: int = 0
    named: int = 0
    parts: list[str] = field(default_factory=list)
    linked: int = 0
    tags: int = 1

    @property
    def text(self) -> str:
        return " ".join("".join(self.parts).split())


class Element(NamedTuple):
    """An open element: whether its text is left out or linked, and what lines in it lie in."""

    tag: str
    outside: bool
    linked: bool
    inside: int
    named: int
    breaks: bool


class Lines(HTMLParser):
    """Collects the lines of a page that lie outside menus, forms and the like.

    Elements that can hold an article, and those named as surroundings, are numbered as they
    open. ``around`` has the number of the next one of the same sort around each, so that
    deeply nested pages take no more time and memory than others of their length.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open = [Element("", False, False, 0, 0, True)]
        self.still_open: Counter[str] = Counter()
        self.around: dict[int, int] = {}
        self.tags: dict[int, str] = {}
        self.count = 0
        self.lines = [Line()]

    def _break(self) -> None:
        self.lines.append(Line(self.open[-1].inside, self.open[-1].named))

    def _close(self, at: int) -> None:
        closed = self.open[at:]
        del self.open[at:]
        self.still_open.subtract(element.tag for element in closed)
        if any(element.breaks for element in closed):
            self._break()

    def _number(self, around: int) -> int:
        self.count += 1
        self.around[self.count] = around
        return self.count

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.lines[-1].tags += 1
        if tag in EMPTY:
            if tag == "hr":
                self._break()
            elif tag == "br":
                self.lines[-1].parts.append(" ")
            return
        if tag in BLOCKS:
            for at in range(len(self.open) - 1, 0, -1):
                if tag in ENDED_BY.get(self.open[at].tag, ()):
                    self._close(at)
                    break
                if self.open[at].tag in BLOCKS:
                    break
        given, parent = {k: v or "" for k, v in attrs}, self.open[-1]
        around = " ".join(given.get(k, "") for k in ("class", "id", "role"))
        hidden = "hidden" in given or given.get("aria-hidden") == "true" or "display:none" in given.get("style", "").replace(" ", "")
        # An article's own header has its title.
        own_header = tag == "header" and self.still_open["article"] > 0
        outside = parent.outside or (tag in OUTSIDE and not own_header) or hidden
        inside, named, breaks = parent.inside, parent.named, tag in BLOCKS
        if tag in CONTAINERS:
            inside = self._number(inside)
            self.tags[inside] = tag
        if tag not in ("html", "body", "article", "main") and SURROUNDINGS.search(around):
            if tag in BLOCKS or "-" in tag:
                named, breaks = self._number(named), True
            else:
                outside = True
        self.open.append(Element(tag, outside, parent.linked or tag == "a", inside, named, breaks))
        self.still_open[tag] += 1
        if breaks:
            self._break()

    def handle_endtag(self, tag: str) -> None:
        if not self.still_open[tag]:
            return
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at].tag == tag:
                self._close(at)
                return
            if self.open[at].tag in ("article", "body", "main", "td") and tag not in BLOCKS:
                return

    def handle_data(self, data: str) -> None:
        if self.open[-1].outside:
            return
        self.lines[-1].parts.append(data)
        if self.open[-1].linked:
            self.lines[-1].linked += len(data.strip())


def smoothed(ratios: np.ndarray, spread: float = SPREAD) -> np.ndarray:
    """The ratios averaged with their neighbours by Gaussian weights."""
    reach = int(np.ceil(3 * spread))
    weights = np.exp(-0.5 * (np.arange(-reach, reach + 1) / spread) ** 2)
    full = np.convolve(ratios, weights)[reach : reach + len(ratios)]
    return full / np.convolve(np.ones(len(ratios)), weights)[reach : reach + len(ratios)]


def masses(elements: list[int], sizes: np.ndarray, around: dict[int, int]) -> dict[int, float]:
    """The size of the lines in each element, also in those inside it, given each line's innermost one."""
    mass: dict[int, float] = {}
    for element, size in zip(elements, sizes.tolist(), strict=True):
        mass[element] = mass.get(element, 0.0) + size
    missing = [around[e] for e in mass if e]
    while missing:
        if (element := missing.pop()) and element not in mass:
            mass[element] = 0.0
            missing.append(around[element])
    # Elements are numbered in the order they open, so inner ones come before those around them.
    for element in sorted(mass, reverse=True):
        if element and around[element]:
            mass[around[element]] += mass[element]
    mass.pop(0, None)
    return mass


def without_surroundings(lines: list[tuple[Line, str]], around: dict[int, int]) -> list[tuple[Line, str]]:
    """The lines outside elements named as surroundings, except those that wrap the article.

    While nearly all dense text is in such elements, the one that holds most of it counts
    as part of the page; what is in it is looked at next.
    """
    dense = dense_sizes(lines)
    own: dict[int, float] = {}
    for (line, _), size in zip(lines, dense.tolist(), strict=True):
        own[line.named] = own.get(line.named, 0.0) + size
    mass = masses([line.named for line, _ in lines], dense, around)
    plain, part_of_page = own.get(0, 0.0), {0}
    for element in sorted(mass, key=lambda e: (-mass[e], e)):
        if plain >= PLAIN * dense.sum():
            break
        part_of_page.add(element)
        plain += own.get(element, 0.0)
    return [(line, text) for line, text in lines if line.named in part_of_page]


def dense_sizes(lines: list[tuple[Line, str]]) -> np.ndarray:
    """The length of each line that is dense text, 0 for the others; lines that are mostly links are not dense."""
    sizes = np.zeros(len(lines))
    at = [i for i, (line, text) in enumerate(lines) if line.linked <= len(text) / 2]
    if at:
        lengths = np.array([len(lines[i][1]) for i in at], float)
        ratios = smoothed(lengths / np.array([lines[i][0].tags for i in at]))
        sizes[at] = np.where(ratios >= min(ratios.std(), ratios.max()), lengths, 0.0)
    return sizes


def main_text(html: str | None) -> str:
    """The article of a page, one line per block; empty if the page has none."""
    parser = Lines()
    parser.feed(html or "")
    parser.close()
    lines = without_surroundings([(line, text) for line in parser.lines if (text := line.text)], parser.around)
    dense = dense_sizes(lines)
    if not dense.any():
        return ""
    mass = masses([line.inside for line, _ in lines], dense, parser.around)
    # The last to open that holds enough is the innermost.
    holding = sorted(element for element, size in mass.items() if size >= HOLDS * dense.sum())
    marked = [element for kind in ("article", "main") for element in holding if parser.tags[element] == kind]
    article = (marked or holding[-1:] or [0])[0]
    within = {article}
    for element in sorted(mass):
        if parser.around[element] in within:
            within.add(element)
    return "\n".join(text for line, text in lines if not article or line.inside in within)


def extract_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """``pages`` with ``text``, the main text of each page (a taken name gets a trailing underscore).

    Null and empty pages give an empty text. White space inside a block becomes one space,
    character references are decoded, and broken markup is read as far as it goes. Pages
    that repeat are read alike.
    """
    name = own_name(pages, "text")

    @F.pandas_udf("string")
    def text_of(html: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in html:
            yield batch.map(main_text, na_action=None)

    return pages.withColumn(name, text_of(F.col(f"`{html_col}`")))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page and its length."""
    return extract_text(read(spark, root, "pages").select("page_id", "url", "html")).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
