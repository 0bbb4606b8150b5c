"""Main text of web pages from streaming parser events and text-to-tag ratios.

The standard library's HTML parser feeds events to a small collector; no tree is built.  Block
elements and line breaks end a line, inline elements do not.  Lines inside menus, headers,
footers, sidebars, notices, adverts, forms, scripts, styles and reader comments are marked as
boilerplate by their element, role, or a word of their class or id.

Each remaining line has a text-to-tag ratio: its characters outside links divided by its tags.
The ratios are smoothed with a Gaussian, and lines above a threshold between the low and the
high values (found by two-means clustering) form the content region.  Where the page marks content
(``article``, ``main`` or an equal role), the region is completed by the lines of that element, such
as headings and short paragraphs; a page may mark only a part, so text outside it stays.  Where it
marks none, the region is completed by the lines of plain text that no link list parts from it.  Where
nothing is selected, the region is all lines that are not boilerplate.

Lines are trimmed, inner white space becomes one space, and they are joined in page order by one
space.  A null or empty page, or one without content, gives an empty text.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from hostsift.llm.text import read_table

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
BOILERPLATE = frozenset(
    "aside button dialog footer form head header iframe menu nav noscript object script select style svg template textarea title".split()
)
BOILERPLATE_ROLES = frozenset("alert banner complementary contentinfo dialog form menu menubar navigation search".split())
BOILERPLATE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|header|masthead|menu|modal|nav|navbar|"
    r"navigation|newsletter|notices?|popup|promo\w*|related|replies|respond|share|sharing|sidebar|sponsor\w*|subscribe|toolbar|widget|"
    r"social(?:$|[\s_-](?:bar|buttons?|follow|icons?|links?|media|share|sharing|widget)))(?:$|[\s_-])",
    re.IGNORECASE,
)
# Names such as has-sidebar or no-comments describe a layout, not what the element holds.
LAYOUT_NAMES = re.compile(r"(?:^|(?<=\s))(?:has|no|with|without|hide|show)[_-][^\s]*", re.IGNORECASE)
CONTENT = frozenset(("article", "main"))
# Elements whose end tag may be left out: an opening tag of the second kind closes an open first.
CLOSED_BY = {"p": None, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "option": {"option"}}
SPREAD = 1.0


class _Lines(HTMLParser):
    """Collects lines as (text, characters outside links, tags, inside content)."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, int, bool]] = []  # element, boilerplate (1 by its name only, 2 by its kind), content
        self.skipped = self.inside = self.linked = 0
        self.marked = False
        self.lines: list[tuple[str, int, int, bool]] = []
        self.text: list[str] = []
        self.plain = 0
        self.tags = 0

    def end_line(self) -> None:
        if line := " ".join("".join(self.text).split()):
            self.lines.append((line, self.plain, self.tags, self.inside > 0))
            self.tags = 0
        self.text, self.plain = [], 0

    def _pop(self) -> None:
        tag, skipped, content = self.open.pop()
        self.skipped -= skipped > 0
        self.inside -= content
        self.linked -= tag == "a"

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.tags += 1
        if tag not in INLINE:
            self.end_line()
            while self.open and self.open[-1][0] in CLOSED_BY:
                by = CLOSED_BY[self.open[-1][0]]
                if tag == "br" or (by is not None and tag not in by):
                    break
                self._pop()
        if tag in VOID:
            return
        named = dict(attrs)
        role = (named.get("role") or "").lower()
        names = LAYOUT_NAMES.sub("", f"{named.get('class') or ''} {named.get('id') or ''}")
        content = tag in CONTENT or role in CONTENT
        skipped = 2 * (tag in BOILERPLATE or role in BOILERPLATE_ROLES) or int(tag not in ("html", "body") and bool(BOILERPLATE_NAMES.search(names)))
        if content and not skipped and not self.marked and all(kind < 2 for _, kind, _ in self.open):
            # What holds the page's first marked content is no boilerplate, whatever its name.
            self.open = [(name, 0, inside) for name, _, inside in self.open]
            self.skipped = 0
        self.marked |= content and not skipped and not self.skipped
        self.open.append((tag, skipped, content))
        self.skipped += skipped > 0
        self.inside += content
        self.linked += tag == "a"

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # in HTML the slash of <p/> or <div/> has no meaning

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        if tag not in INLINE:
            self.end_line()
        if any(tag == t for t, _, _ in self.open):
            while self.open[-1][0] != tag:
                self._pop()
            self._pop()

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        return self.parse_bogus_comment(i, report)  # as browsers read <![...> in HTML

    def handle_data(self, data: str) -> None:
        if not self.skipped:
            self.text.append(data)
            if not self.linked:
                self.plain += len(data)


def _content_lines(ratios: np.ndarray) -> np.ndarray:
    """Which lines belong to the content: smoothed ratios above the middle of two clusters."""
    reach = np.arange(-3, 4)
    kernel = np.exp(-(reach**2) / (2 * SPREAD**2))
    smooth = np.convolve(ratios, kernel)[3:-3] / np.convolve(np.ones(len(ratios)), kernel)[3:-3]
    low, high = smooth.min(), smooth.max()
    while high > low:
        upper = smooth > (low + high) / 2
        new = smooth[~upper].mean(), smooth[upper].mean()
        if new == (low, high):
            break
        low, high = new
    # The clusters' middle separates prose from link lists; short paragraphs between prose stay.
    return (smooth >= min((low + high) / 2, 20.0)) & (ratios > 0)


def main_text(html: str) -> str:
    parser = _Lines()
    parser.feed(html)
    parser.close()
    parser.end_line()
    lines = parser.lines
    if len(lines) < 2:
        return " ".join(line for line, *_ in lines)
    chosen = _content_lines(np.array([plain / max(1, tags) for _, plain, tags, _ in lines]))
    if not any(inside for *_, inside in lines):
        # Nothing is marked: headings and short paragraphs go with the prose that no link list parts them from.
        stretch = np.cumsum([2 * plain < len(line) for line, plain, *_ in lines])
        chosen |= np.isin(stretch, stretch[chosen]) & np.array([2 * plain >= len(line) for line, plain, *_ in lines])
    return " ".join(line for (line, *_, inside), good in zip(lines, chosen) if good or inside) or " ".join(line for line, *_ in lines)


@F.pandas_udf(StringType())
def _extract(pages: pd.Series) -> pd.Series:
    return pages.map(main_text)


def extract_main_text(html: Column) -> Column:
    return _extract(F.coalesce(html, F.lit("")))


def page_main_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every page."""
    pages = read_table(spark, tables, "pages").select("page_id", "url", extract_main_text(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))
