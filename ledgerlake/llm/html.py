"""Main text of web pages by the distribution of text over lines."""

from __future__ import annotations

import html
import re

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ledgerlake.sources.tables import SourceTables

#: Comments, elements whose content is no text, and tags; a tag cut off by the end of the page included.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|template|textarea|title|noscript|iframe|svg)\b[^>]*>.*?(?:</\1\s*>|\Z)|<(/?)([a-zA-Z][\w:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*?)(/?)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)",
    re.S | re.I,
)
INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements around the main text, and the words in a class, id or role that mark others like them.
ASIDE = frozenset("nav header footer aside form button select dialog menu".split())
ASIDE_WORDS = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments cookie cookies consent disclaimer footer header login menu nav "
    "navbar navigation newsletter notice popup promo related search share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
#: Parts of names that describe a page's layout ("has-sidebar"), not what an element holds.
LAYOUT_WORDS = frozenset("has no not with without is hide hidden".split())
#: Elements that may lack an end tag -> the lists or tables around them; a paragraph ends at any other block.
UNCLOSED = {"li": {"ul", "ol", "menu"}, "dt": {"dl"}, "dd": {"dl"}, "td": {"table"}, "th": {"table"}, "tr": {"table"}, "p": frozenset()}
SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th", "tr", "tbody", "tfoot"}, "th": {"td", "th", "tr", "tbody", "tfoot"}, "tr": {"tr", "tbody", "tfoot"}}
HINT = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
WINDOW = 3
#: How much more text in an ``article`` or ``main`` element counts than other text.
ARTICLE_WEIGHT = 10


def _is_aside(name: str, attributes: str) -> bool:
    if name in ASIDE:
        return True
    if name in ("html", "body", "main"):
        return False
    names = (re.split(r"[^a-z]+", n) for h in HINT.findall(attributes) for n in h.lower().strip("\"'").split())
    return any(not ASIDE_WORDS.isdisjoint(n) and LAYOUT_WORDS.isdisjoint(n) for n in names)


def _ends(skipped: str, name: str, closing: bool, inner: int) -> bool:
    """Whether a tag ends a skipped element that has no end tag of its own; ``inner`` lists or tables are open within it."""
    if skipped == "p":
        return name != "p" or not closing
    return not inner and (name in UNCLOSED[skipped] if closing else name in SIBLINGS[skipped])


def text_lines(page: str) -> list[tuple[str, int, bool]]:
    """The page's lines, one per block: text, length, and whether an ``article`` or ``main`` element holds it.

    Menus, headers, footers, sidebars, notices, adverts, forms and comments
    are left out. Between articles they leave ``WINDOW`` empty lines, as do
    the borders of an article; within one, the text goes on behind them. Text
    in links counts only within an article.
    """
    lines: list[tuple[str, int, bool]] = []
    parts: list[str] = []
    plain = link = inside = depth = inner = at = 0
    skipped = ""

    def end_line(empty: int = 0) -> None:
        nonlocal plain
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        lines.append((text, len(text) if inside else min(plain, len(text)), inside > 0))
        lines.extend([("", 0, inside > 0)] * empty)
        plain = 0

    def add(text: str) -> None:
        nonlocal plain
        if text and not skipped:
            parts.append(text)
            plain += 0 if link else len(text.strip())

    for m in MARKUP.finditer(page):
        add(page[at : m.start()])
        at = m.end()
        name = (m[3] or "").lower()
        if not name:
            continue
        closing = bool(m[2])
        if skipped in UNCLOSED and name not in INLINE and _ends(skipped, name, closing, inner):
            skipped = ""
        if skipped:
            if name in UNCLOSED.get(skipped, ()):
                inner += -1 if closing else 1
            if name == skipped and not m[5]:
                depth += -1 if closing else 1
                skipped = skipped if depth else ""
            elif not (name in ("article", "main") and not closing and not inside):
                continue
            else:  # what was never closed ends where the article begins
                skipped = ""
            if closing:
                continue
        if name == "a":
            link = 0 if closing else 1
        if name in INLINE:
            continue
        aside = not closing and name not in VOID and not m[5] and _is_aside(name, m[4])
        end_line(WINDOW if aside and not inside else 0)
        if aside:
            skipped, depth, inner = name, 1, 0
        elif name in ("article", "main"):
            if closing:
                inside = max(0, inside - 1)
            end_line(WINDOW)
            if not closing:
                inside += 1
    add(page[at:])
    end_line()
    return lines


def main_text(page: str | None) -> str:
    """Text between the surges and dives of the line distribution.

    The lengths of ``WINDOW`` neighbouring lines are summed. A stretch begins
    where the sum leaves zero and ends where it returns there; those that rise
    to half of the page's highest sum hold the main text. In this comparison
    text of an article counts ``ARTICLE_WEIGHT`` times against text outside;
    an article is one stretch, so no part of it is dropped for being short.
    """
    lines = text_lines(page or "")
    sums = [sum(n for _, n, _ in lines[max(0, i - WINDOW + 1) : i + 1]) for i in range(len(lines) + WINDOW)]
    top, stretches, start = {True: 0, False: 0}, [], 0
    while start < len(lines):
        if not sums[start]:
            start += 1
            continue
        end = start
        while sums[end]:
            end += 1
        inside, height = lines[start][2], max(sums[start:end])
        top[inside] = max(top[inside], height)
        stretches.append((inside, height, [text for text, _, _ in lines[start:end] if text]))
        start = end
    least = {True: max(top.values()) / ARTICLE_WEIGHT, False: max(top[False], top[True] * ARTICLE_WEIGHT)}
    return " ".join(text for inside, height, texts in stretches if 2 * height >= least[inside] for text in texts)


@F.pandas_udf(StringType())
def main_text_of(pages: pd.Series) -> pd.Series:
    return pages.map(main_text)


def extract_pages(pages: DataFrame) -> DataFrame:
    """``pages`` with ``text``, the main text of ``html``, and its length ``n_chars``.

    Blocks stand in page order, joined by one space. A null or empty page, or
    one without text, gives an empty text. Rows are independent, so repeated
    ones agree; input columns ``text`` and ``n_chars`` are replaced.
    """
    return pages.withColumn("text", main_text_of(F.coalesce(F.col("html"), F.lit("")))).withColumn("n_chars", F.length("text").cast("long"))


def page_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main text of every web page."""
    return extract_pages(SourceTables(spark, source_dir).read("pages").select("page_id", "url", "html")).drop("html")
