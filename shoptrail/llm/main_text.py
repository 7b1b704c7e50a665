"""Main text of web pages by the distribution of text over their lines.

Markup is stripped and every block element starts a line. Elements that hold no article by
their name, class or id (menus, adverts, forms, comments and the like) are left out. Text
lengths are summed over windows of ``WINDOW`` lines: text surges where a window holds enough of
it and dives where a window is empty. What lies between such points is kept (after Chen Xin's
line-block distribution).

Elements shape the distribution. What is left out beside an article leaves a window of empty
lines, and so do the borders of an article or main element; what is left out inside one leaves
none, so that the article stays whole with its short lines. Lines that are mostly links count
as empty outside an article, and so does all that lies beside one with text of its own.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from .words import parts

#: Lines in a window, and characters in one at which text surges.
WINDOW, SURGE = 3, 80

#: Comments, elements whose content is not markup, tags (possibly cut off) and declarations.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<raw>script|style|title|textarea|noscript|template|iframe|svg)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<name>[a-z][^\s/>]*)(?P<rest>(?:\"[^\"]*\"|'[^']*'|[^'\">])*+)>|</?[a-z][^>]*(?:>|\Z)|<[!?][^>]*(?:>|\Z)|</?\Z",
    re.I | re.S,
)
_NAMES = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)

#: Elements within a line.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements beside the article.
ASIDE = frozenset("aside audio button canvas dialog footer form head header menu nav object select video".split())
#: Words in a class, id or role that mark an element as beside the article.
ASIDE_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie "
    "cookies dialog disqus footer gdpr masthead menu modal nav navbar navigation newsletter notice pagination paywall popup promo promotion "
    "related replies search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
#: Words of names such as has-sidebar or comments-open, which tell of a page's layout, state or topic.
ABOUT_WORDS = frozenset("allow category closed columns disabled enabled free has hide layout no open tag with without".split())


def _beside(name: str, rest: str, in_article: bool) -> bool:
    if name in ASIDE:
        return not (name == "header" and in_article)
    if not rest or name in ("html", "body", "main") or name in VOID:
        return False
    for names in _NAMES.finditer(rest):
        if name in HEADINGS and names[1].lower() == "id":
            continue  # an anchor made from the heading's own words
        for whole in (names[2] or names[3] or names[4] or "").lower().split():
            words = [whole] if name == "article" else re.split(r"[^a-z0-9]+", whole)
            if not ASIDE_WORDS.isdisjoint(words) and ABOUT_WORDS.isdisjoint(words):
                return True
    return False


def _ends_unclosed(skipped: str, name: str, opens: bool, depth: int) -> bool:
    """Whether a tag ends a left-out paragraph or list item that has no end tag of its own.

    ``depth`` is 1 more than the number of lists open inside the item.
    """
    if skipped == "p":
        return name not in INLINE and name not in VOID
    return skipped == "li" and depth == 1 and (name == "li" or not opens and name in ("ul", "ol"))


def page_lines(html: str) -> list[tuple[str, bool]]:
    """The lines of a page with whether each is in an article; empty ones stand for what was left out."""
    lines: list[tuple[str, bool]] = []
    line: list[str] = []
    linked = total = articles = links = depth = at = inside = 0
    seen, skipped = set(), ""

    def end_line(gap: int = 0) -> None:
        nonlocal linked, total, inside
        if text := " ".join(unescape("".join(line)).split()):
            inside += len(text) if articles else 0
            lines.append(("" if not articles and 2 * linked > total else text, articles > 0))
        lines.extend([("", False)] * gap)
        line.clear()
        linked = total = 0

    def add(text: str) -> None:
        nonlocal linked, total
        if text and not skipped:
            line.append(text)
            total += len(text)
            linked += len(text) if links else 0

    for tag in _MARKUP.finditer(html):
        add(html[at : tag.start()])
        at = tag.end()
        if not (name := (tag["name"] or "").lower()):
            continue
        opens = not tag["end"]
        first = opens and name == "article" and name not in seen and inside < SURGE
        if skipped:
            # nothing hides the first article: not an element around it, nor one that was never closed;
            # where the main element has had a text of its own, articles in hidden elements are comments
            if not (first or opens and name == "main" and not seen or _ends_unclosed(skipped, name, opens, depth)):
                if name in ("ul", "ol") if skipped == "li" else name == skipped and name not in VOID:
                    depth += 1 if opens else -1
                    skipped = skipped if depth else ""
                continue
            skipped = ""
        if opens and not first and _beside(name, tag["rest"], articles > 0):
            end_line(0 if articles else WINDOW)
            skipped, depth = name, 1
        elif name == "a":
            links = int(opens)
        elif name in ("article", "main"):
            before, after = articles, max(0, articles + (1 if opens else -1))
            end_line(0 if before and after else WINDOW)
            articles = after
            seen.add(name)
        elif name not in INLINE:
            end_line()
    add(html[at:])
    end_line()
    return lines


def main_text(html: str | None) -> str:
    """The main text of a page; empty if there is none."""
    lines = page_lines(html or "")
    if any(text and inside for text, inside in lines):
        lines = [(text if inside else "", inside) for text, inside in lines]
    sizes = np.array([len(text) for text, _ in lines] + [0] * WINDOW)
    if not sizes.any():
        return ""
    # window i holds the lines from i - WINDOW + 1 to i
    sums = np.convolve(sizes, np.ones(WINDOW, np.int64))[: len(sizes)]
    dives = np.flatnonzero(sums == 0)
    spans = [(a, b) for a, b in zip([-1, *dives.tolist()], dives.tolist()) if b > a + 1]
    peaks = [int(sums[a + 1 : b].max()) for a, b in spans]
    least = min(SURGE, max(peaks) / 2)  # a short article is still among the longest texts
    return " ".join(lines[i][0] for (a, b), peak in zip(spans, peaks) if peak >= least for i in range(a + 1, min(b, len(lines))) if lines[i][0])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Every row and column of ``pages`` with ``text``, the main text of its ``html``, and ``n_chars``.

    Character references are decoded, white space inside a block becomes one space, and
    blocks are joined by one. A page without text, or without html, has an empty text. Pages
    that break off are read as far as they go. New columns replace ones of the same name.
    """
    old = pages.drop("text", "n_chars").withColumn("html", F.col("html").cast("string"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts(batches, "html"):
            texts = [main_text(x) for x in part.column("html").to_pylist()]
            new = [pa.array(texts, pa.string()), pa.array([len(x) for x in texts], pa.int64())]
            yield pa.RecordBatch.from_arrays([*part.columns, *new], [*part.schema.names, "text", "n_chars"])

    return old.mapInArrow(extract, StructType([*old.schema.fields, StructField("text", StringType()), StructField("n_chars", LongType())]))
