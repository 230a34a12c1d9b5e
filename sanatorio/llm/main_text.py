"""The article of a web page, by the distribution of text over its lines.

Markup is stripped so that each block element leaves one line, empty where
the block held menus, adverts, forms and the like.  Text lengths are summed
over a window sliding along the lines.  The article begins where that sum
surges and ends where it dives to nothing.
"""

from __future__ import annotations

import html
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sanatorio.llm.tables import id_type, keyed_text, map_texts, read

WINDOW = 3
# Characters in a window from which it counts as text where no element marks the article.
SURGE = 80
# Of several stretches without such an element, those with this share of the longest one's text stay.
MIN_SHARE = 0.2

INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike "
             "strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose content is no markup, and elements that never hold an article's text.
RAW = "script|style|textarea|title|noscript|template|iframe|svg|xmp"
APART = set("nav footer aside form menu dialog button select head object audio video canvas map".split())
ROLES = set("navigation banner contentinfo complementary search form dialog alert menu menubar".split())
# Words in class and id that name such parts.
LAYOUT = set("ad ads advert advertisement adverts sponsored sponsor promo banner nav navbar navigation menu breadcrumb breadcrumbs "
             "sidebar aside footer cookie cookies consent notice newsletter subscribe share sharing social related popup modal "
             "login signup widget pagination skip masthead".split())
READERS = set("comment comments reply replies respond disqus".split())

_TOKEN = re.compile(rf"<!--.*?(?:-->|\Z)|<({RAW})\b[^>]*>.*?(?:</\1\s*>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>",
                    re.S | re.I)
_ATTRIBUTE = re.compile(r"([a-zA-Z-]+)(?:\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s\"'>]+))?")
_NAME = re.compile(r"[a-z]+")


def _set_apart(name: str, attributes: str) -> int:
    """0 for an element that may hold the article, 1 for one beside it, 2 for readers' comments."""
    if not attributes.strip() or name in ("html", "body"):
        return int(name in APART)
    given = {k.lower(): v.strip("\"'").lower() for k, v in _ATTRIBUTE.findall(attributes)}
    named = set(_NAME.findall(given.get("class", "") + " " + given.get("id", "")))
    if named & READERS:
        return 2
    hidden = "hidden" in given or "display:none" in given.get("style", "").replace(" ", "")
    if name in ("article", "main"):
        return int(hidden)
    return int(name in APART or hidden or given.get("role") in ROLES or bool(named & LAYOUT))


def lines_of(page: str) -> list[tuple[str, int, bool]]:
    """A page's blocks in order: text, characters outside links, and whether an article element holds it."""
    lines: list[tuple[str, int, bool]] = []
    parts: list[str] = []
    # Open elements with what applies inside: set apart, in an article, in a link, in a heading.
    open_tags: list[tuple[str, int, bool]] = []
    apart, article, link, heading, outside = 0, False, False, False, 0

    def end_line() -> None:
        nonlocal outside
        text = " ".join(html.unescape("".join(parts)).split())
        lines.append((text, outside if text else 0, article))
        parts.clear()
        outside = 0

    def add(text: str) -> None:
        nonlocal outside
        if text and not apart:
            parts.append(text)
            if heading or not link:
                outside += len(text) - text.count(" ")

    at = 0
    for token in _TOKEN.finditer(page):
        add(page[at:token.start()])
        at = token.end()
        name = (token.group(3) or "").lower()
        if not name:
            continue
        closing = bool(token.group(2))
        if name in INLINE:
            link = not closing if name == "a" else link
            continue
        end_line()
        link = False
        if name[0] == "h" and name[1:].isdigit():
            heading = not closing
            continue
        if name in VOID:
            continue
        if not closing:
            # A new block ends an open paragraph, and an item the one before.
            while open_tags and (open_tags[-1][0] == "p" or name == open_tags[-1][0] == "li"):
                _, apart, article = open_tags.pop()
            open_tags.append((name, apart, article))
            kind = _set_apart(name, token.group(4))
            if name == "header" and not article:
                kind = max(kind, 1)
            if name in ("article", "main") and not kind and apart < 2:
                apart, article = 0, True
            apart = max(apart, kind)
        elif any(tag == name for tag, _, _ in reversed(open_tags)):
            while True:
                tag, apart, article = open_tags.pop()
                if tag == name:
                    break
            heading = False
    add(page[at:] if not page.startswith("<", at) else "")
    end_line()
    return lines


def article_text(page: str) -> str:
    """The text between the surges and dives of a page's lines."""
    lines = lines_of(page)
    marked = any(weight and inside for _, weight, inside in lines)
    weights = [weight if inside or not marked else 0 for _, weight, inside in lines]
    limit = 1 if marked else SURGE
    stretches, start, surged = [], None, False
    window = 0
    # A window ends at each line; after the last line it dives.
    for i, weight in enumerate([*weights, *[0] * WINDOW]):
        window += weight - (weights[i - WINDOW] if i >= WINDOW else 0)
        if weight and start is None:
            start = i
        surged = surged or window >= limit
        if not window:
            if start is not None and surged:
                stretches.append((start, i - WINDOW + 1))
            start, surged = None, False
    sizes = [sum(weights[a:z]) for a, z in stretches]
    least = 0 if marked else MIN_SHARE * max(sizes, default=0)
    return " ".join(text for (a, z), size in zip(stretches, sizes) if size >= least
                    for text, _, inside in lines[a:z] if text and (inside or not marked))


def _extract(batch: pa.RecordBatch) -> dict:
    return {"doc_id": batch.column("doc_id"), "row": batch.column("row"),
            "main": [article_text(page or "") for page in batch.column("text").to_pylist()]}


def extract_main_text(pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """The article of every page as column ``main``, beside the page's key ``doc_id`` and its whole ``row``.

    Character references are decoded and white space within a block becomes
    one space; blocks are joined by one space in page order.  Menus, headers,
    footers, sidebars, notices, adverts, forms, scripts and readers' comments
    are left out.  A page without an article gives an empty text, and so do
    null and empty pages.  Pages are read whole, however long, and broken
    markup is read as browsers do where that matters.  Repeated rows are each
    returned; an empty table gives none.
    """
    row = f"doc_id {id_type(pages, id_col)}, row {pages.schema.simpleString()}, main string"
    return map_texts(keyed_text(pages, id_col, html_col, whole=True), _extract, row)


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every stored web page, with its length in characters."""
    found = extract_main_text(read(spark, folder, "pages").select("page_id", "url", "html"))
    return found.select("row.page_id", "row.url", F.col("main").alias("text"), F.char_length("main").cast("bigint").alias("n_chars"))
