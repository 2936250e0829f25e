"""Main text of web pages, by wrappers inferred from pages of the same host.

A page is read as a stream of text slots, each named by the path of block elements around it. The streams of a host's
pages are aligned one after another: where they differ, the odd part becomes an optional group; where a part follows
itself, it becomes a repeated group; what pages fill in differently is a slot. The result, a regular expression
without alternatives, is the host's wrapper. Its slots inside menus, headers, footers, sidebars, notices, adverts,
forms and comments are dropped. Of the rest, a page's main text is what it has inside an article, or all if the page
has no article.

Only distinct streams of a host are aligned, after repeated groups are folded, so a host with any number of pages
sends a few short rows. Rows: a null page has an empty text. Pages without a host share one wrapper. Repeated rows
are extracted each for itself; an empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from difflib import SequenceMatcher
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clima.llm.url_filter import url_parts
from clima.session import materialize

TOKEN = re.compile(
    r"<!--.*?(?:-->|$)|<(script|style|noscript|template|iframe|svg)\b.*?(?:</\1\s*>|$)|<[!?][^>]*+(?:>|$)"
    r"|<(/?)([a-zA-Z][^\s/<>]*+)((?:\"[^\"]*+\"|'[^']*+'|[^'\"<>]++)*+)>", re.S | re.I)
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span "
             "strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track".split())
#: Elements that an opening element of the same kind, or of a kind named here, ends.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"},
            "th": {"td", "th", "tr"}, "option": {"option"}}
APART = set("head title nav header footer aside form button select textarea menu dialog".split())
APART_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|login|masthead|menu|"
    r"modal|nav|navbar|navigation|newsletter|notice|popup|promo\w*|related|share|sharing|sidebar|site-header|social|"
    r"sponsor\w*|subscribe|toolbar|widget)(?:$|[\s_-])", re.I)
NAMES = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
#: Elements whose id says what they hold. On others, such as headings, an id is a mark to link to.
HOLDERS = set("div section table ul ol dl details figure".split())


def blocks(html: str) -> Iterator[tuple[str, str]]:
    """(path, text) of each block of text in page order; elements set apart are marked with ``!`` in the path."""
    stack: list[tuple[str, str]] = []
    words: list[str] = []

    def flush() -> Iterator[tuple[str, str]]:
        text = " ".join(unescape("".join(words)).split())
        words.clear()
        if text:
            yield "/".join(name for _, name in stack) or ".", text

    at = 0
    for token in TOKEN.finditer(html):
        words.append(html[at:token.start()])
        at = token.end()
        if not token[3]:
            continue
        closing, tag = token[2], token[3].lower()
        if tag in INLINE:
            continue
        if tag in VOID:
            words.append(" ")
            continue
        yield from flush()
        if closing:
            depth = max((i for i, (t, _) in enumerate(stack) if t == tag), default=None)
            if depth is not None:
                del stack[depth:]
            continue
        if stack and (stack[-1][0] == "p" or tag in ENDED_BY.get(stack[-1][0], ())):
            stack.pop()
        inside = any(t in ("article", "main") for t, _ in stack)
        apart = tag in APART and not (tag == "header" and inside) or token[4] and tag not in ("html", "body", "article") and any(
            APART_NAMES.search(a or b or c) for kind, a, b, c in NAMES.findall(token[4])
            if kind.lower() != "id" or tag in HOLDERS)
        stack.append((tag, f"!{tag}" if apart else tag))
    words.append(html[at:])
    yield from flush()


def fold(slots: list[str], longest: int = 4) -> list[str]:
    """``slots`` with every part that follows itself kept once."""
    out: list[str] = []
    for slot in slots:
        out.append(slot)
        for size in range(1, longest + 1):
            if len(out) >= 2 * size and out[-size:] == out[-2 * size:-size]:
                del out[-size:]
                break
    return out


def align(wrapper: list[tuple[str, bool]], slots: list[str]) -> list[tuple[str, bool]]:
    """The wrapper, as (slot, optional) pairs, made to fit one more page."""
    out: list[tuple[str, bool]] = []
    for kind, a, b, c, d in SequenceMatcher(None, [s for s, _ in wrapper], slots, autojunk=False).get_opcodes():
        out += wrapper[a:b] if kind == "equal" else [(s, True) for s, _ in wrapper[a:b]] + [(s, True) for s in slots[c:d]]
    return out


def main_slots(wrapper: list[tuple[str, bool]]) -> list[str]:
    """The slots of a wrapper that can hold main text."""
    return [s for s in dict.fromkeys(s for s, _ in wrapper) if "!" not in s]


def main_text(html: str, slots: set[str]) -> str:
    """The text a page has in the slots: that inside an article, if it has any, else all."""
    found = [(path, text) for path, text in blocks(html) if path in slots]
    article = [text for path, text in found if {"article", "main"} & set(path.split("/"))]
    return "\n\n".join(article or [text for _, text in found])


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """``host, slots``: the main-text slots of every host's wrapper. ``pages`` has ``host`` and ``html``."""
    def streams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            yield pd.DataFrame({"host": rows["host"], "stream": [
                "\n".join(fold([path for path, _ in blocks(h or "")])) for h in rows["html"]]}).drop_duplicates()

    def infer(rows: pd.DataFrame) -> pd.DataFrame:
        wrapper: list[tuple[str, bool]] = []
        for stream in sorted(rows["stream"]):
            slots = stream.split("\n") if stream else []
            wrapper = align(wrapper, slots) if wrapper else [(s, False) for s in slots]
        return pd.DataFrame({"host": rows["host"].iloc[:1], "slots": [main_slots(wrapper)]})

    found = pages.select("host", "html").mapInPandas(streams, "host string, stream string").distinct()
    return found.groupBy("host").applyInPandas(infer, "host string, slots array<string>")


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url",
                      html_col: str = "html") -> DataFrame:
    """``id_col, url_col, text, n_chars`` of every page; blocks are joined by an empty line."""
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"),
                        url_parts(F.col(url_col))[0].alias("host"))
    wrappers = materialize(infer_wrappers(rows), "wrappers")

    def extracted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in batches:
            texts = [main_text(html or "", slots) for html, slots in zip(part["html"], map(set, part["slots"]))]
            yield pd.DataFrame({"id": part["id"], "url": part["url"], "text": texts, "n_chars": list(map(len, texts))})

    kind = pages.schema[id_col].dataType.simpleString()
    return rows.join(wrappers, "host").select("id", "url", "html", "slots").mapInPandas(
        extracted, f"id {kind}, url string, text string, n_chars long").withColumnsRenamed({"id": id_col, "url": url_col})
