"""Main text of web pages by line-block distribution.

Markup is stripped into lines, one for each block element.  Menus, adverts,
forms and other parts that markup names as such become stretches of empty
lines.  The text lengths of the lines are summed over a sliding window; text
starts where the sum surges and ends where it dives back to nothing.  Outside of
article elements text in links does not count, so menus never make a surge.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from bibrank.llm.keys import keep_batches_small
from bibrank.sources.tables import read_table

WINDOW = 3
#: Share of the page's highest window sum that the first passage of a container outside an article element must reach.
SURGE_SHARE = 0.25

# Elements that never hold main text.
ASIDE_TAGS = {"head", "nav", "header", "footer", "aside", "form", "button", "select", "textarea", "dialog",
              "noscript", "iframe", "svg", "template", "menu", "object", "canvas"}
# Words in a class, id or role that mark an element as no main text.
ASIDE_NAMES = {"ad", "ads", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
               "consent", "cookie", "cookies", "disclaimer", "footer", "header", "menu", "modal", "nav", "navbar", "navigation",
               "newsletter", "notice", "popup", "promo", "related", "respond", "share", "sharing", "sidebar", "signup", "social",
               "sponsor", "sponsored", "subscribe", "toolbar", "widget", "complementary", "contentinfo", "search"}
# Words among these that also name subjects: they count only beside words for page furniture.
DOUBTFUL_NAMES = {"comment", "header", "menu", "notice", "related", "search", "share", "social"}
FURNITURE = {"area", "articles", "bar", "block", "box", "button", "buttons", "container", "content", "form", "icons", "inner", "items", "links", "list",
             "media", "news", "pages", "panel", "posts", "section", "site", "stories", "thread", "top", "wrap", "wrapper"}
ARTICLE_TAGS = {"article", "main"}
CONTAINER_TAGS = ARTICLE_TAGS | {"body", "div", "section", "td"}
# Elements that end, when left open, where one of the same kind begins, unless one of the others lies between.
UNCLOSED_TAGS = {"li": {"ul", "ol"}, "dt": {"dl"}, "dd": {"dl"}, "tr": {"table"}, "td": {"table"}, "th": {"table"}}
INLINE_TAGS = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins",
               "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
VOID_TAGS = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style)\b.*?(?:</\1\s*>|\Z)|<[!?][^>]*>|"
    r"<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>", re.S | re.I)
_NAMED = re.compile(r"(?:^|\s)(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)


def _is_aside(tag: str, attributes: str, in_article: bool) -> bool:
    if tag in ASIDE_TAGS:
        return not (tag == "header" and in_article)
    if not attributes or tag in ("html", "body"):
        return False
    names = " ".join(a or b or c for a, b, c in _NAMED.findall(attributes)).lower().split()
    return any(_names_aside(re.split(r"[-_]", name)) for name in names)


def _names_aside(parts: list[str]) -> bool:
    found = ASIDE_NAMES & set(parts)
    if not found or parts[0] in ("article", "post", "entry"):
        return False
    return not found <= DOUBTFUL_NAMES or all(part in ASIDE_NAMES | FURNITURE or part.isdigit() for part in parts)


def _left_open(opened: list[tuple[str, bool, int]], tag: str) -> int | None:
    """The place in ``opened`` of an element whose end tag is missing and that ends where ``tag`` begins."""
    for i in range(len(opened) - 1, -1, -1):
        name = opened[i][0]
        if name == "p" or name == tag and tag in UNCLOSED_TAGS:
            return i
        if name not in INLINE_TAGS and (tag not in UNCLOSED_TAGS or name in UNCLOSED_TAGS[tag]):
            return None
    return None


def page_lines(html: str) -> list[tuple[str, int, bool, int]]:
    """``(text, length that counts, in an article, container)`` of every block; named asides become empty lines."""
    lines: list[tuple[str, int, bool, int]] = []
    parts: list[str] = []
    opened: list[tuple[str, bool, int]] = []  # tag, whether it starts an aside, number of the innermost container
    asides = articles = links = plain = at = containers = 0

    def end_line() -> None:
        nonlocal plain
        text = " ".join(unescape("".join(parts)).split())
        if text:
            lines.append((text, len(text) if articles else min(plain, len(text)), articles > 0, opened[-1][2] if opened else 0))
        parts.clear()
        plain = 0

    def end_elements(depth: int) -> None:
        nonlocal asides, articles, links
        ended = opened[depth:]
        for name, aside, _ in ended:
            asides -= aside
            articles -= name in ARTICLE_TAGS
            links -= name == "a"
        if not asides and any(aside for _, aside, _ in ended):
            lines.extend([("", 0, articles > 0, 0)] * WINDOW)
        del opened[depth:]

    for match in [*_MARKUP.finditer(html), None]:
        text = html[at:match.start() if match else len(html)]
        if text and not asides:
            parts.append(text)
            plain += 0 if links else len(text.strip())
        if match is None:
            break
        at, tag = match.end(), (match[3] or "").lower()
        if not tag:
            continue
        if tag not in INLINE_TAGS:
            end_line()
        if match[2]:
            depth = next((i for i in range(len(opened) - 1, -1, -1) if opened[i][0] == tag), None)
            if depth is not None:
                end_elements(depth)
            continue
        if tag not in INLINE_TAGS:
            while (depth := _left_open(opened, tag)) is not None:
                end_elements(depth)
        if tag not in VOID_TAGS and not match[4].endswith("/"):
            aside = _is_aside(tag, match[4], articles > 0)
            if aside:
                end_line()
            containers += tag in CONTAINER_TAGS
            opened.append((tag, aside, containers if tag in CONTAINER_TAGS else opened[-1][2] if opened else 0))
            asides += aside
            articles += tag in ARTICLE_TAGS
            links += tag == "a"
    end_line()
    return lines


def main_text(html: str | None) -> str:
    """The text between the surge and dive points of a page, its blocks joined by one space."""
    lines = page_lines(html or "")
    if any(in_article and text for text, _, in_article, _ in lines):
        lines = [line if line[2] else ("", 0, False, 0) for line in lines]
    lengths = [0] * (WINDOW - 1) + [line[1] for line in lines] + [0] * (WINDOW - 1)
    sums = [sum(lengths[i:i + WINDOW]) for i in range(len(lines) + WINDOW - 1)]
    highest, passages, start = max(sums, default=0), [], None
    for i, total in enumerate([*sums, 0]):
        if total and start is None:
            start = i
        elif not total and start is not None:
            passages.append((max(sums[start:i]) >= SURGE_SHARE * highest, [line for line in lines[start:i - WINDOW + 1] if line[0]]))
            start = None
    # Once text has surged in a container, its shorter passages belong to it too.
    main = {line[3] for surges, passage in passages if surges for line in passage}
    return " ".join(text for surges, passage in passages for text, _, in_article, container in passage if surges or in_article or container in main)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(html) for html in batch.column("html").to_pylist()]
        yield pa.record_batch({"page_id": batch.column("page_id"), "url": batch.column("url"), "text": pa.array(texts, pa.string()),
                               "n_chars": pa.array([len(t) for t in texts], pa.int64())})


def extract_pages(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` of every row of ``(page_id, url, html)``.

    Null, empty and text-free pages give an empty text; repeated rows give
    repeated results.
    """
    types = {f.name: f.dataType.simpleString() for f in pages.schema}
    return keep_batches_small(pages).select("page_id", "url", "html").mapInArrow(
        _extract, f"page_id {types['page_id']}, url {types['url']}, text string, n_chars long")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_pages(read_table(spark, tables_dir, "pages"))
