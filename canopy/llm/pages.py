"""Main text of web pages, by markup and by differencing with a page nearby.

Pages are sorted by host and path, so each page's neighbour comes from the same
part of the same site and shares its template.  Both are cut into text lines;
lines that a longest common subsequence aligns belong to the template and go.
Menus, forms, adverts and the like go by their markup.  On pages with article
elements only those count, and the comparison tells the page's own articles from
teasers that the template repeats.  The lines of an article stay together, as
two articles may share sentences.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from canopy.llm.rows import pieces

#: Comments, elements whose content is no text of the page, and tags.  A quote
#: has a meaning only where an attribute's value starts.
TOKEN = re.compile(r"""<!--(?:-?>|.*?(?:--!?>|$))|<svg\b[^>]*/>"""
                   r"""|<(script|style|noscript|template|svg|title|textarea|iframe)\b.*?(?:</\1\s*>|$)"""
                   r"""|<[!?][^>]*>|<(/?)([a-zA-Z][\w:-]*)"""
                   r"""((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>"'][^\s>]*+)?+)*+)>""", re.S | re.I)
NAMED = re.compile(r"""(?<![^\s"'/])(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
#: Elements, and words of class, id and role names, that hold no main text.
ASIDE = {"nav", "header", "footer", "aside", "form", "button", "select", "menu", "dialog"}
ASIDE_NAMES = {"ad", "ads", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment",
               "comments", "consent", "cookie", "cookies", "footer", "masthead", "menu", "nav", "navbar", "navigation",
               "newsletter", "notice", "popup", "promo", "related", "share", "sidebar", "social", "sponsored", "subscribe"}
CONTENT = {"article", "main"}
VOID = {"br", "img", "hr", "input", "meta", "link", "source", "wbr", "area", "base", "col", "embed", "track"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins",
          "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u",
          "var", "wbr"}

#: Elements that end an open paragraph when they start.
BLOCKS = {"address", "article", "aside", "blockquote", "center", "dd", "details", "dialog", "dir", "div", "dl", "dt",
          "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hgroup",
          "hr", "li", "main", "menu", "nav", "ol", "p", "pre", "search", "section", "summary", "table", "ul"}
#: Other elements that need no end tag, by what starts after them.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"},
            "tr": {"td", "th", "tr"}, "tbody": {"td", "th", "tr", "thead", "tbody"}, "tfoot": {"td", "th", "tr", "tbody"}}


class _OpenElements:
    """The elements around a place in a page, as far as they decide whether its text counts."""

    def __init__(self):
        self.stack: list[tuple[str, int, bool]] = []  # name, number of the aside or 0, content
        self.names: Counter[str] = Counter()
        self.asides: list[int] = []
        self.closed: set[int] = set()  # asides that had an end tag
        self.content = self.articles = self.seen = 0  # open content elements, outermost ones so far, asides so far
        self.around: tuple[int, ...] = ()  # asides around the outermost content element

    def hidden(self) -> bool:
        return len(self.asides) > len(self.around)

    def start(self, name: str, attributes: str) -> None:
        self._end_implied(name)
        if name in VOID:
            return
        content = name in CONTENT and not (self.content and _is_aside(name, attributes))
        aside = 0
        if content:
            if not self.content:
                self.around = tuple(self.asides)
                self.articles += 1
            self.content += 1
        elif _is_aside(name, attributes):
            self.seen += 1
            aside = self.seen
            self.asides.append(aside)
        self.stack.append((name, aside, content))
        self.names[name] += 1

    def end(self, name: str) -> None:
        if self.names[name]:
            while True:
                last, aside = self._pop()
                if last == name:
                    self.closed.add(aside)
                    return

    def _end_implied(self, name: str) -> None:
        ends = ENDED_BY.get(name, set()) | ({"p"} if name in BLOCKS else set())
        if not any(self.names[n] for n in ends):
            return
        keep = at = len(self.stack)
        while at and (self.stack[at - 1][0] in ends or self.stack[at - 1][0] in INLINE):
            at -= 1
            if self.stack[at][0] in ends:
                keep = at
        while len(self.stack) > keep:
            self._pop()

    def _pop(self) -> tuple[str, int]:
        name, aside, content = self.stack.pop()
        self.names[name] -= 1
        if aside:
            self.asides.pop()
        if content:
            self.content -= 1
            if not self.content:
                self.around = ()
        return name, aside


def text_lines(html: str | None) -> list[tuple[str, int]]:
    """(line, number of its article or 0) of every text block outside the page's asides.

    Elements end where HTML ends them, with or without an end tag.  An article
    inside an aside is a teaser, unless that aside is never closed.
    """
    lines: list[tuple[str, int, tuple[int, ...]]] = []
    block: list[str] = []
    around, end = _OpenElements(), 0
    html = html or ""

    def close() -> None:
        line = " ".join(unescape("".join(block)).split())
        if line:
            lines.append((line, around.articles if around.content else 0, around.around))
        block.clear()

    for token in TOKEN.finditer(html):
        hidden = around.hidden()
        if not hidden:
            block.append(html[end:token.start()])
        end = token.end()
        name = (token[3] or "").lower()
        if not name:
            continue
        if name not in INLINE:
            close()
        elif not hidden:
            if name == "br":
                block.append(" ")
            if token[2] or name in VOID or not _is_aside(name, token[4]):
                continue
        if token[2]:
            around.end(name)
        else:
            around.start(name, token[4])
    if not around.hidden():
        block.append(html[end:])
    close()
    return [(line, article) for line, article, asides in lines if around.closed.isdisjoint(asides)]


def _is_aside(name: str, attributes: str) -> bool:
    if name in ASIDE:
        return True
    return "=" in attributes and name not in ("body", "html") and any(
        not ASIDE_NAMES.isdisjoint(re.split(r"[^a-z]+", m[1].lower())) for m in NAMED.finditer(attributes))


def shared_lines(mine: list[str], other: list[str]) -> set[int]:
    """Places of ``mine`` on a longest common subsequence with ``other``."""
    start = 0
    while start < min(len(mine), len(other)) and mine[start] == other[start]:
        start += 1
    stop = 0
    while stop < min(len(mine), len(other)) - start and mine[-1 - stop] == other[-1 - stop]:
        stop += 1
    kept = set(range(start)) | set(range(len(mine) - stop, len(mine)))
    # Least end in ``other`` of a common subsequence of each length (Hunt and Szymanski).
    places: dict[str, list[int]] = {}
    for j in range(len(other) - stop - 1, start - 1, -1):
        places.setdefault(other[j], []).append(j)
    ends: list[int] = []
    chains: list[tuple | None] = []
    for i in range(start, len(mine) - stop):
        for j in places.get(mine[i], ()):
            at = bisect_left(ends, j)
            chain = (i, chains[at - 1] if at else None)
            if at == len(ends):
                ends.append(j)
                chains.append(chain)
            else:
                ends[at], chains[at] = j, chain
    chain = chains[-1] if chains else None
    while chain:
        kept.add(chain[0])
        chain = chain[1]
    return kept


def main_text(lines: list[tuple[str, int]], nearby: list[tuple[str, int]]) -> str:
    """A page's lines without the template it shares with a page nearby.

    An article stays or goes as a whole: it belongs to the template if all of its
    lines do, unless the page has no other.
    """
    mine, other = [line for line, _ in lines], [line for line, _ in nearby]
    shared = set() if mine == other else shared_lines(mine, other)  # a copy shows no template
    if articles := {article for _, article in lines if article}:
        own = {article for i, (_, article) in enumerate(lines) if article and i not in shared} or articles
        return "\n".join(line for line, article in lines if article in own)
    return "\n".join(line for i, (line, _) in enumerate(lines) if i not in shared)


def extract_text(pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """``key``, ``url``, ``text`` and ``n_chars`` of every page (null: empty).

    The page nearby is the one before in (host, path) order, or the one after
    for the first page of a host or partition; a lone page has none.
    """
    host = F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?:[a-zA-Z][\w+.-]*:)?//([^/?#]*)", 1))
    path = F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?:[a-zA-Z][\w+.-]*:)?//[^/?#]*([^?#]*)", 1)
    rows = pages.select(F.col(key), F.col(url), F.col(html).alias("__html"), host.alias("__host"), path.alias("__path"))
    order = ["__host", "__path", key]
    schema = T.StructType([rows.schema[key], rows.schema[url], T.StructField("text", T.StringType()),
                           T.StructField("n_chars", T.LongType())])

    def run(batches):
        waiting, last_host, last = None, None, []

        def batch_of(made):
            ids, urls, texts = zip(*made)
            return pa.RecordBatch.from_arrays(
                [pa.array(ids, kinds[0]), pa.array(urls, kinds[1]), pa.array(texts, pa.string()),
                 pa.array(map(len, texts), pa.int64())], names=schema.names)

        for part in pieces(batches, "__html"):
            kinds, made = (part.column(0).type, part.column(1).type), []
            for page, address, source, site in zip(*(part.column(i).to_pylist() for i in range(4))):
                lines = text_lines(source)
                if waiting:
                    made.append((*waiting[:2], main_text(waiting[2], lines if site == last_host else [])))
                    waiting = None
                if site == last_host:
                    made.append((page, address, main_text(lines, last)))
                else:
                    waiting = (page, address, lines)
                last_host, last = site, lines
            if made:
                yield batch_of(made)
        if waiting:
            yield batch_of([(*waiting[:2], main_text(waiting[2], []))])

    return rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(run, schema)
