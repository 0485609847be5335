"""Main text of web pages by comparing each page with its nearest neighbour.

Pages of one site repeat their frame. A page's lines are aligned with those of
the page whose URL is nearest on the same host and whose body differs, and lines
that both have are taken for the frame. Copies and print views are passed over:
what they share is the text itself. Where the markup is explicit, lines in menus,
adverts, comments and the like go though no neighbour has them, and a marked
article loses only shared lines that the pages on both sides mark as frame: one
page's advert or list of links may well quote another's headline."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from html.parser import HTMLParser
from os.path import commonprefix
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recondeck.llm.common import in_order
from recondeck.llm.urls import url_parts

#: Elements whose content is no text, and those that hold a page's frame.
SILENT = {"script", "style", "head", "noscript", "template", "svg", "iframe", "object", "canvas", "select", "textarea"}
FRAME = {"nav", "footer", "aside", "form", "menu", "dialog", "button"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins",
          "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u",
          "var", "wbr"}
#: Words in class, id or role that mark such parts.
FRAME_NAME = re.compile(
    r"(?:^|[\s_-])(?<!\bno[_-])(?<!\bhas[_-])(?<!\bwith[_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|nav\w*|menu\w*|breadcrumbs?|side-?bar|comments?|"
    r"respond|disqus\w*|cookies?|consent|notices?|popup|modal|newsletter|subscribe|share|sharing|social|related|"
    r"footer|masthead|contentinfo|complementary)(?:$|[\s_-])", re.I)
#: Places of lines. Within a parser, a frame that only a name marks is NAMED.
ARTICLE, OPEN, FRAMED, NAMED = "a", "o", "f", "n"
#: The most of its text that a copy has alone.
COPY = 0.1


class Page(NamedTuple):
    """A page with its lines, their places, and the different lines outside marked frames."""
    own: bool
    host: str
    path: str
    page_id: int | None
    url: str | None
    lines: list[str]
    places: str
    body: frozenset[str]


class Lines(HTMLParser):
    """Collects a page's blocks of text, each with its place in the page."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.stack: list[tuple[str, str]] = [("", OPEN)]
        self.silent = 0
        self.has_article = False
        self.text: list[str] = []
        self.lines: list[str] = []
        self.places: list[str] = []

    def end_block(self) -> None:
        line = " ".join("".join(self.text).split())
        self.text.clear()
        if line:
            self.lines.append(line)
            self.places.append(FRAMED if self.stack[-1][1] == NAMED else self.stack[-1][1])

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        place = self.stack[-1][1]
        names = " ".join(v for k, v in attrs if v and k in ("class", "id", "role"))
        named = tag not in ("html", "body") and bool(names and FRAME_NAME.search(names))
        framed = tag in FRAME or (tag == "header" and place != ARTICLE) or named
        if tag == "br":
            self.text.append(" ")
        elif tag not in INLINE or framed:
            self.end_block()
        if tag in VOID:
            return
        if tag == "body":  # an unclosed head ends here
            self.stack, self.silent = [("", OPEN)], 0
            place = OPEN
        article = tag in ("article", "main")
        if place == NAMED and article and not named and not self.has_article:
            place = OPEN  # a wrapper's name speaks of what else it holds; later articles in there are comments or links
        if place == NAMED and framed and not named:
            place = FRAMED
        if place not in (FRAMED, NAMED):
            place = FRAMED if framed and not named else NAMED if named else ARTICLE if article else place
            self.has_article |= place == ARTICLE
        self.silent += tag in SILENT
        self.stack.append((tag, place))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        at = next((i for i in range(len(self.stack) - 1, 0, -1) if self.stack[i][0] == tag), 0)
        if not at:
            return
        if tag not in INLINE or self.stack[at][1] != self.stack[at - 1][1]:
            self.end_block()
        self.silent -= sum(t in SILENT for t, _ in self.stack[at:])
        del self.stack[at:]

    def handle_data(self, data: str) -> None:
        if not self.silent:
            self.text.append(data)


def page_lines(html: str | None) -> tuple[list[str], str]:
    """A page's lines in order and, in one letter each, where they stand."""
    page = Lines()
    page.feed(html or "")
    page.close()
    page.end_block()
    return page.lines, "".join(page.places)


def shared_lines(own: list[str], other: list[str]) -> set[int]:
    """Positions in `own` of a longest common subsequence of lines."""
    common = set(own) & set(other)
    a = [i for i, x in enumerate(own) if x in common]
    b = [x for x in other if x in common]
    start = 0
    while start < min(len(a), len(b)) and own[a[start]] == b[start]:
        start += 1
    found, a, b = set(a[:start]), a[start:], b[start:]
    while a and b and own[a[-1]] == b[-1]:
        found.add(a.pop())
        b.pop()
    at: dict[str, list[int]] = {}
    for j in reversed(range(len(b))):
        at.setdefault(b[j], []).append(j)
    # ends[n] is the earliest place in b where n + 1 common lines can end; chains[n] holds theirs, the last first.
    ends: list[int] = []
    chains: list[tuple] = []
    for i in a:
        for j in at.get(own[i], ()):  # from the last place on, so that a line is used once
            n = bisect_left(ends, j)
            if n < len(ends) and ends[n] == j:
                continue
            link = i, chains[n - 1] if n else None
            ends[n:n + 1], chains[n:n + 1] = [j], [link]
    chain = chains[-1] if chains else None
    while chain:
        found.add(chain[0])
        chain = chain[1]
    return found


def is_copy(own: Page, other: Page) -> bool:
    """Whether one of two pages has hardly any text of its own outside marked frames."""
    if own.body == other.body:
        return True
    sizes = [(sum(map(len, a.body - b.body)), sum(map(len, a.body))) for a, b in ((own, other), (other, own))]
    return any(alone <= COPY * size for alone, size in sizes)


def main_text(page: Page, near: list[Page], shared: set[int]) -> str:
    """An article's lines if the page marks one, without shared ones that the pages
    on both sides mark as frame; else what is neither in a marked frame nor shared."""
    keep, drop = OPEN, shared
    if ARTICLE in page.places:
        frames = [{x for x, p in zip(other.lines, other.places) if p == FRAMED} for other in near]
        keep, drop = ARTICLE, {i for i in shared if len(near) > 1 and all(page.lines[i] in f for f in frames)}
    return "\n".join(x for i, x in enumerate(page.lines) if page.places[i] == keep and i not in drop)


SCHEMA = "page_id long, url string, text string, n_chars long, shared_lines int"


def extract_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text, n_chars and shared_lines for each row of `pages`.

    The nearest page is the closest one before or after in order of host and path
    that is no copy, whichever shares any line and the longer start of the path, or
    else more lines; a page without any such on its host has none, and none of its lines count
    as shared. A null or empty html gives an empty text. Rows with a null or
    repeated page_id or URL are kept."""
    host, path = url_parts(F.col("url"))

    keyed = pages.select("page_id", "url", "html", host.alias("host"), path.alias("path"), F.concat_ws(
        "\n", host, path, F.lpad(F.coalesce(F.col("page_id").cast("string"), F.lit("")), 20, "0"),
        F.xxhash64("url", "html").cast("string")).alias("key"), F.xxhash64("html").alias("content"))
    dealt = in_order(keyed, "key", alike="content").drop("content")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last page before a run of copies, the run, and its page with the most text.
        bucket, before, copies, fullest = None, None, [], None

        def results(after: Page | None) -> list[tuple]:
            """Rows for the run, whose pages lie between two that differ from them."""
            out = []
            for page in copies:
                if page.own:
                    near = [x for x in (before, after) if x and x.host == page.host and not is_copy(x, page)]
                    common = [len({*x.lines} & {*page.lines}) for x in near]
                    best = max(zip(near, common), key=lambda x: (x[1] > 0, len(commonprefix([x[0].path, page.path])), x[1]),
                               default=(None,))[0]
                    shared = shared_lines(page.lines, best.lines) if best else set()
                    text = main_text(page, near, shared)
                    out.append((page.page_id, page.url, text, len(text), len(shared)))
            return out

        def table(out: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), TYPES)], names=NAMES)

        for batch in batches:
            out = []
            for b, turn, *row, html in zip(*(batch[c].to_pylist() for c in (
                    "bucket", "turn", "host", "path", "page_id", "url", "html"))):
                lines, places = page_lines(html)
                body = frozenset(x for x, p in zip(lines, places) if p != FRAMED)
                if copies and copies[-1].lines == lines:  # equal pages share their lines' memory
                    lines, body = copies[-1].lines, copies[-1].body
                page = Page(turn == 0, *row, lines, places, body)
                if b != bucket:
                    out += results(None)
                    bucket, before, copies = b, None, []
                if copies and (fullest.host != page.host or not is_copy(fullest, page)):
                    out += results(page)
                    before, copies = fullest, []
                if not copies or sum(map(len, body)) > sum(map(len, fullest.body)):
                    fullest = page
                copies.append(page)
            if out:
                yield table(out)
        if out := results(None):
            yield table(out)

    return dealt.mapInArrow(run, SCHEMA)


NAMES = [x.split()[0] for x in SCHEMA.split(", ")]
TYPES = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int32()]
