"""Main text of web pages, with the help of their neighbours.

Pages of one site share menus, notices and footers. Pages are therefore sorted
by address, each is compared with the nearest other pages of its site, and text
lines that both have, in the same order, are taken for the site's own and
deleted. Copies of a page say nothing about its site and are passed over. Markup
says the rest: what it declares to be navigation, advertising and the like goes
in any case. Articles quote and repeat each other, so of an article it declares
only those lines go that all other stories near it have too.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsentry.llm.batches import bounded_batches, rows_to_batches
from barsentry.session import stored

ARTICLE, MAIN, OPEN, SITE = range(4)  # what markup says about a line
COPY_SHARE = 0.5  # pages that share more text than this may be copies of each other
REACH = 3  # different pages looked at on either side for one that is no copy
WITNESSES = REACH + 1  # other stories, on both sides, that must have a line of an article for it to be the site's
ALIGNED_BITS = 1 << 26  # pairs of lines whose alignment is kept in memory at once

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>?"
    r"|<(?P<end>/?)(?P<name>[a-zA-Z][^\s/>]*)(?P<rest>(?:\"[^\"]*\"|'[^']*'|[^'\">])*+>|[^>]*(?:>|\Z))",
    re.DOTALL,
)
_HINTS = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)

# Elements whose content is no page text at all.
RAW = {"script", "style", "title", "noscript", "template", "iframe", "textarea", "svg", "select", "object"}
# Elements that hold something other than the article.
SITE_ELEMENTS = {"nav", "footer", "aside", "form", "button", "dialog", "menu"}
BLOCKS = {
    "address", "article", "aside", "blockquote", "body", "button", "dd", "details", "dialog", "div", "dl", "dt",
    "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "li",
    "main", "menu", "nav", "ol", "p", "pre", "section", "summary", "table", "tr", "ul",
}
# Words in class, id or role that say the same.
SITE_WORDS = {
    "ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent",
    "cookie", "cookies", "discussion", "footer", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice",
    "pagination", "popup", "promo", "related", "share", "sharing", "sidebar", "social", "sponsored", "subscribe", "widget",
}
_LAYOUT = re.compile(r"(?:has|with|no|without)[-_]")


def _declares_site(attributes: str) -> bool:
    for found in _HINTS.finditer(attributes):
        for name in (found[1] or found[2] or found[3] or "").lower().split():
            if not _LAYOUT.match(name) and not SITE_WORDS.isdisjoint(re.split(r"[-_]+", name)):
                return True
    return False


def page_lines(source: str) -> list[tuple[int, str]]:
    """The text lines of a page, one per block, each with what markup says about it."""
    lines: list[tuple[int, str]] = []
    stack: list[tuple[str, int]] = []
    parts: list[str] = []
    at, zone = 0, OPEN

    def close_line():
        if text := " ".join(html.unescape("".join(parts)).split()):
            lines.append((zone, text))
        parts.clear()

    while at < len(source):
        found = _TOKEN.search(source, at)
        if not found:
            parts.append(source[at:])
            break
        parts.append(source[at : found.start()])
        at = found.end()
        name = (found["name"] or "").lower()
        if name in RAW and not found["end"] and not found["rest"].endswith("/>"):
            stop = re.compile(rf"</{name}\b[^>]*>?", re.IGNORECASE).search(source, at)
            at = stop.end() if stop else len(source)
        elif name == "br" or name in ("td", "th"):
            parts.append(" ")
        elif name in BLOCKS:
            close_line()
            if found["end"]:
                if any(n == name for n, _ in stack):
                    while stack.pop()[0] != name:
                        pass
            else:
                while stack and stack[-1][0] in ("p", "h1", "h2", "h3", "h4", "h5", "h6"):
                    stack.pop()
                if name == "li" and stack and stack[-1][0] == "li":
                    stack.pop()
                around = stack[-1][1] if stack else OPEN
                stack.append((name, _zone(name, found["rest"], around)))
                if name == "hr":
                    stack.pop()
            zone = stack[-1][1] if stack else OPEN
    close_line()
    return lines


def _zone(name: str, attributes: str, around: int) -> int:
    if around == SITE or name in SITE_ELEMENTS or (name == "header" and around != ARTICLE):
        return SITE
    if name != "body" and _declares_site(attributes):
        return SITE
    return ARTICLE if name == "article" else MAIN if name == "main" and around == OPEN else around


def _masks(a: Sequence[int]) -> dict[int, int]:
    """For each line of ``a`` a number with a bit set for each of its places."""
    places = defaultdict(list)
    for i, line in enumerate(a):
        places[line].append(i)
    return {line: sum(1 << i for i in at) for line, at in places.items()}


def _growth(a: Sequence[int], b: Sequence[int]) -> Iterator[int]:
    """After each line of ``b``, a number whose zero bits are where the longest common subsequence with ``a`` grows."""
    masks, full = _masks(a), (1 << len(a)) - 1
    state = full
    for line in b:
        if both := state & masks.get(line, 0):
            state = (state + both | state - both) & full
        yield state


def _lengths(a: Sequence[int], b: Sequence[int]) -> np.ndarray:
    """The length of the longest common subsequence of ``b`` with each beginning of ``a``."""
    for state in _growth(a, b):
        pass
    bits = np.unpackbits(np.frombuffer(state.to_bytes(len(a) // 8 + 1, "little"), np.uint8), bitorder="little")
    return np.r_[0, np.cumsum(bits[: len(a)] == 0)]


def common_lines(a: Sequence[int], b: Sequence[int]) -> set[int]:
    """Places in ``a`` of a longest common subsequence with ``b``.

    Lines are aligned a machine word at a time, so pages full of equal lines
    cost no more than others. Very long pages are halved until they fit.
    """
    known = set(a) & set(b)
    rows = [i for i, line in enumerate(a) if line in known]
    a, b = [a[i] for i in rows], [line for line in b if line in known]
    found, todo = set(), [(0, len(a), 0, len(b))]
    while todo:
        top, end, first, last = todo.pop()
        while top < end and first < last and a[top] == b[first]:
            found.add(rows[top])
            top, first = top + 1, first + 1
        while top < end and first < last and a[end - 1] == b[last - 1]:
            end, last = end - 1, last - 1
            found.add(rows[end])
        if top == end or first == last:
            continue
        if (end - top) * (last - first) > ALIGNED_BITS and last - first > 1:
            middle = (first + last) // 2
            before = _lengths(a[top:end], b[first:middle])
            after = _lengths(a[top:end][::-1], b[middle:last][::-1])[::-1]
            cut = top + int(np.argmax(before + after))
            todo += [(top, cut, first, middle), (cut, end, middle, last)]
            continue
        states = list(_growth(a[top:end], b[first:last]))
        i, j = end - top, last - first
        while i and j:
            if states[j - 1] >> i - 1 & 1:
                i -= 1
            else:
                j -= 1
                if not j or states[j - 1] >> i - 1 & 1:
                    i -= 1
                    found.add(rows[top + i])
    return found


class Source(NamedTuple):
    """The text lines of a page and their digests; equal pages of a site are one source."""

    host: str
    lines: list[tuple[int, str]]
    prints: list[int]


def read_source(host: str, text: str) -> Source:
    lines = page_lines(text)
    return Source(host, lines, [xxhash.xxh3_64_intdigest(line) for _, line in lines])


def _same_story(a: Source, b: Source, shared: set[int]) -> bool:
    """Whether two pages still resemble each other, or one is empty, without the lines they share."""
    gone = {a.prints[i] for i in shared}
    one, two = (
        {w for (_, text), p in zip(s.lines, s.prints, strict=True) if p not in gone for w in text.split()} for s in (a, b)
    )
    return 2 * len(one & two) >= min(len(one), len(two))


def site_lines(page: Source, before: Iterable[Source], after: Iterable[Source]) -> set[int]:
    """Places of the lines that a page has from its site, told from other pages, nearest first on either side.

    A page that shares less than half of the text shows what is the site's. If
    all share more, they are copies or the site's frame is longer than its
    stories. Then the one that shares least decides, unless it tells the same story.
    """
    total = sum(len(text) for _, text in page.lines)
    found: set[int] = set()
    alike, decided = [], False
    for side in (before, after):
        for other in side:
            both = common_lines(page.prints, other.prints)
            size = sum(len(page.lines[i][1]) for i in both)
            if size <= COPY_SHARE * total:
                found |= both
                decided = True
                break
            alike.append((size, both, other))
    if not decided:
        for _, both, other in sorted(alike, key=lambda x: x[0]):
            if not _same_story(page, other, both):
                return both
    return found


def recurring_lines(page: Source, others: Iterable[Source]) -> set[int]:
    """Places of the lines in a declared article that every near page with another story has too, in the same order.

    Stories quote each other and share passages, so at least ``WITNESSES`` of them must agree.
    """
    article = {i: len(text) for i, (zone, text) in enumerate(page.lines) if zone == ARTICLE}
    found: set[int] | None = None
    stories = 0
    for other in others:
        both = common_lines(page.prints, other.prints) & article.keys()
        if sum(article[i] for i in both) <= COPY_SHARE * sum(article.values()):
            found = both if found is None else found & both
            stories += 1
            if not found:
                break
    return found if found and stories >= WITNESSES else set()


def main_text(page: Source, before: Iterable[Source] = (), after: Iterable[Source] = ()) -> str:
    """The article that markup declares, or else the page, once the site's own lines are deleted."""
    zones = {zone for zone, _ in page.lines}
    if ARTICLE in zones:
        shared = recurring_lines(page, [*before, *after])
        return "\n".join(text for i, (zone, text) in enumerate(page.lines) if zone == ARTICLE and i not in shared)
    shared = site_lines(page, before, after) if zones & {MAIN, OPEN} else set()
    for wanted in (MAIN, OPEN):
        if kept := [text for i, (zone, text) in enumerate(page.lines) if zone == wanted and i not in shared]:
            return "\n".join(kept)
    return ""


# The order of pages: those of one site together, by path. The last column is a digest of the page.
ORDER = ("host", "path", "address", "number", "form")
_ORDER_FIELDS = "host string, path string, address string, number long, form long"


def _nearest(found: dict, name: object, value: object) -> None:
    """Put a page in front of the different pages met last; one more than ``REACH`` are kept."""
    found.pop(name, None)
    found[name] = value
    if len(found) > REACH + 1:
        del found[next(iter(found))]


class Range(NamedTuple):
    """The different pages met first and last in a range of addresses, outermost first."""

    heads: list[tuple]
    tails: list[tuple]


def _ranges(pages: DataFrame, parts: int) -> list[Range]:
    """Up to ``parts`` even ranges of all pages, by ``ORDER``. A few addresses of each reach the driver."""

    def ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first: dict[tuple, tuple] = {}
        last: dict[tuple, tuple] = {}
        for batch in batches:
            for key in zip(*(batch[c].to_pylist() for c in (*ORDER, "part")), strict=True):
                name = key[0], key[4]
                if len(first) <= REACH:
                    first.setdefault(name, key)
                _nearest(last, name, key)
        rows = [(*key, side) for side, keys in enumerate((first.values(), [*last.values()][::-1])) for key in keys]
        if rows:
            names = [*ORDER, "part", "side"]
            yield pa.RecordBatch.from_pylist([dict(zip(names, row, strict=True)) for row in rows], schema=pa.schema(
                [*((c, pa.string()) for c in ORDER[:3]), *((c, pa.int64()) for c in (*ORDER[3:], "part", "side"))]
            ))

    dealt = pages.repartitionByRange(parts, *ORDER).withColumn("part", F.spark_partition_id()).sortWithinPartitions(*ORDER)
    found: dict[int, Range] = defaultdict(lambda: Range([], []))
    for row in dealt.mapInArrow(ends, f"{_ORDER_FIELDS}, part long, side long").collect():
        found[row["part"]][row["side"]].append(tuple(row)[:5])
    return sorted(found.values(), key=lambda r: r.heads[0])


def _lent(ranges: list[Range]) -> dict[tuple, list[int]]:
    """Which pages other ranges need to see as well: for each range, the different pages nearest to it."""
    lent = defaultdict(list)
    for number in range(len(ranges)):
        for others, side in ((range(number + 1, len(ranges)), 0), (range(number - 1, -1, -1), 1)):
            names: set[tuple] = set()
            for other in others:
                for key in ranges[other][side]:
                    if (key[0], key[4]) not in names and len(names) <= REACH:
                        names.add((key[0], key[4]))
                        lent[key].append(number)
                if len(names) > REACH:
                    break
    return dict(lent)


class Stretch(NamedTuple):
    """Equal pages that follow each other: their source, and id and address of each that belongs to this range."""

    name: tuple
    source: Source
    pages: list[tuple]


def _stretches(rows: Iterable[tuple]) -> Iterator[Stretch]:
    """Rows of ``lent, host, form, page_id, url, html`` in order, as stretches of equal pages."""
    recent: dict[tuple, Source] = {}
    held: Stretch | None = None
    for lent, host, form, page_id, url, text in rows:
        name = host, form
        if held is None or held.name != name:
            if held:
                yield held
            _nearest(recent, name, recent.get(name) or read_source(host, text))
            held = Stretch(name, recent[name], [])
        if not lent:
            held.pages.append((page_id, url))
    if held:
        yield held


def _with_neighbours(stretches: Iterable[Stretch]) -> Iterator[tuple[Stretch, list[Source], list[Source]]]:
    """Each stretch with up to ``REACH`` different sources of its site before and after it, nearest first."""
    before: dict[tuple, Source] = {}
    queue: list[Stretch] = []
    names: set[tuple] = set()

    def others(near: dict[tuple, Source], of: Stretch) -> list[Source]:
        return [s for name, s in [*near.items()][::-1] if name != of.name][:REACH]

    def settle(last: bool) -> Iterator[tuple]:
        after: dict[tuple, Source] = {}
        seen = []
        for stretch in reversed(queue):
            found = others(after, stretch)
            seen.append(found if last or len(found) == REACH else None)
            _nearest(after, stretch.name, stretch.source)
        count = 0
        for stretch, found in zip(queue, reversed(seen), strict=True):
            if found is None:
                break
            here = lambda near: [s for s in near if s.host == stretch.source.host]
            yield stretch, here(others(before, stretch)), here(found)
            _nearest(before, stretch.name, stretch.source)
            count += 1
        del queue[:count]
        names.clear()
        names.update(s.name for s in queue)

    for stretch in stretches:
        queue.append(stretch)
        names.add(stretch.name)
        if len(names) > 2 * REACH + 2:
            yield from settle(last=False)
    yield from settle(last=True)


def extract(
    pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", parts: int | None = None
) -> DataFrame:
    """Extract the main text of every page.

    Returns one row per input row: ``page_id``, ``url``, ``text`` (a line per
    block; empty if there is none) and ``n_chars``. A null page counts as empty.
    Pages without an address form a site of their own. Null ids stay null and
    repeated rows repeat; copies of a page never delete each other's text. A page
    without a different one near it keeps all lines that markup allows.

    The work is split into ``parts`` ranges of addresses, by default as many as
    Spark's shuffle partitions; the result does not depend on their number.
    """
    url = pages[url_col].cast("string")
    page_id = pages[id_col].cast("long")
    host = F.lower(F.regexp_extract(url, r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1))
    path = F.regexp_extract(url, r"^[a-zA-Z][a-zA-Z0-9+.-]*://[^/?#]*([^?#]*)", 1)
    source = F.coalesce(pages[html_col].cast("string"), F.lit(""))
    given = bounded_batches(pages).select(
        F.coalesce(host, F.lit("")).alias("host"), F.coalesce(path, F.lit("")).alias("path"),
        F.coalesce(url, F.lit("")).alias("address"), F.coalesce(page_id, F.lit(-1 << 63)).alias("number"),
        F.xxhash64(source).alias("form"), page_id.alias("page_id"), url.alias("url"), source.alias("html"),
    )
    ranges = _ranges(stored(given.select(*ORDER)), parts or int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    firsts, lent_to = [r.heads[0] for r in ranges], _lent(ranges)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dealt = []  # row, range, whether it is only lent to that range
            for row, key in enumerate(zip(*(batch[c].to_pylist() for c in ORDER), strict=True)):
                dealt.append((row, bisect_right(firsts, key) - 1, False))
                dealt += [(row, part, True) for part in lent_to.get(key, ())]
            rows, to, lent = (pa.array(c) for c in zip(*dealt, strict=True))
            yield pa.RecordBatch.from_arrays([*batch.take(rows).columns, to.cast(pa.int32()), lent], names=[*batch.schema.names, "part", "lent"])

    fields = f"{_ORDER_FIELDS}, page_id long, url string, html string, part int, lent boolean"
    near = given.mapInArrow(deal, fields).repartitionById(max(1, len(ranges)), "part").sortWithinPartitions(*ORDER)
    out = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("text", pa.string()), ("n_chars", pa.int64())])

    def difference(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = ("lent", "host", "form", "page_id", "url", "html")
        rows = (row for batch in batches for row in zip(*(batch[c].to_pylist() for c in columns), strict=True))

        def texts():
            for stretch, before, after in _with_neighbours(_stretches(rows)):
                if stretch.pages:
                    text = main_text(stretch.source, before, after)
                    for page_id, url in stretch.pages:
                        yield page_id, url, text, len(text)

        return rows_to_batches(texts(), out)

    return near.mapInArrow(difference, "page_id long, url string, text string, n_chars long")
