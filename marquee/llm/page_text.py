"""Main text of web pages, by what they don't share with their neighbours on the same host.

Pages of one host carry the same menus and notices.  Each page is paired with the page of the nearest
URL path whose lines differ, their lines of text are aligned by their longest common subsequence, and
shared lines are deleted.  Pages with the same lines count as one, at the first of their paths.  What a page
itself marks is a check on that: lines within an article stay even where two addresses serve the same one, and
menus, footers, adverts and the like go even where no neighbour has them.
"""

from __future__ import annotations

import bisect
import functools
import html
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.neighbours import beside

#: A tag by the rules of HTML: a quote opens a value only right behind an equals sign, and elsewhere means nothing.
_TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[\s/]++|[^\s/>=]++(?:\s*+=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>]*+))?|=)*+)>""")
#: The same where a value's closing quote is missing.
_LOOSE_TAG = re.compile(r"<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)>")
_NAMES = re.compile(r"""(?<![^\s/"'])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
#: Elements whose content isn't text of the page.
RAW = {name: re.compile(rf"</{name}(?=[\s/>])[^>]*>", re.I) for name in "script style template noscript textarea svg iframe object select title".split()}
#: Elements that end a line of text.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hr html "
    "li main nav ol option p pre section summary table tbody td tfoot th thead title tr ul".split()
)
#: Elements without content, which are never closed.
EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements whose text isn't part of the article.
OUTSIDE = frozenset("head nav aside footer button dialog menu".split())
#: Names in class, id or role that mark such parts: alone, or as the last word of a longer name.
OUTSIDE_NAMES = frozenset(
    "ad ads adv advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent cookie cookies "
    "disclaimer footer gdpr header login menu modal nav navbar navigation newsletter notice notices popup promo promotion promoted related respond sidebar "
    "share sharing signup social sponsor sponsored subscribe toolbar widget".split()
)
#: Names that also mark a part as the first word of a longer name, as in comment-list.
LEADING_NAMES = frozenset("ad ads advert breadcrumb comment comments cookie footer nav navbar newsletter promo related share sidebar sponsored widget".split())
#: Last words of names of articles that are none: teasers and what readers write.
TEASERS = frozenset("ad ads advert advertisement comment comments promo promoted related respond sponsored widget".split())
#: First words that turn a longer name into one of a layout, as in no-sidebar.
LAYOUT_WORDS = frozenset("no without with has have hide show left right two one".split())
ARTICLE = frozenset(["article", "main"])
_WORDS = re.compile(r"[a-z]+")


@functools.lru_cache(20_000)
def marks_outside(name: str) -> bool:
    """Whether a class, id or role says that a part doesn't belong to the article."""
    found = _WORDS.findall(name.lower())
    return bool(found) and found[0] not in LAYOUT_WORDS and (found[-1] in OUTSIDE_NAMES or found[0] in LEADING_NAMES)


class _Element:
    """An open element: what it says about its text, and whether an article lies around or inside it."""

    __slots__ = ("name", "parent", "kind", "in_article", "holds_article", "state")

    def __init__(self, name: str, parent: _Element | None, kind: str):
        self.name, self.parent, self.kind = name, parent, kind
        self.in_article = kind == "article" or parent is not None and parent.in_article
        self.holds_article, self.state = False, 0
        while kind == "article" and parent and not parent.holds_article:
            parent.holds_article, parent = True, parent.parent

    def settle(self) -> None:
        """Set ``state``, once the parent's is set: 1 inside an article, -1 in a part that doesn't belong to it, else 0.

        A name or a form never speaks against an article inside it.
        """
        above = self.parent.state if self.parent else 0
        named = self.kind == "named" or self.kind == "header" and not above
        if above < 0 or self.kind == "outside" or named and not self.holds_article:
            self.state = -1
        else:
            self.state = 1 if self.kind == "article" else above


def _tags(page: str) -> Iterator[tuple[int, int, str, str, str]]:
    """Each tag's start, end, slash, name and attributes; comments and raw content come as tags without a name.

    The page is read once from start to end, whatever quotes or brackets are left open.
    """
    at, last, tag_at = 0, page.rfind(">"), _TAG.match
    while (start := page.find("<", at)) >= 0:
        if page.startswith("<!--", start):
            end = page.find("-->", start + 4)
            at = len(page) if end < 0 else end + 3
            yield start, at, "", "", ""
        elif start > last:
            return
        elif tag := tag_at(page, start) or _LOOSE_TAG.match(page, start):
            if tag.re is _LOOSE_TAG:
                tag_at = _LOOSE_TAG.match  # a quote stays open from here on
            at, name = tag.end(), tag[2].lower()
            if name in RAW and not tag[1]:
                closing = RAW[name].search(page, at)
                at = closing.end() if closing else len(page)
                yield start, at, "", "", ""
            else:
                yield start, at, tag[1], name, tag[3]
        elif page[start + 1 : start + 2] in ("!", "?", "/"):
            at = page.find(">", start) + 1
            yield start, at, "", "", ""
        else:
            at = start + 1


def lines(page: str) -> list[tuple[str, int]]:
    """Lines of a page's text with 1 inside an article, -1 inside a part that doesn't belong to it, and 0 elsewhere."""
    found: list[tuple[str, _Element | None]] = []
    parts: list[str] = []
    elements: list[_Element] = []
    opened: list[_Element] = []
    names_open: Counter[str] = Counter()
    at, hidden = 0, 0  # open inline elements that don't belong to the article

    def close_line() -> None:
        if text := " ".join(html.unescape("".join(parts)).split()):
            found.append((text, opened[-1] if opened else None))
        parts.clear()

    def leave() -> None:
        nonlocal hidden
        element = opened.pop()
        names_open[element.name] -= 1
        hidden -= element.kind == "inline"

    for start, end, slash, name, attributes in _tags(page):
        if not hidden:
            parts.append(page[at:start])
        at = end
        if name in BLOCKS:
            close_line()
        elif name == "br":
            parts.append(" ")
        if not name or name in EMPTY:
            continue
        if slash:
            while names_open[name]:
                closed = opened[-1].name == name
                leave()
                if closed:
                    break
            continue
        if name in ("p", "li") and opened and opened[-1].name == name:
            leave()  # these end where the next begins
        names = [n for m in _NAMES.finditer(attributes) for n in (m[1] or m[2] or m[3] or "").split()] if attributes else []
        marks = [n for n in names if marks_outside(n)] if name not in ("html", "body") else []
        above = opened[-1] if opened else None
        if name in OUTSIDE:
            kind = "outside"
        elif name in ARTICLE:
            kind = "outside" if any(_WORDS.findall(n.lower())[-1] in TEASERS for n in marks) else "article"
        elif name not in BLOCKS:
            # an unmarked element counts only where its end could be taken for the end of a marked one
            kind = "inline" if marks else "" if names_open[name] else None
        elif name == "header":
            kind = "header"
        elif above and above.in_article and all(n.lower().endswith("header") for n in marks):
            kind = ""  # the heading of an article stays in it
        else:
            kind = "named" if marks or name == "form" else ""
        if kind is not None:
            opened.append(_Element(name, above, kind))
            elements.append(opened[-1])
            names_open[name] += 1
            hidden += kind == "inline"
    if not hidden:
        parts.append(page[at:])
    close_line()
    for element in elements:  # parents come first
        element.settle()
    return [(text, element.state if element else 0) for text, element in found]


def shared(ours: list[int], theirs: list[int]) -> set[int]:
    """Positions of ``ours`` in a longest common subsequence with ``theirs``."""
    places: dict[int, list[int]] = {}
    for at in range(len(theirs) - 1, -1, -1):
        places.setdefault(theirs[at], []).append(at)
    ends: list[int] = []  # the earliest end, in theirs, of a common subsequence of each length
    chains: list[tuple] = []
    for at, line in enumerate(ours):
        for other in places.get(line, ()):
            length = bisect.bisect_left(ends, other)
            chain = (at, chains[length - 1] if length else None)
            ends[length : length + 1] = [other]
            chains[length : length + 1] = [chain]
    kept, chain = set(), chains[-1] if chains else None
    while chain:
        kept.add(chain[0])
        chain = chain[1]
    return kept


def _lines(page: Column) -> Column:
    kind = pa.list_(pa.struct([("text", pa.string()), ("state", pa.int32())]))

    def split(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([[{"text": t, "state": s} for t, s in lines(p.as_py() or "")] for p in batch], kind)

    split.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(split, "array<struct<text:string,state:int>>")(page)


def _own_lines(*columns: Column) -> Column:
    """Positions of the lines that no neighbour shares, given own lines' hashes, path, and those of both neighbours."""

    def differ(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            out = []
            for row in zip(*(column.to_pylist() for column in batch)):
                own, host, path, *others = row
                near = [(_common(path, p), hashes) for h, p, hashes in (others[:3], others[3:]) if hashes is not None and h == host]
                gone = shared(own, max(near, key=lambda n: n[0])[1]) if near else set()
                out.append([at for at in range(len(own)) if at not in gone])
            yield pa.array(out, pa.list_(pa.int32()))

    differ.__annotations__ = {"batches": Iterator[tuple[pa.Array, ...]], "return": Iterator[pa.Array]}
    return F.arrow_udf(differ, "array<int>")(*columns)


def _common(a: str, b: str) -> int:
    """Length of the common start of two paths."""
    return next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))


def main_text(pages: DataFrame) -> DataFrame:
    """Per page: page_id, url and ``text``, the lines of its article joined by line ends (empty if none).

    Null and empty pages have an empty text.  Pages without a URL, and the only page of a host, have no
    neighbour and keep all lines that no mark excludes; so do copies of one page without another on their host.  Repeated rows stay; other columns are ignored.
    """
    address = F.coalesce("url", F.lit(""))
    rows = pages.select(
        "page_id",
        "url",
        F.lower(F.regexp_extract(address, r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//([^/?#]*)", 1)).alias("host"),
        F.regexp_extract(address, r"^(?:(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//[^/?#]*)?([^?#]*)", 1).alias("path"),
        "html",
    )
    rows = rows.withColumn("lines", _lines(F.col("html"))).drop("html")
    rows = rows.withColumn("hashes", F.transform("lines", lambda line: F.xxhash64(line.text)))
    rows = rows.withColumn("content", F.xxhash64("host", "hashes"))
    distinct = rows.groupBy("content").agg(F.first("host").alias("host"), F.min("path").alias("path"), F.first("hashes").alias("hashes"))
    near = {name: F.col(name) for name in ("host", "path", "hashes")}
    distinct = beside(distinct, F.struct("host", "path", "content"), F.col("content"), {f"next_{n}": c for n, c in near.items()}, {f"last_{n}": c for n, c in near.items()})
    own = _own_lines(*map(F.col, ["hashes", "host", "path", "last_host", "last_path", "last_hashes", "next_host", "next_path", "next_hashes"]))
    # excluded lines only hold their places from here on
    placed = F.transform("lines", lambda line: F.struct(F.when(line.state >= 0, line.text).alias("text"), line.state.alias("state")))
    rows = rows.select("page_id", "url", "content", placed.alias("lines")).join(distinct.select("content", own.alias("own")), "content")
    # what no neighbour shares stays, and so do articles that another address serves too; marks catch what is left of menus and adverts
    kept = F.filter("lines", lambda line, at: (F.array_contains("own", at) | (line.state == 1)) & (line.state >= 0))
    return rows.select("page_id", "url", F.array_join(F.transform(kept, lambda line: line.text), "\n").alias("text"))
