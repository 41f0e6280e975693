"""Main text of web pages, by differencing of similar pages.

The lines of every page are compared with those of the page of nearest URL on
the same host: lines that the two share in the same order belong to the site's
template. What is left tells which part of a page is its own. Shared lines are
deleted, but for those inside an article that the page marks, as two articles may
have a sentence in common. Lines are compared by their hashes, so that no text
is shuffled; only what the comparison changes is sent back to the pages.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barwise.llm.text import table
from barwise.session import fresh_dir, materialize

# Elements within a line of text; all others begin a new block.
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark q s samp small span strong sub sup time tt u var wbr".split())
# Elements without an end.
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that are never part of an article's text.
ASIDE = frozenset("head nav header footer aside form script style noscript template button select textarea iframe svg canvas dialog menu object".split())
# The same, told by a word of the element's class, id or role.
ASIDE_WORD = re.compile(
    r"(?<![a-z])(?<!has-)(?<!with-)(?<!no-)(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notices?|popup|modal|newsletter|subscri\w+|sidebar|menu|nav|navbar|navigation"
    r"|breadcrumbs?|comments?|respond|disqus|share|sharing|social|related|header|masthead|footer|pagination|widgets?|complementary|contentinfo|search)(?![a-z])")
# An end tag closes its element only within these.
SCOPES = frozenset("article section main div table td body".split())


NAMED, CERTAIN = BURIED, PLAIN = 1, 2


class _Page(HTMLParser):
    """Collects the blocks of text outside of asides, and which of them lie in an article.

    An article inside an element that only its name makes an aside may still be
    the page's own, as such names also stand on wrappers of the whole page.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, int, int]] = []  # element, NAMED or CERTAIN aside, in an article that is BURIED in such a one or PLAIN
        self.blocks: list[tuple[str, int]] = []
        self.line: list[str] = []

    def end_block(self) -> None:
        text = " ".join("".join(self.line).split())
        if text:
            self.blocks.append((text, self.state()[1]))
        self.line = []

    def state(self) -> tuple[int, int]:
        return self.open[-1][1:] if self.open else (0, 0)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self.end_block()
        if tag in EMPTY:
            return
        aside, article = self.state()
        names = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role")).lower()
        hidden = any(k == "hidden" for k, _ in attrs)
        named = NAMED if names and ASIDE_WORD.search(names) else 0
        if tag not in ("html", "body", "article", "main"):
            aside = max(aside, CERTAIN if tag in ASIDE or hidden else named)
        elif tag == "article" and article:
            aside = max(aside, named)
        elif tag in ("article", "main") and aside == NAMED:
            aside, article = 0, BURIED
        self.open.append((tag, aside, article or (PLAIN if tag in ("article", "main") else 0)))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self.end_block()

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] == tag:
                del self.open[at:]
                break
            if self.open[at][0] in SCOPES and tag not in SCOPES | ASIDE:
                break

    def handle_data(self, data: str) -> None:
        if not self.state()[0]:
            self.line.append(data)


def parsed(html: str | None) -> list[tuple[str, int]]:
    """The page's blocks of text without asides, each with the kind of article it lies in, or 0."""
    page = _Page()
    page.feed(html or "")
    page.close()
    page.end_block()
    return page.blocks


def main_places(parts: list[int], sizes: list[int], own: set[int] | None = None) -> list[int]:
    """Places of the blocks of the main text, given the kind and length of each block and the places of the page's ``own`` ones (all if None).

    A marked article counts whole, unless the whole site shares it and the page has more text of its own elsewhere.
    """
    own = set(range(len(parts))) if own is None else own
    plain, buried = ([k for k, part in enumerate(parts) if part == kind] for kind in (PLAIN, BURIED))
    rest = [k for k, part in enumerate(parts) if part == 0 and k in own]
    size = lambda places: sum(sizes[k] for k in places)
    if plain and (not own.isdisjoint(plain) or max(size(own.intersection(buried)), size(rest)) <= size(plain)):
        return plain
    return buried if size(buried) > size(rest) else rest


def blocks(html: str | None) -> list[str]:
    """The page's blocks of main text as far as the page alone can tell."""
    found = parsed(html)
    return [found[k][0] for k in main_places([part for _, part in found], [len(text) for text, _ in found])]


def unshared(lines: list, other: list) -> list[int]:
    """Places of the lines outside of the longest common subsequence with another page's lines.

    Bit k of a row stands for line k; a row per line of the other page tells
    where the subsequence grows, so that a whole row costs a few operations on
    long integers.
    """
    places: dict = {}
    for k, line in enumerate(lines):
        places[line] = places.get(line, 0) | 1 << k
    full = (1 << len(lines)) - 1
    rows = [full]
    for line in other:
        row, match = rows[-1], places.get(line, 0)
        rows.append(((row + (row & match)) | (row & ~match)) & full)
    shared, k, j = set(), len(lines) - 1, len(other)
    while k >= 0 and j > 0:
        if rows[j] >> k & 1:  # line k adds nothing to the subsequence
            k -= 1
        elif not rows[j - 1] >> k & 1:
            j -= 1
        else:
            shared.add(k)
            k, j = k - 1, j - 1
    return [k for k in range(len(lines)) if k not in shared]


def _near(url: str, other: str) -> int:
    """Length of the common start of two URL paths."""
    return next((k for k, (a, b) in enumerate(zip(url, other, strict=False)) if a != b), min(len(url), len(other)))


def _numbered(pages: DataFrame) -> DataFrame:
    """Number the rows by host, path and id without bringing a host together in one task."""
    ordered = materialize(pages.repartitionByRange("host", "path", "page_id").sortWithinPartitions("host", "path", "page_id", "row")
                          .withColumn("at", F.monotonically_increasing_id()))
    part = F.shiftright("at", 33)
    before = (ordered.groupBy(part.alias("part")).count()
              .withColumn("before", F.sum("count").over(Window.orderBy("part")) - F.col("count")))
    return ordered.withColumn("part", part).join(F.broadcast(before), "part").withColumn(
        "number", F.col("before") + F.col("at").bitwiseAND((1 << 33) - 1)).select("row", "host", "path", "lines", "parts", "sizes", "number")


def _differenced(pages: DataFrame) -> DataFrame:
    """(row, kept) of pages whose main text is another than the page alone tells, with the places of its blocks.

    Each page is compared with its nearest neighbour by URL path. No two pages of
    a host may have the same lines: a copy has no line to tell apart.
    """
    numbered = materialize(_numbered(pages))
    beside = lambda step, name: numbered.select((F.col("number") + step).alias("number"), F.struct("host", "path", "lines").alias(name))

    @F.arrow_udf("array<int>")
    def kept(hosts: pa.Array, paths: pa.Array, lines: pa.Array, parts: pa.Array, sizes: pa.Array, before: pa.Array, after: pa.Array) -> pa.Array:
        found = []
        for host, path, own, part, size, *others in zip(*(x.to_pylist() for x in (hosts, paths, lines, parts, sizes, before, after)), strict=True):
            near = [o for o in others if o and o["host"] == host]
            other = max(near, key=lambda o: _near(path or "", o["path"] or ""), default=None)
            places = main_places(part, size, set(unshared(own, other["lines"]))) if other else None
            found.append(None if places is None or places == main_places(part, size) else places)
        return pa.array(found, pa.list_(pa.int32()))

    return (numbered.join(beside(1, "before"), "number", "left").join(beside(-1, "after"), "number", "left")
            .select("row", kept("host", "path", "lines", "parts", "sizes", "before", "after").alias("kept")).filter("kept is not null"))


def _key(host: str | None, hashes: np.ndarray) -> bytes:
    """Copies on one host have the same key."""
    return xxhash.xxh3_128_digest(repr(host).encode(errors="replace") + hashes.tobytes())


def _hashes(found: list[tuple[str, int]]) -> np.ndarray:
    return np.array([xxhash.xxh3_64_intdigest(text.encode(errors="replace")) ^ part for text, part in found], np.uint64).view(np.int64)


def main_text(pages: DataFrame) -> DataFrame:
    """Main text of each page: page_id, url, text, n_chars.

    White space within a block counts as one space, as does the border between
    blocks. Null and empty pages have an empty text; a page without a marked
    article and without a neighbour on its host keeps all lines outside of
    menus and the like. Repeated rows are returned as often as they come.
    """

    @F.arrow_udf("struct<row: binary, lines: array<bigint>, parts: array<tinyint>, sizes: array<int>>")
    def outline(hosts: pa.Array, htmls: pa.Array) -> pa.Array:
        rows = []
        for host, html in zip(hosts.to_pylist(), htmls.to_pylist(), strict=True):
            found = parsed(html)
            hashes = _hashes(found)
            rows.append((_key(host, hashes), hashes, [part for _, part in found], [len(text) for text, _ in found]))
        row, lines, parts, sizes = zip(*rows, strict=True) if rows else ((), (), (), ())
        return pa.StructArray.from_arrays([pa.array(row, pa.binary()), pa.array(lines, pa.list_(pa.int64())), pa.array(parts, pa.list_(pa.int8())),
                                           pa.array(sizes, pa.list_(pa.int32()))], names=["row", "lines", "parts", "sizes"])

    @F.arrow_udf("struct<row: binary, texts: array<string>, main: array<int>>")
    def whole(hosts: pa.Array, htmls: pa.Array) -> pa.Array:
        rows = []
        for host, html in zip(hosts.to_pylist(), htmls.to_pylist(), strict=True):
            found = parsed(html)
            rows.append((_key(host, _hashes(found)), [text for text, _ in found], main_places([part for _, part in found], [len(text) for text, _ in found])))
        row, lines, main = zip(*rows, strict=True) if rows else ((), (), ())
        return pa.StructArray.from_arrays([pa.array(row, pa.binary()), pa.array(lines, pa.list_(pa.string())), pa.array(main, pa.list_(pa.int32()))],
                                          names=["row", "texts", "main"])

    host = F.lower(F.regexp_extract("url", r"^[a-zA-Z]+://([^/?#]*)", 1))
    path = F.regexp_extract("url", r"^[a-zA-Z]+://[^/?#]*([^?#]*)", 1)
    # Copies on one host are compared with other pages as one, and share the result.
    outlines = pages.select("page_id", host.alias("host"), path.alias("path"), outline(host, "html").alias("page"))
    different = outlines.groupBy("page.row").agg(F.min(F.struct("path", "page_id", "host", "page.lines", "page.parts", "page.sizes")).alias("page"))
    # Stored, so that Spark knows their size: texts are shuffled only where the changes are too many to be sent to them.
    changes = fresh_dir(pages.sparkSession, "page_changes")
    _differenced(different.select("row", "page.*")).write.parquet(changes)
    changed = pages.sparkSession.read.schema("row binary, kept array<int>").parquet(changes)
    found = pages.select("page_id", "url", whole(host, "html").alias("page")).select("page_id", "url", "page.*").join(changed, "row", "left")
    text = F.array_join(F.transform(F.coalesce("kept", "main"), lambda k: F.get("texts", k)), " ")
    return found.select("page_id", "url", text.alias("text")).withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page of ``pages``."""
    return main_text(table(spark, data_dir, "pages"))
