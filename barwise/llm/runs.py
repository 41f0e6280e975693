"""Stretches of words that repeat with a period: menus, tables, stuck generators, lines copied many times.

Longest common extensions of any two places come from Ukkonen's suffix trees of
the words and of their reversal: the depth of the lowest common ancestor of two
leaves, looked up in constant time on the tour of the tree. Every run holds the
longest Lyndon word at some place, in the order of the words or in the opposite
one, as its root; so each place gives two candidates, which are extended to both
sides.

Words that no passage of a run's least common length repeats are in no run and
stay out of the trees.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from barwise.llm.text import Remembered, coded, hash_word, slices, text_bytes

_TYPE = pa.struct([("runs", pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))), ("text", pa.string())])


class SuffixTree:
    """Suffix tree of a sequence of positive integers, built from left to right."""

    def __init__(self, values: np.ndarray):
        self.size = len(values)
        self.values = [*values.tolist(), 0]  # the end differs from all values and is smaller
        self._build()

    def _build(self) -> None:
        values, size = self.values, self.size + 1
        first, stop, link, leaf = [0], [0], [0], [-1]  # of each node: its edge's label, suffix link, suffix
        edges: dict[int, int] = {}  # node << 32 | first value of the edge: the node below
        node = edge = length = left = suffix = 0
        for at, value in enumerate(values):
            above, left = 0, left + 1
            while left:
                if not length:
                    edge = at
                key = node << 32 | values[edge]
                below = edges.get(key)
                if below is None:
                    edges[key] = len(first)
                    first.append(at)
                    stop.append(size)
                    link.append(0)
                    leaf.append(suffix)
                    suffix += 1
                    if above:
                        link[above] = node
                        above = 0
                else:
                    start = first[below]
                    span = stop[below] - start
                    if length >= span:
                        edge, length, node = edge + span, length - span, below
                        continue
                    if values[start + length] == value:
                        length += 1
                        if above:
                            link[above] = node
                        break
                    fork = len(first)
                    first += (start, at)
                    stop += (start + length, size)
                    link += (0, 0)
                    leaf += (-1, suffix)
                    suffix += 1
                    edges[key] = fork
                    first[below] = start + length
                    edges[fork << 32 | values[start + length]] = below
                    edges[fork << 32 | value] = fork + 1
                    if above:
                        link[above] = fork
                    above = fork
                left -= 1
                if node:
                    node = link[node]
                elif length:
                    length -= 1
                    edge = at - left + 1
        self.spans = np.array(stop) - np.array(first)
        self.leaf = leaf
        self.keys = np.fromiter(edges.keys(), np.int64, len(edges))
        self.below = np.fromiter(edges.values(), np.int64, len(edges))

    def tour(self, falling: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """Suffixes in order, and the depth at which each parts from the one before; larger values first if ``falling``."""
        node, value = self.keys >> 32, self.keys & 0xFFFFFFFF
        # Children are put on a stack, so the last to be visited comes first. The end is the smallest in both orders.
        order = np.lexsort((np.where(value > 0, value, 1 << 40) if falling else -value, node))
        starts = np.searchsorted(node[order], np.arange(len(self.leaf) + 1)).tolist()
        below, leaf, spans = self.below[order].tolist(), self.leaf, self.spans.tolist()
        suffixes, parted, stack = [], [], [(0, 0, 0)]
        while stack:
            node, depth, part = stack.pop()
            if leaf[node] >= 0:
                suffixes.append(leaf[node])
                parted.append(part)
                continue
            depth += spans[node]
            children = below[starts[node]:starts[node + 1]]
            stack += [(child, depth, depth) for child in children]
            stack[-1] = (children[-1], depth, part)
        return np.array(suffixes), np.array(parted, np.int32)


class Extensions:
    """Length of the longest common beginning of any two suffixes."""

    def __init__(self, suffixes: np.ndarray, parted: np.ndarray):
        self.rank = np.empty(len(suffixes), np.int64)
        self.rank[suffixes] = np.arange(len(suffixes))
        self.least = [parted]  # of 1, 2, 4, ... neighbours on the tour
        while (step := 1 << (len(self.least) - 1)) * 2 <= len(parted):
            self.least.append(np.minimum(self.least[-1][:-step], self.least[-1][step:]))

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """``a`` and ``b`` are different everywhere."""
        a, b = self.rank[a], self.rank[b]
        low, high = np.minimum(a, b) + 1, np.maximum(a, b) + 1
        level = np.frexp((high - low).astype(float))[1] - 1
        found = np.empty(len(low), np.int64)
        for k in np.unique(level).tolist():
            own = np.flatnonzero(level == k)
            found[own] = np.minimum(self.least[k][low[own]], self.least[k][high[own] - (1 << k)])
        return found


def _next_smaller(rank: list[int]) -> np.ndarray:
    """Start of the next smaller suffix of each; the last entry is the empty one."""
    following = [len(rank)] * len(rank)
    for at in range(len(rank) - 2, -1, -1):
        to, own = at + 1, rank[at]
        while rank[to] > own:
            to = following[to]
        following[at] = to
    return np.array(following[:-1])


def periodic_runs(values: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and smallest period of all runs, by start, then period.

    A run is a stretch of positive integers with a period of half its length at
    most, ``least`` or more of them, that no neighbour extends.
    """
    size = len(values)
    tree = SuffixTree(values)
    risen = tree.tour()
    fallen = np.empty(size + 1, np.int64)
    fallen[tree.tour(falling=True)[0]] = np.arange(size + 1)
    ahead, back = Extensions(*risen), Extensions(*SuffixTree(values[::-1]).tour())
    root = np.tile(np.arange(size), 2)
    after = np.concatenate([_next_smaller(ahead.rank.tolist()), _next_smaller(fallen.tolist())])
    start, stop = root - back(size - root, size - after), after + ahead(root, after)
    period = after - root
    found = stop - start >= np.maximum(least, 2 * period)
    start, period, length = np.unique(np.stack([start, period, stop - start])[:, found], axis=1)
    return start, length, period


def _repeated(values: np.ndarray, text_of: np.ndarray, size: int) -> np.ndarray:
    """Words that lie in a passage of ``size`` words which its text repeats; equal hashes may add some."""
    covered = np.zeros(len(values), bool)
    n = len(values) - size + 1
    if n <= 0:
        return covered
    hashes = text_of[:n].astype(np.uint64)
    for k in range(size):
        hashes = (hashes ^ values[k:k + n]) * np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(29)
    order = np.argsort(hashes)
    equal = hashes[order[1:]] == hashes[order[:-1]]
    again = np.zeros(n, bool)
    again[order[1:][equal]] = again[order[:-1][equal]] = True
    again &= text_of[:n] == text_of[size - 1:]
    for k in range(size):
        covered[k:k + n] |= again
    return covered


def text_runs(values: np.ndarray, covered: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of one text's word codes, looked for in its covered stretches."""
    places = np.flatnonzero(covered)
    if len(places) < least:
        return (np.empty(0, np.int64),) * 3
    kinds, own = np.unique(values[places], return_inverse=True)
    # A value of its own parts neighbouring stretches.
    gaps = np.flatnonzero(np.diff(places) > 1) + 1
    own = np.insert(own + 1, gaps, len(kinds) + 1 + np.arange(len(gaps)))
    start, length, period = periodic_runs(own, least)
    return np.insert(places, gaps, -1)[start], length, period


def _found(batch: pa.RecordBatch, codes: Remembered, least: int) -> Iterator[dict]:
    words = [t.split() for t in text_bytes(batch.column("text"))]
    values, counts = coded(words, codes)
    covered = _repeated(values, np.repeat(np.arange(len(counts)), counts), (least + 1) // 2)
    ends = np.cumsum(counts)
    for own, a, b in zip(words, ends - counts, ends, strict=True):
        start, length, period = text_runs(values[a:b], covered[a:b], least)
        if len(start):
            edges = np.bincount(start + period, minlength=len(own) + 1) - np.bincount(start + length, minlength=len(own) + 1)
            own = [own[k] for k in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]
        yield {"runs": [{"start": s, "length": n, "period": p} for s, n, p in zip(start.tolist(), length.tolist(), period.tolist(), strict=True)],
               "text": b" ".join(own).decode()}


def without_runs(text: Column | str, least_words: int = 12) -> Column:
    """Runs of each text, and the text with only the first period of each run: struct<runs, text>.

    ``runs`` is an array of (start, length, period) in words from 0, by start,
    then period; each is ``least_words`` long at least. Words are parted by ASCII
    white space and joined by one space again. A null or empty text has no runs
    and stays an empty text.
    """

    @F.arrow_udf("struct<runs: array<struct<start: long, length: long, period: long>>, text: string>")
    def of(texts: pa.Array) -> pa.Array:
        codes = Remembered(hash_word)
        parts = slices(pa.record_batch([texts], names=["text"]))
        return pa.array(chain.from_iterable(_found(part, codes, least_words) for part in parts), _TYPE)

    return of(text)


def run_report(docs, least_words: int = 12):
    """Runs of every document: doc_id, n_runs, the longest run, and checksums of all runs and of the text without them.

    ``docs`` needs doc_id and text; other columns are ignored. The longest run is
    given by start, length, period and exponent_milli (a thousandth of its length in
    periods, floored), ties to the smaller start, then period; they are null
    without runs. Repeated rows are returned as often as they come.
    """
    found = docs.select("doc_id", without_runs("text", least_words).alias("found")).select("doc_id", "found.runs", "found.text")
    longest = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("length"), r["start"], r["period"])))
    lines = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])), "\n")
    return found.select("doc_id", "runs", "text", longest.alias("longest")).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), F.col("longest.start").alias("start"), (-F.col("longest.length")).alias("length"),
        F.col("longest.period").alias("period"), F.expr("-longest.length * 1000 div longest.period").alias("exponent_milli"),
        F.sha2(F.when(F.size("runs") > 0, F.concat(lines, F.lit("\n"))).otherwise(""), 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"))
