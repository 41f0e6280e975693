"""Credentials in texts, found by one automaton for all rules.

The automaton reads every byte once and names the passages where a secret of
any kind begins; only there are the exact spans read off, rule by rule.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.llm.automaton import Automaton, compile_patterns, segments_found
from barwise.llm.text import table


@dataclass(frozen=True)
class Rule:
    """What leads up to a secret, the signs it consists of, and how many it has at least.

    A span is as long as its signs go on; shorter ones are dropped afterwards.
    ``rest`` is an expression for what else belongs to it, however long.
    """

    kind: str
    lead: str
    signs: str
    least: int
    either_case: bool = False
    rest: str = ""


# After the first line of a key: its notes, long runs of base64 signs with little between them, and its last line, if there.
# Prose has no such runs, so that text which only mentions these lines stays.
_BETWEEN = r"(?:\\[rnt]|[^A-Za-z0-9-])"
KEY_BODY = (rf"(?:{_BETWEEN}{{0,16}}+(?:Proc-Type:\x20*4,ENCRYPTED|DEK-Info:\x20*[A-Za-z0-9-]++,[0-9A-Fa-f]++|[A-Z][A-Za-z-]{{2,20}}:[^\n\\]*+(?=\n)))*+"
            rf"(?:{_BETWEEN}{{1,40}}+[A-Za-z0-9+/=]{{16,}}+)++"
            rf"""(?:{_BETWEEN}{{1,40}}+[A-Za-z0-9+/=]++(?=[\x20\t\r"',]*+(?:[\n\\]|\Z)|{_BETWEEN}{{0,40}}+-----END))?"""
            rf"(?:{_BETWEEN}{{0,40}}+-----END[A-Z\x20]{{0,20}}\x20PRIVATE\x20KEY-*+)?")
RULES = (
    Rule("assign", r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""", "[A-Za-z0-9+/_.=-]", 6, True),
    Rule("access", "AKIA", "[A-Z0-9]", 16),
    Rule("hex", "", "[0-9a-f]", 24),
    Rule("github", "gh[pousr]_", "[A-Za-z0-9]", 36),
    Rule("slack", "xox[abprs]-", "[A-Za-z0-9-]", 10),
    Rule("private_key", r"-----BEGIN[A-Z\x20]{0,20}\x20PRIVATE KEY", "-", 5, rest=KEY_BODY),
)
BASE_KINDS = ("assign", "access", "hex")
# Segments are cut near these distances, where no secret can go on.
SEGMENT = 256


@cache
def compiled_rules(rules: tuple[Rule, ...]) -> tuple[Automaton, list[tuple[Rule, re.Pattern, re.Pattern]]]:
    """The automaton looks for how secrets begin; the expressions read whole spans.

    Runs that several rules count side by side multiply the automaton's states,
    so it counts only as many signs as make a passage worth reading.
    """
    automaton = compile_patterns([(f"{r.lead}{r.signs}{{{min(r.least, 4 if r.lead else 16)}}}", r.either_case) for r in rules])
    return automaton, [(r, *(re.compile(e.encode(), re.IGNORECASE * r.either_case) for e in (f"(?:{r.lead})({r.signs}+)", r.rest))) for r in rules]


def _segments(data: np.ndarray, offsets: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """Borders of segments: the ends of texts, and about every SEGMENT bytes a place after a cutting byte."""
    places = np.flatnonzero(cuts[data]) + 1
    first = np.flatnonzero(np.diff(places // SEGMENT, prepend=-1))
    return np.unique(np.concatenate((offsets, places[first])))


def find_secrets(texts: pa.Array, compiled: tuple) -> list[list[tuple[int, int, int]]]:
    """(start, rule number, end) of every span of each text by start; positions count characters."""
    automaton, expressions = compiled
    texts = pa.array(texts.fill_null("").to_pylist(), pa.string()) if texts.offset else texts.fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[:len(texts) + 1].astype(np.int64) if len(texts) else np.zeros(1, np.int64)
    raw = texts.buffers()[2] if len(texts) else None
    data = np.frombuffer(raw, np.uint8)[:offsets[-1]] if raw is not None else np.empty(0, np.uint8)
    borders = _segments(data, offsets, automaton.cuts)
    found: list[list[tuple[int, int, int]]] = [[] for _ in range(len(texts))]
    starts, ends = borders[:-1], borders[1:]
    chars = lambda a, b: int(np.count_nonzero((data[a:b] & 0xC0) != 0x80))
    text, at, passed = -1, 0, 0
    for k in np.flatnonzero(segments_found(automaton, data, starts, ends)):
        own = int(np.searchsorted(offsets, starts[k], side="right")) - 1
        if own != text:
            text, at, passed = own, int(offsets[own]), 0
        passed, at = passed + chars(at, starts[k]), int(starts[k])
        segment = data[at:ends[k]].tobytes()
        for number, (rule, expression, rest) in enumerate(expressions):
            for m in expression.finditer(segment):
                if m.end() - m.start(1) >= rule.least:
                    start = passed + chars(at, at + m.start())
                    end = start + m.end() - m.start()
                    # What else belongs to the secret may go on through many segments.
                    if rule.rest and (more := rest.match(data, at + m.end(), int(offsets[own + 1]))):
                        end += chars(*more.span())
                    found[text].append((start, number, end))
    return [sorted(f) for f in found]


def with_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Add ``secrets``, an array of (kind, start, end) by start: characters from 0, ``end`` excluded.

    Spans of one kind never overlap, those of several kinds may. Null and empty
    texts have none; rows and other columns stay as they are.
    """
    kinds, compiled = [r.kind for r in rules], compiled_rules(rules)

    @F.arrow_udf("array<struct<kind string, start long, end long>>")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([[{"kind": kinds[k], "start": a, "end": b} for a, k, b in found] for found in find_secrets(texts, compiled)],
                        pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])))

    return docs.withColumn("secrets", of("text"))


def redact_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Put ``[kind]`` in the place of each secret; overlapping spans give one mark, named by the first.

    Texts without secrets, nulls included, stay as they are; so do all other columns.
    """
    kinds, compiled = [r.kind for r in rules], compiled_rules(rules)

    def redacted(text: str, found: list[tuple[int, int, int]]) -> str:
        parts, at = [], 0
        for start, kind, end in found:
            if start >= at:
                parts += [text[at:start], f"[{kinds[kind]}]"]
            at = max(at, end)
        return "".join(parts) + text[at:]

    @F.arrow_udf("string")
    def of(texts: pa.Array) -> pa.Array:
        found = find_secrets(texts, compiled)
        rows = np.flatnonzero([bool(f) for f in found])
        if not len(rows):
            return texts
        new = iter([redacted(texts[int(k)].as_py(), found[k]) for k in rows])
        return pa.array([next(new) if f else t for t, f in zip(texts.to_pylist(), found, strict=True)], pa.string())

    return docs.withColumn("text", of("text"))


def secret_report(docs: DataFrame) -> DataFrame:
    """Per document: spans of each base kind counted, their digest, and all spans written out."""
    kind_order = F.array(*map(F.lit, BASE_KINDS))
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("secrets", lambda s: s["kind"].isin(*BASE_KINDS))
    by_start = F.array_sort(F.transform(base, lambda s: F.struct(
        s["start"].alias("start"), F.array_position(kind_order, s["kind"]).alias("order"), s["end"].alias("end"), s["kind"].alias("kind"))))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return with_secrets(docs.select("doc_id", "text")).select(
        "doc_id", *map(count, BASE_KINDS), F.sha2(written(by_start).cast("binary"), 256).alias("base_sha256"), written(F.col("secrets")).alias("spans"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every whole text of ``documents``."""
    return secret_report(table(spark, data_dir, "documents"))
