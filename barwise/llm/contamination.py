"""Documents that hold benchmark questions, word for word or with other names and numbers.

Texts become templates: numbers, names and units give way to typed
placeholders. Windows of template words of the documents are joined with those
of the benchmark by hash; a match stands if enough of the item's windows are
found in occurrences that fill each of its slots by one value throughout.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.llm.text import Remembered, coded, hash_word, slices, table, text_bytes
from barwise.session import fresh_dir

WINDOW = 8
# Bits of the sieve that is sent to every task: 1 MB, whatever the benchmark's size.
SIEVE_BITS = 1 << 23
# Text that a task cuts into windows at once. Its windows take about fifty times as much memory.
TEXT_BYTES = 1 << 20
UNITS = frozenset(b"""mm cm m km inch inches foot feet yard yards mile miles mg g kg gram grams ounce ounces pound pounds ton tons
ml l litre litres liter liters gallon gallons second seconds minute minutes hour hours day days week weeks month months year years
cent cents dollar dollars euro euros percent kmh mph degrees""".split())
_NUMBER = re.compile(rb"[+-]?[$]?[0-9][0-9.,:/]*%?$")
# Marks in the lowest bits of a word's code.
NAME, NUMBER, UNIT, ENDS = (np.uint64(1 << k) for k in range(4))
_MARKS = np.uint64(15)
FILLINGS = pa.list_(pa.struct([("word", pa.string()), ("unsure", pa.bool_())]))
_STRIP = bytes(range(33, 48)) + b":;<=>?@[\\]^_`{|}~"


def word_code(word: bytes) -> int:
    """Hash of the bare word, with marks: could be a name, is a number, is a unit, ends a sentence."""
    bare = word.strip(_STRIP)
    text = bare.decode(errors="replace")
    low = text.casefold().encode()
    marks = 8 * word.rstrip(b"\"')*#$%&").endswith((b".", b"!", b"?", b":"))
    if _NUMBER.match(bare):
        marks |= 2
    elif low in UNITS:
        marks |= 4
    elif text[:1].isupper() and text[1:].islower():
        marks |= 1
    return hash_word(low) & ~15 | marks


def windows(texts: pa.Array, codes: Remembered, size: int = WINDOW) -> tuple[np.ndarray, ...]:
    """How many windows each text has; of every window of template words, its text, position, hash and slot masks.

    Windows with capitals come up to three times: with all names as words, which
    also finds copies in capitals or small letters; with slots for capitals
    inside sentences; and with slots for those at the start of sentences too,
    which may be names or not. The second mask has the latter slots only.
    """
    values, counts = coded((t.split() for t in text_bytes(texts)), codes)
    text_of = np.repeat(np.arange(len(texts)), counts)
    starts = np.cumsum(counts) - counts
    # Inside a sentence a capital is a name's; at its start it may be any word's.
    inside = np.ones(len(values), bool)
    inside[1:] = (values[:-1] & ENDS) == 0
    inside[starts[counts > 0]] = False
    n = len(values) - size + 1
    if n <= 0:
        empty = np.empty(0, np.int64)
        return np.zeros(len(texts), np.int64), empty, empty, np.empty(0, np.uint64), empty, empty
    whole = np.flatnonzero(text_of[:n] == text_of[size - 1:])
    plain = np.where(values & NUMBER, 1, np.where(values & UNIT, 2, 0)).astype(np.uint64)
    capital = values & NAME > 0
    found, last = [], None
    for kind in (plain, np.where(capital & inside, np.uint64(3), plain), np.where(capital, np.uint64(3), plain)):
        template = np.where(kind > 0, kind, values & ~_MARKS)
        hashes, slots = np.zeros(n, np.uint64), np.zeros(n, np.int64)
        for k in range(size):
            hashes = (hashes ^ template[k:k + n]) * np.uint64(0x9E3779B97F4A7C15)
            hashes ^= hashes >> np.uint64(29)
            slots |= (kind[k:k + n] > 0).astype(np.int64) << k
        new = whole if last is None else whole[slots[whole] != last[whole]]
        unsure = slots[new] & ~last[new] if len(found) == 2 else np.zeros(len(new), np.int64)
        found.append((text_of[new], new - starts[text_of[new]], hashes[new], slots[new], unsure))
        last = slots
    return np.maximum(counts - size + 1, 0), *map(np.concatenate, zip(*found, strict=True))


def short_windows(texts: pa.Array, codes: Remembered, sizes: list[int], whole: bool) -> tuple[np.ndarray, ...]:
    """Text, position, hash and size of all windows of fewer words than ``WINDOW``, or only of those that are a whole text.

    So few words say little once some are exchanged, so that they stand for themselves and there are no slots.
    """
    values, counts = coded((t.split() for t in text_bytes(texts)), codes)
    text_of = np.repeat(np.arange(len(texts)), counts)
    starts, words = np.cumsum(counts) - counts, values & ~_MARKS
    found = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, np.int64))]
    for size in sizes:
        n = max(0, len(words) - size + 1)
        at = np.flatnonzero((text_of[:n] == text_of[size - 1:]) & (~np.bool_(whole) | (counts[text_of[:n]] == size)))
        hashes = np.full(len(at), size, np.uint64)
        for k in range(size):
            hashes = (hashes ^ words[at + k]) * np.uint64(0x9E3779B97F4A7C15)
            hashes ^= hashes >> np.uint64(29)
        found.append((text_of[at], at - starts[text_of[at]], hashes, np.full(len(at), size)))
    return tuple(map(np.concatenate, zip(*found, strict=True)))


def _fillings(texts: pa.Array, text_of: np.ndarray, positions: np.ndarray, slots: np.ndarray, unsure: np.ndarray) -> list[list[dict]]:
    """The words in the slots of each window, and whether they may be no names; a text is split anew where its windows do not lie together."""
    found: list[list[dict]] = [[] for _ in slots]
    last, words = -1, []
    for row in np.flatnonzero(slots).tolist():
        if text_of[row] != last:
            last = text_of[row]
            words = texts[int(last)].as_py().encode().split()
        found[row] = [{"word": words[positions[row] + k].strip(_STRIP).decode(errors="replace").casefold(), "unsure": bool(unsure[row] >> k & 1)}
                      for k in range(WINDOW) if slots[row] >> k & 1]
    return found


def found_windows(batches: Iterator[pa.RecordBatch], key: str, short: list[int], sieve: np.ndarray | None = None) -> Iterator[pa.RecordBatch]:
    """Rows of ``template_windows`` for batches of texts, a few texts at a time."""
    codes = Remembered(word_code)
    for batch in chain.from_iterable(slices(b, TEXT_BYTES) for b in batches):
        counts, text_of, positions, hashes, slots, unsure = windows(batch.column("text"), codes)
        if sieve is not None:
            kept = np.flatnonzero(_in_sieve(sieve, hashes))
            text_of, positions, hashes, slots, unsure = (x[kept] for x in (text_of, positions, hashes, slots, unsure))
        found = [(text_of, positions, hashes, np.full(len(hashes), WINDOW), counts[text_of],
                  _fillings(batch.column("text"), text_of, positions, slots, unsure))]
        if short:
            text_of, positions, hashes, sizes = short_windows(batch.column("text"), codes, short, whole=sieve is None)
            kept = np.arange(len(hashes)) if sieve is None else np.flatnonzero(_in_sieve(sieve, hashes))
            found.append((text_of[kept], positions[kept], hashes[kept], sizes[kept], np.ones(len(kept), np.int64), [[]] * len(kept)))
        for text_of, positions, hashes, sizes, all_windows, fillings in found:
            yield pa.record_batch([batch.column(key).take(pa.array(text_of)), pa.array(positions), pa.array(sizes), pa.array(all_windows),
                                   pa.array(hashes.view(np.int64)), pa.array(fillings, FILLINGS)],
                                  names=[key, "position", "size", "windows", "hash", "fillings"])


def template_windows(texts: DataFrame, key: str, short: list[int], sieve=None) -> DataFrame:
    """(key, position, size, windows, hash, fillings) of every template window, or of those in the sieve.

    ``windows`` is the number of windows of the whole text. A text of fewer than
    ``WINDOW`` words is one window if its number of words is in ``short``. With
    a sieve, all windows of these sizes are looked up too.
    """
    return texts.select(key, "text").mapInArrow(
        lambda batches: found_windows(batches, key, short, sieve and sieve.value),
        f"{key} {texts.schema[key].dataType.simpleString()}, position long, size long, windows long, hash long, fillings array<struct<word string, unsure boolean>>")


def _sieve(windows_: DataFrame) -> np.ndarray:
    """A bit for each hash that the benchmark has: SIEVE_BITS bits, gathered as 64-bit words."""
    bit = F.col("hash").bitwiseAND(SIEVE_BITS - 1)
    words = windows_.select(bit.alias("bit")).groupBy(F.expr("bit div 64").alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(bit % 64 as int))")).alias("bits")).toArrow()
    sieve = np.zeros(SIEVE_BITS // 64, np.int64)
    sieve[words.column("word").to_numpy()] = words.column("bits").to_numpy()
    return sieve.view(np.uint8)


def _in_sieve(sieve: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    bits = hashes % np.uint64(SIEVE_BITS)
    return sieve[bits >> np.uint64(3)] >> (bits & np.uint64(7)).astype(np.uint8) & 1


def _pairs(slots: Column) -> Column:
    """The different pairs of an item's word and the document's."""
    return F.array_distinct(F.transform(slots, lambda s: F.struct(s["own"].alias("own"), s["word"].alias("word"))))


def _consistent(windows_: Column) -> Column:
    """Windows of an occurrence that count: none if a value of the item stands for several.

    Words at the start of sentences may be no names. Where one of them stands for
    several, only the windows in which it was exchanged fall.
    """
    slots = F.flatten(F.transform(windows_, lambda w: w["slots"]))
    sure, pairs = _pairs(F.filter(slots, lambda s: ~s["unsure"])), _pairs(slots)
    torn = F.transform(F.filter(pairs, lambda p: F.exists(pairs, lambda q: (q["own"] == p["own"]) & (q["word"] != p["word"]))), lambda p: p["own"])
    kept = F.filter(windows_, lambda w: ~F.exists(w["slots"], lambda s: s["unsure"] & (s["own"] != s["word"]) & F.array_contains(torn, s["own"])))
    return F.when(F.size(F.array_distinct(F.transform(sure, lambda p: p["own"]))) == F.size(sure), kept)


def contaminated_documents(docs: DataFrame, benchmark: DataFrame, least_share: float = 0.5, least_words: int = 4) -> DataFrame:
    """Matches of documents and benchmark items: doc_id, item_id, share, first_word, slots_changed.

    ``share`` is the part of the item's template windows found in the document,
    at least ``least_share``; ``first_word`` is where the first one starts;
    ``slots_changed`` counts slots filled otherwise than in the item. An
    occurrence does not count if one value of the item stands for several in
    it; several occurrences may differ. Words at the start of sentences may be
    names: where one stands for several, only the windows with it fall. Repeated
    rows and rows of one id count as one document. Items of fewer than eight words
    are found word for word only. Those of fewer than ``least_words``, which any
    text may hold by chance, match nothing, nor do null and empty texts; other
    columns are ignored.
    """
    spark = docs.sparkSession
    items = template_windows(benchmark, "item_id", [*range(max(1, least_words), WINDOW)]).distinct().persist()
    try:
        sieve = spark.sparkContext.broadcast(_sieve(items))
        short = [r["size"] for r in items.filter(F.col("size") < WINDOW).select("size").distinct().collect()]  # at most seven
    finally:
        items.unpersist()
    item = items.select("item_id", "hash", F.col("position").alias("at"), F.col("windows").alias("all"), F.col("fillings").alias("own"))
    found = template_windows(docs, "doc_id", short, sieve).join(item, "hash")
    slots = F.zip_with("own", "fillings", lambda a, b: F.struct(
        a["word"].alias("own"), b["word"].alias("word"), (a["unsure"] | b["unsure"]).alias("unsure")))
    # Windows of one occurrence lie as far apart in the document as in the item.
    occurrences = found.groupBy("doc_id", "item_id", (F.col("position") - F.col("at")).alias("shift")).agg(
        F.max("all").alias("all"), F.collect_set(F.struct("at", slots.alias("slots"))).alias("windows"))
    matches = occurrences.withColumn("windows", _consistent(F.col("windows"))).filter(F.size("windows") > 0).groupBy("doc_id", "item_id").agg(
        (F.size(F.array_distinct(F.flatten(F.collect_list("windows.at")))) / F.max("all")).alias("share"),
        F.min(F.col("shift") + F.array_min("windows.at")).alias("first_word"),
        _pairs(F.flatten(F.flatten(F.collect_list("windows.slots")))).alias("slots"))
    return matches.filter(F.col("share") >= least_share).select(
        "doc_id", "item_id", "share", "first_word",
        F.size(F.filter("slots", lambda s: s["own"] != s["word"])).alias("slots_changed"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that match no benchmark item; rows without an id stay, as they cannot be named.

    The ids found are stored first. Spark then knows their size, and shuffles the
    texts only where the ids are too many to be sent to them.
    """
    spark = docs.sparkSession
    found = fresh_dir(spark, "contaminated")
    contaminated_documents(docs, benchmark).select("doc_id").distinct().write.parquet(found)
    return docs.join(spark.read.parquet(found), "doc_id", "left_anti").select(docs.columns)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which whole ``documents`` hold which items of ``benchmark``."""
    return contaminated_documents(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
