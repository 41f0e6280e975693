"""Near-duplicate documents by SimHash fingerprints within a few bits of each other.

Each 64-bit fingerprint is cut into so few segments that two linked
fingerprints differ by at most one bit in some segment. Every segment is
indexed once per bit with that bit blanked, so such a pair meets under an equal
key; a meeting counts only after the whole fingerprints have been compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.llm.components import connected_components
from barwise.llm.text import table, text_bytes, words
from barwise.session import materialize

BITS = 64
SEED = 42
# Groups up to this size compare all their pairs at once; larger ones grow a tree of links.
SMALL_GROUP = 48


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Bits set in more than half of the hashes of all word shingles; 0 without words."""
    found = words(text)
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = max(0, len(found) - shingle_words)
    starts, ends = starts[:last + 1], ends[-last - 1:]
    shingles = map(joined.__getitem__, map(slice, starts.tolist(), ends.tolist()))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), ">u8", last + 1)
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 4096):
        bits = np.unpackbits(hashes[at:at + 4096].view(np.uint8).reshape(-1, 8), axis=1)
        ones += np.add.reduce(bits, axis=0, dtype=np.uint16)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def with_fingerprint(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Add ``fingerprint``, the 64 bits as a signed long."""

    @F.arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        values = np.fromiter((fingerprint(t, shingle_words) for t in text_bytes(texts)), np.uint64, len(texts))
        return pa.array(values.view(np.int64))

    return docs.withColumn("fingerprint", of("text"))


def _segments(max_distance: int) -> list[tuple[int, int]]:
    """(lowest bit, width) of the segments: the fewest that leave one bit of difference in some segment."""
    count = max_distance // 2 + 1
    cuts = [BITS * k // count for k in range(count + 1)]
    return [(a, b - a) for a, b in zip(cuts, cuts[1:], strict=False)]


def blanked_keys(prints: np.ndarray, max_distance: int) -> np.ndarray:
    """One key per fingerprint and bit: the bit's segment with the bit blanked, tagged with its position."""
    keys = []
    for low, width in _segments(max_distance):
        segment = (prints >> np.uint64(low)) & np.uint64((1 << width) - 1)
        for bit in range(width):
            rest = segment & ~np.uint64(1 << bit)
            # The blanked bit is always 0, so the bits above it move down to make room for the tag.
            packed = (rest & np.uint64((1 << bit) - 1)) | ((rest >> np.uint64(bit + 1)) << np.uint64(bit))
            keys.append((packed << np.uint64(6)) | np.uint64(low + bit))
    return np.stack(keys, axis=1)


def _first_meeting(a: np.ndarray, b: np.ndarray, max_distance: int) -> np.ndarray:
    """Tag of the one key under which a linked pair is reported: no pair is reported twice."""
    tag = np.full(len(a), -1)
    for low, width in _segments(max_distance):
        differ = ((a ^ b) >> np.uint64(low)) & np.uint64((1 << width) - 1)
        bit = np.bitwise_count(np.maximum(differ, np.uint64(1)) - np.uint64(1)).astype(np.int64)
        tag = np.where((tag < 0) & (np.bitwise_count(differ) <= 1), low + bit, tag)
    return tag


def _tree_links(prints: np.ndarray, max_distance: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links that join every component of a large group, at most one per fingerprint."""
    links, left = [], prints
    while len(left):
        open_ends, left = [left[0]], left[1:]
        while open_ends and len(left):
            at = open_ends.pop()
            near = np.bitwise_count(left ^ at) <= max_distance
            if near.any():
                found = left[near]
                links.append((np.full(len(found), at), found))
                open_ends.extend(found)
                left = left[~near]
    return links


def group_links(keys: np.ndarray, prints: np.ndarray, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links among fingerprints of equal keys; ``keys`` is sorted and whole groups are given."""
    starts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    sizes = np.diff(np.append(starts, len(keys)))
    links = []
    for start, size in zip(starts[sizes > SMALL_GROUP], sizes[sizes > SMALL_GROUP], strict=True):
        links += _tree_links(prints[start:start + size], max_distance)
    small = np.repeat(sizes <= SMALL_GROUP, sizes)
    keys, prints = keys[small], prints[small]
    for step in range(1, SMALL_GROUP):
        meet = np.flatnonzero(keys[step:] == keys[:-step])
        if not len(meet):
            break
        a, b = prints[meet], prints[meet + step]
        near = np.bitwise_count(a ^ b) <= max_distance
        a, b, tags = a[near], b[near], (keys[meet][near] & np.uint64(63)).astype(np.int64)
        first = _first_meeting(a, b, max_distance) == tags
        links.append((a[first], b[first]))
    if not links:
        return np.empty(0, np.uint64), np.empty(0, np.uint64)
    return np.concatenate([a for a, _ in links]), np.concatenate([b for _, b in links])


def fingerprint_links(prints: DataFrame, max_distance: int) -> DataFrame:
    """Links (a, b) that connect all fingerprints within ``max_distance`` bits; ``prints`` has distinct longs."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            keys = blanked_keys(own, max_distance)
            yield pa.record_batch([pa.array(keys.ravel().view(np.int64)), pa.array(np.repeat(own.view(np.int64), keys.shape[1]))],
                                  names=["key", "print"])

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, prints = np.empty(0, np.uint64), np.empty(0, np.uint64)
        for batch in _with_end(batches):
            if batch is not None:
                keys = np.concatenate((keys, batch.column(0).to_numpy().view(np.uint64)))
                prints = np.concatenate((prints, batch.column(1).to_numpy().view(np.uint64)))
                whole = int(np.searchsorted(keys.view(np.int64), keys.view(np.int64)[-1])) if len(keys) else 0
            else:
                whole = len(keys)
            if whole:
                a, b = group_links(keys[:whole], prints[:whole], max_distance)
                keys, prints = keys[whole:], prints[whole:]
                yield pa.record_batch([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], names=["a", "b"])

    indexed = prints.mapInArrow(index, "key long, print long")
    return indexed.repartition("key").sortWithinPartitions("key").mapInArrow(link, "a long, b long")


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def _roots(prints: DataFrame, max_distance: int) -> DataFrame:
    """(fingerprint, root) for every distinct fingerprint."""
    distinct = materialize(prints.select("fingerprint").distinct())
    roots = connected_components(fingerprint_links(distinct, max_distance))
    return (distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
            .select("fingerprint", F.coalesce("root", "fingerprint").alias("root")))


def near_duplicate_components(docs: DataFrame, shingle_words: int = 4, max_distance: int = 4) -> DataFrame:
    """Component of every document: doc_id, fingerprint (16 hex digits), component_id.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Documents
    are linked when their fingerprints differ in at most ``max_distance`` bits;
    the id is the smallest ``doc_id`` of the component (null if all are null).
    Null and empty texts have fingerprint 0 and link like any other. Repeated
    rows are returned as often as they come; an empty table gives no rows.
    """
    prints = materialize(with_fingerprint(docs.select("doc_id", "text"), shingle_words).select("doc_id", "fingerprint"))
    rooted = materialize(_roots(prints, max_distance))
    least = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least"))
    ids = rooted.join(least, "fingerprint").groupBy("root").agg(F.min("least").alias("component_id"))
    named = materialize(rooted.join(ids, "root").select("fingerprint", "component_id"))
    return prints.join(named, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 4, max_distance: int = 4) -> DataFrame:
    """Keep one document of each component: the one of smallest ``doc_id``, ids before nulls.

    All columns stay. Of repeated rows and of rows sharing both id and text one is kept.
    """
    row = F.xxhash64("doc_id", "text")
    prints = materialize(with_fingerprint(docs.select("doc_id", "text"), shingle_words)
                         .select("doc_id", "fingerprint", row.alias("row")))
    rooted = _roots(prints, max_distance)
    first = prints.groupBy("fingerprint").agg(F.min(F.struct(F.isnull("doc_id"), "doc_id", "row")).alias("first"))
    kept = materialize(rooted.join(first, "fingerprint").groupBy("root").agg(F.min("first").alias("first"))
                       .select(F.col("first.row").alias("_row")))
    copies = materialize(prints.join(kept, prints["row"] == kept["_row"]).groupBy("_row").count())
    # The document travels as one struct, so that its columns may have any names.
    found = docs.select(row.alias("_row"), F.struct(*docs.columns).alias("doc")).join(copies, "_row")
    single = found.filter("count = 1").select("doc.*")
    if not copies.filter("count > 1").limit(1).count():
        return single
    return single.unionByName(found.filter("count > 1").dropDuplicates(["_row"]).select("doc.*"))


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate components of the whole ``documents`` table."""
    return near_duplicate_components(table(spark, data_dir, "documents"))
