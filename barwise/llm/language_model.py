"""Hierarchical Pitman-Yor model of word pairs, and log probabilities of texts under it.

Every word opens a restaurant for the words that follow it. Their customers sit
at tables; each table is a customer of the one restaurant that all share as
parent. Seatings are sampled by Gibbs sweeps, and the predictive probabilities
of several sweeps are averaged.

The corpus is dealt out once by following word, so that all customers of a dish
meet in one task. Frequent words are dealt out further by the word before them.
What restaurants of frequent words hold in common (two numbers for each) is
summed between rounds. A word is frequent if it occurs a multiple of the square
root of all words, so the numbers that all tasks share grow with the root alone.

Restaurants of rarer words have no discount and one strength in common, fitted
to their tables. Their probabilities are then a quotient whose upper part needs
the pair of words alone, and whose lower part the first word alone: each is
added to a text's score where that word is dealt to, and no task needs to know
the rarer words of another.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.llm.text import Remembered, coded, hash_word, slices, table, text_bytes, words
from barwise.session import materialize

# The end of a text is a word of its own; no text holds it, as it is white space.
END = np.uint64(hash_word(b"\n"))
# Words that a task holds at once when a bucket is seated.
BUCKET_WORDS = 250_000
# Sums of texts that a task gathers before it passes them on.
TEXT_SUMS = 1_000_000
# Cells of rare words carry this bit; those of frequent words number a pair of words.
RARE = np.uint64(1 << 63)
# The word before is the number of a frequent one, or this bit and 31 bits of a rare one's code.
RARE_BEFORE = np.uint32(1 << 31)
# Parts of a frequent word's occurrences after rare words.
PARTS = 64
# Steps of the sums that travel: far below the sampling error of the model, and exact to seven places for the base.
BASE_STEP, MODEL_STEP = 2.0 ** -24, 2.0 ** -16
STRENGTH = 1.0
# Strengths tried for the restaurants of rare words.
STRENGTHS = np.geomspace(0.01, 1e6, 400)
SWEEPS, SAMPLES, ROUNDS = 3, 5, 2


@dataclass
class Shared:
    """What all tasks know of the restaurants; entry 0 stands for the parent, and for all rarer words together."""

    codes: np.ndarray  # of frequent words, sorted; word k has entry k + 1 below
    counts: np.ndarray  # how often each occurs, and so how many customers its restaurant has
    total: int
    distinct: int
    tables: np.ndarray  # of each restaurant
    customers: np.ndarray  # of each frequent word as a dish of the parent
    parent_customers: float = 0.0
    parent_tables: float = 0.0
    discount: float = 0.75
    parent_discount: float = 0.75
    rare_strength: float = 10.0
    parent_dish_tables: np.ndarray = field(default_factory=lambda: np.zeros(0))

    def parent_probability(self, customers: np.ndarray, tables: np.ndarray) -> np.ndarray:
        new = (STRENGTH + self.parent_discount * self.parent_tables) / (self.distinct + 1)
        return (customers - self.parent_discount * tables + new) / (STRENGTH + self.parent_customers)


def seated(customers: np.ndarray, new_table: np.ndarray, discount: np.ndarray | float, rng: np.random.Generator) -> np.ndarray:
    """Tables of each dish after its customers have sat down one by one.

    A customer opens a table by the weight ``new_table`` against that of the
    tables there. From the 32nd on, customers come in groups of a sixteenth of
    those already seated, for whom the weights hardly change.
    """
    tables, discount = (customers > 0).astype(float), np.broadcast_to(discount, customers.shape)
    here, at = np.flatnonzero(customers > 1), 1
    while len(here):
        group = max(1, at // 16)
        chance = new_table[here] / (new_table[here] + at - discount[here] * tables[here])
        tables[here] += rng.binomial(np.minimum(group, customers[here].astype(np.int64) - at), chance)
        at += group
        here = here[customers[here] > at]
    return tables


def word_counts(docs: DataFrame) -> DataFrame:
    """(word, count) over all texts and their ends; words are 64-bit hashes."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = Remembered(hash_word)
        for batch in batches:
            found, _ = coded((words(t) for t in text_bytes(batch.column(0))), codes)
            found, counts = np.unique(found, return_counts=True)
            yield pa.record_batch([pa.array(np.append(found, END).view(np.int64)), pa.array(np.append(counts, batch.num_rows))], names=["word", "count"])

    return docs.select("text").mapInArrow(count, "word long, count long").groupBy("word").agg(F.sum("count").alias("count"))


def _planes(values: np.ndarray) -> bytes:
    """Bytes of equal weight side by side: small numbers then compress well."""
    return values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def _unplaned(data: bytes, at: int, count: int, kind: type) -> tuple[np.ndarray, int]:
    size = np.dtype(kind).itemsize
    planes = np.frombuffer(data, np.uint8, count * size, at).reshape(size, count)
    return np.ascontiguousarray(planes.T).view(kind).ravel(), at + count * size


def _deal(docs: DataFrame, shared, buckets: int) -> DataFrame:
    """Deal out all words by dish: a row for each batch of texts and bucket, and one (bucket -1) naming the batch's texts."""
    schema = "bucket long, batch long, trained long, cells long, size long, data binary, ids array<long>, tokens array<long>"

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent = shared.value.codes
        codes, pack = Remembered(hash_word), zstandard.ZstdCompressor(level=1)
        number = TaskContext.get().partitionId() << 24
        for batch in chain.from_iterable(map(slices, batches)):
            held = batch.column("held_out").to_numpy(zero_copy_only=False).astype(bool)
            order = np.argsort(held, kind="stable")  # texts to learn from come first
            batch = batch.take(pa.array(order))
            found, sizes = coded((words(t) for t in text_bytes(batch.column("text"))), codes)
            text = np.repeat(np.arange(len(sizes), dtype=np.uint32), sizes + 1)
            stops = np.cumsum(sizes + 1) - 1
            tokens = np.full(len(text), END)
            inside = np.ones(len(text), bool)
            inside[stops] = False
            tokens[inside] = found
            place = np.minimum(np.searchsorted(frequent, tokens), max(0, len(frequent) - 1))
            own = np.where(frequent[place] == tokens, place + 1, 0).astype(np.uint64) if len(frequent) else np.zeros(len(text), np.uint64)
            last = np.roll(tokens, 1)  # the first of all is an end: each text begins after one
            before = np.roll(own, 1).astype(np.uint32)
            before = np.where(before > 0, before, (last >> np.uint64(33)).astype(np.uint32) | RARE_BEFORE)
            # A frequent word's customers part by the word before, or by a part of its code where that is rare.
            split = np.where(before < RARE_BEFORE, before, np.uint64(len(frequent) + 1) + (last & np.uint64(PARTS - 1)))
            pair = own * np.uint64(len(frequent) + 1 + PARTS) + split
            cells = np.where(own > 0, pair, tokens >> np.uint64(1) | RARE)
            mixed = np.where(own > 0, pair * np.uint64(0x9E3779B97F4A7C15), tokens) >> np.uint64(32)
            bucket = mixed * np.uint64(buckets) >> np.uint64(32)
            order = np.argsort(cells, kind="stable")
            order = order[np.argsort(bucket[order].astype(np.min_scalar_type(buckets)), kind="stable")]
            cells, before, text, bucket = cells[order], before[order], text[order], bucket[order]
            first = np.flatnonzero(np.concatenate(([True], (cells[1:] != cells[:-1]) | (bucket[1:] != bucket[:-1]))))
            counts = np.diff(np.append(first, len(cells))).astype(np.uint32)
            bucket = bucket[first]
            later = np.diff(text, prepend=np.uint32(0))  # texts of a cell ascend: keep their steps
            later[first] = text[first]
            edges = np.append(np.flatnonzero(np.concatenate(([True], bucket[1:] != bucket[:-1]))), len(first))
            ends = np.append(first, len(cells))
            rows = []
            for a, b in zip(edges, edges[1:], strict=False):
                own_cells, part = cells[first[a:b]], slice(ends[a], ends[b])
                steps = np.diff(own_cells, prepend=np.uint64(0))
                unnamed = before[part][(cells[part] >= RARE) | (before[part] >= RARE_BEFORE)]  # only cells of two frequent words name the first
                data = b"".join((_planes(steps), _planes(counts[a:b]), _planes(later[part]), _planes(unnamed)))
                rows.append((int(bucket[a]), b - a, int(ends[b] - ends[a]), pack.compress(data)))
            rows.append((-1, 0, 0, b""))
            n = len(rows)
            none = [None] * (n - 1)
            yield pa.record_batch([
                pa.array([r[0] for r in rows], pa.int64()), pa.array([number] * n, pa.int64()), pa.array([int((~held).sum())] * n, pa.int64()),
                pa.array([r[1] for r in rows], pa.int64()), pa.array([r[2] for r in rows], pa.int64()), pa.array([r[3] for r in rows], pa.binary()),
                pa.array([*none, batch.column("doc_id").to_pylist()], pa.list_(pa.int64())), pa.array([*none, (sizes + 1).tolist()], pa.list_(pa.int64())),
            ], names=["bucket", "batch", "trained", "cells", "size", "data", "ids", "tokens"])
            number += 1

    return docs.mapInArrow(deal, schema)


class Bucket:
    """All occurrences of some words, with the word before, the text, and whether to learn from it."""

    def __init__(self, rows: list[dict], frequent: int):
        read, parts = zstandard.ZstdDecompressor(), []
        for k, row in enumerate(rows):
            data = read.decompress(row["data"])
            steps, at = _unplaned(data, 0, row["cells"], np.uint64)
            counts, at = _unplaned(data, at, row["cells"], np.uint32)
            text, at = _unplaned(data, at, row["size"], np.uint32)
            cells = np.cumsum(steps, dtype=np.uint64)
            own, split = np.divmod(np.where(cells < RARE, cells, 0), np.uint64(frequent + 1 + PARTS))
            before = np.repeat(np.where(split <= frequent, split, 0).astype(np.uint32), counts)
            unnamed = np.repeat((cells >= RARE) | (split > frequent), counts)
            before[unnamed], _ = _unplaned(data, at, int(unnamed.sum()), np.uint32)
            first = np.cumsum(counts) - counts
            text = np.cumsum(text, dtype=np.int64)
            text -= np.repeat(np.append(0, text)[first], counts)
            parts.append((np.repeat(cells, counts), np.repeat(own, counts), before, text, np.full(len(text), k), text < row["trained"]))
        cells, own, before, self.text, self.row, learned = map(np.concatenate, zip(*parts, strict=True))
        cells, cell = np.unique(cells, return_inverse=True)
        # A pair is a dish in a restaurant; pairs are sorted by dish.
        pairs, self.pair = np.unique(cell.astype(np.int64) << 32 | before, return_inverse=True)
        self.dish, before = pairs >> 32, pairs & 0xFFFFFFFF
        self.after_rare = before >= RARE_BEFORE
        self.before = np.where(self.after_rare, 0, before)
        self.frequent = np.zeros(len(cells), np.int64)
        self.frequent[cell] = own
        self.count = np.bincount(self.pair, learned, len(pairs))
        self.seen = np.bincount(cell, learned, len(cells))

    def new_table(self, shared: Shared) -> np.ndarray:
        """Weight of a new table in each pair's restaurant."""
        return np.where(self.after_rare, shared.rare_strength, STRENGTH + shared.discount * shared.tables[self.before])

    def sweep(self, shared: Shared, parent: np.ndarray, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Seat all pairs, then the parent's dishes: tables of pairs, customers and tables of dishes."""
        tables = seated(self.count, self.new_table(shared) * parent[self.dish], np.where(self.after_rare, 0, shared.discount), rng)
        customers = np.bincount(self.dish, tables, len(self.seen))
        new = np.full(len(customers), (STRENGTH + shared.parent_discount * shared.parent_tables) / (shared.distinct + 1))
        return tables, customers, seated(customers, new, shared.parent_discount, rng)

    def parent(self, shared: Shared, customers: np.ndarray, tables: np.ndarray) -> np.ndarray:
        """The parent's probability of each dish; frequent ones are known from all buckets together."""
        own = shared.parent_probability(customers, tables)
        known = shared.parent_probability(shared.customers, shared.parent_dish_tables)
        return np.where(self.frequent > 0, known[self.frequent], own)


def _buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, list[dict]]]:
    """Rows of each bucket; they lie together."""
    rows = (row for batch in batches for row in batch.to_pylist())
    return ((k, [*g]) for k, g in groupby(rows, key=lambda r: r["bucket"]) if k >= 0)


def _seating_round(dealt: DataFrame, shared, seed: int) -> dict[tuple[str, int], float]:
    """Sweep all buckets and add up what they share."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        size = len(known.codes) + 1
        tables, dishes, rest = np.zeros(size), np.zeros(size), np.zeros(6)
        for number, rows in _buckets(batches):
            bucket, rng = Bucket(rows, len(known.codes)), np.random.default_rng((seed, number))
            parent = bucket.parent(known, bucket.seen, np.minimum(bucket.seen, 1))
            for _ in range(SWEEPS):
                own, customers, parent_tables = bucket.sweep(known, parent, rng)
                parent = bucket.parent(known, customers, parent_tables)
            tables += np.bincount(bucket.before, own, size)
            dishes += np.bincount(bucket.frequent, customers, size)
            rare = bucket.frequent == 0
            inner = bucket.count[~bucket.after_rare]
            rest += ((customers * rare).sum(), (parent_tables * rare).sum(), (inner == 1).sum(), (inner == 2).sum(),
                     (customers[rare] == 1).sum(), (customers[rare] == 2).sum())
        for name, values in (("tables", tables), ("dishes", dishes), ("rest", rest)):
            found = np.flatnonzero(values)
            yield pa.record_batch([pa.array([name] * len(found), pa.string()), pa.array(found), pa.array(values[found])], names=["name", "place", "value"])

    found = (dealt.drop("ids", "tokens").mapInArrow(sums, "name string, place long, value double")
             .groupBy("name", "place").agg(F.sum("value")).collect())  # two numbers for each restaurant
    return {(name, place): value for name, place, value in found}


def fitted_strength(customers: np.ndarray, restaurants: np.ndarray, tables: float) -> float:
    """Strength at which restaurants without discount are expected to have so many tables.

    ``restaurants`` says how many there are with each number of ``customers``.
    """
    if not len(customers):
        return STRENGTH
    with_more = np.bincount(customers, restaurants)[::-1].cumsum()[::-1][1:]  # than 0, 1, ... customers
    expected = [float((with_more * (s / (s + np.arange(len(with_more))))).sum()) for s in STRENGTHS]
    return float(STRENGTHS[min(np.searchsorted(expected, tables), len(STRENGTHS) - 1)])


def _next_shared(known: Shared, sums: dict[tuple[str, int], float], rare: tuple[np.ndarray, np.ndarray], seed: int) -> Shared:
    size = len(known.codes) + 1
    column = lambda name, n: np.array([sums.get((name, k), 0.0) for k in range(n)])
    tables, dishes, rest = column("tables", size), column("dishes", size), column("rest", 6)
    rare_strength = fitted_strength(*rare, tables[0])
    dishes[0] = tables[0] = 0
    discount = lambda once, twice: float(np.clip(once / max(1.0, once + 2 * twice), 0.05, 0.95))
    parent_discount = discount(rest[4], rest[5])
    new = np.full(size, (STRENGTH + parent_discount * rest[1]) / (known.distinct + 1))
    own = seated(dishes, new, parent_discount, np.random.default_rng(seed))
    return Shared(known.codes, known.counts, known.total, known.distinct, tables, dishes, rest[0] + dishes.sum(), rest[1] + own.sum(),
                  discount(rest[2], rest[3]), parent_discount, rare_strength, own)


class TextSums:
    """Three sums for each text."""

    def __init__(self):
        self.keys, self.sums, self.size = [], [], 0

    def add(self, keys: np.ndarray, values: list[np.ndarray]) -> None:
        keys, place = np.unique(keys, return_inverse=True)
        self.keys.append(keys)
        self.sums.append(np.stack([np.bincount(place, v, len(keys)) for v in values]))
        self.size += len(keys)

    def merge(self) -> None:
        keys, place = np.unique(np.concatenate(self.keys), return_inverse=True)
        self.sums = [np.stack([np.bincount(place, v, len(keys)) for v in np.concatenate(self.sums, axis=1)])]
        self.keys, self.size = [keys], len(keys)

    def taken(self, batches: list[int]) -> pa.RecordBatch:
        """All sums so far, a row for each batch of texts; none are left."""
        if self.keys:
            self.merge()
        keys = self.keys[0] if self.keys else np.empty(0, np.int64)
        known, base, model = self.sums[0] if self.keys else np.empty((3, 0))
        self.__init__()
        found, first = np.unique(keys >> 32, return_index=True)
        cuts, pack = np.append(first, len(keys)), zstandard.ZstdCompressor(level=1)
        data = [pack.compress(b"".join(map(_planes, ((keys[a:b] & 0xFFFFFFFF).astype(np.uint32), known[a:b].astype(np.uint32),
                                                     np.rint(base[a:b] / BASE_STEP).astype(np.uint64), np.rint(-model[a:b] / MODEL_STEP).astype(np.int64))))) for a, b in zip(cuts, cuts[1:], strict=False)]
        return pa.record_batch([pa.array([batches[k] for k in found], pa.int64()), pa.array([TaskContext.get().partitionId()] * len(found), pa.int64()),
                                pa.array(np.diff(cuts), pa.int64()), pa.array(data, pa.binary())], names=["batch", "bucket", "size", "data"])


def _scores(dealt: DataFrame, shared) -> DataFrame:
    """Known words, base and model log probabilities, added up by text as far as a task has them together."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, sums, batches_seen = shared.value, TextSums(), {}
        for number, rows in _buckets(batches):
            bucket, rng = Bucket(rows, len(known.codes)), np.random.default_rng((ROUNDS, number))
            parent = bucket.parent(known, bucket.seen, np.minimum(bucket.seen, 1))
            total, new = np.zeros(len(bucket.count)), bucket.new_table(known)
            discount = np.where(bucket.after_rare, 0, known.discount)
            for sweep in range(SWEEPS + SAMPLES):
                own, customers, tables = bucket.sweep(known, parent, rng)
                parent = bucket.parent(known, customers, tables)
                if sweep >= SWEEPS:
                    total += np.maximum(0, bucket.count - discount * own) + new * parent[bucket.dish]
            # A rare word's restaurant is divided by its size here, where the word itself is a dish.
            size = np.where(bucket.after_rare, 1, STRENGTH + known.counts[bucket.before])
            opened = np.where(bucket.frequent > 0, 1, known.rare_strength + bucket.seen)
            model = (np.log10(total / SAMPLES / size) - np.log10(opened)[bucket.dish])[bucket.pair]
            count = np.where(bucket.frequent > 0, known.counts[bucket.frequent], bucket.seen)[bucket.dish][bucket.pair]
            base = np.log10(count + 1)
            places = np.array([batches_seen.setdefault(r["batch"], len(batches_seen)) for r in rows])
            sums.add(places[bucket.row] << 32 | bucket.text, [count > 0, base, model])
            if sums.size > TEXT_SUMS:
                sums.merge()
                if sums.size > TEXT_SUMS // 2:
                    yield sums.taken([*batches_seen])
        yield sums.taken([*batches_seen])

    return dealt.drop("ids", "tokens").mapInArrow(score, "batch long, bucket long, size long, data binary")


def _by_text(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the sums of each batch's texts; the row that names them comes first."""
    read = zstandard.ZstdDecompressor()
    rows = (row for batch in batches for row in batch.to_pylist())
    for _, group in groupby(rows, key=lambda r: r["batch"]):
        names = next(group)
        sums = np.zeros((3, len(names["ids"])))
        for row in group:
            data = read.decompress(row["data"])
            text, at = _unplaned(data, 0, row["size"], np.uint32)
            known, at = _unplaned(data, at, row["size"], np.uint32)
            base, at = _unplaned(data, at, row["size"], np.uint64)
            model, at = _unplaned(data, at, row["size"], np.int64)
            sums[:, text] += (known, base * BASE_STEP, model * -MODEL_STEP)
        held = np.arange(len(names["ids"])) >= names["trained"]
        yield pa.record_batch([pa.array(names["ids"], pa.int64()), pa.array(held), pa.array(names["tokens"], pa.int64()),
                               pa.array(sums[0].astype(np.int64)), pa.array(sums[1]), pa.array(sums[2])],
                              names=["doc_id", "held_out", "n_tokens", "n_known", "base", "score"])


def score_texts(docs: DataFrame, held_out: str, crowd: float = 0.25) -> DataFrame:
    """Log10 probability of every text, learned from those for which ``held_out`` is not true.

    Returns doc_id, held_out, n_tokens, n_known, train_tokens, base_score (words
    alone, one added to each count) and score (the model). ``docs`` has doc_id
    (long), text and the column named ``held_out``. A null or empty text consists of its end;
    repeated rows count and are returned as often as they come; an empty table
    gives no rows. Every word opens a restaurant. It has a discount and tables of
    its own in the model if the word occurs ``crowd`` times the square root of the
    number of training words; there are at most that root divided by ``crowd``.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    counts = materialize(word_counts(docs.filter("not held_out")))
    total, distinct = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    limit = max(1.0, crowd * total ** 0.5)
    frequent = counts.filter(F.col("count") >= limit).toArrow()  # at most total ** 0.5 / crowd rows
    sizes = counts.filter(F.col("count") < limit).groupBy("count").agg(F.count("*").alias("words")).toArrow()  # fewer than limit rows
    rare = sizes.column("count").to_numpy(), sizes.column("words").to_numpy()
    codes, own = frequent.column("word").to_numpy().view(np.uint64), frequent.column("count").to_numpy()
    order = np.argsort(codes)
    own = np.append(0.0, own[order])
    known = Shared(codes[order], own, total, distinct, own / 2, own / 2, total / 2, distinct, parent_dish_tables=np.minimum(own, 1))
    share = spark.sparkContext.broadcast
    buckets = 1 + total // BUCKET_WORDS
    dealt = materialize(_deal(docs, share(known), buckets).repartition("bucket").sortWithinPartitions("bucket", "batch"))
    for seed in range(ROUNDS):
        known = _next_shared(known, _seating_round(dealt, share(known), seed), rare, seed)
    none = F.lit(None).cast("array<long>")
    names = dealt.filter("bucket < 0").select("batch", "bucket", "size", "data", "trained", "ids", "tokens")
    scores = _scores(dealt, share(known)).select("*", F.lit(0).cast("long").alias("trained"), none.alias("ids"), none.alias("tokens"))
    found = names.unionByName(scores).repartition("batch").sortWithinPartitions("batch", "bucket").mapInArrow(
        _by_text, "doc_id long, held_out boolean, n_tokens long, n_known long, base double, score double")
    return found.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"),
                        (F.col("base") - F.col("n_tokens") * float(np.log10(total + distinct + 1))).alias("base_score"), "score")


def perplexity(scores: DataFrame) -> DataFrame:
    """Perplexity per word of the learned and the held-out texts, by the model and by words alone."""
    of = lambda score: F.pow(F.lit(10.0), -F.sum(score) / F.sum("n_tokens"))
    return scores.groupBy("held_out").agg(of("score").alias("perplexity"), of("base_score").alias("base_perplexity"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all ``documents``; a seventh of them, by a checksum of the id, is held out."""
    docs = table(spark, data_dir, "documents")
    held = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return score_texts(docs.select("doc_id", "text", held.alias("held_out")), "held_out")
