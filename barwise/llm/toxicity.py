"""Toxicity of documents by their nearest labelled examples.

Terms whose presence depends on the label are kept as the vocabulary; examples
and documents are TF-IDF vectors over it. The exact nearest examples of a
document come from an inverted index in blocks: a block is read only while the
sum of its terms' largest weights can still beat the nearest ones found.
Neighbours vote by their similarity.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.llm.text import Remembered, table, text_bytes

# Digits and ASCII punctuation part terms; A-Z are lowered.
_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256))
# Lengths of the word beginnings that count as terms too: inflected and compound words share them.
STEMS = range(4, 9)
OTHER_WEIGHT = 2.0
BLOCK, BLOCKS_AT_ONCE = 64, 8


def letters(text: bytes) -> list[bytes]:
    return text.translate(_LETTERS).split()


def word_terms(word: bytes) -> list[bytes]:
    """The word, and its beginnings marked by a leading ``^``."""
    return [word, *(b"^" + word[:n] for n in STEMS if n < len(word))]


@dataclass
class Examples:
    """The labelled examples and their inverted index; its size is bounded by the model's parameters."""

    ids: np.ndarray
    labels: np.ndarray
    weights: dict[bytes, tuple[int, float]]  # term: its number and inverse document frequency
    examples: np.ndarray  # that have a term, by term, then example
    parts: np.ndarray  # and the term's weight in each
    starts: np.ndarray  # where the examples of each term and block begin
    largest: np.ndarray  # of each term and block: the largest weight
    prior: float
    unseen: float

    @cached_property
    def of_word(self) -> Remembered:
        """Known terms of a word; most words have none."""
        return Remembered(lambda word: tuple(self.weights[t] for t in word_terms(word) if t in self.weights))

    def vector(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Numbers and weights of the text's known terms, of length 1 together.

        All other words count as one more term, so that a word among hundreds
        weighs less than the same word among ten. Empty without known terms.
        """
        found = [*map(self.of_word.__getitem__, letters(text))]
        counts = sorted(Counter(chain.from_iterable(found)).items())
        if not counts:
            return np.empty(0, np.int64), np.empty(0)
        values = [weight * (1 + np.log(count)) for (_, weight), count in counts]
        values = np.array([*values, OTHER_WEIGHT * np.log1p(found.count(()))])
        return np.array([*(number for (number, _), _ in counts), len(self.weights)], np.int64), values / np.sqrt(values @ values)

    def nearest(self, numbers: np.ndarray, values: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions and cosines of the k nearest examples, ties to the earlier example."""
        bound = values @ self.largest[numbers]
        order = np.argsort(-bound, kind="stable")
        at, cosines, worst = np.empty(0, np.int64), np.empty(0), 1e-9
        for first in range(0, len(order), BLOCKS_AT_ONCE):
            blocks = order[first:first + BLOCKS_AT_ONCE]
            blocks = blocks[bound[blocks] >= worst - 1e-9]
            if not len(blocks):
                break
            starts = self.starts[numbers[:, None], blocks].ravel()
            sizes = self.starts[numbers[:, None], blocks + 1].ravel() - starts
            places = np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
            scores = np.bincount(self.examples[places], np.repeat(np.repeat(values, len(blocks)), sizes) * self.parts[places])
            hits = np.flatnonzero(scores)
            at, cosines = np.append(at, hits), np.append(cosines, scores[hits])
            best = np.lexsort((at, -cosines.round(9)))[:k]
            at, cosines = at[best], cosines[best]
            if len(at) == k:
                worst = cosines[-1]
        return at, cosines

    def score(self, text: bytes, k: int) -> tuple[float, list[int]]:
        """Probability of label 1, and the examples that speak for it, nearest first."""
        numbers, values = self.vector(text)
        if not len(numbers):
            return self.unseen, []
        at, cosines = self.nearest(numbers, values, k)
        if not len(at):
            return self.unseen, []
        votes = 1 / (1.05 - np.minimum(cosines, 1))
        # One vote of average weight for the base rate keeps few or distant neighbours from certainty.
        return float((votes @ self.labels[at] + self.prior) / (votes.sum() + 1)), self.ids[at].tolist()


def _telling_terms(examples: DataFrame, least_docs: int, least_lift: float, least_g2: float) -> list:
    """Terms whose presence speaks for the label: by lift, and by G-squared of document counts, the clearest first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen, toxic = Counter(), Counter()
            for text, label in zip(text_bytes(batch.column("text")), batch.column("label").to_pylist(), strict=True):
                found = {t for word in set(letters(text)) for t in word_terms(word)}
                seen.update(found)
                if label:
                    toxic.update(found)
            yield pa.record_batch([pa.array(seen.keys(), pa.binary()), pa.array(seen.values(), pa.int64()),
                                   pa.array([toxic[t] for t in seen], pa.int64())], names=["term", "docs", "toxic"])

    size = examples.agg(F.count("*").alias("n"), F.coalesce(F.sum("label"), F.lit(0)).alias("n1")).first()
    counts = (examples.select("text", "label").mapInArrow(count, "term binary, docs long, toxic long")
              .groupBy("term").agg(F.sum("docs").alias("docs"), F.sum("toxic").alias("toxic"))
              .filter(F.col("docs") >= least_docs))
    part = lambda seen, expected: F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0)
    n, n1, docs, toxic = F.lit(size.n), F.lit(size.n1), F.col("docs"), F.col("toxic")
    g2 = 2 * (part(toxic, docs * n1 / n) + part(docs - toxic, docs * (n - n1) / n)
              + part(n1 - toxic, (n - docs) * n1 / n) + part(n - n1 - docs + toxic, (n - docs) * (n - n1) / n))
    return (counts.withColumn("g2", g2).filter((toxic * n >= least_lift * docs * n1) & (F.col("g2") >= least_g2))
            .orderBy(F.desc("g2"), "term").collect())  # terms of at most max_examples texts


def learn_examples(docs: DataFrame, labels: DataFrame, max_examples: int = 20_000, least_docs: int = 5,
                   least_lift: float = 3.0, least_g2: float = 30.0) -> Examples:
    """Index at most ``max_examples`` labelled documents, chosen by a hash of their id.

    ``labels`` has ``doc_id`` and ``toxic``; null labels are ignored and of
    several labels of a document the largest counts. The bound on examples is the
    model's size: what is sent to every task, their telling terms included,
    cannot outgrow it.
    """
    chosen = (labels.dropna(subset=["doc_id", "toxic"]).groupBy("doc_id").agg(F.max("toxic").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples))
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "label").persist()
    try:
        rows = _telling_terms(texts, least_docs, least_lift, least_g2)
        total = texts.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0))).first()
        weights = {bytes(r.term): (k, float(np.log1p(total[0] / r.docs))) for k, r in enumerate(rows)}
        empty = Examples(*[np.empty(0)] * 2, weights, *[np.empty(0)] * 4, 0.0, 0.0)

        def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = [empty.vector(t) for t in text_bytes(batch.column("text"))]
                yield pa.record_batch([batch.column("doc_id"), batch.column("label"), pa.array([f[0].tolist() for f in found], pa.list_(pa.int64())),
                                       pa.array([f[1].tolist() for f in found], pa.list_(pa.float64()))],
                                      names=["doc_id", "label", "numbers", "values"])

        found = texts.mapInArrow(vectors, "doc_id long, label int, numbers array<long>, values array<double>")
        found = found.filter(F.size("numbers") > 0).toArrow().to_pylist()
    finally:
        texts.unpersist()
    return _indexed(found, weights, *total)


def _indexed(found: list[dict], weights: dict, total: int, toxic: int) -> Examples:
    # Examples that share their heaviest term lie together, so that blocks have few terms and tight bounds.
    heaviest = lambda r: r["numbers"][int(np.argmax(r["values"]))]
    found = sorted(found, key=lambda r: (heaviest(r), r["doc_id"], r["label"], r["values"]))
    labels = np.array([r["label"] for r in found], float)
    rows = np.repeat(np.arange(len(found)), [len(r["numbers"]) for r in found])
    numbers = np.array([x for r in found for x in r["numbers"]], np.int64)
    values = np.array([x for r in found for x in r["values"]], float)
    largest = np.zeros((len(weights) + 1, -(-len(found) // BLOCK)))
    np.maximum.at(largest, (numbers, rows // BLOCK), values)
    order = np.argsort(numbers, kind="stable")
    blocks = largest.shape[1]
    place = numbers[order] * blocks + rows[order] // BLOCK
    starts = np.searchsorted(place, np.arange(len(largest))[:, None] * blocks + np.arange(blocks + 1))
    rest = (toxic - labels.sum() + 0.5) / (total - len(found) + 2)
    return Examples(np.array([r["doc_id"] for r in found], np.int64), labels, weights, rows[order], values[order], starts, largest,
                    (toxic + 0.5) / (total + 2), float(min(rest, 0.49)))


def toxicity_of(text: str, examples: Examples, neighbours: int = 15) -> Column:
    """Score from 0 to 1, and ``evidence``, the ids of the nearest labelled examples.

    Every text is read whole; only ``text`` is an input of the score. A text
    without any known term (so also a null or empty one) gets the rate of label
    1 among such examples and no evidence.
    """
    shared = SparkSession.active().sparkContext.broadcast(examples)

    @F.arrow_udf("score double, evidence array<long>")
    def of(texts: pa.Array) -> pa.Array:
        found = [shared.value.score(t, neighbours) for t in text_bytes(texts)]
        return pa.StructArray.from_arrays([pa.array([f[0] for f in found], pa.float64()),
                                           pa.array([f[1] for f in found], pa.list_(pa.int64()))], ["score", "evidence"])

    return of(text)


def training_labels(labels: DataFrame) -> DataFrame:
    """Four fifths of the labels by a checksum of the id; the other documents are held out."""
    return labels.filter(~held_out("doc_id")).select("doc_id", "toxic")


def held_out(doc_id: str):
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all ``documents`` against examples from the training part of ``labels``."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    examples = learn_examples(docs, training_labels(table(spark, data_dir, "labels")))
    score = F.col("toxicity.score")
    return docs.withColumn("toxicity", toxicity_of("text", examples)).select(
        "doc_id", held_out("doc_id").alias("held_out"), score.alias("score"),
        (score >= 0.5).cast("int").alias("predicted"), F.col("toxicity.evidence").alias("evidence"))
