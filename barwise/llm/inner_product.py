"""Exact largest inner products of integer vectors, by buckets of similar length.

A query's k-th best score so far, divided by its own length and a bucket's
largest length, is the least cosine a vector of that bucket must reach. Above 1
the whole bucket is skipped; where the cosine is high, single coordinates rule
vectors out; else length alone prunes. What is left is multiplied out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barwise.llm.text import table
from barwise.session import materialize

BUCKET = 2048
# Queries sent to the tasks at once; more are answered in further passes over the vectors.
QUERY_BLOCK = 16_384
# From this cosine on, single coordinates rule out enough vectors to be worth testing.
COORDINATE_COSINE = 0.8


def integer_vectors(vectors: DataFrame, scale: int = 1024) -> DataFrame:
    """(vec_id, x) with x = floor(scale * component); rows with a null or non-finite component are left out."""
    parts = F.col("embedding").cast("array<double>")
    usable = F.col("vec_id").isNotNull() & F.coalesce(F.forall(parts, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))), F.lit(False))
    return vectors.filter(usable).select("vec_id", F.transform(parts, lambda v: F.floor(v * scale)).alias("x")).distinct()


def matrix(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows of vectors as a matrix, and which rows had that width."""
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    fit = sizes == width
    return column.filter(pa.array(fit)).flatten().to_numpy(zero_copy_only=False).reshape(-1, width).astype(float), fit


class Best:
    """The k best (score, id) of each query, ties to the smaller id."""

    def __init__(self, count: int, k: int, floor: np.ndarray):
        self.k, self.floor = k, floor.copy()
        self.scores = np.full((count, k), -np.inf)
        self.ids = np.full((count, k), np.iinfo(np.int64).max)

    def add(self, queries: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Scores of some queries with a bucket's vectors; -inf stands for no candidate."""
        if scores.shape[1] > self.k:
            # All that reach the k-th best score stay, so that ties are settled by id.
            least = -np.partition(-scores, self.k - 1, axis=1)[:, self.k - 1:self.k]
            reach = int((scores >= least).sum(axis=1).max())
            top = np.argpartition(-scores, min(reach, scores.shape[1]) - 1, axis=1)[:, :reach]
            scores, ids = np.take_along_axis(scores, top, 1), ids[top]
        else:
            ids = np.broadcast_to(ids, scores.shape)
        scores = np.concatenate((self.scores[queries], scores), axis=1)
        ids = np.concatenate((self.ids[queries], ids), axis=1)
        order = np.lexsort((ids, -scores), axis=1)[:, :self.k]
        self.scores[queries] = np.take_along_axis(scores, order, 1)
        self.ids[queries] = np.take_along_axis(ids, order, 1)
        self.floor[queries] = np.maximum(self.floor[queries], self.scores[queries, -1])


def search_bucket(best: Best, queries: np.ndarray, query_ids: np.ndarray, lengths: np.ndarray,
                  vectors: np.ndarray, ids: np.ndarray, norms: np.ndarray) -> None:
    """Offer a bucket's vectors to all queries that they can still serve."""
    with np.errstate(divide="ignore", invalid="ignore"):
        cosine = best.floor / (lengths * norms.max())
    cosine = np.where(np.isnan(cosine), -1.0, cosine)
    live = np.flatnonzero(~(cosine > 1 + 1e-9))
    strict = live[cosine[live] >= COORDINATE_COSINE]
    for q in strict:
        # With cosine c at least, a unit vector lies within sqrt(1 - c^2) of c' * query on each axis, c <= c' <= 1.
        focus = int(np.argmax(np.abs(queries[q])))
        toward = queries[q, focus] / lengths[q]
        off = np.sqrt(max(0.0, 1 - cosine[q] ** 2) * max(0.0, 1 - toward ** 2))
        near = np.flatnonzero(vectors[:, focus] * np.sign(toward) >= norms * (cosine[q] * abs(toward) - off) - 1e-6)
        if len(near):
            scores = np.where(ids[near] == query_ids[q], -np.inf, vectors[near] @ queries[q])
            best.add(np.array([q]), scores[None, :], ids[near])
    loose = live[cosine[live] < COORDINATE_COSINE]
    for at in range(0, len(loose), 1024):
        own = loose[at:at + 1024]
        scores = queries[own] @ vectors.T
        scores[query_ids[own][:, None] == ids[None, :]] = -np.inf
        best.add(own, scores, ids)


def _block_answers(vectors: DataFrame, block: pa.Table, k: int, floor: np.ndarray | None) -> DataFrame:
    """Each task's k best vectors for each query of a block."""
    query_ids = block.column("vec_id").to_numpy()
    width = len(block.column("x")[0])
    queries, _ = matrix(block.column("x").combine_chunks(), width)
    lengths = np.sqrt((queries ** 2).sum(axis=1))
    shared = vectors.sparkSession.sparkContext.broadcast(
        (queries.astype(np.float64), query_ids, lengths, np.full(len(queries), -np.inf) if floor is None else floor))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, query_ids, lengths, floor = shared.value
        best = Best(len(queries), k, floor)
        for batch in batches:
            found, fit = matrix(batch.column("x"), width)
            ids = batch.column("vec_id").to_numpy()[fit]
            norms = np.sqrt((found ** 2).sum(axis=1))
            order = np.argsort(-norms, kind="stable")
            for at in range(0, len(order), BUCKET):
                own = order[at:at + BUCKET]
                search_bucket(best, queries, query_ids, lengths, found[own], ids[own], norms[own])
        q, r = np.nonzero(best.scores > -np.inf)
        yield pa.record_batch([pa.array(query_ids[q]), pa.array(best.ids[q, r]), pa.array(best.scores[q, r].astype(np.int64))],
                              names=["query_id", "vec_id", "score"])

    return vectors.mapInArrow(search, "query_id long, vec_id long, score long")


def largest_products(queries: DataFrame, vectors: DataFrame, k: int = 10) -> DataFrame:
    """The k vectors of largest inner product with each query: query_id, rank, vec_id, score.

    Both tables hold (vec_id, x) with x an array of integers, small enough that
    products stay below 2^53. A query never meets vectors of its own id; vectors
    of another width than the query do not count. Ties go to the smaller id;
    repeated rows count once, and of an id with several vectors all count. Empty
    tables give no rows. ``vectors`` is read once per block of queries.
    """
    longest = F.aggregate("x", F.lit(0.0), lambda a, v: a + v.cast("double") * v)
    answers = None
    ranked = queries.select("vec_id", "x", F.size("x").alias("width")).withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(1 << 20)))
    for width, low, high in _blocks(ranked):
        block = ranked.filter((F.col("width") == width) & F.col("block").between(low, high - 1)).select("vec_id", "x").toArrow()
        # The longest vectors of all give every task a score to beat from the start.
        ahead = vectors.filter(F.size("x") == width).orderBy(longest.desc(), "vec_id").limit(BUCKET)
        floor = _floor(block, ahead.toArrow(), width, k)
        found = _block_answers(vectors.filter(F.size("x") == width), block, k, floor)
        answers = found if answers is None else answers.unionByName(found)
    if answers is None:
        return queries.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return answers.distinct().withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _blocks(ranked: DataFrame) -> list[tuple[int, int, int]]:
    """(width, from, to) ranges of hashes with about QUERY_BLOCK queries at most."""
    return [(width, n * (1 << 20) // parts, (n + 1) * (1 << 20) // parts)
            for width, count in ranked.filter("width > 0").groupBy("width").count().collect()
            for parts in [-(-count // QUERY_BLOCK)] for n in range(parts)]


def _floor(block: pa.Table, ahead: pa.Table, width: int, k: int) -> np.ndarray:
    """A score that each query's k-th best reaches at least."""
    queries, _ = matrix(block.column("x").combine_chunks(), width)
    vectors, _ = matrix(ahead.column("x").combine_chunks(), width)
    query_ids, ids = block.column("vec_id").to_numpy(), ahead.column("vec_id").to_numpy()
    floor = np.full(len(queries), -np.inf)
    if len(np.unique(ids)) == len(ids) > k:
        for at in range(0, len(queries), 1024):
            scores = queries[at:at + 1024] @ vectors.T
            scores[query_ids[at:at + 1024][:, None] == ids[None, :]] = -np.inf
            floor[at:at + 1024] = -np.partition(-scores, k - 1, axis=1)[:, k - 1]
    return floor


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten largest inner products of every hundredth vector of ``embeddings`` with all others."""
    vectors = materialize(integer_vectors(table(spark, data_dir, "embeddings")))
    return largest_products(vectors.filter("vec_id % 100 = 0"), vectors)
