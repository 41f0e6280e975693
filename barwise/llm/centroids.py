"""k-means over integer vectors in Spark expressions alone: exact, and equal on every run.

Distances are sums over ``zip_with`` of a vector and each literal centroid, the
least (distance, number) names the cluster, and one sum per component moves the
centroids. Only the centroids and their sums pass through the driver.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.llm.text import table
from barwise.session import materialize

# Squared distances of components up to this size fit a long.
LARGEST = 1_000_000


def whole_numbers(vectors: DataFrame, width: int = 64, scale: int = 256) -> DataFrame:
    """(vec_id, x) with x = floor(scale * component), of the vectors that have ``width`` usable components.

    A null or non-finite component, or one beyond a million, leaves the vector
    out. Repeated rows stay; other columns are dropped.
    """
    parts = F.col("embedding").cast("array<double>")
    usable = (F.size(parts) == width) & F.forall(parts, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) <= LARGEST))
    return vectors.filter(usable).select("vec_id", F.transform(parts, lambda v: F.floor(v * scale)).alias("x"))


def first_centroids(vectors: DataFrame, count: int, seed: int) -> list[list[int]]:
    """The vectors whose ``seed:vec_id`` has the smallest SHA-256, in that order."""
    mark = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    return [r.x for r in vectors.select(mark.alias("mark"), "x").orderBy("mark", "x").limit(count).collect()]


def nearest(x: Column, centroids: Sequence[Sequence[int]]) -> Column:
    """(distance, cluster) of the nearest centroid by squared distance, ties to the smaller number."""
    # |x - c|^2 = |x|^2 - 2 x.c + |c|^2, so that only x.c is computed for every centroid. All are one folded literal.
    literal = F.from_json(F.lit(json.dumps([{"k": k, "own": sum(v * v for v in c), "at": [*c]} for k, c in enumerate(centroids)])),
                          "array<struct<k int, own long, at array<long>>>")
    product = lambda a, b: F.aggregate(F.zip_with(a, b, lambda v, w: v * w), F.lit(0).cast("long"), lambda s, v: s + v)
    best = F.array_min(F.transform(literal, lambda c: F.struct((c["own"] - 2 * product(x, c["at"])).alias("distance"), c["k"].alias("cluster"))))
    own = F.aggregate(x, F.lit(0).cast("long"), lambda s, v: s + v * v)
    return F.struct((best["distance"] + own).alias("distance"), best["cluster"].alias("cluster"))


def moved(vectors: DataFrame, centroids: list[list[int]]) -> list[list[int]]:
    """Each centroid as the floored mean of its vectors; one without vectors stays."""
    sums = (vectors.select(nearest(F.col("x"), centroids)["cluster"].alias("cluster"), "x").groupBy("cluster")
            .agg(F.count("*").alias("size"), *(F.sum(F.col("x")[k]).alias(f"s{k}") for k in range(len(centroids[0])))))
    found = {r[0]: [s // r[1] for s in r[2:]] for r in sums.collect()}  # one row for each centroid
    return [found.get(k, c) for k, c in enumerate(centroids)]


def cluster_vectors(vectors: DataFrame, count: int = 40, rounds: int = 5, seed: int = 2) -> DataFrame:
    """Cluster of every vector: vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256.

    ``vectors`` holds (vec_id, x) with arrays of integers of one width. The
    first centroids are ``count`` of the vectors, chosen by a hash of the id (an
    empty id stands for null), or all of them if there are fewer. Inertia is the
    sum of squared distances. Repeated rows count and are returned as often as
    they come; an empty table gives no rows.
    """
    spark, vectors = vectors.sparkSession, materialize(vectors.select("vec_id", "x"))
    schema = "cluster int, cluster_inertia long, inertia long, centroid_sha256 string"
    centroids = first_centroids(vectors, count, seed)
    if not centroids:
        return vectors.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")).join(spark.createDataFrame([], schema), "cluster")
    for _ in range(rounds):
        centroids = moved(vectors, centroids)
    assigned = materialize(vectors.select("vec_id", nearest(F.col("x"), centroids).alias("to")).select("vec_id", "to.cluster", "to.distance"))
    inertia = dict(assigned.groupBy("cluster").agg(F.sum("distance")).collect())
    facts = [(k, inertia[k], sum(inertia.values()), hashlib.sha256(",".join(map(str, centroids[k])).encode()).hexdigest()) for k in inertia]
    return assigned.join(F.broadcast(spark.createDataFrame(facts, schema)), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forty clusters of the whole ``embeddings`` table."""
    return cluster_vectors(whole_numbers(table(spark, data_dir, "embeddings")))
