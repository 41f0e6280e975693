"""Clusters and near-duplicates of small made-up vectors against brute force: odd values, repeated rows, clashing columns."""

import hashlib

import numpy as np
import pytest

from barwise.llm import centroids, similar_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, cell int, node string, cluster int"


def _rows(vectors, labels):
    return [(k, None if v is None else [float(x) for x in v], label, 1, "x", 2) for k, (v, label) in enumerate(zip(vectors, labels, strict=True))]


def test_clusters_equal_a_plain_loop(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(200, 64)).astype(np.float32)
    x[20:30] = x[20]
    odd = [None, [], [1.0] * 63, [float("nan")] * 64, [float("inf")] * 64, [1e30] * 64]
    rows = _rows([*x, *odd], [0] * 206)
    rows += [rows[5], (300, [None] * 64, 0, 1, "x", 2)]
    got = centroids.cluster_vectors(centroids.whole_numbers(spark.createDataFrame(rows, SCHEMA)), count=7, rounds=3).collect()
    whole, ids = np.floor(256 * x[[*range(200), 5]].astype(float)).astype(int), [*range(200), 5]
    first = sorted(range(201), key=lambda k: hashlib.sha256(f"2:{ids[k]}".encode()).hexdigest())[:7]
    at = whole[first]
    for _ in range(3):
        to = ((whole[:, None] - at) ** 2).sum(axis=2).argmin(axis=1)
        at = np.array([whole[to == k].sum(axis=0) // (to == k).sum() if (to == k).any() else c for k, c in enumerate(at)])
    apart = ((whole[:, None] - at) ** 2).sum(axis=2)
    to, least = apart.argmin(axis=1), apart.min(axis=1)
    mark = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in at.tolist()]
    assert sorted(map(tuple, got)) == sorted(
        (i, int(k), int(d), int(least[to == k].sum()), int(least.sum()), mark[k]) for i, k, d in zip(ids, to, least, strict=True))


def test_clusters_of_few_vectors(spark):
    few = spark.createDataFrame([(1, [1, 2]), (2, [5, 5])], "vec_id long, x array<long>")
    assert {r.vec_id: r.distance for r in centroids.cluster_vectors(few).collect()} == {1: 0, 2: 0}
    assert centroids.cluster_vectors(few.limit(0)).count() == 0


@pytest.mark.parametrize("block", [similar_vectors.BLOCK_NUMBERS, 60])
def test_similar_vectors_equal_brute_force(spark, monkeypatch, block):
    """Small blocks send visitors to several tasks; chains of neighbours reach beyond one cosine."""
    monkeypatch.setattr(similar_vectors, "BLOCK_NUMBERS", block)
    monkeypatch.setattr(similar_vectors, "VISITING_BLOCKS", 4)
    rng = np.random.default_rng(5)
    angles = np.linspace(0, 1.2, 40)
    chain = np.stack([np.cos(angles), np.sin(angles), 0 * angles], axis=1) * rng.uniform(0.1, 9, 40)[:, None]
    x = np.concatenate([rng.normal(size=(150, 3)), chain, np.tile(chain[3], (6, 1))]).astype(np.float32)
    labels = [int(v) for v in rng.integers(0, 2, 150)] + [0] * 40 + [0, 0, 0, 1, 1, None]
    odd = [None, [], [0.0] * 3, [-0.0] * 3, [float("nan")] * 3, [float("inf"), 1, 1], [1.0, 2.0], [2.0, 4.0], [1e38, 1e38, 1e38]]
    rows = _rows([*x, *odd], [*labels, *[1] * len(odd)])
    got = {r.vec_id: r for r in similar_vectors.similar_vectors(spark.createDataFrame([*rows, rows[3], rows[3]], SCHEMA)).collect()}
    assert len(got) == len(rows)

    def linked(a, b):
        (_, v, p, *_), (_, w, q, *_) = a, b
        if a is b or p is None or p != q or not v or not w or len(v) != len(w) or not np.isfinite([*v, *w]).all() or not any(v) or not any(w):
            return False
        return np.dot(v, w) / np.linalg.norm(v) / np.linalg.norm(w) >= 0.93

    near = {a[0]: [b[0] for b in rows if linked(a, b)] for a in rows}
    least = {k: k for k in near}
    for _ in rows:
        least = {k: min([least[k], *(least[i] for i in near[k])]) for k in near}
    assert {k: (r.n_links, r.component_id, r.kept) for k, r in got.items()} == {k: (len(near[k]), least[k], least[k] == k) for k in near}


def test_no_vectors(spark):
    assert similar_vectors.similar_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
