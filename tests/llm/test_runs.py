"""Periodic runs of short made-up texts against brute force."""

import hashlib
import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from barwise.llm import runs


def plain_runs(words, least):
    """Every period is tried at every place."""
    found, n = [], len(words)
    for period in range(1, n // 2 + 1):
        start = 0
        while start + period < n:
            stop = start
            while stop + period < n and words[stop] == words[stop + period]:
                stop += 1
            length = stop - start + period
            smaller = (all(words[k] == words[k + q] for k in range(start, start + length - q)) for q in range(1, period))
            if stop > start and length >= max(least, 2 * period) and not any(smaller):
                found.append((start, length, period))
            start = stop + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(1, 3), min_size=1, max_size=60), st.integers(2, 12))
def test_runs_equal_brute_force(values, least):
    assert list(zip(*(x.tolist() for x in runs.periodic_runs(np.array(values), least)), strict=True)) == plain_runs(values, least)


def test_reports_equal_brute_force(spark):
    rng = random.Random(2)
    texts = [None, "", " \n", "one", "a " * 4000, "A a " * 9, " ".join(map(str, range(3000))) + " é ü\tö" * 30]
    for _ in range(150):
        part = rng.choices("ab c\td é".split(), k=rng.randint(1, 9))
        texts.append(rng.choice(" \n").join([*rng.choices("abc", k=5), *part * rng.randint(1, 6), *rng.choices("abcdef", k=rng.randint(0, 30))]))
    rows = [(k, t, "x", 1) for k, t in enumerate(texts)] + [(8, texts[8], "x", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string, found int")
    want = []
    for k, text, *_ in rows:
        words = (text or "").encode().split()
        found = plain_runs(words, 12)
        gone = {at for start, length, period in found for at in range(start + period, start + length)}
        sha = lambda data: hashlib.sha256(data).hexdigest()
        best = min(found, key=lambda r: (-r[1], r[0], r[2]), default=None)
        want.append((k, len(found), *((*best, 1000 * best[1] // best[2]) if best else [None] * 4), sha("".join(f"{s},{n},{p}\n" for s, n, p in found).encode()),
                     sha(b" ".join(w for at, w in enumerate(words) if at not in gone))))
    assert sorted(map(tuple, runs.run_report(docs).collect()), key=str) == sorted(want, key=str)
    assert runs.run_report(docs.limit(0)).count() == 0
