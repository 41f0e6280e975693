"""Words of text columns, read the same way by every corpus operator.

A word is a run of bytes without ASCII white space, with A-Z lowered; bytes of
other scripts are left alone. A null text has no words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession

# Words remembered per Python worker. Only time and memory depend on it, never results. A few more would double the table.
REMEMBERED_WORDS = 170_000
# Texts of a column that are copied at once.
TEXTS_AT_ONCE = 256


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


class Remembered(dict):
    """A function of a word whose values are kept until the memory bound is met."""

    def __init__(self, function: Callable[[bytes], object]):
        super().__init__()
        self.function = function

    def __missing__(self, word: bytes):
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        value = self[word] = self.function(word)
        return value


def text_bytes(texts: pa.Array) -> Iterator[bytes]:
    """UTF-8 bytes of each text; null gives none."""
    parts = (texts.slice(at, TEXTS_AT_ONCE) for at in range(0, len(texts), TEXTS_AT_ONCE))
    return (t or b"" for part in parts for t in part.cast(pa.binary()).to_pylist())


def words(text: bytes) -> list[bytes]:
    return text.lower().split()


def hash_word(word: bytes) -> int:
    return xxhash.xxh64_intdigest(word)


def coded(parts: Iterable[list[bytes]], codes: Remembered) -> tuple[np.ndarray, np.ndarray]:
    """All words of some texts as one array of 64-bit codes, and the word count of each text."""
    of = codes.__getitem__
    values = [np.fromiter(map(of, part), np.uint64, len(part)) for part in parts]
    return np.concatenate([np.empty(0, np.uint64), *values]), np.array([len(v) for v in values], np.int64)


def slices(batch: pa.RecordBatch, text_bytes_each: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch where its ``text`` column exceeds a size; a longer text is a slice of its own."""
    sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    part = np.cumsum(sizes) // text_bytes_each
    edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    return (batch.slice(a, b - a) for a, b in zip(edges, edges[1:], strict=False) if b > a)
