"""Token sequences of a fixed window, packed from documents with little padding.

Documents longer than the window are cut at whole windows. Which lengths go
together is decided on the histogram of piece lengths alone: combinations of
few lengths that fill the window get repeat counts by non-negative least
squares against the histogram, rounded down, and what is left is packed
greedily. The plan's size depends on the window, not on the number of pieces.
"""

from __future__ import annotations

import os
import re
import struct
import zlib
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barwise.llm.text import REMEMBERED_WORDS, TEXTS_AT_ONCE, table, text_bytes
from barwise.session import materialize

WINDOW = 4096
END_ID = 2
SIGNS = b".,;:!?#$%&*"
# Words of these letters alone are one piece to the tokenizer, and stay as they are when normalized.
LETTERS = "abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
# Solver steps and combinations per length; more of either saves little padding.
STEPS, PARTNERS = 400, 24


class TokenIds:
    """Token ids of texts as little-endian 32-bit numbers.

    Tokens never span white space, so each word is encoded once and remembered.
    New words of plain letters go straight to the tokenizer's model, which takes a
    third of the time; others are encoded together.
    """

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.model = self.tokenizer.model
        self.plain = re.compile(f"[{LETTERS}]+").fullmatch
        self.pieces = {ord(c): self.tokenizer.pre_tokenizer.pre_tokenize_str(c)[0][0] for c in LETTERS}
        self.known: dict[bytes, bytes] = {}

    def learn_plain(self, new: list[bytes]) -> list[bytes]:
        """Encode words of plain letters, and return the others."""
        others, tokenize = [], self.model.tokenize
        for word in new:
            text = word.decode().lower()
            if self.plain(text):
                ids = [token.id for token in tokenize(text if text.isascii() else text.translate(self.pieces))]
                self.known[word] = struct.pack(f"<{len(ids)}I", *ids)
            else:
                others.append(word)
        return others

    def learn(self, new: list[bytes]) -> None:
        """Encode words as one text and cut its ids where the words begin."""
        texts = [w.decode() for w in new]
        encoding = self.tokenizer.encode(" ".join(texts), add_special_tokens=False)
        ids = np.array(encoding.ids, "<u4")
        begins = np.cumsum([0] + [len(t) + 1 for t in texts])
        cuts = np.searchsorted(np.array([a for a, _ in encoding.offsets], np.int64), begins).tolist()
        data = ids.tobytes()
        self.known.update(zip(new, (data[4 * a:4 * b] for a, b in zip(cuts, cuts[1:], strict=False)), strict=True))

    def add(self, new: set[bytes]) -> None:
        """Learn words; signs after a letter or digit are tokens of their own, so bare words serve many."""
        cut = {}
        for word in new:
            bare = word.rstrip(SIGNS)
            # A capital may become a letter and a mark, which a sign does not part from.
            if bare and len(bare) < len(word) and (bare[-1:].isalnum() or bare.decode()[-1].lower()[-1].isalnum()):
                cut[word] = bare, word[len(bare):]
        todo = self.learn_plain([*{w for w in (new - cut.keys()).union(*cut.values()) if w not in self.known}])
        for at in range(0, len(todo), 10_000):
            self.learn(todo[at:at + 10_000])
        self.known.update((word, self.known[bare] + self.known[signs]) for word, (bare, signs) in cut.items())

    def of(self, texts: list[bytes]) -> Iterator[bytes]:
        """Ids of each text; few texts at a time, so that their words are still at hand when they are looked up."""
        for at in range(0, len(texts), TEXTS_AT_ONCE):
            if len(self.known) > 2 * REMEMBERED_WORDS:
                self.known.clear()
            # Case never counts, but for the tokenizer's own <|...|> marks.
            parts = [(t if b"<|" in t else t.lower()).split() for t in texts[at:at + TEXTS_AT_ONCE]]
            self.add(set().union(*parts).difference(self.known))
            yield from (b"".join(map(self.known.__getitem__, part)) for part in parts)


@cache
def _token_ids(tokenizer_file: str) -> TokenIds:
    """One per Python worker, so that later tasks start with its words."""
    return TokenIds(tokenizer_file)


def pieces(docs: DataFrame, tokenizer_file: str, window: int = WINDOW, end_id: int = END_ID) -> DataFrame:
    """Cut each document's ids, with ``end_id`` at their end, into windows and a rest.

    Returns doc_id, start, length, ids_crc32, doc_tokens, and ``part`` and
    ``place``, which number the pieces of one length in one task.
    """
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = _token_ids(tokenizer_file)
        part, places = TaskContext.get().partitionId(), defaultdict(int)
        for batch in batches:
            rows = []
            for k, own in enumerate(ids.of([*text_bytes(batch.column("text"))])):
                own += end
                for at in range(0, len(own), 4 * window):
                    piece = own[at:at + 4 * window]
                    length = len(piece) // 4
                    rows.append((k, at // 4, length, zlib.crc32(piece), len(own) // 4, part, places[length]))
                    places[length] += 1
            of, *rest = np.array(rows, np.int64).reshape(-1, 7).T
            yield pa.record_batch([batch.column("doc_id").take(pa.array(of)), *map(pa.array, map(np.ascontiguousarray, rest))],
                                  names=["doc_id", "start", "length", "ids_crc32", "doc_tokens", "part", "place"])

    return docs.select("doc_id", "text").mapInArrow(
        cut, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, start long, length long, ids_crc32 long, doc_tokens long, part long, place long")


def fill_combinations(counts: np.ndarray, window: int) -> np.ndarray:
    """Rows of three lengths (0: none) that fill the window exactly, from lengths in the histogram."""
    present = np.flatnonzero(counts)
    present = present[(present > 0) & (present < window)]
    often = present[np.argsort(-counts[present], kind="stable")][:PARTNERS]
    pairs = np.column_stack((present, window - present, np.zeros_like(present)))
    a, b = np.repeat(present, len(often)), np.tile(often, len(present))
    rows = np.sort(np.concatenate((pairs, np.column_stack((a, b, window - a - b)))), axis=1)
    rows = rows[(rows[:, 0] >= 0) & (rows[:, 2] < window)]
    return np.unique(rows[((counts[rows] > 0) | (rows == 0)).all(axis=1)], axis=0)


def repeat_counts(combinations: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Non-negative least squares of combined against given length counts, by accelerated projected gradients."""
    if not len(combinations):
        return np.zeros(0, np.int64)
    target = counts.astype(float)
    target[0] = 0
    uses = np.bincount(combinations.ravel(), minlength=len(counts))
    uses[0] = 0
    step = 1 / (9 * max(1, uses.max()))  # a bound on the curvature: at most three lengths, each used so often
    x = y = np.zeros(len(combinations))
    for k in range(STEPS):
        made = sum(np.bincount(combinations[:, j], y, len(counts)) for j in range(3))
        missing = target - made
        missing[0] = 0
        new = np.maximum(0, y + step * missing[combinations].sum(axis=1))
        y, x = new + k / (k + 3) * (new - x), new
    return np.floor(x + 1e-6).astype(np.int64)


def plan_sequences(counts: np.ndarray, window: int) -> list[tuple[tuple[int, ...], int]]:
    """(lengths, how many such sequences) that use up the histogram ``counts`` exactly."""
    left = counts.copy()
    plan = [((window,), int(left[window]))] if left[window] else []
    left[window] = 0
    combinations = fill_combinations(left, window)
    repeats = repeat_counts(combinations, left)
    for k in np.argsort(-repeats, kind="stable"):
        if not repeats[k]:
            break
        lengths, uses = np.unique(combinations[k][combinations[k] > 0], return_counts=True)
        count = int(min(repeats[k], (left[lengths] // uses).min()))
        if count:
            plan.append((tuple(combinations[k][combinations[k] > 0].tolist()), count))
            left[lengths] -= count * uses
    return plan + _greedy(left, window)


def _greedy(left: np.ndarray, window: int) -> list[tuple[tuple[int, ...], int]]:
    """Longest pieces first, each into the fullest sequence with room; equal sequences are handled as one."""
    rooms: dict[int, list[tuple[tuple[int, ...], int]]] = defaultdict(list)
    for length in range(window, 0, -1):
        count = int(left[length])
        while count:
            room = next((r for r in range(length, window) if rooms.get(r)), window)
            if room == window:
                fit = window // length
                if count >= fit:
                    rooms[window - fit * length].append(((length,) * fit, count // fit))
                    count %= fit
                else:
                    rooms[window - count * length].append(((length,) * count, 1))
                    count = 0
                continue
            lengths, alike = rooms[room].pop()
            used = min(alike, count)
            if alike > used:
                rooms[room].append((lengths, alike - used))
            rooms[room - length].append(((*lengths, length), used))
            count -= used
    return [x for found in rooms.values() for x in found]


@dataclass
class Places:
    """For each length, ranks from ``first`` on go to sequences from ``sequence`` on, at ``offset``."""

    length: np.ndarray
    first: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray

    def find(self, lengths: np.ndarray, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of the pieces with these ranks among all of their length."""
        start = np.searchsorted(self.length, lengths)
        stop = np.searchsorted(self.length, lengths, side="right")
        while (open_ := stop - start > 1).any():  # halve each piece's run of places
            middle = (start + stop) // 2
            right = open_ & (self.first[np.minimum(middle, len(self.first) - 1)] <= ranks)
            start, stop = np.where(right, middle, start), np.where(open_ & ~right, middle, stop)
        return self.sequence[start] + ranks - self.first[start], self.offset[start]


def places(plan: list[tuple[tuple[int, ...], int]]) -> Places:
    rows, dealt, sequence = [], defaultdict(int), 0
    for lengths, count in plan:
        offset = 0
        for length in lengths:
            rows.append((length, dealt[length], sequence, offset))
            dealt[length] += count
            offset += length
        sequence += count
    return Places(*np.array(sorted(rows), np.int64).reshape(-1, 4).T)


def pack(docs: DataFrame, tokenizer_file: str, window: int = WINDOW) -> DataFrame:
    """Place every piece of every document in a sequence of at most ``window`` tokens.

    Returns doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset.
    Null and empty texts consist of the end id alone; repeated rows are packed
    as often as they come; an empty table gives no rows.
    """
    cut = materialize(pieces(docs, tokenizer_file, window))
    by_task = materialize(cut.groupBy("length", "part").count().withColumn(
        "before", F.sum("count").over(Window.partitionBy("length").orderBy("part")) - F.col("count")))
    counts = np.zeros(window + 1, np.int64)
    for length, count in by_task.groupBy("length").agg(F.sum("count")).collect():  # at most ``window`` rows
        counts[length] = count
    shared = docs.sparkSession.sparkContext.broadcast(places(plan_sequences(counts, window)))

    @F.arrow_udf("sequence_id long, offset long")
    def placed(lengths: pa.Array, ranks: pa.Array) -> pa.Array:
        found = shared.value.find(lengths.to_numpy(zero_copy_only=False), ranks.to_numpy(zero_copy_only=False))
        return pa.StructArray.from_arrays([*map(pa.array, found)], ["sequence_id", "offset"])

    return (cut.join(by_task.select("length", "part", "before"), ["length", "part"])
            .withColumn("placed", placed("length", F.col("before") + F.col("place")))
            .select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "placed.*"))


def tokenizer_path(folder: str | None = None) -> str:
    """The word tokenizer's file in ``folder``, or in the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all ``documents``."""
    return pack(table(spark, data_dir, "documents"), tokenizer_path())
