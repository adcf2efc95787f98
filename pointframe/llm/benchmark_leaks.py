"""Finding benchmark items in documents, also where they were reworded.

An item leaks where its longest common subsequence of words with a stretch of text, and that of its
answer, is long enough.  Such a stretch has at least as many words that the item has too.  These
are counted for all items at once, step by step along the text, and only where there are enough
of them, and enough different ones, is the subsequence worked out.  So no leak is passed over.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pointframe.llm.storage import table
from pointframe.llm.tokens import word_hashes

STEP = 24          # words from one passage to the next; a passage has twice as many
COMMON = 0.6       # least share of an item's words, in order, that a leak repeats
ANSWER = 0.5       # least share of the answer's
PRESENCE_BITS = 2048  # words near a passage are hashed to so many bits
_CHUNK = 1024      # steps worked on at once
_GROUP = 256       # items looked for at once


def _step_starts(at: np.ndarray) -> np.ndarray:
    """First word of every step of every text, given the words before each text."""
    counts = -(-np.diff(at) // STEP)
    before = np.repeat(np.cumsum(counts) - counts, counts)
    return np.repeat(at[:-1], counts) + STEP * (np.arange(counts.sum()) - before)


def _presence(words: np.ndarray, starts: np.ndarray, reach: int) -> np.ndarray:
    """Words within ``reach`` of the passage that begins at each step, as a set of hashed bits."""
    own = np.zeros((len(starts), PRESENCE_BITS // 64), np.uint64)
    step = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(words))))
    bit = words & np.uint64(PRESENCE_BITS - 1)
    np.bitwise_or.at(own, (step, (bit >> np.uint64(6)).astype(np.intp)), np.uint64(1) << (bit & np.uint64(63)))
    if not reach:
        return own
    near, sides = own.copy(), -(-reach // STEP)
    for shift in range(1, sides + 2):
        near[:-shift] |= own[shift:]
        if shift <= sides:
            near[shift:] |= own[:-shift]
    return near


def common_in_order(words: list[int], places: dict[int, int]) -> int:
    """Words set in the longest common subsequence with ``words``, as bits of the other text."""
    row = -1
    for places_of_word in filter(None, map(places.get, words)):
        hit = row & places_of_word
        row = (row + hit) | (row - hit)
    return ~row


@dataclass
class Item:
    item_id: int
    length: int
    answer: int              # words at the end that hold the answer
    places: dict[int, int]   # bits of the positions of each word

    def leaks_into(self, words: list[int]) -> float:
        """Share of the item repeated in ``words``, or 0 if too little of it or of its answer is."""
        n = common_in_order(words, self.places) & ((1 << self.length) - 1)
        share = n.bit_count() / self.length
        if share < COMMON:
            return 0.0
        tail = {w: bits >> (self.length - self.answer) for w, bits in self.places.items()}
        found = common_in_order(words, tail) & ((1 << self.answer) - 1)
        return share if found.bit_count() >= ANSWER * self.answer else 0.0


def _items(benchmark: pd.DataFrame) -> tuple[list[Item], np.ndarray, np.ndarray]:
    words, at = word_hashes(pa.array(benchmark["text"], pa.large_string()))
    items = []
    for i, item_id in enumerate(benchmark["item_id"]):
        own = words[at[i]:at[i + 1]].tolist()
        places: dict[int, int] = {}
        for k, w in enumerate(own):
            places[w] = places.get(w, 0) | 1 << k
        items.append(Item(item_id, len(own), -(-len(own) // 4), places))
    return items, words, at


class Finder:
    """Looks for some items of a benchmark in many texts at once."""

    def __init__(self, benchmark: pd.DataFrame) -> None:
        self.items, words, at = _items(benchmark)
        lengths = np.diff(at)
        self.least = COMMON * lengths - 1e-9
        self.least[lengths == 0] = np.inf
        self.may_miss = (1 - COMMON) * lengths + 1e-9
        self.reach = max([STEP, *lengths.tolist()])
        self.present = np.array([_presence(words[i:j], np.zeros(1, np.int64), 0)[0] for i, j in zip(at[:-1], at[1:])],
                                np.uint64).reshape(len(lengths), PRESENCE_BITS // 64)
        self.known = np.unique(words)
        self.holds = np.zeros((len(self.known) + 1, len(lengths)), np.uint8)  # the last row is for all other words
        self.holds[np.searchsorted(self.known, words), np.repeat(np.arange(len(lengths)), lengths)] = 1

    def _counts(self, words: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Words of each step that each item has too, added up place by place."""
        key = np.searchsorted(self.known, words)
        key[self.known[np.minimum(key, len(self.known) - 1)] != words] = len(self.known)
        sizes = np.diff(np.append(starts, len(words)))
        grid = np.full((STEP, len(starts)), len(self.known))
        grid[np.arange(len(words)) - np.repeat(starts, sizes), np.repeat(np.arange(len(starts)), sizes)] = key
        counts = self.holds.take(grid[0], axis=0)
        for keys in grid[1:]:
            counts += self.holds.take(keys, axis=0)
        return counts

    def find(self, texts: pa.Array) -> list[dict[int, float]]:
        """Share of each item that each text repeats, where it leaks."""
        words, at = word_hashes(texts)
        found: list[dict[int, float]] = [{} for _ in range(len(at) - 1)]
        starts = _step_starts(at)
        if not len(self.known) or not len(starts):
            return found
        text_of = np.searchsorted(at, starts, side="right") - 1
        around, sides = _presence(words, starts, self.reach), -(-self.reach // STEP)
        for begin in range(0, len(starts), _CHUNK):
            end = min(begin + _CHUNK, len(starts))
            low, high = max(begin - sides, 0), min(end + sides + 1, len(starts))
            last = starts[high] if high < len(starts) else len(words)
            counts = self._counts(words[starts[low]:last], starts[low:high] - starts[low])
            sums = np.zeros((len(counts) + 1, len(self.items)), np.int32)
            np.cumsum(counts, axis=0, out=sums[1:])
            own = np.arange(begin, end) - low
            near = sums[np.minimum(own + sides + 2, high - low)] - sums[np.maximum(own - sides, 0)]
            step, item = np.nonzero(near >= self.least)
            # each of an item's words that is nowhere near is missing from the common subsequence too
            missing = np.bitwise_count(self.present[item] & ~around[begin + step]).sum(axis=1)
            hopeful = missing <= self.may_miss[item]
            for step, item in zip((begin + step[hopeful]).tolist(), item[hopeful].tolist()):
                candidate, text, place = self.items[item], text_of[step], starts[step]
                if candidate.item_id not in found[text]:
                    stretch = words[max(place - self.reach, at[text]):min(place + 2 * STEP + self.reach, at[text + 1])]
                    if share := candidate.leaks_into(stretch.tolist()):
                        found[text][candidate.item_id] = share
        return found


def leaks(docs: DataFrame, benchmark: DataFrame, text_col: str = "text") -> Column:
    """Benchmark items that a text repeats: array of (item_id, share), empty for clean texts.

    ``benchmark`` (item_id, text) is held in memory by every task; it is a test set, not a corpus.
    Its last quarter of words counts as an item's answer.  Items and texts without words, or null,
    match nothing.
    """
    rows = benchmark.select(F.col("item_id").cast("long"), "text").filter("item_id is not null").distinct().toPandas()
    shared = docs.sparkSession.sparkContext.broadcast(
        [Finder(rows[i:i + _GROUP].reset_index(drop=True)) for i in range(0, len(rows), _GROUP)])

    @F.pandas_udf("array<struct<item_id: long, share: double>>")
    def find(texts: pd.Series) -> pd.Series:
        found: list[dict[int, float]] = [{} for _ in range(len(texts))]
        for finder in shared.value:
            for known, new in zip(found, finder.find(pa.array(texts, pa.large_string()))):
                known |= new
        return pd.Series([[{"item_id": i, "share": s} for i, s in sorted(f.items())] for f in found])

    return find(F.col(text_col).cast("string"))


def find_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every document that repeats a benchmark item, with the item and how much of it is repeated."""
    docs = table(spark, root, "documents")
    found = docs.select("doc_id", F.explode(leaks(docs, table(spark, root, "benchmark"))).alias("leak"))
    return found.select("doc_id", "leak.item_id", "leak.share")


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that repeat no benchmark item, in their own columns."""
    return docs.filter(F.size(leaks(docs, benchmark)) == 0)
