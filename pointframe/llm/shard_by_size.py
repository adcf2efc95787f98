"""Spreading documents over shards of near-equal bytes by sampled splitters.

Documents are ordered by a hash of their text, so equal texts are neighbours.  A sample in which
a document's chance grows with its size gives quantile boundaries, which cut that order into many
small ranges; their exact sizes are then counted.  A range that came out too full is subdivided:
one huge group of equal texts by document id, any other range by text hash, so that small groups
stay whole.  Consecutive ranges fill a shard up to its share, and the few that do not fit go to
the emptiest shards.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pointframe.llm.storage import settle, table

ROW_OVERHEAD = 16  # bytes a record takes besides its text


@dataclass(frozen=True)
class Slices:
    """Ranges of the text-hash order and how many slices each is cut into."""

    bounds: np.ndarray  # first key of every range but the first
    pieces: np.ndarray  # slices per range
    single: np.ndarray  # True where a range holds one text hash only
    first: np.ndarray   # number of each range's first slice

    def number(self, text_key: Column, row_key: Column) -> Column:
        """Slice of a row, from the hash of its text and the hash of its id."""
        bounds, pieces, single, first = self.bounds, self.pieces, self.single, self.first
        low = np.concatenate([[-2.0 ** 63], bounds.astype(float)])
        width = np.maximum(np.concatenate([bounds.astype(float), [2.0 ** 63]]) - low, 1.0)

        @F.pandas_udf("int")
        def slice_of(text_keys: pd.Series, row_keys: pd.Series) -> pd.Series:
            keys = text_keys.to_numpy()
            r = np.searchsorted(bounds, keys, side="right")
            by_row = row_keys.to_numpy() % pieces[r]
            by_text = ((keys.astype(float) - low[r]) / width[r] * pieces[r]).astype(np.int64)
            piece = np.where(single[r], by_row, np.clip(by_text, 0, pieces[r] - 1))
            return pd.Series((first[r] + piece).astype(np.int32))

        return slice_of(text_key, row_key)


def _keys(id_col: str, text_col: str) -> tuple[Column, Column]:
    return F.xxhash64(F.col(text_col)), F.xxhash64(F.lit(1), F.col(id_col))


def _boundaries(sample: np.ndarray, ranges: int) -> np.ndarray:
    """Quantiles of a sorted sample; a key that fills whole ranges gets one of its own."""
    if not len(sample):
        return np.empty(0, np.int64)
    at = sample[(np.arange(1, ranges) * len(sample)) // ranges]
    keys, times = np.unique(at, return_counts=True)
    frequent = keys[(times > 1) & (keys < np.iinfo(np.int64).max)]
    return np.union1d(keys, frequent + 1)


def _fill(sizes: np.ndarray, shards: int) -> np.ndarray:
    """Shard of each slice: large ones apart, consecutive ones up to an equal share, the rest to the emptiest."""
    share, loads = sizes.sum() / shards, np.zeros(shards)
    middle = np.cumsum(sizes) - sizes / 2
    home = np.minimum((middle / max(share, 1e-9)).astype(int), shards - 1)

    def to_emptiest(slices: np.ndarray) -> None:
        emptiest = [(load, shard) for shard, load in enumerate(loads)]
        heapq.heapify(emptiest)
        for i in sorted(slices.tolist(), key=lambda i: (-sizes[i], i)):
            load, home[i] = heapq.heappop(emptiest)
            loads[home[i]] += sizes[i]
            heapq.heappush(emptiest, (load + sizes[i], int(home[i])))

    large = sizes > share / 16
    to_emptiest(np.flatnonzero(large))
    left = []
    for i in np.flatnonzero(~large):
        if loads[home[i]] + sizes[i] <= share:
            loads[home[i]] += sizes[i]
        else:
            left.append(i)
    to_emptiest(np.array(left, np.int64))
    return home


@dataclass(frozen=True)
class ShardPlan:
    slices: Slices
    shard: np.ndarray   # shard of each slice
    offset: np.ndarray  # rows of the shard that come before the slice

    def lookup(self, slice_no: Column, values: np.ndarray) -> Column:
        return F.element_at(F.lit(values.tolist()), slice_no + 1)


def plan_shards(sized: DataFrame, shards: int, slices_per_shard: int = 64,
                rows_per_slice: int = 2_000_000, samples_per_range: int = 8) -> ShardPlan:
    """Choose the slices and their shards for rows of (text_key, row_key, size).

    The driver holds only the sample and one number per slice; both are set by the arguments,
    and ``rows_per_slice`` keeps a slice small enough to be numbered by one task.
    """
    total, rows = sized.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count(F.lit(1))).first()
    ranges = int(max(shards * slices_per_shard, rows // rows_per_slice, 1))
    chance = F.col("size") * F.lit(ranges * samples_per_range / max(total, 1))
    draw = F.pmod(F.xxhash64("row_key", "text_key"), F.lit(1 << 30)) / float(1 << 30)
    drawn = sized.filter(draw < chance).select("text_key").toPandas()["text_key"].to_numpy(np.int64)
    bounds = _boundaries(np.sort(drawn), ranges)

    n = len(bounds) + 1
    whole = Slices(bounds, np.ones(n, np.int64), np.zeros(n, bool), np.arange(n))
    sizes, _ = _slice_totals(sized, whole)
    pieces = np.maximum(np.ceil(sizes / max(total / ranges, 1)).astype(np.int64), 1)
    pieces[sizes <= 2 * total / ranges] = 1
    single = np.zeros(n, bool)
    single[1:-1] = np.diff(bounds) == 1
    slices = Slices(bounds, pieces, single, np.cumsum(pieces) - pieces)

    together = single & (sizes <= total / shards)
    sizes, counts = _slice_totals(sized, slices)
    unit = np.where(np.repeat(together, pieces), np.repeat(slices.first, pieces), np.arange(len(sizes)))
    shard = _fill(np.bincount(unit, sizes, len(sizes)), shards)[unit]
    offset = np.zeros(len(sizes), np.int64)
    for s in range(shards):
        own = shard == s
        offset[own] = np.cumsum(counts[own]) - counts[own]
    return ShardPlan(slices, shard, offset)


def _slice_totals(sized: DataFrame, slices: Slices) -> tuple[np.ndarray, np.ndarray]:
    found = (sized.groupBy(slices.number(F.col("text_key"), F.col("row_key")).alias("slice"))
             .agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("n")).toPandas())
    sizes, counts = np.zeros((2, int(slices.pieces.sum())), np.int64)
    sizes[found["slice"]], counts[found["slice"]] = found["size"], found["n"]
    return sizes, counts


def _sized(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    text_key, row_key = _keys(id_col, text_col)
    return docs.select(
        F.col(id_col).alias("doc_id"), text_key.alias("text_key"), row_key.alias("row_key"),
        (F.coalesce(F.octet_length(text_col), F.lit(0)) + ROW_OVERHEAD).cast("long").alias("size"),
        F.coalesce(F.crc32(F.col(text_col)), F.lit(0)).cast("long").alias("text_crc32"))


def assign_shards(docs: DataFrame, shards: int = 40, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """Shard and slot of every document.

    Returns doc_id, size (UTF-8 bytes plus 16), text_crc32, shard and slot, which counts a
    shard's documents from 0 without gaps.  A null text has no bytes and checksum 0.  Repeated
    rows each get a slot.  Other columns of ``docs`` are not read.
    """
    sized = settle(_sized(docs, id_col, text_col), "document-sizes")
    plan = plan_shards(sized, shards)
    in_slice = Window.partitionBy("slice").orderBy("text_key", "doc_id", "size", "text_crc32")
    return (sized.withColumn("slice", plan.slices.number(F.col("text_key"), F.col("row_key")))
            .withColumn("place", F.row_number().over(in_slice) - 1)
            .select("doc_id", "size", "text_crc32",
                    plan.lookup(F.col("slice"), plan.shard).cast("int").alias("shard"),
                    (plan.lookup(F.col("slice"), plan.offset) + F.col("place")).cast("long").alias("slot")))


def with_shard(docs: DataFrame, shards: int = 40, id_col: str = "doc_id",
               text_col: str = "text") -> DataFrame:
    """``docs`` with a column ``shard`` (replacing one of that name), without moving any text."""
    sized = settle(_sized(docs, id_col, text_col), "document-sizes")
    plan = plan_shards(sized, shards)
    return docs.withColumn("shard", plan.lookup(
        plan.slices.number(*_keys(id_col, text_col)), plan.shard).cast("int"))


def shard_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 40 shards of near-equal bytes."""
    placed = assign_shards(table(spark, root, "documents"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
