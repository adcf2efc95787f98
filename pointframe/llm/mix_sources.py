"""Mixing sources to target weights by the cube method.

A source whose target is r times its size takes every document floor(r) times, and once more with
probability r - floor(r).  Drawing those extra copies independently would miss the target by
chance.  The cube method instead moves all probabilities of a block together, in directions that
leave the expected number of words and of documents unchanged, until they reach 0 or 1.  At most
two documents per block stay undecided; they are gathered into new blocks, and so on, until one
block per source is left.  There the last few documents are settled together, by the choice that
comes nearest to the target.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pointframe.llm.storage import settle, table

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (3, 1, 2)
BLOCK = 1024     # documents whose probabilities move together
LANDING = 12     # documents of a source's last block that are settled at once
_UNIT = "source_no int, doc_id long, size long, n long, p double"


def word_count(text: str) -> Column:
    """Number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def targets(sizes: list[int], weights: list[float], share: float, most: float) -> list[float]:
    """Words to take from each source: ``share`` of all words dealt by weight, at most ``most``
    times a source's size; what is above that goes to the others by weight."""
    caps = [most * s for s in sizes]
    left, free, out = share * sum(sizes), set(range(len(sizes))), [0.0] * len(sizes)
    while free:
        level = left / sum(weights[i] for i in free)
        full = {i for i in free if level * weights[i] >= caps[i]}
        for i in full or free:
            out[i] = caps[i] if full else level * weights[i]
        if not full:
            break
        left = max(left - sum(caps[i] for i in full), 0.0)
        free -= full
    return out


def balance(p: np.ndarray, sizes: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Move the probabilities ``p`` to 0 or 1, all but two of them at most."""
    p, sizes, luck = p.astype(float).tolist(), sizes.astype(float).tolist(), rng.random(len(p)).tolist()
    active: list[int] = []
    waiting = iter([i for i, x in enumerate(p) if 0 < x < 1])
    while True:
        while len(active) < 3 and (i := next(waiting, None)) is not None:
            active.append(i)
        if len(active) < 3:
            return np.array(p)
        a, b, c = (sizes[i] for i in active)
        move = (b - c, c - a, a - b) if not a == b == c else (1.0, -1.0, 0.0)
        pairs = [(p[i], u) for i, u in zip(active, move) if u]
        up = min((1 - x) / u if u > 0 else x / -u for x, u in pairs)
        down = min(x / u if u > 0 else (1 - x) / -u for x, u in pairs)
        step = up if luck.pop() * (up + down) < down else -down
        for i, u in zip(active, move):
            x = p[i] + step * u
            p[i] = 0.0 if x < 1e-9 else 1.0 if x > 1 - 1e-9 else x
        active = [i for i in active if 0 < p[i] < 1]


def land(p: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Settle a few probabilities at once: the choice that comes nearest to the expected words,
    and among equals to the expected number of documents."""
    open_ = np.flatnonzero((p > 0) & (p < 1))
    chosen = (np.arange(1 << len(open_))[:, None] >> np.arange(len(open_))) & 1
    words = np.abs(chosen @ sizes[open_] - p[open_] @ sizes[open_]) / max(sizes.sum(), 1)
    rows = np.abs(chosen.sum(axis=1) - p[open_].sum()) / max(len(p), 1)
    out = p.copy()
    out[open_] = chosen[np.argmin(words + rows / 100)]
    return out


def _flight(last: bool):
    def fly(key: tuple, block: pd.DataFrame) -> pd.DataFrame:
        rng = np.random.default_rng([int(k) for k in key])
        block = block.sort_values(["size", "doc_id", "n"], kind="stable")
        p, words = block["p"].to_numpy(float).copy(), (block["size"] * block["n"]).to_numpy(float)
        order = rng.permutation(len(p))
        if last:  # some documents of every length are kept for the landing
            order = order[~np.isin(order, np.linspace(0, len(p) - 1, LANDING).astype(int))]
        p[order] = balance(p[order], words[order], rng)
        return block.assign(p=land(p, words) if last else p)[["source_no", "doc_id", "size", "n", "p"]]

    return fly


def choose_extra(units: DataFrame) -> DataFrame:
    """Settle every unit's probability ``p`` at 0 or 1, balanced per source.

    ``units`` has source_no, doc_id, size, n (equal rows that are decided together) and p.
    """
    done, level = [], 0
    while True:
        most = units.groupBy("source_no").count().agg(F.max("count")).first()[0] or 0
        last = most <= BLOCK
        spread = F.pmod(F.xxhash64(F.lit(level), "doc_id", "size"), F.lit(-(-most // BLOCK) or 1)).cast("int")
        flown = settle(units.withColumn("block", spread).groupBy("source_no", "block")
                       .applyInPandas(_flight(last), _UNIT), "balanced-units")
        done.append(flown.filter("p in (0, 1)"))
        if last:
            return reduce(DataFrame.unionByName, done)
        units, level = flown.filter("p not in (0, 1)"), level + 1


def mix(docs: DataFrame, share: float = 1.5, most: float = 2.0, weights: tuple[float, ...] = WEIGHTS,
        id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """How often the mix takes each document.

    Sources in code-point order, null last, weigh ``weights`` in turn.  Returns one row per input
    row: doc_id, source, size (words), source_size, target (both of its source) and copies.
    Rows equal in id, source and size are decided together.  A null or empty text has no words;
    a source without words takes nothing.  One row per source passes through the driver.
    """
    sized = settle(docs.select(F.col(id_col).cast("long").alias("doc_id"),
                               F.col(source_col).cast("string").alias("source"),
                               word_count(text_col).alias("size")), "word-counts")
    spark = docs.sparkSession
    sums = {r.source: r["words"] for r in sized.groupBy("source").agg(F.sum("size").alias("words")).collect()}
    names = sorted((s for s in sums if s is not None)) + [None] * (None in sums)
    sizes = [sums[s] for s in names]
    goal = targets(sizes, [weights[i % len(weights)] for i in range(len(names))], share, most)
    recipe = spark.createDataFrame(
        [(s, i, size, g, g / size if size else 0.0) for i, (s, size, g) in enumerate(zip(names, sizes, goal))],
        "name string, source_no int, source_size long, target double, ratio double")
    rows = (sized.join(recipe, F.col("source").eqNullSafe(F.col("name")))
            .withColumn("whole", F.floor("ratio")))
    units = (rows.groupBy("source_no", "doc_id", "size")
             .agg(F.count(F.lit(1)).alias("n"), F.first(F.col("ratio") - F.col("whole")).alias("p")))
    extra = choose_extra(units).select(
        F.col("source_no").alias("s"), F.col("doc_id").alias("d"), F.col("size").alias("z"), "p")
    same = (F.col("source_no") == F.col("s")) & F.col("doc_id").eqNullSafe(F.col("d")) & (F.col("size") == F.col("z"))
    return (rows.join(extra, same)
            .select("doc_id", "source", "size", "source_size", "target",
                    (F.col("whole") + F.col("p")).cast("int").alias("copies")))


def mixed(docs: DataFrame) -> DataFrame:
    """The mix itself: every document as often as the mix takes it, in its own columns.

    A null source is a source like any other, and rows without an id are mixed too.  A text that is null or
    has no words is treated as in :func:`mix`.
    """
    copies = (mix(docs).select(F.col("doc_id").alias("_id"), F.col("source").alias("_source"),
                               F.col("size").alias("_size"), F.col("copies").alias("_copies")).distinct())
    same = (F.col("doc_id").eqNullSafe(F.col("_id")) & F.col("source").eqNullSafe(F.col("_source"))
            & (word_count("text") == F.col("_size")))
    return (docs.join(copies.filter("_copies > 0"), same)
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies")))
            .select(*(F.col(f"`{c}`") for c in docs.columns)))


def mix_documents(spark: SparkSession, root: str) -> DataFrame:
    """Words taken from every document by a mix of one and a half times all words."""
    return mix(table(spark, root, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
