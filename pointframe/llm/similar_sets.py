"""Documents whose sets of word shingles are similar, by PartEnum signatures.

Sets are put into size bands.  For each of a band's signatures the shingle domain is partitioned
anew, one part is picked, and the signature is made of exactly those shingles of the set that fall
into it.  Two sets share a signature where all their differences lie outside the part, and parts
are so small that similar sets share a good third of them.

Shared signatures only decide which sets are compared.  Sets that share several with the most
typical set among them form a cluster; within a cluster every pair is judged exactly, in tasks of
bounded size that return links enough to connect what belongs together, not all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pointframe.llm.components import components
from pointframe.llm.storage import settle, table
from pointframe.llm.tokens import mix, shingles, word_hashes

WORDS, PERCENT = 5, 75     # words in a shingle; least share of common shingles, in percent
BAND = 3                   # largest set of a band over its smallest
SIGNATURES = 48            # per band; at 75 % chances to share fewer than SHARED are below 1e-6
SHARED = 3
BLOCK_SETS, BLOCK_SHINGLES = 1024, 4_000_000
_TURNS = np.random.default_rng(7).integers(0, 1 << 63, SIGNATURES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _band_signatures(features: np.ndarray, low: int) -> np.ndarray:
    """Signatures of a set in the band that starts at ``low`` shingles; empty parts give none."""
    inside = features * _TURNS[:, None] <= np.uint64((1 << 64) // low - (low == 1))
    made = (mix(features) * inside).sum(axis=1, dtype=np.uint64)
    return mix(made + _TURNS * np.uint64(low))[inside.any(axis=1)]


def signatures(features: np.ndarray) -> np.ndarray:
    """All signatures of a set: those of its band and, if a similar set can be in it, the band below."""
    low = 1
    while low * BAND <= len(features):
        low *= BAND
    found = _band_signatures(features, low)
    if low > 1 and len(features) * PERCENT <= low * 100:
        found = np.concatenate([found, _band_signatures(features, low // BAND)])
    return np.unique(found)


def _set_key(features: np.ndarray) -> int:
    return int(mix(mix(features).sum(dtype=np.uint64)[None] + np.uint64(len(features)))[0].astype(np.int64))


def _sets(texts: pa.Array) -> Iterator[np.ndarray]:
    words, at = word_hashes(texts)
    for i in range(len(at) - 1):
        yield np.unique(shingles(words[at[i]:at[i + 1]], WORDS))


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, keys, found = [], [], []
        for features in _sets(batch["text"]):
            sizes.append(len(features))
            keys.append(_set_key(features))
            found.append(signatures(features).view(np.int64) if len(features) else np.empty(0, np.int64))
        ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
        marks = pa.ListArray.from_arrays(ends, np.concatenate([np.empty(0, np.int64), *found]))
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(keys, pa.int64()), marks],
            ["doc_id", "n_shingles", "set_key", "marks"])


def linked_groups(sets: list[np.ndarray]) -> np.ndarray:
    """Number of the first set that each set is connected with by links of similar sets."""
    sizes = np.array([len(s) for s in sets])
    _, key = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(key, kind="stable")
    holders, ends = owner[order], np.cumsum(np.bincount(key))
    begins, own = ends - np.bincount(key), np.split(key, np.cumsum(sizes)[:-1])
    group = np.full(len(sets), -1)
    for first in range(len(sets)):
        if group[first] >= 0:
            continue
        group[first], waiting = first, [first]
        while waiting and (group < 0).any():
            a = waiting.pop()
            met = np.concatenate([holders[begins[k]:ends[k]] for k in own[a]])
            common = np.bincount(met, minlength=len(sets))
            near = np.flatnonzero((group < 0) & (100 * common >= PERCENT * (sizes + sizes[a] - common)))
            group[near] = first
            waiting.extend(near.tolist())
    return group


def _link_block(block: pd.DataFrame) -> pd.DataFrame:
    sets, keys = [], []
    wanted = dict.fromkeys(block["set_key"])
    for features in _sets(pa.array(block["text"], pa.large_string())):
        key = _set_key(features)
        if wanted.pop(key, 0) is None:  # each set once, whatever texts share its id
            sets.append(features)
            keys.append(key)
    if not sets:
        return pd.DataFrame({"a": [], "b": []}, dtype="int64")
    keys = np.array(keys)
    return pd.DataFrame({"a": keys, "b": keys[linked_groups(sets)]})


def _clusters(sets: DataFrame) -> DataFrame:
    """Cluster of every set that shares signatures with another: (set_key, cluster)."""
    marks = sets.select("set_key", F.explode("marks").alias("mark"))
    shared = settle(marks.withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("mark"))).filter("n > 1"),
                    "shared-signatures")
    typical = shared.groupBy("set_key").agg(F.sum("n").alias("typical"))
    ranked = Window.partitionBy("mark").orderBy(F.desc("typical"), "set_key")
    pairs = (shared.join(typical, "set_key")
             .select("set_key", F.first("set_key").over(ranked).alias("top"), F.lag("set_key").over(ranked).alias("next"))
             .select("set_key", F.explode(F.array_distinct(F.array("top", "next"))).alias("other"))
             .filter("other <> set_key"))
    strong = pairs.groupBy("set_key", "other").count().filter(F.col("count") >= SHARED)
    return components(strong.select("set_key", "other")).select(
        F.col("node").alias("set_key"), F.col("component").alias("cluster"))


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Documents linked by similar sets of 5-word shingles: doc_id, n_shingles and component_id.

    Two documents are linked where at least 75 % of their distinct shingles are common.  A text of
    fewer than five words has one shingle, its whole sequence; one without words, or null, has none
    and is linked with nothing.  component_id is the smallest id that links lead to.  Repeated rows
    are returned as often as given.  Other columns are not read.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    described = settle(texts.mapInArrow(
        _describe, "doc_id long, n_shingles long, set_key long, marks array<long>"), "shingle-signatures")
    sets = (described.filter("n_shingles > 0").groupBy("set_key", "n_shingles")
            .agg(F.min("doc_id").alias("doc_id"), F.first("marks").alias("marks")))
    sets = settle(sets, "distinct-sets")

    clustered = settle(_clusters(sets).join(sets.drop("marks"), "set_key"), "set-clusters")
    blocks = (clustered.groupBy("cluster").agg(F.greatest(
        F.ceil(F.count(F.lit(1)) / BLOCK_SETS), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES)).alias("blocks")))
    own = F.pmod(F.xxhash64("set_key"), F.col("blocks"))
    tasks = (clustered.join(blocks, "cluster")
             .select("doc_id", "set_key", "cluster", own.alias("own"),
                     F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other"))
             .select("doc_id", "set_key", "cluster", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")))
    # tasks grow with the corpus, so they are never broadcast
    links = (texts.join(tasks.hint("merge"), "doc_id").groupBy("cluster", "i", "j")
             .applyInPandas(_link_block, "a long, b long"))

    groups = components(links)
    joined = groups.join(sets.select(F.col("set_key").alias("node"), "doc_id"), "node")
    first = joined.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    labels = (sets.select(F.col("set_key").alias("node"), "doc_id").join(groups, "node", "left")
              .join(first, "component", "left")
              .select(F.col("node").alias("set_key"), F.coalesce("component_id", "doc_id").alias("component_id")))
    return (described.drop("marks").join(labels, "set_key", "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")))


def link_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near-duplicate documents in the whole corpus."""
    return similar_documents(table(spark, root, "documents"))


def without_near_copies(docs: DataFrame) -> DataFrame:
    """One document of each near-duplicate group, that with the smallest id, in its own columns.

    Of repeated rows with that id one is kept; documents without words or without an id all stay.
    """
    kept = similar_documents(docs).filter("doc_id = component_id or doc_id is null").select(F.col("doc_id").alias("_id")).distinct()
    once = docs.filter("doc_id is not null").join(kept, F.col("doc_id") == F.col("_id"), "left_semi").dropDuplicates(["doc_id"])
    return once.unionByName(docs.filter("doc_id is null"))
