"""Near-duplicate documents by SimHash fingerprints, found on a ring of segments.

A fingerprint's 64 bits lie on a ring of five segments.  Where two fingerprints differ in at most two
bits, some segment starts a chain round the ring whose differences never exceed their share of the two
bits: none in its first two segments, at most one in its first three or four.  So only fingerprints
that agree in two neighbouring segments are brought together, and a pair has to keep the budgets of
the longer chains before all bits are compared.

Where very many fingerprints agree in two segments, they are not compared pair by pair.  Two
fingerprints differ in at most two bits exactly if some value lies within one bit of both, and no value
has more than 65 such neighbours; grouping by that value finds the same links at a bounded cost each.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pointframe.llm.components import components
from pointframe.llm.storage import settle, table
from pointframe.llm.tokens import slices

WORDS, SEED = 3, 42
BITS, DISTANCE = 64, 2
SEGMENTS = 2 * DISTANCE + 1
CROWD = 64                 # fingerprints that agree in two segments and are still compared one by one
HOT_SHARE = 1000           # fingerprints held by more than 1/1000 of all documents: at most 1000
_RUN = 1 << 16             # shingles hashed at once


def fingerprint(text: bytes) -> int:
    """SimHash of all 3-word shingles, repeats included, as a signed 64-bit number; 0 without words."""
    words = text.lower().split()
    size = min(WORDS, len(words))
    total, ones = len(words) - size + 1, np.zeros(BITS, np.int64)
    if not words:
        return 0
    for begin in range(0, total, _RUN):
        part = words[begin:begin + _RUN + size - 1]
        joined = map(b" ".join, zip(*[part[i:] for i in range(size)]))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, joined, repeat(SEED)), "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<i8")[0])


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches):
        marks = [fingerprint((text or "").encode()) for text in part["text"].to_pylist()]
        yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(marks, pa.int64())], ["doc_id", "mark"])


def _chain(start: int, length: int) -> int:
    """Bits of the chain of ``length`` segments from segment ``start`` on, as a signed number."""
    edges = [BITS * i // SEGMENTS for i in range(SEGMENTS + 1)]
    bits = sum((1 << edges[i + 1]) - (1 << edges[i]) for i in ((start + k) % SEGMENTS for k in range(length)))
    return bits - (1 << BITS) if bits >> (BITS - 1) else bits


def _within_budgets(differing: Column, start: Column) -> Column:
    """Whether every chain from ``start`` keeps to its share of the allowed distance."""
    fits = F.lit(True)
    for length in range(SEGMENTS // DISTANCE + 1, SEGMENTS + 1):
        chains = F.array(*[F.lit(_chain(i, length)).cast("long") for i in range(SEGMENTS)])
        fits &= F.bit_count(differing.bitwiseAND(chains[start])) <= DISTANCE * length // SEGMENTS
    return fits


def fingerprint_links(marks: DataFrame) -> DataFrame:
    """Links (a, b) that connect all distinct values of column ``mark`` at most two bits apart."""
    leads = F.array(*[F.struct(F.lit(i).alias("start"), F.col("mark").bitwiseAND(
        F.lit(_chain(i, SEGMENTS // DISTANCE)).cast("long")).alias("lead")) for i in range(SEGMENTS)])
    chains = marks.select("mark", F.inline(leads))
    shared = chains.groupBy("start", "lead").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    met = settle(chains.join(shared, ["start", "lead"]), "fingerprint-chains")

    few = met.filter(F.col("n") <= CROWD)
    pairs = (few.withColumnRenamed("mark", "a").join(few.select("start", "lead", F.col("mark").alias("b")), ["start", "lead"])
             .filter("a < b").filter(_within_budgets(F.col("a").bitwiseXOR(F.col("b")), F.col("start"))).select("a", "b"))

    flips = F.array(*[F.lit(v).cast("long") for v in [0, *(1 << i for i in range(BITS - 1)), -(1 << BITS - 1)]])
    near = (met.filter(F.col("n") > CROWD).select("mark").distinct()
            .select("mark", F.explode(flips).alias("flip"))
            .groupBy(F.col("mark").bitwiseXOR(F.col("flip")).alias("between")).agg(F.collect_list("mark").alias("marks"))
            .select(F.explode("marks").alias("a"), F.array_min("marks").alias("b")).filter("a <> b"))
    return pairs.unionByName(near)


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Documents grouped by fingerprints at most two bits apart: doc_id, mark and component_id.

    ``mark`` is the fingerprint as a signed number.  Texts that are null, empty or blank have the
    fingerprint 0 and are linked like any other.  component_id is the smallest id that links lead to;
    rows without an id take part, but name no group.  Repeated rows are returned as often as given.
    Other columns are not read.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    marked = settle(texts.mapInArrow(_fingerprints, "doc_id long, mark long"), "fingerprints")
    marks = settle(marked.groupBy("mark").agg(F.min("doc_id").alias("doc_id"), F.count(F.lit(1)).alias("held")), "distinct-fingerprints")

    groups = components(fingerprint_links(marks)).select(F.col("node").alias("mark"), "component")
    first = marks.join(groups, "mark").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    labels = settle(marks.join(groups, "mark", "left").join(first, "component", "left")
                    .select("mark", "held", F.coalesce("component_id", "doc_id").alias("component_id")), "fingerprint-groups")

    # many documents may share one fingerprint: those few fingerprints go to the documents instead
    total = labels.agg(F.sum("held")).first()[0] or 0
    hot = F.col("held") > total // HOT_SHARE + 1
    often = F.broadcast(labels.filter(hot).drop("held"))
    return (marked.join(often, "mark")
            .unionByName(marked.join(often, "mark", "left_anti").join(labels.filter(~hot).drop("held"), "mark"))
            .select("doc_id", "mark", "component_id"))


def group_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents with nearly equal fingerprints in the whole corpus."""
    found = similar_documents(table(spark, root, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("mark"), 16, "0")).alias("fingerprint"), "component_id")
