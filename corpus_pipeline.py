"""From raw documents to training shards.

Five stages, each over everything its predecessor kept: documents without a recognisable language
go, one document of every near-duplicate group stays, documents that repeat benchmark items go,
sources are mixed to their target weights, and the mix is put into shards of near-equal size.
Every stage is written as Parquet and read again, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pointframe.llm import benchmark_leaks, language, mix_sources, shard_by_size, similar_sets
from pointframe.llm.storage import settle, table


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents whose language can be told; null texts and texts without letters go."""
    return language.with_language(docs)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The document with the smallest id of every near-duplicate group; documents without words or id stay."""
    return similar_sets.without_near_copies(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that repeat no item of the table ``benchmark``."""
    return benchmark_leaks.without_leaks(docs, table(spark, root, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Every document as often as the mix of sources takes it: not at all, once or twice."""
    return mix_sources.mixed(docs)


def put_into_shards(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents with the column ``shard``, shards being of near-equal bytes."""
    return shard_by_size.with_shard(docs)


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_similar),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", mix_to_weights),
    ("shards", put_into_shards),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents in the folder ``root``; adds the column ``shard``."""
    docs = table(spark, root, "documents")
    for name, stage in STAGES:
        docs = settle(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
