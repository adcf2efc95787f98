"""Continuous newest reading per series, late rows included, upserted into a table."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

BUCKETS = 64


def _series_bucket(tags: Sequence[str], buckets: int):
    return F.pmod(F.xxhash64(F.to_json(F.struct(*tags))), F.lit(buckets)).cast("int")


def start_latest(rows: DataFrame, table: str, checkpoint: str, tags: Sequence[str], fields: Sequence[str],
                 position: Sequence[str] = ("batch_no", "line_no"), time_col: str = "time_ns",
                 available_now: bool = True, buckets: int = BUCKETS) -> StreamingQuery:
    """Keep one row per series in ``table``: the newest by time, then write position, then
    field values (greatest first, nulls last).

    A streaming aggregation holds the current newest row per series (its state grows with
    the number of series, not with time, so no watermark is needed and no late row is
    dropped).  Each micro-batch's changed series are upserted: the table is partitioned by a
    hash bucket of the series, and only touched buckets are rewritten.  Replaying a
    micro-batch after a failure rewrites the same rows, so the result is exactly-once.
    """
    order = F.struct(F.col(time_col), *[F.col(p) for p in position], *[F.col(f) for f in fields])
    newest = rows.groupBy(*tags).agg(F.max(order).alias("_best"))
    flat = newest.select(*tags, F.col(f"_best.{time_col}").alias(time_col),
                         *[F.col(f"_best.{f}").alias(f) for f in fields],
                         *[F.col(f"_best.{p}").alias(p) for p in position])

    def upsert(changed: DataFrame, epoch_id: int) -> None:
        spark = changed.sparkSession
        changed = changed.withColumn("bucket", _series_bucket(tags, buckets)).checkpoint(eager=True)
        touched = [r.bucket for r in changed.select("bucket").distinct().collect()]
        if not touched:
            return
        if _exists(spark, table):
            current = spark.read.parquet(table).filter(F.col("bucket").isin(touched))
            merged = _replace(current, changed, tags)
        else:
            merged = changed
        merged = merged.checkpoint(eager=True)
        (merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("bucket").parquet(table))

    writer = (flat.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(upsert))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def _replace(current: DataFrame, changed: DataFrame, tags: Sequence[str]) -> DataFrame:
    """Rows of ``current`` whose series did not change, plus the changed rows."""
    key = F.to_json(F.struct(*tags))
    keys = changed.select(key.alias("_k"))
    kept = current.withColumn("_k", key).join(keys, "_k", "left_anti").drop("_k")
    return kept.unionByName(changed)


def read_latest(spark: SparkSession, table: str, tags: Sequence[str], fields: Sequence[str],
                time_col: str = "time_ns") -> DataFrame:
    return spark.read.parquet(table).select(*tags, time_col, *fields)
