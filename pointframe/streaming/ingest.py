"""Continuous line-protocol ingest: each micro-batch of raw records is handled like a batch
ingest, with the column types learned so far carried from batch to batch.

Requests must arrive whole and in request order (a landing file holds whole requests).
Micro-batch ``e`` writes its line statuses, its rejects, its accepted points and the
column types it introduced, each into partitions keyed by ``e``; a replayed micro-batch
overwrites exactly its own partitions, so a restart from the checkpoint neither loses nor
duplicates a request.  A bad request is data (rejected lines), never an exception.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..operators import parse as lp
from ..operators import store, validate as vd
from ..session import path_exists

STATUS_COLUMNS = ["batch_id", "line_number", "database", "measurement", "time_ns", "status", "error"]


def known_columns(spark: SparkSession, catalogue: DataFrame, learned_dir: str, before_epoch: int) -> DataFrame:
    """The stored catalogue plus column types learned by earlier micro-batches."""
    cols = catalogue.select("database", "measurement", "column_name", "role", "data_type")
    if path_exists(spark, learned_dir):
        # a micro-batch without new columns leaves a folder without files, which has no schema
        learned = spark.read.schema(T.StructType([*cols.schema.fields, T.StructField("epoch", T.LongType())])).parquet(learned_dir).filter(F.col("epoch") < before_epoch)
        cols = cols.unionByName(learned.select(*cols.columns))
    return cols


def process_records(spark: SparkSession, records: DataFrame, requests: DataFrame, catalogue: DataFrame,
                    out_root: str, epoch: int, write_points: bool = True) -> None:
    """Ingest one micro-batch of records (whole requests) and write its outputs for ``epoch``."""
    known = known_columns(spark, catalogue, f"{out_root}/learned_columns", epoch)
    lines = lp.record_lines(records).join(requests, "batch_id", "left")
    parsed = lp.parse(lines, F.col("precision")).checkpoint(eager=True)
    statuses = vd.line_statuses(parsed, known).checkpoint(eager=True)
    tag = F.lit(int(epoch))
    (statuses.withColumn("epoch", tag).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("epoch").parquet(f"{out_root}/statuses"))
    # This micro-batch's share of the running reject counts (requests never span batches).
    (_reject_counts(statuses.filter(F.col("status") == vd.REJECTED)).withColumn("epoch", tag)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("epoch").parquet(f"{out_root}/reject_counts"))
    accepted = statuses.filter(F.col("status") == vd.ACCEPTED)
    schema = store.evolve_schema(accepted, known)
    # Types first seen in this micro-batch (over all well-formed lines, as in batch ingest)
    # become known types for the micro-batches after it.
    columns = vd.columns_of(vd.first_lines(parsed.filter(F.col("error").isNull())))
    first = columns.groupBy(*vd.COLUMN_KEY).agg(F.min(F.struct(*vd.LINE_KEY, "kind"))["kind"].alias("kind"))
    learned = (first.join(known.select(*vd.COLUMN_KEY), vd.COLUMN_KEY, "left_anti")
               .select(*vd.COLUMN_KEY, F.when(F.col("kind") == "tag", F.lit("tag")).otherwise(F.lit("field")).alias("role"),
                       F.when(F.col("kind") == "tag", F.lit("string")).otherwise(F.col("kind")).alias("data_type"))
               .withColumn("epoch", tag))
    learned.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("epoch") \
        .parquet(f"{out_root}/learned_columns")
    if write_points:
        store.write_points(spark, accepted, schema, f"{out_root}/measurements", f"stream-{epoch}")
        rejects = statuses.filter(F.col("status") != vd.ACCEPTED).select(
            "batch_id", "source", "line_number", "status", F.col("error").alias("error_message"),
            F.col("parse_error"), F.col("line").alias("original_line"))
        (rejects.withColumn("epoch", tag).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("epoch").parquet(f"{out_root}/rejects"))


def start_ingest(records: DataFrame, requests: DataFrame, catalogue: DataFrame, out_root: str, checkpoint: str,
                 available_now: bool = True, write_points: bool = True) -> StreamingQuery:
    """Start the stream over ``records`` (a streaming frame of lp_records rows)."""
    def each(batch: DataFrame, epoch_id: int) -> None:
        process_records(batch.sparkSession, batch, requests, catalogue, out_root, epoch_id, write_points)

    writer = records.writeStream.option("checkpointLocation", checkpoint).foreachBatch(each)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_statuses(spark: SparkSession, out_root: str) -> DataFrame:
    """Line statuses of every ingested request."""
    schema = ("batch_id long, line_number long, database string, measurement string, time_ns long, status string,"
              " error string, source string, line string, epoch long")
    return spark.read.schema(schema).parquet(f"{out_root}/statuses")


def _reject_counts(rejected: DataFrame) -> DataFrame:
    kind = F.when(F.col("parse_error").isNotNull(), lp.error_kind(F.col("parse_error"))).otherwise(F.lit("type_conflict"))
    return (rejected.groupBy("source", kind.alias("kind"))
            .agg(F.count(F.lit(1)).alias("lines"), F.count_distinct("batch_id").alias("batches")))


def reject_counts(spark: SparkSession, out_root: str) -> DataFrame:
    """Running rejected-line counts per (source, kind) over everything ingested so far.

    Each micro-batch stores its own counts; a request is handled within one micro-batch, so
    lines and distinct requests add up across micro-batches.
    """
    path, schema = f"{out_root}/reject_counts", "source string, kind string, lines long, batches long"
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return (spark.read.schema(schema).parquet(path).groupBy("source", "kind")
            .agg(F.sum("lines").cast("long").alias("lines"), F.sum("batches").cast("long").alias("batches")))
