"""Backups of stored measurements as line-protocol text, and restoring them from the text alone.

A backup folder holds ``lines`` (gzip-compressed text), ``manifest`` (lines per measurement) and
``not_carried``: rows with a tag value that reads back differently, since the format does not escape
backslashes: one at the end of the value, or before the letter n, r or t.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.numbers import is_finite
from . import encode, parse, store

AMBIGUOUS = r"\\([nrt]|\z)"


def write_backup(spark: SparkSession, tables: Mapping[str, tuple[DataFrame, list[str], list[str]]], folder: str) -> None:
    """Back up measurements given by name as (rows, tags, float fields).

    Rows without a finite value have nothing to write and are left out.
    """
    lines, left = [], []
    for name, (rows, tags, fields) in tables.items():
        finite = rows.select(*tags, *[F.when(is_finite(F.col(f)), F.col(f)).alias(f) for f in fields], "time_ns")
        written = finite.filter(reduce(lambda a, b: a | b, [F.col(f).isNotNull() for f in fields]))
        unclear = reduce(lambda a, b: a | b, [F.coalesce(F.col(t).rlike(AMBIGUOUS), F.lit(False)) for t in tags], F.lit(False))
        lines.append(encode.wide_lines(written.filter(~unclear), name, sorted(tags), sorted(fields))
                     .select(F.lit(name).alias("measurement"), "line"))
        left.append(written.filter(unclear).select(
            F.lit(name).alias("measurement"), F.create_map(*[c for t in tags for c in (F.lit(t), F.col(t))]).alias("tags"),
            F.create_map(*[c for f in fields for c in (F.lit(f), F.col(f))]).alias("fields"), "time_ns"))
    every = reduce(DataFrame.unionByName, lines)
    encode.write_lines(every.select("line"), f"{folder}/lines")
    every.groupBy("measurement").agg(F.count(F.lit(1)).alias("lines")).write.parquet(f"{folder}/manifest")
    reduce(DataFrame.unionByName, left).write.parquet(f"{folder}/not_carried")


def restore(spark: SparkSession, folder: str, root: str, database: str) -> DataFrame:
    """Store the points of a backup below ``root`` and return them: measurement, tags, fields, time_ns.

    Lines that do not parse, or a measurement with more or fewer points than the manifest counts, are
    an error, found before anything is stored.
    """
    text = spark.read.schema("value string").option("lineSep", "\n").text(f"{folder}/lines").select(
        F.col("value").alias("line"), F.lit(database).alias("database"), F.lit(0).cast("long").alias("batch_id"),
        F.monotonically_increasing_id().alias("line_number"))
    points = parse.parse(text, F.lit("ns")).checkpoint(eager=True)
    counted = spark.read.schema("measurement string, lines long").parquet(f"{folder}/manifest")
    wrong = (points.groupBy("measurement").agg(F.count(F.lit(1)).alias("restored")).join(counted, "measurement", "full_outer")
             .filter(~F.col("restored").eqNullSafe(F.col("lines"))).collect())
    if wrong:
        raise RuntimeError("backup is damaged: " + ", ".join(f"{r.measurement}: {r.restored} of {r.lines}" for r in wrong))
    kinds = spark.createDataFrame([], "database string, measurement string, column_name string, role string, data_type string")
    store.write_points(spark, points, store.evolve_schema(points, kinds), root, "restored")
    return points.select("measurement", "tags", F.transform_values("fields", lambda _, x: x["f"]).alias("fields"), "time_ns")
