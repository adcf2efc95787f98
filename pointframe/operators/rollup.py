"""Downsampling: time-bucketed aggregates, their write-back as a new measurement, and the
fold of repeated writes of a point into one row."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.times import NS_PER_DAY, bucket_start, utc_date


def recent(df: DataFrame, now_ns: int, look_back_ns: int, time_col: str = "time_ns") -> DataFrame:
    """Rows with time at or after ``now - look_back``; no upper bound."""
    return df.filter(F.col(time_col) >= F.lit(int(now_ns) - int(look_back_ns)))


def downsample(df: DataFrame, width_ns: int, aggs: Sequence[Column], by: Sequence[str] = (),
               time_col: str = "time_ns", out: str = "window_start_ns") -> DataFrame:
    """One row per (bucket, *by) holding a row, with ``aggs`` over its rows.

    Buckets are epoch aligned and half-open.  The aggregation is partial per task before the
    shuffle, so a hot key costs one row per task and bucket, not all its rows.
    """
    return (df.withColumn(out, bucket_start(F.col(time_col), width_ns))
            .groupBy(out, *by).agg(*aggs))


def mean_by_time(df: DataFrame, value: str, width_ns: int, limit: int | None,
                 time_col: str = "time_ns") -> DataFrame:
    """Mean per interval, empty intervals left out, newest first, optionally the latest N."""
    out = (downsample(df, width_ns, [F.avg(value).alias("mean")], time_col=time_col, out=time_col)
           .filter(F.col("mean").isNotNull())
           .orderBy(F.col(time_col).desc()))
    return out.limit(limit) if limit is not None else out


def rollup_points(buckets: DataFrame, fields: Sequence[str], bucket_col: str = "window_start_ns") -> DataFrame:
    """Bucket rows as points: the bucket start becomes the time and is no longer a field.

    A null field is simply not written; a bucket with every field null gives no point.
    """
    keep = F.lit(False)
    for f in fields:
        keep = keep | F.col(f).isNotNull()
    return buckets.filter(keep).select(F.col(bucket_col).alias("time_ns"), *fields)


def write_by_day(df: DataFrame, path: str, time_col: str = "time_ns") -> None:
    """Write ``df`` partitioned by UTC date, replacing only the days present in ``df``.

    Dynamic partition overwrite makes the job safe to re-run: whole days are replaced,
    never appended twice.  Rows are rebalanced on date: each task writes few day folders,
    and AQE splits a busy day across tasks rather than leaving it in one task.
    """
    (df.withColumn("date", utc_date(F.col(time_col)))
     .hint("rebalance", "date")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("date").parquet(path))


def read_back(spark: SparkSession, path: str, schema: T.StructType, condition: str = "true") -> DataFrame:
    """What a job has written to ``path``; nothing where it had no rows to write.

    The schema is given, since a folder without files has none.  ``condition`` may use the
    partition columns.
    """
    known = {f.name for f in schema}
    parts = [T.StructField(c, T.StringType()) for c in ("date", "load") if c not in known]
    return spark.read.schema(T.StructType([*schema.fields, *parts])).parquet(path).filter(condition).select(*schema.names)


def merge_points(df: DataFrame, keys: Sequence[str], fields: Sequence[str],
                 position: Sequence[str] = ("batch_no", "line_no")) -> DataFrame:
    """Fold repeated writes of a point (``keys``, null equal to null) into one row.

    Each field takes its non-null value from the latest-positioned row that has one; at the
    same position the greatest value wins.  ``writes`` counts the point's rows.  Every
    aggregate is a max over a struct, so it combines map-side and a hot point is cheap.
    """
    pos = [F.col(p) for p in position]
    aggs = [F.max(F.when(F.col(f).isNotNull(), F.struct(*pos, F.col(f).alias("v"))))["v"].alias(f)
            for f in fields]
    return df.groupBy(*keys).agg(*aggs, F.count(F.lit(1)).alias("writes"))


def series_summaries(df: DataFrame, tags: Sequence[str], time_col: str = "time_ns", log_size: int = 14) -> DataFrame:
    """One summary of the distinct series (tag tuples, null equal to null) per UTC day.

    A summary is a sketch of at most 2**log_size registers, whatever the number of series; its counts
    are off by 1 % or so.  Summaries merge, so several days can be counted without their rows.
    """
    series = F.to_json(F.struct(*tags))
    return (df.groupBy(bucket_start(F.col(time_col), NS_PER_DAY).alias("time_ns"))
            .agg(F.hll_sketch_agg(series, F.lit(log_size)).alias("series")))


def series_counts(summaries: DataFrame, days: int) -> DataFrame:
    """Estimated distinct series in the span of ``days`` days ending with each summarised day."""
    ends = F.transform(F.sequence(F.lit(0), F.lit(days - 1)), lambda n: F.date_add(utc_date(F.col("time_ns")), n))
    held = summaries.select(utc_date(F.col("time_ns")).alias("day"))
    return (summaries.select("series", F.explode(ends).alias("day")).groupBy("day")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("series")).cast("double").alias("series_estimate"))
            .join(held, "day", "left_semi"))
