"""Continuous five-minute rollup of sensor readings per sensor id, with a watermark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.times import NS_PER_MIN, NS_PER_US, nanos_to_timestamp
from ..operators import rollup

ROLLUP_COLUMNS = ["window_start_ns", "id", "avg_hVel", "max_hAccel", "points"]


def _aggs():
    return [F.avg("hVel").alias("avg_hVel"), F.max("hAccel").alias("max_hAccel"), F.count(F.lit(1)).alias("points")]


def start_rollup(rows: DataFrame, out_dir: str, checkpoint: str, width_minutes: int = 5, delay_minutes: int = 10,
                 available_now: bool = True) -> StreamingQuery:
    """Start the windowed rollup: append-mode output of windows once the watermark closes them.

    State is bounded by the watermark (rows more than ``delay_minutes`` behind the newest
    time seen may be dropped); the checkpoint makes restarts exactly-once.
    """
    timed = rows.withColumn("time", nanos_to_timestamp(F.col("time_ns")))
    agg = (timed.withWatermark("time", f"{delay_minutes} minutes")
           .groupBy(F.window("time", f"{width_minutes} minutes"), "id").agg(*_aggs()))
    out = agg.select((F.unix_micros(F.col("window.start")) * F.lit(NS_PER_US)).alias("window_start_ns"),
                     "id", "avg_hVel", "max_hAccel", "points")
    writer = (out.writeStream.format("parquet").option("path", out_dir).option("checkpointLocation", checkpoint)
              .outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def watermark_ns(query: StreamingQuery) -> int | None:
    """The query's current event-time watermark in nanoseconds (None before any data)."""
    import datetime as dt

    progress = query.lastProgress or {}
    mark = (progress.get("eventTime") or {}).get("watermark")
    if not mark:
        return None
    t = dt.datetime.fromisoformat(mark.replace("Z", "+00:00"))
    return int((t - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)).total_seconds()) * 1_000_000_000 + \
        t.microsecond * 1_000


def flush_open_windows(rows: DataFrame, emitted: DataFrame, watermark: int | None,
                       width_minutes: int = 5) -> DataFrame:
    """Final flush at the end of a stream: the windows the watermark had not closed yet.

    Only windows ending after the final ``watermark`` can be pending, so only rows from the
    last window before it on are read (the filter reaches the scan) and aggregated once.
    """
    width = width_minutes * NS_PER_MIN
    if watermark is not None:
        rows = rows.filter(F.col("time_ns") >= F.lit(int(watermark) - width))
    buckets = rollup.downsample(rows, width, _aggs(), by=["id"])
    pending = buckets.join(emitted.select("window_start_ns", "id"), ["window_start_ns", "id"], "left_anti")
    return emitted.select(*ROLLUP_COLUMNS).unionByName(pending.select(*ROLLUP_COLUMNS))
