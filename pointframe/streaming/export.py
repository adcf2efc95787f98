"""Continuous export of stored sensor rows as line-protocol text files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ..plans.export import sensor_lines


def start_export(rows: DataFrame, out_dir: str, checkpoint: str, precision: str = "ns",
                 available_now: bool = True, compression: str = "gzip") -> StreamingQuery:
    """Start a stream writing each micro-batch's lines as compressed text files.

    The file sink records committed files in its metadata log and the checkpoint records
    consumed input, so a restart neither loses nor repeats a row.
    """
    lines = sensor_lines(rows, precision).withColumnRenamed("line", "value")
    writer = (lines.writeStream.format("text").option("path", out_dir).option("checkpointLocation", checkpoint)
              .option("compression", compression).outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
