"""Export of stored measurements as line-protocol text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import session as sess
from ..functions.times import UNIT_NANOS
from ..operators import encode
from ..operators.encode import write_lines
from ..sources import tables as tb
from ..sources.tables import SENSOR_FIELDS, SENSOR_TAGS


def sensor_lines(df: DataFrame, precision: str = "ns") -> DataFrame:
    """Canonical lines of stored sensor rows; rows without a non-null field give none."""
    if precision not in UNIT_NANOS:
        raise ValueError(f"unsupported precision {precision!r}")
    lines = encode.wide_lines(df, "sensor", SENSOR_TAGS, SENSOR_FIELDS, UNIT_NANOS[precision])
    return lines.select("line").filter(F.col("line").isNotNull())


def export_sensor_lines(spark: SparkSession, root: str, precision: str = "ns", out_dir: str | None = None) -> DataFrame:
    """Export the stored sensor measurement as gzip-compressed line-protocol files.

    Returns the exported lines as read back from the files.
    """
    out_dir = out_dir or sess.run_dir(spark, root, f"sensor-lines-{precision}")
    write_lines(sensor_lines(tb.sensor(spark, root), precision), out_dir)
    return spark.read.option("lineSep", "\n").text(out_dir).select(F.col("value").alias("line"))

