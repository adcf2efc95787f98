"""Stored tables of one folder and the schemas of the plant's measurements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Tags and fields of the stored `sensor` measurement, in key order.
SENSOR_TAGS = ["id", "location", "model", "name"]
SENSOR_FIELDS = ["hAccel", "hBearing", "hVel", "vAccel", "vBearing", "vVel"]
# Write position columns of stored rows: request in arrival order, line within it.
POSITION = ["batch_no", "line_no"]


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def sensor(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "sensor_data")


def stat(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "stat_data")


def temperature(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "temperature_data")


def column_types(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "column_types")


def lp_batches(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "lp_batches")


def lp_records(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "lp_records")


def point_writes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "point_writes")
