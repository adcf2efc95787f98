"""Bringing an older copy of a measurement up to date by sending only what differs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.times import utc_date
from .rollup import read_back, write_by_day


def changed_points(copy: DataFrame, current: DataFrame, keys: Sequence[str], fields: Sequence[str]) -> DataFrame:
    """Points of ``current`` that ``copy`` lacks or holds with another value, with all current values.

    Both have one row per point (``keys``, null equal to null).  ``change`` is 'new' or 'changed' and
    ``changed_fields`` names the fields that differ; null equals null and NaN equals NaN.
    """
    values, none = F.struct(*fields), F.lit(None)
    kind = current.select(values.alias("v")).schema["v"].dataType
    both = (copy.select(*keys, values.alias("old"), none.cast(kind).alias("new"))
            .unionByName(current.select(*keys, none.cast(kind).alias("old"), values.alias("new"))))
    differing = [F.when(~F.col(f"old.{f}").eqNullSafe(F.col(f"new.{f}")), F.lit(f)) for f in sorted(fields)]
    return (both.groupBy(*keys).agg(F.any_value("old", F.lit(True)).alias("old"), F.any_value("new", F.lit(True)).alias("new"))
            .withColumn("changed_fields", F.array_compact(F.array(*differing)))
            .filter(F.col("new").isNotNull() & (F.col("old").isNull() | (F.size("changed_fields") > 0)))
            .select(*keys, F.when(F.col("old").isNull(), "new").otherwise("changed").alias("change"), "changed_fields",
                    *[F.col(f"new.{f}").alias(f) for f in fields]))


def put_changes(spark: SparkSession, path: str, schema: T.StructType, changes: DataFrame, keys: Sequence[str]) -> None:
    """Put changed points into a copy stored by UTC date; days without changes stay untouched files."""
    days = [r[0] for r in changes.select(utc_date(F.col("time_ns")).cast("string")).distinct().collect()]
    if not days:
        return
    held = read_back(spark, path, schema, "date in ({})".format(", ".join(f"'{day}'" for day in days))).alias("held")
    sent = changes.select(*schema.names).alias("sent")
    same = F.lit(True)
    for key in keys:
        same = same & F.col(f"held.{key}").eqNullSafe(F.col(f"sent.{key}"))
    # the new days are complete before any old file is replaced
    write_by_day(held.join(sent, same, "left_anti").unionByName(sent).checkpoint(eager=True), path)
