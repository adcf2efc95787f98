"""Running aggregates over ordered sequences without gathering a sequence into one task.

A window ``partitionBy(key).orderBy(time)`` puts every row of a key in one task, and a
window with no key puts the whole table in one task.  Here each sequence is cut into
segments: rows are windowed per (key, segment), one summary row per segment carries the
aggregate of all earlier segments, and the two are combined.  A task then holds one segment.

Segments may be given, for instance as an hour of time.  Otherwise they are ranges of the whole
order, cut at splitters that Spark draws from a sample of it, so that they hold about as many rows
each, whether these spread over a month or share one instant.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_dir

_KEY = "_scan_key"
_SEG = "_scan_seg"
_VAL = "_scan_val"


def with_ranges(df: DataFrame, order: Sequence[Column], out: str = _SEG) -> DataFrame:
    """Add ``out``: the number of the range of ``order`` that a row falls into.

    Rows equal in every order column may lie in several ranges.  The rows are written once: splitters
    are drawn anew whenever a plan runs, and every use has to see the same ranges.
    """
    checkpoint_dir(df.sparkSession)
    return (df.withColumn("_scan_tie", F.monotonically_increasing_id())
            .repartitionByRange(*order, F.col("_scan_tie"))
            .withColumn(out, F.spark_partition_id()).drop("_scan_tie").checkpoint(eager=True))


def _keyed(df: DataFrame, by: Sequence[str], segment: Column, value: Column) -> DataFrame:
    key = F.struct(*[F.col(c) for c in by]) if by else F.lit(0)
    return df.withColumn(_KEY, key).withColumn(_SEG, segment).withColumn(_VAL, value)


def running(df: DataFrame, value: Column, order: Sequence[Column], by: Sequence[str],
            segment: Column | None, out: str, how: str = "max", inclusive: bool = True) -> DataFrame:
    """Add column ``out``: the running ``how`` ('max' or 'sum') of ``value`` in ``order``.

    ``by`` names the sequence keys (null keys form their own sequence), ``segment`` is a
    column that never decreases along ``order`` within a key (a time bucket, a block of
    positions) or None for ranges of near-equal size.  ``inclusive`` includes the current row; otherwise only earlier rows count.
    Null values are ignored; with no earlier value the result is null (max) or 0 (sum).
    """
    agg = {"max": F.max, "sum": F.sum}[how]
    if segment is None:
        df, segment = with_ranges(df, [*map(F.col, by), *order]), F.col(_SEG)
    keyed = _keyed(df, by, segment, value)
    frame = (Window.unboundedPreceding, Window.currentRow if inclusive else -1)
    local_w = Window.partitionBy(_KEY, _SEG).orderBy(*order).rowsBetween(*frame)
    local = keyed.withColumn("_scan_local", agg(_VAL).over(local_w))

    per_seg = keyed.groupBy(_KEY, _SEG).agg(agg(_VAL).alias("_scan_segv"))
    carry_w = Window.partitionBy(_KEY).orderBy(_SEG).rowsBetween(Window.unboundedPreceding, -1)
    carry = per_seg.select(_KEY, _SEG, agg("_scan_segv").over(carry_w).alias("_scan_carry"))

    joined = local.join(carry, [_KEY, _SEG], "left")
    if how == "max":
        result = F.greatest(F.col("_scan_local"), F.col("_scan_carry"))
    else:
        result = F.coalesce(F.col("_scan_local"), F.lit(0)) + F.coalesce(F.col("_scan_carry"), F.lit(0))
    return joined.withColumn(out, result).drop(_KEY, _SEG, _VAL, "_scan_local", "_scan_carry")


def positions(df: DataFrame, order: Sequence[Column], segment: Column | None = None, out: str = "position") -> DataFrame:
    """Add ``out``: the 1-based position of each row in the total ``order`` of the table.

    ``segment`` must never decrease along ``order`` (for instance a time bucket of the first
    order column); None takes ranges of near-equal size.  Rows equal in every order column are
    numbered in arbitrary order.
    """
    keyed = with_ranges(df, order) if segment is None else df.withColumn(_SEG, segment)
    local = keyed.withColumn("_pos_local", F.row_number().over(Window.partitionBy(_SEG).orderBy(*order)))
    counts = keyed.groupBy(_SEG).agg(F.count(F.lit(1)).alias("_pos_n"))
    carry_w = Window.orderBy(_SEG).rowsBetween(Window.unboundedPreceding, -1)
    # One row per segment: the only window here without a key runs over segment counts.
    offsets = counts.select(_SEG, F.coalesce(F.sum("_pos_n").over(carry_w), F.lit(0)).alias("_pos_off"))
    return (local.join(offsets, _SEG, "left")
            .withColumn(out, (F.col("_pos_off") + F.col("_pos_local")).cast("long"))
            .drop(_SEG, "_pos_local", "_pos_off"))
