"""Time columns: everything is integer nanoseconds since the epoch, UTC.

Spark timestamps stop at microseconds and ``/`` goes through double, so all arithmetic
here stays on integers (or exact digit strings for times beyond 64 bits).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

NS_PER_US = 1_000
NS_PER_MS = 1_000_000
NS_PER_S = 1_000_000_000
NS_PER_MIN = 60 * NS_PER_S
NS_PER_HOUR = 60 * NS_PER_MIN
NS_PER_DAY = 24 * NS_PER_HOUR

# Accepted unit spellings (case-sensitive) and their size in nanoseconds.
UNIT_NANOS = {
    "ns": 1, "nanosecond": 1,
    "us": NS_PER_US, "microsecond": NS_PER_US,
    "ms": NS_PER_MS, "millisecond": NS_PER_MS,
    "s": NS_PER_S, "second": NS_PER_S,
}

_EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def _by_unit(unit: Column, values: dict) -> Column:
    expr = None
    for name, value in values.items():
        expr = F.when(unit == F.lit(name), value) if expr is None else expr.when(unit == F.lit(name), value)
    return expr


def unit_factor(unit: Column) -> Column:
    """Nanoseconds per unit for an accepted spelling, else null."""
    return _by_unit(unit, {k: F.lit(v).cast("long") for k, v in UNIT_NANOS.items()})


def duration_ns(value) -> int:
    """A duration given as nanoseconds (int) or as a ``datetime.timedelta``."""
    if isinstance(value, dt.timedelta):
        return (value.days * 86_400 + value.seconds) * NS_PER_S + value.microseconds * NS_PER_US
    return int(value)


def instant_ns(value) -> int:
    """An instant given as epoch nanoseconds (int), a ``datetime`` or ISO-8601 text."""
    if isinstance(value, int):
        return value
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return duration_ns(value - _EPOCH)


def integer_part_text(number: Column) -> Column:
    """Digits of a decimal's integer part, truncated toward zero, never '-0'."""
    digits = F.regexp_extract(number.cast("string"), r"^(-?[0-9]+)", 1)
    return F.when(digits == "-0", F.lit("0")).otherwise(digits)


def scaled_time_text(value: Column, unit: Column) -> Column:
    """``value`` (a decimal count of ``unit``) as exact nanosecond digits of any size.

    The fraction is cut toward zero before scaling, so 1.9 s gives 1000000000.
    Null when the value is null or the unit is not an accepted spelling.
    """
    ip = integer_part_text(value)
    zeros = _by_unit(unit, {k: F.lit("0" * (len(str(v)) - 1)) for k, v in UNIT_NANOS.items()})
    return F.when(value.isNull(), None).when(ip == "0", F.when(zeros.isNotNull(), F.lit("0"))) \
        .otherwise(F.concat(ip, zeros))


def scale_to_nanos(value: Column, unit: Column) -> Column:
    """``value`` of ``unit`` as 64-bit nanoseconds; null when unset, unknown unit or overflow."""
    return scaled_time_text(value, unit).try_cast("bigint")


def coarsen(time_ns: Column, factor: int) -> Column:
    """Nanoseconds to a coarser unit, truncating toward zero (so a negative time rounds up)."""
    return F.call_function("div", time_ns, F.lit(int(factor)).cast("long"))


def bucket_start(time_ns: Column, width_ns: int) -> Column:
    """Start of the epoch-aligned bucket [k*width, (k+1)*width) holding ``time_ns``.

    Floors for negative times (``pmod``), unlike :func:`coarsen`.
    """
    return time_ns - F.pmod(time_ns, F.lit(int(width_ns)).cast("long"))


def normalize_time(column: Column, data_type: T.DataType, integer_unit_ns: int = NS_PER_MS) -> Column:
    """Any time column as nanoseconds since the epoch, UTC.

    ``timestamp_ntz`` values are read as UTC whatever the session zone; ``timestamp`` values
    by their instant; plain integer columns in ``integer_unit_ns`` (milliseconds unless
    told otherwise).  Null where 64 bits do not hold the time, and for any other type.
    """
    if isinstance(data_type, T.TimestampNTZType):
        epoch = F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")
        return F.try_multiply(F.timestamp_diff("MICROSECOND", epoch, column), F.lit(NS_PER_US).cast("long"))
    if isinstance(data_type, T.TimestampType):
        return F.try_multiply(F.unix_micros(column), F.lit(NS_PER_US).cast("long"))
    if isinstance(data_type, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        return F.try_multiply(column.cast("long"), F.lit(int(integer_unit_ns)).cast("long"))
    return F.lit(None).cast("long")


def nanos_to_timestamp(time_ns: Column) -> Column:
    """Nanoseconds to a Spark timestamp, floored to the microsecond (for SQL and watermarks)."""
    floored = time_ns - F.pmod(time_ns, F.lit(NS_PER_US).cast("long"))
    return F.timestamp_micros(F.call_function("div", floored, F.lit(NS_PER_US).cast("long")))


def utc_date(time_ns: Column) -> Column:
    """UTC calendar date of ``time_ns`` (the partition column of stored tables), whatever
    the session time zone."""
    days = F.call_function("div", bucket_start(time_ns, NS_PER_DAY), F.lit(NS_PER_DAY).cast("long"))
    return F.date_from_unix_date(days.cast("int"))
