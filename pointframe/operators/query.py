"""Queries over stored measurements: SQL with bound parameters, typed results, latest-N,
filters and hand-off of results to user code as Arrow batches."""

from __future__ import annotations

from typing import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.times import normalize_time

# Parameter value types a query may bind.
PARAMETER_TYPES = (str, int, float, bool, type(None))


# ``date_bin(width, time_ns)``: start of the epoch-aligned bucket of ``width`` holding an
# integer-nanosecond time, floored for negative times.  Lets SQL callers bucket by time
# with ``date_bin(INTERVAL '5 minutes', time_ns)``.
DATE_BIN_FUNCTION = """
CREATE OR REPLACE TEMPORARY FUNCTION date_bin(width INTERVAL DAY TO SECOND, time_ns BIGINT)
RETURNS BIGINT
RETURN time_ns - pmod(time_ns, unix_micros(TIMESTAMP'1970-01-01 00:00:00 UTC' + width) * 1000)"""


def register_sql_functions(spark: SparkSession) -> None:
    """Register the time functions SQL over measurements uses (``date_bin``)."""
    spark.sql(DATE_BIN_FUNCTION)


def register_measurements(tables: Mapping[str, DataFrame]) -> list[str]:
    """Expose each measurement frame as a temporary view under its measurement name, and
    register the SQL time functions."""
    for name, frame in tables.items():
        frame.createOrReplaceTempView("`" + name.replace("`", "``") + "`")
    if tables:
        register_sql_functions(next(iter(tables.values())).sparkSession)
    return list(tables)


def run_sql(spark: SparkSession, text: str, params: Mapping[str, object] | None = None) -> DataFrame:
    """Run Spark SQL ``text`` with named parameters bound as values (``:name`` markers).

    Values are never pasted into the text.  Empty text, or a parameter of a type other than
    string, integer, float, boolean or null, is an error.
    """
    if text is None or not text.strip():
        raise ValueError("query text is empty")
    params = dict(params or {})
    for key, value in params.items():
        if not isinstance(value, PARAMETER_TYPES):
            raise TypeError(f"parameter {key!r} has unsupported type {type(value).__name__}")
    return spark.sql(text, args=params) if params else spark.sql(text)


def latest(df: DataFrame, n: int, order: Sequence[Column]) -> DataFrame:
    """The first ``n`` rows of ``order`` (planned as a top-k, never a full sort)."""
    return df.orderBy(*order).limit(n)


def filter_equal(df: DataFrame, **equals) -> DataFrame:
    """Rows whose columns equal the given values; an integer matches a float column."""
    cond = F.lit(True)
    for name, value in equals.items():
        cond = cond & (F.col(name) == F.lit(value))
    return df.filter(cond)


def rows_by_name(df: DataFrame) -> DataFrame:
    """Result rows as callers read them by name: each column name once.

    A repeated name stands at the place of its first column and has the value of its last one, even if
    that is null.  Columns are taken by position, so equal names are no error; names that differ in
    case are different names.
    """
    last = {name: f"_{i}" for i, name in enumerate(df.columns)}
    return df.toDF(*[f"_{i}" for i in range(len(df.columns))]).select(*[F.col(c).alias(name) for name, c in last.items()])


def typed_rows(df: DataFrame, time_col: str = "time", integer_unit_ns: int = 1_000_000) -> DataFrame:
    """Result columns as callers read them: time as integer nanoseconds, the rest as stored.

    Rows of the result can be read by position or by name.  A time column of any type is
    normalised (timestamps by their unit, plain integers in ``integer_unit_ns``).  Of equal
    column names the last column counts.
    """
    if len(set(df.columns)) < len(df.columns):
        df = rows_by_name(df)
    cols = []
    for field in df.schema.fields:
        if field.name == time_col:
            cols.append(normalize_time(F.col(field.name), field.dataType, integer_unit_ns).alias("time_ns"))
        else:
            cols.append(F.col(f"`{field.name}`"))
    return df.select(*cols)


_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def coerce_columns(df: DataFrame, declared: Mapping[str, str]) -> tuple[DataFrame, list[str]]:
    """Cast result columns to their declared types, decided once per column.

    integer and uinteger: numeric columns become long (fractions cut toward zero; values out
    of range become null); float: numeric columns become double; string: text stays text.
    Any other pairing, such as a string column declared integer, passes through unchanged
    and is reported in the returned warnings.
    """
    cols, warnings = [], []
    for field in df.schema.fields:
        want = declared.get(field.name)
        c = F.col(f"`{field.name}`")
        numeric = isinstance(field.dataType, _NUMERIC)
        if want in ("integer", "uinteger") and numeric:
            c = c.try_cast("long")
        elif want == "float" and numeric:
            c = c.cast("double")
        elif want == "boolean" and isinstance(field.dataType, T.BooleanType):
            pass
        elif want == "string" and isinstance(field.dataType, T.StringType):
            pass
        elif want is not None:
            warnings.append(f"column {field.name} is {field.dataType.simpleString()}, declared {want}; left unchanged")
        cols.append(c.alias(field.name))
    return df.select(*cols), warnings


def map_batches(df: DataFrame, fn: Callable[[Iterable], Iterable], schema: T.StructType | str) -> DataFrame:
    """Hand ``df`` to ``fn`` as Arrow record batches on the executors (``mapInArrow``)."""
    return df.mapInArrow(fn, schema)
