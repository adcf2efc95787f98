"""Line-protocol input: raw records to numbered lines, and lines to typed points.

Everything is built from Spark's regular-expression and higher-order functions, so parsing
runs in the JVM next to the data and never shuffles.  Quoted strings can hold raw
newlines, escaped quotes and many kilobytes of text, so every repetition in the patterns is
possessive: a backtracking pattern overflows the JVM stack on long values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.keys import let, unescape_name
from ..functions.times import unit_factor
from .scan import running

# A quoted string whose closing quote may be missing at the end of the text.
_QUOTED_OPEN = r'"(?:[^"\\]++|\\[\s\S])*+(?:"|\\?\z)'
# One line of a record: the measurement and tags (up to the first unescaped space, where a
# quote is an ordinary character), then the fields and time, where an LF inside a quoted
# value stays in the line.  Records are read with an LF in front, so that no match is empty and
# a record's own leading LF gives a blank line.
_LINE_HEAD = r'(?:[^\\ \n]++|\\ ?)*+'
_LINE = r'\n(' + _LINE_HEAD + r'(?: (?:[^"\n]++|' + _QUOTED_OPEN + r')*+)?)'

# A closed quoted string, a backslash with the character it escapes if that is a separator (a
# backslash before anything else stands for itself), and the three sections of a line.
_QUOTED = r'"(?:[^"\\]++|\\[\s\S])*+"'
_ESC = r'\\[ ,=]?'
_SERIES = r'((?:[^\\ ]++|' + _ESC + r')*+)'
_FIELDSEC = r'((?:[^\\" ]++|' + _ESC + r'|' + _QUOTED + r')*+)'

# Pieces separated by unescaped commas (fields: commas outside quotes).
_SERIES_PIECE = r'(?:^|,)((?:[^\\,]++|' + _ESC + r')*+)'
_FIELD_PIECE = r'(?:^|,)((?:[^\\",]++|' + _ESC + r'|' + _QUOTED + r')*+)'

_TIME_VALUE = r'^-?[0-9]+\z'

ACCEPTED_PRECISIONS = ["ns", "us", "ms", "s", "nanosecond", "microsecond", "millisecond", "second"]

# Error messages of lines that do not parse.
ERR_PRECISION = "unsupported precision"
ERR_SHAPE = "invalid line: expected 'measurement[,tag=value...] field=value[,...][ time]'"
ERR_MEASUREMENT = "empty measurement"
ERR_NO_FIELD = "no field"
ERR_TAG = "invalid tag: expected key=value"
ERR_FIELD = "invalid field: expected key=value"
ERR_EMPTY = "empty key or value"
ERR_TIME_KEY = "key named time"
ERR_DUPLICATE = "repeated key"
ERR_VALUE = "invalid field value"
ERR_TIME = "invalid time"
ERR_TIME_RANGE = "time out of range"


def unique_records(records: DataFrame, request_col: str = "batch_id", seq_col: str = "seq",
                   id_col: str = "record_id") -> DataFrame:
    """Records with copies removed, partitioned by (request, position).

    Copies of a record are equal rows, so removing repeats of (request, position, id) is
    removing repeats of the id.  The repartition spreads a large request over many tasks by
    position and already satisfies the de-duplication, so record text is shuffled once.  Its
    partition count is the session's shuffle partitions: parsing costs CPU per line, not
    per byte, so these partitions must not be merged by size.
    """
    n = int(records.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return records.repartition(n, request_col, seq_col).dropDuplicates([request_col, seq_col, id_col])


def record_lines(records: DataFrame, request_col: str = "batch_id", seq_col: str = "seq",
                 record_col: str = "record", id_col: str = "record_id", seq_per_segment: int = 4096) -> DataFrame:
    """Numbered lines of each request's records, as if the records were joined by LF.

    Copies of a record (same id) count once; null and empty records are skipped.  A record
    splits at LF except inside a quoted field value; a quote still open at the end of the
    record closes there.  One trailing CR is removed.  Blank lines keep their number but
    give no row.

    Line numbers need the line count of all earlier records of the request.  The counts are
    taken from the records where they are read and de-duplicated as slim rows; a running sum
    carried segment by segment over ``seq`` gives each record its offset, which is joined
    back by (request, position).  The record text itself is shuffled once, and no request is
    gathered in one task.
    """
    present = records.filter(F.col(record_col).isNotNull() & (F.col(record_col) != ""))
    lines_of = F.regexp_extract_all(F.concat(F.lit("\n"), record_col), F.lit(_LINE), 1)
    counts = (present.select(request_col, seq_col, id_col, F.size(lines_of).cast("long").alias("_n"))
              .dropDuplicates([request_col, seq_col, id_col]))
    offsets = running(counts, F.col("_n"), [F.col(seq_col)], [request_col],
                      F.call_function("div", F.col(seq_col), F.lit(seq_per_segment)), "_before",
                      how="sum", inclusive=False).select(request_col, seq_col, "_before")
    split = unique_records(present, request_col, seq_col, id_col).select(request_col, seq_col, lines_of.alias("_lines"))
    numbered = split.join(offsets, [request_col, seq_col])
    exploded = numbered.select(request_col, "_before", F.posexplode("_lines").alias("_pos", "_line"))
    line = F.regexp_replace(F.col("_line"), r"\r\z", "")
    return (exploded.select(request_col, (F.col("_before") + F.col("_pos") + 1).alias("line_number"), line.alias("line"))
            .filter(F.col("line").rlike(r"\S")))


# One pass classifies a field value.  Groups: 1 the opening quote of a string, 2 its content,
# 3 the digits of an integer, 4 a boolean word, 5 a float.  Replacing the whole value with
# the groups joined by NUL gives every part at once; an unmatched value comes back unchanged.
_VALUE = (r'^(?:(")((?:[^"\\]++|\\[\s\S])*+)"|(-?[0-9]+)i|(t|T|true|True|TRUE|f|F|false|False|FALSE)'
          r'|(-?(?:[0-9]+\.?[0-9]*+|\.[0-9]+)(?:[eE][+-]?[0-9]+)?))\z')
_VALUE_PARTS = "$1\u0000$3\u0000$4\u0000$5\u0000$2"
_NAME_PREFIX = r'^((?:[^\\="]++|' + _ESC + r')*+)'
_TAG_PREFIX = r'^((?:[^\\=]++|' + _ESC + r')*+)'
_TAG_PART = r'^(?:[^\\=]++|' + _ESC + r')*+\z'


def _classify(raw: Column) -> Column:
    """Raw value -> struct(matched, quote, int, bool, float, str) from a single regex pass."""
    def parts(tagged: Column) -> Column:
        return let(F.split(tagged, "\u0000", 5), lambda pieces: F.struct(
            (tagged != raw).alias("m"), *[F.get(pieces, k).alias(n) for k, n in enumerate("qibfs")]))

    return let(F.regexp_replace(raw, _VALUE, _VALUE_PARTS), parts)


def _typed(c: Column) -> Column:
    """Typed value struct from a classified value; type is null when the value is invalid."""
    m = c["m"]
    is_str = m & (c["q"] == '"')
    is_int = m & (c["i"] != "")
    is_bool = m & (c["b"] != "")
    is_float = m & (c["f"] != "")
    i = F.when(is_int, c["i"].try_cast("bigint"))
    f = F.when(is_float, c["f"].try_cast("double"))
    f_ok = f.isNotNull() & ~F.isnan(f) & (F.abs(f) != F.lit(float("inf")))
    type_ = (F.when(is_str, F.lit("string")).when(is_int & i.isNotNull(), F.lit("integer"))
             .when(is_bool, F.lit("boolean")).when(is_float & f_ok, F.lit("float")))
    return F.struct(
        type_.alias("type"),
        F.when(is_float & f_ok, f).alias("f"),
        i.alias("i"),
        F.when(is_str, F.regexp_replace(c["s"], r'\\(["\\])', "$1")).alias("s"),
        F.when(is_bool, c["b"].isin("t", "T", "true", "True", "TRUE")).alias("b"),
    )


def value(**slots: Column) -> Column:
    """A typed value: ``type`` and the member that holds it; the others are null."""
    kinds = {"type": "string", "f": "double", "i": "bigint", "s": "string", "b": "boolean"}
    return F.struct(*[slots.get(name, F.lit(None)).cast(kind).alias(name) for name, kind in kinds.items()])


def _read_value(raw: Column) -> Column:
    """Typed value struct of a raw field value.  Short numbers and strings without escapes, nearly all
    values, are told by one cheap pattern each; the rest is classified in full."""
    return (F.when(raw.rlike(r"^-?[0-9]{1,20}+(?:\.[0-9]*+)?\z"), value(type=F.lit("float"), f=raw.try_cast("double")))
            .when(raw.rlike(r'^"[^"\\]*+"\z'), value(type=F.lit("string"), s=F.substr(raw, F.lit(2), F.length(raw) - 2)))
            .when(raw.rlike(r"^-?[0-9]{1,18}+i\z"), value(type=F.lit("integer"), i=F.substring_index(raw, "i", 1).try_cast("bigint")))
            .otherwise(let(_classify(raw), _typed)))


def _split_name(piece: Column, prefix: str, plain: Column) -> Column:
    """struct(ok, key, rest): the key up to the first unescaped '=' and what follows it.

    In a ``plain`` piece that is simply the first '='."""
    escaped = let(F.regexp_extract(piece, prefix, 1), lambda key: F.struct(
        (F.substring(piece, F.length(key) + 1, 1) == "=").alias("ok"), key.alias("key"),
        F.substr(piece, F.length(key) + 2).alias("rest")))
    return F.when(plain, F.struct(piece.contains("=").alias("ok"), F.substring_index(piece, "=", 1).alias("key"),
                                  F.substr(piece, F.instr(piece, "=") + 1).alias("rest"))).otherwise(escaped)


def parse(lines: DataFrame, precision: Column, line_col: str = "line") -> DataFrame:
    """Parse lines into typed points with time scaled to nanoseconds, or an error.

    Adds ``measurement``, ``tags`` (map), ``fields`` (map of typed structs), ``time_ns`` and
    ``error``; the first four are null on error rows.  ``precision`` is the unit of the
    lines' times (null means ns); any other spelling is an error for every line.

    Each step is its own column so that every pattern runs once per line or per piece:
    the series up to the first unescaped space, the field section, then an optional time.
    """
    line = F.col(line_col)
    df = lines.withColumn("_s", F.regexp_extract(line, "^" + _SERIES, 1))
    df = df.withColumn("_after", F.substring(line, F.length("_s") + 1, 1)) \
        .withColumn("_rest", F.substr(line, F.length("_s") + 2))
    df = df.withColumn("_fs", F.regexp_extract(F.col("_rest"), "^" + _FIELDSEC, 1))
    df = df.withColumn("_tail", F.substr(F.col("_rest"), F.length("_fs") + 1))
    df = df.withColumns({
        "_shape": (F.col("_after") == " ") & ((F.col("_tail") == "") | F.col("_tail").rlike(r"^ [^ ]*+\z")),
        "_series": F.regexp_extract_all(F.col("_s"), F.lit(_SERIES_PIECE), 1),
        "_fpieces": F.regexp_extract_all(F.col("_fs"), F.lit(_FIELD_PIECE), 1),
        "_factor": F.when(precision.isNull(), F.lit(1).cast("long")).otherwise(unit_factor(precision)),
        "_prec_ok": precision.isNull() | precision.isin(*ACCEPTED_PRECISIONS),
    })
    df = df.withColumn("_time_raw", F.when(F.col("_shape") & (F.col("_tail") != ""), F.substr(F.col("_tail"), F.lit(2))))
    tag_pieces = F.slice(F.col("_series"), 2, F.greatest(F.size("_series") - 1, F.lit(0)))
    df = df.withColumns({
        "_t": F.transform(tag_pieces, lambda p: _split_name(p, _TAG_PREFIX, ~p.contains("\\"))),
        "_f": F.transform("_fpieces", lambda p: _split_name(
            p, _NAME_PREFIX, ~p.contains("\\") & ~F.substring_index(p, "=", 1).contains('"'))),
        "_measurement": unescape_name(F.element_at(F.col("_series"), 1)),
    })
    df = df.withColumns({
        "_tags": F.transform("_t", lambda x: F.struct(unescape_name(x["key"]).alias("key"), unescape_name(x["rest"]).alias("value"))),
        "_fields": F.transform("_f", lambda x: F.struct(unescape_name(x["key"]).alias("key"), _read_value(x["rest"]).alias("value"))),
    })
    df = df.withColumns({
        "_keys": F.concat(F.transform("_tags", lambda x: x["key"]), F.transform("_fields", lambda x: x["key"])),
        "_time_base": F.col("_time_raw").try_cast("bigint"),
        "_time_ok": F.col("_time_raw").isNull() | F.col("_time_raw").rlike(_TIME_VALUE),
    })
    df = df.withColumn("_time_ns", F.try_multiply(F.col("_time_base"), F.col("_factor")))
    error = (
        F.when(~F.col("_prec_ok"), F.lit(ERR_PRECISION))
        .when(~F.col("_shape") & (F.col("_after") != " "), F.lit(ERR_NO_FIELD))
        .when(~F.col("_shape"), F.lit(ERR_SHAPE))
        .when(F.col("_measurement") == "", F.lit(ERR_MEASUREMENT))
        .when(F.col("_fs") == "", F.lit(ERR_NO_FIELD))
        .when(F.exists("_t", lambda x: ~x["ok"] | (x["rest"].contains("=") & ~x["rest"].rlike(_TAG_PART))), F.lit(ERR_TAG))
        .when(F.exists("_f", lambda x: ~x["ok"]), F.lit(ERR_FIELD))
        .when(F.exists("_t", lambda x: (x["key"] == "") | (x["rest"] == "")) |
              F.exists("_f", lambda x: (x["key"] == "") | (x["rest"] == "")), F.lit(ERR_EMPTY))
        .when(F.array_contains(F.col("_keys"), "time"), F.lit(ERR_TIME_KEY))
        .when(F.size(F.array_distinct(F.transform("_keys", F.lower))) < F.size("_keys"), F.lit(ERR_DUPLICATE))
        .when(F.exists("_fields", lambda x: x["value"]["type"].isNull()), F.lit(ERR_VALUE))
        .when(~F.col("_time_ok"), F.lit(ERR_TIME))
        .when(F.col("_time_raw").isNotNull() & F.col("_time_ns").isNull(), F.lit(ERR_TIME_RANGE))
    )
    df = df.withColumn("error", error)
    ok = F.col("error").isNull()
    return (df.withColumns({"measurement": F.when(ok, F.col("_measurement")), "tags": F.when(ok, F.map_from_entries("_tags")),
                            "fields": F.when(ok, F.map_from_entries("_fields")), "time_ns": F.when(ok, F.col("_time_ns"))})
            .drop(*[c for c in df.columns if c.startswith("_")]))


def error_kind(error: Column) -> Column:
    """Kind of a parse error: unsupported_precision, time_out_of_range or malformed."""
    return (F.when(error == F.lit(ERR_PRECISION), F.lit("unsupported_precision"))
            .when(error == F.lit(ERR_TIME_RANGE), F.lit("time_out_of_range"))
            .otherwise(F.lit("malformed")))
