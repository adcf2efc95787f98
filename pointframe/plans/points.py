"""Jobs over points built by client code (``point_writes``) and their requests (``lp_batches``):
default tags, tag order, undefined values, time scaling, edits, typed reads, coercion to the
stored schema, schema discovery, wide/point reshaping, encoding and request payloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import session as sess
from ..functions.times import UNIT_NANOS, coarsen, normalize_time, scale_to_nanos, scaled_time_text, unit_factor
from ..operators import encode, points as pts
from ..operators.joins import lookup_join
from ..sources import tables as tb

DEFAULT_DATABASE = "telemetry"


def _with_request(spark: SparkSession, root: str) -> DataFrame:
    """Points with their request's default tags and tag order (one row per point)."""
    batches = tb.lp_batches(spark, root).select("batch_id", "default_tags", "tag_order")
    return tb.point_writes(spark, root).join(batches, "batch_id", "left")


def _tagged(spark: SparkSession, root: str) -> DataFrame:
    return _with_request(spark, root).withColumn("tags", pts.merge_default_tags(F.col("tags"), F.col("default_tags")))


def apply_default_tags(spark: SparkSession, root: str) -> DataFrame:
    """Each point's tags with its request's default tags merged in (defaults win)."""
    return _tagged(spark, root).select("point_id", "tags")


def order_tags(spark: SparkSession, root: str) -> DataFrame:
    """Each point's tags (defaults applied) in its request's preferred tag order."""
    return _tagged(spark, root).select("point_id", pts.order_tags(F.col("tags"), F.col("tag_order")).alias("tags"))


def drop_undefined_values(spark: SparkSession, root: str) -> DataFrame:
    """Points without undefined fields and tags; points left with no field are dropped."""
    df = tb.point_writes(spark, root).select(
        "point_id", pts.drop_undefined_tags(F.col("tags")).alias("tags"),
        pts.drop_undefined_fields(F.col("fields")).alias("fields"))
    return df.filter(F.size("fields") > 0)


def scale_time_to_nanos(spark: SparkSession, root: str) -> DataFrame:
    """Each point's time number and unit as 64-bit nanoseconds, with a status."""
    v, u = F.col("time_value"), F.col("time_unit")
    ns = scale_to_nanos(v, u)
    status = (F.when(v.isNull(), F.lit("no_time")).when(unit_factor(u).isNull(), F.lit("bad_unit"))
              .when(ns.isNull(), F.lit("overflow")).otherwise(F.lit("ok")))
    return tb.point_writes(spark, root).select("point_id", ns.alias("time_ns"), status.alias("status"))


def set_measurement(spark: SparkSession, root: str, renames: dict | None = None) -> DataFrame:
    """Rename measurements by an exact mapping; points without a name get an error.

    Points without a measurement are also written to a rejects table.
    """
    renames = {"h2 o": "h2o", "Mem": "mem"} if renames is None else renames
    m = F.col("measurement")
    renamed = m
    for old, new in renames.items():
        renamed = F.when(m == F.lit(old), F.lit(new)).otherwise(renamed)
    df = tb.point_writes(spark, root).select(
        "point_id", renamed.alias("measurement"),
        F.when(m.isNull(), F.lit("missing measurement")).alias("error"))
    rejects = sess.run_dir(spark, root, "set_measurement_rejects")
    df.filter(F.col("error").isNotNull()).write.mode("errorifexists").parquet(rejects)
    return df


EDIT_TAGS_SET = {"site": "plant-9", "location": "yard-east"}
EDIT_TAGS_REMOVE = ["rack", "absent"]


def edit_tags(spark: SparkSession, root: str, set_: dict | None = None, remove: list | None = None) -> DataFrame:
    """Add, overwrite and remove tags on every point in one projection."""
    set_ = EDIT_TAGS_SET if set_ is None else set_
    remove = EDIT_TAGS_REMOVE if remove is None else remove
    return tb.point_writes(spark, root).select("point_id", pts.edit_tags(F.col("tags"), set_, remove).alias("tags"))


EDIT_FIELDS_SET = {"checked": ("boolean", True), "level": ("integer", 0)}
EDIT_FIELDS_REMOVE = ["note"]


def edit_fields(spark: SparkSession, root: str, set_: dict | None = None, remove: list | None = None) -> DataFrame:
    """Add, overwrite and remove typed fields on every point; an empty field name is an error."""
    set_ = EDIT_FIELDS_SET if set_ is None else set_
    remove = EDIT_FIELDS_REMOVE if remove is None else remove
    bad = pts.has_empty_field_name(F.col("fields"))
    return tb.point_writes(spark, root).select(
        "point_id", F.when(~bad, pts.edit_fields(F.col("fields"), set_, remove)).alias("fields"),
        F.when(bad, F.lit("empty field name")).alias("error"))


def typed_field_lookup(spark: SparkSession, root: str, field: str = "level", type_: str = "integer") -> DataFrame:
    """One field of each point read as ``type_``: missing is null, a wrong type an error."""
    value, error = pts.field_lookup(F.col("fields"), field, type_)
    return tb.point_writes(spark, root).select("point_id", value.alias("value"), error.alias("error"))


def coerce_by_declared_type(spark: SparkSession, root: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Each point's fields cast to the type the stored schema declares for them."""
    from ..functions.keys import last_per_key

    fields = tb.point_writes(spark, root).select(
        "point_id", "measurement", F.explode(last_per_key(F.col("fields"))).alias("x"))
    declared = (tb.column_types(spark, root).filter(F.col("database") == F.lit(database))
                .groupBy(F.col("measurement").alias("_m"), F.col("column_name").alias("_k"))
                .agg(F.first("data_type").alias("_declared")))
    joined = lookup_join(fields, declared, (F.col("measurement") == F.col("_m")) & (F.col("x.key") == F.col("_k")))
    c = pts.coerce_field(F.col("x"), F.col("_declared"))
    return joined.select("point_id", c["key"].alias("key"), c["type"].alias("type"), c["f"].alias("f"),
                         c["i"].alias("i"), c["s"].alias("s"), c["b"].alias("b"), c["warning"].alias("warning"))


def discover_schema(spark: SparkSession, root: str) -> DataFrame:
    """Tag names, field names and field types per measurement over all built points."""
    return pts.discover_schema(tb.point_writes(spark, root))


def _stored_schema(spark: SparkSession, root: str, database: str, measurement: str):
    """(tag names, {field: type}) of a stored measurement.  The catalogue is one row per
    column, so it is read on the driver."""
    rows = (tb.column_types(spark, root)
            .filter((F.col("database") == database) & (F.col("measurement") == measurement))
            .select("column_name", "role", "data_type").collect())
    tags = sorted(r.column_name for r in rows if r.role == "tag")
    fields = {r.column_name: r.data_type for r in sorted(rows, key=lambda r: r.column_name) if r.role == "field"}
    return tags, fields


def points_to_wide(spark: SparkSession, root: str, measurement: str = "sensor",
                   database: str = DEFAULT_DATABASE) -> DataFrame:
    """Built points of one measurement as a wide table with one column per stored tag and field."""
    tags, fields = _stored_schema(spark, root, database, measurement)
    df = tb.point_writes(spark, root).filter(F.col("measurement") == F.lit(measurement)).withColumn(
        "time_ns", scale_to_nanos(F.col("time_value"), F.col("time_unit")))
    return pts.to_wide(df, tags, fields, keep=["point_id", "time_ns"]).select("point_id", *tags, *fields, "time_ns")


def wide_to_points(spark: SparkSession, root: str, measurement: str = "sensor",
                   database: str = DEFAULT_DATABASE) -> DataFrame:
    """Stored wide sensor rows as point rows, each column taking its stored role."""
    tags, fields = _stored_schema(spark, root, database, measurement)
    return pts.to_points(tb.sensor(spark, root), measurement, tags, fields)


def normalize_time_column(spark: SparkSession, root: str, table: str = "events", time_col: str = "ts",
                          id_col: str = "event_id") -> DataFrame:
    """A time column of any type as nanoseconds since the epoch, zone-less values read as UTC."""
    df = tb.read_table(spark, root, table)
    return df.select(id_col, normalize_time(F.col(time_col), df.schema[time_col].dataType).alias("time_ns"))


def encoded_points(spark: SparkSession, root: str, precision: str | None = None) -> DataFrame:
    """Each point and its request, as a line of line protocol with the request's default tags and tag order.

    Times are nanoseconds of any size or, with ``precision``, that coarser unit, cut toward zero; a time
    beyond 64-bit nanoseconds is then an error.
    """
    # Each array is computed once as its own column and then referenced, so the error check,
    # the field count and the text share one evaluation.
    df = _tagged(spark, root).withColumns({
        "_tags": pts.order_tags(F.col("tags"), F.col("tag_order")),
        "_fields": pts.drop_undefined_fields(F.col("fields")),
        "_time": scaled_time_text(F.col("time_value"), F.col("time_unit")),
    })
    bad_unit = F.col("time_value").isNotNull() & unit_factor(F.col("time_unit")).isNull()
    df = df.withColumn("error", F.when(F.col("measurement").isNull(), F.lit("missing measurement"))
                       .when(pts.has_empty_field_name(F.col("_fields")), F.lit("empty field name"))
                       .when(bad_unit, F.lit("bad time unit")))
    if precision is not None:
        nanos = F.col("_time").try_cast("bigint")
        out_of_range = F.col("_time").isNotNull() & nanos.isNull() & (F.size("_fields") > 0)
        df = df.withColumn("error", F.coalesce("error", F.when(out_of_range, F.lit("time out of range"))))
        df = df.withColumn("_time", coarsen(nanos, UNIT_NANOS[precision]).cast("string"))
    text = encode.line(F.col("measurement"), F.col("_tags"), F.col("_fields"), F.col("_time"))
    return df.select("batch_id", "point_id", F.when(F.col("error").isNull(), text).alias("line"), "error")


def encode_point_lines(spark: SparkSession, root: str) -> DataFrame:
    """Each point as a line of line protocol, its time in nanoseconds."""
    return encoded_points(spark, root).drop("batch_id")


def export_points_with_precision(spark: SparkSession, root: str, precision: str = "ms") -> DataFrame:
    """Each point as a line with its time in seconds, milliseconds or microseconds."""
    return encoded_points(spark, root, precision).drop("batch_id")


def build_write_payloads(spark: SparkSession, root: str, gzip_threshold: int = 1000,
                         out_dir: str | None = None) -> DataFrame:
    """One request body per request of encoded lines, gzip-flagged at the threshold.

    Each body is also written as one payload file per request (gzipped when flagged).
    """
    lines = encode_point_lines(spark, root).join(tb.point_writes(spark, root).select("point_id", "batch_id"),
                                                 "point_id")
    bodies = encode.payloads(lines, gzip_threshold)
    out_dir = out_dir or sess.run_dir(spark, root, "payloads")
    encode.write_payload_files(bodies, out_dir).count()
    return bodies


# --- result SQL (DuckDB, tables registered as views under their names) -----------------------

NORMALIZE_TIME_COLUMN_SQL = "SELECT event_id, epoch_us(ts) * 1000 AS time_ns FROM events"
