"""Point frames: reshaping the tags and typed fields of built points, a whole frame at a time.

A point row carries ``tags array<struct<key,value>>`` and
``fields array<struct<key,type,f,i,s,b>>`` where ``type`` (float, integer, string, boolean)
names the slot holding the value.  Every edit below is one projection: no shuffle, no
Python, and it runs inside whole-stage code generation apart from the higher-order
functions themselves.
"""

from __future__ import annotations

from typing import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.keys import kv_array, last_per_key, let, sort_by_key, utf16_key
from ..functions.numbers import is_finite

FIELD_TYPE = T.StructType([
    T.StructField("key", T.StringType()), T.StructField("type", T.StringType()),
    T.StructField("f", T.DoubleType()), T.StructField("i", T.LongType()),
    T.StructField("s", T.StringType()), T.StructField("b", T.BooleanType()),
])
TAG_TYPE = T.StructType([T.StructField("key", T.StringType()), T.StructField("value", T.StringType())])
SLOT = {"float": "f", "integer": "i", "string": "s", "boolean": "b"}


def _non_empty(c: Column) -> Column:
    return c.isNotNull() & (c != F.lit(""))


def field_value_is_null(x: Column) -> Column:
    """True when the slot named by the field's type holds null (or the type is unknown)."""
    slot = F.when(x["type"] == "float", x["f"].isNull()).when(x["type"] == "integer", x["i"].isNull()) \
        .when(x["type"] == "string", x["s"].isNull()).when(x["type"] == "boolean", x["b"].isNull())
    return F.coalesce(slot, F.lit(True))


def field_is_defined(x: Column) -> Column:
    """A field value that will be written: not null, and for floats neither NaN nor infinite."""
    return ~field_value_is_null(x) & F.when(x["type"] == "float", is_finite(x["f"])).otherwise(F.lit(True))


def typed_field(key: str, type_: str, value) -> Column:
    """A field struct literal of the given type."""
    slots = {s: F.lit(None).cast(FIELD_TYPE[s].dataType) for s in "fisb"}
    slots[SLOT[type_]] = F.lit(value).cast(FIELD_TYPE[SLOT[type_]].dataType)
    return F.struct(F.lit(key).alias("key"), F.lit(type_).alias("type"),
                    *[slots[s].alias(s) for s in "fisb"])


# --- tags -------------------------------------------------------------------------------------

def merge_default_tags(tags: Column, defaults: Column) -> Column:
    """A point's tags with its request's default tags applied.

    Own tags with a null or empty key are ignored and a repeated key keeps its last entry.
    A default with a non-empty value sets the tag (overriding the point's own value); a
    default with a null or empty value removes it; defaults with a null or empty key are
    ignored.  Tags left with a null or empty value are dropped.  Sorted by key.
    """
    own = last_per_key(F.filter(tags, lambda x: _non_empty(x["key"])))
    dflt = last_per_key(F.filter(F.coalesce(defaults, F.array().cast(T.ArrayType(TAG_TYPE))),
                                 lambda x: _non_empty(x["key"])))

    def merge(d: Column) -> Column:
        kept = F.filter(own, lambda x: ~F.exists(d, lambda e: e["key"] == x["key"]))
        return sort_by_key(F.filter(F.concat(kv_array(kept), kv_array(d)), lambda x: _non_empty(x["value"])))

    return let(dflt, merge)


def order_tags(tags: Column, tag_order: Column) -> Column:
    """Tags listed in ``tag_order`` first, in that order, then the rest by key.

    Null, empty and repeated names in the order, and names the point lacks, are ignored.
    """
    # array_distinct keeps the first occurrence of each name, in order.
    wanted = F.array_distinct(F.filter(F.coalesce(tag_order, F.array().cast("array<string>")), _non_empty))

    def ranked(order: Column) -> Column:
        return F.transform(tags, lambda x: F.struct(
            (F.array_position(order, x["key"]) == 0).alias("rest"), F.array_position(order, x["key"]).alias("rank"),
            utf16_key(x["key"]).alias("k"), x.alias("e")))

    return let(wanted, lambda order: F.transform(F.array_sort(ranked(order)), lambda s: s["e"]))


def edit_tags(tags: Column, set_: Mapping[str, str], remove: Sequence[str]) -> Column:
    """Tags (last entry per key, null values kept) with ``set_`` applied, then ``remove``."""
    base = last_per_key(tags)
    names = list(set_) + list(remove)
    kept = F.filter(base, lambda x: F.coalesce(~x["key"].isin(names), F.lit(True))) if names else base
    added = [F.struct(F.lit(k).alias("key"), F.lit(v).cast("string").alias("value"))
             for k, v in set_.items() if k not in remove]
    return sort_by_key(F.concat(kv_array(kept), F.array(*added).cast(T.ArrayType(TAG_TYPE))) if added
                       else kv_array(kept))


def drop_undefined_tags(tags: Column) -> Column:
    """Tags (last entry per key) without null or empty keys or values, sorted by key."""
    return sort_by_key(F.filter(kv_array(last_per_key(tags)),
                                lambda x: _non_empty(x["key"]) & _non_empty(x["value"])))


# --- fields -----------------------------------------------------------------------------------

def drop_undefined_fields(fields: Column) -> Column:
    """Fields (last entry per key) whose value is defined, sorted by key; empty keys stay."""
    return sort_by_key(F.filter(last_per_key(fields), field_is_defined))


def edit_fields(fields: Column, set_: Mapping[str, tuple[str, object]], remove: Sequence[str]) -> Column:
    """Fields (last entry per key) with typed ``set_`` entries applied, then ``remove``.

    ``set_`` maps a key to ``(type, value)``; removing an absent key does nothing.
    """
    base = last_per_key(fields)
    names = list(set_) + list(remove)
    kept = F.filter(base, lambda x: F.coalesce(~x["key"].isin(names), F.lit(True))) if names else base
    added = [typed_field(k, t, v) for k, (t, v) in set_.items() if k not in remove]
    return sort_by_key(F.concat(kept, F.array(*added)) if added else kept)


def has_empty_field_name(fields: Column) -> Column:
    return F.exists(fields, lambda x: ~_non_empty(x["key"]))


def field_lookup(fields: Column, key: str, type_: str) -> tuple[Column, Column]:
    """(value, error) of field ``key`` read as ``type_``: never a conversion.

    Missing or null gives null; a value of another type gives null and an error.
    """
    matches = F.filter(fields, lambda x: x["key"] == F.lit(key))
    found = let(matches, lambda m: F.when(F.size(m) > 0, F.element_at(m, -1)))
    null_value = F.coalesce(field_value_is_null(found), F.lit(True))
    value = F.when(~null_value & (found["type"] == F.lit(type_)), found[SLOT[type_]])
    error = F.when(~null_value & (found["type"] != F.lit(type_)),
                   F.concat(F.lit(f"field {key} is "), found["type"], F.lit(f", not {type_}")))
    return value, error


def coerce_field(x: Column, declared: Column) -> Column:
    """A field cast to its declared type, with a ``warning`` member.

    Integer declared: floats lose their fraction (toward zero); float declared: integers
    become doubles; a value already of the declared type stays.  Any other pairing passes
    through unchanged with ``warning`` true.  Null values and undeclared keys pass through
    without a warning.
    """
    is_null = field_value_is_null(x)
    f_to_i = ((x["type"] == "float") & (declared == "integer") & is_finite(x["f"])
              & (x["f"] >= F.lit(-2.0 ** 63)) & (x["f"] < F.lit(2.0 ** 63)))
    i_to_f = (x["type"] == "integer") & (declared == "float")
    same = x["type"] == declared
    null_d = F.lit(None).cast("double")
    null_l = F.lit(None).cast("long")
    coerced_type = F.when(~is_null & f_to_i, F.lit("integer")).when(~is_null & i_to_f, F.lit("float")) \
        .otherwise(x["type"])
    f = F.when(~is_null & f_to_i, null_d).when(~is_null & i_to_f, x["i"].cast("double")).otherwise(x["f"])
    i = F.when(~is_null & f_to_i, x["f"].cast("long")).when(~is_null & i_to_f, null_l).otherwise(x["i"])
    warning = F.coalesce(declared.isNotNull() & ~is_null & ~same & ~f_to_i & ~i_to_f, F.lit(False))
    return F.struct(x["key"].alias("key"), coerced_type.alias("type"), f.alias("f"), i.alias("i"),
                    x["s"].alias("s"), x["b"].alias("b"), warning.alias("warning"))


# --- schema -------------------------------------------------------------------------------------

def discover_schema(points: DataFrame, id_col: str = "point_id") -> DataFrame:
    """Tag names, field names and field types per measurement, with the points having each.

    Empty keys are left out; a key counts even when its value is null.
    """
    tag_rows = points.select("measurement", id_col, F.explode("tags").alias("t")).select(
        "measurement", id_col, F.lit("tag").alias("role"), F.col("t.key").alias("key"),
        F.lit("string").alias("data_type"))
    field_rows = points.select("measurement", id_col, F.explode("fields").alias("x")).select(
        "measurement", id_col, F.lit("field").alias("role"), F.col("x.key").alias("key"),
        F.col("x.type").alias("data_type"))
    return (tag_rows.unionByName(field_rows).filter(_non_empty(F.col("key")))
            .groupBy("measurement", "role", "key", "data_type")
            .agg(F.count_distinct(id_col).alias("points")))


def to_points(df: DataFrame, measurement: str | Column, tags: Sequence[str], fields: Mapping[str, str],
              time_col: str = "time_ns") -> DataFrame:
    """Wide rows to point rows by column role.

    ``tags`` become a map without null tags; ``fields`` (name -> type) become a map of typed
    structs keeping null fields as entries with a null value.
    """
    tag_entries = [F.struct(F.lit(t).alias("key"), F.col(f"`{t}`").alias("value")) for t in tags]
    tag_map = F.map_from_entries(F.filter(F.array(*tag_entries), lambda x: x["value"].isNotNull())) \
        if tags else F.create_map().cast("map<string,string>")
    field_entries = []
    for name, type_ in fields.items():
        slots = {s: F.lit(None).cast(FIELD_TYPE[s].dataType) for s in "fisb"}
        slots[SLOT[type_]] = F.col(f"`{name}`").cast(FIELD_TYPE[SLOT[type_]].dataType)
        field_entries.append(F.struct(F.lit(name).alias("key"), F.struct(
            F.lit(type_).alias("type"), *[slots[s].alias(s) for s in "fisb"]).alias("value")))
    field_map = F.map_from_entries(F.array(*field_entries))
    name = measurement if isinstance(measurement, Column) else F.lit(measurement)
    return df.select(name.cast("string").alias("measurement"), tag_map.alias("tags"),
                     field_map.alias("fields"), F.col(time_col).alias("time_ns"))


def _field_type(data_type: T.DataType) -> str | None:
    if isinstance(data_type, (T.FloatType, T.DoubleType, T.DecimalType)):
        return "float"
    if isinstance(data_type, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return "integer"
    if isinstance(data_type, T.StringType):
        return "string"
    if isinstance(data_type, T.BooleanType):
        return "boolean"
    return None


def to_points_by_role(df: DataFrame, measurement: str | None = None) -> DataFrame:
    """Wide result rows to point rows using each column's ``role`` metadata.

    A string column named ``measurement`` gives the measurement name whatever its role; ``role`` 'tag' columns become tags (null tags skipped),
    'timestamp' (or a role-less ``time``) the time in nanoseconds, and every other column a
    field typed by its Spark type (null fields kept).  A column of a type line protocol
    cannot hold is an error.
    """
    from ..functions.times import normalize_time

    name_col = F.lit(measurement)
    tags, fields, time_col = [], {}, None
    for f in df.schema.fields:
        role = (f.metadata or {}).get("role")
        if f.name == "measurement" and isinstance(f.dataType, T.StringType):
            name_col = F.col(f"`{f.name}`")
        elif role == "tag":
            tags.append(f.name)
        elif role == "timestamp" or (role is None and f.name == "time"):
            time_col = f
        else:
            type_ = _field_type(f.dataType)
            if type_ is None:
                raise TypeError(f"column {f.name} of type {f.dataType.simpleString()} cannot be a field")
            fields[f.name] = type_
    unit = 1 if time_col is not None and time_col.name == "time_ns" else 1_000_000
    time_ns = (normalize_time(F.col(f"`{time_col.name}`"), time_col.dataType, unit) if time_col is not None
               else F.lit(None).cast("long"))
    return to_points(df.withColumn("__time_ns", time_ns), name_col, tags, fields, time_col="__time_ns")


def to_wide(points: DataFrame, tags: Sequence[str], fields: Mapping[str, str], keep: Sequence[str] = ()) -> DataFrame:
    """Point rows to one typed column per stored tag and field.

    A tag column takes the point's tag; a field column takes the field when its type is the
    stored type, else null.  Keys outside the stored schema are ignored, and a key sent with
    the other role gives null.  A repeated key keeps its last entry.
    """
    tag_map = F.map_from_entries(F.filter(kv_array(last_per_key(F.col("tags"))), lambda x: x["key"].isNotNull()))
    field_map = F.map_from_entries(F.transform(
        F.filter(last_per_key(F.col("fields")), lambda x: x["key"].isNotNull()),
        lambda x: F.struct(x["key"].alias("key"), x.alias("value"))))
    # The maps are columns of their own, built once and read by every output column.
    staged = points.withColumns({"_tag_map": tag_map, "_field_map": field_map})
    cols = [F.col(c) for c in keep]
    cols += [F.try_element_at(F.col("_tag_map"), F.lit(t)).alias(t) for t in tags]
    for name, type_ in fields.items():
        x = F.try_element_at(F.col("_field_map"), F.lit(name))
        cols.append(F.when(x["type"] == F.lit(type_), x[SLOT[type_]]).alias(name))
    return staged.select(*cols)
