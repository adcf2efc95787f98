"""Point-frame jobs over small point and request tables built here (made-up points)."""

from decimal import Decimal

from pyspark.sql import functions as F

from pointframe.functions.keys import sort_by_key
from pointframe.plans import points as pj
from tests.test_ingest import BATCHES, TYPES

POINTS = ("point_id long, batch_id long, measurement string, tags array<struct<key:string,value:string>>, "
          "fields array<struct<key:string,type:string,f:double,i:bigint,s:string,b:boolean>>, "
          "time_value decimal(38,9), time_unit string")


def fld(key, type_, value):
    d = {"key": key, "type": type_, "f": None, "i": None, "s": None, "b": None}
    d[{"float": "f", "integer": "i", "string": "s", "boolean": "b"}[type_]] = value
    return d


def tg(key, value):
    return {"key": key, "value": value}


def make_root(spark, tmp_path, points, batches=None, types=()):
    root = str(tmp_path)
    spark.createDataFrame(points, POINTS).write.parquet(f"{root}/point_writes.parquet")
    batches = batches or [(1, "w1", None, None, True, None, None, 1, 0)]
    spark.createDataFrame(batches, BATCHES).write.parquet(f"{root}/lp_batches.parquet")
    spark.createDataFrame(list(types), TYPES).write.parquet(f"{root}/column_types.parquet")
    return root


def kv(arr):
    return [(x.key, x.value) for x in arr]


def test_default_tags_override_and_order(spark, tmp_path):
    points = [(1, 1, "m", [tg("host", "h1"), tg("region", "p"), tg("host", "h2"), tg("", "x")],
               [fld("v", "integer", 1)], None, None)]
    batches = [(1, "w1", None, None, True, [tg("region", "d"), tg("rack", "r1"), tg("zone", None)],
                ["rack", None, "", "missing", "rack"], 1, 0)]
    root = make_root(spark, tmp_path, points, batches)
    assert kv(pj.apply_default_tags(spark, root).first().tags) == [("host", "h2"), ("rack", "r1"), ("region", "d")]
    assert kv(pj.order_tags(spark, root).first().tags) == [("rack", "r1"), ("host", "h2"), ("region", "d")]


def test_drop_undefined_and_time_scaling(spark, tmp_path):
    points = [
        (1, 1, "m", [tg("a", "1"), tg("a", None), tg("b", "")],
         [fld("x", "float", 1.0), fld("x", "float", float("nan")), fld("", "integer", 3)], Decimal("1.9"), "s"),
        (2, 1, "m", [], [fld("y", "float", None), fld("z", "float", float("inf"))], Decimal("5"), "sec"),
        (3, 1, None, [], [fld("y", "string", "s")], None, "ms"),
        (4, 1, "m", [], [fld("y", "boolean", True)], Decimal("9223372036854775807"), "ms"),
        (5, 1, "m", [], [fld("y", "boolean", True)], Decimal("-1.9"), "second"),
    ]
    root = make_root(spark, tmp_path, points)
    kept = {r.point_id: r for r in pj.drop_undefined_values(spark, root).collect()}
    assert set(kept) == {1, 3, 4, 5}
    assert kv(kept[1].tags) == [] and [f.key for f in kept[1].fields] == ["", ]
    times = {r.point_id: (r.time_ns, r.status) for r in pj.scale_time_to_nanos(spark, root).collect()}
    assert times == {1: (1_000_000_000, "ok"), 2: (None, "bad_unit"), 3: (None, "no_time"), 4: (None, "overflow"),
                     5: (-1_000_000_000, "ok")}
    lines = {r.point_id: (r.line, r.error) for r in pj.encode_point_lines(spark, root).collect()}
    assert lines[2] == (None, "bad time unit") and lines[3] == (None, "missing measurement")
    assert lines[1] == (None, "empty field name")
    assert lines[5] == ("m y=true -1000000000", None)


def test_edits_and_typed_lookup(spark, tmp_path):
    points = [
        (1, 1, "m", [tg("rack", "r"), tg("location", "a"), tg("Location", "b"), tg(None, "n")],
         [fld("note", "string", "x"), fld("level", "string", "hi")], None, None),
        (2, 1, "m", [], [fld("level", "integer", 5), fld("", "float", 1.0)], None, None),
        (3, 1, "m", [], [fld("level", "integer", None)], None, None),
    ]
    root = make_root(spark, tmp_path, points)
    tags = {r.point_id: kv(r.tags) for r in pj.edit_tags(spark, root).collect()}
    assert tags[1] == [(None, "n"), ("Location", "b"), ("location", "yard-east"), ("site", "plant-9")]
    fields = {r.point_id: r for r in pj.edit_fields(spark, root).collect()}
    assert [(f.key, f.type) for f in fields[1].fields] == [("checked", "boolean"), ("level", "integer")]
    assert fields[2].fields is None and fields[2].error == "empty field name"
    look = {r.point_id: (r.value, r.error) for r in pj.typed_field_lookup(spark, root).collect()}
    assert look == {1: (None, "field level is string, not integer"), 2: (5, None), 3: (None, None)}


def test_coerce_and_wide(spark, tmp_path):
    types = [(1, "telemetry", "sensor", "id", "tag", "string", 0), (2, "telemetry", "sensor", "hVel", "field", "float", 0),
             (3, "telemetry", "sensor", "ticks", "field", "integer", 0)]
    points = [(1, 1, "sensor", [tg("id", "7"), tg("hVel", "x")],
               [fld("hVel", "integer", 3), fld("ticks", "float", -2.7), fld("id", "float", 1.0), fld("z", "string", "q")],
               Decimal("2"), "us")]
    root = make_root(spark, tmp_path, points, types=types)
    got = {r.key: (r.type, r.f, r.i, r.s, r.warning) for r in pj.coerce_by_declared_type(spark, root).collect()}
    assert got == {"hVel": ("float", 3.0, None, None, False), "ticks": ("integer", None, -2, None, False),
                   "id": ("float", 1.0, None, None, True), "z": ("string", None, None, "q", False)}
    wide = pj.points_to_wide(spark, root).first()
    assert (wide.id, wide.hVel, wide.time_ns) == ("7", None, 2000)


def test_utf16_key_order(spark):
    # U+1F600 (surrogates D83D DE00) sorts before U+FF21 in UTF-16 code units, after it in UTF-8 bytes.
    df = spark.createDataFrame([([tg("\U0001F600", "a"), tg("Ａ", "b"), tg("a", "c")],)],
                               "t array<struct<key:string,value:string>>")
    assert [x.key for x in df.select(sort_by_key(F.col("t")).alias("s")).first().s] == ["a", "\U0001F600", "Ａ"]
