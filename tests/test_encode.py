"""Line-protocol encoding: escaping, value text, undefined values, default tags, tag order."""

import math
import random
import struct
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from pointframe.functions.numbers import float_text
from pointframe.operators import points as pts
from pointframe.plans import points

TAGS = "array<struct<key:string,value:string>>"
FIELDS = "array<struct<key:string,type:string,f:double,i:bigint,s:string,b:boolean>>"


def fld(key, type_, value):
    slots = {"float": "f", "integer": "i", "string": "s", "boolean": "b"}
    d = {"key": key, "type": type_, "f": None, "i": None, "s": None, "b": None}
    d[slots[type_]] = value
    return d


# made-up plant readings
HALL = [{"key": "hall", "value": "west"}]
TURNS = [fld("turns", "integer", 12)]


def test_float_text_is_the_shortest_that_reads_back(spark):
    rng = random.Random(5)
    values = [1e23, 9007199254740993.0, 1.7976931348623157e308, 0.001, -0.0, 64.0, 1e7, 123456789.125]
    values += [struct.unpack("<d", struct.pack("<Q", rng.getrandbits(64)))[0] for _ in range(3000)]
    values = [v for v in values if math.isfinite(v) and (v == 0 or abs(v) > 1e-300)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    for row in df.select("x", float_text(F.col("x")).alias("t")).collect():
        want = format(Decimal(repr(row.x)), "f")
        assert row.t == (want if "." in want else want + ".0")


OWN_TAGS = [{"key": "cell", "value": "c4"}, {"key": "line", "value": "own"}]


def test_default_with_empty_value_removes_tag(spark):
    df = spark.createDataFrame([(OWN_TAGS, [{"key": "cell", "value": ""}])], f"tags {TAGS}, defaults {TAGS}")
    out = df.select(pts.merge_default_tags(F.col("tags"), F.col("defaults")).alias("t")).first().t
    assert [(r.key, r.value) for r in out] == [("line", "own")]


def test_coarser_precision_cuts_toward_zero(spark, tmp_path):
    root = str(tmp_path)
    # made-up points: (time, unit)
    times = [("1999999", "ns"), ("-1999999", "ns"), ("1.9", "s"), (None, "s"), ("9223372037", "s"), ("5", "weeks")]
    spark.sql("SELECT * FROM VALUES " + ", ".join(
        f"({n}L, 1L, 'm', array(named_struct('key', 'a', 'value', 'b')), array(named_struct('key', 'f', 'type', 'integer', 'f', double(null), "
        f"'i', 1L, 's', string(null), 'b', boolean(null))), cast({'null' if t is None else repr(t)} as decimal(38,9)), '{u}')"
        for n, (t, u) in enumerate(times)) + " AS t(point_id, batch_id, measurement, tags, fields, time_value, time_unit)"
    ).write.parquet(f"{root}/point_writes.parquet")
    spark.createDataFrame([(1, None, None)], "batch_id long, default_tags array<struct<key:string,value:string>>, tag_order array<string>"
                          ).write.parquet(f"{root}/lp_batches.parquet")
    got = {r.point_id: (r.line, r.error) for r in points.export_points_with_precision(spark, root).collect()}
    assert got == {0: ("m,a=b f=1i 1", None), 1: ("m,a=b f=1i -1", None), 2: ("m,a=b f=1i 1000", None), 3: ("m,a=b f=1i", None),
                   4: (None, "time out of range"), 5: (None, "bad time unit")}
