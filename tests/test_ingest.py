"""Line-protocol ingest over small request tables built here (made-up writers and records)."""

import pytest
from pyspark.sql import functions as F

from pointframe.functions.keys import escape_key
from pointframe.operators import parse as lp
from pointframe.operators import store
from pointframe.operators import validate as vd
from pointframe.operators.points import coerce_field
from pointframe.plans import ingest as ig

BATCHES = ("batch_id long, source string, database string, precision string, accept_partial boolean, "
           "default_tags array<struct<key:string,value:string>>, tag_order array<string>, attempt int, received_ns long")
RECORDS = "record_id long, batch_id long, seq int, record string"
TYPES = ("column_id long, database string, measurement string, column_name string, role string, data_type string, "
         "created_ns long")


def make_root(spark, tmp_path, batches, records, types=()):
    root = str(tmp_path)
    spark.createDataFrame(batches, BATCHES).write.parquet(f"{root}/lp_batches.parquet")
    spark.createDataFrame(records, RECORDS).write.parquet(f"{root}/lp_records.parquet")
    spark.createDataFrame(list(types), TYPES).write.parquet(f"{root}/column_types.parquet")
    return root


def batch(bid, partial=True, precision=None, source="w1", attempt=1, received=5_000_000_000):
    return (bid, source, None, precision, partial, None, None, attempt, received)


KILN = "kiln,hall=west heat=412.5 1767225601\nkiln,hall=west heat=\"off\" 1767225602\nkiln,hall=west heat=409i 1767225603"


def test_type_conflicts_partial_and_strict(spark, tmp_path):
    root = make_root(spark, tmp_path, [batch(1, True), batch(2, False)],
                     [(1, 1, 0, KILN), (2, 2, 0, KILN)])
    rows = {(r.batch_id, r.line_number): r for r in ig.ingest_line_protocol(spark, root, write=False).collect()}
    assert [rows[(1, n)].status for n in (1, 2, 3)] == ["accepted", "rejected", "rejected"]
    assert "expected float, got string" in rows[(1, 2)].error
    assert "expected float, got integer" in rows[(1, 3)].error
    assert [rows[(2, n)].status for n in (1, 2, 3)] == ["batch_rejected", "rejected", "rejected"]
    assert rows[(1, 1)].time_ns == 1767225601 and rows[(1, 1)].database == "telemetry"

    conflicts = {(r.batch_id, r.line_number, r.expected_type, r.actual_type)
                 for r in ig.reject_type_conflicts(spark, root).collect()}
    assert conflicts == {(1, 2, "float", "string"), (1, 3, "float", "integer"),
                         (2, 2, "float", "string"), (2, 3, "float", "integer")}

    strict = {r.batch_id: r for r in ig.strict_batch_write(spark, root).collect()}
    assert strict[1].stored == 0 and strict[1].first_error_line == 2 and "string" in strict[1].first_error
    partial = {r.batch_id: r for r in ig.partial_batch_write(spark, root).collect()}
    assert (partial[2].lines, partial[2].stored, partial[2].rejected) == (3, 1, 2)


def test_lines_are_validated_without_moving_them(spark, tmp_path):
    root = make_root(spark, tmp_path, [batch(1, True), batch(2, False)], [(1, 1, 0, KILN), (2, 2, 0, KILN)])
    statuses = vd.line_statuses(ig.staged_parsed_lines(spark, root), spark.read.parquet(f"{root}/column_types.parquet"))
    assert statuses.filter("status = 'rejected'").count() == 4
    assert "Exchange hashpartitioning" not in statuses._jdf.queryExecution().executedPlan().toString()


def test_stored_type_wins_over_first_seen(spark, tmp_path):
    types = [(1, "telemetry", "kiln", "heat", "field", "integer", 0), (2, "telemetry", "kiln", "hall", "tag", "string", 0)]
    root = make_root(spark, tmp_path, [batch(1)], [(1, 1, 0, KILN), (2, 1, 1, "kiln,heat=1 x=1")], types)
    rows = {r.line_number: r for r in ig.ingest_line_protocol(spark, root, write=False).collect()}
    assert [rows[n].status for n in (1, 2, 3, 4)] == ["rejected", "rejected", "accepted", "rejected"]
    assert "expected integer, got float" in rows[1].error
    assert "expected field, got tag" not in rows[4].error and "expected integer, got tag" in rows[4].error


def test_record_splitting_numbering_and_blank_lines(spark, tmp_path):
    # made-up records: a CRLF record with a blank line, a null record, a quoted newline
    records = [(1, 1, 0, "a f=1\r\n\r\nb f=2"), (2, 1, 1, None), (3, 1, 2, 'c s="x\ny"'), (3, 1, 2, 'c s="x\ny"'),
               (4, 1, 3, ""), (5, 1, 4, "   \nd f=3")]
    root = make_root(spark, tmp_path, [batch(1)], records)
    got = [(r.line_number, r.line) for r in ig.split_records_into_lines(spark, root).orderBy("line_number").collect()]
    assert got == [(1, "a f=1"), (3, "b f=2"), (4, 'c s="x\ny"'), (6, "d f=3")]


def test_precision_and_missing_time(spark, tmp_path):
    root = make_root(spark, tmp_path, [batch(1, precision="ms", received=77), batch(2, precision="NS"),
                                       batch(3, precision="s")],
                     [(1, 1, 0, "m f=1 1500\nm f=2"), (2, 2, 0, "m f=1 1"), (3, 3, 0, "m f=1 99999999999")])
    stamped = {(r.batch_id, r.line_number): (r.time_ns, r.stamped) for r in ig.stamp_missing_time(spark, root).collect()}
    assert stamped == {(1, 1): (1_500_000_000, False), (1, 2): (77, True)}
    kinds = {(r.kind, r.lines) for r in ig.reject_counts_by_kind(spark, root).collect()}
    assert kinds == {("unsupported_precision", 1), ("time_out_of_range", 1)}


def test_quarantine_covers_every_line(spark, tmp_path):
    root = make_root(spark, tmp_path, [batch(1)], [(1, 1, 0, "sensor,id=1 hAccel=,hBearing=1.0\nok f=1i\nbad")])
    got = {r.line_number: (r.malformed, r.original_line) for r in ig.quarantine_malformed_lines(spark, root).collect()}
    assert got == {1: (True, "sensor,id=1 hAccel=,hBearing=1.0"), 2: (False, "ok f=1i"), 3: (True, "bad")}


def test_resent_request_dropped(spark, tmp_path):
    recs = [(1, 1, 0, "m f=1"), (2, 1, 1, "m f=2"), (3, 2, 0, "m f=1"), (4, 2, 1, "m f=2"),
            (5, 3, 0, "m f=1"), (6, 4, 0, "m f=9"), (6, 4, 0, "m f=9")]
    batches = [batch(1), batch(2, attempt=2), batch(3, attempt=2, source="w2"), batch(4, attempt=2)]
    root = make_root(spark, tmp_path, batches, recs)
    kept = sorted(r.record_id for r in ig.dedupe_resent_records(spark, root).collect())
    assert kept == [1, 2, 5, 6]


def test_rendered_report_parts(spark):
    df = spark.createDataFrame([(7, "no such unit", "pump f=1"), (7, "disk full", None), (None, "disk full", None)],
                               "n long, m string, o string")
    got = [r.x for r in df.select(vd.rendered(F.col("n"), F.col("m"), F.col("o")).alias("x")).collect()]
    assert got == ["line 7: no such unit (pump f=1)", "line 7: disk full", "disk full"]


@pytest.mark.parametrize("line,error", [
    ("m", lp.ERR_NO_FIELD), ("m,a=b,A=c f=1", lp.ERR_DUPLICATE), ("m time=1", lp.ERR_TIME_KEY),
    ("m f=1e999", lp.ERR_VALUE), ("m f=99999999999999999999i", lp.ERR_VALUE), (",a=b f=1", lp.ERR_MEASUREMENT),
    ("m f=1 12x", lp.ERR_TIME), ('m f="open', lp.ERR_SHAPE), ("m,a f=1", lp.ERR_TAG), ("m f=", lp.ERR_EMPTY),
])
def test_parse_errors(spark, line, error):
    df = spark.createDataFrame([(line,)], "line string")
    assert lp.parse(df, F.lit(None).cast("string")).first().error == error


def test_parse_values_and_escapes(spark):
    line = 'h2\\ o,loc=a\\,b s="q \\"x\\" \\\\d\nz",i=-7i,b=FALSE,f=-1.5e3,g=2 12'
    r = lp.parse(spark.createDataFrame([(line,)], "line string"), F.lit("ms")).first()
    assert r.error is None and r.measurement == "h2 o" and r.tags == {"loc": "a,b"} and r.time_ns == 12_000_000
    assert r.fields["s"].s == 'q "x" \\d\nz' and r.fields["i"].i == -7 and r.fields["b"].b is False
    assert r.fields["f"].f == -1500.0 and r.fields["g"].type == "float"


def test_plain_and_escaped_pieces_of_one_line(spark):
    line = 'm,a=1"2,b=x\\ y f=-1.5,g=3.,h=.5,i=-7i,j=9223372036854775808,s="a=b",t="",u=t,v=1e3,w="q\\"r"'
    r = lp.parse(spark.createDataFrame([(line,)], "line string"), F.lit("ns")).first()
    assert r.error is None and r.tags == {"a": '1"2', "b": "x y"}
    assert {k: next(x for x in v[1:] if x is not None) for k, v in r.fields.items()} == {
        "f": -1.5, "g": 3.0, "h": 0.5, "i": -7, "j": 9223372036854775808.0, "s": "a=b", "t": "", "u": True, "v": 1000.0, "w": 'q"r'}


def test_names_clashing_with_storage_columns_are_stored(spark, tmp_path):
    from pointframe import session as sess

    # made-up lines whose keys clash, ignoring case, with each other and with storage columns
    records = [(1, 1, 0, "m,Load=a date=1i,table=2i 5\nm,load=b Date=3i 6")]
    root = make_root(spark, tmp_path, [batch(1)], records)
    statuses = ig.ingest_line_protocol(spark, root).collect()
    assert {r.status for r in statuses} == {"accepted"}
    base = sess.table_dir(spark, root, "ingest") + "/measurements"
    rows = store.read_measurement(spark, base, "telemetry", "m").orderBy("time_ns").collect()
    assert [r.time_ns for r in rows] == [5, 6] and len(rows[0]) == 5 + 3
    assert store.stored_names(["Load", "load", "date"]) == {"Load": "Load~2", "load": "load~3", "date": "date~2"}


def test_quote_outside_field_values_does_not_join_lines(spark, tmp_path):
    # made-up record: a quote in a tag value, then a quoted field value holding a newline
    records = [(1, 1, 0, 'm,t=a"b f=1\nm s="x\ny",g=2\nlast f=3\\')]
    root = make_root(spark, tmp_path, [batch(1)], records)
    got = [(r.line_number, r.line) for r in ig.split_records_into_lines(spark, root).orderBy("line_number").collect()]
    assert got == [(1, 'm,t=a"b f=1'), (2, 'm s="x\ny",g=2'), (3, "last f=3\\")]


def test_leading_line_feeds_keep_their_numbers(spark, tmp_path):
    # made-up records: one that begins with LF, one that is a single LF
    root = make_root(spark, tmp_path, [batch(1)], [(1, 1, 0, "\na f=1\nb f=2"), (2, 1, 1, "\n"), (3, 1, 2, "c f=3")])
    got = [(r.line_number, r.line) for r in ig.split_records_into_lines(spark, root).orderBy("line_number").collect()]
    assert got == [(2, "a f=1"), (3, "b f=2"), (6, "c f=3")]


def test_resends_are_recognised_by_order_not_by_number(spark, tmp_path):
    batches = [batch(1), batch(2, attempt=2), batch(3, source="w2"), batch(4, attempt=2, source="w2")]
    records = [(1, 1, 0, "a f=1"), (2, 1, 1, "b f=2"), (3, 2, 1, "a f=1"), (4, 2, 2, "b f=2"),
               (5, 3, 0, "c f=1"), (6, 4, 0, "c f=1"), (7, 4, 1, None)]
    root = make_root(spark, tmp_path, batches, records)
    assert {r.record_id for r in ig.dedupe_resent_records(spark, root).collect()} == {1, 2, 5, 6, 7}


def test_only_empty_records(spark, tmp_path):
    root = make_root(spark, tmp_path, [batch(1)], [(1, 1, 0, None), (2, 1, 1, "")])
    assert ig.ingest_line_protocol(spark, root).collect() == []


@pytest.mark.parametrize("value", ["a\\,b", "c:\\dir x", "\\=", "\\\\, z"])
def test_backslashes_in_tag_values_survive(spark, value):
    tags = [{"key": "path", "value": value}]
    df = spark.createDataFrame([(tags,)], "tags array<struct<key:string,value:string>>")
    written = df.select(F.concat(F.lit("m,path="), escape_key(F.col("tags")[0]["value"]), F.lit(" f=1")).alias("line"))
    row = lp.parse(written, F.lit(None).cast("string")).first()
    assert row.error is None and row.tags == {"path": value}


def test_floats_up_to_the_largest_integer_are_coerced(spark):
    df = spark.createDataFrame([(x,) for x in (9.21e18, 9223372036854774784.0, 2.0 ** 63, -2.0 ** 63)], "x double")
    field = F.struct(F.lit("k").alias("key"), F.lit("float").alias("type"), F.col("x").alias("f"), F.lit(None).cast("long").alias("i"),
                     F.lit(None).cast("string").alias("s"), F.lit(None).cast("boolean").alias("b"))
    got = [(r.c.i, r.c.warning) for r in df.select(coerce_field(field, F.lit("integer")).alias("c")).collect()]
    assert got == [(9210000000000000000, False), (9223372036854774784, False), (None, True), (-2 ** 63, False)]


def test_columns_keep_their_place_across_loads(spark, tmp_path):
    parsed = "database string, measurement string, tags map<string,string>, " \
             "fields map<string,struct<type:string,f:double,i:long,s:string,b:boolean>>, time_ns long, batch_id long, line_number long"
    empty = spark.createDataFrame([], TYPES)
    for load, name in enumerate(["temp", "Temp"], 1):
        points = spark.createDataFrame([("plant", "oven", {}, {name: ("float", float(load), None, None, None)}, load, load, 1)], parsed)
        known = empty if load == 1 else spark.createDataFrame([(1, "plant", "oven", "temp", "field", "float", 0)], TYPES)
        store.write_points(spark, points, store.evolve_schema(points, known), f"{tmp_path}/m", f"load-{load}")
    oven = store.database_measurements(spark, f"{tmp_path}/m", "plant")["oven"].orderBy("time_ns").collect()
    assert [(r["temp"], r["Temp~2"]) for r in oven] == [(1.0, None), (None, 2.0)]


def test_sql_over_an_ingested_database(spark, tmp_path):
    day = 1_773_100_800_000_000_000  # 2026-03-10
    body = f"home,room=den temp=20.0 {day}\nhome,room=den temp=22.0 {day + 1}\nhome temp=5.0 {day - 86_400 * 10**11}\nhome,room=attic hum=1.0 {day}"
    root = make_root(spark, tmp_path, [batch(1)], [(1, 1, 0, body)])
    rows = ig.query_ingested_database(spark, root).collect()
    assert [(r.room, str(r.day), r.readings, r.mean_temp) for r in rows] == [("den", "2026-03-10", 2, 21.0)]


def classified(df) -> int:
    """How often the query plan classifies the values of a line."""
    return df._jdf.queryExecution().optimizedPlan().toString().count("split(")


def test_quarantine_and_result_share_one_parse(spark, tmp_path):
    root = make_root(spark, tmp_path, [batch(1)], [(1, 1, 0, "m f=1 7\nm f=")])
    assert classified(ig.parse_lines(spark, root)) == 1
    out = ig.quarantine_malformed_lines(spark, root)
    assert classified(out) == 0
    assert {(r.line_number, r.malformed, r.error) for r in out.collect()} == {(1, False, None), (2, True, lp.ERR_EMPTY)}


def test_dropping_malformed_lines_does_not_repeat_the_parse(spark, tmp_path):
    root = make_root(spark, tmp_path, [batch(1)], [(1, 1, 0, "m f=1 7\nm f=\nm f=2")])
    out = ig.stamp_missing_time(spark, root)
    assert classified(out) == 1
    assert {tuple(r) for r in out.collect()} == {(1, 1, 7, False), (1, 3, 5_000_000_000, True)}
