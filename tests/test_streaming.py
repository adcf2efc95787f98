"""Streaming jobs over small made-up sensor rows landing in two files, stopped and restarted
from their checkpoints in between."""

from collections import Counter

from pyspark.sql import functions as F

from pointframe.functions.times import NS_PER_MIN
from pointframe.operators import rollup, series
from pointframe.plans.export import sensor_lines
from pointframe.sources.tables import SENSOR_FIELDS, SENSOR_TAGS
from pointframe.streaming import export as sx
from pointframe.streaming import latest as sl
from pointframe.streaming import rollup as sr
from pointframe.streaming.sources import landing_stream

SCHEMA = ("id string, location string, model string, name string, hAccel double, hBearing double, hVel double, "
          "vAccel double, vBearing double, vVel double, time_ns long, batch_no long, line_no long")
M = NS_PER_MIN


def row(i, t, batch, line, loc="a", h=1.0):
    return (i, loc, "m1", f"n{i}", h, 2.0, h * 3, None, 5.0, 6.0, t, batch, line)


# made-up readings: the second file holds a late row (sensor 1 at minute 2) and a rewrite
FIRST = [row("1", 0, 1, 1), row("1", 4 * M, 1, 2), row("2", 6 * M, 1, 3, h=2.0), row("1", 30 * M, 2, 1)]
SECOND = [row("1", 2 * M, 3, 1, h=9.0), row("2", 31 * M, 3, 2), row("1", 30 * M, 4, 1, h=7.0), row("2", 45 * M, 4, 2)]


def _run_twice(spark, tmp_path, start):
    landing = str(tmp_path / "landing")
    spark.createDataFrame(FIRST, SCHEMA).coalesce(1).write.mode("append").parquet(landing)
    start(landing_stream(spark, landing, spark.createDataFrame([], SCHEMA).schema, 1)).awaitTermination()
    spark.createDataFrame(SECOND, SCHEMA).coalesce(1).write.mode("append").parquet(landing)
    q = start(landing_stream(spark, landing, spark.createDataFrame([], SCHEMA).schema, 1))
    q.awaitTermination()
    return q, spark.createDataFrame(FIRST + SECOND, SCHEMA)


def test_export_stream_equals_batch(spark, tmp_path):
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    _, rows = _run_twice(spark, tmp_path, lambda s: sx.start_export(s, out, ckpt))
    got = Counter(r.value for r in spark.read.option("lineSep", "\n").text(out).collect())
    assert got == Counter(r.line for r in sensor_lines(rows).collect())


def test_latest_stream_equals_batch(spark, tmp_path):
    table, ckpt = str(tmp_path / "table"), str(tmp_path / "ckpt")
    _, rows = _run_twice(spark, tmp_path, lambda s: sl.start_latest(s, table, ckpt, SENSOR_TAGS, SENSOR_FIELDS))
    got = sorted(map(tuple, sl.read_latest(spark, table, SENSOR_TAGS, SENSOR_FIELDS).collect()))
    want = series.latest_per_series(rows, SENSOR_TAGS, SENSOR_FIELDS).select(*SENSOR_TAGS, "time_ns", *SENSOR_FIELDS)
    assert got == sorted(map(tuple, want.collect()))


def test_rollup_stream_counts_every_row_in_windows_without_late_rows(spark, tmp_path):
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    q, rows = _run_twice(spark, tmp_path, lambda s: sr.start_rollup(s, out, ckpt))
    got = {(r.window_start_ns, r.id): r.points
           for r in sr.flush_open_windows(rows, spark.read.parquet(out), sr.watermark_ns(q)).collect()}
    aggs = [F.count(F.lit(1)).alias("points")]
    want = {(r.window_start_ns, r.id): r.points for r in rollup.downsample(rows, 5 * M, aggs, by=["id"]).collect()}
    late_window = (0, "1")   # sensor 1's minute-2 row arrives after minute 30 was seen
    assert {k: v for k, v in got.items() if k != late_window} == {k: v for k, v in want.items() if k != late_window}
    assert got.get(late_window, 0) in (2, 3)


def test_ingest_stream_equals_batch(spark, tmp_path):
    from pointframe.plans import ingest as ig
    from pointframe.sources import tables as tb
    from pointframe.streaming import ingest as si
    from tests.test_ingest import KILN, batch, make_root

    # made-up requests: a first-seen type set in request 1 and broken in request 3 (strict)
    records = [(1, 1, 0, "home,room=a temp=1.5 1"), (2, 2, 0, "home,room=b temp=2.5\nbad"),
               (3, 3, 0, KILN), (4, 4, 0, "m f=1i 9")]
    root = make_root(spark, tmp_path / "tables", [batch(1), batch(2), batch(3, partial=False), batch(4)], records)
    recs = tb.lp_records(spark, root)
    landing, out, ckpt = str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "ckpt")

    def start():
        return si.start_ingest(landing_stream(spark, landing, recs.schema, 1), ig.requests(spark, root),
                               tb.column_types(spark, root), out, ckpt)

    recs.filter("batch_id <= 2").coalesce(1).write.mode("append").parquet(landing)
    start().awaitTermination()
    recs.filter("batch_id > 2").coalesce(1).write.mode("append").parquet(landing)
    start().awaitTermination()
    got = Counter(tuple(r) for r in si.read_statuses(spark, out).select(*si.STATUS_COLUMNS).collect())
    want = Counter(tuple(r) for r in ig.ingest_line_protocol(spark, root, write=False).collect())
    assert got == want
    counts = {(r.kind, r.lines) for r in si.reject_counts(spark, out).collect()}
    assert counts == {(r.kind, r.lines) for r in ig.reject_counts_by_kind(spark, root).collect()}
