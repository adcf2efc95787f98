"""Export then re-read and parse gives the stored rows back; query API behaviour."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pointframe.functions.times import normalize_time
from pointframe.operators import parse as lp
from pointframe.operators import query
from pointframe.plans import export, ingest
from pointframe.sources import tables as tb
from pointframe.sources.tables import SENSOR_FIELDS, SENSOR_TAGS
from pointframe.sources.text import read_line_files


def test_export_then_parse_gives_rows_back(spark, sf0001, tmp_path):
    out = str(tmp_path / "lines")
    export.write_lines(export.sensor_lines(tb.sensor(spark, sf0001)), out)
    lines = read_line_files(spark, out)
    parsed = lp.parse(lines, F.lit(None).cast("string"))
    assert parsed.filter(F.col("error").isNotNull()).count() == 0
    back = parsed.select(*[F.col("tags")[t].alias(t) for t in SENSOR_TAGS],
                         *[F.col("fields")[f]["f"].alias(f) for f in SENSOR_FIELDS], "time_ns")
    stored = tb.sensor(spark, sf0001)
    has_field = F.lit(False)
    for f in SENSOR_FIELDS:
        has_field = has_field | F.col(f).isNotNull()
    stored = stored.filter(has_field).select(
        *[F.when(F.col(t) != "", F.col(t)).alias(t) for t in SENSOR_TAGS], *SENSOR_FIELDS, "time_ns")
    assert back.exceptAll(stored).count() == 0 and stored.exceptAll(back).count() == 0


def test_line_numbers_per_file(spark, tmp_path):
    folder = tmp_path / "files"
    folder.mkdir()
    (folder / "a.lp").write_text("m f=1\n\nm f=2\r\nm f=3")
    (folder / "b.lp").write_text("x f=1\n")
    got = sorted((r.source.rsplit("/", 1)[1], r.line_number, r.line) for r in read_line_files(spark, str(folder)).collect())
    assert got == [("a.lp", 1, "m f=1"), ("a.lp", 3, "m f=2"), ("a.lp", 4, "m f=3"), ("b.lp", 1, "x f=1")]


def test_sql_parameters_values_and_errors(spark):
    got = query.run_sql(spark, "SELECT name FROM (VALUES ('valve', 3.25), ('pump', 9.5)) AS data(name, value) "
                               "WHERE value > :v GROUP BY name", {"v": 6})
    assert [r.name for r in got.collect()] == ["pump"]
    with pytest.raises(ValueError):
        query.run_sql(spark, "  ")
    with pytest.raises(TypeError):
        query.run_sql(spark, "SELECT :x", {"x": object()})


def test_normalize_time_by_type(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1, 0, 0, 1, 5), 45678)], "t timestamp_ntz, i long")
    r = df.select(normalize_time(F.col("t"), df.schema["t"].dataType).alias("a"),
                  normalize_time(F.col("i"), df.schema["i"].dataType).alias("b")).first()
    assert r.a == 1704067201000005000 and r.b == 45678000000


def test_ingested_measurement_reads_back(spark, tmp_path):
    from pointframe import session as sess
    from pointframe.operators import store
    from tests.test_ingest import KILN, batch, make_root

    root = make_root(spark, tmp_path, [batch(1)], [(1, 1, 0, KILN + "\nplant/line-1/press,id=p1 speed=1.5 7")])
    ingest.ingest_line_protocol(spark, root).collect()
    base = sess.table_dir(spark, root, "ingest") + "/measurements"
    kiln = store.read_measurement(spark, base, "telemetry", "kiln").collect()
    assert [(r.hall, r.heat, r.time_ns) for r in kiln] == [("west", 412.5, 1767225601)]
    press = store.read_measurement(spark, base, "telemetry", "plant/line-1/press").collect()
    assert [(r.id, r.speed, r.time_ns) for r in press] == [("p1", 1.5, 7)]


def test_date_bin_in_sql(spark, sf0001):
    from pointframe.plans import measurements

    query.register_measurements({"stat": tb.stat(spark, sf0001)})
    got = query.run_sql(spark, "SELECT date_bin(INTERVAL '5 minutes', time_ns) AS window_start_ns, avg(avg) AS avg, "
                               "max(max) AS max FROM stat WHERE time_ns >= :since GROUP BY 1 ORDER BY 1",
                        {"since": 1774782000000000000})
    assert got.collect() == measurements.downsample_stat(spark, sf0001).collect()
    neg = spark.sql("SELECT date_bin(INTERVAL '5' MINUTE, -1L) AS b").first().b
    assert neg == -300_000_000_000


def test_points_by_role_metadata(spark):
    from pyspark.sql import types as T

    from pointframe.operators.points import to_points_by_role

    schema = T.StructType([
        T.StructField("measurement", T.StringType()),
        T.StructField("line", T.StringType(), metadata={"role": "tag"}),
        T.StructField("cycles", T.LongType(), metadata={"role": "field"}),
        T.StructField("torque", T.DoubleType()),
        T.StructField("time", T.LongType()),
    ])
    df = spark.createDataFrame([("press", None, 17, 0.375, 9000001)], schema)
    r = to_points_by_role(df).first()
    assert r.measurement == "press" and r.tags == {} and r.time_ns == 9000001000000
    assert r.fields["cycles"].i == 17 and r.fields["torque"].f == 0.375


def test_coerce_columns_casts_or_warns(spark):
    df = spark.createDataFrame([(1.9, "1", 7, True)], "a double, b string, c long, d boolean")
    out, warnings = query.coerce_columns(df, {"a": "integer", "b": "integer", "c": "float", "d": "boolean"})
    assert tuple(out.first()) == (1, "1", 7.0, True)
    assert len(warnings) == 1 and warnings[0].startswith("column b")


def test_results_do_not_depend_on_session_time_zone(spark, sf0001):
    from pointframe.functions.times import utc_date
    from pointframe.plans import points

    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        tokyo = points.normalize_time_column(spark, sf0001).collect()
        day = spark.range(1).select(utc_date(F.lit(1774743000000000000)).alias("d")).first().d
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        la = points.normalize_time_column(spark, sf0001).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert tokyo == la and str(day) == "2026-03-29"
