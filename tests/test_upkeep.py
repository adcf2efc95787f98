"""Merging files, expiring days, replaying refused lines, storing other tables and restoring backups."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from pointframe.functions.times import NS_PER_DAY, NS_PER_HOUR
from pointframe.operators import backup, compact, scan, store
from pointframe.operators import validate as vd
from pointframe.plans import ingest as ig
from tests.test_ingest import batch, make_root

DB = "telemetry"
ROWS = "measurement string, hall string, heat double, time_ns long, batch_no long, line_no long"


def bag(df):
    return Counter(map(tuple, df.collect()))


def loads(spark, root, names=("kiln", "press/1"), days=3, each=40):
    """Made-up readings of two measurements, written in three loads."""
    rng, everything = random.Random(4), []
    for load in range(3):
        rows = [(rng.choice(names), rng.choice(["west", None]), rng.random(), rng.randrange(days) * NS_PER_DAY + n, load, n)
                for n in range(each)]
        everything.append(spark.createDataFrame(rows, ROWS))
        store.write_table(spark, everything[-1], root, DB, ["hall"], {"heat": "float"}, f"load-{load}")
    return everything


def test_merging_keeps_rows_and_stores_no_line_twice(spark, tmp_path):
    root = str(tmp_path / "m")
    given = loads(spark, root)
    before = {m: bag(store.read_measurement(spark, root, DB, m)) for m in ("kiln", "press/1")}
    assert {r.files for r in compact.stored_days(spark, root, DB).collect()} == {3}

    assert compact.merge_small_files(spark, root, DB) == 6
    days = compact.stored_days(spark, root, DB).collect()
    assert {r.files for r in days} == {1} and sum(r.rows for r in days) == 120 and len(days) == 6
    assert {m: bag(store.read_measurement(spark, root, DB, m)) for m in before} == before
    assert compact.merge_small_files(spark, root, DB) == 0
    assert len(compact.unused_folders(spark, root, DB)) == 18

    # a load that runs again adds only what it did not have before
    new = spark.createDataFrame([("kiln", "east", 1.5, 7, 0, 1000)], ROWS)
    for _ in range(2):
        store.write_table(spark, given[0].unionByName(new), root, DB, ["hall"], {"heat": "float"}, "load-0")
        after = bag(store.read_measurement(spark, root, DB, "kiln"))
        assert after == before["kiln"] + Counter([("east", 1.5, 7, 0, 1000)]) or after == before["kiln"] + Counter([(1.5, "east", 7, 0, 1000)])
    assert compact.merge_small_files(spark, root, DB) == 1
    store.write_table(spark, given[0].unionByName(new), root, DB, ["hall"], {"heat": "float"}, "load-0")
    assert bag(store.read_measurement(spark, root, DB, "kiln")) == after
    assert bag(store.database_measurements(spark, root, DB)["kiln"].drop("date")).total() == after.total()


def writing_tasks(spark, root, load):
    """Numbers of the tasks that wrote the files of a load."""
    files = [r[0] for r in spark.read.parquet(store.database_path(root, DB)).filter(F.col("load").startswith(load))
             .select("_metadata.file_name").distinct().collect()]
    return {name.split("-")[1] for name in files}


def test_small_files_of_many_days_are_written_by_several_tasks(spark, tmp_path, monkeypatch):
    root = str(tmp_path / "m")
    loads(spark, root, days=8)
    assert len(writing_tasks(spark, root, "load-0")) > 1
    monkeypatch.setattr(store, "ROWS_PER_TASK", 10)
    loads(spark, str(tmp_path / "busy"), names=("kiln",), days=1)
    assert len(writing_tasks(spark, str(tmp_path / "busy"), "load-0")) > 1


def test_merged_files_are_written_by_several_tasks(spark, tmp_path):
    root = str(tmp_path / "m")
    loads(spark, root, days=8)
    compact.merge_small_files(spark, root, DB)
    assert len(writing_tasks(spark, root, store.MERGED)) > 1


def test_days_with_many_rows_keep_several_files(spark, tmp_path):
    root = str(tmp_path / "m")
    loads(spark, root, names=("kiln",), days=1)
    compact.merge_small_files(spark, root, DB, rows_per_file=60)
    day, = compact.stored_days(spark, root, DB).collect()
    assert day.rows == 120 and 1 <= day.files <= 2


def test_interrupted_merge_is_not_seen(spark, tmp_path, monkeypatch):
    root = str(tmp_path / "m")
    loads(spark, root)
    before = bag(store.read_measurement(spark, root, DB, "kiln"))

    def fail(*_):
        raise OSError("made up for the test")

    monkeypatch.setattr(store, "replace_partitions", fail)
    with pytest.raises(OSError):
        compact.merge_small_files(spark, root, DB)
    monkeypatch.undo()
    assert bag(store.read_measurement(spark, root, DB, "kiln")) == before
    assert compact.merge_small_files(spark, root, DB) == 6
    assert bag(store.read_measurement(spark, root, DB, "kiln")) == before


def test_old_days_expire_whole(spark, tmp_path):
    root = str(tmp_path / "m")
    loads(spark, root)
    kept = bag(store.read_measurement(spark, root, DB, "kiln").filter(F.col("time_ns") >= NS_PER_DAY))
    other = bag(store.read_measurement(spark, root, DB, "press/1"))
    now = 2 * NS_PER_DAY
    assert [r.day.toordinal() for r in compact.expire_days(spark, root, DB, {"kiln": NS_PER_DAY}, now).collect()] == [719163]
    assert compact.expire_days(spark, root, DB, {"kiln": NS_PER_DAY}, now).count() == 0
    assert bag(store.read_measurement(spark, root, DB, "kiln")) == kept
    assert bag(store.read_measurement(spark, root, DB, "press/1")) == other


# --- refused lines ----------------------------------------------------------------------------------

def test_numbers_convert_only_exactly(spark):
    cases = [("integer", None, 88, "float", 88.0), ("integer", None, 2**53 + 1, "float", None), ("integer", None, 2**63 - 1, "float", None),
             ("float", 3.0, None, "integer", 3), ("float", 21.5, None, "integer", None), ("float", 2.0**63, None, "integer", None),
             ("float", -2.0**63, None, "integer", -2**63), ("string", None, None, "float", None), ("boolean", None, None, "integer", None)]
    df = spark.createDataFrame([((t, f, i, None, None), e) for t, f, i, e, _ in cases],
                               "x struct<type:string,f:double,i:long,s:string,b:boolean>, expected string")
    got = [r.v and (r.v.f if r.v.type == "float" else r.v.i) for r in df.select(vd.exact_number(F.col("x"), F.col("expected")).alias("v")).collect()]
    assert got == [want for *_, want in cases]


def test_refused_lines_are_replayed_once(spark, tmp_path):
    # made-up requests: 1 partial, 2 and 3 strict; heat is a float column, count an integer column
    records = [(1, 1, 0, 'kiln heat=1.5,count=2i 1\nkiln heat=88i 2\nkiln heat=9i,count=3.0 3\nkiln count=21.5 4\nkiln heat="x" 5\nkiln heat= 6'),
               (2, 2, 0, "kiln heat=7i 7\nkiln heat=8.0 8"), (3, 3, 0, 'kiln heat=7i 9\nkiln heat=8.0 10\nkiln heat="x" 11'),
               (4, 4, 0, "kiln,heat=a count=1i 12")]
    root = make_root(spark, tmp_path, [batch(1), batch(2, False), batch(3, False), batch(4)], records)
    want = {(1, 2): "repaired", (1, 3): "repaired", (1, 4): "kept", (1, 5): "kept", (1, 6): "kept", (2, 1): "repaired",
            (2, 2): "released", (3, 1): "kept", (3, 2): "kept", (3, 3): "kept", (4, 1): "kept"}
    base = ig.sess.table_dir(spark, root, "ingest")
    for _ in range(2):
        got = ig.replay_rejected_lines(spark, root).collect()
        assert {(r.batch_id, r.line_number): r.action for r in got} == want and len(got) == len(want)
        stored = store.database_measurements(spark, f"{base}/measurements", DB)["kiln"]
        assert bag(stored.select("heat", "count", "time_ns")) == Counter(
            [(1.5, 2, 1), (88.0, None, 2), (9.0, 3, 3), (7.0, None, 7), (8.0, None, 8)])
        rejects = spark.read.parquet(f"{base}/rejects").select("batch_id", "line_number", "error_message").collect()
        assert {(r.batch_id, r.line_number) for r in rejects} == {k for k, a in want.items() if a == "kept"}
        assert all(r.error_message for r in rejects if (r.batch_id, r.line_number) != (3, 2))


def test_an_integer_column_becomes_float(spark, tmp_path):
    # made-up requests: 1 and 4 partial, 2 and 3 strict; count is an integer column
    records = [(1, 1, 0, 'kiln count=2i,heat=1.5 1\nkiln count=2.5 2\nkiln count="x" 3\nkiln heat=3.5 4\nkiln count=9007199254740993i 5'),
               (2, 2, 0, "kiln count=7.5 6\npress count=8i 7"), (3, 3, 0, 'kiln count=7.5 8\nkiln count=8i 9\nkiln heat="x" 10'),
               (4, 4, 0, "press count=1i 11\npress count=1.5 12\nkiln count=3.5,heat=4i 13")]
    types = [(n, DB, m, c, "field", t, 1) for n, (m, c, t) in enumerate(
        [("kiln", "count", "integer"), ("kiln", "heat", "float"), ("press", "count", "integer")])]
    root = make_root(spark, tmp_path, [batch(1), batch(2, False), batch(3, False), batch(4)], records, types)
    base = ig.sess.table_dir(spark, root, "ingest_retyped")
    for _ in range(2):
        got = bag(ig.change_column_type(spark, root, DB, "kiln", "count"))
        assert got == Counter([(1, 1, "kiln", "converted", 2.0), (1, 2, "kiln", "admitted", 2.5), (1, 5, "kiln", "converted", 2.0 ** 53),
                               (2, 1, "kiln", "admitted", 7.5), (2, 2, "press", "admitted", None)])
        stored = store.database_measurements(spark, f"{base}/measurements", DB)
        want = Counter([(2.0, 1.5, 1), (2.5, None, 2), (None, 3.5, 4), (2.0 ** 53, None, 5), (7.5, None, 6)])
        assert bag(stored["kiln"].select("count", "heat", "time_ns")) == want
        assert bag(store.read_measurement(spark, f"{base}/measurements", DB, "kiln").select("count", "heat", "time_ns")) == want
        assert stored["press"].schema["count"].dataType.simpleString() == "bigint"
        assert bag(stored["press"].select("count", "time_ns")) == Counter([(8, 7), (1, 11)])
        rejects = {(r.batch_id, r.line_number): r.error_message for r in spark.read.parquet(f"{base}/rejects").collect()}
        assert set(rejects) == {(1, 3), (3, 1), (3, 2), (3, 3), (4, 2), (4, 3)} and "'heat'" in rejects[4, 3]
        types = {(r.measurement, r.column_name): r.data_type for r in spark.read.parquet(f"{base}/column_types").collect()}
        assert types["kiln", "count"] == "float" and types["press", "count"] == "integer"


# --- other tables -------------------------------------------------------------------------------------


# --- backups --------------------------------------------------------------------------------------------

def test_backup_restores_every_point_it_can_carry(spark, tmp_path):
    # made-up tag values and extreme numbers
    tags = ["plain", "a b,c=d", "Ünï ", "line\nbreak\ttab\r", "in\\side", "ends\\", "is\\new", "", None, 'quo"te']
    values = [0.1 + 0.2, -0.0, 5e-324, 1.7976931348623157e308, 1e23, 123456789.123456789, float("nan"), float("inf"), None, 1.0]
    rows = [(t, v, None if n % 3 else 2.5, n) for n, (t, v) in enumerate((t, v) for t in tags for v in values)]
    rows += rows[:5]
    df = spark.createDataFrame(rows, "hall string, b double, a double, time_ns long")
    folder = str(tmp_path / "backup")
    backup.write_backup(spark, {"kiln 1": (df, ["hall"], ["b", "a"])}, folder)

    def point(hall, b, a, time_ns):
        fields = {k: v for k, v in (("a", a), ("b", b)) if v is not None and abs(v) < float("inf")}
        return ("kiln 1", (("hall", hall),) if hall else (), tuple((k, v.hex()) for k, v in fields.items()), time_ns)

    carried = [r for r in rows if r[0] not in ("ends\\", "is\\new")]
    want = Counter(p for p in (point(*r) for r in carried) if p[2])
    got = backup.restore(spark, folder, str(tmp_path / "restored"), DB).collect()
    assert Counter((r.measurement, tuple(r.tags.items()), tuple(sorted((k, v.hex()) for k, v in r.fields.items())), r.time_ns) for r in got) == want
    assert store.database_measurements(spark, str(tmp_path / "restored"), DB)["kiln 1"].count() == want.total()
    assert want.total() + spark.read.parquet(f"{folder}/not_carried").count() == sum(bool(point(*r)[2]) for r in rows)

    spark.read.parquet(f"{folder}/manifest").withColumn("lines", F.col("lines") + 1).write.parquet(str(tmp_path / "damaged/manifest"))
    spark.read.text(f"{folder}/lines").write.text(str(tmp_path / "damaged/lines"))
    with pytest.raises(RuntimeError, match="damaged"):
        backup.restore(spark, str(tmp_path / "damaged"), str(tmp_path / "again"), DB)


# --- ranges ------------------------------------------------------------------------------------------------

def test_rows_of_one_instant_spread_over_ranges(spark):
    rng = random.Random(2)
    rows = [(n, 5 * NS_PER_HOUR, rng.choice([None, rng.randrange(100)])) for n in range(4000)]
    df = spark.createDataFrame(rows, "n long, time_ns long, v long").repartition(5)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        sizes = [r["count"] for r in scan.with_ranges(df, [F.col("time_ns")], "part").groupBy("part").count().collect()]
        assert len(sizes) > 3 and max(sizes) < 2000
        got = {r.n: (r.before, r.position) for r in scan.positions(
            scan.running(df, F.col("v"), [F.col("time_ns"), F.col("n")], [], None, "before", "sum", False), [F.col("n")]).collect()}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    total = 0
    for n, _, v in rows:
        assert got[n] == (total, n + 1)
        total += v or 0
