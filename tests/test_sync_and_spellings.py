"""Syncing copies, unifying spellings and alert episodes, on small made-up rows."""

import os
from collections import Counter

import pytest

from pointframe.functions.times import NS_PER_DAY
from pointframe.operators import rollup, series, spellings, sync

POINT = "id string, time_ns long, heat double, load double"


def test_a_synced_copy_equals_the_current_points(spark, tmp_path):
    path, nan = str(tmp_path / "copy"), float("nan")
    old = [("a", 1, 1.0, None), ("a", 2, nan, 2.0), (None, 3, 1.0, 1.0), ("quiet", 5 * NS_PER_DAY, 1.0, 1.0)]
    new = [("a", 1, 1.0, 5.0), ("a", 2, nan, 2.0), (None, 3, 1.0, None), old[3], ("b", NS_PER_DAY, None, None)]
    current = spark.createDataFrame(new, POINT)
    rollup.write_by_day(spark.createDataFrame(old, POINT), path)
    quiet = {f: os.stat(f).st_mtime_ns for f in map(str, (tmp_path / "copy" / "date=1970-01-06").iterdir())}

    def differences():
        return sync.changed_points(rollup.read_back(spark, path, current.schema), current, ["id", "time_ns"], ["heat", "load"])

    changes = differences().checkpoint()
    assert {(r.id, r.time_ns): (r.change, r.changed_fields) for r in changes.collect()} == {
        ("a", 1): ("changed", ["load"]), (None, 3): ("changed", ["load"]), ("b", NS_PER_DAY): ("new", [])}
    sync.put_changes(spark, path, current.schema, changes, ["id", "time_ns"])
    assert differences().collect() == []
    assert Counter(map(str, rollup.read_back(spark, path, current.schema).collect())) == Counter(map(str, current.collect()))
    assert {f: os.stat(f).st_mtime_ns for f in quiet} == quiet


def test_spellings_of_one_place(spark):
    names = ["Květná Lhota", "kvetna  lhota ", "kvetna  lhota ", "bay 3", "bay3", "Bay 3", None, "", " 　"]
    got = spellings.chosen_spellings(spark.createDataFrame([(n,) for n in names], "place string"), "place")
    assert {r.place: (r.chosen, r.rows) for r in got.collect()} == {
        "Květná Lhota": ("kvetna  lhota ", 1), "kvetna  lhota ": ("kvetna  lhota ", 2), "bay 3": ("Bay 3", 1),
        "Bay 3": ("Bay 3", 1), "bay3": ("bay3", 1), "": ("", 1), " 　": ("", 1)}


def test_episodes_end_only_at_the_lower_limit(spark):
    values = [25, 30, 25, 31, float("inf"), 20, 25, 19, 40, None, 21]
    rows = [("a", t, v and float(v), 1, t) for t, v in enumerate(values)]
    rows += [rows[1], ("a", 1, 99.0, 0, 9), (None, 5, 30.0, 1, 1)]  # a repeated row, an older write, a row without an id
    df = spark.createDataFrame(rows, "id string, time_ns long, v double, batch_no long, line_no long")
    got = {tuple(r) for r in series.alert_episodes(df, "id", "v", 30, 20).collect()}
    assert got == {("a", 1, 5, 3, 31.0), ("a", 8, None, 2, 40.0), (None, 5, None, 1, 30.0)}
    assert series.alert_episodes(df.limit(0), "id", "v", 30, 20).collect() == []
    with pytest.raises(ValueError):
        series.alert_episodes(df, "id", "v", 20, 20)
