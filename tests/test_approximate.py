"""Approximate queries against exact answers computed here from the same rows."""

from collections import defaultdict

import pytest

from pointframe.functions.times import NS_PER_DAY, NS_PER_HOUR
from pointframe.plans import measurements as m
from pointframe.sources import tables as tb


def test_percentiles_within_rank_tolerance(spark, sf001):
    values = defaultdict(list)
    for r in tb.sensor(spark, sf001).select("time_ns", "hVel").collect():
        if r.hVel is not None:
            values[r.time_ns - r.time_ns % NS_PER_HOUR].append(r.hVel)
    got = {r.hour_start_ns: r for r in m.approx_bucket_percentiles(spark, sf001).collect()}
    assert set(got) == set(values)
    for hour, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[hour].n == n
        for q, v in ((0.5, got[hour].p50), (0.95, got[hour].p95)):
            ranks = [i for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(i - q * n) for i in ranks) <= max(1.0, 0.01 * n) + 1


def test_series_cardinality_within_five_percent(spark, sf001):
    series, rows = defaultdict(set), defaultdict(int)
    for r in tb.sensor(spark, sf001).select("time_ns", "id", "location", "model", "name").collect():
        day = r.time_ns - r.time_ns % NS_PER_DAY
        series[day].add((r.id, r.location, r.model, r.name))
        rows[day] += 1
    got = {r.day_start_ns: r for r in m.approx_series_cardinality(spark, sf001).collect()}
    assert set(got) == set(series)
    for day, s in series.items():
        assert got[day].rows == rows[day]
        assert abs(got[day].series_estimate - len(s)) <= 0.05 * len(s)


def test_wide_to_points_round_trip(spark, sf0001):
    from pyspark.sql import functions as F

    from pointframe.plans import points
    from pointframe.sources.tables import SENSOR_FIELDS, SENSOR_TAGS

    pts = points.wide_to_points(spark, sf0001)
    back = pts.select(*[F.col("tags")[t].alias(t) for t in SENSOR_TAGS],
                      *[F.col("fields")[f]["f"].alias(f) for f in SENSOR_FIELDS], "time_ns")
    stored = tb.sensor(spark, sf0001).select(*SENSOR_TAGS, *SENSOR_FIELDS, "time_ns")
    assert back.exceptAll(stored).count() == 0 and stored.exceptAll(back).count() == 0


@pytest.mark.parametrize("days", [1, 7])
def test_series_counts_from_summaries(spark, sf001, days):
    seen = {}
    for r in spark.read.parquet(f"{sf001}/sensor_data.parquet").select("id", "location", "model", "name", "time_ns").distinct().collect():
        seen.setdefault(r.time_ns // 86_400_000_000_000, set()).add(r[:4])
    want = {day: len(set().union(*(seen.get(day - n, ()) for n in range(days)))) for day in seen}
    first = m.series_count_from_summaries(spark, sf001, days).collect()
    assert {r.day.toordinal() - 719163 for r in first} == set(want) and len(first) == len(want)
    assert all(r.series_estimate == pytest.approx(want[r.day.toordinal() - 719163], rel=0.05) for r in first)
    renewed = m.series_count_from_summaries(spark, sf001, days, since_batch_no=10**12).collect()
    assert len(renewed) == len(want)
