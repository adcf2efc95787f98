"""Running aggregates against brute force, and re-runs of table-writing jobs."""

import random

import pytest
from pyspark.sql import functions as F

from pointframe.functions.times import bucket_start
from pointframe.operators.scan import positions, running
from pointframe.plans import measurements as m


@pytest.mark.parametrize("inclusive", [True, False])
def test_running_max_and_sum_match_brute_force(spark, inclusive):
    rnd = random.Random(7)
    # made-up sequences: one hot key, a null key, repeated times and null values
    rows = [(rnd.choice(["hot"] * 6 + ["a", "b", None]), rnd.randrange(0, 500), rnd.choice([None, rnd.randrange(-50, 50)]))
            for _ in range(600)]
    rows = [(i, k, t, v) for i, (k, t, v) in enumerate(rows)]
    df = spark.createDataFrame(rows, "rid long, k string, t long, v long")
    order = [F.col("t"), F.col("rid")]
    seg = bucket_start(F.col("t"), 37)
    got_max = {r.rid: r.m for r in running(df, F.col("v"), order, ["k"], seg, "m", "max", inclusive).collect()}
    got_sum = {r.rid: r.s for r in running(df, F.col("v"), order, ["k"], seg, "s", "sum", inclusive).collect()}
    for rid, k, t, v in rows:
        before = [v2 for rid2, k2, t2, v2 in rows if k2 == k and ((t2, rid2) < (t, rid) or (inclusive and rid2 == rid))
                  and v2 is not None]
        assert got_max[rid] == (max(before) if before else None)
        assert got_sum[rid] == sum(before)


def test_positions_are_a_permutation_in_order(spark):
    rnd = random.Random(3)
    rows = [(i, rnd.randrange(0, 1000)) for i in range(500)]
    df = spark.createDataFrame(rows, "rid long, t long")
    got = positions(df, [F.col("t"), F.col("rid")], bucket_start(F.col("t"), 100)).collect()
    by_pos = sorted(got, key=lambda r: r.position)
    assert [r.position for r in by_pos] == list(range(1, 501))
    assert [(r.t, r.rid) for r in by_pos] == sorted((t, rid) for rid, t in rows)


@pytest.mark.parametrize("job", [m.downsample_write_back, m.merge_points, m.backfill_rollup_late_days])
def test_rerun_leaves_the_same_rows(spark, sf0001, job):
    first = sorted(map(tuple, job(spark, sf0001).collect()), key=repr)
    second = sorted(map(tuple, job(spark, sf0001).collect()), key=repr)
    assert first == second and first


@pytest.mark.parametrize("job", [m.order_by_time, m.reporting_gaps, m.activity_sessions, m.rate_of_change,
                                 m.asof_stat_for_temperature, m.late_row_report, m.location_changes])
def test_results_do_not_depend_on_partitioning(spark, sf0001, job):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = sorted(map(tuple, job(spark, sf0001).collect()), key=repr)
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = sorted(map(tuple, job(spark, sf0001).collect()), key=repr)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many and one
