"""Invariants of the ingest reports over the stored request tables."""

import os

import pytest
from pyspark.sql import functions as F

from pointframe.plans import ingest as ig


def _roots():
    base = os.environ["TEST_DATA_DIR"]
    found = [os.path.join(base, "sf0.01")]
    if os.path.isdir(os.path.join(base, "odd")):
        found.append(os.path.join(base, "odd"))
    return found


@pytest.mark.parametrize("root", _roots(), ids=os.path.basename)
def test_ingest_reports_agree(spark, root):
    lines = {(r.batch_id, r.line_number) for r in ig.split_records_into_lines(spark, root).collect()}
    statuses = ig.ingest_line_protocol(spark, root, write=False).collect()
    assert {(r.batch_id, r.line_number) for r in statuses} == lines and len(statuses) == len(lines)

    parsed = {(r.batch_id, r.line_number): r.error for r in ig.parse_lines(spark, root).collect()}
    quarantine = {(r.batch_id, r.line_number): r.malformed for r in ig.quarantine_malformed_lines(spark, root).collect()}
    assert quarantine == {k: e is not None for k, e in parsed.items()}

    partial_mode = {r.batch_id: r.accept_partial for r in
                    spark.read.parquet(f"{root}/lp_batches.parquet").select("batch_id", "accept_partial").collect()}
    by_request = {}
    for r in statuses:
        by_request.setdefault(r.batch_id, []).append(r)
        if r.status == "rejected":
            assert r.error is not None
        else:
            assert r.error is None
        if parsed[(r.batch_id, r.line_number)] is not None:
            assert r.status == "rejected" and r.measurement is None and r.time_ns is None
        else:
            assert r.time_ns is not None
    for bid, rows in by_request.items():
        statuses_here = {r.status for r in rows}
        if partial_mode.get(bid) is False and "rejected" in statuses_here:
            assert "accepted" not in statuses_here
        if partial_mode.get(bid) is not False:
            assert "batch_rejected" not in statuses_here

    partial = ig.partial_batch_write(spark, root).collect()
    assert all(r.stored + r.rejected == r.lines for r in partial)
    assert sum(r.lines for r in partial) == len(lines)
    strict = ig.strict_batch_write(spark, root).collect()
    assert all((r.stored == 0) == (r.first_error_line is not None) or r.lines == 0 for r in strict)

    rejected = [r for r in statuses if r.status == "rejected"]
    counts = ig.reject_counts_by_kind(spark, root).collect()
    assert sum(r.lines for r in counts) == len(rejected)
    report = ig.reject_report(spark, root).collect()
    assert len(report) == len(rejected)
    assert all(r.rendered.startswith(f"line {r.line_number}: ") for r in report)
    conflicts = ig.reject_type_conflicts(spark, root)
    assert conflicts.filter(F.col("expected_type") == F.col("actual_type")).count() == 0
