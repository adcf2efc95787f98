"""Sending built points: every point has one outcome, and stored values are the ones that were sent."""

import math

from pointframe import session as sess
from pointframe.operators import store
from pointframe.plans import ingest, points


def stored_values(spark, root):
    """Every stored tag and field value that is not null, by point and column name."""
    folder = f"{sess.table_dir(spark, root, 'sent_points')}/measurements"
    columns, found, rows = store.stored_columns(spark, folder), {}, 0
    for database in {d for d, _ in columns}:
        for measurement, table in store.database_measurements(spark, folder, database).items():
            for row in table.collect():
                rows += 1
                for name, (stored, _) in columns[database, measurement].items():
                    if row[stored] is not None:
                        found[row.line_no, name] = row[stored]
    return found, rows


def test_stored_points_equal_the_sent_ones(spark, sf0001):
    first = {r.point_id: r for r in ingest.send_built_points(spark, sf0001).collect()}
    again = ingest.send_built_points(spark, sf0001).collect()
    assert {r.point_id: r for r in again} == first and len(again) == len(first)
    encoded = {r.point_id: r for r in points.encode_point_lines(spark, sf0001).collect()}
    assert set(encoded) == set(first)
    assert all((r.status == "not_sent") == (encoded[i].line is None) for i, r in first.items())
    assert all(r.error == encoded[i].error for i, r in first.items() if r.status == "not_sent")

    accepted = {i for i, r in first.items() if r.status == "accepted"}
    found, rows = stored_values(spark, sf0001)
    assert rows == len(accepted) > 0 and {i for i, _ in found} == accepted
    checked = 0
    for point in spark.read.parquet(f"{sf0001}/point_writes.parquet").collect():
        last = {field.key: field for field in point.fields or []}  # of a field given twice, the last counts
        for key, field in last.items() if point.point_id in accepted else []:
            value = {"float": field.f, "integer": field.i, "string": field.s, "boolean": field.b}[field.type]
            if value is not None and not (field.type == "float" and not math.isfinite(value)):
                assert found[point.point_id, key] == value
                checked += 1
    assert checked > len(accepted) / 2
