"""Validation of parsed lines: type conflicts against the stored or first-seen schema,
partial and strict requests, line statuses and the reject report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .joins import lookup_join
from .parse import value

ACCEPTED, REJECTED, BATCH_REJECTED = "accepted", "rejected", "batch_rejected"
LINE_KEY = ["batch_id", "line_number"]
COLUMN_KEY = ["database", "measurement", "column_name"]


def column_set() -> Column:
    """Names and kinds of a line's columns; null for a malformed line."""
    tags = F.transform(F.map_keys("tags"), lambda k: F.struct(k.alias("column_name"), F.lit("tag").alias("kind")))
    fields = F.transform(F.map_entries("fields"), lambda e: F.struct(e["key"].alias("column_name"),
                                                                     e["value"]["type"].alias("kind")))
    return F.concat(tags, fields)


def line_columns(wellformed: DataFrame) -> DataFrame:
    """One row per (line, column) of well-formed lines: its kind is 'tag' or the field type."""
    return wellformed.select(*LINE_KEY, "database", "measurement", F.inline(column_set()))


def first_lines(wellformed: DataFrame) -> DataFrame:
    """The first line of each measurement with each set of columns, as ``columns``.

    Lines that share a set have the same type conflicts, and the first line with a column is among
    these, so types are settled on few rows.  Grouping by request first keeps to plain minima, which
    need no sort.
    """
    own = ["database", "measurement", "columns"]
    per_request = (wellformed.select(*LINE_KEY, "database", "measurement", column_set().alias("columns"))
                   .groupBy(*own, "batch_id").agg(F.min("line_number").alias("line_number")))
    return per_request.groupBy(*own).agg(F.min(F.struct(*LINE_KEY)).alias("_first")).select("_first.*", *own)


def columns_of(firsts: DataFrame) -> DataFrame:
    """One row per column of :func:`first_lines`, like :func:`line_columns`."""
    return firsts.select(*LINE_KEY, "database", "measurement", F.inline("columns"))


def declared_kinds(catalogue: DataFrame) -> DataFrame:
    """Stored schema as (database, measurement, column_name, declared): 'tag' or a field type."""
    return (catalogue.filter(F.col("role").isin("tag", "field"))
            .select(*COLUMN_KEY, F.when(F.col("role") == "tag", F.lit("tag")).otherwise(F.col("data_type"))
                    .alias("declared")))


def expected_kinds(columns: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Expected kind of every column seen: the stored one, else that of the first well-formed
    line holding it by (batch_id, line_number).  A min over a struct: partial per task, so a
    column present on every line still shuffles only one row per task."""
    first = columns.groupBy(*COLUMN_KEY).agg(F.min(F.struct(*LINE_KEY, "kind"))["kind"].alias("first_kind"))
    stored = declared_kinds(catalogue)
    return (lookup_join(first, stored, COLUMN_KEY, "left")
            .select(*COLUMN_KEY, F.coalesce("declared", "first_kind").alias("expected_type")))


def type_conflicts(columns: DataFrame, expected: DataFrame) -> DataFrame:
    """One row per conflicting (line, column) with the expected and actual type names.

    ``expected`` has one row per distinct column; AQE broadcasts it once its real size is
    known to be small, and shuffles both sides otherwise.
    """
    return (columns.join(expected, COLUMN_KEY, "inner")
            .filter(F.col("kind") != F.col("expected_type"))
            .select(*LINE_KEY, *COLUMN_KEY, "expected_type", F.col("kind").alias("actual_type")))


def conflict_message(column: Column, expected: Column, actual: Column) -> Column:
    return F.concat(F.lit("invalid column type for column '"), column, F.lit("', expected "), expected,
                    F.lit(", got "), actual)


def line_statuses(parsed: DataFrame, catalogue: DataFrame, partial: Column | None = None) -> DataFrame:
    """Status of every parsed line: accepted, rejected (own error) or batch_rejected.

    ``parsed`` carries request columns (database, accept_partial, received_ns) next to the
    parse result.  A line is rejected for a parse error or a type conflict; in a strict
    request (``partial`` false; by default the request's accept_partial) any rejected line
    turns the request's other good lines to batch_rejected.  A line without time takes its
    request's arrival time.

    Conflicts are found once per set of columns, and the sets and requests with errors are usually
    few, so the lines themselves are not shuffled.
    """
    firsts = first_lines(parsed.filter(F.col("error").isNull())).checkpoint(eager=True)
    columns = columns_of(firsts)
    per_set = (type_conflicts(columns, expected_kinds(columns, catalogue)).groupBy(*LINE_KEY)
               .agg(F.min(F.struct("column_name", "expected_type", "actual_type")).alias("_c"))
               .join(firsts, LINE_KEY).select("database", "measurement", F.col("columns").alias("_columns"), "_c")
               .checkpoint(eager=True))
    partial = F.coalesce(F.col("accept_partial"), F.lit(True)) if partial is None else partial
    lines = (lookup_join(parsed.withColumn("_columns", column_set()), per_set, ["database", "measurement", "_columns"])
             .withColumn("_own_error", F.coalesce(F.col("error"), conflict_message(
                 F.col("_c.column_name"), F.col("_c.expected_type"), F.col("_c.actual_type"))))
             .withColumn("_partial", partial))
    bad_requests = lines.filter(F.col("_own_error").isNotNull() & ~F.col("_partial")).select("batch_id").distinct() \
        .withColumn("_request_bad", F.lit(True)).checkpoint(eager=True)
    out = lookup_join(lines, bad_requests, ["batch_id"])
    status = (F.when(F.col("_own_error").isNotNull(), F.lit(REJECTED))
              .when(F.coalesce(F.col("_request_bad"), F.lit(False)), F.lit(BATCH_REJECTED))
              .otherwise(F.lit(ACCEPTED)))
    time_ns = F.when(F.col("error").isNull(), F.coalesce(F.col("time_ns"), F.col("received_ns")))
    return (out.withColumn("status", status).withColumn("time_ns", time_ns)
            .withColumn("parse_error", F.col("error")).withColumn("error", F.col("_own_error"))
            .withColumn("conflict", F.col("_c"))
            .drop("_c", "_columns", "_own_error", "_partial", "_request_bad"))


def integers_as_floats(fields: Column, column: str) -> Column:
    """Fields with an integer in ``column`` taken as a float, beyond 2**53 as the nearest one."""
    return F.transform_values(fields, lambda name, x: F.when(
        (name == column) & (x["type"] == "integer"), value(type=F.lit("float"), f=x["i"])).otherwise(x))


def exact_number(x: Column, expected: Column) -> Column:
    """Number ``x`` as a value of the other numeric type, null unless that holds it exactly."""
    # the greatest float below 2**63 is the last that 64 bits hold; a cast lets 2**63 itself pass
    as_float, as_integer = x["i"].cast("double"), F.when(x["f"] < 2.0 ** 63, x["f"].try_cast("bigint"))
    return (F.when((x["type"] == "integer") & (expected == "float") & (as_float < 2.0 ** 63)
                   & (as_float.try_cast("bigint") == x["i"]),
                   value(type=F.lit("float"), f=as_float))
            .when((x["type"] == "float") & (expected == "integer") & (as_integer.cast("double") == x["f"]),
                  value(type=F.lit("integer"), i=as_integer)))


def repair_lines(lines: DataFrame, conflicts: DataFrame) -> DataFrame:
    """Refused lines with the numbers of the wrong numeric type converted, and ``action``.

    ``lines`` are rejected and batch_rejected lines with their parse result, ``conflicts`` all their
    type conflicts.  A rejected line can be repaired if it is well-formed and every conflict is a number
    that the expected type holds exactly.  ``action`` is 'repaired', 'released' (a good line of a
    strict request whose other lines can all be repaired) or 'kept'.
    """
    per_line = conflicts.groupBy(*LINE_KEY).agg(
        F.map_from_entries(F.collect_list(F.struct("column_name", "expected_type"))).alias("_expected"),
        F.bool_or((F.col("actual_type") == "tag") | (F.col("expected_type") == "tag")).alias("_roles"))
    fixed = F.transform_values("fields", lambda name, x: F.when(F.col("_expected")[name].isNull(), x)
                               .otherwise(exact_number(x, F.col("_expected")[name])))
    read = (lines.join(per_line, LINE_KEY, "left")
            .withColumn("_fixed", F.when(F.col("_expected").isNull(), F.col("fields")).otherwise(fixed)))
    good = F.col("parse_error").isNull() & ~F.coalesce("_roles", F.lit(False)) & ~F.exists(F.map_values("_fixed"), lambda x: x.isNull())
    read = read.withColumn("_good", F.coalesce(good, F.lit(False)))
    strict = ~F.coalesce("accept_partial", F.lit(True))
    stuck = read.filter(strict & ~F.col("_good")).select("batch_id").distinct().withColumn("_stuck", F.lit(True))
    action = (F.when(F.col("_stuck") | ~F.col("_good"), F.lit("kept"))
              .when(F.col("status") == REJECTED, F.lit("repaired")).otherwise(F.lit("released")))
    return (read.join(stuck, "batch_id", "left").withColumn("action", action)
            .withColumn("fields", F.when(F.col("action") == "kept", F.col("fields")).otherwise(F.col("_fixed")))
            .drop("_expected", "_roles", "_fixed", "_good", "_stuck"))


def rendered(number: Column, message: Column, original: Column) -> Column:
    """'line N: message (original)', leaving out absent parts."""
    head = F.when(number.isNotNull(), F.concat(F.lit("line "), number.cast("string"), F.lit(": "))).otherwise(F.lit(""))
    tail = F.when(original.isNotNull(), F.concat(F.lit(" ("), original, F.lit(")"))).otherwise(F.lit(""))
    return F.concat(head, F.coalesce(message, F.lit("")), tail)
