"""Line-protocol ingest jobs: raw requests (``lp_batches`` + ``lp_records``) to numbered lines,
typed points, type-checked statuses, stored measurement tables and reject reports, against
the stored schema catalogue (``column_types``)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import session as sess
from ..functions.times import NS_PER_HOUR, bucket_start, instant_ns
from ..operators import parse as lp
from ..operators import compact, query, rollup, store, validate as vd
from ..operators.scan import running
from ..sources import tables as tb
from .points import encoded_points

DEFAULT_DATABASE = "telemetry"


def requests(spark: SparkSession, root: str, default_database: str = DEFAULT_DATABASE) -> DataFrame:
    """Request options with the defaults resolved (database, and null precision = ns)."""
    return tb.lp_batches(spark, root).select(
        "batch_id", "source", F.coalesce("database", F.lit(default_database)).alias("database"),
        "precision", "accept_partial", "received_ns", "attempt")


def unique_records(spark: SparkSession, root: str) -> DataFrame:
    """Records with copies (same record_id) delivered once."""
    return lp.unique_records(tb.lp_records(spark, root))


def numbered_lines(spark: SparkSession, root: str) -> DataFrame:
    return lp.record_lines(tb.lp_records(spark, root))


def parsed_lines(spark: SparkSession, root: str, default_database: str = DEFAULT_DATABASE) -> DataFrame:
    """Numbered lines of every request, parsed in their request's precision, with its options."""
    lines = numbered_lines(spark, root).join(requests(spark, root, default_database), "batch_id", "left")
    return lp.parse(lines, F.col("precision"))


def staged_parsed_lines(spark: SparkSession, root: str, default_database: str = DEFAULT_DATABASE) -> DataFrame:
    """Parsed lines written once to the checkpoint folder.

    Validation reads the parse result several times (first-seen types, conflicts, statuses);
    the checkpoint parses once and cuts the lineage, so a lost executor re-reads the files
    instead of re-running the parse.
    """
    sess.checkpoint_dir(spark)
    return parsed_lines(spark, root, default_database).checkpoint(eager=True)


def statuses(spark: SparkSession, root: str, partial: Column | None = None,
             default_database: str = DEFAULT_DATABASE) -> DataFrame:
    """Every line with its status; ``partial`` overrides each request's accept_partial."""
    return vd.line_statuses(staged_parsed_lines(spark, root, default_database), tb.column_types(spark, root), partial)


LOG_COLUMNS = ["batch_id", "line_number", "database", "measurement", "time_ns", "status", "error"]


def _reject_rows(lines: DataFrame) -> DataFrame:
    return lines.select("batch_id", "source", "line_number", "status", F.col("error").alias("error_message"),
                        F.col("line").alias("original_line"))


def _write_log(lines: DataFrame, base: str, load: str) -> None:
    """Every line with its status, and one reject row per line that is not stored."""
    log = lines.select(*LOG_COLUMNS, "source", F.col("line").alias("original_line"))
    store.write_keyed(log, f"{base}/lines", load)
    _reject_rows(lines.filter(F.col("status") != vd.ACCEPTED)).write.mode("overwrite").parquet(f"{base}/rejects/load={load}")


def _store(spark: SparkSession, root: str, lines: DataFrame, load: str, tables: str = "ingest") -> str:
    """Write the line log, accepted points per measurement and one reject row per rejected line.

    Returns the folder of this load's line log (every line with its status), so callers
    read the result back instead of validating again.
    """
    base = sess.table_dir(spark, root, tables)
    lines = lines.persist()
    _write_log(lines, base, load)
    accepted = lines.filter(F.col("status") == vd.ACCEPTED)
    schema = store.evolve_schema(accepted, tb.column_types(spark, root))
    store.write_points(spark, accepted, schema, f"{base}/measurements", load)
    lines.unpersist()
    return f"{base}/lines/load={load}"


# --- whole ingest -------------------------------------------------------------------------------

def ingest_line_protocol(spark: SparkSession, root: str, default_database: str = DEFAULT_DATABASE,
                         write: bool = True) -> DataFrame:
    """Ingest all requests: status of every numbered non-blank line.

    Accepted points are stored per database and measurement (partitioned by date), and
    rejected lines go to a rejects table; re-running replaces this input's rows.
    """
    lines = statuses(spark, root, None, default_database)
    if write:
        schema = lines.select(*LOG_COLUMNS).schema
        log = _store(spark, root, lines, load=f"batch-{sess.dataset_key(root)}")
        lines = rollup.read_back(spark, log.rpartition("/")[0], schema, f"load = '{log.rpartition('=')[2]}'")
    return lines.select("batch_id", "line_number", "database", "measurement", "time_ns", "status", "error")


DAILY_ROOM_TEMPERATURE = """
SELECT room, date AS day, count(temp) AS readings, avg(temp) AS mean_temp
FROM home
WHERE time_ns >= :start AND time_ns < :end
  AND date >= date_add(DATE'1970-01-01', CAST(:start div 86400000000000 AS INT))
  AND date <= date_add(DATE'1970-01-01', CAST(:end div 86400000000000 AS INT))
GROUP BY room, date
HAVING count(temp) > 0"""


def query_ingested_database(spark: SparkSession, root: str, database: str = "telemetry",
                            text: str = DAILY_ROOM_TEMPERATURE, params: dict | None = None) -> DataFrame:
    """Ingest all requests, then run SQL with bound parameters over what one database stores.

    Every measurement of ``database``, and none of another one, is a table under its own name.
    The SQL runs in a session of its own, so the caller's views stay as they are.  By default:
    daily mean temperature per room over two weeks.
    """
    ingest_line_protocol(spark, root)
    session = spark.newSession()
    stored = store.database_measurements(session, f"{sess.table_dir(spark, root, 'ingest')}/measurements", database)
    query.register_measurements(stored)
    if params is None and text == DAILY_ROOM_TEMPERATURE:
        params = {"start": instant_ns("2026-03-09T00:00:00Z"), "end": instant_ns("2026-03-23T00:00:00Z")}
    return query.run_sql(session, text, params)


def strict_batch_write(spark: SparkSession, root: str, default_database: str = DEFAULT_DATABASE) -> DataFrame:
    """Every request strict: a request with any bad line stores nothing.

    Per request: lines, stored, and the lowest-numbered bad line with its message.  Lines are
    validated first; only requests without a bad line are written.
    """
    lines = statuses(spark, root, F.lit(False), default_database)
    _store(spark, root, lines, load=f"batch-{sess.dataset_key(root)}", tables="ingest_strict")
    per = lines.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.min(F.when(F.col("status") == vd.REJECTED, F.struct("line_number", "error"))).alias("_first"))
    out = requests(spark, root, default_database).select("batch_id").join(per, "batch_id", "left")
    lines_n = F.coalesce(F.col("lines"), F.lit(0)).cast("long")
    return out.select("batch_id", lines_n.alias("lines"),
                      F.when(F.col("_first").isNull(), lines_n).otherwise(F.lit(0)).cast("long").alias("stored"),
                      F.col("_first.line_number").alias("first_error_line"), F.col("_first.error").alias("first_error"))


def partial_batch_write(spark: SparkSession, root: str, default_database: str = DEFAULT_DATABASE) -> DataFrame:
    """Every request partial: store every good line, report every bad one; counts per request."""
    lines = statuses(spark, root, F.lit(True), default_database)
    _store(spark, root, lines, load=f"batch-{sess.dataset_key(root)}", tables="ingest_partial")
    per = lines.groupBy("batch_id").agg(F.count(F.lit(1)).alias("lines"),
                                        F.count(F.when(F.col("status") == vd.ACCEPTED, 1)).alias("stored"))
    out = requests(spark, root, default_database).select("batch_id").join(per, "batch_id", "left")
    n = F.coalesce(F.col("lines"), F.lit(0)).cast("long")
    s = F.coalesce(F.col("stored"), F.lit(0)).cast("long")
    return out.select("batch_id", n.alias("lines"), s.alias("stored"), (n - s).alias("rejected"))


def replay_rejected_lines(spark: SparkSession, root: str, default_database: str = DEFAULT_DATABASE) -> DataFrame:
    """Ingest all requests, then go through the refused lines again: what each of them came to.

    Numbers of the wrong numeric type are converted where the expected type holds them exactly (88i
    becomes 88.0).  Lines that are then valid are stored, and lines held back by them are released;
    the rest stays in the rejects table with its error.  Stored lines are a load of their own and the
    rejects are written as a whole, so running again stores nothing twice.
    """
    base, load = sess.table_dir(spark, root, "ingest"), f"batch-{sess.dataset_key(root)}"
    catalogue = tb.column_types(spark, root)
    parsed = staged_parsed_lines(spark, root, default_database)
    lines = vd.line_statuses(parsed, catalogue).checkpoint(eager=True)
    _store(spark, root, lines, load)

    columns = vd.line_columns(parsed.filter(F.col("error").isNull()))
    conflicts = vd.type_conflicts(columns, vd.expected_kinds(columns, catalogue))
    replayed = vd.repair_lines(lines.filter(F.col("status") != vd.ACCEPTED), conflicts).checkpoint(eager=True)
    points = replayed.filter(F.col("action") != "kept")
    store.write_points(spark, points, store.evolve_schema(points, catalogue), f"{base}/measurements", f"replay-{sess.dataset_key(root)}")
    _reject_rows(replayed.filter(F.col("action") == "kept")).write.mode("overwrite").parquet(f"{base}/rejects/load={load}")
    return replayed.select("batch_id", "line_number", "action")


def change_column_type(spark: SparkSession, root: str, database: str = "lab", measurement: str = "home", column: str = "temp",
                       default_database: str = DEFAULT_DATABASE) -> DataFrame:
    """Ingest all requests, then change a stored column from integer to float: the lines that this changes.

    What is stored is converted, and lines that only the old type kept out are stored too, with the good
    lines of strict requests that have no bad line left.  ``change`` is 'converted' or 'admitted'; ``value``
    is the line's float in the column, null if it has none.  Line log, rejects and schema are then as if the
    column had always been float.  The store is separate from the other ingest jobs', which keep the old
    type; running again changes nothing in it.
    """
    base, key = sess.table_dir(spark, root, "ingest_retyped"), sess.dataset_key(root)
    load, catalogue = f"batch-{key}", tb.column_types(spark, root)
    lines = vd.line_statuses(staged_parsed_lines(spark, root, default_database), catalogue).checkpoint(eager=True)
    _store(spark, root, lines, load, "ingest_retyped")

    own = (F.col("database") == database) & (F.col("measurement") == measurement)
    declared = catalogue.withColumn("data_type", F.when(
        own & (F.col("column_name") == column) & (F.col("data_type") == "integer"), "float").otherwise(F.col("data_type")))
    sent = F.when(own, F.col("fields")[column])
    again = lines.select(*[c for c in lines.columns if c not in ("status", "error", "parse_error", "conflict", "fields")],
                         F.col("parse_error").alias("error"), F.col("status").alias("before"), sent["type"].alias("sent_type"),
                         F.when(own, vd.integers_as_floats(F.col("fields"), column)).otherwise(F.col("fields")).alias("fields"))
    after = vd.line_statuses(again, declared).checkpoint(eager=True)
    accepted = after.filter(F.col("status") == vd.ACCEPTED)
    admitted = accepted.filter(F.col("before") != vd.ACCEPTED)

    schema = store.evolve_schema(accepted, declared).checkpoint(eager=True)
    compact.change_to_float(spark, f"{base}/measurements", database, measurement, column)
    store.write_keyed(schema, f"{base}/column_types", load)
    store.write_points(spark, admitted, schema, f"{base}/measurements", f"admitted-{key}")
    _write_log(after, base, load)
    change = F.when(F.col("before") != vd.ACCEPTED, "admitted").when(F.col("sent_type") == "integer", "converted")
    return (accepted.select("batch_id", "line_number", "measurement", change.alias("change"), F.when(own, F.col("fields")[column]["f"]).alias("value"))
            .filter("change is not null"))


def send_built_points(spark: SparkSession, root: str, default_database: str = DEFAULT_DATABASE) -> DataFrame:
    """Send all built points, each with its request, and store the valid ones: what became of each point.

    A point that cannot be written as a line is not sent and does not affect the rest of its request.
    Times are sent in nanoseconds, whatever the request's precision.  A point's id is its line number,
    so rejects and stored rows name the point; running again replaces them.
    """
    load, tables = f"batch-{sess.dataset_key(root)}", "sent_points"
    points = (encoded_points(spark, root).withColumnRenamed("error", "not_encoded")
              .join(requests(spark, root, default_database), "batch_id", "left").checkpoint(eager=True))
    sent = points.filter(F.col("line").isNotNull()).withColumnRenamed("point_id", "line_number")
    parsed = lp.parse(sent, F.lit("ns")).checkpoint(eager=True)
    lines = vd.line_statuses(parsed, tb.column_types(spark, root))
    schema = lines.select(*LOG_COLUMNS).schema
    _store(spark, root, lines, load, tables)
    log = rollup.read_back(spark, f"{sess.table_dir(spark, root, tables)}/lines", schema, f"load = '{load}'")
    unsent = points.filter(F.col("line").isNull()).select(
        "point_id", "database", F.lit("not_sent").alias("status"), F.lit(None).cast("long").alias("time_ns"),
        F.col("not_encoded").alias("error"))
    return log.select(F.col("line_number").alias("point_id"), "database", "status",
                      F.when(F.col("status") == vd.ACCEPTED, F.col("time_ns")).alias("time_ns"),
                      F.when(F.col("status") == vd.REJECTED, F.col("error")).alias("error")).unionByName(unsent)


# --- parts of ingest ------------------------------------------------------------------------------

def split_records_into_lines(spark: SparkSession, root: str) -> DataFrame:
    """Numbered non-blank lines of each request body."""
    return numbered_lines(spark, root)


def parse_lines(spark: SparkSession, root: str) -> DataFrame:
    """Numbered lines parsed into typed points (time in nanoseconds) or an error."""
    return parsed_lines(spark, root).select("batch_id", "line_number", "measurement", "tags", "fields",
                                            "time_ns", "error")


def quarantine_malformed_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every numbered line flagged malformed or not; malformed lines go to a quarantine table.

    Lines are parsed once, for the table and the result.
    """
    sess.checkpoint_dir(spark)
    out = (parsed_lines(spark, root).select("batch_id", "line_number", F.col("error").isNotNull().alias("malformed"),
                                            "error", F.col("line").alias("original_line")).checkpoint(eager=True))
    store.write_keyed(out.filter("malformed"), sess.table_dir(spark, root, "ingest/quarantine"),
                      f"batch-{sess.dataset_key(root)}")
    return out


def _columns_and_expected(spark: SparkSession, root: str, default_database: str):
    wellformed = staged_parsed_lines(spark, root, default_database).filter(F.col("error").isNull())
    columns = vd.line_columns(wellformed)
    expected = vd.expected_kinds(columns, tb.column_types(spark, root))
    return wellformed, columns, expected


def reject_type_conflicts(spark: SparkSession, root: str, default_database: str = DEFAULT_DATABASE) -> DataFrame:
    """Every (line, column) whose type disagrees with the stored or first-seen type."""
    _, columns, expected = _columns_and_expected(spark, root, default_database)
    return vd.type_conflicts(columns, expected)


def type_conflict_summary(spark: SparkSession, root: str, default_database: str = DEFAULT_DATABASE) -> DataFrame:
    """Per field column and sent type: lines sending it, the expected type, and whether it conflicts."""
    _, columns, expected = _columns_and_expected(spark, root, default_database)
    sent = (columns.filter(F.col("kind") != "tag")
            .groupBy(*vd.COLUMN_KEY, F.col("kind").alias("sent_type")).agg(F.count(F.lit(1)).alias("lines")))
    return (sent.join(expected, vd.COLUMN_KEY, "left")
            .select(*vd.COLUMN_KEY, "sent_type", "lines", "expected_type",
                    (F.col("sent_type") != F.col("expected_type")).alias("conflicting")))


def stamp_missing_time(spark: SparkSession, root: str) -> DataFrame:
    """Well-formed lines' times, a line without one taking its request's arrival time."""
    # A filter right on the parse result would be moved below it and repeat its steps for every use of
    # them; columns that come out of an array stay where they are.
    time = F.struct(F.coalesce("time_ns", "received_ns").alias("time_ns"), F.col("time_ns").isNull().alias("stamped"),
                    F.col("error").isNull().alias("wellformed"))
    return (parsed_lines(spark, root).select("batch_id", "line_number", F.inline(F.array(time)))
            .filter("wellformed").drop("wellformed"))


def reject_report(spark: SparkSession, root: str) -> DataFrame:
    """One readable row per rejected line: 'line N: message (original)'."""
    lines = statuses(spark, root).filter(F.col("status") == vd.REJECTED)
    return lines.select("batch_id", "source", "line_number", F.col("error").alias("error_message"),
                        F.col("line").alias("original_line"),
                        vd.rendered(F.col("line_number"), F.col("error"), F.col("line")).alias("rendered"))


def reject_kind(parse_error: Column) -> Column:
    return F.when(parse_error.isNotNull(), lp.error_kind(parse_error)).otherwise(F.lit("type_conflict"))


def reject_counts(rejected: DataFrame) -> DataFrame:
    """Rejected lines and distinct requests per (source, kind)."""
    return (rejected.groupBy("source", reject_kind(F.col("parse_error")).alias("kind"))
            .agg(F.count(F.lit(1)).alias("lines"), F.count_distinct("batch_id").alias("batches")))


def reject_counts_by_kind(spark: SparkSession, root: str) -> DataFrame:
    """How many lines each kind of error rejected, per source writer."""
    return reject_counts(statuses(spark, root).filter(F.col("status") == vd.REJECTED))


def source_ingest_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per writer and hour of arrival: requests, and lines accepted and rejected."""
    lines = statuses(spark, root)
    per_request = lines.groupBy("batch_id").agg(
        F.count(F.when(F.col("status") == vd.ACCEPTED, 1)).alias("a"),
        F.count(F.when(F.col("status") == vd.REJECTED, 1)).alias("r"),
        F.count(F.when(F.col("status") == vd.BATCH_REJECTED, 1)).alias("br"))
    req = requests(spark, root).select("batch_id", "source", bucket_start(F.col("received_ns"), NS_PER_HOUR)
                                       .alias("hour_start_ns"))
    joined = req.join(per_request, "batch_id", "left").na.fill(0, ["a", "r", "br"])
    agg = joined.groupBy("source", "hour_start_ns").agg(
        F.count(F.lit(1)).alias("requests"), F.sum("a").cast("long").alias("accepted"),
        F.sum("r").cast("long").alias("rejected"), F.sum("br").cast("long").alias("batch_rejected"))
    total = F.col("accepted") + F.col("rejected") + F.col("batch_rejected")
    return agg.withColumn("reject_rate", F.when(total > 0, (F.col("rejected") + F.col("batch_rejected")) / total))


def evolve_schema(spark: SparkSession, root: str) -> DataFrame:
    """Schema of each measurement after ingest; the updated catalogue is written as a table
    (one partition per load, replaced when the same load runs again)."""
    lines = statuses(spark, root)
    schema = store.evolve_schema(lines.filter(F.col("status") == vd.ACCEPTED), tb.column_types(spark, root))
    load = f"batch-{sess.dataset_key(root)}"
    path = sess.table_dir(spark, root, "ingest/column_types")
    store.write_keyed(schema, path, load)
    return spark.read.parquet(f"{path}/load={load}")


def store_points_by_measurement(spark: SparkSession, root: str) -> DataFrame:
    """Store accepted points per database and measurement; one summary row per table."""
    lines = statuses(spark, root)
    _store(spark, root, lines, load=f"batch-{sess.dataset_key(root)}")
    accepted = lines.filter(F.col("status") == vd.ACCEPTED)
    schema = store.evolve_schema(accepted, tb.column_types(spark, root))
    cols = schema.groupBy("database", "measurement").agg(
        F.array_sort(F.collect_list(F.when(F.col("role") == "tag", F.col("column_name")))).alias("tag_columns"),
        F.array_sort(F.collect_list(F.when(F.col("role") == "field", F.col("column_name")))).alias("field_columns"))
    stats = accepted.groupBy("database", "measurement").agg(
        F.count(F.lit(1)).alias("rows"), F.min("time_ns").alias("min_time_ns"), F.max("time_ns").alias("max_time_ns"))
    return stats.join(cols, ["database", "measurement"], "left").select(
        "database", "measurement", "rows", "tag_columns", "field_columns", "min_time_ns", "max_time_ns")


def dedupe_resent_records(spark: SparkSession, root: str, requests_per_segment: int = 4096) -> DataFrame:
    """Records delivered once, without requests that resend the request before them.

    A request with attempt 2 is a resend when its records, in seq order, equal those of the
    previous request (next lower batch_id) of the same source.  Only candidate pairs are
    compared, record against record, so no request is gathered in one place.
    """
    recs = unique_records(spark, root)
    batches = tb.lp_batches(spark, root).select("batch_id", "source", "attempt")
    prev = running(batches, F.col("batch_id"), [F.col("batch_id")], ["source"],
                   F.call_function("div", F.col("batch_id"), F.lit(requests_per_segment).cast("long")),
                   "_prev", how="max", inclusive=False)
    cand = prev.filter((F.col("attempt") == 2) & F.col("_prev").isNotNull()).select(
        F.col("batch_id").alias("_r"), F.col("_prev").alias("_p"))
    # Records are matched by their place in the request, so other seq numbers make no difference.
    ranked = running(recs, F.lit(1).cast("long"), [F.col("seq"), F.col("record_id")], ["batch_id"],
                     F.call_function("div", F.col("seq"), F.lit(4096)), "_place", how="sum")
    mine = ranked.join(cand, ranked.batch_id == cand._r).select("_r", "_place", F.struct("record").alias("_mine"))
    theirs = ranked.join(cand, ranked.batch_id == cand._p).select("_r", "_place", F.struct("record").alias("_theirs"))
    differ = (mine.join(theirs, ["_r", "_place"], "full_outer")
              .filter(~F.col("_mine").eqNullSafe(F.col("_theirs")))
              .select("_r").distinct())
    resends = cand.join(differ, "_r", "left_anti").select(F.col("_r").alias("batch_id"))
    return recs.join(resends, "batch_id", "left_anti").select("record_id", "batch_id", "seq", "record")
