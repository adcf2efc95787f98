"""Jobs over the stored sensor, stat and temperature measurements.

Every job takes the session, the folder holding the stored tables and keyword parameters,
and returns a DataFrame; jobs that maintain a table also write it (see ``session``).
"""

from __future__ import annotations

import datetime as dt

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import session as sess
from ..functions.times import (NS_PER_DAY, NS_PER_HOUR, NS_PER_MIN, NS_PER_MS, NS_PER_S, NS_PER_US,
                               bucket_start, coarsen, duration_ns, instant_ns, utc_date)
from ..operators import query, rollup, series
from ..operators.scan import positions
from ..sources import tables as tb
from ..sources.tables import SENSOR_FIELDS, SENSOR_TAGS

DEFAULT_NOW = "2026-03-29T12:00:00Z"
# Segment width of running scans over sensor time series: bounds what one task holds.
SCAN_SEGMENT_NS = NS_PER_HOUR


def _sorted_columns(df: DataFrame, exclude=("time_ns", "batch_no", "line_no", "date")) -> list[str]:
    return sorted(c for c in df.columns if c not in exclude)


# --- reads and filters ---------------------------------------------------------------------

def scan_measurement(spark: SparkSession, root: str, measurement: str = "sensor_data") -> DataFrame:
    """Every row of a stored measurement: tags and fields in name order, then time_ns."""
    df = tb.read_table(spark, root, measurement)
    return df.select(*[F.col(f"`{c}`") for c in _sorted_columns(df)], "time_ns")


def sensor_history(spark: SparkSession, root: str, id: str = "1000007") -> DataFrame:
    """Every reading of one sensor, oldest first; the id is bound as a query parameter."""
    query.register_measurements({"sensor": tb.sensor(spark, root)})
    cols = ", ".join(f"`{c}`" for c in sorted(SENSOR_TAGS + SENSOR_FIELDS))
    return query.run_sql(spark, f"SELECT {cols}, time_ns FROM sensor WHERE id = :id "
                                "ORDER BY time_ns, batch_no, line_no", {"id": id}).select(
        *sorted(SENSOR_TAGS + SENSOR_FIELDS), "time_ns")


def latest_temperatures(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The newest ``n`` temperature readings (ties by location, then value; nulls last)."""
    df = tb.temperature(spark, root).select("time_ns", "location", "value")
    return query.latest(df, n, [F.col("time_ns").desc(), F.col("location").asc_nulls_last(),
                                F.col("value").asc_nulls_last()])


def latest_temperatures_at_location(spark: SparkSession, root: str, location: str = "Varnholm",
                                    n: int = 10) -> DataFrame:
    """The newest ``n`` readings at one exact location, bound as a parameter."""
    query.register_measurements({"temperature": tb.temperature(spark, root)})
    return query.run_sql(spark, "SELECT time_ns, location, value FROM temperature "
                                "WHERE location = :location "
                                "ORDER BY time_ns DESC, value ASC NULLS LAST LIMIT :n",
                         {"location": location, "n": int(n)})


def filter_field_equal(spark: SparkSession, root: str, unit: str = "celsius", max_value: int = 45) -> DataFrame:
    """stat rows whose unit tag equals ``unit`` and whose float max equals integer ``max_value``."""
    df = tb.stat(spark, root).select("unit", "avg", "max", "time_ns")
    return query.filter_equal(df, unit=unit, max=int(max_value))


def recent_window_filter(spark: SparkSession, root: str, now=DEFAULT_NOW,
                         look_back=dt.timedelta(hours=1)) -> DataFrame:
    """stat rows at or after now - look_back (rows after now are kept)."""
    df = tb.stat(spark, root).select("unit", "avg", "max", "time_ns", "batch_no", "line_no")
    return rollup.recent(df, instant_ns(now), duration_ns(look_back))


def distinct_tag_values(spark: SparkSession, root: str) -> DataFrame:
    """Distinct temperature locations, by grouping with no aggregate (null is one value)."""
    query.register_measurements({"temperature": tb.temperature(spark, root)})
    return query.run_sql(spark, "SELECT location FROM temperature GROUP BY location")


def order_by_time(spark: SparkSession, root: str) -> DataFrame:
    """Every temperature row with its 1-based position in time order (ties by tag, value)."""
    df = tb.temperature(spark, root)
    order = [F.col("time_ns").asc(), F.col("location").asc_nulls_first(), F.col("value").asc_nulls_first(),
             F.col("batch_no").asc(), F.col("line_no").asc()]
    return positions(df, order).select(
        "position", "time_ns", "location", "value")


def typed_result_rows(spark: SparkSession, root: str) -> DataFrame:
    """temperature readings as typed rows for callers, time in nanoseconds."""
    df = tb.temperature(spark, root).select(F.col("time_ns").alias("time"), "location", "value")
    return query.typed_rows(df, time_col="time", integer_unit_ns=1)


def map_result_batches(spark: SparkSession, root: str) -> DataFrame:
    """Hand sensor readings to user code as Arrow batches on the executors.

    The user code here combines horizontal and vertical velocity into one speed.  It is a
    closure, so it travels to the executors by value.
    """
    def speed_batches(batches):
        for batch in batches:
            h = batch.column("hVel")
            v = batch.column("vVel")
            speed = pc.sqrt(pc.add(pc.multiply(h, h), pc.multiply(v, v)))
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("time_ns"), speed],
                                             names=["id", "time_ns", "speed"])

    df = tb.sensor(spark, root).select("id", "time_ns", "hVel", "vVel")
    return query.map_batches(df, speed_batches, "id string, time_ns long, speed double")


def sql_over_measurements(spark: SparkSession, root: str, text: str | None = None,
                          params: dict | None = None) -> DataFrame:
    """Run SQL with bound parameters over the stored sensor, stat and temperature tables."""
    query.register_measurements({"sensor": tb.sensor(spark, root), "stat": tb.stat(spark, root),
                                 "temperature": tb.temperature(spark, root)})
    if text is None:
        text = ("SELECT s.id, count(*) AS readings, avg(s.hVel) AS mean_hVel, max(s.time_ns) AS last_ns "
                "FROM sensor s WHERE s.time_ns >= :since GROUP BY s.id")
        params = {"since": instant_ns("2026-03-02T00:00:00Z")}
    return query.run_sql(spark, text, params)


# --- time columns ---------------------------------------------------------------------------

def coarsen_time_precision(spark: SparkSession, root: str) -> DataFrame:
    """Stored times in seconds, milliseconds and microseconds, truncated toward zero."""
    t = F.col("time_ns")
    return tb.sensor(spark, root).select("id", "time_ns", coarsen(t, NS_PER_S).alias("time_s"),
                                         coarsen(t, NS_PER_MS).alias("time_ms"),
                                         coarsen(t, NS_PER_US).alias("time_us"))


def time_bucket_start(spark: SparkSession, root: str, width=5 * NS_PER_MIN) -> DataFrame:
    """Start of the epoch-aligned bucket holding each sensor row."""
    return tb.sensor(spark, root).select("id", "time_ns",
                                         bucket_start(F.col("time_ns"), duration_ns(width)).alias("bucket_ns"))


# --- aggregations -----------------------------------------------------------------------------

def daily_mean_temperature(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """Mean temperature per UTC day, empty days left out, newest ``n`` days first."""
    return rollup.mean_by_time(tb.temperature(spark, root), "value", NS_PER_DAY, n)


def downsample_stat(spark: SparkSession, root: str, now=DEFAULT_NOW, width=5 * NS_PER_MIN,
                    look_back=dt.timedelta(hours=1)) -> DataFrame:
    """Five-minute mean of avg and max of max over the last hour of stat, oldest first."""
    df = rollup.recent(tb.stat(spark, root), instant_ns(now), duration_ns(look_back))
    return (rollup.downsample(df, duration_ns(width), [F.avg("avg").alias("avg"), F.max("max").alias("max")])
            .orderBy("window_start_ns"))


def rollup_chain(spark: SparkSession, root: str, database: str = "telemetry") -> DataFrame:
    """Roll the stored five-minute points of stat up again into hourly points of stat_hourly.

    Each point counts once, however many readings are behind it.  Whole days are replaced on a re-run.
    """
    hours = rollup.downsample(downsample_write_back(spark, root, database), NS_PER_HOUR,
                              [F.avg("avg").alias("avg"), F.max("max").alias("max")])
    points, path = rollup.rollup_points(hours, ["avg", "max"]), sess.table_dir(spark, root, f"{database}/stat_hourly")
    rollup.write_by_day(points, path)
    return rollup.read_back(spark, path, points.schema)


def series_count_from_summaries(spark: SparkSession, root: str, days: int = 7, since_batch_no: int | None = None,
                                database: str = "telemetry") -> DataFrame:
    """Approximate distinct sensor series over the last ``days`` days, for every day.

    Each UTC day has one stored summary, and all counts come from these.  With ``since_batch_no`` only
    the days that hold rows of such batches are summarised anew.
    """
    sensor, path = tb.sensor(spark, root), sess.table_dir(spark, root, f"{database}/series_summaries")
    if since_batch_no is not None:
        day = utc_date(F.col("time_ns"))
        touched = sensor.filter(F.col("batch_no") >= since_batch_no).select(day.alias("_day")).distinct()
        sensor = sensor.withColumn("_day", day).join(touched, "_day", "left_semi")
    summaries = rollup.series_summaries(sensor, SENSOR_TAGS)
    rollup.write_by_day(summaries, path)
    return rollup.series_counts(rollup.read_back(spark, path, summaries.schema), days)


def _stat_rollup(df: DataFrame) -> DataFrame:
    buckets = rollup.downsample(df, 5 * NS_PER_MIN, [F.avg("avg").alias("avg"), F.max("max").alias("max")])
    return rollup.rollup_points(buckets, ["avg", "max"])


def downsample_write_back(spark: SparkSession, root: str, database: str = "telemetry") -> DataFrame:
    """Roll all of stat into five-minute points of measurement stat_downsampled.

    Written partitioned by UTC date with whole days replaced, so a re-run leaves the same rows.
    """
    path = sess.table_dir(spark, root, f"{database}/stat_downsampled")
    points = _stat_rollup(tb.stat(spark, root))
    rollup.write_by_day(points, path)
    return rollup.read_back(spark, path, points.schema).select("time_ns", "avg", "max")


def backfill_rollup_late_days(spark: SparkSession, root: str, since_batch_no: int | None = None,
                              database: str = "telemetry") -> DataFrame:
    """Rebuild stat_downsampled for every day touched by rows of batches >= ``since_batch_no``.

    Days are recomputed from all their rows, old and new; other days are left untouched.
    """
    stat = tb.stat(spark, root)
    if since_batch_no is None:
        lo, hi = stat.agg(F.min("batch_no"), F.max("batch_no")).first()
        since_batch_no = ((lo or 0) + (hi or 0)) // 2
    day = bucket_start(F.col("time_ns"), NS_PER_DAY)
    touched = stat.filter(F.col("batch_no") >= F.lit(int(since_batch_no))).select(day.alias("_day")).distinct()
    rows = stat.withColumn("_day", day).join(touched, "_day", "left_semi").drop("_day")
    points = _stat_rollup(rows)
    path = sess.table_dir(spark, root, f"{database}/stat_downsampled")
    rollup.write_by_day(points, path)
    written = rollup.read_back(spark, path, points.schema).withColumn("_day", bucket_start(F.col("time_ns"), NS_PER_DAY))
    return written.join(touched, "_day", "left_semi").select("time_ns", "avg", "max")


def downsample_by_tags(spark: SparkSession, root: str, width=5 * NS_PER_MIN) -> DataFrame:
    """Per sensor id and five-minute bucket: mean hVel, peak hAccel and row count."""
    aggs = [F.avg("hVel").alias("avg_hVel"), F.max("hAccel").alias("max_hAccel"), F.count(F.lit(1)).alias("points")]
    return rollup.downsample(tb.sensor(spark, root), duration_ns(width), aggs, by=["id"]).select(
        "window_start_ns", "id", "avg_hVel", "max_hAccel", "points")


def fill_empty_buckets(spark: SparkSession, root: str, location: str = "Varnholm",
                       start="2026-03-28T00:00:00Z", end="2026-03-29T00:00:00Z") -> DataFrame:
    """Hourly mean at one location from start to end, empty hours carrying the previous value."""
    from pyspark.sql import Window

    lo, hi = instant_ns(start), instant_ns(end)
    hours = spark.range(0, (hi - lo + NS_PER_HOUR - 1) // NS_PER_HOUR).select(
        (F.lit(lo) + F.col("id") * F.lit(NS_PER_HOUR)).alias("hour_start_ns"))
    df = tb.temperature(spark, root).filter((F.col("location") == F.lit(location)) &
                                           (F.col("time_ns") >= F.lit(lo)) & (F.col("time_ns") < F.lit(hi)))
    means = df.groupBy(bucket_start(F.col("time_ns") - F.lit(lo), NS_PER_HOUR).alias("_off")) \
        .agg(F.avg("value").alias("_mean")).select((F.col("_off") + F.lit(lo)).alias("hour_start_ns"), "_mean")
    # The hour grid is bounded by the parameters (24 rows for a day), so one ordered window is fine.
    w = Window.orderBy("hour_start_ns").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (hours.join(means, "hour_start_ns", "left")
            .select("hour_start_ns", F.last("_mean", ignorenulls=True).over(w).alias("mean"),
                    F.col("_mean").isNull().alias("filled"))
            .orderBy("hour_start_ns"))


def sliding_window_mean(spark: SparkSession, root: str, width=NS_PER_HOUR, slide=15 * NS_PER_MIN) -> DataFrame:
    """One-hour mean hVel per sensor in windows sliding every fifteen minutes."""
    aggs = [F.avg("hVel").alias("mean_hVel"), F.count(F.lit(1)).alias("points")]
    return series.sliding_windows(tb.sensor(spark, root), "id", duration_ns(width), duration_ns(slide), aggs).select(
        "id", "window_start_ns", "mean_hVel", "points")


def approx_bucket_percentiles(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile of hVel per UTC hour (rank error 1/accuracy)."""
    df = tb.sensor(spark, root).filter(F.col("hVel").isNotNull())
    pct = F.percentile_approx("hVel", [0.5, 0.95], accuracy)
    return (df.groupBy(bucket_start(F.col("time_ns"), NS_PER_HOUR).alias("hour_start_ns"))
            .agg(F.count("hVel").alias("n"), pct.alias("_p"))
            .select("hour_start_ns", "n", F.col("_p")[0].alias("p50"), F.col("_p")[1].alias("p95")))


def approx_series_cardinality(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct series (tag tuples) per UTC day, with the exact row count."""
    series_key = F.to_json(F.struct(*SENSOR_TAGS))
    return (tb.sensor(spark, root)
            .groupBy(bucket_start(F.col("time_ns"), NS_PER_DAY).alias("day_start_ns"))
            .agg(F.approx_count_distinct(series_key, rsd).cast("double").alias("series_estimate"),
                 F.count(F.lit(1)).alias("rows")))


def latest_value_per_series(spark: SparkSession, root: str) -> DataFrame:
    """Newest reading of every sensor series."""
    return series.latest_per_series(tb.sensor(spark, root), SENSOR_TAGS, SENSOR_FIELDS).select(
        *SENSOR_TAGS, "time_ns", *SENSOR_FIELDS)


def series_time_span(spark: SparkSession, root: str) -> DataFrame:
    """First and last time, rows and distinct locations per sensor id."""
    return series.series_span(tb.sensor(spark, root), "id")


def reporting_gaps(spark: SparkSession, root: str, threshold=30 * NS_PER_MIN) -> DataFrame:
    """Silences longer than ``threshold`` between consecutive readings of each sensor."""
    return series.gaps(tb.sensor(spark, root), "id", duration_ns(threshold), SCAN_SEGMENT_NS)


def rate_of_change(spark: SparkSession, root: str) -> DataFrame:
    """Per-second rate of change of hVel between consecutive readings of each sensor."""
    return series.rate_of_change(tb.sensor(spark, root), "id", "hVel", SCAN_SEGMENT_NS)


def activity_sessions(spark: SparkSession, root: str, gap=10 * NS_PER_MIN) -> DataFrame:
    """Sessions of each sensor separated by silences longer than ``gap``."""
    return series.sessions(tb.sensor(spark, root), "id", duration_ns(gap), SCAN_SEGMENT_NS).select(
        "id", "session_start_ns", "session_end_ns", "rows")


def late_row_report(spark: SparkSession, root: str, delay=NS_PER_HOUR) -> DataFrame:
    """Per UTC day: rows, rows that arrived more than ``delay`` late, and the greatest lag."""
    return series.late_rows(tb.sensor(spark, root), duration_ns(delay), NS_PER_DAY)


def duplicate_point_report(spark: SparkSession, root: str) -> DataFrame:
    """Sensor points written more than once, and whether the writes disagree."""
    return series.duplicate_points(tb.sensor(spark, root), SENSOR_TAGS + ["time_ns"], SENSOR_FIELDS)


def tag_cardinality(spark: SparkSession, root: str) -> DataFrame:
    """Distinct values and null rows per sensor tag."""
    return series.tag_cardinality(tb.sensor(spark, root), SENSOR_TAGS)


def top_sensors_by_peak_accel(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The ``n`` sensors with the highest peak hAccel."""
    return series.top_by_peak(tb.sensor(spark, root), "id", "hAccel", n)


def asof_stat_for_temperature(spark: SparkSession, root: str, unit: str = "celsius") -> DataFrame:
    """Each temperature reading with the latest ``unit`` stat reading at or before its time."""
    temps = tb.temperature(spark, root)
    stats = tb.stat(spark, root).filter(F.col("unit") == F.lit(unit))
    order = F.struct("time_ns", "batch_no", "line_no", "avg")
    out = series.asof_latest(temps, stats, order, ["time_ns", "location", "value"], "_stat")
    return out.select("time_ns", "location", "value", F.col("_stat.time_ns").alias("stat_time_ns"),
                      F.col("_stat.avg").alias("stat_avg"))


def merge_points(spark: SparkSession, root: str, database: str = "telemetry") -> DataFrame:
    """Fold repeated writes of each sensor point; the latest written value of each field wins.

    The merged rows replace the date partitions they fall in, so merging again changes nothing.
    """
    merged = rollup.merge_points(tb.sensor(spark, root), SENSOR_TAGS + ["time_ns"], SENSOR_FIELDS)
    path = sess.table_dir(spark, root, f"{database}/sensor_merged")
    rollup.write_by_day(merged, path)
    return rollup.read_back(spark, path, merged.schema).select(*SENSOR_TAGS, "time_ns", *SENSOR_FIELDS, "writes")


def location_changes(spark: SparkSession, root: str) -> DataFrame:
    """Moves of each sensor: readings whose location differs from the sensor's previous
    known location (time order, then write position; readings without location skipped)."""
    return series.changes(tb.sensor(spark, root), "id", "location", SCAN_SEGMENT_NS).select(
        "id", "time_ns", "from_location", "to_location")


def field_null_rates(spark: SparkSession, root: str) -> DataFrame:
    """Data completeness: per UTC day and sensor field, rows, null values and their share."""
    return series.null_rates(tb.sensor(spark, root), SENSOR_FIELDS, NS_PER_DAY)


def time_weighted_mean(spark: SparkSession, root: str) -> DataFrame:
    """Daily mean hVel of each sensor, each reading weighted by how long it stayed the current one."""
    return series.time_weighted_means(tb.sensor(spark, root), "id", "hVel")


def outlier_readings(spark: SparkSession, root: str, limit: float = 5) -> DataFrame:
    """Readings whose hAccel lies more than ``limit`` standard deviations from their sensor's mean."""
    return series.outliers(tb.sensor(spark, root), "id", "hAccel", limit)


def alert_episodes(spark: SparkSession, root: str, high: float = 30, low: float = 20) -> DataFrame:
    """Episodes in which a sensor moved too fast: hVel reached ``high`` and had not yet fallen to ``low``."""
    return series.alert_episodes(tb.sensor(spark, root), "id", "hVel", high, low)


def joined_rows_by_name(spark: SparkSession, root: str) -> DataFrame:
    """Every stat row with the five-minute rollup of its own time, read by column name.

    Both have the columns time_ns, avg and max; by name, those of the rollup count.
    """
    stat, rollups = tb.stat(spark, root).alias("stat"), downsample_write_back(spark, root).alias("rollup")
    same = bucket_start(F.col("stat.time_ns"), 5 * NS_PER_MIN) == F.col("rollup.time_ns")
    return query.rows_by_name(stat.join(rollups, same).select("stat.*", "rollup.*"))


# --- result SQL (DuckDB, tables registered as views under their names) -----------------------
# Each constant states in plain SQL what the query of the same name returns with its default
# parameters; the tests run both and compare.

def _floor(col: str, width: int) -> str:
    return f"({col} - (({col} % {width}) + {width}) % {width})"


_NOW_NS = instant_ns(DEFAULT_NOW)
_SENSOR_COLUMNS = ", ".join(f'"{c}"' for c in sorted(SENSOR_TAGS + SENSOR_FIELDS))

LATEST_TEMPERATURES_SQL = """
SELECT time_ns, location, value FROM temperature_data
ORDER BY time_ns DESC, location ASC NULLS LAST, value ASC NULLS LAST LIMIT 10"""

LATEST_TEMPERATURES_AT_LOCATION_SQL = """
SELECT time_ns, location, value FROM temperature_data WHERE location = 'Varnholm'
ORDER BY time_ns DESC, value ASC NULLS LAST LIMIT 10"""

DAILY_MEAN_TEMPERATURE_SQL = f"""
SELECT {_floor('time_ns', NS_PER_DAY)} AS time_ns, avg(value) AS mean FROM temperature_data
GROUP BY 1 HAVING avg(value) IS NOT NULL ORDER BY 1 DESC LIMIT 10"""

SENSOR_HISTORY_SQL = f"""
SELECT {_SENSOR_COLUMNS}, time_ns FROM sensor_data WHERE id = '1000007' ORDER BY time_ns, batch_no, line_no"""

FILTER_FIELD_EQUAL_SQL = """
SELECT unit, "avg", "max", time_ns FROM stat_data WHERE unit = 'celsius' AND "max" = 45"""

RECENT_WINDOW_FILTER_SQL = f"""
SELECT unit, "avg", "max", time_ns, batch_no, line_no FROM stat_data WHERE time_ns >= {_NOW_NS - NS_PER_HOUR}"""

DISTINCT_TAG_VALUES_SQL = "SELECT DISTINCT location FROM temperature_data"

ORDER_BY_TIME_SQL = """
SELECT row_number() OVER (ORDER BY time_ns, location ASC NULLS FIRST, value ASC NULLS FIRST, batch_no, line_no)
       AS position, time_ns, location, value FROM temperature_data"""

TYPED_RESULT_ROWS_SQL = "SELECT time_ns, location, value FROM temperature_data"

MAP_RESULT_BATCHES_SQL = 'SELECT id, time_ns, sqrt("hVel" * "hVel" + "vVel" * "vVel") AS speed FROM sensor_data'

SQL_OVER_MEASUREMENTS_SQL = f"""
SELECT id, count(*) AS readings, avg("hVel") AS mean_hVel, max(time_ns) AS last_ns FROM sensor_data
WHERE time_ns >= {instant_ns('2026-03-02T00:00:00Z')} GROUP BY id"""

SCAN_MEASUREMENT_SQL = f"SELECT {_SENSOR_COLUMNS}, time_ns FROM sensor_data"

COARSEN_TIME_PRECISION_SQL = """
SELECT id, time_ns, time_ns // 1000000000 AS time_s, time_ns // 1000000 AS time_ms, time_ns // 1000 AS time_us
FROM sensor_data"""

TIME_BUCKET_START_SQL = f"SELECT id, time_ns, {_floor('time_ns', 5 * NS_PER_MIN)} AS bucket_ns FROM sensor_data"

DOWNSAMPLE_STAT_SQL = f"""
SELECT {_floor('time_ns', 5 * NS_PER_MIN)} AS window_start_ns, avg("avg") AS "avg", max("max") AS "max"
FROM stat_data WHERE time_ns >= {_NOW_NS - NS_PER_HOUR} GROUP BY 1 ORDER BY 1"""

DOWNSAMPLE_WRITE_BACK_SQL = f"""
SELECT {_floor('time_ns', 5 * NS_PER_MIN)} AS time_ns, avg("avg") AS "avg", max("max") AS "max"
FROM stat_data GROUP BY 1 HAVING avg("avg") IS NOT NULL OR max("max") IS NOT NULL"""

BACKFILL_ROLLUP_LATE_DAYS_SQL = f"""
WITH since AS (SELECT (min(batch_no) + max(batch_no)) // 2 AS s FROM stat_data),
touched AS (SELECT DISTINCT {_floor('time_ns', NS_PER_DAY)} AS d FROM stat_data, since WHERE batch_no >= s)
SELECT {_floor('time_ns', 5 * NS_PER_MIN)} AS time_ns, avg("avg") AS "avg", max("max") AS "max"
FROM stat_data WHERE {_floor('time_ns', NS_PER_DAY)} IN (SELECT d FROM touched)
GROUP BY 1 HAVING avg("avg") IS NOT NULL OR max("max") IS NOT NULL"""

DOWNSAMPLE_BY_TAGS_SQL = f"""
SELECT {_floor('time_ns', 5 * NS_PER_MIN)} AS window_start_ns, id, avg("hVel") AS avg_hVel,
       max("hAccel") AS max_hAccel, count(*) AS points
FROM sensor_data GROUP BY 1, 2"""

FILL_EMPTY_BUCKETS_SQL = f"""
WITH hours AS (SELECT {instant_ns('2026-03-28T00:00:00Z')} + h * {NS_PER_HOUR} AS hour_start_ns FROM range(24) t(h)),
means AS (SELECT {instant_ns('2026-03-28T00:00:00Z')} + ((time_ns - {instant_ns('2026-03-28T00:00:00Z')}) // {NS_PER_HOUR})
                 * {NS_PER_HOUR} AS hour_start_ns, avg(value) AS m
          FROM temperature_data WHERE location = 'Varnholm' AND time_ns >= {instant_ns('2026-03-28T00:00:00Z')}
            AND time_ns < {instant_ns('2026-03-29T00:00:00Z')} GROUP BY 1)
SELECT hour_start_ns, last_value(m IGNORE NULLS) OVER (ORDER BY hour_start_ns ROWS UNBOUNDED PRECEDING) AS mean,
       m IS NULL AS filled
FROM hours LEFT JOIN means USING (hour_start_ns) ORDER BY hour_start_ns"""

SLIDING_WINDOW_MEAN_SQL = f"""
WITH b AS (SELECT id, "hVel", {_floor('time_ns', 15 * NS_PER_MIN)} AS s FROM sensor_data),
w AS (SELECT id, "hVel", unnest([s, s - {15 * NS_PER_MIN}, s - {30 * NS_PER_MIN}, s - {45 * NS_PER_MIN}])
             AS window_start_ns FROM b)
SELECT id, window_start_ns, avg("hVel") AS mean_hVel, count(*) AS points FROM w GROUP BY 1, 2"""

LATEST_VALUE_PER_SERIES_SQL = """
SELECT id, location, model, name, time_ns, "hAccel", "hBearing", "hVel", "vAccel", "vBearing", "vVel" FROM (
  SELECT *, row_number() OVER (PARTITION BY id, location, model, name ORDER BY time_ns DESC, batch_no DESC,
      line_no DESC, "hAccel" DESC NULLS LAST, "hBearing" DESC NULLS LAST, "hVel" DESC NULLS LAST,
      "vAccel" DESC NULLS LAST, "vBearing" DESC NULLS LAST, "vVel" DESC NULLS LAST) AS rn
  FROM sensor_data) WHERE rn = 1"""

SERIES_TIME_SPAN_SQL = """
SELECT id, min(time_ns) AS first_ns, max(time_ns) AS last_ns, count(*) AS rows, count(DISTINCT location) AS locations
FROM sensor_data GROUP BY id"""

REPORTING_GAPS_SQL = f"""
WITH t AS (SELECT DISTINCT id, time_ns FROM sensor_data),
p AS (SELECT id, time_ns, lag(time_ns) OVER (PARTITION BY id ORDER BY time_ns) AS prev FROM t)
SELECT id, prev AS gap_start_ns, time_ns AS gap_end_ns, time_ns - prev AS gap_ns FROM p
WHERE time_ns - prev > {30 * NS_PER_MIN}"""

RATE_OF_CHANGE_SQL = """
WITH d AS (SELECT DISTINCT * FROM sensor_data WHERE "hVel" IS NOT NULL),
p AS (SELECT id, time_ns, "hVel", lag(time_ns) OVER w AS pt, lag("hVel") OVER w AS pv FROM d
      WINDOW w AS (PARTITION BY id ORDER BY time_ns, batch_no, line_no))
SELECT id, time_ns, pt AS prev_time_ns,
       CASE WHEN time_ns = pt THEN NULL ELSE ("hVel" - pv) / ((time_ns - pt) / 1e9) END AS rate
FROM p WHERE pt IS NOT NULL"""

ACTIVITY_SESSIONS_SQL = f"""
WITH t AS (SELECT id, time_ns, count(*) AS c FROM sensor_data GROUP BY 1, 2),
p AS (SELECT id, time_ns, c, lag(time_ns) OVER (PARTITION BY id ORDER BY time_ns) AS prev FROM t),
s AS (SELECT id, time_ns, c, sum(CASE WHEN prev IS NULL OR time_ns - prev > {10 * NS_PER_MIN} THEN 1 ELSE 0 END)
                 OVER (PARTITION BY id ORDER BY time_ns) AS sid FROM p)
SELECT id, min(time_ns) AS session_start_ns, max(time_ns) AS session_end_ns, sum(c) AS rows
FROM s GROUP BY id, sid"""

LATE_ROW_REPORT_SQL = f"""
WITH b AS (SELECT batch_no, max(time_ns) AS m FROM sensor_data GROUP BY 1),
c AS (SELECT batch_no, max(m) OVER (ORDER BY batch_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
      FROM b),
r AS (SELECT s.time_ns, greatest(coalesce(c.before - s.time_ns, 0), 0) AS lag
      FROM sensor_data s JOIN c USING (batch_no))
SELECT {_floor('time_ns', NS_PER_DAY)} AS day_start_ns, count(*) AS rows,
       count(*) FILTER (WHERE lag > {NS_PER_HOUR}) AS late_rows, max(lag) FILTER (WHERE lag > {NS_PER_HOUR}) AS max_lag_ns
FROM r GROUP BY 1"""

DUPLICATE_POINT_REPORT_SQL = """
SELECT id, location, model, name, time_ns, count(*) AS writes,
       count(DISTINCT {'a': "hAccel", 'b': "hBearing", 'c': "hVel", 'd': "vAccel", 'e': "vBearing", 'f': "vVel"})
           AS versions,
       count(DISTINCT {'a': "hAccel", 'b': "hBearing", 'c': "hVel", 'd': "vAccel", 'e': "vBearing", 'f': "vVel"}) > 1
           AS conflicting,
       min(batch_no) AS first_batch_no, max(batch_no) AS last_batch_no
FROM sensor_data GROUP BY id, location, model, name, time_ns HAVING count(*) >= 2"""

TAG_CARDINALITY_SQL = """
SELECT 'id' AS tag, count(DISTINCT id) AS distinct_values, count(*) FILTER (WHERE id IS NULL) AS null_rows FROM sensor_data
UNION ALL SELECT 'location', count(DISTINCT location), count(*) FILTER (WHERE location IS NULL) FROM sensor_data
UNION ALL SELECT 'model', count(DISTINCT model), count(*) FILTER (WHERE model IS NULL) FROM sensor_data
UNION ALL SELECT 'name', count(DISTINCT name), count(*) FILTER (WHERE name IS NULL) FROM sensor_data"""

TOP_SENSORS_BY_PEAK_ACCEL_SQL = """
SELECT CAST(row_number() OVER (ORDER BY peak DESC, id) AS INTEGER) AS rank, id, peak FROM (
  SELECT id, max("hAccel") AS peak FROM sensor_data GROUP BY id HAVING max("hAccel") IS NOT NULL)
ORDER BY peak DESC, id LIMIT 10"""

ASOF_STAT_FOR_TEMPERATURE_SQL = """
SELECT t.time_ns, t.location, t.value, s.time_ns AS stat_time_ns, s."avg" AS stat_avg
FROM temperature_data t LEFT JOIN LATERAL (
  SELECT time_ns, "avg" FROM stat_data c WHERE c.unit = 'celsius' AND c.time_ns <= t.time_ns
  ORDER BY c.time_ns DESC, c.batch_no DESC, c.line_no DESC, c."avg" DESC NULLS LAST LIMIT 1) s ON TRUE"""

MERGE_POINTS_SQL = """
SELECT id, location, model, name, time_ns,
""" + ",\n".join(f"""  (max({{'b': batch_no, 'l': line_no, 'v': "{f}"}}) FILTER (WHERE "{f}" IS NOT NULL)).v AS "{f}\""""
                  for f in SENSOR_FIELDS) + """,
  count(*) AS writes
FROM sensor_data GROUP BY id, location, model, name, time_ns"""

LOCATION_CHANGES_SQL = """
WITH p AS (SELECT id, time_ns, location,
                  lag(location) OVER (PARTITION BY id ORDER BY time_ns, batch_no, line_no) AS prev
           FROM sensor_data WHERE location IS NOT NULL)
SELECT id, time_ns, prev AS from_location, location AS to_location FROM p
WHERE prev IS NOT NULL AND prev <> location"""

FIELD_NULL_RATES_SQL = f"""
SELECT {_floor('time_ns', NS_PER_DAY)} AS day_start_ns, f.field, count(*) AS rows,
       count(*) FILTER (WHERE f.v IS NULL) AS nulls,
       count(*) FILTER (WHERE f.v IS NULL) / count(*) AS null_rate
FROM sensor_data, LATERAL (SELECT unnest([""" + ", ".join(f"{{'field': '{f}', 'v': \"{f}\"}}" for f in SENSOR_FIELDS) + """]) AS f)
GROUP BY 1, 2"""

TIME_WEIGHTED_MEAN_SQL = """
WITH readings AS (
  SELECT id, time_ns, hVel FROM sensor_data WHERE hVel IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id, time_ns ORDER BY batch_no DESC, line_no DESC, hVel DESC) = 1),
ahead AS (SELECT *, lead(time_ns) OVER (PARTITION BY id ORDER BY time_ns) AS next_ns FROM readings),
parts AS (
  SELECT id, hVel, time_ns, next_ns, unnest(range(time_ns // 86400000000000, (next_ns - 1) // 86400000000000 + 1)) AS day
  FROM ahead WHERE next_ns IS NOT NULL),
spans AS (
  SELECT id, day, hVel, least(next_ns, (day + 1) * 86400000000000) - greatest(time_ns, day * 86400000000000) AS ns FROM parts)
SELECT id, DATE '1970-01-01' + CAST(day AS INTEGER) AS day, CAST(sum(ns) AS BIGINT) AS covered_ns, sum(hVel * ns) / sum(ns) AS mean_hVel
FROM spans GROUP BY id, day"""

OUTLIER_READINGS_SQL = """
WITH counted AS (SELECT DISTINCT * FROM sensor_data WHERE hAccel IS NOT NULL),
usual AS (SELECT id, avg(hAccel) AS mean, stddev_samp(hAccel) AS sd FROM counted GROUP BY id)
SELECT c.id, c.time_ns, c.hAccel, (c.hAccel - u.mean) / u.sd AS score
FROM counted c JOIN usual u ON c.id IS NOT DISTINCT FROM u.id
WHERE u.sd > 0 AND abs((c.hAccel - u.mean) / u.sd) > 5"""

JOINED_ROWS_BY_NAME_SQL = """
WITH rollup AS (
  SELECT time_ns - time_ns % 300000000000 AS time_ns, avg(avg) AS avg, max(max) AS max FROM stat_data GROUP BY 1
  HAVING avg(avg) IS NOT NULL OR max(max) IS NOT NULL)
SELECT s.unit, r.avg, r.max, r.time_ns, s.batch_no, s.line_no
FROM stat_data s JOIN rollup r ON s.time_ns - s.time_ns % 300000000000 = r.time_ns"""

ROLLUP_CHAIN_SQL = """
WITH points AS (
  SELECT time_ns - time_ns % 300000000000 AS time_ns, avg(avg) AS avg, max(max) AS max FROM stat_data GROUP BY 1
  HAVING avg(avg) IS NOT NULL OR max(max) IS NOT NULL)
SELECT time_ns - time_ns % 3600000000000 AS time_ns, avg(avg) AS avg, max(max) AS max FROM points GROUP BY 1"""

ALERT_EPISODES_SQL = """
WITH readings AS (
  SELECT id, time_ns, max({'b': batch_no, 'l': line_no, 'v': "hVel"}).v AS v
  FROM sensor_data WHERE isfinite("hVel") GROUP BY id, time_ns),
states AS (
  SELECT *, coalesce(last_value(CASE WHEN v >= 30 THEN 1 WHEN v <= 20 THEN 0 END IGNORE NULLS)
                     OVER (PARTITION BY id ORDER BY time_ns), 0) AS running FROM readings),
turns AS (SELECT *, lag(running, 1, 0) OVER (PARTITION BY id ORDER BY time_ns) AS before FROM states),
episodes AS (
  SELECT *, sum(CASE WHEN running > before THEN 1 ELSE 0 END) OVER (PARTITION BY id ORDER BY time_ns) AS episode FROM turns)
SELECT id, min(time_ns) AS start_ns, max(time_ns) FILTER (WHERE running = 0) AS end_ns,
       count(*) FILTER (WHERE running = 1) AS readings, max(v) FILTER (WHERE running = 1) AS "peak_hVel"
FROM episodes WHERE running = 1 OR before = 1 GROUP BY id, episode"""
