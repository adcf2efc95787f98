"""Per-series analytics on stored measurements: latest values, spans, gaps, sessions,
rates, lateness, duplicates, cardinalities and as-of lookups."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numbers import is_finite
from ..functions.times import NS_PER_DAY, NS_PER_S, bucket_start, coarsen, utc_date
from .joins import sized_broadcast
from .scan import running, with_ranges


def latest_per_series(df: DataFrame, tags: Sequence[str], fields: Sequence[str],
                      position: Sequence[str] = ("batch_no", "line_no"), time_col: str = "time_ns") -> DataFrame:
    """Newest row of each series (distinct tag tuple, null equal to null).

    Newest by time, then write position; remaining ties by each field, greatest first with
    nulls last.  A single max over a struct: combines map-side, so hot series are cheap.
    """
    order = F.struct(F.col(time_col), *[F.col(p) for p in position], *[F.col(f) for f in fields])
    best = df.groupBy(*tags).agg(F.max(order).alias("_best"))
    return best.select(*tags, F.col(f"_best.{time_col}").alias(time_col),
                       *[F.col(f"_best.{f}").alias(f) for f in fields])


def series_span(df: DataFrame, by: str, time_col: str = "time_ns", distinct_of: str = "location") -> DataFrame:
    """First and last time, row count and distinct non-null ``distinct_of`` per ``by``."""
    return df.groupBy(by).agg(F.min(time_col).alias("first_ns"), F.max(time_col).alias("last_ns"),
                              F.count(F.lit(1)).alias("rows"),
                              F.count_distinct(F.col(distinct_of)).alias("locations"))


def gaps(df: DataFrame, by: str, threshold_ns: int, segment_ns: int, time_col: str = "time_ns") -> DataFrame:
    """Silences longer than ``threshold_ns`` between consecutive distinct times of each key."""
    times = df.select(by, time_col).distinct()
    prev = running(times, F.col(time_col), [F.col(time_col)], [by],
                   bucket_start(F.col(time_col), segment_ns), "_prev", how="max", inclusive=False)
    return (prev.filter(F.col("_prev").isNotNull() & ((F.col(time_col) - F.col("_prev")) > F.lit(int(threshold_ns))))
            .select(by, F.col("_prev").alias("gap_start_ns"), F.col(time_col).alias("gap_end_ns"),
                    (F.col(time_col) - F.col("_prev")).alias("gap_ns")))


def sessions(df: DataFrame, by: str, gap_ns: int, segment_ns: int, time_col: str = "time_ns") -> DataFrame:
    """Split each key's rows into sessions separated by silences longer than ``gap_ns``."""
    t = F.col(time_col)
    seg = bucket_start(t, segment_ns)
    rows = df.select(by, time_col)
    prev = running(rows, t, [t], [by], seg, "_prev", how="max", inclusive=False)
    starts = prev.withColumn("_start", F.when(F.col("_prev").isNull() | ((t - F.col("_prev")) > F.lit(int(gap_ns))), t))
    owned = running(starts, F.col("_start"), [t], [by], seg, "session_start_ns", how="max", inclusive=True)
    return owned.groupBy(by, "session_start_ns").agg(F.max(time_col).alias("session_end_ns"),
                                                     F.count(F.lit(1)).alias("rows"))


def rate_of_change(df: DataFrame, by: str, value: str, segment_ns: int, time_col: str = "time_ns",
                   position: Sequence[str] = ("batch_no", "line_no")) -> DataFrame:
    """Per-second change of ``value`` between consecutive readings of each key.

    Readings with a null value are skipped; identical rows count once.  Null rate when the
    two times are equal.
    """
    t = F.col(time_col)
    rows = df.filter(F.col(value).isNotNull()).dropDuplicates()
    order = [t, *[F.col(p) for p in position]]
    me = F.struct(t.alias("t"), *[F.col(p) for p in position], F.col(value).alias("v"))
    prev = running(rows, me, order, [by], bucket_start(t, segment_ns), "_prev", how="max", inclusive=False)
    dt = t - F.col("_prev.t")
    rate = F.when(dt != 0, (F.col(value) - F.col("_prev.v")) / (dt / F.lit(float(NS_PER_S))))
    return prev.filter(F.col("_prev").isNotNull()).select(
        by, time_col, F.col("_prev.t").alias("prev_time_ns"), rate.alias("rate"))


def late_rows(df: DataFrame, delay_ns: int, day_ns: int, batch_col: str = "batch_no",
              time_col: str = "time_ns", batches_per_segment: int = 4096) -> DataFrame:
    """Per day of time: rows, late rows and the greatest lag among the late rows.

    A row's lag is the greatest time of all rows in earlier batches minus its own time
    (0 when negative or with no earlier batch); late means lag > ``delay_ns``.
    """
    per_batch = df.groupBy(batch_col).agg(F.max(time_col).alias("_bmax"))
    prev = running(per_batch, F.col("_bmax"), [F.col(batch_col)], [],
                   coarsen(F.col(batch_col), batches_per_segment), "_before", how="max", inclusive=False)
    lagged = df.join(prev.select(batch_col, "_before"), batch_col, "left")
    lag = F.greatest(F.coalesce(F.col("_before") - F.col(time_col), F.lit(0)), F.lit(0))
    late = lag > F.lit(int(delay_ns))
    return (lagged.withColumn("day_start_ns", bucket_start(F.col(time_col), day_ns))
            .groupBy("day_start_ns")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count(F.when(late, 1)).alias("late_rows"),
                 F.max(F.when(late, lag)).alias("max_lag_ns")))


def duplicate_points(df: DataFrame, keys: Sequence[str], fields: Sequence[str],
                     batch_col: str = "batch_no") -> DataFrame:
    """Points (``keys``, null equal to null) with two or more rows, and whether they disagree."""
    versions = F.count_distinct(F.struct(*[F.col(f) for f in fields]))
    return (df.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("writes"), versions.alias("versions"),
                 F.min(batch_col).alias("first_batch_no"), F.max(batch_col).alias("last_batch_no"))
            .filter(F.col("writes") >= 2)
            .select(*keys, "writes", "versions", (F.col("versions") > 1).alias("conflicting"),
                    "first_batch_no", "last_batch_no"))


def tag_cardinality(df: DataFrame, tags: Sequence[str]) -> DataFrame:
    """Distinct non-null values and null rows of each tag column, in one aggregation."""
    aggs = []
    for t in tags:
        aggs += [F.count_distinct(F.col(t)).alias(f"d_{t}"), F.count(F.when(F.col(t).isNull(), 1)).alias(f"n_{t}")]
    wide = df.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(t).alias("tag"), F.col(f"d_{t}").alias("distinct_values"),
                              F.col(f"n_{t}").alias("null_rows")) for t in tags])
    return wide.select(F.inline(rows))


def top_by_peak(df: DataFrame, by: str, value: str, n: int) -> DataFrame:
    """The ``n`` keys with the greatest non-null ``value``; ties by key ascending."""
    peaks = df.groupBy(by).agg(F.max(value).alias("peak")).filter(F.col("peak").isNotNull())
    top = peaks.orderBy(F.col("peak").desc(), F.col(by).asc()).limit(n)
    # The window runs over at most n rows.
    rank = F.row_number().over(Window.orderBy(F.col("peak").desc(), F.col(by).asc()))
    return top.select(rank.cast("int").alias("rank"), by, "peak")


def asof_latest(left: DataFrame, right: DataFrame, right_order: Column, keep: Sequence[str],
                out: str, segment_ns: int | None = None, time_col: str = "time_ns") -> DataFrame:
    """For each left row, the right row greatest by ``right_order`` at or before its time.

    ``right_order`` is a struct whose first member is the right row's time; it also carries
    the values to attach.  Both sides are merged into one time-ordered sequence (right rows
    before left rows at equal times) and the running maximum of right rows is carried along
    it segment by segment.  Segments are ranges of near-equal size unless ``segment_ns`` is given.
    """
    t = F.col(time_col)
    lhs = left.select(*keep, F.lit(1).alias("_side"), F.lit(None).cast(right.select(right_order).schema[0].dataType).alias("_cand"))
    rhs = right.select(*[F.lit(None).cast(left.schema[k].dataType).alias(k) for k in keep if k != time_col],
                       t, F.lit(0).alias("_side"), right_order.alias("_cand")).select(*keep, "_side", "_cand")
    both = lhs.unionByName(rhs)
    segment = None if segment_ns is None else bucket_start(t, segment_ns)
    carried = running(both, F.col("_cand"), [t, F.col("_side")], [], segment, out, how="max", inclusive=True)
    return carried.filter(F.col("_side") == 1).drop("_side", "_cand")


def sliding_windows(df: DataFrame, by: str, width_ns: int, slide_ns: int, aggs: Sequence[Column],
                    time_col: str = "time_ns", out: str = "window_start_ns") -> DataFrame:
    """Aggregates per (key, window) over windows [s, s + width) for every multiple s of slide.

    Each row is copied into the width/slide windows holding it, then aggregated with a
    partial (map-side) aggregation.
    """
    per_row = width_ns // slide_ns
    first = bucket_start(F.col(time_col), slide_ns)
    starts = F.transform(F.sequence(F.lit(0), F.lit(per_row - 1)), lambda k: first - k.cast("long") * F.lit(slide_ns))
    return df.withColumn(out, F.explode(starts)).groupBy(by, out).agg(*aggs)


def changes(df: DataFrame, by: str, value: str, segment_ns: int, time_col: str = "time_ns",
            position: Sequence[str] = ("batch_no", "line_no")) -> DataFrame:
    """Rows where ``value`` differs from the previous non-null value of the same key.

    Rows with a null value are skipped; order is time, then write position.  Each change
    gives the key, the time and the values before and after.
    """
    t = F.col(time_col)
    rows = df.filter(F.col(value).isNotNull())
    order = [t, *[F.col(p) for p in position]]
    me = F.struct(t.alias("t"), *[F.col(p) for p in position], F.col(value).alias("v"))
    prev = running(rows, me, order, [by], bucket_start(t, segment_ns), "_prev", how="max", inclusive=False)
    return prev.filter(F.col("_prev").isNotNull() & (F.col("_prev.v") != F.col(value))).select(
        by, time_col, F.col("_prev.v").alias(f"from_{value}"), F.col(value).alias(f"to_{value}"))


def null_rates(df: DataFrame, fields: Sequence[str], day_ns: int, time_col: str = "time_ns") -> DataFrame:
    """Per UTC day and field: rows, null values and their share, in one aggregation."""
    day = bucket_start(F.col(time_col), day_ns).alias("day_start_ns")
    aggs = [F.count(F.lit(1)).alias("_rows")] + [F.count(F.when(F.col(f).isNull(), 1)).alias(f"_n_{f}") for f in fields]
    wide = df.groupBy(day).agg(*aggs)
    per_field = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f"_n_{f}").alias("nulls")) for f in fields])
    return wide.select("day_start_ns", F.col("_rows").alias("rows"), F.inline(per_field)).select(
        "day_start_ns", "field", "rows", "nulls", (F.col("nulls") / F.col("rows")).alias("null_rate"))


def time_weighted_means(df: DataFrame, by: str, value: str, position: Sequence[str] = ("batch_no", "line_no"),
                        time_col: str = "time_ns") -> DataFrame:
    """Mean of ``value`` per key and UTC day, each reading weighted by how long it stayed current.

    A reading is current until the key's next one, also past midnight; the last only ends the one before
    it.  Of readings at one time the latest written counts, then the greatest.  ``covered_ns`` is the
    time of the day that has a current reading.
    """
    t = F.col(time_col)
    last = F.max(F.struct(*position, value))[value].alias("_v")
    readings = df.filter(F.col(value).isNotNull()).groupBy(by, time_col).agg(last)
    # looking forward is a running maximum of negated times from the end
    ahead = running(readings, -t, [-t], [by], None, "_next", how="max", inclusive=False).withColumn("_next", -F.col("_next"))
    days = F.sequence(bucket_start(t, NS_PER_DAY), F.col("_next") - 1, F.lit(NS_PER_DAY).cast("long"))
    parts = ahead.filter(F.col("_next").isNotNull()).withColumn("_day", F.explode(days))
    covered = F.least("_next", F.col("_day") + F.lit(NS_PER_DAY)) - F.greatest(t, "_day")
    return (parts.select(by, "_day", "_v", covered.alias("_ns")).groupBy(by, "_day")
            .agg(F.sum("_ns").alias("covered_ns"), (F.sum(F.col("_v") * F.col("_ns")) / F.sum("_ns")).alias(f"mean_{value}"))
            .select(by, utc_date(F.col("_day")).alias("day"), "covered_ns", f"mean_{value}"))


def outliers(df: DataFrame, by: str, value: str, limit: float, time_col: str = "time_ns") -> DataFrame:
    """Readings more than ``limit`` standard deviations away from their key's mean, with their ``score``.

    Rows equal in all columns count once.  Mean and deviation are built up from centred moments, which
    combine before the shuffle and do not suffer from a large common offset.
    """
    rows = df.filter(F.col(value).isNotNull()).dropDuplicates()
    usual = rows.groupBy(F.col(by).alias("_by")).agg(F.avg(value).alias("_mean"), F.stddev_samp(value).alias("_sd")).filter("_sd > 0")
    score = (F.col(value) - F.col("_mean")) / F.col("_sd")
    return (rows.join(sized_broadcast(usual), F.col(by).eqNullSafe(F.col("_by")))
            .select(by, time_col, value, score.alias("score")).filter(F.abs("score") > limit))


def alert_episodes(df: DataFrame, by: str, value: str, high: float, low: float, time_col: str = "time_ns",
                   position: Sequence[str] = ("batch_no", "line_no")) -> DataFrame:
    """Episodes of each key that begin at a value of at least ``high`` and end at one of at most ``low``.

    Values in between belong to a running episode and start none.  Of several readings at one time the
    last written counts; values that are null or not finite are no readings.  ``end_ns`` is null while
    an episode still runs.  Whether one runs after a reading depends only on the last value outside the
    two limits, so the readings of a key are scanned in ranges and never gathered.
    """
    if low >= high:
        raise ValueError("the limit that ends an episode must lie below the one that starts it")
    last = F.max(F.struct(*position, value))[value].alias("_v")
    t, v = F.col(time_col), F.col("_v")
    readings = with_ranges(df.filter(is_finite(F.col(value))).groupBy(by, time_col).agg(last), [F.col(by), t], "_range")
    signal = F.when(v >= high, True).when(v <= low, False)
    seen = running(readings, F.when(signal.isNotNull(), F.struct(t, signal.alias("on"))), [t], [by], F.col("_range"),
                   "_last", inclusive=False)
    before = F.coalesce(F.col("_last.on"), F.lit(False))
    seen = (seen.withColumn("_before", before).withColumn("_on", F.coalesce(signal, before))
            .filter("_before or _on").drop("_last"))
    owned = running(seen, F.when(~F.col("_before"), t), [t], [by], F.col("_range"), "start_ns")
    return owned.groupBy(by, "start_ns").agg(
        F.max(F.when(~F.col("_on"), t)).alias("end_ns"), F.count(F.when(F.col("_on"), 1)).alias("readings"),
        F.max(F.when(F.col("_on"), v)).alias(f"peak_{value}"))
