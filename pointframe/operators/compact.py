"""Upkeep of stored measurements: merging the small files of a day, changing an integer column to float,
and expiring old days.

All only write new files and then record which partitions they replace (see ``store``), so a reader
sees a day as it was or as it is, never half of it, and an interrupted run leaves no trace.  The files
of replaced partitions are no longer read; :func:`unused_folders` lists them for the storage's clean-up.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.times import NS_PER_DAY
from ..session import path_exists
from . import store
from .joins import lookup_join

ROWS_PER_FILE = 1_000_000


def _files(spark: SparkSession, root: str, database: str) -> DataFrame:
    """One row per data file that readers see, with its rows and times, for all tables of a database."""
    return (spark.read.schema(f"time_ns bigint, {store.PARTITIONS}").parquet(store.database_path(root, database))
            .filter(store.live(store.replaced_partitions(spark, root, database)))
            .groupBy("table", "date", "load", F.col("_metadata.file_path").alias("file"))
            .agg(F.count(F.lit(1)).alias("rows"), F.min("time_ns").alias("first"), F.max("time_ns").alias("last")))


def stored_days(spark: SparkSession, root: str, database: str) -> DataFrame:
    """Rows, least and greatest time and number of data files of every stored measurement and UTC day."""
    name = F.url_decode(F.replace("table", F.lit("+"), F.lit("%")))
    return (_files(spark, root, database).groupBy("table", "date")
            .agg(F.sum("rows").alias("rows"), F.min("first").alias("min_time_ns"), F.max("last").alias("max_time_ns"),
                 F.count(F.lit(1)).alias("files"))
            .select(F.lit(database).alias("database"), name.alias("measurement"), F.col("date").alias("day"),
                    "rows", "min_time_ns", "max_time_ns", "files"))


def merge_small_files(spark: SparkSession, root: str, database: str, rows_per_file: int = ROWS_PER_FILE) -> int:
    """Merge the files of every day that has more than one per started ``rows_per_file`` rows.

    Other days are not read.  Rows, columns and types stay as they are.  The merged rows are counted
    before the old partitions are replaced; a difference, for instance because a load was written
    again meanwhile, is an error that leaves everything as it was.  Returns the number of days merged.
    """
    days = (_files(spark, root, database).groupBy("table", "date")
            .agg(F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("files"), F.collect_set("load").alias("loads"))
            .withColumn("wanted", F.ceil(F.col("rows") / rows_per_file)).filter("files > wanted").collect())
    if not days:
        return 0
    load, folder = f"{store.MERGED}{uuid.uuid4().hex}", store.database_path(root, database)
    tables: dict[tuple, list] = {}
    stored = {store.table_token(m): columns for (owner, m), columns in store.stored_columns(spark, root).items() if owner == database}
    for day in days:
        tables.setdefault(tuple(sorted(stored[day.table].values())), []).append(day)
    for columns, own in tables.items():
        schema = "".join(f"`{name.replace('`', '``')}` {store.SQL_TYPES[kind]}, " for name, kind in columns)
        rows = (spark.read.schema(f"{schema}time_ns bigint, batch_no bigint, line_no bigint, {store.PARTITIONS}").parquet(folder)
                .filter(store.in_partitions([(d.table, d.date, one) for d in own for one in d.loads])))
        plan = spark.createDataFrame([(d.table, d.date, d.wanted) for d in own], "table string, date date, wanted long")
        # all rows of one file number of a day meet in one task, which writes one file for them; a fixed
        # number of tasks, as many small files are slow to write and must not be merged by size into one
        part = F.pmod(F.xxhash64("batch_no", "line_no", "time_ns"), "wanted")
        n = int(spark.conf.get("spark.sql.shuffle.partitions"))
        (lookup_join(rows, plan, ["table", "date"], "inner")
         .repartition(n, "table", "date", part)
         .withColumn("load", F.lit(load)).drop("wanted")
         .write.mode("append").partitionBy("table", "date", "load").parquet(folder))
    _replace_days(spark, root, database, days, load)
    return len(days)


def _replace_days(spark: SparkSession, root: str, database: str, days: list, load: str) -> None:
    """Let ``load`` stand for the stored loads of ``days`` if it has as many rows on every one of them."""
    written = {(r.table, r.date): r["count"] for r in
               spark.read.schema(store.PARTITIONS).parquet(store.database_path(root, database))
               .filter(F.col("load") == load).groupBy("table", "date").count().collect()}
    if written != {(d.table, d.date): d.rows for d in days}:
        raise RuntimeError(f"merged rows of {database} differ from the stored ones; nothing was replaced")
    store.replace_partitions(spark, root, database, [(d.table, d.date, one) for d in days for one in d.loads], load)


def change_to_float(spark: SparkSession, root: str, database: str, measurement: str, column: str) -> int:
    """Store an integer column of one measurement as float; returns the number of days written.

    All other columns stay as they are, and a column that is float already is left alone.  The new files
    are put in place first and the type is recorded after that; a run that was interrupted between the two
    is completed by running again.
    """
    columns = store.stored_columns(spark, root).get((database, measurement), {})
    if column not in columns or columns[column][1] == "float":
        return 0
    if columns[column][1] != "integer":
        raise ValueError(f"{measurement}.{column} holds {columns[column][1]}, not integers")
    table, folder, mark = store.table_token(measurement), store.database_path(root, database), f"{store.MERGED}float-{store.table_token(column)}-"
    days = []
    if path_exists(spark, folder) and not any(r.table == table and (r.by or "").startswith(mark) for r in store.replaced_partitions(spark, root, database)):
        days = (_files(spark, root, database).filter(F.col("table") == table).groupBy("table", "date")
                .agg(F.sum("rows").alias("rows"), F.collect_set("load").alias("loads")).collect())
    if days:
        load, changed = mark + uuid.uuid4().hex, f"`{columns[column][0].replace('`', '``')}`"
        schema = "".join(f"`{name.replace('`', '``')}` {store.SQL_TYPES[kind]}, " for name, kind in columns.values())
        (spark.read.schema(f"{schema}time_ns bigint, batch_no bigint, line_no bigint, {store.PARTITIONS}").parquet(folder)
         .filter(store.in_partitions([(table, d.date, one) for d in days for one in d.loads]))
         .withColumns({columns[column][0]: F.col(changed).cast("double"), "load": F.lit(load)}).hint("rebalance", "date")
         .write.mode("append").partitionBy("table", "date", "load").parquet(folder))
        _replace_days(spark, root, database, days, load)
    store.record_as_float(spark, root, database, measurement, column)
    return len(days)


def expire_days(spark: SparkSession, root: str, database: str, periods_ns: Mapping[str, int], now_ns: int) -> DataFrame:
    """Expire the days that ended at or before ``now_ns`` minus their measurement's period.

    No row is read or written: only names and dates of partitions decide.  Measurements without a
    period keep all days; days after now stay.  Returns the expired (measurement, day).
    """
    found = (spark.read.schema(store.PARTITIONS).parquet(store.database_path(root, database))
             .filter(store.live(store.replaced_partitions(spark, root, database)))
             .select("table", "date", "load").distinct())
    periods = {store.table_token(name): (name, period) for name, period in periods_ns.items()}
    last_days = spark.createDataFrame([(table, name, (now_ns - period) // NS_PER_DAY) for table, (name, period) in periods.items()],
                                      "table string, measurement string, end long")
    old = (found.join(F.broadcast(last_days), "table").filter(F.unix_date("date") + 1 <= F.col("end"))
           .select("measurement", "table", "date", "load").collect())
    store.replace_partitions(spark, root, database, [(r.table, r.date, r.load) for r in old], None)
    return spark.createDataFrame(sorted({(r.measurement, r.date) for r in old}), "measurement string, day date")


def unused_folders(spark: SparkSession, root: str, database: str) -> list[str]:
    """Folders whose files no reader needs any more."""
    return sorted(f"{store.database_path(root, database)}/table={r.table}/date={r.date}/load={r.load}"
                  for r in store.replaced_partitions(spark, root, database))
