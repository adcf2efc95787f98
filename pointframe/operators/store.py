"""Storage of accepted points: one wide table per database and measurement, partitioned by
UTC date and by load, plus rejects and quarantine tables and the schema catalogue.

A database folder holds one ``table=<token>`` folder per measurement (see
:func:`table_token`); measurements with the same columns are written by one job.

A *load* is one ingest of a given input (a batch run over an input folder, or one
micro-batch of a stream).  Tables are written with dynamic partition overwrite on
(date, load): re-running a load replaces exactly its own partitions, while other loads'
rows stay.  Stored rows keep their write position (batch_no, line_no).

Partitions are never deleted.  A small table of *replaced* partitions names those that a merged one
stands for (see ``compact``) or that have expired; readers leave them unread, so a swap of many files
for few shows at once or not at all.  Lines that a merged partition holds are not stored again.
"""

from __future__ import annotations

import warnings
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.times import utc_date
from ..session import path_exists
from .points import SLOT


def table_token(name: str) -> str:
    """A folder-safe, reversible token for a name: percent-encoding with '+' for '%'.

    Measurement names may hold '/', ',', '=' or spaces.  The token uses only letters,
    digits and ``_.~-+``, which Spark writes into partition folder names unchanged.
    """
    return quote(name, safe="").replace("%", "+")


# Columns every stored table carries next to its tags and fields.
SYSTEM_COLUMNS = ["time_ns", "batch_no", "line_no", "date", "load", "table"]
SQL_TYPES = {"float": "double", "integer": "bigint", "uinteger": "decimal(20,0)", "string": "string", "boolean": "boolean"}
COLUMN_NAMES = "database string, measurement string, column_name string, stored_name string, data_type string"


def stored_names(names: list[str], given: Mapping[str, str] | None = None) -> dict[str, str]:
    """Column name in storage for each tag or field name.

    Spark matches column names ignoring case, so a name equal (ignoring case) to a system
    column or to an earlier name is stored with a suffix ``~2``, ``~3``...; every other name
    is stored as it is.  Names in ``given`` keep the column that they have there.
    """
    out = dict(given or {})
    taken = {c.lower() for c in [*SYSTEM_COLUMNS, *out.values()]}
    for name in names:
        if name in out:
            continue
        candidate, n = name, 1
        while candidate.lower() in taken:
            n += 1
            candidate = f"{name}~{n}"
        taken.add(candidate.lower())
        out[name] = candidate
    return out


def measurement_path(root: str, database: str, measurement: str) -> str:
    """Folder of one measurement's table: ``<root>/<database>/table=<token>``."""
    return f"{root.rstrip('/')}/{table_token(database)}/table={table_token(measurement)}"


def _columns_path(root: str) -> str:
    return f"{root.rstrip('/')}-columns"


def stored_columns(spark: SparkSession, root: str) -> dict[tuple[str, str], dict[str, tuple[str, str]]]:
    """Stored name and type of every tag and field, by (database, measurement).

    A column recorded with two types was changed from integer to float (see ``compact``).
    """
    found: dict[tuple[str, str], dict[str, tuple[str, str]]] = {}
    if path_exists(spark, _columns_path(root)):
        for r in sorted(spark.read.schema(COLUMN_NAMES).parquet(_columns_path(root)).collect(), key=lambda r: r.data_type == "float"):
            found.setdefault((r.database, r.measurement), {})[r.column_name] = (r.stored_name, r.data_type)
    return found


def record_as_float(spark: SparkSession, root: str, database: str, measurement: str, column: str) -> None:
    """Record that an integer column is stored as float from now on."""
    stored, _ = stored_columns(spark, root)[database, measurement][column]
    (spark.createDataFrame([(database, measurement, column, stored, "float")], COLUMN_NAMES).coalesce(1)
     .write.mode("append").parquet(_columns_path(root)))


def _name_columns(spark: SparkSession, columns: dict[tuple[str, str], list], root: str) -> dict[tuple[str, str], dict[str, str]]:
    """Stored name of every column; names given by earlier loads hold, new ones are recorded."""
    known, named, new = stored_columns(spark, root), {}, []
    for (database, measurement), own in columns.items():
        given = {name: stored for name, (stored, _) in known.get((database, measurement), {}).items()}
        named[database, measurement] = stored_names([name for name, _, _ in sorted(own)], given)
        new += [(database, measurement, name, named[database, measurement][name], data_type)
                for name, _, data_type in own if name not in given]
    if new:
        spark.createDataFrame(new, COLUMN_NAMES).coalesce(1).write.mode("append").parquet(_columns_path(root))
    return named


# --- partitions that readers see -----------------------------------------------------------------

MERGED = "merged-"  # loads of this name hold the rows of several others
REPLACED = "database string, table string, date date, load string, by string"
PARTITIONS = "table string, date date, load string"


def database_path(root: str, database: str) -> str:
    return f"{root.rstrip('/')}/{table_token(database)}"


def replaced_partitions(spark: SparkSession, root: str, database: str) -> list:
    """Partitions of a database that readers pass over: table, date, load and the merged load that
    holds their rows (null for expired ones)."""
    path = f"{root.rstrip('/')}-replaced"
    if not path_exists(spark, path):
        return []
    return spark.read.schema(REPLACED).parquet(path).filter(F.col("database") == database).collect()


def replace_partitions(spark: SparkSession, root: str, database: str, gone: list[tuple], by: str | None) -> None:
    """Record partitions (table, date, load) as replaced by merged load ``by``, all at once."""
    if gone:
        (spark.createDataFrame([(database, *g, by) for g in gone], REPLACED).coalesce(1)
         .write.mode("append").parquet(f"{root.rstrip('/')}-replaced"))


def _partition_key(table: Column | str = "table") -> Column:
    return F.concat_ws("/", table, F.col("date").cast("string"), "load")


def _keys(partitions) -> list[str]:
    return sorted({f"{table}/{date}/{load}" for table, date, load in partitions})


def in_partitions(partitions: list[tuple]) -> Column:
    """Condition on the partition columns alone: is a row in one of these (table, date, load)?"""
    return _partition_key().isin(_keys(partitions))


def live(replaced: list, table: Column | str = "table") -> Column:
    """Condition on the partition columns alone: does the partition count for readers?"""
    key = _partition_key(table)
    merged = _keys((r.table, r.date, r.by) for r in replaced if r.by)
    return ~key.isin(_keys((r.table, r.date, r.load) for r in replaced)) & (~F.col("load").startswith(MERGED) | key.isin(merged))


def _not_merged_yet(spark: SparkSession, rows: DataFrame, folder: str, replaced: list, load: str) -> DataFrame:
    """``rows`` without lines that merged partitions hold.

    A partition of ``load`` that was replaced stays so; what is new in it goes to a further load.
    """
    merged = [(r.table, r.date, r.by) for r in replaced if r.by]
    if merged:
        place = ["table", "date", "batch_no", "line_no"]
        held = (spark.read.schema(f"batch_no bigint, line_no bigint, {PARTITIONS}").parquet(folder)
                .filter(in_partitions(merged)).select(*place))
        rows = rows.join(held, place, "left_anti")
    own = [r for r in replaced if r.load.partition("+")[0] == load]
    if own:
        further = f"{load}+{len({(r.load, r.by) for r in own})}"
        again = in_partitions([(r.table, r.date, load) for r in own])
        rows = rows.withColumn("load", F.when(again, F.lit(further)).otherwise(F.col("load")))
    return rows


# --- writing and reading ---------------------------------------------------------------------------

def evolve_schema(accepted: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Stored columns plus the tags and fields accepted lines introduce, with ``is_new``.

    Accepted values of a column share one type (conflicts were rejected), so a stored type is
    never widened.  A measurement new to the catalogue also gains its time column.
    """
    tags = F.transform(F.map_keys("tags"), lambda k: F.struct(k.alias("column_name"), F.lit("tag").alias("role"),
                                                              F.lit("string").alias("data_type")))
    fields = F.transform(F.map_entries("fields"), lambda e: F.struct(
        e["key"].alias("column_name"), F.lit("field").alias("role"), e["value"]["type"].alias("data_type")))
    sets = accepted.select("database", "measurement", F.concat(tags, fields).alias("columns")).distinct()  # few, shared by many lines
    seen = sets.select("database", "measurement", F.inline("columns")).distinct()
    times = accepted.select("database", "measurement").distinct().select(
        "database", "measurement", F.lit("time").alias("column_name"), F.lit("timestamp").alias("role"),
        F.lit("timestamp").alias("data_type"))
    stored = catalogue.select("database", "measurement", "column_name", "role", "data_type")
    new = seen.unionByName(times).join(stored.select("database", "measurement", "column_name"),
                                       ["database", "measurement", "column_name"], "left_anti")
    return (stored.withColumn("is_new", F.lit(False))
            .unionByName(new.withColumn("is_new", F.lit(True))))


def _token(names: list[str]) -> Column:
    """Folder name of the row's ``measurement``, one of ``names``."""
    token = F.lit(None).cast("string")
    for name in names:
        token = F.when(F.col("measurement") == name, F.lit(table_token(name))).otherwise(token)
    return token


ROWS_PER_TASK = 1_000_000


def _write_rows(spark: SparkSession, rows: DataFrame, folder: str, replaced: list, load: str) -> None:
    # Each day of a table goes to one task, so it gets one file; a busy day is split across tasks.
    # Their number is the session's shuffle partitions: opening files takes longer than writing few
    # megabytes, so these partitions must not be merged by size.
    rows, n = _not_merged_yet(spark, rows, folder, replaced, load), int(spark.conf.get("spark.sql.shuffle.partitions"))
    busy = (rows.groupBy("table", "date").agg(F.ceil(F.count(F.lit(1)) / ROWS_PER_TASK).alias("~tasks"))
            .filter(F.col("~tasks") > 1))
    part = F.pmod(F.xxhash64("batch_no", "line_no"), F.coalesce("~tasks", F.lit(1)))
    (rows.join(F.broadcast(busy), ["table", "date"], "left").repartition(n, "table", "date", part).drop("~tasks")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("table", "date", "load").parquet(folder))


def write_table(spark: SparkSession, rows: DataFrame, root: str, database: str, tags: list[str],
                fields: Mapping[str, str], load: str) -> None:
    """Store wide rows as points of the measurements that their column ``measurement`` names.

    ``fields`` gives each field's type, unsigned integers ('uinteger') included; a column is stored
    as its type and recorded with it.  Rows also carry time_ns, batch_no and line_no.  The names are
    read on the driver, as each is a table of its own; measurements with the same stored columns,
    usually all, are written by one job.
    """
    names = sorted(r[0] for r in rows.select("measurement").distinct().collect())
    types = {**dict.fromkeys(tags, "string"), **fields}
    own = [(name, "field" if name in fields else "tag", kind) for name, kind in types.items()]
    named = _name_columns(spark, {(database, name): own for name in names}, root)  # sorts the columns by name
    groups: dict[tuple, list[str]] = {}
    for name in names:
        groups.setdefault(tuple(sorted(named[database, name].items())), []).append(name)
    replaced = replaced_partitions(spark, root, database)
    for columns, members in groups.items():
        out = [_token(members).alias("table")]
        out += [F.col(f"`{name}`").cast(SQL_TYPES[types[name]]).alias(stored) for name, stored in columns if name in types]
        out += ["time_ns", "batch_no", "line_no", utc_date(F.col("time_ns")).alias("date"), F.lit(load).alias("load")]
        tables = set(map(table_token, members))
        _write_rows(spark, rows.filter(F.col("measurement").isin(members)).select(*out), database_path(root, database),
                    [r for r in replaced if r.table in tables], load)


def write_points(spark: SparkSession, accepted: DataFrame, schema: DataFrame, root: str, load: str,
                 parallel_writes: int = 8) -> list[tuple[str, str, str]]:
    """Write accepted points to one wide table per (database, measurement).

    ``schema`` is the evolved catalogue (one row per column, so it is read on the driver to
    choose each table's columns).  Measurements of a database with the same columns are
    written by one job, partitioned by measurement, date and load; each measurement's
    folder then holds exactly its own columns.  ``accepted`` should be persisted or
    checkpointed: every job reads it.  Returns (database, measurement, path) per table.
    """
    present = {(r.database, r.measurement) for r in accepted.select("database", "measurement").distinct().collect()}
    columns: dict[tuple[str, str], list] = {}
    for r in schema.collect():
        if r.role == "field" and r.data_type not in SLOT:
            warnings.warn(f"{r.measurement}.{r.column_name} is not stored: unsupported type {r.data_type}")
        elif r.role in ("tag", "field"):
            columns.setdefault((r.database, r.measurement), []).append((r.column_name, r.role, r.data_type))
    _name_columns(spark, columns, root)
    known = stored_columns(spark, root)  # a column changed to float stays so, also for a load that sends integers
    groups: dict[tuple, list[str]] = {}
    for database, measurement in sorted(present):
        signature = tuple(sorted((*c, *known[database, measurement][c[0]]) for c in columns.get((database, measurement), [])))
        groups.setdefault((database, signature), []).append(measurement)
    replaced = {database: replaced_partitions(spark, root, database) for database, _ in groups}

    def write_group(item):
        (database, signature), names = item
        rows = accepted.filter((F.col("database") == database) & F.col("measurement").isin(names))
        out = [_token(names).alias("table")]
        out += [F.col("tags")[name].alias(stored) for name, role, _, stored, _ in signature if role == "tag"]
        out += [F.when(F.col("fields")[name]["type"] == data_type, F.col("fields")[name][SLOT[data_type]]).cast(SQL_TYPES[kind]).alias(stored)
                for name, role, data_type, stored, kind in signature if role == "field"]
        out += [F.col("time_ns"), F.col("batch_id").alias("batch_no"), F.col("line_number").alias("line_no"),
                utc_date(F.col("time_ns")).alias("date"), F.lit(load).alias("load")]
        tables = set(map(table_token, names))
        _write_rows(spark, rows.select(*out), database_path(root, database),
                    [r for r in replaced[database] if r.table in tables], load)
        return [(database, m, measurement_path(root, database, m)) for m in names]

    # Groups are independent jobs; a few run side by side.  Each job stages its files in its
    # own folder before moving them (dynamic partition overwrite), so they do not collide.
    with ThreadPoolExecutor(max_workers=max(1, min(parallel_writes, len(groups) or 1))) as pool:
        return [t for ts in pool.map(write_group, sorted(groups.items())) for t in ts]


def write_keyed(df: DataFrame, path: str, load: str) -> None:
    """Write a rejects or quarantine table, replacing only this load's partition."""
    (df.withColumn("load", F.lit(load)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("load").parquet(path))


def read_measurement(spark: SparkSession, root: str, database: str, measurement: str) -> DataFrame:
    """A stored measurement with every tag and field it has had, columns in name order."""
    path, replaced = measurement_path(root, database, measurement), replaced_partitions(spark, root, database)
    reader = spark.read.option("mergeSchema", "true")
    if replaced:  # files that are no longer read may hold a column as another type
        own = stored_columns(spark, root)[database, measurement].values()
        reader = spark.read.schema("".join(f"`{name.replace('`', '``')}` {SQL_TYPES[kind]}, " for name, kind in own)
                                   + "time_ns bigint, batch_no bigint, line_no bigint, date date, load string")
    df = reader.parquet(path).filter(live(replaced, F.lit(table_token(measurement))))
    names = sorted(c for c in df.columns if c not in SYSTEM_COLUMNS)
    return df.select(*[F.col(f"`{c}`") for c in names], "time_ns", "batch_no", "line_no")


def read_columns(spark: SparkSession, root: str, database: str, columns: Mapping[str, str]) -> DataFrame:
    """The given columns (name and type) of all measurements of a database, in one scan.

    For measurements stored by :func:`write_table` with these columns; ``measurement`` tells them apart.
    """
    stored = stored_names(sorted(columns))
    schema = "".join(f"`{stored[name].replace('`', '``')}` {SQL_TYPES[kind]}, " for name, kind in columns.items())
    name = F.url_decode(F.replace("table", F.lit("+"), F.lit("%")))
    return (spark.read.schema(f"{schema}time_ns bigint, {PARTITIONS}").parquet(database_path(root, database))
            .filter(live(replaced_partitions(spark, root, database)))
            .select(name.alias("measurement"), *[F.col(f"`{stored[c]}`").alias(c) for c in columns], "time_ns"))


def database_measurements(spark: SparkSession, root: str, database: str) -> dict[str, DataFrame]:
    """Every measurement stored for one database, by name, ready for SQL.

    Besides tags, fields, ``time_ns``, ``batch_no`` and ``line_no``, each has the column ``date``
    (UTC day of the time); a condition on it leaves other days unread.  Schemas come from the
    recorded columns, not from the files, so a measurement without rows is an empty table.
    """
    found, replaced = {}, replaced_partitions(spark, root, database)
    for (owner, measurement), columns in stored_columns(spark, root).items():
        if owner == database:
            own = [f"`{stored.replace('`', '``')}` {SQL_TYPES[kind]}" for stored, kind in sorted(columns.values())]
            schema = ", ".join([*own, "time_ns bigint, batch_no bigint, line_no bigint, date date"])
            path = measurement_path(root, database, measurement)
            found[measurement] = (spark.read.schema(schema + ", load string").parquet(path)
                                  .filter(live(replaced, F.lit(table_token(measurement)))).drop("load")
                                  if path_exists(spark, path) else spark.createDataFrame([], schema))
    return found
