"""Session helpers: building a session with sensible defaults and locating shared storage."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession

# Settings every job here is written against.  AQE re-plans joins at runtime (a join side is
# only broadcast once its real shuffle size is known to be small), coalesces small shuffle
# partitions and splits skewed ones.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "pointframe",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the defaults above plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Lineage is cut and job outputs are written under this folder.  It must be storage every
    executor can reach; a session without it is a configuration error.
    """
    found = spark.sparkContext.getCheckpointDir()
    if not found:
        found = spark.conf.get("spark.checkpoint.dir", None)
        if found:
            spark.sparkContext.setCheckpointDir(found)
    if not found:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
    return found.rstrip("/")


def path_exists(spark: SparkSession, path: str) -> bool:
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path)


def dataset_key(source: str) -> str:
    """Short stable key of an input folder, so outputs of different inputs never mix."""
    return hashlib.sha1(source.rstrip("/").encode("utf-8")).hexdigest()[:12]


def table_dir(spark: SparkSession, source: str, name: str) -> str:
    """Stable location of a table this library maintains for the input folder ``source``.

    Re-running a job writes to the same place, which is what makes re-runs replace rather
    than duplicate (dynamic partition overwrite).
    """
    return f"{checkpoint_dir(spark)}/pointframe/{dataset_key(source)}/{name}"


def run_dir(spark: SparkSession, source: str, name: str) -> str:
    """A fresh folder for one run's exported files; nothing is ever overwritten there."""
    return f"{checkpoint_dir(spark)}/pointframe/{dataset_key(source)}/runs/{name}-{uuid.uuid4().hex[:12]}"
