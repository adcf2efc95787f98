"""Reading the corpus tables and keeping intermediate tables on shared storage."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from pointframe.session import checkpoint_dir


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder below the cluster's shared checkpoint folder; nothing is overwritten there."""
    return f"{checkpoint_dir(spark)}/llm/{name}-{uuid.uuid4().hex}"


def settle(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet on shared storage and read it back.

    Later steps then start from files that outlive any executor instead of repeating the work
    above them.  The files go with the checkpoint folder, since results read them lazily.
    """
    folder = run_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def read_in_task(folder: str, rows: int) -> Iterator[pa.RecordBatch]:
    """The rows of a Parquet table on shared storage, at most ``rows`` at a time, read from inside a task."""
    store, root = fs.FileSystem.from_uri(folder if "://" in folder else "file://" + folder.removeprefix("file:"))
    for found in sorted(store.get_file_info(fs.FileSelector(root)), key=lambda f: f.path):
        if found.base_name.endswith(".parquet"):
            with store.open_input_file(found.path) as file:
                yield from pq.ParquetFile(file).iter_batches(rows)
