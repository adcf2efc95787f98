"""Line-protocol text files (plain or gzip) as numbered lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.scan import running


def read_line_files(spark: SparkSession, path: str) -> DataFrame:
    """Lines of every text file under ``path`` as ``source`` (the file), ``line_number`` (from
    1 within the file) and ``line``; blank lines keep their number but give no row.

    Only LF separates lines (a lone CR is data; one trailing CR is removed).  Numbers are
    given without one window over a file: rows are counted within each split of a file and
    each split is offset by the line count of the splits before it.
    """
    raw = (spark.read.option("lineSep", "\n").text(path)
           .select(F.col("_metadata.file_path").alias("source"),
                   F.col("_metadata.file_block_start").alias("_block"),
                   F.monotonically_increasing_id().alias("_row"), F.col("value").alias("_line")))
    numbered = running(raw, F.lit(1).cast("long"), [F.col("_block"), F.col("_row")], ["source"], F.col("_block"),
                       "line_number", how="sum", inclusive=True)
    line = F.regexp_replace(F.col("_line"), r"\r\z", "")
    return numbered.select("source", "line_number", line.alias("line")).filter(F.col("line").rlike(r"\S"))
