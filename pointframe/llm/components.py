"""Connected components of a graph kept as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointframe.llm.storage import settle


def _pull_to_least(links: DataFrame) -> DataFrame:
    """Per node a: link the nodes b next to it to the least of them all."""
    least = links.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    return links.join(least, "a")


def components(links: DataFrame) -> DataFrame:
    """Least reachable node of every node in ``links`` (two columns of the same type).

    Alternates two steps until nothing changes: every node's larger neighbours are linked to its
    least neighbour, then its smaller ones are.  The number of links never grows, and no step
    gathers a node's neighbours in one place.  Returns node and component; a node without a link
    to another one is left out.
    """
    a, b = links.columns
    edges = settle(links.select(F.col(a).alias("a"), F.col(b).alias("b")).filter("a <> b").distinct(), "links")
    seen = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _pull_to_least(both).filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        down = _pull_to_least(large)
        small = (down.select("a", F.col("least").alias("b"))
                 .unionByName(down.select(F.col("b").alias("a"), F.col("least").alias("b")))
                 .filter("a <> b").distinct())
        edges = settle(small, "links")
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        seen = state
