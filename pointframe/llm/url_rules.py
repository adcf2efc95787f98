"""Allow and block rules for urls, applied by a sort-merge range join.

Written with its labels reversed (``www.example.org`` as ``org.example.www.``), a host is a prefix
of all its subdomains, so a rule covers one interval of the sorted hosts, and intervals are nested
or apart.  Urls and rules are cut into the same ranges of that order; every range is swept once
from left to right, with the rules that are active there on a stack.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pointframe.llm.storage import table

RULES = [("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"),
         ("com/fr/", "allow"), ("com/de/", "block")]
SAMPLES_PER_RANGE = 64
_AFTER_ALL = "\U0010ffff"  # sorts after every character of a host


def _lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_host(url: Column) -> Column:
    """Text after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    return F.coalesce(_lower(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)), F.lit(""))


def url_path(url: Column) -> Column:
    """Text after the host up to ``?``, ``#`` or the end; empty without a host part."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def host_key(host: Column) -> Column:
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.", -1)), "."), F.lit("."))


class _Node:
    """The rules of one host that is active in the sweep, by path."""

    def __init__(self, key: str):
        self.key, self.rules, self.lengths = key, {}, ()

    def add(self, path: str, rule: str, verdict: str) -> None:
        if self.rules.get(path, ("", ""))[1] != "block":
            self.rules[path] = (rule, verdict)
            self.lengths = sorted({len(p) for p in self.rules}, reverse=True)

    def longest(self, path: str) -> tuple[str, str] | None:
        for n in self.lengths:
            if n <= len(path) and (found := self.rules.get(path[:n])):
                return found
        return None


def _sweep(default: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        stack: list[_Node] = []
        for batch in batches:
            rules, verdicts = [], []
            for key, path, rule, verdict in zip(batch["key"], batch["path"], batch["rule"], batch["verdict"]):
                while stack and not key.startswith(stack[-1].key):
                    stack.pop()
                if rule is not None:
                    if not stack or stack[-1].key != key:
                        stack.append(_Node(key))
                    stack[-1].add(path, rule, verdict)
                    rules.append(None)
                    verdicts.append(None)
                    continue
                fits = [f for node in reversed(stack) if (f := node.longest(path))]
                best = max(fits, key=lambda f: len(f[0]), default=(None, default))
                rules.append(best[0])
                verdicts.append(best[1])
            urls = batch["rule"].isna()
            out = batch.assign(rule=rules, verdict=verdicts)[urls]
            yield out[["page_id", "host", "path", "rule", "verdict"]]

    return run


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow", id_col: str = "page_id",
               url_col: str = "url") -> DataFrame:
    """The longest rule that fits each url, and its verdict.

    ``rules`` has rule (``host/path``) and verdict (allow or block).  A rule fits its host and all
    subdomains where the url's path starts with the rule's; of rules given twice, block wins.
    Returns page_id, host, path, rule and verdict per row; a url that no rule fits, or that is
    null or has no ``://``, gets a null rule and ``default``.  Other columns are not read.
    """
    spark = pages.sparkSession
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    host, path = url_host(F.col(url_col)), url_path(F.col(url_col))
    urls = pages.select(F.col(id_col).cast("long").alias("page_id"), host.alias("host"), path.alias("path"),
                        host_key(host).alias("key"), F.xxhash64(id_col, url_col).alias("tie"))

    fraction = min(1.0, ranges * SAMPLES_PER_RANGE / max(pages.count(), 1))
    drawn = F.pmod(F.xxhash64(F.lit(1), "tie"), F.lit(1 << 30)) < int(fraction * (1 << 30))
    sample = sorted((r.key, r.tie) for r in urls.filter(drawn).select("key", "tie").collect())
    splits = sorted({sample[i * len(sample) // ranges] for i in range(1, ranges)}) if sample else []

    @F.pandas_udf("int")
    def range_of(keys: pd.Series, ties: pd.Series) -> pd.Series:
        return pd.Series([bisect_right(splits, kt) for kt in zip(keys, ties)], dtype="int32")

    @F.pandas_udf("array<int>")
    def ranges_of(keys: pd.Series) -> pd.Series:
        ends = [(bisect_left(splits, (k,)), bisect_right(splits, (k + _AFTER_ALL,))) for k in keys]
        return pd.Series([list(range(a, b + 1)) for a, b in ends])

    rule_host = _lower(F.substring_index("rule", "/", 1))
    active = (rules.filter("rule is not null")
              .select("rule", "verdict", host_key(rule_host).alias("key"),
                      F.regexp_extract("rule", "(?s)/.*", 0).alias("path"))
              .withColumn("range", F.explode(ranges_of("key")))
              .select("range", "key", F.lit(0).alias("kind"), F.lit(None).cast("long").alias("page_id"),
                      F.lit(None).cast("string").alias("host"), "path", "rule", "verdict"))
    judged = urls.select(range_of("key", "tie").alias("range"), "key", F.lit(1).alias("kind"), "page_id", "host",
                         "path", F.lit(None).cast("string").alias("rule"), F.lit(None).cast("string").alias("verdict"))
    return (active.unionByName(judged).repartition(ranges, "range")
            .sortWithinPartitions("range", "key", "kind")
            .mapInPandas(_sweep(default), "page_id long, host string, path string, rule string, verdict string"))


def judge_pages(spark: SparkSession, root: str) -> DataFrame:
    """The verdict of the standing url rules on every page."""
    return judge_urls(table(spark, root, "pages"), spark.createDataFrame(RULES, "rule string, verdict string"))
