"""URL allow and block rules, matched by a sort-merge sweep over reversed host keys."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airtrace.sources.tables import read_table

# Host, path and verdict of the default rules.
DEFAULT_RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
                 ("com", "/fr/", "allow"), ("com", "/de/", "block")]

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (lower case) and path of a URL; both empty without a scheme separator."""
    start = F.instr(url, "://")
    rest = F.when(start > 0, F.substring(url, start + 3, F.length(url))).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(F.substring(rest, F.length(host) + 1, F.length(rest)), r"^[^?#]*", 0)
    return F.translate(host, UPPER, LOWER), path


def host_key(host: Column) -> Column:
    """Labels in reverse order, each ended by a dot: a host's subdomains share its key as prefix."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.", -1)), "."), F.lit("."))


def _longest(stack: list, path: str) -> tuple[str | None, str | None]:
    """The longest rule among the enclosing hosts whose path starts the given one."""
    best = (-1, -1, None, None)
    for _, host, verdicts, lengths in stack:
        for n in lengths:
            if n <= len(path) and path[:n] in verdicts:
                best = max(best, (len(host) + n, len(host), host + path[:n], verdicts[path[:n]]))
    return best[2], best[3]


def _sweep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Walk rules and URLs in key order; the stack holds the rules of every enclosing host."""
    stack: list[tuple[str, str, dict, set]] = []
    at = None
    for batch in batches:
        found = []
        for block, key, is_url, host, path, verdict in zip(
                batch["block"], batch["key"], batch["is_url"], batch["host"], batch["path"], batch["verdict"]):
            if block != at:
                stack, at = [], block
            while stack and not key.startswith(stack[-1][0]):
                stack.pop()
            if is_url:
                found.append(_longest(stack, path))
                continue
            if not stack or stack[-1][0] != key:
                stack.append((key, host, {}, set()))
            if stack[-1][2].get(path) != "block":
                stack[-1][2][path] = verdict
            stack[-1][3].add(len(path))
        urls = batch.loc[batch["is_url"], ["page_id", "host", "path"]].copy()
        urls["rule"] = [x[0] for x in found]
        urls["verdict"] = [x[1] for x in found]
        yield urls


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow", sample: int = 20_000) -> DataFrame:
    """Judge every page's url by the longest rule that fits it.

    ``pages`` needs ``page_id`` and ``url``; ``rules`` has ``host``, ``path`` and
    ``verdict`` (allow or block). A rule fits its host and all subdomains if the
    url's path starts with the rule's. Returns ``page_id``, ``host``, ``path``,
    ``rule`` (host and path of the rule, or null) and ``verdict``.

    Hosts become keys of reversed labels, so a rule covers an interval of keys.
    URLs are dealt into key ranges (cut points come from a sample of about
    ``sample`` URLs, which shapes the work and never the result; a host or URL
    that fills several ranges is spread over them), each rule goes to every
    range that its interval meets, and one sorted pass per range keeps a stack
    of the nested rules in force.

    A null url, or one without ``://``, has an empty host and path and gets the
    default verdict. Repeated pages are judged each. Of two verdicts for one
    rule, block wins; rules with a null part never fit. Without rules every url gets the
    default. Extra columns are dropped.
    """
    host, path = url_parts(F.col("url"))
    # Ids travel as text: pandas would turn a column of integers and nulls into floats.
    urls = pages.select(F.col("page_id").cast("string"), host.alias("host"), path.alias("path")).withColumn("key", host_key(F.col("host")))
    place = F.concat_ws("\u0001", "key", "path", F.hex(F.xxhash64("page_id")))
    blocks = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    share = min(1.0, sample / max(1, urls.count()))
    drawn = sorted(r[0] for r in urls.select(place).sample(share, seed=1).collect())
    cuts = np.array([drawn[len(drawn) * i // blocks] for i in range(1, blocks)] if drawn else [], dtype=object)

    @F.pandas_udf("int")
    def block(keys: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(cuts, keys.to_numpy(dtype=object), side="right"), dtype="int32")

    laws = rules.dropna(subset=["host", "path", "verdict"]).select(
        F.lit(None).cast("string").alias("page_id"),
        F.translate("host", UPPER, LOWER).alias("host"), "path", "verdict").withColumn("key", host_key(F.col("host")))
    end = F.concat(F.substring("key", F.lit(1), F.length("key") - 1), F.lit("/"))
    laws = laws.withColumn("block", F.explode(F.sequence(block("key"), block(end)))).withColumn("is_url", F.lit(False))
    urls = urls.withColumns({"block": block(place), "is_url": F.lit(True), "verdict": F.lit(None).cast("string")})
    order = ["block", "key", "is_url"]
    judged = (urls.unionByName(laws).repartition(blocks, "block").sortWithinPartitions(*order)
              .mapInPandas(_sweep, "page_id string, host string, path string, rule string, verdict string"))
    return judged.withColumns({"page_id": F.col("page_id").cast(pages.schema["page_id"].dataType),
                               "verdict": F.coalesce("verdict", F.lit(default))})


def run_url_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Every page judged by the default rules."""
    rules = spark.createDataFrame(DEFAULT_RULES, "host string, path string, verdict string")
    return judge_urls(read_table(spark, folder, "pages").select("page_id", "url"), rules)
