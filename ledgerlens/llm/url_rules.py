"""Allow and block rules for URLs, matched by a sorted sweep over host names.

A host written from its last label to its first (``com.example.www.``) starts
with the key of every domain above it, so a rule's host covers one interval of
the sorted keys and intervals nest or lie apart. One pass in key order then
knows the rules in force at each host: at every depth, the rule host seen last,
if it is a prefix of the key. The sweep runs over distinct hosts, in ranges of
keys that each start with the rules still in force from the ranges before.
Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.session import Workspace

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Host, then path, after the first "://".
URL_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """Host of a URL with its port, A-Z in lower case; empty for null or without ``://``."""
    return F.coalesce(F.translate(F.regexp_extract(url, URL_PARTS, 1), UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """Path of a URL without query and fragment; empty for null or without ``://``."""
    return F.coalesce(F.regexp_extract(url, URL_PARTS, 2), F.lit(""))


def host_key(host: Column) -> Column:
    """Labels from last to first, each followed by a dot."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def rule_hosts(rules: DataFrame) -> DataFrame:
    """One row for each host that has rules: its key, depth and rules."""
    host = F.translate(F.substring_index("rule", "/", 1), UPPER, LOWER)
    parts = rules.where(F.col("rule").isNotNull()).select(
        host_key(host).alias("key"),
        F.struct(
            F.length("rule").alias("length"),
            F.length(host).alias("host_length"),
            F.expr("substring(rule, length(substring_index(rule, '/', 1)) + 1)").alias("path"),
            "rule",
            "action",
        ).alias("entry"),
    )
    return parts.groupBy("key").agg(F.collect_set("entry").alias("entries")).withColumn(
        "depth", F.size(F.split("key", r"\.")) - F.lit(1)
    )


def rules_in_force(hosts: DataFrame, rules: DataFrame, space: Workspace) -> DataFrame:
    """For each distinct ``host`` with any rule on it or above it: ``host`` and those rules."""
    owners = space.write("rule_hosts", rule_hosts(rules))
    depths = sorted(r["depth"] for r in owners.select("depth").distinct().collect())
    events = owners.select("key", F.lit(None).cast("string").alias("host"), "depth", "entries").unionByName(
        hosts.select(host_key(F.col("host")).alias("key"), "host"), allowMissingColumns=True
    )
    ranges = space.write("ranges", events.repartitionByRange("key").withColumn("range", F.spark_partition_id()))
    if not depths:
        return ranges.where(F.lit(False)).select("host", "entries")

    def owner_at(depth: int) -> Column:
        return F.when(F.col("depth") == depth, F.struct("key", "entries"))

    # What is in force when a range starts: one row for each range.
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        ranges.groupBy("range")
        .agg(*[F.max_by(owner_at(d), F.when(F.col("depth") == d, F.col("key"))).alias(f"end_{d}") for d in depths])
        .select("range", *[F.last(f"end_{d}", ignorenulls=True).over(earlier).alias(f"carried_{d}") for d in depths])
    )
    # A rule's host comes before the hosts with the same key.
    sweep = Window.partitionBy("range").orderBy("key", F.col("host").isNotNull())
    stack = F.array(*[F.coalesce(f"seen_{d}", f"carried_{d}") for d in depths])
    return (
        ranges.select(
            "range", "key", "host", *[F.last(owner_at(d), ignorenulls=True).over(sweep).alias(f"seen_{d}") for d in depths]
        )
        .where(F.col("host").isNotNull())
        .join(carried, "range")
        .select(
            "host",
            F.flatten(
                F.transform(F.filter(stack, lambda o: F.startswith(F.col("key"), o["key"])), lambda o: o["entries"])
            ).alias("entries"),
        )
        .where(F.size("entries") > 0)
    )


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Judge every URL by the longest rule that fits it.

    ``pages`` has ``page_id`` and ``url``; ``rules`` has ``rule`` (host and
    path, like ``example.com/en/``) and ``action``. A rule fits its host and
    all subdomains where the URL's path starts with the rule's path. The
    longest rule wins, between equally long ones the one with the longer host;
    of one rule with two actions, the later in the alphabet (``block``).

    Returns ``page_id, host, path, rule, verdict``; ``rule`` is null and the
    verdict ``default`` where no rule fits, so also for null URLs and those
    without ``://``, whose host and path are empty. Repeated pages are judged
    each; other columns are ignored; without rules every URL gets ``default``.
    """
    space = Workspace(pages.sparkSession, "url_rules")
    parts = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    hosts = parts.select("host").where(F.col("host") != "").distinct()
    in_force = space.write("in_force", rules_in_force(hosts, rules, space))
    fitting = F.filter("entries", lambda e: F.startswith(F.col("path"), e["path"]))
    best = F.array_max(
        F.transform(
            fitting, lambda e: F.struct(e["length"], e["host_length"], e["rule"].alias("rule"), e["action"].alias("action"))
        )
    )
    return (
        parts.join(in_force, "host", "left")
        .withColumn("best", best)
        .select(
            "page_id",
            "host",
            "path",
            F.col("best.rule").alias("rule"),
            F.coalesce("best.action", F.lit(default)).alias("verdict"),
        )
    )
