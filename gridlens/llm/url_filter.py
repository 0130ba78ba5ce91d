"""URL rules for hosts and paths, found by a sorted sweep over nested intervals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z lower-cased."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")),
                       "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _labels(host: Column) -> Column:
    return F.reverse(F.split(host, r"\."))


def _key(labels: Column, path: Column) -> Column:
    """Reversed host, a separator, then the path: a rule's key starts the key of all it fits."""
    return F.concat(F.array_join(labels, "."), F.lit("\u0001"), path).cast("binary")


def rule_events(rules: DataFrame) -> DataFrame:
    """Where the innermost active rule changes, in order of keys.

    The keys that start with a rule's key form an interval. Two intervals are nested or
    apart, so a sweep over their ends works like a stack: a start puts its rule on top,
    an end uncovers the rule below. The depth of the stack at a start is a running sum,
    and the rule below is the latest one that started one level deeper down.
    """
    known = (rules.groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
             .select(F.element_at(_labels(F.col("host")), 1).alias("top"),
                     _key(_labels(F.col("host")), F.col("path")).alias("key"),
                     F.struct(F.concat("host", "path").alias("rule"), "verdict").alias("own")))
    ends = known.select("top", F.concat("key", F.unhex(F.lit("FF"))).alias("key"), "own", F.lit(-1).alias("step"))
    depth = F.sum("step").over(W.partitionBy("top").orderBy("key"))
    starts = (known.withColumn("step", F.lit(1)).unionByName(ends)
              .withColumn("depth", depth).where("step = 1").drop("step"))
    level = W.partitionBy("top", "depth").orderBy("key")
    no_rule = F.lit(None).cast(known.schema["own"].dataType)
    below = (starts.withColumn("on_level", F.col("own"))
             .unionByName(starts.withColumn("depth", F.col("depth") - 1).withColumn("on_level", no_rule))
             .withColumn("below", F.last("on_level", ignorenulls=True).over(level))
             .where("on_level IS NULL"))
    return (known.select("top", "key", F.struct(F.col("own").alias("now")).alias("active"))
            .unionByName(below.select("top", F.concat("key", F.unhex(F.lit("FF"))).alias("key"),
                                      F.struct(F.col("below").alias("now")).alias("active"))))


def filter_urls(pages: DataFrame, rules: DataFrame, default: str = "allow", salts: int = 64,
                id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Give every page the verdict of the longest rule that fits its URL.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule fits its host and all its
    subdomains where the URL's path starts with the rule's path. Each distinct URL is
    placed once per parent domain (no deeper than the rules go) into the sorted keys of
    the rules, and takes the rule active there; of those found, the longest wins. URLs
    under one top-level domain are dealt over ``salts`` tasks, each with that domain's
    rules, which are few beside the URLs.

    Returns one row per input row: ``id_col``, ``host``, ``path``, ``rule`` (null if none
    fits) and ``verdict``. Null URLs, and those without ``://``, have an empty host and
    path. Of equal rules with different verdicts, ``block`` wins over ``allow``.
    """
    deepest, longest = rules.agg(F.max(F.size(_labels(F.col("host")))), F.max(F.length("path"))).first()
    url = F.col(url_col)
    labels = _labels(url_host(F.col("url")))
    places = (pages.select(url.alias("url")).where(F.col("url").isNotNull()).distinct()
              .select("url", F.slice(labels, 1, deepest or 1).alias("labels"),
                      F.left(url_path(F.col("url")), F.lit(longest or 0)).alias("path"))
              .select("url", "labels", "path", F.explode(F.sequence(F.lit(1), F.size("labels"))).alias("n"))
              .select(F.element_at("labels", 1).alias("top"), F.pmod(F.xxhash64("url"), F.lit(salts)).alias("salt"),
                      _key(F.slice("labels", F.lit(1), F.col("n")), F.col("path")).alias("key"), "url"))
    events = rule_events(rules).withColumn("salt", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(salts - 1).cast("long"))))
    sweep = W.partitionBy("top", "salt").orderBy("key", F.col("url").isNotNull())
    found = (places.unionByName(events, allowMissingColumns=True)
             .withColumn("rule", F.last("active", ignorenulls=True).over(sweep)["now"])
             .where(F.col("url").isNotNull() & F.col("rule").isNotNull())
             .groupBy("url").agg(F.max(F.struct(F.length("rule.rule").alias("size"), "rule")).alias("best"))
             .select(F.col("url").alias("known_url"), F.col("best.rule.rule").alias("rule"),
                     F.col("best.rule.verdict").alias("verdict")))
    judged = pages.select(F.col(id_col).alias("id"), url.alias("url"))
    return (judged.join(found, F.col("url") == F.col("known_url"), "left")
            .select(F.col("id").alias(id_col), url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"),
                    "rule", F.coalesce("verdict", F.lit(default)).alias("verdict")))
