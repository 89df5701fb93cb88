"""Allowing and blocking pages by host and path rules, as a sort-merge range join.

A host read backward, with a dot at its end, begins with every host it belongs to, so a
rule covers one interval of such keys.  Intervals of rules with the same path are nested or
apart.  Keys and rules are sorted together: each rule brings the stack of rules that are
open where it starts, and a key takes the innermost one of the last stack that still holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Hosts and path starts that one task sorts.
SLICE_KEYS = 100_000


def host_of(url: Column) -> Column:
    """From the first ``://`` to the next ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), CAPITALS, SMALL), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow", slice_keys: int = SLICE_KEYS) -> DataFrame:
    """One row per page: ``page_id``, ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict``.  A rule fits its host and all
    subdomains if the page's path starts with the rule's.  The longest one (host and path
    together, then the longer host) decides; of two verdicts for one rule, ``block`` does.
    ``rule`` is its host and path, or null if none fits and ``default`` holds.  Rules with a
    null host, path or verdict don't count, and a null url has neither host nor path.
    Repeated pages stay; only ``page_id`` and ``url`` are read.

    Many pages share a host and the start of a path, so each such pair is judged once.
    """
    rules = rules.where("host IS NOT NULL AND path IS NOT NULL").groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
    rules = rules.where("verdict IS NOT NULL").select(
        "host", "path", "verdict", _key(F.col("host")).alias("key"), F.char_length("path").alias("length")
    )
    lengths = sorted(row[0] for row in rules.select("length").distinct().collect())  # no more than a path has characters
    split = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    split = split.withColumn("start", F.substring("path", 1, max(lengths, default=0)))
    each = F.explode(F.lit(lengths).cast("array<int>"))
    starts = split.select("host", "start").distinct()
    slices = F.ceil(starts.agg(F.count("*")).scalar() / slice_keys)
    keys = starts.select("host", "start", each.alias("length"))
    keys = keys.where(F.char_length("start") >= F.col("length"))
    keys = keys.withColumn("path", F.expr("substring(start, 1, length)")).join(
        rules.select("path").distinct(), "path", "left_semi"
    )
    best = _sweep(keys.withColumn("key", _key(F.col("host"))), _with_stacks(rules), slices)
    judged = split.join(best, ["host", "start"], "left")
    return judged.select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
    )


def _key(host: Column) -> Column:
    """The host backward with a closing dot; a rule for no host covers every key."""
    return F.when(host == "", F.lit("")).otherwise(F.concat(F.reverse(host), F.lit(".")))


def _with_stacks(rules: DataFrame) -> DataFrame:
    """Each rule with the rules of its path that are open where it starts, itself included."""
    ends = F.expr("filter(sequence(0, char_length(key)), i -> i = 0 OR substring(key, i, 1) = '.')")
    outer = rules.select("path", F.col("key").alias("outer"), F.struct(
        F.char_length(F.concat("host", "path")).alias("length"), F.char_length("host").alias("host_length"),
        F.concat("host", "path").alias("rule"), "verdict", "key",
    ).alias("open"))
    within = rules.select("path", "key", F.explode(ends).alias("end"))
    within = within.withColumn("outer", F.expr("substring(key, 1, end)"))
    return within.join(outer, ["path", "outer"]).groupBy("path", "key").agg(F.collect_list("open").alias("stack"))


def _sweep(keys: DataFrame, rules: DataFrame, slices: Column) -> DataFrame:
    """The best rule for each host and path start.

    Keys are dealt at random into slices that are sorted one by one; the rules go to every slice.
    """
    every = F.explode(F.sequence(F.lit(1).cast("bigint"), F.greatest(slices, F.lit(1))))
    rules = rules.select("path", "key", every.alias("slice"), F.lit(0).alias("kind"), "stack",
                         F.lit(None).cast("string").alias("host"), F.lit(None).cast("string").alias("start"))
    stack = rules.schema["stack"].dataType
    keys = keys.select("path", "key", (F.pmod(F.xxhash64("key", "start"), slices) + 1).alias("slice"), F.lit(1).alias("kind"),
                       F.lit(None).cast(stack).alias("stack"), "host", "start")
    in_order = Window.partitionBy("path", "slice").orderBy("key", "kind").rowsBetween(Window.unboundedPreceding, 0)
    swept = keys.unionByName(rules).withColumn("stack", F.last("stack", ignorenulls=True).over(in_order)).where("kind = 1")
    open_ = F.filter("stack", lambda rule: F.startswith(F.col("key"), rule["key"]))
    return swept.groupBy("host", "start").agg(F.max(F.array_max(open_)).alias("best"))
