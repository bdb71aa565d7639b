"""URL filtering by dated block lists: every capture is judged by the entries active when it was fetched.

The history of a list (entries added and removed) becomes intervals in which each entry
holds. A capture matches an entry for its host or any domain above it, if the capture's
time lies in one of the entry's intervals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Over how many groups the captures below one domain are dealt; each list entry is copied to all of them.
SPREAD = 32


def host_of(url: Column) -> Column:
    """The lower-case host name of a URL without a final dot, or null; IPv6 addresses keep their brackets."""
    host = F.regexp_extract(F.lower(F.trim(url)), r"^[a-z][a-z0-9+.\-]*://(?:[^/?#@]*@)?(\[[^\]/?#@]*\]|[^/?#:@\[]+)", 1)
    return F.nullif(F.rtrim(host, F.lit(".")), F.lit(""))


def domains_of(host: Column) -> Column:
    """The host and every domain above it, longest first."""
    labels = F.split(host, r"\.")
    return F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))


def validity_intervals(changes: DataFrame) -> DataFrame:
    """Turn dated changes into intervals: ``list, domain, valid_from, valid_to`` (exclusive; null while it still holds).

    ``changes`` has ``list, domain, changed_at`` and ``active`` (true: added, false:
    removed). Changes that repeat the state before them, and rows with a null field, have
    no effect. If an entry is added and removed at the same moment, it holds.
    """
    at_once = (changes.select("list", F.lower("domain").alias("domain"), "changed_at", "active").dropna()
               .groupBy("list", "domain", "changed_at").agg(F.max("active").alias("active")))
    history = Window.partitionBy("list", "domain").orderBy("changed_at")
    turns = at_once.withColumn("before", F.lag("active", 1, False).over(history)).where("active != before")
    return (turns.withColumn("valid_to", F.lead("changed_at").over(history)).where("active")
            .select("list", "domain", F.col("changed_at").alias("valid_from"), "valid_to"))


def filter_captures(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """Judge every row of ``captures``: ``capture`` (the row), ``host``, ``blocked``, and the ``lists`` and ``domains`` that block it.

    ``captures`` needs ``url`` and ``fetched_at`` and may have other columns. Captures of
    one host at one moment are judged once. A capture without a readable host or time is not blocked.
    Most captures may lie below one domain (``com``), so each domain's captures are dealt over ``SPREAD`` groups.
    """
    judged = captures.select(host_of(F.col("url")).alias("_host"), F.col("fetched_at").alias("_at")).dropna().distinct()
    keys = judged.select("_host", "_at", F.pmod(F.xxhash64("_host", "_at"), F.lit(SPREAD)).alias("_group"),
                         F.explode(domains_of(F.col("_host"))).alias("domain"))
    entries = validity_intervals(changes).withColumn("_group", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SPREAD - 1).cast("long"))))
    active = (keys.join(entries, ["domain", "_group"])
              .where("_at >= valid_from and (valid_to is null or _at < valid_to)")
              .groupBy("_host", "_at").agg(F.array_sort(F.collect_set("list")).alias("_lists"), F.array_sort(F.collect_set("domain")).alias("_domains")))
    rows = captures.select(F.struct(*[captures[c] for c in captures.columns]).alias("capture"),
                           host_of(F.col("url")).alias("_host"), F.col("fetched_at").alias("_at"))
    none = F.array().cast("array<string>")
    return rows.join(active, ["_host", "_at"], "left").select(
        "capture", F.col("_host").alias("host"), F.col("_lists").isNotNull().alias("blocked"),
        F.coalesce("_lists", none).alias("lists"), F.coalesce("_domains", none).alias("domains"))
