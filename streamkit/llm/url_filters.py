"""Filtering captures by dated URL lists, as the lists stood when each page was fetched.

A list is kept as a log of dated changes.  Each addition becomes an interval that ends at
the next change of the same entry in the same category.  An entry names a host with all
hosts below it (``example.org``) or a path with all paths below it (``example.org/a/``), so
a URL has one short key per entry that could match it, and an equality join on those keys
finds the entries.  The newest change at or before the fetch decides.  Only URLs and times are
shuffled, each distinct pair once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def intervals(changes: DataFrame) -> DataFrame:
    """``entry``, ``category``, ``since`` and ``until`` (null: still listed) from ``changes(entry, category, action, at)``.

    ``action`` is ``add`` or ``remove``.  Of changes to one entry and category at the same
    time a removal counts last; upper and lower case are the same.  Changes without an entry
    or a time are ignored, repeated ones have no effect.
    """
    log = changes.where("entry IS NOT NULL AND at IS NOT NULL").withColumn("entry", F.lower("entry")).distinct()
    following = Window.partitionBy("entry", "category").orderBy("at", "action")
    return (log.withColumn("until", F.lead("at").over(following)).where("action = 'add'")
            .where("until IS NULL OR until > at")
            .select("entry", "category", F.col("at").alias("since"), "until"))


def url_keys(url):
    """Every entry that would cover ``url``: its host, the domains above, and its path's folders."""
    rest = F.regexp_replace(F.lower(url), r"^[a-z][a-z0-9+.-]*://([^/?#]*@)?", "")
    host = F.regexp_replace(F.regexp_extract(rest, r"^([^/?#]*)", 1), r"(:\d*|\.)$", "")
    path = F.regexp_extract(rest, r"^[^/?#]*(/[^?#]*)", 1)
    labels, folders = F.split(host, r"\."), F.split(path, "/")
    hosts = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    paths = F.transform(F.sequence(F.lit(1), F.size(folders)), lambda i: F.concat(host, F.array_join(F.slice(folders, 1, i), "/"), F.lit("/")))
    return F.array_distinct(F.concat(hosts, paths, F.array(F.concat(host, path))))


def filter_urls(captures: DataFrame, changes: DataFrame, url_col: str = "url", time_col: str = "fetched_at") -> DataFrame:
    """``captures`` with ``blocked``, and the longest matching ``entry`` and its ``category``, replacing columns of those names.

    A capture without a URL or time is not blocked.  Repeated captures get the same answer.
    """
    asked = captures.select(F.col(url_col).alias("u"), F.col(time_col).alias("t")).where("u IS NOT NULL AND t IS NOT NULL").distinct()
    found = (asked.withColumn("entry", F.explode(url_keys(F.col("u")))).join(intervals(changes), "entry")
             .where("since <= t AND (until IS NULL OR t < until)")
             .groupBy("u", "t").agg(F.max(F.struct(F.length("entry"), "entry", "category")).alias("m"))
             .select("u", "t", "m.entry", "m.category"))
    kept = captures.drop("blocked", "entry", "category")
    return (kept.join(found, (kept[url_col] == found["u"]) & (kept[time_col] == found["t"]), "left").drop("u", "t")
            .select(*kept.columns, F.col("entry").isNotNull().alias("blocked"), "entry", "category"))
