"""Web captures judged by the URL lists that were in force when they were fetched.

List entries are dated: an entry blocks or allows a site or part of one from
its date on, until a later entry for the same place replaces or withdraws it.
Entries become validity intervals that do not overlap, so that every capture
meets at most one for each place it belongs to.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_HOST = r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)"
_PATH = r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*/([^?#]*)"


def validity_intervals(entries: DataFrame) -> DataFrame:
    """``place``, ``action``, ``valid_from`` and ``valid_to`` (exclusive; null: still valid) of dated list ``entries``.

    ``entries`` has ``place`` (a domain, or a host and the first parts of a path), ``action`` (``block``, ``allow`` or
    ``withdraw``) and ``listed_at``.  Of several entries for a place at one time the last action by name counts, so
    that ``withdraw`` beats ``block`` and ``block`` beats ``allow``.  Entries with a null are ignored.
    """
    tidy = entries.select(F.lower(F.rtrim(F.trim("place"), F.lit("/"))).alias("place"), "action", "listed_at").dropna()
    latest = tidy.groupBy("place", "listed_at").agg(F.max("action").alias("action"))
    following = F.lead("listed_at").over(Window.partitionBy("place").orderBy("listed_at"))
    return latest.select("place", "action", F.col("listed_at").alias("valid_from"), following.alias("valid_to")).where(
        "action != 'withdraw'"
    )


def places(url: Column, depth: Column) -> Column:
    """All places a URL belongs to: its host, the domains above it, and its host with up to ``depth`` parts of the path."""
    host = F.lower(F.rtrim(F.regexp_extract(url, _HOST, 1), F.lit(".")))
    labels = F.split(host, "\\.")
    domains = F.transform(
        F.sequence(F.lit(1), F.greatest(F.lit(1), F.size(labels) - 1)),
        lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."),
    )
    parts = F.filter(F.split(F.lower(F.regexp_extract(url, _PATH, 1)), "/"), lambda p: p != "")
    paths = F.transform(
        F.sequence(F.lit(0), F.least(F.size(parts), depth)), lambda i: F.concat_ws("/", host, F.array_join(F.slice(parts, 1, i), "/"))
    )
    longer = F.filter(paths, lambda p: ~p.endswith("/"))
    return F.when(host != "", F.array_distinct(F.concat(domains, longer))).otherwise(F.array().cast("array<string>"))


def judge_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``fetched_at``, ``blocked``, ``place``, ``valid_from`` and ``valid_to`` of every capture.

    ``captures`` has ``page_id``, unique, ``url`` and ``fetched_at``; for ``entries`` see :func:`validity_intervals`.  The
    longest listed place that a capture belongs to decides; ``place`` and its interval are null if there is none.
    Captures without a URL, a host or a time are not blocked.  Other columns are ignored.
    """
    intervals = validity_intervals(entries)
    depth = intervals.agg(F.coalesce(F.max(F.size(F.split("place", "/")) - 1), F.lit(0)).alias("depth"))
    deepest = depth.first()["depth"]
    rows = captures.select("page_id", "url", "fetched_at")
    belongs = rows.select("page_id", "fetched_at", F.explode(places(F.col("url"), F.lit(deepest))).alias("place"))
    active = (F.col("fetched_at") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("fetched_at") < F.col("valid_to")))
    decisive = (
        belongs.join(intervals, "place")
        .where(active)
        .groupBy("page_id")
        .agg(F.max_by(F.struct("action", "place", "valid_from", "valid_to"), F.struct(F.length("place"), "place")).alias("entry"))
    )
    return rows.join(decisive, "page_id", "left").select(
        "page_id", "url", "fetched_at", F.coalesce(F.col("entry.action") == "block", F.lit(False)).alias("blocked"),
        "entry.place", "entry.valid_from", "entry.valid_to",
    )
