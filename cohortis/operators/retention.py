"""Install retention and repeat-event retention.

Flags are set by elapsed time ``x`` (seconds) from an anchor, not by calendar
days: ``day1`` when some event has 86400 < x <= 172800, ``day2`` when
172800 < x <= 259200, ``day3_plus`` when x > 259200.

Scale design.  A naive plan shuffles every activity row to its device and
scans the device's whole list; a device id shared by many devices (the
no-id device, a placeholder id) then lands in one task.  Here activity is
first reduced, with map-side partial aggregation, to the earliest and latest
time per key and UTC day bucket ``floor(t / 86400)``.  An interval
(L, L + 86400] spans exactly the buckets ``b = floor(L / 86400)`` and ``b + 1``,
so it holds an event iff bucket ``b``'s latest time is > L or bucket ``b + 1``'s
earliest time is <= L + 86400.  The flags are therefore exact, and a key holds
at most one row per day it was active before it meets its anchor, however many
events it has.  Repeated events change nothing, as max/min are idempotent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortis.functions import SECONDS_PER_DAY, floor_div, null_text
from cohortis.functions.columns import device_id, epoch_seconds
from cohortis.operators.events import attribution_rows

DEVICE_KEYS = ["app_id", "device_id"]
ATTRIBUTION_KEYS = ["app_id", "device_id", "network_id", "site_id"]
EVENT_KEYS = ["app_id", "network_id", "device_id", "event_name", "event_type", "event_annotation"]
FLAGS = ["day1", "day2", "day3_plus"]

# Lower ends of the day1 and day2 intervals, in seconds after the anchor;
# each interval is open below and 86400 seconds long.
DAY1_AFTER = 86400
DAY2_AFTER = 172800
# day3_plus: any event more than this many seconds after the anchor.
DAY3_AFTER = 259200


def install_anchors(rows: DataFrame, with_id_source: bool = False) -> DataFrame:
    """One anchor install per (app_id, device_id): ``pick_install``.

    Candidates are installs with a valid time other than 0.  The anchor is the
    greatest (t, network_id, site_id) in UTF-8 byte order, so time, network and
    site come from the same row.  ``installs`` counts the candidates, repeats
    included.  Partial aggregation keeps hot device keys cheap.
    """
    parts = ["t", "network_id", "site_id"] + (["user_id_type"] if with_id_source else [])
    picked = (
        rows.where(F.col("is_install") & F.col("t").isNotNull() & (F.col("t") != 0))
        .groupBy(*DEVICE_KEYS)
        .agg(F.max(F.struct(*parts)).alias("a"), F.count(F.lit(1)).alias("installs"))
    )
    cols = [
        "app_id",
        "device_id",
        F.col("a.t").alias("install_time"),
        F.col("a.network_id").alias("network_id"),
        F.col("a.site_id").alias("site_id"),
        "installs",
    ]
    if with_id_source:
        cols.append(F.col("a.user_id_type").alias("user_id_type"))
    return picked.select(*cols)


def time_day_buckets(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Earliest and latest valid time per key and UTC day bucket.

    Rows without a valid time form a bucket of their own (null), so every key
    keeps at least one row.
    """
    t = F.col("t")
    return rows.groupBy(*keys, floor_div(t, SECONDS_PER_DAY).alias("bucket")).agg(
        F.min(t).alias("lo"), F.max(t).alias("hi")
    )


def _interval_hit(anchor: Column, after: int) -> Column:
    """True when the bucket row holds a time in (anchor + after, anchor + after + 86400].

    Overflowing bounds (absurd anchors) become null and count as no hit.
    """
    low = F.try_add(anchor, F.lit(after))
    high = F.try_add(low, F.lit(SECONDS_PER_DAY))
    first = floor_div(low, SECONDS_PER_DAY)
    return ((F.col("bucket") == first) & (F.col("hi") > low)) | (
        (F.col("bucket") == first + 1) & (F.col("lo") <= high)
    )


def _flag(cond: Column) -> Column:
    return F.coalesce(F.max(cond.cast("int")), F.lit(0))


def _flag_aggregates(anchor: Column, extra: Column | None = None) -> list[Column]:
    gate = extra if extra is not None else F.lit(True)
    return [
        _flag(gate & _interval_hit(anchor, DAY1_AFTER)).alias("day1"),
        _flag(gate & _interval_hit(anchor, DAY2_AFTER)).alias("day2"),
        _flag(gate & (F.col("hi") > F.try_add(anchor, F.lit(DAY3_AFTER)))).alias("day3_plus"),
    ]


def retention_flags(rows: DataFrame, with_id_source: bool = False) -> DataFrame:
    """Flags for every (app_id, device_id) with an anchor install, zeros included.

    Activity is every non-install row with a valid time whose network and site
    equal the anchor's.  Output columns: the four attribution keys (the
    anchor's network and site), ``day1``, ``day2``, ``day3_plus`` and
    ``install_time``, and with ``with_id_source`` the anchor row's ``user_id_type``.
    """
    anchors = install_anchors(rows, with_id_source).drop("installs")
    activity = rows.where(~F.col("is_install") & F.col("t").isNotNull())
    buckets = time_day_buckets(activity, ATTRIBUTION_KEYS)
    joined = anchors.join(buckets, ATTRIBUTION_KEYS, "left")
    # Grouping on the join keys reuses the join's partitioning: no further shuffle.
    return joined.groupBy(*ATTRIBUTION_KEYS).agg(
        *_flag_aggregates(F.col("install_time")),
        F.max("install_time").alias("install_time"),
        *([F.max("user_id_type").alias("user_id_type")] if with_id_source else []),
    )


def retained_only(flags: DataFrame) -> DataFrame:
    """Drops rows with no flag set."""
    return flags.where((F.col("day1") + F.col("day2") + F.col("day3_plus")) > 0)


def install_retention(rows: DataFrame, with_id_source: bool = False) -> DataFrame:
    """Retention per app and device credited to the install's network and site.

    One row per device with an anchor install and at least one flag set; with
    ``with_id_source`` (rows from ``attribution_rows(..., with_id_source=True)``)
    a last column ``user_id_type`` names the id column of the anchor row.
    """
    extra = ["user_id_type"] if with_id_source else []
    return retained_only(retention_flags(rows, with_id_source)).select(
        *ATTRIBUTION_KEYS, *[F.col(f).cast("int").alias(f) for f in FLAGS], *extra
    )


def attribution_buckets(rows: DataFrame, *more: str) -> DataFrame:
    """Day buckets of installs and activity per attribution key: all that retention needs to know of ``rows``.

    ``more`` names further key columns.  Buckets of several inputs can be merged with :func:`merge_buckets`.
    """
    counted = rows.where(F.col("t").isNotNull() & (~F.col("is_install") | (F.col("t") != 0)))
    return time_day_buckets(counted, [*more, *ATTRIBUTION_KEYS, "is_install"])


def merge_buckets(buckets: DataFrame) -> DataFrame:
    """One row per key and day from buckets that may hold several."""
    keys = [c for c in buckets.columns if c not in ("lo", "hi")]
    return buckets.groupBy(*keys).agg(F.min("lo").alias("lo"), F.max("hi").alias("hi"))


def retention_from_buckets(merged: DataFrame, *more: str) -> DataFrame:
    """Install retention from merged :func:`attribution_buckets`, one result for each value of the columns ``more``.

    Buckets that lie together by device need no further shuffle.
    """
    install = F.when(F.col("is_install"), F.struct(F.col("hi").alias("t"), "network_id", "site_id"))
    anchored = merged.withColumn("a", F.max(install).over(Window.partitionBy(*more, *DEVICE_KEYS)))
    own = ~F.col("is_install") & (F.col("network_id") == F.col("a.network_id")) & (F.col("site_id") == F.col("a.site_id"))
    keys = [*more, *ATTRIBUTION_KEYS]
    flags = anchored.where(own).groupBy(*keys).agg(*_flag_aggregates(F.col("a.t")))
    return retained_only(flags).select(*keys, *[F.col(f).cast("int").alias(f) for f in FLAGS])


def day_of(name: str = "d") -> Column:
    """The calendar date that a day folder is named after, or null."""
    return F.when(F.col(name).rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.col(name).try_cast("date"))


def retention_of_windows(buckets: DataFrame, days: int, turn: int) -> DataFrame:
    """Install retention over every ``days``-th window of ``days`` calendar days, keyed by the window's first day ``d``.

    ``buckets`` are :func:`attribution_buckets` by ``d``, a date.  The windows of one ``turn`` hold each bucket once, so
    turns 0 to ``days`` - 1 make all windows without copies.  Buckets that lie together by device are not shuffled.
    """
    into = F.pmod(F.unix_date(day_of()) - turn, F.lit(days))
    first_day = F.date_sub(day_of(), into).cast("string")
    return retention_from_buckets(merge_buckets(buckets.withColumn("d", first_day)), "d")


def retention_changes(ev: DataFrame, since_micros: int) -> DataFrame:
    """What turns install retention over the rows received before a time into that over all rows.

    ``change`` is ``insert``, ``update`` or ``delete``; the other columns are the new result's, for ``delete`` the old
    one's.  ``since_micros`` counts microseconds since 1970 in UTC.
    """
    old = F.coalesce(F.unix_micros("received_at") < since_micros, F.lit(False))
    buckets = attribution_buckets(attribution_rows(ev.withColumn("old", old), keep=["old"]), "old")
    # Old rows belong to both results, new ones to the new result alone.
    both = buckets.unionByName(buckets.where("old").withColumn("old", F.lit(False)))
    values = F.struct("network_id", "site_id", *FLAGS)
    compared = (
        retention_from_buckets(merge_buckets(both), "old")
        .groupBy(*DEVICE_KEYS)
        .agg(F.max(F.when(F.col("old"), values)).alias("before"), F.max(F.when(~F.col("old"), values)).alias("now"))
        .where(~F.col("before").eqNullSafe(F.col("now")))
    )
    change = F.when(F.col("before").isNull(), "insert").when(F.col("now").isNull(), "delete").otherwise("update")
    return compared.select(change.alias("change"), *DEVICE_KEYS, F.coalesce("now", "before").alias("r")).select(
        "change", *DEVICE_KEYS, "r.*"
    )


def match_install_activity(rows: DataFrame) -> DataFrame:
    """Every activity row paired with its device's anchor install.

    Only rows whose network and site equal the anchor's pair up; devices
    without an anchor give nothing.  ``delay`` is event minus install time and
    may be zero or negative.  This keeps every activity row, so it is a full
    join; adaptive execution splits a hot device key across tasks.
    """
    anchors = install_anchors(rows).select(*ATTRIBUTION_KEYS, "install_time")
    activity = rows.where(~F.col("is_install") & F.col("t").isNotNull()).select(
        *ATTRIBUTION_KEYS, F.col("t").alias("event_time")
    )
    return activity.join(anchors, ATTRIBUTION_KEYS, "inner").select(
        *ATTRIBUTION_KEYS,
        "install_time",
        "event_time",
        F.try_subtract(F.col("event_time"), F.col("install_time")).alias("delay"),
    )


def event_rows(ev: DataFrame) -> DataFrame:
    """Rows keyed for repeat-event retention: six NULL-read keys and time ``t``."""
    return ev.select(
        null_text("app_id").alias("app_id"),
        null_text("network_id").alias("network_id"),
        device_id().alias("device_id"),
        null_text("event_name").alias("event_name"),
        null_text("event_type").alias("event_type"),
        null_text("event_annotation").alias("event_annotation"),
        epoch_seconds("timestamp").alias("t"),
    )


def first_seen_offset(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Each row's time minus the earliest valid time of its key group."""
    return rows.withColumn("offset", F.col("t") - F.min("t").over(Window.partitionBy(*keys)))


def retention_mask(flags: DataFrame) -> DataFrame:
    """Packs the three flags into 0-7, day 1 as the high bit."""
    return flags.withColumn(
        "retention_mask", (F.col("day1") * 4 + F.col("day2") * 2 + F.col("day3_plus")).cast("int")
    )


def event_retention(ev: DataFrame) -> DataFrame:
    """Whether the same event recurs 1, 2 and 3+ days after its first occurrence.

    One row per distinct six-column key, mask 0 included; rows without a valid
    time set no flag but still give their key a row.  The anchor is the key's
    earliest valid time, taken over the (small) day buckets with a window, so
    the raw rows are shuffled only after map-side reduction.
    """
    return event_retention_from_buckets(time_day_buckets(event_rows(ev), EVENT_KEYS))


def event_retention_from_buckets(buckets: DataFrame) -> DataFrame:
    """Repeat-event retention from day buckets, one per event key and day."""
    anchored = buckets.withColumn("anchor", F.min("lo").over(Window.partitionBy(*EVENT_KEYS)))
    flags = anchored.groupBy(*EVENT_KEYS).agg(*_flag_aggregates(F.col("anchor")))
    return retention_mask(flags).select(*EVENT_KEYS, "retention_mask")
