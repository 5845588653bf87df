"""What each device did in order: credited installs, sessions, and how its credit changed.

A device id can belong to a large part of the log (the no-id device, a
placeholder id), so no plan here orders all rows of a device in one task.
Time is cut into ranges.  Small tables, with a row per device and range, say
what an earlier range hands on; the rows themselves are ordered within their
range only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortis.functions import floor_div
from cohortis.operators.retention import DEVICE_KEYS

#: Length of a time range in seconds.
RANGE_SECONDS = 3600

#: A session ends after this many seconds without an event.
SESSION_GAP = 1800

_MICROS = 1_000_000


def credited_installs(rows: DataFrame) -> DataFrame:
    """Installs that can be credited: those with a valid time other than 0."""
    return rows.where(F.col("is_install") & F.col("t").isNotNull() & (F.col("t") != 0))


def last_before(value: str) -> Column:
    """The last ``value`` of a device's earlier ranges, from a table with a row per device and range."""
    earlier = Window.partitionBy(*DEVICE_KEYS).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    return F.last(value, ignorenulls=True).over(earlier)


def nearest_install_credit(rows: DataFrame) -> DataFrame:
    """Every activity row with the install that was current at its time, or nulls if there was none.

    ``rows`` are attribution rows with ``event_name`` and ``event_annotation``.  The current install is the latest one
    not after the event; ties go to the greatest network, then site.
    """
    range_of = floor_div(F.col("t"), RANGE_SECONDS).alias("range")
    credit = F.struct("t", "network_id", "site_id")
    activity = rows.where(~F.col("is_install") & F.col("t").isNotNull()).select(
        *DEVICE_KEYS, range_of, "t", F.lit(1).alias("turn"), "event_name", "event_annotation"
    )
    installs = credited_installs(rows).groupBy(*DEVICE_KEYS, "t").agg(F.max(credit).alias("credit")).select(
        *DEVICE_KEYS, range_of, "t", F.lit(0).alias("turn"), "credit"
    )
    # An install also stands at the head of each later range that has activity, until the next install.
    last = installs.groupBy(*DEVICE_KEYS, "range").agg(F.max("credit").alias("credit"))
    ranges = last.unionByName(activity.select(*DEVICE_KEYS, "range").distinct(), allowMissingColumns=True)
    ranges = ranges.groupBy(*DEVICE_KEYS, "range").agg(F.max("credit").alias("credit"))
    heads = ranges.select(*DEVICE_KEYS, "range", last_before("credit").alias("credit")).where("credit is not null")
    placed = activity.unionByName(installs, allowMissingColumns=True).unionByName(heads.withColumn("turn", F.lit(0)), allowMissingColumns=True)
    so_far = Window.partitionBy(*DEVICE_KEYS, "range").orderBy(F.asc_nulls_first("t"), "turn").rowsBetween(Window.unboundedPreceding, 0)
    return (
        placed.withColumn("credit", F.last("credit", ignorenulls=True).over(so_far))
        .where("turn = 1")
        .select(
            *DEVICE_KEYS, "event_name", "event_annotation", F.col("t").alias("event_time"),
            F.col("credit.t").alias("install_time"), "credit.network_id", "credit.site_id",
        )
    )


def device_sessions(rows: DataFrame) -> DataFrame:
    """Sessions of each device: runs of events at most :data:`SESSION_GAP` seconds apart.

    Events within one aligned half hour always share a session, so they shrink to one row on the map side before any
    device's rows meet.
    """
    slots = rows.where("t is not null").groupBy(*DEVICE_KEYS, floor_div(F.col("t"), SESSION_GAP).alias("slot")).agg(
        F.min("t").alias("lo"), F.max("t").alias("hi"), F.count(F.lit(1)).alias("events")
    )
    in_order = Window.partitionBy(*DEVICE_KEYS).orderBy("slot")
    # The first slot has none before it; a difference beyond 64 bits is a gap as well.
    begins = F.coalesce(F.try_subtract(F.col("lo"), F.lag("hi").over(in_order)) > SESSION_GAP, F.lit(True))
    return (
        slots.withColumn("begins", begins.cast("int"))
        .withColumn("session", F.sum("begins").over(in_order))
        .groupBy(*DEVICE_KEYS, "session")
        .agg(F.min("lo").alias("session_start"), F.max("hi").alias("session_end"), F.sum("events").alias("events"))
        .drop("session")
    )


def attribution_history(rows: DataFrame) -> DataFrame:
    """The install each device was credited to, as known from the rows received up to any moment.

    ``rows`` are attribution rows with ``received_at``; those without it are left out.  One row per device and longest
    span in which the known credit stays the same, ``known_to`` excluded and null for the present one.
    """
    known = (
        credited_installs(rows)
        .where("received_at is not null")
        .groupBy(*DEVICE_KEYS, "received_at")
        .agg(F.max(F.struct("t", "network_id", "site_id")).alias("credit"))
        .withColumn("range", floor_div(F.unix_micros("received_at"), RANGE_SECONDS * _MICROS))
    )
    best = known.groupBy(*DEVICE_KEYS, "range").agg(F.max("credit").alias("credit"))
    earlier = Window.partitionBy(*DEVICE_KEYS).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    heads = best.withColumn("credit", F.max("credit").over(earlier)).where("credit is not null")
    within = Window.partitionBy(*DEVICE_KEYS, "range").orderBy(F.asc_nulls_first("received_at"))
    changes = (
        known.unionByName(heads, allowMissingColumns=True)
        .withColumn("before", F.max("credit").over(within.rowsBetween(Window.unboundedPreceding, -1)))
        .where("received_at is not null and (before is null or credit > before)")
    )
    starts = changes.groupBy(*DEVICE_KEYS, "range").agg(F.min("received_at").alias("start"))
    following = starts.select(
        *DEVICE_KEYS, "range", F.lead("start").over(Window.partitionBy(*DEVICE_KEYS).orderBy("range")).alias("next_start")
    )
    return (
        changes.withColumn("next", F.lead("received_at").over(within))
        .join(following, [*DEVICE_KEYS, "range"])
        .select(
            *DEVICE_KEYS, F.col("received_at").alias("known_from"), F.coalesce("next", "next_start").alias("known_to"),
            F.col("credit.t").alias("install_time"), "credit.network_id", "credit.site_id",
        )
    )
