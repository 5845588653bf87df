"""How long installs stay active, and days on which a network's installs jump."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortis.functions import SECONDS_PER_DAY
from cohortis.operators.retention import ATTRIBUTION_KEYS, install_anchors

#: A device without activity for longer than this before the log's end is lost.
LOST_AFTER = 7 * SECONDS_PER_DAY

#: Days of history that a day's installs are compared with, days needed, and spreads above the usual that count.
HISTORY_DAYS, LEAST_HISTORY, BURST_SPREADS = 28, 14, 3


def retention_survival_curves(rows: DataFrame, end: int) -> DataFrame:
    """Per network and day after the install, the share of installs still active (product-limit estimate).

    ``end`` is the time that follow-up ends, in epoch seconds; later events do not count.  Devices that were active in
    the last week before it are still followed and leave the estimate without counting as lost.  Activity shrinks to
    one row per attribution key before it meets the installs.
    """
    anchors = install_anchors(rows).where(F.col("install_time") <= end)
    activity = rows.where(~F.col("is_install") & (F.col("t") <= end)).groupBy(*ATTRIBUTION_KEYS).agg(F.max("t").alias("last"))
    # Times are any 64-bit numbers; differences may need one digit more.
    exact = lambda c: F.col(c).cast("decimal(20,0)")
    followed = (
        anchors.join(activity, ATTRIBUTION_KEYS, "left")
        .withColumn("last", F.greatest("install_time", "last"))
        .select(
            "network_id",
            F.floor((exact("last") - exact("install_time")) / SECONDS_PER_DAY).cast("long").alias("day"),
            (F.lit(end) - exact("last") > LOST_AFTER).alias("is_lost"),
        )
    )
    days = followed.groupBy("network_id", "day").agg(F.count(F.lit(1)).alias("devices"), F.count_if("is_lost").alias("lost"))
    by_day = Window.partitionBy("network_id").orderBy("day")
    at_risk = F.sum("devices").over(by_day.rowsBetween(0, Window.unboundedFollowing))
    staying = F.product(1 - F.col("lost") / F.col("at_risk")).over(by_day.rowsBetween(Window.unboundedPreceding, 0))
    return days.withColumn("at_risk", at_risk).select("network_id", "day", "at_risk", "lost", staying.alias("still_active"))


def _median(values: Column) -> Column:
    """The median of a non-empty array, the mean of the middle two where their number is even."""
    ordered, half = F.sort_array(values), F.size(values) / 2
    return (F.get(ordered, F.ceil(half).cast("int") - 1) + F.get(ordered, F.floor(half).cast("int"))) / F.lit(2.0)


def install_bursts(summary: DataFrame) -> DataFrame:
    """Days on which a network has far more installed devices than in the four weeks before.

    ``summary`` has ``network_id``, ``install_day`` (YYYY-MM-DD) and ``devices``.  The usual number is the median of the
    network's days in that time, of which there must be 14, and the spread the median distance from it, 1 at least.
    """
    number = F.unix_date(F.col("install_day").cast("date"))
    history = Window.partitionBy("network_id").orderBy("number").rangeBetween(-HISTORY_DAYS, -1)
    judged = summary.withColumn("number", number).withColumn("history", F.collect_list("devices").over(history))
    judged = judged.where(F.size("history") >= LEAST_HISTORY).withColumn("expected", _median(F.col("history")))
    spread = F.greatest(_median(F.transform("history", lambda n: F.abs(n - F.col("expected")))), F.lit(1.0))
    return judged.withColumn("spread", spread).where(F.col("devices") - F.col("expected") > BURST_SPREADS * F.col("spread")).select(
        "network_id", "install_day", "devices", "expected", "spread"
    )
