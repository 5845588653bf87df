"""Install and activity reports built on the attribution rows.

Distinct counts run as two-level aggregations (Spark first reduces to distinct
keys on the map side), so a hot app or network never gathers its raw rows in
one task.  The approximate variants use HyperLogLog++ and quantile sketches,
both partial aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortis.functions import SECONDS_PER_DAY, in_calendar_range, utc_date_text
from cohortis.operators.retention import ATTRIBUTION_KEYS, DEVICE_KEYS, FLAGS, install_anchors, retained_only
from cohortis.schema import DEVICE_ID_COLUMNS

# Relative standard deviation asked of HyperLogLog++; the reports promise 5 %
# on every row.  Per-day counts have many groups, so their sketches stay
# small (16k registers); network reach has few groups and affords 64k, which
# keeps the mid-range bias of the estimator well inside 5 %.
# Registers of a distinct-count sketch, as a power of two: an error of about 1 %.
SKETCH_BITS = 14
REACH_RSD = 0.005

# Quantile sketch accuracy: rank error at most 1/ACCURACY of the group.
QUANTILE_ACCURACY = 10000

TOP_NETWORKS = 5


def _dated(rows: DataFrame, time_col: str, name: str) -> DataFrame:
    t = F.col(time_col)
    return rows.where(t.isNotNull() & in_calendar_range(t)).withColumn(name, utc_date_text(t))


def network_install_summary(rows: DataFrame) -> DataFrame:
    """Install rows and distinct devices per UTC install day and network, organic included."""
    installs = rows.where(F.col("is_install") & F.col("t").isNotNull() & (F.col("t") != 0))
    return (
        _dated(installs, "t", "install_day")
        .groupBy("install_day", "network_id")
        .agg(F.count(F.lit(1)).alias("install_rows"), F.count_distinct("app_id", "device_id").alias("devices"))
    )


def daily_active_devices(rows: DataFrame, approximate: bool = False) -> DataFrame:
    """Distinct devices per app and UTC day of event time, installs included."""
    dated = _dated(rows, "t", "day")
    if approximate:
        sketch = F.hll_sketch_agg(F.xxhash64("device_id"), SKETCH_BITS)  # sketches skip the empty string, which is an id
        return dated.groupBy("app_id", "day").agg(F.hll_sketch_estimate(sketch).cast("double").alias("active_devices_est"))
    return dated.groupBy("app_id", "day").agg(F.count_distinct("device_id").alias("active_devices"))


def network_reach(rows: DataFrame) -> DataFrame:
    """Estimated distinct devices per network over the whole log."""
    return rows.groupBy("network_id").agg(
        F.approx_count_distinct("device_id", REACH_RSD).cast("double").alias("reach_est")
    )


def return_delay_quantiles(matched: DataFrame) -> DataFrame:
    """Per app: positive install-to-activity delays, exact count and sketched quantiles."""
    positive = matched.where(F.col("delay") > 0)
    q = F.percentile_approx("delay", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        positive.groupBy("app_id")
        .agg(F.count(F.lit(1)).alias("n_pairs"), q.alias("q"))
        .select(
            "app_id",
            "n_pairs",
            F.col("q")[0].cast("long").alias("p50"),
            F.col("q")[1].cast("long").alias("p90"),
            F.col("q")[2].cast("long").alias("p99"),
        )
    )


def multi_install_devices(rows: DataFrame) -> DataFrame:
    """Devices installed at two or more distinct times in one app."""
    installs = rows.where(F.col("is_install") & F.col("t").isNotNull() & (F.col("t") != 0))
    # Collapse repeats first so the distinct counts below see each (time, network) once.
    distinct = installs.select(*DEVICE_KEYS, "t", "network_id").distinct()
    return (
        distinct.groupBy(*DEVICE_KEYS)
        .agg(
            F.count_distinct("t").alias("installs"),
            F.count_distinct("network_id").alias("networks"),
            F.min("t").alias("first_install"),
            F.max("t").alias("last_install"),
        )
        .where(F.col("installs") >= 2)
    )


def attribution_match_rate(rows: DataFrame) -> DataFrame:
    """Per anchored device: activity rows, those matching the anchor's network and site, and untagged ones.

    Activity is first counted per (app, device, network, site) on the map side,
    so the join sees one row per distinct attribution instead of every event.
    """
    anchors = install_anchors(rows).select(
        *DEVICE_KEYS, F.col("network_id").alias("network_id"), F.col("site_id").alias("site_id")
    )
    activity = (
        rows.where(~F.col("is_install") & F.col("t").isNotNull())
        .groupBy(*DEVICE_KEYS, F.col("network_id").alias("act_network"), F.col("site_id").alias("act_site"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    joined = anchors.join(activity, DEVICE_KEYS, "left")
    n = F.coalesce(F.col("n"), F.lit(0))
    matched = (F.col("act_network") == F.col("network_id")) & (F.col("act_site") == F.col("site_id"))
    untagged = (F.col("act_network") == F.lit("NULL")) & (F.col("act_site") == F.lit("NULL"))
    return joined.groupBy(*DEVICE_KEYS, "network_id", "site_id").agg(
        F.sum(n).cast("long").alias("activity_rows"),
        F.sum(F.when(matched, n).otherwise(0)).cast("long").alias("matched_rows"),
        F.sum(F.when(untagged, n).otherwise(0)).cast("long").alias("untagged_rows"),
    )


def shared_device_ids(ev: DataFrame, min_apps: int = 3) -> DataFrame:
    """Device ids seen in at least ``min_apps`` distinct apps: likely placeholders."""
    ids = F.array_distinct(F.filter(F.array(*[F.col(c) for c in DEVICE_ID_COLUMNS]), lambda x: x.isNotNull()))
    return (
        ev.select("app_id", F.explode(ids).alias("id"))
        .groupBy("id")
        .agg(F.count_distinct("app_id").alias("apps"), F.count(F.lit(1)).alias("rows"))
        .where(F.col("apps") >= min_apps)
        .select("id", "apps", "rows")
    )


def top_networks_by_retained_installs(retention: DataFrame, k: int = TOP_NETWORKS) -> DataFrame:
    """Per app, the ``k`` networks with the most retained installs (organic excluded).

    Ranked after aggregation, so each app's window holds one row per network.
    """
    per_network = (
        retention.where(F.col("network_id") != F.lit("NULL"))
        .groupBy("app_id", "network_id")
        .agg(F.count(F.lit(1)).alias("retained_devices"))
    )
    w = Window.partitionBy("app_id").orderBy(F.desc("retained_devices"), F.asc("network_id"))
    return (
        per_network.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("app_id", "rank", "network_id", "retained_devices")
    )


def install_cohort_retention(flags: DataFrame) -> DataFrame:
    """Retention rates per app, network, site and UTC install day, unretained installs counted."""
    dated = _dated(flags, "install_time", "install_day")
    counts = dated.groupBy("app_id", "network_id", "site_id", "install_day").agg(
        F.count(F.lit(1)).alias("installs"),
        F.sum("day1").cast("long").alias("day1_devices"),
        F.sum("day2").cast("long").alias("day2_devices"),
        F.sum("day3_plus").cast("long").alias("day3_plus_devices"),
    )
    return counts.select(
        "*",
        *[
            (F.col(f"{f}_devices") / F.col("installs")).cast("double").alias(f"{f}_rate")
            for f in ("day1", "day2", "day3_plus")
        ],
    )


def daily_retention_rates(flags: DataFrame) -> DataFrame:
    """Shares of the devices installed on a UTC day that are retained, per app; every device weighs the same."""
    return (
        _dated(flags, "install_time", "install_day")
        .groupBy("app_id", "install_day")
        .agg(F.count(F.lit(1)).alias("installs"), *[F.avg(f).alias(f"{f}_rate") for f in FLAGS])
    )


def reinstall_attribution_changes(rows: DataFrame) -> DataFrame:
    """Devices whose anchor install has another network than an earlier install, with the latest such install."""
    installs = rows.where(F.col("is_install") & F.col("t").isNotNull() & (F.col("t") != 0))
    earlier = installs.select(*DEVICE_KEYS, "t", F.col("network_id").alias("n")).distinct()
    changed = (
        install_anchors(rows)
        .join(earlier, DEVICE_KEYS)
        .where((F.col("t") < F.col("install_time")) & (F.col("n") != F.col("network_id")))
    )
    return (
        changed.groupBy(*DEVICE_KEYS, "network_id", "install_time")
        .agg(F.max(F.struct("t", "n")).alias("previous"))
        .select(
            *DEVICE_KEYS, "network_id", "install_time",
            F.col("previous.n").alias("previous_network_id"), F.col("previous.t").alias("previous_install_time"),
        )
    )


def first_purchase_timing(rows: DataFrame, purchases: DataFrame) -> DataFrame:
    """Installed devices per app and network by the time of their first purchase after the install.

    ``purchases`` are the attribution rows of purchases alone.  Purchases meet their anchors in an inner join, whose
    hot keys can be split, and only one row per buying device is joined back.
    """
    anchors = install_anchors(rows).select(*ATTRIBUTION_KEYS, "install_time")
    first = (
        purchases.select(*ATTRIBUTION_KEYS, "t").distinct().join(anchors, ATTRIBUTION_KEYS)
        .where(F.col("t") >= F.col("install_time"))
        .groupBy(*DEVICE_KEYS)
        .agg(F.min(F.try_subtract("t", "install_time")).alias("x"))
    )
    x, day = F.col("x"), SECONDS_PER_DAY
    return (
        anchors.join(first, DEVICE_KEYS, "left")
        .groupBy("app_id", "network_id")
        .agg(
            F.count(F.lit(1)).alias("installs"),
            F.count_if(x <= day).alias("day0"),
            F.count_if((x > day) & (x <= 2 * day)).alias("day1"),
            F.count_if((x > 2 * day) & (x <= 3 * day)).alias("day2"),
            F.count_if(x > 3 * day).alias("day3_plus"),
            F.count_if(x.isNull()).alias("no_purchase"),
        )
    )


__all__ = [
    "attribution_match_rate",
    "daily_active_devices",
    "daily_retention_rates",
    "first_purchase_timing",
    "install_cohort_retention",
    "multi_install_devices",
    "network_install_summary",
    "network_reach",
    "retained_only",
    "reinstall_attribution_changes",
    "return_delay_quantiles",
    "shared_device_ids",
    "top_networks_by_retained_installs",
]
