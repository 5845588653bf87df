"""Data-quality probes of the attribution fields and organic-traffic counts.

The probes test assumptions about the raw log, so they see real nulls: empty
text and the text NULL are values here.  Each probe is a filter that Spark
pushes into the scan, and a day parameter prunes every other day folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortis.schema import DEVICE_ID_COLUMNS


def no_device_id() -> Column:
    """All three device ids are null."""
    return F.col("ios_ifa").isNull() & F.col("android_id").isNull() & F.col("open_udid").isNull()


def organic() -> Column:
    """No network: organic traffic."""
    return F.col("network_id").isNull()


def site_without_network() -> Column:
    """A site recorded without a network."""
    return F.col("network_id").isNull() & F.col("site_id").isNotNull()


def network_without_site() -> Column:
    """A network recorded without a site."""
    return F.col("network_id").isNotNull() & F.col("site_id").isNull()


def attribution_off_install() -> Column:
    """An unannotated event that still carries a network or a site."""
    return F.col("event_annotation").isNull() & (F.col("network_id").isNotNull() | F.col("site_id").isNotNull())


# The five assumptions audited per day, in report order.
PROBES = {
    "no_device_id": no_device_id,
    "organic": organic,
    "site_without_network": site_without_network,
    "network_without_site": network_without_site,
    "attribution_off_install": attribution_off_install,
}

# What they look at.
PROBE_COLUMNS = [*DEVICE_ID_COLUMNS, "network_id", "site_id", "event_annotation"]


def probe(ev: DataFrame, day: str, predicate: Column, limit: int | None = None) -> DataFrame:
    """Rows of one day folder breaking an assumption, all columns unchanged.

    With ``limit`` any ``limit`` of them are returned, as a quick look; the
    limit stops the scan early instead of sorting the whole day.
    """
    rows = ev.where((F.col("d") == F.lit(day)) & predicate)
    return limit_rows(rows, limit) if limit is not None else rows


def limit_rows(df: DataFrame, n: int, order_by: list[str] | None = None) -> DataFrame:
    """Any ``n`` rows; with ``order_by`` (a unique key) the same ``n`` rows on every run.

    The ordered form is a distributed top-n: each task keeps its best ``n``
    before a single small merge, so nothing is sorted in full.
    """
    return df.orderBy(*order_by).limit(n) if order_by else df.limit(n)


def day_probe_report(ev: DataFrame) -> DataFrame:
    """Per day folder: its rows and the rows breaking each assumption, in one pass."""
    counts = [F.count(F.lit(1)).alias("n_rows")] + [
        F.count_if(pred()).alias(name) for name, pred in PROBES.items()
    ]
    return ev.groupBy("d").agg(*counts)


def site_without_network_sweep(ev: DataFrame, first: str, last: str) -> DataFrame:
    """Per day folder from ``first`` to ``last``: rows and sites recorded without a network."""
    return (
        ev.where(F.col("d").between(F.lit(first), F.lit(last)))
        .groupBy("d")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(site_without_network()).alias("violations"))
    )


def count_all(df: DataFrame, name: str = "n_events") -> DataFrame:
    """One row with the number of rows; 0 for none."""
    return df.agg(F.count(F.lit(1)).alias(name))


def any_id_in(ids: list[str]) -> Column:
    """True when any of the three id columns equals one of ``ids``, exactly; no precedence applies."""
    found = F.lit(False)
    for name in DEVICE_ID_COLUMNS:
        found = found | F.col(name).isin(*ids)
    return found


def organic_device_event_count(ev: DataFrame, app: str, device: str, day: str) -> DataFrame:
    """Organic events of one app on one day carrying ``device`` in any id column."""
    rows = ev.where(
        (F.col("d") == F.lit(day))
        & (F.col("app_id") == F.lit(app))
        & organic()
        & F.lit(device).isin(*[F.col(c) for c in DEVICE_ID_COLUMNS])
    )
    return count_all(rows)


def organic_event_counts(ev: DataFrame) -> DataFrame:
    """Organic events per day, app and device id, for every id at once.

    A row carrying the same value in two id columns counts once for it.  The
    aggregate is partial on the map side, so a hot id costs one row per task.
    """
    ids = F.array_distinct(
        F.filter(F.array(*[F.col(c) for c in DEVICE_ID_COLUMNS]), lambda x: x.isNotNull())
    )
    return (
        ev.where(organic())
        .select("d", "app_id", F.explode(ids).alias("id"))
        .groupBy("d", "app_id", "id")
        .agg(F.count(F.lit(1)).alias("n_events"))
    )


def peak_day(ev: DataFrame) -> str | None:
    """The day folder holding the most rows (the latest on ties); one scalar to the driver."""
    row = ev.groupBy("d").agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), F.desc("d")).first()
    return row["d"] if row else None


def busiest_organic_device(ev: DataFrame, day: str) -> tuple[str, str] | None:
    """The (app, id) with the most organic events on ``day``; one row to the driver."""
    row = (
        organic_event_counts(ev.where(F.col("d") == F.lit(day)))
        .where(F.col("app_id").isNotNull())
        .orderBy(F.desc("n_events"), "app_id", "id")
        .first()
    )
    return (row["app_id"], row["id"]) if row else None
