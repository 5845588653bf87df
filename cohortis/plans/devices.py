"""Jobs that follow single devices through the tracking log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortis.operators import journeys, quality, survival
from cohortis.operators.analytics import network_install_summary
from cohortis.operators.events import attribution_rows
from cohortis.operators.probes import any_id_in
from cohortis.plans.publish import run_database
from cohortis.schema import DEVICE_ID_COLUMNS, EVENT_COLUMNS
from cohortis.sources.log import partitioned_table_scan, store_log_table, tracking_events


def device_lookup(
    spark: SparkSession,
    root: str,
    ids: list[str] | None = None,
    first: str | None = None,
    last: str | None = None,
    table: str | None = None,
) -> DataFrame:
    """All events of the devices ``ids`` in the day folders ``first`` to ``last``, in any of the three id columns.

    They are read from the catalog table ``table``, as :func:`store_log_table` writes it; left out, the tracking log is
    stored as one first.  Without ``ids``, the greatest of each id column are looked up; without days, all are read.
    """
    if table is None:
        _, database = run_database(spark, "device-lookup")
        table = store_log_table(tracking_events(spark, root), f"{database}.tracking_events")
    if ids is None:
        greatest = spark.table(table).agg(*[F.max(c) for c in DEVICE_ID_COLUMNS]).first()
        ids = [i for i in greatest if i is not None]
    return partitioned_table_scan(spark, table, first, last).where(any_id_in(ids)).select(*EVENT_COLUMNS)


def nearest_install_credit(spark: SparkSession, root: str) -> DataFrame:
    """Every activity event credited to the install that was current when it happened."""
    return journeys.nearest_install_credit(attribution_rows(tracking_events(spark, root), keep=["event_name", "event_annotation"]))


def device_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Each device's sessions in an app, redelivered events counted once."""
    return journeys.device_sessions(attribution_rows(quality.dedup_events(tracking_events(spark, root))))


def attribution_history(spark: SparkSession, root: str) -> DataFrame:
    """Which install each device was credited to, as known at any past moment."""
    return journeys.attribution_history(attribution_rows(tracking_events(spark, root), keep=["received_at"]))


def retention_survival_curves(spark: SparkSession, root: str) -> DataFrame:
    """Per network, the share of installs still active after so many days, up to the last row received."""
    ev = tracking_events(spark, root)
    end = ev.agg(F.floor(F.max(F.unix_micros("received_at")) / 1_000_000)).first()[0]
    return survival.retention_survival_curves(attribution_rows(ev), end or 0)


def install_bursts(spark: SparkSession, root: str) -> DataFrame:
    """Days on which a network brings far more installed devices than usual."""
    return survival.install_bursts(network_install_summary(attribution_rows(tracking_events(spark, root))))
