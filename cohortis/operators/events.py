"""Preparation of tracking rows for attribution and retention.

Two null regimes exist.  The data-quality probes look at real nulls, so they
run on the rows as read.  Attribution and retention read a null app, network
or site as the text NULL (equal to a delivered value NULL) and resolve one
device id per row; :func:`attribution_rows` applies that reading.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortis.functions import device_id, device_id_source, epoch_seconds, is_install, null_text


def attribution_rows(
    ev: DataFrame, strict: bool = False, with_id_source: bool = False, device: str | None = None, keep: Sequence[str] = ()
) -> DataFrame:
    """Narrow attribution view of the log: one row per input row.

    Columns: ``app_id``, ``device_id``, ``network_id``, ``site_id`` (nulls read
    as NULL), ``t`` (valid epoch seconds or null) and ``is_install``.  A log
    without ``site_id`` (the older record version) reads it as NULL.  ``device``
    names a column to use as the device id instead of the precedence rule;
    the columns ``keep`` are carried along.
    """
    site = null_text("site_id") if "site_id" in ev.columns else F.lit("NULL")
    cols = [
        null_text("app_id").alias("app_id"),
        (F.col(device) if device else device_id()).alias("device_id"),
        null_text("network_id").alias("network_id"),
        site.alias("site_id"),
        epoch_seconds("timestamp", strict).alias("t"),
        is_install().alias("is_install"),
        *keep,
    ]
    if with_id_source:
        cols.append(device_id_source().alias("user_id_type"))
    return ev.select(*cols)
