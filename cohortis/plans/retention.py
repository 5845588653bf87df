"""Retention jobs over the whole tracking log.

With ``days``, a job reads the log from day folders below ``root``, Avro files of either record version, instead of the
table: one day, or several by a glob such as ``2025-03-2[0-7]``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortis.operators import retention as ret
from cohortis.operators.events import attribution_rows
from cohortis.schema import RETENTION_SCHEMA
from cohortis.session import new_run_dir
from cohortis.sources import files
from cohortis.sources.log import tracking_events


def install_retention(spark: SparkSession, root: str, out_path: str | None = None, days: str | None = None) -> DataFrame:
    """Per app and device: active 1, 2 and 3+ days after the anchor install.

    Credited to the anchor install's network and site; devices with no flag
    set are left out.  The result is written as headerless tab-separated lines
    to ``out_path``, a new run folder if left out, and read back from there.
    """
    path = out_path or new_run_dir(spark, "install-retention")
    files.tsv_sink(ret.install_retention(attribution_rows(tracking_events(spark, root, days))), path)
    return files.tsv_scan(spark, path, RETENTION_SCHEMA)


def retention_flags(spark: SparkSession, root: str, days: str | None = None) -> DataFrame:
    """Flags and install time for every device with an anchor install, zeros included."""
    return ret.retention_flags(attribution_rows(tracking_events(spark, root, days))).select(
        *ret.ATTRIBUTION_KEYS, *ret.FLAGS, "install_time"
    )


def pick_install(spark: SparkSession, root: str) -> DataFrame:
    """The anchor install of each app and device, with the number of installs."""
    return ret.install_anchors(attribution_rows(tracking_events(spark, root))).select(
        "app_id", "device_id", "install_time", "network_id", "site_id", "installs"
    )


def match_install_activity(spark: SparkSession, root: str) -> DataFrame:
    """Each activity row that carries its device's anchor network and site."""
    return ret.match_install_activity(attribution_rows(tracking_events(spark, root)))


#: How far back the change feed looks if no time is given.
CHANGE_HOURS = 168


def retention_change_feed(spark: SparkSession, root: str, since: dt.datetime | None = None) -> DataFrame:
    """What the warehouse must insert, update and delete to follow install retention since an earlier publishing.

    ``since`` is its time, with a time zone; left out, 168 hours before the latest row was received.
    """
    ev = tracking_events(spark, root)
    if since is None:
        micros = (ev.agg(F.max(F.unix_micros("received_at"))).first()[0] or 0) - CHANGE_HOURS * 3600 * 1_000_000
    else:
        micros = (since - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(microseconds=1)
    return ret.retention_changes(ev, micros)


_MASK_SCHEMA = T.StructType([*[T.StructField(k, T.StringType()) for k in ret.EVENT_KEYS], T.StructField("retention_mask", T.IntegerType())])


def event_retention(spark: SparkSession, root: str, out_path: str | None = None, days: str | None = None) -> DataFrame:
    """Repeat-event retention mask per app, network, device and kind of event.

    Written as headerless tab-separated lines to ``out_path``, a new run folder if left out, and read back from
    there.  Event names hold tabs and line breaks, so values are escaped.
    """
    path = out_path or new_run_dir(spark, "event-retention")
    masks = ret.event_retention(tracking_events(spark, root, days))
    masks.select(files.escaped_line(_MASK_SCHEMA.names).alias("value")).write.mode("overwrite").text(path)
    return files.escaped_scan(spark, path, _MASK_SCHEMA)


def event_retention_file(spark: SparkSession, root: str, out_path: str | None = None, days: str | None = None) -> DataFrame:
    """The lines of repeat-event retention in byte order of their keys, numbered from 0.

    The text files below ``out_path`` hold the same order by file name.  Each sorted partition is numbered on its
    own and then moved up by the lines of those before it.
    """
    path = out_path or new_run_dir(spark, "event-retention-lines")
    masks = ret.event_retention(tracking_events(spark, root, days))
    lines = masks.select(files.escaped_line(ret.EVENT_KEYS).alias("key"), "retention_mask").orderBy("key")
    line = F.concat_ws("\t", "key", F.col("retention_mask").cast("string")).alias("line")
    placed = f"{path}-placed"
    lines.select(line, F.monotonically_increasing_id().alias("at")).write.parquet(placed)
    rows = spark.read.schema("line string, at long").parquet(placed)
    rows.orderBy("at").select("line").write.text(path)
    part = F.shiftright("at", 33)
    before = F.coalesce(F.sum("held").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = rows.groupBy(part.alias("part")).agg(F.count("*").alias("held")).select("part", before.alias("before"))
    return rows.withColumn("part", part).join(starts, "part").select(
        (F.col("at").bitwiseAND(F.lit((1 << 33) - 1)) + F.col("before")).alias("line_no"), "line"
    )
