"""Publishing jobs: ingest, result files, warehouse export, staging clean-up and merge.

Each job writes under a run folder inside the shared work folder (see
:mod:`cohortis.session`) unless the caller names its targets, and returns the
rows it published, read back from what it wrote.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortis.functions import epoch_seconds
from cohortis.operators import retention as ret
from cohortis.operators.events import attribution_rows
from cohortis.operators.quality import export_line_reason, parse_export_lines
from cohortis.schema import EVENT_SCHEMA, RETENTION_COLUMNS, RETENTION_SCHEMA
from cohortis.session import new_run_dir, unsorted_writes
from cohortis.sources import files, warehouse
from cohortis.sources.log import AVRO, day_folder_scan, read_table, tracking_events

# Day folders one publishing run reads: its day and the seven after it.
PUBLISH_WINDOW_DAYS = 8


def run_database(spark: SparkSession, label: str) -> tuple[str, str]:
    """The folder of a new run and a new database whose tables lie in it."""
    run = new_run_dir(spark, label)
    db = re.sub(r"[^0-9a-zA-Z_]", "_", run.rsplit("/", 1)[-1])
    warehouse.create_database(spark, db, f"{run}/warehouse")
    return run, db


# ---------------------------------------------------------------- ingest


def ingest_reason():
    """Why a row cannot be ingested, or null when its event time is valid."""
    raw = F.col("timestamp")
    return (
        F.when(raw.isNull(), F.lit("null_time"))
        .when(F.trim(raw) == F.lit(""), F.lit("empty_time"))
        .when(epoch_seconds("timestamp").isNull(), F.lit("unparsable_time"))
    )


def ingest(ev: DataFrame, table_path: str, quarantine_path: str) -> None:
    """Writes accepted rows (with ``event_time``) partitioned by day folder, rejected rows with a reason.

    A rerun replaces the days of its input in both tables, also where a day now has no row, and leaves every other
    day intact.
    """
    tagged = ev.withColumn("reason", ingest_reason())
    # The input is read twice (accepted and rejected); a cached copy would be
    # lost with its executor, so each write re-reads the source files instead.
    accepted = tagged.where(F.col("reason").isNull()).drop("reason").withColumn("event_time", epoch_seconds("timestamp"))
    rejected = tagged.where(F.col("reason").isNotNull())
    with unsorted_writes(ev.sparkSession):
        for rows, path in ((accepted, table_path), (rejected, quarantine_path)):
            rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("d").parquet(path)
    # Dynamic overwrite touches only days that have rows; the others of the input get an empty folder.
    good = F.count_if(F.col("reason").isNull())
    for row in tagged.where("d is not null").groupBy("d").agg(good.alias("good"), F.count("*").alias("all")).collect():
        for rows, path, held in ((accepted, table_path, row["good"]), (rejected, quarantine_path, row["all"] - row["good"])):
            if not held:
                files.replace_with_nothing(rows.drop("d"), files.day_folder(path, row["d"]))


def read_ingested(spark: SparkSession, table_path: str) -> DataFrame:
    """The ingested table in input column order, ``d`` kept as text."""
    schema = T.StructType(
        [f for f in EVENT_SCHEMA.fields if f.name != "d"]
        + [T.StructField("event_time", T.LongType(), True), T.StructField("d", T.StringType(), True)]
    )
    df = spark.read.schema(schema).parquet(table_path)
    return df.select(*[f.name for f in EVENT_SCHEMA.fields], "event_time")


def log_ingest(spark: SparkSession, root: str, table_path: str | None = None, quarantine_path: str | None = None) -> DataFrame:
    """Ingests the tracking log into a day-partitioned table, quarantining rows without a valid time."""
    run = new_run_dir(spark, "log-ingest")
    table_path = table_path or f"{run}/tracking"
    quarantine_path = quarantine_path or f"{run}/quarantine"
    ingest(tracking_events(spark, root), table_path, quarantine_path)
    return read_ingested(spark, table_path)


def ingest_day_folders(
    spark: SparkSession, log_root: str, table_path: str, quarantine_path: str, pattern: str = "*", fmt: str = AVRO
) -> DataFrame:
    """Ingests the day folders that match ``pattern``, of either record version, and returns the table.

    ``pattern`` is one day, a glob such as ``2025-03-2[0-7]``, or ``*`` for all.
    """
    ingest(day_folder_scan(spark, log_root, pattern, fmt), table_path, quarantine_path)
    return read_ingested(spark, table_path)


# ---------------------------------------------------------------- publishing run


def publish_retention(
    spark: SparkSession,
    ev: DataFrame,
    day: str,
    first: str,
    last: str,
    out_root: str,
    staging_table: str,
) -> DataFrame:
    """One publishing run: retention over day folders ``first``..``last``.

    The result replaces ``out_root/d=<day>`` only, as tab-separated lines, and
    the lines are read back and appended by position to ``staging_table``
    after its column count is checked.  Returns the rows written.
    """
    window = ev.where(F.col("d").between(F.lit(first), F.lit(last)))
    result = ret.install_retention(attribution_rows(window))
    path = files.replace_day_partition(result, out_root, day)
    written = files.tsv_scan(spark, path, RETENTION_SCHEMA)
    warehouse.append_by_position(spark, written, staging_table)
    return files.tsv_scan(spark, path, RETENTION_SCHEMA)


def publish_day_retention(
    spark: SparkSession,
    root: str,
    day: str | None = None,
    first: str | None = None,
    last: str | None = None,
    out_root: str | None = None,
    staging_table: str | None = None,
    days: str | None = None,
) -> DataFrame:
    """Daily publishing run over the tracking log.

    Left out, the run covers the last eight day folders and publishes under
    the first of them; the staging table is a new seven-column table.  With
    ``days``, the log is read from the day folders that match (see
    :func:`tracking_events`).  A log without rows replaces the folder of
    ``day`` by an empty one; without a ``day`` as well, there is none to replace.
    """
    ev = tracking_events(spark, root, days)
    if last is None:
        last = ev.agg(F.max("d")).first()[0] or first or day
    if last is None:
        return spark.createDataFrame([], RETENTION_SCHEMA)
    if first is None:
        first = (dt.date.fromisoformat(last) - dt.timedelta(days=PUBLISH_WINDOW_DAYS - 1)).isoformat()
    day = day or first
    run, db = run_database(spark, "publish")
    out_root = out_root or f"{run}/retention"
    if staging_table is None:
        staging_table = warehouse.create_table(spark, f"{db}.retention_staging", RETENTION_SCHEMA)
    return publish_retention(spark, ev, day, first, last, out_root, staging_table)


def retention_backfill(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Publishes install retention for every day folder of the log in one run, each over its own eight days.

    Every day's result folder below ``out_root`` is replaced, also by an empty one; folders of other days stay.
    """
    ev = tracking_events(spark, root)
    run, db = run_database(spark, "backfill")
    out_root = out_root or f"{run}/retention"
    dated = ev.where(ret.day_of().isNotNull())
    days = [row["d"] for row in dated.select("d").distinct().collect()]  # one per calendar day
    # Stored by device once, the buckets serve all windows without another shuffle.
    buckets, parts = ret.attribution_buckets(attribution_rows(dated, keep=["d"]), "d"), int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = buckets.repartition(parts, *ret.DEVICE_KEYS).write.format("parquet")
    dealt.bucketBy(parts, *ret.DEVICE_KEYS).saveAsTable(f"{db}.day_buckets")
    for turn in range(PUBLISH_WINDOW_DAYS):
        windows = ret.retention_of_windows(spark.table(f"{db}.day_buckets"), PUBLISH_WINDOW_DAYS, turn)
        windows.where(F.col("d").isin(days)).write.mode("append").parquet(f"{run}/result")
    result = spark.read.parquet(f"{run}/result")
    if not days:
        return result
    files.replace_day_partitions(result, out_root, days)
    return files.tsv_scan(spark, out_root, RETENTION_SCHEMA, by_day=True).where(F.col("d").isin(days))


# ---------------------------------------------------------------- export of waiting lines


def export_lines(spark: SparkSession, lines: DataFrame, target_table: str, quarantine_table: str) -> None:
    """Appends good result lines to ``target_table`` and bad ones, with the reason, to ``quarantine_table``."""
    warehouse.append_by_position(spark, parse_export_lines(lines), target_table)
    bad = lines.select("path", "line_no", "line", export_line_reason().alias("reason")).where(
        F.col("reason").isNotNull()
    )
    bad.write.mode("append").saveAsTable(quarantine_table)


def retention_export(
    spark: SparkSession, root: str, target_table: str | None = None, quarantine_table: str | None = None
) -> DataFrame:
    """Loads the waiting result lines into the warehouse table; returns the rows appended."""
    _, db = run_database(spark, "export")
    if target_table is None:
        target_table = warehouse.create_table(spark, f"{db}.retention", RETENTION_SCHEMA)
    quarantine_table = quarantine_table or f"{db}.export_quarantine"
    lines = read_table(spark, root, "export_lines")
    export_lines(spark, lines, target_table, quarantine_table)
    # The append has no update key, so a rerun appends the same rows again;
    # the rows of this run are the good lines, bound exactly as appended.
    return parse_export_lines(lines)


def export_load_preview(spark: SparkSession, root: str) -> DataFrame:
    """What loading the waiting result lines would append: results the warehouse holds, contradicts or lacks.

    One row per distinct good line, with the number of lines that hold it.
    """
    facts = read_table(spark, root, "retention_facts")
    waiting = parse_export_lines(read_table(spark, root, "export_lines")).groupBy(*RETENTION_COLUMNS).agg(F.count("*").alias("waiting"))
    same = facts.select(*RETENTION_COLUMNS).distinct().withColumn("same", F.lit(True))
    device = facts.select(*ret.DEVICE_KEYS).distinct().withColumn("device", F.lit(True))
    status = F.when(F.col("same"), "loaded").when(F.col("device"), "conflict").otherwise("new")
    return (
        waiting.join(same, RETENTION_COLUMNS, "left")
        .join(device, ret.DEVICE_KEYS, "left")
        .select(*RETENTION_COLUMNS, "waiting", status.alias("status"))
    )


# ---------------------------------------------------------------- staging table upkeep


def clean_staging_copy(spark: SparkSession, fact_table: str, staging_table: str, version_root: str) -> DataFrame:
    """Staging copy of the fact table: all rows, minus sites that are the text NULL, minus ``user_id_type``."""
    warehouse.create_table_like(spark, fact_table, staging_table)
    warehouse.insert_select(spark, fact_table, staging_table)
    warehouse.delete_where(spark, staging_table, F.col("site_id") == F.lit("NULL"), version_root)
    warehouse.drop_column(spark, staging_table, "user_id_type", version_root)
    return spark.table(staging_table)


def staging_fact_cleanup(spark: SparkSession, root: str) -> DataFrame:
    """Builds the cleaned staging copy of the ``retention_facts`` table; the facts stay unchanged."""
    run, db = run_database(spark, "staging")
    facts = warehouse.register_table(spark, f"{db}.retention_facts", f"{root.rstrip('/')}/retention_facts.parquet")
    return clean_staging_copy(spark, facts, f"{db}.retention_staging", f"{run}/versions").select(*RETENTION_COLUMNS)


# ---------------------------------------------------------------- merge into the fact table


def merged_facts(facts: DataFrame, fresh: DataFrame) -> DataFrame:
    """Fact rows of devices absent from ``fresh``, followed by the fresh rows."""
    kept = facts.join(fresh.select("app_id", "device_id"), ["app_id", "device_id"], "left_anti")
    return kept.unionByName(fresh.select(*facts.columns))


def merge_retention_facts(spark: SparkSession, ev: DataFrame, fact_table: str, version_root: str) -> DataFrame:
    """Upserts install retention into ``fact_table`` by (app_id, device_id), in one catalog step."""
    fresh = ret.install_retention(attribution_rows(ev, with_id_source=True), with_id_source=True)
    merged = merged_facts(spark.table(fact_table), fresh)
    warehouse.replace_contents(spark, fact_table, merged, version_root)
    return spark.table(fact_table)


def retention_facts_merge(spark: SparkSession, root: str) -> DataFrame:
    """Merges fresh install retention into a warehouse copy of ``retention_facts``.

    The given fact files are only read: the warehouse table starts over them
    and switches to a merged version written in the run folder.
    """
    run, db = run_database(spark, "merge")
    facts = warehouse.register_table(spark, f"{db}.retention_facts", f"{root.rstrip('/')}/retention_facts.parquet")
    return merge_retention_facts(spark, tracking_events(spark, root), facts, f"{run}/versions")
