"""Round trips of the sources and sinks: Avro, day-folder globs, TSV, JDBC and warehouse tables."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortis.operators import retention as ret
from cohortis.operators.events import attribution_rows
from cohortis.schema import EVENT_COLUMNS, EVENT_SCHEMA, RETENTION_SCHEMA
from cohortis.session import unsorted_writes
from cohortis.sources import files, jdbc, log, warehouse


def scratch() -> str:
    return tempfile.mkdtemp(prefix="cohortis-test-")


def events(spark, n=3, day="2025-03-01"):
    rows = [("app", f"ios{i}", None, None, "7", None, "open", "engagement", None, str(1740787200 + i), None, "c1", day) for i in range(n)]
    return spark.createDataFrame(rows, EVENT_SCHEMA)


def test_avro_round_trip_and_missing_field(spark):
    root = scratch()
    full = events(spark)
    full.drop("d").write.format(log.AVRO).save(f"{root}/full")
    back = log.avro_scan(spark, f"{root}/full", T.StructType([f for f in EVENT_SCHEMA.fields if f.name != "d"]))
    assert sorted(back.collect()) == sorted(full.drop("d").collect())
    # An older file without site_id, read through the current Avro schema: site_id is null.
    full.drop("d", "site_id", "received_at").write.format(log.AVRO).save(f"{root}/old")
    old = log.avro_schema_scan(spark, f"{root}/old", log.event_avro_schema())
    assert "site_id" in old.columns and old.where(F.col("site_id").isNotNull()).count() == 0


def test_day_glob_is_literal(spark):
    root = scratch()
    for day in range(19, 29):
        events(spark, 1, f"2014-05-{day}").drop("d").write.parquet(f"{root}/d=2014-05-{day}/collector")
    got = log.day_folder_scan(spark, root, "2014-05-2[0-7]")
    assert sorted(r["d"] for r in got.select("d").distinct().collect()) == [f"2014-05-{d}" for d in range(20, 28)]
    assert got.columns == EVENT_COLUMNS


def test_tsv_round_trip_keeps_values(spark):
    path = os.path.join(scratch(), "out")
    rows = [("", " padded ", 'has "quote"', None, 1, 0, 1)]
    df = spark.createDataFrame(rows, RETENTION_SCHEMA)
    files.tsv_sink(df, path)
    assert spark.read.text(path).first()["value"] == '\t padded \thas "quote"\tNULL\t1\t0\t1'
    back = files.tsv_scan(spark, path, RETENTION_SCHEMA).first()
    assert tuple(back) == ("", " padded ", 'has "quote"', "NULL", 1, 0, 1)


@pytest.mark.parametrize("bad", ["a\tb", "a\nb", "a\rb"])
def test_tsv_sink_rejects_tabs_and_line_breaks(spark, bad):
    df = spark.createDataFrame([(bad, "d", "n", "s", 1, 0, 0)], RETENTION_SCHEMA)
    with pytest.raises(Exception, match="tab or line break"):
        files.tsv_sink(df, os.path.join(scratch(), "bad"))


def test_replace_day_partition_only_touches_its_day(spark):
    root = scratch()
    one = spark.createDataFrame([("a", "d", "n", "s", 1, 0, 0)], RETENTION_SCHEMA)
    files.replace_day_partition(one, root, "2025-03-01")
    files.replace_day_partition(one, root, "2025-03-02")
    files.replace_day_partition(one.limit(0), root, "2025-03-01")
    assert files.tsv_scan(spark, files.day_folder(root, "2025-03-01"), RETENTION_SCHEMA).count() == 0
    assert files.tsv_scan(spark, files.day_folder(root, "2025-03-02"), RETENTION_SCHEMA).count() == 1


def test_jdbc_export_appends_by_position(spark):
    url = "jdbc:derby:memory:cohortis_export;create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    df = spark.createDataFrame([("a", "d1", "n", "NULL", 1, 0, 1), ("a", "d2", "n", "s", 0, 1, 0)], RETENTION_SCHEMA)
    spark.createDataFrame([], RETENTION_SCHEMA).write.option("createTableColumnTypes",
        "app_id VARCHAR(64), device_id VARCHAR(64), network_id VARCHAR(64), site_id VARCHAR(64)").jdbc(url, "staging", properties=props)
    renamed = df.toDF("a1", "a2", "a3", "a4", "a5", "a6", "a7")
    jdbc.jdbc_export(spark, renamed, url, "staging", props)
    jdbc.jdbc_export(spark, renamed, url, "staging", props)
    back = jdbc.warehouse_scan(spark, url, "staging", props)
    assert back.count() == 4 and back.where(F.col("site_id") == "NULL").count() == 2
    with pytest.raises(ValueError):
        jdbc.jdbc_export(spark, df.drop("day3_plus"), url, "staging", props)


def test_staging_table_upkeep(spark):
    run = scratch()
    db = "upkeep_test"
    warehouse.create_database(spark, db, f"{run}/wh")
    facts = spark.createDataFrame(
        [("a", "d", "n", "NULL", 1, 0, 0, "ios_ifa"), ("a", "d", "n", "NULL", 1, 0, 0, "ios_ifa"),
         ("a", "e", "n", None, 0, 1, 0, "open_udid"), ("a", "f", "n", "s1", 0, 0, 1, "android_id"),
         ("a", "g", "n", " NULL", 0, 0, 1, "NULL")],
        "app_id string, device_id string, network_id string, site_id string, day1 int, day2 int, day3_plus int, user_id_type string",
    )
    facts.write.parquet(f"{run}/facts")
    warehouse.register_table(spark, f"{db}.facts", f"{run}/facts")
    from cohortis.plans.publish import clean_staging_copy

    out = clean_staging_copy(spark, f"{db}.facts", f"{db}.staging", f"{run}/versions")
    assert out.columns == [f.name for f in RETENTION_SCHEMA.fields]
    assert sorted(r["device_id"] for r in out.collect()) == ["e", "f", "g"]
    assert spark.table(f"{db}.facts").count() == 5


def test_ingest_rerun_replaces_only_its_days(spark):
    from cohortis.plans.publish import ingest, read_ingested

    run = scratch()
    a, b = events(spark, 3, "2025-03-01"), events(spark, 2, "2025-03-02")
    bad = spark.createDataFrame([("app", "x", None, None, None, None, "e", "t", None, "NaN", None, "c1", "2025-03-01")], EVENT_SCHEMA)
    ingest(a.unionByName(b).unionByName(bad), f"{run}/t", f"{run}/q")
    ingest(events(spark, 1, "2025-03-01"), f"{run}/t", f"{run}/q")
    got = read_ingested(spark, f"{run}/t")
    assert {r["d"]: r["n"] for r in got.groupBy("d").agg(F.count(F.lit(1)).alias("n")).collect()} == {
        "2025-03-01": 1,
        "2025-03-02": 2,
    }
    assert got.columns[-1] == "event_time"
    assert spark.read.parquet(f"{run}/q").count() == 0
    ingest(bad, f"{run}/t", f"{run}/q")
    assert [r["d"] for r in read_ingested(spark, f"{run}/t").select("d").distinct().collect()] == ["2025-03-02"]
    assert spark.read.parquet(f"{run}/q").count() == 1


def test_short_lines_read_as_null_and_escaped_lines_keep_all_values(spark):
    path = f"{scratch()}/lines"
    spark.createDataFrame([("a\tb",)], "value string").write.text(path)
    assert tuple(files.tsv_scan(spark, path, RETENTION_SCHEMA).first()) == ("a", "b", None, None, None, None, None)
    schema = T.StructType([T.StructField(c, T.StringType()) for c in "ab"])
    rows = [("tab\there", "line\nbreak\r"), ("\\t", "\\\\\t\\"), ("", "\\n\n")]
    spark.createDataFrame(rows, schema).select(files.escaped_line(["a", "b"]).alias("value")).write.text(f"{path}-2")
    assert sorted(map(tuple, files.escaped_scan(spark, f"{path}-2", schema).collect())) == sorted(rows)


def test_event_lines_are_numbered_in_key_order(spark, sf001):
    from cohortis.plans.retention import event_retention, event_retention_file

    path = f"{scratch()}/ordered"
    lines = [r["line"] for r in event_retention_file(spark, sf001, path).orderBy("line_no").collect()]
    keys = [line.rpartition("\t")[0].encode() for line in lines]
    assert keys == sorted(keys) and len(keys) == event_retention(spark, sf001).count()
    written = [
        line for name in sorted(os.listdir(path)) if name.startswith("part-")
        for line in open(os.path.join(path, name), newline="\n", encoding="utf-8").read().split("\n")[:-1]
    ]
    assert written == lines


def test_avro_day_folders_and_catalog_partition(spark):
    root = scratch()
    for day in ("2025-03-01", "2025-03-02"):
        events(spark, 2, day).drop("d").write.format(log.AVRO).save(f"{root}/d={day}/collector")
    got = log.day_folder_scan(spark, root, "2025-03-0[12]", fmt=log.AVRO)
    assert got.count() == 4 and got.columns == EVENT_COLUMNS
    got.write.partitionBy("d").option("path", f"{root}-table").saveAsTable("avro_days_test")
    one = log.partitioned_table_scan(spark, "avro_days_test", "2025-03-02", "2025-03-02")
    assert one.count() == 2
    assert "PartitionFilters: [isnotnull(d" in one._jdf.queryExecution().executedPlan().toString()


def test_backfill_replaces_its_days_only(spark):
    """A day that has lost its rows gets an empty folder; a day outside the run keeps its lines."""
    root = tempfile.mkdtemp(prefix="cohortis-days-")
    schema = T.StructType([T.StructField("d", T.StringType()), *RETENTION_SCHEMA.fields])
    row = lambda day, device: (day, "app", device, "n", None, 1, 0, 0)
    days = ["2025-03-01", "2025-03-02"]
    files.replace_day_partitions(spark.createDataFrame([row(d, "old") for d in [*days, "2025-03-09"]], schema), root, [*days, "2025-03-09"])
    files.replace_day_partitions(spark.createDataFrame([row(days[0], "new")], schema), root, days)
    found = files.tsv_scan(spark, root, RETENTION_SCHEMA, by_day=True).collect()
    assert sorted((r["d"], r["device_id"], r["site_id"]) for r in found) == [("2025-03-01", "new", "NULL"), ("2025-03-09", "old", "NULL")]


def test_day_folders_are_written_without_sorting(spark):
    name = f"unsorted_{os.path.basename(scratch()).replace('-', '_')}"
    spark.sql(f"CREATE TABLE {name} (n BIGINT, d STRING) USING parquet PARTITIONED BY (d) LOCATION '{scratch()}'")
    plan = lambda: spark.sql(f"EXPLAIN INSERT INTO {name} SELECT id, CAST(id % 3 AS STRING) FROM range(9)").first()[0]
    assert "Sort [" in plan()
    with unsorted_writes(spark):
        assert "Sort [" not in plan()
    assert "Sort [" in plan()


def test_windows_of_retention_share_the_dealt_buckets(spark):
    """Every window's result is that of its own days alone, and buckets that lie by device are not shuffled again."""
    first = 1740787200  # 2025-03-01
    row = lambda device, note, day: (
        "app", device, None, None, "7", "1", "open", "engagement", note, str(first + day * 86400 + day), None, "c1", f"2025-03-{day + 1:02}")
    ev = spark.createDataFrame([row("a", "install", 0), row("a", None, 1), row("a", None, 9), row("b", "install", 2), row("b", None, 9)], EVENT_SCHEMA)
    name = f"buckets_{os.path.basename(scratch()).replace('-', '_')}"
    buckets = ret.attribution_buckets(attribution_rows(ev, keep=["d"]), "d").repartition(4, *ret.DEVICE_KEYS)
    buckets.write.bucketBy(4, *ret.DEVICE_KEYS).option("path", scratch() + "/t").saveAsTable(name)
    turns = [ret.retention_of_windows(spark.table(name), 8, turn) for turn in range(8)]
    assert all("Exchange " not in t._jdf.queryExecution().executedPlan().toString() for t in turns)
    found = sorted((r["d"], r["device_id"], r["day1"], r["day3_plus"]) for t in turns for r in t.collect())
    held = lambda day: ev.where(F.col("d").try_cast("date").between(F.date_add(F.lit(day).cast("date"), 0), F.date_add(F.lit(day).cast("date"), 7)))
    days = sorted({r[0] for r in found})
    want = [(d, r["device_id"], r["day1"], r["day3_plus"]) for d in days for r in ret.install_retention(attribution_rows(held(d))).collect()]
    assert found and found == sorted(want)
