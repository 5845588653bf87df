"""Jobs on single devices: which files a lookup reads, and edge cases of credits, sessions and histories."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from cohortis.operators import journeys, survival
from cohortis.operators.probes import any_id_in
from cohortis.plans import devices, publish, retention
from cohortis.plans.publish import run_database
from cohortis.schema import EVENT_SCHEMA
from cohortis.sources.log import AVRO, partitioned_table_scan, store_log_table, tracking_events

ROWS = "app_id string, device_id string, network_id string, site_id string, t long, is_install boolean"


def scanned_rows(df) -> int:
    """Rows that the Parquet scan of ``df`` let through; row groups that it skipped are not among them."""
    df.sparkSession.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = df._jdf.queryExecution().executedPlan()
        plan.executeCollectPublic()
        return plan.collectLeaves().head().metrics().apply("numOutputRows").value()
    finally:
        df.sparkSession.conf.set("spark.sql.adaptive.enabled", "true")


def test_lookup_reads_only_the_days_and_row_groups_it_needs(spark):
    rng = random.Random(1)
    number = lambda: f"{rng.getrandbits(128):032x}"
    rows = [("app", number(), number(), None, "7", None, "open", "x" * 50, None, "1", dt.datetime(2025, 3, 1), "c", f"2025-03-0{1 + i % 3}") for i in range(60_000)]
    log = spark.createDataFrame(rows, EVENT_SCHEMA)
    _, database = run_database(spark, "lookup-test")
    table = store_log_table(log.coalesce(1), f"{database}.log", row_group_bytes=1 << 18)
    wanted = rows[30_000][2]  # found by its second id, which the files are not in order of
    day = rows[30_000][-1]
    assert [r["ios_ifa"] for r in devices.device_lookup(spark, "", [wanted], table=table).collect()] == [rows[30_000][1]]
    assert [r["d"] for r in devices.device_lookup(spark, "", [wanted], day, day, table).collect()] == [day]
    assert devices.device_lookup(spark, "", [wanted], "2025-03-04", table=table).isEmpty()
    assert scanned_rows(partitioned_table_scan(spark, table, day, day)) == 20_000
    assert scanned_rows(partitioned_table_scan(spark, table, None, None).where(any_id_in([wanted]))) < 20_000


def test_credit_goes_to_the_install_before_the_event(spark):
    install = lambda t, network: ("a", "x", network, "s", t, True, "start", "install")
    event = lambda t, name: ("a", "x", "other", "s", t, False, name, None)
    far = 40 * 86400
    rows = [install(100, "1"), install(100, "2"), install(0, "9"), install(far, "3"), event(99, "early"), event(100, "same"), event(far - 1, "late"), event(far, "new"), event(2 * far, "newest"), event(2 * far, "newest")]
    found = journeys.nearest_install_credit(spark.createDataFrame(rows, ROWS + ", event_name string, event_annotation string")).collect()
    assert sorted((r["event_name"], r["install_time"], r["network_id"]) for r in found if r["event_name"] != "early") == [
        ("late", 100, "2"), ("new", far, "3"), ("newest", far, "3"), ("newest", far, "3"), ("same", 100, "2")
    ]
    assert [r["install_time"] for r in found if r["event_name"] == "early"] == [None]


def test_sessions_end_after_half_an_hour(spark):
    times = [0, 1800, 3600, 5401, 5401, -1, 2**63 - 1, -(2**63), None]
    found = journeys.device_sessions(spark.createDataFrame([("a", "x", "n", "s", t, False) for t in times], ROWS)).collect()
    assert sorted(tuple(r)[2:] for r in found) == [(-(2**63), -(2**63), 1), (-1, 3600, 4), (5401, 5401, 2), (2**63 - 1, 2**63 - 1, 1)]


def test_history_has_no_gaps_and_ends_with_the_present_credit(spark):
    at = lambda n: dt.datetime(2025, 3, 1) + dt.timedelta(hours=n)
    known = [(5, "1", 10), (9, "1", 10), (0, "1", 5), (9, "2", 20), (30, "3", 15), (31, "3", 30), (31, "4", 30)]
    rows = [("a", "x", network, "s", t, True, at(hour)) for hour, network, t in known]
    found = journeys.attribution_history(spark.createDataFrame(rows, ROWS + ", received_at timestamp")).orderBy("known_from").collect()
    assert [(r["known_from"], r["known_to"], r["install_time"], r["network_id"]) for r in found] == [
        (at(0), at(5), 5, "1"), (at(5), at(9), 10, "1"), (at(9), at(31), 20, "2"), (at(31), None, 30, "4")
    ]


def test_bursts_need_two_weeks_of_history(spark):
    day = lambda n: (dt.date(2025, 1, 1) + dt.timedelta(days=n)).isoformat()
    rows = [("n", day(i), 10 + i % 2) for i in range(20)] + [("n", day(20), 14), ("n", day(21), 13), ("m", day(3), 1), ("m", day(4), 900)]
    found = survival.install_bursts(spark.createDataFrame(rows, "network_id string, install_day string, devices long"))
    assert [tuple(r) for r in found.collect()] == [("n", day(20), 14, 10.5, 1.0)]


@pytest.mark.parametrize("job", [retention.install_retention, retention.retention_flags, retention.event_retention])
def test_retention_reads_day_folders_like_the_table(spark, odd, tmp_path, job):
    tracking_events(spark, odd).withColumn("collector", F.lit("c")).write.format(AVRO).partitionBy("d", "collector").save(f"{tmp_path}/log")
    assert sorted(map(str, job(spark, f"{tmp_path}/log", days="*").collect())) == sorted(map(str, job(spark, odd).collect()))


def test_publishing_an_empty_log_replaces_the_day(spark, tmp_path):
    spark.createDataFrame([], EVENT_SCHEMA).write.parquet(f"{tmp_path}/tracking_events.parquet")
    assert publish.publish_day_retention(spark, str(tmp_path)).count() == 0
    day = tmp_path / "out" / "d=2025-03-01"
    day.mkdir(parents=True)
    (day / "part-0.txt").write_text("a\td\tn\ts\t1\t0\t0\n")
    assert publish.publish_day_retention(spark, str(tmp_path), day="2025-03-01", out_root=f"{tmp_path}/out").count() == 0
    assert not (day / "part-0.txt").exists() and day.exists()


def test_empty_logs_give_empty_results(spark, tmp_path):
    spark.createDataFrame([], EVENT_SCHEMA).write.parquet(f"{tmp_path}/tracking_events.parquet")
    jobs = [devices.device_lookup, devices.nearest_install_credit, devices.device_sessions, devices.attribution_history,
            devices.retention_survival_curves, devices.install_bursts]
    assert [job(spark, str(tmp_path)).count() for job in jobs] == [0] * len(jobs)
