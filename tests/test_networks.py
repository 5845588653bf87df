"""Jobs on networks: summaries answer any run of days, and removal effects equal walks taken step by step."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from cohortis.operators import networks
from cohortis.operators.events import attribution_rows
from cohortis.plans import networks as jobs
from cohortis.plans import retention
from cohortis.schema import EVENT_SCHEMA
from cohortis.sources.log import tracking_events


def test_stored_audiences_answer_any_run_of_days(spark, odd, tmp_path):
    path = jobs.store_audiences(spark, odd, f"{tmp_path}/audiences")
    ev = attribution_rows(tracking_events(spark, odd), keep=["d"])
    days = sorted(r["d"] for r in ev.select("d").distinct().collect())
    first, last = days[10], days[14]
    held = defaultdict(set)
    for r in ev.where(F.col("d").between(first, last)).select("network_id", "device_id").distinct().collect():
        held[r["network_id"]].add(r["device_id"])
    want = {(a, b): (len(held[a] & held[b]), len(held[a] | held[b])) for a in held for b in held if a < b}
    found = jobs.audience_overlap(spark, "no log is read", first, last, path).collect()
    assert {(r["network_a"], r["network_b"]): (r["shared_est"], r["either_est"]) for r in found} == want
    assert len(found) == len(want)


def test_large_audiences_are_estimated_closely(spark):
    n = 3_000_000
    ids = spark.range(n).select(F.lit("1").alias("network_id"), F.col("id").cast("string").alias("device_id"), F.lit("d").alias("d"))
    more = ids.where("cast(device_id as long) >= 1000000").withColumn("network_id", F.lit("2"))
    few = ids.where("cast(device_id as long) < 20000").withColumn("network_id", F.lit("3"))
    found = networks.audience_overlap(networks.daily_audiences(ids.union(more).union(few))).collect()
    want = {("1", "2"): (2_000_000, n), ("1", "3"): (20_000, n), ("2", "3"): (0, 2_020_000)}
    assert len(found) == 3
    for r in found:
        shared, either = want[r["network_a"], r["network_b"]]
        assert abs(r["either_est"] - either) <= 0.02 * either and abs(r["shared_est"] - shared) <= 0.005 * either


def walked(steps: Counter, removed: str | None) -> float:
    """The chance to end retained from the start, by following all walks until hardly any is still under way."""
    leaving = Counter()
    for (before, _), n in steps.items():
        leaving[before] += n
    at, kept = {"start": 1.0}, 0.0
    while sum(at.values()) > 1e-13:
        following = defaultdict(float)
        for (before, after), n in steps.items():
            if before in at and after != removed:
                following[after] += at[before] * n / leaving[before]
        kept += following.pop("retained", 0.0)
        following.pop("lost", None)
        at = following
    return kept


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_removal_effects_equal_walks(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    retained = {(r["app_id"], r["device_id"]) for r in retention.install_retention(spark, root).collect()}
    paths = defaultdict(set)
    for r in attribution_rows(tracking_events(spark, root)).where("is_install and t != 0").collect():
        paths[r["app_id"], r["device_id"]].add((r["t"], r["network_id"]))
    steps = Counter()
    for device, path in paths.items():
        states = ["start", *("n" + network for _, network in sorted(path)), "retained" if device in retained else "lost"]
        steps.update(zip(states, states[1:]))
    base = walked(steps, None)
    found = {r["network_id"]: r for r in jobs.network_removal_effect(spark, root).collect()}
    assert set(found) == {network for path in paths.values() for _, network in path} - {"NULL"}
    for network, row in found.items():
        effect = 1 - walked(steps, "n" + network) / base
        assert row["removal_effect"] == pytest.approx(effect, abs=1e-9)
        assert row["retained_lost"] == pytest.approx(effect * len(retained), abs=1e-6)


def test_nothing_is_lost_where_nothing_is_retained():
    assert networks.removal_effects([(None, "1", None, 2), ("1", None, False, 2)]) == {"1": 0.0}


def test_empty_logs_give_empty_results(spark, tmp_path):
    spark.createDataFrame([], EVENT_SCHEMA).write.parquet(f"{tmp_path}/tracking_events.parquet")
    assert jobs.audience_overlap(spark, str(tmp_path)).count() == 0
    assert jobs.network_removal_effect(spark, str(tmp_path)).count() == 0
