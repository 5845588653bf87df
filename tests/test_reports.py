"""Queries without a fixed result: sample probes, estimates, quantiles and the propensity model."""

from __future__ import annotations

import os

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F
from cohortis.operators.events import attribution_rows
from cohortis.operators.propensity import first_day_features
from cohortis.plans import reports, retention
from cohortis.sources.log import tracking_events


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_estimated_active_devices_within_five_percent(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    exact = {(r[0], r[1]): r[2] for r in reports.daily_active_devices(spark, root).collect()}
    est = {(r[0], r[1]): r[2] for r in reports.approx_daily_active_devices(spark, root).collect()}
    assert exact.keys() == est.keys()
    assert all(abs(est[k] - v) <= 0.05 * v for k, v in exact.items())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_estimated_network_reach_within_five_percent(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    ev = tracking_events(spark, root)
    exact = {
        r[0]: r[1]
        for r in ev.select(F.coalesce("network_id", F.lit("NULL")).alias("n"),
                           F.coalesce("ios_ifa", "android_id", "open_udid", F.lit("NULL")).alias("dev"))
        .groupBy("n").agg(F.count_distinct("dev")).collect()
    }
    est = {r[0]: r[1] for r in reports.approx_network_reach(spark, root).collect()}
    assert exact.keys() == est.keys()
    assert all(abs(est[k] - v) <= 0.05 * v for k, v in exact.items())


def test_delay_quantiles_rank_within_one_percent(spark, sf001):
    delays = {}
    for r in retention.match_install_activity(spark, sf001).where(F.col("delay") > 0).collect():
        delays.setdefault(r["app_id"], []).append(r["delay"])
    got = reports.approx_return_delay_quantiles(spark, sf001).collect()
    assert {r["app_id"] for r in got} == set(delays)
    for r in got:
        values = sorted(delays[r["app_id"]])
        n = len(values)
        assert r["n_pairs"] == n
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            # Some rank of v among the sorted delays lies within 1 % of q * n.
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_propensity_scores_rank_retained_installs(spark, sf001):
    scores = reports.retention_propensity_model(spark, sf001)
    flags = retention.retention_flags(spark, sf001)
    joined = scores.join(flags, ["app_id", "device_id"]).withColumn("label", F.col("day3_plus").cast("double"))
    assert scores.count() == joined.count() > 0
    assert joined.where((F.col("score") < 0) | (F.col("score") > 1)).count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label").evaluate(joined)
    assert auc >= 0.6


def test_repeated_rows_do_not_change_the_features(spark, sf001):
    ev = tracking_events(spark, sf001)
    once, twice = (first_day_features(e, attribution_rows(e)) for e in (ev, ev.unionByName(ev)))
    assert sorted(once.collect()) == sorted(twice.collect())
