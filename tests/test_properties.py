"""Invariances and plan shape: results do not depend on row order, repeats or partitioning."""

from __future__ import annotations

from pyspark.sql import functions as F

from cohortis.operators import retention as ret
from cohortis.operators.events import attribution_rows
from cohortis.sources.log import tracking_events


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


def test_retention_ignores_repeats_and_partitioning(spark, odd):
    ev = tracking_events(spark, odd)
    base = rows_of(ret.install_retention(attribution_rows(ev)))
    shuffled = ev.unionByName(ev.sample(fraction=0.3, seed=7)).repartition(13)
    assert rows_of(ret.install_retention(attribution_rows(shuffled))) == base
    assert rows_of(ret.event_retention(shuffled)) == rows_of(ret.event_retention(ev))


def test_retention_is_shift_invariant(spark, sf001):
    ev = tracking_events(spark, sf001).where(F.col("timestamp").rlike("^[0-9]{10}$"))
    shifted = ev.withColumn("timestamp", (F.col("timestamp").cast("long") + 3 * 86400 + 17).cast("string"))
    assert rows_of(ret.install_retention(attribution_rows(shifted))) == rows_of(ret.install_retention(attribution_rows(ev)))
    assert rows_of(ret.event_retention(shifted)) == rows_of(ret.event_retention(ev))


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_retention_plan_is_jvm_only_and_pruned(spark, sf001):
    plan = plan_text(ret.install_retention(attribution_rows(tracking_events(spark, sf001))))
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "PushedFilters: [EqualNullSafe(event_annotation,install)]" in plan
    assert "event_name" not in plan.split("ReadSchema:")[1].split("\n")[0]
