"""How networks share devices, and what each contributes to retained installs."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortis.functions import floor_div
from cohortis.operators.journeys import RANGE_SECONDS, credited_installs, last_before
from cohortis.operators.retention import DEVICE_KEYS

#: Devices that an audience summary holds before it estimates, as a power of two.  Estimates of a union then have a
#: standard error of 0.1 %, those of an intersection one of at most 0.1 % of the union.
AUDIENCE_BITS = 20

#: Networks are dealt into this many blocks, and every two blocks are compared in a task of their own.
BLOCKS = 16


def daily_audiences(rows: DataFrame) -> DataFrame:
    """One summary of distinct devices (a theta sketch) per ``network_id`` and day folder ``d``."""
    device = F.xxhash64("device_id")  # sketches skip the empty string, which is an id
    return rows.groupBy("network_id", "d").agg(F.theta_sketch_agg(device, AUDIENCE_BITS).alias("audience"))


def audience_overlap(audiences: DataFrame) -> DataFrame:
    """For every two networks, the estimated devices in both and in at least one of their audiences.

    ``audiences`` are rows of :func:`daily_audiences` for the days wanted.
    """
    whole = audiences.groupBy("network_id").agg(F.theta_union_agg("audience", AUDIENCE_BITS).alias("audience"))
    block = F.pmod(F.xxhash64("network_id"), F.lit(BLOCKS))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(BLOCKS - 1).cast("long")))
    first = whole.select(F.col("network_id").alias("network_a"), F.col("audience").alias("a"), block.alias("block_a"), other.alias("block_b"))
    second = whole.select(F.col("network_id").alias("network_b"), F.col("audience").alias("b"), other.alias("block_a"), block.alias("block_b"))
    return first.join(second, ["block_a", "block_b"]).where("network_a < network_b").select(
        "network_a",
        "network_b",
        F.theta_sketch_estimate(F.theta_intersection("a", "b")).cast("double").alias("shared_est"),
        F.theta_sketch_estimate(F.theta_union("a", "b", AUDIENCE_BITS)).cast("double").alias("either_est"),
    )


def network_steps(rows: DataFrame, retained: DataFrame) -> DataFrame:
    """How often one network follows another in the installs of a device: ``before``, ``after``, ``retained``, ``steps``.

    A device's path has each distinct time and network of its installs, in order.  ``before`` is null for the first
    network.  ``after`` is null where the path ends; ``retained`` then tells whether the device is in ``retained``.
    """
    installs = credited_installs(rows).select(*DEVICE_KEYS, floor_div(F.col("t"), RANGE_SECONDS).alias("range"), "t", "network_id").distinct()
    lasts = installs.groupBy(*DEVICE_KEYS, "range").agg(F.max(F.struct("t", "network_id")).alias("last"))
    heads = lasts.select(*DEVICE_KEYS, "range", last_before("last")["network_id"].alias("network_id")).where("network_id is not null")
    in_order = Window.partitionBy(*DEVICE_KEYS, "range").orderBy(F.asc_nulls_first("t"), "network_id")
    inner = (
        installs.unionByName(heads, allowMissingColumns=True)
        .withColumn("before", F.lag("network_id").over(in_order))
        .where("t is not null")
        .select("before", F.col("network_id").alias("after"), F.lit(None).cast("boolean").alias("retained"))
    )
    kept = retained.select(*DEVICE_KEYS, F.lit(True).alias("retained"))
    ends = (
        lasts.groupBy(*DEVICE_KEYS)
        .agg(F.max("last").alias("last"))
        .join(kept, DEVICE_KEYS, "left")
        .select(F.col("last.network_id").alias("before"), F.lit(None).cast("string").alias("after"), F.coalesce("retained", F.lit(False)).alias("retained"))
    )
    return inner.unionByName(ends).groupBy("before", "after", "retained").agg(F.count(F.lit(1)).alias("steps"))


def removal_effects(steps: list[tuple[str | None, str | None, bool | None, int]]) -> dict[str, float]:
    """The share of retained ends that is lost when each step into a network leads nowhere.

    ``steps`` are rows of :func:`network_steps`.  A walk goes from network to network by their shares.  What a network
    takes along is the chance that a walk reaches it, times the chance that a walk from there ends retained.
    """
    names = sorted({after for _, after, _, _ in steps if after is not None})
    place = {name: i for i, name in enumerate(names)}
    onward, first, kept, leaving = np.zeros((len(names), len(names))), np.zeros(len(names)), np.zeros(len(names)), np.zeros(len(names))
    for before, after, retained, n in steps:
        if before is None:
            first[place[after]] += n
            continue
        leaving[place[before]] += n
        if after is not None:
            onward[place[before], place[after]] += n
        elif retained:
            kept[place[before]] += n
    if not names:
        return {}
    visits = np.linalg.inv(np.eye(len(names)) - onward / leaving[:, None])  # of each network, by the one a walk is at
    first /= first.sum()
    ends_retained = visits @ (kept / leaving)
    base = first @ ends_retained
    reached = first @ visits / visits.diagonal()
    effects = reached * ends_retained / base if base > 0 else np.zeros(len(names))
    return dict(zip(names, effects.tolist()))
