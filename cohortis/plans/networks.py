"""Jobs that compare the ad networks with each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortis.functions import NULL_TEXT
from cohortis.operators import networks
from cohortis.operators.events import attribution_rows
from cohortis.operators.retention import install_retention
from cohortis.session import new_run_dir
from cohortis.sources.log import tracking_events


def store_audiences(spark: SparkSession, root: str, path: str) -> str:
    """Writes one summary of devices per network and day of the log below ``path``; days already there are replaced."""
    daily = networks.daily_audiences(attribution_rows(tracking_events(spark, root), keep=["d"]))
    daily.write.partitionBy("d").option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(path)
    return path


def audience_overlap(
    spark: SparkSession, root: str, first: str | None = None, last: str | None = None, audiences: str | None = None
) -> DataFrame:
    """How many devices each two networks share on the days ``first`` to ``last``, all days if left out.

    Only the summaries in the folder ``audiences`` are read, as :func:`store_audiences` writes them; left out, those of
    the whole log are stored first.
    """
    path = audiences or store_audiences(spark, root, new_run_dir(spark, "audiences"))
    daily = spark.read.schema("network_id string, audience binary, d string").parquet(path)
    if first is not None:
        daily = daily.where(daily["d"] >= first)
    if last is not None:
        daily = daily.where(daily["d"] <= last)
    return networks.audience_overlap(daily)


def network_removal_effect(spark: SparkSession, root: str) -> DataFrame:
    """How many retained installs would vanish without each network; organic installs are no network to remove.

    The driver receives a row per two networks that follow each other, however long the log is.
    """
    rows = attribution_rows(tracking_events(spark, root))
    retained = install_retention(rows).cache()
    steps = [tuple(r) for r in networks.network_steps(rows, retained).collect()]
    total = retained.count()
    retained.unpersist()
    found = [(name, effect, effect * total) for name, effect in networks.removal_effects(steps).items() if name != NULL_TEXT]
    return spark.createDataFrame(found, "network_id string, removal_effect double, retained_lost double")
