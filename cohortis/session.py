"""Session settings and the shared work folder.

Jobs that write intermediate tables, result folders or streaming checkpoints
put them under the folder the cluster names in ``spark.checkpoint.dir``, which
must be storage that every executor and the driver can reach.  Only a local
session (tests, a laptop) may fall back to a fresh folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "cohortis", shuffle_partitions: int | None = None) -> SparkSession:
    """A session with the settings the jobs are planned for.

    Adaptive execution re-plans joins and partition counts from measured sizes
    and splits skewed join partitions; times are handled in UTC.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_dir(spark: SparkSession) -> str:
    """The shared folder for intermediate data, from ``spark.checkpoint.dir``.

    When the setting is absent on a local session a fresh folder is created and
    registered; on a cluster the setting is required, because a machine-local
    folder would not be visible to the executors.
    """
    sc = spark.sparkContext
    configured = sc.getCheckpointDir() or sc.getConf().get(CHECKPOINT_DIR_KEY, None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.removeprefix("file:")
    if not _is_local(spark):
        raise RuntimeError(f"set {CHECKPOINT_DIR_KEY} to a folder on shared storage")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="cohortis-"))
    return sc.getCheckpointDir().removeprefix("file:")


@contextmanager
def unsorted_writes(spark: SparkSession, open_files: int = 100) -> Iterator[None]:
    """Within it, a task writes up to ``open_files`` partition folders side by side.

    Otherwise Spark sorts a task's rows by folder first, which takes memory for all of them and spills large ones.
    """
    key = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(key)
    spark.conf.set(key, open_files)
    try:
        yield
    finally:
        spark.conf.set(key, before)


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A folder for one run of one job, unique under the shared work folder."""
    path = os.path.join(work_dir(spark), f"{label}-{uuid.uuid4().hex[:12]}")
    return path
