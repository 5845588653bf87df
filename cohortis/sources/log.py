"""Readers of the tracking log.

The log lives in day folders ``<root>/d=YYYY-MM-DD/<collector>/<file>``; the
day is a partition column, so filters on ``d`` prune folders before any file is
opened.  Every reader applies a fixed schema: extra fields in a file are
ignored, fields a file lacks read as null, and ``d`` stays text.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortis.schema import DEVICE_ID_COLUMNS, EVENT_COLUMNS, EVENT_SCHEMA, LEGACY_SCHEMA

# Spark's built-in Avro data source, named by class so that it resolves
# without the short format alias.
AVRO = "org.apache.spark.sql.avro.AvroFileFormat"


def read_table(spark: SparkSession, root: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """One Parquet table ``<root>/<name>.parquet``, optionally through a fixed schema."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(f"{root.rstrip('/')}/{name}.parquet")


def tracking_events(spark: SparkSession, root: str, days: str | None = None, fmt: str = AVRO) -> DataFrame:
    """The current-version tracking log: the ``tracking_events`` table below ``root``, or day folders.

    With ``days``, one day or a glob such as ``2025-03-2[0-7]``, the matching day folders below ``root`` are read, in
    the format ``fmt`` and of either record version.
    """
    if days is not None:
        return day_folder_scan(spark, root, days, fmt)
    return read_table(spark, root, "tracking_events", EVENT_SCHEMA)


def tracking_legacy(spark: SparkSession, root: str) -> DataFrame:
    """The older-version tracking log stored as the ``tracking_legacy`` table."""
    return read_table(spark, root, "tracking_legacy", LEGACY_SCHEMA)


def as_current_version(df: DataFrame) -> DataFrame:
    """Rows of any record version in the current column order.

    Fields the version lacks become typed nulls; values are unchanged.
    """
    present = set(df.columns)
    return df.select(
        [
            (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in EVENT_SCHEMA.fields
        ]
    )


def day_folder_scan(
    spark: SparkSession,
    root: str,
    pattern: str = "*",
    fmt: str = "parquet",
    schema: T.StructType = EVENT_SCHEMA,
) -> DataFrame:
    """Reads day folders matching a glob, e.g. ``2025-03-2[0-7]``, as one input.

    ``basePath`` keeps ``d`` as a column when a glob selects folders below the
    root.  Globs are honoured literally: ``2[0-7]`` is eight days.
    """
    file_schema = T.StructType([f for f in schema.fields if f.name != "d"])
    reader = (
        spark.read.format(fmt)
        .schema(T.StructType(file_schema.fields + [T.StructField("d", T.StringType(), True)]))
        .option("basePath", root)
    )
    df = reader.load(f"{root.rstrip('/')}/d={pattern}/*/*")
    return as_current_version(df) if schema is EVENT_SCHEMA else df


def avro_scan(spark: SparkSession, path: str, schema: T.StructType = EVENT_SCHEMA) -> DataFrame:
    """Avro container files read through the fixed event schema."""
    return spark.read.format(AVRO).schema(schema).load(path)


def avro_schema_scan(spark: SparkSession, path: str, avro_schema: dict | str) -> DataFrame:
    """Avro files of differing record versions read through one external Avro schema.

    A field missing from a file takes the schema's default (null for the
    tracking fields).
    """
    text = avro_schema if isinstance(avro_schema, str) else json.dumps(avro_schema)
    return spark.read.format(AVRO).option("avroSchema", text).load(path)


def event_avro_schema(name: str = "TrackingRecord") -> dict:
    """The current tracking record as an Avro schema with null defaults."""
    return {
        "type": "record",
        "name": name,
        "fields": [
            {"name": c, "type": ["null", "string"], "default": None}
            for c in EVENT_COLUMNS
            if c not in ("received_at", "d")
        ]
        + [{"name": "received_at", "type": ["null", {"type": "long", "logicalType": "timestamp-micros"}], "default": None}],
    }


def partitioned_table_scan(spark: SparkSession, table: str, first: str | None, last: str | None) -> DataFrame:
    """The rows of a catalog table's day partitions from ``first`` to ``last``; None leaves that end open.

    Days compare as text.  Partitions of other days are not opened.
    """
    rows = spark.table(table)
    if first is not None:
        rows = rows.where(F.col("d") >= F.lit(first))
    return rows if last is None else rows.where(F.col("d") <= F.lit(last))


def store_log_table(ev: DataFrame, table: str, row_group_bytes: int = 16 << 20) -> str:
    """Writes the log as the catalog table ``table``, partitioned by day, so that single devices are found quickly.

    Rows are in order of their ids, and the files hold Bloom filters on each id column: a lookup opens only the row
    groups, of ``row_group_bytes``, that may hold its ids.
    """
    dealt = ev.repartitionByRange("d", *DEVICE_ID_COLUMNS).sortWithinPartitions("d", *DEVICE_ID_COLUMNS)
    writer = dealt.write.format("parquet").partitionBy("d").option("parquet.block.size", row_group_bytes)
    for name in DEVICE_ID_COLUMNS:
        writer = writer.option(f"parquet.bloom.filter.enabled#{name}", "true")
    writer.option("parquet.bloom.filter.adaptive.enabled", "true").saveAsTable(table)
    return table
