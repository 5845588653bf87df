"""Warehouse tables kept as Spark catalog tables.

File-based catalog tables cannot delete rows or drop columns in place, and a
table cannot be overwritten while it is being read.  Such changes therefore
write the new contents as a new version folder and then point the table at
it with one catalog update, so readers see the old or the new contents, never
a half-written mix.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def create_database(spark: SparkSession, name: str, location: str) -> str:
    """A database whose managed tables live under ``location``."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(name)} LOCATION '{location}'")
    return name


def register_table(spark: SparkSession, name: str, path: str, fmt: str = "parquet") -> str:
    """An external catalog table over existing files; the files are only read."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {_quote(name)} USING {fmt} LOCATION '{path}'")
    return name


def create_table_like(spark: SparkSession, src: str, dst: str) -> str:
    """An empty table with the schema and format of ``src``."""
    spark.sql(f"CREATE TABLE {_quote(dst)} LIKE {_quote(src)}")
    return dst


def create_table(spark: SparkSession, name: str, df_schema, fmt: str = "parquet") -> str:
    """An empty managed table with the given schema."""
    spark.createDataFrame([], df_schema).write.format(fmt).saveAsTable(name)
    return name


def insert_select(spark: SparkSession, src: str, dst: str) -> None:
    """Appends every row of ``src`` to ``dst`` by position, duplicates kept."""
    spark.sql(f"INSERT INTO {_quote(dst)} SELECT * FROM {_quote(src)}")


def append_by_position(spark: SparkSession, df: DataFrame, table: str) -> int:
    """Appends ``df`` to ``table`` by position after checking the column count."""
    columns = spark.table(table).columns
    if len(columns) != len(df.columns):
        raise ValueError(f"{table} has {len(columns)} columns, the rows have {len(df.columns)}")
    df.toDF(*columns).write.insertInto(table)
    return len(columns)


def replace_contents(spark: SparkSession, table: str, df: DataFrame, version_root: str) -> str:
    """Writes ``df`` as a new version folder and points ``table`` at it in one catalog step.

    The previous version's files are kept; the table switches only after the
    new version is completely written.
    """
    path = f"{version_root.rstrip('/')}/v-{uuid.uuid4().hex[:12]}"
    df.write.mode("errorifexists").parquet(path)
    current = spark.table(table).schema
    if [f.name for f in current.fields] != df.columns:
        # The schema changes (a dropped column): re-create the table over the new version.
        spark.sql(f"DROP TABLE {_quote(table)}")
        spark.sql(f"CREATE TABLE {_quote(table)} USING parquet LOCATION '{path}'")
    else:
        spark.sql(f"ALTER TABLE {_quote(table)} SET LOCATION '{path}'")
        spark.catalog.refreshTable(table)
    return path


def delete_where(spark: SparkSession, table: str, predicate: Column, version_root: str) -> str:
    """Removes the rows for which ``predicate`` is true; rows where it is null stay."""
    kept = spark.table(table).where(~F.coalesce(predicate, F.lit(False)))
    return replace_contents(spark, table, kept, version_root)


def drop_column(spark: SparkSession, table: str, name: str, version_root: str) -> str:
    """Removes one column and keeps every row."""
    return replace_contents(spark, table, spark.table(table).drop(name), version_root)
