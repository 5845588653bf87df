"""Export to and reads from a relational warehouse over JDBC.

Connection settings always come from the caller.  Appends are by position,
with no update key, so a rerun appends the same rows again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def target_columns(spark: SparkSession, url: str, table: str, properties: dict) -> list[str]:
    """Column names of an existing table, read without fetching any row."""
    probe = spark.read.jdbc(url, f"(SELECT * FROM {table} WHERE 1 = 0) probe", properties=properties)
    return probe.columns


def jdbc_export(spark: SparkSession, df: DataFrame, url: str, table: str, properties: dict) -> int:
    """Appends the rows of ``df`` to ``table`` by position, in parallel per partition.

    The column count is checked first, so a result of the wrong shape never
    reaches the table.  Returns the number of columns bound.
    """
    columns = target_columns(spark, url, table, properties)
    if len(columns) != len(df.columns):
        raise ValueError(f"{table} has {len(columns)} columns, the result has {len(df.columns)}")
    df.toDF(*columns).write.jdbc(url, table, mode="append", properties=properties)
    return len(columns)


def warehouse_scan(
    spark: SparkSession, url: str, table: str, properties: dict, predicates: list[str] | None = None
) -> DataFrame:
    """Reads a warehouse table in full; ``predicates`` split the read into parallel ranges."""
    if predicates:
        return spark.read.jdbc(url, table, predicates=predicates, properties=properties)
    return spark.read.jdbc(url, table, properties=properties)
