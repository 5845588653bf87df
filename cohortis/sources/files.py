"""Headerless tab-separated result files, one folder per day.

Text I/O is used instead of the CSV codec, which would quote empty strings,
escape quotes and read empty fields back as null.  Null is written as the text
NULL, and a value holding a tab or line break fails the write instead of
silently shifting columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortis.functions import NULL_TEXT, tsv_line

_ESCAPES = [("\\", "\\\\"), ("\t", "\\t"), ("\n", "\\n"), ("\r", "\\r")]


def tsv_sink(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Writes ``df`` as tab-separated lines in column order."""
    df.select(tsv_line(df.columns).alias("value")).write.mode(mode).text(path)


def tsv_scan(spark: SparkSession, path: str, schema: T.StructType, by_day: bool = False) -> DataFrame:
    """Reads tab-separated lines back, binding fields by position and casting to ``schema``.

    Empty fields stay empty strings; missing trailing fields read as null.  With ``by_day``, ``path`` holds day
    folders, whose day comes first as ``d``.
    """
    fields = F.split(F.col("value"), "\t", -1)
    lines = spark.read.schema("value string, d string" if by_day else "value string").text(path)
    return lines.select(
        ["d"] * by_day
        + [F.try_element_at(fields, F.lit(i + 1)).cast(f.dataType).alias(f.name) for i, f in enumerate(schema.fields)]
    )


def day_folder(root: str, day: str) -> str:
    return f"{root.rstrip('/')}/d={day}"


def replace_day_partition(df: DataFrame, root: str, day: str) -> str:
    """Replaces the result folder of one day with ``df``; other days stay intact.

    An empty result still replaces the folder (with an empty one).
    """
    path = day_folder(root, day)
    tsv_sink(df, path, mode="overwrite")
    return path


def replace_day_partitions(df: DataFrame, root: str, days: list[str]) -> None:
    """Replaces the result folders of ``days`` with the rows of ``df`` by ``d``, also where a day has none; other days stay.

    ``df`` is evaluated twice and should be a stored table.
    """
    fields = [c for c in df.columns if c != "d"]
    lines = df.select(tsv_line(fields).alias("value"), "d").hint("rebalance", F.col("d"))
    lines.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("d").text(root)
    held = {row["d"] for row in df.select("d").distinct().collect()}
    for day in sorted(set(days) - held):
        replace_day_partition(df.select(*fields).limit(0), root, day)


def escaped_line(names: list[str]) -> Column:
    """One tab-separated line that any value survives: backslash, tab and line breaks are written as ``\\\\``, ``\\t``, ``\\n``, ``\\r``."""
    fields = []
    for name in names:
        text = F.coalesce(F.col(name).cast("string"), F.lit(NULL_TEXT))
        for plain, written in _ESCAPES:
            text = F.replace(text, F.lit(plain), F.lit(written))
        fields.append(text)
    return F.concat_ws("\t", *fields)


def escaped_scan(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Reads lines of :func:`escaped_line` back into the exact values."""

    def plain(part: Column) -> Column:
        for value, written in _ESCAPES[1:]:
            part = F.replace(part, F.lit(written), F.lit(value))
        return part

    fields = F.split(F.col("value"), "\t", -1)
    # Pairs of backslashes are cut out first, so that what follows one is not read with it.
    values = F.transform(fields, lambda v: F.array_join(F.transform(F.split(v, r"\\\\", -1), plain), "\\"))
    return spark.read.text(path).select(
        [F.try_element_at(values, F.lit(i + 1)).cast(f.dataType).alias(f.name) for i, f in enumerate(schema.fields)]
    )


def replace_with_nothing(df: DataFrame, path: str) -> None:
    """Replaces a Parquet folder by one with the columns of ``df`` and no rows."""
    df.sparkSession.createDataFrame([], df.schema).write.mode("overwrite").parquet(path)
