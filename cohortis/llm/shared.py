"""Helpers that the corpus operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cohortis.session import new_run_dir


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


#: For each open :func:`scratch_tables` block, the folders that :func:`stored` wrote in it.
_open_blocks: list[list[str]] = []


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[list[str]]:
    """Deletes the tables that :func:`stored` writes within the block when it ends; nothing may read them later.

    Yields the list of their folders; other folders that this run has made may be added.
    """
    _open_blocks.append([])
    try:
        yield _open_blocks[-1]
    finally:
        for path in _open_blocks.pop():
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to the shared work folder and read back.

    Later steps read files instead of recomputing, and a lost executor costs no more than its own tasks.
    """
    path = new_run_dir(df.sparkSession, label)
    if _open_blocks:
        _open_blocks[-1].append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def spread_join(rows: DataFrame, groups: DataFrame, key: str, row_key: str, parts: int = 256) -> DataFrame:
    """``rows`` left-joined to ``groups``, which has each ``key`` once; no task gets all rows of a frequent key.

    The rows of a key are dealt by their ``row_key`` into ``parts`` parts.  A group is first copied to the parts that
    its rows are in, and only these copies meet the rows.
    """
    dealt = rows.withColumn("_part", F.pmod(F.xxhash64(row_key), F.lit(parts)).cast("int"))
    copies = dealt.select(key, "_part").distinct().join(groups, key)
    return dealt.join(copies, [key, "_part"], "left").drop("_part")


def hash_part(key: str, parts: int) -> Column:
    """crc32 of the key's text, modulo ``parts``: a split of rows that never changes."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % parts


def map_texts(
    df: DataFrame, keep: list[str], compute: Callable[[list[str]], dict[str, list]], schema: str, text: str = "text"
) -> DataFrame:
    """Calls ``compute`` on the texts of each Arrow batch, in runs of bounded total length.

    ``compute`` returns one list per new column.  The result has the columns ``keep``, then those of
    ``schema``.  Null texts arrive as empty strings.
    """
    types = {f.name: f.type for f in to_arrow_schema(StructType.fromDDL(schema))}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in runs(batch):
                new = compute([t or "" for t in part.column(len(keep)).to_pylist()])
                columns = [part.column(i) for i in range(len(keep))] + [
                    pa.array(new[n], type=types[n]) for n in types
                ]
                yield pa.RecordBatch.from_arrays(columns, names=keep + list(types))

    kept = df.select(*keep, F.col(text).cast("string").alias("_text"))
    return kept.mapInArrow(run, StructType([*kept.schema.fields[:-1], *StructType.fromDDL(schema).fields]))


#: Bytes of text worked on at once in a Python worker; a longer single text is a run of its own.
RUN_BYTES = 4 << 20


def runs(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Slices of a batch whose last column, of texts, holds about :data:`RUN_BYTES` each."""
    sizes = pa.compute.binary_length(batch.column(batch.num_columns - 1)).fill_null(0).to_numpy(zero_copy_only=False)
    start, held = 0, 0
    for i, size in enumerate(sizes.tolist()):
        if held and held + size > RUN_BYTES:
            yield batch.slice(start, i - start)
            start, held = i, 0
        held += size
    if start < batch.num_rows:
        yield batch.slice(start)


def plain_words(text: str) -> list[bytes]:
    """UTF-8 words between ASCII white space, with A-Z in lower case and all else as it is."""
    return text.encode().lower().split()
