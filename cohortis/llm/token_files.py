"""Token ids of a corpus in ORC files, in document order.

ORC stores integer columns run-length encoded, in stripes that are read in
parallel.  Row indexes and Bloom filters on ``doc_id`` let a reader skip
stripes and row groups that cannot hold a wanted document.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortis.llm.encoding import Encoder
from cohortis.llm.shared import runs


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 1) -> None:
    """Encodes every ``text`` of ``docs``, ends it with ``end_id`` and writes it below ``path``.

    Files hold ascending ranges of ``doc_id`` and are sorted within.  Each row has ``doc_id``, ``ids``,
    ``n_tokens`` and ``start_in_file``, the ids before it in its file.  Null and empty texts are the end id alone;
    rows that share a ``doc_id`` stay separate, in order of their text; other columns of ``docs`` are ignored.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end, before = np.array([end_id], "<u4").tobytes(), 0
        for batch in batches:
            for part in runs(batch):
                coded = [ids + end for ids in Encoder.of(tokenizer_file).encode([t or "" for t in part.column(1).to_pylist()])]
                ends = np.cumsum([0] + [len(ids) // 4 for ids in coded])
                ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(coded), "<i4")))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), ids, pa.array(np.diff(ends)), pa.array(ends[:-1] + before)],
                    names=["doc_id", "ids", "n_tokens", "start_in_file"],
                )
                before += int(ends[-1])

    ordered = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).repartitionByRange("doc_id")
    (
        ordered.sortWithinPartitions("doc_id", "text")
        .mapInArrow(encode, "doc_id long, ids array<int>, n_tokens long, start_in_file long")
        .write.option("compression", "zstd")
        .option("orc.stripe.size", 64 << 20)
        .option("orc.row.index.stride", 1000)
        .option("orc.bloom.filter.columns", "doc_id")
        .option("orc.bloom.filter.fpp", 0.01)
        .orc(path)
    )


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The rows of token files; a filter on ``doc_id`` prunes stripes and row groups by their metadata."""
    return spark.read.schema("doc_id long, ids array<int>, n_tokens long, start_in_file long").orc(path)


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lists = batch.column("ids")
        flat, ends = lists.values.to_numpy(zero_copy_only=False), lists.offsets.to_numpy()
        sums = [zlib.crc32(flat[a:b].astype("<u4").tobytes()) for a, b in zip(ends, ends[1:])]
        rest = [batch.column(n) for n in ("doc_id", "n_tokens", "start_in_file", "file")]
        yield pa.RecordBatch.from_arrays(
            [*rest, pa.array(sums, pa.int64())], names=["doc_id", "n_tokens", "start_in_file", "file", "ids_crc32"]
        )


def document_positions(spark: SparkSession, path: str) -> DataFrame:
    """Per document of token files: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``, ``ids_crc32``.

    The checksum is over the ids as they are read back.  The files' own totals, one row a file, give each file's start.
    """
    rows = read_tokens(spark, path).withColumn("file", F.input_file_name())
    in_order = Window.orderBy("first", "file").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        rows.groupBy("file")
        .agg(F.min("doc_id").alias("first"), F.sum("n_tokens").alias("held"))
        .select("file", F.coalesce(F.sum("held").over(in_order), F.lit(0)).alias("file_start"))
    )
    summed = rows.mapInArrow(_checksums, "doc_id long, n_tokens long, start_in_file long, file string, ids_crc32 long")
    return summed.join(starts, "file").select(
        "doc_id", (F.col("file_start") + F.col("start_in_file")).alias("start"), "n_tokens", "ids_crc32"
    )
