"""Exact duplicates among documents, white space aside, compared by lists of chunks.

Texts are cut where their content says so: a rolling hash of the last bytes
decides, so that equal stretches of text fall into equal chunks wherever they
stand.  A chunk's identifier is a 128-bit hash.  All distinct chunks are
grouped by it once, which proves that no two different ones share one.  From
then on a document is its recipe, the ordered list of its chunks' identifiers,
at a hundredth of its size, and equal recipes mean equal texts.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortis.llm.shared import runs, spread_join, stored

#: Bytes of a chunk: at least, at most, and on average beyond the least, as a power of two.
LEAST, MOST, MEAN_BITS = 512, 16_384, 11
#: Bytes that decide on a cut, and bytes hashed at a time.
_WINDOW, _BLOCK = 32, 1 << 22
_BYTE_VALUES = np.random.default_rng(7).integers(0, 1 << 32, 256, np.uint32)


def normalised(text: bytes) -> bytes:
    """``text`` with every run of ASCII white space as one space."""
    words = text.split()
    if not words:
        return b" " if text else b""
    return b" " * text[:1].isspace() + b" ".join(words) + b" " * text[-1:].isspace()


def possible_cuts(data: bytes) -> list[int]:
    """Where a chunk may end in ``data``: after windows whose rolling hash begins with zeros."""
    found = []
    for at in range(0, len(data), _BLOCK):
        begin = max(0, at - _WINDOW + 1)
        rolled = _BYTE_VALUES[np.frombuffer(data, np.uint8, min(len(data), at + _BLOCK) - begin, begin)]
        step = 1
        while step < _WINDOW:  # each round doubles the bytes that a hash covers
            rolled[step:] += rolled[:-step] << np.uint32(step)
            step *= 2
        ends = np.flatnonzero(rolled >> np.uint32(32 - MEAN_BITS) == 0) + begin + 1
        found += ends[ends > at].tolist()
    return found


def chunks(texts: list[bytes]) -> Iterator[list[bytes]]:
    """Each text's chunks in order; an empty text has none."""
    data = b"".join(texts)
    cuts, start = possible_cuts(data), 0
    for text in texts:
        end, own = start + len(text), []
        while start < end:
            # The window lies within the chunk, since the least length exceeds it.
            near = bisect_left(cuts, start + LEAST)
            cut = min(end, start + MOST, cuts[near] if near < len(cuts) else end)
            own.append(data[start:cut])
            start = cut
        yield own


def _identifiers(own: list[bytes], seed: int, size: int) -> list[bytes]:
    return [xxhash.xxh3_128_digest(chunk, seed)[:size] for chunk in own]


def _texts(part: pa.RecordBatch) -> list[bytes]:
    return [normalised(t or b"") for t in part.column(part.num_columns - 1).to_pylist()]


def identifiers_are_unique(docs: DataFrame, seed: int, size: int = 16) -> bool:
    """True if no two different chunks of the documents have the same identifier, by comparing their bytes."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in runs(batch):
                distinct = {chunk for own in chunks(_texts(part)) for chunk in own}
                yield pa.RecordBatch.from_arrays(
                    [pa.array(_identifiers(list(distinct), seed, size), pa.binary()), pa.array(distinct, pa.binary())], names=["id", "chunk"]
                )

    distinct = docs.select(F.col("text").cast("string").cast("binary")).mapInArrow(cut, "id binary, chunk binary").distinct()
    return distinct.groupBy("id").count().where("count > 1").isEmpty()


def recipes(docs: DataFrame, seed: int, size: int = 16) -> DataFrame:
    """``row`` (unique), ``doc_id``, ``text_sha256`` of the normalised text, and ``recipe`` of every row of ``docs``."""

    def cook(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in runs(batch):
                texts = _texts(part)
                digests = [hashlib.sha256(t).hexdigest() for t in texts]
                lists = [b"".join(_identifiers(own, seed, size)) for own in chunks(texts)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array(digests), pa.array(lists, pa.binary())],
                    names=["row", "doc_id", "text_sha256", "recipe"],
                )

    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), F.col("text").cast("string").cast("binary"))
    return rows.mapInArrow(cook, "row long, doc_id long, text_sha256 string, recipe binary")


def exact_duplicates(docs: DataFrame, identifier_bytes: int = 16) -> DataFrame:
    """``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` of every row of ``docs``.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Texts are equal if they are after replacing every
    run of ASCII white space by one space.  One row of each group is kept: that with the smallest doc_id, one without
    an id only if none has any, and one of them if the same id is repeated.  ``keep_id`` is its id.  Null texts count
    as empty ones, which equal one another.  Texts of any length are read whole.  An empty table gives an empty result.
    """
    seed = 0
    while not identifiers_are_unique(docs, seed, identifier_bytes):
        seed += 1
    rows = stored(recipes(docs, seed, identifier_bytes), "recipes")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")).alias("first")
    groups = rows.groupBy("recipe").agg(first, F.count("*").alias("group_size")).where("group_size > 1")
    alone = F.col("group_size").isNull()
    return spread_join(rows, groups, "recipe", "row").select(
        "doc_id",
        F.when(alone, F.col("doc_id")).otherwise(F.col("first.doc_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (alone | (F.col("first.row") == F.col("row"))).alias("kept"),
        "text_sha256",
    )
