"""Packing of documents into training sequences by length patterns.

Most sequences follow patterns of a few document lengths that together fill a
sequence.  Non-negative least squares finds how often to repeat each pattern
so that all together use up the corpus's histogram of lengths.  What rounding
leaves over is packed best fit, longest first.  Of several such plans, the one
of fewest sequences is taken.

Planning sees only the histogram, which has as many bins as a sequence has
tokens.  Documents then find their places by their rank among those of equal
length, which needs no sort: a task ranks its own rows, and one row per task
and length says how many came before.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import combinations_with_replacement, product

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortis.llm.encoding import Encoder
from cohortis.llm.shared import runs, stored


def token_pieces(docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int) -> DataFrame:
    """The pieces that documents are cut into, with the task that made each and its rank there among equal lengths."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, seen = TaskContext.get().partitionId(), [0] * (capacity + 1)
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for part in runs(batch):
                rows = []
                coded = Encoder.of(tokenizer_file).encode([t or "" for t in part.column(1).to_pylist()])
                for doc_id, ids in zip(part.column(0).to_pylist(), coded):
                    ids += end
                    total, at, piece = len(ids) // 4, 0, 0
                    while at < total:
                        length = (total - at) % capacity or capacity
                        rows.append((doc_id, piece, at, length, zlib.crc32(ids[4 * at : 4 * (at + length)]), task, seen[length]))
                        seen[length] += 1
                        at, piece = at + length, piece + 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), types)],
                    names=["doc_id", "piece", "start", "length", "ids_crc32", "task", "rank"],
                )

    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long, task int, rank long"
    )


def pattern_counts(patterns: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Non-negative repeat counts x that minimise |A x - histogram|, A counting lengths in ``patterns``.

    ``patterns`` has a row per pattern; each entry is a bin of ``histogram``, 0 standing for nothing.  Patterns
    enter one at a time, the one that reduces the error most first; those that would go negative leave.
    """
    bins = len(histogram)
    columns = lambda chosen: np.stack([np.bincount(p, minlength=bins) for p in patterns[chosen]], 1)[1:].astype(float)
    target = histogram[1:].astype(float)
    chosen: list[int] = []
    x = np.zeros(0)
    for _ in range(3 * bins):
        left = np.concatenate([[0.0], target - (columns(chosen) @ x if chosen else 0)])
        gain = left[patterns].sum(1)
        gain[chosen] = 0
        best = int(gain.argmax())
        if gain[best] <= 1:
            break
        chosen.append(best)
        x = np.append(x, 0.0)
        while True:
            wanted = np.linalg.lstsq(columns(chosen), target, rcond=None)[0]
            if (wanted > 0).all():
                x = wanted
                break
            low = wanted <= 0
            step = (x[low] / np.maximum(x[low] - wanted[low], 1e-12)).min()
            x = x + step * (wanted - x)
            stay = x > 1e-9
            chosen, x = [c for c, s in zip(chosen, stay) if s], x[stay]
            if not chosen:
                break
    counts = np.zeros(len(patterns))
    counts[chosen] = x
    return counts


def fitted_patterns(histogram: np.ndarray, grain: int, documents: int) -> list[tuple[list[int], float]]:
    """Patterns of two to ``documents`` lengths that fill a sequence, with repeat counts that fit the histogram."""
    capacity = len(histogram) - 1
    steps = capacity // grain
    patterns = np.array(
        [
            (*[0] * (documents - n), steps - sum(rest), *rest)
            for n in range(2, documents + 1)
            for rest in combinations_with_replacement(range(1, steps), n - 1)
            if steps - sum(rest) >= rest[-1]
        ]
    ).reshape(-1, documents)
    left = histogram[:-1]  # a document as long as a sequence needs no pattern
    if not len(patterns) or not left.any():
        return []
    bin_of = np.maximum(1, (np.arange(capacity) + grain // 2) // grain)
    counts = pattern_counts(patterns, np.bincount(bin_of, weights=left, minlength=steps + 1)[: steps + 1])
    return [([int(b) for b in patterns[p] if b], float(counts[p])) for p in np.flatnonzero(counts)]


def best_plan(histogram: np.ndarray, grain: int = 16) -> Plan:
    """The plan of fewest sequences among those that follow patterns of two, three or four documents, or none.

    Patterns can use up short documents that would fill gaps elsewhere, so each set is also tried with a part of its
    repeats.  All plans are made from the histogram alone, in a few seconds whatever the number of documents.
    """
    plans = [Plan(histogram)]
    for documents in (2, 3, 4):
        fitted = fitted_patterns(histogram, grain, documents)
        for share in (1.0, 0.9, 0.75, 0.5):
            plans.append(Plan(histogram, [(pattern, int(count * share)) for pattern, count in fitted], grain))
    return min(plans, key=lambda plan: plan.sequences)


class Plan:
    """Where the n-th document of each length goes: runs of ranks that fill consecutive sequences."""

    def __init__(self, histogram: np.ndarray, patterns: Sequence[tuple[list[int], int]] = (), grain: int = 16):
        """``histogram[n]``: documents of n tokens, for n up to the capacity.

        ``patterns`` are lists of lengths, in steps of ``grain`` tokens, and how often to repeat each at most.
        """
        self.capacity = len(histogram) - 1
        self.left, self.used = histogram.astype(np.int64), np.zeros(len(histogram), np.int64)
        self.sequences, self.runs = 0, []
        self._place(self.capacity, self.sequences, 0, int(self.left[-1]))
        self.sequences += int(self.used[-1])
        self.open: dict[int, list[tuple[int, int]]] = defaultdict(list)  # free tokens: (first sequence, how many)
        for pattern, count in patterns:
            self._repeat(pattern, grain, count)
        self._best_fit()
        table = np.array(sorted(self.runs), dtype=np.int64).reshape(-1, 4)
        self.keys, self.first_rank, self.sequence, self.offset = (table[:, 0] << 40) + table[:, 1], *table[:, 1:].T

    def _place(self, length: int, sequence: int, offset: int, count: int) -> None:
        if count:
            self.runs.append((length, int(self.used[length]), sequence, offset))
            self.used[length] += count
            self.left[length] -= count

    def _repeat(self, pattern: list[int], grain: int, count: int) -> None:
        """Up to ``count`` sequences of documents whose lengths round to ``pattern`` and fill the capacity exactly."""
        near = [range(b * grain - grain // 2, b * grain + grain - grain // 2) for b in pattern[1:]]
        for rest in product(*near):
            lengths = (self.capacity - sum(rest), *rest)
            here = min(count, *(int(self.left[n]) // lengths.count(n) for n in lengths)) if min(lengths) > 0 else 0
            if here:
                offset = 0
                for length in lengths:
                    self._place(length, self.sequences, offset, here)
                    offset += length
                self.sequences += here
                count -= here
            if not count:
                return

    def _best_fit(self) -> None:
        for length in range(self.capacity - 1, 0, -1):
            while self.left[length]:
                free = min((f for f, groups in self.open.items() if f >= length and groups), default=None)
                if free is None:
                    free, self.open[self.capacity] = self.capacity, [(self.sequences, int(self.left[length]))]
                    self.sequences += int(self.left[length])
                first, count = self.open[free].pop()
                here = min(count, int(self.left[length]))
                self._place(length, first, self.capacity - free, here)
                self.open[free - length].append((first, here))
                if count > here:
                    self.open[free].append((first + here, count - here))

    def places(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of the documents with these lengths and ranks among equal lengths."""
        at = np.searchsorted(self.keys, (length << 40) + rank, side="right") - 1
        return self.sequence[at] + rank - self.first_rank[at], self.offset[at]


def pack(docs: DataFrame, tokenizer_file: str, end_id: int = 2, capacity: int = 1024) -> DataFrame:
    """Packs every document of ``docs`` into sequences of at most ``capacity`` tokens; one row per piece.

    A document is its text's ids and ``end_id``.  Only a longer one is cut, into pieces of ``capacity`` tokens, the
    first of which may be shorter.  Returns ``doc_id``, ``piece`` (from 0), ``start`` (the document's ids before
    it), ``length``, ``ids_crc32``, ``sequence_id`` and ``offset``, its place in the sequence; sequences have no gaps.
    Null and empty texts are the end id alone; repeated rows are packed like any others; other columns are ignored;
    an empty table gives an empty result.
    """
    pieces = stored(token_pieces(docs, tokenizer_file, end_id, capacity), "pieces")
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    ranked = (
        pieces.groupBy("length", "task")
        .agg(F.count("*").alias("held"))
        .withColumn("earlier", F.coalesce(F.sum("held").over(before), F.lit(0)))
    )
    histogram = np.zeros(capacity + 1, np.int64)
    for row in pieces.groupBy("length").count().collect():  # at most one row per length
        histogram[row["length"]] = row["count"]
    plan = best_plan(histogram)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            where = plan.places(batch.column("length").to_numpy(), batch.column("rank").to_numpy())
            columns = [batch.column(n) for n in names]
            yield pa.RecordBatch.from_arrays(
                [*columns, *map(pa.array, where)], names=[*names, "sequence_id", "offset"]
            )

    names = ["doc_id", "piece", "start", "length", "ids_crc32"]
    return (
        pieces.join(ranked.select("length", "task", "earlier"), ["length", "task"])
        .withColumn("rank", F.col("rank") + F.col("earlier"))
        .select(*names, "rank")
        .mapInArrow(place, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")
    )
