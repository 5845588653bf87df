"""Near-duplicate groups from SimHash fingerprints.

A document's fingerprint is the bitwise majority of the 64-bit hashes of its
word shingles.  Fingerprints that differ in at most ``max_bits`` bits link
their documents, and linked documents form groups.

Candidate pairs come from deletion variants: the 64 bits are cut into so few
segments that one of them differs by at most one bit, and each segment is
indexed once per bit with that bit wiped.  Two segments at most one bit apart
share such a variant, so an equality join finds every pair.  Equal
fingerprints are one entry of the index, however many documents carry them.
"""

from __future__ import annotations

from itertools import accumulate

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortis.llm.shared import map_texts, plain_words, stored
from cohortis.operators.identity import connected_components

BITS = 64


def fingerprint(text: str, shingle_words: int) -> int:
    """The signed 64-bit SimHash of one text; 0 for a text without words.

    A text of fewer words than a shingle is hashed whole.  A bit is set if more than half the shingles set it.
    """
    words = plain_words(text)
    if not words:
        return 0
    line = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    starts = [0, *ends]
    hashed = xxhash.xxh64_intdigest
    hashes = np.array(
        [hashed(line[a : b - 1], 42) for a, b in zip(starts, ends[shingle_words - 1 :])] or [hashed(line, 42)],
        dtype="<u8",
    )
    count = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 1 << 14):
        part = hashes[at : at + (1 << 14)].view(np.uint8).reshape(-1, 8)
        count += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * count > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (long) of every document."""
    return map_texts(
        docs, ["doc_id"], lambda texts: {"fingerprint": [fingerprint(t, shingle_words) for t in texts]}, "fingerprint long"
    )


def _segment_masks(max_bits: int) -> list[int]:
    """For each bit, the mask of its segment, when 64 bits are cut so that one segment differs by at most one bit."""
    n = max_bits // 2 + 1
    cuts = [BITS * i // n for i in range(n + 1)]
    return [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:]) for _ in range(a, b)]


def _longs(values: list[int]) -> Column:
    """A literal array of unsigned 64-bit values, stored as signed ones."""
    return F.array(*[F.lit(v - (1 << BITS) if v >> (BITS - 1) else v) for v in values])


def similar_fingerprints(prints: DataFrame, max_bits: int) -> DataFrame:
    """Pairs ``a`` < ``b`` of the distinct ``fingerprint`` values that differ in at most ``max_bits`` bits, each once."""
    segments = _segment_masks(max_bits)
    of_bit = lambda values: F.element_at(_longs(values), F.col("wiped") + 1)
    index = prints.select("fingerprint", F.explode(F.sequence(F.lit(0), F.lit(BITS - 1))).alias("wiped")).select(
        "wiped",
        F.col("fingerprint").bitwiseAND(of_bit([m & ~(1 << i) for i, m in enumerate(segments)])).alias("rest"),
        "fingerprint",
    )
    differing = F.col("a").bitwiseXOR(F.col("b"))
    here = differing.bitwiseAND(of_bit(segments))
    # Equal segments share all their variants; they count at the variant of their lowest bit only.
    lowest = F.col("wiped").isin([i for i, m in enumerate(segments) if m & -m == 1 << i])
    # The optimizer sees the size before the explode and would broadcast the index; both sides are to be shuffled.
    return (
        index.withColumnRenamed("fingerprint", "a")
        .hint("merge")
        .join(index.withColumnRenamed("fingerprint", "b"), ["wiped", "rest"])
        .where((F.col("a") < F.col("b")) & (F.bit_count(differing) <= max_bits) & ((here != 0) | lowest))
        .select("a", "b")
        .distinct()
    )


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every row of ``docs``.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  ``component_id`` is the smallest doc_id of
    the group, the row's own if nothing is near it.  Null, empty and blank texts have fingerprint 0 and are
    copies of one another.  An empty table gives an empty result.
    """
    prints = stored(fingerprints(docs, shingle_words), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    pairs = similar_fingerprints(distinct, max_bits)
    components = connected_components(pairs.select(F.col("a").alias("id"), F.col("b").alias("hub")))
    # Labels are fingerprints; the group's id is the smallest document behind any of them.
    grouped = distinct.join(components.withColumnRenamed("id", "fingerprint"), "fingerprint", "left").withColumn(
        "label", F.coalesce("label", "fingerprint")
    )
    smallest = grouped.groupBy("label").agg(F.min("first_id").alias("component_id"))
    groups = grouped.join(smallest, "label").select("fingerprint", "component_id")
    return prints.join(groups, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
