"""Exact duplicates on texts made up here, against direct comparison."""

from __future__ import annotations

import hashlib
import random
import re

from cohortis.llm import chunk_dedup
from cohortis.llm.queries import exact_duplicates


def long_text(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgé", k=rng.randrange(1, 9))) for _ in range(words))


TEXTS = [
    None, "", " ", "\n\t ", "a b", "a \n b", " a b", "a b ", "a b", "a\x1fb", long_text(1, 30_000), long_text(1, 30_000).replace(" ", "\r\n"),
    long_text(1, 29_999), "x" + long_text(1, 30_000), "ab" * 40_000, "ab" * 40_000, "ab" * 40_001, *["copy of one text"] * 40, *[long_text(i, 5) for i in range(9)],
]


def plain(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def expected(texts):
    members = {}
    for i, text in enumerate(texts):
        members.setdefault(plain(text), []).append(i)
    return [(i, members[plain(t)][0], len(members[plain(t)]), members[plain(t)][0] == i, hashlib.sha256(plain(t).encode()).hexdigest()) for i, t in enumerate(texts)]


def test_groups_match_direct_comparison(spark, tmp_path):
    rows = [(i, t, "r", b"x", 1) for i, t in enumerate(TEXTS)]
    table = spark.createDataFrame(rows, "doc_id long, text string, row string, recipe binary, group_size int").repartition(5)
    assert sorted(map(tuple, chunk_dedup.exact_duplicates(table).collect())) == expected(TEXTS)
    table.write.parquet(f"{tmp_path}/documents.parquet")
    assert sorted(map(tuple, exact_duplicates(spark, str(tmp_path)).collect())) == expected(TEXTS)
    assert chunk_dedup.exact_duplicates(table.limit(0)).count() == 0


def test_clashing_identifiers_are_noticed_and_replaced(spark):
    # One byte for an identifier: many texts share one until another seed tells them apart.
    texts = ["text 0"]
    first = chunk_dedup._identifiers([b"text 0"], 0, 1)
    texts += [next(f"text {i}" for i in range(1, 10_000) if chunk_dedup._identifiers([f"text {i}".encode()], 0, 1) == first), "text 0"]
    table = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    assert not chunk_dedup.identifiers_are_unique(table, 0, 1)
    assert sorted(map(tuple, chunk_dedup.exact_duplicates(table, identifier_bytes=1).collect())) == expected(texts)


def test_one_of_repeated_and_unnamed_rows_is_kept(spark):
    rows = [(None, "a"), (3, "a"), (3, "a"), (5, "a"), (None, "b"), (None, "b"), (None, "c")]
    found = chunk_dedup.exact_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    kept = sorted((r["group_size"], r["keep_id"]) for r in found if r["kept"] and r["keep_id"])
    assert len(found) == 7 and kept == [(4, 3)] and sum(r["kept"] for r in found) == 3


def test_equal_stretches_of_text_give_equal_chunks():
    one, other = long_text(2, 20_000).encode(), long_text(3, 50).encode() + long_text(2, 20_000).encode()
    a, b = chunk_dedup.chunks([one, other])
    assert b"".join(a) == one and b"".join(b) == other and len(set(a) & set(b)) > 0.9 * len(a)
    assert all(chunk_dedup.LEAST <= len(c) <= chunk_dedup.MOST for c in a[:-1])
    assert [*chunk_dedup.chunks([other])] == [b]
