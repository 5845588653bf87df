"""Vector, benchmark and URL searches on small tables made up here, against brute force."""

from __future__ import annotations

import datetime as dt
import pickle
import random
import tracemalloc

import numpy as np
import pandas as pd
import pytest

from cohortis.llm.benchmark_overlap import benchmark_overlaps
from cohortis.llm.url_lists import judge_captures
from cohortis.llm.vector_dedup import Shard, near_duplicate_vectors, shard_links


def test_vector_groups_match_brute_force(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(40, 16))
    vectors = [*(centres[rng.integers(0, 40, 400)] + rng.normal(scale=0.12, size=(400, 16))), *rng.normal(size=(400, 16)), *[centres[0]] * 30]
    odd = [None, [0.0] * 16, [float("nan")] * 16, [None, *[1.0] * 15], [float("inf"), *[1.0] * 15], [], [1.0, 2.0], [2.0, 4.0]]
    rows = [(i, v if v is None else [None if x is None else float(x) for x in v], "x") for i, v in enumerate([*vectors, *odd])]
    got = sorted(near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, links string"), shards=3).collect())
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    group = np.arange(len(unit))
    while True:
        new = np.where(near, group, len(unit)).min(1)
        if (new == group).all():
            break
        group = new
    n = len(unit)
    assert [r["n_links"] for r in got] == [*(near.sum(1) - 1), 0, 0, 0, 0, 0, 0, 1, 1]
    assert [r["component_id"] for r in got] == [*group, *range(n, n + 7), n + 6]
    assert all(r["kept"] == (r["vec_id"] == r["component_id"]) for r in got)
    assert near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


@pytest.mark.parametrize("shards", [1, 2])
def test_large_groups_of_near_copies_are_counted_without_listing_pairs(shards):
    """Links, groups and memory of two shards that share a group of near copies, against comparing all."""
    rng = np.random.default_rng(6)
    centre = rng.normal(size=32)
    near = lambda n: centre + rng.normal(scale=0.22, size=(n, 32))  # about half of these pairs link
    vectors = np.concatenate([near(1500), rng.normal(size=(500, 32)), near(1500), rng.normal(size=(500, 32))])
    rows = pd.DataFrame({"first_id": np.arange(4000) * 3, "copies": rng.integers(1, 4, 4000), "embedding": [*vectors]})
    parts = [Shard(rows[i::shards], 0.9 - 1e-5) for i in range(shards)]
    parts = [pickle.loads(pickle.dumps(p)) for p in parts]
    found = shard_links(parts[0], parts[-1], 0.9, same=shards == 1)
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    np.fill_diagonal(linked, False)
    if shards == 2:  # only links between the two
        linked[0::2, 0::2] = linked[1::2, 1::2] = False
    links = linked @ rows["copies"].to_numpy()
    got = dict(zip(found["id"], found["links"]))
    assert got == {3 * i: n for i, n in enumerate(links.tolist()) if n}
    group = np.arange(4000)
    while (new := np.minimum(group, np.where(linked, group, 4000).min(1))).tolist() != group.tolist():
        group = new
    hubs = dict(zip(found["id"], found["hub"]))
    assert len({(group[i // 3], h) for i, h in hubs.items()}) == len(set(hubs.values())) == len({group[i // 3] for i in hubs})


def test_twenty_thousand_near_copies_take_little_memory():
    rng = np.random.default_rng(8)
    vectors = rng.normal(size=64) + rng.normal(scale=0.05, size=(20_000, 64))
    shard = Shard(pd.DataFrame({"first_id": np.arange(20_000), "copies": 1, "embedding": [*vectors]}), 0.9 - 1e-5)
    tracemalloc.start()
    found = shard_links(shard, shard, 0.9, same=True)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (found["links"] == 19_999).all() and (found["hub"] == 0).all() and len(found) == 20_000
    assert peak < 500 << 20


def sentence(rng, words, n):
    return " ".join(rng.choices(words, k=n))


def test_benchmark_passages_are_found_verbatim_and_paraphrased(spark):
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefghijklmnop", k=rng.randrange(2, 9))) for _ in range(4000)] + ["the", "of", "and"] * 800
    items = [sentence(rng, words, rng.randrange(15, 60)) for _ in range(30)]
    docs = [sentence(rng, words, 300) for _ in range(60)]
    wanted = set()
    for i, item in enumerate(items[:20]):
        changed = item.split()
        if i % 2:  # every sixth word replaced
            changed[::6] = [rng.choice(words) for _ in changed[::6]]
        text = docs[i].split()
        at = rng.randrange(300)
        docs[i] = " ".join([*text[:at], *(w.upper() + "," for w in changed), *text[at:]])
        wanted.add((i, i))
    rows = [(i, t, "x") for i, t in enumerate([*docs, None, "", items[25], "word " * 50_000])]
    bench = spark.createDataFrame([*enumerate(items), (98, None), (99, "too short")], "item_id long, text string")
    table = spark.createDataFrame(rows, "doc_id long, text string, item_id string")
    found = {(r["doc_id"], r["item_id"]) for r in benchmark_overlaps(table, bench).collect()}
    assert found == wanted | {(62, 25)}
    in_blocks = benchmark_overlaps(table, bench, block_passages=12).collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in in_blocks) == sorted(found)
    assert benchmark_overlaps(table, bench.limit(0)).count() == benchmark_overlaps(table.limit(0), bench).count() == 0


def test_changed_passages_are_found_and_others_left_alone(spark):
    """Every kind of change, against a comparison of all words by hand."""
    rng = random.Random(9)
    words = ["".join(rng.choices("abcdefghijklmnop", k=rng.randrange(2, 9))) for _ in range(4000)] + ["the", "of", "and", "is"] * 700
    items = [". ".join(sentence(rng, words, rng.randrange(6, 20)) for _ in range(3)) for _ in range(100)]

    def changed(item: str, how: str) -> str:
        text = item.split()
        some = rng.sample(range(len(text)), len(text) * int(how[-2:]) // 100) if how[-1].isdigit() else []
        if how.startswith("replace"):
            text = [rng.choice(words) if i in some else w for i, w in enumerate(text)]
        if how.startswith("drop"):
            text = [w for i, w in enumerate(text) if i not in some]
        return " ".join(text[len(text) // 2 :] + text[: len(text) // 2] if how == "swap" else text)

    kinds = ["replace10", "replace20", "replace30", "drop20", "swap"]
    docs = [(k * 100 + i, f"{sentence(rng, words, 80)} {changed(item, how)} {sentence(rng, words, 80)}") for k, how in enumerate(kinds) for i, item in enumerate(items)]
    clean = [(1000 + i, sentence(rng, words, 400)) for i in range(200)]
    found = benchmark_overlaps(spark.createDataFrame(docs + clean, "doc_id long, text string"), spark.createDataFrame([*enumerate(items)], "item_id long, text string")).collect()
    pairs = {(r["doc_id"], r["item_id"]) for r in found}
    for k, how in enumerate(kinds):
        assert sum((k * 100 + i, i) in pairs for i in range(100)) >= 95, how
    assert all(doc % 100 == item and doc < 1000 for doc, item in pairs)


def test_exact_copies_are_found_however_large_the_benchmark(spark):
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefghijklmnop", k=rng.randrange(3, 9))) for _ in range(6000)]
    items = [sentence(rng, words, 50) for _ in range(4000)]
    docs = [(i, f"{sentence(rng, words, 90)} {items[i]} {sentence(rng, words, 90)}") for i in range(0, 4000, 20)]
    bench = spark.createDataFrame([*enumerate(items)], "item_id long, text string")
    found = benchmark_overlaps(spark.createDataFrame(docs, "doc_id long, text string"), bench).collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in found) == [(i, i) for i, _ in docs]


def test_passages_copied_into_many_documents_are_found_in_all(spark):
    rng = random.Random(6)
    words = ["".join(rng.choices("abcdefghijklmnop", k=rng.randrange(3, 9))) for _ in range(6000)]
    items = [sentence(rng, words, 33) for _ in range(20)]
    docs = [(i, " ".join([sentence(rng, words, 90), *items[: 1 - min(i % 3, 1)], sentence(rng, words, 90)])) for i in range(600)]
    table = spark.createDataFrame(docs, "doc_id long, text string")
    found = benchmark_overlaps(table, spark.createDataFrame([*enumerate(items)], "item_id long, text string")).collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in found) == [(i, 0) for i in range(0, 600, 3)]


def test_short_passages_and_scripts_without_spaces(spark):
    items = ["Who wrote Faust?", "水的沸点在海平面上是一百摄氏度,在高山上则更低", "东京", "!?"]
    docs = ["they asked: who wrote faust, and when", "who else wrote Faust", "大家知道水的沸点在海平面上是一百摄氏度,在高山上则更低。", "我住在东京都", "东方的京城", "Faust", "who wrote"]
    table = spark.createDataFrame([*enumerate(docs)], "doc_id long, text string")
    found = benchmark_overlaps(table, spark.createDataFrame([*enumerate(items)], "item_id long, text string")).collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in found) == [(0, 0), (2, 1), (3, 2)]


def test_captures_meet_the_entries_of_their_day(spark):
    day = lambda n: dt.datetime(2024, 1, n)
    entries = [("bad.example", "block", day(5)), ("bad.example", "withdraw", day(10)), ("bad.example/ok", "allow", day(6)),
               ("bad.example", "allow", day(5)), ("late.example", "block", day(20)), (None, "block", day(1)), ("x.example", None, day(1))]
    cases = [("http://bad.example/a", 4, False), ("http://www.BAD.example:80/a?q", 5, True), ("https://u@bad.example/ok/page", 7, False),
             ("http://bad.example/okay", 7, True), ("http://bad.example/ok", 5, True), ("http://bad.example", 10, False),
             ("http://notbad.example/", 7, False), ("late.example", 21, False), (None, 7, False), ("", 7, False), ("http://late.example/#x", 20, True)]
    rows = [(i, url, day(n), "x") for i, (url, n, _) in enumerate(cases)] + [(99, "http://late.example/", None, "x")]
    listed = spark.createDataFrame(entries, "place string, action string, listed_at timestamp")
    captures = spark.createDataFrame(rows, "page_id long, url string, fetched_at timestamp, place string")
    got = {r["page_id"]: r["blocked"] for r in judge_captures(captures, listed).collect()}
    assert got == {i: want for i, (_, _, want) in enumerate(cases)} | {99: False}
    assert not any(r["blocked"] for r in judge_captures(captures, listed.limit(0)).collect())
    assert judge_captures(captures.limit(0), listed).count() == 0
