"""Stages of the corpus pipeline on documents made up here that lack an id or share one."""

from __future__ import annotations

import os
import random
import tempfile

import corpus_pipeline
from cohortis.session import work_dir


def test_documents_without_an_id_of_their_own_are_kept(spark):
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdefghijklmnop", k=rng.randrange(3, 9))) for _ in range(3000)]
    clean = [" ".join(rng.choices(words, k=60)).capitalize() + "." for _ in range(60)]
    junk = [" | ".join(rng.choices(words, k=40)) for _ in range(60)]
    passage = " ".join(rng.choices(words, k=30))
    ids = lambda i: (None, -1, i)[i % 3]
    root = tempfile.mkdtemp(prefix="cohortis-pipeline-")
    labels = [(i, int(i < 60)) for i in range(120) if i % 3 == 2]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    frame = lambda rows: spark.createDataFrame(rows, "doc_id long, text string")
    texts = lambda stage, rows: sorted(r["text"] for r in stage(spark, frame(rows), root).collect())
    rows = [(ids(i), text) for i, text in enumerate(clean)]
    assert texts(corpus_pipeline.keep_good, rows + [(ids(i), text) for i, text in enumerate(junk, 60)]) == sorted(clean)
    copies = corpus_pipeline.keep_one_of_each(spark, frame([*rows, *rows, (None, clean[2]), (1, clean[5])]), root).collect()
    assert sorted(r["text"] for r in copies) == sorted(clean) and {r["doc_id"] for r in copies if r["text"] == clean[5]} == {1}
    leaks = [(None, f"{clean[0]} {passage}"), (-1, f"{clean[1]} {passage}")]
    assert texts(corpus_pipeline.drop_benchmark_leaks, rows + leaks) == sorted(clean)


def test_stages_take_any_columns_and_texts(spark, tmp_path):
    words = [f"{a}{b}{c}" for a in "bcdfgl" for b in "aeiou" for c in ("rt", "ms", "nd", "p")]
    text = lambda seed, n=60: " ".join(random.Random(seed).choices(words, k=n)).capitalize() + "."
    frame = lambda rows, schema: spark.createDataFrame(rows, schema)
    frame([(i, i % 2) for i in range(40)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    frame([(1, text(1, 30)), (2, "the"), (3, "The answer")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    # Texts and a credential made up for this test.
    texts = [None, "", "the answer is the password: kX93-zzQp-77-Lm", text(5, 30_000), *[text(i) if i % 2 else text(i).replace(" ", " | ") for i in range(10, 40)]]
    schema = "doc_id long, text string, _key string, _null int, _text string, `a.b` double, key int, row int, kept int"
    docs = frame([(i, t, f"k{i}", i, "t", i / 2, 3, 4, 5) for i, t in enumerate(texts)], schema)
    for name, stage in corpus_pipeline.STAGES:
        found = stage(spark, docs, str(tmp_path))
        assert stage(spark, docs.limit(0), str(tmp_path)).count() == 0, name
        if name == "packing":
            assert {r["doc_id"] for r in found.collect()} == set(range(len(texts)))
            continue
        assert found.schema == docs.schema, name
        rows = {r["doc_id"]: r for r in found.collect()}
        assert all(r["_key"] == f"k{i}" and r["a.b"] == i / 2 and r["_null"] == i for i, r in rows.items()), name
        if name == "benchmark leaks":
            assert set(rows) == set(range(len(texts)))  # "the" alone makes no leak
        if name == "secrets":
            assert rows[2]["text"] == "the answer is the [secret]" and all(rows[i]["text"] == t for i, t in enumerate(texts) if i != 2)


def test_a_run_leaves_only_its_result(spark, tmp_path, monkeypatch):
    docs = [(i, f"Text number {i} of a small collection.") for i in range(20)]
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    before = set(os.listdir(work_dir(spark)))
    packed = corpus_pipeline.run(spark, str(tmp_path))
    left = [f for f in set(os.listdir(work_dir(spark))) - before if f.rsplit("-", 1)[0] in ("packing", "secrets", "quality", "keyed-documents", "pieces")]
    assert packed.count() > 0 and len(left) == 1 and left[0].startswith("packing-")
    assert spark.read.parquet(f"{tmp_path}/documents.parquet").count() == 20
