"""Whitened components of small sets of vectors, against an exact decomposition."""

from __future__ import annotations

import numpy as np
import pytest

from cohortis.llm import whitening
from cohortis.llm.queries import whitened_embeddings


def exact(vectors: np.ndarray, wanted: int):
    centred = vectors - vectors.mean(0)
    variances, axes = np.linalg.eigh(centred.T @ centred / len(vectors))
    variances, axes = variances[::-1], axes[:, ::-1]
    return variances, centred @ axes[:, :wanted] / np.sqrt(variances[:wanted])


@pytest.mark.parametrize("wanted", [3, 8, 40])
def test_components_match_an_exact_decomposition(spark, wanted):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(700, 40)) * np.linspace(1, 3, 40) @ np.linalg.qr(rng.normal(size=(40, 40)))[0] + 1e5
    odd = [None, [None, *[1.0] * 39], [float("nan")] * 40, [float("inf")] * 40, [1.0, 2.0], []]
    rows = [(i, v if v is None else [None if x is None else float(x) for x in v], "x") for i, v in enumerate([*vectors, *odd])]
    found, model = whitening.whiten(spark.createDataFrame(rows, "vec_id long, vector array<double>, whitened string"), wanted)
    got = sorted(found.select("vec_id", "whitened").collect())
    variances, want = exact(vectors, wanted)
    assert [r["vec_id"] for r in got] == list(range(700)) and model.n == 700
    assert model.variances == pytest.approx(variances[:wanted], rel=1e-10) and model.total == pytest.approx(variances.sum())
    values = np.array([r["whitened"] for r in got])
    assert np.abs(values * np.sign((values * want).sum(0)) - want).max() < 1e-6
    assert whitening.identity_error(found.selectExpr("whitened as vector"), wanted) < 1e-10


def test_directions_without_variance_are_left_out(spark):
    frame = lambda rows: spark.createDataFrame(rows, "vec_id long, vector array<double>")
    flat = [(i, [float(i % 7), 5.0, float(i % 3), float(i % 7)]) for i in range(42)]
    found, model = whitening.whiten(frame(flat), 4)
    assert len(model.variances) == 2 and {len(r["whitened"]) for r in found.collect()} == {2}
    found, model = whitening.whiten(frame([(1, [1.0, 2.0])] * 3), 2)
    assert [r["whitened"] for r in found.collect()] == [[]] * 3 and model.total == 0
    found, model = whitening.whiten(frame([]), 2)
    assert found.count() == 0 and model is None


def test_whole_number_columns_of_the_embeddings(spark, tmp_path):
    rng = np.random.default_rng(5)
    rows = [(i, [float(x) for x in v], i % 3) for i, v in enumerate(rng.normal(size=(90, 5)))] + [(99, None, 1), (98, [None] * 5, 1)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").write.parquet(f"{tmp_path}/embeddings.parquet")
    got = whitened_embeddings(spark, str(tmp_path)).collect()
    whole = np.floor(64 * np.array([r[1] for r in rows[:90]], np.float32).astype(float)).astype(np.int64) + 1_000_000
    away = 90 * whole - whole.sum(0)
    assert {(r["vec_id"], r["component"]) for r in got} == {(i, c) for i in range(90) for c in range(1, 6)} and len(got) == 450
    assert all(r["deviation"] == int((away[r["vec_id"]] ** 2).sum()) and r["n"] == 90 and r["identity_error"] < 1e-9 for r in got)
    variances, _ = exact(whole.astype(float), 5)
    assert all(r["explained"] == pytest.approx(variances[r["component"] - 1] / variances.sum()) for r in got)
    empty = tmp_path / "none"
    spark.createDataFrame([], "vec_id long, embedding array<float>").write.parquet(f"{empty}/embeddings.parquet")
    assert whitened_embeddings(spark, str(empty)).count() == 0
