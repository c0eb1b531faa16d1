"""Whitened components against numpy's eigenvectors of the exact covariance."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from starload.llm import whitening
from tests.llm.corpus import write_table


def write_embeddings(folder, vectors):
    return write_table(folder, "embeddings", {
        "vec_id": pa.array(range(len(vectors)), pa.int64()), "embedding": pa.array(vectors, pa.list_(pa.float32())),
        "component": pa.array([7] * len(vectors), pa.int32())})       # a name that the result uses too


def test_components_equal_those_of_the_covariance(spark, tmp_path):
    rng = np.random.default_rng(5)
    x = (rng.standard_normal((400, 12)) * np.geomspace(1, 0.01, 12)).astype(np.float32)
    x[50:90] = x[50]
    vectors = [*x.tolist(), None, [], [1.0] * 11 + [float("nan")], [float("inf")] * 12, [None] + [1.0] * 11]
    out = whitening.whitened_embeddings_job(spark, write_embeddings(tmp_path, vectors)).toPandas()
    whole = np.floor(x.astype(float) * 1024).astype(np.int64) + 100_000
    assert len(out) == 400 * 8 and set(out.vec_id) == set(range(400))
    assert set(out.n) == {400} and out.identity_error.max() < 1e-9
    exact = [sum((400 * int(v) - int(s)) ** 2 for v, s in zip(row, whole.sum(axis=0))) for row in whole]
    assert out.drop_duplicates("vec_id").set_index("vec_id").deviation.to_dict() == dict(enumerate(exact))
    centred = whole - whole.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / 400)
    for k in range(1, 9):
        got = out[out.component == k].sort_values("vec_id")
        want = centred @ vectors[:, -k] / np.sqrt(values[-k])
        assert min(np.abs(got.whitened - want).max(), np.abs(got.whitened + want).max()) < 1e-6
        assert np.allclose(got.explained, values[-k] / values.sum(), rtol=1e-9)


def test_directions_without_variance_are_left_out(spark, tmp_path):
    x = np.zeros((30, 6))
    x[:, 0], x[:, 1] = np.arange(30), np.arange(30) % 7
    x[:, 2] = x[:, 0] - x[:, 1]
    out = whitening.whitened_embeddings_job(spark, write_embeddings(tmp_path, x.tolist())).toPandas()
    assert set(out.component) == {1, 2} and out.identity_error.max() < 1e-9
    assert abs(out.drop_duplicates("component").explained.sum() - 1) < 1e-9


def test_too_little_to_whiten_gives_no_rows(spark, tmp_path):
    for name, vectors in {"none": [], "nulls": [None, None], "one": [[1.0, 2.0]], "equal": [[1.0, 2.0]] * 3}.items():
        (tmp_path / name).mkdir()
        assert whitening.whitened_embeddings_job(spark, write_embeddings(tmp_path / name, vectors)).count() == 0


def test_squares_beyond_a_long_are_null(spark, tmp_path):
    out = whitening.whitened_embeddings_job(spark, write_embeddings(tmp_path, [[1e12, 0.0], [0.0, 1.0], [0.0, 2.0]]))
    assert {r.deviation for r in out.collect()} == {None}


def test_ill_conditioned_vectors_keep_their_digits(spark):
    rng = np.random.default_rng(1)
    x = rng.standard_normal((500, 5)) @ np.diag([1, 1e-2, 1e-4, 1e-6, 1e-7]) @ np.linalg.qr(rng.standard_normal((5, 5)))[0]
    rows = spark.createDataFrame([(v.tolist(),) for v in x], "v array<double>").repartition(3)
    fitted = whitening.fit_whitening(rows, "v")
    assert len(fitted.explained) == 5 and whitening.identity_error(rows, "v", fitted) < 1e-6
    assert rows.select(F.size(whitening.whiten("v", fitted)).alias("k")).distinct().collect()[0].k == 5
    assert abs(sum(fitted.explained) - 1) < 1e-12
