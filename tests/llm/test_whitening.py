"""Whitening against a plain eigendecomposition."""

import numpy as np
from pyspark.sql import functions as F

from citypulse.llm import whitening


def test_secular_roots_equal_dense_eigenvalues():
    rng = np.random.default_rng(0)
    for size in (1, 2, 7, 40):
        poles, z = np.sort(rng.random(size)) * 10.0 ** rng.integers(-6, 6), rng.normal(size=size)
        values, turn = whitening.secular_update(poles, z)
        full = np.diag(poles) + np.outer(z, z)
        assert np.allclose(values, np.linalg.eigvalsh(full), rtol=1e-12, atol=1e-12 * values[-1])
        assert np.allclose(turn.T @ turn, np.eye(size), atol=1e-12)
        assert np.allclose(turn * values @ turn.T, full, atol=1e-12 * values[-1])


def test_spectrum_survives_repeats_and_merging():
    rng = np.random.default_rng(1)
    rows = rng.integers(0, 50, (60, 6)) + 1_000_000
    rows = np.vstack([np.repeat(rows[:1], 100, 0), rows, np.repeat(rows[5:6], 40, 0)])
    first, second = whitening.Spectrum.empty(6), whitening.Spectrum.empty(6)
    for i, row in enumerate(rows):
        (first if i < 90 else second).add(row)
    first.merge(second)
    scatter = np.cov(rows.T, bias=True) * len(rows)
    assert np.allclose(first.axes * first.values @ first.axes.T, scatter, atol=1e-9 * scatter.max())
    assert (first.sums == rows.sum(axis=0)).all() and first.n == len(rows)


def test_whitened_components_equal_plain_eigenvectors(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(300, 5)) @ np.diag([5, 3, 2, 1, 0.5]) @ np.linalg.qr(rng.normal(size=(5, 5)))[0]
    rows = [(i, [float(x) for x in v], "x") for i, v in enumerate(vectors)]
    # Left out: null, null entry, not finite, another length.
    rows += [(900, None, "x"), (901, [1.0, None, 0.0, 0.0, 0.0], "x"), (902, [float("nan")] * 5, "x"), (903, [1.0], "x")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, whitened string").repartition(40)
    found = whitening.whiten(table, components=3).collect()
    fixed = np.floor(vectors * 1024).astype(np.int64) + 100_000
    values, axes = np.linalg.eigh(np.cov(fixed.T, bias=True))
    expected = (fixed - fixed.mean(axis=0)) @ axes / np.sqrt(values)
    got = np.zeros((300, 3))
    for r in found:
        got[r["vec_id"], r["component"] - 1] = r["whitened"]
    for k in range(3):
        sign = np.sign(got[0, k] * expected[0, -1 - k])
        assert np.allclose(got[:, k], sign * expected[:, -1 - k], atol=1e-9)
    assert len(found) == 900 and {r["n"] for r in found} == {300}
    away = fixed.astype(object) * 300 - fixed.sum(axis=0)
    assert {(r["vec_id"], int(r["deviation"])) for r in found} == {(i, (row**2).sum()) for i, row in enumerate(away)}
    assert max(abs(r["explained"] - values[-r["component"]] / values.sum()) for r in found) < 1e-12
    assert max(r["identity_error"] for r in found) < 1e-9


def test_tables_without_variance_have_no_components(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<double>")
    for rows in (table, table.limit(1), table.limit(0), table.withColumn("embedding", F.lit(None).cast("array<double>"))):
        assert whitening.whiten(rows).count() == 0
    # One direction varies.
    line = table.withColumn("embedding", F.array(F.col("vec_id").cast("double"), F.lit(0.0)))
    assert [(r["vec_id"], r["component"], abs(r["whitened"])) for r in whitening.whiten(line).orderBy("vec_id").collect()] == [(1, 1, 1.0), (2, 1, 1.0)]
