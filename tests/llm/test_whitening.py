import math

import numpy as np
import pytest

from ledgerlens.llm import whitening
from ledgerlens.llm.bidiagonal import bidiagonalised, principal_directions, singular_values
from ledgerlens.llm.whitening import whitened_components

SHAPES = ["plain", "badly scaled", "repeated columns", "all equal", "zero", "whole numbers", "empty column", "two groups"]


@pytest.mark.parametrize("shape", SHAPES)
def test_solver_equals_lapack(shape):
    rng = np.random.default_rng(SHAPES.index(shape))
    for _ in range(25):
        wide = int(rng.integers(1, 50))
        rows = rng.standard_normal((wide + int(rng.integers(0, 40)), wide))
        if shape == "badly scaled":
            rows *= 10.0 ** rng.uniform(-8, 8, wide)
        elif shape == "repeated columns":
            rows[:, wide // 2 :] = rows[:, : wide - wide // 2]
        elif shape == "all equal":
            rows = 3 * np.linalg.qr(rows)[0]
        elif shape == "zero":
            rows[:] = 0
        elif shape == "whole numbers":
            rows = np.round(3 * rows)
        elif shape == "empty column":
            rows[:, 0] = 0
        elif shape == "two groups":
            u, s, v = np.linalg.svd(rows, full_matrices=False)
            s[:2], s[2:] = s[0], s[2:] * 1e-9
            rows = u * s @ v
        r = np.linalg.qr(rows, mode="r")
        want = np.linalg.svd(r, compute_uv=False)
        diagonal, above, _ = bidiagonalised(r)
        assert np.allclose(singular_values(diagonal, above), want, rtol=0, atol=1e-13 * max(want[0], 1e-300))
        values, vectors = principal_directions(r, 4)
        assert len(values) == sum(want[:4] > wide * np.finfo(float).eps * want[0])
        assert np.allclose(r.T @ (r @ vectors), vectors * values**2, rtol=0, atol=1e-12 * want[0] ** 2)
        assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-12)


def expected(vectors):
    """Ids, squared distances, whitened values and shares, from the covariance matrix."""
    good = [(i, v) for i, v in vectors if v and all(c is not None and math.isfinite(c) for c in v)]
    x = np.array([[math.floor(256 * c) for c in v] for _, v in good])
    distinct = np.unique(x, axis=0)
    n = len(distinct)
    apart = n * x - distinct.sum(axis=0)
    variances, directions = np.linalg.eigh(np.cov(distinct.T, bias=True))
    variances, directions = variances[::-1], directions[:, ::-1]
    return [i for i, _ in good], n, (apart**2).sum(axis=1), apart / n @ directions / np.sqrt(variances), variances / variances.sum()


@pytest.mark.parametrize("joined", [16, 2])
def test_components_equal_those_of_the_covariance(spark, monkeypatch, joined):
    monkeypatch.setattr(whitening, "JOINED", joined)
    rng = np.random.default_rng(5)
    rows = (rng.standard_normal((300, 6)) * [9, 5, 3, 2, 1, 0.5] + 40).astype(np.float32)
    vectors = [*enumerate(rows.tolist()), *((1000 + i, rows[7].tolist()) for i in range(150))]
    odd = [(2000, None), (2001, []), (2002, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (2003, [math.nan] * 6),
           (2004, [math.inf, 0.0, 0.0, 0.0, 0.0, 0.0])]
    frame = spark.createDataFrame([(i, v, 0.0) for i, v in vectors + odd + [(2005, [1.0])]],
                                  "vec_id long, embedding array<float>, whitened double").repartition(7)
    ids, n, deviation, whitened, explained = expected(vectors + odd)
    got = {(r.vec_id, r.component): r for r in whitened_components(frame).collect()}
    assert len(got) == 4 * len(ids) and n == 300
    for k in range(4):
        own = [got[i, k + 1] for i in ids]
        assert [r.deviation for r in own] == deviation.tolist() and {r.n for r in own} == {n}
        sign = np.sign(own[0].whitened * whitened[0, k])
        assert np.allclose([r.whitened for r in own], sign * whitened[:, k], atol=1e-9)
        assert own[0].explained == pytest.approx(explained[k], rel=1e-9) and own[0].identity_error < 1e-10


def test_few_or_equal_vectors(spark):
    frame = lambda rows: spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    assert whitened_components(frame([])).count() == 0
    assert whitened_components(frame([(1, None)])).count() == 0
    assert whitened_components(frame([(1, [1.0, 2.0]), (2, [1.0, 2.0])])).count() == 0
    line = whitened_components(frame([(1, [0.0, 0.0]), (2, [1.0, 1.0]), (2, [1.0, 1.0])])).collect()
    assert sorted((r.vec_id, r.component, round(abs(r.whitened), 9)) for r in line) == [(1, 1, 1.0), (2, 1, 1.0), (2, 1, 1.0)]
