"""Whitening against a full eigendecomposition, hard negatives against plain loops over all pairs."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from landframe.llm import eigen, negatives, whitening

ROWS = "vec_id long, embedding array<float>, label int, key string, component int, score double, anchor long"


@pytest.fixture(scope="module")
def embeddings(spark):
    """Random vectors with copies, ties, broken vectors and null keys and labels."""
    draw = np.random.default_rng(5)
    good = [[float(x) for x in v] for v in draw.normal(size=(230, 6)) * [3, 2, 1, 1, 0.5, 0.2]]
    good += [good[0]] * 40 + [[0.5] * 6] * 10 + [[0.0] * 6] * 5
    rows = [(i, v, i % 3) for i, v in enumerate(good)]
    rows += [(900, None, 1), (901, [1.0, None, 0.0, 0.0, 0.0, 0.0], 1), (902, [math.nan] * 6, 1), (903, [math.inf] * 6, 1), (904, [], 1), (905, [1.0], 1)]
    rows += [(None, good[1], 1), (907, good[2], None), (8, good[3], 1), (8, good[3], 1)]
    return spark.createDataFrame([(*r, "x", 7, 1.0, 2) for r in rows], ROWS).repartition(5)


def sound(df):
    found = [(r.vec_id, r.label, [math.floor(256 * x) for x in r.embedding]) for r in df.collect() if r.embedding and len(r.embedding) == 6 and all(x is not None and math.isfinite(x) for x in r.embedding)]
    assert len(found) == df.count() - 6
    return found


def test_solver_finds_the_leading_pairs():
    draw = np.random.default_rng(0)
    for size, count in ((1, 4), (3, 4), (64, 4), (300, 7)):
        a = draw.normal(size=(2 * size + 1, size))
        a = a.T @ a
        values, vectors = eigen.leading_eigenpairs(lambda block: a @ block, size, count)
        want = np.linalg.eigvalsh(a)[::-1][:count]
        assert np.allclose(values, want, rtol=1e-13)
        assert np.linalg.norm(a @ vectors - vectors * values, axis=0).max() < 1e-13 * want[0]


def test_whitened_rows_match_a_full_decomposition(embeddings):
    rows = sound(embeddings)
    fit = np.unique(np.array([v for _, _, v in rows]), axis=0)
    n, sums = len(fit), fit.sum(0)
    values, vectors = np.linalg.eigh(np.cov(fit.T, bias=True))
    values, vectors = values[::-1], vectors[:, ::-1]
    got = whitening.whiten(embeddings).collect()
    assert len(got) == 4 * len(rows)
    by = {}
    for r in got:
        by.setdefault(r.component, []).append(r)
        assert r.n == n and r.identity_error < 1e-9 and math.isclose(r.explained, values[r.component - 1] / values.sum(), rel_tol=1e-9)
    text = lambda x: str(x)
    for component, found in by.items():
        direction = vectors[:, component - 1] / math.sqrt(values[component - 1])
        want = sorted(((text(i), sum((n * int(x) - int(s)) ** 2 for x, s in zip(v, sums)), float((np.array(v) - sums / n) @ direction)) for i, _, v in rows))
        have = sorted((text(r.vec_id), r.deviation, r.whitened) for r in found)
        turned = sorted((a, b, -c) for a, b, c in have)
        assert any(all(x[:2] == y[:2] and math.isclose(x[2], y[2], abs_tol=1e-9) for x, y in zip(want, some)) for some in (have, turned))


def test_whitening_without_variance_or_rows(spark, embeddings):
    same = embeddings.where("vec_id between 270 and 279")
    assert same.count() == 10 and whitening.whiten(same).count() == 0
    assert whitening.whiten(embeddings.where("vec_id = 900")).count() == whitening.whiten(embeddings.limit(0)).count() == 0
    line = spark.createDataFrame([(i, [float(i), 2.0 * i]) for i in range(9)], "vec_id int, embedding array<double>")
    assert {r.component for r in whitening.whiten(line).collect()} == {1}
    huge = spark.createDataFrame([(1, [1e17]), (2, [0.0])], "vec_id int, embedding array<double>")
    assert {r.deviation for r in whitening.whiten(huge).collect()} == {None}


def brute(rows, asks):
    rows = [(i, lab, v) for i, lab, v in rows if i is not None and lab is not None]
    anchors = {}
    for i, lab, v in rows:
        if asks(i):
            anchors[i] = min(anchors.get(i, (lab, v)), (lab, v))
    out = []
    for anchor, (label, vector) in anchors.items():
        ranked = sorted((-sum(a * b for a, b in zip(vector, v)), i, lab) for i, lab, v in rows)
        for score, positive, _ in [r for r in ranked if r[2] == label and r[1] != anchor][:5]:
            near = [r for r in ranked if r[2] != label and 30 * -score <= 100 * -r[0] <= 90 * -score][:10]
            out += [(anchor, positive, k, r[1], -score, -r[0]) for k, r in enumerate(near, 1)]
    return out


def test_negatives_match_all_pairs(embeddings, monkeypatch):
    monkeypatch.setattr(negatives, "ROWS", 32)
    monkeypatch.setattr(negatives, "ANCHORS", 8)
    got = negatives.mine(embeddings, F.col("vec_id") % 4 == 0)
    assert sorted(map(tuple, got.collect())) == sorted(brute(sound(embeddings), lambda i: i % 4 == 0))
    assert negatives.mine(embeddings.limit(0), F.col("vec_id") == 0).count() == negatives.mine(embeddings, F.lit(None)).count() == 0
