"""Model fitting: optimality of fitted coefficients and small hand-worked cases."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from landframe.operators import fitting
from tests.conftest import SF


def test_probabilities_hand_case(spark):
    df = spark.createDataFrame([(1, 1, 0.0, True), (1, 2, math.log(3), True), (1, 3, 5.0, False)], "c int, a int, u double, ok boolean")
    out = fitting.logit_probabilities(df, "c", F.col("u"), F.col("ok")).orderBy("a").collect()
    assert [round(r.probability, 12) for r in out] == [0.25, 0.75, 0.0]


def test_loglik_at_zero_is_log_of_choice_set_sizes(spark):
    rows = [(c, a == 0, float(a), float(c)) for c in range(6) for a in range(3)]
    df = spark.createDataFrame(rows, "c int, chosen boolean, x1 double, x2 double")
    st = fitting.loglik_stats(df, "c", ["x1", "x2"], [0.0, 0.0])
    assert math.isclose(-st["ll"], 6 * math.log(3), rel_tol=1e-12)


def test_planted_coefficients_are_recovered(spark):
    rng = np.random.default_rng(3)
    beta = np.array([0.8, -0.5])
    rows = []
    for c in range(3000):
        x = rng.normal(size=(5, 2))
        u = x @ beta + rng.gumbel(size=5)
        pick = int(np.argmax(u))
        rows += [(c, j == pick, float(x[j, 0]), float(x[j, 1])) for j in range(5)]
    df = spark.createDataFrame(rows, "c int, chosen boolean, a double, b double")
    res = fitting.fit_conditional_logit(df, "c", ["a", "b"])
    assert np.all(np.abs(res["coef"] - beta) < 4 * res["std_err"] + 0.05)


def test_estimation_yields_significant_terms(spark):
    from landframe.plans import estimation

    coefs = estimation.household_location_choice_estimation(spark, SF).toPandas()
    assert len(coefs) > 0
    for _, g in coefs.groupby("segment"):
        assert len(g) <= estimation.SCREEN_TOP
        assert len(g) <= 2 or (g.p_value <= 0.1).all()


def test_estimated_terms_are_at_the_optimum(spark):
    """Chooser by chooser: the gradient vanishes and standard errors come from the information."""
    from landframe.plans import estimation

    design = estimation.household_design(spark, SF)
    fitted = estimation.estimate(design, estimation.HOUSEHOLD_TERMS).where("kind = 'coef'").toPandas()
    rows = design.toPandas()
    assert set(fitted.segment) == set(rows.segment)
    for segment, coefs in fitted.groupby("segment"):
        terms, beta = list(coefs.term), coefs.coef.to_numpy()
        grad, info, loglik = np.zeros(len(terms)), np.zeros((len(terms), len(terms))), 0.0
        for _, g in rows[rows.segment == segment].groupby("chooser"):
            x = g[terms].fillna(0).to_numpy(dtype=float)
            w = np.exp(x @ beta - (x @ beta).max())
            w /= w.sum()
            grad += x[g.chosen.to_numpy(dtype=bool)].sum(axis=0) - w @ x
            loglik += np.log(w[g.chosen.to_numpy(dtype=bool)]).sum()
            info += (x * w[:, None]).T @ x - np.outer(w @ x, w @ x)
        if loglik > -1e-2:
            # The terms tell every choice apart: the likelihood only nears its bound, at no finite optimum.
            assert np.abs(grad).max() < 1e-2
            continue
        assert np.linalg.norm(np.linalg.solve(info, grad)) < 1e-4
        assert coefs.std_err.to_numpy() == pytest.approx(np.sqrt(np.diag(np.linalg.inv(info))), rel=1e-3)


def test_screening_penalty_holds_at_the_optimum(spark):
    from landframe.plans import estimation

    design = estimation.household_design(spark, SF)
    got = estimation.estimate(design, estimation.HOUSEHOLD_TERMS, "screen").toPandas()
    rows = design.toPandas()
    for segment, ranks in got.groupby("segment"):
        g = rows[rows.segment == segment]
        x, beta = g[list(ranks.term)].fillna(0).to_numpy(dtype=float), ranks.coef.to_numpy()
        grad = x.T @ (g.chosen.to_numpy(dtype=float) - 1 / (1 + np.exp(-x @ beta))) - estimation.L2 * beta
        assert np.abs(grad).max() < 1e-3 * len(g)
        assert list(ranks.sort_values("rank").coef.abs()) == sorted(ranks.coef.abs(), reverse=True)
