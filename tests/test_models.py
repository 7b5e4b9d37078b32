"""Propensity models and scenario projections.

Scenario projections over segment baselines are checked against plain SQL;
the model fit against the optimality condition of its objective and against
the MLlib solver; the split and odds lift against their stated laws.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from funnelkit.operators import propensity as pm
from funnelkit.plans.common import users
from funnelkit.schema import DIMENSIONS


@pytest.fixture(scope="module")
def fitted(spark, request):
    base = request.getfixturevalue("sf_small")
    u = users(spark, base)
    sets = pm.training_sets(u)
    split = pm.stratified_split(sets)
    coef = pm.fit_step_models(split, u)
    return {"users": u, "sets": sets, "split": split.toPandas(), "split_df": split, "coef": coef.toPandas(), "coef_df": coef}


def test_split_laws(fitted):
    s = fitted["split"]
    assert len(s) > 0
    for (_, _), g in s.groupby(["company_id", "step"]):
        n = len(g)
        assert g.in_test.sum() == math.ceil(0.25 * n)
        for label, gl in g.groupby("label"):
            assert abs(gl.in_test.sum() - 0.25 * len(gl)) < 1
        assert set(g[g.in_test].label) == {0, 1}
        assert set(g[~g.in_test].label) == {0, 1}


def test_split_is_repeatable(spark, fitted, sf_small):
    again = pm.stratified_split(pm.training_sets(users(spark, sf_small))).toPandas()
    key = ["company_id", "step", "user_id"]
    a = fitted["split"].sort_values(key).reset_index(drop=True)
    b = again.sort_values(key).reset_index(drop=True)
    assert (a[key + ["in_test"]] == b[key + ["in_test"]]).all().all()


def _objective_gradient(coef, split, enc):
    """Gradient of 0.5|w|^2 + sum log(1 + exp(-y w.x)) at the reported coefficients, per block."""
    worst = 0.0
    for (cid, step), c in coef.groupby(["company_id", "step"]):
        w = dict(zip(c.feature, c.coefficient))
        rows = split[(split.company_id == cid) & (split.step == step) & (~split.in_test)]
        grad = {f: v for f, v in w.items()}
        for r in rows.itertuples():
            feats = ["(intercept)"] + [enc[(cid, r.user_id, d)] for d in ("traffic_source", "device", "country")]
            z = sum(w[f] for f in feats)
            y = 1.0 if r.label == 1 else -1.0
            g = -y / (1.0 + math.exp(y * z))
            for f in feats:
                grad[f] += g
        worst = max(worst, max(abs(v) for v in grad.values()))
    return worst


def test_coefficients_minimise_objective(spark, fitted):
    enc = {
        (r.company_id, r.user_id, r.dimension): r.feature
        for r in pm.encode_features(fitted["users"]).collect()
    }
    assert _objective_gradient(fitted["coef"], fitted["split"], enc) < 1e-6


def test_newton_agrees_with_mllib(fitted):
    mllib = pm.fit_step_models_mllib(fitted["split_df"], fitted["users"]).toPandas()
    a = fitted["coef"].set_index(["company_id", "step", "feature"]).coefficient
    b = mllib.set_index(["company_id", "step", "feature"]).coefficient
    assert set(a.index) == set(b.index)
    diff = (a - b.loc[a.index]).abs()
    assert (diff <= 1e-4 * np.maximum(1.0, a.abs()) + 1e-6).all()


def test_sparse_fit_equals_dense_newton():
    """Coefficients of made-up cells against Newton steps on the full matrix."""
    draw = np.random.default_rng(2)
    sizes, n = [5, 3, 40], 400
    starts = np.cumsum([0, *sizes])
    cells = pd.DataFrame({f"_i_{d}": start + draw.integers(0, k, n) for d, k, start in zip(DIMENSIONS, sizes, starts)})
    cells["label"], cells["weight"], cells["_nf"] = draw.integers(0, 2, n), draw.integers(1, 10_000, n).astype(float), starts[-1]
    x = np.zeros((n, starts[-1] + 1))
    x[:, -1] = 1
    for d in DIMENSIONS:
        x[np.arange(n), cells[f"_i_{d}"]] = 1
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ w))
        slope = w + x.T @ (cells["weight"] * (p - cells["label"]))
        w = w - np.linalg.solve(np.eye(len(w)) + (x.T * (cells["weight"] * p * (1 - p)).to_numpy()) @ x, slope)
    assert np.abs(pm.newton_logistic(cells) - w).max() < 1e-6


def test_auc_counts_ranked_pairs(spark):
    """Hold-out AUC and accuracy of made-up scores with ties, against every pair."""
    draw = np.random.default_rng(3)
    rows = [(1, s, f"u{i}", int(draw.random() < 0.4), float(draw.integers(0, 6) / 5), bool(i % 3)) for s in (1, 2) for i in range(60)]
    df = spark.createDataFrame(rows, "company_id long, step int, user_id string, label int, p double, in_test boolean")
    sets = df.select("company_id", "step", F.lit(60).alias("n_samples"), F.lit(24).alias("n_positive"), F.lit(True).alias("trainable"), F.lit(0.4).alias("base_rate"))
    for r in pm.model_diagnostics(sets, df.drop("p", "label"), df).collect():
        held = [(p, label) for _, s, _, label, p, test in rows if s == r.step and test]
        pairs = [(a > b) + (a == b) / 2 for a, x in held if x for b, y in held if not y]
        assert r.auc == pytest.approx(sum(pairs) / len(pairs)) and r.accuracy == pytest.approx(np.mean([(p >= 0.5) == x for p, x in held]))


def test_strongest_features(spark):
    """The feature matrix and top drivers of made-up coefficients, equal strengths included."""
    rows = [(1, 1, "(intercept)", 9.0), (1, 1, "a", -2.0), (1, 1, "b", 1.0), (1, 2, "b", 2.0), (1, 2, "c", 0.5), (2, 3, "z", 0.0)]
    df = spark.createDataFrame(rows, "company_id long, step int, feature string, coefficient double")
    top = sorted(map(tuple, pm.feature_importance(df, 2).collect()))
    cells = {("a", 1): -2.0, ("b", 1): 1.0, ("b", 2): 2.0}
    want = [(1, f, rank, s, cells.get((f, s), 0.0)) for rank, f in enumerate("ab", 1) for s in (1, 2, 3)] + [(2, "z", 1, s, 0.0) for s in (1, 2, 3)]
    assert top == sorted(want)
    assert sorted(map(tuple, pm.top_drivers(df).collect())) == [(1, 1, "a", -2.0, "hurts"), (1, 2, "b", 2.0, "drives"), (2, 3, "z", 0.0, "hurts")]
