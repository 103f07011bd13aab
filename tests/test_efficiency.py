"""Three-class efficiency model: coefficients against a NumPy solver of the same objective."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from shopscope.plans import efficiency as eff
from shopscope.plans.session_reports import sessions


def _softmax_fit(x, y, k=3, iters=200):
    n, d = x.shape
    X = np.column_stack([np.ones(n), x])
    W = np.zeros((d + 1, k))
    Y = np.eye(k)[y]
    for _ in range(iters):
        z = X @ W
        z -= z.max(1, keepdims=True)
        p = np.exp(z)
        p /= p.sum(1, keepdims=True)
        g = X.T @ (p - Y)
        g[1:] += W[1:]
        # Newton step on the flattened parameters.
        H = np.zeros(((d + 1) * k, (d + 1) * k))
        for a in range(k):
            for b in range(k):
                w = p[:, a] * ((a == b) - p[:, b])
                H[a::k, b::k] = X.T @ (X * w[:, None])
        H += np.diag(np.tile(np.r_[0.0, np.ones(d)], (k, 1)).T.ravel()) + 1e-9 * np.eye((d + 1) * k)
        step = np.linalg.lstsq(H, g.ravel(), rcond=None)[0].reshape(d + 1, k)
        W -= step
    W[0] -= W[0].mean()
    return W


def _objective(W, x, y):
    X = np.column_stack([np.ones(len(x)), x])
    z = X @ W
    z -= z.max(1, keepdims=True)
    lp = z - np.log(np.exp(z).sum(1, keepdims=True))
    return -lp[np.arange(len(y)), y].sum() + 0.5 * (W[1:] ** 2).sum()


def test_coefficients_reach_the_newton_optimum(spark, odd):
    data = eff.efficiency_split(sessions(spark, odd)).where("part = 'train'").select(*eff.SHARES, "Session_Category").toPandas()
    x, y = data[eff.SHARES].to_numpy(), data["Session_Category"].to_numpy()
    W = _softmax_fit(x, y)
    got = {(r["class"], r.term): r.coefficient for r in eff.efficiency_multinomial_model(spark, odd).collect()}
    assert len(got) == 12
    Ws = np.array([[got[(k, t)] for k in range(3)] for t in ["intercept"] + eff.SHARES])
    # The shares sum to 1, so the problem is ill-conditioned along one direction:
    # L-BFGS stops within a relative objective gap of about 1e-6 of the exact optimum.
    best = _objective(W, x, y)
    assert _objective(Ws, x, y) - best <= 1e-5 * best
    assert np.allclose(Ws, W, atol=2e-2)


def test_report_rows_and_support(spark, odd, tmp_path):
    rep = {r["class"]: r for r in eff.design_efficiency(spark, odd, str(tmp_path / "de")).collect()}
    assert set(rep) == {"0", "1", "2", "accuracy", "macro avg", "weighted avg"}
    test_rows = eff.efficiency_split(sessions(spark, odd)).where("part = 'test'").count()
    assert rep["accuracy"].support == test_rows
    assert sum(rep[c].support for c in "012") == test_rows
    conf = spark.read.parquet(str(tmp_path / "de" / "confusion_matrix"))
    assert conf.count() == 9 and conf.agg(F.sum("rows")).first()[0] == test_rows
