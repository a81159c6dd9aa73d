import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.functions.brdf import kernels_py
from tessera.operators import brdf

D = dt.date(2024, 2, 20)


def obs_frame(spark, rows):
    schema = "tile string, grid string, row int, col int, band string, date date, value double, kvol double, kgeo double"
    df = spark.createDataFrame(rows, schema)
    ok = F.col("value").isNotNull() & F.col("kvol").isNotNull() & F.col("kgeo").isNotNull()
    return df.withColumn("ok", ok)


def angles(i):
    return 20 + 3 * i, 5 + 4 * (i % 5), 30 + 17 * i


def test_noise_free_fit_returns_coefficients(spark):
    beta = (0.3, 0.1, 0.05)
    rows = []
    for i in range(10):
        kv, kg = kernels_py(*angles(i))
        y = beta[0] + beta[1] * kv + beta[2] * kg
        rows.append(("h08v05", "1km", 141, 190, "M5", D - dt.timedelta(days=i), y, kv, kg))
    out = brdf.fit_on_day(obs_frame(spark, rows), D).first()
    assert out.wsa == pytest.approx(0.2500373, abs=1e-7)
    assert out.rmse == pytest.approx(0.0, abs=1e-6)
    assert out.n_obs == 10


def test_too_few_or_singular(spark):
    kv, kg = kernels_py(*angles(1))
    few = [("h09v05", "1km", 0, 0, "M1", D - dt.timedelta(days=i), 0.2 + 0.01 * i, *kernels_py(*angles(i)))
           for i in range(6)]
    same = [("h09v05", "1km", 0, 1, "M1", D - dt.timedelta(days=i), 0.2 + 0.01 * i, kv, kg) for i in range(7)]
    got = {r.col: r for r in brdf.fit_on_day(obs_frame(spark, few + same), D).collect()}
    assert got[0].wsa is None and got[0].n_obs is None
    assert got[1].wsa is None and got[1].n_obs is None


def test_rolling_matches_brute_force(spark):
    rng = np.random.default_rng(3)
    rows = []
    for i in range(40):
        day = D - dt.timedelta(days=39 - i)
        kv, kg = kernels_py(*angles(i))
        y = None if i % 7 == 3 else float(0.25 + 0.08 * kv + 0.04 * kg + rng.normal(0, 0.01))
        if i != 11:   # a day without a row at all
            rows.append(("h09v05", "500m", 3, 4, "I1", day, y, kv, kg))
    df = obs_frame(spark, rows)
    rolled = {r.date: r for r in brdf.rolling_fit(df).collect()}
    for target in [D, D - dt.timedelta(days=5), D - dt.timedelta(days=30)]:
        one = brdf.fit_on_day(df, target).first()
        got = rolled[target]
        # Independent numpy fit with the recency weights.
        xs, ys, ws = [], [], []
        for (_, _, _, _, _, day, y, kv, kg) in rows:
            age = (target - day).days
            if 0 <= age <= 16 and y is not None:
                xs.append((1.0, kv, kg)); ys.append(y); ws.append(math.exp(-0.5 * age / 1.87))
        X, Y, W = np.array(xs), np.array(ys), np.array(ws)
        beta = np.linalg.solve(X.T @ (W[:, None] * X), X.T @ (W * Y))
        wsa = beta[0] + 0.189184 * beta[1] - 1.377622 * beta[2]
        assert got.wsa == pytest.approx(wsa, rel=1e-9, abs=1e-12)
        assert one.wsa == pytest.approx(wsa, rel=1e-9, abs=1e-12)
        assert got.n_obs == one.n_obs == len(ys)
        resid = W * (Y - X @ beta)
        assert got.rmse == pytest.approx(math.sqrt(resid @ resid / (len(ys) - 3)), rel=1e-6)


def test_plain_fit_matches_lstsq(spark):
    rng = np.random.default_rng(5)
    rows = []
    for i in range(12):
        kv, kg = kernels_py(*angles(i))
        rows.append(("h09v05", "1km", 1, 1, "M7", D - dt.timedelta(days=i), float(0.3 + 0.1 * kv + rng.normal(0, 0.02)),
                     kv, kg))
    got = brdf.plain_fit(obs_frame(spark, rows)).first()
    X = np.array([(1.0, r[7], r[8]) for r in rows]); Y = np.array([r[6] for r in rows])
    beta = np.linalg.lstsq(X, Y, rcond=None)[0]
    assert (got.f_iso, got.f_vol, got.f_geo) == pytest.approx(tuple(beta), rel=1e-8)
    S = np.linalg.inv(X.T @ X)
    assert got.s12 == pytest.approx(S[0, 1], rel=1e-8)
    r = Y - X @ beta
    assert got.r2 == pytest.approx(1 - r @ r / np.sum((Y - Y.mean()) ** 2), rel=1e-8)
