"""BRDF retrieval: per-pixel kernel regressions over a trailing window of days.

All fits are closed-form: one pass accumulates weighted moments, a symmetric
3 x 3 adjugate inverts the Gram matrix, and the outputs are projections of the
coefficients.  No Python runs per pixel.

The rolling fit uses the separability of the recency weight,
``exp(-(d - t)/τ) = exp(-d/τ) · exp(t/τ)``: observations are pre-weighted by
``exp(t/τ)`` relative to an era anchor and summed over a 17-day range frame of
one window function, so each observation is shuffled once instead of once per
target day.  Eras (1000 days) bound the exponent; the last 16 days of an era are
copied into the next one as lead-in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.brdf import (
    G_BSA_GEO, G_BSA_VOL, G_WSA, MIN_OBSERVATIONS, WEIGHT_SCALE_DAYS, WINDOW_DAYS, with_kernels,
)
from tessera.functions.linalg import sym3_inverse, sym3_quad, sym3_solve
from tessera.functions.solar import zenith_at_solar_hour
from tessera.operators.coarse_geometry import cell_latitude

BRDF_BANDS = ["I1", "I2", "M1", "M2", "M3", "M4", "M5", "M7", "M8", "M10", "M11"]
ERA_DAYS = 1000
CELL = ["tile", "grid", "row", "col", "band"]
OUTPUTS = ["wsa", "bsa", "nbar", "wsa_se", "bsa_se", "nbar_se", "rmse", "r2", "n_obs"]

# Moment names: x = (1, v, g) with v = kvol, g = kgeo.


def _x(name: str) -> Column:
    return {"1": F.lit(1.0), "v": F.col("kvol"), "g": F.col("kgeo")}[name]

_PAIRS = ["11", "1v", "1g", "vv", "vg", "gg"]


def observations_from_raw(raw: DataFrame, bands=BRDF_BANDS) -> DataFrame:
    """Reflectance rows with kernels computed in place from their own angles; ``ok`` marks usable rows."""
    r = raw.filter(F.col("band").isin(bands))
    r = with_kernels(r, "sza", "vza", "raa")
    ok = F.col("value").isNotNull() & F.col("kvol").isNotNull() & F.col("kgeo").isNotNull() \
        & ~F.isnan("kvol") & ~F.isnan("kgeo")
    return r.select("tile", "date", "grid", "band", "row", "col", "value", "kvol", "kgeo", ok.alias("ok"))


def observations(masked: DataFrame, features: DataFrame, bands=BRDF_BANDS) -> DataFrame:
    """Reflectance rows with their kernels; ``ok`` marks a usable observation."""
    m = masked.filter(F.col("band").isin(bands)).select("tile", "date", "grid", "band", "row", "col", "value")
    j = m.join(features, ["tile", "date", "grid", "row", "col"], "left")
    ok = F.col("value").isNotNull() & F.col("kvol").isNotNull() & F.col("kgeo").isNotNull() \
        & ~F.isnan("kvol") & ~F.isnan("kgeo")
    return j.withColumn("ok", ok)


def _moment_terms(weight: Column, prefix: str, with_yy: bool) -> dict[str, Column]:
    y = F.col("value")
    ok = F.col("ok")
    terms = {}
    for p in _PAIRS:
        terms[f"{prefix}{p}"] = F.when(ok, weight * _x(p[0]) * _x(p[1]))
    for k in "1vg":
        terms[f"{prefix}{k}y"] = F.when(ok, weight * _x(k) * y)
    if with_yy:
        terms[f"{prefix}yy"] = F.when(ok, weight * y * y)
    return terms


def _inverse_stage(df: DataFrame) -> DataFrame:
    S = sym3_inverse(F.col("W11"), F.col("W1v"), F.col("W1g"), F.col("Wvv"), F.col("Wvg"), F.col("Wgg"))
    x = df.select("*", *[S[k].alias(k) for k in ("s11", "s12", "s13", "s22", "s23", "s33")],
                  S["ok"].alias("inv_ok"))
    named = {k: F.col(k) for k in ("s11", "s12", "s13", "s22", "s23", "s33")}
    b = sym3_solve(named, F.col("W1y"), F.col("Wvy"), F.col("Wgy"))
    return x.select("*", b[0].alias("b1"), b[1].alias("b2"), b[2].alias("b3"))


def fit_from_moments(df: DataFrame, keys: list[str], q_col: str = "q") -> DataFrame:
    """Recency-weighted fit outputs (wsa ... n_obs) from moment columns.

    ``df`` has W* (sums of w x xᵀ and w x y), Q* (the same with w²), Sy, Syy, n and
    the noon solar zenith ``q_col`` in degrees.  Staged selects keep each
    generated expression small.
    """
    x = _inverse_stage(df)
    b1, b2, b3 = F.col("b1"), F.col("b2"), F.col("b3")
    q_pairs = {(1, 1): "Q11", (1, 2): "Q1v", (1, 3): "Q1g", (2, 2): "Qvv", (2, 3): "Qvg", (3, 3): "Qgg"}
    bs = {1: b1, 2: b2, 3: b3}
    quad = sum((F.col(q_pairs[(min(i, j), max(i, j))]) * bs[i] * bs[j] for i in (1, 2, 3) for j in (1, 2, 3)),
               F.lit(0.0))
    # Σ (w r)² = Σ w²y² - 2 βᵀ Σ w² x y + βᵀ (Σ w² x xᵀ) β, floored at 0.
    ssr = F.greatest(F.col("Qyy") - 2 * (b1 * F.col("Q1y") + b2 * F.col("Qvy") + b3 * F.col("Qgy")) + quad,
                     F.lit(0.0))
    nd = F.col("n").cast("double")
    x = x.select("*", ssr.alias("ssr"),
                 F.try_divide(F.col("Syy") - F.try_divide(F.col("Sy") * F.col("Sy"), nd), nd - 1).alias("var_y"),
                 F.radians(q_col).alias("q_rad"), F.lit(0.0).alias("_zero"))
    x = with_kernels(x, q_col, "_zero", "_zero", "kv0", "kg0")
    q = F.col("q_rad")
    x = x.select("*", F.sqrt(F.try_divide(F.col("ssr"), nd - 3)).alias("rmse_"),
                 (G_BSA_VOL[0] + G_BSA_VOL[1] * q * q + G_BSA_VOL[2] * q * q * q).alias("gb2"),
                 (G_BSA_GEO[0] + G_BSA_GEO[1] * q * q + G_BSA_GEO[2] * q * q * q).alias("gb3"))
    S = {k: F.col(k) for k in ("s11", "s12", "s13", "s22", "s23", "s33")}
    rmse = F.col("rmse_")
    one = F.lit(1.0)
    vectors = {"wsa": (one, F.lit(G_WSA[1]), F.lit(G_WSA[2])),
               "bsa": (one, F.col("gb2"), F.col("gb3")),
               "nbar": (one, F.col("kv0"), F.col("kg0"))}
    cols = {}
    for name, g in vectors.items():
        cols[name] = g[0] * b1 + g[1] * b2 + g[2] * b3
        cols[name + "_se"] = rmse * F.sqrt(F.greatest(sym3_quad(S, *g), F.lit(0.0)))
    cols["rmse"] = rmse
    cols["r2"] = 1 - F.try_divide(rmse * rmse * (nd - 3), nd * F.col("var_y"))
    cols["n_obs"] = F.col("n").cast("int")
    good = (F.col("n") >= MIN_OBSERVATIONS) & F.col("inv_ok")
    order = ["wsa", "bsa", "nbar", "wsa_se", "bsa_se", "nbar_se", "rmse", "r2", "n_obs"]
    return x.select(*keys, *[F.when(good, cols[k]).alias(k) for k in order])


def noon_zenith(tile="tile", grid="grid", row="row", col="col", date="date") -> Column:
    lat = cell_latitude(F.col(tile), F.col(grid), F.col(row), F.col(col))
    return zenith_at_solar_hour(lat, F.dayofyear(date), F.lit(12.0))


def rolling_fit(obs: DataFrame) -> DataFrame:
    """Recency-weighted fit for every observation row's own (cell, band, date).

    ``obs`` from :func:`observations`; every row is a target (cloudy or not), and
    usable rows of the 17 days d-16..d feed its fit.
    """
    tau = 2 * WEIGHT_SCALE_DAYS
    day = F.unix_date("date")
    era = F.floor(day / ERA_DAYS)
    lead = (day - era * ERA_DAYS) >= ERA_DAYS - (WINDOW_DAYS - 1)
    copies = F.when(lead, F.array(F.struct(era.alias("era"), F.lit(True).alias("target")),
                                  F.struct((era + 1).alias("era"), F.lit(False).alias("target"))))\
        .otherwise(F.array(F.struct(era.alias("era"), F.lit(True).alias("target"))))
    x = obs.select("*", day.alias("day"), F.inline(copies))
    x = x.withColumn("a", (F.col("day") - F.col("era") * ERA_DAYS).cast("double"))
    e1 = F.exp(F.col("a") / tau)
    terms = {"n": F.when(F.col("ok"), F.lit(1)),
             "Sy": F.when(F.col("ok"), F.col("value")),
             "Syy": F.when(F.col("ok"), F.col("value") * F.col("value"))}
    terms.update(_moment_terms(e1, "W", False))
    terms.update(_moment_terms(e1 * e1, "Q", True))
    x = x.select("*", *[c.alias("t_" + k) for k, c in terms.items()])
    w = Window.partitionBy(*CELL, "era").orderBy("day").rangeBetween(-(WINDOW_DAYS - 1), 0)
    summed = x.select(
        *CELL, "date", "target", "a",
        *[F.sum("t_" + k).over(w).alias(k) for k in terms],
    ).filter(F.col("target"))
    scale1 = F.exp(-F.col("a") / tau)
    scale2 = scale1 * scale1
    rescaled = summed.select(
        *CELL, "date",
        F.coalesce(F.col("n"), F.lit(0)).alias("n"), "Sy", "Syy",
        *[(F.col(k) * (scale1 if k.startswith("W") else scale2)).alias(k)
          for k in terms if k[0] in "WQ"],
    )
    return fit_from_moments(rescaled.withColumn("q", noon_zenith()), [*CELL, "date"])


def fit_on_day(obs: DataFrame, target_date=None) -> DataFrame:
    """Recency-weighted fit on one day ``d`` for every cell and band decoded on d.

    Without a date, d is the latest date present in ``obs`` (found by a one-row
    aggregate that is joined in, so the plan stays lazy).
    """
    if target_date is None:
        latest = obs.agg(F.max("date").alias("d"))
        obs = obs.crossJoin(F.broadcast(latest))
    else:
        obs = obs.withColumn("d", F.lit(target_date).cast("date"))
    d = F.col("d")
    win = obs.filter((F.col("date") <= d) & (F.col("date") >= F.date_sub(d, WINDOW_DAYS - 1)))
    age = F.datediff(d, F.col("date")).cast("double")
    wgt = F.exp(-0.5 * age / WEIGHT_SCALE_DAYS)
    terms = {"n": F.when(F.col("ok"), F.lit(1)),
             "Sy": F.when(F.col("ok"), F.col("value")),
             "Syy": F.when(F.col("ok"), F.col("value") * F.col("value"))}
    terms.update(_moment_terms(wgt, "W", False))
    terms.update(_moment_terms(wgt * wgt, "Q", True))
    targets = win.filter(F.col("date") == d).select(*CELL, F.col("d").alias("date")).distinct()
    sums = win.groupBy(*CELL).agg(*[F.sum(c).alias(k) for k, c in terms.items()])
    joined = targets.join(sums, CELL, "left").withColumn("n", F.coalesce(F.col("n"), F.lit(0)))
    return fit_from_moments(joined.withColumn("q", noon_zenith()), [*CELL, "date"])


def plain_fit(obs: DataFrame) -> DataFrame:
    """Unweighted least squares per cell and band over all usable rows of ``obs``."""
    ok = obs.filter(F.col("ok"))
    terms = {"n": F.lit(1), "Sy": F.col("value"), "Syy": F.col("value") * F.col("value")}
    terms.update(_moment_terms(F.lit(1.0), "W", True))
    s = ok.groupBy(*CELL).agg(*[F.sum(c).alias(k) for k, c in terms.items()])
    x = _inverse_stage(s)
    b1, b2, b3 = F.col("b1"), F.col("b2"), F.col("b3")
    n = F.col("n")
    ssr = F.greatest(F.col("Wyy") - (b1 * F.col("W1y") + b2 * F.col("Wvy") + b3 * F.col("Wgy")), F.lit(0.0))
    sst = F.col("Syy") - F.try_divide(F.col("Sy") * F.col("Sy"), n.cast("double"))
    x = x.select("*", F.sqrt(F.try_divide(ssr, (n - 3).cast("double"))).alias("rmse_"),
                 (1 - F.try_divide(ssr, sst)).alias("r2_"))
    rmse = F.col("rmse_")
    good = (n >= 3) & F.col("inv_ok")
    cols = {"f_iso": b1, "f_vol": b2, "f_geo": b3,
            "se_iso": rmse * F.sqrt(F.col("s11")), "se_vol": rmse * F.sqrt(F.col("s22")),
            "se_geo": rmse * F.sqrt(F.col("s33")), "rmse": rmse, "r2": F.col("r2_"),
            **{k: F.col(k) for k in ("s11", "s12", "s13", "s22", "s23", "s33")}}
    return x.select(*CELL, n.cast("int").alias("n"), *[F.when(good, c).alias(k) for k, c in cols.items()])


def screen(fit: DataFrame) -> DataFrame:
    """WSA, BSA and NBAR outside [0, 1] become NULL; everything else is unchanged."""
    out = fit
    for c in ("wsa", "bsa", "nbar"):
        out = out.withColumn(c, F.when(F.col(c).between(0.0, 1.0), F.col(c)))
    return out

