"""Ross-Thick and Li-Sparse BRDF kernels and the retrieval weights, as Columns."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

RAD = math.pi / 180.0
WEIGHT_SCALE_DAYS = 1.87          # recency weight exp(-0.5 age / 1.87)
WINDOW_DAYS = 17                  # trailing window d-16 .. d
MIN_OBSERVATIONS = 7
# Kernel integrals giving white-sky albedo from (iso, vol, geo).
G_WSA = (1.0, 0.189184, -1.377622)
# Black-sky albedo polynomials in the solar zenith q (radians): vol and geo terms.
G_BSA_VOL = (-0.007574, -0.070987, 0.307588)
G_BSA_GEO = (-1.284909, -0.166314, 0.041840)


def _clamp(x: Column, lo: float, hi: float) -> Column:
    return F.greatest(F.least(x, F.lit(hi)), F.lit(lo))


def with_kernels(df, sza: str, vza: str, raa: str, kvol: str = "kvol", kgeo: str = "kgeo"):
    """Add ``kvol`` and ``kgeo`` for angle columns in degrees, in staged selects.

    Naming the intermediates keeps the generated code small: each stage refers to
    the previous one by column name instead of repeating whole expressions.
    """
    tmp = [f"_k{i}" for i in range(8)]
    s, v, p = F.col(sza) * RAD, F.col(vza) * RAD, F.col(raa) * RAD
    x = df.select("*", F.cos(s).alias(tmp[0]), F.cos(v).alias(tmp[1]), F.tan(s).alias(tmp[2]),
                  F.tan(v).alias(tmp[3]), F.sin(s).alias(tmp[4]), F.sin(v).alias(tmp[5]),
                  F.cos(p).alias(tmp[6]), F.sin(p).alias(tmp[7]))
    cs, cv, ts, tv, ss, sv, cp, sp = (F.col(t) for t in tmp)
    x = x.select("*", _clamp(cs * cv + ss * sv * cp, -1.0, 1.0).alias("_kcx"),
                 F.greatest(ts * ts + tv * tv - 2 * ts * tv * cp, F.lit(0.0)).alias("_kd2"),
                 F.try_divide(F.lit(1.0), cs).alias("_kss"), F.try_divide(F.lit(1.0), cv).alias("_ksv"))
    cos_x, d2, sec_s, sec_v = F.col("_kcx"), F.col("_kd2"), F.col("_kss"), F.col("_ksv")
    x = x.select("*", F.acos(cos_x).alias("_kx"), (sec_s + sec_v).alias("_km"))
    xi, m = F.col("_kx"), F.col("_km")
    x = x.select("*", _clamp(F.try_divide(2 * F.sqrt(d2 + F.pow(ts * tv * sp, 2)), m), -1.0, 1.0).alias("_kct"))
    cos_t = F.col("_kct")
    x = x.select("*", F.acos(cos_t).alias("_kt"))
    t = F.col("_kt")
    kv = F.try_divide((F.lit(math.pi / 2) - xi) * cos_x + F.sin(xi), cs + cv) - math.pi / 4
    kg = F.greatest((t - F.sin(t) * cos_t) * m / math.pi, F.lit(0.0)) - m + (1 + cos_x) * sec_s * sec_v / 2
    x = x.select("*", kv.alias(kvol), kg.alias(kgeo))
    return x.drop(*tmp, "_kcx", "_kd2", "_kss", "_ksv", "_kx", "_km", "_kct", "_kt")


def kernels_py(sza: float, vza: float, raa: float) -> tuple[float, float]:
    """The same kernels in plain Python, for constants and checks."""
    s, v, p = sza * RAD, vza * RAD, raa * RAD
    cos_x = min(max(math.cos(s) * math.cos(v) + math.sin(s) * math.sin(v) * math.cos(p), -1.0), 1.0)
    x = math.acos(cos_x)
    kvol = ((math.pi / 2 - x) * cos_x + math.sin(x)) / (math.cos(s) + math.cos(v)) - math.pi / 4
    ts, tv = math.tan(s), math.tan(v)
    d2 = max(ts * ts + tv * tv - 2 * ts * tv * math.cos(p), 0.0)
    m = 1 / math.cos(s) + 1 / math.cos(v)
    cos_t = min(max(2 * math.sqrt(d2 + (ts * tv * math.sin(p)) ** 2) / m, -1.0), 1.0)
    t = math.acos(cos_t)
    kgeo = max((t - math.sin(t) * cos_t) * m / math.pi, 0.0) - m + (1 + cos_x) / math.cos(s) / math.cos(v) / 2
    return kvol, kgeo
