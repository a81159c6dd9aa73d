import math

import pytest
from pyspark.sql import functions as F

from tessera.functions.brdf import kernels_py, with_kernels
from tessera.functions.geo import utm_to_latlon, utm_to_latlon_py
from tessera.functions.matern import effective_sample_size
from tessera.functions.spectral import ALBEDO_COEFFICIENTS, broadband_albedo, clip, ndvi
from tessera.operators.atmosphere import AOT_EDGES, count_edges_at_or_below
from tessera.sources.archive import posix_cksum

KERNEL_CASES = [((0, 0, 0), (0.0, 0.0)), ((30, 0, 0), (-0.031443, -0.698222)), ((30, 30, 0), (0.121502, 0.178633)),
                ((45, 30, 90), (-0.026302, -1.252418)), ((60, 45, 180), (0.070934, -2.366025))]


def test_kernels_known_values(spark):
    rows = [(float(a), float(b), float(c)) for (a, b, c), _ in KERNEL_CASES] + [(None, 10.0, 10.0)]
    df = with_kernels(spark.createDataFrame(rows, "sza double, vza double, raa double"), "sza", "vza", "raa")
    got = df.collect()
    for (args, (kv, kg)), r in zip(KERNEL_CASES, got):
        assert r.kvol == pytest.approx(kv, abs=1e-6)
        assert r.kgeo == pytest.approx(kg, abs=1e-6)
        assert kernels_py(*args)[0] == pytest.approx(kv, abs=1e-6)
    assert got[-1].kvol is None and got[-1].kgeo is None


def test_ndvi_and_albedo(spark):
    df = spark.createDataFrame([(0.1, 0.5), (None, 0.5), (0.0, 0.0), (0.9, -0.5)], "red double, nir double")
    vals = [r.v for r in df.select(ndvi(F.col("red"), F.col("nir")).alias("v")).collect()]
    assert vals[0] == pytest.approx(0.666667, abs=1e-6)
    assert vals[1] is None and vals[2] is None
    assert vals[3] == -1.0
    nine = spark.createDataFrame([tuple([0.2] * 9), tuple([0.2] * 8 + [None])],
                                 ", ".join(f"{b} double" for b in ALBEDO_COEFFICIENTS))
    alb = [r.a for r in nine.select(clip(broadband_albedo({b: F.col(b) for b in ALBEDO_COEFFICIENTS}), 0.0, 1.0)
                                    .alias("a")).collect()]
    assert alb[0] == pytest.approx(0.18754, abs=1e-9)
    assert alb[1] is None


def test_clip_keeps_null(spark):
    df = spark.createDataFrame([(None,), (2.0,), (-3.0,)], "x double")
    assert [r.c for r in df.select(clip(F.col("x"), -1.0, 1.0).alias("c")).collect()] == [None, 1.0, -1.0]


def test_aerosol_bins(spark):
    df = spark.createDataFrame([(0.10,), (0.58,), (0.70,), (0.82,), (0.97,)], "aot double")
    bins = [r.b for r in df.select(count_edges_at_or_below(F.col("aot"), AOT_EDGES).alias("b")).collect()]
    assert bins == [6, 30, 35, 41, 49]


def test_posix_cksum():
    assert posix_cksum(b"123456789") == 930766865
    assert posix_cksum(b"") == 4294967295


def test_effective_sample_size():
    assert effective_sample_size(7) == pytest.approx(3.632067, abs=1e-6)
    assert effective_sample_size(14) == pytest.approx(10.456838, abs=1e-6)
    assert effective_sample_size(7, scaled=False) == pytest.approx(2.002616, abs=1e-6)
    assert effective_sample_size(14, scaled=False) == pytest.approx(4.456381, abs=1e-6)


def test_utm_inverse(spark):
    # The central meridian of zone 10 at northing 0 is (0, -123); 1 degree north is 110574.4 m of arc.
    lat, lon = utm_to_latlon_py(500000.0, 0.0, 10)
    assert lat == pytest.approx(0.0, abs=1e-9) and lon == pytest.approx(-123.0, abs=1e-9)
    lat, lon = utm_to_latlon_py(500000.0, 0.9996 * 110574.3885, 10)
    assert lat == pytest.approx(1.0, abs=1e-6)
    df = spark.createDataFrame([(264120.0, 4246230.0, 10)], "x double, y double, z int")
    la, lo = utm_to_latlon(F.col("x"), F.col("y"), F.col("z"))
    r = df.select(la.alias("lat"), lo.alias("lon")).first()
    py = utm_to_latlon_py(264120.0, 4246230.0, 10)
    assert r.lat == pytest.approx(py[0], abs=1e-9) and r.lon == pytest.approx(py[1], abs=1e-9)
    assert math.isfinite(r.lat)


def test_n_eff_column_matches_numpy(spark):
    from tessera.plans.products import n_eff_column
    df = spark.createDataFrame([(7,), (14,)], "a int")
    got = [r.n for r in df.select(n_eff_column(F.col("a"), F.lit(2.0)).alias("n")).collect()]
    assert got[0] == pytest.approx(3.632067, abs=1e-6) and got[1] == pytest.approx(10.456838, abs=1e-6)
