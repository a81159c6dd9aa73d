"""Coarse daily products: sun-view geometry, BRDF correction, aerosol and albedo.

The chain from raw coarse counts to angle-corrected NDVI (500 m) and broadband
albedo (1 km) is planned as one DataFrame graph per call; decoded cells are
shared between branches through Spark's exchange reuse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.linalg import sym3_inverse, sym3_solve
from tessera.functions.spectral import ALBEDO_COEFFICIENTS, broadband_albedo, clip, ndvi
from tessera.operators import atmosphere as atm
from tessera.operators import brdf
from tessera.operators.coarse_geometry import (
    brdf_feature_cells, geometry_from_reflectance, solar_zenith_cells, upsample_cubic,
)
from tessera.operators.masks import mask_coarse, mask_corrected, pivot_m_bands, raw_reflectance
from tessera.sources.decode import coarse_cells
from tessera.sources.tables import Tables


def raw_cells(t: Tables) -> DataFrame:
    return coarse_cells(t.coarse_granules, ["VNP09GA"])


def solar_zenith_grid(spark: SparkSession, base_dir: str, hour: float = 12.0) -> DataFrame:
    """Solar zenith per decoded raw coarse cell and date at a local solar hour."""
    cells = raw_cells(Tables(spark, base_dir)).select("tile", "date", "grid", "row", "col").distinct()
    return solar_zenith_cells(cells, hour)


def regrid_cubic(spark: SparkSession, base_dir: str, layer: str = "SensorZenith") -> DataFrame:
    """Cubic upsampling of a 1 km raw coarse layer onto the 500 m cells with reflectance."""
    cells = raw_cells(Tables(spark, base_dir))
    src = cells.filter((F.col("layer") == layer) & (F.col("grid") == "1km")) \
        .select("tile", "date", "row", "col", "value")
    up = upsample_cubic(src, ["tile", "date"])
    targets = cells.filter((F.col("grid") == "500m") & F.col("layer").startswith("SurfReflect_")) \
        .select("tile", "date", "row", "col").distinct()
    return targets.join(up, ["tile", "date", "row", "col"], "left")


def view_geometry(spark: SparkSession, base_dir: str) -> DataFrame:
    """Solar and view zenith and relative azimuth of every raw coarse observation."""
    return geometry_from_reflectance(raw_reflectance(Tables(spark, base_dir).coarse_granules))


def brdf_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ross-Thick and Li-Sparse kernel values of every raw coarse observation."""
    return brdf_feature_cells(geometry_from_reflectance(raw_reflectance(Tables(spark, base_dir).coarse_granules)))


def _observations(t: Tables) -> DataFrame:
    return brdf.observations_from_raw(raw_reflectance(t.coarse_granules))


def brdf_coefficients(spark: SparkSession, base_dir: str, start_date=None, end_date=None) -> DataFrame:
    """Plain three-kernel least squares per coarse cell and band over an inclusive date range."""
    t = Tables(spark, base_dir)
    g = t.coarse_granules
    if start_date is not None:
        g = g.filter(F.col("date") >= F.lit(start_date).cast("date"))
    if end_date is not None:
        g = g.filter(F.col("date") <= F.lit(end_date).cast("date"))
    obs = brdf.observations_from_raw(raw_reflectance(g), bands=["I1", "I2", "I3", *ALBEDO_COEFFICIENTS])
    return brdf.plain_fit(obs)


def brdf_retrieval(spark: SparkSession, base_dir: str, d=None) -> DataFrame:
    """Recency-weighted BRDF fit on day ``d`` (default: the latest stored day)."""
    return brdf.fit_on_day(_observations(Tables(spark, base_dir)), d)


def rolling_brdf_fit(t: Tables) -> DataFrame:
    return brdf.rolling_fit(_observations(t))


def rolling_brdf(spark: SparkSession, base_dir: str) -> DataFrame:
    """The recency-weighted fit for every cell, band and day with a raw coarse granule."""
    return rolling_brdf_fit(Tables(spark, base_dir))


SCREENED = ["tile", "grid", "row", "col", "band", "date", "wsa", "bsa", "nbar",
            "wsa_se", "bsa_se", "nbar_se", "n_obs"]


def screen_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rolling BRDF outputs screened to their physical range [0, 1]."""
    return brdf.screen(rolling_brdf_fit(Tables(spark, base_dir))).select(*SCREENED)


def attach_aerosol(spark: SparkSession, base_dir: str) -> DataFrame:
    """AOT at 10:30 UTC per 1 km cell and date, linear in time between samples."""
    return atm.aerosol_at_overpass(Tables(spark, base_dir).aerosol_samples)


def atmosphere_cells(t: Tables) -> DataFrame:
    """Imputed aot and 10:30 solar zenith per 1 km raw coarse cell and date."""
    cells = raw_cells(t).filter(F.col("grid") == "1km").select("tile", "date", "grid", "row", "col").distinct()
    sza = solar_zenith_cells(cells, 10.5)
    aot = atm.aerosol_at_overpass(t.aerosol_samples)
    joined = sza.join(aot, ["tile", "date", "row", "col"], "left")
    return atm.impute_scene(joined.select("tile", "date", "row", "col", "aot", "sza"))


def impute_atmosphere(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clipped and scene-filled aerosol and solar zenith per 1 km cell and date."""
    return atmosphere_cells(Tables(spark, base_dir))


def _blue_sky(screened: DataFrame, t: Tables) -> DataFrame:
    m = screened.filter((F.col("grid") == "1km") & F.col("band").isin(list(ALBEDO_COEFFICIENTS)))
    atmos = atm.diffuse_fraction(atmosphere_cells(t), t.diffuse_lut)
    j = m.join(atmos, ["tile", "date", "row", "col"], "left")
    return j.select("tile", "date", "row", "col", "band", "diffuse_fraction",
                    atm.blue_sky(F.col("wsa"), F.col("bsa"), F.col("diffuse_fraction")).alias("albedo"))


def blue_sky_albedo(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-band blue-sky albedo from screened white- and black-sky albedo."""
    t = Tables(spark, base_dir)
    return _blue_sky(brdf.screen(rolling_brdf_fit(t)), t)


def nrt_product_cells(t: Tables) -> DataFrame:
    """Angle-corrected NDVI (500 m) and albedo (1 km) per sinusoidal tile, date and cell."""
    screened = brdf.screen(rolling_brdf_fit(t))
    red_nir = screened.filter((F.col("grid") == "500m") & F.col("band").isin("I1", "I2")) \
        .groupBy("tile", "date", "grid", "row", "col").agg(
            F.max(F.when(F.col("band") == "I1", F.col("nbar"))).alias("red"),
            F.max(F.when(F.col("band") == "I2", F.col("nbar"))).alias("nir"))
    nd = red_nir.select("tile", "date", F.lit("NDVI").alias("variable"), "grid", "row", "col",
                        ndvi(F.col("red"), F.col("nir")).alias("value"))
    bs = _blue_sky(screened, t).withColumn("value", clip(F.col("albedo"), 0.0, 1.0))
    wide = pivot_m_bands(bs, ["tile", "date", "row", "col"])
    alb = wide.select("tile", "date", F.lit("albedo").alias("variable"), F.lit("1km").alias("grid"),
                      "row", "col",
                      clip(broadband_albedo({b: F.col(b) for b in ALBEDO_COEFFICIENTS}), 0.0, 1.0).alias("value"))
    return nd.unionByName(alb)


def coarse_nrt_product(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw daily coarse counts to angle-corrected NDVI and broadband albedo."""
    return nrt_product_cells(Tables(spark, base_dir))


def standard_product_cells(t: Tables) -> DataFrame:
    """NDVI and albedo per sinusoidal cell from the already-corrected products (QA 0 only)."""
    q = mask_corrected(t.coarse_granules)
    red_nir = q.filter((F.col("grid") == "500m") & (F.col("kind") == "NBAR") & F.col("band").isin("I1", "I2")) \
        .groupBy("tile", "date", "row", "col").agg(
            F.max(F.when(F.col("band") == "I1", F.col("value"))).alias("red"),
            F.max(F.when(F.col("band") == "I2", F.col("value"))).alias("nir"))
    nd = red_nir.select("tile", "date", F.lit("NDVI").alias("variable"), F.lit("500m").alias("grid"),
                        "row", "col", ndvi(F.col("red"), F.col("nir")).alias("value"))
    ws = q.filter((F.col("grid") == "1km") & F.col("kind").isin("WSA", "BSA")) \
        .groupBy("tile", "date", "row", "col", "band").agg(
            F.max(F.when(F.col("kind") == "WSA", F.col("value"))).alias("wsa"),
            F.max(F.when(F.col("kind") == "BSA", F.col("value"))).alias("bsa"))
    atmos = atm.diffuse_fraction(_standard_atmosphere(t, ws), t.diffuse_lut)
    j = ws.join(atmos, ["tile", "date", "row", "col"], "left") \
        .withColumn("value", atm.blue_sky(F.col("wsa"), F.col("bsa"), F.col("diffuse_fraction")))
    wide = pivot_m_bands(j, ["tile", "date", "row", "col"])
    alb = wide.select("tile", "date", F.lit("albedo").alias("variable"), F.lit("1km").alias("grid"),
                      "row", "col", broadband_albedo({b: F.col(b) for b in ALBEDO_COEFFICIENTS}).alias("value"))
    return nd.unionByName(alb)


def _standard_atmosphere(t: Tables, ws: DataFrame) -> DataFrame:
    cells = ws.select("tile", "date", "row", "col").distinct().withColumn("grid", F.lit("1km"))
    sza = solar_zenith_cells(cells, 10.5)
    aot = atm.aerosol_at_overpass(t.aerosol_samples)
    joined = sza.join(aot, ["tile", "date", "row", "col"], "left")
    return atm.impute_scene(joined.select("tile", "date", "row", "col", "aot", "sza"))


# ------------------------------------------------------ spectral downscaling

PREDICTORS = {"red": "M5", "nir": "M7", "swir1": "M10"}
RESPONSES = {"blue": "M3", "green": "M4", "swir2": "M11"}


def spectral_coefficients(masked: DataFrame) -> DataFrame:
    """Per tile and date, OLS of blue, green and SWIR2 on (1, red, NIR, SWIR1) over clear 1 km cells.

    Solved in centred form: a 3 x 3 covariance system per response, then the
    intercept from the means.  Output: tile, date, band, n, c0..c3.
    """
    names = {**PREDICTORS, **RESPONSES}
    wide = masked.filter(F.col("grid") == "1km").groupBy("tile", "date", "row", "col").agg(
        *[F.max(F.when(F.col("band") == b, F.col("value"))).alias(n) for n, b in names.items()])
    cond = None
    for n in names:
        cond = F.col(n).isNotNull() if cond is None else cond & F.col(n).isNotNull()
    # scenes without a complete cell keep their row, with n = 0
    full = wide.select("tile", "date", *[F.when(cond, F.col(n)).alias(n) for n in names])
    xs = list(PREDICTORS)
    aggs = [F.count("red").alias("n")] + [F.avg(n).alias(f"m_{n}") for n in names]
    for i, a in enumerate(xs):
        for b in xs[i:]:
            aggs.append(F.covar_pop(a, b).alias(f"c_{a}_{b}"))
        for r in RESPONSES:
            aggs.append(F.covar_pop(a, r).alias(f"c_{a}_{r}"))
    st = full.groupBy("tile", "date").agg(*aggs)
    S = sym3_inverse(F.col("c_red_red"), F.col("c_red_nir"), F.col("c_red_swir1"),
                     F.col("c_nir_nir"), F.col("c_nir_swir1"), F.col("c_swir1_swir1"))
    # the inverse in columns of its own, read by the three responses, keeps the generated code small
    st = st.select("*", *[value.alias(f"s_{name}") for name, value in S.items()])
    S = {name: F.col(f"s_{name}") for name in S}
    rows = []
    for r in RESPONSES:
        b1, b2, b3 = sym3_solve(S, F.col(f"c_red_{r}"), F.col(f"c_nir_{r}"), F.col(f"c_swir1_{r}"))
        c0 = F.col(f"m_{r}") - b1 * F.col("m_red") - b2 * F.col("m_nir") - b3 * F.col("m_swir1")
        good = (F.col("n") >= 4) & S["ok"]
        rows.append(F.struct(F.lit(r).alias("band"), F.when(good, c0).alias("c0"), F.when(good, b1).alias("c1"),
                             F.when(good, b2).alias("c2"), F.when(good, b3).alias("c3")))
    return st.select("tile", "date", F.col("n").cast("int").alias("n"), F.inline(F.array(*rows))) \
        .select("tile", "date", "band", "n", "c0", "c1", "c2", "c3")


def spectral_regression(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per raw coarse granule, blue, green and SWIR2 regressed on red, NIR and SWIR1."""
    return spectral_coefficients(mask_coarse(Tables(spark, base_dir).coarse_granules))


def downscale_bands(spark: SparkSession, base_dir: str) -> DataFrame:
    """500 m blue, green and SWIR2 predicted from the I bands, corrected by the upsampled 1 km residual."""
    masked = mask_coarse(Tables(spark, base_dir).coarse_granules)
    coef = spectral_coefficients(masked)
    i500 = masked.filter(F.col("grid") == "500m").groupBy("tile", "date", "row", "col", "r1k", "c1k").agg(
        F.max(F.when(F.col("band") == "I1", F.col("value"))).alias("red"),
        F.max(F.when(F.col("band") == "I2", F.col("value"))).alias("nir"),
        F.max(F.when(F.col("band") == "I3", F.col("value"))).alias("swir1"))
    pred = i500.join(coef, ["tile", "date"], "inner").select(
        "tile", "date", "row", "col", "r1k", "c1k", "band",
        (F.col("c0") + F.col("c1") * F.col("red") + F.col("c2") * F.col("nir")
         + F.col("c3") * F.col("swir1")).alias("p"))
    resp = masked.filter((F.col("grid") == "1km") & F.col("band").isin(list(RESPONSES.values()))).select(
        "tile", "date", F.col("row").alias("r1k"), F.col("col").alias("c1k"),
        F.when(F.col("band") == "M3", "blue").when(F.col("band") == "M4", "green").otherwise("swir2").alias("band"),
        F.col("value").alias("coarse"))
    block = pred.groupBy("tile", "date", "band", "r1k", "c1k").agg(F.avg("p").alias("p_mean"))
    resid = block.join(resp, ["tile", "date", "band", "r1k", "c1k"], "inner").select(
        "tile", "date", "band", F.col("r1k").alias("row"), F.col("c1k").alias("col"),
        (F.col("p_mean") - F.col("coarse")).alias("value"))
    err = upsample_cubic(resid, ["tile", "date", "band"]).withColumnRenamed("value", "e")
    corrected = pred.join(err, ["tile", "date", "band", "row", "col"], "left").select(
        "tile", "date", "row", "col", "band", (F.col("p") - F.col("e")).alias("value"),
        F.abs(F.col("e")).alias("error"))
    keep = coef.select("tile", "date").distinct()
    native = i500.join(keep, ["tile", "date"], "left_semi").select(
        "tile", "date", "row", "col",
        F.inline(F.array(*[F.struct(F.lit(n).alias("band"), F.col(n).alias("value")) for n in PREDICTORS])),
    ).withColumn("error", F.lit(0.0))
    return corrected.unionByName(native)
