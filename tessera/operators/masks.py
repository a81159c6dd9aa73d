"""Cloud and quality masks, band harmonisation and per-cell spectral indices."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.spectral import (
    ALBEDO_COEFFICIENTS, COMMON_BANDS, FINE_BANDS, broadband_albedo, clip, ndvi,
)
from tessera.sources.decode import ANGLE_LAYERS, M_BANDS, SURF_I, coarse_cells, fine_cells

SURF_LAYERS = SURF_I + [f"SurfReflect_{b}" for b in M_BANDS]

FINE_CLOUD_BITS = 15      # cirrus, cloud, adjacent cloud, shadow (Fmask bits 0-3)


def mask_fine(chunks: DataFrame) -> DataFrame:
    """Fine reflectance with the scene's Fmask: masked where bits 0-3 are set or Fmask is missing.

    The Fmask of a cell is found with a window over the cell's bands; cells are
    already partitioned by (tile, date, row), so this is a local sort with no
    second scan and no exchange.
    """
    cells = fine_cells(chunks)
    here = F.when((F.col("band") == "Fmask") & F.col("value").isNotNull(), F.col("dn"))
    w = Window.partitionBy("tile", "date", "row", "granule", "col")
    joined = cells.withColumn("fmask", F.max(here).over(w)).filter(F.col("band") != "Fmask")
    masked = F.col("fmask").isNull() | (F.col("fmask").bitwiseAND(FINE_CLOUD_BITS) > 0)
    return joined.select(
        "granule", "sensor", "tile", "date", "band", "row", "col",
        F.when(~masked, F.col("value")).alias("value"), masked.alias("masked"),
    )


def _common_name(sensor, band):
    expr = None
    for s, mapping in FINE_BANDS.items():
        for code, name in mapping.items():
            cond = (sensor == s) & (band == code)
            expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    return expr


def harmonize_fine(masked: DataFrame) -> DataFrame:
    """One row per scene cell with the six masked reflectances under common names."""
    named = masked.withColumn("name", _common_name(F.col("sensor"), F.col("band")))
    aggs = [F.max(F.when(F.col("name") == b, F.col("value"))).alias(b) for b in COMMON_BANDS]
    return named.groupBy("granule", "sensor", "tile", "date", "row", "col").agg(*aggs)


def fine_ndvi_cells(harmonized: DataFrame) -> DataFrame:
    return harmonized.select("granule", "sensor", "tile", "date", "row", "col",
                             ndvi(F.col("red"), F.col("nir")).alias("ndvi"))


def raw_reflectance(granules: DataFrame) -> DataFrame:
    """Raw coarse reflectance with its cloud state and sun-view geometry, from one decode.

    The QF1 flag of 1 km cell (r, c) governs that cell and its four 500 m cells;
    a missing flag counts as cloudy.  1 km cells take their own angle layers and
    500 m cells the cubic upsampling of them; raa = |solar az - sensor az|.
    Flags and 1 km angles come from a window on the (tile, date, r1k)
    partitioning the decoded cells already have; only the angle layers are
    shuffled again, for the upsampling.  Columns: tile, date, grid, band, row,
    col, value (NULL if cloudy or fill), cloudy, r1k, c1k, sza, vza, raa.
    """
    from tessera.operators.coarse_geometry import pivot_angles, upsample_cubic

    cells = coarse_cells(granules, ["VNP09GA"], ["QF1", *SURF_LAYERS, *ANGLE_LAYERS])
    w = Window.partitionBy("tile", "date", "r1k", "c1k")
    one_km = F.col("grid") == "1km"

    def own(layer, col="value"):
        return F.max(F.when((F.col("layer") == layer) & one_km & F.col("value").isNotNull(), F.col(col))).over(w)

    x = cells.select("*", own("QF1", "dn").alias("qf1"), *[own(a).alias(f"_{a}") for a in ANGLE_LAYERS])
    cloudy = F.coalesce(F.shiftright(F.col("qf1"), 2).bitwiseAND(3) > 0, F.lit(True))
    refl = x.filter(F.col("layer").startswith("SurfReflect_")).select(
        "tile", "date", "grid", F.expr("substring(layer, 13)").alias("band"), "row", "col",
        F.when(~cloudy, F.col("value")).alias("value"), cloudy.alias("cloudy"), "r1k", "c1k",
        *[F.col(f"_{a}").alias(a) for a in ANGLE_LAYERS])
    angles = x.filter(one_km & F.col("layer").isin(ANGLE_LAYERS)).select("tile", "date", "layer", "row", "col", "value")
    up = pivot_angles(upsample_cubic(angles, ["tile", "date", "layer"]), ["tile", "date", "row", "col"])
    fine = refl.filter(F.col("grid") == "500m").drop(*ANGLE_LAYERS).join(up, ["tile", "date", "row", "col"], "left")
    both = refl.filter(one_km).unionByName(fine)
    return both.select("tile", "date", "grid", "band", "row", "col", "value", "cloudy", "r1k", "c1k",
                       F.col("SolarZenith").alias("sza"), F.col("SensorZenith").alias("vza"),
                       F.abs(F.col("SolarAzimuth") - F.col("SensorAzimuth")).alias("raa"))


def mask_coarse(granules: DataFrame) -> DataFrame:
    """Raw coarse reflectance masked by the 1 km QF1 cloud state (bits 2-3).

    Columns: tile, date, grid, band, row, col, value, cloudy (plus the 1 km parent r1k, c1k).
    """
    return raw_reflectance(granules).select("tile", "date", "grid", "band", "row", "col", "value", "cloudy",
                                            "r1k", "c1k")


def coarse_raw_ndvi_cells(masked: DataFrame) -> DataFrame:
    m = masked.filter((F.col("grid") == "500m") & F.col("band").isin("I1", "I2"))
    out = m.groupBy("tile", "date", "row", "col").agg(
        F.max(F.when(F.col("band") == "I1", F.col("value"))).alias("red"),
        F.max(F.when(F.col("band") == "I2", F.col("value"))).alias("nir"),
    )
    return out.withColumn("ndvi", ndvi(F.col("red"), F.col("nir")))


def pivot_m_bands(long: DataFrame, keys: list[str], value: str = "value") -> DataFrame:
    """One column per M band from a long (keys..., band, value) table."""
    aggs = [F.max(F.when(F.col("band") == b, F.col(value))).alias(b) for b in ALBEDO_COEFFICIENTS]
    return long.filter(F.col("band").isin(list(ALBEDO_COEFFICIENTS))).groupBy(*keys).agg(*aggs)


def coarse_raw_albedo_cells(masked: DataFrame) -> DataFrame:
    wide = pivot_m_bands(masked.filter(F.col("grid") == "1km"), ["tile", "date", "row", "col"])
    bands = {b: F.col(b) for b in ALBEDO_COEFFICIENTS}
    return wide.select("tile", "date", "row", "col", clip(broadband_albedo(bands), 0.0, 1.0).alias("albedo"))


def mask_corrected(granules: DataFrame) -> DataFrame:
    """Angle-corrected values kept only where their own band's QA is 0."""
    cells = coarse_cells(granules, ["VNP43IA4", "VNP43MA3"])
    parts = F.split(F.col("layer"), "_")
    named = cells.withColumn("kind", parts.getItem(0)).withColumn("band", parts.getItem(1))
    here = F.when((F.col("kind") == "QA") & F.col("value").isNotNull(), F.col("dn"))
    w = Window.partitionBy("tile", "date", "r1k", "granule", "grid", "band", "row", "col")
    joined = named.withColumn("qa", F.max(here).over(w)).filter(F.col("kind").isin("NBAR", "WSA", "BSA"))
    return joined.select(
        "tile", "date", "grid", "kind", "band", "row", "col",
        F.when(F.col("qa") == 0, F.col("value")).alias("value"), "r1k", "c1k",
    )
