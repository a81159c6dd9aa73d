"""Sun-view geometry of coarse observations and cubic upsampling between coarse grids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.brdf import with_kernels
from tessera.functions.geo import SIN_RADIUS, sinusoidal_cell_centre
from tessera.functions.solar import zenith_at_solar_hour
from tessera.sources.decode import ANGLE_LAYERS

CUBIC_A = -0.5


def cubic_kernel(t):
    """Keys' cubic convolution kernel with a = -0.5."""
    a = F.abs(t)
    inner = (CUBIC_A + 2) * F.pow(a, 3) - (CUBIC_A + 3) * F.pow(a, 2) + 1
    outer = CUBIC_A * F.pow(a, 3) - 5 * CUBIC_A * F.pow(a, 2) + 8 * CUBIC_A * a - 4 * CUBIC_A
    return F.when(a <= 1, inner).when(a < 2, outer).otherwise(F.lit(0.0))


def upsample_cubic(values_1km: DataFrame, keys: list[str]) -> DataFrame:
    """Cubic upsampling of 1 km values onto the 500 m grid of the same tile.

    ``values_1km`` has ``keys`` (e.g. tile, date, layer) plus row, col, value.
    500 m cell (r, c) sits at u = c/2 - 0.25, w = r/2 - 0.25 in 1 km units and uses
    the 4 x 4 taps around it.  Both kernels are products of a column and a row
    weight, so values are summed along their row first and the sums along the
    columns after that (no join).  When a tap is missing the cell falls back to
    bilinear weights over the 4 nearest taps present.
    Output: keys, row, col (500 m), value.
    """
    taps = values_1km.filter(F.col("value").isNotNull()).select(
        *keys, F.col("row").alias("R"), F.col("col").alias("C"), F.lit(1).alias("n_taps"),
        F.col("value").alias("cubic"), F.col("value").alias("bilinear"), F.lit(1.0).alias("bilinear_weight"))
    sums = _along_axis(_along_axis(taps, [*keys, "R"], "C", "col"), [*keys, "col"], "R", "row")
    value = F.when(F.col("n_taps") == 16, F.col("cubic")).when(
        F.col("bilinear_weight") > 0, F.col("bilinear") / F.col("bilinear_weight"))
    return sums.select(*keys, "row", "col", value.alias("value"))


def _along_axis(taps: DataFrame, keys: list[str], source: str, target: str) -> DataFrame:
    """Weighted sums of ``taps`` at the 500 m positions ``target`` of one axis.

    1 km position C is a tap of the 8 positions from 2C - 3 to 2C + 4.
    """
    reached = F.explode(F.sequence(2 * F.col(source) - 3, 2 * F.col(source) + 4)).alias(target)
    distance = F.col(target) / 2 - 0.25 - F.col(source)
    spread = taps.select("*", reached).filter(F.col(target).between(0, 2399)).select(
        "*", cubic_kernel(distance).alias("_cubic"), F.greatest(1 - F.abs(distance), F.lit(0.0)).alias("_linear"))
    return spread.groupBy(*keys, target).agg(
        F.sum("n_taps").alias("n_taps"),
        F.sum(F.col("_cubic") * F.col("cubic")).alias("cubic"),
        F.sum(F.col("_linear") * F.col("bilinear")).alias("bilinear"),
        F.sum(F.col("_linear") * F.col("bilinear_weight")).alias("bilinear_weight"),
    )


def pivot_angles(long: DataFrame, keys: list[str]) -> DataFrame:
    aggs = [F.max(F.when(F.col("layer") == a, F.col("value"))).alias(a) for a in ANGLE_LAYERS]
    return long.groupBy(*keys).agg(*aggs)


def view_geometry_cells(cells: DataFrame) -> DataFrame:
    """sza, vza and raa for every decoded reflectance cell of raw coarse granules.

    ``cells`` are decoded VNP09GA cells.  1 km cells take their own angle layers,
    500 m cells the cubic upsampling of them; raa = |solar az - sensor az|.
    """
    refl = cells.filter(F.col("layer").startswith("SurfReflect_")) \
        .select("tile", "date", "grid", "row", "col").distinct()
    ang = cells.filter(F.col("layer").isin(ANGLE_LAYERS) & (F.col("grid") == "1km")) \
        .select("tile", "date", "layer", "row", "col", "value")
    a1k = pivot_angles(ang, ["tile", "date", "row", "col"]).withColumn("grid", F.lit("1km"))
    a500 = pivot_angles(upsample_cubic(ang, ["tile", "date", "layer"]), ["tile", "date", "row", "col"]) \
        .withColumn("grid", F.lit("500m"))
    angles = a1k.unionByName(a500)
    joined = refl.join(angles, ["tile", "date", "grid", "row", "col"], "left")
    return joined.select(
        "tile", "date", "grid", "row", "col",
        F.col("SolarZenith").alias("sza"), F.col("SensorZenith").alias("vza"),
        F.abs(F.col("SolarAzimuth") - F.col("SensorAzimuth")).alias("raa"),
    )


def geometry_from_reflectance(raw: DataFrame) -> DataFrame:
    """One row per decoded reflectance cell with its sza, vza and raa (from :func:`raw_reflectance`)."""
    g = raw.groupBy("tile", "date", "grid", "r1k", "row", "col").agg(
        F.first("sza").alias("sza"), F.first("vza").alias("vza"), F.first("raa").alias("raa"))
    return g.select("tile", "date", "grid", "row", "col", "sza", "vza", "raa")


def brdf_feature_cells(geometry: DataFrame) -> DataFrame:
    return with_kernels(geometry, "sza", "vza", "raa").select("tile", "date", "grid", "row", "col", "kvol", "kgeo")


def cell_latitude(tile, grid, row, col):
    """Latitude in radians of a sinusoidal cell centre."""
    _, y = sinusoidal_cell_centre(tile, grid, row, col)
    return y / SIN_RADIUS


def solar_zenith_cells(cells: DataFrame, hour) -> DataFrame:
    """Solar zenith (degrees) at a local solar hour for (tile, date, grid, row, col) rows."""
    lat = cell_latitude(F.col("tile"), F.col("grid"), F.col("row"), F.col("col"))
    return cells.withColumn("sza", zenith_at_solar_hour(lat, F.dayofyear("date"), F.lit(hour)))
