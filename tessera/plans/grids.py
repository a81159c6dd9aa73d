"""Tile grid, geometry and footprint queries over the tile table.

Registered defaults use the coarse production cell sizes so that whole-grid
outputs over every tile stay a manageable size; every size is a parameter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.geo import utm_to_latlon, utm_zone
from tessera.functions.solar import epoch_seconds, with_sun, zenith_under_sun
from tessera.operators import grids, tiles as tile_ops
from tessera.sources.tables import Tables


def grid_cells(spark: SparkSession, base_dir: str, cell_size: float = 980.0) -> DataFrame:
    """Every cell of every fine tile's grid at ``cell_size`` metres with its lower-left corner."""
    return grids.cells(Tables(spark, base_dir).utm_tiles, cell_size)


def cell_neighbors(spark: SparkSession, base_dir: str, cell_size: float = 980.0, include_self: bool = False,
                   column_major: bool = False) -> DataFrame:
    """Eight-neighbour adjacency with degrees of each tile's grid cells."""
    return grids.neighbors(Tables(spark, base_dir).utm_tiles, cell_size, include_self, column_major)


def neighborhood_members(spark: SparkSession, base_dir: str, fine_size: float = 70.0,
                         coarse_size: float = 980.0) -> DataFrame:
    """Fine cells inside each coarse cell's eight-neighbourhood, flagging its own children."""
    return grids.members(Tables(spark, base_dir).utm_tiles, fine_size, coarse_size)


def footprint_uniform(spark: SparkSession, base_dir: str, sensor_size: float = 980.0,
                      target_size: float = 70.0) -> DataFrame:
    """Equal weights from each sensor cell to the target cells centred inside it."""
    return grids.footprint(Tables(spark, base_dir).utm_tiles, sensor_size, target_size, "uniform")


def footprint_gaussian(spark: SparkSession, base_dir: str, sensor_size: float = 980.0,
                       target_size: float = 490.0, cutoff: float = 1.0) -> DataFrame:
    """Truncated Gaussian weights from each sensor cell to target cells, normalised per sensor cell."""
    return grids.footprint(Tables(spark, base_dir).utm_tiles, sensor_size, target_size, "gaussian", cutoff)


def tile_footprints(spark: SparkSession, base_dir: str, buffer: float = 0.0) -> DataFrame:
    """CRS, boxes, centre and geographic corner ring of each fine tile."""
    return tile_ops.footprints(Tables(spark, base_dir).utm_tiles, buffer)


def tile_cover(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sinusoidal coarse tiles under each fine tile's corners."""
    return tile_ops.cover(Tables(spark, base_dir).utm_tiles)


def assign_tiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sinusoidal coordinates and coarse tile of each request's scene boundary vertices."""
    pts = tile_ops.scene_polygons(Tables(spark, base_dir).run_requests)
    a = tile_ops.assign_points(pts)
    return a.select("request_id", "vertex", "lat", "lon", "x", "y",
                    F.when(F.col("valid"), F.col("h")).alias("h"), F.when(F.col("valid"), F.col("v")).alias("v"),
                    F.col("tile_name").alias("tile"), "valid")


def tiles_intersecting(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fine tiles whose footprint intersects each request's scene polygon (planar in degrees)."""
    t = Tables(spark, base_dir)
    return tile_ops.intersecting(tile_ops.scene_polygons(t.run_requests), tile_ops.footprints(t.utm_tiles))


def solar_zenith_observed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Solar zenith at each fine scene's acquisition time at its tile centre."""
    t = Tables(spark, base_dir)
    scenes = t.fine_chunks.select("granule", "tile", "time").distinct()
    tl = t.utm_tiles.select("tile", ((F.col("xmin") + F.col("xmax")) / 2).alias("cx"),
                            ((F.col("ymin") + F.col("ymax")) / 2).alias("cy"), utm_zone(F.col("epsg")).alias("z"))
    lat, lon = utm_to_latlon(F.col("cx"), F.col("cy"), F.col("z"))
    tl = tl.select("tile", lat.alias("lat"), lon.alias("lon"))
    times = scenes.select("time").distinct().withColumn("seconds", epoch_seconds(F.col("time")))
    j = scenes.join(tl, "tile", "left").join(with_sun(times, "seconds"), "time")
    return j.select("granule", "tile", "time", "lat", "lon",
                    zenith_under_sun(F.col("seconds"), F.col("lat"), F.col("lon")).alias("sza"))
