"""Resampling between grids: nearest sinusoidal source per UTM target, overlap averages, mosaics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.geo import SIN_TILE, SIN_X0, SIN_Y0, latlon_to_sinusoidal, utm_to_latlon, utm_zone
from tessera.operators.grids import cells

FINE_SIZE = 70.0
NATIVE_FINE_SIZE = 30.0
FINE_CELLS = 1568  # whole 70 m cells along a tile's side
COARSE_TARGETS = {"NDVI": (490.0, "500m", 2400), "albedo": (980.0, "1km", 1200)}


def nearest_source_map(tiles: DataFrame, variable: str) -> DataFrame:
    """For each target cell of a fine tile's grid, the sinusoidal source cell containing its centre.

    Columns: tile, row, col, source_tile, grid, srow, scol.  Depends on the tile
    table only, so it is computed once for all dates.
    """
    size, grid, n = COARSE_TARGETS[variable]
    c = cells(tiles, size).join(tiles.select("tile", utm_zone(F.col("epsg")).alias("zone")), "tile")
    cx, cy = F.col("x") + size / 2, F.col("y") + size / 2
    lat, lon = utm_to_latlon(cx, cy, F.col("zone"))
    c = c.select("tile", "row", "col", lat.alias("lat"), lon.alias("lon"))
    x, y = latlon_to_sinusoidal(F.col("lat"), F.col("lon"))
    c = c.select("tile", "row", "col", x.alias("sx"), y.alias("sy"))
    h = F.floor((F.col("sx") - SIN_X0) / SIN_TILE).cast("int")
    v = F.floor((F.lit(SIN_Y0) - F.col("sy")) / SIN_TILE).cast("int")
    c = c.select("*", h.alias("h"), v.alias("v"))
    cell = SIN_TILE / n
    scol = F.floor((F.col("sx") - SIN_X0 - F.col("h") * SIN_TILE) / cell).cast("int")
    srow = F.floor((F.lit(SIN_Y0) - F.col("v") * SIN_TILE - F.col("sy")) / cell).cast("int")
    return c.select("tile", "row", "col", F.format_string("h%02dv%02d", "h", "v").alias("source_tile"),
                    F.lit(grid).alias("grid"), F.least(F.greatest(srow, F.lit(0)), F.lit(n - 1)).alias("srow"),
                    F.least(F.greatest(scol, F.lit(0)), F.lit(n - 1)).alias("scol"))


def tiles_near_sources(tiles: DataFrame, sources: DataFrame, margin_deg: float = 0.05) -> DataFrame:
    """Fine tiles whose geographic box overlaps the box of the source cells that carry data.

    ``sources`` holds distinct (source_tile, grid, srow, scol).  Boxes are matched
    through an equi-join on 1-degree buckets (tile-level tables only), so the
    per-cell projection work is spent on tiles that can receive a value.
    """
    from tessera.functions.geo import SIN_RADIUS, sinusoidal_cell_centre
    from tessera.operators.tiles import footprints

    x, y = sinusoidal_cell_centre(F.col("source_tile"), F.col("grid"), F.col("srow"), F.col("scol"))
    pts = sources.select("source_tile", (y / SIN_RADIUS).alias("lat_r"), x.alias("sx"))
    pts = pts.select("source_tile", F.degrees("lat_r").alias("lat"),
                     F.degrees(F.col("sx") / (F.lit(SIN_RADIUS) * F.cos("lat_r"))).alias("lon"))
    sb = pts.groupBy("source_tile").agg(
        (F.min("lon") - margin_deg).alias("x0"), (F.max("lon") + margin_deg).alias("x1"),
        (F.min("lat") - margin_deg).alias("y0"), (F.max("lat") + margin_deg).alias("y1"))
    fp = footprints(tiles).select("tile", F.expr("array_min(transform(ring, p -> p.x))").alias("fx0"),
                                  F.expr("array_max(transform(ring, p -> p.x))").alias("fx1"),
                                  F.expr("array_min(transform(ring, p -> p.y))").alias("fy0"),
                                  F.expr("array_max(transform(ring, p -> p.y))").alias("fy1"))

    def buckets(x0, x1, y0, y1):
        return F.explode(F.flatten(F.transform(
            F.sequence(F.floor(x0).cast("int"), F.floor(x1).cast("int")),
            lambda bx: F.transform(F.sequence(F.floor(y0).cast("int"), F.floor(y1).cast("int")),
                                   lambda by: F.struct(bx.alias("bx"), by.alias("by"))))))

    a = sb.select("*", buckets(F.col("x0"), F.col("x1"), F.col("y0"), F.col("y1")).alias("bk"))
    b = fp.select("*", buckets(F.col("fx0"), F.col("fx1"), F.col("fy0"), F.col("fy1")).alias("bk"))
    near = a.join(b, "bk").filter((F.col("x0") <= F.col("fx1")) & (F.col("fx0") <= F.col("x1"))
                                  & (F.col("y0") <= F.col("fy1")) & (F.col("fy0") <= F.col("y1"))) \
        .select("tile").distinct()
    return tiles.join(near, "tile", "left_semi")


def segment_sources(granules: DataFrame) -> DataFrame:
    """Distinct source cells at both ends of every stored coarse segment (a cheap data extent)."""
    ends = F.array(F.col("col0"), F.col("col0") + F.col("width") - 1)
    return granules.select(F.col("tile").alias("source_tile"), "grid", F.col("row0").alias("srow"),
                           F.explode(ends).alias("scol")).distinct()


def regrid_nearest(product: DataFrame, tiles: DataFrame, sources: DataFrame | None = None) -> DataFrame:
    """Daily sinusoidal product (tile, date, variable, grid, row, col, value) onto fine tile grids.

    ``sources`` (distinct source cells, e.g. :func:`segment_sources`) narrows the
    tiles whose target-to-source map is built; the map is date independent and
    joined once to all dates and both variables.
    """
    if sources is not None:
        tiles = tiles_near_sources(tiles, sources)
    maps = nearest_source_map(tiles, "NDVI").withColumn("variable", F.lit("NDVI")).unionByName(
        nearest_source_map(tiles, "albedo").withColumn("variable", F.lit("albedo")))
    p = product.select(F.col("tile").alias("source_tile"), "grid", F.col("row").alias("srow"),
                       F.col("col").alias("scol"), "date", "variable", "value")
    return maps.join(p, ["source_tile", "grid", "variable", "srow", "scol"]).select(
        "tile", "date", "variable", "row", "col", "source_tile", "value")


def mosaic(regridded: DataFrame) -> DataFrame:
    """First non-NULL value per target cell in sorted source-tile order (NULL when none)."""
    keyed = F.when(F.col("value").isNotNull(), F.col("source_tile"))
    return regridded.groupBy("tile", "date", "variable", "row", "col").agg(
        F.min_by(F.struct("value", "source_tile"), keyed).alias("m")
    ).select("tile", "date", "variable", "row", "col", F.col("m.value").alias("value"),
             F.col("m.source_tile").alias("source_tile"))


def densify(values: DataFrame, start=None, end=None) -> DataFrame:
    """One row per cell and calendar day of [start, end]; absent days are NULL, never interpolated.

    Without bounds, the first and last dates of ``values`` are used.
    """
    if start is None or end is None:
        b = values.agg(F.min("date").alias("s"), F.max("date").alias("e"))
    else:
        b = values.sparkSession.range(1).select(F.lit(start).cast("date").alias("s"),
                                                F.lit(end).cast("date").alias("e"))
    v = values.crossJoin(F.broadcast(b)).filter((F.col("date") >= F.col("s")) & (F.col("date") <= F.col("e")))
    keys = ["tile", "variable", "row", "col"]
    cal = v.select(*keys, "s", "e").distinct().select(*keys, F.explode(F.sequence("s", "e")).alias("date"))
    return cal.join(v.select(*keys, "date", "value"), [*keys, "date"], "left")


def overlap_average(values: DataFrame, src_size: float, dst_size: float, keys: list[str],
                    tiles: DataFrame | None = None) -> DataFrame:
    """Area-weighted average of valid source cells into larger target cells of the same tile grid.

    Each source cell is spread to the (at most four) targets it overlaps with its
    overlap area as weight.  Output: keys, row, col, value, n_valid.
    """
    v = values.filter(F.col("value").isNotNull())

    def spans(idx):
        lo = F.floor(idx * src_size / dst_size).cast("int")
        hi = F.floor(((idx + 1) * src_size - 1e-9) / dst_size).cast("int")
        return F.sequence(lo, hi)

    x = v.select(*keys, F.col("row").alias("sr"), F.col("col").alias("sc"), "value",
                 F.explode(spans(F.col("row"))).alias("row"))
    x = x.select("*", F.explode(spans(F.col("sc"))).alias("col"))

    def overlap(s_idx, t_idx):
        return F.greatest(F.least((s_idx + 1) * src_size, (t_idx + 1) * dst_size)
                          - F.greatest(s_idx * src_size, t_idx * dst_size), F.lit(0.0))

    x = x.withColumn("a", overlap(F.col("sr"), F.col("row")) * overlap(F.col("sc"), F.col("col"))) \
        .filter(F.col("a") > 0)
    out = x.groupBy(*keys, "row", "col").agg(
        (F.sum(F.col("a") * F.col("value")) / F.sum("a")).alias("value"),
        F.count(F.lit(1)).cast("int").alias("n_valid"))
    if tiles is not None:
        dims = tiles.select("tile", F.floor((F.col("xmax") - F.col("xmin")) / dst_size).alias("nc"),
                            F.floor((F.col("ymax") - F.col("ymin")) / dst_size).alias("nr"))
        out = out.join(F.broadcast(dims), "tile").filter((F.col("row") < F.col("nr")) & (F.col("col") < F.col("nc"))) \
            .drop("nr", "nc")
    return out


def to_fine_grid(values: DataFrame) -> DataFrame:
    """30 m values to the 70 m cells whose centre they contain (projection and filter, no join).

    70 m row r takes 30 m row floor((70 r + 35) / 30); each 30 m row feeds at most
    one 70 m row, so the mapping is computed from the source side.
    """
    def target(idx):
        t = F.ceil((idx * NATIVE_FINE_SIZE - FINE_SIZE / 2) / FINE_SIZE).cast("int")
        ok = (t * FINE_SIZE + FINE_SIZE / 2 < (idx + 1) * NATIVE_FINE_SIZE) & t.between(0, FINE_CELLS - 1)
        return F.when(ok, t)

    x = values.withColumn("row", target(F.col("row"))).withColumn("col", target(F.col("col")))
    return x.filter(F.col("row").isNotNull() & F.col("col").isNotNull())
