"""Decode stored band segments into pixel rows.

A stored row holds one segment of one grid row: ``dn[k]`` is cell
``(row0, col0 + k)``.  Decoding turns counts into values (``dn * scale``, NULL
where ``dn = fill``) and explodes segments into one row per cell.

Partitioning: fine segments are hash-partitioned by ``(tile, date, row)`` and coarse
segments by ``(tile, date, r1k)`` (the 1 km grid row that a segment lies under),
once, before exploding, into as many partitions as their decoded values fill: stored
counts are so small that sizing by bytes would decode most of a table in one task.  Every later per-cell step of a scene row (copy
removal, band pivots, the cloud-flag join between the 500 m and 1 km grids)
then runs inside those partitions without another exchange, and one hot tile is
still spread over all of its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.sources.tables import broadcast_if_few, partitions_for

# Expected layers of each coarse product and grid.
SURF_I = ["SurfReflect_I1", "SurfReflect_I2", "SurfReflect_I3"]
M_BANDS = ["M1", "M2", "M3", "M4", "M5", "M7", "M8", "M10", "M11"]
I_BANDS = ["I1", "I2", "I3"]
ANGLE_LAYERS = ["SolarZenith", "SensorZenith", "SolarAzimuth", "SensorAzimuth"]
EXPECTED_LAYERS = {
    ("VNP09GA", "500m"): SURF_I,
    ("VNP09GA", "1km"): [f"SurfReflect_{b}" for b in M_BANDS] + ["QF1"] + ANGLE_LAYERS,
    ("VNP43IA4", "500m"): [f"NBAR_{b}" for b in I_BANDS] + [f"QA_{b}" for b in I_BANDS],
    ("VNP43MA3", "1km"): [f"WSA_{b}" for b in M_BANDS] + [f"BSA_{b}" for b in M_BANDS]
    + [f"QA_{b}" for b in M_BANDS],
}


def expected_layers_df(spark) -> DataFrame:
    """``(product, grid, layer)`` rows of the layers each product grid must hold."""
    rows = [(p, g, layer) for (p, g), names in EXPECTED_LAYERS.items() for layer in names]
    return spark.createDataFrame(rows, "product string, grid string, layer string")


VALUES_PER_TASK = 2_000_000  # about 300 MB of sort and aggregation memory


def decode(dn, fill, scale):
    """Value of a count: NULL where the count is NULL or equals the fill value."""
    return F.when(dn != fill, dn * scale)


def _valid_segment(dn_col: str = "dn", width_col: str = "width"):
    return F.col(dn_col).isNotNull() & (F.size(dn_col) == F.col(width_col))


# ---------------------------------------------------------------- fine scenes

def fine_segments(chunks: DataFrame) -> DataFrame:
    """Valid fine segments hash-partitioned by (tile, date, row).

    A scene row of both sensors on the same day lands in one partition, so the
    cross-sensor composite and the resampling to coarser grids stay local too.
    Copies (equal chunk_id) are removed per cell by :func:`fine_cells`, which
    keeps filters on band or granule free to reach the Parquet scan.
    """
    return (
        chunks.filter(_valid_segment())
        .withColumnRenamed("row0", "row")
        .withColumn("date", F.to_date("time"))
        .repartition(partitions_for(chunks, F.col("width"), VALUES_PER_TASK), "tile", "date", "row")
    )


def fine_cells(chunks: DataFrame) -> DataFrame:
    """One row per fine scene cell and band.

    Columns: granule, sensor, tile, date, time, band, row, col, dn, value.
    Copies of a segment collapse, and where two segments cover the same cell the
    smaller chunk_id wins.  Both are settled between the segments of a scene row,
    inside the row partitions, so cells are neither sorted nor grouped.
    """
    scene_row = ["granule", "sensor", "tile", "date", "time", "band", "row"]
    seg = fine_segments(chunks).dropDuplicates([*scene_row, "chunk_id"])
    first, last = F.col("col0"), F.col("col0") + F.col("width") - 1
    in_row = F.collect_list(F.struct("chunk_id", first.alias("first"), last.alias("last"))).over(
        Window.partitionBy(*scene_row))
    seg = seg.withColumn("in_row", in_row).withColumn("over", F.filter("in_row", lambda s: (
        (s["chunk_id"] < F.col("chunk_id")) & (s["first"] <= last) & (s["last"] >= first))))
    exploded = seg.select(*scene_row, "fill", "scale", "col0", "over", F.posexplode("dn").alias("k", "dn"))
    cells = exploded.withColumn("col", F.col("col0") + F.col("k"))
    covered = F.exists("over", lambda s: F.col("col").between(s["first"], s["last"]))
    return cells.filter(F.when(F.size("over") == 0, True).otherwise(~covered)).select(
        *scene_row, "col", "dn", decode(F.col("dn"), F.col("fill"), F.col("scale")).alias("value"))


def fine_quarantine(chunks: DataFrame) -> DataFrame:
    """Fine segments that cannot be decoded: NULL ``dn`` or a length other than ``width``."""
    return chunks.filter(~_valid_segment()).withColumn(
        "reason", F.when(F.col("dn").isNull(), "null_dn").otherwise("bad_length")
    )


# ------------------------------------------------------------- coarse granules

def coarse_winners(granules: DataFrame) -> DataFrame:
    """The first-arrived granule per product, tile and date (ties: smaller name).

    Columns: product, tile, date, granule, arrival, n_superseded.  One row per
    granule is aggregated first, so this stays small whatever the pixel volume.
    """
    per_granule = granules.groupBy("product", "tile", "date", "granule").agg(
        F.min("received_at").alias("arrival")
    )
    w = Window.partitionBy("product", "tile", "date")
    order = w.orderBy("arrival", "granule")
    return (
        per_granule.withColumn("rank", F.row_number().over(order))
        .withColumn("n_granules", F.count(F.lit(1)).over(w))
        .filter(F.col("rank") == 1)
        .select("product", "tile", "date", "granule", "arrival",
                (F.col("n_granules") - 1).cast("int").alias("n_superseded"))
    )


def row_1km(grid_col="grid", row_col="row0"):
    """The 1 km grid row over a row of either coarse grid."""
    return F.when(F.col(grid_col) == "500m", F.floor(F.col(row_col) / 2).cast("int")).otherwise(
        F.col(row_col)
    )


def coarse_segments(granules: DataFrame, products: list[str] | None = None) -> DataFrame:
    """Segments of first-arrived granules, copies removed, partitioned by (tile, date, r1k)."""
    src = granules if products is None else granules.filter(F.col("product").isin(products))
    # One granule name per product, coarse tile and day; broadcast while they are
    # few, which keeps the pixel rows to a single shuffle.
    winners = broadcast_if_few(coarse_winners(src).select("granule"))
    kept = src.join(winners, "granule", "left_semi")
    return (
        kept.withColumn("r1k", row_1km())
        .repartition(partitions_for(src, F.col("width") * F.size("layers.name"), VALUES_PER_TASK), "tile", "date", "r1k")
        .dropDuplicates(["tile", "date", "r1k", "chunk_id"])
    )


def coarse_cells(granules: DataFrame, products: list[str] | None = None,
                 layers: list[str] | None = None) -> DataFrame:
    """One row per coarse cell and layer of first-arrived granules.

    Columns: granule, product, tile, date, grid, layer, row, col, dn, value,
    r1k, c1k (the 1 km cell over the cell).  Invalid layers yield nothing.
    """
    seg = coarse_segments(granules, products)
    lay = seg.select(
        "granule", "product", "tile", "date", "grid", "row0", "col0", "width", "r1k",
        F.inline("layers"),
    )
    if layers is not None:
        lay = lay.filter(F.col("name").isin(layers))
    lay = lay.filter(_valid_segment())
    exploded = lay.select(
        "granule", "product", "tile", "date", "grid", F.col("name").alias("layer"),
        F.col("row0").alias("row"), "col0", "fill", "scale", "r1k",
        F.posexplode("dn").alias("k", "dn"),
    )
    col = F.col("col0") + F.col("k")
    return exploded.select(
        "granule", "product", "tile", "date", "grid", "layer", "row", col.alias("col"), "dn",
        decode(F.col("dn"), F.col("fill"), F.col("scale")).alias("value"), "r1k",
        F.when(F.col("grid") == "500m", F.floor(col / 2).cast("int")).otherwise(col).alias("c1k"),
    )
