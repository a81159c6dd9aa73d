"""Jobs over the stored imagery tables: decoding, validation, masks and indices.

Each public function takes a Spark session and the folder holding the stored
tables and returns a DataFrame; the work is planned lazily by Spark.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import masks
from tessera.sources.decode import (
    EXPECTED_LAYERS, coarse_cells, coarse_segments, coarse_winners, fine_cells,
)
from tessera.sources.tables import Tables


def _expected_array(product, grid):
    expr = F.array().cast("array<string>")
    out = None
    for (p, g), names in EXPECTED_LAYERS.items():
        cond = (product == p) & (grid == g)
        arr = F.array(*[F.lit(n) for n in names])
        out = F.when(cond, arr) if out is None else out.when(cond, arr)
    return out.otherwise(expr)


def ingest_fine_chunks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decode fine band segments into one row per scene, band and cell (fill cells included)."""
    cells = fine_cells(Tables(spark, base_dir).fine_chunks)
    return cells.select("granule", "sensor", "tile", "date", "time", "band", "row", "col", "dn", "value")


def ingest_coarse_granules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decode the first-arrived coarse granule of each product, tile and date into cells."""
    cells = coarse_cells(Tables(spark, base_dir).coarse_granules)
    return cells.select("granule", "product", "tile", "date", "grid", "layer", "row", "col", "dn", "value")


def validate_chunks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every stored segment or layer that cannot be decoded, with its reason."""
    t = Tables(spark, base_dir)
    fine = t.fine_chunks
    fine_bad = fine.select(
        F.lit("fine").alias("source"), "chunk_id", F.lit(None).cast("string").alias("layer"),
        F.when(F.col("dn").isNull(), "null_dn")
        .when(F.size("dn") != F.col("width"), "bad_length").alias("reason"),
    ).filter(F.col("reason").isNotNull())
    fine_rep = (fine.groupBy("chunk_id").count().filter(F.col("count") > 1)
                .select(F.lit("fine").alias("source"), "chunk_id",
                        F.lit(None).cast("string").alias("layer"), F.lit("repeat").alias("reason")))
    coarse = t.coarse_granules
    layer_bad = coarse.select("chunk_id", "width", F.inline("layers")).select(
        F.lit("coarse").alias("source"), "chunk_id", F.col("name").alias("layer"),
        F.when(F.col("dn").isNull(), "null_dn")
        .when(F.size("dn") != F.col("width"), "bad_length").alias("reason"),
    ).filter(F.col("reason").isNotNull())
    names = F.transform(F.coalesce(F.col("layers"), F.array()), lambda l: l["name"])
    missing = coarse.select(
        F.lit("coarse").alias("source"), "chunk_id",
        F.explode(F.array_except(_expected_array(F.col("product"), F.col("grid")), names)).alias("layer"),
        F.lit("missing_layer").alias("reason"),
    )
    coarse_rep = (coarse.groupBy("chunk_id").count().filter(F.col("count") > 1)
                  .select(F.lit("coarse").alias("source"), "chunk_id",
                          F.lit(None).cast("string").alias("layer"), F.lit("repeat").alias("reason")))
    return fine_bad.unionByName(fine_rep).unionByName(layer_bad).unionByName(missing) \
        .unionByName(coarse_rep).distinct()


def mask_fine_clouds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fine reflectance cloud-masked with the scene's Fmask bits 0-3."""
    return masks.mask_fine(Tables(spark, base_dir).fine_chunks)


def harmonize_fine_bands(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both fine sensors' bands under common names, one row per scene cell."""
    return masks.harmonize_fine(masks.mask_fine(Tables(spark, base_dir).fine_chunks))


def fine_ndvi(spark: SparkSession, base_dir: str) -> DataFrame:
    """NDVI of each fine scene cell from masked red and NIR."""
    h = masks.harmonize_fine(masks.mask_fine(Tables(spark, base_dir).fine_chunks))
    return masks.fine_ndvi_cells(h)


def mask_coarse_clouds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw coarse reflectance cloud-masked by the 1 km quality flags."""
    m = masks.mask_coarse(Tables(spark, base_dir).coarse_granules)
    return m.select("tile", "date", "grid", "band", "row", "col", "value", "cloudy")


def coarse_raw_ndvi(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily NDVI of each 500 m cell from masked raw red (I1) and NIR (I2)."""
    return masks.coarse_raw_ndvi_cells(masks.mask_coarse(Tables(spark, base_dir).coarse_granules))


def coarse_raw_albedo(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily broadband albedo of each 1 km cell from the nine masked raw M bands."""
    return masks.coarse_raw_albedo_cells(masks.mask_coarse(Tables(spark, base_dir).coarse_granules))


def mask_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Angle-corrected coarse values kept where their band's QA is 0."""
    m = masks.mask_corrected(Tables(spark, base_dir).coarse_granules)
    return m.select("tile", "date", "grid", "kind", "band", "row", "col", "value")


def granule_completeness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Layers held by each coarse granule and grid, and whether all expected ones are there."""
    g = Tables(spark, base_dir).coarse_granules
    names = g.select(
        "granule", "product", "tile", "date", "grid",
        F.explode(F.transform(F.filter(F.coalesce("layers", F.array()), lambda l: l["dn"].isNotNull()),
                              lambda l: l["name"])).alias("layer"),
    )
    keys = g.select("granule", "product", "tile", "date", "grid").distinct()
    present = names.groupBy("granule", "grid").agg(F.array_sort(F.collect_set("layer")).alias("present"))
    out = keys.join(present, ["granule", "grid"], "left").withColumn(
        "present", F.coalesce("present", F.array().cast("array<string>")))
    missing = F.array_sort(F.array_except(_expected_array(F.col("product"), F.col("grid")), F.col("present")))
    return out.select("granule", "product", "tile", "date", "grid", "present",
                      missing.alias("missing"), (F.size(missing) == 0).alias("complete"))


def blank_layers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Expected coarse layers that are absent or wholly missing for a tile, date and grid.

    Counted per segment without exploding cells: a valid layer contributes its
    width and the number of its counts that are not fill.
    """
    seg = coarse_segments(Tables(spark, base_dir).coarse_granules)
    lay = seg.select("product", "tile", "date", "grid", "width", F.inline("layers"))
    valid = lay.filter(F.col("dn").isNotNull() & (F.size("dn") == F.col("width")))
    stats = valid.groupBy("product", "tile", "date", "grid", F.col("name").alias("layer")).agg(
        F.sum("width").alias("n_cells"),
        F.sum(F.size(F.filter("dn", lambda x: x != F.col("fill")))).alias("n_values"),
    )
    scenes = valid.select("product", "tile", "date", "grid").distinct()
    expected = scenes.select("product", "tile", "date", "grid",
                             F.explode(_expected_array(F.col("product"), F.col("grid"))).alias("layer"))
    joined = expected.join(stats, ["product", "tile", "date", "grid", "layer"], "left")
    reason = F.when(F.col("n_cells").isNull(), "absent").when(F.col("n_values") == 0, "all_missing")
    return joined.select("product", "tile", "date", "grid", "layer", reason.alias("reason")) \
        .filter(F.col("reason").isNotNull())


def scan_time_stack(spark: SparkSession, base_dir: str, product: str = "VNP09GA",
                    layer: str = "SurfReflect_I1", start_date: dt.date | str | None = None,
                    end_date: dt.date | str | None = None) -> DataFrame:
    """One coarse layer over an inclusive date range as a date-sorted series per cell.

    Without dates the whole stored range is gathered.
    """
    g = Tables(spark, base_dir).coarse_granules.filter(F.col("product") == product)
    if start_date is not None:
        g = g.filter(F.col("date") >= F.lit(start_date).cast("date"))
    if end_date is not None:
        g = g.filter(F.col("date") <= F.lit(end_date).cast("date"))
    cells = coarse_cells(g, [product], [layer]).filter(F.col("value").isNotNull())
    out = cells.groupBy("tile", "grid", "row", "col").agg(
        F.array_sort(F.collect_list(F.struct("date", "value"))).alias("series"))
    return out.withColumn("n_days", F.size("series"))


def upsert_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Coarse granule catalogue: first-arrived granule per product, tile and date."""
    return coarse_winners(Tables(spark, base_dir).coarse_granules)
