"""Aerosol in time, scene-mean imputation and blue-sky albedo."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.solar import epoch_seconds

AOT_HOUR_SECONDS = 10.5 * 3600      # aerosol is read at 10:30 UTC
AOT_CLIP = (0.1, 0.97)
DEFAULT_ZENITH = 45.0
# Bin edges of the diffuse-fraction table: zenith 0, 1, ..., 88 degrees; aerosol k * 0.02 for k = 0..48.
SZA_EDGES = [float(k) for k in range(89)]
AOT_EDGES = [k * 0.02 for k in range(49)]


def aerosol_at_overpass(samples: DataFrame) -> DataFrame:
    """AOT at 10:30 UTC per 1 km cell and date, linear in time between bracketing samples.

    Copies (same sample_id) count once and NULL samples are ignored.  Targets are
    interleaved with the samples of their cell and the bracketing samples are
    found with two range-frame windows (ties in time count on both sides).
    """
    s = samples.dropDuplicates(["sample_id"])
    secs = epoch_seconds(F.col("time"))
    valid = s.filter(F.col("aot").isNotNull()).select(
        "tile", "row", "col", secs.alias("t"), F.lit(None).cast("date").alias("date"),
        F.struct(secs.alias("t"), F.col("aot").alias("a")).alias("smp"))
    targets = s.select("tile", "row", "col", F.to_date("time").alias("date")).distinct().select(
        "tile", "row", "col",
        (F.unix_date("date").cast("double") * 86400 + AOT_HOUR_SECONDS).alias("t"), "date",
        F.lit(None).cast("struct<t:double,a:double>").alias("smp"))
    u = valid.unionByName(targets)
    base = Window.partitionBy("tile", "row", "col").orderBy("t")
    before = F.last("smp", ignorenulls=True).over(base.rangeBetween(Window.unboundedPreceding, 0))
    after = F.first("smp", ignorenulls=True).over(base.rangeBetween(0, Window.unboundedFollowing))
    x = u.select("tile", "row", "col", "date", "t", before.alias("b"), after.alias("f")) \
        .filter(F.col("date").isNotNull())
    t0, a0, t1, a1 = F.col("b.t"), F.col("b.a"), F.col("f.t"), F.col("f.a")
    aot = F.when(t0 == t1, a0).otherwise(a0 + (a1 - a0) * (F.col("t") - t0) / (t1 - t0))
    return x.select("tile", "row", "col", "date", aot.alias("aot"))


def impute_scene(cells: DataFrame) -> DataFrame:
    """Clip AOT and fill missing AOT and invalid zenith with per-scene means.

    ``cells``: tile, date, row, col, aot, sza.  Scene means come from one grouped
    aggregate per tile and date joined back (a small table).
    """
    aot_c = F.when(F.col("aot").isNull(), None).otherwise(
        F.least(F.greatest(F.col("aot"), F.lit(AOT_CLIP[0])), F.lit(AOT_CLIP[1])))
    sza_ok = (F.col("sza") > 0) & (F.col("sza") <= 90)
    c = cells.withColumn("aot", aot_c).withColumn("sza_valid", F.when(sza_ok, F.col("sza")))
    means = c.groupBy("tile", "date").agg(F.avg("aot").alias("aot_mean"), F.avg("sza_valid").alias("sza_mean"))
    j = c.join(means, ["tile", "date"], "left")
    return j.select(
        "tile", "date", "row", "col",
        F.coalesce("aot", "aot_mean").alias("aot"),
        F.coalesce("sza_valid", "sza_mean", F.lit(DEFAULT_ZENITH)).alias("sza"),
    )


def count_edges_at_or_below(x, edges: list[float]):
    arr = F.array(*[F.lit(e) for e in edges])
    return F.when(x.isNotNull(), F.size(F.filter(arr, lambda e: e <= x)))


def diffuse_fraction(atmos: DataFrame, lut: DataFrame) -> DataFrame:
    """Adds sza_bin, aot_bin and the diffuse fraction looked up in the 90 x 50 table."""
    a = atmos.withColumn("sza_bin", count_edges_at_or_below(F.col("sza"), SZA_EDGES)) \
             .withColumn("aot_bin", count_edges_at_or_below(F.col("aot"), AOT_EDGES))
    # The table has a fixed 90 x 50 size, so broadcasting it is bounded.
    table = F.broadcast(lut.dropDuplicates(["sza_bin", "aot_bin"]))
    return a.join(table, ["sza_bin", "aot_bin"], "left").withColumnRenamed("fraction", "diffuse_fraction")


def blue_sky(wsa, bsa, f):
    return wsa * f + bsa * (1 - f)
