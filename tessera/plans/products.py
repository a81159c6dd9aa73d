"""Daily coarse and fine products on the fine tile grids, and the aligned fusion inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.matern import effective_sample_size
from tessera.functions.spectral import COMMON_BANDS, ndvi
from tessera.operators import regrid
from tessera.operators.kalman import RUN
from tessera.operators.masks import harmonize_fine, mask_fine
from tessera.operators.tiles import cover, source_tiles
from tessera.plans import coarse, jobs
from tessera.sources.tables import Tables, broadcast_if_few, materialized

# Narrowband-to-broadband albedo for blue, green, red, NIR, SWIR1, SWIR2 and the
# offset (Liang 2001, Landsat); fine albedo coefficients are a caller parameter.
DEFAULT_FINE_ALBEDO = {"c0": -0.0018, "blue": 0.356, "green": 0.0, "red": 0.130, "nir": 0.373,
                       "swir1": 0.085, "swir2": 0.072}
DEFAULT_VARIANCE = 1e-4
MIN_VARIANCE_DAYS = 8
COARSE_SIZE = {"NDVI": 490.0, "albedo": 980.0}
FINE_SIZE = 70.0
N_EFF = {v: effective_sample_size(int(round(s / FINE_SIZE))) for v, s in COARSE_SIZE.items()}


# ------------------------------------------------------------------ coarse side

def nrt_regridded(t: Tables) -> DataFrame:
    return regrid.regrid_nearest(coarse.nrt_product_cells(t), t.utm_tiles,
                                 regrid.segment_sources(t.coarse_granules))


def nrt_mosaic(t: Tables) -> DataFrame:
    return t.shared("nrt_mosaic", lambda: regrid.mosaic(nrt_regridded(t)))


def regrid_nearest(spark: SparkSession, base_dir: str) -> DataFrame:
    """The daily corrected coarse product on each fine tile's 490 m / 980 m grid, by nearest cell."""
    return nrt_regridded(Tables(spark, base_dir))


def mosaic(spark: SparkSession, base_dir: str) -> DataFrame:
    """One value per fine-grid coarse cell: the first valid source in sorted source-tile order."""
    return nrt_mosaic(Tables(spark, base_dir))


def densify_calendar(spark: SparkSession, base_dir: str, start_date=None, end_date=None) -> DataFrame:
    """One slot per calendar day for every mosaicked coarse cell; absent days are NULL."""
    return regrid.densify(nrt_mosaic(Tables(spark, base_dir)), start_date, end_date)


def standard_mosaic(t: Tables) -> DataFrame:
    return t.shared("standard_mosaic", lambda: regrid.mosaic(regrid.regrid_nearest(
        coarse.standard_product_cells(t), t.utm_tiles, regrid.segment_sources(t.coarse_granules))))


def coarse_standard_product(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily coarse NDVI and albedo on the fine tile grids from the already-corrected products."""
    m = standard_mosaic(Tables(spark, base_dir))
    return m.select("tile", "date", "variable", "row", "col", "value")


# -------------------------------------------------------------------- fine side

def composite(chunks: DataFrame) -> DataFrame:
    """Same-day mean of both fine sensors per cell and common band, with the number of valid sources."""
    h = harmonize_fine(mask_fine(chunks))
    long = h.select("tile", "date", "row", "col", F.inline(F.array(
        *[F.struct(F.lit(b).alias("band"), F.col(b).alias("value")) for b in COMMON_BANDS])))
    return long.groupBy("tile", "date", "row", "col", "band").agg(
        F.avg("value").alias("value"), F.count("value").cast("int").alias("n_sources"))


def sensor_composite(spark: SparkSession, base_dir: str) -> DataFrame:
    """Same-day composite of both fine sensors per tile, date, cell and band."""
    return composite(Tables(spark, base_dir).fine_chunks)


def fine_series(chunks: DataFrame, coefficients: dict | None = None) -> DataFrame:
    """Daily fine NDVI and albedo on the 70 m grid (tile, date, variable, row, col, value)."""
    c = coefficients or DEFAULT_FINE_ALBEDO
    comp = composite(chunks)
    wide = comp.groupBy("tile", "date", "row", "col").agg(
        *[F.max(F.when(F.col("band") == b, F.col("value"))).alias(b) for b in COMMON_BANDS])
    fine = regrid.to_fine_grid(wide)
    albedo = F.lit(c["c0"])
    for b in COMMON_BANDS:
        albedo = albedo + F.lit(c.get(b, 0.0)) * F.col(b)
    return fine.select("tile", "date", "row", "col", F.inline(F.array(
        F.struct(F.lit("NDVI").alias("variable"), ndvi(F.col("red"), F.col("nir")).alias("value")),
        F.struct(F.lit("albedo").alias("variable"), albedo.alias("value"))))) \
        .select("tile", "date", "variable", "row", "col", "value")


def fine_product(spark: SparkSession, base_dir: str, coefficients: dict | None = None) -> DataFrame:
    """Daily fine NDVI and albedo per tile on the 70 m grid."""
    return fine_series(Tables(spark, base_dir).fine_chunks, coefficients)


def regrid_average(spark: SparkSession, base_dir: str, cell_size: float = 70.0) -> DataFrame:
    """Fine-scene NDVI averaged into larger cells of the tile grid, weighted by overlap area."""
    t = Tables(spark, base_dir)
    h = harmonize_fine(mask_fine(t.fine_chunks))
    v = h.select("granule", "tile", "date", "row", "col", ndvi(F.col("red"), F.col("nir")).alias("value"))
    return regrid.overlap_average(v, 30.0, cell_size, ["granule", "tile", "date"], t.utm_tiles)


def calibrated(fine: DataFrame, coarse_values: DataFrame, min_pairs: int = 30) -> DataFrame:
    """Per tile, date and variable: regress coarse on block-averaged fine and apply the line to fine.

    Below ``min_pairs`` pairs, or with constant x, values stay unchanged (slope 1, intercept 0).
    """
    parts = []
    for variable, size in COARSE_SIZE.items():
        f = fine.filter(F.col("variable") == variable)
        x = regrid.overlap_average(f, FINE_SIZE, size, ["tile", "date", "variable"]).select(
            "tile", "date", "variable", "row", "col", F.col("value").alias("x"))
        parts.append(x)
    xs = parts[0].unionByName(parts[1])
    pairs = xs.join(coarse_values.select("tile", "date", "variable", "row", "col", F.col("value").alias("y")),
                    ["tile", "date", "variable", "row", "col"]).filter(F.col("y").isNotNull())
    fit = pairs.groupBy("tile", "date", "variable").agg(
        F.regr_slope("y", "x").alias("b"), F.regr_intercept("y", "x").alias("a"),
        F.count(F.lit(1)).cast("int").alias("n_pairs"), F.var_pop("x").alias("vx"))
    ok = (F.col("n_pairs") >= min_pairs) & (F.col("vx") > 0) & F.col("b").isNotNull()
    fit = fit.select("tile", "date", "variable", "n_pairs", F.when(ok, F.col("b")).otherwise(1.0).alias("slope"),
                     F.when(ok, F.col("a")).otherwise(0.0).alias("intercept"))
    # one row for each scene; joined by a shuffle, all cells of a scene would be sorted in one task
    j = fine.join(broadcast_if_few(materialized(fit)), ["tile", "date", "variable"], "left")
    return j.select("tile", "date", "variable", "row", "col",
                    (F.coalesce("intercept", F.lit(0.0)) + F.coalesce("slope", F.lit(1.0)) * F.col("value"))
                    .alias("value"),
                    F.coalesce("slope", F.lit(1.0)).alias("slope"), F.coalesce("intercept", F.lit(0.0)).alias("intercept"),
                    F.coalesce("n_pairs", F.lit(0)).alias("n_pairs"))


def calibrate_fine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fine values calibrated per scene against the mosaicked coarse product."""
    t = Tables(spark, base_dir)
    return calibrated(fine_series(t.fine_chunks), nrt_mosaic(t))


def granule_coverage_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per fine tile and day, which inputs are present."""
    t = Tables(spark, base_dir)
    fine = t.fine_chunks.select("tile", F.to_date("time").alias("date"), "sensor", "granule").distinct()
    cov = cover(t.utm_tiles).select("tile", "coarse_tile")
    fine_tiles = fine.select("tile").distinct()
    cov = cov.join(fine_tiles, "tile", "left_semi")
    n_cover = cov.groupBy("tile").agg(F.count(F.lit(1)).alias("n_cover"))
    g = t.coarse_granules.select(F.col("tile").alias("coarse_tile"), "date", "product").distinct()
    cg = cov.join(g, "coarse_tile").groupBy("tile", "date").agg(
        *[F.count_distinct(F.when(F.col("product") == p, F.col("coarse_tile"))).alias(p)
          for p in ("VNP09GA", "VNP43IA4", "VNP43MA3")])
    aer = coarse.atm.aerosol_at_overpass(t.aerosol_samples).filter(F.col("aot").isNotNull()) \
        .select(F.col("tile").alias("coarse_tile"), "date").distinct()
    ag = cov.join(aer, "coarse_tile").select("tile", "date").distinct().withColumn("aerosol", F.lit(True))
    span_dates = fine.select("tile", "date").unionByName(cg.select("tile", "date"))
    span = span_dates.groupBy("tile").agg(F.min("date").alias("s"), F.max("date").alias("e"))
    cal = span.join(fine_tiles, "tile", "left_semi").select("tile", F.explode(F.sequence("s", "e")).alias("date"))
    fc = fine.groupBy("tile", "date").agg(
        F.count_distinct(F.when(F.col("sensor") == "S30", F.col("granule"))).cast("int").alias("n_s30"),
        F.count_distinct(F.when(F.col("sensor") == "L30", F.col("granule"))).cast("int").alias("n_l30"))
    r = cal.join(fc, ["tile", "date"], "left").join(cg, ["tile", "date"], "left").join(n_cover, "tile", "left") \
        .join(ag, ["tile", "date"], "left")

    def full(p):
        return F.coalesce((F.col(p) == F.col("n_cover")) & (F.col("n_cover") > 0), F.lit(False))

    return r.select("tile", "date", F.coalesce("n_s30", F.lit(0)).alias("n_s30"),
                    F.coalesce("n_l30", F.lit(0)).alias("n_l30"), full("VNP09GA").alias("coarse_09ga"),
                    full("VNP43IA4").alias("coarse_ia4"), full("VNP43MA3").alias("coarse_ma3"),
                    F.coalesce("aerosol", F.lit(False)).alias("aerosol"))


# ---------------------------------------------------------------- fusion inputs

def pending_jobs(t: Tables) -> DataFrame:
    return t.shared("pending_jobs", lambda: jobs.pending(t.run_requests, t.archive_files))


def imagery_of(t: Tables, ranges: DataFrame) -> Tables:
    """The tables with only the imagery that jobs with these tiles and date ranges can use.

    Joined before decoding, so the work follows the jobs and not the archive.
    """
    days = materialized(ranges.select("tile", F.explode(F.sequence("raw_start", "end_date")).alias("date")).distinct())
    coarse_days = materialized(days.join(source_tiles(t.utm_tiles), "tile").select(
        F.col("coarse_tile").alias("tile"), "date").distinct())
    fine = t.fine_chunks.withColumn("date", F.to_date("time"))
    return t.replacing(
        coarse_granules=t.coarse_granules.join(broadcast_if_few(coarse_days), ["tile", "date"], "left_semi"),
        fine_chunks=fine.join(broadcast_if_few(days), ["tile", "date"], "left_semi").drop("date"))


def with_prior_key(rows: DataFrame) -> DataFrame:
    """Add ``prior``, the text of ``prior_date`` or an empty one, which tells runs of one tile and day apart."""
    return rows.withColumn("prior", F.coalesce(F.col("prior_date").cast("string"), F.lit("")))


def job_days(t: Tables, job_rows: DataFrame | None = None, ranges: DataFrame | None = None) -> DataFrame:
    """(tile, target_date, prior, date) for every pending job's fusion days."""
    j = job_rows if job_rows is not None else pending_jobs(t)
    r = ranges if ranges is not None else jobs.ranges(j, t.archive_files)
    return with_prior_key(r).select(*RUN, F.explode(F.sequence("fusion_start", "end_date")).alias("date")).distinct()


def aligned_inputs(t: Tables, calibrate: bool = False, job_rows: DataFrame | None = None,
                   ranges: DataFrame | None = None, coarse_values: DataFrame | None = None) -> DataFrame:
    """Screened coarse and fine inputs of each run and variable over its fusion days.

    Coarse values are those of :func:`nrt_mosaic` unless given.
    Exact zeros become missing; a day without any valid coarse value keeps no fine rows.
    """
    days = job_days(t, job_rows, ranges)
    m = (nrt_mosaic(t) if coarse_values is None else coarse_values).select("tile", "date", "variable", "row", "col", "value")
    fine = t.shared("fine_series", lambda: fine_series(t.fine_chunks))
    if calibrate:
        fine = calibrated(fine, m).select("tile", "date", "variable", "row", "col", "value")
    clean = F.when(F.col("value") != 0, F.col("value"))
    c = days.join(m, ["tile", "date"]).withColumn("value", clean).filter(F.col("value").isNotNull()) \
        .withColumn("source", F.lit("coarse"))
    ok_days = c.select(*RUN, "variable", "date").distinct()
    f = days.join(fine, ["tile", "date"]).withColumn("value", clean).filter(F.col("value").isNotNull()) \
        .join(ok_days, [*RUN, "variable", "date"], "left_semi").withColumn("source", F.lit("fine"))
    cols = [*RUN, "variable", "source", "date", "row", "col", "value"]
    return c.select(*cols).unionByName(f.select(*cols))


def fusion_inputs(spark: SparkSession, base_dir: str, calibrate: bool = False) -> DataFrame:
    """Aligned coarse and fine fusion inputs of every pending job and variable."""
    t = Tables(spark, base_dir)
    j = pending_jobs(t)
    ranges = jobs.ranges(j, t.archive_files)
    # jobs of one tile and day whose priors differ share the days that both use
    return aligned_inputs(imagery_of(t, ranges), calibrate, j, ranges).drop("prior").distinct()


def variances(t: Tables, job_rows: DataFrame | None = None, coarse_values: DataFrame | None = None,
              days: DataFrame | None = None) -> DataFrame:
    """Per job, variable and coarse cell: n_eff-scaled variance of consecutive-day differences.

    ``days`` (tile, target_date, date) replaces the spin-up days of the jobs, ``coarse_values`` the mosaic.
    """
    if days is None:
        j = job_rows if job_rows is not None else pending_jobs(t)
        days = j.select("tile", "target_date").distinct().select(
            "tile", "target_date",
            F.explode(F.sequence(F.date_sub("target_date", jobs.SPINUP_DAYS), F.col("target_date"))).alias("date"))
    m = (nrt_mosaic(t) if coarse_values is None else coarse_values).select("tile", "date", "variable", "row", "col", "value")
    x = days.join(m, ["tile", "date"])
    w = Window.partitionBy("tile", "target_date", "variable", "row", "col").orderBy("date")
    prev_v, prev_d = F.lag("value").over(w), F.lag("date").over(w)
    x = x.select("*", prev_v.alias("pv"), prev_d.alias("pd"))
    diff = F.when((F.datediff("date", "pd") == 1) & F.col("value").isNotNull() & F.col("pv").isNotNull(),
                  F.col("value") - F.col("pv"))
    g = x.groupBy("tile", "target_date", "variable", "row", "col").agg(
        F.count("value").cast("int").alias("n_obs"), F.count(diff).alias("n_diff"), F.var_samp(diff).alias("vs"))
    n_eff = F.when(F.col("variable") == "NDVI", N_EFF["NDVI"]).otherwise(N_EFF["albedo"])
    ok = (F.col("n_obs") >= MIN_VARIANCE_DAYS) & (F.col("n_diff") >= 2) & F.col("vs").isNotNull()
    return g.select("tile", "target_date", "variable", "row", "col", "n_obs",
                    F.when(ok, n_eff * F.col("vs")).otherwise(DEFAULT_VARIANCE).alias("variance"))


def innovation_variance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per pending job, variable and coarse cell, the day-to-day variance over the spin-up."""
    t = Tables(spark, base_dir)
    j = pending_jobs(t)
    return variances(imagery_of(t, jobs.ranges(j, t.archive_files)), j)


def n_eff_column(a, length, smoothness: float = 1.5):
    """a⁴ / Σ Matérn over an a x a block, computed from exploded lags (for a parameter table)."""
    lags = F.sequence(1 - a, a - 1)
    pairs = F.flatten(F.transform(lags, lambda dx: F.transform(lags, lambda dy: F.struct(dx.alias("dx"),
                                                                                       dy.alias("dy")))))
    k = (2 * smoothness) ** 0.5

    def term(p):
        d = F.sqrt(F.pow(p["dx"], 2) + F.pow(p["dy"], 2)) * k / length
        corr = (1 + d) * F.exp(-d) if smoothness == 1.5 else F.exp(-d)
        return (a - F.abs(p["dx"])) * (a - F.abs(p["dy"])) * corr

    total = F.aggregate(pairs, F.lit(0.0), lambda acc, p: acc + term(p))
    return F.pow(a.cast("double"), 4) / total


def effective_sample_size(spark: SparkSession, base_dir: str, length: float = 2.0,
                          smoothness: float = 1.5) -> DataFrame:
    """Effective sample size of each innovation-variance row's coarse block (a = coarse / fine cells).

    Computed once per distinct block size and joined back, so the lag sum is
    not repeated per row.
    """
    v = innovation_variance(spark, base_dir)
    a = F.round(F.when(F.col("variable") == "NDVI", COARSE_SIZE["NDVI"]).otherwise(COARSE_SIZE["albedo"])
                / FINE_SIZE).cast("int")
    v = v.withColumn("a", a)
    sizes = v.select("a").distinct().withColumn("n_eff", n_eff_column(F.col("a"), F.lit(length), smoothness))
    return v.join(F.broadcast(sizes), "a").select("tile", "target_date", "variable", "row", "col", "a", "n_eff")
