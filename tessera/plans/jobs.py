"""Run planning: requests to jobs, done and land checks, latency gate, priors and date ranges.

A *job* is the set of requests equal in normalised tile, target date (UTC date of
the overpass), build and counter; it is represented by its smallest request_id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.tiles import cover
from tessera.sources.archive import existing_products, state_snapshots
from tessera.sources.tables import Tables

SPINUP_DAYS = 7           # coarse and fusion days before the target day
RAW_COARSE_DAYS = 23      # raw coarse days feeding the 17-day BRDF fit of the spin-up
GIVEUP_DAYS = 4           # a missing coarse day older than this is skipped, not waited for
JOB_KEYS = ["tile", "target_date", "build", "counter"]


def product_id(tile, target_date, build, counter):
    return F.format_string("FUSED_%s_%s_%s_%02d", tile, F.date_format(target_date, "yyyyMMdd"), build, counter)


def jobs(requests: DataFrame) -> DataFrame:
    """Distinct jobs with their smallest request and its fields."""
    r = requests.select(
        "request_id", F.upper(F.regexp_replace("tile", r"^\s+|\s+$", "")).alias("tile"), F.to_date("overpass_time").alias("target_date"),
        "build", "counter", "orbit", "scene", "overpass_time", "prior_granule", "metadata")
    first = F.min_by(F.struct("request_id", "orbit", "scene", "overpass_time", "prior_granule", "metadata"),
                     "request_id")
    j = r.groupBy(*JOB_KEYS).agg(first.alias("r"))
    return j.select(F.col("r.request_id").alias("request_id"), *JOB_KEYS, "r.orbit", "r.scene",
                    "r.overpass_time", "r.prior_granule", "r.metadata") \
        .withColumn("product_id", product_id(F.col("tile"), F.col("target_date"), F.col("build"), F.col("counter")))


def pending(requests: DataFrame, files: DataFrame) -> DataFrame:
    return jobs(requests).join(existing_products(files), "product_id", "left_anti")


def land_status(job_rows: DataFrame, tiles: DataFrame, fine_chunks: DataFrame) -> DataFrame:
    fine_tiles = fine_chunks.select("tile").distinct().withColumn("has_fine", F.lit(True))
    t = tiles.select("tile", "is_land", F.lit(True).alias("known"))
    j = job_rows.join(t, "tile", "left").join(fine_tiles, "tile", "left")
    status = (F.when(F.col("known").isNull(), "unknown_tile")
              .when(~F.coalesce(F.col("is_land"), F.lit(False)), "not_land")
              .when(F.col("has_fine").isNull(), "no_fine").otherwise("ok"))
    return j.withColumn("status", status)


def latency(job_rows: DataFrame, granules: DataFrame, tiles: DataFrame, as_of=None) -> DataFrame:
    """Per job: defer or ready from the coarse days d-7..d that have arrived by ``as_of``.

    Without ``as_of`` the latest arrival in the granule table is used.
    """
    raw = granules.filter(F.col("product") == "VNP09GA")
    if as_of is None:
        stamp = raw.agg(F.max("received_at").alias("as_of"))
    else:
        stamp = raw.sparkSession.range(1).select(F.lit(as_of).cast("timestamp_ntz").alias("as_of"))
    stamp = F.broadcast(stamp)
    arrived = raw.crossJoin(stamp).filter(F.col("received_at") <= F.col("as_of")) \
        .select(F.col("tile").alias("coarse_tile"), "date").distinct().withColumn("here", F.lit(True))
    days = job_rows.select("request_id", "tile", "target_date",
                           F.explode(F.sequence(F.date_sub("target_date", SPINUP_DAYS), F.col("target_date")))
                           .alias("date"))
    need = days.join(cover(tiles).select("tile", "coarse_tile"), "tile", "left")
    have = need.join(arrived, ["coarse_tile", "date"], "left")
    per_day = have.groupBy("request_id", "tile", "target_date", "date").agg(
        F.sum(F.when(F.col("coarse_tile").isNotNull() & F.col("here").isNull(), 1).otherwise(0)).alias("absent"))
    per_day = per_day.crossJoin(stamp).withColumn("age", F.datediff(F.to_date("as_of"), F.col("date")))
    missing = F.col("absent") > 0
    out = per_day.groupBy("request_id", "tile", "target_date").agg(
        F.sum(F.when(missing, 1).otherwise(0)).cast("int").alias("n_missing"),
        F.sum(F.when(missing & (F.col("age") > GIVEUP_DAYS), 1).otherwise(0)).cast("int").alias("n_skipped"),
        F.max(F.when(missing & (F.col("age") <= GIVEUP_DAYS), 1).otherwise(0)).alias("defer"))
    return out.select("request_id", "tile", "target_date",
                      F.when(F.col("defer") == 1, "defer").otherwise("ready").alias("status"),
                      "n_missing", "n_skipped")


def latest_earlier(job_rows: DataFrame, snaps: DataFrame) -> DataFrame:
    """(request_id, latest): each job's latest snapshot date strictly before its target date.

    Jobs and snapshots of a tile are interleaved in date order (snapshots after
    jobs on the same date) and the last snapshot date is carried forward.
    """
    events = job_rows.select("tile", F.col("target_date").alias("t"), F.lit(0).alias("kind"), "request_id",
                             F.lit(None).cast("date").alias("snap")) \
        .unionByName(snaps.select("tile", F.col("date").alias("t"), F.lit(1).alias("kind"),
                                  F.lit(None).cast("long").alias("request_id"), F.col("date").alias("snap")))
    w = Window.partitionBy("tile").orderBy("t", "kind").rowsBetween(Window.unboundedPreceding, -1)
    return events.withColumn("latest", F.last("snap", ignorenulls=True).over(w)) \
        .filter(F.col("kind") == 0).select("request_id", "latest")


def priors(job_rows: DataFrame, files: DataFrame, snapshots: DataFrame | None = None) -> DataFrame:
    """The prior of each job: the named one if complete and earlier, else the latest complete earlier one.

    The as-of lookup interleaves jobs and complete snapshots of a tile in date
    order (snapshots after jobs on the same date, so only strictly earlier ones
    count) and carries the last snapshot date forward with one window.  ``snapshots`` (tile, date) replace
    those of the archive's ``files``.
    """
    snaps = state_snapshots(files).filter("complete").select("tile", "date") if snapshots is None else snapshots
    given_date = F.try_to_date(F.regexp_extract("prior_granule", r"^FUSED_[^_]+_([0-9]{8})_", 1), "yyyyMMdd")
    j = job_rows.select("request_id", "tile", "target_date", given_date.alias("given_date"))
    j = j.join(snaps.withColumnRenamed("date", "given_date").withColumn("given_ok", F.lit(True)),
               ["tile", "given_date"], "left")
    latest = latest_earlier(j, snaps)
    out = j.join(latest, "request_id", "left")
    given = F.col("given_ok") & (F.col("given_date") < F.col("target_date"))
    source = F.when(given, "given").when(F.col("latest").isNotNull(), "latest").otherwise("default")
    prior_date = F.when(given, F.col("given_date")).otherwise(F.col("latest"))
    return out.select("request_id", "tile", "target_date", source.alias("source"), prior_date.alias("prior_date"))


def ranges(job_rows: DataFrame, files: DataFrame, prior_rows: DataFrame | None = None) -> DataFrame:
    """Input date ranges per job; ``prior_rows`` (request_id, prior_date) overrides the archive lookup."""
    p = (prior_rows if prior_rows is not None else priors(job_rows, files)).select("request_id", "prior_date")
    j = job_rows.select("request_id", "tile", "target_date").join(p, "request_id", "left")
    d = F.col("target_date")
    start = F.date_sub(d, SPINUP_DAYS)
    fusion_start = F.when(F.col("prior_date") >= start, F.date_add("prior_date", 1)).otherwise(start)
    return j.select("request_id", "tile", "target_date", start.alias("coarse_start"),
                    F.date_sub(d, RAW_COARSE_DAYS).alias("raw_start"), fusion_start.alias("fusion_start"),
                    d.alias("end_date"), "prior_date",
                    F.datediff(d, F.col("prior_date")).alias("prior_age_days"))


# ------------------------------------------------------------------ queries

def pending_work(spark: SparkSession, base_dir: str) -> DataFrame:
    """Jobs whose finished product is not yet in the archive."""
    t = Tables(spark, base_dir)
    return pending(t.run_requests, t.archive_files).select(
        "request_id", "tile", "target_date", "build", "counter", "product_id")


def land_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per job, whether its tile is a known land tile with fine coverage."""
    t = Tables(spark, base_dir)
    s = land_status(jobs(t.run_requests), t.utm_tiles, t.fine_chunks)
    return s.select("request_id", "tile", "target_date", "build", "counter", "status")


def latency_gate(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Per job, run or defer from which coarse days have arrived by ``as_of``."""
    t = Tables(spark, base_dir)
    return latency(jobs(t.run_requests), t.coarse_granules, t.utm_tiles, as_of)


def resolve_prior(spark: SparkSession, base_dir: str) -> DataFrame:
    """The saved fusion state that seeds each job."""
    t = Tables(spark, base_dir)
    return priors(jobs(t.run_requests), t.archive_files)


def request_ranges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Coarse, raw coarse and fusion input date ranges of each job."""
    t = Tables(spark, base_dir)
    return ranges(jobs(t.run_requests), t.archive_files)


def run_plan(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """One status per job: done, a land problem, defer or run; with its prior source."""
    t = Tables(spark, base_dir)
    j = jobs(t.run_requests)
    done = existing_products(t.archive_files).withColumn("done", F.lit(True))
    land = land_status(j, t.utm_tiles, t.fine_chunks).select("request_id", F.col("status").alias("land"))
    lat = latency(j, t.coarse_granules, t.utm_tiles, as_of).select("request_id", F.col("status").alias("lat"))
    pri = priors(j, t.archive_files).select("request_id", F.col("source").alias("prior_source"))
    x = j.join(done, "product_id", "left").join(land, "request_id", "left").join(lat, "request_id", "left") \
        .join(pri, "request_id", "left")
    status = (F.when(F.col("done").isNotNull(), "done").when(F.col("land") != "ok", F.col("land"))
              .when(F.col("lat") == "defer", "defer").otherwise("run"))
    return x.select("request_id", "product_id", "tile", "target_date", status.alias("status"), "prior_source")


STANDARD_OVERRIDES = {"PGEName": "FUSED", "ShortName": "FUSED", "LongName": "Fused NDVI and albedo",
                      "AncillaryInputPointer": "HLS,VIIRS"}
REMOVED_PRODUCT_KEYS = ["AncillaryNWP", "NWPSource"]


def metadata_of(job_rows: DataFrame) -> DataFrame:
    schema = "struct<StandardMetadata:map<string,string>,ProductMetadata:map<string,string>>"
    ok = F.try_parse_json("metadata").isNotNull()
    m = job_rows.select("product_id", F.when(ok, F.from_json("metadata", schema)).alias("m"))
    keys = list(STANDARD_OVERRIDES)
    std = F.map_concat(
        F.map_filter("m.StandardMetadata", lambda k, v: ~k.isin(keys)),
        F.create_map(*[F.lit(x) for kv in STANDARD_OVERRIDES.items() for x in kv]))
    prod = F.map_filter("m.ProductMetadata", lambda k, v: ~k.isin(REMOVED_PRODUCT_KEYS))
    return m.select("product_id", F.when(F.col("m.StandardMetadata").isNotNull(), std).alias("standard"),
                    prod.alias("product"))


def product_metadata(spark: SparkSession, base_dir: str) -> DataFrame:
    """Product metadata of each pending job, inherited from its scene and overridden."""
    t = Tables(spark, base_dir)
    return metadata_of(pending(t.run_requests, t.archive_files))
