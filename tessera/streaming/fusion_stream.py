"""Advance each tile's fusion state one run at a time as requests arrive.

Requests are read as a stream; imagery tables are read at batch time, so rows
that arrive later are seen by later runs.  Within a micro-batch, the runnable
jobs of each tile are taken in target-date order: generation g holds every
tile's g-th job, and each generation is one distributed fusion over all tiles.
A job's prior is the latest state saved for its tile before its target date
(means and SDs only), so results equal chaining the product job by job, and
fusion days start the day after the prior: data dated on or before a state's
date is never assimilated again.

Products (by product id) and states (by tile and date) are written with dynamic
partition overwrite, so a replayed batch rewrites the same partitions and a
restarted query resumes from the last saved state.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.kalman import RUN
from tessera.plans import fusion, jobs, products
from tessera.schemas import RUN_REQUESTS
from tessera.session import configure, scratch_folder
from tessera.sources.archive import existing_products
from tessera.sources.tables import Tables, materialized, read_or_empty, stream_path

STATE_SCHEMA = "tile string, variable string, date date, kind string, row int, col int, mean double, sd double"
PRODUCT_SCHEMA = ("product_id string, tile string, date date, row int, col int, ndvi float, ndvi_uq float, albedo float, "
                  "albedo_uq float")


def run_chained(t: Tables, requests: DataFrame, work_dir: str, as_of=None) -> None:
    """Run the runnable jobs of ``requests`` in per-tile date order, chaining saved states.

    A job's prior date is known before any job runs: the latest of the tile's
    saved states and of its earlier jobs in this batch.  So every job's window
    groups (observations, variances, fusion days) are built and materialised
    once; each date generation only adds the prior rows of the state saved by
    the previous generation and runs the window filter.
    """
    spark = t.spark
    state_dir, product_dir = os.path.join(work_dir, "state"), os.path.join(work_dir, "products")
    j = jobs.jobs(requests).join(existing_products(t.archive_files), "product_id", "left_anti")
    land = jobs.land_status(j, t.utm_tiles, t.fine_chunks).filter(F.col("status") == "ok").select("request_id")
    ready = jobs.latency(j, t.coarse_granules, t.utm_tiles, as_of).filter(F.col("status") == "ready") \
        .select("request_id")
    j = j.join(land, "request_id", "left_semi").join(ready, "request_id", "left_semi")
    ranked = materialized(j.withColumn("generation", F.row_number().over(
        Window.partitionBy("tile").orderBy("target_date", "build", "counter", "request_id"))))
    saved = read_or_empty(spark, state_dir, STATE_SCHEMA).select("tile", "date").distinct()
    planned = ranked.select("tile", F.col("target_date").alias("date")).distinct()
    pri = ranked.select("request_id", "tile", "target_date").join(
        jobs.latest_earlier(ranked, saved.unionByName(planned).distinct()), "request_id", "left") \
        .withColumnRenamed("latest", "prior_date")
    groups_all = materialized(fusion.window_groups(t, ranked.drop("generation"), prior_rows=pri))
    last = ranked.agg(F.max("generation")).first()[0] or 0
    for g in range(1, last + 1):
        jg = ranked.filter(F.col("generation") == g).drop("generation")
        keys = jg.select("tile", "target_date").distinct()
        groups = groups_all.join(keys, ["tile", "target_date"], "left_semi")
        state = read_or_empty(spark, state_dir, STATE_SCHEMA)
        pri_g = pri.join(jg.select("request_id"), "request_id", "left_semi")
        s = fusion.stitched(fusion.filtered(fusion.with_priors(groups, pri_g, state))).cache()
        ids = products.with_prior_key(pri_g.join(jg.select("request_id", "product_id"), "request_id")).select(*RUN, "product_id")
        prod = fusion.product_layers(s, ids)
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
        prod.repartition("product_id").write.mode("overwrite").partitionBy("product_id").parquet(product_dir)
        fusion.write_state(fusion.snapshot_rows(s), state_dir)
        s.unpersist()


def start(spark: SparkSession, base_dir: str, work_dir: str, request_tables: str = "run_requests*",
          files_per_trigger: int | None = None, as_of=None):
    """Start the stream over the tables whose names match ``request_tables``; imagery and archive tables are read from ``base_dir`` per batch."""
    configure(spark)
    reader = spark.readStream.schema(RUN_REQUESTS)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    stream = reader.parquet(stream_path(base_dir, request_tables))

    def batch(df: DataFrame, batch_id: int) -> None:
        run_chained(Tables(spark, base_dir), df, work_dir, as_of)

    return stream.writeStream.foreachBatch(batch).option(
        "checkpointLocation", os.path.join(work_dir, "checkpoint")).trigger(availableNow=True).start()


def stream_fusion(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run the request stream to completion and return the chained products."""
    work_dir = work_dir or scratch_folder(spark, "stream-fusion")
    start(spark, base_dir, work_dir, request_tables="run_requests").awaitTermination()
    return read_or_empty(spark, os.path.join(work_dir, "products"), PRODUCT_SCHEMA).select(
        "product_id", "tile", "date", "row", "col", "ndvi", "ndvi_uq", "albedo", "albedo_uq")
