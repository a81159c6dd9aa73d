"""Proportional stratified interleaving of rows into shards.

Rows are shuffled by a seeded hash and ranked within their source.  A row's fractional rank,
its rank over its source's rows, spreads every source evenly over the interval from 0 to 1; an
offset hashed from the source's name does the same for the rows of many small sources;
sorted by it and cut into equal runs, the rows give shards that all hold the corpus's mixture.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.corpus import bucket_count, sum_before
from tessera.sources.tables import materialized


def shard(docs: DataFrame, n_shards: int = 16, seed: int = 0,
          id_column: str = "doc_id", text_column: str = "text", source_column: str = "source") -> DataFrame:
    """Each row's ``shard`` and its place there, ``slot``, with ``size`` and ``text_crc32`` of its text.

    Shards differ by at most one row, and ``slot`` counts from 0 without gaps.  ``size`` is the
    text's UTF-8 bytes plus one.  A null text counts as empty, a null source as the source "";
    repeated rows are dealt each; rows without an id are dealt like others.  Fewer rows than
    shards leave shards empty; other columns are ignored.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = materialized(docs.select(
        F.col(id_column).alias("id"),
        F.coalesce(F.col(source_column).cast("string"), F.lit("")).alias("source"),
        (F.octet_length(text).cast("long") + 1).alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(F.col(id_column), F.lit(seed)).alias("mixed"),
        F.lit(1).alias("one"),
    ))
    per_source = rows.groupBy("source").agg(F.count("*").alias("source_rows"))
    n_rows = rows.count()
    buckets = F.lit(bucket_count(n_rows))
    order = ["mixed", "id", "text_crc32", "size"]

    offset = (F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(1 << 20)) + 0.5) / (1 << 20)
    ranked = sum_before(rows.withColumn("bucket", F.pmod("mixed", buckets)), ["source"], "bucket", order, "one", "rank")
    ranked = ranked.drop("bucket").join(per_source, "source").withColumn(
        "fraction", (F.col("rank") + offset) / F.col("source_rows"))
    placed = sum_before(
        ranked.withColumn("bucket", F.floor(F.col("fraction") * buckets)).withColumn("all", F.lit(0)),
        ["all"], "bucket", ["fraction", "source", *order], "one", "place")

    shard_index = F.expr(f"place * {n_shards} div {max(n_rows, 1)}")
    first_place = F.expr(f"(cast(shard as bigint) * {n_rows} + {n_shards - 1}) div {n_shards}")
    return (
        placed.withColumn("shard", shard_index.cast("int"))
        .select(F.col("id").alias(id_column), "size", "text_crc32", "shard", (F.col("place") - first_place).alias("slot"))
    )
