"""Archive audits: files against their XML manifests, finished products and saved states."""

from __future__ import annotations

import sys
import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import LongType

from pyspark import cloudpickle

# Python UDFs of this module are shipped by value, so executors need no install of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MANIFEST_SCHEMA = ("struct<GranuleURMetaData:struct<DataFiles:struct<DataFileContainer:"
                   "struct<DistributedFileName:string,FileSize:string,ChecksumType:string,Checksum:string>>>>")
PRODUCT_LAYERS = ["NDVI", "NDVI_UQ", "albedo", "albedo_UQ"]
STATE_KINDS = ["", "_UQ", "_bias", "_bias_UQ"]
STATE_VARIABLES = ["NDVI", "albedo"]
PRODUCT_FILE = r"^products/(FUSED_[^/]+)/(FUSED_[^/]+)_(NDVI|NDVI_UQ|albedo|albedo_UQ)\.tif$"
PRODUCT_NAME = r"^FUSED_([^_]+)_([0-9]{8})_([^_]+)_([0-9]+)$"
STATE_FILE = r"^state/([^/]+)/(NDVI|albedo)(|_UQ|_bias|_bias_UQ)_([0-9]{4}-[0-9]{2}-[0-9]{2})_([^_/]+)_([0-9]+)m\.tif$"

_REV8 = np.array([int(f"{i:08b}"[::-1], 2) for i in range(256)], dtype=np.uint8)


def _bitrev32(x: int) -> int:
    return int(f"{x:032b}"[::-1], 2)


def posix_cksum(data: bytes) -> int:
    """POSIX ``cksum`` CRC: CRC-32 (poly 0x04C11DB7, MSB first) of the bytes and their length, complemented.

    Computed with zlib's reflected CRC over bit-reversed bytes, so the inner loop
    runs in C rather than per byte in Python.
    """
    n = len(data)
    tail = bytearray()
    while n:
        tail.append(n & 0xFF)
        n >>= 8
    buf = np.frombuffer(bytes(data) + bytes(tail), dtype=np.uint8)
    rev = _REV8[buf].tobytes()
    reflected = zlib.crc32(rev, 0xFFFFFFFF) ^ 0xFFFFFFFF
    return (~_bitrev32(reflected)) & 0xFFFFFFFF


@pandas_udf(LongType())
def cksum_udf(content: pd.Series) -> pd.Series:
    return content.map(lambda b: None if b is None else posix_cksum(b)).astype("Int64")


def audit(manifests: DataFrame, files: DataFrame) -> DataFrame:
    """Status of each manifest's file: ok, missing, incomplete, oversized, corrupt or bad_manifest.

    Checksums are computed map-side for source files and only the small
    (path, length, digests) projection is joined, so file contents never move.
    """
    m = manifests.select(
        F.regexp_replace("path", r"\.xml$", "").alias("file_path"),
        F.from_xml("xml", MANIFEST_SCHEMA, {"mode": "PERMISSIVE"}).alias("x"))
    c = F.col("x.GranuleURMetaData.DataFiles.DataFileContainer")
    m = m.select("file_path", F.trim(c["FileSize"]).alias("size_text"),
                 F.trim(c["ChecksumType"]).alias("checksum_type"), F.trim(c["Checksum"]).alias("checksum"),
                 F.col("x").isNull().alias("malformed"))
    m = m.withColumn("expected_size", F.when(F.col("size_text").rlike(r"^[0-9]+$"), F.col("size_text").cast("long")))
    digests = files.select(
        F.col("path").alias("file_path"), F.col("length").alias("actual_size"),
        F.md5("content").alias("md5"), cksum_udf("content").alias("cksum"))
    j = m.join(digests, "file_path", "left")
    expected = F.lower(F.col("checksum"))
    actual = F.when(F.upper("checksum_type") == "MD5", F.col("md5")) \
        .when(F.upper("checksum_type") == "CKSUM", F.col("cksum").cast("string"))
    status = (F.when(F.col("malformed") | F.col("expected_size").isNull(), "bad_manifest")
              .when(F.col("actual_size").isNull(), "missing")
              .when(F.col("actual_size") < F.col("expected_size"), "incomplete")
              .when(F.col("actual_size") > F.col("expected_size"), "oversized")
              .when(F.coalesce(actual == expected, F.lit(False)), "ok")
              .otherwise("corrupt"))
    return j.select("file_path", "checksum_type", "expected_size", "actual_size", status.alias("status"))


def product_files(files: DataFrame) -> DataFrame:
    """(product_id, layer) of finished product layer files under products/<id>/<id>_<layer>.tif."""
    x = files.select("path").filter(F.col("path").rlike(PRODUCT_FILE))
    g = lambda i: F.regexp_extract("path", PRODUCT_FILE, i)
    return x.select(g(1).alias("product_id"), g(2).alias("inner_id"), g(3).alias("layer")) \
        .filter(F.col("product_id") == F.col("inner_id")).select("product_id", "layer")


def existing_products(files: DataFrame) -> DataFrame:
    """Product ids with all four layer files present."""
    return product_files(files).groupBy("product_id").agg(F.countDistinct("layer").alias("n")) \
        .filter(F.col("n") == len(PRODUCT_LAYERS)).select("product_id")


def product_runs(files: DataFrame) -> DataFrame:
    """Latest product name per tile and build from the product folders."""
    folder = F.split("path", "/").getItem(1)
    x = files.filter(F.col("path").startswith("products/")).select(folder.alias("name")) \
        .filter(F.col("name").rlike(PRODUCT_NAME)).distinct()
    g = lambda i: F.regexp_extract("name", PRODUCT_NAME, i)
    x = x.select("name", g(1).alias("tile"), F.try_to_date(g(2), "yyyyMMdd").alias("date"), g(3).alias("build"),
                 g(4).cast("int").alias("counter")).filter(F.col("date").isNotNull())
    return x.groupBy("tile", "build").agg(
        F.max_by(F.struct("name", "date", "counter"), "name").alias("l"), F.count(F.lit(1)).alias("n_runs")
    ).select("tile", "build", F.col("l.name").alias("latest"), F.col("l.date").alias("date"),
             F.col("l.counter").alias("counter"), F.col("n_runs").cast("int").alias("n_runs"))


def state_snapshots(files: DataFrame) -> DataFrame:
    """Saved fusion states per tile and date with a ``complete`` flag (all eight layers present)."""
    x = files.select("path").filter(F.col("path").rlike(STATE_FILE))
    g = lambda i: F.regexp_extract("path", STATE_FILE, i)
    x = x.select(g(1).alias("tile"), g(2).alias("variable"), g(3).alias("kind"),
                 F.try_to_date(g(4)).alias("date"), g(5).alias("tile_in_name")) \
        .filter((F.col("tile") == F.col("tile_in_name")) & F.col("date").isNotNull())
    return x.groupBy("tile", "date").agg(
        F.countDistinct("variable", "kind").alias("n_layers")
    ).withColumn("complete", F.col("n_layers") == len(STATE_KINDS) * len(STATE_VARIABLES))
