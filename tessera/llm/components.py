"""Connected components of a graph of links, without gathering any part of it in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.sources.tables import materialized


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component``, the smallest id it is connected to, for each id in ``links`` (``a``, ``b``).

    Large-star and small-star steps alternate until nothing changes: each id hands its
    neighbours its smallest neighbour, first to the larger ones, then to the smaller ones.  The
    number of rounds grows with the logarithm of the graph's size.  Self-links, repeated links
    and null ends are ignored.
    """
    edges = materialized(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        larger = larger.where("a <> b").distinct()
        smallest = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = materialized(smaller.where("a <> b").union(smallest.select("a", F.col("m").alias("b"))).distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct())
