"""The settings that imagery jobs rely on."""
from pyspark.sql import functions as F

from tessera.session import configure


def test_large_shuffles_use_more_partitions_than_the_session_names(spark):
    named = int(spark.conf.get("spark.sql.shuffle.partitions"))
    configure(spark)
    keys = lambda n: spark.range(n).select(F.sha2(F.col("id").cast("string"), 256).alias("key")).distinct()
    assert keys(100).rdd.getNumPartitions() <= named < keys(1_500_000).rdd.getNumPartitions()
