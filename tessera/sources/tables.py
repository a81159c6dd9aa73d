"""Read stored tables with their declared schemas."""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.schemas import TABLES
from tessera.session import configure

BROADCAST_ROWS = 1_000_000  # under 100 MB of short keys


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``base_dir`` with its declared schema."""
    configure(spark)
    return spark.read.schema(TABLES[name]).parquet(table_path(base_dir, name))


def stream_path(base_dir: str, pattern: str) -> str:
    """The source of a stream over the tables of ``base_dir`` whose names match ``pattern``.

    A table is one Parquet file or a folder of them.  Spark lists both when the path is a pattern; a plain
    path to a single file is refused, and a file name filter on ``base_dir`` passes over folders.
    """
    return os.path.join(base_dir, f"{{{pattern}}}.parquet")


class Tables:
    """Lazy access to the tables of one folder: ``Tables(spark, d).fine_chunks``.

    It also memoises intermediates that several branches of one job share
    (:meth:`shared`), so they are computed once per job run.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir
        self._shared: dict = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return read_table(self.spark, self.base_dir, name)
        raise AttributeError(name)

    def replacing(self, **tables: DataFrame) -> Tables:
        """The same folder with other rows for the named tables, sharing no intermediates."""
        other = Tables(self.spark, self.base_dir)
        vars(other).update(tables)
        return other

    def shared(self, name: str, build, materialize: bool = True) -> DataFrame:
        """The intermediate ``name``, built once; large shared ones are materialised."""
        if name not in self._shared:
            df = build()
            self._shared[name] = materialized(df) if materialize else df
        return self._shared[name]


def broadcast_if_few(keys: DataFrame) -> DataFrame:
    """``keys``, to be broadcast in a join if a count finds at most ``BROADCAST_ROWS`` of them.

    For rows of a few short columns.  Beyond that number Spark joins by shuffling.
    """
    few = keys.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS
    return F.broadcast(keys) if few else keys


def partitions_for(rows: DataFrame, amount, per_task: int) -> int:
    """How many partitions give each task about ``per_task`` of the summed ``amount``, and each core a task at least.

    Spark keeps a number that is given, while it merges partitions of few bytes however much work they hold.
    """
    total = rows.agg(F.sum(amount).cast("long")).first()[0] or 0
    return max(rows.sparkSession.sparkContext.defaultParallelism, -(-total // per_task))


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The rows stored at ``path``, on any file system Spark reads; none before the first write."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def materialized(df: DataFrame) -> DataFrame:
    """Cut the lineage of an intermediate read by several branches.

    With a checkpoint folder set on the session (``spark.checkpoint.dir``, a
    shared folder on a cluster) the rows are written there with ``checkpoint``,
    which survives executor loss.  Without one, the rows are persisted to memory
    and disk; lost blocks are then recomputed from lineage.
    """
    from pyspark import StorageLevel

    from tessera.session import checkpoint_dir

    if checkpoint_dir(df.sparkSession):
        return df.checkpoint(eager=True)
    return df.persist(StorageLevel.MEMORY_AND_DISK)
