"""Helpers the corpus operators share: reading, one row per id, order sums over skewed groups."""

from __future__ import annotations

from collections.abc import Callable, Hashable
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.session import configure
from tessera.sources.tables import materialized, table_path

ROWS_PER_BUCKET = 5_000

_held: dict[Hashable, Any] = {}


def held(key: Hashable, build: Callable[[], Any]) -> Any:
    """What ``build`` gives, kept in this Python process from task to task until another key is asked for.

    Spark reuses Python workers from stage to stage, so each holds one model's table at most.
    """
    if key not in _held:
        release()
        _held[key] = build()
    return _held[key]


def release() -> None:
    """Drop what earlier tasks left in this process; called by tasks that need the memory for themselves."""
    _held.clear()
    pa.default_memory_pool().release_unused()  # Arrow keeps what earlier tasks freed


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` of a folder, with the columns it has."""
    return configure(spark).read.parquet(table_path(folder, name))


def one_row_per_id(rows: DataFrame, id_column: str, *columns: str) -> DataFrame:
    """``id_column`` and ``columns`` with each id once.

    Rows without an id are left out, as no result could name them.  Of rows that repeat an
    id, the smallest stays; that costs a shuffle of the values, which is only paid if a look
    at the id column alone finds repeated ids.
    """
    rows = rows.where(F.col(id_column).isNotNull()).select(id_column, *columns)
    if rows.groupBy(id_column).count().where("count > 1").isEmpty():
        return rows
    order = Window.partitionBy(id_column).orderBy(*columns)
    return rows.withColumn("_nth", F.row_number().over(order)).where("_nth = 1").drop("_nth")


def free_name(rows: DataFrame, name: str) -> str:
    """``name``, or that behind underscores if ``rows`` have such a column."""
    taken = {column.lower() for column in rows.columns}
    while name in taken:
        name = f"_{name}"
    return name


def with_row_numbers(rows: DataFrame, id_column: str, text_column: str, name: str = "row") -> DataFrame:
    """Add ``name``, a whole number for each row that orders rows as their ids do.

    It is the id itself unless ids are missing or repeated.  Then the rows are sorted by id,
    those without one last, and stored with their numbers, as a later pass might count differently.
    """
    key = F.col(id_column).cast("long")
    if rows.groupBy(key.alias("key")).count().where("count > 1 or key is null").isEmpty():
        return rows.withColumn(name, key)
    # the last column spreads copies of a row over many tasks
    ordered = rows.orderBy(key.asc_nulls_last(), F.xxhash64(text_column), F.rand(0))
    return materialized(ordered.withColumn(name, F.monotonically_increasing_id()))


def bucket_count(n_rows: int) -> int:
    """Buckets for :func:`sum_before`, so that none holds many rows at any input size."""
    return max(1, -(-n_rows // ROWS_PER_BUCKET))


def sum_before(rows: DataFrame, group: list[str], bucket: str, order: list[str], value: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows of the same group that come earlier.

    Rows are ordered by ``bucket``, then by ``order``.  Only the buckets' totals are summed
    group by group; rows are summed within their bucket, so that a group holding a large share
    of all rows is spread over many tasks.  ``group`` and ``bucket`` must not be null.
    """
    keys = [*group, bucket]
    totals = rows.groupBy(*keys).agg(F.sum(value).alias("_total"))
    over_buckets = Window.partitionBy(*group).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(*keys, F.coalesce(F.sum("_total").over(over_buckets), F.lit(0)).alias("_start"))
    in_bucket = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        rows.join(starts, keys)
        .withColumn(name, F.col("_start") + F.coalesce(F.sum(value).over(in_bucket), F.lit(0)))
        .drop("_start")
    )
