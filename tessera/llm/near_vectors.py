"""Embeddings with a cosine above a threshold, by product quantisation.

A bounded sample gives centroids of coarse lists and, for what is left after taking a vector's
centroid away, codebooks of eight subspaces.  Every vector lies in the list of its nearest
centroid as eight one-byte codes.  As a query it visits every list whose border is nearer than half
the way to a neighbour is likely to lead towards it: of two neighbours in different lists, one is at
most half that way from the border.  Distances to the codes are sums of table look-ups, and what comes
near enough is compared exactly, in double precision.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.components import components
from tessera.llm.corpus import one_row_per_id
from tessera.sources.tables import materialized

LIST_ROWS = 1000
TILE_ROWS, BLOCK_ROWS = 2048, 2048
SUBSPACES, CODES = 8, 256
DEVIATIONS = 3.0  # of a neighbour's place along one direction, in the choice of lists


def k_means(points: np.ndarray, k: int, rounds: int = 8, seed: int = 0) -> np.ndarray:
    rng = np.random.default_rng(seed)
    centres = points[rng.choice(len(points), min(k, len(points)), replace=False)].copy()
    for _ in range(rounds):
        nearest = squared(points, centres).argmin(axis=1)
        counts = np.bincount(nearest, minlength=len(centres))
        sums = np.stack([np.bincount(nearest, column, len(centres)) for column in points.T], axis=1)
        centres[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return centres


def squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances of all rows of ``a`` to all rows of ``b``."""
    return np.maximum((a ** 2).sum(1)[:, None] - 2 * a @ b.T + (b ** 2).sum(1), 0)


def unit_rows(column: pa.Array, width: int) -> np.ndarray:
    """Vectors of norm one, in double precision; shorter ones end in zeros."""
    values = np.zeros((len(column), width))
    values[np.arange(width) < column.value_lengths().to_numpy()[:, None]] = column.flatten()
    return values / np.linalg.norm(values, axis=1, keepdims=True)


class Quantiser:
    def __init__(self, sample: np.ndarray, n_lists: int, least: float):
        self.width = sample.shape[1]
        self.radius = math.sqrt(2 - 2 * least)
        self.centres = k_means(sample, n_lists)
        rest = sample - self.centres[squared(sample, self.centres).argmin(axis=1)]
        # vectors that vary in few directions have neighbours further along each
        variances = np.linalg.eigvalsh(np.atleast_2d(np.cov(rest.T))) if len(rest) > 1 else np.ones(1)
        directions = max(1.0, variances.sum() ** 2 / max((variances ** 2).sum(), 1e-300))
        self.reach = self.radius / 2 * min(1.0, DEVIATIONS / math.sqrt(directions))
        self.parts = np.array_split(np.arange(self.width), min(SUBSPACES, self.width))
        self.books = [k_means(rest[:, part], CODES) for part in self.parts]
        self.between = np.sqrt(squared(self.centres, self.centres))

    def lists(self, vectors: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Each vector's own list and the lists it visits."""
        distances = squared(vectors, self.centres)
        own = distances.argmin(axis=1)
        nearest = distances[np.arange(len(own)), own]
        border = (distances - nearest[:, None]) / np.maximum(2 * self.between[own], 1e-12)
        border[np.arange(len(own)), own] = 0
        return own, [np.flatnonzero(row) for row in border <= self.reach]

    def candidates(self, queries: np.ndarray, members: np.ndarray, which: int) -> tuple[np.ndarray, np.ndarray]:
        """Places in both of all pairs that may be near enough."""
        queries, members = queries - self.centres[which], members - self.centres[which]
        near = np.zeros((len(queries), len(members)), np.float32)
        lost = np.zeros(len(members))
        for part, book in zip(self.parts, self.books):
            distances = squared(members[:, part], book)
            codes = distances.argmin(axis=1)
            lost += distances[np.arange(len(codes)), codes]
            near += squared(queries[:, part], book).astype(np.float32)[:, codes]
        slack = 2 * self.radius * np.sqrt(lost) + 1e-5  # the most that a code's error can add
        return np.nonzero(near - lost <= self.radius ** 2 + slack)


def connected(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each id of the links (a, b) and the smallest id they connect it to."""
    ids, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = ends[:len(a)], ends[len(a):]
    label = np.arange(len(ids))
    while True:
        least = np.minimum(label[left], label[right])
        after = label.copy()
        np.minimum.at(after, left, least)
        np.minimum.at(after, right, least)
        after = after[after]
        if (after == label).all():
            return ids, ids[label]
        label = after


def near_vectors(vectors: DataFrame, least: float = 0.9, sample_rows: int = 20_000,
                 id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """``n_links``, ``component_id`` and ``kept`` of every vector.

    Vectors link when their cosine is at least ``least``; ``n_links`` counts the others linked
    directly, the component is the smallest id that links reach, and one vector of each is
    ``kept``.  Vectors that are null, zero, or hold null or non-finite values link with nothing, and
    vectors of different lengths don't link with each other.  The sample of at most
    ``sample_rows`` only places lists and codebooks; every vector is listed and looked up.  Ids are
    integers; rows without one are left out and a repeated id counts once.
    """
    rows = one_row_per_id(vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("v")), "id", "v")
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    sound = rows.where(finite & F.exists("v", lambda x: x != 0))
    # equal vectors are one, with a weight
    distinct = materialized(sound.groupBy("v").agg(F.min("id").alias("id"), F.count("*").alias("weight")))
    width, n_rows = distinct.agg(F.max(F.size("v")), F.count("*")).first()
    if not n_rows:
        return rows.select(F.col("id").alias(id_column), F.lit(0).cast("long").alias("n_links"),
                           F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    sample = distinct.orderBy(F.xxhash64("id"), "id").limit(sample_rows).select("v").toArrow()["v"].combine_chunks()
    quantiser = Quantiser(unit_rows(sample, width), max(1, min(n_rows // LIST_ROWS, len(sample) // 4)), least)

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, visited = quantiser.lists(unit_rows(batch.column(2), width))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(own, pa.int32()), pa.array(visited, pa.list_(pa.int32()))],
                ["id", "weight", "v", "own", "visited"])

    kind = distinct.schema["v"].dataType.simpleString()
    places = materialized(distinct.select("id", "weight", "v").mapInArrow(
        listed, f"id long, weight long, v {kind}, own int, visited array<int>"))
    # one row for each list, of which there are at most a quarter of the sample
    tiles = places.groupBy(F.col("own").alias("list")).agg(F.ceil(F.count("*") / TILE_ROWS).alias("tiles"))
    visits = places.select("id", "weight", "v", "own", F.lit(None).cast("array<int>").alias("visited"), F.explode("visited").alias("list"))
    blocks = visits.groupBy("list").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("blocks"))
    sizes = materialized(tiles.join(blocks, "list"))
    pick = lambda n: F.pmod(F.xxhash64("id"), F.col(n))
    each = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    columns = ["list", "tile", "block", "member", "id", "weight", "v", "own", "visited"]
    members = places.withColumn("list", F.col("own")).join(sizes, "list").withColumns(
        {"tile": pick("tiles"), "member": F.lit(True)}).withColumn("block", each("blocks")).select(columns)
    queries = visits.join(sizes, "list").withColumns(
        {"block": pick("blocks"), "member": F.lit(False)}).withColumn("tile", each("tiles")).select(columns)

    def compared(table: pa.Table) -> pa.Table:
        member = table["member"].to_numpy()
        unit = unit_rows(table["v"].combine_chunks(), width)
        ids, weights, own = (table[name].to_numpy() for name in ("id", "weight", "own"))
        lengths = table["v"].combine_chunks().value_lengths().to_numpy()
        q, m = np.flatnonzero(~member), np.flatnonzero(member)
        if not len(q) or not len(m):
            q = m = q[:0]
        else:
            i, j = quantiser.candidates(unit[q], unit[m], table["list"][0].as_py())
            q, m = q[i], m[j]
            linked = np.concatenate([np.zeros(0, bool)] + [
                (unit[q[at:at + 100_000]] * unit[m[at:at + 100_000]]).sum(axis=1) >= least for at in range(0, len(q), 100_000)])
            linked &= (ids[q] != ids[m]) & (lengths[q] == lengths[m])
            q, m = q[linked], m[linked]
        # the member counts the link here unless it finds it itself, in the list of the other
        visited = table["visited"].combine_chunks()
        goes = np.zeros((len(ids), len(quantiser.centres)), bool)
        goes[np.repeat(np.arange(len(ids)), visited.value_lengths().fill_null(0)), visited.flatten()] = True
        only = ~goes[m, own[q]]
        found, inverse = np.unique(np.concatenate([ids[q], ids[m[only]]]), return_inverse=True)
        counts = np.bincount(inverse, np.concatenate([weights[m], weights[q[only]]]), len(found)).astype(np.int64)
        ends, least_id = connected(ids[q], ids[m])
        return pa.table({"id": pa.array(np.concatenate([found, ends]), pa.int64()),
                         "links": pa.array(np.concatenate([counts, np.zeros(len(ends), np.int64)])),
                         "linked": pa.array(np.concatenate([found, least_id]), pa.int64())})

    found = materialized(members.unionAll(queries).groupBy("list", "tile", "block").applyInArrow(
        compared, "id long, links long, linked long"))
    component = components(found.select(F.col("id").alias("a"), F.col("linked").alias("b")))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    by_vector = distinct.join(links, "id", "left").join(component, "id", "left").select(
        "v", (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("component"))
    component_id = F.coalesce("component", "id")
    return rows.join(by_vector, "v", "left").select(
        F.col("id").alias(id_column), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component_id.alias("component_id"), (F.col("id") == component_id).alias("kept"))
