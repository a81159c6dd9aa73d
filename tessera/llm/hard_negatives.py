"""Hard negatives: for anchors and their nearest positives, the best vectors of other labels that aren't too near.

Every vector is stored with its angles to a few reference directions, under the reference it is nearest to.
The angle between an anchor and a vector lies between the difference and the sum of their angles to
a reference, so a range of scores, divided by the norms, is a range of stored angles.  Vectors are kept in
the order of these angles; only those in the range are scored, as whole numbers.

Scores to beat are found in a sixteenth of the vectors first, so that the ranges are narrow when
all vectors are searched and a task returns little more than what the ranking needs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.corpus import one_row_per_id
from tessera.sources.tables import materialized

ANCHOR_BYTES = 32_000_000  # of anchors compared at once
SAMPLE_ROWS = 2_000  # from which the reference directions are taken
FIRST_LOOK = 16
SAFE = 1e-6  # radians, far above what rounding can add to an angle
LOWEST, HIGHEST = -2.0 ** 62, 2.0 ** 62


def directions(sample: np.ndarray, n: int) -> np.ndarray:
    """Up to ``n`` unit vectors of the sample, each as far from those before as any."""
    norms = np.linalg.norm(sample, axis=1)
    units = sample[norms > 0] / norms[norms > 0, None]
    if not len(units):
        return np.eye(1, sample.shape[1])
    chosen, nearest = [0], units @ units[0]
    while len(chosen) < min(n, len(units)) and nearest.min() < 1 - 1e-9:
        chosen.append(int(nearest.argmin()))
        nearest = np.maximum(nearest, units @ units[chosen[-1]])
    return units[chosen]


def angles(vectors: np.ndarray, references: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Norms, and angles to every reference; a zero vector counts as at a right angle."""
    norms = np.linalg.norm(vectors, axis=1)
    return norms, np.arccos(np.clip(vectors @ references.T / np.maximum(norms, 1e-300)[:, None], -1, 1))


def matrix(column: pa.Array, width: int) -> np.ndarray:
    return np.asarray(column.flatten(), np.float64).reshape(-1, width)


class Tile:
    """Vectors in the order of their nearest reference and their angle to it."""

    def __init__(self, batch: pa.RecordBatch, width: int):
        near, angle = batch.column(3).to_numpy(), batch.column(4).to_numpy()
        order = np.lexsort((angle, near))
        self.ids, self.labels, self.norms = (batch.column(i).to_numpy()[order] for i in (0, 1, 5))
        self.vectors, self.angles = matrix(batch.column(2), width)[order], angle[order]
        held, starts = np.unique(near[order], return_index=True)
        self.lists = list(zip(held.tolist(), starts.tolist(), [*starts[1:].tolist(), len(order)]))

    def windows(self, norms: np.ndarray, anchor_angles: np.ndarray, low: np.ndarray, high: np.ndarray) -> Iterator[tuple]:
        """For each list the first and last place, for every anchor, that may score from ``low`` to ``high``."""
        for reference, start, stop in self.lists:
            least, most = self.norms[start:stop].min() * norms, self.norms[start:stop].max() * norms
            with np.errstate(divide="ignore", invalid="ignore"):
                below = np.minimum(low / least, low / most)
                above = np.maximum(high / least, high / most)
            whole = least == 0  # no angle is known there
            far = np.where(whole, np.pi, np.arccos(np.clip(below, -1, 1)))
            close = np.where(whole, 0, np.arccos(np.clip(above, -1, 1)))
            own = anchor_angles[:, reference]
            first = np.maximum(own - far, close - own) - SAFE
            last = np.minimum(own + far, 2 * np.pi - close - own) + SAFE
            stored = self.angles[start:stop]
            yield start + np.searchsorted(stored, first), start + np.searchsorted(stored, last, "right")

    def scored(self, anchor: np.ndarray, bounds: list[tuple], i: int) -> tuple[np.ndarray, np.ndarray]:
        """Places in the windows of the ``i``-th anchor and their scores with it."""
        runs = [(a[i], b[i]) for a, b in bounds if a[i] < b[i]]
        if not runs:
            return np.zeros(0, int), np.zeros(0)
        places = np.concatenate([np.arange(a, b) for a, b in runs])
        return places, np.concatenate([self.vectors[a:b] @ anchor for a, b in runs])


class Anchors:
    """Some anchors with their norms and angles."""

    def __init__(self, table: pa.Table, width: int, references: np.ndarray):
        self.ids, self.labels = table["id"].to_numpy(), table["label"].to_numpy()
        self.vectors = matrix(table["v"].combine_chunks(), width)
        self.norms, self.angles = angles(self.vectors, references)


def best(index: DataFrame, anchors: Anchors, width: int, same_label: bool, k: int, anchor: np.ndarray, low: np.ndarray,
         high: np.ndarray) -> DataFrame:
    """The ``k`` highest scores of each ranking: ``ranking``, ``id``, ``score`` and ``rank``.

    Ranking ``r`` takes the vectors that score from ``low[r]`` to ``high[r]`` with the anchor at place ``anchor[r]``
    and have its label or, without ``same_label``, another.  ``anchor`` is in ascending order.
    """
    edges = np.searchsorted(anchor, np.arange(len(anchors.ids) + 1)).tolist()

    def search(rows: DataFrame, low: np.ndarray) -> DataFrame:
        def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            none = np.zeros(0, np.int64)
            kept, floor = [(none, none)] * len(anchor), low.copy()
            for batch in batches:
                tile = Tile(batch, width)
                starts = [a for a, b in zip(edges, edges[1:]) if a < b]
                used = anchor[starts] if starts else none
                bounds = list(tile.windows(anchors.norms[used], anchors.angles[used], np.minimum.reduceat(floor, starts),
                                           np.maximum.reduceat(high, starts))) if starts else []
                for i, a in enumerate(used.tolist()):
                    places, scores = tile.scored(anchors.vectors[a], bounds, i)
                    fit = (tile.labels[places] == anchors.labels[a]) == same_label
                    fit &= tile.ids[places] != anchors.ids[a]
                    ids, scores = tile.ids[places[fit]], scores[fit].astype(np.int64)
                    for r in range(edges[a], edges[a + 1]):
                        inside = (scores >= floor[r]) & (scores <= high[r])
                        if inside.any():
                            ids_r, scores_r = np.concatenate([kept[r][0], ids[inside]]), np.concatenate([kept[r][1], scores[inside]])
                            order = np.lexsort((ids_r, -scores_r))[:k]
                            kept[r] = ids_r[order], scores_r[order]
                            if len(order) == k:
                                floor[r] = max(floor[r], scores_r[order[-1]])
            sizes = [len(ids) for ids, _ in kept]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(np.arange(len(kept)), np.array(sizes, int))),
                 *(pa.array(np.concatenate([none, *(pair[i] for pair in kept)])) for i in (0, 1))],
                ["ranking", "id", "score"])

        order = Window.partitionBy("ranking").orderBy(F.desc("score"), "id")
        return rows.mapInArrow(found, "ranking long, id long, score long").withColumn(
            "rank", F.row_number().over(order)).where(F.col("rank") <= k)

    first = search(index.where(F.pmod(F.xxhash64("id"), F.lit(FIRST_LOOK)) == 0), low)
    floors = low.copy()
    # one row for each ranking
    reached = first.where(F.col("rank") == k).select("ranking", "score").toArrow()
    floors[reached["ranking"].to_numpy()] = reached["score"].to_numpy()
    return search(index, floors)


def hard_negatives(vectors: DataFrame, is_anchor: Callable[[Column], Column], positives: int = 5, negatives: int = 10,
                   least_percent: int = 30, most_percent: int = 90, scale: float = 256.0, references: int = 16,
                   id_column: str = "vec_id", vector_column: str = "embedding", label_column: str = "label") -> DataFrame:
    """For each anchor and each of its positives, the best negatives that score within a share of the positive's score.

    Components become ``floor(scale * x)`` and a score is the inner product of these whole
    numbers, exact up to 2**53.  Anchors are the rows whose id ``is_anchor`` accepts, positives the best other rows
    of their label, and negatives the best rows of other labels from ``least_percent`` to ``most_percent`` of the
    positive's score; equal scores are ranked by ascending id.  Columns: ``anchor_id``,
    ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.

    Rows without a label, without a vector or with null or non-finite components take no part; shorter vectors end in
    zeros.  Ids are integers; rows without one are left out and a repeated id counts once.  Other columns play no part.
    """
    rows = one_row_per_id(vectors.select(
        F.col(id_column).cast("long").alias("id"), F.col(label_column).cast("string").alias("label"),
        F.col(vector_column).cast("array<double>").alias("v")), "id", "label", "v")
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.where(F.col("label").isNotNull() & finite).withColumn("label", F.xxhash64("label"))
    width = rows.agg(F.max(F.size("v"))).first()[0] or 1
    whole = F.transform("v", lambda x: F.floor(x * scale).cast("double"))
    rows = rows.withColumn("v", F.concat(whole, F.array_repeat(F.lit(0.0), F.lit(width) - F.size("v"))))
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS).select("v").toArrow()["v"].combine_chunks()
    towards = directions(matrix(sample, width), references)

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            norms, found = angles(matrix(batch.column(2), width), towards)
            near = found.argmin(axis=1)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(near.astype(np.int32)), pa.array(found[np.arange(len(near)), near]), pa.array(norms)],
                ["id", "label", "v", "near", "angle", "norm"])

    index = materialized(rows.select("id", "label", "v").mapInArrow(
        placed, "id long, label long, v array<double>, near int, angle double, norm double"))
    asked = index.where(is_anchor(F.col("id"))).select("id", "label", "v")
    parts = max(1, -(-asked.count() * width * 8 // ANCHOR_BYTES))
    out = None
    for part in range(parts):
        anchors = Anchors(asked.where(F.pmod(F.xxhash64("id", F.lit("part")), F.lit(parts)) == part).orderBy("id").toArrow(), width, towards)
        found = negatives_of(index, anchors, width, positives, negatives, least_percent, most_percent)
        out = found if out is None else out.unionAll(found)
    return out


def negatives_of(index: DataFrame, anchors: Anchors, width: int, positives: int, negatives: int, least_percent: int,
                 most_percent: int) -> DataFrame:
    """:func:`hard_negatives` for anchors that fit into every task."""
    n = len(anchors.ids)
    near = best(index, anchors, width, True, positives, np.arange(n), np.full(n, LOWEST), np.full(n, HIGHEST))
    # at most ``positives`` rows for each anchor
    pairs = near.orderBy("ranking", "rank").toArrow()
    anchor, score = pairs["ranking"].to_numpy(), pairs["score"].to_numpy()
    low, high = -(-least_percent * score // 100), most_percent * score // 100
    found = best(index, anchors, width, False, negatives, anchor, low.astype(float), high.astype(float))
    named = index.sparkSession.createDataFrame(pa.table({
        "ranking": pa.array(np.arange(len(anchor))), "anchor_id": pa.array(anchors.ids[anchor]), "positive_id": pairs["id"],
        "positive_score": pairs["score"]}))
    return found.join(F.broadcast(named), "ranking").select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
