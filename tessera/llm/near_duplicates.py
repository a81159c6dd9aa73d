"""Texts whose word n-gram sets have a Jaccard similarity above a threshold, and their components.

1. Texts with equal sets are one set.  Sets that agree on a band of min-hashes form clusters; a
   pair at the threshold shares no band with a probability below 1e-10, whatever the threshold.
2. Each cluster is ordered by set size and cut into tiles.  Tiles meet only where their sizes
   allow the threshold.
3. Inside a tile, bitmap signatures bound the overlap of two sets from above by counting bits;
   pairs that may pass are compared exactly, as sorted arrays.  Sets already connected are not
   compared again, so a group of thousands of copies costs about one comparison each.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.components import components
from tessera.llm.corpus import free_name, one_row_per_id, release, sum_before, with_row_numbers
from tessera.sources.tables import materialized

MISSED = 1e-10  # chance that no band finds a pair at the threshold
MOST_ROWS, MOST_BANDS = 5, 100
TILE_SHINGLES = 2_000_000  # 16 MB
SIGNATURE_WORDS = 8  # of 64 bits
MIX = [np.uint64(m) for m in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93)]


def shingles(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct hashes of the text's ``size``-word shingles, A-Z in lower case.

    A text of fewer words has one shingle, the whole; one without words has none.
    """
    from xxhash import xxh3_64_intdigest as digest

    words = (text or "").encode().lower().split()
    if len(words) < size:
        return np.array([digest(b" ".join(words), seed=1)] if words else [], np.uint64)
    hashes = np.fromiter(map(digest, words), np.uint64, len(words))
    mixed = np.zeros(len(words) - size + 1, np.uint64)
    for k in range(size):
        mixed = (mixed ^ hashes[k:k + len(mixed)]) * MIX[k % 4] + np.uint64(k)
        mixed ^= mixed >> np.uint64(32)
    return np.unique(mixed)


def banding(percent: int) -> tuple[int, int]:
    """Bands, and min-hashes in each, that miss a pair of ``percent`` similarity with a chance of at most ``MISSED``."""
    for rows in range(MOST_ROWS, 0, -1):
        bands = math.ceil(math.log(MISSED) / math.log1p(-min(percent / 100, 0.999) ** rows))
        if bands <= MOST_BANDS:
            break
    return bands, rows


def band_keys(hashes: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One key for each band of min-hashes."""
    rng = np.random.default_rng(1)
    flip, factor = (rng.integers(0, 2**32, (bands * rows, 1), np.uint32) | np.uint32(1) for _ in range(2))
    least = np.full(bands * rows, 2**32 - 1, np.uint32)
    low = (hashes >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(low), 512):
        np.minimum(least, ((low[at:at + 512] ^ flip) * factor).min(axis=1), out=least)
    keys = np.arange(bands, dtype=np.uint64)
    for column in least.reshape(bands, rows).T:
        keys = (keys ^ column) * MIX[0]
        keys ^= keys >> np.uint64(29)
    return keys.view(np.int64)


def signature(hashes: np.ndarray) -> np.ndarray:
    bits = np.zeros(64 * SIGNATURE_WORDS, np.uint8)
    bits[(hashes % np.uint64(len(bits))).astype(int)] = 1
    return np.packbits(bits).view(np.uint64)


def forest(sets: list[np.ndarray], percent: int) -> Iterator[tuple[int, int]]:
    """Links that connect all sets which links of at least ``percent`` similarity connect."""
    sizes = np.array([len(s) for s in sets], np.int64)
    signatures = np.array([signature(s) for s in sets])
    root = np.arange(len(sets))
    for i in range(len(sets) - 1):
        rest = i + 1 + np.flatnonzero(root[i + 1:] != root[i])
        total = sizes[i] + sizes[rest]
        apart = np.bitwise_count(signatures[rest] ^ signatures[i]).sum(axis=1, dtype=np.int64)
        most = np.minimum((total - apart) // 2, np.minimum(sizes[i], sizes[rest]))
        for j in rest[(100 + percent) * most >= percent * total]:
            if root[j] == root[i]:
                continue
            shared = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
            if 100 * shared >= percent * (sizes[i] + sizes[j] - shared):
                root[root == root[j]] = root[i]
                yield i, int(j)


def link_tile(rows: pa.Table, percent: int) -> pa.Table:
    """Links among the rows of each cluster in one tile."""
    rows = rows.sort_by([("cluster", "ascending"), ("n", "ascending"), ("id", "ascending")])
    clusters, ids = rows["cluster"].to_numpy(), rows["id"].to_numpy()
    sets = [np.frombuffer(s.as_buffer(), np.uint64) for s in rows["shingles"]]
    edges = np.flatnonzero(np.diff(clusters, prepend=clusters[0] - 1, append=clusters[-1] + 1))
    links = [(ids[a + i], ids[a + j]) for a, b in zip(edges, edges[1:]) for i, j in forest(sets[a:b], percent)]
    return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80,
                    id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``n_shingles`` and ``component_id`` of every document.

    Documents link when the Jaccard similarity of their sets of ``size``-word shingles is at
    least ``percent`` per cent; the component is the smallest id that links reach, the document's
    own included.  Null texts and texts without words link with nothing.  Ids are integers; rows
    without one are left out and a repeated id counts once.  Other columns are ignored.
    """
    rows = one_row_per_id(docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")), "id", "text")

    shape = banding(percent)

    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from xxhash import xxh3_128_digest

        release()
        for batch in batches:
            counts, sets, keys = [], [], []
            for text in batch.column(1):
                found = shingles(text.as_py(), size)
                counts.append(len(found))
                sets.append(xxh3_128_digest(found) if len(found) else None)
                keys.append(band_keys(found, *shape) if len(found) else [])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(sets, pa.binary()), pa.array(keys, pa.list_(pa.int64()))],
                ["id", "n", "same", "bands"])

    sketches = materialized(rows.mapInArrow(sketched, "id long, n long, same binary, bands array<long>"))
    firsts = sketches.where("n > 0").groupBy("same").agg(F.min_by(F.struct("id", "n", "bands"), "id").alias("first"))

    banded = firsts.select("first.id", F.explode("first.bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("id").alias("least"), F.count("*").alias("sets")).where("sets > 1")
    clusters = components(banded.join(shared, "band").select(F.col("id").alias("a"), F.col("least").alias("b")))
    members = materialized(
        clusters.withColumnRenamed("component", "cluster").join(firsts.select("first.id", "first.n"), "id"))
    links = materialized(exact_links(rows, members, size, percent))

    found = components(links)
    by_set = firsts.select("same", F.col("first.id").alias("id")).join(found, "id", "left").select(
        "same", F.coalesce("component", "id").alias("component"))
    return sketches.select("id", "n", "same").join(by_set, "same", "left").select(
        F.col("id").alias(id_column), F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component_id"))


def exact_links(rows: DataFrame, members: DataFrame, size: int, percent: int) -> DataFrame:
    """Links (``a``, ``b``) that connect what links inside the clusters connect."""
    band = F.floor(F.log("n") / math.log(100 / percent)).cast("int")  # of sizes that may link
    placed = sum_before(members.withColumn("band", band), ["cluster"], "band", ["n", "id"], "n", "before").withColumn(
        "tile", F.floor(F.col("before") / TILE_SHINGLES))
    tiles = materialized(placed.groupBy("cluster", "tile").agg(F.min("n").alias("low"), F.max("n").alias("high")))
    upper = tiles.select("cluster", *(F.col(name).alias(f"{name}_2") for name in ("tile", "low")))
    meet = tiles.join(upper, "cluster").where(
        (F.col("tile") < F.col("tile_2")) & (F.col("high") * 100 >= F.col("low_2") * percent))
    # clusters of one tile share tasks; a pair of tiles is a task of its own
    total = members.agg(F.sum("n")).first()[0] or 0
    shared = F.pmod(F.xxhash64("cluster"), F.lit(max(1, total // TILE_SHINGLES * 4)))
    several = F.max("tile").over(Window.partitionBy("cluster")) > 0
    none = F.lit(-1).cast("long")
    alone = tiles.withColumn("several", several).select(
        "cluster", "tile", F.when(F.col("several"), F.col("cluster")).otherwise(shared).alias("task"),
        *(F.when(F.col("several"), F.col("tile")).otherwise(none).alias(name) for name in ("first", "second")))
    pairs = meet.select("cluster", F.explode(F.array("tile", "tile_2")).alias("own"), F.col("cluster").alias("task"),
                        F.col("tile").alias("first"), F.col("tile_2").alias("second")).withColumnRenamed("own", "tile")
    tasks = alone.unionByName(pairs)

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release()
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.slice(at, 1000)
                sets = pa.array([shingles(text.as_py(), size).tobytes() for text in part.column("text")], pa.binary())
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], sets], [*part.schema.names[:-1], "shingles"])

    held = rows.join(placed.select("id", "n", "cluster", "tile"), "id").select("id", "n", "cluster", "tile", "text")
    held = held.mapInArrow(hashed, "id long, n long, cluster long, tile long, shingles binary")
    return held.join(tasks, ["cluster", "tile"]).groupBy("task", "first", "second").applyInArrow(
        lambda table: link_tile(table, percent), "a long, b long")


def keep_one_of_each(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", **options) -> DataFrame:
    """``docs`` with one document of each component, the one with the smallest id.

    Every row is judged by its own text, also where ids are missing or repeated.
    """
    row = free_name(docs, "row")
    rows = with_row_numbers(docs, id_column, text_column, row)
    found = near_duplicates(rows, id_column=row, text_column=text_column, **options)
    others = found.where(F.col(row) != F.col("component_id")).select(row)
    return rows.join(others, row, "left_anti").select(*docs.columns)
