"""Remove passages that an earlier document holds too, found by sorting suffixes.

A passage is any string of 50 bytes.  Sorting all suffixes of a corpus would move every byte 50
times, so suffixes are sampled by content: of the grams of 20 bytes in a passage the one with the
smallest hash is its anchor, and equal passages have equal anchors.  Four steps exchange
messages between blocks of documents and buckets of grams:

1. blocks send the hashes of their anchors;
2. buckets answer which of them another block has too;
3. blocks send the text around these anchors;
4. buckets sort it by suffix, to the right and to the left of the anchor, and answer which
   passages start in a document of smaller id.

Blocks hold some 8 MB of text.  A gram common to many documents is sent once for each block and
distinct surrounding, not once for each document.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.corpus import free_name, one_row_per_id, release, with_row_numbers
from tessera.llm.suffixes import classes, sort_suffixes

BLOCK_BYTES = 8_000_000
CHUNK = 1 << 18  # starts of passages looked at together; a power of two
GRAM = 20
ODD = [np.uint64(m) for m in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)]


class Block:
    """The texts of a block one after another, in order of id."""

    def __init__(self, table: pa.Table):
        table = table.sort_by("id")
        self.ids = table["id"].to_numpy()
        texts = table["text"].combine_chunks().cast(pa.large_binary())
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        self.edges = offsets - offsets[0]
        self.data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """Hash of the 20 bytes from each place on."""
    words = np.ndarray(len(data) - 7, "<u8", np.ascontiguousarray(data), strides=(1,))
    n = len(data) - GRAM + 1
    hashes = words[:n] * ODD[0]
    hashes ^= hashes >> np.uint64(31)
    hashes += words[8:n + 8]
    hashes *= ODD[1]
    hashes ^= hashes >> np.uint64(29)
    hashes += words[12:n + 12]
    hashes *= ODD[2]
    hashes ^= hashes >> np.uint64(32)
    return hashes


def anchors(block: Block, length: int) -> tuple[np.ndarray, ...]:
    """Places of all anchors, their hashes, and the first and last passage start of each."""
    found = []
    low = np.uint64(2 * CHUNK - 1)
    spread = length - GRAM + 1
    for at in range(0, len(block.data) - length + 1, CHUNK):
        hashes = gram_hashes(block.data[at:at + CHUNK + length - 1])
        keys = (hashes & ~low) | np.arange(len(hashes), dtype=np.uint64)  # the leftmost of equal hashes
        width = 1
        while 2 * width <= spread:
            keys = np.minimum(keys[:-width], keys[width:])
            width *= 2
        if width < spread:
            keys = np.minimum(keys[:width - spread], keys[spread - width:])
        starts = np.arange(len(keys))
        ends = block.edges[np.searchsorted(block.edges, starts + at, "right")]
        inside = starts + at + length <= ends
        starts, places = starts[inside], (keys[inside] & low).astype(np.int64)
        new = np.flatnonzero(np.diff(places, prepend=-1))
        if len(new):
            last = np.append(new[1:], len(places)) - 1
            found.append((places[new] + at, hashes[places[new]], starts[new] + at, starts[last] + at))
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    places, hashes, first, last = map(np.concatenate, zip(*found))
    hashes *= ODD[1]  # anchors have small hashes; mixed again, they spread over all buckets
    hashes ^= hashes >> np.uint64(32)
    return places, hashes * ODD[2], first, last


def bucket_of(hashes: np.ndarray, buckets: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)


def packed(*arrays: np.ndarray) -> bytes:
    from zstandard import ZstdCompressor

    return ZstdCompressor(level=1).compress(b"".join(np.ascontiguousarray(a).tobytes() for a in arrays))


def unpacked(message: bytes, count: int, *kinds: str) -> list[np.ndarray]:
    from zstandard import ZstdDecompressor

    raw, at, arrays = ZstdDecompressor().decompress(message), 0, []
    for kind in kinds:
        arrays.append(np.frombuffer(raw, kind, count, at))
        at += arrays[-1].nbytes
    return arrays


MESSAGE = "block long, bucket long, n long, message binary"


def messages(rows: list[tuple]) -> pa.Table:
    columns = list(zip(*rows)) or [(), (), (), ()]
    return pa.table([pa.array(c, t) for c, t in zip(columns, [pa.int64()] * 3 + [pa.binary()])],
                    names=["block", "bucket", "n", "message"])


def by_bucket(hashes: np.ndarray, buckets: int) -> Iterator[tuple[int, slice]]:
    """Runs of sorted hashes that go to the same bucket."""
    edges = np.searchsorted(bucket_of(hashes, buckets), np.arange(buckets + 1))
    return ((k, slice(a, b)) for k, (a, b) in enumerate(zip(edges, edges[1:])) if b > a)


def send_hashes(table: pa.Table, length: int, buckets: int) -> pa.Table:
    release()
    hashes = np.unique(anchors(Block(table), length)[1])
    key = table["block"][0].as_py()
    return messages([(key, k, part.stop - part.start, hashes[part].tobytes()) for k, part in by_bucket(hashes, buckets)])


def answer_shared(table: pa.Table) -> pa.Table:
    """A bit for each hash that a block sent: whether another block sent it too."""
    counts = table["n"].to_numpy()
    hashes = np.concatenate([np.frombuffer(m.as_buffer(), np.uint64) for m in table["message"]])
    ordered = np.sort(hashes)
    repeated = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    place = np.minimum(np.searchsorted(repeated, hashes), max(0, len(repeated) - 1))
    shared = repeated[place] == hashes if len(repeated) else np.zeros(len(hashes), bool)
    parts = np.split(shared, np.cumsum(counts)[:-1])
    return messages([(block, bucket, int(n), np.packbits(part).tobytes()) for block, bucket, n, part in zip(
        table["block"].to_pylist(), table["bucket"].to_pylist(), counts, parts)])


def send_texts(table: pa.Table, answers: pa.Table, length: int, buckets: int) -> pa.Table:
    """The text around each anchor that another document has, and where its passages start."""
    if not len(table):
        return messages([])
    block = Block(table)
    places, hashes, first, last = anchors(block, length)
    sent = np.unique(hashes)
    answers = answers.sort_by("bucket")
    shared = np.concatenate([np.zeros(0, bool)] + [np.unpackbits(np.frombuffer(m.as_buffer(), np.uint8), count=n).astype(bool)
                                                   for n, m in zip(answers["n"].to_pylist(), answers["message"])])
    doc = np.searchsorted(block.edges, places, "right") - 1
    place = np.searchsorted(sent, hashes)
    low, high = np.full(len(sent), len(block.ids)), np.full(len(sent), -1)
    np.minimum.at(low, place, doc)
    np.maximum.at(high, place, doc)
    chosen = np.flatnonzero((shared | (low != high))[place])
    chosen = chosen[np.argsort(hashes[chosen], kind="stable")]  # of equal hashes, smaller ids first
    out = []
    reach = length - GRAM
    for k, part in by_bucket(hashes[chosen], buckets):
        rows = chosen[part]
        at = places[rows, None] + np.arange(-reach, length)
        around = block.data[np.clip(at, 0, len(block.data) - 1)]
        around[(at < first[rows, None]) | (at >= last[rows, None] + length)] = 0
        # a later document with the same text around needs no comparison elsewhere
        edge = np.stack([places[rows] - last[rows], places[rows] - first[rows]], axis=1).astype(np.uint8)
        mixed = np.zeros(len(rows), np.uint64)
        for word in np.hstack([around, edge, np.zeros((len(rows), -(length + reach + 2) % 8), np.uint8)]).view("<u8").T:
            mixed = (mixed ^ word) * ODD[0]
            mixed ^= mixed >> np.uint64(29)
        _, index, inverse = np.unique(mixed, return_index=True, return_inverse=True)
        settled = doc[rows] > doc[rows[index[inverse]]]
        keep = ~settled
        message = packed(around[keep], block.ids[doc[rows[keep]]], places[rows[keep]].astype(np.uint32), edge[keep],
                         first[rows[settled]].astype(np.uint32), last[rows[settled]].astype(np.uint32))
        out.append((table["block"][0].as_py(), k, int(keep.sum()), settled.sum().astype("<u4").tobytes() + message))
    return messages(out)


def answer_repeats(table: pa.Table, length: int) -> pa.Table:
    """First and last start of runs of passages that begin in a document of smaller id."""
    reach = length - GRAM
    width = reach + length
    around, ids, places, edges, runs = [], [], [], [], []
    for n, message in zip(table["n"].to_pylist(), table["message"]):
        raw = message.as_py()
        settled = int.from_bytes(raw[:4], "little")
        rows, own, place, edge, rest = unpacked_rows(raw[4:], n, width)
        for held, part in zip((around, ids, places, edges, runs), (rows, own, place, edge, rest.reshape(2, settled).T)):
            held.append(part)
    counts = [len(x) for x in ids]
    around, ids, places, edges = map(np.concatenate, (around, ids, places, edges))
    repeats = np.zeros((len(ids), reach + 1), bool)  # by the distance of the passage's start before the anchor

    right, common = sort_suffixes(around[:, reach:])
    grams = classes(right, common, GRAM)
    several = np.flatnonzero(np.bincount(grams)[grams] > 1)
    if len(several):
        right, common = sort_suffixes(around[several, reach:])
        left, common_left = sort_suffixes(around[several, reach - 1::-1])
        for back in range(reach + 1):
            holds = np.flatnonzero((edges[several, 0] <= back) & (back <= edges[several, 1]))
            if not len(holds):
                continue
            passage = (classes(right, common, length - back)[holds] * (len(several) + 1)
                       + classes(left, common_left, back)[holds])
            _, number = np.unique(passage, return_inverse=True)
            least = np.full(number.max() + 1, np.iinfo(np.int64).max)
            rows = several[holds]
            np.minimum.at(least, number, ids[rows])
            repeats[rows, back] = ids[rows] > least[number]

    out = []
    starts = np.cumsum([0, *counts])
    for block, bucket, a, b, settled in zip(table["block"].to_pylist(), table["bucket"].to_pylist(), starts, starts[1:], runs):
        padded = np.zeros((b - a, reach + 3), np.int8)
        padded[:, 1:-1] = repeats[a:b, ::-1]  # from the first start to the last
        change = np.diff(padded, axis=1)
        row, begin = np.nonzero(change == 1)
        end = np.nonzero(change == -1)[1] - 1
        place = places[a:b].astype(np.int64)[row] - reach
        found = np.concatenate([np.stack([place + begin, place + end], axis=1), settled])
        if len(found):
            out.append((block, bucket, len(found), packed(found.astype(np.uint32))))
    return messages(out)


def unpacked_rows(message: bytes, n: int, width: int) -> tuple[np.ndarray, ...]:
    from zstandard import ZstdDecompressor

    raw = ZstdDecompressor().decompress(message)
    at = np.cumsum([0, n * width, n * 8, n * 4, n * 2]).tolist()
    return (np.frombuffer(raw, np.uint8, n * width).reshape(n, width), np.frombuffer(raw, np.int64, n, at[1]),
            np.frombuffer(raw, np.uint32, n, at[2]), np.frombuffer(raw, np.uint8, 2 * n, at[3]).reshape(n, 2),
            np.frombuffer(raw, np.uint32, -1, at[4]))


def cut_out(table: pa.Table, runs: pa.Table, length: int, keep_text: bool) -> pa.Table:
    """What is left of each text of a block."""
    if not len(table):
        return pa.table({name: pa.array([], kind) for name, kind in result_fields(keep_text)})
    block = Block(table)
    change = np.zeros(len(block.data) + 1, np.int32)
    for n, message in zip(runs["n"].to_pylist(), runs["message"]):
        first, last = unpacked(message.as_py(), 2 * n, "<u4")[0].reshape(n, 2).T
        np.add.at(change, first, 1)
        np.add.at(change, last + length, -1)
    gone = np.cumsum(change, dtype=np.int32, out=change)[:-1] > 0  # in place, as blocks are large
    out = []
    for key, a, b in zip(block.ids.tolist(), block.edges.tolist(), block.edges[1:].tolist()):
        mask = gone[a:b]
        kept = block.data[a:b][~mask].tobytes()
        spans = int(np.count_nonzero(mask[1:] & ~mask[:-1])) + int(mask[:1].sum())
        row = (key, b - a, int(mask.sum()), spans, hashlib.sha256(kept).hexdigest())
        out.append((*row, kept.decode("utf-8", "ignore")) if keep_text else row)
    return pa.table([pa.array(c, kind) for c, (_, kind) in zip(zip(*out), result_fields(keep_text))],
                    names=[name for name, _ in result_fields(keep_text)])


def result_fields(keep_text: bool) -> list[tuple[str, pa.DataType]]:
    return [("id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()),
            ("kept_sha256", pa.string()), *[("text", pa.string())] * keep_text]


def remove_repeats(docs: DataFrame, length: int = 50, keep_text: bool = True,
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each text without the bytes of passages that also start in a document of smaller id.

    Columns: the id, ``n_bytes``, ``n_removed``, ``n_spans`` (runs of removed bytes),
    ``kept_sha256`` and, with ``keep_text``, ``text``; where a cut splits a character, the rest of
    it is missing there.  Passages are judged on the texts as given and never
    cross documents.  Null texts are empty; texts shorter than ``length`` bytes stay whole.  Ids
    are integers; rows without one are left out and a repeated id counts once.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = one_row_per_id(docs.select(F.col(id_column).cast("long").alias("id"), text.alias("text")), "id", "text")
    size = rows.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    count = max(1, -(-size // BLOCK_BYTES))
    blocks = rows.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(count))).repartition("block").groupBy("block")
    hashes = blocks.applyInArrow(lambda table: send_hashes(table, length, count), MESSAGE)
    shared = hashes.groupBy("bucket").applyInArrow(answer_shared, MESSAGE)
    texts = blocks.cogroup(shared.groupBy("block")).applyInArrow(
        lambda table, answers: send_texts(table, answers, length, count), MESSAGE)
    runs = texts.groupBy("bucket").applyInArrow(lambda table: answer_repeats(table, length), MESSAGE)
    kinds = "id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string" + ", text string" * keep_text
    return blocks.cogroup(runs.groupBy("block")).applyInArrow(
        lambda table, found: cut_out(table, found, length, keep_text), kinds).withColumnRenamed("id", id_column)


def without_repeats(docs: DataFrame, length: int = 50, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with repeated passages cut out of their texts, all columns kept; no row is dropped.

    Every row keeps what is left of its own text, also where ids are missing or repeated.
    """
    row, rest = free_name(docs, "row"), free_name(docs, "rest")
    rows = with_row_numbers(docs, id_column, text_column, row)
    left = remove_repeats(rows, length, True, row, text_column).select(row, F.col("text").alias(rest))
    joined = rows.drop(text_column).join(left, row, "left")
    return joined.withColumnRenamed(rest, text_column).select(*docs.columns)
