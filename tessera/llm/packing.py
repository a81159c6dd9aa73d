"""Mixture-controlled packing of token streams into fixed windows.

The documents of a source form a queue, and while windows fill, every queue earns credit in proportion
to its source's tokens.  A document goes in whole as soon as its queue has earned a set share of it; what
the queue then owes, or is still owed, carries over to the windows behind.  Only a window's end cuts a
document.  So at any point each source is within one document of its target, and every window but the last is full.

The moment at which a queue has earned enough for a document has a closed form.  Sorting documents by it
gives every task its place without knowing the windows before: the deficits carry across tasks.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from string import ascii_letters, digits, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.corpus import bucket_count, held, sum_before, with_row_numbers
from tessera.sources.tables import broadcast_if_few, materialized

KEPT_BYTES = 150_000_000  # of words and their ids, per worker
WORD_BYTES = 150  # what Python adds to each
WORDS_AT_ONCE = 10_000  # the tokenizer's answer takes some 200 bytes for each of their tokens
TEXT_BYTES = 1_000_000  # encoded at once, or one longer text
HELD_BYTES = 8_000_000  # of ids, before a batch of pieces leaves
SEPARATORS = " \n\r\t"
SEPARATES = np.isin(np.arange(256), list(SEPARATORS.encode()))
ALPHANUMERIC = np.isin(np.arange(256), list((ascii_letters + digits).encode()))


class WordIds:
    """Token ids of each word met so far, as little-endian 32-bit integers.

    The vocabulary drops white space and never joins words across it, so a text's ids are
    those of its words.
    """

    def __init__(self, model: bytes):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_buffer(model)
        self.highest = max(self.tokenizer.get_vocab(with_added_tokens=True).values())
        self.opens = self.opening_marks()
        self.known: dict[str, bytes] = {}
        self.kept_bytes = 0

    def opening_marks(self) -> np.ndarray:
        """For each byte, whether it is punctuation that the tokenizer always parts from a letter or digit before it.

        Then no token of the vocabulary holds it behind one, and the two have the same ids together as apart.
        """
        ids = lambda text: self.tokenizer.encode(text, add_special_tokens=False).ids
        joined = set(re.findall(r"(?<=[A-Za-z0-9])[!-/:-@\[-`{-~]", "\n".join(self.tokenizer.get_vocab(with_added_tokens=True))))
        return np.isin(np.arange(256), [ord(mark) for mark in set(punctuation) - joined if ids("a" + mark) == ids("a") + ids(mark)])

    def learn(self, words: list[str]) -> None:
        """Encode ``words`` in one call; the place of each token tells its word."""
        encoded = self.tokenizer.encode(" ".join(words), add_special_tokens=False)
        ids = np.array(encoded.ids, "<u4").tobytes()
        ends = np.cumsum([len(word) + 1 for word in words])
        begins = np.fromiter((begin for begin, _ in encoded.offsets), np.int64, len(ids) // 4)
        stops = (4 * np.searchsorted(begins, ends)).tolist()
        self.known.update((word, ids[a:b]) for word, a, b in zip(words, [0, *stops], stops))
        self.kept_bytes += int(ends[-1]) + len(ids) + WORD_BYTES * len(words)

    def forget(self, words: list[str]) -> None:
        """Keep only what is known of ``words``; those of any text are mostly the frequent ones."""
        self.known = {word: self.known[word] for word in words if word in self.known}
        self.kept_bytes = sum(len(word) + len(ids) + WORD_BYTES for word, ids in self.known.items())

    def encode_all(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, ``end_id`` after each, and where each text's ids stop.

        Each distinct word is looked up once; Arrow then copies its ids to all its places.
        """
        texts = texts.fill_null("").cast(pa.large_string())
        bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[bounds[0]:bounds[-1]]
        bounds = bounds - bounds[0]

        closes = SEPARATES[data]  # a word keeps the separator behind it until it is looked up
        closes[:-1] |= ALPHANUMERIC[data[:-1]] & self.opens[data[1:]]  # "word", "word." and "word," share their letters
        closes[bounds[1:][np.diff(bounds) > 0] - 1] = True
        edges = np.concatenate([[0], np.flatnonzero(closes) + 1])
        words = pa.Array.from_buffers(
            pa.large_string(), len(edges) - 1, [None, pa.py_buffer(edges), pa.py_buffer(data)]).dictionary_encode()
        distinct = pc.utf8_rtrim(words.dictionary, SEPARATORS).to_numpy(zero_copy_only=False).tolist()
        if self.kept_bytes > KEPT_BYTES:
            self.forget(distinct)
        fresh = list(set(distinct).difference(self.known))
        for start in range(0, len(fresh), WORDS_AT_ONCE):
            self.learn(fresh[start:start + WORDS_AT_ONCE])
        found = list(map(self.known.__getitem__, distinct))

        # the end of a text is one more word, behind its last
        last = np.searchsorted(edges, bounds[1:])
        places = np.insert(words.indices.to_numpy(), last, len(found))
        found.append(np.array(end_id, "<u4").tobytes())
        taken = pa.array(found, pa.large_binary()).take(pa.array(places))
        stops = np.frombuffer(taken.buffers()[1], np.int64) // 4
        return np.frombuffer(taken.buffers()[2], "<u4", stops[len(places)]), stops[last + np.arange(1, len(texts) + 1)]


def slices(batch: pa.RecordBatch, size: int) -> Iterator[pa.RecordBatch]:
    """Runs of rows whose texts, in the second column, fill about ``size`` bytes or are one longer text."""
    ends = np.cumsum(pc.binary_length(batch.column(1)).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = done = 0
    while start < len(batch):
        stop = max(start + 1, int(np.searchsorted(ends, done + size, "right")))
        yield batch.slice(start, stop - start)
        start, done = stop, ends[stop - 1]


def pack(docs: DataFrame, tokenizer_path: str, capacity: int = 4096, end_id: int = 2, keep_ids: bool = True,
         id_column: str = "doc_id", text_column: str = "text", source_column: str = "source") -> DataFrame:
    """The pieces of every document, each with its place in a sequence of ``capacity`` tokens.

    Columns: the id, ``start`` (the document's tokens before the piece), ``length``,
    ``ids_crc32``, ``doc_tokens``, ``sequence_id``, ``offset`` (place in the sequence) and,
    with ``keep_ids``, ``ids``.  Each document ends with ``end_id``; null texts are empty and
    hold only that.  A null source counts as the source "".  Ids are integers; rows without one or with
    a repeated one are packed each.  Other columns are ignored.  No rows give no pieces.
    """
    with open(tokenizer_path, "rb") as file:
        model = file.read()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = held(("word ids", model), lambda: WordIds(model))
        kind = "<u2" if max(known.highest, end_id) < 1 << 16 else "<u4"
        for whole in batches:
            for batch in slices(whole, TEXT_BYTES):
                ids, stops = known.encode_all(batch.column(1), end_id)
                ids, edges = ids.astype(kind), np.concatenate([[0], stops])
                stored = pa.Array.from_buffers(pa.binary(), len(batch), [
                    None, pa.py_buffer((edges * ids.itemsize).astype(np.int32)), pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), batch.column(2), batch.column(3), pa.array(np.diff(edges)), stored],
                    ["row", "source", "id", "n", "ids"])

    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"),
                       F.coalesce(F.col(source_column).cast("string"), F.lit("")).alias("source"))
    rows = with_row_numbers(rows, "id", "text").select("row", "text", "source", "id")
    # encoding costs far more than storing the ids, so texts are read once
    encoded = materialized(rows.mapInArrow(encode, "row long, source string, id long, n long, ids binary"))
    sizes = materialized(encoded.select("row", "source", "n"))

    totals = materialized(sizes.groupBy("source").agg(F.sum("n").alias("held"), F.count("*").alias("rows")))
    buckets = F.lit(bucket_count(totals.agg(F.sum("rows")).first()[0] or 0))
    mixed = F.xxhash64("row", F.lit(capacity))
    queued = sum_before(
        sizes.withColumn("mixed", mixed).withColumn("bucket", F.pmod("mixed", buckets)),
        ["source"], "bucket", ["mixed", "row"], "n", "earlier")
    # the share differs by source, lest all sources of a single document be served at once
    share = (F.pmod(F.xxhash64("source", F.lit(capacity)), F.lit(1 << 20)) + 0.5) / (1 << 20)
    served = (F.col("earlier") + share * F.col("n")) / F.col("held")
    timed = queued.drop("bucket").join(broadcast_if_few(totals.drop("rows")), "source").select(
        "row", "n", served.alias("served"), F.lit(0).alias("all"))
    placed = sum_before(timed.withColumn("bucket", F.floor(F.col("served") * buckets)),
                        ["all"], "bucket", ["served", "row"], "n", "begin").select("row", "begin")

    names = ["id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", *["ids"] * keep_ids]

    def lay_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[tuple] = []
            waiting = 0
            for row in zip(*(batch.column(i) for i in range(4))):
                key, stored, n, begin = (value.as_py() for value in row)
                ids = np.frombuffer(stored, f"<u{len(stored) // n}").astype("<u4").tobytes()
                edges = [begin, *range(begin - begin % capacity + capacity, begin + n, capacity), begin + n]
                for first, last in zip(edges, edges[1:]):
                    part = ids[4 * (first - begin):4 * (last - begin)]
                    out.append((key, first - begin, last - first, zlib.crc32(part), n, first // capacity, first % capacity, part))
                    waiting += len(part)
                if waiting > HELD_BYTES:
                    yield pieces_batch(out, names, batch.schema.field(0).type)
                    out, waiting = [], 0
            if out:
                yield pieces_batch(out, names, batch.schema.field(0).type)

    schema = "id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
    pieces = encoded.select("row", "id", "ids", "n").join(placed, "row").select("id", "ids", "n", "begin")
    return pieces.mapInArrow(lay_out, schema + ", ids array<int>" * keep_ids).withColumnRenamed("id", id_column)


def pieces_batch(pieces: list[tuple], names: list[str], id_type: pa.DataType) -> pa.RecordBatch:
    *columns, parts = zip(*pieces)
    arrays = [pa.array(columns[0], id_type), *(pa.array(column, pa.int64()) for column in columns[1:])]
    if "ids" in names:
        ends = np.cumsum([0, *(len(part) // 4 for part in parts)])
        arrays.append(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(parts), "<i4"))))
    return pa.RecordBatch.from_arrays(arrays, names)
