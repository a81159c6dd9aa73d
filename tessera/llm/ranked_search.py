"""The best documents for each query text, by summed term impacts and bounds on pairs of terms.

A term's impact in a document grows with its rarity in the corpus and its share of the document.
Documents are searched block by block.  Each block has the postings of the queries' terms and, for
the pairs that queries look up together, the highest joint impact among the documents that hold
both.  Terms that seldom peak in the same document get a lower bound that way than the sum of their
maxima.  Units (pairs, or a term left over) are taken from the highest bound down; once the rest
can't lift a document into the ranking, only documents found so far are looked up in it.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.corpus import one_row_per_id
from tessera.sources.tables import materialized

QUERY_TERMS = 500_000  # searched at once and sent to every task, under 50 MB
FIRST_LOOK = 16  # one document in so many gives the scores that others must reach

#: A-Z in lower case, all other ASCII but digits and letters to spaces, bytes of other letters as they are
FOLD = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)).lower()


def terms(text: bytes | None) -> list[bytes]:
    """The runs of digits, letters and non-ASCII characters of a text in UTF-8, in order."""
    return (text or b"").translate(FOLD).split()


def query_terms(queries: DataFrame, item_column: str, text_column: str) -> DataFrame:
    """Distinct ``item`` and ``term``; the texts of a repeated item count as one text."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [set(terms(text.as_py())) for text in batch.column(1)]
            places = np.repeat(np.arange(len(found)), [len(each) for each in found])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(places)), pa.array([t for each in found for t in each], pa.binary())],
                ["item", "term"])

    rows = queries.where(F.col(item_column).isNotNull()).select(
        F.col(item_column).alias("item"), F.col(text_column).cast("binary"))
    return rows.mapInArrow(split, f"item {rows.schema['item'].dataType.simpleString()}, term binary").distinct()


def postings(docs: DataFrame, place: dict[bytes, int]) -> DataFrame:
    """``id``, number of terms ``n``, and places and counts of the query terms that each document holds."""
    wanted = frozenset(place)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, ends, held, counts = [], [0], [], []
            for text in batch.column(1):
                words = terms(text.as_py())
                found = Counter(words)
                hits = wanted.intersection(found)
                sizes.append(len(words))
                held.extend(map(place.__getitem__, hits))
                counts.extend(map(found.__getitem__, hits))
                ends.append(len(held))
            stops = pa.array(ends, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.ListArray.from_arrays(stops, pa.array(held, pa.int32())),
                 pa.ListArray.from_arrays(stops, pa.array(counts, pa.int32()))], ["id", "n", "terms", "counts"])

    return docs.mapInArrow(index, "id long, n long, terms array<int>, counts array<int>")


class Block:
    """The postings of some documents: for each term its documents, in order, and their impacts."""

    def __init__(self, batch: pa.RecordBatch, weights: np.ndarray, n_docs: int, n_terms: int, pairs: set[tuple]):
        self.ids = batch.column(0).to_numpy()
        sizes = batch.column(2).value_lengths().to_numpy()
        held, counts = (batch.column(i).flatten().to_numpy().astype(np.int64) for i in (2, 3))
        order = np.argsort(held, kind="stable")
        held, counts, self.doc = held[order], counts[order], np.repeat(np.arange(len(batch)), sizes)[order]
        length = 50 + 50 * batch.column(1).to_numpy() * n_docs // n_terms
        self.impact = weights[held] * (1_000_000_000 * counts // (1000 * counts + 20 * length[self.doc]))
        present, starts = np.unique(held, return_index=True)
        self.span = dict(zip(present.tolist(), zip(starts.tolist(), [*starts[1:].tolist(), len(held)])))
        self.most = {(t,): int(self.impact[a:b].max()) for t, (a, b) in self.span.items()}
        row = np.zeros(len(batch), np.int64)
        for one, other in pairs:
            if one in self.span and other in self.span:
                (a, b), (c, d) = self.span[one], self.span[other]
                row[self.doc[c:d]] = self.impact[c:d]
                joint = int((self.impact[a:b] + row[self.doc[a:b]]).max())
                self.most[one, other] = max(joint, self.most[other,])
                row[self.doc[c:d]] = 0

    def best(self, units: list[tuple], least: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of all documents that score at least ``least``, which is above 0."""
        here = [tuple(t for t in unit if t in self.span) for unit in units]
        here = sorted((unit for unit in here if unit), key=self.most.__getitem__, reverse=True)
        rest = np.cumsum([0, *(self.most[unit] for unit in reversed(here))])[::-1].tolist()
        score, done = np.zeros(len(self.ids), np.int64), 0
        while rest[done] >= least:
            for t in here[done]:
                a, b = self.span[t]
                score[self.doc[a:b]] += self.impact[a:b]
            done += 1
        found = np.flatnonzero(score + rest[done] >= least) if done else np.zeros(0, int)
        found = found[score[found] > 0]
        score = score[found]
        for k in range(done, len(here)):
            for t in here[k]:
                a, b = self.span[t]
                at = np.minimum(np.searchsorted(self.doc[a:b], found), b - a - 1) + a
                score += np.where(self.doc[at] == found, self.impact[at], 0)
            kept = score + rest[k + 1] >= least
            found, score = found[kept], score[kept]
        return self.ids[found], score


def top(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((ids, -scores))[:k]
    return ids[order], scores[order]


def search_block(index: DataFrame, units: list[list[tuple]], weights: np.ndarray, n_docs: int, n_terms: int,
                 k: int) -> DataFrame:
    """``query`` (its place in ``units``), ``id`` and ``score`` of documents, the ``k`` best of each query among them."""
    pairs = {unit for query in units for unit in query if len(unit) == 2}

    def search(rows: DataFrame, floors: dict[int, int]) -> DataFrame:
        def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            none = np.zeros(0, np.int64)
            best = {q: (none, none) for q in range(len(units))}
            for batch in batches:
                if len(batch):
                    block = Block(batch, weights, n_docs, n_terms, pairs)
                    for q, (ids, scores) in best.items():
                        least = max(floors.get(q, 1), int(scores[-1]) if len(scores) == k else 1)
                        more = block.best(units[q], least)
                        if len(more[0]):
                            best[q] = top(np.concatenate([ids, more[0]]), np.concatenate([scores, more[1]]), k)
            sizes = [len(ids) for ids, _ in best.values()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(np.arange(len(units), dtype=np.int32), sizes)),
                 *(pa.array(np.concatenate([none, *(pair[i] for pair in best.values())])) for i in (0, 1))],
                ["query", "id", "score"])

        return rows.mapInArrow(found, "query int, id long, score long")

    first = ranked(search(index.where(F.pmod(F.xxhash64("id"), F.lit(FIRST_LOOK)) == 0), {}), k)
    # one row for each query
    floors = dict(first.where(F.col("rank") == k).select("query", "score").collect())
    return ranked(search(index, floors), k)


def ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def search(docs: DataFrame, queries: DataFrame, k: int = 50, id_column: str = "doc_id", text_column: str = "text",
           item_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """The ``k`` best documents of each query: the item, ``rank`` from 1, the document's id and ``score``.

    Equal scores are ranked by ascending id, and documents without any of the terms aren't
    ranked.  Ids are integers; documents without one are left out and a repeated id counts once.
    Null and empty texts have no terms, so a query without terms has no rows.  Repeated queries
    count once, those without an item id are left out, and other columns play no part.

    Large sets of queries are searched in parts of about ``QUERY_TERMS`` terms, each with a pass over
    the documents.
    """
    rows = one_row_per_id(docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("binary").alias("text")),
                          "id", "text")
    asked = materialized(query_terms(queries, item_column, item_text_column))
    parts = max(1, -(-asked.count() // QUERY_TERMS))
    out = None
    for part in range(parts):
        found = search_part(rows, asked.where(F.pmod(F.xxhash64("item"), F.lit(parts)) == part), k)
        found = found.select(F.col("item").alias(item_column), "rank", F.col("id").alias(id_column), "score")
        out = found if out is None else out.unionAll(found)
    return out


def search_part(docs: DataFrame, asked: DataFrame, k: int) -> DataFrame:
    """:func:`search` for so few queries that their terms fit into every task."""
    table = asked.toArrow()
    place = {term: i for i, term in enumerate(sorted(set(table["term"].to_pylist())))}
    index = materialized(postings(docs, place))
    n_docs, n_terms = index.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    holders = np.zeros(len(place), np.int64)
    # one row for each query term
    for term, n in index.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holders[term] = n
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in holders.tolist()], np.int64)

    # frequent terms first, so that queries share the pairs whose lists are long
    items: dict = {}
    for item, term in zip(table["item"].to_pylist(), table["term"].to_pylist()):
        items.setdefault(item, []).append(place[term])
    ordered = [sorted(held, key=lambda t: (-holders[t], t)) for held in items.values()]
    units = [[tuple(held[i:i + 2]) for i in range(0, len(held), 2)] for held in ordered]
    found = search_block(index.where(F.size("terms") > 0), units, weights, n_docs, max(1, n_terms), k)
    names = docs.sparkSession.createDataFrame(
        pa.table({"query": pa.array(range(len(items)), pa.int32()), "item": pa.array(list(items), table["item"].type)}))
    return found.join(F.broadcast(names), "query")
