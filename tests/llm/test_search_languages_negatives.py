"""Ranked search and hard negatives against brute force, language identification on held-out texts.

All texts here are made up for the tests.
"""
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm import hard_negatives, language_id, ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def terms_of(text):
    return TERM.findall((text or "").translate(LOWER))


def ranking(docs, items, k):
    """The ranking by its definition, one document at a time."""
    bags = {i: Counter(terms_of(text)) for i, text in docs}
    sizes = {i: sum(bag.values()) for i, bag in bags.items()}
    n_docs, total = sum(n > 0 for n in sizes.values()), sum(sizes.values())
    holders = Counter(term for bag in bags.values() for term in bag)
    found = set()
    for item, text in items:
        scores = []
        for i, bag in bags.items():
            m = 50 + 50 * sizes[i] * n_docs // total
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[t] + 1))) * (10 ** 9 * bag[t] // (1000 * bag[t] + 20 * m))
                        for t in set(terms_of(text)) if bag[t])
            if score > 0:
                scores.append((-score, i))
        found |= {(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1)}
    return found


@pytest.fixture(scope="module")
def collection():
    rng = random.Random(5)
    words = [a + b for a in "Ba de ki lo mü".split() for b in "ra te si no vu la x1".split()]
    weights = [1 / (i + 1) for i in range(len(words))]
    docs = [(i, " ".join(rng.choices(words, weights, k=rng.choice([2, 10, 60])))) for i in range(400)]
    docs += [(i, docs[i - 400][1]) for i in range(400, 420)]  # ties
    docs += [(500, None), (501, ""), (502, "--- ..."), (503, "É! ba'RA_ﬁ " * 3000), (-7, "bara")]
    items = [(i, " ".join(rng.choices(words, k=rng.choice([1, 4, 12])))) for i in range(12)]
    return docs, items + [(50, None), (51, "?!"), (52, "unseen"), (53, "bara unseen É")]


@pytest.mark.parametrize("k, batch", [(5, 10_000), (50, 30), (1000, 10_000)])
def test_search_equals_the_definition(spark, collection, k, batch):
    docs, items = collection
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        found = ranked_search.search(
            spark.createDataFrame([(*row, 1.5) for row in docs], "doc_id long, text string, score double"),
            spark.createDataFrame([(*row, 0) for row in items], "item_id int, text string, rank int"), k)
        assert found.columns == ["item_id", "rank", "doc_id", "score"]
        rows = [tuple(row) for row in found.collect()]
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert len(rows) == len(set(rows)) and set(rows) == ranking(docs, items, k)


def test_search_in_parts_and_with_odd_rows(spark, collection, monkeypatch):
    docs, items = collection
    monkeypatch.setattr(ranked_search, "QUERY_TERMS", 10)
    found = ranked_search.search(
        spark.createDataFrame([*docs, docs[3], (None, "bara")], "doc_id long, text string"),
        spark.createDataFrame([*items, items[0], (None, "bara")], "item_id int, text string"), 20)
    rows = [tuple(row) for row in found.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == ranking(docs, items, 20)


def test_search_on_empty_tables(spark, collection):
    docs, items = (spark.createDataFrame(rows, f"{name} int, text string") for rows, name in zip(collection, ["doc_id", "item_id"]))
    assert ranked_search.search(docs.limit(0), items).isEmpty()
    assert ranked_search.search(docs, items.limit(0)).isEmpty()


def negatives(rows, anchors, positives, count):
    """Hard negatives by their definition."""
    width = max([len(v) for _, v, _ in rows if v is not None], default=0)
    sound = {i: (label, np.array([math.floor(256 * x) for x in v] + [0] * (width - len(v)), np.int64)) for i, v, label in rows
             if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    found = set()
    for a in (i for i in sound if anchors(i)):
        scored = sorted((-int(v @ sound[a][1]), i, label == sound[a][0]) for i, (label, v) in sound.items() if i != a)
        for p, positive, _ in [row for row in scored if row[2]][:positives]:
            fit = [(n, i) for n, i, same in scored if not same and 30 * -p <= 100 * -n <= 90 * -p][:count]
            found |= {(a, positive, rank, i, -p, -n) for rank, (n, i) in enumerate(fit, 1)}
    return found


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(6, 12))
    rows = []
    for i in range(900):
        v = centres[rng.integers(6)] + rng.normal(size=12) * rng.choice([0.1, 0.8])
        rows.append((i, (v * rng.choice([0.05, 0.3, 2.0])).tolist(), int(rng.integers(4))))
    rows += [(i, rows[i - 900][1], 3) for i in range(900, 930)]  # ties
    odd = [None, [], [0.0] * 12, [float("nan")] * 12, [float("inf"), *[1.0] * 11], [None, *[1.0] * 11], [1.0, 2.0]]
    return rows + [(1000 + 10 * i + j, v, label) for i, v in enumerate(odd) for j, label in enumerate([0, None])]


@pytest.mark.parametrize("batch", [10_000, 40])
def test_hard_negatives_equal_the_definition(spark, vectors, monkeypatch, batch):
    if batch == 40:
        monkeypatch.setattr(hard_negatives, "ANCHOR_BYTES", 4000)
    table = spark.createDataFrame([(*row, 0) for row in [*vectors, (None, [1.0], 1), vectors[5]]],
                                  "vec_id long, embedding array<double>, label int, rank int")
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        rows = [tuple(row) for row in hard_negatives.hard_negatives(table, lambda i: i % 20 == 0).collect()]
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert len(rows) == len(set(rows)) and set(rows) == negatives(vectors, lambda i: i % 20 == 0, 5, 10)


def test_angles_leave_most_far_vectors_unscored():
    import pyarrow as pa

    rng = np.random.default_rng(1)
    centres = np.linalg.qr(rng.normal(size=(16, 16)))[0][:8]
    vectors = np.round(1000 * (np.repeat(centres, 100, axis=0) + 0.02 * rng.normal(size=(800, 16))))
    towards = hard_negatives.directions(vectors, 8)
    norms, found = hard_negatives.angles(vectors, towards)
    near = found.argmin(axis=1)
    tile = hard_negatives.Tile(pa.RecordBatch.from_arrays(
        [pa.array(range(800)), pa.array([0] * 800), pa.array(list(vectors)), pa.array(near), pa.array(found.min(axis=1)), pa.array(norms)],
        ["id", "label", "v", "near", "angle", "norm"]), 16)
    low = np.array([0.9 * norms[0] ** 2])
    places, scores = tile.scored(vectors[0], list(tile.windows(norms[:1], found[:1], low, np.array([1e18]))), 0)
    assert set(tile.ids[places[scores >= low]]) == set(np.flatnonzero(vectors @ vectors[0] >= low)) and len(places) < 200


def test_hard_negatives_of_nothing(spark, vectors):
    table = spark.createDataFrame(vectors, "vec_id long, embedding array<double>, label int")
    assert hard_negatives.hard_negatives(table.limit(0), lambda i: i % 20 == 0).isEmpty()
    assert hard_negatives.hard_negatives(table, lambda i: i < 0).isEmpty()


ENDINGS = {"aa": "ing the tion and er of".split(), "bb": "ción os que el mente ña".split(), "cc": "ung der sch ein keit ü".split(),
           "dd": "ость на ый это и ско".split()}


@pytest.fixture(scope="module")
def languages(spark):
    rng = random.Random(8)
    rows = []
    for i in range(1200):
        name = rng.choice(list(ENDINGS))
        stem = lambda: "".join(rng.choice("abdeilmnorst") for _ in range(rng.randint(0, 3)))
        rows.append((i, " ".join(stem() + rng.choice(ENDINGS[name]) for _ in range(rng.choice([4, 30, 100]))), name))
    return rows


def test_languages_of_held_out_texts(spark, languages):
    model = language_id.fit(spark.createDataFrame(languages[:800], "doc_id int, text string, lang string"))
    held_out = languages[800:] + [(2000, None, "und"), (2001, "", "und"), (2002, "123 -- !?", "und"), (2003, languages[0][1] * 9000, languages[0][2])]
    found = language_id.predict(spark.createDataFrame(held_out, "doc_id int, text string, score string"), model)
    rows = {row.doc_id: row for row in found.collect()}
    right = [rows[i].lang_pred == name for i, _, name in held_out]
    assert len(rows) == len(held_out) and sum(right) >= 0.98 * len(right) and all(right[-4:])
    assert all(0 <= row.score <= 1 for row in rows.values()) and not rows[2000].accepted
    accepted = [right[k] for k, (i, _, _) in enumerate(held_out) if rows[i].accepted]
    assert len(accepted) > 0.9 * len(right) and sum(accepted) >= 0.98 * len(accepted)


def test_subwords_of_long_texts_are_read_whole(monkeypatch):
    text = "Größe, naïve x 한국어 " * 50
    whole = np.sort(np.concatenate(list(language_id.subwords(text))))
    monkeypatch.setattr(language_id, "AT_ONCE", 17)
    assert (np.sort(np.concatenate(list(language_id.subwords(text)))) == whole).all()


def test_languages_without_labels(spark, languages):
    docs = spark.createDataFrame(languages[:5], "doc_id int, text string, lang string")
    model = language_id.fit(docs.withColumn("lang", F.lit(None).cast("string")))
    assert model is None and {row.lang_pred for row in language_id.predict(docs, model).collect()} == {"und"}
    one = language_id.fit(docs.withColumn("lang", F.lit("xx")))
    assert {row.lang_pred for row in language_id.predict(docs, one).collect()} == {"xx"}
    assert language_id.predict(docs.limit(0), one).isEmpty()
