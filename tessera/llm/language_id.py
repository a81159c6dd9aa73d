"""Language of a text from averaged subword embeddings and a linear softmax.

Every run of two to four characters of a word, with a space for each end of the word, is hashed to
one of a fixed number of vectors.  Their mean over the whole text goes through a softmax layer.
Vectors and layer are trained together by stochastic gradient descent.  Labelled texts kept from
training then show how far the model's confidence can be trusted: they set the softmax's
temperature and the confidence below which a prediction is rejected.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 17  # of a subword's hash
SIZES = (2, 3, 4)
AT_ONCE = 1 << 18  # characters, so that long texts take no more memory
UNKNOWN = "und"


@lru_cache(maxsize=1)
def letters() -> np.ndarray:
    """For each code point 2 for a letter, 1 for a mark that belongs to one, else 0."""
    return np.array([{"L": 2, "M": 1}.get(unicodedata.category(chr(c))[0], 0) for c in range(0x110000)], np.uint8)


def subwords(text: str) -> Iterator[np.ndarray]:
    """Hashes of the subwords of a text, part by part; none if it has no letter."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), np.uint32)
    kinds = letters()[codes]
    if not (kinds == 2).any():
        return
    inside = kinds > 0
    codes = np.where(inside, codes, 32).astype(np.uint32)
    for start in range(0, len(codes), AT_ONCE):
        for size in SIZES:
            stop = min(start + AT_ONCE, len(codes) - size + 1)
            if stop > start:
                hashed = np.full(stop - start, size, np.uint32)
                whole = inside[start:stop] | inside[start + size - 1:stop + size - 1]
                for k in range(size):
                    hashed = (hashed ^ codes[start + k:stop + k]) * np.uint32(0x9E3779B1)
                    hashed ^= hashed >> np.uint32(15)
                    if 0 < k < size - 1:
                        whole = whole & inside[start + k:stop + k]
                yield hashed[whole] >> np.uint32(32 - BITS)


@dataclass
class Model:
    languages: list[str]
    vectors: np.ndarray
    layer: np.ndarray
    constant: np.ndarray
    sharpness: float = 1.0  # the inverse of the temperature
    least: float = 0.0  # confidence of accepted predictions

    def chances(self, means: np.ndarray) -> np.ndarray:
        logits = (means @ self.layer + self.constant) * self.sharpness
        odds = np.exp(logits - logits.max(axis=1, keepdims=True))
        return odds / odds.sum(axis=1, keepdims=True)

    def mean(self, text: str | None) -> np.ndarray | None:
        """Mean vector of a text's subwords; None without letters."""
        total, n = np.zeros(self.vectors.shape[1]), 0
        for part in subwords(text or ""):
            total += self.vectors[part].sum(axis=0, dtype=float)
            n += len(part)
        return total / n if n else None


def train(bags: list[np.ndarray], labels: np.ndarray, languages: list[str], width: int = 8, epochs: int = 5,
          batch: int = 32, rate: float = 0.5, seed: int = 0) -> Model:
    """Vectors and layer that tell the languages of ``bags`` of subwords apart; steps shrink as Adagrad's do."""
    rng = np.random.default_rng(seed)
    vectors = rng.normal(0, 0.1, (1 << BITS, width)).astype(np.float32)
    layer, constant = np.zeros((width, len(languages)), np.float32), np.zeros(len(languages), np.float32)
    layer += rng.normal(0, 0.5, layer.shape)
    seen, seen_layer, seen_constant = np.full(len(vectors), 1e-6), np.full(layer.shape, 1e-6), np.full(constant.shape, 1e-6)
    for _ in range(epochs):
        for rows in np.array_split(rng.permutation(len(bags)), max(1, len(bags) // batch)):
            held, sizes = np.concatenate([bags[i] for i in rows]), np.array([len(bags[i]) for i in rows])
            means = np.add.reduceat(vectors[held], np.cumsum(sizes) - sizes, axis=0) / sizes[:, None]
            logits = means @ layer + constant
            odds = np.exp(logits - logits.max(axis=1, keepdims=True))
            error = odds / odds.sum(axis=1, keepdims=True)
            error[np.arange(len(rows)), labels[rows]] -= 1
            error /= len(rows)

            used, place = np.unique(held, return_inverse=True)
            each = np.repeat(error @ layer.T / sizes[:, None], sizes, axis=0)
            step = np.stack([np.bincount(place, column, len(used)) for column in each.T], axis=1)
            seen[used] += (step ** 2).mean(axis=1)
            vectors[used] -= rate * step / np.sqrt(seen[used])[:, None]
            layer_step, constant_step = means.T @ error, error.sum(axis=0)
            seen_layer += layer_step ** 2
            seen_constant += constant_step ** 2
            layer -= 0.1 * layer_step / np.sqrt(seen_layer)
            constant -= 0.1 * constant_step / np.sqrt(seen_constant)
    return Model(languages, vectors, layer, constant)


def calibrate(model: Model, means: np.ndarray, labels: np.ndarray, wrong: float) -> None:
    """Set the sharpness that makes the true languages likeliest, then the least confidence.

    Among the texts at or above that confidence at most a share of ``wrong`` is misjudged.
    """
    def loss(sharpness: float) -> float:
        model.sharpness = sharpness
        return -np.log(np.maximum(model.chances(means)[np.arange(len(labels)), labels], 1e-12)).mean()

    model.sharpness = min(np.geomspace(0.05, 20, 61).tolist(), key=loss)
    chances = model.chances(means)
    order = np.argsort(-chances.max(axis=1), kind="stable")
    confidence = chances.max(axis=1)[order]
    missed = np.cumsum(chances.argmax(axis=1)[order] != labels[order])
    good = np.flatnonzero(missed <= wrong * np.arange(1, len(order) + 1))
    model.least = float(confidence[good[-1]]) if len(good) else 1.0
    if len(good) == len(order):  # nothing seen speaks for a limit
        model.least = 1 / len(model.languages)


def fit(docs: DataFrame, max_rows: int = 1500, max_subwords: int = 400, wrong: float = 0.01, id_column: str = "doc_id",
        text_column: str = "text", language_column: str = "lang") -> Model | None:
    """A model of the languages in ``docs``, learnt from about ``max_rows`` texts of each.

    Those are chosen by the hash of their ids, so there is no window over all rows of a language.
    Executors reduce each to ``max_subwords`` subwords drawn from the whole text, and only these come to
    the driver.  A fifth of the texts is kept for calibration.  Rows without text, letters or
    language are not learnt from; None if nothing is left.
    """
    known = docs.where(F.col(language_column).isNotNull() & F.col(text_column).isNotNull())
    # one row for each language
    counts = {row[0]: row[1] for row in known.groupBy(language_column).count().collect()}
    if not counts:
        return None
    share = F.create_map(*(F.lit(x) for name, n in counts.items() for x in (name, min(1.0, max_rows / n))))
    place = (F.pmod(F.xxhash64(id_column, F.lit("language")), F.lit(1 << 30)) / (1 << 30))
    rows = known.withColumn("_share", share[F.col(language_column)]).where(place < F.col("_share")).select(
        F.col(language_column).cast("string").alias("language"), F.col(text_column).alias("text"))

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bags = []
            for text in batch.column(1):
                found = np.concatenate([np.zeros(0, np.uint32), *subwords(text.as_py())])
                if len(found) > max_subwords:
                    found = np.random.default_rng(len(found)).choice(found, max_subwords, replace=False)
                bags.append(found.astype(np.int32))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bags, pa.list_(pa.int32()))], ["language", "bag"])

    sample = rows.mapInArrow(reduce, "language string, bag array<int>").where(F.size("bag") > 0).orderBy("language", "bag").toArrow()
    if not sample.num_rows:
        return None
    languages = sorted(set(sample["language"].to_pylist()))
    labels = np.array([languages.index(name) for name in sample["language"].to_pylist()])
    bags = [np.asarray(bag, np.int64) for bag in sample["bag"].to_pylist()]
    aside = np.array([int(bag.sum()) % 5 == 0 for bag in bags])  # copies of a text stay together
    learnt = np.flatnonzero(~aside | aside.all())
    model = train([bags[i] for i in learnt], labels[learnt], languages)
    if aside.any():
        calibrate(model, np.stack([model.vectors[bag].mean(axis=0) for bag, kept in zip(bags, aside) if kept]), labels[aside], wrong)
    return model


def predict(docs: DataFrame, model: Model | None, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id_column``, ``lang_pred``, its ``score`` (0 to 1) and ``accepted`` for every row.

    Whole texts are read.  Null texts and those without a letter are ``und`` with score 0, never accepted;
    so is everything if there is no model.  A prediction is accepted if its score reaches the model's
    least confidence.  Repeated rows are judged each, and other columns play no part.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    if model is None:
        return rows.select(F.col("id").alias(id_column), F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"),
                           F.lit(False).alias("accepted"))

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            means = [model.mean(text.as_py()) for text in batch.column(1)]
            read = np.array([mean is not None for mean in means], bool)
            score, best = np.zeros(len(means)), np.full(len(means), len(model.languages))
            if read.any():
                chances = model.chances(np.stack([mean for mean in means if mean is not None]))
                score[read], best[read] = chances.max(axis=1), chances.argmax(axis=1)
            names = pa.array([*model.languages, UNKNOWN]).take(pa.array(best))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), names, pa.array(score), pa.array(read & (score >= model.least))],
                ["id", "lang_pred", "score", "accepted"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(judged, f"id {kind}, lang_pred string, score double, accepted boolean").withColumnRenamed("id", id_column)
