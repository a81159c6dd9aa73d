"""Toxicity scores from subword embeddings averaged into a linear softmax.

A word is the mean of the vectors of its character n-grams, a text the mean of its words, and a
softmax layer over that mean gives the class.  Vectors and layer are trained together, so words
never seen in training, such as misspelt insults, share the vectors of n-grams that were.
After training, a word's pull on the result is one number, which makes scoring a sum.
"""

from __future__ import annotations

import re
import zlib
from array import array
from collections.abc import Collection, Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.corpus import held, release

WORD = re.compile(r"\w+")
BUCKETS = 1 << 18
SIZES = (3, 5, 8)  # n-gram lengths, counting the marks at a word's ends
LONGEST_KEPT = 40  # letters of the words whose pull is kept
LAYER_RATE = 0.05
LEAST_BATCHES = 4  # in which an n-gram must occur to be learnt
KEPT_WORDS = 500_000  # per worker, about 60 MB


def ngrams(word: str) -> array:
    """Buckets of the word's n-grams and of the whole word.

    In scripts without spaces a word may be a whole sentence; the array keeps such runs small.
    """
    marked = f"<{word}>".encode("utf-32-le")
    letters = len(marked) // 4
    found = array("i", (zlib.crc32(marked[4 * i:4 * (i + n)]) % BUCKETS for n in SIZES for i in range(letters - n + 1)))
    found.append(zlib.crc32(marked) % BUCKETS)
    return found


def words_of(text: str | None) -> set[str]:
    """The distinct words, so that a word repeated all over a text counts no more than others."""
    return set(WORD.findall((text or "").lower()))


@dataclass
class Batch:
    """Texts as lists of their distinct words, and words as lists of the n-gram buckets in use."""

    word: np.ndarray  # text after text
    text: np.ndarray
    share: np.ndarray  # of each word in its text
    used: np.ndarray
    gram: np.ndarray  # places in ``used``, word after word
    lengths: np.ndarray  # n-grams of each word
    target: np.ndarray

    @classmethod
    def of(cls, bags: list[list[str]], labels: np.ndarray) -> Batch:
        place = {word: i for i, word in enumerate(dict.fromkeys(chain(["-"], *bags)))}  # never without a word
        grams = [ngrams(word) for word in place]
        used, gram = np.unique(np.fromiter(chain(*grams), np.int32), return_inverse=True)
        sizes = np.array([len(bag) for bag in bags], int)
        text = np.repeat(np.arange(len(bags), dtype=np.int32), sizes)
        word = np.fromiter(map(place.__getitem__, chain(*bags)), np.int32, len(text))
        return cls(word, text, (1 / sizes[text]).astype(np.float32), used, gram.astype(np.int32),
                   np.array([len(g) for g in grams]), np.eye(2, dtype=np.float32)[labels])


def sums(places: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
    """Sum of the rows of ``values`` at each of ``n`` places."""
    return np.stack([np.bincount(places, column, n) for column in values.T], axis=1)


def train(bags: pa.Array, labels: np.ndarray, width: int = 4, epochs: int = 6, batch: int = 64,
          rate: float = 5.0, seed: int = 0) -> tuple[np.ndarray, float]:
    """Pull of each n-gram bucket towards label 1, and the constant term, from texts as lists of distinct words.

    Gradients pass through both means; every step updates the buckets its texts touch with
    Adagrad.  The rate is high since a telling word is a small share of a text.
    """
    rng = np.random.default_rng(seed)
    vectors = rng.normal(0, 0.1, (BUCKETS, width)).astype(np.float32)
    layer, bias = rng.normal(0, 1, (width, 2)).astype(np.float32), np.zeros(2, np.float32)
    seen, seen_layer, seen_bias = (np.full(shape, 1e-8, np.float32) for shape in (BUCKETS, layer.shape, bias.shape))
    order, labels = rng.permutation(len(bags)), np.asarray(labels, int)
    batches = [Batch.of(bags.take(pa.array(rows)).to_pylist(), labels[rows])
               for rows in np.array_split(order, max(1, len(order) // batch))]
    n_batches = np.bincount(np.concatenate([b.used for b in batches]), minlength=BUCKETS)
    common = (n_batches >= min(LEAST_BATCHES, len(batches)))[:, None]
    vectors *= common  # rare n-grams would only learn single texts by heart
    for _ in range(epochs):
        for k in rng.permutation(len(batches)):
            b = batches[k]
            starts = np.cumsum(b.lengths) - b.lengths
            found = vectors[b.used]
            words = np.add.reduceat(found[b.gram], starts, axis=0) / b.lengths[:, None]
            hidden = sums(b.text, words[b.word] * b.share[:, None], len(b.target))
            logits = hidden @ layer + bias
            odds = np.exp(logits - logits.max(1, keepdims=True))
            error = (odds / odds.sum(1, keepdims=True) - b.target) / len(b.target)

            word_step = sums(b.word, (error @ layer.T)[b.text] * b.share[:, None], len(words)) / b.lengths[:, None]
            step = sums(b.gram, np.repeat(word_step, b.lengths, axis=0), len(b.used))
            seen[b.used] += (step ** 2).mean(1)
            vectors[b.used] = found - common[b.used] * rate * step / np.sqrt(seen[b.used])[:, None]
            layer_step, bias_step = hidden.T @ error, error.sum(0)
            seen_layer += layer_step ** 2
            seen_bias += bias_step ** 2
            layer -= LAYER_RATE * layer_step / np.sqrt(seen_layer)
            bias -= LAYER_RATE * bias_step / np.sqrt(seen_bias)
    return vectors @ (layer[:, 1] - layer[:, 0]), float(bias[1] - bias[0])


class WordPulls(dict):
    """Pull of each word towards label 1, the mean of its n-grams' pulls (32-bit floats)."""

    def __init__(self, pulls: bytes):
        super().__init__()
        self.pulls = memoryview(pulls).cast("f")

    def __missing__(self, word: str) -> float:
        found = ngrams(word)
        pull = sum(map(self.pulls.__getitem__, found)) / len(found)
        if len(self) >= KEPT_WORDS:
            self.clear()
        if len(word) <= LONGEST_KEPT:
            self[word] = pull
        return pull


def mean_pulls(bags: Iterable[Collection[str]], pulls: bytes) -> np.ndarray:
    """Mean pull of each text, given by its distinct words; without any, nothing speaks for label 1."""
    known = held(("word pulls", pulls), lambda: WordPulls(pulls))
    return np.array([sum(map(known.__getitem__, words)) / len(words) if words else -np.inf for words in bags], float)


def chances(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logits, -60, 60)))


def calibrate(logits: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Slope and constant that turn logits into log odds, by logistic regression.

    A penalty draws them towards 1 and 0, where they stay without any rows.
    """
    inputs = np.stack([logits, np.ones(len(logits))], axis=1)
    found = start = np.array([1.0, 0.0])
    for _ in range(100):
        p = chances(inputs @ found)
        slope = inputs.T @ (weights * (p - labels)) + found - start
        step = np.linalg.solve((inputs.T * (weights * p * (1 - p))) @ inputs + np.eye(2), slope)
        found = found - step / max(1.0, float(np.linalg.norm(step)))
    return found


def fit(docs: DataFrame, labels: DataFrame, max_rows: int = 3000, max_words: int = 2000, id_column: str = "doc_id",
        text_column: str = "text", label_column: str = "toxic") -> tuple[np.ndarray, float]:
    """Train on at most ``max_rows`` labelled texts of each class, those of smallest id hash.

    Executors turn them into lists of distinct words, of at most ``max_words`` drawn from the whole text,
    and only these lists come to the driver.  A model is surer of texts that it learnt than of
    new ones, so a first model trained without a fifth of the sample is calibrated on that fifth,
    each class weighing as much as among all labels, and the final one learns from all.  Rows without
    words or label are not learnt from; without any label every text scores 0.5, and with one class
    only near that class.
    """
    labels = labels.where(F.col(label_column).isin(0, 1)).select(id_column, F.col(label_column).alias("_label"))
    order = F.xxhash64(id_column)
    chosen = [labels.where(F.col("_label") == label).orderBy(order, id_column).limit(max_rows) for label in (0, 1)]
    rows = docs.select(id_column, text_column).where(F.col(text_column).isNotNull()).join(
        F.broadcast(chosen[0].union(chosen[1])), id_column).select(F.xxhash64(id_column).alias("key"), F.col(text_column).alias("text"), F.col("_label").cast("int").alias("label"))

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).to_pylist()
            bags = [sorted(sorted(words_of(text), key=lambda word: zlib.crc32(word.encode()))[:max_words]) for text in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([zlib.crc32(text.encode()) for text in texts], pa.int64()), batch.column(2),
                 pa.array(bags, pa.list_(pa.string()))], ["key", "text", "label", "words"])

    found = rows.mapInArrow(split, "key long, text long, label int, words array<string>").where(F.size("words") > 0).toArrow().sort_by(
        [("key", "ascending"), ("text", "ascending")])
    if not found.num_rows:
        return np.zeros(BUCKETS, np.float32), 0.0
    bags, targets = found["words"].combine_chunks(), found["label"].to_numpy().astype(int)
    aside = found["text"].to_numpy() % 5 == 0  # copies of a text stay together
    learnt = np.flatnonzero(~aside | aside.all())
    pulls, constant = train(bags.take(pa.array(learnt)), targets[learnt])
    logits = mean_pulls((bag.as_py() for bag in bags.filter(pa.array(aside))), pulls.astype(np.float32).tobytes()) + constant
    release()
    counts = dict(labels.groupBy("_label").count().collect())
    weights = np.array([max(1, counts.get(label, 0) / max_rows) for label in (0, 1)])
    slope, shift = calibrate(logits, targets[aside], weights[targets[aside]])
    pulls, constant = train(bags, targets)
    return pulls * slope, float(constant * slope + shift)


def scores(texts: pa.Array, pulls: bytes, constant: float) -> np.ndarray:
    return chances(mean_pulls((words_of(text.as_py()) for text in texts), pulls) + constant)


def score(docs: DataFrame, model: tuple[np.ndarray, float], id_column: str = "doc_id",
          text_column: str = "text") -> DataFrame:
    """``id_column``, ``score`` (0 to 1, likelier toxic above) and ``predicted`` (1 from 0.5) per row.

    Whole texts are scored; null texts and texts without words score 0.
    Repeated rows are scored each; columns other than these two play no part.
    """
    pulls, constant = model[0].astype(np.float32).tobytes(), model[1]

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = scores(batch.column(1), pulls, constant)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found)], ["id", "score"])

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(scored, f"id {kind}, score double").select(
        F.col("id").alias(id_column), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def drop_toxic(docs: DataFrame, model: tuple[np.ndarray, float], text_column: str = "text") -> DataFrame:
    """``docs`` without the rows whose text scores 0.5 or more, all columns kept."""
    pulls, constant = model[0].astype(np.float32).tobytes(), model[1]
    place = docs.columns.index(text_column)

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(scores(batch.column(place), pulls, constant) < 0.5))

    return docs.mapInArrow(kept, docs.schema)
