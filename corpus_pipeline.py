"""From raw documents to packed training sequences: filter, deduplicate, decontaminate, pack.

``STAGES`` lists the steps in order.  Each takes (spark, docs, folder) and returns the documents it
keeps, with their columns; the last returns pieces of training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import decontamination, near_duplicates, packing, passages, toxicity
from tessera.llm.corpus import read
from tessera.llm.queries import tokenizer_file
from tessera.sources.tables import materialized


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that a classifier trained on the labelled ones doesn't find toxic."""
    return toxicity.drop_toxic(docs, toxicity.fit(docs, read(spark, folder, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles."""
    return near_duplicates.keep_one_of_each(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Texts without passages of 50 bytes that an earlier document holds."""
    return passages.without_repeats(docs).withColumn("n_chars", F.char_length("text").cast("long"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents of which less than a twentieth repeats benchmark items."""
    return decontamination.decontaminate(docs, read(spark, folder, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Training sequences of 4096 tokens that keep the mixture of sources."""
    return packing.pack(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents, each stored before the next."""
    docs = read(spark, folder, "documents")
    for _, stage in STAGES[:-1]:
        docs = materialized(stage(spark, docs, folder))
    return STAGES[-1][1](spark, docs, folder)
