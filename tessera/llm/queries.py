"""The corpus operators applied to a folder of tables, each ``(spark, folder) -> DataFrame``.

Tokenizer files are read from the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import (decontamination, html_text, language_id, near_duplicates, near_vectors, packing, passages,
                         ranked_search, sharding, token_counts, toxicity)
from tessera.llm.corpus import read


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return html_text.extract_text(read(spark, folder, "pages"), "page_id", "html", "url")


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many of its words repeat benchmark passages, and a digest of the items found."""
    found = decontamination.find_contamination(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), "contaminated")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents dealt to 16 shards that each hold the corpus's mixture of sources."""
    return sharding.shard(read(spark, folder, "documents"), 16).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pieces of all documents in sequences of 4096 tokens of constant mixture."""
    return packing.pack(read(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"), keep_ids=False)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, and whether it exceeds a context of 4096."""
    return token_counts.count_tokens(read(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, from a model that never saw the held-out fifth of the labels."""
    docs = read(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = toxicity.fit(docs, read(spark, folder, "labels").where(~held_out))
    return toxicity.score(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Component of every document under a Jaccard similarity of 0.85 of its four-word shingles."""
    return near_duplicates.near_duplicates(read(spark, folder, "documents"), size=4, percent=85)


def vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Links and component of every embedding at a cosine of 0.9."""
    return near_vectors.near_vectors(read(spark, folder, "embeddings"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without 50-byte passages of documents with smaller ids."""
    return passages.remove_repeats(read(spark, folder, "documents"), keep_text=False)


def best_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that match each benchmark item best, to look for paraphrases and sources of it."""
    return ranked_search.search(read(spark, folder, "documents"), read(spark, folder, "benchmark"), k=50)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, from a model that never saw the held-out third of them."""
    docs = read(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = language_id.fit(docs.where(~held_out))
    return language_id.predict(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")
