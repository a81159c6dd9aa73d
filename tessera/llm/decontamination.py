"""Find benchmark passages in training documents by word n-grams, with DataFrame functions only.

Every run of 13 words of a benchmark item is a window; hashes of the windows are broadcast, the
hashes of all runs of words in the documents look them up, and hits are verified word by word.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.corpus import free_name, one_row_per_id, with_row_numbers
from tessera.sources.tables import materialized

WINDOW = 13
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"  # all ASCII but digits and lower-case letters
BLOCK_WINDOWS = 100_000  # broadcast at once, about 50 MB


def words(text: Column) -> Column:
    """The words of a text with A-Z in lower case; a null text has none."""
    text = F.coalesce(text, F.lit(""))
    ascii_only = F.octet_length(text) == F.char_length(text)
    lower = F.when(ascii_only, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))
    return F.array_remove(F.split(lower, SEPARATORS, -1), "")


def item_windows(benchmark: DataFrame, item_column: str, text_column: str, window: int) -> DataFrame:
    """Each distinct window with its hash, length and the items that hold it, as strings."""
    size = F.least(F.size("words"), F.lit(window))
    return (
        benchmark.select(F.col(item_column).cast("string").alias("item"), words(F.col(text_column)).alias("words"))
        .where(F.size("words") > 0)
        .select("item", "words", size.alias("length"),
                F.explode(F.sequence(F.lit(1), F.size("words") - size + 1)).alias("at"))
        .select("item", "length", F.slice("words", F.col("at"), F.col("length")).alias("window"))
        .groupBy("window", "length").agg(F.collect_set("item").alias("items"))
        .withColumn("key", F.xxhash64("window"))
    )


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, least_share: float = 0.05,
                       id_column: str = "doc_id", text_column: str = "text",
                       item_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """``n_words``, ``n_hit`` words inside benchmark windows, ``items`` found and ``contaminated`` per document.

    An item with fewer words than ``window`` is one window; one without words is none.  A
    document is contaminated if it has a hit and hits make up ``least_share`` of its words.
    Null and empty texts have no words.  Rows without an id are left out, a repeated id counts
    once, repeated items and other columns change nothing, and an empty benchmark hits nothing.
    """
    rows = one_row_per_id(docs, id_column, text_column).select(
        F.col(id_column).alias("id"), words(F.col(text_column)).alias("words"))
    windows = materialized(item_windows(benchmark, item_column, item_text_column, window))
    # one row for each length there is, at most ``window``
    sizes = {r.length: r.n for r in windows.groupBy("length").agg(F.count("*").alias("n")).orderBy("length").collect()}

    # runs of every length from every word, so the texts are read once whatever lengths the items have
    shortest = min(sizes, default=window)
    runs = rows.where(F.size("words") >= shortest).select(
        "id", "words", F.explode(F.sequence(F.lit(1), F.size("words") - shortest + 1)).alias("at"))
    if len(sizes) > 1:
        runs = runs.select("*", F.explode(F.array(*map(F.lit, sizes))).alias("run")).where(
            F.col("at") + F.col("run") <= F.size("words") + 1)
    else:
        runs = runs.withColumn("run", F.lit(shortest))
    run_words = F.slice("words", F.col("at"), F.col("run"))
    runs = runs.withColumn("run_key", F.xxhash64(run_words))
    found = None
    blocks = -(-sum(sizes.values()) // BLOCK_WINDOWS)  # a benchmark too large to broadcast at once goes in blocks
    for block in range(blocks):
        part = windows.where(F.pmod("key", F.lit(blocks)) == block).drop("length")
        hits = runs.join(F.broadcast(part), (F.col("run_key") == F.col("key")) & (run_words == F.col("window"))).select(
            "id", F.sequence(F.col("at"), F.col("at") + F.col("run") - 1).alias("places"), "items")
        found = hits if found is None else found.unionAll(hits)

    counts = rows.select("id", F.size("words").cast("long").alias("n_words"))
    distinct = lambda name: F.array_distinct(F.flatten(F.collect_list(name)))
    if found is None:
        joined = counts.withColumns({"n_hit": F.lit(0), "items": F.array().cast("array<string>")})
    else:
        per_doc = found.groupBy("id").agg(F.size(distinct("places")).alias("n_hit"), distinct("items").alias("items"))
        joined = counts.join(per_doc, "id", "left")
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    return joined.select(
        F.col("id").alias(id_column), "n_words", n_hit.alias("n_hit"),
        F.array_sort(F.coalesce("items", F.array().cast("array<string>"))).alias("items"),
        ((n_hit > 0) & (n_hit >= F.col("n_words") * F.lit(str(least_share)).cast("decimal(9,6)"))).alias("contaminated"),
    )


def decontaminate(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text", **options) -> DataFrame:
    """``docs`` without the contaminated documents, all columns kept.

    Every row is judged by its own text, also where ids are missing or repeated.
    """
    row = free_name(docs, "row")
    rows = with_row_numbers(docs, id_column, text_column, row)
    found = find_contamination(rows, benchmark, id_column=row, text_column=text_column, **options)
    return rows.join(found.where("contaminated").select(row), row, "left_anti").select(*docs.columns)
