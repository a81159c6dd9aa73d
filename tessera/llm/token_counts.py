"""Token counts under a sentencepiece model, most of them read from a table of whole tokens.

No piece of the vocabulary continues past a space, so a text's tokens are those of its parts,
each part being a run of spaces with the characters up to the next space.  Loading the model
proves which vocabulary strings encode alone as one token; parts among them count as one
without any merging.  Only the other parts are merged, once for each distinct part and worker.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"  # stands for a space in the vocabulary, and counts as one in a text
PART = re.compile(" +[^ ]*")
KEPT_PARTS = 1_000_000  # per worker, about 150 MB
LONGEST_KEPT = 48


class PartCounts(dict):
    """Tokens of each part of a text; parts not seen yet are merged when asked for."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        super().__init__()
        self.processor = SentencePieceProcessor(model_proto=model)
        pieces = [self.processor.id_to_piece(i) for i in range(self.processor.get_piece_size())]
        if any(SPACE in piece.lstrip(SPACE) for piece in pieces):
            raise ValueError("a piece of this vocabulary continues past a space")
        words = [piece[1:] for piece in pieces if piece.startswith(SPACE) and len(piece.lstrip(SPACE)) >= 1]
        words = [word.replace(SPACE, " ") for word in words]
        self.whole = {" " + word: 1 for word, ids in zip(words, self.processor.encode(words)) if len(ids) == 1}
        # a space at a text's end can't be encoded alone
        self.whole[" "] = len(self.processor.encode("a ")) - len(self.processor.encode("a"))
        self.update(self.whole)

    def __missing__(self, part: str) -> int:
        count = len(self.processor.encode(part[1:]))
        if len(part) <= LONGEST_KEPT:
            if len(self) >= KEPT_PARTS:
                self.clear()
                self.update(self.whole)
            self[part] = count
        return count

    def count(self, text: str) -> int:
        if not text:
            return 0
        return sum(map(self.__getitem__, PART.findall(" " + text.replace(SPACE, " "))))


@lru_cache(maxsize=2)
def part_counts(model: bytes) -> PartCounts:
    """One table for each worker, kept from task to task."""
    return PartCounts(model)


def count_tokens(docs: DataFrame, model_path: str, limit: int = 4096,
                 id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id_column``, ``n_bytes``, ``n_tokens`` and ``over_limit`` for each row of ``docs``.

    Counts are those of the library without begin or end tokens; names of control tokens
    inside a text are ordinary text.  A null text counts as empty; repeated rows are counted
    each; other columns are ignored, whatever their names.
    """
    with open(model_path, "rb") as file:
        model = file.read()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = part_counts(model)
        for batch in batches:
            tokens = [counts.count(text.as_py()) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(tokens, pa.int64())], ["id", "n_bytes", "n_tokens"])

    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = docs.select(F.col(id_column).alias("id"), text.alias("text"),
                       F.octet_length(text).cast("long").alias("n_bytes"))
    kind = rows.schema["id"].dataType.simpleString()
    counted = rows.mapInArrow(count, f"id {kind}, n_bytes long, n_tokens long")
    return counted.select(F.col("id").alias(id_column), "n_bytes", "n_tokens",
                          (F.col("n_tokens") > limit).alias("over_limit"))
