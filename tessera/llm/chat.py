"""Chat transcripts as one marked-up string per conversation, assembled as columns of bytes.

A turn becomes ``<|im_start|>role\\ntext<|im_end|>\\n``.  The bytes of a whole batch are laid out at
once: segment lengths give offsets, offsets give scatter indices, and headers and contents are
copied into one buffer that becomes the Arrow column without another copy.

Contents can't forge marks: between ``<`` and ``|`` a backslash is put in, after any that stand
there already, so removing one restores every text.  In roles, line breaks are written ``\\n``.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = b"<|im_start|>", b"<|im_end|>\n"
TURN = re.compile(rb"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.DOTALL)


def escaped(texts: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(texts, r"<(\\*)\|", r"<\\\1|")


def unescaped(text: bytes) -> bytes:
    return re.sub(rb"<\\(\\*)\|", rb"<\1|", text)


def escaped_roles(roles: pa.Array) -> pa.Array:
    return escaped(pc.replace_substring(pc.replace_substring(roles, "\\", "\\\\"), "\n", "\\n"))


def unescaped_role(role: bytes) -> bytes:
    return re.sub(rb"\\(.)", lambda m: b"\n" if m[1] == b"n" else m[1], unescaped(role))


def assemble(segments: list[pa.Array | bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Rows' segments one after another in one buffer, and where each segment of each row starts.

    A segment is a column of binary values, or bytes that every row repeats.  The second result
    has a row per row and a column per segment, and the end as its last value.
    """
    rows = next(len(s) for s in segments if isinstance(s, pa.Array))
    lengths = np.empty((rows, len(segments)), np.int64)
    for k, segment in enumerate(segments):
        lengths[:, k] = len(segment) if isinstance(segment, bytes) else np.asarray(pc.binary_length(segment))
    edges = np.concatenate([[0], np.cumsum(lengths.ravel())])
    starts = edges[:-1].reshape(lengths.shape)
    out = np.empty(int(edges[-1]), np.uint8)
    for k, segment in enumerate(segments):
        if isinstance(segment, bytes):
            out[starts[:, k, None] + np.arange(len(segment))] = np.frombuffer(segment, np.uint8)
            continue
        segment = segment.cast(pa.large_binary())
        offsets = np.frombuffer(segment.buffers()[1], np.int64)[segment.offset:segment.offset + rows + 1]
        content = np.frombuffer(segment.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
        shift = np.repeat(starts[:, k] - (offsets[:-1] - offsets[0]), lengths[:, k])
        out[np.arange(len(content)) + shift] = content
    return out, np.append(starts.ravel(), edges[-1])


def format_batch(rows: pa.Table, loss_role: str) -> pa.RecordBatch:
    """One row per conversation; ``rows`` holds whole conversations in order of turns."""
    column = lambda name: rows[name].combine_chunks()
    ids = column("id")
    changed = np.ones(len(ids), bool)
    if len(ids) > 1:
        same = pc.equal(ids[1:], ids[:-1]).fill_null(False)
        both_null = pc.and_(pc.is_null(ids[1:]), pc.is_null(ids[:-1]))
        changed[1:] = ~np.asarray(pc.or_(same, both_null))
    first = np.flatnonzero(changed)
    contents = escaped(column("text"))
    out, starts = assemble([OPEN, escaped_roles(column("role")), b"\n", contents, CLOSE])
    edges = np.append(starts[:-1].reshape(-1, 5)[first, 0], starts[-1])
    large = len(out) > 2**31 - 1
    formatted = (pa.LargeStringArray if large else pa.StringArray).from_buffers(
        len(first), pa.py_buffer(edges.astype(np.int64 if large else np.int32)), pa.py_buffer(out))

    spoken = np.flatnonzero(np.asarray(pc.equal(column("role"), loss_role)))
    places = starts[:-1].reshape(-1, 5)[spoken]
    owner = np.searchsorted(first, spoken, "right") - 1
    span_edges = pa.array(np.searchsorted(owner, np.arange(len(first) + 1)), pa.int32())
    spans = pa.StructArray.from_arrays(
        [pa.array(places[:, 3] - edges[owner]), pa.array(places[:, 4] - places[:, 3])], ["start", "length"])
    turns = np.diff(np.append(first, len(ids)))
    return pa.RecordBatch.from_arrays(
        [ids.take(pa.array(first)), pa.array(turns), formatted, pa.ListArray.from_arrays(span_edges, spans)],
        ["id", "n_turns", "formatted", "loss_spans"])


def format_chats(turns: DataFrame, loss_role: str = "assistant", id_column: str = "conv_id", turn_column: str = "turn",
                 role_column: str = "role", text_column: str = "text") -> DataFrame:
    """One row per conversation: the id, ``n_turns``, ``formatted`` and ``loss_spans``.

    Spans are bytes of ``formatted`` (start, length) that hold the texts of ``loss_role``.  Turns
    are ordered by turn, then role and text, nulls first; repeated turns appear each.  Null
    roles and texts are empty, and rows with a null id form one conversation.  Other columns are
    ignored.  A conversation is one string, so a task holds one conversation and a batch at once.
    """
    empty = F.lit("")
    rows = turns.select(F.col(id_column).alias("id"), F.col(turn_column).alias("turn"),
                        F.coalesce(F.col(role_column), empty).alias("role"),
                        F.coalesce(F.col(text_column), empty).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()

    def formatted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []  # the last conversation may go on in the next batch
        for batch in batches:
            ids = batch.column(0)
            last = ids[len(ids) - 1]
            begin = len(ids)
            while begin and ids[begin - 1] == last:
                begin -= 1
            if begin:
                yield format_batch(pa.Table.from_batches([*waiting, batch.slice(0, begin)]), loss_role)
                waiting = [batch.slice(begin)]
            elif waiting and waiting[-1].column(0)[0] != last:
                yield format_batch(pa.Table.from_batches(waiting), loss_role)
                waiting = [batch]
            else:
                waiting.append(batch)
        if waiting:
            yield format_batch(pa.Table.from_batches(waiting), loss_role)

    spans = "array<struct<start: long, length: long>>"
    return (
        rows.repartition("id").sortWithinPartitions("id", "turn", "role", "text")
        .mapInArrow(formatted, f"id {kind}, n_turns long, formatted string, loss_spans {spans}")
        .withColumnRenamed("id", id_column)
    )


def read_back(formatted: bytes) -> list[tuple[bytes, bytes]]:
    """(role, text) of every turn of a formatted conversation."""
    return [(unescaped_role(role), unescaped(text)) for role, text in TURN.findall(formatted)]


def digests(chats: DataFrame, id_column: str = "conv_id") -> DataFrame:
    """Digests of the turns and of the text under the loss spans, both read back from ``formatted``."""
    kind = chats.schema[id_column].dataType.simpleString()

    def digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for key, text, spans in zip(batch.column(0), batch.column(1), batch.column(2)):
                text = text.as_py()
                raw = text.encode()
                turns = read_back(raw)
                loss = b"".join(unescaped(raw[s["start"]:s["start"] + s["length"]]) for s in spans.as_py())
                rows.append((key.as_py(), len(turns), hashlib.sha256(b"".join(r + b"\n" + t + b"\n" for r, t in turns)).hexdigest(),
                             len(loss.decode()), hashlib.sha256(loss).hexdigest(), len(text)))
            names = ["id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
            types = [batch.schema.field(0).type, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    return chats.select(id_column, "formatted", "loss_spans").mapInArrow(
        digested, f"id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    ).withColumnRenamed("id", id_column)
