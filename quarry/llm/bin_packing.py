"""Packing of whole documents into as few token sequences as possible.

Pieces are placed one by one, longest first.  Open sequences are counted by the
room that is left in them, and each piece goes where the sum of the squares of
these counts becomes smallest.  So no kind of gap piles up, and there is one
for nearly every piece that follows.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from quarry.llm import flat, tokens
from quarry.sources import tables

WINDOW = 4096
END_OF_DOCUMENT = 1
#: Pieces that are packed together, of which a task holds a few numbers each.
SHARD_PIECES = 500_000


def cut(docs: DataFrame, folder: str, window: int = WINDOW) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32): the tokens of every document, cut only where they exceed a window."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = tokens.word_encoder(folder)
        for batch in flat.chunks(batches):
            rows = []
            for d, text in enumerate(batch.column("text").to_pylist()):
                ids = np.append(encode(text or ""), END_OF_DOCUMENT).astype("<u4")
                for piece, start in enumerate(range(0, len(ids), window)):
                    part = ids[start : start + window]
                    rows.append((d, piece, start, len(part), zlib.crc32(part)))
            found = [pa.array(column) for column in np.array(rows, np.int64).T]
            columns = [batch.column("doc_id").take(found[0]), found[1].cast(pa.int32()), *found[2:]]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids_crc32"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long")


def place(sizes: np.ndarray, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """The sequence of each piece and its offset there; the sizes are in descending order."""
    sequence, offset = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    having: list[list[int]] = [[] for _ in range(window)]  # open sequences by the room left
    count, opened = np.zeros(window + 1, np.int64), 0
    for i, size in enumerate(sizes.tolist()):
        # How much the sum of squares grows for each room from `size` up to that of a new sequence.
        now, then = count[size:], count[: window - size + 1]
        growth = np.where(now > 0, 2 * (then - now) + 2, np.iinfo(np.int64).max)
        growth[0] -= now[0] > 0  # a full sequence is no longer counted
        growth[-1] = 2 * then[-1] + 1 if size < window else 0
        room = size + int(growth.argmin())
        if room == window:
            sequence[i], opened = opened, opened + 1
        else:
            sequence[i] = having[room].pop()
            count[room] -= 1
        offset[i] = window - room
        if room > size:
            having[room - size].append(int(sequence[i]))
            count[room - size] += 1
    return sequence, offset


def pack(pieces: DataFrame, window: int = WINDOW) -> DataFrame:
    """The pieces with sequence_id and offset, packed in shards that are dealt by a hash."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 40
        for shard in _shards(batches):
            shard = shard.sort_by([("length", "descending"), ("doc_id", "ascending"), ("start", "ascending")])
            sequence, offset = place(shard["length"].to_numpy(), window)
            shard = shard.append_column("sequence_id", pa.array(sequence + first)).append_column("offset", pa.array(offset))
            first += int(sequence.max()) + 1
            yield from shard.combine_chunks().to_batches()

    schema = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in pieces.schema)
    return pieces.repartition("doc_id", "piece").mapInArrow(run, f"{schema}, sequence_id long, offset long")


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= SHARD_PIECES:
            yield pa.Table.from_batches(held)
            held = []
    if any(b.num_rows for b in held):
        yield pa.Table.from_batches(held)


def pack_documents(docs: DataFrame, folder: str, window: int = WINDOW) -> DataFrame:
    """One row per piece: doc_id, piece, start, length, ids_crc32, sequence_id, offset.

    A null or empty text is the end-of-document id alone, and a very long one
    fills windows of its own.  Repeated rows, and rows without a doc_id, are
    packed one by one.  An empty table gives an empty result.  Only doc_id and
    text are read.  Each shard of up to SHARD_PIECES pieces leaves at most a few
    sequences partly empty, so fewer and larger partitions pack more tightly.
    """
    return pack(cut(docs, folder, window), window)


def documents_in_few_sequences(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """All documents packed; the tokenizer's folder is TOKENIZER_DIR by default."""
    return pack_documents(tables.load(spark, sf_dir, "documents"), folder or os.environ["TOKENIZER_DIR"])
