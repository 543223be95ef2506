"""Packing of documents into token sequences next to related ones.

Texts are tokenized once into a table.  Its rows are then brought into an order
in which related documents stand close together, whatever files they come from:
each goes to the nearest of some mean vectors of sampled documents.  They are
packed shard by shard: a shard is a run of that order of bounded size, with an
inverted index of all its documents' tokens.  A seed document opens a sequence, and the
neighbours that score best under BM25 among those not yet used fill it up.
Document frequencies and the mean length are those of the whole corpus.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import flat, tokens
from quarry.sources import tables
from quarry.workspace import fresh_path

WINDOW = 1024
#: Tokens of a shard, which one task holds at a time.
SHARD_TOKENS = 4_000_000
#: Partitions that the shards are dealt to, at most; each then holds several, one after the other.
MOST_PARTITIONS = 20_000
#: Neighbours that are ranked at once; more are ranked when those are used up.
AT_ONCE = 64
#: Seeds whose common terms are scored together, and the most scores that this may hold.
SEEDS, MOST_SCORES = 16, 4_000_000
K1, B = 1.2, 0.75
#: Documents that the mean vectors are worked out from, about, and how many means there are.
SAMPLE, MEANS = 8192, 256
#: Random directions onto which the terms' weights are projected.
DIRECTIONS = 64
END_OF_DOCUMENT = 0


def tokenize(docs: DataFrame, folder: str) -> tuple[DataFrame, np.ndarray, float]:
    """The stored (doc_id, ids) rows, how many documents have each token, and the mean length.

    ids are 16-bit numbers that end in END_OF_DOCUMENT.  Each task adds one row
    with its own document frequencies, which are then summed.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, having, total = tokens.byte_encoder(folder), np.zeros(1 << 16, np.int64), 0
        for batch in flat.chunks(batches):
            rows = []
            for text in batch.column("text").to_pylist():
                ids = np.append(encode(text or ""), np.uint16(END_OF_DOCUMENT))
                having[terms(ids)[0]] += 1
                total += len(ids)
                rows.append(ids.tobytes())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(rows, pa.binary()), pa.nulls(len(rows), pa.list_(pa.int64()))], ["doc_id", "ids", "having"])
        having[-1] = total
        yield pa.RecordBatch.from_arrays([pa.nulls(1, kind_arrow), pa.nulls(1, pa.binary()), pa.array([having], pa.list_(pa.int64()))], ["doc_id", "ids", "having"])

    kind = docs.schema["doc_id"].dataType
    kind_arrow = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}[kind.simpleString()]
    path = fresh_path(docs.sparkSession, "token-ids")
    docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind.simpleString()}, ids binary, having array<bigint>").write.parquet(path)
    stored = docs.sparkSession.read.parquet(path)
    having = np.zeros(1 << 16, np.int64)
    for row in stored.filter("ids is null").select(F.posexplode("having").alias("id", "n")).filter("n > 0").groupBy("id").agg(F.sum("n").alias("n")).collect():
        having[row.id] = row.n
    documents = max(1, int(having[END_OF_DOCUMENT]))
    return stored.filter("ids is not null").select("doc_id", "ids"), having[:-1], max(1.0, having[-1] / documents)


def terms(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ids and how often each occurs."""
    ordered = np.sort(ids, kind="stable")
    bounds = np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1], [True])))
    return ordered[bounds[:-1]], bounds[1:] - bounds[:-1]


def weights(ids: np.ndarray, rarity: np.ndarray, mean_length: float) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ids and their BM25 weights."""
    term, times = terms(ids)
    return term, rarity[term] * times * (K1 + 1) / (times + K1 * (1 - B + B * len(ids) / mean_length))


@lru_cache(1)
def directions() -> np.ndarray:
    return np.random.default_rng(5).standard_normal((1 << 16, DIRECTIONS), np.float32)


def vectors(docs: list[np.ndarray], rarity: np.ndarray, mean_length: float) -> np.ndarray:
    """Each document's weights, projected and scaled to length 1."""
    found, of_term = np.zeros((len(docs), DIRECTIONS), np.float32), directions()
    for i, ids in enumerate(docs):
        term, weight = weights(ids, rarity, mean_length)
        found[i] = weight.astype(np.float32) @ of_term[term]
    return found / np.maximum(np.linalg.norm(found, axis=1, keepdims=True), 1e-9)


def mean_vectors(sample: np.ndarray) -> np.ndarray:
    """The means of groups of alike vectors, in the order of their main direction."""
    means = sample[np.linspace(0, len(sample) - 1, min(MEANS, len(sample))).astype(int)]
    for _ in range(8):
        nearest = (sample @ means.T).argmax(1)
        total = np.zeros_like(means)
        np.add.at(total, nearest, sample)
        size = np.linalg.norm(total, axis=1, keepdims=True)
        means = np.where(size > 0, total / np.maximum(size, 1e-9), means)
    return means[np.argsort(means @ np.linalg.svd(means - means.mean(0), full_matrices=False)[2][0], kind="stable")]


def related_together(stored: DataFrame, rarity: np.ndarray, mean_length: float, documents: int) -> DataFrame:
    """The (doc_id, ids) rows, dealt and sorted by their nearest and second nearest mean vector.

    A partition holds about one shard.  The sample tells where one ends and the
    next begins, so each document's place is worked out once.  Very many alike
    documents are spread over partitions by a hash of doc_id.
    """

    def found_vectors(batch: pa.RecordBatch) -> np.ndarray:
        return vectors([np.frombuffer(x, np.uint16) for x in batch.column("ids").to_pylist()], rarity, mean_length)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in flat.chunks(batches, "ids"):
            yield pa.RecordBatch.from_arrays([batch.column("spread"), pa.array([x.tobytes() for x in found_vectors(batch)], pa.binary())], ["spread", "vector"])

    def places(of: np.ndarray, spread: np.ndarray, means: np.ndarray) -> np.ndarray:
        near = of @ means.T
        first = near.argmax(1)
        near[np.arange(len(near)), first] = -2
        return (first * MEANS + near.argmax(1) << 32) + spread

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in flat.chunks(batches, "ids"):
            place = places(found_vectors(batch), batch.column("spread").to_numpy(), means)
            part = np.searchsorted(bounds, place, "right").astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("ids"), pa.array(place), pa.array(part)], ["doc_id", "ids", "place", "part"])

    mixed = F.xxhash64(F.col("doc_id").cast("string"))
    spread = stored.select("doc_id", "ids", F.shiftrightunsigned(mixed, 32).alias("spread"))
    sample = spread.filter(F.pmod(mixed, F.lit(max(1, documents // SAMPLE))) == 0).select("ids", "spread").mapInArrow(project, "spread long, vector binary").collect()
    if not sample:
        return stored
    sample.sort()
    known = np.frombuffer(b"".join(bytes(r.vector) for r in sample), np.float32).reshape(-1, DIRECTIONS)
    means = mean_vectors(known)
    parts = min(MOST_PARTITIONS, 1 + int(documents * mean_length) // SHARD_TOKENS)
    ordered = np.sort(places(known, np.array([r.spread for r in sample]), means))
    bounds = ordered[np.arange(1, parts) * len(ordered) // parts]
    kind = stored.schema["doc_id"].dataType.simpleString()
    placed = spread.mapInArrow(deal, f"doc_id {kind}, ids binary, place long, part int")
    return placed.repartitionById(parts, "part").sortWithinPartitions("place").select("doc_id", "ids")


class Shard:
    """Documents with an index of all their terms.

    Terms that more than an eighth of the documents have are kept as rows of a
    matrix, the others as lists of documents.  The matrix is multiplied for
    several seeds at once, as many of the next unused documents become seeds.
    """

    def __init__(self, docs: list[np.ndarray], rarity: np.ndarray, mean_length: float):
        found = [weights(ids, rarity, mean_length) for ids in docs]
        self.terms = [t for t, _ in found]
        term, weight = np.concatenate(self.terms), np.concatenate([w for _, w in found])
        doc = np.repeat(np.arange(len(docs)), [len(t) for t in self.terms])
        having = np.bincount(term, minlength=1 << 16)
        common = np.flatnonzero(8 * having > len(docs))
        self.column = np.full(1 << 16, -1)
        self.column[common] = np.arange(len(common))
        self.matrix = np.zeros((len(common), len(docs)))
        often = self.column[term] >= 0
        self.matrix[self.column[term[often]], doc[often]] = weight[often]
        term, doc, weight = term[~often], doc[~often], weight[~often]
        order = np.argsort(term, kind="stable")
        self.doc, self.weight = doc[order], weight[order]
        self.bounds = np.searchsorted(term[order], np.arange((1 << 16) + 1)).tolist()
        self.common: dict[int, np.ndarray] = {}

    def scores(self, seed: int, unused: np.ndarray) -> np.ndarray:
        """The BM25 score of every document for the seed's terms."""
        if seed not in self.common:
            most = max(1, min(SEEDS, MOST_SCORES // len(unused)))
            seeds = [seed, *(seed + 1 + np.flatnonzero(unused[seed + 1 : seed + 4 * most])).tolist()][:most]
            asked = np.zeros((len(seeds), len(self.matrix)))
            for i, d in enumerate(seeds):
                column = self.column[self.terms[d]]
                asked[i, column[column >= 0]] = 1
            self.common = dict(zip(seeds, asked @ self.matrix))
        total = self.common.pop(seed)
        slices = [slice(self.bounds[t], self.bounds[t + 1]) for t in self.terms[seed][self.column[self.terms[seed]] < 0].tolist()]
        if slices:
            total += np.bincount(np.concatenate([self.doc[s] for s in slices]), np.concatenate([self.weight[s] for s in slices]), len(total))
        return total


def best(scores: np.ndarray, unused: np.ndarray) -> np.ndarray:
    """The unused documents with the highest scores, best first; those that share no term are left out."""
    left = np.flatnonzero(unused & (scores > 0))
    if len(left) > AT_ONCE:
        left = left[np.argpartition(-scores[left], AT_ONCE)[:AT_ONCE]]
    return left[np.lexsort((left, -scores[left]))]


def pack(docs: list[np.ndarray], rarity: np.ndarray, mean_length: float, window: int = WINDOW) -> list[list[tuple[int, int, int]]]:
    """Sequences of (document, start, length) pieces that hold every id once.

    Whole windows of a long document are sequences of their own.  What is left
    of it opens or joins a sequence, and the last piece of a sequence is cut to
    fit.  The ids that end the shard go to sequences of a power of two.
    """
    out: list[list[tuple[int, int, int]]] = []
    sizes = np.array([len(x) for x in docs])
    start = sizes // window * window
    for d in np.flatnonzero(start).tolist():
        out.extend([(d, at, window)] for at in range(0, int(start[d]), window))
    shard, unused, after = Shard(docs, rarity, mean_length), start < sizes, 0
    while True:
        while after < len(docs) and not unused[after]:
            after += 1
        if after == len(docs):
            break
        row, room, queue, scores = [], window, [after], None
        while room and queue:
            for d in queue:
                length = min(room, int(sizes[d] - start[d]))
                row.append((d, int(start[d]), length))
                start[d] += length
                unused[d] = start[d] < sizes[d]
                room -= length
                if not room:
                    break
            if room:
                scores = shard.scores(row[0][0], unused) if scores is None else scores
                queue = best(scores, unused).tolist()
                if not queue:
                    while after < len(docs) and not unused[after]:
                        after += 1
                    queue = [after] if after < len(docs) else []
        out.append(row)
    if out and (last := sum(n for _, _, n in out[-1])) < window:
        out[-1:] = _powers_of_two(out[-1], last)
    return out


def _powers_of_two(row: list[tuple[int, int, int]], left: int) -> list[list[tuple[int, int, int]]]:
    out, pieces = [], row[::-1]
    while left:
        room = 1 << (left.bit_length() - 1)
        left -= room
        out.append([])
        while room:
            d, at, n = pieces.pop()
            if n > room:
                pieces.append((d, at + room, n - room))
                n = room
            out[-1].append((d, at, n))
            room -= n
    return out


def pack_documents(docs: DataFrame, folder: str) -> DataFrame:
    """One row per piece: doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset.

    A null or empty text is the end-of-document id alone.  Rows that share a
    doc_id are packed one by one.  An empty table gives an empty result.  Only
    doc_id and text are read.
    """
    stored, having, mean_length = tokenize(docs, folder)
    documents = having[END_OF_DOCUMENT]
    rarity = np.log1p((documents - having + 0.5) / (having + 0.5))
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = TaskContext.get().partitionId() << 40
        for names_of, texts in shards(batches):
            rows = []
            for pieces in pack(texts, rarity, mean_length):
                offset = 0
                for d, start, n in pieces:
                    rows.append((d, start, n, zlib.crc32(texts[d][start : start + n].astype("<u4")), len(texts[d]), sequence, offset))
                    offset += n
                sequence += 1
            columns = list(np.array(rows, np.int64).T)
            yield pa.RecordBatch.from_arrays([names_of.take(pa.array(columns[0])), *map(pa.array, columns[1:])], names)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return related_together(stored, rarity, mean_length, int(documents)).mapInArrow(run, f"doc_id {kind}, " + ", ".join(f"{n} bigint" for n in names[1:]))


def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, list[np.ndarray]]]:
    """Runs of documents of about SHARD_TOKENS tokens: their names and ids."""
    names, texts, total = [], [], 0
    for batch in flat.chunks(batches, "ids"):
        names.append(batch.column("doc_id"))
        texts.extend(np.frombuffer(x, np.uint16) for x in batch.column("ids").to_pylist())
        total += sum(map(len, texts[-batch.num_rows :]))
        if total >= SHARD_TOKENS:
            yield pa.concat_arrays(names), texts
            names, texts, total = [], [], 0
    if texts:
        yield pa.concat_arrays(names), texts


def documents_packed(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """All documents packed; the tokenizer's folder is TOKENIZER_DIR by default."""
    return pack_documents(tables.load(spark, sf_dir, "documents"), folder or os.environ["TOKENIZER_DIR"])
