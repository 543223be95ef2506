"""SimHash near-duplicates, found through Golay-code keys.

A text's fingerprint has a bit set where over half of its word shingles' hashes
have it set.  Two texts are linked if their fingerprints differ in few bits.
To find such pairs without comparing all of them, the 64 bits are cut into
three segments.  With two differing bits at most, one of the three neighbouring
pairs of segments has an equal first segment and at most one differing bit in
the second.  The binary Golay code makes the second one searchable: every
23-bit word lies within three bits of exactly one codeword, so two words that
differ in one bit have a codeword within four bits in common.  The indices of
these nearby codewords (one or six), with the equal segment, are the join keys.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import flat
from quarry.llm.components import connected_components
from quarry.sources import tables
from quarry.workspace import shared_dir

#: Generator polynomial of the perfect binary Golay code of length 23.
GENERATOR = 0b101011100011
#: Bit widths of the fingerprint's segments, each within the code's 23 bits.
SEGMENTS = (22, 21, 21)
#: Fingerprints under one key up to which all pairs are compared; fuller keys take the way through one-bit neighbours.
FULL_KEY = 64


def _remainder(word: int) -> int:
    for shift in range(11, -1, -1):
        if word >> (shift + 11) & 1:
            word ^= GENERATOR << shift
    return word


def _error_patterns() -> np.ndarray:
    """For each remainder, the up to six patterns of at most four bits that lead from a word to a nearby codeword."""
    found: list[list[int]] = [[] for _ in range(2048)]
    single = [_remainder(1 << i) for i in range(23)]
    for weight in range(5):
        for bits in combinations(range(23), weight):
            remainder = 0
            for i in bits:
                remainder ^= single[i]
            found[remainder].append(sum(1 << i for i in bits))
    return np.array([(x + x[:1] * 6)[:6] for x in found], np.uint64)


def golay_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, key) pairs: fingerprints that differ in two bits at most share a key."""
    patterns, single = _error_patterns(), np.array([_remainder(1 << i) for i in range(23)], np.uint64)
    parts, shift = [], 0
    for width in SEGMENTS:
        parts.append(fingerprints >> np.uint64(shift) & np.uint64(2**width - 1))
        shift += width
    rows, keys = [], []
    for i in range(3):
        word = parts[(i + 1) % 3]
        remainder = np.zeros(len(word), np.uint64)
        for bit in range(23):
            remainder ^= (word >> np.uint64(bit) & np.uint64(1)) * single[bit]
        index = (word[:, None] ^ patterns[remainder]) >> np.uint64(11)
        key = np.uint64(i) << np.uint64(40) | parts[i][:, None] << np.uint64(12) | index
        fresh = np.ones(key.shape, bool)
        fresh[:, 1:] = key[:, 1:] != key[:, :1]
        rows.append(np.nonzero(fresh)[0])
        keys.append(key[fresh])
    return np.concatenate(rows), np.concatenate(keys)


def fingerprint_texts(items: list[bytes], shingle: int) -> np.ndarray:
    """The 64-bit fingerprint of each text; a text without words has zero."""
    digest, values, sizes = xxhash.xxh64_intdigest, [], np.zeros(len(items), np.int64)
    for i, text in enumerate(items):
        words = text.lower().split()
        if not words:
            continue
        joined = b" ".join(words)
        ends = list(accumulate(len(w) + 1 for w in words))
        starts = [0, *ends]
        before = len(values)
        if len(words) <= shingle:
            values.append(digest(joined, 42))
        else:
            values.extend([digest(joined[a : b - 1], 42) for a, b in zip(starts, ends[shingle - 1 :])])
        sizes[i] = len(values) - before
    out, full = np.zeros(len(items), np.uint64), np.flatnonzero(sizes)
    if len(full):
        at = np.cumsum(sizes[full]) - sizes[full]
        bits = np.unpackbits(np.array(values, ">u8").view(np.uint8).reshape(-1, 8), axis=1)
        most = 2 * np.add.reduceat(bits, at, axis=0, dtype=np.uint32) > sizes[full, None]
        out[full] = np.packbits(most, axis=1).view(">u8")[:, 0]
    return out


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """(doc_id, bits): each document's fingerprint, as a signed long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in flat.chunks(batches):
            bits = fingerprint_texts(flat.texts(batch), shingle).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(bits)], ["doc_id", "bits"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, bits long")


def near_pairs(prints: DataFrame, max_bits: int = 2, full_key: int = FULL_KEY) -> DataFrame:
    """Links (a, b) between distinct fingerprints (bits), enough to connect all that differ in max_bits at most.

    Fingerprints under a common key are compared pair by pair.  A key that more
    than `full_key` of them share would give too many pairs: each of its
    members is sent to all values one bit away instead, and those that meet
    there are linked to the smallest one.  Whatever meets differs in two bits
    at most, and whatever differs in two bits meets, so no link is lost.
    """
    if max_bits not in (1, 2):
        raise ValueError("the three-segment keys find one or two differing bits")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = batch.column("bits").to_numpy()
            rows, keys = golay_keys(bits.view(np.uint64))
            yield pa.RecordBatch.from_arrays([pa.array(bits[rows]), pa.array(keys.view(np.int64))], ["bits", "key"])

    keyed = prints.select("bits").mapInArrow(run, "bits long, key long")
    counted = keyed.join(keyed.groupBy("key").agg(F.count("*").alias("members")).filter("members > 1"), "key").checkpoint()
    some = counted.filter(F.col("members") <= full_key)
    pairs = (
        some.select("key", F.col("bits").alias("a"))
        .join(some.select("key", F.col("bits").alias("b")), "key")
        .filter((F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits))
        .select("a", "b")
    )
    steps = [F.col("bits").bitwiseXOR(F.lit(_signed(step))) for step in (0, *(1 << i for i in range(64)))]
    around = counted.filter(F.col("members") > full_key).select("bits").distinct().withColumn("near", F.explode(F.array(*steps)))
    if max_bits == 2:
        lowest = around.groupBy("near").agg(F.min("bits").alias("a"))
        linked = around.join(lowest, "near").filter("a < bits").select("a", F.col("bits").alias("b"))
    else:
        linked = around.join(prints.select(F.col("bits").alias("near")), "near").filter("near != bits").select(F.col("near").alias("a"), F.col("bits").alias("b"))
    return pairs.union(linked).distinct()


def _signed(x: int) -> int:
    return x - 2**64 if x >= 2**63 else x


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every document.

    Letters A-Z count as lower case, words are runs without ASCII white space,
    and a shingle is `shingle` words with single spaces between (a shorter text
    is one).  Fingerprints that differ in `max_bits` at most are linked, and
    component_id is the smallest doc_id that links lead to.  Null and empty
    texts have fingerprint zero and are linked like any other.  Only doc_id and
    text are read.  A repeated row is in the result as often as in the input.
    An empty table gives an empty result.
    """
    shared_dir(docs.sparkSession)
    marked = fingerprints(docs, shingle).checkpoint()
    prints = marked.groupBy("bits").agg(F.min("doc_id").alias("first_id")).checkpoint()
    groups = connected_components(near_pairs(prints, max_bits)).withColumnRenamed("node", "bits")
    grouped = prints.join(groups, "bits", "left").withColumn("component", F.coalesce("component", "bits"))
    names = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    of_print = grouped.join(names, "component").select("bits", "component_id")
    return marked.join(of_print, "bits").select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """The documents with one of each group of near-duplicates left, that with the smallest doc_id.

    Documents are told apart by doc_id, which must be unique: rows that share
    one stay or go together, and rows without one stay.
    """
    found = near_duplicates(docs, shingle, max_bits)
    others = found.filter("doc_id != component_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti")


def documents_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups over the whole documents table."""
    return near_duplicates(tables.load(spark, sf_dir, "documents"))
