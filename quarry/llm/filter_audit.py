"""What each quality filter removes, alone and in every order of the filters.

Whether a document survives depends only on the set of filters applied so far.
With five filters there are 32 sets, so a document becomes a 32-bit word with a
bit for each set that it survives.  The number of documents with each bit, per
part of the corpus and label, answers every question about any order.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources import tables
from quarry.workspace import fresh_path

FILTERS = "ABCDE"
SETS = 1 << len(FILTERS)
#: The word of each set of failed filters: bit s is set if no filter of set s is among them.
SURVIVES = np.array([sum(1 << s for s in range(SETS) if not s & failed) for failed in range(SETS)], np.uint32)

ORDERS = ["".join(order) for order in permutations(FILTERS)]
#: For each step of each order: its filter as a set, and the set applied before it.
STEP = np.array([[1 << FILTERS.index(f) for f in order] for order in ORDERS])
BEFORE = np.cumsum(STEP, axis=1) - STEP
COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


def failures(docs: DataFrame) -> DataFrame:
    """(doc_id, part, failed): the filters that each document fails, as a set.

    A: under 200 words.  B: under half of the words are distinct.  C: over 2 %
    capital letters.  D: a symbol of `#$%&*|`.  E: a copy of a document with a
    smaller doc_id.  A null text is empty and a null source is ''.  Rows that
    share doc_id and text are no copies of each other.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.array_remove(F.split(text, "[\t-\r ]+"), "")
    n = F.size("words")
    tests = [n < 200, 100 * F.size(F.array_distinct("words")) < 50 * n, 100 * F.regexp_count("body", F.lit("[A-Z]")) > 2 * F.length("body"), F.col("body").rlike("[#$%&*|]")]
    failed = sum((F.when(test, 1 << i).otherwise(0) for i, test in enumerate(tests)), F.lit(0))
    rows = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), text.alias("body"), words.alias("words"))
    path = fresh_path(docs.sparkSession, "filter-failures")
    rows.select("doc_id", "part", failed.alias("failed"), F.unhex(F.sha2("body", 256)).alias("digest")).write.parquet(path)
    stored = docs.sparkSession.read.parquet(path)
    first = stored.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("copy", F.lit(0))
    copy = F.coalesce("copy", F.lit(1 << FILTERS.index("E")))
    return stored.join(first, ["digest", "doc_id"], "left").select("doc_id", "part", F.col("failed").bitwiseOR(copy).alias("failed"))


def positional_counts(words: np.ndarray) -> np.ndarray:
    """How many words have each bit, for every column of 32-bit words.

    Three words of the same worth are added bit by bit into one sum and one
    carry of twice the worth, until at most two words of each worth are left.
    """
    total, worth = np.zeros((words.shape[1], 32), np.int64), 1
    while len(words):
        carries = []
        while len(words) > 2:
            third = len(words) // 3
            a, b, c = words[:third], words[third : 2 * third], words[2 * third : 3 * third]
            odd = a ^ b
            carries.append(a & b | odd & c)
            words = np.concatenate([odd ^ c, words[3 * third :]])
        bits = np.unpackbits(np.ascontiguousarray(words).astype("<u4").view(np.uint8), axis=1, bitorder="little")
        total += worth * bits.reshape(len(words), -1, 32).sum(0, dtype=np.int64)
        words, worth = np.concatenate(carries) if carries else words[:0], 2 * worth
    return total


def survivors(documents: DataFrame) -> DataFrame:
    """(part, applied, kept, good, toxic) for (part, failed, good, toxic) rows: documents that survive each set of filters."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            parts = batch.column("part").dictionary_encode()
            codes = parts.indices.to_numpy()
            order = np.argsort(codes, kind="stable")
            word = SURVIVES[batch.column("failed").to_numpy()]
            labels = [batch.column(name).to_numpy(zero_copy_only=False) for name in ("good", "toxic")]
            words = np.stack([word, *(word * label for label in labels)], axis=1)[order].astype(np.uint32)
            groups = np.split(words, np.flatnonzero(np.diff(codes[order])) + 1)
            found = np.concatenate([positional_counts(group).T for group in groups])
            names = parts.dictionary.take(pa.array(np.repeat(np.unique(codes), SETS)))
            applied = pa.array(np.tile(np.arange(SETS, dtype=np.int32), len(groups)))
            yield pa.RecordBatch.from_arrays([names, applied, *map(pa.array, np.ascontiguousarray(found.T))], ["part", "applied", "kept", "good", "toxic"])

    counts = documents.select("part", "failed", "good", "toxic").mapInArrow(run, "part string, applied int, kept long, good long, toxic long")
    return counts.groupBy("part", "applied").agg(*(F.sum(name).alias(name) for name in ("kept", "good", "toxic")))


def steps(kept: np.ndarray, good: np.ndarray, toxic: np.ndarray) -> list[np.ndarray]:
    """COUNTS for every order and step, from the survivors of each set."""
    after, every = BEFORE + STEP, SETS - 1
    removed = kept[BEFORE] - kept[after]
    shapley = np.zeros(SETS, np.int64)
    np.add.at(shapley, STEP, removed)
    return [
        kept[after],
        removed,
        kept[0] - kept[STEP] - removed,
        kept[every - STEP] - kept[every],
        good[BEFORE] - good[after],
        toxic[BEFORE] - toxic[after],
        shapley[STEP],
    ]


def filter_audit(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(part, filter_order, step) and COUNTS, for each source, order of the five filters and step.

    A document is good or toxic if any label of its doc_id says so; one without
    labels is neither.  Repeated rows of docs count one by one, very long texts
    are read whole, and an empty table gives an empty result.  Other columns
    are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        orders = pa.array(np.repeat(ORDERS, len(FILTERS)))
        step = pa.array(np.tile(np.arange(1, len(FILTERS) + 1, dtype=np.int32), len(ORDERS)))
        for batch in batches:
            for part, sets in zip(batch.column("part").to_pylist(), batch.column("sets").to_pylist()):
                counts = steps(*(np.array([s[name] for s in sets]) for name in ("kept", "good", "toxic")))
                yield pa.RecordBatch.from_arrays([pa.array([part] * len(step)), orders, step, *(pa.array(c.ravel()) for c in counts)], ["part", "filter_order", "step", *COUNTS])

    label = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    known = failures(docs).join(label, "doc_id", "left").fillna(False, ["good", "toxic"])
    # Always 32 rows per part.
    sets = survivors(known).groupBy("part").agg(F.array_sort(F.collect_list(F.struct("applied", "kept", "good", "toxic"))).alias("sets"))
    return sets.mapInArrow(run, "part string, filter_order string, step int, " + ", ".join(f"{name} long" for name in COUNTS))


def documents_filter_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The audit of the documents table with its labels."""
    return filter_audit(tables.load(spark, sf_dir, "documents"), tables.load(spark, sf_dir, "labels"))
