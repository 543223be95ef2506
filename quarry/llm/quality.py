"""Text quality by the likelihood ratio of hashed word n-grams.

Two multinomials over hashed words and word pairs are counted: one over trusted
documents, one over the whole raw corpus.  A document's score is the mean
log-ratio of the two over its own n-grams, so its length doesn't matter.  It is
kept if the score reaches a fixed threshold and it passes a few plain counts
(too short, too repetitive).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import flat
from quarry.sources import tables

#: Buckets that words and word pairs are hashed into.
BUCKETS = 1 << 15
#: Trusted documents that the target is counted from, at most; their ids are broadcast.
TRUSTED_ROWS = 50_000
#: Mean log-ratio from which a document is kept.
THRESHOLD = -0.1
REPEAT_WINDOW = 8

SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True


class Texts:
    """The words of some texts: their hashes, and at which word each text begins."""

    def __init__(self, items: list[bytes]):
        self.items = items
        self.data, self.starts = flat.join(items)
        self.begin, self.end = flat.words(self.data)
        self.bounds = np.searchsorted(self.begin, self.starts)
        self.codes = flat.hashes(self.data, self.begin, self.end)

    def sums(self, values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """The total of the values of each text."""
        total = np.zeros(len(values) + 1, np.float64 if values.dtype.kind == "f" else np.int64)
        np.cumsum(values, out=total[1:])
        return total[bounds[1:]] - total[bounds[:-1]]

    def inside(self, size: int) -> np.ndarray:
        """Whether the run of `size` words from each word on stays within the text."""
        last = np.repeat(self.bounds[1:], np.diff(self.bounds))
        return np.arange(len(last)) + size <= last

    def buckets(self) -> tuple[np.ndarray, np.ndarray]:
        """The buckets of every word and, where one follows in the text, of the pair with the next."""
        pair = np.zeros(len(self.codes), np.uint64)
        if len(pair) > 1:
            pair[:-1] = flat.grams(self.codes, 2)
        shift = np.uint64(64 - BUCKETS.bit_length() + 1)
        return (self.codes >> shift).astype(np.int64), np.where(self.inside(2), (pair >> shift).astype(np.int64), -1)


def base_counts(texts: Texts) -> dict[str, np.ndarray]:
    """Plain counts of each text; see `score_quality`."""
    continued = (texts.data & 0xC0) == 0x80
    lines = []
    for item in texts.items:
        full = [x for x in item.split(b"\n") if x.split()]
        lines.append(len(full) - len(set(full)))
    repeated = np.zeros(len(texts.codes) + 1, np.int64)
    inside = np.flatnonzero(texts.inside(REPEAT_WINDOW))
    if len(inside):
        text = np.repeat(np.arange(len(texts.items), dtype=np.uint64), np.diff(texts.bounds))
        window = flat.mix(flat.grams(texts.codes, REPEAT_WINDOW)[inside] + text[inside] * np.uint64(0x9E3779B97F4A7C15))
        order = np.argsort(window, kind="stable")
        same = np.diff(window[order]) == 0
        again = inside[order[np.concatenate([same, [False]]) | np.concatenate([[False], same])]]
        np.add.at(repeated, again, 1)
        np.subtract.at(repeated, again + REPEAT_WINDOW, 1)
    return {
        "n_words": np.diff(texts.bounds),
        "word_chars": texts.sums((~flat.WHITE[texts.data] & ~continued).astype(np.int8), texts.starts),
        "n_symbols": texts.sums(SYMBOLS[texts.data].astype(np.int8), texts.starts),
        "n_dup_lines": np.array(lines, np.int64),
        "n_repeat_words": texts.sums((np.cumsum(repeated)[:-1] > 0).astype(np.int8), texts.bounds),
    }


def fit_ratio(docs: DataFrame, trusted: DataFrame, trusted_rows: int = TRUSTED_ROWS) -> np.ndarray:
    """The log-ratio of trusted to raw frequency for each bucket.

    Every document counts for the raw corpus.  The target comes from those whose
    doc_id is in `trusted`, at most `trusted_rows` of them: the ones with the
    smallest hashed ids.  If there are none, or they have no words, every ratio
    is 0, so that a document is judged by its plain counts alone.
    """
    few = trusted.select("doc_id").filter("doc_id is not null").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(trusted_rows)
    marked = docs.select("doc_id", "text").join(F.broadcast(few.withColumn("trusted", F.lit(True))), "doc_id", "left").select("text", "trusted")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, BUCKETS), np.int64)
        for batch in flat.chunks(batches):
            texts = Texts(flat.texts(batch))
            chosen = np.repeat(batch.column("trusted").fill_null(False).to_numpy(zero_copy_only=False), np.diff(texts.bounds))
            for bucket in texts.buckets():
                counts[0] += np.bincount(bucket[bucket >= 0], minlength=BUCKETS)
                counts[1] += np.bincount(bucket[chosen & (bucket >= 0)], minlength=BUCKETS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(counts[0]), pa.array(counts[1])], ["bucket", "raw", "target"])

    counted = marked.mapInArrow(run, "bucket long, raw long, target long").groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("target").alias("target"))
    counts = np.zeros((2, BUCKETS))
    for row in counted.collect():
        counts[:, row.bucket] = row.raw, row.target
    if not counts[1].any():
        return np.zeros(BUCKETS)
    # A bucket that the target lacks counts as half a hit, one that is rare in both as even.
    share = (counts + 0.5) / (counts + 0.5).sum(1, keepdims=True)
    return np.log(share[1] / share[0])


def score_quality(docs: DataFrame, ratio: np.ndarray, threshold: float = THRESHOLD) -> DataFrame:
    """Counts, score and verdict for every document, from its whole text.

    n_words, word_chars (code points in words), n_symbols (of #*$%&|<>),
    n_dup_lines (lines with a word that equal an earlier one), n_repeat_words
    (words in 8-word windows that occur twice or more in the text), base_failed
    (under 20 words, or over 30 % of words repeated), score (mean log-ratio) and
    kept.  A null or empty text has no words and isn't kept.  Whole texts are
    read, however long; repeated rows are scored one by one.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in flat.chunks(batches):
            texts = Texts(flat.texts(batch))
            out, (one, two) = base_counts(texts), texts.buckets()
            total = texts.sums(ratio[one] + np.where(two >= 0, ratio[two], 0), texts.bounds)
            score = total / np.maximum(1, 2 * out["n_words"] - 1)
            failed = (out["n_words"] < 20) | (100 * out["n_repeat_words"] > 30 * out["n_words"])
            out |= {"base_failed": failed, "score": score, "kept": ~failed & (score >= threshold)}
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, out.values())], ["doc_id", *out])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run,
        f"doc_id {kind}, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, score double, kept boolean",
    )


def documents_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of every document, with those labelled good and not toxic as the trusted target."""
    docs = tables.load(spark, sf_dir, "documents")
    trusted = tables.load(spark, sf_dir, "labels").filter("quality = 1 and toxic = 0")
    return score_quality(docs, fit_ratio(docs, trusted))
