"""Repeated passages found by relative Lempel-Ziv parsing.

The segments that `regions` brings together form a reference block with an
index of its suffixes in words.  Every segment is factored against the block:
from its beginning, the longest run of words that also stands elsewhere in the
block is taken, then the next from where that ends.  A factor of `WINDOW` words
is a repeated passage.  Passages that straddle two factors are found by looking
up the windows that begin shortly before each boundary.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import flat, regions
from quarry.sources import tables

WINDOW = 35
GRAM = 8


def longest_matches(words: np.ndarray, left: np.ndarray) -> np.ndarray:
    """From each word, how many words also stand elsewhere, up to `left`, where its segment ends.

    Suffixes are ranked by their first 1, 2, 4 ... 64 words.  The longest match
    is with a neighbour in the final order, and the ranks give its length.
    """
    ranks = [np.unique(words, return_inverse=True)[1].astype(np.int64)]
    for level in range(6):
        after = np.zeros(len(words), np.int64)
        after[: -(1 << level)] = ranks[-1][1 << level :] + 1
        ranks.append(np.unique(ranks[-1] * (len(words) + 1) + after, return_inverse=True)[1])
    order = np.argsort(ranks[-1], kind="stable")
    a, b, shared = order[:-1], order[1:], np.zeros(len(order) - 1, np.int64)
    for level in range(6, -1, -1):
        inside = (a + shared < len(words)) & (b + shared < len(words))
        same = np.zeros(len(shared), bool)
        same[inside] = ranks[level][(a + shared)[inside]] == ranks[level][(b + shared)[inside]]
        shared[same] += 1 << level
    found = np.zeros(len(words), np.int64)
    found[a] = shared
    found[b] = np.maximum(found[b], shared)
    return np.minimum(found, left)


def factor(pieces: list[regions.Piece], window: int = WINDOW) -> Iterator[tuple[int, int, list[int]]]:
    """The repeated passages of each segment that occurs once, as first and end words.

    Segments that occur more often are repeated as a whole and get no verdict.
    """
    data, starts = flat.join([p.text for p in pieces])
    begin, end = flat.words(data)
    bounds = np.searchsorted(begin, starts)
    sizes = np.diff(bounds)
    # A word of its own ends each segment, so that no match runs on into the next.
    ends = bounds[1:] + np.arange(len(pieces))
    words = np.insert(flat.hashes(data, begin, end), bounds[1:], np.arange(len(pieces), dtype=np.uint64))
    left = np.repeat(ends, sizes + 1) - np.arange(len(words))
    match = longest_matches(words, left)
    change = np.zeros(len(words) + 1, np.int32)
    at = ends - sizes
    active = np.flatnonzero(at < ends)
    while len(active):
        here = at[active]
        length = np.maximum(match[here], 1)
        long = match[here] >= window
        np.add.at(change, here[long], 1)
        np.add.at(change, (here + length)[long], -1)
        for back in range(1, window):
            near = here + length - back
            near = near[(near > here) & (match[near] >= window)]
            np.add.at(change, near, 1)
            np.add.at(change, near + window, -1)
        at[active] = here + length
        active = active[at[active] < ends[active]]
    gone = np.diff((np.cumsum(change) > 0).view(np.int8), prepend=np.int8(0))
    first, last = np.flatnonzero(gone == 1), np.flatnonzero(gone == -1)
    of = np.searchsorted(ends, first, "left")
    spans: dict[int, list[int]] = {}
    for k, a, b in zip(of.tolist(), first.tolist(), last.tolist()):
        shift = pieces[k].start - int(ends[k] - sizes[k])
        spans.setdefault(k, []).extend((a + shift, b + shift))
    for k, p in enumerate(pieces):
        if p.times == 1:
            yield p.doc_id, p.start, spans.get(k, [])


def _segment(items: list[bytes]) -> regions.Segments:
    data, starts = flat.join(items)
    begin, end = flat.words(data)
    bounds = np.searchsorted(begin, starts)
    units = flat.hashes(data, begin, end)
    code, row, low, high = regions.anchored(units, bounds[:-1], bounds[1:], WINDOW, GRAM)
    first = bounds[row]
    if not len(code):
        return regions.Segments(code, row, low, high, low, high, data, units, low)
    return regions.Segments(code, row, low - first, high + WINDOW - first, begin[low], end[high + WINDOW - 1], data, units, low)


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """(doc_id, n_words, n_removed, kept) for every document; kept joins the words left with single spaces.

    Removed is each word under 35 consecutive words that stand anywhere else
    too, in the same document or another; no copy stays.  Passages are judged on
    the texts as they are given.  A null or empty text has no words.  Rows
    without a doc_id are left out, and a row that stands twice repeats all its
    passages.  doc_id must be an integer and stand for one text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in flat.chunks(batches):
            items = flat.texts(batch)
            words = [item.split() for item in items]
            bounds = np.append(0, np.cumsum([len(w) for w in words]))
            gone = regions.covered(_segment, items, batch, bounds, int(bounds[-1]), WINDOW, common)
            total = np.append(0, np.cumsum(gone))[bounds]
            kept = [b" ".join([w for w, x in zip(of, gone[a : a + len(of)].tolist()) if not x]) if n else b" ".join(of) for of, a, n in zip(words, bounds.tolist(), np.diff(total).tolist())]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.diff(bounds)), pa.array(np.diff(total)), pa.array(kept, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "n_removed", "kept"])

    judged, common = regions.judged_segments(docs, _segment, factor, WINDOW, first_stays=False)
    return judged.mapInArrow(run, "doc_id long, n_words long, n_removed long, kept string")


def documents_without_repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What each document loses to repeated passages, and a digest of what is left."""
    found = remove_repeated_passages(tables.load(spark, sf_dir, "documents"))
    return found.withColumn("kept_sha256", F.sha2(F.col("kept").cast("binary"), 256)).drop("kept")
