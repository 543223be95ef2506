"""Repeated passages across a corpus, brought together without comparing all texts.

Both passage operators ask whether a window of fixed length (bytes or words)
occurs elsewhere.  Every window has an anchor: the short run of units in it
whose hash is smallest.  Equal windows have equal anchors at the same place, so
they can only meet among segments with the same anchor.  A segment is the text
under the neighbouring windows that share one anchor.

The steps: find which anchors occur more than once; cut the segments around
those; bring the segments of an anchor to one task, which judges them; and hand
each document the verdicts on its segments.  Equal segments are merged before
they are sent, so that a passage with very many copies is no large group.

Where a passage begins and ends, segments also hold the text around it and differ
in every document.  The segments of a very common anchor are therefore not
brought together: their single windows are, each by a hash of all of it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm import flat
from quarry.workspace import shared_dir

#: Bits of the ordering key that hold a unit's place; a chunk or single text has fewer units than that.
PLACE_BITS = 28
#: Bytes of segments judged at once; segments of one anchor stay together.
BLOCK_BYTES = 2_000_000
#: Segments of one anchor in the corpus, beyond which its windows are dealt one by one.
MOST_SEGMENTS = 10_000
#: Anchors listed as very common, at most: 64 MB that every task gets.  Where there are more, the
#: most common ones are; each of the others has at most this part of all segments of the corpus.
MOST_COMMON = 1 << 23
#: Length of what stands for a window in place of a segment's bytes; segments are longer.
KEY_BYTES = 8
#: Windows whose anchors are worked out at once; the arrays for them fit a processor's cache.
STRETCH = 1 << 17


class Segments(NamedTuple):
    """Segments of some texts: anchor code, row of the text, first unit, end unit, and their bytes in data.

    units has the codes of all texts' units, and low is each segment's first place there.
    """

    code: np.ndarray
    row: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    data: np.ndarray
    units: np.ndarray
    low: np.ndarray


class Piece(NamedTuple):
    """A distinct segment: where it occurs first and how often it occurs."""

    text: bytes
    doc_id: int
    start: int
    times: int


def anchored(codes: np.ndarray, first: np.ndarray, end: np.ndarray, window: int, gram: int) -> tuple[np.ndarray, ...]:
    """(anchor code, text row, first window, last window) for the texts whose units are codes[first:end]."""
    if len(codes) < window:
        return (np.zeros(0, np.uint64), *[np.zeros(0, np.int64)] * 3)
    grams = np.empty(len(codes), np.uint64)
    places = np.empty(len(codes) - window + 1, np.int32)
    mask = np.uint64((1 << PLACE_BITS) - 1)
    for begin in range(0, len(places), STRETCH):
        part = flat.rolling(codes[begin : begin + STRETCH + window - 1], gram)
        grams[begin : begin + len(part)] = part
        low = part & ~mask | np.arange(len(part), dtype=np.uint64)
        width, done = window - gram + 1, 1
        while 2 * done <= width:
            low, done = np.minimum(low[:-done], low[done:]), 2 * done
        if done < width:
            low = np.minimum(low[: len(low) - width + done], low[width - done :])
        places[begin : begin + len(low)] = (low & mask).astype(np.int32) + begin
    full = np.flatnonzero(end - first >= window)
    change = np.zeros(len(codes) + 1, np.int8)
    change[first[full]] += 1
    change[end[full] - window + 1] -= 1
    at = np.flatnonzero(np.cumsum(change[: len(places)], dtype=np.int8))
    if not len(at):
        return (np.zeros(0, np.uint64), *[np.zeros(0, np.int64)] * 3)
    place = places[at]
    fresh = np.flatnonzero((np.diff(place, prepend=-1) != 0) | (np.diff(at, prepend=-2) != 1))
    last = at[np.append(fresh[1:], len(at)) - 1]
    return grams[place[fresh]], full[np.searchsorted(first[full], at[fresh], "right") - 1], at[fresh], last


def repeated_anchors(docs: DataFrame, segment: Callable[[list[bytes]], Segments]) -> DataFrame:
    """(doc_id, codes, common): the anchors of each document that occur more than once in the corpus.

    common has those with over MOST_SEGMENTS segments, and how many they have, in some of their documents.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in flat.chunks(batches):
            found, names = segment(flat.texts(batch)), batch.column("doc_id").to_numpy()
            code, first, place, times = np.unique(found.code, return_index=True, return_inverse=True, return_counts=True)
            many = np.flatnonzero(times[place] > 1)
            codes = np.concatenate([code, found.code[many]]).view(np.int64)
            docs_of = names[np.concatenate([found.row[first], found.row[many]])]
            known = np.arange(len(codes)) >= len(code)
            here = np.concatenate([times, np.full(len(many), 2)])
            yield pa.RecordBatch.from_arrays(list(map(pa.array, (codes, docs_of, here, known))), ["code", "doc_id", "here", "known"])

    # Of each anchor a chunk sends one row to be counted with those of other
    # chunks.  Where it repeats within the chunk, that is known at once: those
    # documents' rows need no counting and are dealt by document.
    found = docs.mapInArrow(run, "code long, doc_id long, here long, known boolean")
    alike = Window.partitionBy("code", F.when(F.col("known"), F.col("doc_id")))
    counted = found.withColumn("times", F.sum("here").over(alike)).withColumn("common", F.expr(f"not known and times > {MOST_SEGMENTS}"))
    repeated = counted.filter("known or common or (times > 1 and here = 1)")
    return repeated.groupBy("doc_id").agg(F.collect_set("code").alias("codes"), F.collect_set(F.when(F.col("common"), F.struct("code", "times"))).alias("common"))


def judged_segments(docs: DataFrame, segment: Callable[[list[bytes]], Segments], judge: Callable[[list[Piece]], Iterator[tuple[int, int, list[int]]]], window: int, first_stays: bool) -> tuple[DataFrame, np.ndarray]:
    """(doc_id, text, codes, verdicts) for every document, and the very common anchors.

    `judge` gets all distinct segments of some anchors and yields (doc_id,
    start, spans) for those it has a verdict on; spans are pairs of first and
    end unit, one after the other.  Of the windows of very common anchors, those
    that stay have a verdict without spans: the ones that occur once and, if
    `first_stays`, the earliest of the others.
    """
    shared_dir(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").filter("doc_id is not null")
    repeated = repeated_anchors(docs, segment).checkpoint()
    listed = repeated.select(F.explode("common").alias("anchor")).select("anchor.*").distinct().orderBy(F.desc("times"), "code").limit(MOST_COMMON)
    common = np.sort(listed.toArrow().column("code").to_numpy())
    repeated = repeated.drop("common")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in flat.chunks(batches):
            found, names = segment(flat.texts(batch)), batch.column("doc_id").to_pylist()
            text, merged = found.data.tobytes(), {}
            chosen = wanted(found, batch)
            single = among(found.code, common)
            for i in np.flatnonzero(chosen & ~single).tolist():
                key = int(found.code[i].view(np.int64)), text[found.begin[i] : found.end[i]]
                merge(merged, key, names[found.row[i]], int(found.start[i]), 1)
            rows = [(*key, *value) for key, value in merged.items()]
            columns = ["code", "piece", "doc_id", "start", "times"]
            yield pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(zip(*rows) if rows else [()] * 5, [pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()])], columns)
            if len(at := np.flatnonzero(chosen & single)):
                yield pa.RecordBatch.from_arrays(distinct_windows(found, at, np.array(names), window), columns)

    def decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pieces in blocks(batches):
            segments = [p for p in pieces if len(p.text) > KEY_BYTES]
            rows = list(judge(segments)) if segments else []
            rows += [(p.doc_id, p.start, None) for p in pieces if len(p.text) == KEY_BYTES and (first_stays or p.times == 1)]
            yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.int64()), pa.array([r[2] for r in rows], pa.list_(pa.int64()))], ["doc_id", "start", "spans"])

    pieces = docs.join(repeated, "doc_id").mapInArrow(cut, "code long, piece binary, doc_id long, start long, times long")
    verdicts = pieces.repartition("code").sortWithinPartitions("code").mapInArrow(decide, "doc_id long, start long, spans array<long>")
    of_doc = verdicts.groupBy("doc_id").agg(F.collect_list(F.struct("start", "spans")).alias("verdicts"))
    return docs.join(repeated.join(of_doc, "doc_id", "left"), "doc_id", "left"), common


def windows_of(found: Segments, at: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Segment, first unit in its text and first place in units of each window under the segments `at`."""
    counts = found.stop[at] - found.start[at] - window + 1
    step = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    of = np.repeat(at, counts)
    return of, found.start[of] + step, found.low[of] + step


def distinct_windows(found: Segments, at: np.ndarray, names: np.ndarray, window: int) -> list[pa.Array]:
    """The distinct windows under some segments: two hashes, the earliest document and place, and how often each occurs."""
    of, start, low = windows_of(found, at, window)
    doc = names[found.row[of]]
    # Two sums over independent codes of the units: 128 bits tell windows apart.
    one, two = (flat.hashes_of_units(codes, low, low + window) for codes in (found.units, flat.mix(found.units)))
    order = np.lexsort((start, doc, two, one))
    one, two = one[order], two[order]
    fresh = np.flatnonzero(np.append(True, (one[1:] != one[:-1]) | (two[1:] != two[:-1])))
    keys = pa.array([x.tobytes() for x in two[fresh]], pa.binary())
    return [pa.array(one[fresh].view(np.int64)), keys, pa.array(doc[order][fresh]), pa.array(start[order][fresh]), pa.array(np.diff(fresh, append=len(order)))]


def among(codes: np.ndarray, common: np.ndarray) -> np.ndarray:
    """Which anchors are in a sorted list."""
    codes = codes.view(np.int64)
    return np.searchsorted(common, codes, "right") > np.searchsorted(common, codes, "left")


def wanted(found: Segments, batch: pa.RecordBatch) -> np.ndarray:
    """Which segments have an anchor that repeats."""
    codes = batch.column("codes").flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    return np.isin(found.code.view(np.int64), codes)


def merge(merged: dict, key: tuple[int, bytes], doc_id: int, start: int, times: int) -> None:
    old = merged.get(key)
    if old is None:
        merged[key] = (doc_id, start, times)
    else:
        merged[key] = (*min(old[:2], (doc_id, start)), old[2] + times)


def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[list[Piece]]:
    """The distinct segments in runs of about BLOCK_BYTES; rows come sorted by anchor, and no anchor is split."""
    merged, size, last = {}, 0, None
    for batch in batches:
        for code, piece, doc_id, start, times in zip(*(c.to_pylist() for c in batch.columns)):
            if code != last and size >= BLOCK_BYTES:
                yield [Piece(key[1], *value) for key, value in merged.items()]
                merged, size = {}, 0
            size += 0 if (code, piece) in merged else max(len(piece), 64)
            merge(merged, (code, piece), doc_id, start, times)
            last = code
    if merged:
        yield [Piece(key[1], *value) for key, value in merged.items()]


def covered(segment: Callable[[list[bytes]], Segments], items: list[bytes], batch: pa.RecordBatch, first: np.ndarray, units: int, window: int, common: np.ndarray) -> np.ndarray:
    """Which of the chunk's units are removed; first is where each text's units begin.

    A segment with a verdict loses the spans that it names.  One without is a
    further copy of an equal segment and goes as a whole.  Under a very common
    anchor, all windows without a verdict go.  Only texts with repeated anchors
    are cut into segments again.
    """
    found = segment([item if codes else b"" for item, codes in zip(items, batch.column("codes").is_valid().to_pylist())])
    change = np.zeros(units + 1, np.int32)
    kept = {(row, v["start"]): v["spans"] for row, found_in in enumerate(batch.column("verdicts").to_pylist()) for v in found_in or ()}
    chosen, single = wanted(found, batch), among(found.code, common)
    for i in np.flatnonzero(chosen & ~single).tolist():
        row, start = int(found.row[i]), int(found.start[i])
        spans = kept.get((row, start), (start, int(found.stop[i])))
        for a, b in zip(spans[::2], spans[1::2]):
            change[first[row] + a] += 1
            change[first[row] + b] -= 1
    if len(at := np.flatnonzero(chosen & single)):
        of, start, _ = windows_of(found, at, window)
        stays = np.array([first[row] + start for (row, start), spans in kept.items() if spans is None], np.int64)
        gone = first[found.row[of]] + start
        gone = gone[~np.isin(gone, stays)]
        np.add.at(change, gone, 1)
        np.add.at(change, gone + window, -1)
    return np.cumsum(change[:-1]) > 0
