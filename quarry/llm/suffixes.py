"""Repeated byte strings found with suffix arrays.

Segments that may hold a repeat are brought together by `regions`.  Each shard
of them gets a suffix array by induced sorting, worked out with NumPy on whole
buckets: suffixes are classified, the leftmost-smaller ones are sorted by their
substrings and then by recursion, and all others are induced from them.  The
reduced texts of the recursion have many letters and are sorted the same way.
Permuted common prefixes tell which neighbours in the array share `length`
bytes; of such a group the earliest place in the corpus stays.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import flat, regions
from quarry.sources import tables

LENGTH = 100
GRAM = 40
#: Letters up to which suffixes are induced by whole buckets; texts of more letters have small ones.
MOST_BUCKETS = 1024


def _induce(text: np.ndarray, smaller: np.ndarray, seeds: np.ndarray, size: int) -> np.ndarray:
    """All suffixes in order, from leftmost-smaller ones in the order given."""
    counts = np.bincount(text, minlength=size)
    end = np.cumsum(counts)
    begin = end - counts
    out = np.full(len(text), -1, np.int32)
    letters = text[seeds]
    order = np.argsort(letters, kind="stable")
    seeded = np.bincount(letters, minlength=size)
    first_seed = end - seeded
    out[np.repeat(first_seed - (np.cumsum(seeded) - seeded), seeded) + np.arange(len(seeds))] = seeds[order]
    if size > MOST_BUCKETS:
        return _induce_one_by_one(text, smaller, out, begin, end)

    def push(from_: np.ndarray, kind: bool, edge: np.ndarray, step: int) -> None:
        before = from_[from_ > 0] - 1
        before = before[smaller[before] == kind]
        if len(before):
            letter = text[before]
            order = np.argsort(letter, kind="stable")
            letter, before = letter[order], before[order]
            fresh = np.flatnonzero(np.diff(letter, prepend=-1))
            sizes = np.diff(fresh, append=len(letter))
            rank = np.arange(len(letter)) - np.repeat(fresh, sizes)
            out[edge[letter] + step * rank - (step < 0)] = before
            edge[letter[fresh]] += step * sizes

    head = begin.copy()
    used = np.flatnonzero(counts)
    for c in used.tolist():
        at = begin[c]
        while at < head[c]:
            at, stop = head[c], at
            push(out[stop:at], False, head, 1)
        push(out[first_seed[c] : end[c]], False, head, 1)
    tail = end.copy()
    for c in used[::-1].tolist():
        at = end[c]
        while at > tail[c]:
            at, stop = tail[c], at
            push(out[at:stop][::-1], True, tail, -1)
        push(out[begin[c] : head[c]][::-1], True, tail, -1)
    return out


def _induce_one_by_one(text: np.ndarray, smaller: np.ndarray, out: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The same from placed seeds, suffix by suffix: where buckets are many and small, this is the faster way."""
    found = array("i", out.tobytes())
    for kind, edge, step in ((False, begin, 1), (True, end - 1, -1)):
        # The letter before each suffix if the suffix from there is of this kind, else -1, as for free places.
        before = np.full(len(text) + 1, -1, np.int32)
        before[1:-1] = np.where(smaller[:-1] == kind, text[:-1], -1)
        letters, free = array("i", before.tobytes()), edge.tolist()
        for i in found if step > 0 else reversed(found):
            if (letter := letters[i]) >= 0:
                at = free[letter]
                found[at] = i - 1
                free[letter] = at + step
    return np.frombuffer(found, np.int32)


def _substrings(text: np.ndarray, smaller: np.ndarray, leftmost: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of leftmost-smaller substrings, and in that order where a substring differs from the one before.

    With its kind beside each letter, no substring is the beginning of another,
    so they are sorted three letters at a time, as long as equal ones go on.
    """
    letters = np.append(text.astype(np.int64) * 2 + smaller + 1, [0, 0, 0])
    order, fresh = np.arange(len(leftmost)), np.zeros(len(leftmost) + 1, bool)
    fresh[[0, -1]] = True
    open_, reach = np.arange(len(leftmost)), 0
    while len(open_):
        at = leftmost[order[open_]] + reach
        left = stop[order[open_]] - at
        key = np.zeros(len(at), np.int64)
        for k in range(3):
            key = key << 21 | np.where(left > k, letters[np.minimum(at + k, len(text))], 0)
        group = np.cumsum(fresh[open_])
        sorted_ = np.lexsort((key, group)) if reach else np.argsort(key, kind="stable")
        order[open_], key, left = order[open_][sorted_], key[sorted_], left[sorted_]
        fresh[open_[1:]] |= key[1:] != key[:-1]
        reach += 3
        open_ = open_[(left > 3) & ~(fresh[open_] & fresh[open_ + 1])]
    return order, fresh[:-1]


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Where the suffixes of a text begin, in order; its last letter is 0 and stands nowhere else."""
    if len(text) < 2:
        return np.arange(len(text))
    step = np.sign(np.diff(text.astype(np.int32)))
    ahead = np.where(step != 0, np.arange(len(step)), len(step) - 1)
    smaller = np.append(step[np.minimum.accumulate(ahead[::-1])[::-1]] > 0, True)
    leftmost = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    size = int(text.max()) + 1
    stop = np.append(leftmost[1:] + 1, len(text))
    if size > MOST_BUCKETS:
        order, fresh = _substrings(text, smaller, leftmost, stop)
    else:
        order = _induce(text, smaller, leftmost, size)
        place = np.full(len(text), -1, np.int32)
        place[leftmost] = np.arange(len(leftmost))
        order = place[order]
        order = order[order >= 0]
        code = flat.hashes(text, leftmost, stop)[order]
        fresh = np.diff(code, prepend=code[0]) != 0
    names = np.cumsum(fresh) - fresh[0]
    if names[-1] < len(names) - 1:
        reduced = np.empty(len(names), np.int32)
        reduced[order] = names
        order = suffix_array(reduced)
    return _induce(text, smaller, leftmost[order], size)


def common_prefixes(text: np.ndarray, order: np.ndarray) -> np.ndarray:
    """For each suffix, in text order, the letters it shares with the one before it in the array.

    Where the letters before both are equal, the value is one less than that of
    the suffix before it in the text, so only the others are compared.
    """
    before = np.full(len(text), -1, np.int64)
    before[order[1:]] = order[:-1]
    at = np.arange(len(text))
    follows = (before > 0) & (at > 0)
    follows[follows] = text[at[follows] - 1] == text[before[follows] - 1]
    first = np.flatnonzero(~follows)
    shared = np.zeros(len(text), np.int64)
    wide = np.concatenate([text, np.zeros(4, text.dtype)]).astype(np.uint64)
    wide = wide[:-4] | wide[1:-3] << np.uint64(16) | wide[2:-2] << np.uint64(32) | wide[3:-1] << np.uint64(48)
    for source, width in ((wide, 4), (text, 1)):
        left = first[before[first] >= 0]
        while len(left):
            left = left[(left + shared[left] < len(text)) & (before[left] + shared[left] < len(text))]
            left = left[source[left + shared[left]] == source[before[left] + shared[left]]]
            shared[left] += width
    base = np.maximum.accumulate(np.where(follows, 0, at))
    return shared[base] - (at - base)


def later_repeats(pieces: list[regions.Piece], length: int = LENGTH) -> Iterator[tuple[int, int, list[int]]]:
    """For each segment, the bytes under strings of this length that also start earlier in the corpus."""
    text = np.frombuffer(b"".join(p.text + b"\0" for p in pieces) + b"\0", np.uint8).astype(np.int16) + 2
    sizes = np.array([len(p.text) + 1 for p in pieces])
    begin = np.cumsum(sizes) - sizes
    # Segments end in letters of their own: 1 between them and 0 at the end.
    text[begin + sizes - 1], text[-1] = 1, 0
    order = suffix_array(text)
    group = np.cumsum(common_prefixes(text, order)[order] < length)
    piece = np.repeat(np.arange(len(pieces)), sizes)
    offset = np.arange(len(text) - 1) - begin[piece]
    docs = np.unique(np.array([p.doc_id for p in pieces]), return_inverse=True)[1]
    start = np.array([p.start for p in pieces])
    place = docs[piece] << 40 | start[piece] + offset
    whole = np.append(offset + length < sizes[piece], False)[order]
    order, group = order[whole], group[whole]
    later = np.zeros(len(text), bool)
    if len(order):
        edge = np.flatnonzero(np.diff(group, prepend=-1))
        earliest = np.repeat(np.minimum.reduceat(place[order], edge), np.diff(edge, append=len(order)))
        later[order[place[order] > earliest]] = True
    at = np.flatnonzero(later)
    runs = np.flatnonzero((np.diff(at, prepend=-2) != 1) | (np.diff(piece[at], prepend=-1) != 0))
    ends = at[np.append(runs[1:], len(at)) - 1] if len(at) else at
    spans: dict[int, list[int]] = {}
    for a, b in zip(at[runs].tolist(), ends.tolist()):
        k = int(piece[a])
        spans.setdefault(k, []).extend((int(start[k] + offset[a]), int(start[k] + offset[b]) + length))
    for k, p in enumerate(pieces):
        yield p.doc_id, p.start, spans.get(k, [])


def _segment(items: list[bytes]) -> regions.Segments:
    data, starts = flat.join(items)
    units = flat.UNIT_CODES[data]
    code, row, low, high = regions.anchored(units, starts[:-1], starts[1:] - 1, LENGTH, GRAM)
    first = starts[row]
    return regions.Segments(code, row, low - first, high + LENGTH - first, low, high + LENGTH, data, units, low)


def remove_repeated_strings(docs: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) for every document; kept is binary.

    Removed is each byte under a 100-byte string that also starts earlier: in a
    document with a smaller doc_id, or before it in the same one.  Strings are
    judged on the texts as they are given.  A null or empty text has no bytes.
    Rows without a doc_id are left out, and rows that share both doc_id and text
    count as one occurrence.  doc_id must be an integer and stand for one text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in flat.chunks(batches):
            items = flat.texts(batch)
            data, starts = flat.join(items)
            gone = regions.covered(_segment, items, batch, starts, len(data), LENGTH, common)
            total = np.append(0, np.cumsum(gone))
            spans = np.append(0, np.cumsum(np.diff(gone.view(np.int8), prepend=np.int8(0)) == 1))
            kept = [data[a : b - 1][~gone[a : b - 1]].tobytes() for a, b in zip(starts[:-1], starts[1:])]
            counts = [np.diff(starts) - 1, np.diff(total[starts]), np.diff(spans[starts])]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, counts), pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    judged, common = regions.judged_segments(docs, _segment, later_repeats, LENGTH, first_stays=True)
    return judged.mapInArrow(run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def documents_without_repeated_strings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What each document loses to repeated strings, and a digest of what is left."""
    found = remove_repeated_strings(tables.load(spark, sf_dir, "documents"))
    return found.withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")
