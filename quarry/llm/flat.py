"""Whole texts of an Arrow batch as one flat byte array, and words on it.

Python workers get documents as Arrow batches.  Joining a few megabytes of
them into one NumPy array lets every operator work on all their words at once
instead of looping over words in Python.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Most bytes of text that are worked on at once, unless a single text is longer.
CHUNK_BYTES = 2_000_000

_RANDOM = np.random.default_rng(20240229)
UNIT_CODES = _RANDOM.integers(0, 2**64, 4096, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_POWERS: dict[str, np.ndarray] = {}

WHITE = np.zeros(256, bool)
WHITE[[9, 10, 11, 12, 13, 32]] = True


def chunks(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = CHUNK_BYTES, rows: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in order, cut so that the texts of a chunk stay near the limit and its rows within theirs."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes.astype(np.int64))
        start = 0
        while start < batch.num_rows:
            done = ends[start - 1] if start else 0
            stop = min(start + rows, max(start + 1, int(np.searchsorted(ends, done + limit, "right"))))
            yield batch.slice(start, stop - start)
            start = stop


def texts(batch: pa.RecordBatch, column: str = "text") -> list[bytes]:
    """The texts as UTF-8; null is empty."""
    return [x or b"" for x in batch.column(column).cast(pa.binary()).to_pylist()]


def join(items: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The texts with a space after each, and where each begins; one more bound ends the last."""
    data = np.frombuffer(b" ".join([*items, b""]), np.uint8)
    starts = np.zeros(len(items) + 1, np.int64)
    np.cumsum(np.fromiter(map(len, items), np.int64, len(items)) + 1, out=starts[1:])
    return data, starts


def words(data: np.ndarray, gaps: np.ndarray = WHITE) -> tuple[np.ndarray, np.ndarray]:
    """First byte and end of each run of bytes that aren't gaps; the text ends in a gap."""
    edge = np.flatnonzero(np.diff(gaps[data].view(np.int8), prepend=np.int8(1)))
    return edge[::2], edge[1::2]


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_POWERS.get("up", ())) < n:
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 2**64))):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            _POWERS[name] = np.cumprod(steps, dtype=np.uint64)
    return _POWERS["up"], _POWERS["down"]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit over the whole 64-bit number."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)


def hashes(data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each of the given stretches, whatever stands around them."""
    return hashes_of_units(UNIT_CODES[data], begin, end)


def hashes_of_units(codes: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The same for stretches of units that have 64-bit codes of their own."""
    up, down = _powers(len(codes) + 1)
    total = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * up[: len(codes)], out=total[1:])
    return mix((total[end] - total[begin]) * down[begin])


def rolling(codes: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of `size` neighbours, like `grams`, in one pass for any size."""
    up, down = _powers(len(codes) + 1)
    total = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * up[: len(codes)], out=total[1:])
    return mix((total[size:] - total[:-size]) * down[: max(0, len(codes) - size + 1)])


def grams(codes: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of `size` neighbours, at its first; the last size - 1 have none."""
    out, width, rest, done = codes, 1, size, None
    at = 0
    while rest:
        if rest & 1:
            part = out[at:]
            done = part if done is None else _pair(done[: len(part)], part[: len(done)])
            at += width
        rest >>= 1
        if rest:
            out = _pair(out[:-width] if width < len(out) else out[:0], out[width:])
            width *= 2
    return done[: max(0, len(codes) - size + 1)]


def _pair(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    x = a * np.uint64(0x9FB21C651E98DF25) + b
    return (x ^ (x >> np.uint64(29))) * np.uint64(0xA24BAED4963EE407)
