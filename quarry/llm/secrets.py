"""Secrets in text: known forms, and strings that a tokenizer finds random.

A byte-pair vocabulary holds what people write often, so prose and code need
few tokens for their length.  Keys and passwords need many: a string with few
characters per token is reported as random, unless it is a known kind of digest
or identifier.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import flat
from quarry.sources import tables

#: Kinds in the order in which spans that begin together are listed.
KINDS = ("assign", "access", "hex", "random")
#: Most characters per token of a random string.
CHARACTERS_PER_TOKEN = 2.0
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

ASSIGN = re.compile(r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile("AKIA[A-Z0-9]+")
HEX = re.compile("[0-9a-f]{24,}")
NAMES = ("passw", "secret", "token", "api_key", "apikey")
#: Strings of 16 or more letters, digits and key characters, with or without digits.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
#: MD5, SHA-1, SHA-256 and SHA-512 digests, UUIDs, and plain numbers with marks.
KNOWN = re.compile(r"[0-9a-fA-F]{32}|[0-9a-fA-F]{40}|[0-9a-fA-F]{64}|[0-9a-fA-F]{128}|[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}|[0-9+/_=-]+")


def load_vocabulary(folder: str) -> tiktoken.Encoding:
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_bpe_50k", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def scanner(folder: str) -> Callable[[str], list[tuple[int, int, int]]]:
    """A function from a text to its (start, kind, end) spans in order, in code points."""
    encode = load_vocabulary(folder).encode_ordinary

    @lru_cache(50_000)
    def is_random(word: str) -> bool:
        return len(word) < CHARACTERS_PER_TOKEN * len(encode(word))

    def run(text: str) -> list[tuple[int, int, int]]:
        found, low = [], text.lower()
        if any(name in low for name in NAMES):
            found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
        if "AKIA" in text:
            found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
        found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
        for m in CANDIDATE.finditer(text):
            if not KNOWN.fullmatch(m[0]) and is_random(m[0]):
                found.append((m.start(), 3, m.end()))
        return sorted(found)

    return run


def find_secrets(docs: DataFrame, folder: str) -> DataFrame:
    """(doc_id, spans) for every document; spans are (start, end, kind) in code points, end exclusive.

    assign: a value of 6 or more characters given to a password, token or key;
    access: an access key id; hex: 24 or more hex digits; random: see above.
    Spans of different kinds may overlap.  A null or empty text has none.  Whole
    texts are read, however long; repeated rows are scanned one by one.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scan = scanner(folder)
        for batch in flat.chunks(batches):
            spans = [[{"start": a, "end": b, "kind": KINDS[k]} for a, k, b in scan(text or "")] for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, kind_of_spans)], ["doc_id", "spans"])

    kind_of_spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())]))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, spans array<struct<start: long, end: long, kind: string>>")


def documents_secrets(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Counts and places of the secrets in every document; the vocabulary's folder is TOKENIZER_DIR by default."""
    found = find_secrets(tables.load(spark, sf_dir, "documents"), folder or os.environ["TOKENIZER_DIR"])

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    plain = F.filter("spans", lambda s: s["kind"] != "random")
    return found.select("doc_id", *map(count, KINDS[:3]), F.sha2(listed(plain).cast("binary"), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
