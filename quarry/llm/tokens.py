"""Token ids of whole texts under the vocabulary files of public tokenizers.

Both encoders give the ids that the `tokenizers` library gives for the whole
text, several times faster.
"""

from __future__ import annotations

import base64
import json
import os
import re
import unicodedata
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import regex
import tiktoken
from tokenizers import Tokenizer

#: Words that a worker remembers at once, and the longest that it remembers.
REMEMBERED, LONGEST = 400_000, 100

BYTE_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+"""
#: Two white spaces in a row, and the place before the last of several if a word follows it.
#: Python's white space has four control characters more than the tokenizers'.
RUN = re.compile(r"[^\S\x1c-\x1f]{2}")
LAST_OF_RUN = r"(?<=[^\S\x1c-\x1f])(?=[^\S\x1c-\x1f](?!%s)[\S\x1c-\x1f])"
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+"""


def _library(path: str) -> tuple[Callable[[str], list[int]], dict[str, int]]:
    """The library's encoder and the vocabulary's added tokens."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one worker per core
    tokenizer = Tokenizer.from_file(path)
    added = {token.content: i for i, token in tokenizer.get_added_tokens_decoder().items()}
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids, added


@lru_cache(1)
def byte_encoder(folder: str) -> Callable[[str], np.ndarray]:
    """Ids under byte_bpe_50k.  A worker builds it once for all its tasks, since the vocabulary takes long to read.

    The last white space before a word belongs to the word.  Texts are cut there
    first, as a pattern that looks ahead for it is much slower.
    """
    _, added = _library(os.path.join(folder, "byte_bpe_50k.json"))
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    fast = tiktoken.Encoding("byte_bpe_50k", pat_str=BYTE_PATTERN, mergeable_ranks=ranks, special_tokens=added).encode_to_numpy
    cut = re.compile(LAST_OF_RUN % "|".join(map(re.escape, added))).split

    def encode(text: str) -> np.ndarray:
        parts = cut(text) if RUN.search(text) else [text]
        return np.concatenate([fast(part, allowed_special="all") for part in parts]).astype(np.uint16)

    return encode


class Remembered(dict):
    """Ids by word, as the bytes of 16-bit numbers, each worked out when first asked for."""

    def __init__(self, encode: Callable[[bytes], list[int]]):
        self.encode = encode

    def __missing__(self, word: bytes) -> bytes:
        ids = np.array(self.encode(word), np.uint16).tobytes()
        if len(word) <= LONGEST:
            if len(self) >= REMEMBERED:
                self.clear()
            self[word] = ids
        return ids


def word_encoder(folder: str) -> Callable[[str], np.ndarray]:
    """Ids under word_bpe_49k, whose tokens never hold white space, so each distinct word is encoded once.

    A zero byte stands for the end of a word, as no text that takes this way
    has one.  Words with characters from U+0530 on go to the library, since
    Unicode versions differ on some of them.
    """
    path = os.path.join(folder, "word_bpe_49k.json")
    library, added = _library(path)
    has_added = re.compile("|".join(map(re.escape, added))).search
    with open(path, encoding="utf-8") as file:
        vocabulary = json.load(file)["model"]["vocab"]
    printable = [b for b in range(256) if 33 <= b < 127 or 161 <= b and b != 173]
    shown = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(printable)))}
    ranks = {}
    for token, i in vocabulary.items():
        if token not in added:
            ranks[bytes(shown[c] for c in token.removesuffix("</w>")) + b"\0" * token.endswith("</w>")] = i
    fast = tiktoken.Encoding("word_bpe_49k", pat_str="[^\0]+\0", mergeable_ranks=ranks, special_tokens={}).encode_ordinary
    words, rare = regex.compile(WORD_PATTERN).findall, re.compile("[\0\u0530-\U0010ffff]").search

    def ids(word: bytes) -> list[int]:
        text = word.decode()
        if rare(text) or len(text) > LONGEST:
            return library(text)
        found = words(unicodedata.normalize("NFC", text).replace("Σ", "σ").lower())
        return fast("\0".join([*found, ""])) if found else []

    known = Remembered(ids)

    def encode(text: str) -> np.ndarray:
        if has_added(text):
            return np.array(library(text), np.uint16)
        return np.frombuffer(b"".join(map(known.__getitem__, text.encode().split())), np.uint16)

    return encode
