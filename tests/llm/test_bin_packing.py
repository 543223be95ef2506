"""Packing into few sequences, and token ids, against the tokenizers library.  All texts are made up."""

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
import tokenizers

from quarry.llm import bin_packing, tokens

RNG = np.random.default_rng(11)
TEXTS = [None, "", " \n ", "one", "It's ONE of 3½ — “quotes”, don't", *[" ".join(RNG.choice(["alpha", "Beta", "γάμμα", "delta,"], n)) for n in RNG.integers(1, 900, 60)], "word " * 9000, "x" * 5000]
ODD = ["<|endoftext|>", "a \n<|endoftext|>  b", "\0a\0 \x1c b\x1cc", "ΑΣ Σ́ é İ ǅ", "中文字 　x", "a­ b​ c﻿", "I'LL 'S\r\n\r\n\tx  ", "   \n \n\n  a", " " * 1_000_000 + "a", "a  b \x1cc \n\x1f d\u2003 e\x85\x85f  'll  <|endoftext|>\n\n <|endoftext|> \n"]


@pytest.fixture(scope="module")
def folder():
    return os.environ["TOKENIZER_DIR"]


@pytest.mark.parametrize("encoder, file", [(tokens.word_encoder, "word_bpe_49k.json"), (tokens.byte_encoder, "byte_bpe_50k.json")])
def test_ids_equal_those_of_the_library(folder, encoder, file):
    encode, library = encoder(folder), tokenizers.Tokenizer.from_file(os.path.join(folder, file))
    for text in [t or "" for t in TEXTS] + ODD:
        assert encode(text).tolist() == library.encode(text, add_special_tokens=False).ids


def test_every_id_lies_in_one_place(spark, folder):
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(TEXTS)], "doc_id long, text string, length string").repartition(3)
    rows = bin_packing.pack_documents(docs, folder).collect()
    library = tokenizers.Tokenizer.from_file(os.path.join(folder, "word_bpe_49k.json"))
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for row in rows:
        by_doc[row.doc_id].append(row)
        by_sequence[row.sequence_id].append(row)
    total = 0
    for i, text in enumerate(TEXTS):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        total += len(ids)
        pieces = sorted(by_doc[i], key=lambda r: r.piece)
        assert [(r.piece, r.start, r.length, r.ids_crc32) for r in pieces] == [
            (n, at, len(part := ids[at : at + 4096]), zlib.crc32(part)) for n, at in enumerate(range(0, len(ids), 4096))
        ]
    for pieces in by_sequence.values():
        pieces.sort(key=lambda r: r.offset)
        ends = np.cumsum([r.length for r in pieces]).tolist()
        assert [r.offset for r in pieces] == [0, *ends[:-1]] and ends[-1] <= 4096
    assert len(by_sequence) <= -(-total // 4096) + 8  # one more for each of the 8 partitions


def test_repeated_rows_and_missing_ids_are_packed_one_by_one(spark, folder):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "c"), (None, None)], "doc_id int, text string")
    assert sorted(r.length for r in bin_packing.pack_documents(docs, folder).collect()) == [1, 2, 3, 3]
    assert bin_packing.pack_documents(docs.limit(0), folder).collect() == []


def test_each_piece_goes_where_the_sum_of_squares_is_smallest():
    window, sizes = 12, np.sort(RNG.integers(1, 13, 300))[::-1]
    sequence, offset = bin_packing.place(sizes, window)
    level = {}
    for size, number, at in zip(sizes.tolist(), sequence.tolist(), offset.tolist()):
        def squares(where, levels=level, size=size):
            after = [*(n for k, n in levels.items() if k != where), levels.get(where, 0) + size]
            return sum(after.count(n) ** 2 for n in set(after) if n < window)

        assert level.get(number, 0) == at
        fitting = [k for k, n in level.items() if n + size <= window]
        assert squares(number) == min(map(squares, [*fitting, -1]))
        level[number] = at + size
