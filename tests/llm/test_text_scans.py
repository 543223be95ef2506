"""Quality counts, secret scans and fingerprints against plain versions.  All texts, passwords and keys are made up."""

import os
import random
import re
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
import xxhash

from quarry.llm import factors, quality, secrets, simhash, suffixes

DRAW = random.Random(11)
WHITE = "[^\x20\x09-\x0d]+"


def drawn(pieces, n):
    return "".join(DRAW.choice(pieces) for _ in range(n))


PROSE = ["a ", "bb ", "ccc\n", "É", " ", "\x1c", "\x85", "#", "$%&|", "<>* ", "\r\n", "\t", "\x0b", "\x0c", "\x00", "漢字 ", "🙂", "Ab ", "\n\n"]
KEYED = ["password", "PassWD", "toKen", "toKen", "secret", "API_key", "apikey", '"', "'", " ", "  ", ":", "=", "abc", "x1+/_.=-", "é", "AKIA", "AKIAABCDEFGHIJKL", "MNOPQ", "0123456789ab", "deadbeefdeadbeef", "\n"]
TEXTS = [
    None,
    "",
    " \n\t\x0b",
    "one",
    "one two",
    "A line\nA line\n\n\nA line \nA line",
    *["the same eight words stand here again now " * 3] * 2,
    " ".join(f"w{i % 40}" for i in range(100)),
    " " * 300_000 + "end",
    *[drawn(PROSE, n) for n in (5, 30, 100, 100, 1000, 60_000)],
    *[drawn(KEYED, n) for n in (10, 60, 60, 500, 500, 30_000)],
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "clash", 1) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[7]], "doc_id long, text string, spans string, n_words int").repartition(3)


def plain_counts(text):
    words, size = re.findall(WHITE, text), quality.REPEAT_WINDOW
    lines = [x for x in text.split("\n") if re.search(WHITE, x)]
    windows = [tuple(words[k : k + size]) for k in range(len(words) - size + 1)]
    times = Counter(windows)
    again = {x for k, w in enumerate(windows) if times[w] > 1 for x in range(k, k + size)}
    failed = len(words) < 20 or 100 * len(again) > 30 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again), failed


def test_quality_counts_equal_plain_counts(docs):
    rows = quality.score_quality(docs, np.zeros(quality.BUCKETS)).collect()
    assert Counter(r.doc_id for r in rows) == Counter([*range(len(TEXTS)), 7])
    for r in rows:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == plain_counts(TEXTS[r.doc_id] or ""), r.doc_id
        assert r.kept == (not r.base_failed)


def test_quality_ratio_equals_counting_by_hand(spark):
    """Words of trusted documents score above words that only others have."""
    rows = spark.createDataFrame([(1, "good words"), (2, "bad words"), (3, "bad"), (4, None)], "doc_id long, text string")
    trusted = spark.createDataFrame([(1,), (1,), (None,), (99,)], "doc_id long")
    got = quality.fit_ratio(rows, trusted)
    place = {w: quality.Texts([w.encode()]).buckets()[0][0] for w in ("good", "bad", "words")}
    n = quality.BUCKETS / 2
    expected = {w: np.log((target + 0.5) / (3 + n) / ((raw + 0.5) / (7 + n))) for w, target, raw in (("good", 1, 1), ("bad", 0, 2), ("words", 1, 2))}
    assert {w: got[at] for w, at in place.items()} == pytest.approx(expected)
    assert not quality.fit_ratio(rows, trusted.where("doc_id = 99")).any()


def plain_secrets(text):
    """The known forms, read letter by letter without patterns."""
    found, value = [], set("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_.=-")

    def run(at, allowed):
        while at < len(text) and text[at] in allowed:
            at += 1
        return at

    def assigned(at):
        for name in ("password", "passwd", "secret", "token", "api_key", "apikey"):
            part = text[at : at + len(name)]
            if part.isascii() and part.lower() == name:
                at += len(name)
                at = run(at + (text[at : at + 1] in ('"', "'")), " ")
                if text[at : at + 1] not in (":", "="):
                    return None
                at = run(at + 1, " ")
                at += text[at : at + 1] in ('"', "'")
                return (at, end) if (end := run(at, value)) > at else None

    at = 0
    while at < len(text):
        if match := assigned(at):
            if match[1] - match[0] >= 6:
                found.append((at, 0, match[1]))
            at = match[1]
        else:
            at += 1
    at = 0
    while (at := text.find("AKIA", at)) >= 0:
        end = run(at + 4, set("ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"))
        if end - at >= 20:
            found.append((at, 1, end))
        at = max(end, at + 4)
    at = 0
    for digits, part in groupby(text, set("0123456789abcdef").__contains__):
        size = len(list(part))
        if digits and size >= 24:
            found.append((at, 2, at + size))
        at += size
    return sorted(found)


def test_secrets_of_known_forms_equal_a_plain_scan(docs):
    rows = secrets.find_secrets(docs, os.environ["TOKENIZER_DIR"]).collect()
    assert Counter(r.doc_id for r in rows) == Counter([*range(len(TEXTS)), 7])
    kinds = set()
    for r in rows:
        got = [(s.start, secrets.KINDS.index(s.kind), s.end) for s in r.spans]
        assert got == sorted(got)
        assert [s for s in got if s[1] < 3] == plain_secrets(TEXTS[r.doc_id] or ""), r.doc_id
        kinds |= {k for _, k, _ in got}
    assert kinds == {0, 1, 2, 3}


@pytest.mark.parametrize("shingle", [1, 3, 5])
def test_fingerprints_equal_counting_bit_by_bit(spark, docs, shingle):
    got = {r.doc_id: r.bits % 2**64 for r in simhash.fingerprints(docs, shingle).collect()}
    for i, text in enumerate(TEXTS):
        words = re.findall(WHITE, re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))
        parts = [" ".join(words[k : k + shingle]) for k in range(max(1, len(words) - shingle + 1))] if words else []
        codes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
        assert got[i] == sum(1 << b for b in range(64) if 2 * sum(c >> b & 1 for c in codes) > len(codes)), i


def test_near_duplicate_groups_equal_comparing_all_texts(docs):
    rows = simhash.near_duplicates(docs).collect()
    assert len(rows) == len(TEXTS) + 1
    prints = {r.doc_id: int(r.fingerprint, 16) for r in rows}
    group = {i: i for i in prints}
    for _ in prints:
        group = {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 2) for i in prints}
    assert {r.doc_id: r.component_id for r in rows} == group


def test_repeated_rows_of_one_document(spark):
    """A row that stands twice: its strings have one earliest place, but its passages stand elsewhere too."""
    text = " ".join(f"word{i}" for i in range(50))
    rows = spark.createDataFrame([(1, text), (1, text), (2, "other")], "doc_id long, text string").repartition(2)
    assert sorted((r.doc_id, r.n_removed) for r in suffixes.remove_repeated_strings(rows).collect()) == [(1, 0), (1, 0), (2, 0)]
    assert sorted((r.doc_id, r.n_removed) for r in factors.remove_repeated_passages(rows).collect()) == [(1, 50), (1, 50), (2, 0)]
    assert sorted(r.doc_id for r in simhash.drop_near_duplicates(rows).collect()) == [1, 1, 2]
