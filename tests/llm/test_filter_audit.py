"""The filter audit against documents filtered one by one.  All texts are made up."""

import re
from itertools import permutations

import numpy as np
import pytest

from quarry.llm import filter_audit

RNG = np.random.default_rng(3)


def prose(n, words):
    return " ".join(RNG.choice([f"w{i}" for i in range(words)], n))


LONG = prose(400, 5000)
TEXTS = [None, "", " \x0b\n", LONG, LONG, f"{LONG} #", prose(400, 50), f"{LONG} {'A' * 100}", f"{LONG} é", "short $ TEXT", "short $ TEXT", prose(30_000, 200_000), f"{prose(300, 9)}|{'B' * 99}"]
SOURCES = ["a", None, "", "b"]
LABELS = [(0, 1, 0), (3, 1, 1), (4, 1, 0), (4, 0, 1), (5, None, None), (7, 0, 1), (99, 1, 1), (9, 1, 1)]


def fails(i):
    text = TEXTS[i] or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    tests = [len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), bool(re.search(r"[#$%&*|]", text)), text in [t or "" for t in TEXTS[:i]]]
    return {letter for letter, failed in zip("ABCDE", tests) if failed}


def expected(part):
    ids = [i for i in range(len(TEXTS)) if (SOURCES[i % 4] or "") == part]
    failed = {i: fails(i) for i in ids}
    good, toxic = ({d for d, *label in LABELS if label[k] == 1} for k in (0, 1))
    rows, by_filter = {}, dict.fromkeys("ABCDE", 0)
    for order in permutations("ABCDE"):
        left = set(ids)
        for step, f in enumerate(order, 1):
            gone = {i for i in left if f in failed[i]}
            redundant = sum(f in failed[i] for i in ids) - len(gone)
            left -= gone
            by_filter[f] += len(gone)
            rows["".join(order), step] = [len(left), len(gone), redundant, sum(failed[i] == {f} for i in ids), len(gone & good), len(gone & toxic)]
    return {(order, step): (*row, by_filter[order[step - 1]]) for (order, step), row in rows.items()}


def test_equals_filtering_documents_one_by_one(spark):
    docs = spark.createDataFrame([(i, t, SOURCES[i % 4], "clash", 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, source string, failed string, good int").repartition(3)
    labels = spark.createDataFrame([*LABELS, LABELS[0]], "doc_id long, quality int, toxic int")
    got = filter_audit.filter_audit(docs, labels).collect()
    assert len(got) == 3 * 600
    for part in ("", "a", "b"):
        assert {(r.filter_order, r.step): tuple(r)[3:] for r in got if r.part == part} == expected(part)


def test_no_documents_give_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert filter_audit.filter_audit(docs, spark.createDataFrame([], "doc_id long, quality int, toxic int")).collect() == []


@pytest.mark.parametrize("n", [0, 1, 2, 3, 5, 1000])
def test_positional_counts_equal_counting_bit_by_bit(n):
    words = RNG.integers(0, 1 << 32, (n, 2), dtype=np.uint32)
    assert filter_audit.positional_counts(words).tolist() == [[int(((words[:, c] >> b) & 1).sum()) for b in range(32)] for c in (0, 1)]
