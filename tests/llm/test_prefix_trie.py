"""The conversation trie against one that is built path by path.  All chat turns here are made up."""

import hashlib
from collections import defaultdict

import numpy as np
import pytest

from quarry.llm import prefix_trie


def trie(conversations):
    members, children = defaultdict(list), defaultdict(set)
    for c, path in sorted(conversations.items()):
        for depth in range(len(path) + 1):
            members[path[:depth]].append(c)
            if depth:
                children[path[: depth - 1]].add(path[:depth])
    below, rows = {}, []
    for path in sorted(members, key=len, reverse=True):
        leaves = sum(below[k][0] for k in children[path]) if children[path] else 1
        saved = sum(below[k][1] for k in children[path]) + (len(members[path]) - 1) * (len(path[-1][1].encode()) if path else 0)
        below[path] = leaves, saved
        ends = ",".join(str(c) for c in members[path] if conversations[c] == path)
        parent = members[path[:-1]][0] if path else None
        rows.append((members[path][0], len(path), parent, len(members[path]), len(children[path]), leaves, saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=repr)


@pytest.mark.parametrize("shard", [3, 4096])
def test_equals_a_trie_built_path_by_path(spark, shard):
    rng = np.random.default_rng(5)
    said = [("user", "hi"), ("user", "é"), ("assistant", "hi"), ("", "userhi"), ("", ""), ("user", "long " * 20_000)]
    conversations = {int(c): tuple(said[i] for i in rng.integers(0, 6, rng.integers(0, 6))) for c in rng.choice(10**12, 40, replace=False)}
    conversations |= {7: (said[0],) * 300, 8: (said[0],) * 300, 9: ()}
    rows = [(c, t if t else None, role or None, text or None, 0) for c, path in conversations.items() for t, (role, text) in enumerate(path)]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, bytes int").repartition(4)
    names = spark.createDataFrame([(c,) for c in [*conversations, 9, None]], "conv_id long")
    assert sorted(map(tuple, prefix_trie.prefix_trie(turns, names, shard).collect()), key=repr) == trie(conversations)


def test_repeated_rows_are_turns_and_rows_without_an_id_are_left_out(spark):
    turns = spark.createDataFrame([(1, 0, "user", "a"), (1, 0, "user", "a"), (None, 0, "user", "a")], "conv_id long, turn long, role string, text string")
    assert sorted(map(tuple, prefix_trie.prefix_trie(turns).collect()), key=repr) == trie({1: (("user", "a"),) * 2})
    assert prefix_trie.prefix_trie(turns.limit(0)).collect() == []
