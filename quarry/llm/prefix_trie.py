"""The trie of conversation beginnings, and what storing each beginning once saves.

Conversations are cut into shards, runs of them by id.  A shard's index gives,
for each position and turn, a bitmap of the conversations that have this turn
there.  From a node's bitmap, the intersections with the postings of the next
position are its children; their bits are counted, and the conversations that
end there listed.  A last step merges the nodes that several shards have.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Most conversations of a shard, and most turns unless a single conversation has more.
SHARD_CONVERSATIONS, SHARD_TURNS = 4096, 100_000

Turn = tuple[bytes, int]  # a digest of role and text, and the bytes of the text

SHARD_COLUMNS = "node binary, shard long, place long, last long, parent long, depth long, conv_id long, members long, bytes long, ends string"
NODE_COLUMNS = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"


def shard_nodes(names: list[int], turns: list[list[Turn]]) -> Iterator[tuple]:
    """(node, place, parent, depth, conv_id, members, bytes, ends) of a shard, each after its parent and in depth-first order.

    `names` ascend.  A node's key is a digest of its path, equal in all shards.
    """
    postings: list[dict[Turn, int]] = [{} for _ in range(max(map(len, turns)))]
    ended = [0] * (len(postings) + 1)
    for i, path in enumerate(turns):
        ended[len(path)] |= 1 << i
        for at, turn in enumerate(path):
            postings[at][turn] = postings[at].get(turn, 0) | 1 << i
    place, stack = 0, [((1 << len(names)) - 1, 0, b"", -1)]
    while stack:
        members, depth, key, parent = stack.pop()
        first = _lowest(members)
        ends = ",".join(str(names[i]) for i in _bits(members & ended[depth]))
        yield key, place, parent, depth, names[first], members.bit_count(), turns[first][depth - 1][1] if depth else 0, ends
        left = members & ~ended[depth]
        while left:
            turn = turns[_lowest(left)][depth]
            child = left & postings[depth][turn]
            left ^= child
            stack.append((child, depth + 1, hashlib.blake2b(key + turn[0], digest_size=16).digest(), place))
        place += 1


def _lowest(bits: int) -> int:
    return (bits & -bits).bit_length() - 1


def _bits(bits: int) -> Iterator[int]:
    while bits:
        yield _lowest(bits)
        bits &= bits - 1


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, list[Turn]]]:
    """Each conversation of rows sorted by conv_id; a row without a digest adds no turn."""
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    for name, group in groupby(rows, lambda row: row[0]):
        yield name, [(digest, size) for _, digest, size in group if digest is not None]


def _shards(batches: Iterator[pa.RecordBatch], limit: int) -> Iterator[tuple[list[int], list[list[Turn]]]]:
    names, turns, total = [], [], 0
    for name, path in _conversations(batches):
        if names and (len(names) == limit or total + len(path) > SHARD_TURNS):
            yield names, turns
            names, turns, total = [], [], 0
        names.append(name)
        turns.append(path)
        total += len(path)
    if names:
        yield names, turns


def _index(limit: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of each shard, with the last place of their subtree."""
    shard = TaskContext.get().partitionId() << 32
    for names, turns in _shards(batches, limit):
        node, place, parent, *rest = zip(*shard_nodes(names, turns))
        last = list(place)
        for child in range(len(last) - 1, 0, -1):
            last[parent[child]] = max(last[parent[child]], last[child])
        columns = [pa.array(node, pa.binary()), pa.array([shard] * len(node)), *map(pa.array, (place, last, parent, *rest))]
        yield pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in SHARD_COLUMNS.split(", ")])
        shard += 1


def _subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each shard's share of the sums over subtrees; rows come by shard and place.

    A node counts in the shard of its smallest member, which has all nodes above it too.
    """
    for rows in _runs(batches, "shard"):
        column = {name: rows[name].to_numpy() for name in ("last", "parent", "bytes", "first_conv", "conv_id", "n_convs", "inner")}
        own = column["first_conv"] == column["conv_id"]
        inside = [own & ~column["inner"], own * (column["n_convs"] - 1) * column["bytes"]]
        sums = [np.concatenate([[0], np.cumsum(values, dtype=np.int64)]) for values in inside]
        leaves, saved = (total[column["last"] + 1] - total[:-1] for total in sums)
        child = own & (column["parent"] >= 0)
        children = np.bincount(column["parent"][child], minlength=len(own))
        above = pa.array(column["first_conv"][column["parent"]], mask=column["parent"] < 0)
        table = rows.select(["node", "conv_id", "depth", "first_conv", "n_convs", "ends"])
        for name, values in (("parent_conv_id", above), ("children", children), ("leaves", leaves), ("saved", saved)):
            table = table.append_column(name, pa.array(values))
        yield from table.combine_chunks().to_batches()


def _runs(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """The rows of each value of the key, which come one after the other."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        values = batch.column(key).to_numpy()
        starts = [0, *(np.flatnonzero(np.diff(values)) + 1).tolist(), len(values)]
        for a, b in zip(starts, starts[1:]):
            if a < b:
                if held and held[-1].column(key)[0].as_py() != values[a]:
                    yield pa.Table.from_batches(held)
                    held = []
                held.append(batch.slice(a, b - a))
    if held:
        yield pa.Table.from_batches(held)


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per node from the rows of its shards, which come in the order of conv_id."""
    names = [c.split()[0] for c in NODE_COLUMNS.split(", ")]
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    done: list[tuple] = []
    for _, group in groupby(rows, lambda row: row[0]):
        sums, ended, some = [0, 0, 0], hashlib.sha256(), False
        for _, _, depth, conv_id, n_convs, ends, parent, *more in group:
            sums = [a + b for a, b in zip(sums, more)]
            if ends:
                ended.update(f",{ends}".encode() if some else ends.encode())
                some = True
        done.append((conv_id, depth, parent, n_convs, *sums, ended.hexdigest()))
        if len(done) == 10_000:
            yield _batch(done, names)
            done = []
    if done:
        yield _batch(done, names)


def _batch(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, pa.string() if n == "ends_sha256" else pa.int64()) for n, c in zip(names, zip(*rows))], names)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, shard: int = SHARD_CONVERSATIONS) -> DataFrame:
    """One row per distinct beginning of the conversations, the empty one included.

    `turns` has conv_id (a whole number), turn, role and text; `conversations`
    may add conv_ids without any turn.  Columns: conv_id, the smallest member;
    depth, the turns of the beginning; parent_conv_id; n_convs, the conversations
    that start so; n_children; n_leaves, the childless nodes below or here;
    saved_tokens, the bytes that storing each turn below or here once saves;
    ends_sha256, of the comma-joined conv_ids that end here, ascending.

    Turns are in the order of `turn`, null first; those with the same number
    are in the order of a digest, and repeated rows are turns of their own.
    A null role or text is empty, and rows without a conv_id are left out.  No
    conversations give no rows.  A conversation's turns are held by one task,
    as digests, however long its texts are.  `shard` is the number of
    conversations that are indexed together.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.unhex(F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(" "), role, text)))
    rows = turns.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").alias("turn"), digest.alias("digest"), F.octet_length(text).alias("bytes"))
    if conversations is not None:
        none = [F.lit(None).cast(rows.schema[name].dataType).alias(name) for name in ("turn", "digest", "bytes")]
        rows = rows.union(conversations.where("conv_id is not null").select(F.col("conv_id").cast("long"), *none))
    sorted_rows = rows.repartitionByRange("conv_id").sortWithinPartitions("conv_id", "turn", "digest").select("conv_id", "digest", "bytes")
    everywhere = Window.partitionBy("node")  # at most one row per shard
    nodes = sorted_rows.mapInArrow(partial(_index, shard), SHARD_COLUMNS).select(
        "*",
        F.min("conv_id").over(everywhere).alias("first_conv"),
        F.sum("members").over(everywhere).alias("n_convs"),
        F.max(F.col("last") > F.col("place")).over(everywhere).alias("inner"),
    )
    by_shard = nodes.repartition("shard").sortWithinPartitions("shard", "place")
    shares = by_shard.mapInArrow(_subtrees, "node binary, conv_id long, depth long, first_conv long, n_convs long, ends string, parent_conv_id long, children long, leaves long, saved long")
    return shares.repartition("node").sortWithinPartitions("node", "conv_id").mapInArrow(_merge, NODE_COLUMNS)
