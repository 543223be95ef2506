"""Directed-graph jobs: adjacency text to edges, breadth-first distances with
predecessors, hop-distance histogram and a shortest path.

The searches run one join per hop in a loop of at most ``max_hops`` rounds.
Only the frontier (nodes first reached in the previous round) is joined with
the edges, and every round's result is checkpointed to the shared checkpoint
folder, so the plan stays short and a lost executor recomputes at most one
round.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.workspace import shared_dir

# One or more integer digits with an optional sign: an accepted node id
# (\z: the token ends there, with no trailing line break).
NODE_ID = r"^[+-]?[0-9]+\z"


def _node_id(text):
    return F.when(text.rlike(NODE_ID), text.try_cast("bigint"))


def adjacency_edges(lines: DataFrame, column: str = "line") -> DataFrame:
    """(src, dst) for every target token of every 'node: n1 n2 ...' line.
    Targets are separated by runs of spaces or tabs; a line whose source is
    not an integer gives nothing and a non-integer target is skipped."""
    line = F.col(column)
    has_colon = F.instr(line, ":") > 0
    src = _node_id(F.substring_index(line, ":", 1))
    rest = F.expr(f"substr(`{column}`, instr(`{column}`, ':') + 1)")
    parsed = lines.where(has_colon).select(src.alias("src"), F.explode(F.split(rest, "[ \t]+")).alias("tok"))
    edges = parsed.where(F.col("src").isNotNull()).select("src", _node_id(F.col("tok")).alias("dst"))
    return edges.where(F.col("dst").isNotNull())


# Edges of one source that stay in one partition; a larger source is split.
LINKS_PER_PART = 100_000
# Largest number of split sources that is sent to every worker.
MAX_BROADCAST_SOURCES = 1_000_000


@dataclass(frozen=True)
class _Links:
    """Cached edges (src, dst), partitioned by source.  Sources with very many
    links are dealt over several partitions by a column ``part``; ``split``
    holds (split_src, parts) for them, or is None when there are none."""

    edges: DataFrame
    split: DataFrame | None

    def follow(self, nodes: DataFrame) -> DataFrame:
        """``nodes`` (node, ...) with each of their links (src, dst); only the nodes are shuffled."""
        if self.split is None:
            return nodes.join(self.edges, F.col("node") == F.col("src"))
        each = F.explode(F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1)).alias("of_part")
        dealt = nodes.join(self.split, F.col("node") == F.col("split_src"), "left").select(*nodes.columns, each)
        met = dealt.join(self.edges, (F.col("node") == F.col("src")) & (F.col("of_part") == F.col("part")))
        return met.drop("of_part", "part")


def _prepared_edges(edges: DataFrame, partitions: int | None = None, links_per_part: int | None = None) -> _Links:
    """The distinct edges, hash-partitioned on their source into ``partitions``
    (by default the session's shuffle partition count), sorted within each
    partition and cached.

    A cached plan keeps that partitioning and order, so every round's join
    with the frontier shuffles only the frontier and reads the edges in
    place, with no re-shuffle or re-sort of the edge set per round.  The
    explicit partition count keeps adaptive execution from coalescing the
    partitions, which would drop the partitioning.  Lost cache blocks are
    recomputed from the edges' own lineage."""
    spark = edges.sparkSession
    shared_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    bound = links_per_part or LINKS_PER_PART
    e = edges.select(F.col("src").cast("bigint"), F.col("dst").cast("bigint"))
    counted = e.groupBy("src").agg(F.ceil(F.count(F.lit(1)) / bound).cast("int").alias("parts"))
    split = counted.where("parts > 1").withColumnRenamed("src", "split_src").checkpoint(eager=True)
    many = split.count()
    keys = ["src"]
    if many:
        split = F.broadcast(split) if many <= MAX_BROADCAST_SOURCES else split
        part = F.pmod(F.xxhash64("dst"), F.coalesce("parts", F.lit(1))).cast("int").alias("part")
        e = e.join(split, F.col("src") == F.col("split_src"), "left").select("src", part, "dst")
        keys.append("part")
    e = e.repartition(n, *keys).distinct().sortWithinPartitions(*keys).persist(StorageLevel.MEMORY_AND_DISK)
    e.count()
    return _Links(e, split if many else None)


def bfs_distances(
    edges: DataFrame,
    start: int,
    max_hops: int = 6,
    snapshot_dir: str | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """(node, source, distance): each node within ``max_hops`` of ``start`` with
    every predecessor on a shortest path; the start has one row with a null
    source.  With ``snapshot_dir`` the known nodes are written after each round
    to ``<snapshot_dir>/iter-<round>``.  ``partitions`` sizes the cached edge
    set (default: the session's shuffle partition count)."""
    spark = edges.sparkSession
    links = _prepared_edges(edges, partitions)
    try:
        return _bfs_rounds(spark, links, start, max_hops, snapshot_dir)
    finally:
        links.edges.unpersist()


def _bfs_rounds(spark, links: _Links, start: int, max_hops: int, snapshot_dir: str | None) -> DataFrame:
    origin = spark.range(1).select(
        F.lit(start).cast("bigint").alias("node"),
        F.lit(None).cast("bigint").alias("source"),
        F.lit(0).alias("distance"),
    )
    levels = [origin]
    visited = origin.select("node")
    frontier = origin.select("node")
    for hop in range(1, max_hops + 1):
        reached = links.follow(frontier).select(F.col("dst").alias("node"), F.col("src").alias("source"))
        # Spark would push an anti-join below the join with the edges and shuffle
        # all of them; a left join against distinct nodes stays above it.
        seen = visited.select(F.col("node").alias("seen")).distinct()
        new = reached.join(seen, F.col("node") == F.col("seen"), "left").where("seen is null").drop("seen").checkpoint(eager=True)
        if new.isEmpty():
            break
        levels.append(new.withColumn("distance", F.lit(hop)))
        # Both derive from the checkpointed round, so their lineage stays one
        # step long.
        frontier = new.select("node").distinct()
        visited = visited.unionByName(new.select("node"))
        if snapshot_dir:
            _union(levels).write.mode("overwrite").json(f"{snapshot_dir}/iter-{hop}")
    return _union(levels)


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def reachable_by_distance(distances: DataFrame) -> DataFrame:
    """(distance, nodes): distinct nodes per hop distance."""
    return distances.groupBy("distance").agg(F.count_distinct("node").alias("nodes")).orderBy("distance")


PATH_SCHEMA = T.StructType([T.StructField("step", T.IntegerType()), T.StructField("node", T.LongType())])


def shortest_path(
    edges: DataFrame, start: int, dest: int, max_hops: int = 6, partitions: int | None = None
) -> DataFrame:
    """(step, node) of a shortest path from ``start`` to ``dest`` within
    ``max_hops``; among several, the one whose node sequence is smallest.

    Each reached node carries the smallest path to it: all paths to nodes of
    one round have equal length, so min(path to predecessor) + [node] is the
    lexicographically smallest path to the node.  The search stops in the
    round that reaches ``dest``; no rows when it is not reached.  ``partitions``
    sizes the cached edge set as in bfs_distances."""
    spark = edges.sparkSession
    start_row = spark.range(1).select(
        F.lit(start).cast("bigint").alias("node"), F.array(F.lit(start).cast("bigint")).alias("path")
    )
    found = None
    if start == dest:
        found = start_row
    else:
        links = _prepared_edges(edges, partitions)
        try:
            found = _path_rounds(links, start_row, dest, max_hops)
        finally:
            links.edges.unpersist()
    if found is None:
        return spark.createDataFrame([], PATH_SCHEMA)
    return found.select(F.posexplode("path").alias("step", "node")).select(
        F.col("step").cast("int"), F.col("node").cast("bigint")
    )


def _path_rounds(links: _Links, start_row: DataFrame, dest: int, max_hops: int) -> DataFrame | None:
    """Search rounds of shortest_path; the checkpointed row of ``dest`` with
    its path, or None when it is not reached."""
    visited = start_row.select("node")
    frontier = start_row
    for _ in range(max_hops):
        reached = links.follow(frontier).select(F.col("dst").alias("node"), F.array_append("path", F.col("dst")).alias("path"))
        # Collapse the candidate paths per node first (partial aggregation
        # inside each task), so a hub with many in-links costs one row per
        # task in the anti-join.
        new = (
            reached.groupBy("node")
            .agg(F.min("path").alias("path"))
            .join(visited, "node", "left_anti")
            .checkpoint(eager=True)
        )
        hit = new.where(F.col("node") == F.lit(dest))
        if not hit.isEmpty():
            return hit
        if new.isEmpty():
            return None
        frontier = new
        visited = visited.unionByName(new.select("node"))
    return None


# Ranking rounds between two checkpoints.
ROUNDS_PER_CHECKPOINT = 4


def page_rank(edges: DataFrame, damping: float = 0.85, tolerance: float = 5e-4, partitions: int | None = None) -> DataFrame:
    """(node, rank): the importance of every node, summing to 1.

    A node passes ``damping`` of its rank on to the nodes it links to, in equal
    shares; the rest, and all of a node without links, goes to every node alike.
    That even part only scales all ranks, so the rounds leave it at 1 per node
    and the ranks are brought to a sum of 1 at the end.  Every few rounds all
    ranks are scaled to the sum that the next round would keep, which saves
    rounds.  They go on until no rank changes by more than ``tolerance`` of itself.

    The targets of each source are cached as one list, in partitions by source
    and in order, so that a round sorts and moves only ranks.  A source with very
    many links has several lists in different partitions."""
    spark = edges.sparkSession
    shared_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    distinct = edges.select("src", "dst").distinct()
    degree = distinct.groupBy("src").agg(F.count(F.lit(1)).alias("links"))
    parts = F.ceil(F.col("links") / LINKS_PER_PART).cast("int")
    dealt = distinct.join(degree, "src").select("src", F.pmod(F.xxhash64("dst"), parts).cast("int").alias("part"), "dst")
    lists = dealt.repartition(n, "src", "part").groupBy("src", "part").agg(F.collect_list("dst").alias("targets"))
    lists = lists.sortWithinPartitions("src", "part").persist(StorageLevel.MEMORY_AND_DISK)
    ids = distinct.select(F.col("src").alias("node")).union(distinct.select("dst")).distinct()
    nodes = ids.join(degree.withColumnRenamed("src", "node"), "node", "left").repartition(n, "node").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        ranks = nodes.select("node", "links", F.lit(1.0).alias("rank"), F.lit(0.0).alias("before"))
        grows = not nodes.isEmpty()
        while grows:
            for _ in range(ROUNDS_PER_CHECKPOINT):
                sent = ranks.where("links > 0").select(
                    F.col("node").alias("src"),
                    F.explode(F.sequence(F.lit(0), parts - 1)).alias("part"),
                    (damping * F.col("rank") / F.col("links")).alias("share"),
                )
                shares = lists.join(sent, ["src", "part"]).select(F.explode("targets").alias("dst"), "share")
                received = shares.groupBy("dst").agg(F.sum("share").alias("received"))
                known = ranks.select("node", "links", F.col("rank").alias("before"))
                ranks = known.join(received, F.col("node") == F.col("dst"), "left").select(
                    "node", "links", (1 + F.coalesce("received", F.lit(0.0))).alias("rank"), "before"
                )
            ranks = ranks.checkpoint(eager=True)
            kept = ranks.agg(F.count(F.lit(1)) / (F.count(F.lit(1)) - F.sum(F.col("rank") - F.col("before")))).first()[0]
            ranks = ranks.select("node", "links", (1 + kept * (F.col("rank") - 1)).alias("rank"), (kept * F.col("before")).alias("before"))
            grows = not ranks.where(F.abs(F.col("rank") - F.col("before")) > tolerance * F.col("rank")).isEmpty()
        return ranks.select("node", (F.col("rank") / ranks.agg(F.sum("rank")).scalar()).alias("rank"))
    finally:
        lists.unpersist()
        nodes.unpersist()


def clustering(edges: DataFrame) -> DataFrame:
    """(node, neighbours, triangles, clustering): how many neighbours a node
    has, how many pairs of them are neighbours too, and the share of such pairs,
    null with a single neighbour.  Direction, repeats and self-loops don't matter.

    Each link is followed from the node with fewer neighbours to the one with
    more.  Then no node has more than sqrt(2 * links) links to follow, so the
    pairs to look up stay few even around hubs."""
    a, b = F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")
    shared_dir(edges.sparkSession)
    links = edges.where("src <> dst").select(a, b).distinct().checkpoint(eager=True)
    degrees = links.select(F.explode(F.array("a", "b")).alias("node")).groupBy("node").agg(F.count(F.lit(1)).alias("neighbours"))
    of_a = degrees.select(F.col("node").alias("a"), F.struct("neighbours", F.col("node").alias("id")).alias("at_a"))
    of_b = degrees.select(F.col("node").alias("b"), F.struct("neighbours", F.col("node").alias("id")).alias("at_b"))
    ranked = links.join(of_a, "a").join(of_b, "b")
    outward = ranked.select(F.least("at_a", "at_b")["id"].alias("low"), F.greatest("at_a", "at_b")["id"].alias("high"))
    pairs = outward.join(outward.withColumnRenamed("high", "other"), "low").where(F.col("high") < F.col("other"))
    closed = pairs.join(links, (F.col("high") == F.col("a")) & (F.col("other") == F.col("b")), "left_semi")
    corners = closed.select(F.explode(F.array("low", "high", "other")).alias("node")).groupBy("node").agg(F.count(F.lit(1)).alias("triangles"))
    found = degrees.join(corners, "node", "left").fillna(0, ["triangles"])
    n = F.col("neighbours").cast("double")
    return found.select("node", "neighbours", "triangles", F.when(n > 1, F.col("triangles") / (n * (n - 1) / 2)).alias("clustering"))


def strong_components(edges: DataFrame) -> DataFrame:
    """(node, component, size): nodes that can all reach each other by directed
    paths share a component, named by its smallest node.

    Nodes without links in or out of what is left are components of their own
    and are trimmed away.  Then every node learns the smallest node that reaches
    it (its colour), and what reaches back to a colour's own node within the
    colour is a component.  Both repeat on the links that stay within a colour
    and between nodes not yet placed.  Every step is checkpointed; their number
    grows with the longest shortest path."""
    shared_dir(edges.sparkSession)
    distinct = edges.select("src", "dst").distinct()
    nodes = distinct.select(F.explode(F.array("src", "dst")).alias("node")).distinct().checkpoint(eager=True)
    links = distinct.where("src <> dst").checkpoint(eager=True)
    placed = []
    while not links.isEmpty():
        links = _trimmed(links)
        every = links.select(F.col("src").alias("node")).distinct()
        colours = _spread(links, every.select("node", F.col("node").alias("colour")))
        of_src = colours.select(F.col("node").alias("src"), F.col("colour"))
        of_dst = colours.select(F.col("node").alias("dst"), F.col("colour").alias("dst_colour"))
        links = links.join(of_src, "src").join(of_dst, "dst").where("colour = dst_colour").select("src", "dst", "colour").checkpoint(eager=True)
        found = _reaching_back(links).checkpoint(eager=True)
        placed.append(found)
        gone = found.select("node")
        links = links.join(gone.withColumnRenamed("node", "src"), "src", "left_anti").join(gone.withColumnRenamed("node", "dst"), "dst", "left_anti")
        links = links.select("src", "dst").checkpoint(eager=True)
    large = _union(placed) if placed else nodes.limit(0).withColumn("component", F.col("node"))
    components = nodes.join(large, "node", "left").select("node", F.coalesce("component", "node").alias("component"))
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return components.join(sizes, "component").select("node", "component", "size")


def _trimmed(links: DataFrame) -> DataFrame:
    """The links between nodes that have links both in and out."""
    before, left = -1, links.count()
    while left not in (before, 0):
        from_here, to_here = links.select(F.col("src").alias("dst")).distinct(), links.select(F.col("dst").alias("src")).distinct()
        links = links.join(from_here, "dst", "left_semi").join(to_here, "src", "left_semi").select("src", "dst").checkpoint(eager=True)
        before, left = left, links.count()
    return links


def _spread(links: DataFrame, colours: DataFrame) -> DataFrame:
    """Pass the smallest colour on along the links until no node gets a smaller one.
    Only nodes whose colour has changed pass it on."""
    colours = colours.withColumn("changed", F.lit(True)).checkpoint(eager=True)
    while not colours.where("changed").isEmpty():
        sent = colours.where("changed").select(F.col("node").alias("src"), "colour")
        received = links.join(sent, "src").groupBy(F.col("dst").alias("node")).agg(F.min("colour").alias("new"))
        smaller = F.coalesce(F.col("new") < F.col("colour"), F.lit(False))
        colours = colours.drop("changed").join(received, "node", "left").select("node", F.when(smaller, F.col("new")).otherwise(F.col("colour")).alias("colour"), smaller.alias("changed")).checkpoint(eager=True)
    return colours.select("node", "colour")


def _reaching_back(links: DataFrame) -> DataFrame:
    """(node, component): the nodes that reach their colour's own node over links (src, dst, colour)."""
    new = links.select(F.col("colour").alias("node"), F.col("colour").alias("component")).distinct().checkpoint(eager=True)
    found = new
    while not new.isEmpty():
        back = links.join(new.select(F.col("node").alias("dst")), "dst").select(F.col("src").alias("node"), F.col("colour").alias("component")).distinct()
        seen = found.select(F.col("node").alias("seen"))
        new = back.join(seen, F.col("node") == F.col("seen"), "left").where("seen is null").drop("seen").checkpoint(eager=True)
        found = found.unionByName(new)
    return found
