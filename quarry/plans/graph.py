"""Graph jobs over the ``link_lines`` adjacency table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import graph as ops
from quarry.sources import readers, sinks, tables

# Search parameters: start node, destination node, hop limit.
START_NODE = 1
DEST_NODE = 2
MAX_HOPS = 6


def _edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.adjacency_edges(tables.load(spark, data_dir, "link_lines"))


def adjacency_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """(src, dst): one row per target of every adjacency line."""
    return _edges(spark, data_dir)


def bfs_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """(node, source, distance): fewest hops from node 1 within six hops, with every shortest-path predecessor."""
    return ops.bfs_distances(_edges(spark, data_dir), START_NODE, MAX_HOPS)


def reachable_by_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """(distance, nodes): how many nodes lie at each hop distance from node 1."""
    return ops.reachable_by_distance(bfs_distances(spark, data_dir))


def shortest_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """(step, node): the smallest shortest path from node 1 to node 2 within six hops."""
    return ops.shortest_path(_edges(spark, data_dir), START_NODE, DEST_NODE, MAX_HOPS)


def page_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """(node, rank): every node's importance by the nodes that link to it."""
    return ops.page_rank(_edges(spark, data_dir))


def link_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """(node, neighbours, triangles, clustering): how closely knit each node's surroundings are."""
    return ops.clustering(_edges(spark, data_dir))


def link_strong_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """(node, component, size): groups of nodes that can all reach each other."""
    return ops.strong_components(_edges(spark, data_dir))


_EDGES = """
lines AS (
    SELECT split_part(line, ':', 1) AS s, substr(line, instr(line, ':') + 1) AS rest
    FROM link_lines WHERE instr(line, ':') > 0
),
tokens AS (
    SELECT TRY_CAST(s AS BIGINT) AS src, unnest(regexp_split_to_array(rest, '[ \t]+')) AS tok
    FROM lines WHERE regexp_full_match(s, '[+-]?[0-9]+')
)
"""

ADJACENCY_EDGES_SQL = "WITH " + _EDGES + """
SELECT src, TRY_CAST(tok AS BIGINT) AS dst FROM tokens
WHERE src IS NOT NULL AND regexp_full_match(tok, '[+-]?[0-9]+') AND TRY_CAST(tok AS BIGINT) IS NOT NULL
"""

_DIST = "WITH RECURSIVE " + _EDGES + f""",
edges AS (
    SELECT DISTINCT src, TRY_CAST(tok AS BIGINT) AS dst FROM tokens
    WHERE src IS NOT NULL AND regexp_full_match(tok, '[+-]?[0-9]+') AND TRY_CAST(tok AS BIGINT) IS NOT NULL
),
reach(node, d) AS (
    SELECT CAST({START_NODE} AS BIGINT), 0
    UNION
    SELECT e.dst, r.d + 1 FROM reach r JOIN edges e ON e.src = r.node WHERE r.d < {MAX_HOPS}
),
dist AS (SELECT node, min(d) AS distance FROM reach GROUP BY node)
"""

BFS_DISTANCES_SQL = _DIST + """
SELECT node, CAST(NULL AS BIGINT) AS source, CAST(distance AS INTEGER) AS distance FROM dist WHERE distance = 0
UNION ALL
SELECT b.node, a.node AS source, CAST(b.distance AS INTEGER) AS distance
FROM dist b JOIN edges e ON e.dst = b.node JOIN dist a ON a.node = e.src AND a.distance = b.distance - 1
WHERE b.distance > 0
"""

REACHABLE_BY_DISTANCE_SQL = _DIST + """
SELECT CAST(distance AS INTEGER) AS distance, count(*) AS nodes FROM dist GROUP BY distance ORDER BY distance
"""

SHORTEST_PATH_SQL = _DIST + f""",
paths(node, path) AS (
    SELECT CAST({START_NODE} AS BIGINT), [CAST({START_NODE} AS BIGINT)]
    UNION ALL
    SELECT e.dst, list_append(p.path, e.dst)
    FROM paths p JOIN edges e ON e.src = p.node JOIN dist d ON d.node = e.dst AND d.distance = len(p.path)
    WHERE len(p.path) <= (SELECT distance FROM dist WHERE node = {DEST_NODE})
),
best AS (SELECT min(path) AS path FROM paths WHERE node = {DEST_NODE})
SELECT CAST(i - 1 AS INTEGER) AS step, path[i] AS node
FROM best, generate_series(1, len(path)) AS g(i)
WHERE path IS NOT NULL
"""


_LINKS = "WITH RECURSIVE " + _EDGES + """,
edges AS (
    SELECT DISTINCT src, TRY_CAST(tok AS BIGINT) AS dst FROM tokens
    WHERE src IS NOT NULL AND regexp_full_match(tok, '[+-]?[0-9]+') AND TRY_CAST(tok AS BIGINT) IS NOT NULL
)
"""

LINK_CLUSTERING_SQL = _LINKS + """,
near AS (SELECT src AS a, dst AS b FROM edges WHERE src <> dst UNION SELECT dst, src FROM edges WHERE src <> dst),
corners AS (
    SELECT x.a AS node, count(*) AS triangles
    FROM near x JOIN near y ON x.a = y.a AND x.b < y.b JOIN near z ON z.a = x.b AND z.b = y.b
    GROUP BY x.a
),
sizes AS (SELECT a AS node, count(*) AS neighbours FROM near GROUP BY a)
SELECT node, neighbours, coalesce(triangles, 0) AS triangles,
       CASE WHEN neighbours > 1 THEN coalesce(triangles, 0) / (neighbours * (neighbours - 1) / 2) END AS clustering
FROM sizes LEFT JOIN corners USING (node)
"""

LINK_STRONG_COMPONENTS_SQL = _LINKS + """,
nodes AS (SELECT src AS node FROM edges UNION SELECT dst FROM edges),
reach(a, b) AS (
    SELECT node, node FROM nodes
    UNION
    SELECT r.a, e.dst FROM reach r JOIN edges e ON e.src = r.b
),
components AS (
    SELECT r.a AS node, min(r.b) AS component
    FROM reach r JOIN reach back ON back.a = r.b AND back.b = r.a
    GROUP BY r.a
)
SELECT node, component, count(*) OVER (PARTITION BY component) AS size FROM components
"""


def run_bfs_distances(
    spark: SparkSession,
    adjacency_path: str,
    out_path: str,
    start: int,
    max_hops: int = MAX_HOPS,
    snapshots: bool = False,
    partitions: int | None = None,
) -> None:
    """Adjacency text in; (node, source, distance) JSON out, with the known
    nodes after each round in ``<out_path>-iter-<round>/...`` when asked."""
    edges = ops.adjacency_edges(readers.read_text_lines(spark, adjacency_path), "value")
    snapshot_dir = f"{out_path}-snapshots" if snapshots else None
    ops.bfs_distances(edges, start, max_hops, snapshot_dir, partitions).write.mode("overwrite").json(out_path)


def run_shortest_path(
    spark: SparkSession,
    adjacency_path: str,
    out_path: str,
    start: int,
    dest: int,
    max_hops: int = MAX_HOPS,
    partitions: int | None = None,
) -> None:
    """Adjacency text in; the path as 'step node' text lines out."""
    edges = ops.adjacency_edges(readers.read_text_lines(spark, adjacency_path), "value")
    path = ops.shortest_path(edges, start, dest, max_hops, partitions)
    line = F.concat_ws(" ", F.col("step").cast("string"), F.col("node").cast("string"))
    sinks.write_text_lines(path, line, out_path, order_by=["step"])
