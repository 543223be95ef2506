"""Comment jobs over the ``comments`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import comments as ops
from quarry.operators.text import word_count as count_words
from quarry.operators.text import word_count_line
from quarry.sources import readers, sinks, tables
from quarry.sources.schemas import COMMENT_SCHEMA


def _comments(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.load(spark, data_dir, "comments", COMMENT_SCHEMA)


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """(word, count) over every comment body."""
    return count_words(_comments(spark, data_dir), "body")


WORD_COUNT_SQL = r"""
SELECT word, count(*) AS count
FROM (
    SELECT unnest(regexp_split_to_array(lower(body), '[[:punct:]\s\x0b\x1c-\x1f\x85\p{Z}]+')) AS word
    FROM comments
)
WHERE word <> ''
GROUP BY word
"""


def document_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """(word, count) over the text of every document of the ``documents`` corpus."""
    return count_words(tables.load(spark, data_dir, "documents").select("text"), "text")


DOCUMENT_WORD_COUNT_SQL = WORD_COUNT_SQL.replace("lower(body)", "lower(text)").replace("FROM comments", "FROM documents")


def comment_average_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """(subreddit, avg_score) per community."""
    return ops.average_score(_comments(spark, data_dir))


COMMENT_AVERAGE_SCORE_SQL = """
SELECT subreddit, avg(score) AS avg_score FROM comments GROUP BY subreddit
"""


def comment_polarity_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """(subreddit, score, author, polarity) for communities containing 'e'."""
    return ops.polarity_split(_comments(spark, data_dir))


COMMENT_POLARITY_SPLIT_SQL = """
SELECT subreddit, CAST(score AS DOUBLE) AS score, author,
       CASE WHEN score > 0 THEN 'positive' ELSE 'negative' END AS polarity
FROM comments
WHERE contains(subreddit, 'e') AND score IS NOT NULL
"""


def community_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """(subreddit, rank, word, count, score): the ten words most typical of each community."""
    return ops.community_keywords(_comments(spark, data_dir))


COMMUNITY_KEYWORDS_SQL = r"""
WITH tokens AS (
    SELECT subreddit, unnest(regexp_split_to_array(lower(body), '[[:punct:]\s\x0b\x1c-\x1f\x85\p{Z}]+')) AS word
    FROM comments WHERE subreddit IS NOT NULL
),
counts AS (SELECT subreddit, word, count(*) AS a FROM tokens WHERE word <> '' GROUP BY subreddit, word),
shares AS (
    SELECT subreddit, word, a, CAST(sum(a) OVER (PARTITION BY word) AS DOUBLE) AS t,
           CAST(sum(a) OVER (PARTITION BY subreddit) AS DOUBLE) AS n, CAST(sum(a) OVER () AS DOUBLE) AS m
    FROM counts
),
scored AS (
    SELECT subreddit, word, a AS count,
           2 * (a * ln(a * m / (n * t)) + CASE WHEN t > a THEN (t - a) * ln((t - a) * m / ((m - n) * t)) ELSE 0 END) AS score
    FROM shares WHERE a / n > t / m
)
SELECT subreddit, CAST(row_number() OVER (PARTITION BY subreddit ORDER BY score DESC, word) AS INTEGER) AS rank, word, count, score
FROM scored
QUALIFY row_number() OVER (PARTITION BY subreddit ORDER BY score DESC, word) <= 10
"""


def comment_reply_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """(author, replied_to, replies): who replies to whom, and how often."""
    return ops.reply_network(_comments(spark, data_dir))


COMMENT_REPLY_NETWORK_SQL = """
SELECT c.author, p.author AS replied_to, count(DISTINCT c.id) AS replies
FROM comments c JOIN (SELECT DISTINCT name, author FROM comments) p ON c.parent_id = p.name
WHERE c.author <> '[deleted]' AND p.author <> '[deleted]'
GROUP BY c.author, p.author
"""


def comment_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """(name, root, depth): the comment that opened each comment's thread, and how many replies deep it stands."""
    return ops.threads(_comments(spark, data_dir))


COMMENT_THREADS_SQL = """
WITH RECURSIVE parents AS (SELECT name, min(parent_id) AS parent FROM comments GROUP BY name),
threads AS (
    SELECT name, name AS root, 0 AS depth FROM parents WHERE parent NOT IN (SELECT name FROM parents)
    UNION ALL
    SELECT p.name, t.root, t.depth + 1 FROM parents p JOIN threads t ON p.parent = t.name
)
SELECT p.name, t.root, t.depth FROM parents p LEFT JOIN threads t ON p.name = t.name
"""


def related_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """(subreddit, related, rank, shared, similarity): the ten communities with the most authors in common."""
    return ops.related_communities(_comments(spark, data_dir))


RELATED_COMMUNITIES_SQL = """
WITH authors AS (
    SELECT DISTINCT subreddit, author FROM comments WHERE subreddit IS NOT NULL AND author <> '[deleted]'
),
sizes AS (SELECT subreddit, count(*) AS n FROM authors GROUP BY subreddit),
pairs AS (
    SELECT a.subreddit, b.subreddit AS related, count(*) AS shared
    FROM authors a JOIN authors b ON a.author = b.author AND a.subreddit <> b.subreddit
    GROUP BY a.subreddit, b.subreddit
),
compared AS (
    SELECT p.*, p.shared / (a.n + b.n - p.shared) AS similarity
    FROM pairs p JOIN sizes a ON a.subreddit = p.subreddit JOIN sizes b ON b.subreddit = p.related
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY subreddit ORDER BY similarity DESC, related) AS place FROM compared)
SELECT subreddit, related, CAST(place AS INTEGER) AS rank, shared, similarity FROM ranked WHERE place <= 10
"""


def relative_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """(rel_score, author, subreddit), highest first."""
    return ops.relative_score(_comments(spark, data_dir))


def relative_score_broadcast(spark: SparkSession, data_dir: str) -> DataFrame:
    """relative_score with the community means broadcast."""
    return ops.relative_score_broadcast(_comments(spark, data_dir))


RELATIVE_SCORE_SQL = """
WITH means AS (
    SELECT subreddit, avg(score) AS mean
    FROM comments
    WHERE subreddit IS NOT NULL
    GROUP BY subreddit
    HAVING avg(score) > 0
)
SELECT c.score / m.mean AS rel_score, c.author, c.subreddit
FROM comments c JOIN means m ON c.subreddit = m.subreddit
WHERE c.score IS NOT NULL
ORDER BY rel_score DESC
"""


def comment_latest_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest retrieved copy of every comment id."""
    return ops.latest_versions(_comments(spark, data_dir))


_TIE_BREAK = ", ".join(
    f"{f.name} DESC NULLS LAST"
    for f in COMMENT_SCHEMA.fields
    if f.name not in ("id", "retrieved_on", "score")
)

COMMENT_LATEST_VERSIONS_SQL = f"""
SELECT {", ".join(f.name for f in COMMENT_SCHEMA.fields)}
FROM comments
QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY retrieved_on DESC, score DESC NULLS LAST, {_TIE_BREAK}
) = 1
"""


def run_word_count(spark: SparkSession, text_path: str, out_path: str, partitions: int | None = None) -> None:
    """Text (plain or compressed) in; one 'word count' line per word out,
    sorted by word."""
    counts = count_words(readers.read_text_lines(spark, text_path), "value", partitions)
    sinks.write_text_lines(counts, word_count_line(counts), out_path, order_by=["word"])


def run_average_score(spark: SparkSession, json_path: str, out_path: str) -> None:
    """JSON comment records in; one JSON record per community out, sorted by
    community, replacing the output folder.  Only subreddit and score are
    read from the files."""
    sinks.write_json(ops.average_score(readers.read_comments(spark, json_path)), out_path, order_by=["subreddit"])


def run_polarity_split(spark: SparkSession, json_path: str, out_path: str, contains: str = "e") -> None:
    """JSON comment records in; positive and negative rows as two JSON outputs
    (``polarity=positive`` and ``polarity=negative``), each sorted by community."""
    split = ops.polarity_split(readers.read_comments(spark, json_path), contains)
    sinks.write_json(split, out_path, order_by=["subreddit"], partition_by=["polarity"])


def run_relative_score(spark: SparkSession, json_path: str, out_path: str, broadcast: bool = False) -> None:
    """JSON comment records in; JSON (rel_score, author, subreddit) out in
    descending rel_score."""
    comments = readers.read_comments(spark, json_path)
    job = ops.relative_score_broadcast if broadcast else ops.relative_score
    job(comments).write.mode("overwrite").json(out_path)


def comment_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The comment bodies as text lines (column ``value``)."""
    return _comments(spark, data_dir).select(F.col("body").alias("value"))
