"""Community comment scoring: averages, polarity split, relative scores and
de-duplication of re-crawled comments."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.text import words
from quarry.sources.schemas import COMMENT_SCHEMA
from quarry.sources.sinks import ordered
from quarry.workspace import shared_dir

# Largest number of community means sent to every worker at once.
MAX_BROADCAST_COMMUNITIES = 1_000_000


def average_score(comments: DataFrame) -> DataFrame:
    """(subreddit, avg_score): mean of non-null scores per community; null
    communities form one group.  Partial averages (count, sum) are combined in
    each task before the shuffle, so the shuffle carries one row per community
    per task."""
    return comments.groupBy("subreddit").agg(F.avg("score").alias("avg_score"))


def polarity_split(comments: DataFrame, contains: str = "e") -> DataFrame:
    """(subreddit, score, author, polarity) for comments of communities whose
    name contains ``contains`` (case-sensitive) with a score; polarity is
    'positive' for score > 0 and 'negative' otherwise."""
    kept = comments.where(F.col("subreddit").contains(contains) & F.col("score").isNotNull())
    return kept.select(
        "subreddit",
        F.col("score").cast("double").alias("score"),
        "author",
        F.when(F.col("score") > 0, "positive").otherwise("negative").alias("polarity"),
    )


def positive_means(comments: DataFrame) -> DataFrame:
    """(subreddit, avg_score) of named communities whose mean score is positive."""
    named = comments.where(F.col("subreddit").isNotNull())
    return average_score(named).where(F.col("avg_score") > 0)


def _relative(scored: DataFrame, means: DataFrame) -> DataFrame:
    joined = scored.join(means, "subreddit")
    return joined.select(
        (F.col("score") / F.col("avg_score")).alias("rel_score"), "author", "subreddit"
    )


def _scored(comments: DataFrame) -> DataFrame:
    return comments.where(F.col("subreddit").isNotNull() & F.col("score").isNotNull()).select(
        "subreddit", "score", "author"
    )


def relative_score(comments: DataFrame) -> DataFrame:
    """(rel_score, author, subreddit): each scored comment over its community's
    positive mean, highest first (equal scores in any order).  The join
    strategy is left to the planner:
    AQE broadcasts the means when they are small and otherwise splits skewed
    communities in the sort-merge join."""
    return ordered(_relative(_scored(comments), positive_means(comments)), [F.desc("rel_score")])


def relative_score_broadcast(
    comments: DataFrame, max_communities: int = MAX_BROADCAST_COMMUNITIES
) -> DataFrame:
    """relative_score with the community means sent to every worker, so the
    comments are joined where they are read and never shuffled for the join.

    The means are materialized once in the shared checkpoint folder (one row
    per community) and counted.  More than ``max_communities`` of them are split
    by hash into parts that each fit, and every part is broadcast in turn."""
    shared_dir(comments.sparkSession)
    means = positive_means(comments).checkpoint(eager=True)
    parts = max(1, -(-means.count() // max_communities))
    part = F.pmod(F.xxhash64("subreddit"), F.lit(parts))
    joined = [_relative(_scored(comments), F.broadcast(means.where(part == i))) for i in range(parts)]
    return ordered(reduce(DataFrame.unionByName, joined), [F.desc("rel_score")])


def latest_versions(comments: DataFrame) -> DataFrame:
    """One row per comment id: the copy with the largest retrieved_on, then the
    largest score (null lowest); remaining ties go to the largest row, so the
    result is deterministic.  A max over a struct is an aggregate with a
    map-side partial step, so repeated copies are combined before the shuffle."""
    others = [f.name for f in COMMENT_SCHEMA.fields if f.name not in ("id", "retrieved_on", "score")]
    best = F.max(F.struct("retrieved_on", "score", *others)).alias("best")
    picked = comments.groupBy("id").agg(best)
    return picked.select("id", "best.*").select(*[f.name for f in COMMENT_SCHEMA.fields])


def community_keywords(comments: DataFrame, k: int = 10) -> DataFrame:
    """(subreddit, rank, word, count, score): the ``k`` words most typical of
    each community, by the log-likelihood ratio of their share there against
    their share everywhere else.  Words no more frequent there than overall are
    no candidates; equal scores rank by word.  Comments without a community are
    left out."""
    tokens = comments.where(F.col("subreddit").isNotNull()).select("subreddit", F.explode(words(F.col("body"))).alias("word"))
    counts = tokens.where(F.col("word") != "").groupBy("subreddit", "word").agg(F.count(F.lit(1)).alias("count"))
    by_word = counts.groupBy("word").agg(F.sum("count").alias("t"))
    by_community = counts.groupBy("subreddit").agg(F.sum("count").alias("n"))
    total = counts.agg(F.sum("count")).scalar()
    a, t, n, m = F.col("count"), F.col("t"), F.col("n"), F.col("m").cast("double")
    typical = counts.join(by_word, "word").join(by_community, "subreddit").withColumn("m", total).where(a / n > t / m)
    elsewhere = F.when(t > a, (t - a) * F.ln((t - a) * m / ((m - n) * t))).otherwise(0.0)
    scored = typical.select("subreddit", "word", "count", (2 * (a * F.ln(a * m / (n * t)) + elsewhere)).alias("score"))
    best = Window.partitionBy("subreddit").orderBy(F.desc("score"), "word")
    ranked = scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("subreddit", "rank", "word", "count", "score")


def reply_network(comments: DataFrame) -> DataFrame:
    """(author, replied_to, replies): how many comments of one author answer
    comments of another, or their own.  Copies of a comment count once, and
    comments without a known author are left out on both sides."""
    known = comments.where(F.col("author").isNotNull() & (F.col("author") != "[deleted]"))
    parents = known.select(F.col("name").alias("parent_id"), F.col("author").alias("replied_to")).distinct()
    answers = known.select("id", "parent_id", "author").distinct()
    return answers.join(parents, "parent_id").groupBy("author", "replied_to").agg(F.count_distinct("id").alias("replies"))


def threads(comments: DataFrame) -> DataFrame:
    """(name, root, depth): the comment that opened each comment's thread, and
    how many replies deep the comment stands.  A comment whose parent is no
    comment of the table is its own root; root and depth are null for comments
    that answer each other in a circle, and for those that lead into one.

    Every comment first points to its parent.  In each round it takes over the
    pointer of the comment it points to, so the distance covered doubles and
    threads of any depth take few rounds.  Comments that have reached their
    root no longer take part; if a round brings none there, only circles are
    left."""
    shared_dir(comments.sparkSession)
    parents = comments.groupBy("name").agg(F.min("parent_id").alias("parent"))
    known = parents.select(F.col("name").alias("parent"), F.lit(True).alias("is_reply"))
    state = parents.join(known, "parent", "left").select(
        "name",
        F.when(F.col("is_reply"), F.col("parent")).otherwise(F.col("name")).alias("root"),
        F.when(F.col("is_reply"), 1).otherwise(0).alias("depth"),
        F.col("is_reply").isNull().alias("done"),
    ).checkpoint(eager=True)
    left = state.where("not done").count()
    while left:
        above = state.select(F.col("name").alias("root"), F.col("root").alias("next"), F.col("depth").alias("more"), F.col("done").alias("there"))
        moved = state.where("not done").join(above, "root").select("name", F.col("next").alias("root"), (F.col("depth") + F.col("more")).alias("depth"), F.col("there").alias("done"))
        state = state.where("done").unionByName(moved).checkpoint(eager=True)
        before, left = left, state.where("not done").count()
        if left == before:
            break
    return state.select("name", F.when(F.col("done"), F.col("root")).alias("root"), F.when(F.col("done"), F.col("depth")).alias("depth"))


def related_communities(comments: DataFrame, k: int = 10) -> DataFrame:
    """(subreddit, related, rank, shared, similarity): the ``k`` communities
    whose authors overlap most with those of each community; similarity is the
    share of common authors among the authors of either.

    Authors who write in the same communities are counted together first, so
    pairs are formed once per distinct set of communities."""
    known = comments.where(F.col("subreddit").isNotNull() & F.col("author").isNotNull() & (F.col("author") != "[deleted]"))
    sets = known.groupBy("author").agg(F.array_sort(F.collect_set("subreddit")).alias("together"))
    sets = sets.groupBy("together").agg(F.count(F.lit(1)).alias("n"))
    first = sets.where(F.size("together") > 1).select("n", "together", F.posexplode("together").alias("at", "a"))
    later = F.slice("together", F.col("at") + 2, F.size("together"))
    pairs = first.select("n", "a", F.explode(later).alias("b")).groupBy("a", "b").agg(F.sum("n").alias("shared"))
    sizes = sets.select("n", F.explode("together").alias("subreddit")).groupBy("subreddit").agg(F.sum("n").alias("authors"))
    both = pairs.union(pairs.select("b", "a", "shared")).toDF("subreddit", "related", "shared")
    others = sizes.select(F.col("subreddit").alias("related"), F.col("authors").alias("others"))
    compared = both.join(sizes, "subreddit").join(others, "related")
    similarity = F.col("shared") / (F.col("authors") + F.col("others") - F.col("shared"))
    best = Window.partitionBy("subreddit").orderBy(F.desc("similarity"), "related")
    ranked = compared.withColumn("similarity", similarity).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("subreddit", "related", "rank", "shared", "similarity")
