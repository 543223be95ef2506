"""Means beyond the broadcast bound are joined in parts."""

from collections import Counter

from quarry.operators.comments import relative_score, relative_score_broadcast
from quarry.sources import tables


def test_parts_give_the_same_rows(spark, sf001):
    comments = tables.load(spark, sf001, "comments")
    whole = Counter(tuple(r) for r in relative_score(comments).collect())
    assert Counter(tuple(r) for r in relative_score_broadcast(comments, max_communities=20).collect()) == whole
