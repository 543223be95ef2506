"""Relations between jobs over the whole tables at scale 0.01."""

from collections import Counter

from pyspark.sql import functions as F

from quarry.operators import logs as log_ops
from quarry.operators import pageviews as page_ops
from quarry.plans import comments, graph, logs, pageviews, weather
from quarry.sources import tables


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_hourly_rankings_agree(spark, sf001):
    top = _rows(pageviews.hourly_top_page(spark, sf001))
    ties = _rows(pageviews.hourly_top_pages_with_ties(spark, sf001))
    maxima = dict(tuple(r) for r in pageviews.hourly_max_views(spark, sf001).collect())
    assert all(ties[row] >= 1 for row in top)
    assert {h: v for h, _, v in top} == maxima
    assert {h for h, _, _ in ties} == set(maxima)
    k1 = _rows(page_ops.hourly_top_pages_k(tables.load(spark, sf001, "pagecounts"), k=1).drop("rank"))
    assert k1 == ties


def test_daily_leaders_are_the_largest_station_day_ranges(spark, sf001):
    ranges = weather.station_day_temp_ranges(spark, sf001)
    best = ranges.groupBy("date").agg(F.max("range").alias("best"))
    leaders = ranges.join(best, "date").where(F.col("range") == F.col("best")).select("date", "station", "range")
    assert _rows(leaders) == _rows(weather.daily_max_temp_range(spark, sf001))


def test_reachable_counts_sum_to_distinct_nodes(spark, sf001):
    hist = graph.reachable_by_distance(spark, sf001).collect()
    dist = graph.bfs_distances(spark, sf001)
    assert [r.distance for r in hist] == list(range(len(hist)))
    assert sum(r.nodes for r in hist) == dist.select("node").distinct().count()
    assert hist[0].nodes == 1


def test_accepted_and_rejected_lines_cover_the_input(spark, sf001):
    lines = tables.load(spark, sf001, "log_lines")
    accepted = log_ops.parse_log_lines(lines).count()
    assert accepted + logs.log_line_rejects(spark, sf001).count() == lines.count()
    by_host = logs.log_bytes_by_host(spark, sf001).agg(F.sum("requests")).collect()[0][0]
    by_day = logs.log_daily_requests(spark, sf001).agg(F.sum("requests")).collect()[0][0]
    assert by_host == by_day == accepted


def test_latest_versions_one_row_per_id_taken_from_the_input(spark, sf001):
    src = tables.load(spark, sf001, "comments")
    latest = comments.comment_latest_versions(spark, sf001)
    assert latest.count() == src.select("id").distinct().count()
    assert latest.exceptAll(src).count() == 0


def test_relative_score_variants_equal(spark, sf001):
    assert _rows(comments.relative_score(spark, sf001)) == _rows(comments.relative_score_broadcast(spark, sf001))


def test_log_parse_equals_a_python_parse_of_every_line(spark, sf001):
    import datetime as dt
    import re

    from quarry.functions.logs import LOG_PATTERN

    pattern = re.compile(LOG_PATTERN.removesuffix(r"\z"), re.ASCII)
    expected = Counter()
    for r in tables.load(spark, sf001, "log_lines").select("line").collect():
        m = pattern.fullmatch(r.line)
        if not m:
            continue
        try:
            when = dt.datetime.strptime(m.group(2), "%d/%b/%Y:%H:%M:%S")
        except ValueError:
            when = None
        expected[(m.group(1), when, m.group(3), int(m.group(4)))] += 1
    got = _rows(log_ops.parse_log_lines(tables.load(spark, sf001, "log_lines")))
    assert got == expected


def _walk_words(text):
    """Words of a text, read character by character."""
    word = ""
    for c in text.lower():
        if c.isspace() or (c.isascii() and c.isprintable() and not c.isalnum()):
            if word:
                yield word
            word = ""
        else:
            word += c
    if word:
        yield word


def test_word_counts_equal_a_walk_over_the_characters(spark, sf001):
    from quarry.operators.text import word_count

    for table, column in (("comments", "body"), ("documents", "text")):
        df = tables.load(spark, sf001, table).select(column)
        expected = Counter(w for r in df.collect() if r[0] is not None for w in _walk_words(r[0]))
        assert {r.word: r["count"] for r in word_count(df, column).collect()} == dict(expected), table
