"""Small hand-computed cases for each job, built in the test."""

import datetime as dt

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from quarry.operators import comments, graph, logs, orders, pageviews, text, weather
from quarry.operators.stats import threshold_crossing
from quarry.sources.schemas import COMMENT_SCHEMA, OBSERVATION_SCHEMA, ORDER_SCHEMA


def _counts(df):
    return {r["word"]: r["count"] for r in df.collect()}


def test_word_count_splits_on_ascii_punctuation_and_unicode_space(spark):
    lines = spark.createDataFrame(
        [("Don't stop_me, DON'T!",), ("Été été",), (None,), ("a\tb\nc d　e\x85f",), ("«x» y—z 😀ok",)],
        "value string",
    )
    got = _counts(text.word_count(lines))
    assert got["don"] == 2 and got["t"] == 2 and got["stop"] == 1 and got["me"] == 1
    assert got["été"] == 2
    for w in "abcdef":
        assert got[w] >= 1
    assert got["«x»"] == 1 and got["y—z"] == 1 and got["😀ok"] == 1
    assert "" not in got


def _comments(spark, rows):
    full = [{f.name: None for f in COMMENT_SCHEMA.fields} | r for r in rows]
    return spark.createDataFrame([Row(**r) for r in full], COMMENT_SCHEMA)


def test_polarity_split(spark):
    c = _comments(
        spark,
        [
            {"subreddit": "news", "score": 0, "author": "a"},
            {"subreddit": "news", "score": 2, "author": "b"},
            {"subreddit": "NEWS", "score": 5, "author": "c"},
            {"subreddit": "news", "score": None, "author": "d"},
            {"subreddit": None, "score": 3, "author": "e"},
        ],
    )
    got = sorted((r.author, r.polarity, r.score) for r in comments.polarity_split(c).collect())
    assert got == [("a", "negative", 0.0), ("b", "positive", 2.0)]


def test_relative_score_drops_non_positive_communities(spark):
    c = _comments(
        spark,
        [
            {"subreddit": "a", "score": 1, "author": "x"},
            {"subreddit": "a", "score": 3, "author": "y"},
            {"subreddit": "a", "score": None, "author": "n"},
            {"subreddit": "b", "score": -1, "author": "z"},
            {"subreddit": "b", "score": 1, "author": "w"},
            {"subreddit": None, "score": 9, "author": "q"},
        ],
    )
    for job in (comments.relative_score, comments.relative_score_broadcast):
        got = [(r.rel_score, r.author) for r in job(c).collect()]
        assert got == [(1.5, "y"), (0.5, "x")]


def test_average_score_keeps_null_community_and_all_null_scores(spark):
    c = _comments(
        spark,
        [
            {"subreddit": "a", "score": 1},
            {"subreddit": "a", "score": 3},
            {"subreddit": None, "score": 4},
            {"subreddit": "n", "score": None},
        ],
    )
    got = {r.subreddit: r.avg_score for r in comments.average_score(c).collect()}
    assert got == {"a": 2.0, None: 4.0, "n": None}


def test_latest_versions_prefers_retrieval_then_score(spark):
    c = _comments(
        spark,
        [
            {"id": "x", "retrieved_on": 1, "score": 9, "body": "old", "created_utc": "0", "link_id": "l", "name": "t1_x", "parent_id": "p", "subreddit_id": "s"},
            {"id": "x", "retrieved_on": 2, "score": None, "body": "null", "created_utc": "0", "link_id": "l", "name": "t1_x", "parent_id": "p", "subreddit_id": "s"},
            {"id": "x", "retrieved_on": 2, "score": 1, "body": "new", "created_utc": "0", "link_id": "l", "name": "t1_x", "parent_id": "p", "subreddit_id": "s"},
            {"id": "y", "retrieved_on": 5, "score": 1, "body": "only", "created_utc": "0", "link_id": "l", "name": "t1_y", "parent_id": "p", "subreddit_id": "s"},
            {"id": "y", "retrieved_on": 5, "score": 1, "body": "only", "created_utc": "0", "link_id": "l", "name": "t1_y", "parent_id": "p", "subreddit_id": "s"},
        ],
    )
    got = {r.id: r.body for r in comments.latest_versions(c).collect()}
    assert got == {"x": "new", "y": "only"}


def _pages(spark, rows, file_name="pagecounts-20240203-140001.gz"):
    return spark.createDataFrame(
        [(file_name, *r) for r in rows], "file_name string, language string, title string, views bigint, bytes bigint"
    )


def test_hourly_leaders(spark):
    p = _pages(
        spark,
        [
            ("en", "A", 5, 1),
            ("en", "B", 5, 1),
            ("en", "Main_Page", 9, 1),
            ("en", "Special:X", 9, 1),
            ("fr", "C", 9, 1),
            ("EN", "D", 9, 1),
            ("en.b", "E", 9, 1),
            ("en", "F", None, 1),
            ("en", "Spécial:x", 1, 1),
        ],
    )
    assert [tuple(r) for r in pageviews.hourly_max_views(p).collect()] == [("20240203-14", 5)]
    assert [tuple(r) for r in pageviews.hourly_top_page(p).collect()] == [("20240203-14", "A", 5)]
    ties = sorted(tuple(r) for r in pageviews.hourly_top_pages_with_ties(p).collect())
    assert ties == [("20240203-14", "A", 5), ("20240203-14", "B", 5)]
    top = sorted(tuple(r) for r in pageviews.hourly_top_pages_k(p, k=2).collect())
    assert top == [("20240203-14", "A", 5, 1), ("20240203-14", "B", 5, 1)]
    top3 = sorted(tuple(r) for r in pageviews.hourly_top_pages_k(p, k=3).collect())
    assert top3[-1] == ("20240203-14", "Spécial:x", 1, 3)


def test_repeated_top_rows_appear_as_often_as_they_occur(spark):
    p = _pages(spark, [("en", "A", 5, 1), ("en", "A", 5, 1), ("en", "B", 4, 1)])
    assert len(pageviews.hourly_top_pages_with_ties(p).collect()) == 2


def test_language_totals_and_page_totals(spark):
    p = _pages(spark, [("en", "A", 5, 10), ("en", "A", None, None), ("EN", "A", 1, 1)]).unionByName(
        _pages(spark, [("en", "A", 2, 3)], "pagecounts-20240203-150000.gz")
    )
    hl = {(r.hour, r.language): (r.pages, r.views, r.bytes) for r in pageviews.hourly_language_views(p).collect()}
    assert hl[("20240203-14", "en")] == (2, 5, 10)
    assert hl[("20240203-14", "EN")] == (1, 1, 1)
    pt = {(r.language, r.title): (r.hours, r.views) for r in pageviews.page_total_views(p).collect()}
    assert pt[("en", "A")] == (2, 7)


def _obs(spark, rows):
    full = [(s, d, o, v, None, q, None, None) for s, d, o, v, q in rows]
    return spark.createDataFrame(full, OBSERVATION_SCHEMA)


def test_weather_etl(spark):
    o = _obs(
        spark,
        [
            ("CA1", "20240101", "TMAX", 125, None),
            ("CA1", "20240101", "TMAX", 125, "X"),
            ("US1", "20240101", "TMAX", 125, None),
            ("CA2", "20240101", "TMAX", -9999, None),
            ("CA2", "20240101", "TMIN", 5, None),
        ],
    )
    got = sorted(tuple(r) for r in weather.weather_etl(o).collect())
    assert got == [("CA1", "20240101", 12.5), ("CA2", "20240101", -999.9)]


def test_daily_max_range_keeps_ties_and_repeats(spark):
    o = _obs(
        spark,
        [
            ("A", "d1", "TMAX", 200, None),
            ("A", "d1", "TMIN", 100, None),
            ("B", "d1", "TMAX", 150, None),
            ("B", "d1", "TMIN", 50, None),
            ("C", "d1", "TMAX", 400, None),
            ("D", "d1", "TMAX", 900, None),
            ("D", "d1", "TMIN", 0, "X"),
            ("E", "d2", "TMAX", 10, None),
            ("E", "d2", "TMAX", 10, None),
            ("E", "d2", "TMIN", 20, None),
        ],
    )
    got = sorted(tuple(r) for r in weather.daily_max_range(o).collect())
    assert got == [("d1", "A", 10.0), ("d1", "B", 10.0), ("d2", "E", -1.0), ("d2", "E", -1.0)]
    assert sorted(tuple(r) for r in weather.daily_max_range_sql(spark, o).collect()) == got
    ranges = weather.station_day_ranges(o).collect()
    assert len(ranges) == 4


def test_threshold_crossing_example(spark):
    df = spark.createDataFrame(
        [("a", 1, 5), ("a", 2, 5), ("b", 1, 2), ("b", 2, 3), ("b", 3, 7), ("c", 1, 2)], "k string, o int, v int"
    )
    got = threshold_crossing(df, ["k"], "o", "v", 10).collect()[0]
    assert (got.trials, got.mean_steps) == (2, 2.5)
    none = threshold_crossing(df, ["k"], "o", "v", 1000).collect()[0]
    assert (none.trials, none.mean_steps) == (0, None)
    first = threshold_crossing(df, ["k"], "o", "v", 0).collect()[0]
    assert (first.trials, first.mean_steps) == (3, 1.0)
    # 9.5 on integer readings is reached where the sum reaches 10.
    half = threshold_crossing(df, ["k"], "o", "v", 9.5).collect()[0]
    assert (half.trials, half.mean_steps) == (2, 2.5)


def test_threshold_crossing_equals_brute_force_on_skewed_random_rows(spark):
    import random

    rng = random.Random(7)
    rows = []
    for i in range(3000):
        key = "hot" if i % 3 == 0 else f"k{rng.randrange(40)}"
        rows.append((key, rng.randrange(20), rng.choice([0, 0, 1, 2, 3, 5, 8, 8, 13])))
    df = spark.createDataFrame(rows, "k string, o int, v int")
    for threshold in (1, 10, 57, 200, 5000):
        steps = []
        for key in {r[0] for r in rows}:
            vals = sorted((o, v) for k, o, v in rows if k == key)
            total = 0
            for pos, (_, v) in enumerate(vals, 1):
                total += v
                if total >= threshold:
                    steps.append(pos)
                    break
        got = threshold_crossing(df, ["k"], "o", "v", threshold).collect()[0]
        assert got.trials == len(steps)
        if steps:
            assert got.mean_steps == pytest.approx(sum(steps) / len(steps), rel=1e-12)


# Access-log lines below are invented for the test.
GOOD = 'h1 - - [01/Aug/1995:00:00:01 -0400] "GET /a.html HTTP/1.0" 200 1839'


def test_log_parsing(spark):
    lines = spark.createDataFrame(
        [
            ("f1", GOOD),
            ("f1", GOOD),
            ("f1", 'h2 - - [01/Aug/1995:00:00:02 -0400] "GET /b HTTP/1.0" 200 -'),
            ("f2", 'h3 - - [01/Aug/1995:00:00:03 -0400] "GET /c" 200 10'),
            ("f2", 'h4 - - [32/Aug/1995:10:11:12 +0530] "POST /d HTTP/1.1" 404 7'),
            ("f3", 'h5 - - [02/AUG/1995:00:00:00 +0000] "GET /e HTTP/1.0" 200 1'),
            ("f3", 'h6 - - [02/Xyz/1995:00:00:00 +0000] "GET /e HTTP/1.0" 200 1'),
            ("f2", ""),
            ("f2", "\x01\x02garbage"),
        ],
        "file_name string, line string",
    )
    parsed = logs.log_ingest(lines).collect()
    assert len(parsed) == 5
    assert len({r.id for r in parsed}) == 5
    assert [r.datetime for r in parsed if r.host == "h5"] == [dt.datetime(1995, 8, 2)]
    assert [r.datetime for r in parsed if r.host == "h6"] == [None]
    first = [r for r in parsed if r.host == "h1"][0]
    assert first.datetime == dt.datetime(1995, 8, 1, 0, 0, 1) and first.path == "/a.html" and first.bytes == 1839
    assert [r.datetime for r in parsed if r.host == "h4"] == [None]
    rejects = logs.log_rejects(lines).collect()
    assert len(rejects) == 4 and {r.file_name for r in rejects} == {"f1", "f2"}
    days = {r.day: (r.requests, r.hosts, r.total_bytes) for r in logs.daily_requests(logs.parse_log_lines(lines)).collect()}
    assert days == {dt.date(1995, 8, 1): (2, 1, 3678), dt.date(1995, 8, 2): (1, 1, 1), None: (2, 2, 8)}


def test_log_time_is_wall_clock_in_any_session_zone(spark):
    # 02:30 on 10 March 2024 does not exist in US zones (clocks jump forward).
    line = 'h - - [10/Mar/2024:02:30:00 -0700] "GET / HTTP/1.0" 200 1'
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        df = spark.createDataFrame([(line,)], "line string")
        got = logs.parse_log_lines(df).collect()[0].datetime
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == dt.datetime(2024, 3, 10, 2, 30, 0)


def test_moments_and_correlation(spark):
    hosts = spark.createDataFrame([("a", 1, 10), ("b", 2, 20), ("c", 3, 30)], "host string, requests bigint, total_bytes bigint")
    m = logs.moments(hosts).collect()[0]
    assert (m.n, m.x, m.x2, m.y, m.y2, m.xy) == (3, 6, 14, 60, 1400, 140)
    c = logs.correlation(hosts).collect()[0]
    assert c.r == pytest.approx(1.0) and c.r2 == pytest.approx(1.0) and c.r <= 1.0
    flat = spark.createDataFrame([("a", 1, 10), ("b", 1, 20)], "host string, requests bigint, total_bytes bigint")
    assert tuple(logs.correlation(flat).collect()[0]) == (None, None)
    one = spark.createDataFrame([("a", 3, 10)], "host string, requests bigint, total_bytes bigint")
    assert tuple(logs.correlation(one).collect()[0]) == (None, None)
    empty = hosts.where("false")
    assert tuple(logs.moments(empty).collect()[0]) == (0, None, None, None, None, None)


def _orders(spark, rows):
    full = [(k, 1, "O", p, dt.date(2024, 1, 1), "1-URGENT", "c", 0, None) for k, p in rows]
    return spark.createDataFrame(full, ORDER_SCHEMA)


def test_order_report_and_denormalized_lookup(spark):
    from decimal import Decimal

    headers = _orders(spark, [(1, Decimal("473274.17")), (2, Decimal("0.10")), (3, Decimal("5.00"))])
    lines = spark.createDataFrame([(1, 10), (1, 10), (1, 11), (1, 12), (1, 99), (3, 99)], "orderkey bigint, partkey bigint")
    parts = spark.createDataFrame(
        [(10, "red bolt"), (11, "blue bolt"), (12, "small gear"), (13, "red bolt")], "partkey bigint, name string"
    )
    report = orders.order_parts_report(headers, lines, parts, [1, 1, 2, 3, 7]).collect()
    assert [r.line for r in report] == ["Order #1 $473274.17: blue bolt, red bolt, small gear"]
    denorm = orders.orders_denormalize(headers, lines, parts)
    assert [r.orderkey for r in denorm.collect()] == [1]
    assert [r.line for r in orders.order_lookup(denorm, [1, 2]).collect()] == [report[0].line]


def _changes(spark, rows):
    full = [(seq, op, dt.datetime(2025, 1, 1), k, 1, "O", p, dt.date(2024, 1, 1), "x", "c", 0, None) for seq, op, k, p in rows]
    return spark.createDataFrame(
        full,
        "change_seq bigint, op string, changed_at timestamp, orderkey bigint, custkey bigint, orderstatus string, "
        "totalprice decimal(12,2), orderdate date, order_priority string, clerk string, ship_priority int, comment string",
    )


def test_upsert_and_refresh_equal_rebuild(spark):
    from decimal import Decimal

    base = _orders(spark, [(1, Decimal("1")), (2, Decimal("2")), (4, Decimal("4"))])
    changes = _changes(
        spark,
        [(1, "U", 2, Decimal("20")), (2, "U", 2, Decimal("21")), (2, "U", 2, Decimal("21")), (3, "U", 3, Decimal("3")), (4, "D", 4, None), (0, "D", 1, None)],
    )
    up = {r.orderkey: r.totalprice for r in orders.order_upsert(base, changes).collect()}
    assert up == {2: Decimal("21"), 3: Decimal("3")}
    again = {r.orderkey: r.totalprice for r in orders.order_upsert(orders.order_upsert(base, changes), changes).collect()}
    assert again == up
    lines = spark.createDataFrame([(1, 10), (2, 11), (3, 10), (4, 10)], "orderkey bigint, partkey bigint")
    parts = spark.createDataFrame([(10, "bolt"), (11, "gear")], "partkey bigint, name string")
    stored = orders.orders_denormalize(base, lines, parts)
    refreshed = sorted(tuple(r) for r in orders.denormalized_refresh(stored, changes, lines, parts).collect())
    rebuilt = sorted(tuple(r) for r in orders.orders_denormalize(orders.order_upsert(base, changes), lines, parts).collect())
    assert refreshed == rebuilt


def test_adjacency_edges(spark):
    lines = spark.createDataFrame(
        [("1: 2 3",), ("4:",), ("5:  6  6 ",), ("7:\t8 x 9",), ("no colon",), ("",), ("x: 1",), ("10: 10",)], "line string"
    )
    got = sorted(tuple(r) for r in graph.adjacency_edges(lines).collect())
    assert got == [(1, 2), (1, 3), (5, 6), (5, 6), (7, 8), (7, 9), (10, 10)]


def _edges(spark, pairs):
    return spark.createDataFrame(pairs, "src bigint, dst bigint")


def test_bfs_and_shortest_path(spark):
    e = _edges(spark, [(1, 2), (1, 3), (2, 4), (3, 4), (4, 1), (2, 4)])
    got = sorted(tuple(r) for r in graph.bfs_distances(e, 1).collect())
    assert got == sorted([(1, None, 0), (2, 1, 1), (3, 1, 1), (4, 2, 2), (4, 3, 2)], key=lambda t: (t[0], t[1] or 0))
    hist = [tuple(r) for r in graph.reachable_by_distance(graph.bfs_distances(e, 1)).collect()]
    assert hist == [(0, 1), (1, 2), (2, 1)]
    assert [tuple(r) for r in graph.shortest_path(e, 1, 4).orderBy("step").collect()] == [(0, 1), (1, 2), (2, 4)]
    assert [tuple(r) for r in graph.shortest_path(e, 3, 3).collect()] == [(0, 3)]
    chain = _edges(spark, [(i, i + 1) for i in range(1, 8)])
    assert graph.shortest_path(chain, 1, 8).count() == 0
    assert graph.shortest_path(chain, 1, 7).count() == 7
    assert graph.bfs_distances(chain, 1).count() == 7
    lonely = graph.bfs_distances(chain, 99).collect()
    assert [tuple(r) for r in lonely] == [(99, None, 0)]


def test_bfs_writes_round_snapshots(spark, scratch):
    e = _edges(spark, [(1, 2), (2, 3)])
    graph.bfs_distances(e, 1, snapshot_dir=scratch)
    assert spark.read.json(f"{scratch}/iter-1").count() == 2
    assert spark.read.json(f"{scratch}/iter-2").count() == 3


def test_threshold_crossing_on_uniform_draws_estimates_e(spark):
    # Hashed uniform draws in [0, 1), 20 per trial, made up for the test.
    draws = spark.range(20000).select(
        (F.col("id") % 1000).alias("trial"),
        (F.col("id") / 1000).cast("int").alias("step"),
        (F.conv(F.substring(F.md5(F.concat_ws(":", F.lit(42), F.col("id"))), 1, 8), 16, 10).cast("double") / 2**32).alias("u"),
    )
    got = threshold_crossing(draws, ["trial"], "step", "u", 1.0).collect()[0]
    rows = sorted((r.trial, r.step, r.u) for r in draws.collect())
    steps = []
    for trial in range(1000):
        total = 0.0
        for pos, (_, _, u) in enumerate([r for r in rows if r[0] == trial], 1):
            total += u
            if total >= 1.0:
                steps.append(pos)
                break
    assert got.trials == len(steps)
    assert got.mean_steps == pytest.approx(sum(steps) / len(steps), rel=1e-12)
    assert 2.5 < got.mean_steps < 2.95


def test_keyed_upsert_with_composite_key_and_no_op_column(spark):
    from quarry.operators.tables import keyed_upsert

    base = spark.createDataFrame([("a", 1, "x"), ("a", 2, "y"), ("b", 1, "z")], "k1 string, k2 int, v string")
    changes = spark.createDataFrame(
        [("a", 2, "y2", 5), ("a", 2, "y1", 3), ("c", 1, "w", 1)], "k1 string, k2 int, v string, ver int"
    )
    for bound in (0, 10):
        got = sorted(tuple(r) for r in keyed_upsert(base, changes, ["k1", "k2"], "ver", max_broadcast=bound).collect())
        assert got == [("a", 1, "x"), ("a", 2, "y2"), ("b", 1, "z"), ("c", 1, "w")]


def test_search_results_do_not_depend_on_edge_partitions(spark):
    e = _edges(spark, [(1, 2), (1, 3), (2, 4), (3, 4), (4, 5), (5, 1)])
    want = sorted(tuple(r) for r in graph.bfs_distances(e, 1).collect())
    for n in (1, 3):
        got = sorted(tuple(r) for r in graph.bfs_distances(e, 1, partitions=n).collect())
        assert got == want
        path = [tuple(r) for r in graph.shortest_path(e, 1, 5, partitions=n).orderBy("step").collect()]
        assert path == [(0, 1), (1, 2), (2, 4), (3, 5)]
