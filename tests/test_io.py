"""Round trips through the file sources and sinks, compressed files included."""

import glob
import gzip
import json
import os

import pytest
from pyspark.sql import functions as F

from quarry.operators import comments as comment_ops
from quarry.plans import comments, graph, logs, orders, pageviews, weather
from quarry.sources import readers, sinks, tables


def _text_files(folder):
    out = []
    for path in sorted(glob.glob(os.path.join(folder, "part-*"))):
        opener = gzip.open if path.endswith(".gz") else open
        with opener(path, "rt", encoding="utf-8") as fh:
            out += fh.read().splitlines()
    return out


def test_word_count_reads_gzip_text_and_writes_sorted_lines(spark, sf001, scratch):
    bodies = comments.comment_bodies(spark, sf001)
    bodies.write.option("compression", "gzip").text(f"{scratch}/in")
    assert glob.glob(f"{scratch}/in/*.gz")
    comments.run_word_count(spark, f"{scratch}/in", f"{scratch}/out", partitions=4)
    lines = _text_files(f"{scratch}/out")
    words = [line.rsplit(" ", 1)[0] for line in lines]
    assert words == sorted(words)
    expected = {r.word: r["count"] for r in comments.word_count(spark, sf001).collect()}
    assert {line.rsplit(" ", 1)[0]: int(line.rsplit(" ", 1)[1]) for line in lines} == expected


def test_comment_json_jobs(spark, sf001, scratch):
    src = tables.load(spark, sf001, "comments")
    src.write.json(f"{scratch}/json")
    comments.run_average_score(spark, f"{scratch}/json", f"{scratch}/avg")
    got = spark.read.json(f"{scratch}/avg").collect()
    assert [r.subreddit for r in got if r.subreddit is not None] == sorted(r.subreddit for r in got if r.subreddit is not None)
    comments.run_average_score(spark, f"{scratch}/json", f"{scratch}/avg")
    assert len(spark.read.json(f"{scratch}/avg").collect()) == len(got)
    comments.run_polarity_split(spark, f"{scratch}/json", f"{scratch}/split")
    assert {"polarity=negative", "polarity=positive"} <= set(os.listdir(f"{scratch}/split"))
    for side in ("positive", "negative"):
        rows = _text_files(f"{scratch}/split/polarity={side}")
        names = [json.loads(r)["subreddit"] for r in rows]
        assert names == sorted(names)
    total = spark.read.json(f"{scratch}/split").count()
    assert total == comment_ops.polarity_split(src).count()
    comments.run_relative_score(spark, f"{scratch}/json", f"{scratch}/rel", broadcast=True)
    rel = [json.loads(r)["rel_score"] for r in _text_files(f"{scratch}/rel")]
    assert rel == sorted(rel, reverse=True) and len(rel) == comments.relative_score(spark, sf001).count()


def test_comment_reader_declares_schema_and_tolerates_bad_lines(spark, scratch):
    path = f"{scratch}/bad.json"
    with open(path, "w") as fh:
        fh.write('{"subreddit": "a", "score": 3}\n{not json\n{"subreddit": "a", "score": 1}\n')
    df = readers.read_comments(spark, path)
    assert len(df.columns) == 21
    assert [tuple(r) for r in comment_ops.average_score(df.where("subreddit is not null")).collect()] == [("a", 2.0)]


def test_weather_csv_to_gzip_json_and_ranges_csv(spark, sf001, scratch):
    tables.load(spark, sf001, "observations").write.option("header", "false").csv(f"{scratch}/csv")
    weather.run_weather_etl(spark, f"{scratch}/csv", f"{scratch}/etl")
    assert glob.glob(f"{scratch}/etl/*.json.gz")
    assert spark.read.json(f"{scratch}/etl").count() == weather.weather_etl(spark, sf001).count()
    for use_sql in (False, True):
        weather.run_daily_max_range(spark, f"{scratch}/csv", f"{scratch}/ranges", use_sql)
        rows = [tuple(line.split(",")[:2]) for line in _text_files(f"{scratch}/ranges")]
        assert rows == sorted(rows) and len(rows) == weather.daily_max_temp_range(spark, sf001).count()


def test_pagecount_files_with_hour_in_name(spark, scratch):
    folder = f"{scratch}/pc"
    os.makedirs(folder)
    # Page-count lines invented for the test.
    with gzip.open(f"{folder}/pagecounts-20240203-140001.gz", "wt") as fh:
        fh.write('en "Quote 5 10\nen A 4 1\nen Main_Page 99 1\nfr B 50 1\n')
    with gzip.open(f"{folder}/pagecounts-20240203-150000.gz", "wt") as fh:
        fh.write("en A 7 1\nen B 7 1\n")
    df = readers.read_pagecount_files(spark, folder)
    assert ("20240203-14", '"Quote', 5) in [(r.hour, r.title, r.views) for r in pageviews_hours(df)]
    pageviews.run_hourly_top_pages_with_ties(spark, folder, f"{scratch}/ties")
    got = [json.loads(line) for line in _text_files(f"{scratch}/ties")]
    assert [(r["hour"], r["title"]) for r in got] == [("20240203-14", '"Quote'), ("20240203-15", "A"), ("20240203-15", "B")]
    pageviews.run_hourly_max_views(spark, folder, f"{scratch}/max")
    assert _text_files(f"{scratch}/max") == ["20240203-14 5", "20240203-15 7"]
    pageviews.run_hourly_top_page(spark, folder, f"{scratch}/top")
    assert [json.loads(x)["title"] for x in _text_files(f"{scratch}/top")] == ['"Quote', "A"]


def pageviews_hours(df):
    from quarry.operators.pageviews import ranked_pages

    return ranked_pages(df).collect()


def test_log_folder_ingest_rejects_and_stored_correlation(spark, sf001, scratch):
    lines = tables.load(spark, sf001, "log_lines")
    lines.select("line").write.option("compression", "gzip").text(f"{scratch}/logs")
    logs.run_log_ingest(spark, f"{scratch}/logs", f"{scratch}/table", f"{scratch}/rejects")
    stored = logs.read_log_table(spark, f"{scratch}/table")
    accepted = stored.count()
    rejected = spark.read.json(f"{scratch}/rejects").count()
    assert accepted + rejected == lines.count()
    assert stored.select("id").distinct().count() == accepted
    raw = logs.run_log_correlation(spark, f"{scratch}/logs").collect()[0]
    back = logs.run_log_correlation_stored(spark, f"{scratch}/table").collect()[0]
    assert raw.r == back.r


@pytest.mark.parametrize("fmt", ["parquet", "orc"])
def test_order_report_text_and_lookup(spark, sf001, scratch, fmt):
    paths = {}
    for name in ("order_headers", "order_lines", "part_catalog"):
        paths[name] = f"{scratch}/{name}"
        tables.load(spark, sf001, name).write.format(fmt).save(paths[name])
    keys = [8, 1, 3]
    orders.run_order_report(spark, paths["order_headers"], paths["order_lines"], paths["part_catalog"], f"{scratch}/report", keys, fmt)
    report = _text_files(f"{scratch}/report")
    assert [int(x.split(" ")[1].lstrip("#")) for x in report] == [1, 3, 8]
    orders.store_orders_parts(orders.orders_denormalize(spark, sf001), f"{scratch}/op", fmt)
    orders.run_order_lookup(spark, f"{scratch}/op", f"{scratch}/lookup", keys, fmt)
    assert _text_files(f"{scratch}/lookup") == report


def test_graph_text_jobs(spark, scratch):
    folder = f"{scratch}/adj"
    os.makedirs(folder)
    with open(f"{folder}/links.txt", "w") as fh:
        fh.write("1: 2 3\n2: 4\n3: 4\n4: 1\n")
    graph.run_bfs_distances(spark, folder, f"{scratch}/bfs", 1, snapshots=True)
    assert spark.read.json(f"{scratch}/bfs").count() == 5
    assert os.path.isdir(f"{scratch}/bfs-snapshots/iter-1")
    graph.run_shortest_path(spark, folder, f"{scratch}/path", 1, 4)
    assert _text_files(f"{scratch}/path") == ["0 1", "1 2", "2 4"]


def test_keyed_table_is_sorted_by_key(spark, scratch):
    df = spark.range(1000).select((F.col("id") % 7).alias("k"), F.col("id").alias("v"))
    sinks.write_keyed_table(df, f"{scratch}/t", ["k", "v"])
    back = spark.read.parquet(f"{scratch}/t")
    assert back.count() == 1000
    first = [(r.k, r.v) for r in back.limit(50).collect()]
    assert first == sorted(first)


def test_pagecount_lines_with_hour_in_first_field(spark, scratch):
    from quarry.operators import pageviews as ops

    path = f"{scratch}/lines.txt"
    # Page-count lines invented for the test.
    with open(path, "w") as fh:
        fh.write('20160801-120000 en A 5 1\n20160801-120000 en "Q 5 1\n20160801-130000 en B 2 1\n20160801-130000 en Main_Page 9 1\n')
    df = readers.read_pagecount_lines(spark, path)
    got = [tuple(r) for r in ops.hourly_top_page(df).orderBy("hour").collect()]
    assert got == [("20160801-12", '"Q', 5), ("20160801-13", "B", 2)]


def test_command_line_word_count(spark, scratch):
    from quarry.__main__ import main

    os.makedirs(f"{scratch}/t")
    with open(f"{scratch}/t/a.txt", "w") as fh:
        fh.write("b a\nA\n")
    main(["word-count", f"{scratch}/t", f"{scratch}/out"])
    assert _text_files(f"{scratch}/out") == ["a 2", "b 1"]


def test_snapshot_jobs_refuse_to_overwrite_their_input(spark, sf001, scratch):
    paths = {}
    for name in ("order_headers", "order_changes", "order_lines", "part_catalog"):
        paths[name] = f"{scratch}/{name}"
        tables.load(spark, sf001, name).write.parquet(paths[name])
    with pytest.raises(ValueError):
        orders.run_order_upsert(spark, paths["order_headers"], paths["order_changes"], paths["order_headers"] + "/")
    orders.run_order_upsert(spark, paths["order_headers"], paths["order_changes"], f"{scratch}/snap")
    assert spark.read.parquet(f"{scratch}/snap").count() == orders.order_upsert(spark, sf001).count()
    orders.run_orders_denormalize(spark, paths["order_headers"], paths["order_lines"], paths["part_catalog"], f"{scratch}/op")
    orders.run_denormalized_refresh(
        spark, f"{scratch}/op", paths["order_changes"], paths["order_lines"], paths["part_catalog"], f"{scratch}/op2"
    )
    assert spark.read.parquet(f"{scratch}/op2").count() == orders.denormalized_refresh(spark, sf001).count()


def test_stored_tables_pass_format_and_options_to_the_data_source(spark, sf001, scratch):
    from quarry.operators import logs as log_ops

    parsed = log_ops.log_ingest(tables.load(spark, sf001, "log_lines"))
    logs.store_log_table(parsed, f"{scratch}/orc", fmt="orc", compression="zlib")
    back = logs.read_log_table(spark, f"{scratch}/orc", fmt="orc")
    assert back.count() == log_ops.parse_log_lines(tables.load(spark, sf001, "log_lines")).count()
    assert glob.glob(f"{scratch}/orc/*.zlib.orc")
    r = logs.run_log_correlation_stored(spark, f"{scratch}/orc", fmt="orc").collect()[0]
    assert r.r == logs.log_correlation(spark, sf001).collect()[0].r
