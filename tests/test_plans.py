"""Physical-plan properties: filters and column pruning reach the Parquet
scan, the broadcast variant broadcasts, top-k is limited before the shuffle,
and no plan evaluates Python."""

import pytest

from quarry.operators import comments as comment_ops
from quarry.plans import comments, graph, logs, orders, pageviews, tmax, weather


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture()
def hints_only(spark):
    """Spark broadcasts nothing of its own accord, however small the test's tables are."""
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)


def test_order_report_pushes_key_list_into_both_scans(spark, sf001):
    from quarry.operators import orders as order_ops
    from quarry.sources import tables

    p = plan(orders.order_parts_report(spark, sf001))
    headers = [s for s in p.splitlines() if "FileScan parquet" in s and "order_headers" in s][0]
    assert "In(orderkey" in headers
    q = plan(order_ops.listed_lines(tables.load(spark, sf001, "order_lines"), orders.REPORT_KEYS))
    lines = [s for s in q.splitlines() if "FileScan parquet" in s and "order_lines" in s][0]
    assert "In(orderkey" in lines


def test_lookup_pushes_keys_into_stored_table_scan(spark, sf001):
    p = plan(orders.order_lookup_denormalized(spark, sf001))
    assert "Join" not in p
    assert "PushedFilters: [IsNotNull(orderkey), In(orderkey" in p or "In(orderkey" in p


def test_average_score_reads_only_two_columns(spark, sf001):
    p = plan(comments.comment_average_score(spark, sf001))
    schema = [line for line in p.splitlines() if "ReadSchema" in line][0]
    read = schema[schema.index("ReadSchema: struct<") + len("ReadSchema: struct<"):]
    assert read.startswith("score:bigint,subreddit:string>") or read.startswith("subreddit:string,score:bigint>")
    assert "HashAggregate" in p and "partial_avg" in p


@pytest.mark.parametrize("bound", [1_000_000, 20])
def test_broadcast_variant_never_shuffles_comments(spark, sf001, hints_only, bound):
    p = plan(comment_ops.relative_score_broadcast(spark.read.parquet(f"{sf001}/comments.parquet"), bound))
    assert "BroadcastHashJoin" in p
    assert "SortMergeJoin" not in p and "Exchange hashpartitioning" not in p


def test_top_k_is_limited_per_task_before_the_shuffle(spark, sf001):
    p = plan(pageviews.hourly_top_pages_k(spark, sf001))
    assert "WindowGroupLimit" in p


def test_weather_filters_reach_the_scan(spark, sf001):
    p = plan(weather.weather_etl(spark, sf001))
    assert "IsNull(qflag)" in p and "StringStartsWith(station,CA)" in p and "EqualTo(observation,TMAX)" in p


JOBS = [
    comments.word_count,
    comments.relative_score,
    comments.comment_latest_versions,
    pageviews.hourly_top_page,
    pageviews.page_total_views,
    weather.daily_max_temp_range,
    weather.precipitation_threshold_crossing,
    logs.log_correlation,
    logs.log_daily_requests,
    orders.orders_denormalize,
    graph.adjacency_edges,
    tmax.tmax_features,
]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_evaluation(spark, sf001, job):
    p = plan(job(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert node not in p


@pytest.mark.parametrize("links_per_part", [None, 5])
def test_search_rounds_shuffle_only_the_frontier(spark, sf001, links_per_part):
    from pyspark.sql import functions as F

    from quarry.operators import graph as graph_ops
    from quarry.sources import tables

    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        links = graph_ops._prepared_edges(graph_ops.adjacency_edges(tables.load(spark, sf001, "link_lines")), None, links_per_part)
        frontier = spark.range(50).select(F.col("id").alias("node"))
        joined = links.follow(frontier)
        joined.write.format("noop").mode("overwrite").save()
        # Only the part above the cached edges counts; below it is the plan
        # that built the cache once.
        p = plan(joined).split("InMemoryRelation")[0]
        assert "InMemoryTableScan" in p
        assert p.count("Exchange hashpartitioning") == 1
        assert "Exchange hashpartitioning(node" in p
        links.edges.unpersist()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)


def test_refresh_reads_large_tables_in_place(spark, sf001, hints_only):
    from quarry.operators import orders as order_ops
    from quarry.sources import tables

    def t(name):
        return tables.load(spark, sf001, name)

    stored = t("order_headers")
    p = plan(order_ops.order_upsert(stored, t("order_changes")))
    assert "BroadcastHashJoin" in p and "LeftAnti" in p
    assert "Exchange hashpartitioning(orderkey" not in p
    refreshed = order_ops.denormalized_refresh(
        order_ops.orders_denormalize(t("order_headers"), t("order_lines"), t("part_catalog")),
        t("order_changes"),
        t("order_lines"),
        t("part_catalog"),
    )
    assert "LeftSemi" in plan(refreshed) and "BroadcastHashJoin" in plan(refreshed)


def test_upsert_falls_back_to_shuffle_beyond_the_bound(spark, sf001, hints_only):
    from quarry.operators import orders as order_ops
    from quarry.sources import tables

    df = order_ops.order_upsert(tables.load(spark, sf001, "order_headers"), tables.load(spark, sf001, "order_changes"), 0)
    assert "BroadcastHashJoin" not in plan(df)


def test_order_report_reads_the_catalog_in_place(spark, sf001):
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        p = plan(orders.order_parts_report(spark, sf001))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    assert "BroadcastHashJoin [partkey" in p
    assert "Exchange hashpartitioning(partkey" not in p


def test_sorted_output_spreads_a_hot_key_over_partitions(spark):
    from pyspark.sql import functions as F

    from quarry.sources.sinks import ordered

    # A third of the rows share one key.
    df = spark.range(30000).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.concat(F.lit("k"), (F.col("id") % 997).cast("string"))).alias("k"),
        F.col("id"),
    )
    # Adaptive execution would merge these small partitions into one; turn
    # that off to see how the range partitioner splits the rows.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        sizes = ordered(df, ["k"]).rdd.glom().map(len).collect()
        plain = df.orderBy("k").rdd.glom().map(len).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert sum(sizes) == 30000
    assert max(plain) >= 10000
    assert max(sizes) < 10000
    keys = [r.k for r in ordered(df, ["k"]).select("k").collect()]
    assert keys == sorted(keys)


def test_json_comment_scan_reads_only_the_needed_fields(spark, sf001, scratch):
    from quarry.operators import comments as comment_ops
    from quarry.sources import readers, tables

    tables.load(spark, sf001, "comments").limit(50).write.json(f"{scratch}/json")
    p = plan(comment_ops.average_score(readers.read_comments(spark, f"{scratch}/json")))
    schema = [line for line in p.splitlines() if "ReadSchema" in line][0]
    read = schema[schema.index("ReadSchema: struct<"):]
    assert "subreddit" in read and "score" in read and "body" not in read and "author" not in read


def test_denormalize_broadcasts_a_bounded_catalog(spark, sf001):
    from quarry.operators import orders as order_ops
    from quarry.sources import tables

    def t(name):
        return tables.load(spark, sf001, name)

    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        p = plan(order_ops.orders_denormalize(t("order_headers"), t("order_lines"), t("part_catalog")))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    assert "BroadcastHashJoin [partkey" in p
    assert "Exchange hashpartitioning(partkey" not in p


def test_threshold_crossing_reads_its_table_once(spark, sf001):
    df = weather.precipitation_threshold_crossing(spark, sf001)
    df.collect()
    final = plan(df).split("Initial Plan")[0]
    assert final.count("FileScan") == 1 and "ReusedExchange" in final
