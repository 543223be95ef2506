"""Jobs on a few rows each, against results worked out by hand or by plain loops.  All rows are made up."""

import datetime as dt
import random

import pytest

from quarry.ml import tmax as tmax_ml
from quarry.operators import comments, graph, logs, orders, weather
from quarry.plans import logs as log_jobs
from quarry.streaming.sources import log_files
from quarry.streaming.traffic import run_live_traffic


def rows(frame):
    return sorted(map(tuple, frame.collect()), key=repr)


def test_threads_of_any_depth_and_circles(spark):
    chain = [(f"n{i}", f"n{i - 1}") for i in range(1, 70)]
    found = [("a", "post"), ("b", "a"), ("c", "b"), ("c", "b"), ("d", "x"), ("x", "d"), ("y", "x"), ("z", "z"), ("n0", "t3_1"), *chain]
    got = rows(comments.threads(spark.createDataFrame(found, "name string, parent_id string")))
    want = [("a", "a", 0), ("b", "a", 1), ("c", "a", 2), *[(n, None, None) for n in "dxyz"], *[(f"n{i}", "n0", i) for i in range(70)]]
    assert got == sorted(want, key=repr)


def test_related_communities(spark):
    found = [("A", "x"), ("A", "y"), ("A", "y"), ("B", "y"), ("B", "z"), ("C", "w"), ("C", None), ("A", "[deleted]"), ("C", "[deleted]"), (None, "x")]
    got = rows(comments.related_communities(spark.createDataFrame(found, "subreddit string, author string")))
    assert got == [("A", "B", 1, 1, pytest.approx(1 / 3)), ("B", "A", 1, 1, pytest.approx(1 / 3))]


def test_strong_components_equal_mutual_reach(spark):
    draw = random.Random(8)
    edges = {(draw.randrange(60), draw.randrange(60)) for _ in range(80)} | {(70, 71), (71, 72), (72, 70), (72, 73), (9, 9)}
    nodes = {x for e in edges for x in e}

    def reach(start):
        seen, todo = {start}, [start]
        while todo:
            here = todo.pop()
            for a, b in edges:
                if a == here and b not in seen:
                    seen.add(b)
                    todo.append(b)
        return seen

    reached = {v: reach(v) for v in nodes}
    groups = {v: {w for w in reached[v] if v in reached[w]} for v in nodes}
    want = sorted([(v, min(g), len(g)) for v, g in groups.items()], key=repr)
    assert rows(graph.strong_components(spark.createDataFrame([*edges], "src long, dst long"))) == want
    assert rows(graph.strong_components(spark.createDataFrame([(b, a) for a, b in edges], "src long, dst long"))) == want
    assert rows(graph.strong_components(spark.createDataFrame([], "src long, dst long"))) == []


def test_clustering(spark):
    edges = spark.createDataFrame([(1, 2), (2, 1), (2, 3), (3, 1), (3, 4), (5, 5)], "src long, dst long")
    assert rows(graph.clustering(edges)) == [(1, 2, 1, 1.0), (2, 2, 1, 1.0), (3, 3, 1, pytest.approx(1 / 3)), (4, 1, 0, None)]


def test_lines_show_their_order_as_it_was(spark):
    columns = "custkey long, orderstatus string, totalprice decimal(12,2), order_priority string"
    headers = spark.createDataFrame([(1, 1, "O", None, "low")], f"orderkey long, {columns}")
    days = [dt.datetime(2025, 1, d, 12) for d in range(9)[1:]]
    changes = [(1, 10, "U", days[4], 2, "O", None, None), (1, 10, "U", days[4], 2, "O", None, None), (1, 12, "D", days[6], *[None] * 4), (1, 11, "U", days[7], 3, "F", None, "high"), (2, 13, "U", days[0], 9, "P", None, "low")]
    lines = [(key, n, day.date()) for key, n, day in [(1, 1, days[3]), (1, 2, days[4]), (1, 2, days[4]), (1, 3, days[7]), (2, 1, days[0]), (3, 1, days[0])]]
    got = orders.lines_as_shipped(
        spark.createDataFrame(lines, "orderkey long, linenumber int, shipdate date"),
        headers,
        spark.createDataFrame(changes, f"orderkey long, change_seq long, op string, changed_at timestamp, {columns}"),
    )
    shown = [(r.orderkey, r.linenumber, r.change_seq, r.custkey, r.orderstatus, r.order_priority) for r in got.collect()]
    assert sorted(shown, key=repr) == [(1, 1, None, 1, "O", "low"), (1, 2, 10, 2, "O", None), (1, 2, 10, 2, "O", None), (1, 3, 12, None, None, None), (2, 1, 13, 9, "P", "low"), (3, 1, None, None, None, None)]


def test_climate_report_and_readings_to_review(spark):
    readings = [("20240501", "TMAX", 100, None), ("20240501", "TMAX", 100, None), ("20240502", "TMAX", 200, None), ("20240503", "TMAX", 50, None), ("20240503", "TMAX", 60, None), ("20240504", "TMAX", 70, "X"), ("20240505", "TMIN", -9999, None), ("20240505", "SNOW", 5, None)]
    table = spark.createDataFrame([("s", *r) for r in readings], "station string, date string, observation string, value int, qflag string")
    assert rows(weather.climate_report(table)) == [("s", "202405", 15.0, None, None, 2, 0, 0)]
    assert [(r.value, r.reason) for r in weather.readings_to_review(table).orderBy("date", "value").collect()] == [(50, "contradictory"), (60, "contradictory"), (70, "flagged"), (-9999, "missing")]


def test_gaps_take_the_nearest_station_anywhere_on_the_globe(spark):
    day = [dt.date(2024, 5, d) for d in range(1, 5)]
    places = {"here": (10.0, 179.9), "over the date line": (10.0, -179.9), "near": (12.0, 179.0), "far": (-60.0, 0.0)}
    found = [("here", day[0], 1.0), ("here", day[0], 1.0), ("here", day[3], None), ("over the date line", day[1], 2.0), ("near", day[1], 3.0), ("far", day[2], 4.0), ("far", day[1], 5.0)]
    table = spark.createDataFrame([(s, d, *places[s], t) for s, d, t in found], "station string, date date, latitude float, longitude float, tmax float")
    got = {r.date: (r.tmax, r.source) for r in weather.complete_series(table).where("station = 'here'").collect()}
    assert got == {day[0]: (1.0, "here"), day[1]: (2.0, "over the date line"), day[2]: (4.0, "far"), day[3]: (None, None)}


LINE = '{} - - [{:02}/May/2024:{} -0400] "GET /p HTTP/1.0" {} {}'


def test_live_traffic_goes_on_after_a_stop(spark, scratch):
    def arrive(*lines):
        spark.createDataFrame([(x,) for x in lines], "value string").coalesce(1).write.mode("append").text(f"{scratch}/in")
        return rows(run_live_traffic(log_files(spark, f"{scratch}/in"), f"{scratch}/cp", f"{scratch}/out"))

    ten, eleven = dt.datetime(2024, 5, 1, 10), dt.datetime(2024, 5, 1, 11)
    first = arrive(LINE.format("a", 1, "10:00:00", 200, 5), LINE.format("a", 1, "10:59:59", 404, 5), "junk")
    assert first == [(ten, 2, 1, 0, 10)]
    late = LINE.format("b", 1, "10:30:00", 503, 1)
    assert arrive(late, late, LINE.format("b", 1, "11:00:00", 200, 2), LINE.format("b", 32, "11:00:00", 200, 3)) == [(None, 1, 0, 0, 3), (ten, 4, 1, 2, 12), (eleven, 1, 0, 0, 2)]


def test_active_hosts_of_any_span(spark, sf001):
    lines = [LINE.format("a", 1, "10:00:00", 200, 5), LINE.format("a", 2, "10:00:00", 200, 5), LINE.format("b", 1, "10:00:00", 200, 5)]
    sketches = logs.daily_host_sketches(logs.parse_log_lines(spark.createDataFrame([(x,) for x in lines], "line string")))
    one, two = dt.date(2024, 5, 1), dt.date(2024, 5, 2)
    assert rows(logs.active_hosts(sketches)) == [(one, 1, 2), (one, 28, 2), (one, 7, 2), (two, 1, 1), (two, 28, 2), (two, 7, 2)]
    hosts = {}
    for row in logs.parse_log_lines(spark.read.parquet(f"{sf001}/log_lines.parquet")).where("datetime is not null").selectExpr("date(datetime) day", "host").distinct().collect():
        hosts.setdefault(row.day, set()).add(row.host)
    for row in log_jobs.log_active_hosts(spark, sf001).collect():
        exact = len(set().union(*(hosts.get(row.day - dt.timedelta(days=k), set()) for k in range(row.span))))
        assert abs(row.hosts - exact) <= max(1, 0.03 * exact)


def test_tuning_picks_the_depth_with_the_smallest_error(spark, sf001):
    features = tmax_ml.features(spark.read.parquet(f"{sf001}/daily_tmax.parquet"))
    model, table = tmax_ml.tune(features, tmax_ml.WITH_YESTERDAY, depths=(1, 4), folds=2)
    shallow, deep = table.orderBy("depth").collect()
    assert deep.cv_rmse < shallow.cv_rmse and (shallow.chosen, deep.chosen) == (False, True)
    assert shallow.validation_rmse is None and model.stages[-1].getMaxDepth() == 4
    validation = tmax_ml.split(tmax_ml.complete(features, tmax_ml.WITH_YESTERDAY)).where("not training")
    assert deep.validation_rmse == pytest.approx(tmax_ml.scores(model, validation).first().rmse, rel=1e-9)
