"""Visits, rankings and model checks against plain computations on small rows."""

import datetime as dt
import math
import random

import pytest

from quarry.ml import tmax as tmax_ml
from quarry.operators import graph, logs, orders, stats
from quarry.plans import tmax as tmax_jobs


def test_visits_end_after_more_than_thirty_minutes(spark):
    day = dt.datetime(2024, 5, 1)
    minutes = [("a", 600), ("a", 661), ("a", 630), ("a", 630), ("b", 5), ("b", 1439), ("b", 1445)]
    rows = [(host, day + dt.timedelta(minutes=m), "/", 10) for host, m in minutes] + [("a", None, "/", 10)]
    found = logs.sessions(spark.createDataFrame(rows, "host string, datetime timestamp_ntz, path string, bytes long"))
    at = lambda m: day + dt.timedelta(minutes=m)
    assert sorted(map(tuple, found.collect())) == [
        ("a", at(600), at(630), 3, 30), ("a", at(661), at(661), 1, 10), ("b", at(5), at(5), 1, 10), ("b", at(1439), at(1445), 2, 20),
    ]


def ranks_by_matrix(edges, damping=0.85):
    """Ranks by plain repeated passing on of shares, dead ends included."""
    nodes = sorted({x for e in edges for x in e})
    out = {v: [b for a, b in edges if a == v] for v in nodes}
    rank = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(300):
        lost = sum(rank[v] for v in nodes if not out[v])
        new = dict.fromkeys(nodes, (1 - damping + damping * lost) / len(nodes))
        for v in nodes:
            for w in out[v]:
                new[w] += damping * rank[v] / len(out[v])
        rank = new
    return rank


@pytest.mark.parametrize("links_per_part", [100_000, 3])
def test_page_rank_equals_plain_iteration(spark, monkeypatch, links_per_part):
    monkeypatch.setattr(graph, "LINKS_PER_PART", links_per_part)
    draw = random.Random(5)
    edges = {(draw.randrange(12), draw.randrange(25)) for _ in range(80)} | {(0, x) for x in range(20)} | {(30, 30), (31, 30)}
    rows = spark.createDataFrame([*edges, *list(edges)[:9]], "src long, dst long")
    got = {r.node: r.rank for r in graph.page_rank(rows, partitions=4).collect()}
    want = ranks_by_matrix(edges)
    assert got.keys() == want.keys()
    assert all(got[v] == pytest.approx(want[v], rel=0.01) for v in want)


def test_page_rank_of_well_mixed_links_takes_few_rounds(spark, monkeypatch):
    draw, rounds = random.Random(7), []
    rows = spark.createDataFrame([(v, w) for v in range(60) for w in draw.sample(range(60), 20)], "src long, dst long")
    plain = type(rows).checkpoint
    monkeypatch.setattr(type(rows), "checkpoint", lambda self, eager=True: rounds.append(1) or plain(self, eager))
    graph.page_rank(rows, partitions=2)
    assert len(rounds) <= 4


def test_page_rank_of_one_edge_and_of_none(spark):
    got = graph.page_rank(spark.createDataFrame([(1, 2)], "src long, dst long"), partitions=2)
    assert {r.node: round(r.rank, 3) for r in got.collect()} == {1: 0.351, 2: 0.649}
    assert graph.page_rank(spark.createDataFrame([], "src long, dst long"), partitions=2).count() == 0


def test_parts_bought_together_example(spark):
    lines = spark.createDataFrame([(1, 1), (1, 2), (1, 2), (2, 1), (2, 2), (3, 3), (4, 99)], "orderkey long, partkey long")
    parts = spark.createDataFrame([(1, "nut"), (2, "nut"), (3, "cog")], "partkey long, name string")
    assert [tuple(r) for r in orders.parts_bought_together(lines, parts, 2).collect()] == [(1, 2, "nut", "nut", 2, 1.5)]


def test_fractions_that_add_up_to_the_threshold_reach_it(spark):
    draw, rows = random.Random(7), []
    for key in range(400):
        left, step = 100, 0
        while left:
            part = draw.randint(1, min(left, 30))
            rows.append((key, step // 2, part / 100))
            left, step = left - part, step + 1
    got = stats.threshold_crossing(spark.createDataFrame(rows, "k int, day int, v double"), ["k"], "day", "v", 1).first()
    assert got.trials == 400 and got.mean_steps == len(rows) / 400


def test_fit_check_agrees_with_the_training_scores(spark, sf001):
    rows = tmax_ml.features(spark.read.parquet(f"{sf001}/daily_tmax.parquet"))
    model, metrics = tmax_ml.train_and_score(rows, tmax_ml.WITH_YESTERDAY, "tree")
    trained = metrics.first()
    found = {(r.split, r.predictor): r for r in tmax_ml.fit_check(model, rows).collect()}
    assert len(found) == 4
    for predictor in ("model", "yesterday"):
        assert found["training", predictor].n == trained.n_train
        assert found["validation", predictor].n == trained.n_validation
    assert found["validation", "model"].rmse == pytest.approx(trained.rmse, rel=1e-9)
    assert found["validation", "model"].r2 == pytest.approx(trained.r2, rel=1e-9)
    errors = [(r.tmax - r.yd_tmax) ** 2 for r in tmax_ml.complete(rows, tmax_ml.WITH_YESTERDAY).collect()]
    total = sum(found[side, "yesterday"].n * found[side, "yesterday"].rmse ** 2 for side in ("training", "validation"))
    assert total == pytest.approx(math.fsum(errors), rel=1e-5)


def test_station_forecast_without_a_number_is_null(spark, sf001):
    row = tmax_jobs.tmax_forecast_station(spark, sf001, tmax=None).collect()
    assert [tuple(r) for r in row] == [("STATION1", dt.date(2019, 11, 10), None)]


@pytest.mark.parametrize("links_per_part", [100_000, 3])
def test_searches_give_the_same_rows_when_sources_are_split(spark, monkeypatch, links_per_part):
    monkeypatch.setattr(graph, "LINKS_PER_PART", links_per_part)
    draw = random.Random(2)
    edges = {(draw.randrange(40), draw.randrange(60)) for _ in range(90)} | {(0, x) for x in range(5, 20)}
    rows = spark.createDataFrame([*edges, *list(edges)[:9]], "src long, dst long")
    distance, level = {0: 0}, [0]
    while level:
        level = [b for b in {b for a, b in edges if a in level} if b not in distance]
        distance |= dict.fromkeys(level, max(distance.values()) + 1)
    want = {(b, a, d) for b, d in distance.items() for a in distance if (a, b) in edges and distance[a] == d - 1}
    assert {tuple(r) for r in graph.bfs_distances(rows, 0, 9, partitions=4).collect()} == want | {(0, None, 0)}
    far = max(distance, key=lambda v: (distance[v], v))
    path = [r.node for r in graph.shortest_path(rows, 0, far, 9, partitions=4).orderBy("step").collect()]
    assert len(path) == distance[far] + 1 and set(zip(path, path[1:])) <= edges
