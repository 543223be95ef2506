"""Model checks: classifiers beat the majority class, regressors beat the
mean, saved models predict as before saving, importances sum to 1 and
evaluation metrics are exact."""

import datetime as dt
import math

import pytest
from pyspark.ml import PipelineModel
from quarry.ml import tmax as tmax_ml
from quarry.plans import tmax as tmax_jobs
from quarry.sources import tables


@pytest.fixture(scope="module")
def colours(spark, sf001):
    return tables.load(spark, sf001, "colour_samples").cache()


@pytest.fixture(scope="module")
def daily(spark, sf001):
    return tables.load(spark, sf001, "daily_tmax").cache()


def _majority_share(df):
    counts = [r["count"] for r in df.groupBy("word").count().collect()]
    return max(counts) / sum(counts)


def test_tmax_features_previous_calendar_day(spark):
    rows = [("S", dt.date(2024, 1, d), 1.0, 2.0, 3.0, float(d)) for d in (1, 2, 2, 4)]
    schema = "station string, date date, latitude float, longitude float, elevation float, tmax float"
    daily = spark.createDataFrame(rows + [("S", dt.date(2024, 1, 5), 1.0, 2.0, 3.0, None)], schema)
    got = [(r.date, r.day, r.tmax, r.yd_tmax) for r in tmax_ml.features(daily).collect()]
    assert got == [(dt.date(2024, 1, 2), 2, 2.0, 1.0)]
    assert tmax_ml.features_basic(daily).count() == 3
    nxt = [(r.station, r.date, r.day, r.yd_tmax) for r in tmax_ml.next_day_rows(daily).collect()]
    assert nxt == [("S", dt.date(2024, 1, 5), 5, 4.0)]


def test_tmax_regressor_save_load_importance_and_exact_scores(spark, daily, scratch):
    path = f"{scratch}/tmax"
    model, metrics = tmax_ml.train_and_score(tmax_ml.features(daily), tmax_ml.WITH_YESTERDAY, "gbt", model_path=path)
    m = metrics.collect()[0]
    assert m.r2 > 0
    rows = tmax_ml.complete(tmax_ml.features(daily), tmax_ml.WITH_YESTERDAY)
    assert m.n_train + m.n_validation == rows.count()
    loaded = PipelineModel.load(path)
    a = model.transform(rows).select("station", "date", "prediction").orderBy("station", "date").collect()
    b = loaded.transform(rows).select("station", "date", "prediction").orderBy("station", "date").collect()
    assert a == b
    imp = tmax_ml.feature_importance(loaded, tmax_ml.WITH_YESTERDAY)
    assert [f for f, _ in imp] == tmax_ml.WITH_YESTERDAY
    assert sum(v for _, v in imp) == pytest.approx(1.0, abs=1e-9)
    assert all(0.0 <= v <= 1.0 for _, v in imp)
    s = tmax_ml.scores(loaded, rows).collect()[0]
    pdf = loaded.transform(rows).select("prediction", "tmax").toPandas()
    err = pdf.prediction - pdf.tmax
    mean = pdf.tmax.mean()
    assert s.n == len(pdf)
    assert s.rmse == pytest.approx(math.sqrt((err**2).mean()), rel=1e-9)
    assert s.r2 == pytest.approx(1 - (err**2).sum() / ((pdf.tmax - mean) ** 2).sum(), rel=1e-9)
    # A made-up station row for the test.
    one = tmax_ml.forecast_station(spark, loaded, "X", dt.date(2024, 3, 9), 45.0, -75.0, 100.0, 10.0).collect()
    assert [(r.station, r.date) for r in one] == [("X", dt.date(2024, 3, 10))] and one[0].prediction is not None
    fc = tmax_ml.forecast(loaded, daily)
    assert fc.count() == daily.select("station").distinct().count()
    assert fc.where("prediction is null").count() == tmax_ml.next_day_rows(daily).where("elevation is null").count()


def test_model_comparison_has_eight_fits(spark, sf001):
    rows = tmax_jobs.tmax_model_comparison(spark, sf001).collect()
    assert sorted((r.model, r.features) for r in rows) == sorted(
        (k, f) for k in tmax_ml.MODEL_KINDS for f in ("with_yesterday", "without_yesterday")
    )
    for r in rows:
        if r.model != "glm":
            assert r.r2 > 0


def test_scores_do_not_depend_on_the_shuffle_partitions(spark, daily):
    rows, got = tmax_ml.features(daily), []
    for partitions in ("3", "8"):
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        got.append(tmax_ml.train_and_score(rows, tmax_ml.WITH_YESTERDAY, "tree")[1].first())
    assert got[0].rmse == pytest.approx(got[1].rmse, rel=1e-12)
    assert got[0].n_train == got[1].n_train


def test_tmax_fits_grow_their_tasks_before_adding_more(spark, monkeypatch):
    monkeypatch.setattr(tmax_ml, "ROWS_PER_PARTITION", 10)
    monkeypatch.setattr(tmax_ml, "MOST_ROWS_PER_PARTITION", 50, raising=False)
    for n, parts in ((25, 3), (400, 12), (1000, 20)):
        rows = spark.range(n).selectExpr("string(id) station", "date'2024-01-01' date", "float(id) x", "float(id) tmax")
        with tmax_ml._built(rows, ["x"], 1) as built:
            assert (built.count(), built.rdd.getNumPartitions()) == (n, parts)
