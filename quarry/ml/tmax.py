"""Daily maximum temperature models: features, training, evaluation,
feature importances and next-day forecasts."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import (
    DecisionTreeRegressor,
    GBTRegressor,
    GeneralizedLinearRegression,
    RandomForestRegressor,
)
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.ml.split import is_training

WITH_YESTERDAY = ["latitude", "longitude", "elevation", "day", "yd_tmax"]
WITHOUT_YESTERDAY = ["latitude", "longitude", "elevation", "day"]
SPLIT_SEED = 70
#: Feature rows in one task while a model is fitted, up to FEW_PARTITIONS tasks.
ROWS_PER_PARTITION = 100_000
FEW_PARTITIONS = 12
#: Beyond that, tasks grow to so many rows before there are more of them: every level
#: of every tree is a job with a shuffle, whose blocks grow with the square of the tasks.
MOST_ROWS_PER_PARTITION = 500_000
MODEL_KINDS = ("tree", "forest", "gbt", "glm")


def _clean(daily: DataFrame) -> DataFrame:
    """One row per (station, date) with a tmax.  Rows equal in station and date
    are copies, so de-duplicating on the key is exact; the partial aggregate
    drops copies before the shuffle."""
    return daily.where(F.col("tmax").isNotNull()).dropDuplicates(["station", "date"])


def features_basic(daily: DataFrame) -> DataFrame:
    """(station, date, latitude, longitude, elevation, day, tmax)."""
    return _clean(daily).select(
        "station", "date", "latitude", "longitude", "elevation", F.dayofyear("date").alias("day"), "tmax"
    )


def features(daily: DataFrame) -> DataFrame:
    """features_basic plus yd_tmax, the station's tmax on the previous calendar
    day; days without one are dropped.  A station has at most one row per
    day, so the window per station holds at most one row per calendar day."""
    w = Window.partitionBy("station").orderBy("date")
    rows = features_basic(daily).select(
        "*", F.lag("date").over(w).alias("prev_date"), F.lag("tmax").over(w).alias("yd_tmax")
    )
    return rows.where(F.datediff("date", "prev_date") == 1).drop("prev_date")


def estimator(kind: str, seed: int = SPLIT_SEED):
    """A regressor with default settings: tree, forest, gbt or glm."""
    if kind == "tree":
        return DecisionTreeRegressor(labelCol="tmax", seed=seed)
    if kind == "forest":
        return RandomForestRegressor(labelCol="tmax", seed=seed)
    if kind == "gbt":
        return GBTRegressor(labelCol="tmax", seed=seed)
    if kind == "glm":
        return GeneralizedLinearRegression(labelCol="tmax", family="gaussian", link="identity")
    raise ValueError(f"unknown model kind {kind!r}")


def complete(rows: DataFrame, cols: list[str]) -> DataFrame:
    """Rows with every feature and the label present."""
    return rows.dropna(subset=[*cols, "tmax"])


def split(rows: DataFrame, seed: int = SPLIT_SEED) -> DataFrame:
    """Adds ``training``: about 75% of rows, by a hash of (station, date, seed)."""
    return rows.withColumn("training", is_training(rows, seed, columns=["station", "date"]))


def fit(rows: DataFrame, cols: list[str], kind: str = "gbt", seed: int = SPLIT_SEED) -> PipelineModel:
    """Fit assembler + regressor on ``rows``, which the caller caches for the iterations."""
    return Pipeline(stages=[VectorAssembler(inputCols=cols, outputCol="features"), estimator(kind, seed)]).fit(rows)


def _metrics(mask) -> list:
    """n, rmse and r2 over the rows where ``mask`` holds; r2 is null when tmax
    is constant there."""
    err = F.when(mask, F.col("prediction") - F.col("tmax"))
    n = F.count_if(mask)
    sse = F.sum(err * err)
    sst = F.var_pop(F.when(mask, F.col("tmax"))) * n
    return [n.alias("n"), F.sqrt(F.try_divide(sse, n)).alias("rmse"), (1 - F.try_divide(sse, sst)).alias("r2")]


def scores(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """(n, rmse, r2) of the model's predictions over ``rows``, in one aggregate."""
    return model.transform(rows).agg(*_metrics(F.lit(True)))


@contextmanager
def _built(rows: DataFrame, cols: list[str], seed: int) -> Iterator[DataFrame]:
    """The complete feature rows with their side, built once and cached for
    fitting and scoring.  Their number alone decides how they are partitioned, so
    that the same table and seed give the same model whatever the session's
    settings."""
    built = split(complete(rows, cols), seed).persist()
    n = built.count()
    parts = max(min(1 + n // ROWS_PER_PARTITION, FEW_PARTITIONS), n // MOST_ROWS_PER_PARTITION)
    sided = built.repartition(parts, "station", "date").sortWithinPartitions("station", "date").persist()
    try:
        yield sided
    finally:
        sided.unpersist()
        built.unpersist()


def train_and_score(
    rows: DataFrame, cols: list[str], kind: str = "gbt", seed: int = SPLIT_SEED, model_path: str | None = None
) -> tuple[PipelineModel, DataFrame]:
    """Split, fit on the training side, score the validation side; returns the
    model and (model, n_train, n_validation, rmse, r2).  Saves the model to
    ``model_path`` when given, replacing an earlier one."""
    with _built(rows, cols, seed) as sided:
        model = fit(sided.where("training"), cols, kind, seed)
        n, rmse, r2 = _metrics(~F.col("training"))
        metrics = model.transform(sided).agg(
            F.lit(kind).alias("model"), F.count_if(F.col("training")).alias("n_train"), n.alias("n_validation"), rmse, r2
        )
        # One row, taken while the feature rows are cached.
        metrics = rows.sparkSession.createDataFrame(metrics.collect(), metrics.schema)
    if model_path:
        model.write().overwrite().save(model_path)
    return model, metrics


def tune(
    rows: DataFrame, cols: list[str], depths: Sequence[int] = (3, 5, 7), folds: int = 3, seed: int = SPLIT_SEED
) -> tuple[PipelineModel, DataFrame]:
    """The boosted-tree model with the tree depth that cross-validation finds
    best, fitted on all training rows, and (depth, cv_rmse, chosen,
    validation_rmse) for each depth.

    A training row's fold is a hash of the seed, station and date, the same for
    all depths.  The validation rows only measure the chosen model."""
    depths = sorted(depths)
    fold = F.pmod(F.xxhash64(F.lit(f"fold {seed}"), "station", "date"), F.lit(folds)).cast("int").alias("fold")
    model = estimator("gbt", seed)
    search = CrossValidator(
        estimator=Pipeline(stages=[VectorAssembler(inputCols=cols, outputCol="features"), model]),
        estimatorParamMaps=ParamGridBuilder().addGrid(model.maxDepth, depths).build(),
        evaluator=RegressionEvaluator(labelCol="tmax", metricName="rmse"),
        numFolds=folds,
        foldCol="fold",
        parallelism=len(depths),
    )
    with _built(rows, cols, seed) as sided:
        found = search.fit(sided.where("training").select("*", fold))
        rmse = scores(found.bestModel, sided.where("not training")).first().rmse
    best = found.bestModel.stages[-1].getMaxDepth()
    table = [(d, float(e), d == best, rmse if d == best else None) for d, e in zip(depths, found.avgMetrics)]
    return found.bestModel, rows.sparkSession.createDataFrame(table, "depth int, cv_rmse double, chosen boolean, validation_rmse double")


def fit_check(model: PipelineModel, rows: DataFrame, seed: int = SPLIT_SEED) -> DataFrame:
    """(split, predictor, n, rmse, r2): the model and the plain guess that
    tomorrow is like today, each on the rows it was fitted on and on the others.
    A model much better on its own rows than on the others is over-fitted."""
    scored = model.transform(split(complete(rows, WITH_YESTERDAY), seed))
    guesses = F.array(
        F.struct(F.lit("model").alias("predictor"), F.col("prediction").cast("double").alias("prediction")),
        F.struct(F.lit("yesterday").alias("predictor"), F.col("yd_tmax").cast("double").alias("prediction")),
    )
    side = F.when(F.col("training"), "training").otherwise("validation").alias("split")
    each = scored.select(side, "tmax", F.explode(guesses).alias("guess")).select("split", "tmax", "guess.*")
    return each.groupBy("split", "predictor").agg(*_metrics(F.lit(True)))


def feature_importance(model: PipelineModel, cols: list[str]) -> list[tuple[str, float]]:
    """(feature, importance) of a tree-based pipeline model; sums to 1."""
    values = model.stages[-1].featureImportances.toArray()
    return [(c, float(v)) for c, v in zip(cols, values)]


def next_day_rows(daily: DataFrame) -> DataFrame:
    """Per station, tomorrow's feature row from its latest reading d:
    (station, date = d + 1, latitude, longitude, elevation, day, yd_tmax).
    The latest row is a max over a struct, combined per task before the
    shuffle, so a busy station costs one row per task."""
    latest = _clean(daily).groupBy("station").agg(
        F.max(F.struct("date", "latitude", "longitude", "elevation", "tmax")).alias("r")
    )
    tomorrow = F.date_add("r.date", 1)
    return latest.select(
        "station",
        tomorrow.alias("date"),
        "r.latitude",
        "r.longitude",
        "r.elevation",
        F.dayofyear(tomorrow).alias("day"),
        F.col("r.tmax").alias("yd_tmax"),
    )


def forecast(model: PipelineModel, daily: DataFrame, cols: list[str] = WITH_YESTERDAY) -> DataFrame:
    """(station, date, prediction) for the day after each station's latest
    reading; null prediction where a feature is null."""
    return predict(model, next_day_rows(daily), cols)


def predict(model: PipelineModel, rows: DataFrame, cols: list[str] = WITH_YESTERDAY) -> DataFrame:
    """(station, date, prediction) of feature rows; null prediction where a feature is null."""
    has_all = F.lit(True)
    for c in cols:
        has_all = has_all & F.col(c).isNotNull()
    scored = model.transform(rows.where(has_all)).select("station", "date", F.col("prediction").cast("double"))
    missing = rows.where(~has_all).select("station", "date", F.lit(None).cast("double").alias("prediction"))
    return scored.unionByName(missing)


def forecast_station(
    spark,
    model: PipelineModel,
    station: str,
    day,
    latitude: float | None,
    longitude: float | None,
    elevation: float | None,
    tmax: float | None,
) -> DataFrame:
    """(station, date, prediction) for the day after ``day`` at one station,
    from its location and the maximum on ``day``: the single-station use of a
    saved model, with the row supplied by the caller.  The prediction is null
    when one of the numbers is."""
    row = spark.createDataFrame(
        [(station, day, *(None if x is None else float(x) for x in (latitude, longitude, elevation, tmax)))],
        "station string, today date, latitude float, longitude float, elevation float, yd_tmax float",
    )
    tomorrow = F.date_add("today", 1)
    return predict(model, row.withColumn("date", tomorrow).withColumn("day", F.dayofyear(tomorrow)))
