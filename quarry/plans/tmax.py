"""Temperature-model jobs over the ``daily_tmax`` table."""

from __future__ import annotations

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.ml import tmax as ml
from quarry.sources import readers, sinks, tables
from quarry.workspace import fresh_path


def _daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.load(spark, data_dir, "daily_tmax")


def tmax_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows with location, day of year, tmax and the previous calendar day's tmax."""
    return ml.features(_daily(spark, data_dir))


def tmax_features_basic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows with location, day of year and tmax, one per station-day."""
    return ml.features_basic(_daily(spark, data_dir))


def _fit_saved(spark: SparkSession, data_dir: str) -> tuple[str, DataFrame]:
    """Fit the boosted-tree model on the training side, save it to a fresh
    folder in the shared folder; return the path and the metrics."""
    path = fresh_path(spark, "tmax-model")
    _, metrics = ml.train_and_score(ml.features(_daily(spark, data_dir)), ml.WITH_YESTERDAY, "gbt", model_path=path)
    return path, metrics


def tmax_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    """(model, n_train, n_validation, rmse, r2) of the boosted-tree temperature model, saved in the shared folder."""
    return _fit_saved(spark, data_dir)[1]


def tmax_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight fits: four model kinds, with and without yesterday's value."""
    daily = _daily(spark, data_dir)
    schema = "model string, features string, n_validation bigint, rmse double, r2 double"
    results = []
    for label, rows, cols in (
        ("with_yesterday", ml.features(daily), ml.WITH_YESTERDAY),
        ("without_yesterday", ml.features_basic(daily), ml.WITHOUT_YESTERDAY),
    ):
        rows = rows.persist()
        try:
            for kind in ml.MODEL_KINDS:
                _, metrics = ml.train_and_score(rows, cols, kind)
                # One summary row per fit, taken while the feature rows are cached.
                results += metrics.select("model", F.lit(label), "n_validation", "rmse", "r2").collect()
        finally:
            rows.unpersist()
    return spark.createDataFrame([tuple(r) for r in results], schema)


def tmax_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """(feature, importance): split-gain share of each feature in the boosted-tree temperature model."""
    path, _ = _fit_saved(spark, data_dir)
    pairs = ml.feature_importance(PipelineModel.load(path), ml.WITH_YESTERDAY)
    return spark.createDataFrame(pairs, "feature string, importance double")


def tmax_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """(station, date, prediction): tomorrow's maximum per station from a saved model."""
    path, _ = _fit_saved(spark, data_dir)
    return ml.forecast(PipelineModel.load(path), _daily(spark, data_dir))


def tmax_model_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the saved model and score it on every complete feature row of the
    table."""
    path, _ = _fit_saved(spark, data_dir)
    rows = ml.complete(ml.features(_daily(spark, data_dir)), ml.WITH_YESTERDAY)
    return ml.scores(PipelineModel.load(path), rows)


def tmax_fit_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """(split, predictor, n, rmse, r2): the saved model against yesterday's value, on training and validation rows."""
    path, _ = _fit_saved(spark, data_dir)
    return ml.fit_check(PipelineModel.load(path), ml.features(_daily(spark, data_dir)))


def tmax_model_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """(depth, cv_rmse, chosen, validation_rmse): tree depths compared by cross-validation; the model with the best is
    saved in the shared folder."""
    model, depths = ml.tune(ml.features(_daily(spark, data_dir)), ml.WITH_YESTERDAY)
    model.write().save(fresh_path(spark, "tmax-model"))
    return depths


def tmax_forecast_station(
    spark: SparkSession,
    data_dir: str,
    station: str = "STATION1",
    today: date = date(2019, 11, 9),
    latitude: float | None = 49.2771,
    longitude: float | None = -122.9146,
    elevation: float | None = 330.0,
    tmax: float | None = 12.0,
) -> DataFrame:
    """(station, date, prediction): tomorrow's maximum at one given place from today's, by a saved model."""
    path, _ = _fit_saved(spark, data_dir)
    return ml.forecast_station(spark, PipelineModel.load(path), station, today, latitude, longitude, elevation, tmax)


_CLEAN = """
WITH d AS (SELECT DISTINCT * FROM daily_tmax WHERE tmax IS NOT NULL)
"""

TMAX_FEATURES_BASIC_SQL = _CLEAN + """
SELECT station, date, latitude, longitude, elevation, CAST(dayofyear(date) AS INTEGER) AS day, tmax FROM d
"""

TMAX_FEATURES_SQL = _CLEAN + """
SELECT a.station, a.date, a.latitude, a.longitude, a.elevation, CAST(dayofyear(a.date) AS INTEGER) AS day,
       a.tmax, b.tmax AS yd_tmax
FROM d a JOIN d b ON a.station = b.station AND b.date = a.date - 1
"""


def run_tmax_train(spark: SparkSession, csv_path: str, model_path: str, kind: str = "gbt") -> DataFrame:
    """Headerless CSV daily maxima in; the model (features with yesterday's
    value) saved to ``model_path``, replacing an earlier one; the validation
    scores returned."""
    rows = ml.features(readers.read_daily_tmax(spark, csv_path))
    return ml.train_and_score(rows, ml.WITH_YESTERDAY, kind, model_path=model_path)[1]


def run_tmax_forecast(spark: SparkSession, model_path: str, csv_path: str, out_path: str) -> None:
    """A saved model and CSV daily maxima in; tomorrow's forecast per station
    out as CSV (station, date, prediction)."""
    fc = ml.forecast(PipelineModel.load(model_path), readers.read_daily_tmax(spark, csv_path))
    sinks.write_csv(fc, out_path, order_by=["station"])


def run_tmax_evaluate(spark: SparkSession, model_path: str, csv_path: str) -> DataFrame:
    """A saved model and a separate set of CSV daily maxima in; (n, rmse, r2)."""
    rows = ml.complete(ml.features(readers.read_daily_tmax(spark, csv_path)), ml.WITH_YESTERDAY)
    return ml.scores(PipelineModel.load(model_path), rows)
