"""Weather jobs over the ``observations`` and ``daily_tmax`` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.operators import weather as ops
from quarry.sources import readers, sinks, tables
from quarry.sources.schemas import OBSERVATION_SCHEMA
from quarry.workspace import fresh_path

# Station prefix of the cleaned-maximum extract, and the precipitation
# threshold in tenths of a millimetre.
STATION_PREFIX = "CA"
PRECIPITATION_THRESHOLD = 1000


def _observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.load(spark, data_dir, "observations", OBSERVATION_SCHEMA)


def weather_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """(station, date, tmax): unflagged daily maxima of stations starting with 'CA', in degrees."""
    return ops.weather_etl(_observations(spark, data_dir), STATION_PREFIX)


def station_day_temp_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """(station, date, tmax, tmin, range): every unflagged maximum paired with every unflagged minimum of its station-day."""
    return ops.station_day_ranges(_observations(spark, data_dir))


def daily_max_temp_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """(date, station, range): per date, the station-day pairs with the largest temperature range."""
    return ops.daily_max_range(_observations(spark, data_dir))


def daily_max_temp_range_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """daily_max_temp_range written as SQL over a named view; the same rows."""
    return ops.daily_max_range_sql(spark, _observations(spark, data_dir))


def precipitation_threshold_crossing(spark: SparkSession, data_dir: str) -> DataFrame:
    """(trials, mean_steps): readings each station needs for its running precipitation to reach 100 mm."""
    return ops.precipitation_threshold_crossing(_observations(spark, data_dir), PRECIPITATION_THRESHOLD)


def station_climate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """(station, month, mean_tmax, mean_tmin, total_prcp, tmax_days, tmin_days, prcp_days) from raw readings; those
    that don't count are stored for review in the shared folder, with the reason."""
    observations = _observations(spark, data_dir)
    ops.readings_to_review(observations).write.partitionBy("reason").parquet(fresh_path(spark, "readings-to-review"))
    return ops.climate_report(observations)


STATION_CLIMATE_REPORT_SQL = """
WITH days AS (
    SELECT station, date, observation, min(value) AS value
    FROM observations
    WHERE qflag IS NULL AND value <> -9999 AND observation IN ('TMAX', 'TMIN', 'PRCP')
    GROUP BY station, date, observation
    HAVING min(value) = max(value)
)
SELECT station, left(date, 6) AS month,
       avg(value) FILTER (observation = 'TMAX') / 10 AS mean_tmax,
       avg(value) FILTER (observation = 'TMIN') / 10 AS mean_tmin,
       sum(value) FILTER (observation = 'PRCP') / 10 AS total_prcp,
       count(*) FILTER (observation = 'TMAX') AS tmax_days,
       count(*) FILTER (observation = 'TMIN') AS tmin_days,
       count(*) FILTER (observation = 'PRCP') AS prcp_days
FROM days
GROUP BY station, left(date, 6)
"""


def tmax_complete_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """(station, date, tmax, source, km): every station's daily maxima, with gaps filled from the nearest station."""
    return ops.complete_series(tables.load(spark, data_dir, "daily_tmax"))


TMAX_COMPLETE_SERIES_SQL = """
WITH days AS (SELECT DISTINCT ON (station, date) station, date, latitude, longitude, tmax FROM daily_tmax),
spans AS (SELECT station, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date FROM days GROUP BY station),
places AS (
    SELECT s.station, s.date, d.latitude::DOUBLE AS lat, d.longitude::DOUBLE AS lon, CASE WHEN d.date = s.date THEN d.tmax END AS tmax
    FROM spans s ASOF JOIN days d ON s.station = d.station AND s.date >= d.date
),
distances AS (
    SELECT g.station, g.date, r.tmax, r.station AS source,
           2 * 6371 * asin(least(1, sqrt(
               pow(sin(radians(r.lat - g.lat) / 2), 2)
               + cos(radians(g.lat)) * cos(radians(r.lat)) * pow(sin(radians(r.lon - g.lon) / 2), 2)))) AS km
    FROM places g JOIN places r ON r.date = g.date AND r.station <> g.station AND r.tmax IS NOT NULL
    WHERE g.tmax IS NULL
),
nearest AS (SELECT DISTINCT ON (station, date) * FROM distances ORDER BY station, date, km, source)
SELECT p.station, p.date, coalesce(p.tmax, n.tmax) AS tmax,
       CASE WHEN p.tmax IS NULL THEN n.source ELSE p.station END AS source,
       CASE WHEN p.tmax IS NULL THEN n.km ELSE 0.0::DOUBLE END AS km
FROM places p LEFT JOIN nearest n ON n.station = p.station AND n.date = p.date
"""


WEATHER_ETL_SQL = f"""
SELECT station, date, value / 10 AS tmax
FROM observations
WHERE qflag IS NULL AND starts_with(station, '{STATION_PREFIX}') AND observation = 'TMAX'
"""

_PAIRS = """
WITH kept AS (SELECT station, date, observation, CAST(value AS BIGINT) AS value FROM observations WHERE qflag IS NULL),
pairs AS (
    SELECT hi.station, hi.date, hi.value AS hi, lo.value AS lo, hi.value - lo.value AS diff
    FROM (SELECT * FROM kept WHERE observation = 'TMAX') hi
    JOIN (SELECT * FROM kept WHERE observation = 'TMIN') lo
      ON hi.station = lo.station AND hi.date = lo.date
)
"""

STATION_DAY_TEMP_RANGES_SQL = _PAIRS + """
SELECT station, date, hi / 10 AS tmax, lo / 10 AS tmin, diff / 10 AS range FROM pairs
"""

DAILY_MAX_TEMP_RANGE_SQL = _PAIRS + """
SELECT date, station, diff / 10 AS range FROM pairs
QUALIFY rank() OVER (PARTITION BY date ORDER BY diff DESC) = 1
"""

PRECIPITATION_THRESHOLD_CROSSING_SQL = f"""
WITH kept AS (
    SELECT station, date, value FROM observations
    WHERE observation = 'PRCP' AND qflag IS NULL AND value >= 0
),
running AS (
    SELECT station,
           row_number() OVER (PARTITION BY station ORDER BY date, value) AS pos,
           sum(value) OVER (PARTITION BY station ORDER BY date, value
                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS total
    FROM kept
),
steps AS (SELECT station, min(pos) AS steps FROM running WHERE total >= {PRECIPITATION_THRESHOLD} GROUP BY station)
SELECT count(*) AS trials, avg(steps) AS mean_steps FROM steps
"""


def run_weather_etl(spark: SparkSession, csv_path: str, out_path: str, prefix: str = STATION_PREFIX) -> None:
    """Headerless CSV readings in; gzip-compressed JSON lines out."""
    sinks.write_json(ops.weather_etl(readers.read_observations(spark, csv_path), prefix), out_path, compression="gzip")


def run_daily_max_range(spark: SparkSession, csv_path: str, out_path: str, use_sql: bool = False) -> None:
    """Headerless CSV readings in; CSV (date, station, range) out sorted by
    date, then station, replacing the output folder."""
    obs = readers.read_observations(spark, csv_path)
    leaders = ops.daily_max_range_sql(spark, obs) if use_sql else ops.daily_max_range(obs)
    sinks.write_csv(leaders, out_path, order_by=["date", "station"])
