"""Climate-reading ETL: cleaned daily maxima, station-day temperature ranges,
the daily leaders by range, precipitation threshold crossings, monthly reports,
and series whose gaps are filled from the nearest station."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators.ranking import top_with_ties
from quarry.operators.stats import threshold_crossing
from quarry.workspace import shared_dir


def weather_etl(observations: DataFrame, prefix: str = "CA") -> DataFrame:
    """(station, date, tmax): unflagged TMAX readings of stations starting with
    ``prefix``, in degrees (the archive stores tenths).  All three predicates
    reach the Parquet scan as pushed filters."""
    kept = observations.where(
        F.col("qflag").isNull()
        & F.col("station").startswith(prefix)
        & (F.col("observation") == "TMAX")
    )
    return kept.select("station", "date", (F.col("value") / 10).alias("tmax"))


def _element(observations: DataFrame, element: str, name: str) -> DataFrame:
    return observations.where(F.col("qflag").isNull() & (F.col("observation") == element)).select(
        "station", "date", F.col("value").cast("bigint").alias(name)
    )


def station_day_pairs(observations: DataFrame) -> DataFrame:
    """(station, date, hi, lo, diff): every unflagged TMAX reading paired with
    every unflagged TMIN reading of the same station-day (an equi-join on
    station and date, so repeated readings give several pairs), with the
    integer difference in tenths."""
    pairs = _element(observations, "TMAX", "hi").join(
        _element(observations, "TMIN", "lo"), ["station", "date"]
    )
    return pairs.withColumn("diff", F.col("hi") - F.col("lo"))


def station_day_ranges(observations: DataFrame) -> DataFrame:
    """(station, date, tmax, tmin, range) in degrees for every pair of
    ``station_day_pairs``."""
    return station_day_pairs(observations).select(
        "station",
        "date",
        (F.col("hi") / 10).alias("tmax"),
        (F.col("lo") / 10).alias("tmin"),
        (F.col("diff") / 10).alias("range"),
    )


def daily_max_range(observations: DataFrame) -> DataFrame:
    """(date, station, range): per date, every pair with the largest
    difference.  Ranked on the exact integer difference, divided last."""
    leaders = top_with_ties(station_day_pairs(observations), ["date"], [F.desc("diff")])
    return leaders.select("date", "station", (F.col("diff") / 10).alias("range"))


# The daily range leaders as SQL over one named view, ``obs``.
DAILY_MAX_RANGE_SPARK_SQL = """
WITH kept AS (
    SELECT station, date, observation, CAST(value AS BIGINT) AS value
    FROM {obs}
    WHERE qflag IS NULL
),
hi AS (SELECT station, date, value FROM kept WHERE observation = 'TMAX'),
lo AS (SELECT station, date, value FROM kept WHERE observation = 'TMIN'),
pairs AS (
    SELECT hi.date, hi.station, hi.value - lo.value AS diff
    FROM hi JOIN lo ON hi.station = lo.station AND hi.date = lo.date
),
ranked AS (
    SELECT date, station, diff, rank() OVER (PARTITION BY date ORDER BY diff DESC) AS r
    FROM pairs
)
SELECT date, station, diff / 10 AS range
FROM ranked
WHERE r = 1
"""


def daily_max_range_sql(spark: SparkSession, observations: DataFrame) -> DataFrame:
    """daily_max_range written as SQL; ``observations`` is bound as view ``obs``."""
    return spark.sql(DAILY_MAX_RANGE_SPARK_SQL, obs=observations)


def precipitation_threshold_crossing(observations: DataFrame, threshold: int = 1000) -> DataFrame:
    """(trials, mean_steps): per station, the 1-based number of readings whose
    running total first reaches ``threshold``; count and mean over the
    stations that reach it.  Readings: unflagged PRCP with value >= 0."""
    kept = observations.where(
        (F.col("observation") == "PRCP") & F.col("qflag").isNull() & (F.col("value") >= 0)
    )
    return threshold_crossing(kept, ["station"], "date", "value", threshold)


# Stands for a missing value in the archive.
MISSING = -9999


def _judged(observations: DataFrame) -> DataFrame:
    """(station, date, observation, low, high): the range of each day's usable readings."""
    usable = observations.where(F.col("qflag").isNull() & (F.col("value") != MISSING))
    return usable.groupBy("station", "date", "observation").agg(F.min("value").alias("low"), F.max("value").alias("high"))


def climate_report(observations: DataFrame) -> DataFrame:
    """(station, month, mean_tmax, mean_tmin, total_prcp, tmax_days, tmin_days,
    prcp_days) in degrees and millimetres.  A station has a day's value if its
    usable readings agree; days with contradictory ones don't count."""
    values = _judged(observations).where((F.col("low") == F.col("high")) & F.col("observation").isin("TMAX", "TMIN", "PRCP"))

    def of(element):
        return F.when(F.col("observation") == element, F.col("low"))

    return values.groupBy("station", F.substring("date", 1, 6).alias("month")).agg(
        (F.avg(of("TMAX")) / 10).alias("mean_tmax"),
        (F.avg(of("TMIN")) / 10).alias("mean_tmin"),
        (F.sum(of("PRCP")) / 10).alias("total_prcp"),
        *[F.count(of(element)).alias(f"{element.lower()}_days") for element in ("TMAX", "TMIN", "PRCP")],
    )


def readings_to_review(observations: DataFrame) -> DataFrame:
    """The readings that reports leave out, with a ``reason``: flagged, missing
    or contradictory (usable, but the station has another one for that day)."""
    keys = ["station", "date", "observation"]
    contradictory = _judged(observations).where("low < high").select(*keys, F.lit("contradictory").alias("contradiction"))
    reason = F.when(F.col("qflag").isNotNull(), "flagged").when(F.col("value") == MISSING, "missing").otherwise(F.col("contradiction"))
    judged = observations.join(contradictory, keys, "left").select(*observations.columns, reason.alias("reason"))
    return judged.where(F.col("reason").isNotNull())


EARTH_RADIUS_KM = 6371.0
# Edges of the grid cells in which the nearest station is sought, in earth
# radii; two radii reach every station.
CELLS = (1 / 64, 1 / 8, 2.0)


def _cell(edge: float) -> list:
    """The grid cell of a place, as whole numbers for the three axes."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    axes = (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))
    return [F.floor(x / edge).alias(name) for x, name in zip(axes, ("cx", "cy", "cz"))]


def _km(a: str, b: str):
    """Great-circle distance between two structs with latitude and longitude."""
    lat, lon = F.radians(f"{b}.latitude") - F.radians(f"{a}.latitude"), F.radians(f"{b}.longitude") - F.radians(f"{a}.longitude")
    h = F.pow(F.sin(lat / 2), 2) + F.cos(F.radians(f"{a}.latitude")) * F.cos(F.radians(f"{b}.latitude")) * F.pow(F.sin(lon / 2), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def nearest_readings(gaps: DataFrame, readings: DataFrame) -> DataFrame:
    """(station, date, nearest): for each gap, the km, source and tmax of the
    nearest station with a reading on that date; gaps on dates without any are
    left out.  Both sides have station, date, latitude and longitude.

    Places fall into cubic cells around the globe.  A cell and its neighbours
    hold every station within a cell's edge, so a gap is settled once one is
    found at that distance; the others are tried with larger cells."""
    shared_dir(gaps.sparkSession)
    place = F.struct("latitude", "longitude")
    settled = []
    for edge in CELLS:
        near = gaps.select("station", "date", place.alias("here"), *_cell(edge))
        for axis in ("cx", "cy", "cz"):
            near = near.withColumn(axis, F.explode(F.sequence(F.col(axis) - 1, F.col(axis) + 1)))
        sources = readings.select(F.col("station").alias("source"), "date", "tmax", place.alias("there"), *_cell(edge))
        met = near.join(sources, ["date", "cx", "cy", "cz"]).where(F.col("source") != F.col("station"))
        best = met.groupBy("station", "date").agg(F.min(F.struct(_km("here", "there").alias("km"), "source", "tmax")).alias("nearest"))
        reach = math.inf if edge == CELLS[-1] else 2 * EARTH_RADIUS_KM * math.asin(edge / 2) * (1 - 1e-9)
        found = best.where(F.col("nearest.km") <= reach).checkpoint(eager=True)
        settled.append(found)
        gaps = gaps.join(found.select("station", "date"), ["station", "date"], "left_anti").checkpoint(eager=True)
    return reduce(DataFrame.unionByName, settled)


def complete_series(daily: DataFrame) -> DataFrame:
    """(station, date, tmax, source, km): every date from a station's first row
    to its last.  A date without a maximum of its own takes that of the nearest
    station with one, measured from the station's latest known position."""
    places = [F.col(c).cast("double").alias(c) for c in ("latitude", "longitude")]
    once = daily.dropDuplicates(["station", "date"]).select("station", F.col("date").alias("known"), "tmax", *places)
    following = F.lead("known").over(Window.partitionBy("station").orderBy("known"))  # at most one row per date
    until = F.coalesce(F.date_sub(following, 1), F.col("known"))
    dates = once.select("*", until.alias("until")).select("*", F.explode(F.sequence("known", "until")).alias("date"))
    own = F.when(F.col("date") == F.col("known"), F.col("tmax"))
    dates = dates.select("station", "date", "latitude", "longitude", own.alias("tmax")).checkpoint(eager=True)
    readings = dates.where(F.col("tmax").isNotNull())
    gaps = dates.where(F.col("tmax").isNull()).drop("tmax")
    filled = gaps.join(nearest_readings(gaps, readings), ["station", "date"], "left").select("station", "date", "nearest.tmax", "nearest.source", "nearest.km")
    return readings.select("station", "date", "tmax", F.col("station").alias("source"), F.lit(0.0).alias("km")).unionByName(filled)
